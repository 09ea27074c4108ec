"""Category, brand and product performance, using the category recorded on each event."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_distinct,
    desc,
    explode,
    expr,
    lag,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
)

from shoptrail.functions.categories import LEVEL_COLUMNS, category_levels, top_category
from shoptrail.functions.dates import month_start
from shoptrail.functions.measures import (
    FUNNEL_COUNTS,
    PURCHASE,
    is_event,
    cents_to_decimal,
    cents_to_decimal_or_zero,
    sum_measures,
    totals,
)
from shoptrail.operators.ranking import running_totals, top_per_group
from shoptrail.storage.scratch import materialize


def category_drilldown(events: DataFrame) -> DataFrame:
    """Roll up traffic, distinct users and revenue to each category ``depth`` (0 = grand total).

    A user is counted for a node only on their first category path through it. This makes distinct
    users additive like the other measures, so only per-path totals are exploded to the five depths.
    """
    additive_measures = ("total_events", *FUNNEL_COUNTS, "revenue_cents")
    path_totals = (
        events.groupBy("category_code", "user_id")
        .agg(*totals(*additive_measures))
        .select(*category_levels(), "user_id", *additive_measures)
        .withColumn("new_from", _first_divergent_depth())
        .groupBy(*LEVEL_COLUMNS, "new_from")
        .agg(F.count("user_id").alias("users"), *sum_measures(*additive_measures))
    )
    rollup_columns = [
        when(col("depth") >= depth, col(level)).alias(level)
        for depth, level in enumerate(LEVEL_COLUMNS, start=1)
    ]
    return (
        path_totals.withColumn(
            "depth", explode(sequence(lit(0), lit(len(LEVEL_COLUMNS))))
        )
        .groupBy("depth", *rollup_columns)
        .agg(
            *sum_measures("total_events"),
            expr("sum(if(new_from <= depth, users, 0)) AS unique_users"),
            *sum_measures(*FUNNEL_COUNTS),
            cents_to_decimal_or_zero(F.sum("revenue_cents")).alias("revenue"),
        )
    )


def _first_divergent_depth() -> Column:
    """Return the depth where a path diverges from the user's previous one (0 for their first).

    Each window partition has at most one row per category path, regardless of event volume.
    """
    user_window = Window.partitionBy("user_id").orderBy(*LEVEL_COLUMNS)
    depth_expr = when(row_number().over(user_window) == 1, 0)
    for depth, level in enumerate(LEVEL_COLUMNS, start=1):
        depth_expr = depth_expr.when(
            ~col(level).eqNullSafe(lag(level).over(user_window)), depth
        )
    return depth_expr


def brand_performance(events: DataFrame) -> DataFrame:
    """Compute funnel counts, buyers, revenue and revenue share by top-level category and brand."""
    buyer_count = count_distinct(when(is_event(PURCHASE), col("user_id"))).alias(
        "buyers"
    )
    brand_totals = materialize(
        events.groupBy(top_category(), "brand")
        .agg(*totals(*FUNNEL_COUNTS, "revenue_cents"), buyer_count)
        .fillna(0, "revenue_cents"),
        "brands",
    )
    category_totals = brand_totals.groupBy(
        col("category_level_1").alias("category")
    ).agg(F.sum("revenue_cents").alias("category_cents"))
    return brand_totals.join(
        category_totals, expr("category_level_1 <=> category")
    ).select(
        "category_level_1",
        "brand",
        *FUNNEL_COUNTS,
        "buyers",
        cents_to_decimal("revenue_cents").alias("revenue"),
        try_divide("revenue_cents", "category_cents").alias("revenue_share"),
    )


def top_products_per_category(events: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by revenue per month and top-level category."""
    sales = (
        events.filter(is_event(PURCHASE))
        .dropna(subset=["product_id", "event_date"])
        .groupBy(
            month_start("event_date").alias("month_start"), top_category(), "product_id"
        )
        .agg(*totals("purchases", "revenue_cents"))
        .fillna(0, "revenue_cents")
    )
    group_keys = ["month_start", "category_level_1"]
    top_products = top_per_group(
        sales, group_keys, [desc("revenue_cents"), asc("product_id")], count
    )
    revenue = cents_to_decimal("revenue_cents").alias("revenue")
    return top_products.select(*group_keys, "place", "product_id", "purchases", revenue)


def product_revenue_pareto(events: DataFrame) -> DataFrame:
    """Rank products with positive revenue, highest first, with their cumulative revenue share."""
    product_revenue = (
        events.filter(is_event(PURCHASE) & col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(*totals("revenue_cents"))
        .filter("revenue_cents > 0")
    )
    ranked, grand_totals = running_totals(
        product_revenue,
        [desc("revenue_cents"), asc("product_id")],
        {"place": lit(1), "cents_so_far": col("revenue_cents")},
    )
    return ranked.select(
        "product_id",
        cents_to_decimal("revenue_cents").alias("revenue"),
        "place",
        cents_to_decimal("cents_so_far", 32).alias("cumulative_revenue"),
        try_divide("cents_so_far", lit(grand_totals["cents_so_far"])).alias(
            "cumulative_share"
        ),
    )
