"""Dimension tables of the star schema. A null key in the events gets its own row."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, day, lag, lead, month, struct, year

from shoptrail.functions import dates
from shoptrail.functions.categories import category_levels
from shoptrail.functions.measures import cents_to_decimal, totals
from shoptrail.operators.calendar import calendar

PRODUCT_ATTRIBUTES = ["category_code", "brand"]


def dim_date(events: DataFrame) -> DataFrame:
    """Return one row per date from the first to the last event, including dates without events."""
    return calendar(events).select(
        dates.date_key(),
        "event_date",
        year("event_date").alias("year"),
        month("event_date").alias("month"),
        day("event_date").alias("day"),
        dates.weekday_name("event_date").alias("weekday"),
        dates.is_weekend("event_date").alias("is_weekend"),
    )


def dim_categories(events: DataFrame) -> DataFrame:
    """Return category paths and their four levels, deduplicating first to split each path once."""
    return events.select("category_code").distinct().select("*", *category_levels())


def dim_products(events: DataFrame) -> DataFrame:
    """Return the distinct product IDs."""
    return events.select("product_id").distinct()


def dim_brands(events: DataFrame) -> DataFrame:
    """Return the distinct brands, spelled exactly as in the events."""
    return events.select("brand").distinct()


def dim_users(events: DataFrame) -> DataFrame:
    """Return each user's first-seen date and lifetime revenue."""
    first_seen = F.min("event_date").alias("first_seen_date")
    return dim_users_from_totals(
        events.groupBy("user_id").agg(first_seen, *totals("revenue_cents"))
    )


def dim_users_from_totals(user_totals: DataFrame) -> DataFrame:
    """Build the user dimension from per-user totals."""
    revenue = cents_to_decimal("revenue_cents").alias("total_lifetime_revenue")
    return user_totals.select("user_id", "first_seen_date", revenue)


def dim_product_attributes(events: DataFrame) -> DataFrame:
    """Return each product's category path, levels and brand from its latest event."""
    product_events = events.filter(col("product_id").isNotNull())
    latest_df = latest_state(product_events, ["product_id"], PRODUCT_ATTRIBUTES)
    return latest_df.select("product_id", *PRODUCT_ATTRIBUTES, *category_levels())


def dim_product_history(events: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each product's category, brand and price.

    The last event of each day determines that day's state. A version is valid from ``valid_from``
    (inclusive) to ``valid_to`` (exclusive), the date of the next state change.
    """
    attributes = ["category_code", "brand", "price"]
    key_cols = ["product_id", "event_date"]
    daily_states = latest_state(events.dropna(subset=key_cols), key_cols, attributes)

    # Each window partition has at most one row per day, regardless of the product's event count.
    product_window = Window.partitionBy("product_id").orderBy("event_date")
    state = struct(*attributes)
    flagged_df = daily_states.withColumn(
        "changed", ~state.eqNullSafe(lag(state).over(product_window))
    )
    versions = flagged_df.filter("changed").select(
        "product_id",
        col("event_date").alias("valid_from"),
        lead("event_date").over(product_window).alias("valid_to"),
        *attributes,
    )
    return versions.withColumn("is_current", col("valid_to").isNull())


def latest_state(
    events: DataFrame, keys: list[str], attributes: list[str]
) -> DataFrame:
    """Return the latest event's time and attributes per key, breaking ties by greatest attributes.

    Unlike a window, ``max`` uses partial aggregation, so a hot key shuffles only one row per task.
    A struct ``max`` needs a sort, so a hash aggregate first reduces to one row per distinct state.
    """
    distinct_states = events.groupBy(*keys, *attributes).agg(
        F.max("event_time").alias("event_time")
    )
    latest_df = distinct_states.groupBy(*keys).agg(
        F.max(struct("event_time", *attributes)).alias("state")
    )
    return latest_df.select(*keys, "state.*")
