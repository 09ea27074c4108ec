"""Sketch-based estimates for cases where exact distinct counts or sorts are too expensive.

Each makes a single pass over the events and shuffles only bounded-size sketches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
    xxhash64,
)

from shoptrail.functions.categories import top_category
from shoptrail.functions.dates import date_key, explode_periods
from shoptrail.functions.measures import (
    CART,
    PURCHASE,
    VIEW,
    is_event,
    cents_to_decimal,
    price_in_cents,
    sum_measures,
    totals,
)
from shoptrail.operators.skew import heavy_hitters
from shoptrail.storage.table import Table

# 2^14 registers: a standard error of 0.8% in at most 16 KB.
HLL_LG_CONFIG_K = 14

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# The relative rank error within a group is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

KEY_COLUMNS = ("user_id", "product_id", "category_id")


def _estimate_distinct_count(column: Column) -> Column:
    return hll_sketch_estimate(hll_sketch_agg(column, HLL_LG_CONFIG_K))


def daily_kpi_approx(events: DataFrame) -> DataFrame:
    """Compute exact event counts and approximate distinct users, sessions and buyers per day."""
    user = col("user_id")
    session = col("user_session")
    # Hash the session token because the sketch ignores empty strings.
    session_hash = when(session.isNotNull(), xxhash64(session))
    sketch_inputs = {
        "unique_users": user,
        "total_sessions": session_hash,
        "buyers": when(is_event(PURCHASE), user),
    }
    return (
        events.groupBy("event_date")
        .agg(
            *totals("total_events"),
            *[
                _estimate_distinct_count(column).alias(name)
                for name, column in sketch_inputs.items()
            ],
        )
        .select(date_key(), "total_events", *sketch_inputs)
    )


def reach_sketches_table(path: str) -> Table:
    """Return the table that stores one ``users`` HLL sketch per top-level category and day."""
    schema = (
        "category_level_1 string, event_date date, total_events bigint, users binary"
    )
    return Table(path, schema, "event_date", tiny_partitions=True)


def write_reach_sketches(events: DataFrame, path: str) -> Table:
    """Write daily sketches, overwriting only the date partitions present in ``events``."""
    daily_sketches = (
        events.dropna(subset=["user_id", "event_date"])
        .groupBy(top_category(), "event_date")
        .agg(
            *totals("total_events"),
            hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("users"),
        )
    )
    table = reach_sketches_table(path)
    table.overwrite_partitions(daily_sketches)
    return table


def category_reach(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct users per category by day, week and month."""
    reach = hll_sketch_estimate(hll_union_agg("users")).alias("reach")
    return (
        daily_sketches.select(
            "*", explode_periods("event_date", "day", "week", "month")
        )
        .groupBy("category_level_1", "grain", "period_start")
        .agg(*sum_measures("total_events"), reach)
    )


def price_quantiles_approx(events: DataFrame) -> DataFrame:
    """Estimate price quantiles for views, carts and purchases in each top-level category."""
    quantile_cents = percentile_approx(
        price_in_cents(), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        events.filter(is_event(VIEW, CART, PURCHASE) & col("price").isNotNull())
        .groupBy(top_category(), "event_type")
        .agg(count("*").alias("priced_rows"), quantile_cents.alias("cents"))
        .withColumns(
            {
                name: cents_to_decimal(col("cents")[i], 10)
                for i, name in enumerate(QUANTILES)
            }
        )
        .drop("cents")
    )


def heavy_keys_approx(events: DataFrame, share: float = 0.0015) -> DataFrame:
    """Find users, products and categories with an estimated event share of at least ``share``."""
    heavy_keys = heavy_hitters(events, {name: col(name) for name in KEY_COLUMNS}, share)
    return heavy_keys.dropna().toDF("key_column", "key_value", "estimated_events")
