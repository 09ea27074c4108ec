"""View-to-cart-to-purchase conversion funnels by day, session, product and buyer."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    struct,
    try_divide,
    when,
)

from shoptrail.functions import dates
from shoptrail.functions.measures import (
    CART,
    FUNNEL_COUNTS,
    PURCHASE,
    VIEW,
    conversion_rate,
    is_event,
    cents_to_decimal_or_zero,
    sum_measures,
    totals,
)
from shoptrail.operators.skew import lookup_join
from shoptrail.storage.scratch import materialize

CART_ABANDONMENT_WINDOW = timedelta(hours=24)


def _event_time_if_type(event_type: str) -> Column:
    return when(is_event(event_type), col("event_time"))


def funnel_daily(events: DataFrame) -> DataFrame:
    """Compute daily view, cart and purchase counts and the conversion rates between them.

    Events are counted regardless of session or order, so a rate can exceed 1.
    """
    return (
        events.groupBy("event_date")
        .agg(*totals(*FUNNEL_COUNTS))
        .select(
            "*",
            try_divide("carts", "views").alias("view_to_cart"),
            try_divide("purchases", "carts").alias("cart_to_purchase"),
            conversion_rate(),
        )
    )


def session_funnel_ordered(events: DataFrame) -> DataFrame:
    """Count sessions reaching each funnel step in order, by start date. Timestamps may tie.

    Sessions are not sorted. A session converts if any cart event falls between its first view and
    last purchase. Checking the first and last cart events is enough unless they lie on opposite
    sides of that interval. Only those rare sessions are joined back to their cart events.
    """
    valid_events = events.dropna(subset=["user_session", "event_time"])
    in_interval = "{} BETWEEN first_view AND last_purchase".format
    is_ambiguous = expr(
        "first_cart < first_view AND first_view <= last_purchase AND last_purchase < last_cart"
    )
    ambiguous_key = when(
        is_ambiguous, struct("user_session", "first_view", "last_purchase")
    )
    funnel_counts = materialize(
        valid_events.groupBy("user_session")
        .agg(
            dates.utc_day(F.min("event_time")).alias("start_date"),
            F.min(_event_time_if_type(VIEW)).alias("first_view"),
            F.min(_event_time_if_type(CART)).alias("first_cart"),
            F.max(_event_time_if_type(CART)).alias("last_cart"),
            F.max(_event_time_if_type(PURCHASE)).alias("last_purchase"),
        )
        .groupBy("start_date", ambiguous_key.alias("open_case"))
        .agg(
            count("*").alias("sessions"),
            count("first_view").alias("viewed"),
            expr("count_if(last_cart >= first_view) AS carted"),
            expr(
                f"count_if({in_interval('first_cart')} OR {in_interval('last_cart')}) AS purchased"
            ),
        ),
        "sessions",
    )
    ambiguous_sessions = funnel_counts.filter("open_case IS NOT NULL").select(
        "start_date", "open_case.*"
    )
    carts = valid_events.filter(is_event(CART)).select("user_session", "event_time")
    resolved_counts = (
        lookup_join(carts, ambiguous_sessions, ["user_session"])
        .filter(in_interval("event_time"))
        .groupBy("start_date")
        .agg(count_distinct("user_session").alias("purchased"))
    )
    return (
        funnel_counts.unionByName(resolved_counts, allowMissingColumns=True)
        .groupBy("start_date")
        .agg(*sum_measures("sessions", "viewed", "carted", "purchased"))
    )


def product_funnel(events: DataFrame) -> DataFrame:
    """Count sessions that viewed, also carted, and also purchased each product, in any order."""
    steps = (VIEW, CART, PURCHASE)
    return (
        events.filter(is_event(*steps))
        .dropna(subset=["product_id", "user_session"])
        .groupBy("product_id", "user_session")
        .agg(*[bool_or(is_event(step)).alias(f"has_{step}") for step in steps])
        .groupBy("product_id")
        .agg(
            expr("count_if(has_view) AS viewed"),
            expr("count_if(has_view AND has_cart) AS carted"),
            expr("count_if(has_view AND has_cart AND has_purchase) AS purchased"),
            expr(
                "count_if(has_purchase AND NOT (has_view AND has_cart)) AS purchased_otherwise"
            ),
        )
        .select(
            "*",
            try_divide("carted", "viewed").alias("cart_rate"),
            try_divide("purchased", "carted").alias("purchase_rate"),
        )
    )


def cart_abandonment(
    events: DataFrame, horizon: timedelta = CART_ABANDONMENT_WINDOW
) -> DataFrame:
    """Aggregate daily cart additions that the same user did not purchase within ``horizon``.

    Time is bucketed by ``horizon``. Each cart event is checked against the last purchase in its
    bucket and the first in the next, so it joins to at most one row however often the user buys.
    """
    key_columns = ["user_id", "product_id"]
    bucketed_events = events.dropna(subset=[*key_columns, "event_time"]).withColumn(
        "slot", dates.time_bucket("event_time", horizon)
    )
    carts = (
        bucketed_events.filter(is_event(CART))
        .groupBy(*key_columns, "slot", "event_time")
        .agg(*totals("carts", "price_cents"))
    )
    purchases = (
        bucketed_events.filter(is_event(PURCHASE))
        .withColumn("ahead", explode(array(lit(0), lit(1))))
        .groupBy(*key_columns, (col("slot") - col("ahead")).alias("slot"))
        .agg(
            expr("max(event_time) FILTER (WHERE ahead = 0) AS last_in_slot"),
            expr("min(event_time) FILTER (WHERE ahead = 1) AS first_in_next"),
        )
    )
    is_converted = (col("last_in_slot") >= col("event_time")) | (
        dates.micros_between("event_time", "first_in_next") <= dates.to_micros(horizon)
    )

    def sum_abandoned(measure: str) -> Column:
        return F.sum(when(is_converted, 0).otherwise(col(measure)))

    return (
        carts.join(purchases, [*key_columns, "slot"], "left")
        .groupBy(dates.utc_day("event_time").alias("cart_date"))
        .agg(
            F.sum("carts").alias("carts"),
            sum_abandoned("carts").alias("abandoned"),
            cents_to_decimal_or_zero(sum_abandoned("price_cents")).alias(
                "abandoned_value"
            ),
        )
        .withColumn("abandonment_rate", col("abandoned") / col("carts"))
    )


def time_to_purchase(events: DataFrame) -> DataFrame:
    """Compute time from first view to first purchase, and prior views, per buyer and product."""
    key_columns = ["user_id", "product_id"]
    valid_events = events.dropna(subset=[*key_columns, "event_time"])
    first_purchases = materialize(
        valid_events.filter(is_event(PURCHASE))
        .groupBy(*key_columns)
        .agg(F.min("event_time").alias("purchased_at")),
        "purchases",
    )
    views = valid_events.filter(is_event(VIEW)).select(
        *key_columns, "event_time", "user_session"
    )
    prior_view_stats = (
        lookup_join(views, first_purchases, key_columns)
        .filter("event_time <= purchased_at")
        .groupBy(*key_columns)
        .agg(
            F.min("event_time").alias("first_viewed_at"),
            count("*").alias("prior_views"),
            count_distinct("user_session").alias("prior_sessions"),
        )
    )
    return first_purchases.join(prior_view_stats, key_columns, "left").select(
        *key_columns,
        "purchased_at",
        "first_viewed_at",
        dates.seconds_between("first_viewed_at", "purchased_at").alias(
            "seconds_to_purchase"
        ),
        *[
            coalesce(name, lit(0)).alias(name)
            for name in ("prior_views", "prior_sessions")
        ],
    )
