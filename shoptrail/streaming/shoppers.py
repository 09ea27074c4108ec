"""Streaming jobs that maintain one row per user or per user-product pair.

Each micro-batch appends only changed rows, so read these tables through this module's readers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.measures import CART, PURCHASE, REMOVE_FROM_CART, is_event
from shoptrail.gold import facts
from shoptrail.incremental.users import (
    activity_day_metrics,
    aggregate_mergeable_user_totals,
)
from shoptrail.operators.calendar import latest_day
from shoptrail.storage.changelog import Changelog
from shoptrail.streaming.run import Stream


def user_changelog(path: str) -> Changelog:
    """Return the user totals changelog. It omits recency, which changes daily for every user."""
    totals_ddl = ", ".join(
        f"{name} bigint" for name in (*facts.USER_TOTALS, "active_days")
    )
    return Changelog(
        path, f"user_id bigint, {totals_ddl}, last_event_date date", ["user_id"]
    )


def cart_changelog(path: str) -> Changelog:
    schema = (
        "user_id bigint, product_id bigint, carted_at timestamp, price decimal(10,2)"
    )
    return Changelog(path, schema, ["user_id", "product_id"])


def read_fact_user(spark: SparkSession, path: str) -> DataFrame:
    """Read the user fact table maintained by :func:`stream_fact_user`."""
    changelog = user_changelog(path)
    as_of = latest_day(changelog.table.read_or_empty(spark), "last_event_date")
    return facts.fact_user_from_totals(changelog.read(spark), as_of)


def read_open_carts(spark: SparkSession, path: str) -> DataFrame:
    """Read the open carts table maintained by :func:`stream_open_carts`."""
    return cart_changelog(path).read(spark)


def stream_fact_user(spark: SparkSession, stream: Stream, path: str) -> StreamingQuery:
    """Incrementally update each user's lifetime activity, spend and recency."""
    users_df = aggregate_mergeable_user_totals(
        stream.read(spark, "silver")
    ).withColumns(activity_day_metrics())
    return stream.for_each_update(
        users_df, user_changelog(path).writer(spark, is_deleted=lit(False))
    )


def stream_open_carts(spark: SparkSession, stream: Stream, path: str) -> StreamingQuery:
    """Track products added to a cart since the user last purchased or removed them.

    State holds the latest add-to-cart and the latest purchase or removal per user and product, so
    events may arrive out of order. If their timestamps tie, the cart is considered closed.
    """
    changelog = cart_changelog(path)
    cart_struct = struct(col("event_time").alias("carted_at"), "price")
    cart_state_df = (
        stream.read(spark, "silver")
        .filter(is_event(CART, PURCHASE, REMOVE_FROM_CART))
        .dropna(subset=[*changelog.keys, "event_time"])
        .groupBy(*changelog.keys)
        .agg(
            F.max(when(is_event(CART), cart_struct)).alias("cart"),
            F.max(when(~is_event(CART), col("event_time"))).alias("closed_at"),
        )
        .select(*changelog.keys, "cart.*", "closed_at")
    )
    is_closed = expr("carted_at IS NULL OR (carted_at <= closed_at) IS TRUE")
    return stream.for_each_update(
        cart_state_df, changelog.writer(spark, is_deleted=is_closed)
    )
