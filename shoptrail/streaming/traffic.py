"""Streaming jobs that maintain daily and hourly metrics."""

import dataclasses
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, current_timestamp, desc, expr, struct
from pyspark.sql.streaming import StreamingQuery

from shoptrail import schemas
from shoptrail.functions import dates
from shoptrail.functions.measures import VIEW, is_event, totals
from shoptrail.gold import facts
from shoptrail.lake import table_at_path
from shoptrail.operators.ranking import top_per_group
from shoptrail.storage.journal import (
    append_once,
    merge_once,
    replace_by_key,
    upsert_once,
)
from shoptrail.storage.table import Table
from shoptrail.streaming.run import QueryGroup, Stream

ALLOWED_LATENESS = timedelta(hours=72)

# Maps each exact distinct count in the daily KPIs to its source column.
_DISTINCT_COUNT_COLUMNS = {"unique_users": "user_id", "total_sessions": "user_session"}
_TRENDING_SCHEMA = (
    "hour_start timestamp, place int, product_id bigint, views bigint, event_date date"
)


def live_kpi_table(path: str) -> Table:
    """Return the daily KPI table, partitioned by date."""
    return Table(path, schemas.DAILY_KPI, "date_key", tiny_partitions=True)


def trending_table(path: str) -> Table:
    """Return the table of most viewed products per hour, partitioned by date."""
    return Table(path, _TRENDING_SCHEMA, "event_date", tiny_partitions=True)


def stream_hourly_traffic(
    spark: SparkSession, stream: Stream, path: str
) -> StreamingQuery:
    """Upsert counts into the hourly traffic fact table. State holds 24 rows per day."""
    hourly_df = facts.fact_hourly_traffic(stream.read(spark, "silver"))
    upsert = partial(
        upsert_once,
        table_at_path("fact_hourly_traffic", path),
        keys=["date_key", "hour"],
    )
    return stream.for_each_update(hourly_df, upsert)


def stream_daily_kpi(spark: SparkSession, stream: Stream, path: str) -> StreamingQuery:
    """Incrementally update the daily KPIs, with exact distinct counts of users and sessions.

    State has an entry per date, (date, user) and (date, session), holding the timestamps of the
    first and last micro-batch containing that key. Equal timestamps mean the user or session is
    new in this batch, so the stored count for that date is incremented.
    """
    grouping_sets = [
        ["event_date"],
        *(["event_date", column] for column in _DISTINCT_COUNT_COLUMNS.values()),
    ]
    aggregated_df = (
        stream.read(spark, "silver")
        .withColumn("batch_time", current_timestamp())
        .groupingSets(grouping_sets, "event_date", *_DISTINCT_COUNT_COLUMNS.values())
        .agg(
            *totals(*facts.KPI_TOTALS),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            expr("grouping(user_id) = 1 AND grouping(user_session) = 1").alias(
                "is_day"
            ),
        )
    )

    def merge_distinct_counts(
        existing_df: DataFrame, updates_df: DataFrame
    ) -> DataFrame:
        prior_counts_df = existing_df.select(
            col("date_key").alias("day"),
            struct(*_DISTINCT_COUNT_COLUMNS).alias("known"),
        )
        joined_df = updates_df.join(prior_counts_df, expr("date_key <=> day"), "left")
        return joined_df.withColumns(
            {n: expr(f"{n} + coalesce(known.{n}, 0)") for n in _DISTINCT_COUNT_COLUMNS}
        )

    def update_kpis(change_id: str, updates_df: DataFrame) -> None:
        total_exprs = [
            f"max({name}) FILTER (WHERE is_day) AS {name}" for name in facts.KPI_TOTALS
        ]
        increment_exprs = [
            f"count({c}) FILTER (WHERE is_new) AS {name}"
            for name, c in _DISTINCT_COUNT_COLUMNS.items()
        ]
        daily_df = updates_df.groupBy("event_date").agg(
            *map(expr, total_exprs + increment_exprs)
        )
        merge_once(
            live_kpi_table(path),
            change_id,
            facts.daily_kpi_from_totals(daily_df),
            merge_distinct_counts,
        )

    return stream.for_each_update(aggregated_df, update_kpis)


def stream_trending_products(
    spark: SparkSession,
    stream: Stream,
    path: str,
    too_late_path: str | None = None,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
    count: int = 5,
) -> QueryGroup:
    """Maintain the top ``count`` products by views for each hour.

    View counts only increase, so each micro-batch reranks just the existing top products and
    those it updated. Other products are not reconsidered, so ``count`` must not be increased later.

    Views ingested more than ``allowed_lateness`` after their event time go to ``too_late_path``,
    which defaults to a sibling directory of the table. Lateness uses each row's event and
    ingestion times rather than a watermark, so the result does not depend on batch boundaries.
    """
    views_df = stream.read(spark, "silver").filter(is_event(VIEW))
    views_df = views_df.dropna(subset=["product_id", "event_time"])
    is_too_late = dates.micros_between(
        "event_time", "ingestion_date"
    ) > dates.to_micros(allowed_lateness)
    hourly_views_df = (
        views_df.filter(~is_too_late)
        .groupBy(dates.hour_start("event_time").alias("hour_start"), "product_id")
        .agg(F.count("*").alias("views"))
        .withColumn("event_date", dates.utc_day("hour_start"))
    )

    def rerank_products(top_products_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        candidates_df = replace_by_key(
            top_products_df.drop("place"), updates_df, ["hour_start", "product_id"]
        )
        sort_order = [desc("views"), asc("product_id")]
        return top_per_group(candidates_df, ["hour_start"], sort_order, count)

    late_events_table = Table(
        too_late_path or f"{path.rstrip('/')}_too_late", schemas.SILVER
    )
    late_stream = dataclasses.replace(
        stream, checkpoint=f"{stream.checkpoint}/too_late"
    )
    return QueryGroup(
        stream.for_each_update(
            hourly_views_df,
            partial(merge_once, trending_table(path), merge=rerank_products),
        ),
        late_stream.for_each_batch(
            views_df.filter(is_too_late), partial(append_once, late_events_table)
        ),
    )
