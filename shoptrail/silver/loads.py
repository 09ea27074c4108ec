"""Deduplication, incremental merges and partition backfills for the silver table."""

from collections.abc import Collection, Sequence
from functools import reduce
from itertools import groupby
from operator import or_
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, timestamp_seconds

from shoptrail import schemas
from shoptrail.functions.dates import SECONDS_PER_DAY, Period
from shoptrail.lake import table_at_path
from shoptrail.operators.bloom import bloom_filter_rows
from shoptrail.schemas import EVENT_COLUMNS
from shoptrail.silver.conversion import to_silver
from shoptrail.storage.journal import Journal
from shoptrail.storage.scratch import materialized
from shoptrail.storage.table import Table, null_safe_isin


def deduplicate(events: DataFrame) -> DataFrame:
    """Return one row per event, with its earliest ``ingestion_date`` and number of ``copies``."""
    return events.groupBy(*EVENT_COLUMNS, "event_date").agg(
        F.min("ingestion_date").alias("ingestion_date"), count("*").alias("copies")
    )


def write_deduplicated(events: DataFrame, path: str) -> Table:
    """Overwrite ``path`` with the deduplicated events, partitioned by day."""
    table = Table(path, f"{schemas.SILVER}, copies bigint", "event_date")
    return table.overwrite(deduplicate(events))


def find_new_events(
    incoming: DataFrame, existing: DataFrame, identity: Sequence[str]
) -> DataFrame:
    """Return the deduplicated ``incoming`` events that are not in ``existing``.

    Rows are matched null-safely on the ``identity`` key columns; non-key columns take their
    minimum value. A Bloom filter narrows ``existing`` to candidates before the exact comparison.
    Matching uses an aggregation rather than a join, so duplicates are combined before the shuffle.
    """
    candidates = bloom_filter_rows(
        existing.select(*incoming.columns), incoming, identity
    )
    combined = incoming.withColumn("_stored", lit(False)).unionByName(
        candidates.withColumn("_stored", lit(True))
    )
    non_key_aggs = [
        F.min(name).alias(name) for name in incoming.columns if name not in identity
    ]
    events = combined.groupBy(*identity).agg(
        bool_or("_stored").alias("_stored"), *non_key_aggs
    )
    return events.filter("NOT _stored").drop("_stored")


def merge_delivery(delivery: DataFrame, silver_path: str) -> Table:
    """Append the events in a bronze delivery that are not already in silver.

    The merge is append-only and idempotent: rerunning after a failure adds only missing events.
    """
    spark = delivery.sparkSession
    silver = table_at_path("silver", silver_path)
    Journal.open(spark, silver)
    with materialized(to_silver(delivery), "delivery") as incoming:
        existing = _filter_to_arrival_days(silver.read_or_empty(spark), incoming)
        silver.append(find_new_events(incoming, existing, EVENT_COLUMNS))
    return silver


def _filter_to_arrival_days(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Filter ``existing`` to the incoming event dates, including rows in the wrong partition.

    ``event_date`` is not part of the deduplication key, so a mispartitioned row still counts as a
    match. Parquet statistics let the search for those rows skip correctly partitioned data.
    """
    event_dates = incoming.select("event_date").distinct()
    epoch_days = dict(
        event_dates.selectExpr("string(event_date)", "unix_date(event_date)").collect()
    )
    partition_filter = null_safe_isin("event_date", epoch_days.keys())
    mispartitioned = existing.filter(~partition_filter.eqNullSafe(True)).filter(
        _event_time_in_days(epoch_days.values())
    )
    return existing.filter(partition_filter).union(mispartitioned)


def _event_time_in_days(epoch_days: Collection[int | None]) -> Column:
    """Build an ``event_time`` filter for ``epoch_days``, merging consecutive days into ranges."""
    event_time = col("event_time")
    predicates = [event_time.isNull() if None in epoch_days else lit(False)]
    indexed_days = enumerate(sorted(day for day in epoch_days if day is not None))
    for _, group in groupby(indexed_days, key=lambda pair: pair[1] - pair[0]):
        consecutive_days = [day for _, day in group]
        start = timestamp_seconds(lit(consecutive_days[0] * SECONDS_PER_DAY))
        end = timestamp_seconds(lit((consecutive_days[-1] + 1) * SECONDS_PER_DAY))
        predicates.append((event_time >= start) & (event_time < end))
    return reduce(or_, predicates)


def backfill_days(bronze: DataFrame, silver_path: str, period: Period) -> Table:
    """Rebuild the silver partitions in ``period`` from bronze, clearing days with no source rows.

    Bronze is scanned once, and the old partitions stay in place until the new ones are written.
    """
    silver = table_at_path("silver", silver_path)
    days = {str(day) for day in period.days}
    # Use an IN filter: a range filter would parse each raw timestamp once per bound.
    backfill_df = to_silver(bronze).filter(null_safe_isin("event_date", days))
    journal = Journal.open(bronze.sparkSession, silver)
    journal.replace(f"backfill-{uuid4().hex}", backfill_df, also_empty=days)
    return silver
