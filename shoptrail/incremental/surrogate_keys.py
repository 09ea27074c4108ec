"""Stable surrogate keys for products and users. A key never changes once assigned."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    nvl2,
    pmod,
    row_number,
    xxhash64,
)

from shoptrail.incremental.deliveries import Delivery, last_delivery
from shoptrail.storage.journal import Journal
from shoptrail.storage.table import Table

# Number of hash buckets for new ids. Buckets are numbered independently and their keys interleave.
LANES = 4096


def key_map_table(path: str) -> Table:
    """Return the table that maps each dimension's natural ids to surrogate keys."""
    schema = (
        "dimension string, natural_id bigint, surrogate_key bigint, first_delivery int"
    )
    return Table(path, schema)


def assign_keys(
    events: DataFrame, delivery: Delivery, path: str, with_null_member: bool = False
) -> None:
    """Assign keys above each dimension's current maximum to ids first seen in ``delivery``.

    Keys are nearly dense and derived deterministically from the ids, so task retries are safe.
    If ``with_null_member`` is set, the null id gets key 0. Ids from any missed deliveries are
    assigned keys as part of this one.
    """
    spark = events.sparkSession
    table = key_map_table(path)
    journal = Journal.open(spark, table)
    last_applied = last_delivery(journal)
    if last_applied is not None and last_applied >= delivery.number:
        return
    is_consecutive = last_applied == delivery.number - 1
    incoming = (
        delivery.rows(events) if is_consecutive else delivery.received_so_far(events)
    )

    existing_keys = table.read_or_empty(spark)
    max_keys = existing_keys.groupBy("dimension").agg(
        F.max("surrogate_key").alias("highest")
    )
    bucket = pmod(xxhash64("natural_id"), lit(LANES))
    row_num = row_number().over(
        Window.partitionBy("dimension", bucket).orderBy("natural_id")
    )
    unpivot_expr = (
        "stack(2, 'product', product_id, 'user', user_id) AS (dimension, natural_id)"
    )
    key = nvl2("natural_id", coalesce("highest", lit(0)) + col("offset"), lit(0))
    new_keys = (
        incoming.selectExpr(unpivot_expr)
        .filter(isnotnull("natural_id") | lit(with_null_member))
        .distinct()
        .subtract(existing_keys.select("dimension", "natural_id"))
        .withColumn("offset", (row_num.cast("bigint") - 1) * LANES + bucket + 1)
        # Safe to broadcast: one row per dimension, so at most two rows.
        .join(broadcast(max_keys), "dimension", "left")
        .withColumn("surrogate_key", key)
        .withColumn("first_delivery", lit(delivery.number))
    )
    journal.append(delivery.change_id, new_keys)
