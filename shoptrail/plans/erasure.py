"""User erasure across every layer of a lake, for compliance with data protection law.

The users' rows are deleted from event tables, and aggregate tables are rebuilt from the remaining
rows. Copies outside the lake are not affected: uploaded archives, models, and streaming output
and checkpoints.
"""

from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import LongType

from shoptrail.concurrency import run_concurrently
from shoptrail.features.store import Study, build_labelled_features
from shoptrail.functions.parsing import parse
from shoptrail.gold.star import (
    BUILDERS,
    STAR_TABLES,
    FileLimits,
    build_star,
    build_tables,
)
from shoptrail.incremental.keyed_star import key_map, rebuild_keyed_star
from shoptrail.incremental.surrogate_keys import key_map_table
from shoptrail.incremental.users import user_ledger
from shoptrail.lake import TABLE_NAMES, Lake
from shoptrail.storage.files import HadoopFiles
from shoptrail.storage.journal import Journal
from shoptrail.storage.rewrite import finish_rewrite, has_orphan_files, rewrite
from shoptrail.storage.scratch import materialized
from shoptrail.storage.table import Table, partition_values

# Each row of these tables belongs to one user. They are filtered rather than rebuilt.
_FILTERED_TABLES = (
    "bronze",
    "silver",
    "spend_features",
    "scoring_features",
    "feature_snapshots",
)


def erase_users(
    users: DataFrame,
    lake: Lake,
    study: Study = Study(),
    file_limits: FileLimits | None = None,
) -> None:
    """Erase every user in the ``user_id`` column of ``users``, which may be of any size.

    Rows with a null or unparseable user id are kept. Afterwards no file of the lake's tables
    contains an erased row, including orphan files from interrupted jobs. If interrupted, rerun
    this before any other job writes to the lake.
    """
    spark = users.sparkSession
    user_ids = (
        users.select(col("user_id").cast("bigint").alias("erased_id"))
        .dropna()
        .distinct()
    )
    # Materialize so that Spark broadcasts the list only if it is small, and so that it can come
    # from a table that is about to be modified.
    with materialized(user_ids, "erased") as erased:
        key_maps = key_map_table(lake.path("surrogate_keys")), key_map(
            lake.path("keyed_star")
        )
        tables = [*map(lake.table, _FILTERED_TABLES), user_ledger(lake), *key_maps]
        run_concurrently(
            spark, [partial(_delete_rows, table, erased) for table in tables]
        )

    events = lake.table("silver").read(spark)
    extra_tables = [
        name for name in BUILDERS if name not in STAR_TABLES and lake.has(spark, name)
    ]
    rebuilds = [
        partial(build_star, spark, lake.path("silver"), lake, file_limits),
        partial(build_labelled_features, events, lake, study),
        partial(build_tables, extra_tables, events, lake, file_limits),
    ]
    if lake.has(spark, "keyed_star"):
        rebuilds.append(partial(rebuild_keyed_star, events, lake.path("keyed_star")))
    run_concurrently(spark, rebuilds)
    lake.publish(spark, [name for name in TABLE_NAMES if lake.has(spark, name)])


def _delete_rows(table: Table, erased: DataFrame) -> None:
    """Delete the erased users' rows, rewriting only the affected partitions where possible."""
    spark = erased.sparkSession
    finish_rewrite(spark, table)
    if not HadoopFiles(spark, table.path).exists(table.path):
        return
    journal = Journal.open(spark, table)
    existing = table.read(spark)
    is_erased = _user_id_column(existing) == col("erased_id")
    matched = existing.join(erased, is_erased, "left_semi")

    if has_orphan_files(spark, table) or not (table.partition_by or matched.isEmpty()):
        rewrite(table, existing.join(erased, is_erased, "left_anti"))
    elif table.partition_by and (
        partitions := partition_values(matched, table.partition_by)
    ):
        remaining = table.read_partitions(spark, partitions).join(
            erased, is_erased, "left_anti"
        )
        journal.replace(f"erasure-{uuid4().hex}", remaining, also_empty=partitions)


def _user_id_column(df: DataFrame) -> Column:
    """Return the user id expression for a key map, raw events, or any typed table."""
    if "natural_id" in df.columns:
        return when(col("dimension") == "user", col("natural_id"))
    is_raw = dict(df.dtypes)["user_id"] == "string"
    return parse(col("user_id"), LongType()) if is_raw else col("user_id")
