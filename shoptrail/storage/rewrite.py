"""Crash-safe overwrites of a table with rows derived from that same table.

The new files are first written to a sibling staging directory. The table is then overwritten,
which also clears its journal and any orphan files left by interrupted jobs.
"""

import dataclasses

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources.listing import is_hidden
from shoptrail.storage.files import HadoopFiles
from shoptrail.storage.table import Table


def rewrite(table: Table, df: DataFrame) -> None:
    """Overwrite ``table`` with ``df``. Call :func:`finish_rewrite` before reading it for ``df``."""
    staging = _staging_table(table).overwrite(df)
    HadoopFiles(df.sparkSession, staging.path).create_text(
        f"{staging.path}/_emptying", ""
    )
    finish_rewrite(df.sparkSession, table)


def finish_rewrite(spark: SparkSession, table: Table) -> None:
    """Complete a pending rewrite, if one has been fully staged."""
    fs = HadoopFiles(spark, table.path)
    staging_dir = _staging_table(table).path
    if fs.exists(f"{staging_dir}/_emptying"):
        table.empty(spark)
        fs.move(f"{staging_dir}/_emptying", f"{staging_dir}/_moving")
    if fs.exists(f"{staging_dir}/_moving"):
        fs.move_parquet_files(staging_dir, table.path)
        fs.move(f"{staging_dir}/_moving", f"{staging_dir}/_done")


def has_orphan_files(spark: SparkSession, table: Table) -> bool:
    """Return whether interrupted jobs left hidden or staged data files that readers ignore."""
    fs = HadoopFiles(spark, table.path)
    staging_dir = _staging_table(table).path
    if fs.exists(staging_dir) and any(fs.walk(staging_dir, ".parquet")):
        return True
    return any(is_hidden(name) for name, _ in fs.walk(table.path, ".parquet"))


def _staging_table(table: Table) -> Table:
    return dataclasses.replace(table, path=f"{table.path}_draft")
