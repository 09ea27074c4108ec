"""Row counts of a lake's published tables, read through the catalog."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from shoptrail.lake import Lake


def published_row_counts(
    spark: SparkSession, lake: Lake, table_names: Iterable[str]
) -> DataFrame:
    """Count the rows per table and partition, reading each table by its catalog name.

    ``partition_value`` is ``undated`` for the null partition, and ``all`` for unpartitioned tables.
    """
    counts = []
    for name in table_names:
        df = lake.read_published(spark, name)
        partition_col = lake.table(name).partition_by
        value = (
            expr(f"coalesce(string({partition_col}), 'undated')")
            if partition_col
            else lit("all")
        )
        counts.append(
            df.groupBy([partition_col] if partition_col else [])
            .agg(count("*").alias("row_count"))
            .select(
                lit(name).alias("table_name"),
                value.alias("partition_value"),
                "row_count",
            )
        )
    return reduce(DataFrame.union, counts)
