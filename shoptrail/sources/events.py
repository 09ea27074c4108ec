"""Read bronze and silver events from either a table name or a Parquet path."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.lake import table_at_path


def read_bronze(spark: SparkSession, source: str) -> DataFrame:
    """Read raw events from a named table, or from a path if ``source`` contains a slash."""
    return _read(spark, "bronze", source)


def read_silver(spark: SparkSession, source: str) -> DataFrame:
    """Read typed events from a named table, or from a path if ``source`` contains a slash."""
    return _read(spark, "silver", source)


def _read(spark: SparkSession, layer: str, source: str) -> DataFrame:
    return (
        table_at_path(layer, source).read(spark)
        if "/" in source
        else spark.table(source)
    )
