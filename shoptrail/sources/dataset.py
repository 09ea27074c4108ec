"""Readers for a dataset: a directory of a shop's input tables, each named ``<name>.parquet``.

The ``queries`` module of each package runs that package's jobs on a dataset. The dataset is
read-only; job output goes to the session's scratch directory.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shoptrail import schemas
from shoptrail.lake import Lake
from shoptrail.storage.scratch import scratch_path


def silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's typed events."""
    return spark.read.schema(schemas.SILVER).parquet(
        f"{data_dir}/silver_events.parquet"
    )


def bronze_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's raw events."""
    return spark.read.schema(schemas.BRONZE).parquet(
        f"{data_dir}/bronze_events.parquet"
    )


def event_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's zip archives, one per row."""
    schema = "archive_key string, zip_bytes binary"
    return spark.read.schema(schema).parquet(f"{data_dir}/event_archives.parquet")


def register_input_table(df: DataFrame) -> str:
    """Register ``df`` as a temp view and return its name, for jobs that take a table name."""
    view_name = f"shoptrail_input_{uuid4().hex}"
    df.createTempView(view_name)
    return view_name


def scratch_lake(spark: SparkSession) -> Lake:
    """Return an empty lake in the scratch directory, with a unique database name."""
    return Lake(scratch_path(spark, "lake"), database=f"shoptrail_{uuid4().hex}")
