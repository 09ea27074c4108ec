"""Entry points for running the archive jobs on a dataset."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.bronze.from_archives import ingest_archives, build_archive_inventory
from shoptrail.sources.dataset import event_archives
from shoptrail.storage.scratch import scratch_path


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of each uploaded archive and whether ingestion would accept them."""
    return build_archive_inventory(event_archives(spark, data_dir))


def archive_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploaded archives and return the resulting bronze table."""
    bronze = ingest_archives(
        event_archives(spark, data_dir), scratch_path(spark, "bronze")
    )
    return bronze.read(spark)
