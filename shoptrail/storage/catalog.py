"""Register Parquet directories as external tables in the session catalog."""

from pyspark.sql import SparkSession

from shoptrail.storage.files import HadoopFiles
from shoptrail.storage.table import Table


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create a database if it does not exist."""
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database) LOCATION :location",
        args={
            "database": database,
            "location": HadoopFiles(spark, location).absolute(location),
        },
    )


def publish(spark: SparkSession, name: str, table: Table) -> None:
    """Register ``table`` in the catalog as ``name`` and sync its current partitions.

    The table is external, so the catalog never owns the files. Republishing only syncs partitions,
    unless the location or schema has changed, in which case the catalog entry is recreated.
    """
    fs = HadoopFiles(spark, table.path)
    if not fs.exists(table.path):
        raise FileNotFoundError(
            f"cannot publish {name}: {table.path} has not been written"
        )
    location = fs.absolute(table.path)
    partition_clause = (
        f"PARTITIONED BY ({table.partition_by})" if table.partition_by else ""
    )
    definition = f"({table.schema}) USING parquet {partition_clause}"
    signature = f"{definition} at {location}"
    if (
        spark.catalog.tableExists(name)
        and _read_table_signature(spark, name) != signature
    ):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is not an external table; replacing it could delete data"
            )
        spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) {definition} LOCATION :location"
        " TBLPROPERTIES ('shoptrail.signature' = :signature)",
        args={"name": name, "location": location, "signature": signature},
    )
    if table.partition_by:
        spark.sql(
            "MSCK REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", args={"name": name}
        )
    spark.catalog.refreshTable(name)


def _read_table_signature(spark: SparkSession, name: str) -> str:
    """Read the schema and location signature that :func:`publish` stored as a table property."""
    query = "SHOW TBLPROPERTIES IDENTIFIER(:name) ('shoptrail.signature')"
    property_row = spark.sql(query, args={"name": name}).first()
    return property_row["value"] if property_row else ""
