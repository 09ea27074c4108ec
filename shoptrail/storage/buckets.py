"""Hash bucketing, used to partition tables that are updated by key rather than by day."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from shoptrail.session import shuffle_partitions
from shoptrail.storage.files import HadoopFiles
from shoptrail.storage.table import Table

BUCKET = "bucket"


def bucket_id(spark: SparkSession, table: Table, *keys: str) -> Column:
    """Compute a row's bucket in ``table`` by hashing its key columns.

    A new table gets one bucket per shuffle partition. The bucket count is persisted in a sidecar
    file that survives overwrites, because changing the count would break key lookups.
    """
    fs = HadoopFiles(spark, table.path)
    sidecar_path = f"{table.path}_buckets"
    if not fs.exists(sidecar_path):
        fs.create_text(sidecar_path, str(shuffle_partitions(spark)))
    return pmod(xxhash64(*keys), lit(int(fs.read_text(sidecar_path)))).cast("int")
