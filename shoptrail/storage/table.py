"""A Parquet table with a declared schema and file layout."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.functions import col, desc_nulls_last, lit
from pyspark.sql.types import StructType

from shoptrail.concurrency import run_concurrently
from shoptrail.session import cluster_cores
from shoptrail.storage.files import HadoopFiles

# A date or bucket as it appears in the directory name. Python dates cannot cover Spark's range.
PartitionValue = str | None

# The directory name Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """The location, schema and file layout of a Parquet table.

    Attributes:
        path: Root directory of the table.
        schema: DDL schema string, including the partition column.
        partition_by: Partition column, either a date or a hash bucket.
        tiny_partitions: Whether partitions hold only a few rows, regardless of event volume.
        max_files: Maximum file count for an unpartitioned table. Defaults to one file per task.
        sort_by_falling: Columns to sort by in descending order, nulls last.
    """

    path: str
    schema: str
    partition_by: str | None = None
    tiny_partitions: bool = False
    max_files: int | None = None
    sort_by_falling: tuple[str, ...] = ()

    @property
    def struct(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table with its declared column order and types."""
        return self._scan(spark.read, self.path)

    def read_or_empty(self, spark: SparkSession) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table does not exist."""
        exists = HadoopFiles(spark, self.path).exists(self.path)
        return self.read(spark) if exists else self._no_rows(spark)

    def read_partitions(
        self, spark: SparkSession, values: Collection[PartitionValue]
    ) -> DataFrame:
        """Read the given partitions, if they exist, without listing any others."""
        partition_dirs = self.partition_folders(spark, values)
        if not partition_dirs:
            return self._no_rows(spark)
        return self._scan(spark.read.option("basePath", self.path), *partition_dirs)

    def partition_folders(
        self, spark: SparkSession, values: Iterable[PartitionValue]
    ) -> list[str]:
        """Return the existing directories for the given partition values."""
        fs = HadoopFiles(spark, self.path)
        names = (NULL_PARTITION if value is None else value for value in values)
        partition_dirs = (f"{self.path}/{self.partition_by}={name}" for name in names)
        return sorted(filter(fs.exists, partition_dirs))

    def stored_partitions(self, spark: SparkSession) -> set[PartitionValue]:
        """Return the values of all existing partition directories."""
        partition_dirs = HadoopFiles(spark, self.path).matching_folders(
            f"{self.path}/{self.partition_by}=*"
        )
        names = (path.rpartition("=")[2] for path in partition_dirs)
        return {None if name == NULL_PARTITION else name for name in names}

    def overwrite(self, df: DataFrame) -> "Table":
        """Overwrite the entire table."""
        self.writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).save()
        return self

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without modifying existing files."""
        self.writer(df).mode("append").save()

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        if not self.partition_by:
            raise ValueError(f"{self.path} is not partitioned")
        self.writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save()

    def empty(self, spark: SparkSession) -> None:
        """Truncate the table, leaving no data files."""
        self._write_nothing(spark, [self.path])

    def empty_partitions(
        self, spark: SparkSession, values: Iterable[PartitionValue]
    ) -> None:
        """Truncate the given partitions, skipping any that do not exist."""
        self._write_nothing(spark, self.partition_folders(spark, values))

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for ``df`` configured with the table's path, schema and layout."""
        writer = self.arrange(df.select(*self.struct.names).to(self.struct)).write
        writer = writer.format("parquet").option("path", self.path)
        return writer.partitionBy(self.partition_by) if self.partition_by else writer

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` across write tasks to match the table's file layout."""
        cores = cluster_cores(df.sparkSession)
        if self.tiny_partitions:
            # Opening files dominates the cost, so use all cores regardless of data volume.
            return df.repartition(cores, self.partition_by)
        if self.partition_by:
            # Write one file per small partition and split skewed partitions across tasks.
            return df.hint("rebalance", self.partition_by)
        if self.sort_by_falling:
            sort_order = [desc_nulls_last(name) for name in self.sort_by_falling]
            num_partitions_arg = [self.max_files] if self.max_files else []
            return df.repartitionByRange(
                *num_partitions_arg, *sort_order
            ).sortWithinPartitions(*sort_order)
        if self.max_files and self.max_files < cores:
            # Add a shuffle so that coalesce does not reduce the upstream stage's parallelism.
            df = df.hint("rebalance")
        return df.coalesce(self.max_files) if self.max_files else df

    def _scan(self, reader: DataFrameReader, *paths: str) -> DataFrame:
        schema = self.struct
        return reader.schema(schema).parquet(*paths).select(*schema.names)

    def _write_nothing(self, spark: SparkSession, paths: list[str]) -> None:
        # Unlike an unpartitioned write, a partitioned write of zero rows creates no data files.
        empty_df = spark.sql("SELECT 0 AS value, 0 AS part WHERE false")

        def truncate(path: str) -> None:
            writer = empty_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            )
            writer.partitionBy("part").parquet(path)

        run_concurrently(spark, [partial(truncate, path) for path in paths])

    def _no_rows(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([], self.schema).filter(lit(False))


def overwrite_folder(df: DataFrame, path: str) -> Table:
    """Overwrite ``path`` with ``df``, using its own schema and no declared layout."""
    return Table(path, df.schema.toNullable().toDDL()).overwrite(df)


def partition_values(df: DataFrame, column: str) -> set[PartitionValue]:
    """Collect the distinct values of a partition column, at most one per date or bucket."""
    values_df = df.select(column).distinct().select(col(column).cast("string"))
    return {value for (value,) in values_df.collect()}


def null_safe_isin(column: str, values: Collection[PartitionValue]) -> Column:
    """Return an ``isin`` predicate that also matches nulls if ``values`` contains None."""
    in_values = col(column).isin([value for value in values if value is not None])
    return in_values | col(column).isNull() if None in values else in_values
