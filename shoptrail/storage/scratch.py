"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import contextlib
import functools
import tempfile
import threading
from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shoptrail.session import is_single_machine
from shoptrail.storage.files import HadoopFiles

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_workspaces: dict[str, tuple[HadoopFiles, str]] = {}
_workspaces_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_machine(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _local_folder().name


@functools.cache
def _local_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="shoptrail-", ignore_cleanup_errors=True)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this process's workspace under the shared directory."""
    shared_dir = shared_folder(spark)
    with _workspaces_lock:
        if shared_dir not in _workspaces:
            fs = HadoopFiles(spark, shared_dir)
            _workspaces[shared_dir] = fs, fs.make_own_folder(shared_dir, "shoptrail")
        _, workspace = _workspaces[shared_dir]
    return f"{workspace}/{label}-{uuid4().hex}"


def release_scratch() -> None:
    """Delete this process's scratch directories, invalidating DataFrames that read from them."""
    with _workspaces_lock:
        while _workspaces:
            _, (fs, _) = _workspaces.popitem()
            fs.remove_own_folders()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics, so it broadcasts the result only if it is actually small.
    """
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextlib.contextmanager
def materialized(
    rows: DataFrame, label: str, reader: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up on exit and optionally read in another session."""
    spark = reader or rows.sparkSession
    fs = HadoopFiles(spark, shared_folder(spark))
    path = fs.make_own_folder(shared_folder(spark), f"shoptrail-{label}")
    try:
        rows.write.mode("append").parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        fs.remove_own_folders()


class IterationCheckpointer:
    """Checkpoints an iterative computation in which each state derives from the previous one."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._folder = scratch_path(spark, label)
        self._latest = HadoopFiles(spark, self._folder)

    def advance(self, rows: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but delete the previous checkpoint to limit storage use."""
        fs = HadoopFiles(self._spark, self._folder)
        path = fs.make_own_folder(self._folder, "state")
        rows.write.mode("append").parquet(path)
        self._latest.remove_own_folders()
        self._latest = fs
        return self._spark.read.schema(rows.schema).parquet(path)


@contextlib.contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
