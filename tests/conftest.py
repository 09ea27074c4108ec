import logging
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from shoptrail.session import build_session
from shoptrail.storage.scratch import release_scratch
from tests import odd_rows
from tests.support import BRONZE_SCHEMA, SILVER_SCHEMA, dataset_path


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a non-UTC Spark session to expose any dependence on the session time zone."""
    session = build_session(
        "shoptrail tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "3g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    logging.getLogger("py4j").setLevel(logging.WARNING)
    yield session
    release_scratch()
    session.stop()


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(set_conf: Callable[[str, str], None]) -> None:
    """Mimic large-table plans by disabling automatic broadcast joins and partition coalescing."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="session")
def datasets(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the directories of the sample ("given"), edge-case ("odd") and empty datasets."""
    dataset_dirs = {"given": dataset_path("sf0.001")}
    dataset_rows = {
        "odd": (odd_rows.silver_rows(), odd_rows.bronze_rows()),
        "empty": ([], []),
    }
    for name, (silver, bronze) in dataset_rows.items():
        path = tmp_path_factory.mktemp(name)
        pq.write_table(
            pa.Table.from_pylist(silver, SILVER_SCHEMA), path / "silver_events.parquet"
        )
        pq.write_table(
            pa.Table.from_pylist(bronze, BRONZE_SCHEMA), path / "bronze_events.parquet"
        )
        dataset_dirs[name] = str(path)
    return dataset_dirs
