"""The end-to-end workflow, from zip archives to the star schema and both feature tables.

A finished job writes a completion marker (``.seal``) to each of its output directories.
Overwriting a directory deletes its marker first, so a partially written table never has one. A
marker also records the id of its input's marker, so rerunning a job invalidates downstream jobs.
"""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shoptrail.bronze.from_archives import ingest_archives
from shoptrail.concurrency import run_concurrently
from shoptrail.features.store import (
    Study,
    build_churn_features,
    build_propensity_features,
)
from shoptrail.gold.star import STAR_TABLES, FileLimits, build_star, build_table
from shoptrail.lake import Lake
from shoptrail.silver.conversion import build_silver
from shoptrail.storage.files import HadoopFiles
from shoptrail.storage.scratch import cached

log = logging.getLogger(__name__)

WORKFLOW_TABLES = (
    "bronze",
    "silver",
    *STAR_TABLES,
    "churn_features",
    "propensity_features",
)


def run_workflow(
    archives: DataFrame,
    lake: Lake,
    run_id: str,
    study: Study = Study(),
    file_limits: FileLimits | None = None,
    extra_tables: Sequence[str] = (),
) -> None:
    """Run the five jobs and publish every table. Each job reads its published upstream table.

    Calling this again with the same ``run_id`` skips completed jobs; a new id rebuilds
    everything. If a job fails, its downstream jobs are skipped, the others finish, and the error
    is then raised. ``extra_tables`` are gold tables in addition to the nine of the star schema.
    """
    spark = archives.sparkSession
    run = _WorkflowRun(spark, lake, run_id)
    bronze = lake.published_name("bronze")
    silver = lake.published_name("silver")

    bronze_marker = run.job(
        ["bronze"], None, partial(ingest_archives, archives, lake.path("bronze"))
    )
    silver_marker = run.job(
        ["silver"],
        bronze_marker,
        partial(build_silver, spark, bronze, lake.path("silver")),
    )

    def run_star_job() -> None:
        run.job(
            STAR_TABLES,
            silver_marker,
            partial(build_star, spark, silver, lake, file_limits),
        )

    def run_feature_job(name: str, build: Callable[..., object]) -> None:
        run.job(
            [name], silver_marker, partial(build, spark, silver, lake.path(name), study)
        )

    def run_extra_job(name: str) -> None:
        run.job(
            [name],
            silver_marker,
            partial(build_table, name, spark.table(silver), lake, file_limits),
        )

    downstream_jobs = [
        run_star_job,
        partial(run_feature_job, "churn_features", build_churn_features),
        partial(run_feature_job, "propensity_features", build_propensity_features),
        *[
            partial(run_extra_job, name)
            for name in sorted(set(extra_tables) - set(STAR_TABLES))
        ],
    ]
    # The two feature jobs differ only in the label, so cache the features that they share.
    with cached(study.describe_users(spark.table(silver))):
        run_concurrently(spark, downstream_jobs)


@dataclass(frozen=True)
class _WorkflowRun:
    spark: SparkSession
    lake: Lake
    run_id: str

    def job(
        self,
        outputs: Sequence[str],
        input_seal: str | None,
        build: Callable[[], object],
    ) -> str:
        """Run a job unless already complete, publish its outputs, and return their marker id."""
        origin = {"run_id": self.run_id, "input_seal": input_seal}
        markers = [self._read_seal(name) for name in outputs]
        if all(marker and marker["origin"] == origin for marker in markers):
            log.info("run %s has already written %s", self.run_id, ", ".join(outputs))
            marker = markers[0]
        else:
            build()
            marker = {"id": uuid4().hex, "origin": origin}
            for name in outputs:
                path = self._seal_path(name)
                HadoopFiles(self.spark, path).create_text(path, json.dumps(marker))
        self.lake.publish(self.spark, outputs)
        return marker["id"]

    def _read_seal(self, name: str) -> dict | None:
        path = self._seal_path(name)
        return json.loads(HadoopFiles(self.spark, path).read_text(path) or "null")

    def _seal_path(self, name: str) -> str:
        return f"{self.lake.path(name)}/.seal"
