"""Evaluation metrics stored alongside each model's output."""

import logging

from pyspark.sql import SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from shoptrail.storage.table import Table

log = logging.getLogger(__name__)


def quality_table(model_dir: str) -> Table:
    """Return the quality report table in ``model_dir``, which has one row per metric."""
    return Table(f"{model_dir}/quality", "metric string, value double")


def report_quality(
    spark: SparkSession, model_dir: str, metrics: dict[str, float | None]
) -> None:
    """Log and save a model's metrics. None marks a metric that cannot be computed."""
    log.info("quality of %s: %s", model_dir, metrics)
    rows = [
        struct(lit(name).alias("metric"), lit(value).cast("double").alias("value"))
        for name, value in metrics.items()
    ]
    quality_table(model_dir).overwrite(
        spark.range(0, 1, 1, 1).select(inline(array(*rows)))
    )
