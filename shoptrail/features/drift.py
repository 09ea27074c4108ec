"""Detect feature drift between training and scoring data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnull,
    lit,
    log,
    log2,
    rint,
    try_divide,
    when,
)

from shoptrail.features.behaviour import FEATURE_NAMES

# Conventional thresholds for the population stability index (PSI).
PSI_STABLE_THRESHOLD = 0.1
PSI_DRIFT_THRESHOLD = 0.25


def feature_drift(training: DataFrame, current: DataFrame) -> DataFrame:
    """Compute each feature's mean in both tables and its population stability index (PSI).

    Bins are fixed on a log scale, two per doubling, so PSI is comparable across runs and no
    quantiles are needed. Nulls and non-positive values each get a separate bin. The PSI and
    its ``verdict`` are null if either table is empty.
    """
    binned_values = _unpivot_and_bin_features(training, "training").unionByName(
        _unpivot_and_bin_features(current, "current"), allowMissingColumns=True
    )
    bins = binned_values.groupBy("feature", "is_missing", "bin").agg(
        count_if(col("side") == "training").alias("training_users"),
        count_if(col("side") == "current").alias("current_users"),
        F.sum("training").alias("training_sum"),
        F.sum("current").alias("current_sum"),
    )
    training_share = _smoothed_bin_share("training_users")
    current_share = _smoothed_bin_share("current_users")
    both_non_empty = (F.sum("training_users") > 0) & (F.sum("current_users") > 0)
    psi = col("stability_index")
    drift_status = (
        when(psi < PSI_STABLE_THRESHOLD, "stable")
        .when(psi < PSI_DRIFT_THRESHOLD, "shifting")
        .when(psi >= PSI_DRIFT_THRESHOLD, "drifted")
    )
    return (
        bins.withColumn(
            "term",
            (current_share - training_share) * log(current_share / training_share),
        )
        .groupBy("feature")
        .agg(
            _mean("training"),
            _mean("current"),
            when(both_non_empty, F.sum("term")).alias("stability_index"),
        )
        .withColumn("verdict", drift_status)
    )


def _unpivot_and_bin_features(features: DataFrame, side: str) -> DataFrame:
    """Unpivot to one binned row per non-null user and feature; ``side`` names the value column."""
    numeric_columns = [col(name).cast("double") for name in FEATURE_NAMES]
    users = features.filter(col("user_id").isNotNull()).select(*numeric_columns)
    return users.unpivot([], list(FEATURE_NAMES), "feature", side).withColumns(
        {"side": lit(side), "is_missing": isnull(side), "bin": rint(2 * log2(side))}
    )


def _smoothed_bin_share(count_column: str) -> Column:
    # Additive smoothing keeps the log ratio defined when a bin is empty in one dataset.
    smoothed = col(count_column) + 0.5
    return smoothed / F.sum(smoothed).over(Window.partitionBy("feature"))


def _mean(side: str) -> Column:
    non_null_count = F.sum(when(~col("is_missing"), col(f"{side}_users")))
    return try_divide(F.sum(f"{side}_sum"), non_null_count).alias(f"{side}_mean")
