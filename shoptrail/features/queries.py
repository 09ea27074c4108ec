"""Run the feature jobs on a dataset, with features from October 2019 and labels from November."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from shoptrail.features import drift, labels, store
from shoptrail.features.snapshots import backfill_snapshots
from shoptrail.sources.dataset import register_input_table, silver_events
from shoptrail.storage.scratch import scratch_path

# Five consecutive Mondays.
WEEKLY_CUTOFFS = tuple(date(2019, 10, 21) + timedelta(weeks=week) for week in range(5))


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's October features with a November churn label."""
    silver = register_input_table(silver_events(spark, data_dir))
    path = scratch_path(spark, "features")
    return store.build_churn_features(spark, silver, path).read(spark)


def propensity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's October features with a November purchase label."""
    silver = register_input_table(silver_events(spark, data_dir))
    path = scratch_path(spark, "features")
    return store.build_propensity_features(spark, silver, path).read(spark)


def scoring_features_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's unlabelled scoring features for the latest 31 days."""
    events = silver_events(spark, data_dir)
    path = scratch_path(spark, "features")
    return store.build_scoring_features(events, path).read(spark)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between October and the latest 31 days as a retraining signal."""
    training_features = store.Study().describe_users(silver_events(spark, data_dir))
    return drift.feature_drift(
        training_features, scoring_features_latest(spark, data_dir)
    )


def feature_snapshots_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time features with churn and purchase labels for five weekly cutoffs."""
    events = silver_events(spark, data_dir)
    path = scratch_path(spark, "snapshots")
    return backfill_snapshots(events, path, WEEKLY_CUTOFFS).read(spark)


def active_users_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who were active in the label period, i.e. did not churn."""
    return labels.active_users(silver_events(spark, data_dir), store.Study().labels)


def purchasers_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users with a purchase in the label period."""
    return labels.purchasers(silver_events(spark, data_dir), store.Study().labels)
