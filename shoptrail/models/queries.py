"""Run the models on a dataset, with features from October 2019 and labels from November."""

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from shoptrail.features import store
from shoptrail.features.labels import with_churn_label, with_purchase_label
from shoptrail.features.queries import scoring_features_latest
from shoptrail.models import prediction, recommendations, segments
from shoptrail.sources.dataset import register_input_table, silver_events
from shoptrail.storage.scratch import materialize, scratch_path
from shoptrail.storage.table import Table


def churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's probability of churning next month, along with the actual label."""
    users = _build_feature_table(spark, data_dir, store.build_churn_features)
    return _score_users(users, prediction.CHURN)


def propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's probability of purchasing next month, along with the actual label."""
    users = _build_feature_table(spark, data_dir, store.build_propensity_features)
    return _score_users(users, prediction.PURCHASE)


def next_month_spend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's predicted and actual spend for next month."""
    users = _build_feature_table(spark, data_dir, store.build_spend_features)
    return _score_users(users, prediction.SPEND).withColumnRenamed(
        "label", "actual_spend"
    )


def churn_score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contribution of each of the fifteen features to each user's churn score."""
    users = _build_feature_table(spark, data_dir, store.build_churn_features)
    return prediction.explain(users, _train_and_load_model(users, prediction.CHURN))


def latest_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users active in the latest 31 days on churn and purchase probability, for campaigns."""
    users = scoring_features_latest(spark, data_dir).dropna(subset="user_id")
    events = silver_events(spark, data_dir)
    periods = store.Study()
    features = materialize(
        periods.describe_users(events).dropna(subset="user_id"), "features"
    )
    label_fns = {
        prediction.CHURN: with_churn_label,
        prediction.PURCHASE: with_purchase_label,
    }
    for target, with_label in label_fns.items():
        model = _train_and_load_model(
            with_label(features, events, periods.labels), target
        )
        users = prediction.score(users, model)
    return users.select("ref_date", "user_id", *[target.score for target in label_fns])


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of six behavioural segments."""
    users = materialize(
        store.Study().describe_users(silver_events(spark, data_dir)), "features"
    )
    return segments.segment_users(users, scratch_path(spark, "segments")).read(spark)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per user that they have not yet interacted with."""
    events = silver_events(spark, data_dir)
    model_dir = scratch_path(spark, "recommendations")
    return recommendations.recommend_products(events, model_dir).read(spark)


def _build_feature_table(
    spark: SparkSession,
    data_dir: str,
    build_features: Callable[[SparkSession, str, str], Table],
) -> DataFrame:
    silver = register_input_table(silver_events(spark, data_dir))
    users = build_features(spark, silver, scratch_path(spark, "features")).read(spark)
    return users.dropna(subset="user_id")


def _train_and_load_model(users: DataFrame, target: prediction.Target) -> PipelineModel:
    model_dir = scratch_path(users.sparkSession, "model")
    prediction.train(users.filter(~prediction.is_held_out()), target, model_dir)
    return prediction.load_model(model_dir)


def _score_users(users: DataFrame, target: prediction.Target) -> DataFrame:
    spark = users.sparkSession
    return prediction.train_and_score(users, target, scratch_path(spark, "model")).read(
        spark
    )
