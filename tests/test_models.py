"""Tests for model quality on holdout users and model behaviour with insufficient data."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from shoptrail.features import store
from shoptrail.features.behaviour import FEATURE_NAMES
from shoptrail.features.sql import CHURN_FEATURES, PROPENSITY_FEATURES, SCORING_FEATURES
from shoptrail.functions.sql import IN_NOVEMBER, REVENUE_OR_ZERO
from shoptrail.models import prediction, queries, recommendations, segments
from shoptrail.models.quality import quality_table
from shoptrail.sources.dataset import silver_events
from tests.support import dataset_path, make_event, rows, run_sql, silver


def _join_features(result_df, sql, data_dir):
    features = run_sql(f"FROM ({sql}) WHERE user_id IS NOT NULL", data_dir).to_pandas()
    joined = result_df.toPandas().merge(
        features, "outer", on="user_id", suffixes=("", "_expected")
    )
    assert len(joined) == len(features) == result_df.count()
    return joined


def _area_under_roc(labels, scores):
    positives = labels.sum()
    rank_sum = scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    return rank_sum / positives / (len(labels) - positives)


@pytest.mark.parametrize(
    ("query", "sql", "score", "best_single_feature"),
    [
        (queries.churn_model, CHURN_FEATURES, "churn_probability", "recency_days"),
        (
            queries.propensity_model,
            PROPENSITY_FEATURES,
            "purchase_probability",
            "total_carts",
        ),
    ],
    ids=["churn", "purchase"],
)
def test_classifiers_meet_baseline_auc_and_are_calibrated(
    spark, query, sql, score, best_single_feature
):
    users = _join_features(
        query(spark, dataset_path("sf0.1")), sql, dataset_path("sf0.1")
    )
    assert users.label.equals(users.label_expected)
    assert users[score].between(0, 1).all()
    assert 0.18 < users.held_out.mean() < 0.22

    holdout = users[users.held_out]
    baseline_auc = _area_under_roc(holdout.label, holdout[best_single_feature])
    assert _area_under_roc(holdout.label, holdout[score]) > baseline_auc - 0.01
    assert holdout[score].mean() == pytest.approx(holdout.label.mean(), abs=0.04)


def test_predicted_spend_is_calibrated_and_identifies_top_spenders(spark):
    data_dir = dataset_path("sf0.1")
    sql = f"""
        SELECT f.*, coalesce(spent, 0) AS spent FROM ({CHURN_FEATURES}) f
        LEFT JOIN (SELECT user_id, {REVENUE_OR_ZERO} AS spent FROM silver_events
                   WHERE {IN_NOVEMBER} GROUP BY 1) USING (user_id)
    """
    users = _join_features(
        queries.next_month_spend_model(spark, data_dir), sql, data_dir
    )
    assert users.actual_spend.equals(users.spent)
    assert users.predicted_spend.between(0, 1e9).all()

    holdout = users[users.held_out].astype({"spent": float, "total_revenue": float})
    assert 0.7 < holdout.predicted_spend.sum() / holdout.spent.sum() < 1.4
    model_top_spend, baseline_top_spend = (
        holdout.nlargest(len(holdout) // 5, column).spent.sum()
        for column in ("predicted_spend", "total_revenue")
    )
    assert model_top_spend > 0.95 * baseline_top_spend


def test_latest_user_scores_use_scoring_features(spark):
    data_dir = dataset_path("sf0.01")
    users = _join_features(
        queries.latest_user_scores(spark, data_dir), SCORING_FEATURES, data_dir
    )
    assert users.ref_date.equals(users.ref_date_expected)

    # Log-odds must be linear in the log-transformed scoring features, not the training features.
    inputs = np.log1p(users[list(FEATURE_NAMES)].astype(float).fillna(0).clip(lower=0))
    inputs["intercept"] = 1
    for score, direction in (("churn_probability", -1), ("purchase_probability", 1)):
        log_odds = np.log(users[score] / (1 - users[score]))
        weights, *_ = np.linalg.lstsq(inputs, log_odds, rcond=None)
        assert np.allclose(inputs @ weights, log_odds)
        assert direction * log_odds.corr(inputs.total_events) > 0.3


@pytest.fixture(scope="module")
def labelled(spark, tmp_path_factory):
    source = f"{dataset_path('sf0.01')}/silver_events.parquet"
    output_dir = tmp_path_factory.mktemp("users")
    return store.build_churn_features(spark, source, str(output_dir)).read(spark)


def test_holdout_labels_affect_evaluation_but_not_training(spark, tmp_path, labelled):
    flipped_label = when(prediction.is_held_out(), 1 - col("label")).otherwise(
        col("label")
    )
    scores, aucs = [], []
    for features_df in (labelled, labelled.withColumn("label", flipped_label)):
        scores_df = prediction.train_and_score(
            features_df, prediction.CHURN, str(tmp_path)
        ).read(spark)
        scores.append(dict(rows(scores_df, "user_id", "churn_probability")))
        aucs.append(
            dict(rows(quality_table(str(tmp_path)).read(spark)))["area_under_roc"]
        )
    assert scores[0] == pytest.approx(scores[1])
    assert aucs[0] > 0.6 and sum(aucs) == pytest.approx(1)


def test_feature_contributions_reconstruct_score(spark, datasets):
    explanations = queries.churn_score_explanations(spark, datasets["odd"]).toPandas()
    scores = dict(
        rows(
            queries.churn_model(spark, datasets["odd"]), "user_id", "churn_probability"
        )
    )
    assert set(explanations.user_id) == scores.keys()
    for user, attributions in explanations.sort_values("place").groupby("user_id"):
        assert sorted(attributions.feature) == sorted(FEATURE_NAMES)
        assert attributions.contribution.abs().is_monotonic_decreasing
        log_odds = attributions.baseline.iloc[0] + attributions.contribution.sum()
        assert 1 / (1 + np.exp(-log_odds)) == pytest.approx(scores[user])


def test_single_user_explanation_matches_batch_explanation(spark, datasets, tmp_path):
    silver_path = f"{datasets['given']}/silver_events.parquet"
    features_df = (
        store.build_churn_features(spark, silver_path, f"{tmp_path}/users")
        .read(spark)
        .dropna()
    )
    prediction.train(features_df, prediction.CHURN, str(tmp_path))
    model = prediction.load_model(str(tmp_path))
    is_selected_user = col("user_id") == features_df.first().user_id
    explanation_df = prediction.explain(features_df.where(is_selected_user), model)
    assert rows(explanation_df) == rows(
        prediction.explain(features_df, model).where(is_selected_user)
    )
    assert any(contribution for (contribution,) in rows(explanation_df, "contribution"))


@pytest.mark.parametrize(
    "target", [prediction.CHURN, prediction.SPEND], ids=["churn", "spend"]
)
@pytest.mark.parametrize("users", [0, 1, 30])
def test_users_with_identical_features_are_scored(spark, tmp_path, target, users):
    events = silver(
        spark,
        [make_event(user_id=n, price=None, user_session=None) for n in range(users)],
    )
    features_df = store.Study().describe_users(events).withColumn("label", lit(0))
    scores = rows(
        prediction.train_and_score(features_df, target, str(tmp_path)).read(spark)
    )
    assert len(scores) == users
    assert all(0 <= score <= 1 for *_, score in scores)


def test_spend_predictions_are_finite_for_outliers(spark, datasets):
    predicted = (
        queries.next_month_spend_model(spark, datasets["odd"])
        .toPandas()
        .predicted_spend
    )
    assert np.isfinite(predicted).all() and (predicted >= 0).all()


def _squared_distances(points, centroids):
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def _compute_kmeans_cost(points, seed):
    centroids = np.random.default_rng(seed).choice(
        np.unique(points, axis=0), 6, replace=False
    )
    for _ in range(60):
        assignments = _squared_distances(points, centroids).argmin(axis=1)
        centroids = pd.DataFrame(points).groupby(assignments).mean().to_numpy()
    return _squared_distances(points, centroids).min(axis=1).sum()


def test_segmentation_cost_is_close_to_best_of_ten_kmeans_runs(spark):
    data_dir = dataset_path("sf0.1")
    users = _join_features(
        queries.user_segments(spark, data_dir), CHURN_FEATURES, data_dir
    )
    features = users[list(segments.AXES)].to_numpy(float)
    features[:, :4] = np.log1p(features[:, :4])
    points = (features - features.mean(axis=0)) / features.std(axis=0)

    assert set(users.segment) == set(range(6))
    centroids = pd.DataFrame(points).groupby(users.segment).mean().to_numpy()
    sq_distances = _squared_distances(points, centroids)
    assigned_sq_distances = sq_distances[np.arange(len(users)), users.segment]
    assert np.allclose(users.distance, np.sqrt(assigned_sq_distances))
    assert (sq_distances.argmin(axis=1) == users.segment).mean() > 0.97
    assert assigned_sq_distances.sum() < 1.15 * min(
        _compute_kmeans_cost(points, seed) for seed in range(10)
    )


@pytest.mark.parametrize("users", [0, 3])
def test_users_with_identical_features_form_one_segment(spark, tmp_path, users):
    features_df = store.Study().describe_users(
        silver(spark, [make_event(user_id=n) for n in range(users)])
    )
    assignments_df = segments.segment_users(features_df, str(tmp_path)).read(spark)
    assert rows(assignments_df, "segment", "distance") == [(0, 0.0)] * users
    centroids_df = segments.centroids_table(str(tmp_path)).read(spark)
    assert sum(size for (size,) in rows(centroids_df, "users")) == users


def _get_user_products_for_month(data_dir, month):
    """Return {user_id: {product_id: max category_id}} for interactions in the given month."""
    products_by_user = defaultdict(dict)
    for row in pq.read_table(f"{data_dir}/silver_events.parquet").to_pylist():
        if None not in (row["user_id"], row["product_id"], row["event_date"]):
            if row["event_date"].month == month:
                products = products_by_user[row["user_id"]]
                product = row["product_id"]
                products[product] = max(
                    products.get(product, -1), row["category_id"] or -1
                )
    return products_by_user


@pytest.mark.parametrize("data", ["given", "odd", "empty"])
def test_recommendations_match_brute_force_top_k(
    spark, datasets, as_if_large, monkeypatch, data
):
    monkeypatch.setattr(recommendations, "_RUN", 4)
    products_by_user = _get_user_products_for_month(datasets[data], 10)
    category_votes = Counter(
        entry for products in products_by_user.values() for entry in products.items()
    )
    categories = dict(
        sorted(category_votes, key=lambda entry: (category_votes[entry], entry[1]))
    )
    popularity = Counter(
        product for products in products_by_user.values() for product in products
    )
    category_popularity = Counter(
        categories[product] for product in popularity.elements()
    )

    recs_by_user = defaultdict(list)
    for user, *rec in rows(queries.product_recommendations(spark, datasets[data])):
        recs_by_user[user].append(rec)
    assert recs_by_user.keys() <= products_by_user.keys()
    for user, seen_products in products_by_user.items():
        affinity = Counter(categories[product] for product in seen_products)
        scores = {
            product: user_count
            * affinity[categories[product]]
            / category_popularity[categories[product]]
            + user_count * recommendations.SHOP_INTEREST / popularity.total()
            for product, user_count in popularity.items()
            if product not in seen_products
        }
        top_scores = sorted(scores.values(), reverse=True)[:10]
        assert [rank for rank, _, _ in recs_by_user[user]] == list(
            range(1, len(top_scores) + 1)
        )
        assert [score for _, _, score in recs_by_user[user]] == pytest.approx(
            top_scores
        )
        assert [
            scores.pop(product) for _, product, _ in recs_by_user[user]
        ] == pytest.approx(top_scores)


def test_recommendations_beat_popularity_baseline_in_next_month(spark, tmp_path):
    data_dir = dataset_path("sf0.01")
    recs_table = recommendations.recommend_products(
        silver_events(spark, data_dir), str(tmp_path)
    )
    october = _get_user_products_for_month(data_dir, 10)
    november = _get_user_products_for_month(data_dir, 11)
    popularity = Counter(
        product for products in october.values() for product in products
    )
    popular_products = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )

    recs = rows(recs_table.read(spark), "user_id", "product_id")
    hits = len({user for user, product in recs if product in november[user]})
    popular_hits = sum(
        any(
            product in november[user]
            for product in [p for p in popular_products if p not in seen_products][:10]
        )
        for user, seen_products in october.items()
    )
    metrics = dict(rows(quality_table(str(tmp_path)).read(spark)))
    assert metrics == {"recommendation_hits": hits, "most_popular_hits": popular_hits}
    assert hits > 1.2 * popular_hits
