"""Predict churn, purchase and spend from the fifteen user features.

All three use generalised linear models (GLMs) on features that are log-transformed to reduce skew.
A GLM is fitted in a few passes that each aggregate one small matrix, its mean prediction matches
the mean label, and its probabilities have exact feature attributions.
"""

from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    log,
    posexplode,
    signum,
    sort_array,
    struct,
    xxhash64,
)

from shoptrail.features.behaviour import FEATURE_NAMES
from shoptrail.models.quality import report_quality
from shoptrail.storage.scratch import cached
from shoptrail.storage.table import Table

HOLDOUT_FRACTION = 0.2
RIDGE_PENALTY = 0.01

# SQL expression for each feature's model input. Null and negative values are treated as 0.
MODEL_INPUTS = {
    name: f"log1p(greatest(cast({name} AS double), 0))" for name in FEATURE_NAMES
}


@dataclass(frozen=True)
class Target:
    """A prediction target. ``score`` names the output, a probability unless ``is_amount``."""

    score: str
    is_amount: bool = False


CHURN = Target("churn_probability")
PURCHASE = Target("purchase_probability")
SPEND = Target("predicted_spend", is_amount=True)


def is_held_out(fraction: float = HOLDOUT_FRACTION) -> Column:
    """Return whether a user is in the holdout set, based only on a hash of their ID."""
    return xxhash64("user_id") < int((2 * fraction - 1) * (2**63 - 1))


def train(train_df: DataFrame, target: Target, model_dir: str) -> None:
    """Fit a model on the features and ``label`` in ``train_df`` and save it to ``model_dir``."""
    inputs_sql = ", ".join(f"{sql} AS _{name}" for name, sql in MODEL_INPUTS.items())
    preprocessing = [
        SQLTransformer(statement=f"SELECT *, {inputs_sql} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"_{name}" for name in MODEL_INPUTS], outputCol="_inputs"
        ),
    ]
    users = train_df.selectExpr(
        *FEATURE_NAMES, "greatest(cast(label AS double), 0) AS label", "1D AS weight"
    )
    # A weak prior of one example per label keeps the fit defined when all labels are identical.
    prior = train_df.sparkSession.range(0, 2, 1, 1).selectExpr(
        "cast(id AS double) AS label", "0.001D AS weight"
    )
    examples = users.unionByName(prior, allowMissingColumns=True)
    prepared = (
        PipelineModel(preprocessing)
        .transform(examples)
        .select("_inputs", "label", "weight")
    )
    with cached(prepared):
        if target.is_amount:
            stages = _fit_amount(prepared, target.score)
        else:
            stages = [
                _build_feature_means_stage(prepared),
                _fit(prepared, "binomial", target.score),
            ]
    PipelineModel([*preprocessing, *stages]).write().overwrite().save(
        f"{model_dir}/model"
    )


def _build_feature_means_stage(examples: DataFrame) -> Transformer:
    """Build a stage that adds ``_means``, the weighted mean of each input in the training set."""
    [means] = examples.select(Summarizer.mean(col("_inputs"), col("weight"))).first()
    means_sql = ", ".join(f"{mean}D" for mean in means.toArray().tolist())
    return SQLTransformer(
        statement=f"SELECT *, array({means_sql}) AS _means FROM __THIS__"
    )


def _fit(
    examples: DataFrame, family: str, output_col: str
) -> GeneralizedLinearRegressionModel:
    regression = GeneralizedLinearRegression(
        family=family,
        featuresCol="_inputs",
        weightCol="weight",
        predictionCol=output_col,
        regParam=RIDGE_PENALTY,
        tol=1e-3,
    )
    return regression.fit(examples)


def _fit_amount(examples: DataFrame, output_col: str) -> list[Transformer]:
    """Fit a hurdle model: P(spend > 0) times conditional spend, calibrated to the training total.

    A single regression does not converge because the amounts are zero-inflated and heavy-tailed.
    """
    probability_model = _fit(
        examples.withColumn("label", signum("label")), "binomial", "_chance"
    )
    spenders = examples.filter("label > 0").withColumn("label", log("label"))
    amount_model = _fit(spenders, "gaussian", "_log_size")

    amount_sql = "_chance * exp(_log_size)"
    predictions = amount_model.transform(probability_model.transform(examples))
    [scale] = predictions.selectExpr(
        f"sum(weight * label) / sum(weight * {amount_sql})"
    ).first()
    calibrator = SQLTransformer(
        statement=f"SELECT *, {scale}D * {amount_sql} AS {output_col} FROM __THIS__"
    )
    return [probability_model, amount_model, calibrator]


def load_model(model_dir: str) -> PipelineModel:
    """Load the model that :func:`train` saved to ``model_dir``."""
    return PipelineModel.load(f"{model_dir}/model")


def score(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Append the model's score to any DataFrame with the fifteen features, labelled or not."""
    scored = model.transform(features)
    return scored.select(*features.columns, scored.columns[-1])


def train_and_score(labelled_df: DataFrame, target: Target, model_dir: str) -> Table:
    """Train on the users outside the holdout set, then score all users with the saved model.

    The model, scores and holdout metrics are written to ``model_dir``.
    """
    users = labelled_df.filter(col("user_id").isNotNull()).withColumn(
        "held_out", is_held_out()
    )
    train(users.filter("NOT held_out"), target, model_dir)

    label_type = dict(users.dtypes)["label"]
    schema = (
        f"user_id bigint, label {label_type}, held_out boolean, {target.score} double"
    )
    scores = Table(f"{model_dir}/scores", schema).overwrite(
        score(users, load_model(model_dir))
    )

    holdout_df = scores.read(labelled_df.sparkSession).filter("held_out")
    report_quality(
        labelled_df.sparkSession, model_dir, compute_metrics(holdout_df, target)
    )
    return scores


def compute_metrics(scores: DataFrame, target: Target) -> dict[str, float | None]:
    """Compute the user count, mean label, mean score, RMSE and, for binary targets, ROC AUC."""
    predictions = scores.selectExpr(
        "cast(label AS double) AS label", f"{target.score} AS score"
    )
    summary = predictions.selectExpr(
        "count(*) AS users",
        "avg(label) AS mean_label",
        "avg(score) AS mean_score",
        "sqrt(avg(pow(score - label, 2))) AS root_mean_squared_error",
    )
    metrics = summary.first().asDict()
    if not target.is_amount:
        has_both_labels = 0 < (metrics["mean_label"] or 0) < 1
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
        metrics["area_under_roc"] = (
            evaluator.evaluate(predictions) if has_both_labels else None
        )
    return metrics


def explain(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Compute each feature's contribution to each user's log-odds, relative to the average user.

    The average comes from the training set, so an explanation does not depend on which other users
    are scored. A user's ``contribution`` values and ``baseline`` sum exactly to their log-odds.
    ``place`` ranks a user's features by absolute contribution.
    """
    regression = model.stages[-1]
    if not isinstance(regression, GeneralizedLinearRegressionModel):
        raise ValueError("only probabilities can be explained, not amounts")
    weights = regression.coefficients.toArray().tolist()
    means = [col("_means")[index] for index in range(len(weights))]
    baseline = regression.intercept + sum(
        weight * mean for weight, mean in zip(weights, means)
    )

    effects = []
    for name, weight, mean in zip(MODEL_INPUTS, weights, means):
        contribution = (col(f"_{name}") - mean) * weight
        effects.append(
            struct(
                (-F.abs(contribution)).alias("order"),
                lit(name).alias("feature"),
                col(name).cast("double").alias("feature_value"),
                contribution.alias("contribution"),
            )
        )
    ranked = posexplode(sort_array(array(*effects))).alias("index", "effect")
    return (
        model.transform(features)
        .select(
            "user_id", regression.getPredictionCol(), baseline.alias("baseline"), ranked
        )
        .select(
            "user_id",
            (col("index") + 1).alias("place"),
            "effect.feature",
            "effect.feature_value",
            "effect.contribution",
            "baseline",
            regression.getPredictionCol(),
        )
    )
