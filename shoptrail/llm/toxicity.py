"""Score toxicity using gradient-boosted trees on dense features, with isotonic calibration.

The features use a fixed list of insults and a lexicon learned from the labels, so the model also
works in languages that have no list. Training features use out-of-fold lexicons to prevent target
leakage. Otherwise each training text would match terms learned from itself, and the trees would
overfit to the lexicon.

Scores depend only on the text, and empty texts are scored too. Null labels are ignored. If the
labels contain only one class, every text gets that class as its score, or 0 if there are no
labels. See :mod:`shoptrail.llm.documents` for other edge cases.
"""

import json
from collections import Counter
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    explode,
    expr,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from shoptrail.llm.batches import map_texts, matrix_to_list_array
from shoptrail.llm.documents import doc_id, sample_labelled_documents, text_or_empty
from shoptrail.llm.toxicity_features import Featurizer, extract_terms
from shoptrail.storage.files import HadoopFiles
from shoptrail.storage.scratch import materialized

MAX_EXAMPLES = 20_000
THRESHOLD = 0.7

FOLDS = 5
# The first fold is held out for calibration if it has at least this many examples of each class.
# Otherwise all examples are used for both training and calibration.
CALIBRATION_TEXTS = 10

# Minimum examples per tree leaf, reduced when there are very few toxic examples.
LEAF_TEXTS = 5

# A lexicon term needs this document frequency in toxic texts and this toxic/clean likelihood ratio.
MIN_TOXIC_TEXTS = 3
MIN_LIKELIHOOD_RATIO = 20
MAX_TERMS = 20_000

# Weight of the raw score, blended in to break ties between texts with the same calibrated score.
_TIE_BREAK = 0.001

Lexicon = dict[str, float]


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and a calibrated GBT pipeline, or a ``constant`` fallback score."""

    lexicon: Lexicon
    stages: PipelineModel | None
    constant: float | None = None

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (0 or 1) for each row."""
        texts = docs.select(doc_id(), text_or_empty().alias("text"))
        if self.stages:
            raw_score = vector_to_array("probability")[1]
            scored = self.stages.transform(
                _vectorize_features(_extract_features(texts, self.lexicon))
            )
            score = (1 - _TIE_BREAK) * col("calibrated") + _TIE_BREAK * raw_score
        else:
            scored, score = texts, lit(self.constant)
        predicted = (col("score") >= threshold).cast("int")
        return scored.select("doc_id", score.alias("score")).withColumn(
            "predicted", predicted
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        if self.stages:
            self.stages.save(f"{path}/stages")
        metadata_json = json.dumps({"lexicon": self.lexicon, "constant": self.constant})
        HadoopFiles(spark, path).create_text(f"{path}/model.json", metadata_json)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        metadata_json = HadoopFiles(spark, path).read_text(f"{path}/model.json")
        if metadata_json is None:
            raise FileNotFoundError(f"there is no toxicity model in {path}")
        metadata = json.loads(metadata_json)
        has_stages = metadata["constant"] is None
        return cls(
            stages=PipelineModel.load(f"{path}/stages") if has_stages else None,
            **metadata,
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    trees: int = 20,
) -> ToxicityModel:
    """Train a model on at most ``max_examples`` documents whose ``label`` is 1 (toxic) or 0."""
    labels = labels.select("doc_id", col("label").cast("int")).filter("label IN (0, 1)")
    sample = sample_labelled_documents(docs, labels, max_examples)
    sample = sample.withColumn("fold", pmod(xxhash64("text"), lit(FOLDS)))
    with materialized(sample, "examples") as examples:
        count_rows = examples.groupBy("fold", "label").count().collect()
        class_counts = Counter(
            {(fold, label): count for fold, label, count in count_rows}
        )
        classes = {label for _, label in class_counts}
        if len(classes) < 2:
            return ToxicityModel({}, None, constant=float(max(classes, default=0)))

        *oof_lexicons, lexicon = _fit_lexicons(examples, class_counts)
        folds = [
            _extract_features(examples.filter(f"fold = {n}"), oof_lexicons[n])
            for n in range(FOLDS)
        ]
        # The sample is small, and a single sorted partition makes training deterministic.
        features = (
            reduce(DataFrame.union, folds).repartition(1).sortWithinPartitions("values")
        )
        with materialized(features, "features") as train_df:
            return ToxicityModel(
                lexicon, _fit(_vectorize_features(train_df), class_counts, trees)
            )


def _fit_lexicons(examples: DataFrame, class_counts: Counter) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by a lexicon fitted on all folds."""

    def compute_weight(held_out_fold: int | None) -> Column:
        folds = [fold for fold in range(FOLDS) if fold != held_out_fold]
        clean_freq, toxic_freq = (
            sum(col(f"in_{fold}_{label}") for fold in folds) for label in (0, 1)
        )
        n_clean, n_toxic = (
            max(sum(class_counts[fold, label] for fold in folds), 1) for label in (0, 1)
        )
        # Additive smoothing, as if the term also appeared in one text of unknown class.
        smoothing = 1 / (n_clean + n_toxic)
        ratio = (toxic_freq / n_toxic + smoothing) / (clean_freq / n_clean + smoothing)
        return when(
            (toxic_freq >= MIN_TOXIC_TEXTS) & (ratio >= MIN_LIKELIHOOD_RATIO),
            log(ratio),
        )

    def extract_batch_terms(texts: list[bytes]) -> list[list[list[str]]]:
        return [[extract_terms(text.decode(errors="replace")) for text in texts]]

    counts = [
        expr(f"count_if(fold = {fold} AND label = {label}) AS in_{fold}_{label}")
        for fold in range(FOLDS)
        for label in (0, 1)
    ]
    term_weights = (
        map_texts(examples, extract_batch_terms, "terms array<string>")
        .select("fold", "label", explode("terms").alias("term"))
        .groupBy("term")
        .agg(*counts)
        .select(
            "term", array(*map(compute_weight, [*range(FOLDS), None])).alias("weights")
        )
        .filter(array_max("weights").isNotNull())
    )
    top_terms = (
        term_weights.orderBy(array_max("weights").desc(), "term")
        .limit(MAX_TERMS)
        .collect()
    )
    return [
        {term: weights[n] for term, weights in top_terms if weights[n]}
        for n in range(FOLDS + 1)
    ]


def _extract_features(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    featurizer = Featurizer(lexicon)

    def featurize_batch(batch: list[bytes]) -> list:
        return [
            matrix_to_list_array(np.array(list(map(featurizer, batch)), np.float64))
        ]

    return map_texts(texts, featurize_batch, "values array<double>")


def _vectorize_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("values"))


def _fit(train_df: DataFrame, class_counts: Counter, trees: int) -> PipelineModel:
    use_holdout = min(class_counts[0, 0], class_counts[0, 1]) >= CALIBRATION_TEXTS
    min_leaf = min(
        LEAF_TEXTS,
        1 + sum(class_counts[fold, 1] for fold in range(FOLDS)) // LEAF_TEXTS,
    )
    # Most features are zero in most texts, so many bins are needed to resolve the nonzero values.
    gbt = GBTClassifier(
        maxIter=trees,
        maxDepth=3,
        minInstancesPerNode=min_leaf,
        stepSize=0.3,
        maxBins=256,
        seed=1,
    )
    gbt_model = gbt.fit(train_df.filter("fold > 0") if use_holdout else train_df)
    scored = gbt_model.transform(
        train_df.filter("fold = 0") if use_holdout else train_df
    )
    isotonic = IsotonicRegression(
        featuresCol="probability", featureIndex=1, predictionCol="calibrated"
    )
    return PipelineModel([gbt_model, isotonic.fit(scored)])
