"""A classifier that predicts the probability that a text belongs to each domain.

The model is a softmax regression over hashed byte trigrams. It needs no tokenizer and works
across languages, scripts, markup and boilerplate.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from shoptrail.llm.batches import map_texts, matrix_to_list_array, list_array_to_matrix
from shoptrail.llm.documents import sample_labelled_documents

FEATURE_BITS = 10
MAX_EXAMPLES = 5000

_TRAINING_STEPS = 200
_WEIGHT_DECAY = 1e-5
# Knuth's multiplier: 2 ** 32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class DomainClassifier:
    domains: tuple[str, ...]
    weights: np.ndarray
    biases: np.ndarray

    def posteriors(self, texts: list[bytes]) -> np.ndarray:
        """Return probabilities with one row per text and one column per domain. Rows sum to 1."""
        return _softmax(
            (trigram_profiles(texts) @ self.weights + self.biases).astype(np.float64)
        )


def train_domain_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DomainClassifier:
    """Train on up to ``max_examples`` documents that have a ``label`` in ``labels``.

    The domains are the labels in that sample. An empty sample gives the single domain ``unknown``.
    """
    examples = sample_labelled_documents(docs, labels, max_examples).select(
        "text", col("label").cast("string"), xxhash64("text", "label").alias("order")
    )
    featurized = map_texts(
        examples,
        lambda texts: [matrix_to_list_array(trigram_profiles(texts))],
        "profile array<float>",
    )
    classifier = _fit_classifier(featurized.toArrow())
    # Arrow would otherwise hold on to the sample's memory while all later jobs run.
    pa.default_memory_pool().release_unused()
    return classifier


def _fit_classifier(sample: pa.Table) -> DomainClassifier:
    if not len(sample):
        return DomainClassifier(
            ("unknown",), np.zeros((1 << FEATURE_BITS, 1)), np.zeros(1)
        )
    sample = sample.sort_by("order")
    domains, class_indices = np.unique(sample["label"].to_pylist(), return_inverse=True)
    targets = np.eye(len(domains), dtype=np.float32)[class_indices]
    return DomainClassifier(
        tuple(domains.tolist()),
        *_fit_softmax_regression(list_array_to_matrix(sample["profile"]), targets)
    )


def trigram_profiles(texts: list[bytes]) -> np.ndarray:
    """Return the square root of each text's relative byte-trigram frequency per hash bucket."""
    profiles = np.zeros((len(texts), 1 << FEATURE_BITS), np.float32)
    for profile, text in zip(profiles, texts):
        if len(text) >= 3:
            codes = np.frombuffer(text, np.uint8).astype(np.uint32)
            trigrams = codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]
            buckets = trigrams * _HASH_MULTIPLIER >> 32 - FEATURE_BITS
            profile[:] = np.bincount(buckets, minlength=len(profile)) / len(buckets)
    return np.sqrt(profiles, out=profiles)


def _fit_softmax_regression(
    profiles: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the cross-entropy by accelerated gradient descent; return weights and biases."""
    mean = profiles.mean(axis=0)
    features = np.column_stack([profiles - mean, np.ones(len(profiles), np.float32)])
    # Profiles have L2 norm <= 1, so the loss has curvature <= 1/2 and a step size of 2 is safe.
    weights = lookahead = np.zeros((features.shape[1], targets.shape[1]), np.float32)
    for step in range(_TRAINING_STEPS):
        errors = (_softmax(features @ lookahead) - targets) / len(targets)
        updated = lookahead - 2 * (features.T @ errors + _WEIGHT_DECAY * lookahead)
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return weights[:-1], weights[-1] - mean @ weights[:-1]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
