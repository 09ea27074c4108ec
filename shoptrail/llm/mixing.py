"""Resample a corpus so that each domain gets its target share of the tokens.

A classifier gives each document a probability per domain, so sampling the document at some rate
adds ``rate * tokens * probability`` to that domain's expected total. The rates are fitted by
projected gradient descent on the squared errors of those totals. Each step is one pass over a
narrow table and returns one value per domain to the driver. The rates themselves are never
stored: each task recomputes them for its rows by replaying the few steps taken so far.

Tokens are whitespace-delimited words. A document's copy count is drawn using a hash of its key,
so it is deterministic across retries and reruns, and it applies to each of its duplicate rows.
Empty texts are sampled like any other but add no tokens. See :mod:`shoptrail.llm.documents` for
other input edge cases.
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_repeat,
    arrays_zip,
    arrow_udf,
    col,
    element_at,
    explode,
    floor,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from shoptrail.llm.batches import map_texts, matrix_to_list_array, list_array_to_matrix
from shoptrail.llm.documents import join_document_results, keyed_rows, keyed_texts
from shoptrail.llm.domains import DomainClassifier
from shoptrail.storage.scratch import materialize

log = logging.getLogger(__name__)

# Memberships overlap, so sampling all of a domain's tokens also pulls in tokens of other domains.
USABLE_SUPPLY_FRACTION = 0.95


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for the target domain mixture.

    Attributes:
        weights: Each domain's relative share of the tokens. Unlisted domains get zero weight,
            and the shares of domains unknown to the classifier are redistributed to the others.
            If no positive weight remains, every document is sampled once.
        total_tokens: Target output size. Defaults to as much of the corpus as the scarcest
            domain allows. If the targets cannot be met, the fit comes as close as it can.
        max_rate: Maximum number of copies of a document.
        tolerance: Allowed deviation from each domain's target, as a fraction of the total.
    """

    weights: Mapping[str, float]
    total_tokens: int | None = None
    max_rate: float = 1.0
    tolerance: float = 0.001
    max_steps: int = 100
    seed: int = 0

    def __post_init__(self) -> None:
        if self.max_rate <= 0 or any(weight < 0 for weight in self.weights.values()):
            raise ValueError(
                "weights must not be negative, and max_rate must be positive"
            )


@dataclass(frozen=True)
class _ProjectedGradientDescent:
    """Step history of accelerated projected gradient descent. A step has one value per domain."""

    start: float
    max_rate: float
    steps: tuple[np.ndarray, ...] = ()

    def replay(self, posteriors: np.ndarray) -> np.ndarray:
        """Return two rows: per-document sampling rates and lookahead rates for the next step."""
        rates = lookahead = np.full(
            len(posteriors), min(self.start, self.max_rate), np.float64
        )
        for i, step in enumerate(self.steps):
            projected = np.clip(lookahead + posteriors @ step, 0, self.max_rate)
            rates, lookahead = projected, projected + i / (i + 3) * (projected - rates)
        return np.stack([rates, lookahead])

    def totals(self, token_counts: np.ndarray, posteriors: np.ndarray) -> np.ndarray:
        """Return the expected token count per domain for both rows of :meth:`replay`."""
        return (self.replay(posteriors) * token_counts) @ posteriors


def plan_mixture(
    docs: DataFrame, classifier: DomainClassifier, config: MixtureConfig
) -> DataFrame:
    """Return each row's most likely ``domain``, all ``memberships``, ``rate`` and ``copies``."""
    domains = lit(list(classifier.domains))
    top_position = array_position("posteriors", array_max("posteriors")).cast("int")
    memberships = arrays_zip(
        domains.alias("domain"), col("posteriors").alias("probability")
    )
    return _build_sampling_plan(docs, classifier, config).select(
        "doc.doc_id",
        "n_tokens",
        element_at(domains, top_position).alias("domain"),
        memberships.alias("memberships"),
        "rate",
        "copies",
    )


def resample_corpus(
    docs: DataFrame, classifier: DomainClassifier, config: MixtureConfig
) -> DataFrame:
    """Repeat each row of ``docs`` according to its copy count from :func:`plan_mixture`."""
    copy_counts = (
        _build_sampling_plan(docs, classifier, config)
        .groupBy("doc")
        .agg(F.max("copies").alias("copies"))
    )
    repeated = explode(array_repeat("row", col("copies"))).alias("row")
    return (
        join_document_results(keyed_rows(docs), copy_counts, "inner")
        .select(repeated)
        .select("row.*")
    )


def _build_sampling_plan(
    docs: DataFrame, classifier: DomainClassifier, config: MixtureConfig
) -> DataFrame:
    def classify(texts: list[bytes]) -> tuple[list[int], pa.Array]:
        return [len(text.split()) for text in texts], matrix_to_list_array(
            classifier.posteriors(texts)
        )

    schema = "n_tokens bigint, posteriors array<double>"
    memberships = materialize(
        map_texts(keyed_texts(docs), classify, schema), "memberships"
    )
    optimizer = _fit_sampling_rates(memberships, classifier.domains, config)

    @arrow_udf("double")
    def compute_rate(posteriors: pa.Array) -> pa.Array:
        return pa.array(optimizer.replay(list_array_to_matrix(posteriors))[0])

    with_rates = memberships.withColumn("rate", compute_rate("posteriors"))
    return with_rates.withColumn(
        "copies", floor(col("rate") + _uniform_hash(config.seed)).cast("int")
    )


def _uniform_hash(seed: int) -> Column:
    return shiftrightunsigned(xxhash64("doc", lit(seed)), 24) / 2.0**40


def _fit_sampling_rates(
    memberships: DataFrame, domains: tuple[str, ...], config: MixtureConfig
) -> _ProjectedGradientDescent:
    weights = np.array([config.weights.get(domain, 0.0) for domain in domains])
    overlaps = _sum_over_batches(
        memberships,
        lambda token_counts, p: (p.T * token_counts) @ p,
        (len(domains),) * 2,
    )
    available_tokens = overlaps.sum(axis=1)
    if not (weights.any() and available_tokens.any()):
        log.warning(
            "nothing is mixed: the corpus has no tokens of a domain with a target"
        )
        return _ProjectedGradientDescent(1.0, 1.0)

    shares = weights / weights.sum()
    max_total = (
        USABLE_SUPPLY_FRACTION
        * config.max_rate
        * (available_tokens[shares > 0] / shares[shares > 0]).min()
    )
    total = (
        min(max_total, available_tokens.sum())
        if config.total_tokens is None
        else config.total_tokens
    )
    targets = shares * total
    abs_tolerance = config.tolerance * total

    # Preconditioning with the inverse overlap matrix makes 1 the right step size for every domain.
    preconditioner = np.linalg.pinv(overlaps, 1e-9, hermitian=True)
    optimizer = _ProjectedGradientDescent(
        total / available_tokens.sum(), config.max_rate
    )
    previous_totals = np.inf
    while True:
        current_totals, lookahead_totals = _sum_over_batches(
            memberships, optimizer.totals, (2, len(domains))
        )
        max_error = np.abs(targets - current_totals).max()
        max_change = np.abs(current_totals - previous_totals).max()
        if max_error <= abs_tolerance:
            return optimizer
        if (
            max_change <= abs_tolerance / 100
            or len(optimizer.steps) == config.max_steps
        ):
            log.warning(
                "a domain misses its target by %.0f of %.0f tokens", max_error, total
            )
            return optimizer
        optimizer = replace(
            optimizer,
            steps=(*optimizer.steps, preconditioner @ (targets - lookahead_totals)),
        )
        previous_totals = current_totals


def _sum_over_batches(
    memberships: DataFrame,
    batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the small matrix ``batch_fn(token_counts, posteriors)`` over all document batches."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in filter(len, batches):
            total += batch_fn(
                batch["n_tokens"].to_numpy(), list_array_to_matrix(batch["posteriors"])
            )
        yield pa.record_batch({"cell": np.arange(total.size), "part": total.ravel()})

    partial_sums = memberships.drop("doc").mapInArrow(
        sum_partition, "cell bigint, part double"
    )
    # Sum as decimals so the result does not depend on task completion order.
    sums = partial_sums.groupBy("cell").agg(
        F.sum(col("part").cast("decimal(28,9)")).cast("double")
    )
    matrix = np.zeros(shape)
    for cell, value in sums.collect():
        matrix.flat[cell] = value
    return matrix
