"""Test the domain classifier on held-out documents and token totals under fitted sampling rates."""

from collections import Counter

import pytest

from shoptrail.llm import queries, recipe
from shoptrail.llm.domains import train_domain_classifier
from shoptrail.llm.mixing import MixtureConfig, resample_corpus, plan_mixture
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    make_documents_df,
    load_sample_rows,
)
from tests.support import dataset_path, rows

# Two synthetic languages (the second is underrepresented), plus documents that mix both.
COMMON, SCARCE = "lorem ipsum ", "xyzzy plugh "
SINGLE_DOMAIN_DOCUMENTS = [
    make_document(n, (COMMON if n % 5 else SCARCE) * (5 + n)) for n in range(60)
]
MIXED_DOMAIN_DOCUMENTS = [
    make_document(100 + n, COMMON * n + SCARCE * (20 - n)) for n in range(20)
]


@pytest.fixture(scope="module")
def classifier(spark):
    label_rows = [(n, "common" if n % 5 else "scarce") for n in range(30)]
    labels = spark.createDataFrame(
        [*label_rows, (None, "x"), (31, None)], "doc_id bigint, label string"
    )
    return train_domain_classifier(
        make_documents_df(spark, SINGLE_DOMAIN_DOCUMENTS), labels
    )


def _expected_tokens(plan):
    totals = Counter()
    for row in plan:
        for domain, probability in row.memberships:
            totals[domain] += row.rate * row.n_tokens * probability
    return totals


def test_sample_mixture_matches_production_weights(spark):
    plan = queries.domain_mixture(spark, dataset_path("sf0.1")).collect()
    totals = _expected_tokens(plan)
    shares = {domain: tokens / totals.total() for domain, tokens in totals.items()}
    assert shares == pytest.approx(recipe.MIXTURE.weights, abs=0.003)
    assert sum(row.copies * row.n_tokens for row in plan) == pytest.approx(
        totals.total(), rel=0.03
    )
    assert totals.total() > 0.5 * sum(row.n_tokens for row in plan)
    assert all(0 <= row.rate <= 1 and row.copies in (0, 1) for row in plan)

    languages = {
        row["doc_id"]: row["lang"] for row in load_sample_rows("documents", "sf0.1")
    }
    labelled_ids = {row["doc_id"] for row in load_sample_rows("labels", "sf0.1")}
    held_out = [
        r
        for r in plan
        if r.doc_id not in labelled_ids and r.domain != recipe.LOW_QUALITY
    ]
    assert len(plan) == len(languages)
    assert sum(row.domain == languages[row.doc_id] for row in held_out) > 0.98 * len(
        held_out
    )


def test_scarce_domain_is_upsampled_to_target(spark, classifier, as_if_large):
    docs = make_documents_df(spark, SINGLE_DOMAIN_DOCUMENTS + MIXED_DOMAIN_DOCUMENTS)
    config = MixtureConfig(
        {"common": 1, "scarce": 4, "unheard of": 9}, total_tokens=3000, max_rate=3
    )
    plan = plan_mixture(docs, classifier, config).collect()
    assert _expected_tokens(plan) == pytest.approx(
        {"common": 600, "scarce": 2400}, abs=3
    )
    assert all(0 <= row.rate <= 3 and abs(row.copies - row.rate) < 1 for row in plan)
    assert any(0.2 < row.memberships[0].probability < 0.8 for row in plan)

    resampled_docs = resample_corpus(docs.repartition(3), classifier, config)
    assert resampled_docs.columns == docs.columns
    assert Counter(rows(resampled_docs, "doc_id")) == Counter(
        {(r.doc_id,): r.copies for r in plan}
    )


def test_infeasible_target_gives_best_effort_plan_and_is_logged(
    spark, classifier, caplog
):
    config = MixtureConfig({"scarce": 1}, total_tokens=3000, max_steps=8)
    plan = plan_mixture(
        make_documents_df(spark, SINGLE_DOMAIN_DOCUMENTS), classifier, config
    ).collect()
    assert {(row.domain, row.rate) for row in plan} == {("common", 0), ("scarce", 1)}
    assert "misses its target" in caplog.text


def test_every_edge_case_document_gets_a_sampling_rate(spark, classifier):
    config = MixtureConfig({"common": 1, "scarce": 1}, max_steps=2)
    plan = plan_mixture(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), classifier, config
    ).collect()
    assert Counter(row.doc_id for row in plan) == Counter(
        row["doc_id"] for row in EDGE_CASE_DOCUMENTS
    )
    assert all(0 <= row.rate <= 1 for row in plan)
    assert all(sum(p for _, p in row.memberships) == pytest.approx(1) for row in plan)


def test_resampling_without_labels_keeps_every_row_once(spark):
    docs = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    untrained_classifier = train_domain_classifier(docs, docs.limit(0))
    assert rows(resample_corpus(docs, untrained_classifier, recipe.MIXTURE)) == rows(
        docs
    )
