"""Test quality metrics against a pure-Python reference, and test host-level filtering."""

import random
import re
from collections import Counter
from statistics import fmean, pvariance

import pytest
from pyspark.sql.functions import col

from shoptrail.llm import quality, queries
from shoptrail.llm.quality import MEASURES, BetaPrior
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    WORD_PATTERN,
    make_document,
    make_documents_df,
    load_sample_rows,
    sort_rows,
    random_text,
)
from tests.support import dataset_path, rows


def _reference_metrics(row):
    text = row["text"] or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        row["doc_id"],
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_sample_metrics_match_reference_and_no_good_host_is_rejected(
    spark, built_ins_only
):
    results = queries.quality_verdicts(spark, dataset_path("sf0.01")).toArrow()
    expected = sort_rows(map(_reference_metrics, load_sample_rows("documents")))
    assert rows(results, "doc_id", *MEASURES, "base_failed") == expected
    assert set(rows(results, "base_failed", "kept")) == {(True, False), (False, True)}


def test_edge_case_and_boundary_metrics_match_reference(spark, as_if_large):
    phrase = random_text(1, 25)
    boundary_cases = [
        make_document(100, random_text(2, 49)),
        make_document(101, random_text(3, 50)),
        make_document(102, f"{phrase} {random_text(4, 50)} {phrase}"),
        make_document(103, f"{phrase} {random_text(4, 49)} {phrase}"),
        make_document(104, "a a a a b c 1 b c 10 b c 1"),
    ]
    corpus = [*EDGE_CASE_DOCUMENTS, *boundary_cases]
    results = quality.evaluate_documents(
        make_documents_df(spark, corpus), col("source")
    )
    assert rows(results, "doc_id", *MEASURES, "base_failed") == sort_rows(
        map(_reference_metrics, corpus)
    )


def test_drops_all_pages_of_low_quality_host_unless_sample_is_small(spark):
    def make_pages(source, num_passing, num_failing):
        texts = [random_text(n, 60) for n in range(num_passing)] + [
            "too short"
        ] * num_failing
        return [make_document(n, text, source=source) for n, text in enumerate(texts)]

    corpus = [
        *make_pages("farm", 5, 45),
        *make_pages("unlucky", 1, 2),
        *make_pages(None, 1, 9),
    ]
    corpus += [page for n in range(12) for page in make_pages(f"site{n}", 19, 1)]
    docs = make_documents_df(spark, corpus)
    host_col = col("source")

    hosts = {row.host: row for row in quality.evaluate_hosts(docs, host_col).collect()}
    assert [name for name, row in hosts.items() if row.host_rejected] == ["farm"]
    assert 0.05 < hosts["site0"].too_short_rate < hosts["unlucky"].too_short_rate < 0.5

    filtered_docs = quality.drop_rejected(docs, host_col)
    assert filtered_docs.columns == docs.columns
    expected = {(f"site{n}",): 19 for n in range(12)} | {("unlucky",): 1, (None,): 1}
    assert Counter(rows(filtered_docs, "source")) == expected


def test_beta_prior_recovers_true_parameters():
    rng = random.Random(1)
    sizes = [rng.randrange(1, 60) for _ in range(20_000)]
    rates = []
    for size in sizes:
        true_rate = rng.betavariate(2, 8)
        rates.append(sum(rng.random() < true_rate for _ in range(size)) / size)
    prior = BetaPrior.from_moments(
        fmean(rates), pvariance(rates), fmean(1 / n for n in sizes)
    )
    assert (prior.mean, prior.weight) == pytest.approx((0.2, 10), rel=0.1)


def test_extracts_host_from_url(spark):
    urls = [("https://WWW.Example.org./a?b",), ("no address",), (None,)]
    hosts = spark.createDataFrame(urls, "url string").select(
        quality.extract_host(col("url"))
    )
    assert rows(hosts) == [(None,), (None,), ("example.org",)]
