"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from fractions import Fraction

import pytest

from shoptrail.llm import line_dedup, queries
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    WORD_PATTERN,
    make_document,
    make_documents_df,
    load_sample_rows,
    sort_rows,
    random_text,
)
from tests.support import dataset_path, physical_plan, rows

COLUMNS = ("doc_id", "text", "removed_lines")


def _reference_line_dedup(corpus, threshold="0.8"):
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    doc_keys = [(row["doc_id"], row["text"] or "") for row in corpus]
    seen_word_sets, results = set(), {}
    for doc_id, text in sort_rows(set(doc_keys)):
        retained_lines, removed_indices = [], []
        for line_index, line in enumerate(text.split("\n")):
            words = frozenset(WORD_PATTERN.findall(line))
            overlaps = (
                (len(words & other), len(words) + len(other))
                for other in seen_word_sets
            )
            if words and any(
                denominator * overlap >= numerator * (size_sum - overlap)
                for overlap, size_sum in overlaps
            ):
                removed_indices.append(line_index)
            else:
                retained_lines.append(line)
            seen_word_sets.add(words)
        results[doc_id, text] = (doc_id, "\n".join(retained_lines), removed_indices)
    return sort_rows(results[doc_key] for doc_key in doc_keys)


def test_sample_documents_match_reference(spark, built_ins_only):
    expected = _reference_line_dedup(load_sample_rows("documents", "sf0.001"))
    assert (
        rows(queries.line_dedup(spark, dataset_path("sf0.001")), *COLUMNS) == expected
    )
    assert any(removed_indices for _, _, removed_indices in expected)


@pytest.mark.parametrize(
    ("threshold", "settings"),
    [
        ("0.8", {}),
        ("0.8", {"BLOCK_ENTRIES": 8, "_ESTIMATE_FROM": 2}),
        ("0.5", {"RARITY_SLOTS": 4, "SHORT_LINE": 28}),
        ("1", {}),
    ],
    ids=["as in production", "in small blocks", "in a poor order", "equal sets"],
)
def test_lines_near_threshold_match_reference(
    spark, as_if_large, monkeypatch, threshold, settings
):
    for name, value in settings.items():
        monkeypatch.setattr(line_dedup, name, value)
    rng = random.Random(5)
    base_lines = [
        random_text(n, size, 400).split()
        for n, size in enumerate([1, 4, 5, 9, 10, 30, 300])
    ]

    def make_variant():
        words = [word for word in rng.choice(base_lines) if rng.random() > 0.1]
        words += random_text(
            rng.random(), rng.randrange(2 + len(words) // 8), 400
        ).split()
        return rng.choice(" \t").join(rng.sample(words, len(words)))

    corpus = [
        make_document(n, "\n".join(make_variant() for _ in range(6)))
        for n in range(150)
    ]
    report = line_dedup.report_repeated_lines(
        make_documents_df(spark, corpus), float(threshold)
    )
    assert rows(report, *COLUMNS) == _reference_line_dedup(corpus, threshold)


def test_edge_cases_and_long_near_duplicate_line_match_reference(spark):
    corpus = [
        *EDGE_CASE_DOCUMENTS,
        make_document(99, f"{random_text(10, 29_000)} {random_text(99, 500)}"),
    ]
    report = line_dedup.report_repeated_lines(make_documents_df(spark, corpus))
    assert rows(report, *COLUMNS) == _reference_line_dedup(corpus)


def test_removed_lines_still_match_later_lines_and_emptied_documents_are_dropped(spark):
    texts = ["a b c d", "a b c d e\n\nown words", "a b c d e f\n", "", None]
    docs = make_documents_df(
        spark, [make_document(n, text) for n, text in enumerate(texts)]
    )
    deduped_docs = line_dedup.remove_repeated_lines(docs)
    assert deduped_docs.columns == docs.columns
    assert rows(deduped_docs, "doc_id", "text", "row") == [
        (0, "a b c d", "row"),
        (1, "\nown words", "row"),
        (3, "", "row"),
        (4, "", "row"),
    ]


def test_frequency_table_is_not_inlined_in_plan_or_copied_per_row(spark):
    token_sets = line_dedup._token_sets(
        make_documents_df(spark, [make_document(1, "a b c\na b\na")])
    )
    plan = physical_plan(
        line_dedup._build_prefixes(token_sets, line_dedup._JaccardPredicates(4, 5))
    )
    assert len(plan) < line_dedup.RARITY_SLOTS // 10
    assert "AS by_slot" not in plan
    high, medium, low = (
        line_dedup._with_frequency_levels(token_sets).filter("size = 3").first().levels
    )
    assert high > medium > low


def test_token_unrolling_does_not_change_prefixes_or_bitmaps(spark, monkeypatch):
    corpus = [
        make_document(size, random_text(size, size))
        for size in (0, 1, 2, 63, 64, 65, 200)
    ]
    token_sets = line_dedup._token_sets(make_documents_df(spark, corpus))
    jaccard = line_dedup._JaccardPredicates(4, 5)
    columns = ("size", "bitmap", "half_bitmap", "prefix")
    expected = rows(line_dedup._build_prefixes(token_sets, jaccard), *columns)
    monkeypatch.setattr(line_dedup, "_SPELLED_OUT", 1)
    assert rows(line_dedup._build_prefixes(token_sets, jaccard), *columns) == expected


def test_splits_words_on_ascii_whitespace_and_lines_only_on_line_feed(spark):
    corpus = [
        make_document(n, f"é{separator}b")
        for n, separator in enumerate(" \t\r\x0b\x0c\n\u00a0")
    ]
    report = line_dedup.report_repeated_lines(make_documents_df(spark, corpus))
    assert rows(report, *COLUMNS) == _reference_line_dedup(corpus)


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        line_dedup.report_repeated_lines(make_documents_df(spark, []), 0)
