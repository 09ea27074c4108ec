"""Test token counts against the SentencePiece library."""

import random

import pytest
from hypothesis import given as for_all
from hypothesis import settings, strategies
from sentencepiece import SentencePieceProcessor

from shoptrail.llm import queries, recipe, token_counts
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    load_sample_rows,
    sort_rows,
)
from tests.support import dataset_path, rows

FRAGMENTS = [
    " ",
    "  ",
    "▁",
    "\n",
    "a",
    "aa",
    "the",
    "ing",
    "=",
    "--",
    "1",
    "<s>",
    "é",
    "語",
    "\0",
]
TEXTS = strategies.text() | strategies.lists(strategies.sampled_from(FRAGMENTS)).map(
    "".join
)


@pytest.fixture(scope="module")
def model_file():
    return recipe.tokenizer_file(recipe.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def counter(model_file):
    return token_counts.PieceCounter(model_file)


def _reference_token_counts(tokenizer, corpus):
    texts = [row["text"] or "" for row in corpus]
    return sort_rows(
        (row["doc_id"], len(text.encode()), len(ids), len(ids) > 4096)
        for row, text, ids in zip(corpus, texts, tokenizer.encode(texts))
    )


@settings(max_examples=300, deadline=None, database=None)
@for_all(strategies.lists(TEXTS, min_size=1, max_size=6))
def test_arbitrary_batches_match_reference(counter, library, texts):
    assert counter.count(texts).tolist() == list(map(len, library.encode(texts)))


@pytest.mark.parametrize("longest", [0, 10_000], ids=["from a heap", "in arrays"])
def test_merge_order_on_long_runs_matches_reference(
    counter, library, monkeypatch, longest
):
    monkeypatch.setattr(token_counts, "LONGEST_IN_ARRAYS", longest)
    rng = random.Random(3)
    texts = [
        f"{unit * count}x"
        for unit in (" ", "a", "=", "ab", "the")
        for count in range(70)
    ]
    texts += ["".join(rng.choices("etaoin", k=900)) for _ in range(5)]
    assert counter.count(texts).tolist() == list(map(len, library.encode(texts)))


def test_sample_documents_match_reference(spark, library):
    counts = queries.token_counts(spark, dataset_path("sf0.01"))
    assert rows(counts) == _reference_token_counts(
        library, load_sample_rows("documents")
    )


def test_edge_case_documents_match_reference(spark, library, model_file):
    counts = token_counts.count_tokens(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), model_file
    )
    assert rows(counts) == _reference_token_counts(library, EDGE_CASE_DOCUMENTS)
