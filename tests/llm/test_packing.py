"""Test that sequence packing includes every token exactly once, with little padding."""

import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings, strategies
from tokenizers import Tokenizer

from shoptrail.llm import packing, queries, recipe
from shoptrail.llm.best_fit import best_fit_decreasing
from shoptrail.llm.encoding import WordEncoder, pack_ids
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    make_documents_df,
    load_sample_rows,
    random_text,
)
from tests.support import dataset_path, rows

FRAGMENTS = [
    " ",
    "\n",
    "\x01",
    "\x1c",
    "\xa0",
    "\u0301",
    "'",
    "s",
    "J",
    "Σ",
    "1",
    "<|endoftext|>",
]
TEXTS = strategies.text() | strategies.lists(strategies.sampled_from(FRAGMENTS)).map(
    "".join
)


def _read_tokenizer_definition(name):
    return Path(recipe.tokenizer_file(name)).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(_read_tokenizer_definition(recipe.PACKING_TOKENIZER))


@pytest.fixture(scope="module")
def forgetful_encoder():
    return WordEncoder(
        _read_tokenizer_definition(recipe.PACKING_TOKENIZER), remembered_words=20
    )


def _reference_chunks(tokenizer, corpus, max_length):
    for row in corpus:
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        for start in range(0, len(ids), max_length):
            chunk = ids[start : start + max_length]
            yield row["doc_id"], start, len(chunk), len(ids), pack_ids(chunk)


def _sequence_lengths(chunks):
    lengths = defaultdict(int)
    for sequence_id, offset, length in rows(chunks, "sequence_id", "offset", "length"):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())


@settings(deadline=None, database=None)
@for_all(strategies.data(), strategies.integers(1, 40))
def test_best_fit_decreasing_matches_linear_search(data, capacity):
    lengths = data.draw(strategies.lists(strategies.integers(1, capacity), max_size=60))
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)

    bins = best_fit_decreasing(lengths, capacity)
    assert sorted(item for bin_items in bins for item in bin_items) == list(
        range(len(lengths))
    )
    assert sorted(
        sum(lengths[item] for item in bin_items) for bin_items in bins
    ) == sorted(loads)


@settings(max_examples=400, deadline=None, database=None)
@for_all(strategies.lists(TEXTS, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(
    library, forgetful_encoder, texts
):
    expected = [
        pack_ids(library.encode(text, add_special_tokens=False).ids) for text in texts
    ]
    assert forgetful_encoder.encode(pa.array(texts, pa.binary())) == expected


def test_word_encoder_rejects_whitespace_sensitive_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        WordEncoder(_read_tokenizer_definition("byte_bpe_50k.json"))


def test_sample_documents_match_reference(spark, library):
    chunks = queries.packed_pieces(spark, dataset_path("sf0.01")).toArrow()
    reference_chunks = _reference_chunks(library, load_sample_rows("documents"), 4096)
    expected = sorted(
        (*metadata, zlib.crc32(ids)) for *metadata, ids in reference_chunks
    )
    assert (
        rows(chunks, "doc_id", "start", "length", "doc_tokens", "ids_crc32") == expected
    )
    lengths = _sequence_lengths(chunks)
    assert max(lengths) <= 4096 and sum(lengths) > 0.99 * 4096 * len(lengths)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_packs_edge_cases_across_multiple_tasks_and_pools(
    spark, monkeypatch, name, by_word
):
    monkeypatch.setattr(packing, "SMALLEST_TASK_BYTES", 60_000)
    packer = packing.SequencePacker(
        recipe.tokenizer_file(name), 2, 100, by_word=by_word, pool_tokens=5000
    )
    chunks = packer.pieces(make_documents_df(spark, EDGE_CASE_DOCUMENTS)).toArrow()
    expected = _reference_chunks(
        Tokenizer.from_str(_read_tokenizer_definition(name)), EDGE_CASE_DOCUMENTS, 100
    )
    assert Counter(rows(chunks, *packing.DocumentChunk._fields)) == Counter(expected)
    assert max(_sequence_lengths(chunks)) == 100


def test_sequences_concatenate_chunks_and_are_padded_unless_length_is_power_of_two(
    spark,
):
    texts = ["a " * 63, "a " * 69, random_text(1, 40)]
    docs = make_documents_df(
        spark, [make_document(n, text) for n, text in enumerate(texts)]
    )
    packer = replace(recipe.build_packer(), sequence_length=72, pad_id=7)
    expected = defaultdict(list)
    for sequence_id, _, ids in rows(
        packer.pieces(docs), "sequence_id", "offset", "token_ids"
    ):
        expected[sequence_id] += np.frombuffer(ids, "<u4").tolist()

    sequences = rows(packer.sequences(docs), "sequence_id", "n_tokens", "token_ids")
    assert {64, 70, 72} <= {n_tokens for _, n_tokens, _ in sequences}
    for sequence_id, n_tokens, ids in sequences:
        padding = [] if n_tokens.bit_count() == 1 else [7] * (72 - n_tokens)
        assert ids == pack_ids(expected.pop(sequence_id) + padding)
    assert not expected
