"""Test SimHash fingerprints, covering masks and groups against brute-force references."""

import random
import string
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from shoptrail.llm import queries, simhash
from shoptrail.llm.covering import covering_masks, find_spanning_edges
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

COLUMNS = ("doc_id", "fingerprint", "component_id")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _reference_fingerprint(text):
    words = WORD_PATTERN.findall((text or "").translate(LOWER))
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def _reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def _pairs_within_radius(values, radius=3):
    pairs = combinations(set(values), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius]


def _reference_groups(corpus):
    fingerprints = [
        (row["doc_id"], _reference_fingerprint(row["text"])) for row in corpus
    ]
    values = [value for _, value in fingerprints]
    components = _reference_components(values, _pairs_within_radius(values))

    def get_component_id(value):
        return min(
            (n for n, v in fingerprints if v in components[value] and n is not None),
            default=None,
        )

    return sort_rows(
        (doc_id, f"{value:016x}", get_component_id(value))
        for doc_id, value in fingerprints
    )


@pytest.mark.parametrize("radius", range(4))
@pytest.mark.parametrize("agreed", [0, covering_masks(3)[5], -1 << 5])
def test_every_bit_difference_is_excluded_by_some_mask(radius, agreed):
    masks = covering_masks(radius, agreed)
    free_bits = [1 << bit for bit in range(64) if not agreed >> bit & 1]
    assert all(mask & agreed == agreed != mask for mask in masks)
    for differing_bits in map(sum, combinations(free_bits, radius)):
        assert any(not mask & differing_bits for mask in masks)


@pytest.mark.parametrize(
    "bucket_size", [1024, 16], ids=["whole buckets", "split buckets"]
)
def test_spanning_edges_preserve_components_of_dense_clusters(
    spark, as_if_large, bucket_size
):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(2)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), 1 + n % 5)) for n in range(400)
    ]
    values = {(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks}
    fingerprints = spark.createDataFrame(pa.table({"value": list(values)}))
    edges = rows(find_spanning_edges(fingerprints, 3, bucket_size))
    assert _reference_components(values, edges) == _reference_components(
        values, _pairs_within_radius(values)
    )


def test_sample_documents_match_reference(spark):
    expected = _reference_groups(load_sample_rows("documents"))
    assert (
        rows(queries.simhash_groups(spark, dataset_path("sf0.01")), *COLUMNS)
        == expected
    )


def test_groups_near_duplicates_and_edge_cases_and_keeps_one_row_per_group(spark):
    near_duplicates = [
        make_document(100 + n, random_text(99, 1500 + 4 * n)) for n in range(30)
    ]
    docs = make_documents_df(spark, EDGE_CASE_DOCUMENTS + near_duplicates)
    expected = _reference_groups(EDGE_CASE_DOCUMENTS + near_duplicates)
    assert rows(simhash.group_near_duplicates(docs), *COLUMNS) == expected
    assert len({row[2] for row in expected}) + 5 < len({row[1] for row in expected})

    deduped_docs = simhash.drop_near_duplicates(docs)
    assert deduped_docs.columns == docs.columns
    # Two unrelated documents share doc_id 14.
    assert rows(deduped_docs, "doc_id") == sort_rows(
        [*{row[2:] for row in expected}, (14,)]
    )
