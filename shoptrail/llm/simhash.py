"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002).

Two documents share an edge if their fingerprints are within Hamming distance ``radius``, and each
group is a connected component. No matches are missed: see :mod:`shoptrail.llm.covering`.

A text without words has fingerprint zero and is matched like any other. A group's representative
is its smallest ``doc_id``, with nulls ordered last. See :mod:`shoptrail.llm.documents` for other
edge cases.
"""

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lower, lpad, struct

from shoptrail.llm.batches import map_texts
from shoptrail.llm.covering import BITS, find_spanning_edges
from shoptrail.llm.documents import keyed_texts, select_unique_documents
from shoptrail.operators.components import connected_components
from shoptrail.operators.skew import lookup_join
from shoptrail.storage.scratch import materialize, materialized

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. ASCII letters
    are lowercased, and repeated shingles count each time. A text with fewer than
    ``shingle_words`` words is treated as one shingle.
    """
    words = text.lower().split()
    shifted = [words[start:] for start in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return ``doc_id``, hex ``fingerprint``, ``component_id`` and ``component_size`` per row."""
    members = _assign_components(docs, shingle_words, radius)
    return lookup_join(members, _summarize_components(members), ["root"]).select(
        "doc.doc_id",
        lower(lpad(F.hex("value"), BITS // 4, "0")).alias("fingerprint"),
        col("representative.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one representative row per near-duplicate group."""
    groups = _summarize_components(_assign_components(docs, shingle_words, radius))
    return select_unique_documents(
        docs, groups.select(col("representative").alias("doc"))
    )


def _assign_components(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each ``doc``, its fingerprint (``value``) and its component's minimum (``root``)."""
    if shingle_words < 1:
        raise ValueError("a shingle must have at least one word")

    def hash_batch(texts: list[bytes]) -> list[list[int]]:
        return [[fingerprint(text, shingle_words) for text in texts]]

    with (
        materialized(
            map_texts(keyed_texts(docs), hash_batch, "value bigint"), "prints"
        ) as hashes,
        materialized(
            hashes.select("value").distinct(), "distinct-prints"
        ) as distinct_hashes,
    ):
        roots = connected_components(find_spanning_edges(distinct_hashes, radius)).toDF(
            "value", "root"
        )
        members = lookup_join(hashes, roots, ["value"], "left")
        return materialize(
            members.withColumn("root", coalesce("root", "value")), "groups"
        )


def _summarize_components(members: DataFrame) -> DataFrame:
    representative = F.min(struct(isnull("doc.doc_id"), "doc"))["doc"]
    return members.groupBy("root").agg(
        representative.alias("representative"), count("*").alias("component_size")
    )
