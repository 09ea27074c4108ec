"""Find all 64-bit values within a Hamming radius of each other using covering LSH.

See Pagh, "Locality-sensitive Hashing without False Negatives" (2016). Each bit position and each
hash table is assigned a non-zero vector of radius + 1 bits. A table's mask selects the positions
whose vector has an odd dot product with the table's vector. For any ``radius`` positions, some
table's vector is orthogonal to all of theirs, so two values that differ only at those positions
collide in that table.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    lit,
)

from shoptrail.operators.skew import lookup_join
from shoptrail.storage.scratch import materialize

BITS = 64
_ALL_BITS = (1 << BITS) - 1

# Maximum number of values that a task compares pairwise in one bucket.
MAX_BUCKET_SIZE = 1024


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return signed masks such that any two values within ``radius`` match under at least one.

    The values are assumed to match under ``base_mask``, which every returned mask includes.
    """
    # Unit vectors come first, so every mask gains a bit while more than radius bits are free.
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    free_bits = [
        1 << position for position in range(BITS) if not base_mask >> position & 1
    ]
    bit_vectors = {
        bit: vectors[index % len(vectors)] for index, bit in enumerate(free_bits)
    }
    masks = [
        sum(b for b in free_bits if (bit_vectors[b] & vec).bit_count() % 2)
        for vec in vectors
    ]
    return [_to_signed((base_mask | mask) & _ALL_BITS) for mask in masks]


def find_spanning_edges(
    values: DataFrame, radius: int, bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges that give the same connected components as all pairs within ``radius``.

    The ``value`` column must be distinct. Buckets larger than ``bucket_size`` are repeatedly split
    with covering masks over the remaining bits, which bounds their size without missing any pair.
    """
    if not 0 <= radius < bucket_size.bit_length():
        raise ValueError(
            "the radius must not be negative, nor bucket_size below 2 ** radius"
        )
    masks = array(*[lit(mask).cast("bigint") for mask in covering_masks(radius)])
    edge_dfs = []
    while True:
        entries = values.select("value", explode(masks).alias("mask"))
        entries = entries.withColumn("key", expr("value & mask"))
        buckets = materialize(
            entries.groupBy("mask", "key").count().filter("count > 1"), "buckets"
        )
        small_buckets = buckets.filter(col("count") <= bucket_size)
        oversized_buckets = buckets.filter(col("count") > bucket_size)
        if oversized_buckets.isEmpty():
            edge_dfs.append(
                _find_bucket_edges(entries.join(small_buckets, ["mask", "key"]), radius)
            )
            return reduce(DataFrame.union, edge_dfs)
        collisions = materialize(
            lookup_join(entries, buckets, ["mask", "key"]), "collisions"
        )
        edge_dfs.append(
            _find_bucket_edges(collisions.filter(col("count") <= bucket_size), radius)
        )
        values = collisions.filter(col("count") > bucket_size)
        masks = _refine_masks(radius)


def _to_signed(value: int) -> int:
    return value - (1 << BITS) if value >> BITS - 1 else value


def _refine_masks(radius: int) -> Column:
    @arrow_udf("array<bigint>")
    def refine(masks: pa.Array) -> pa.Array:
        encoded = masks.dictionary_encode()
        refined_masks = [
            covering_masks(radius, mask) for mask in encoded.dictionary.to_pylist()
        ]
        return pa.array(refined_masks, pa.list_(pa.int64())).take(encoded.indices)

    return refine("mask")


def _find_bucket_edges(entries: DataFrame, radius: int) -> DataFrame:
    buckets = entries.groupBy("mask", "key").agg(collect_list("value").alias("members"))
    find_edges = partial(_find_edges_in_batches, radius=radius)
    return buckets.select("members").mapInArrow(
        find_edges, "value bigint, linked bigint"
    )


def _find_edges_in_batches(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [
            edge
            for bucket in batch["members"]
            for edge in _star_edges(bucket.as_py(), radius)
        ]
        if edges:
            yield pa.record_batch(
                [pa.array(nodes) for nodes in zip(*edges)], ["value", "linked"]
            )


def _star_edges(members: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Yield edges linking bucket members to the minimum value of their connected component."""
    unvisited = set(members)
    while len(unvisited) > 1:
        root = min(unvisited)
        unvisited.remove(root)
        frontier = [root]
        while frontier and unvisited:
            value = frontier.pop()
            neighbors = [
                x for x in unvisited if ((x ^ value) & _ALL_BITS).bit_count() <= radius
            ]
            unvisited.difference_update(neighbors)
            frontier += neighbors
            yield from ((neighbor, root) for neighbor in neighbors)
