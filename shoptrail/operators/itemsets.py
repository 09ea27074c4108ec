"""Exact frequent pair and itemset mining, without generating every item pair of a basket.

Two lossless pruning rules limit which items are paired. Items below the minimum support are
dropped. And for a minimum support of t, each item is skipped in its t - 1 largest baskets
(prefix filtering; Chaudhuri et al., "A Primitive Operator for Similarity Joins", 2006): a pair
that occurs in t baskets is still found in the smallest of them, and the skipped baskets are
looked up afterwards. A few baskets that contain half the catalogue are never expanded.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shoptrail.operators.ranking import top_per_group
from shoptrail.operators.skew import lookup_join
from shoptrail.storage.scratch import materialize

# Larger baskets are split into blocks of about this many items to parallelise pair generation.
BLOCK_ITEMS = 256
# Up to this basket size, generating all pairs is cheaper than looking the basket up afterwards.
SMALL_BASKET = 16


@dataclass(frozen=True)
class Baskets:
    """Basket contents as distinct ``basket``, ``item`` rows, each with the basket's size."""

    contents: DataFrame
    count: int

    @classmethod
    def of(cls, rows: DataFrame) -> "Baskets":
        """Build from two non-null columns, basket and item. Duplicate rows are dropped."""
        distinct = materialize(rows.toDF("basket", "item").distinct(), "baskets")
        sizes = distinct.groupBy("basket").agg(F.count("*").alias("size"))
        return cls(
            materialize(lookup_join(distinct, sizes, ["basket"]), "baskets"),
            sizes.count(),
        )

    def item_counts(self, min_support: int) -> DataFrame:
        """Return each ``item`` in at least ``min_support`` baskets, with its ``baskets`` count."""
        counts = self.contents.groupBy("item").agg(F.count("*").alias("baskets"))
        return counts.filter(col("baskets") >= min_support)


def frequent_pairs(baskets: Baskets, min_support: int) -> DataFrame:
    """Return pairs in at least ``min_support`` baskets, as ``item`` < ``other`` and ``baskets``."""
    counts = _pair_occurrences(baskets, min_support).groupBy("item", "other").count()
    return counts.withColumnRenamed("count", "baskets").filter(
        col("baskets") >= min_support
    )


def frequent_sets(baskets: Baskets, min_support: int) -> DataFrame:
    """Return all itemsets in at least ``min_support`` baskets, as sorted ``items`` and ``baskets``.

    Itemsets grow by one item per pass. Two frequent itemsets are joined only if they occur in
    the same basket and differ only in their last item.
    """
    itemsets = [
        baskets.item_counts(min_support).select(array("item").alias("items"), "baskets")
    ]
    candidates = _pair_occurrences(baskets, min_support).select(
        "basket", array("item").alias("stem"), col("other").alias("item")
    )
    while not (
        occurrences := _filter_by_min_support(candidates, min_support)
    ).isEmpty():
        items = array_append("stem", col("item"))
        itemsets.append(occurrences.select(items.alias("items"), "baskets").distinct())
        group_size = F.count("*").over(Window.partitionBy("basket", "stem"))
        # Materialize, or the join would reuse the window's partitioning and colocate a group's blocks.
        groups = materialize(
            occurrences.withColumn("size", group_size).filter("size > 1"), "siblings"
        )
        candidates = _pair_up(groups, ["basket", "stem"]).select(
            "basket", items.alias("stem"), col("other").alias("item")
        )
    return reduce(DataFrame.unionByName, itemsets)


def _filter_by_min_support(occurrences: DataFrame, min_support: int) -> DataFrame:
    counts = occurrences.groupBy("stem", "item").agg(F.count("*").alias("baskets"))
    # Materialize so that Spark can broadcast this side if small, or split the join if skewed.
    frequent = materialize(counts.filter(col("baskets") >= min_support), "sets")
    return materialize(occurrences.join(frequent, ["stem", "item"]), "occurrences")


def _pair_occurrences(baskets: Baskets, min_support: int) -> DataFrame:
    """Return one row per candidate pair ``item`` < ``other`` and ``basket`` that contains it."""
    multi_item = baskets.contents.filter("size > 1")
    eligible = (
        multi_item.groupBy("item")
        .count()
        .filter(col("count") >= min_support)
        .drop("count")
    )
    contents = materialize(lookup_join(multi_item, eligible, ["item"]), "baskets")
    is_large = col("size") > SMALL_BASKET
    largest_first = [desc("size"), desc("basket")]
    skipped = top_per_group(
        contents.filter(is_large), ["item"], largest_first, min_support - 1
    )
    skipped = materialize(skipped.select("basket", "item"), "skipped")
    if skipped.isEmpty():
        return _pair_up(contents, ["basket"])

    retained = contents.filter(is_large).join(skipped, ["basket", "item"], "left_anti")
    pairs = materialize(
        _pair_up(contents.filter(~is_large).unionByName(retained), ["basket"]), "pairs"
    )
    return pairs.unionByName(
        _recover_skipped_occurrences(
            pairs, skipped, contents.filter(is_large), min_support
        )
    )


def _recover_skipped_occurrences(
    pairs: DataFrame, skipped: DataFrame, contents: DataFrame, min_support: int
) -> DataFrame:
    """Return the occurrences missing from ``pairs``, for pairs that could reach ``min_support``.

    Each item is skipped in all of its baskets from some size up, so a pair's missing baskets are
    all among the skipped baskets of one of its two items.
    """
    pair_counts_by_item = (
        pairs.groupBy("item", "other")
        .count()
        .selectExpr("*", "stack(2, item, other, other, item) AS (skipper, partner)")
    )
    skipped = skipped.withColumnRenamed("item", "skipper")
    skip_counts = materialize(
        skipped.groupBy("skipper").agg(F.count("*").alias("skips")), "skips"
    )
    candidates = pair_counts_by_item.join(skip_counts, "skipper").filter(
        expr("count + skips") >= min_support
    )
    return (
        materialize(candidates, "pairs")
        .join(skipped, "skipper")
        .join(
            contents.withColumnRenamed("item", "partner"),
            ["basket", "partner"],
            "left_semi",
        )
        .select("basket", "item", "other")
        .distinct()
    )


def _pair_up(rows: DataFrame, group: list[str]) -> DataFrame:
    """Generate all ``item`` < ``other`` pairs per group. Rows must include their group's ``size``."""
    num_blocks = ceil(col("size") / BLOCK_ITEMS)
    replicated = rows.withColumn("block", explode(sequence(lit(0), num_blocks - 1)))
    bucketed = rows.select(
        *group,
        pmod(xxhash64("item"), num_blocks).alias("block"),
        col("item").alias("other"),
    )
    pairs = replicated.join(bucketed, [*group, "block"]).filter("item < other")
    return pairs.select(*group, "item", "other")
