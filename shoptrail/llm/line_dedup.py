"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Each line is treated as a set of words, represented by 64-bit hashes of their exact spelling. A line
is removed if its Jaccard similarity with any earlier line, retained or not, meets the threshold.
Lines are ordered by document id (nulls first), then by line number. Blank lines are always
retained. See :mod:`shoptrail.llm.documents` for other input edge cases.

The similarity join is exact and uses only built-in Spark functions. It follows Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection" (2008), with the bitmap filter of Sandes
et al. (2020). One earlier match is enough to remove a line, so both joins are semi joins: they stop
at the first match and never produce pairs, however many near duplicates a line has.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    floor,
    get,
    lit,
    log2,
    map_from_arrays,
    pmod,
    posexplode,
    sequence,
    shiftright,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shoptrail.llm.batches import matrix_to_list_array
from shoptrail.llm.documents import (
    WORD_CHARACTER,
    keyed_rows,
    keyed_texts,
    let,
    split_normalized_lines,
)
from shoptrail.operators.bloom import bloom_filter_rows
from shoptrail.session import default_settings
from shoptrail.storage.scratch import cached, materialize, materialized

THRESHOLD = 0.8

# Number of hash slots for word counts, which bounds the table sent to every task. Collisions
# inflate frequencies. That costs time but loses no matches: any fixed token order is correct.
RARITY_SLOTS = 1 << 20

# Lines with more tokens than this get a second bitmap, since one would let too many pairs through.
SHORT_LINE = 64

# Spark generates code for plain expressions but interprets lambdas, so this many tokens per line
# are unrolled into separate expressions. A lambda handles the rest.
_SPELLED_OUT = 64
# Sentinel that sorts after every token rank.
_NO_RANK = 1 << 62

# A token in more prefixes than this (e.g. a huge near-duplicate cluster) is salted into blocks.
BLOCK_ENTRIES = 50_000
# Skew is estimated from a 1-in-N sample of lines. This affects only how work is distributed.
_ESTIMATE_FROM = 64
_MOST_CROWDED = 1000

_SETTINGS = {
    # Each step is materialized before the next begins, so its shuffle files are not needed again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Intermediate data is mostly hashes, which do not benefit from dictionary encoding.
    "parquet.enable.dictionary": "false",
    # Collected lists hold only numbers, so many fit in memory before the sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "32768",
}
# Every token in the corpus is counted, and the default fast hash map holds too few slots.
_COUNTING_SETTINGS = {"spark.sql.codegen.aggregate.fastHashMap.capacityBit": "19"}


@dataclass(frozen=True)
class _JaccardPredicates:
    """Jaccard threshold predicates for lines ``a`` and ``b``, in exact integer arithmetic."""

    numerator: int
    denominator: int

    def prefix_length(self, size: Column) -> Column:
        """Return how many of a line's rarest tokens guarantee an overlap with any matching line."""
        max_missing = size * (self.denominator - self.numerator) / self.denominator
        return (floor(max_missing) + 1).cast("int")

    def reach(self, size: Column, position: Column) -> Column:
        """Return the maximum size of a matching line that shares no token before ``position``.

        This is the length filter at position 0 and the positional filter at later positions.
        """
        max_total_size = (
            (size - position) * (self.denominator + self.numerator) / self.numerator
        )
        return floor(max_total_size) - size

    def may_match(self) -> Column:
        """Apply the bitmap filter, which prunes most pairs, then the filters of :meth:`reach`."""
        full_xor = "(a.bitmap ^ b.bitmap)"
        half_xor = "coalesce(a.half_bitmap ^ b.half_bitmap, 0)"
        hamming_distance = expr(
            f"bigint(bit_count({half_xor}) + bit_count({full_xor} ^ {half_xor}))"
        )
        return self._allows(hamming_distance) & expr(
            "b.size <= a.reach AND a.size <= b.reach"
        )

    def matches(self) -> Column:
        overlap = F.size(array_intersect("a.tokens", "b.tokens"))
        return self._allows(expr("a.size + b.size") - 2 * overlap)

    def _allows(self, hamming_distance: Column) -> Column:
        scaled_limit = expr("a.size + b.size") * (self.denominator - self.numerator)
        return hamming_distance * (self.denominator + self.numerator) <= scaled_limit


def report_repeated_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Report each row's ``doc_id``, remaining ``text`` and zero-based ``removed_lines``."""
    return _with_line_edits(docs, threshold).select(
        "doc.doc_id",
        "text",
        "n_lines",
        F.size("removed_lines").alias("n_removed"),
        "removed_lines",
    )


def remove_repeated_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Remove duplicate lines from ``docs``, dropping rows that lose all their words."""
    remaining = _with_line_edits(docs, threshold).filter(
        (F.size("kept_lines") > 0) | ~_row_text().rlike(WORD_CHARACTER)
    )
    updated_row = col("row").withField("text", col("text"))
    return remaining.select(updated_row.alias("row")).select("row.*")


def _row_text() -> Column:
    return coalesce("row.text", lit(""))


def _with_line_edits(docs: DataFrame, threshold: float) -> DataFrame:
    def build_edit(lines: Column) -> Column:
        indices = sequence(lit(0), F.size(lines) - 1)
        removal_candidates = coalesce(array_except(indices, "kept_lines"), indices)

        def drop_lines(removed: Column) -> Column:
            remaining = transform(array_except(indices, removed), lambda i: lines[i])
            return struct(
                array_join(remaining, "\n").alias("text"),
                F.size(lines).alias("n_lines"),
                removed.alias("removed_lines"),
            )

        return let(
            F.filter(removal_candidates, lambda i: lines[i].rlike(WORD_CHARACTER)),
            drop_lines,
        )

    return (
        keyed_rows(docs)
        .join(_find_retained_lines(docs, threshold), "doc", "left")
        .withColumn("edit", let(split(_row_text(), "\n"), build_edit))
        .select("doc", "row", "kept_lines", "edit.*")
    )


def _find_retained_lines(docs: DataFrame, threshold: float) -> DataFrame:
    """Return, per ``doc``, the line numbers of its non-blank lines that have no earlier match."""
    if not 0.001 <= threshold <= 1:
        raise ValueError("the threshold must be between 0.001 and 1")
    jaccard = _JaccardPredicates(
        *Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
    )
    with (
        default_settings(docs.sparkSession, _SETTINGS),
        cached(_token_sets(docs)) as token_sets,
        materialized(_build_prefixes(token_sets, jaccard), "prefixes") as prefixes,
        materialized(_candidate_entries(prefixes, jaccard), "entries") as entries,
    ):
        prefiltered = bloom_filter_rows(token_sets, entries, ["line_hash"])
        is_later_match = (
            expr("a.place > b.place") & jaccard.may_match() & jaccard.matches()
        )
        with materialized(
            _deduplicate_lines(prefiltered).join(entries, "line_hash"), "lines"
        ) as candidates:
            retained = _exclude_matched_lines(
                prefixes.filter("size > 0"),
                _filter_matched_entries(candidates, is_later_match),
            )
            return materialize(retained, "kept-lines")


def _exclude_matched_lines(lines: DataFrame, matched: DataFrame) -> DataFrame:
    """Collect each document's line numbers in ``lines`` but not ``matched``, in one shuffle."""
    # Each matched line adds a tombstone, the bitwise complement of its number, and both cancel out.
    combined = lines.select("place.doc.*", "place.number").union(
        matched.selectExpr("place.doc.*", "~place.number")
    )
    line_numbers = collect_list("number")
    retained = array_except(
        line_numbers, transform(line_numbers, lambda n: bitwise_not(n))
    )
    # A document's lines span partitions, so map-side aggregation would build single-element lists.
    repartitioned = combined.repartition("doc_id", "digest")
    by_document = repartitioned.groupBy("doc_id", "digest").agg(
        retained.alias("kept_lines")
    )
    return by_document.select(struct("doc_id", "digest").alias("doc"), "kept_lines")


def _token_sets(docs: DataFrame) -> DataFrame:
    """Return one row per line, with its location (``place``) and distinct word hashes."""
    hashes = transform(split("line", " "), lambda word: xxhash64(word))
    return (
        keyed_texts(docs)
        .select(
            "doc",
            posexplode(split_normalized_lines(col("text"))).alias("number", "line"),
        )
        .select(
            xxhash64("line").alias("line_hash"),
            struct("doc", "number").alias("place"),
            array_except(hashes, F.array(xxhash64(lit("")))).alias("tokens"),
        )
        .withColumn("size", F.size("tokens").cast("bigint"))
    )


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Keep the earliest of rows that differ only in ``place``, combining duplicates map-side."""
    return lines.groupBy(*lines.drop("place").columns).agg(
        F.min("place").alias("place")
    )


def _frequency_levels(token_sets: DataFrame) -> DataFrame:
    """Return a single array holding the log-scaled number of lines with a token in each slot."""
    slots = token_sets.select(explode("tokens").alias("token")).select(
        _slot(col("token"))
    )
    counts = slots.groupBy("slot").count()
    grouped = counts.groupBy(floor(4 * log2("count")), shiftright("slot", 14))
    with default_settings(token_sets.sparkSession, _COUNTING_SETTINGS):
        chunks = grouped.agg(concat_ws(" ", collect_list("slot"))).collect()
    levels = np.zeros((1, RARITY_SLOTS), np.int8)
    for level, _, slot_ids in chunks:
        levels[0, list(map(int, slot_ids.split()))] = level + np.iinfo(np.int8).min
    return token_sets.sparkSession.createDataFrame(
        pa.table({"by_slot": matrix_to_list_array(levels)})
    )


def _with_frequency_levels(token_sets: DataFrame) -> DataFrame:
    """Add the frequency ``levels`` of each line's tokens."""
    # Use a scalar subquery: a literal would be embedded in every plan description Spark builds and
    # retains. Lambdas cannot contain subqueries, but a column referenced only once is inlined.
    levels = transform("tokens", lambda token: col("by_slot")[_slot(token)])
    with_lookup = token_sets.withColumn(
        "by_slot", _frequency_levels(token_sets).scalar()
    )
    return with_lookup.select(*token_sets.columns, levels.alias("levels"))


def _slot(token: Column) -> Column:
    return token.bitwiseAND(RARITY_SLOTS - 1).alias("slot")


def _build_prefixes(token_sets: DataFrame, jaccard: _JaccardPredicates) -> DataFrame:
    """Build each distinct line's ``prefix``: its leading token ranks, ordered rarest first.

    Each token also toggles one bit of ``bitmap``, and half of the tokens one of ``half_bitmap``.
    The Hamming distance between two lines' bitmaps, summed over both halves, is a lower bound on
    the number of tokens in which they differ.
    """
    head_tokens, tail_tokens = _unroll_array("tokens")
    head_levels, tail_levels = _unroll_array("levels")

    def rank_sql(token: str, level: str) -> str:
        packed_rank = (
            f"shiftleft(bigint({level}), 31) | shiftrightunsigned({token}, 33)"
        )
        return f"coalesce({packed_rank}, {_NO_RANK})"

    def build_bitmap(bit_value: str) -> Column:
        mask_sql = f"shiftleft({bit_value}, int({{0}} & 63))".format
        head_bits = " ^ ".join(
            f"coalesce({mask_sql(token)}, 0L)" for token in head_tokens
        )
        tail_bits = (
            f"aggregate({tail_tokens}, 0L, (bits, token) -> bits ^ {mask_sql('token')})"
        )
        return expr(f"{head_bits} ^ {tail_bits}")

    head_ranks = ", ".join(map(rank_sql, head_tokens, head_levels))
    tail_ranks = f"zip_with({tail_tokens}, {tail_levels}, (token, level) -> {rank_sql('token', 'level')})"
    size = col("size")
    ranks = expr(f"sort_array(concat(array({head_ranks}), {tail_ranks}))")
    prefixes = _with_frequency_levels(token_sets).select(
        *("line_hash", "place", "size"),
        build_bitmap("1L").alias("bitmap"),
        when(size > SHORT_LINE, build_bitmap("shiftrightunsigned({0}, 63)")).alias(
            "half_bitmap"
        ),
        F.slice(ranks, 1, jaccard.prefix_length(size)).alias("prefix"),
    )
    return _deduplicate_lines(prefixes)


def _unroll_array(array: str) -> tuple[list[str], str]:
    """Return SQL for each leading array element (null if out of bounds) and for the tail slice."""
    head = [f"get({array}, {index})" for index in range(_SPELLED_OUT)]
    tail = f"slice({array}, {_SPELLED_OUT + 1}, size({array}))"
    return head, f"if(size({array}) > {_SPELLED_OUT}, {tail}, array())"


def _candidate_entries(prefixes: DataFrame, jaccard: _JaccardPredicates) -> DataFrame:
    """Return an entry per prefix token that could be the first one shared with a matching line."""
    entries = (
        prefixes.select("*", posexplode("prefix").alias("position", "rank"))
        .withColumn("reach", jaccard.reach(col("size"), col("position")))
        .withColumn("rank_before", get("prefix", col("position") - 1))
        .drop("place", "prefix", "position")
        # Non-nullable columns let the join skip null checks for every pair.
        .fillna(
            {
                "rank_before": _NO_RANK,
                "line_hash": 0,
                "size": 0,
                "bitmap": 0,
                "reach": 0,
            }
        )
    )
    may_be_first = expr(f"a.rank_before != b.rank_before OR a.rank_before = {_NO_RANK}")
    is_candidate = (
        jaccard.may_match() & may_be_first & expr("a.line_hash != b.line_hash")
    )
    return _filter_matched_entries(entries, is_candidate).drop("size", "rank_before")


def _filter_matched_entries(entries: DataFrame, predicate: Column) -> DataFrame:
    """Return entries ``a`` for which some entry ``b`` of the same rank satisfies ``predicate``.

    Skewed ranks are salted into blocks, and their entries first probe their own block. This
    matches almost all near duplicates, so only the unmatched entries are replicated to every block.
    """

    def join_entries(
        left: DataFrame, right: DataFrame, join_keys: list[str], how: str
    ) -> DataFrame:
        # An opaque predicate prevents filter pushdown to either side, so both reuse one shuffle.
        conditions = [
            coalesce(predicate, lit(False)),
            *[expr(f"a.{key} = b.{key}") for key in join_keys],
        ]
        return left.alias("a").join(right.alias("b"), conditions, how)

    if not (skewed_ranks := _find_skewed_ranks(entries)):
        return join_entries(entries, entries, ["rank"], "semi")
    is_skewed = col("rank").isin(list(skewed_ranks))
    salted_keys = ["rank", "block"]
    num_blocks = map_from_arrays(
        lit(list(skewed_ranks)), lit(list(skewed_ranks.values()))
    )[col("rank")]
    non_skewed = entries.filter(~is_skewed)
    salted = entries.filter(is_skewed).withColumn(
        "block", pmod("line_hash", num_blocks)
    )
    unmatched = join_entries(salted, salted, salted_keys, "anti")
    replicated = unmatched.withColumn(
        "block", explode(sequence(lit(0), num_blocks - 1))
    )
    in_block_matches = join_entries(salted, salted, salted_keys, "semi").drop("block")
    cross_block_matches = (
        join_entries(replicated, salted, salted_keys, "semi").drop("block").distinct()
    )
    return (
        join_entries(non_skewed, non_skewed, ["rank"], "semi")
        .union(in_block_matches)
        .union(cross_block_matches)
    )


def _find_skewed_ranks(entries: DataFrame) -> dict[int, int]:
    """Return estimated block counts for the most frequent ranks that need more than one block."""
    num_blocks = ceil(count("*") * _ESTIMATE_FROM / BLOCK_ENTRIES).alias("blocks")
    block_counts = (
        entries.filter(col("line_hash") % _ESTIMATE_FROM == 0)
        .groupBy("rank")
        .agg(num_blocks)
    )
    return dict(
        block_counts.filter("blocks > 1").orderBy(desc("blocks")).head(_MOST_CROWDED)
    )
