"""Pre-filter a DataFrame to the rows that may match another, without shuffling its rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

# Maximum number of 64-bit words in the filter, regardless of input size.
WORDS = 1 << 20
# With up to this many hashes per word, the false positive rate is about 1%.
HASHES_PER_WORD = 4

# The low bits of a row's hash select its word, and the high bits select three bits in that word.
_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {n}) & 63))" for n in (46, 52, 58)
)


def bloom_filter_rows(
    df: DataFrame, keys_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return rows of ``df`` matching ``keys_df`` on ``columns`` (null-safe), plus false positives.

    Uses a blocked Bloom filter. If ``keys_df`` exceeds the filter's capacity, a semi join on the
    hashes alone first narrows it to those present in ``df``. Only matching hashes can then saturate
    the filter, and saturation only affects performance.
    """
    row_hash = xxhash64(*columns).alias("_hash")
    hashes = keys_df.select(row_hash)
    if keys_df.count() > WORDS * HASHES_PER_WORD:
        hashes = hashes.distinct().join(
            df.select(row_hash).distinct(), "_hash", "left_semi"
        )
    word_index = pmod("_hash", lit(WORDS))
    words = hashes.groupBy(word_index).agg(bit_or(expr(_BITS))).toDF("_word", "_set")
    may_match = (word_index == col("_word")) & expr(f"({_BITS}) & ~_set = 0")
    return (
        df.select("*", row_hash)
        .join(broadcast(words), may_match, "left_semi")
        .drop("_hash")
    )
