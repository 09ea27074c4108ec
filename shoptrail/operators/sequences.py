"""Skew-resistant pairing of consecutive, time-ordered entries per key."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, struct

from shoptrail.functions.dates import time_bucket

_SLOT = "_slot"


def consecutive_entries(
    df: DataFrame,
    key: str,
    time_col: str,
    tiebreakers: Sequence[str],
    bucket_width: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Pair each distinct ``entry`` of a key with the ``following`` one, or null for the last.

    Both are structs of ``time_col`` and ``tiebreakers``, which also define the sort order. A window
    over the key alone would sort a hot key in one task. Instead, ``lead`` runs within time buckets,
    and only the first and last entry of each bucket are used to link consecutive buckets.
    """
    sort_cols = [time_col, *tiebreakers]
    bucketed = (
        df.select(key, *sort_cols)
        .distinct()
        .withColumn(_SLOT, time_bucket(time_col, bucket_width))
        .repartition(key, _SLOT)
    )
    entry = struct(*sort_cols)
    bucket_window = Window.partitionBy(key, _SLOT).orderBy(*sort_cols)
    inner_pairs = bucketed.select(
        key, entry.alias("entry"), lead(entry).over(bucket_window).alias("following")
    ).filter(col("following").isNotNull())

    key_window = Window.partitionBy(key).orderBy(_SLOT)
    boundary_pairs = (
        bucketed.groupBy(key, _SLOT)
        .agg(F.min(entry).alias("opening"), F.max(entry).alias("entry"))
        .select(key, "entry", lead("opening").over(key_window).alias("following"))
    )
    return inner_pairs.unionByName(boundary_pairs)
