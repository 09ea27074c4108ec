"""Ranks and running totals that never sort a whole table, or a whole group, in one task."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, spark_partition_id

from shoptrail.storage.scratch import materialize

_RANGE = "_range"


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``place``.

    Spark recognises this pattern and keeps only ``limit`` rows per group and task before the
    shuffle, so hot groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def running_totals(
    df: DataFrame, order_by: Sequence[Column], amounts: dict[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Add a global running sum of each named integer amount. ``order_by`` must have no ties.

    The rows are range-partitioned. Each partition is summed independently and offset by the total
    of the preceding partitions, so only one row per partition is collected. Returns the DataFrame
    and the grand totals. The running sum of ``lit(1)`` is a row's rank.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn(_RANGE, spark_partition_id()),
        "ranges",
    )
    by_range = partitioned.groupBy(_RANGE).agg(
        *[F.sum(a).alias(name) for name, a in amounts.items()]
    )
    range_totals = {row[_RANGE]: row for row in by_range.collect()}
    window = (
        Window.partitionBy(_RANGE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    running_sums, grand_totals = {}, {}
    for name, amount in amounts.items():
        subtotals = np.zeros(max(range_totals, default=0) + 1, dtype=np.int64)
        for partition_id, row in range_totals.items():
            subtotals[partition_id] = row[name]
        offset = get(lit(subtotals.cumsum() - subtotals), col(_RANGE))
        running_sums[name] = offset + F.sum(amount).over(window)
        grand_totals[name] = int(subtotals.sum())
    return partitioned.withColumns(running_sums).drop(_RANGE), grand_totals
