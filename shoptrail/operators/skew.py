"""Data skew handling: hot key detection, salted joins and per-group repartitioning."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from shoptrail.session import shuffle_partitions

# With sketches of this size, the estimation error is below 0.05% of the row count.
MAX_TRACKED_VALUES = 10_000
MIN_HOT_KEY_FRACTION = 0.001
# Per-task sketches are merged in this many groups, so that no single task merges them all.
MERGE_GROUPS = 256

SALT = "_salt"


def heavy_hitters(
    df: DataFrame, exprs: dict[str, Column], min_fraction: float
) -> DataFrame:
    """Find the values in at least ``min_fraction`` of the rows, for each named bigint expression.

    Runs in one pass with fixed memory per task, without shuffling the values themselves. Returns
    ``name``, ``value`` (which may be null) and ``estimate``, the value's approximate row count.
    """
    if min_fraction < MIN_HOT_KEY_FRACTION:
        raise ValueError(
            f"shares below {MIN_HOT_KEY_FRACTION} drown in the error of the sketch"
        )
    sketches = [
        F.expr(
            f"approx_top_k({name}, {MAX_TRACKED_VALUES}, {MAX_TRACKED_VALUES}) AS {name}"
        )
        for name in exprs
    ]
    # Prepend each group's row count as an extra entry, so the same pass also gives the total.
    entries = "array_prepend(top, named_struct('item', 0L, 'count', _rows))"
    total_rows = F.max(when(col("is_total"), col("estimate"))).over(
        Window.partitionBy("name")
    )
    return (
        df.select(*[expr.alias(name) for name, expr in exprs.items()])
        .groupBy(spark_partition_id() % MERGE_GROUPS)
        .agg(count("*").alias("_rows"), *sketches)
        .unpivot("_rows", list(exprs), "name", "top")
        .selectExpr("name", f"posexplode({entries}) AS (index, entry)")
        .groupBy(
            "name", col("entry.item").alias("value"), F.expr("index = 0 AS is_total")
        )
        .agg(F.sum("entry.count").alias("estimate"))
        .withColumn("is_heavy", col("estimate") >= total_rows * min_fraction)
        .filter("is_heavy AND NOT is_total")
        .select("name", "value", "estimate")
    )


def hot_key_threshold(num_partitions: int) -> float:
    """Return the minimum fraction of all rows at which a key is considered hot."""
    return max(0.5 / num_partitions, MIN_HOT_KEY_FRACTION)


@dataclass(frozen=True)
class Salting:
    """Salts a table's hot keys to distribute their rows over ``fanout`` partitions of a join.

    Salting only affects which task processes a row. The join result is the same regardless of
    which keys are treated as hot.
    """

    keys: Sequence[str]
    hot_hashes: Sequence[int]
    fanout: int

    @classmethod
    def detect(cls, df: DataFrame, keys: Sequence[str]) -> "Salting":
        """Scan ``df`` for keys that would fill half a shuffle partition (at most 1,000 keys)."""
        fanout = shuffle_partitions(df.sparkSession)
        hot_keys = heavy_hitters(
            df, {"key": xxhash64(*keys)}, hot_key_threshold(fanout)
        )
        return cls(keys, [row.value for row in hot_keys.collect()], fanout)

    @property
    def join_keys(self) -> list[str]:
        return [*self.keys, SALT] if self.hot_hashes else list(self.keys)

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign a salt to each row of a hot key. The salt is deterministic across task retries."""
        if not self.hot_hashes:
            return df
        salt = pmod(F.hash(*df.columns, spark_partition_id()), lit(self.fanout))
        return df.withColumn(SALT, when(self._is_hot(), salt).otherwise(0))

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each hot key's lookup row once per salt value."""
        if not self.hot_hashes:
            return lookup
        max_salt = when(self._is_hot(), self.fanout - 1).otherwise(0)
        return lookup.withColumn(SALT, explode(sequence(lit(0), max_salt)))

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Inner- or left-join ``df`` to a ``lookup`` that has one row per key."""
        return (
            self.scatter(df)
            .join(self.replicate(lookup), self.join_keys, how)
            .drop(SALT)
        )

    def _is_hot(self) -> Column:
        return xxhash64(*self.keys).isin(self.hot_hashes)


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join ``df`` to a ``lookup`` that has one row per key, salting hot keys.

    Adaptive query execution does not split a skewed join next to an aggregation on the same keys,
    which is how lookups are built. ``df`` is read twice, so it should be a plain scan.
    """
    return Salting.detect(df, keys).join(df, lookup, how)


def repartition_by_group(
    df: DataFrame, column: str, partition_counts: Mapping[object, int]
) -> DataFrame:
    """Distribute each value of ``column`` over dedicated partitions, per ``partition_counts``.

    Unlike with hash partitioning, no two groups share a task, so large groups cannot collide.
    Rows with an unlisted value go to the first partition.
    """
    if not partition_counts:
        return df
    *offsets, total = accumulate(partition_counts.values(), initial=0)
    ranges = {
        "_group": list(partition_counts),
        "_first": offsets,
        "_count": list(partition_counts.values()),
    }
    # Small enough to broadcast: one row per entry of the caller's mapping.
    ranges_df = broadcast(df.sparkSession.createDataFrame(pa.table(ranges)))
    partition_id = col("_first") + pmod(
        F.hash(*df.columns, spark_partition_id()), "_count"
    )
    joined = df.join(ranges_df, col(column).eqNullSafe(col("_group")), "left")
    return joined.repartitionById(total, partition_id.cast("int")).select(*df.columns)
