"""Pushing values along weighted links again and again: a sparse matrix times a vector."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoptrail.operators.skew import Salting
from shoptrail.storage.scratch import IterationCheckpointer, cached, materialize

STEPS_PER_CHECKPOINT = 5


def propagate(
    edges: DataFrame, values: DataFrame, node_cols: Sequence[str], steps: int
) -> DataFrame:
    """Run ``steps`` iterations, each setting a node to the weighted sum of its incoming values.

    ``values`` has the columns ``node_cols`` and ``value``. ``edges`` has ``node_cols`` for the
    source node, the same columns prefixed with ``to_`` for the destination node, and the
    multiplier ``weight``. A node without a row has the value 0.

    The edges are shuffled once and cached; each iteration shuffles only the values. The edges of
    high-degree nodes are salted across partitions.
    """
    materialized_edges = materialize(edges, "links")
    salting = Salting.detect(materialized_edges, node_cols)
    salted_edges = salting.scatter(materialized_edges).repartition(
        salting.fanout, *salting.join_keys
    )
    dst_cols = [col(f"to_{name}").alias(name) for name in node_cols]
    checkpointer = IterationCheckpointer(edges.sparkSession, "values")
    with cached(salted_edges):
        salted_edges.count()
        for step in range(1, steps + 1):
            messages = salted_edges.join(
                salting.replicate(values).hint("shuffle_hash"), salting.join_keys
            )
            values = (
                messages.select(
                    *dst_cols, (col("weight") * col("value")).alias("value")
                )
                .groupBy(*node_cols)
                .agg(F.sum("value").alias("value"))
            )
            if step % STEPS_PER_CHECKPOINT == 0 or step == steps:
                values = checkpointer.advance(values)
    return values
