"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and a chain of n nodes converges in about log n iterations rather than n.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    when,
    xxhash64,
)

from shoptrail.operators.skew import Salting, hot_key_threshold
from shoptrail.session import shuffle_partitions
from shoptrail.storage.scratch import IterationCheckpointer


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two columns of non-null IDs. Roots and isolated nodes are omitted from the result.
    """
    id_cols = edges.columns
    directed = edges.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("root")
    )
    checkpointer = IterationCheckpointer(edges.sparkSession, "links")
    current = checkpointer.advance(directed.filter("node != root").distinct())
    fanout = shuffle_partitions(edges.sparkSession)
    while True:
        converged, hot_keys = _check_convergence_and_skew(
            current, hot_key_threshold(fanout)
        )
        if converged:
            return current
        # Large-star never increases a node's out-degree, so the hot keys also apply to small-star.
        current = checkpointer.advance(
            _large_star(current, Salting(["root"], hot_keys, fanout))
        )
        current = checkpointer.advance(
            _small_star(current, Salting(["node"], hot_keys, fanout))
        )


def _large_star(edges: DataFrame, root_salting: Salting) -> DataFrame:
    """Redirect each node's incoming edges to its smallest neighbour."""
    min_neighbours = (
        edges.groupBy("node").agg(F.min("root").alias("least")).toDF("root", "least")
    )
    redirected = root_salting.join(edges, min_neighbours, "left")
    return redirected.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame, node_salting: Salting) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    redirected = (
        node_salting.join(edges, min_neighbours)
        .filter("root != least")
        .select("root", "least")
    )
    return min_neighbours.union(redirected).toDF("node", "root").distinct()


def _check_convergence_and_skew(
    edges: DataFrame, threshold: float
) -> tuple[bool, list[int]]:
    """Return whether every node with an outgoing edge has degree 1, and the hashes of hot keys.

    A hot key is a node on at least ``threshold`` of the edges, so at most ``2 / threshold`` exist.
    """
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, down)")
    nodes = endpoints.groupBy("id").agg(
        bool_or("down").alias("down"), count("*").alias("links")
    )
    hot_keys = collect_list(
        when(col("links") >= threshold * edges.count(), xxhash64("id"))
    )
    return tuple(nodes.agg(expr("count_if(down AND links > 1) = 0"), hot_keys).first())
