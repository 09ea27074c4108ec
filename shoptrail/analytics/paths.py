"""Clickstream path analysis: product PageRank and Markov chain purchase probabilities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, count, get, lit, when

from shoptrail.functions.measures import CART, PURCHASE, VIEW, is_event
from shoptrail.operators.propagation import propagate
from shoptrail.operators.sequences import consecutive_entries
from shoptrail.operators.skew import lookup_join
from shoptrail.storage.scratch import materialize

# Nodes in both graphs are keyed by product id and kind. Virtual (non-product) nodes use id 0.
_NODE_COLUMNS = ("id", "kind")

_PRODUCT, _EVERY_PRODUCT = 0, 1
# This order breaks ties between events with the same timestamp.
_FUNNEL_STEPS = [VIEW, CART, PURCHASE]
_PURCHASE_STEP = _FUNNEL_STEPS.index(PURCHASE)


def product_browse_rank(
    events: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute weighted PageRank of viewed products over their within-session transitions.

    Each iteration uniformly redistributes the teleport mass and the entire rank of dangling
    nodes. A virtual node holds this uniform rank and forwards it along every product's edges,
    so the iterations run as plain propagation with no global aggregation between them.
    """
    views = events.filter(is_event(VIEW)).dropna(
        subset=["user_session", "product_id", "event_time"]
    )
    transitions = materialize(
        consecutive_entries(views, "user_session", "event_time", ["product_id"])
        .selectExpr(
            "entry.product_id AS id",
            "nullif(following.product_id, entry.product_id) AS to_id",
        )
        .groupBy("id", "to_id")
        .agg(count("to_id").alias("moves")),
        "moves",
    )
    products = materialize(
        transitions.groupBy("id").agg(F.sum("moves").alias("leaving")), "products"
    )
    uniform_weight = 1 / max(products.count(), 1)

    transition_edges = lookup_join(
        transitions.filter("to_id IS NOT NULL"), products, ["id"]
    ).select(
        "id",
        "to_id",
        lit(_PRODUCT).alias("to_kind"),
        (damping * col("moves") / col("leaving")).alias("weight"),
    )
    teleport_weight = (
        when(col("leaving") > 0, 1 - damping).otherwise(1.0) * uniform_weight
    )
    product_edges = transition_edges.union(
        products.select("id", lit(0), lit(_EVERY_PRODUCT), teleport_weight)
    )
    virtual_edges = product_edges.groupBy("to_id", "to_kind").agg(
        F.sum("weight").alias("weight")
    )
    edges = product_edges.withColumn("kind", lit(_PRODUCT)).unionByName(
        virtual_edges.withColumns({"id": lit(0), "kind": lit(_EVERY_PRODUCT)})
    )

    ranks = propagate(
        edges,
        _single_node_vector(events, _EVERY_PRODUCT, uniform_weight),
        _NODE_COLUMNS,
        iterations,
    )
    uniform_rank = ranks.filter(col("kind") == _EVERY_PRODUCT).select("value").scalar()
    return products.join(ranks.filter(col("kind") == _PRODUCT), "id", "left").select(
        col("id").alias("product_id"),
        (coalesce("value", lit(0.0)) + uniform_rank).alias("browse_rank"),
    )


def funnel_purchase_chance(events: DataFrame, max_moves: int = 20) -> DataFrame:
    """Compute purchase probability within ``max_moves`` steps of each product's view or cart.

    Sessions are truncated at their first purchase. Their transitions form a Markov chain, and
    probability propagates backwards from the absorbing purchase state, one step per iteration.
    """
    step = (array_position(lit(_FUNNEL_STEPS), col("event_type")) - 1).cast("int")
    funnel_events = (
        events.filter(is_event(*_FUNNEL_STEPS))
        .select(
            "user_session",
            "event_time",
            step.alias("kind"),
            col("product_id").alias("id"),
        )
        .dropna()
    )
    first_purchases = (
        funnel_events.filter(col("kind") == _PURCHASE_STEP)
        .groupBy("user_session")
        .agg(F.min("event_time").alias("bought_at"))
    )
    truncated_events = lookup_join(
        funnel_events, first_purchases, ["user_session"], "left"
    ).filter("bought_at IS NULL OR event_time <= bought_at")
    transitions = materialize(
        consecutive_entries(
            truncated_events, "user_session", "event_time", ["kind", "id"]
        )
        .filter(col("entry.kind") != _PURCHASE_STEP)
        .selectExpr(
            "entry.id AS to_id",
            "entry.kind AS to_kind",
            f"if(following.kind = {_PURCHASE_STEP}, 0, following.id) AS id",
            "following.kind AS kind",
        )
        .groupBy("to_id", "to_kind", *_NODE_COLUMNS)
        .agg(count("*").alias("moves")),
        "moves",
    )
    states = transitions.groupBy("to_id", "to_kind").agg(F.sum("moves").alias("visits"))

    purchase_state = _single_node_vector(events, _PURCHASE_STEP, 1.0)
    edges = (
        lookup_join(
            transitions.filter("kind IS NOT NULL"), states, ["to_id", "to_kind"]
        )
        .selectExpr(*_NODE_COLUMNS, "to_id", "to_kind", "moves / visits AS weight")
        .union(purchase_state.select(*_NODE_COLUMNS, *_NODE_COLUMNS, "value"))
    )
    probabilities = propagate(edges, purchase_state, _NODE_COLUMNS, max_moves)
    return (
        states.toDF(*_NODE_COLUMNS, "visits")
        .join(probabilities, list(_NODE_COLUMNS), "left")
        .select(
            col("id").alias("product_id"),
            get(lit(_FUNNEL_STEPS), col("kind")).alias("event_type"),
            "visits",
            coalesce("value", lit(0.0)).alias("purchase_chance"),
        )
    )


def _single_node_vector(df: DataFrame, kind: int, value: float) -> DataFrame:
    """Return a sparse vector with ``value`` at one virtual node and an implicit 0 elsewhere."""
    one_row = df.sparkSession.range(0, 1, numPartitions=1)
    return one_row.withColumns({"kind": lit(kind), "value": lit(value)})
