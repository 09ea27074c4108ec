"""Market basket analysis. A basket is the set of products purchased in one session."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, lit, size, try_divide

from shoptrail.functions.measures import PURCHASE, is_event
from shoptrail.operators.itemsets import Baskets, frequent_pairs, frequent_sets
from shoptrail.storage.scratch import materialize


def _build_baskets(events: DataFrame) -> Baskets:
    purchases = events.filter(is_event(PURCHASE))
    return Baskets.of(purchases.select("user_session", "product_id").dropna())


def products_bought_together(events: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, in both directions.

    ``confidence`` is the fraction of the product's baskets that also contain the other product.
    ``lift`` is the confidence divided by the other product's support.
    """
    baskets = _build_baskets(events)
    item_counts = materialize(baskets.item_counts(min_baskets), "products")
    confidence = col("baskets") / col("own_baskets")
    lift_denominator = col("own_baskets").cast("double") * col("other_baskets")
    return (
        frequent_pairs(baskets, min_baskets)
        .selectExpr(
            "stack(2, item, other, other, item) AS (product_id, other_product_id)",
            "baskets",
        )
        .join(item_counts.toDF("product_id", "own_baskets"), "product_id")
        .join(item_counts.toDF("other_product_id", "other_baskets"), "other_product_id")
        .select(
            "product_id",
            "other_product_id",
            "baskets",
            confidence.alias("confidence"),
            (col("baskets") * float(baskets.count) / lift_denominator).alias("lift"),
        )
    )


def frequent_baskets(
    events: DataFrame, min_baskets: int = 3, min_support: float = 0.0005
) -> DataFrame:
    """Return itemsets that meet both the ``min_baskets`` count and the ``min_support`` fraction."""
    baskets = _build_baskets(events)
    # Use Fraction so floating-point error cannot round an exact integer threshold up by one.
    threshold = max(min_baskets, math.ceil(Fraction(str(min_support)) * baskets.count))
    return frequent_sets(baskets, threshold).select(
        array_join(col("items").cast("array<string>"), ",").alias("product_ids"),
        size("items").alias("set_size"),
        "baskets",
        try_divide("baskets", lit(baskets.count)).alias("support"),
    )
