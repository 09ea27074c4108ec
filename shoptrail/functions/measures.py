"""Measures shared by fact tables, features and reports.

All measures are additive: partial aggregates can be summed to get the overall total.
Pre-aggregation, incremental merges and streaming jobs rely on this.

Monetary amounts are summed as cents in a long. This is exact up to 9e16 currency units per group
and about twice as fast as a high-precision decimal sum, which cannot use Spark's primitive buffers.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide

# Event types recognised by the jobs. Values must match exactly.
VIEW = "view"
CART = "cart"
PURCHASE = "purchase"
REMOVE_FROM_CART = "remove_from_cart"

# A decimal(10,2) fits within double precision, so the conversion to cents is lossless.
_PRICE_CENTS = "cast(rint(cast(price AS double) * 100) AS bigint)"

_MEASURES = {
    "total_events": "count(1)",
    "views": f"count_if(event_type = '{VIEW}')",
    "carts": f"count_if(event_type = '{CART}')",
    "purchases": f"count_if(event_type = '{PURCHASE}')",
    # Null (unknown revenue) only if every row in the group is a purchase with a null price.
    "revenue_cents": f"sum(if(event_type = '{PURCHASE}', {_PRICE_CENTS}, 0))",
    "price_cents": f"sum({_PRICE_CENTS})",
    "priced_events": "count(price)",
}

FUNNEL_COUNTS = ("views", "carts", "purchases")
PRICE_TOTALS = ("revenue_cents", "price_cents", "priced_events")


def totals(*measure_names: str) -> list[Column]:
    """Return aggregate expressions that compute the named measures from events."""
    return [expr(f"{_MEASURES[name]} AS {name}") for name in measure_names]


def sum_measures(*measure_names: str) -> list[Column]:
    """Return aggregate expressions that roll up measures computed at a finer grain."""
    return [F.sum(name).alias(name) for name in measure_names]


def is_event(*event_types: str) -> Column:
    """Return a predicate that matches any of the given event types."""
    return col("event_type").isin(*event_types)


def price_in_cents() -> Column:
    """Convert the ``price`` column to integer cents."""
    return expr(_PRICE_CENTS)


def cents_to_decimal(cents: Column | str, precision: int = 22) -> Column:
    """Convert integer cents to a decimal amount."""
    decimal_cents = (col(cents) if isinstance(cents, str) else cents).cast(
        "decimal(20,0)"
    )
    return (decimal_cents * Decimal("0.01")).cast(f"decimal({precision},2)")


def cents_to_decimal_or_zero(cents: Column | str, precision: int = 22) -> Column:
    """Like :func:`cents_to_decimal`, for reports that show null amounts as 0."""
    return cents_to_decimal(coalesce(cents, lit(0)), precision)


def average_price() -> Column:
    """Compute the mean price from ``price_cents`` and ``priced_events``. Ties round away from 0."""
    avg_price = try_divide(cents_to_decimal("price_cents"), col("priced_events"))
    return avg_price.cast("decimal(14,6)").alias("avg_price")


def conversion_rate() -> Column:
    """Return purchases per view, or null if there are no views."""
    return try_divide("purchases", "views").alias("conversion_rate")
