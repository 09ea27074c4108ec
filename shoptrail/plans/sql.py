"""Expected results of the multi-layer pipelines, expressed as full rebuilds in DuckDB SQL."""

from shoptrail.features import sql as features
from shoptrail.gold import sql as gold
from shoptrail.silver.sql import TYPED_BRONZE

_FEATURE_MEASURES = {"total_events", "recency_days", "label", "total_revenue"}

# Maps silver and each table derived from it to its SQL and its control total columns.
_CONTROL_TOTAL_SOURCES = {
    "silver": ("FROM silver_events", set()),
    "dim_date": (gold.DIM_DATE, set()),
    "dim_categories": (gold.DIM_CATEGORIES, set()),
    "dim_products": (gold.DIM_PRODUCTS, set()),
    "dim_brands": (gold.DIM_BRANDS, set()),
    "dim_users": (gold.DIM_USERS, {"total_lifetime_revenue"}),
    "daily_kpi": (gold.DAILY_KPI, {"total_events", "unique_users", "total_revenue"}),
    "fact_product_daily": (gold.FACT_PRODUCT_DAILY, {"total_events", "total_revenue"}),
    "fact_user": (gold.FACT_USER, {"total_events", "recency_days", "total_spent"}),
    "fact_hourly_traffic": (gold.FACT_HOURLY_TRAFFIC, {"total_events"}),
    "churn_features": (features.CHURN_FEATURES, _FEATURE_MEASURES),
    "propensity_features": (features.PROPENSITY_FEATURES, _FEATURE_MEASURES),
}


def _control_totals_sql(events_sql: str) -> str:
    """Build the query for every table's control totals, using ``events_sql`` in place of silver."""

    def sum_expr(columns: set[str], *candidates: str) -> str:
        return next(
            (f"coalesce(sum({name}), 0)" for name in candidates if name in columns),
            "NULL",
        )

    revenue_cols = ("total_revenue", "total_lifetime_revenue", "total_spent")
    union_sql = " UNION ALL ".join(f"""
        SELECT '{name}' AS table_name, count(*) AS row_count,
               {sum_expr(columns, "total_events")}::BIGINT AS event_total,
               {sum_expr(columns, "unique_users")}::BIGINT AS user_total,
               {sum_expr(columns, "recency_days")}::BIGINT AS recency_total,
               {sum_expr(columns, "label")}::BIGINT AS positive_labels,
               {sum_expr(columns, *revenue_cols)}::DECIMAL(32,2) AS revenue_total
        FROM ({table_sql.replace("silver_events", "held")})
        """ for name, (table_sql, columns) in _CONTROL_TOTAL_SOURCES.items())
    return f"WITH held AS MATERIALIZED ({events_sql}) {union_sql}"


TYPED_BRONZE_TOTALS = _control_totals_sql(TYPED_BRONZE)

TOTALS_AFTER_EACH_DELIVERY = " UNION ALL ".join(
    f"SELECT {number} AS delivery, * FROM ({_control_totals_sql(f'{TYPED_BRONZE} WHERE {predicate}')})"
    for number, predicate in enumerate(
        ["ingestion_date < '2019-12-01'", "ingestion_date < '2019-12-02'", "true"],
        start=1,
    )
)

_NOT_ERASED_PREDICATE = """
    user_id IS NULL OR user_id NOT IN (SELECT user_id FROM silver_events WHERE user_id % 50 = 0)
"""

TOTALS_BEFORE_AND_AFTER_ERASURE = f"""
    SELECT table_name, earlier.row_count AS rows_before, later.row_count AS rows_after,
           later.event_total, later.revenue_total
    FROM ({_control_totals_sql("FROM silver_events")}) earlier
    JOIN ({_control_totals_sql(f"FROM silver_events WHERE {_NOT_ERASED_PREDICATE}")}) later USING (table_name)
    UNION ALL
    SELECT 'bronze', count(*), count(*) FILTER (WHERE {_NOT_ERASED_PREDICATE}), NULL, NULL FROM ({TYPED_BRONZE})
"""
