"""Full-rebuild reference queries in DuckDB SQL, used by tests to verify the incremental jobs."""

from shoptrail.gold.sql import DAILY_KPI_COLUMNS, FACT_USER_COLUMNS, PRODUCT_DAY_COLUMNS

_DELIVERY = """
    CASE WHEN ingestion_date < TIMESTAMPTZ '2019-11-01 00:00:00+00' THEN 1
         WHEN ingestion_date < TIMESTAMPTZ '2019-12-01 00:00:00+00' THEN 2
         ELSE 3 END
"""

REFRESHED_DAILY_KPI = f"""
    SELECT {DAILY_KPI_COLUMNS}, max({_DELIVERY}) AS last_delivery
    FROM silver_events
    GROUP BY event_date
"""

MERGED_PRODUCT_DAILY = f"""
    SELECT {PRODUCT_DAY_COLUMNS}, max({_DELIVERY}) AS last_delivery
    FROM silver_events
    GROUP BY product_id, event_date
"""

UPSERTED_USERS = f"""
    SELECT {FACT_USER_COLUMNS}, min(event_date) AS first_seen_date,
           max({_DELIVERY}) AS last_delivery
    FROM silver_events
    GROUP BY user_id
"""

# The key map, excluding the surrogate keys because their exact values are unspecified.
FIRST_DELIVERY_OF_IDS = " UNION ALL ".join(f"""
    SELECT '{dimension}' AS dimension, {dimension}_id AS natural_id,
           min({_DELIVERY}) AS first_delivery
    FROM silver_events
    WHERE {dimension}_id IS NOT NULL
    GROUP BY 2
    """ for dimension in ("product", "user"))

# Totals per dimension member of the star schema, also excluding the surrogate keys.
MEMBER_TOTALS = " UNION ALL ".join(
    f"""
    SELECT '{dimension}' AS dimension, {dimension}_id AS natural_id,
           min({_DELIVERY}) AS first_delivery, {fact_rows}::BIGINT AS fact_rows,
           count(*) AS total_events,
           coalesce(sum(price) FILTER (event_type = 'purchase'), 0)::DECIMAL(32,2) AS revenue
    FROM silver_events
    GROUP BY 2
    """
    for dimension, fact_rows in (
        ("product", "count(DISTINCT [event_date])"),
        ("user", "1"),
    )
)
