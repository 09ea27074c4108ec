"""DuckDB reference SQL that tests compare against the results of the gold queries."""

from shoptrail.functions.sql import (
    AVERAGE_PRICE,
    CALENDAR,
    CATEGORY_LEVELS,
    CONVERSION_RATE,
    DATE_KEY,
    FUNNEL_COUNTS,
    LATEST_DAY,
    PURCHASES,
    REVENUE,
    REVENUE_OR_ZERO,
    VIEWS,
)

DATE_BOUNDS = "SELECT min(event_date) AS first_day, max(event_date) AS last_day FROM silver_events"

DIM_DATE = f"""
    SELECT {DATE_KEY} AS date_key, event_date, year(event_date)::INT AS year,
           month(event_date)::INT AS month, day(event_date)::INT AS day,
           dayname(event_date) AS weekday, isodow(event_date) > 5 AS is_weekend
    FROM ({CALENDAR})
"""

DIM_CATEGORIES = f"SELECT DISTINCT category_code, {CATEGORY_LEVELS} FROM silver_events"

DIM_PRODUCTS = "SELECT DISTINCT product_id FROM silver_events"

DIM_BRANDS = "SELECT DISTINCT brand FROM silver_events"

DIM_USERS = f"""
    SELECT user_id, min(event_date) AS first_seen_date, {REVENUE} AS total_lifetime_revenue
    FROM silver_events
    GROUP BY user_id
"""

DIM_PRODUCT_ATTRIBUTES = f"""
    SELECT product_id, category_code, brand, {CATEGORY_LEVELS}
    FROM silver_events
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY event_time DESC NULLS LAST, category_code DESC NULLS LAST, brand DESC NULLS LAST
    ) = 1
"""

DIM_PRODUCT_HISTORY = """
    WITH daily AS (
        SELECT product_id, event_date, category_code, brand, price
        FROM silver_events
        WHERE product_id IS NOT NULL AND event_date IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY product_id, event_date
            ORDER BY event_time DESC NULLS LAST, category_code DESC NULLS LAST,
                     brand DESC NULLS LAST, price DESC NULLS LAST
        ) = 1
    ), changes AS (
        SELECT *
        FROM daily
        WINDOW days AS (PARTITION BY product_id ORDER BY event_date)
        QUALIFY row_number() OVER days = 1
             OR category_code IS DISTINCT FROM lag(category_code) OVER days
             OR brand IS DISTINCT FROM lag(brand) OVER days
             OR price IS DISTINCT FROM lag(price) OVER days
    )
    SELECT product_id, event_date AS valid_from, lead(event_date) OVER days AS valid_to,
           category_code, brand, price, lead(event_date) OVER days IS NULL AS is_current
    FROM changes
    WINDOW days AS (PARTITION BY product_id ORDER BY event_date)
"""

DAILY_KPI_COLUMNS = f"""
    {DATE_KEY} AS date_key, count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
    count(DISTINCT user_session) AS total_sessions, {VIEWS} AS views, {PURCHASES} AS purchases,
    {REVENUE} AS total_revenue, {AVERAGE_PRICE} AS avg_price, {CONVERSION_RATE} AS conversion_rate
"""
DAILY_KPI = f"SELECT {DAILY_KPI_COLUMNS} FROM silver_events GROUP BY event_date"

PRODUCT_DAY_COLUMNS = f"""
    product_id, {DATE_KEY} AS date_key, count(*) AS total_events, {FUNNEL_COUNTS},
    {REVENUE} AS total_revenue, {AVERAGE_PRICE} AS avg_price
"""
FACT_PRODUCT_DAILY = f"""
    SELECT {PRODUCT_DAY_COLUMNS} FROM silver_events GROUP BY product_id, event_date
"""

FACT_USER_COLUMNS = f"""
    user_id, count(*) AS total_events, count(DISTINCT event_date) AS active_days,
    {PURCHASES} AS purchases, {REVENUE} AS total_spent, max(event_date) AS last_event_date,
    ({LATEST_DAY} - max(event_date))::INT AS recency_days
"""
FACT_USER = f"SELECT {FACT_USER_COLUMNS} FROM silver_events GROUP BY user_id"

FACT_HOURLY_TRAFFIC = f"""
    SELECT {DATE_KEY} AS date_key, hour(event_time)::INT AS hour, count(*) AS total_events,
           {FUNNEL_COUNTS}
    FROM silver_events
    GROUP BY 1, 2
"""

FACT_SESSION = f"""
    SELECT user_session, count(DISTINCT user_id) AS unique_users,
           count(DISTINCT product_id) AS distinct_products,
           min(event_time) AS started_at, max(event_time) AS ended_at,
           (epoch_us(ended_at) - epoch_us(started_at)) // 1000000 AS duration_seconds,
           count(*) AS total_events, {FUNNEL_COUNTS}, {REVENUE_OR_ZERO} AS revenue
    FROM silver_events
    WHERE user_session IS NOT NULL
    GROUP BY user_session
"""

# (table name, query, event count column, revenue column) for each star schema table.
_STAR = (
    ("dim_date", DIM_DATE, None, None),
    ("dim_categories", DIM_CATEGORIES, None, None),
    ("dim_products", DIM_PRODUCTS, None, None),
    ("dim_brands", DIM_BRANDS, None, None),
    ("dim_users", DIM_USERS, None, "total_lifetime_revenue"),
    ("daily_kpi", DAILY_KPI, "total_events", "total_revenue"),
    ("fact_product_daily", FACT_PRODUCT_DAILY, "total_events", "total_revenue"),
    ("fact_user", FACT_USER, "total_events", "total_spent"),
    ("fact_hourly_traffic", FACT_HOURLY_TRAFFIC, "total_events", None),
)


def _sum_or_null(column: str | None) -> str:
    return f"coalesce(sum({column}), 0)" if column else "NULL"


STAR_CONTROL_TOTALS = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, count(*) AS row_count, {_sum_or_null(events_col)}::BIGINT AS event_total,
           {_sum_or_null(revenue_col)}::DECIMAL(32,2) AS revenue_total
    FROM ({query})
    """ for name, query, events_col, revenue_col in _STAR)

DAILY_REVENUE = f"""
    SELECT event_date, {REVENUE}::DECIMAL(32,2) AS revenue
    FROM silver_events
    WHERE event_date IS NOT NULL
    GROUP BY event_date
    ORDER BY event_date
"""

TOP_CATEGORIES = f"""
    SELECT category_level_1, {VIEWS} AS total_views
    FROM silver_events JOIN ({DIM_PRODUCT_ATTRIBUTES}) USING (product_id)
    GROUP BY category_level_1
    ORDER BY total_views DESC, category_level_1 NULLS LAST
    LIMIT 5
"""
