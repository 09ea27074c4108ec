"""Schemas of the lake's core tables."""

# Event fields, in the column order of the CSV exports.
EVENT_COLUMNS = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
)

RAW_EVENTS = ", ".join(f"{name} string" for name in EVENT_COLUMNS)
BRONZE = f"{RAW_EVENTS}, ingestion_date timestamp"

TYPED_EVENTS = (
    "event_time timestamp, event_type string, product_id bigint, category_id bigint,"
    " category_code string, brand string, price decimal(10,2), user_id bigint, user_session string"
)
SILVER = f"{TYPED_EVENTS}, ingestion_date timestamp, event_date date"

CATEGORY_LEVELS = (
    "category_level_1 string, category_level_2 string, category_level_3 string,"
    " category_level_4 string"
)

DIM_DATE = (
    "date_key int, event_date date, year int, month int, day int, weekday string,"
    " is_weekend boolean"
)
DIM_CATEGORIES = f"category_code string, {CATEGORY_LEVELS}"
DIM_PRODUCTS = "product_id bigint"
DIM_BRANDS = "brand string"
DIM_USERS = "user_id bigint, first_seen_date date, total_lifetime_revenue decimal(22,2)"
DIM_PRODUCT_ATTRIBUTES = (
    f"product_id bigint, category_code string, brand string, {CATEGORY_LEVELS}"
)
DIM_PRODUCT_HISTORY = (
    "product_id bigint, valid_from date, valid_to date, category_code string, brand string,"
    " price decimal(10,2), is_current boolean"
)

DAILY_KPI = (
    "date_key int, total_events bigint, unique_users bigint, total_sessions bigint, views bigint,"
    " purchases bigint, total_revenue decimal(22,2), avg_price decimal(14,6),"
    " conversion_rate double"
)
FACT_PRODUCT_DAILY = (
    "product_id bigint, date_key int, total_events bigint, views bigint, carts bigint,"
    " purchases bigint, total_revenue decimal(22,2), avg_price decimal(14,6)"
)
FACT_USER = (
    "user_id bigint, total_events bigint, active_days bigint, purchases bigint,"
    " total_spent decimal(22,2), last_event_date date, recency_days int"
)
FACT_HOURLY_TRAFFIC = "date_key int, hour int, total_events bigint, views bigint, carts bigint, purchases bigint"
FACT_SESSION = (
    "user_session string, unique_users bigint, distinct_products bigint, started_at timestamp,"
    " ended_at timestamp, duration_seconds bigint, total_events bigint, views bigint,"
    " carts bigint, purchases bigint, revenue decimal(22,2)"
)

USER_FEATURES = (
    "user_id bigint, total_events bigint, total_sessions bigint, active_days bigint,"
    " total_views bigint, total_carts bigint, total_purchases bigint, total_revenue decimal(22,2),"
    " avg_price decimal(14,6), distinct_categories bigint, distinct_brands bigint,"
    " recency_days int, session_avg_events double, weekend_ratio double, morning_ratio double,"
    " category_diversity double"
)
LABELLED_FEATURES = f"{USER_FEATURES}, label int"
SPEND_FEATURES = f"{USER_FEATURES}, label decimal(22,2)"
SCORING_FEATURES = f"ref_date date, {USER_FEATURES}"
FEATURE_SNAPSHOTS = (
    f"cutoff_date date, {USER_FEATURES}, churn_label int, purchase_label int"
)
