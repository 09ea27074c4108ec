"""DuckDB reference SQL that tests use to verify the results of the silver queries."""

from shoptrail.functions.sql import CALENDAR, CATEGORY_LEVELS, VIEWS
from shoptrail.schemas import EVENT_COLUMNS


def _trim_sql(column: str) -> str:
    return rf"regexp_replace({column}, '^[ \t-\r]+|[ \t-\r]+$', '', 'g')"


def _try_cast_sql(column: str, pattern: str, sql_type: str) -> str:
    trimmed = _trim_sql(column)
    return f"if(regexp_full_match({trimmed}, '{pattern}'), try_cast({trimmed} AS {sql_type}), NULL)"


_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?( UTC|Z|[+-]\d\d:\d\d)?"
)
_CAST_EXPRS = {
    "event_time": _try_cast_sql("event_time", _TIMESTAMP_PATTERN, "TIMESTAMPTZ"),
    "product_id": _try_cast_sql("product_id", r"[+-]?\d+", "BIGINT"),
    "category_id": _try_cast_sql("category_id", r"[+-]?\d+", "BIGINT"),
    "price": _try_cast_sql(
        "price", r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", "DECIMAL(10,2)"
    ),
    "user_id": _try_cast_sql("user_id", r"[+-]?\d+", "BIGINT"),
}
_TYPED_EVENT_COLUMNS = ", ".join(
    f"{_CAST_EXPRS.get(name, name)} AS {name}" for name in EVENT_COLUMNS
)

TYPED_BRONZE = f"""
    SELECT *, event_time::DATE AS event_date
    FROM (SELECT {_TYPED_EVENT_COLUMNS}, ingestion_date FROM bronze_events)
"""

ACTIVITY_LOG = f"""
    SELECT {_CAST_EXPRS["event_time"]} AS occurred_at, event_type AS activity,
           {_CAST_EXPRS["user_id"]} AS shopper_id, {_CAST_EXPRS["price"]} AS amount,
           ingestion_date AS loaded_at
    FROM bronze_events
"""

TYPING_AUDIT = " UNION ALL ".join(f"""
    SELECT ingestion_date::DATE AS load_date, '{name}' AS column_name, count(*) AS total_rows,
           count(*) - count({name}) AS missing, count({name}) - count({cast_expr}) AS unreadable,
           count({cast_expr}) AS readable, unreadable / total_rows AS unreadable_share
    FROM bronze_events
    GROUP BY 1
    """ for name, cast_expr in _CAST_EXPRS.items())

_FAILED_COLUMN_EXPRS = ", ".join(
    f"if({name} IS NOT NULL AND {cast_expr} IS NULL, '{name}', NULL)"
    for name, cast_expr in _CAST_EXPRS.items()
)

QUARANTINE = f"""
    SELECT *, concat_ws(',', {_FAILED_COLUMN_EXPRS}) AS failed_columns
    FROM bronze_events
    WHERE failed_columns <> ''
"""

EVENTS_WITH_CATEGORY_LEVELS = f"SELECT *, {CATEGORY_LEVELS} FROM silver_events"

_STANDARDIZE_EXPRS = {
    "event_type": f"nfc_normalize(lower({_trim_sql('event_type')}))",
    "category_code": f"nfc_normalize(lower({_trim_sql('category_code')}))",
    "brand": f"nfc_normalize(lower({_trim_sql('brand')}))",
    "user_session": _trim_sql("user_session"),
}
_NULLIF_PLACEHOLDER_EXPRS = ", ".join(
    f"nullif(nullif({expr}, ''), 'null') AS {name}"
    for name, expr in _STANDARDIZE_EXPRS.items()
)

STANDARDIZED_EVENTS = (
    f"SELECT * REPLACE ({_NULLIF_PLACEHOLDER_EXPRS}) FROM silver_events"
)

FEED_HEALTH = f"""
    WITH judged AS (
        SELECT *, user_id IS NULL AS no_user, product_id IS NULL AS no_product,
               user_session IS NULL AS no_session, coalesce(price <= 0, true) AS no_price,
               coalesce(event_type NOT IN ('view', 'cart', 'purchase', 'remove_from_cart'), true)
                   AS no_type
        FROM silver_events
    ), days AS (
        SELECT event_date, count(no_user) AS total_events, {VIEWS} AS views,
               count(*) FILTER (no_user) AS without_user,
               count(*) FILTER (no_product) AS without_product,
               count(*) FILTER (no_session) AS without_session,
               count(*) FILTER (no_price) AS without_positive_price,
               count(*) FILTER (no_type) AS of_unknown_type,
               count(*) FILTER (no_user OR no_product OR no_session OR no_price OR no_type)
                   AS flawed_events
        FROM ({CALENDAR}) LEFT JOIN judged USING (event_date)
        GROUP BY event_date
    )
    SELECT *,
           median(nullif(total_events, 0))
               OVER (ORDER BY event_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual_events,
           concat_ws(',', if(total_events = 0, 'no_events', if(views = 0, 'no_views', NULL)),
                     if(total_events < usual_events / 2, 'volume_drop', NULL),
                     if(total_events > usual_events * 2, 'volume_spike', NULL),
                     if(flawed_events * 10 > total_events, 'many_flaws', NULL)) AS alerts
    FROM days
"""

ARRIVAL_LAGS = """
    SELECT event_date, (ingestion_date::DATE - event_date)::INT AS lag_days,
           count(*) AS arrived_rows,
           sum(count(*)) OVER (PARTITION BY event_date ORDER BY lag_days)
               / sum(count(*)) OVER (PARTITION BY event_date) AS complete_share
    FROM silver_events
    WHERE event_date IS NOT NULL
    GROUP BY 1, 2
"""

DEDUPLICATED_EVENTS = f"""
    SELECT {", ".join(EVENT_COLUMNS)}, min(ingestion_date) AS ingestion_date, event_date,
           count(*) AS copies
    FROM silver_events
    GROUP BY ALL
"""

_EVENT_MATCH_CONDITION = " AND ".join(
    f"held.{name} IS NOT DISTINCT FROM new.{name}" for name in EVENT_COLUMNS
)

MERGED_SILVER = f"""
    SELECT * FROM silver_events
    UNION ALL
    SELECT {", ".join(EVENT_COLUMNS)}, min(ingestion_date), event_date
    FROM ({TYPED_BRONZE}) new
    WHERE NOT EXISTS (SELECT 1 FROM silver_events held WHERE {_EVENT_MATCH_CONDITION})
    GROUP BY ALL
"""

_BACKFILL_PREDICATE = (
    "coalesce(event_date BETWEEN DATE '2019-11-01' AND DATE '2019-11-07', false)"
)

BACKFILLED_SILVER = f"""
    SELECT * FROM silver_events WHERE NOT {_BACKFILL_PREDICATE}
    UNION ALL
    SELECT * FROM ({TYPED_BRONZE}) WHERE {_BACKFILL_PREDICATE}
"""
