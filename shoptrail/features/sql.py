"""What the feature queries return, as DuckDB SQL. Tests compare the two."""

from shoptrail.features.behaviour import FEATURE_NAMES
from shoptrail.functions.sql import (
    AVERAGE_PRICE,
    CARTS,
    IN_NOVEMBER,
    LATEST_DAY,
    PURCHASES,
    REVENUE,
    VIEWS,
)


def _features_sql(first_day: str, last_day: str) -> str:
    return f"""
    SELECT user_id, count(*) AS total_events, count(DISTINCT user_session) AS total_sessions,
           count(DISTINCT event_date) AS active_days, {VIEWS} AS total_views,
           {CARTS} AS total_carts, {PURCHASES} AS total_purchases, {REVENUE} AS total_revenue,
           {AVERAGE_PRICE} AS avg_price, count(DISTINCT category_code) AS distinct_categories,
           count(DISTINCT brand) AS distinct_brands,
           ({last_day} - max(event_date))::INT AS recency_days,
           total_events / nullif(total_sessions, 0) AS session_avg_events,
           count(*) FILTER (isodow(event_date) > 5) / total_events AS weekend_ratio,
           count(*) FILTER (hour(event_time) BETWEEN 6 AND 11) / total_events AS morning_ratio,
           distinct_categories / active_days AS category_diversity
    FROM silver_events
    WHERE event_date BETWEEN {first_day} AND {last_day}
    GROUP BY user_id
    """


def _user_has_event_sql(condition: str) -> str:
    return f"EXISTS (FROM silver_events e WHERE e.user_id = f.user_id AND {condition})::INT"


_OCTOBER_FEATURES = _features_sql("DATE '2019-10-01'", "DATE '2019-10-31'")
_NOVEMBER_PURCHASE = f"{IN_NOVEMBER} AND event_type = 'purchase'"

CHURN_FEATURES = f"SELECT *, 1 - {_user_has_event_sql(IN_NOVEMBER)} AS label FROM ({_OCTOBER_FEATURES}) f"

PROPENSITY_FEATURES = f"""
    SELECT *, {_user_has_event_sql(_NOVEMBER_PURCHASE)} AS label FROM ({_OCTOBER_FEATURES}) f
"""

SCORING_FEATURES = f"""
    SELECT {LATEST_DAY} AS ref_date, * FROM ({_features_sql(LATEST_DAY + " - 30", LATEST_DAY)})
"""

FEATURE_DRIFT = f"""
    WITH users AS (
        SELECT *, false AS is_current FROM ({_OCTOBER_FEATURES})
        UNION ALL BY NAME
        SELECT *, true AS is_current FROM ({SCORING_FEATURES})
    ), cells AS (
        SELECT is_current, unnest({list(FEATURE_NAMES)}) AS feature,
               unnest([{", ".join(FEATURE_NAMES)}]::DOUBLE[]) AS x
        FROM users
        WHERE user_id IS NOT NULL
    ), bins AS (
        SELECT feature, count(*) FILTER (NOT is_current) + 0.5 AS old_users,
               count(*) FILTER (is_current) + 0.5 AS new_users,
               old_users / sum(old_users) OVER (PARTITION BY feature) AS p,
               new_users / sum(new_users) OVER (PARTITION BY feature) AS q
        FROM cells
        GROUP BY feature, x IS NULL, if(x > 0, round(2 * log2(x)), NULL)
    ), means AS (
        SELECT feature, avg(x) FILTER (NOT is_current) AS training_mean,
               avg(x) FILTER (is_current) AS current_mean, count(DISTINCT is_current) AS sides
        FROM cells
        GROUP BY feature
    )
    SELECT feature, training_mean, current_mean,
           if(sides = 2, sum((q - p) * ln(q / p)), NULL) AS stability_index,
           CASE WHEN stability_index < 0.1 THEN 'stable' WHEN stability_index < 0.25 THEN 'shifting'
                WHEN stability_index >= 0.25 THEN 'drifted' END AS verdict
    FROM means JOIN bins USING (feature)
    GROUP BY feature, training_mean, current_mean, sides
"""


def _snapshot_sql(cutoff: str) -> str:
    after = f"event_date BETWEEN {cutoff} AND {cutoff} + 13"
    return f"""
    SELECT {cutoff} AS cutoff_date, *, 1 - {_user_has_event_sql(after)} AS churn_label,
           {_user_has_event_sql(after + " AND event_type = 'purchase'")} AS purchase_label
    FROM ({_features_sql(cutoff + " - 28", cutoff + " - 1")}) f
    """


FEATURE_SNAPSHOTS = " UNION ALL ".join(
    _snapshot_sql(f"DATE '2019-{day}'")
    for day in ("10-21", "10-28", "11-04", "11-11", "11-18")
)

ACTIVE_USERS = f"""
    SELECT DISTINCT user_id FROM silver_events WHERE user_id IS NOT NULL AND {IN_NOVEMBER}
"""

PURCHASERS = f"""
    SELECT DISTINCT user_id FROM silver_events WHERE user_id IS NOT NULL AND {_NOVEMBER_PURCHASE}
"""
