"""What the exact analyses return, as DuckDB SQL that ignores scale. Tests compare the two."""

from shoptrail.functions.sql import (
    CALENDAR,
    CONVERSION_RATE,
    FUNNEL_COUNTS,
    IN_NOVEMBER,
    IN_OCTOBER,
    LATEST_DAY,
    PURCHASES,
    REVENUE_OR_ZERO,
    TOP_CATEGORY,
    VIEWS,
)

KPI_BY_PERIOD = " UNION ALL ".join(f"""
    SELECT '{grain}' AS grain, date_trunc('{grain}', event_date)::DATE AS period_start,
           count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
           count(DISTINCT user_session) AS total_sessions, {VIEWS} AS views,
           {PURCHASES} AS purchases, {REVENUE_OR_ZERO} AS revenue,
           {CONVERSION_RATE} AS conversion_rate
    FROM silver_events
    WHERE event_date IS NOT NULL
    GROUP BY 2
    """ for grain in ("week", "month"))

REVENUE_TREND = f"""
    SELECT event_date, revenue,
           (sum(revenue) OVER (ORDER BY event_date ROWS 6 PRECEDING))::DECIMAL(32,2) AS revenue_7d,
           (sum(revenue) OVER (PARTITION BY date_trunc('month', event_date) ORDER BY event_date))
               ::DECIMAL(32,2) AS month_to_date,
           revenue::DOUBLE / nullif(lag(revenue, 7) OVER (ORDER BY event_date), 0) AS week_ratio
    FROM (
        SELECT event_date, {REVENUE_OR_ZERO} AS revenue
        FROM ({CALENDAR}) LEFT JOIN silver_events USING (event_date)
        GROUP BY event_date
    )
"""

TRAFFIC_HEATMAP = f"""
    SELECT weekday, hour(event_time)::INT AS hour, count(*) AS total_events, {VIEWS} AS views,
           {PURCHASES} AS purchases, count(*) / days AS avg_events,
           {CONVERSION_RATE} AS conversion_rate
    FROM silver_events
    JOIN (SELECT dayname(event_date) AS weekday, count(*) AS days FROM ({CALENDAR}) GROUP BY 1)
      ON weekday = dayname(event_date)
    WHERE event_time IS NOT NULL
    GROUP BY 1, 2, days
"""

ROLLING_ACTIVE_USERS = f"""
    SELECT c.event_date,
           count(DISTINCT user_id) FILTER (e.event_date = c.event_date) AS active_1d,
           count(DISTINCT user_id) FILTER (e.event_date > c.event_date - 7) AS active_7d,
           count(DISTINCT user_id) AS active_30d, active_1d / nullif(active_30d, 0) AS stickiness
    FROM ({CALENDAR}) c
    LEFT JOIN silver_events e ON e.event_date BETWEEN c.event_date - 29 AND c.event_date
    GROUP BY c.event_date
"""

_USER_WEEKS = """
    SELECT *, date_trunc('week', event_date)::DATE AS week,
           min(date_trunc('week', event_date)::DATE) OVER (PARTITION BY user_id) AS first_week
    FROM silver_events
    WHERE user_id IS NOT NULL AND event_date IS NOT NULL
"""

COHORT_RETENTION = f"""
    WITH weeks AS ({_USER_WEEKS})
    SELECT first_week AS cohort_week, ((week - first_week) // 7)::INT AS weeks_since, cohort_users,
           count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention,
           {REVENUE_OR_ZERO} AS revenue
    FROM weeks
    JOIN (SELECT first_week, count(DISTINCT user_id) AS cohort_users FROM weeks GROUP BY 1)
         USING (first_week)
    GROUP BY 1, 2, 3
"""

USER_LIFECYCLE_WEEKLY = f"""
    WITH weeks AS (SELECT DISTINCT user_id, week, first_week FROM ({_USER_WEEKS})),
    moves AS (
        SELECT coalesce(this.week, prior.week + 7) AS week_start,
               this.week IS NOT NULL AS is_here, prior.week IS NOT NULL AS was_here,
               this.week = this.first_week AS is_first
        FROM weeks this
        FULL JOIN weeks prior ON this.user_id = prior.user_id AND this.week = prior.week + 7
    )
    SELECT week_start, count(*) FILTER (is_here) AS active_users,
           count(*) FILTER (is_first) AS new_users,
           count(*) FILTER (is_here AND was_here) AS retained_users,
           count(*) FILTER (is_here AND NOT was_here AND NOT is_first) AS returned_users,
           count(*) FILTER (NOT is_here) AS churned_users
    FROM (SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week_start
          FROM weeks)
    LEFT JOIN moves USING (week_start)
    GROUP BY week_start
"""

RFM_SCORES = f"""
    SELECT *,
           (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
               AS recency_score,
           (1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER ())::INT
               AS frequency_score,
           (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER ())::INT
               AS spend_score
    FROM (
        SELECT user_id, ({LATEST_DAY} - max(event_date))::INT AS recency_days,
               count(*) AS purchases, {REVENUE_OR_ZERO} AS total_spent
        FROM silver_events
        WHERE event_type = 'purchase' AND user_id IS NOT NULL AND event_date IS NOT NULL
        GROUP BY user_id
    )
"""

CHURN_BY_CATEGORY = f"""
    WITH favourites AS (
        SELECT user_id, {TOP_CATEGORY} AS category_level_1
        FROM silver_events
        WHERE user_id IS NOT NULL AND {IN_OCTOBER}
        GROUP BY 1, 2
        QUALIFY row_number() OVER (
            PARTITION BY user_id ORDER BY count(*) DESC, category_level_1 NULLS LAST
        ) = 1
    ), november AS (
        SELECT user_id, {PURCHASES} AS purchases FROM silver_events WHERE {IN_NOVEMBER} GROUP BY 1
    )
    SELECT category_level_1, count(*) AS total_users, count(*) - count(purchases) AS churned_users,
           count(*) FILTER (purchases > 0) AS buying_users,
           churned_users / total_users AS churn_rate, buying_users / total_users AS purchase_rate
    FROM favourites LEFT JOIN november USING (user_id)
    GROUP BY category_level_1
"""

LINKED_USER_GROUPS = """
    WITH RECURSIVE logins AS (
        SELECT DISTINCT user_id, user_session FROM silver_events WHERE user_id IS NOT NULL
    ), links AS (
        SELECT DISTINCT a.user_id AS here, b.user_id AS there
        FROM logins a JOIN logins b USING (user_session)
    ), reachable(user_id, other) AS (
        SELECT user_id, user_id FROM logins
        UNION
        SELECT user_id, there FROM reachable JOIN links ON other = here
    )
    SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY user_id
"""


def _category_levels_to_depth(depth: int) -> str:
    return ", ".join(
        f"if({n} <= {depth}, string_split(category_code, '.')[{n}], NULL) AS category_level_{n}"
        for n in range(1, 5)
    )


CATEGORY_DRILLDOWN = " UNION ALL ".join(f"""
    SELECT {depth} AS depth, {_category_levels_to_depth(depth)}, count(*) AS total_events,
           count(DISTINCT user_id) AS unique_users, {FUNNEL_COUNTS}, {REVENUE_OR_ZERO} AS revenue
    FROM silver_events
    GROUP BY 2, 3, 4, 5
    """ for depth in range(5))

BRAND_PERFORMANCE = f"""
    SELECT *, revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY category_level_1), 0)
              AS revenue_share
    FROM (
        SELECT {TOP_CATEGORY} AS category_level_1, brand, {FUNNEL_COUNTS},
               count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers,
               {REVENUE_OR_ZERO} AS revenue
        FROM silver_events
        GROUP BY 1, 2
    )
"""

TOP_PRODUCTS_PER_CATEGORY = f"""
    SELECT month_start, category_level_1,
           (row_number() OVER (
               PARTITION BY month_start, category_level_1 ORDER BY revenue DESC, product_id
           ))::INT AS place,
           product_id, purchases, revenue
    FROM (
        SELECT date_trunc('month', event_date)::DATE AS month_start,
               {TOP_CATEGORY} AS category_level_1, product_id, count(*) AS purchases,
               {REVENUE_OR_ZERO} AS revenue
        FROM silver_events
        WHERE event_type = 'purchase' AND product_id IS NOT NULL AND event_date IS NOT NULL
        GROUP BY 1, 2, 3
    )
    QUALIFY place <= 10
"""

PRODUCT_REVENUE_PARETO = f"""
    SELECT product_id, revenue, row_number() OVER best_first AS place,
           (sum(revenue) OVER best_first)::DECIMAL(32,2) AS cumulative_revenue,
           cumulative_revenue::DOUBLE / sum(revenue) OVER () AS cumulative_share
    FROM (SELECT product_id, {REVENUE_OR_ZERO} AS revenue FROM silver_events GROUP BY product_id)
    WHERE product_id IS NOT NULL AND revenue > 0
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
"""

FUNNEL_DAILY = f"""
    SELECT event_date, {FUNNEL_COUNTS}, carts / nullif(views, 0) AS view_to_cart,
           purchases / nullif(carts, 0) AS cart_to_purchase, {CONVERSION_RATE} AS conversion_rate
    FROM silver_events
    GROUP BY event_date
"""

SESSION_FUNNEL_ORDERED = """
    WITH timed AS (
        SELECT *, min(event_time) FILTER (event_type = 'view') OVER (PARTITION BY user_session)
                  AS viewed_at
        FROM silver_events
        WHERE user_session IS NOT NULL AND event_time IS NOT NULL
    ), sessions AS (
        SELECT min(event_time)::DATE AS start_date, min(viewed_at) AS first_view,
               min(event_time) FILTER (event_type = 'cart' AND event_time >= viewed_at) AS cart,
               max(event_time) FILTER (event_type = 'purchase') AS last_purchase
        FROM timed
        GROUP BY user_session
    )
    SELECT start_date, count(*) AS sessions, count(first_view) AS viewed, count(cart) AS carted,
           count(*) FILTER (last_purchase >= cart) AS purchased
    FROM sessions
    GROUP BY start_date
"""

PRODUCT_FUNNEL = f"""
    SELECT product_id, count(*) FILTER (views > 0) AS viewed,
           count(*) FILTER (views > 0 AND carts > 0) AS carted,
           count(*) FILTER (views > 0 AND carts > 0 AND purchases > 0) AS purchased,
           count(*) FILTER (purchases > 0) - purchased AS purchased_otherwise,
           carted / nullif(viewed, 0) AS cart_rate, purchased / nullif(carted, 0) AS purchase_rate
    FROM (
        SELECT product_id, {FUNNEL_COUNTS}
        FROM silver_events
        WHERE product_id IS NOT NULL AND user_session IS NOT NULL
          AND event_type IN ('view', 'cart', 'purchase')
        GROUP BY product_id, user_session
    )
    GROUP BY product_id
"""

CART_ABANDONMENT = """
    SELECT event_time::DATE AS cart_date, count(*) AS carts, count(*) FILTER (is_lost) AS abandoned,
           coalesce(sum(price) FILTER (is_lost), 0)::DECIMAL(22,2) AS abandoned_value,
           abandoned / carts AS abandonment_rate
    FROM (
        SELECT *, NOT EXISTS (
            SELECT 1
            FROM silver_events p
            WHERE p.event_type = 'purchase' AND p.user_id = c.user_id
              AND p.product_id = c.product_id
              AND p.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 24 HOUR
        ) AS is_lost
        FROM silver_events c
        WHERE event_type = 'cart' AND user_id IS NOT NULL AND product_id IS NOT NULL
          AND event_time IS NOT NULL
    )
    GROUP BY 1
"""

TIME_TO_PURCHASE = """
    SELECT p.user_id, p.product_id, purchased_at, min(v.event_time) AS first_viewed_at,
           (epoch_us(purchased_at) - epoch_us(first_viewed_at)) // 1000000 AS seconds_to_purchase,
           count(v.event_time) AS prior_views, count(DISTINCT v.user_session) AS prior_sessions
    FROM (
        SELECT user_id, product_id, min(event_time) AS purchased_at
        FROM silver_events
        WHERE event_type = 'purchase' AND user_id IS NOT NULL AND product_id IS NOT NULL
          AND event_time IS NOT NULL
        GROUP BY 1, 2
    ) p
    LEFT JOIN silver_events v
      ON v.event_type = 'view' AND v.user_id = p.user_id AND v.product_id = p.product_id
     AND v.event_time <= purchased_at
    GROUP BY 1, 2, 3
"""

VISITS_BY_INACTIVITY = f"""
    WITH paused AS (
        SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
                  AS pause
        FROM silver_events
        WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    ), numbered AS (
        SELECT *, count(*) FILTER (pause IS NULL OR pause > INTERVAL 30 MINUTE)
                      OVER (PARTITION BY user_id ORDER BY event_time) AS visit_no
        FROM paused
    )
    SELECT user_id, visit_no, min(event_time) AS started_at, max(event_time) AS ended_at,
           count(*) AS total_events, {PURCHASES} AS purchases
    FROM numbered
    GROUP BY user_id, visit_no
"""

PRODUCTS_BOUGHT_TOGETHER = """
    WITH contents AS (
        SELECT user_session, product_id, count(*) OVER (PARTITION BY product_id) AS holding
        FROM silver_events
        WHERE event_type = 'purchase' AND user_session IS NOT NULL AND product_id IS NOT NULL
        GROUP BY 1, 2
    )
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS baskets,
           baskets / a.holding AS confidence,
           confidence * (SELECT count(DISTINCT user_session) FROM contents) / b.holding AS lift
    FROM contents a JOIN contents b USING (user_session)
    WHERE a.product_id <> b.product_id
    GROUP BY 1, 2, a.holding, b.holding
    HAVING baskets >= 2
"""
