"""Compare each query that can be expressed in SQL with its reference SQL run in DuckDB."""

import re

import pytest

from shoptrail.analytics import queries as analytics
from shoptrail.analytics import sql as analytics_sql
from shoptrail.features import queries as features
from shoptrail.features import sql as features_sql
from shoptrail.gold import queries as gold
from shoptrail.gold import sql as gold_sql
from shoptrail.incremental import queries as incremental
from shoptrail.incremental import sql as incremental_sql
from shoptrail.silver import queries as silver
from shoptrail.silver import sql as silver_sql
from tests.support import assert_tables_equal, physical_plan, run_sql

SQL_BY_QUERY = {
    silver.bronze_to_silver: silver_sql.TYPED_BRONZE,
    silver.typed_column_mapping: silver_sql.ACTIVITY_LOG,
    silver.silver_category_levels: silver_sql.EVENTS_WITH_CATEGORY_LEVELS,
    silver.silver_standardized: silver_sql.STANDARDIZED_EVENTS,
    silver.feed_health_daily: silver_sql.FEED_HEALTH,
    silver.bronze_typing_audit: silver_sql.TYPING_AUDIT,
    silver.bronze_quarantine: silver_sql.QUARANTINE,
    silver.late_arrival_report: silver_sql.ARRIVAL_LAGS,
    silver.silver_dedup: silver_sql.DEDUPLICATED_EVENTS,
    silver.silver_merge_load: silver_sql.MERGED_SILVER,
    silver.silver_backfill_days: silver_sql.BACKFILLED_SILVER,
    gold.silver_to_gold: gold_sql.STAR_CONTROL_TOTALS,
    gold.date_bounds: gold_sql.DATE_BOUNDS,
    gold.dim_date: gold_sql.DIM_DATE,
    gold.dim_categories: gold_sql.DIM_CATEGORIES,
    gold.dim_products: gold_sql.DIM_PRODUCTS,
    gold.dim_brands: gold_sql.DIM_BRANDS,
    gold.dim_users: gold_sql.DIM_USERS,
    gold.dim_product_attributes: gold_sql.DIM_PRODUCT_ATTRIBUTES,
    gold.dim_product_history: gold_sql.DIM_PRODUCT_HISTORY,
    gold.daily_kpi: gold_sql.DAILY_KPI,
    gold.fact_product_daily: gold_sql.FACT_PRODUCT_DAILY,
    gold.fact_user: gold_sql.FACT_USER,
    gold.fact_hourly_traffic: gold_sql.FACT_HOURLY_TRAFFIC,
    gold.fact_session: gold_sql.FACT_SESSION,
    gold.report_daily_revenue: gold_sql.DAILY_REVENUE,
    gold.report_top_categories: gold_sql.TOP_CATEGORIES,
    features.churn_features: features_sql.CHURN_FEATURES,
    features.propensity_features: features_sql.PROPENSITY_FEATURES,
    features.scoring_features_latest: features_sql.SCORING_FEATURES,
    features.feature_drift: features_sql.FEATURE_DRIFT,
    features.feature_snapshots_backfill: features_sql.FEATURE_SNAPSHOTS,
    features.active_users_window: features_sql.ACTIVE_USERS,
    features.purchasers_window: features_sql.PURCHASERS,
    incremental.daily_kpi_refresh: incremental_sql.REFRESHED_DAILY_KPI,
    incremental.fact_product_daily_merge: incremental_sql.MERGED_PRODUCT_DAILY,
    incremental.user_tables_upsert: incremental_sql.UPSERTED_USERS,
    analytics.kpi_by_period: analytics_sql.KPI_BY_PERIOD,
    analytics.revenue_trend: analytics_sql.REVENUE_TREND,
    analytics.traffic_heatmap: analytics_sql.TRAFFIC_HEATMAP,
    analytics.rolling_active_users: analytics_sql.ROLLING_ACTIVE_USERS,
    analytics.cohort_retention: analytics_sql.COHORT_RETENTION,
    analytics.user_lifecycle_weekly: analytics_sql.USER_LIFECYCLE_WEEKLY,
    analytics.rfm_scores: analytics_sql.RFM_SCORES,
    analytics.churn_by_category: analytics_sql.CHURN_BY_CATEGORY,
    analytics.linked_user_groups: analytics_sql.LINKED_USER_GROUPS,
    analytics.category_drilldown: analytics_sql.CATEGORY_DRILLDOWN,
    analytics.brand_performance: analytics_sql.BRAND_PERFORMANCE,
    analytics.top_products_per_category: analytics_sql.TOP_PRODUCTS_PER_CATEGORY,
    analytics.product_revenue_pareto: analytics_sql.PRODUCT_REVENUE_PARETO,
    analytics.funnel_daily: analytics_sql.FUNNEL_DAILY,
    analytics.session_funnel_ordered: analytics_sql.SESSION_FUNNEL_ORDERED,
    analytics.product_funnel: analytics_sql.PRODUCT_FUNNEL,
    analytics.cart_abandonment: analytics_sql.CART_ABANDONMENT,
    analytics.time_to_purchase: analytics_sql.TIME_TO_PURCHASE,
    analytics.visits_by_inactivity: analytics_sql.VISITS_BY_INACTIVITY,
    analytics.products_bought_together: analytics_sql.PRODUCTS_BOUGHT_TOGETHER,
}


@pytest.mark.parametrize("data", ["given", "empty"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql(spark, datasets, query, data):
    assert_tables_equal(
        query(spark, datasets[data]), run_sql(SQL_BY_QUERY[query], datasets[data])
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql_on_edge_cases_with_many_partitions(
    spark, datasets, as_if_large, query
):
    expected = run_sql(SQL_BY_QUERY[query], datasets["odd"])
    assert expected.num_rows > 0
    result = query(spark, datasets["odd"])
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result)
    )
    assert_tables_equal(result, expected)
