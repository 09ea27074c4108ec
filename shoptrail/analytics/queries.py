"""Query entry points that run each analysis on a dataset's silver events."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import (
    assortment,
    audience,
    baskets,
    estimates,
    funnels,
    paths,
    robots,
    trends,
    visits,
)
from shoptrail.gold import facts
from shoptrail.sources.dataset import silver_events
from shoptrail.storage.scratch import scratch_path


def kpi_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly and monthly KPIs, counting each user and session once per period."""
    return trends.kpi_by_period(silver_events(spark, data_dir))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily revenue with trailing-week and month-to-date totals."""
    return trends.revenue_trend(silver_events(spark, data_dir))


def traffic_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical traffic and conversion by weekday and hour of day."""
    return trends.traffic_heatmap(silver_events(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rolling daily, weekly and monthly active users for each day."""
    return audience.rolling_active_users(silver_events(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue for weekly cohorts of first-seen users."""
    return audience.cohort_retention(silver_events(spark, data_dir))


def user_lifecycle_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returned and churned users per week."""
    return audience.user_lifecycle_weekly(silver_events(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 for recency, frequency and spend."""
    return audience.rfm_scores(silver_events(spark, data_dir))


def churn_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute November churn and purchase rates by each user's favourite category in October."""
    return audience.churn_by_category(silver_events(spark, data_dir))


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share sessions so that a household is counted once."""
    return audience.linked_user_groups(silver_events(spark, data_dir))


def category_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic, users and revenue to every level of the category hierarchy."""
    return assortment.category_drilldown(silver_events(spark, data_dir))


def brand_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic, buyers and revenue by top-level category and brand."""
    return assortment.brand_performance(silver_events(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue per month and top-level category."""
    return assortment.top_products_per_category(silver_events(spark, data_dir))


def product_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue, with cumulative shares to show revenue concentration."""
    return assortment.product_revenue_pareto(silver_events(spark, data_dir))


def funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily view, cart and purchase counts and the conversion rates between them."""
    return funnels.funnel_daily(silver_events(spark, data_dir))


def session_funnel_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily sessions that progressed from view to cart to purchase, in that order."""
    return funnels.session_funnel_ordered(silver_events(spark, data_dir))


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that viewed each product, and how many also carted and purchased it."""
    return funnels.product_funnel(silver_events(spark, data_dir))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily count and value of cart additions not purchased within 24 hours."""
    return funnels.cart_abandonment(silver_events(spark, data_dir))


def time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time from first view to first purchase, and prior views, per buyer and product."""
    return funnels.time_to_purchase(silver_events(spark, data_dir))


def visits_by_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events into visits, splitting on gaps longer than 30 minutes."""
    return visits.visits_by_inactivity(silver_events(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs purchased in the same sessions, with confidence and lift."""
    return baskets.products_bought_together(silver_events(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of any size among products purchased in the same session."""
    return baskets.frequent_baskets(silver_events(spark, data_dir))


def product_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted PageRank of products over browsing transitions."""
    return paths.product_browse_rank(silver_events(spark, data_dir))


def funnel_purchase_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of reaching a purchase from each product's view and cart states."""
    return paths.funnel_purchase_chance(silver_events(spark, data_dir))


def daily_kpi_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct users, sessions and buyers in a single pass."""
    return estimates.daily_kpi_approx(silver_events(spark, data_dir))


def price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles for views, carts and purchases in each top-level category."""
    return estimates.price_quantiles_approx(silver_events(spark, data_dir))


def heavy_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter users, products and categories by estimated share of all events."""
    return estimates.heavy_keys_approx(silver_events(spark, data_dir))


def category_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per category by day, week and month from stored daily sketches."""
    events = silver_events(spark, data_dir)
    path = scratch_path(spark, "reach")
    return estimates.category_reach(
        estimates.write_reach_sketches(events, path).read(spark)
    )


def automated_traffic_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each account and session as bot or human, listing the rules it triggered."""
    return robots.detect_robots(silver_events(spark, data_dir))


def daily_kpi_without_robots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily KPIs excluding bot traffic."""
    events = silver_events(spark, data_dir)
    return facts.daily_kpi(robots.without_robots(events, robots.detect_robots(events)))
