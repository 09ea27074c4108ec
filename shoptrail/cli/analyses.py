"""Analysis registry and parameter parsing for ``shoptrail analyze``."""

import inspect
from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import DataFrame

from shoptrail.analytics import (
    assortment,
    audience,
    baskets,
    estimates,
    funnels,
    paths,
    trends,
    visits,
)
from shoptrail.features.store import Study
from shoptrail.silver import health, quality

ANALYSES: dict[str, Callable[..., DataFrame]] = {
    analysis.__name__.replace("_", "-"): analysis
    for analysis in (
        trends.kpi_by_period,
        trends.revenue_trend,
        trends.traffic_heatmap,
        audience.rolling_active_users,
        audience.cohort_retention,
        audience.user_lifecycle_weekly,
        audience.rfm_scores,
        audience.churn_by_category,
        audience.linked_user_groups,
        assortment.category_drilldown,
        assortment.brand_performance,
        assortment.top_products_per_category,
        assortment.product_revenue_pareto,
        funnels.funnel_daily,
        funnels.session_funnel_ordered,
        funnels.product_funnel,
        funnels.cart_abandonment,
        funnels.time_to_purchase,
        visits.visits_by_inactivity,
        baskets.products_bought_together,
        baskets.frequent_baskets,
        paths.product_browse_rank,
        paths.funnel_purchase_chance,
        estimates.daily_kpi_approx,
        estimates.price_quantiles_approx,
        estimates.heavy_keys_approx,
        quality.arrival_lags,
        health.feed_health,
    )
}


def run_analysis(
    name: str, events: DataFrame, study: Study, settings: Mapping[str, str]
) -> DataFrame:
    """Run an analysis, with ``settings`` for its numeric parameters. Durations are in minutes."""
    parameters = inspect.signature(ANALYSES[name]).parameters
    type_parsers = {
        int: int,
        float: float,
        timedelta: lambda text: timedelta(minutes=float(text)),
    }
    param_parsers = {
        key: type_parsers[type(parameter.default)]
        for key, parameter in parameters.items()
        if type(parameter.default) in type_parsers
    }
    if unknown_keys := settings.keys() - param_parsers.keys():
        raise ValueError(
            f"{name} takes {sorted(param_parsers)}, not {sorted(unknown_keys)}"
        )
    kwargs = {key: param_parsers[key](text) for key, text in settings.items()}
    if "study" in parameters:
        kwargs["study"] = study
    return ANALYSES[name](events, **kwargs)
