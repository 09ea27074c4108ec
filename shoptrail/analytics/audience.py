"""Audience analytics: active users, retention, RFM scores, churn and linked accounts.

Windows partitioned by user run on at most one row per day or week, so highly active accounts
do not cause skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
)

from shoptrail.features.store import Study
from shoptrail.functions.categories import top_category
from shoptrail.functions.dates import week_start
from shoptrail.functions.measures import (
    PURCHASE,
    is_event,
    cents_to_decimal,
    cents_to_decimal_or_zero,
    sum_measures,
    totals,
)
from shoptrail.operators.calendar import calendar, latest_day
from shoptrail.operators.components import connected_components
from shoptrail.operators.ranking import running_totals
from shoptrail.operators.skew import lookup_join
from shoptrail.storage.scratch import materialize

ACTIVITY_WINDOW_DAYS = (1, 7, 30)
NUM_RFM_QUANTILES = 5


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Count distinct users over the trailing 1, 7 and 30 days for each calendar day.

    A visit counts until the user's next visit or the end of the window, whichever comes first.
    This counts each user once and only explodes a small table of (day, gap to next visit).
    """
    max_days = max(ACTIVITY_WINDOW_DAYS)
    next_visit = lead("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    aliases = {days: f"active_{days}d" for days in ACTIVITY_WINDOW_DAYS}
    active_counts = (
        events.select("user_id", "event_date")
        .dropna()
        .distinct()
        .withColumn("gap", least(datediff(next_visit, "event_date"), lit(max_days)))
        .groupBy("event_date", "gap")
        .agg(count("*").alias("users"))
        .withColumn("age", explode(sequence(lit(0), col("gap") - 1)))
        .groupBy(date_add("event_date", "age").alias("event_date"))
        .agg(
            *[
                expr(f"sum(users) FILTER (WHERE age < {days}) AS {name}")
                for days, name in aliases.items()
            ]
        )
    )
    return (
        calendar(events)
        .join(active_counts, "event_date", "left")
        .fillna(0, list(aliases.values()))
        .withColumn("stickiness", try_divide(aliases[1], aliases[max_days]))
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute retention and revenue by first-visit week and number of weeks since."""
    first_week = F.min("week").over(Window.partitionBy("user_id"))
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    # Every user is active in their first week, so the maximum weekly count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        events.dropna(subset=["user_id", "event_date"])
        .groupBy("user_id", week_start("event_date").alias("week"))
        .agg(*totals("revenue_cents"))
        .withColumn("cohort_week", first_week)
        .groupBy("cohort_week", weeks_since)
        .agg(count("*").alias("active_users"), *sum_measures("revenue_cents"))
        .select(
            "cohort_week",
            "weeks_since",
            cohort_size.alias("cohort_users"),
            "active_users",
            (col("active_users") / cohort_size).alias("retention"),
            cents_to_decimal_or_zero("revenue_cents").alias("revenue"),
        )
    )


def user_lifecycle_weekly(events: DataFrame) -> DataFrame:
    """Count new, retained, returned and churned users week over week."""
    user_weeks = events.select(
        "user_id", week_start("event_date").alias("week_start")
    ).dropna()
    user_window = Window.partitionBy("user_id").orderBy("week_start")
    gap_days = datediff("week_start", lag("week_start").over(user_window))
    active_next_week = datediff(
        lead("week_start").over(user_window), "week_start"
    ).eqNullSafe(7)
    state = (
        when(gap_days.isNull(), "new")
        .when(gap_days == 7, "retained")
        .otherwise("returned")
    )

    states = ("new", "retained", "returned", "churned")
    weekly_counts = (
        user_weeks.distinct()
        .select("week_start", state.alias("state"), active_next_week.alias("stays"))
        .groupBy("week_start", "state")
        .agg(count("*").alias("present"), count_if(~col("stays")).alias("leaving"))
        .selectExpr(
            "stack(2, week_start, state, present, week_start + 7, 'churned', leaving)"
            " AS (week_start, state, users)"
        )
        .groupBy("week_start")
        .agg(
            expr("sum(users) FILTER (WHERE state != 'churned') AS active_users"),
            *[
                expr(f"sum(users) FILTER (WHERE state = '{s}') AS {s}_users")
                for s in states
            ],
        )
    )
    return (
        calendar(user_weeks, "week_start", step_days=7)
        .join(weekly_counts, "week_start", "left")
        .fillna(0)
    )


def rfm_scores(events: DataFrame) -> DataFrame:
    """Assign each buyer quintile scores (1 to 5) for recency, purchase frequency and spend.

    A score is 1 plus the number of full quintiles of buyers ranked strictly lower, so ties get
    the same score. Exact score thresholds are computed once from a histogram and then applied
    to each buyer without a sort or join.
    """
    buyers = materialize(
        events.filter(is_event(PURCHASE))
        .dropna(subset=["user_id", "event_date"])
        .groupBy("user_id")
        .agg(
            F.max("event_date").alias("last_day"), *totals("purchases", "revenue_cents")
        )
        .withColumn("recency_days", datediff(latest_day(events), "last_day"))
        .fillna(0, "revenue_cents"),
        "buyers",
    )
    metrics = {
        "recency_score": -col("recency_days").cast("bigint"),
        "frequency_score": col("purchases"),
        "spend_score": col("revenue_cents"),
    }
    scores = _quantile_scores(buyers, list(metrics.values()))
    return buyers.select(
        "user_id",
        "recency_days",
        "purchases",
        cents_to_decimal("revenue_cents").alias("total_spent"),
        *[score.alias(name) for name, score in zip(metrics, scores)],
    )


def _quantile_scores(df: DataFrame, metrics: list[Column]) -> list[Column]:
    """Build one score expression per metric, based on the fraction of rows with a lower value."""
    histogram = df.select(posexplode(array(*metrics)).alias("merit", "value"))
    histogram = histogram.groupBy("merit", "value").agg(count("*").alias("rows"))
    sort_keys = [col("merit"), col("value")]
    ranked, grand_totals = running_totals(histogram, sort_keys, {"so_far": col("rows")})

    # The per-metric histograms are concatenated, and each counts every input row exactly once.
    row_count = max(grand_totals["so_far"] // len(metrics), 1)
    score_expr = expr(
        f"1 + {NUM_RFM_QUANTILES} * ((so_far - rows) % {row_count}) div {row_count} AS grade"
    )
    thresholds = (
        ranked.groupBy("merit", score_expr).agg(F.min("value").alias("least")).collect()
    )

    scores = [lit(1) for _ in metrics]
    for index, score, min_value in sorted(thresholds):
        scores[index] = when(metrics[index] >= min_value, score).otherwise(
            scores[index]
        )
    return scores


def churn_by_category(events: DataFrame, study: Study = Study()) -> DataFrame:
    """Compute label-period churn and purchase rates by each user's top feature-period category."""
    category = col("category_level_1")
    sort_key = struct(-col("count"), category.isNull(), category)
    favourite_categories = (
        events.filter(study.features.contains() & col("user_id").isNotNull())
        .groupBy("user_id", top_category())
        .count()
        .groupBy("user_id")
        .agg(F.min(sort_key)["category_level_1"].alias("category_level_1"))
    )
    label_activity = (
        events.filter(study.labels.contains())
        .groupBy("user_id")
        .agg(*totals("purchases"))
    )
    return (
        favourite_categories.join(label_activity, "user_id", "left")
        .groupBy("category_level_1")
        .agg(
            count("*").alias("total_users"),
            count_if(col("purchases").isNull()).alias("churned_users"),
            count_if(col("purchases") > 0).alias("buying_users"),
        )
        .selectExpr(
            "*",
            "churned_users / total_users AS churn_rate",
            "buying_users / total_users AS purchase_rate",
        )
    )


def linked_user_groups(events: DataFrame) -> DataFrame:
    """Group accounts into connected components, linked directly or transitively by sessions.

    Each user in a session is linked to the session's minimum user id rather than pairwise.
    """
    session_users = events.select("user_session", "user_id").dropna()
    shared_sessions = (
        session_users.groupBy("user_session")
        .agg(F.min("user_id").alias("least"), F.max("user_id").alias("greatest"))
        .filter("least < greatest")
    )
    edges = lookup_join(
        session_users, materialize(shared_sessions, "sessions"), ["user_session"]
    )
    members = connected_components(edges.select("user_id", "least")).toDF(
        "user_id", "group_id"
    )

    group_sizes = members.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    linked_users = lookup_join(members, group_sizes, ["group_id"]).unionByName(
        group_sizes.withColumn("user_id", col("group_id"))
    )
    return (
        events.select("user_id")
        .dropna()
        .distinct()
        .join(linked_users, "user_id", "left")
        .select(
            "user_id",
            coalesce("group_id", "user_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
