"""Brute-force checks for analyses with no reference SQL, and parameter tests for the rest."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from shoptrail.analytics import estimates, funnels, queries, robots, visits
from shoptrail.gold.facts import daily_kpi
from shoptrail.sources.dataset import silver_events
from tests.support import (
    assert_tables_equal,
    parse_utc,
    dataset_path,
    make_event,
    rows,
    silver,
)

FUNNEL_STEPS = ["view", "cart", "purchase"]
ALL_DATASETS = pytest.mark.parametrize("data", ["given", "odd", "empty"])


def _read_non_null_events(data_dir, *columns):
    """Return a dataset's silver events that have no nulls in ``columns``."""
    table = pq.read_table(f"{data_dir}/silver_events.parquet")
    return [
        row
        for row in table.to_pylist()
        if all(row[name] is not None for name in columns)
    ]


def _read_session_events(data_dir, steps):
    """Return the sorted, distinct (time, step, product) tuples for each session."""
    sessions = defaultdict(set)
    for row in _read_non_null_events(
        data_dir, "user_session", "event_time", "product_id"
    ):
        if row["event_type"] in steps:
            event = (
                row["event_time"],
                FUNNEL_STEPS.index(row["event_type"]),
                row["product_id"],
            )
            sessions[row["user_session"]].add(event)
    return [sorted(events) for events in sessions.values()]


def _get_top_level_category(row):
    return row["category_code"] and row["category_code"].split(".")[0]


@ALL_DATASETS
def test_browse_rank_matches_twenty_pagerank_iterations(
    spark, datasets, as_if_large, data
):
    edges = defaultdict(Counter)
    paths = [
        [event[2] for event in events]
        for events in _read_session_events(datasets[data], ["view"])
    ]
    for src, dst in (
        edge for path in paths for edge in pairwise(path) if edge[0] != edge[1]
    ):
        edges[src][dst] += 1
    products = {product for path in paths for product in path}
    rank = {product: 1 / len(products) for product in products}
    for _ in range(20):
        dangling_mass = sum(
            value for product, value in rank.items() if product not in edges
        )
        next_rank = {
            product: (0.15 + 0.85 * dangling_mass) / len(products)
            for product in products
        }
        for src, weights in edges.items():
            for dst, weight in weights.items():
                next_rank[dst] += 0.85 * rank[src] * weight / weights.total()
        rank = next_rank

    result = rows(queries.product_browse_rank(spark, datasets[data]))
    assert result == [
        (key, pytest.approx(rank[key], rel=1e-10)) for key in sorted(rank)
    ]


@ALL_DATASETS
def test_purchase_probability_matches_twenty_step_markov_chain(
    spark, datasets, as_if_large, data
):
    transitions = defaultdict(Counter)
    for events in _read_session_events(datasets[data], FUNNEL_STEPS):
        path = [
            "bought" if step == 2 else (product, FUNNEL_STEPS[step])
            for _, step, product in events
        ]
        path = path[: path.index("bought") + 1] if "bought" in path else [*path, "left"]
        for src, dst in pairwise(path):
            transitions[src][dst] += 1
    probability = {"bought": 1}
    for _ in range(20):
        probability = {"bought": 1} | {
            src: sum(n * probability.get(dst, 0) for dst, n in counts.items())
            / counts.total()
            for src, counts in transitions.items()
        }

    assert rows(queries.funnel_purchase_chance(spark, datasets[data])) == [
        (
            *state,
            transitions[state].total(),
            pytest.approx(probability[state], rel=1e-10),
        )
        for state in sorted(transitions)
    ]


@ALL_DATASETS
def test_frequent_baskets_finds_all_itemsets_with_min_support_of_three(
    spark, datasets, data
):
    sessions_by_product = defaultdict(set)
    for row in _read_non_null_events(datasets[data], "user_session", "product_id"):
        if row["event_type"] == "purchase":
            sessions_by_product[row["product_id"]].add(row["user_session"])
    all_sessions = set().union(*sessions_by_product.values())

    def extend_itemset(items, sessions):
        for product in sessions_by_product:
            shared_sessions = sessions & sessions_by_product[product]
            if len(shared_sessions) >= 3 and all(product > item for item in items):
                ids = ",".join(map(str, [*items, product]))
                yield ids, len(items) + 1, len(shared_sessions), len(
                    shared_sessions
                ) / len(all_sessions)
                yield from extend_itemset([*items, product], shared_sessions)

    assert rows(queries.frequent_baskets(spark, datasets[data])) == sorted(
        extend_itemset([], all_sessions)
    )


@pytest.fixture(params=["large", "odd", "empty"])
def estimated(request, datasets):
    """Dataset paths for the sketch tests, including one large enough to cause estimation error."""
    return (
        dataset_path("sf0.1") if request.param == "large" else datasets[request.param]
    )


def _approx_count(values):
    count = len(set(values) - {None})
    return pytest.approx(count, rel=0.05, abs=min(count, 3))


def test_daily_estimates_are_within_five_percent(spark, estimated):
    events_by_day = defaultdict(list)
    for row in _read_non_null_events(estimated):
        events_by_day[row["event_date"] and int(f"{row['event_date']:%Y%m%d}")].append(
            row
        )
    result = rows(queries.daily_kpi_approx(spark, estimated))
    assert len(result) == len(events_by_day)
    for date_key, *metrics in result:
        assert metrics == [
            len(events_by_day[date_key]),
            _approx_count(row["user_id"] for row in events_by_day[date_key]),
            _approx_count(row["user_session"] for row in events_by_day[date_key]),
            _approx_count(
                row["user_id"]
                for row in events_by_day[date_key]
                if row["event_type"] == "purchase"
            ),
        ]


def test_reach_is_within_five_percent_in_every_period(spark, estimated):
    users = defaultdict(list)
    for row in _read_non_null_events(estimated, "user_id", "event_date"):
        day = row["event_date"]
        period_starts = {
            "day": day,
            "week": day - timedelta(day.weekday()),
            "month": day.replace(day=1),
        }
        for period in period_starts.items():
            users[_get_top_level_category(row), *period].append(row["user_id"])
    result = {
        row[:3]: row[3:]
        for row in rows(queries.category_reach_approx(spark, estimated))
    }
    assert result == {key: (len(ids), _approx_count(ids)) for key, ids in users.items()}


def test_reach_sketches_merge_across_runs(spark, tmp_path):
    for time, user_ids in (
        ("2019-10-01 10:00:00", [1, 2]),
        ("2019-10-02 10:00:00", [2, 3]),
    ):
        events_df = silver(
            spark, [make_event(time, user_id=user_id) for user_id in user_ids]
        )
        sketches_df = estimates.write_reach_sketches(events_df, str(tmp_path)).read(
            spark
        )
    assert rows(
        estimates.category_reach(sketches_df).filter("grain = 'week'"), "reach"
    ) == [(3,)]


def test_price_quantiles_are_within_one_percent_rank_error(spark, estimated):
    prices = defaultdict(list)
    for row in _read_non_null_events(estimated, "price"):
        if row["event_type"] in FUNNEL_STEPS:
            prices[_get_top_level_category(row), row["event_type"]].append(row["price"])
    result_df = queries.price_quantiles_approx(spark, estimated)
    assert {dtype for _, dtype in result_df.dtypes[3:]} == {"decimal(10,2)"}
    assert result_df.count() == len(prices)
    for category, step, count, *values in rows(result_df):
        group = prices[category, step]
        assert count == len(group)
        for quantile, value in zip((0.25, 0.5, 0.75, 0.95), values):
            assert value in group
            assert sum(price < value for price in group) <= (quantile + 0.01) * count
            assert sum(price <= value for price in group) >= (quantile - 0.01) * count


def test_heavy_keys_includes_all_heavy_hitters_and_no_rare_keys(spark, estimated):
    events = _read_non_null_events(estimated)
    counts = Counter(
        (name, row[name]) for row in events for name in estimates.KEY_COLUMNS
    )
    approx_counts = {
        row[:2]: row[2] for row in rows(queries.heavy_keys_approx(spark, estimated))
    }
    heavy_hitters = {
        key
        for key, n in counts.items()
        if n >= 0.002 * len(events) and key[1] is not None
    }
    assert heavy_hitters <= approx_counts.keys()
    for key, estimate in approx_counts.items():
        assert key[1] is not None and counts[key] >= 0.001 * len(events)
        assert abs(estimate - counts[key]) <= 0.001 * len(events)


@pytest.mark.parametrize(
    "horizon", [timedelta(0), timedelta(minutes=7), timedelta(hours=24)]
)
def test_cart_conversion_window_includes_both_bounds(spark, horizon):
    cart_time = parse_utc("2019-10-01 12:00:00")
    epsilon = timedelta(microseconds=1)
    delays = {
        "1.00": -epsilon,
        "2.00": timedelta(0),
        "4.00": horizon,
        "8.00": horizon + epsilon,
    }
    events = []
    for user_id, (price, delay) in enumerate(delays.items()):
        events.append(
            make_event(cart_time.isoformat(), "cart", user_id=user_id, price=price)
        )
        events.append(
            make_event((cart_time + delay).isoformat(), "purchase", user_id=user_id)
        )
    result_df = funnels.cart_abandonment(silver(spark, events), horizon)
    assert rows(result_df, "carts", "abandoned", "abandoned_value") == [(4, 2, 9)]


def test_ordered_funnel_requires_cart_between_view_and_purchase(spark):
    sessions = [
        "cart view cart purchase cart",
        "cart view purchase cart",
        "purchase cart view",
    ]
    events = [
        make_event(f"2019-10-0{day} 10:0{minute}:00", step, user_session=steps)
        for day, steps in enumerate(sessions, start=1)
        for minute, step in enumerate(steps.split())
    ]
    funnel = rows(funnels.session_funnel_ordered(silver(spark, events)))
    assert [row[1:] for row in funnel] == [(1, 1, 1, 1), (1, 1, 1, 0), (1, 1, 0, 0)]


def test_gap_equal_to_inactivity_timeout_continues_visit(spark):
    times = ["10:00:00", "10:05:00", "10:05:00", "10:10:00.000001"]
    events_df = silver(spark, [make_event(f"2019-10-01 {time}") for time in times])
    visits_df = visits.visits_by_inactivity(events_df, timedelta(minutes=5))
    assert rows(visits_df, "visit_no", "total_events") == [(1, 3), (2, 1)]


def test_detects_bots_without_flagging_highly_active_users(spark):
    def make_views(user_id, session, interval_seconds, count):
        times = (
            parse_utc("2019-10-01") + timedelta(seconds=interval_seconds * n)
            for n in range(count)
        )
        return [
            make_event(time.isoformat(), user_id=user_id, user_session=session)
            for time in times
        ]

    human_events = [
        *make_views(1, "evening", interval_seconds=30, count=300),
        *[
            make_event(kind="purchase", user_id=2, user_session="big", product_id=n)
            for n in range(2000)
        ],
        make_event(None, user_id=3, user_session=None),
    ]
    bot_events = [
        *make_views(4, None, interval_seconds=3000, count=40),
        *make_views(None, "scraper", interval_seconds=2, count=1200),
    ]
    events_df = silver(spark, human_events + bot_events)
    detections_df = robots.detect_robots(events_df)
    flagged_df = detections_df.filter("is_automated")
    assert rows(flagged_df, "subject", "user_id", "user_session", "reasons") == [
        ("account", 4, None, "never_sleeps"),
        ("session", None, "scraper", "daily_volume,hourly_pace"),
    ]
    assert_tables_equal(
        robots.without_robots(events_df, detections_df), silver(spark, human_events)
    )


def test_detects_low_rate_bot_by_missing_daily_activity_pattern(spark):
    every_five_hours = [
        parse_utc("2019-10-01") + timedelta(hours=5 * n) for n in range(240)
    ]
    human_times = [
        time for time in every_five_hours if not 3 <= time.hour < 10 or time.day == 1
    ]
    events = [
        make_event(time.isoformat(), user_id=1, user_session=None)
        for time in every_five_hours
    ]
    events += [
        make_event(time.isoformat(), user_id=2, user_session=None)
        for time in human_times
    ]
    detections_df = robots.detect_robots(silver(spark, events))
    assert rows(detections_df, "user_id", "reasons") == [
        (1, "no_daily_rhythm"),
        (2, ""),
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_detects_single_bot_account_in_sample_data(spark, scale):
    events_df = silver_events(spark, dataset_path(scale))
    _, most_active_user = max(
        rows(events_df.groupBy("user_id").count().dropna(), "count", "user_id")
    )
    flagged_df = queries.automated_traffic_detection(spark, dataset_path(scale)).filter(
        "is_automated"
    )
    assert rows(flagged_df.filter("subject = 'account'"), "user_id") == [
        (most_active_user,)
    ]

    bot_sessions = {session for (session,) in rows(flagged_df, "user_session")} - {None}
    human_events = [
        row
        for row in _read_non_null_events(dataset_path(scale))
        if row["user_id"] != most_active_user
        and row["user_session"] not in bot_sessions
    ]
    assert len(human_events) > 0.85 * events_df.count()
    expected_df = daily_kpi(silver(spark, human_events))
    assert_tables_equal(
        queries.daily_kpi_without_robots(spark, dataset_path(scale)), expected_df
    )
