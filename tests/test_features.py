"""Tests for feature table parameters, storage and query plans."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from shoptrail.features import snapshots
from shoptrail.features.behaviour import FEATURE_NAMES, build_user_features
from shoptrail.features.drift import feature_drift
from shoptrail.features.store import (
    Study,
    build_churn_features,
    build_propensity_features,
)
from shoptrail.functions.dates import Period
from shoptrail.lake import table_at_path
from shoptrail.sources.dataset import silver_events
from shoptrail.storage.table import Table
from tests.support import (
    assert_tables_equal,
    day,
    make_event,
    physical_plan,
    rows,
    silver,
)


def test_periods_and_as_of_date_are_configurable(spark, tmp_path):
    events = [
        make_event("2020-01-01 00:00:00", user_id=1),
        make_event("2020-01-02 23:59:59", user_id=2),
        make_event("2020-01-02 10:00:00", user_id=None),
        make_event("2020-01-03 00:00:00", "purchase", user_id=1),
        make_event("2020-01-03 00:00:00", "purchase", user_id=None),
        make_event("2020-01-03 00:00:00", "purchase", user_id=3),
        make_event("2020-01-04 00:00:00", "purchase", user_id=2),
    ]
    silver(spark, events).createOrReplaceTempView("january")
    periods = Study(
        Period(day("2020-01-01"), day("2020-01-03")),
        Period(day("2020-01-03"), day("2020-01-04")),
        as_of=day("2020-01-11"),
    )
    churn_df = build_churn_features(
        spark, "january", f"{tmp_path}/churn", periods
    ).read(spark)
    assert rows(churn_df, "user_id", "recency_days", "label") == [
        (None, 9, 1),
        (1, 10, 0),
        (2, 9, 1),
    ]
    propensity_df = build_propensity_features(
        spark, "january", f"{tmp_path}/buying", periods
    ).read(spark)
    assert rows(propensity_df, "user_id", "label") == [(None, 0), (1, 1), (2, 0)]


def test_rejects_overlapping_label_and_feature_periods():
    with pytest.raises(ValueError, match="leak"):
        Study(labels=Period(day("2019-10-31"), day("2019-12-01")))


def test_active_days_are_counted_over_periods_of_any_length(spark):
    start_date = day("2019-01-01")
    offsets = [0, 0, 1, 62, 63, 64, 65, 127, 128, 364]
    events = silver(
        spark,
        [make_event(f"{start_date + timedelta(days=n)} 10:00:00") for n in offsets],
    )
    assert rows(
        build_user_features(events, Period(start_date, day("2020-01-01"))),
        "active_days",
    ) == [(9,)]


def test_feature_scan_prunes_partitions_outside_period(spark, set_conf, tmp_path):
    set_conf("spark.sql.maxMetadataStringLength", "1000")
    silver_df = (
        table_at_path("silver", str(tmp_path))
        .overwrite(silver(spark, [make_event()]))
        .read(spark)
    )
    plan = physical_plan(Study().describe_users(silver_df))
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert ">= 2019-10-01" in filters and "< 2019-11-01" in filters


def test_snapshots_match_features_built_per_period(
    spark, datasets, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshots, "CUTOFFS_PER_PASS", 2)
    events = silver_events(spark, datasets["odd"])
    cutoffs = [day("2019-11-08"), day("2019-10-02"), day("2019-11-02")]
    snapshots_df = snapshots.backfill_snapshots(
        events, str(tmp_path), cutoffs, 20, 3
    ).read(spark)
    for cutoff in cutoffs:
        assert_tables_equal(
            snapshots_df.filter(col("cutoff_date") == cutoff).select(
                "user_id", *FEATURE_NAMES
            ),
            build_user_features(events, Period(cutoff - timedelta(days=20), cutoff)),
        )


def test_backfill_shuffles_before_exploding_rows_into_periods(
    spark, tmp_path, monkeypatch
):
    written_dfs = []
    monkeypatch.setattr(
        Table, "overwrite_partitions", lambda _, df: written_dfs.append(df)
    )
    event_dates = ["2019-10-01"] * 30 + ["2019-10-02"] * 20
    events = [
        make_event(f"{date} 10:00:00", user_session=f"s{n % 40}")
        for n, date in enumerate(event_dates)
    ]
    cutoffs = [day("2019-10-02"), day("2019-10-03"), day("2019-10-04")]
    snapshots.backfill_snapshots(silver(spark, events), str(tmp_path), cutoffs, 2)
    shuffles = [
        line
        for line in physical_plan(written_dfs[0]).splitlines()
        if "Exchange" in line
    ]
    assert shuffles and not [line for line in shuffles if "period" in line]
    assert rows(written_dfs[0], "cutoff_date", "total_sessions") == list(
        zip(cutoffs, [30, 40, 20])
    )


def test_backfill_overwrites_single_snapshot_even_with_empty_input(spark, tmp_path):
    first, second, third = (day(f"2019-10-0{n}") for n in (2, 3, 4))

    def backfill(events, cutoffs):
        return snapshots.backfill_snapshots(
            silver(spark, events), str(tmp_path), cutoffs
        )

    backfill([make_event(user_id=1)], [first, second, third])
    backfill([make_event(user_id=2)], [second])
    snapshots_df = backfill([], [third]).read(spark)
    assert rows(snapshots_df, "cutoff_date", "user_id") == [(first, 1), (second, 2)]


def test_only_shifted_features_are_flagged_as_drifted(spark):
    def build_features(price):
        events = [
            make_event(user_id=n, price=price)
            for n in range(50)
            for _ in range(1 + n % 4)
        ]
        return Study().describe_users(silver(spark, events))

    drift = {
        row[0]: row[1:]
        for row in rows(feature_drift(build_features("10.00"), build_features("40.00")))
    }
    assert drift.keys() == set(FEATURE_NAMES)
    before, after, _, status = drift.pop("avg_price")
    assert (before, after, status) == (10, 40, "drifted")
    assert {metrics[2:] for metrics in drift.values()} == {(0, "stable")}
