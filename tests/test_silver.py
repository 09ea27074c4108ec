"""Tests for the side effects of silver jobs on stored tables."""

import math
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoptrail.features.behaviour import build_latest_user_features
from shoptrail.functions.dates import Period
from shoptrail.lake import table_at_path
from shoptrail.silver import compaction
from shoptrail.silver.cleaning import standardize_text
from shoptrail.silver.compaction import compact, file_statistics
from shoptrail.silver.conversion import build_silver
from shoptrail.silver.health import feed_health
from shoptrail.silver.loads import backfill_days, merge_delivery
from shoptrail.silver.quality import quarantine_unparseable
from shoptrail.storage.files import HadoopFiles
from shoptrail.storage.table import Table
from tests.support import (
    Stopped,
    parse_utc,
    bronze,
    data_files,
    day,
    make_event,
    make_raw_event,
    rows,
    silver,
    patch_to_fail_after,
)


@pytest.fixture
def stored(tmp_path):
    return table_at_path("silver", f"{tmp_path}/silver")


def test_silver_is_partitioned_by_utc_date_and_overwritten_on_each_run(spark, stored):
    times = [
        "2019-10-01 23:30:00",
        "2019-10-03T01:00:00+09:00",
        "soon",
        "1500-01-01 00:00:00",
    ]
    bronze(
        spark, [make_raw_event(event_time=time) for time in times]
    ).createOrReplaceTempView("landed")
    for _ in range(2):
        assert build_silver(spark, "landed", stored.path).read(spark).count() == 4
    assert {file.parent.name for file in data_files(stored.path)} == {
        "event_date=1500-01-01",
        "event_date=2019-10-01",
        "event_date=2019-10-02",
        "event_date=__HIVE_DEFAULT_PARTITION__",
    }


def test_each_row_is_routed_to_quarantine_or_silver(spark, tmp_path, stored):
    # The unparseable values are synthetic.
    raw_events = [
        make_raw_event(),
        make_raw_event(price=None),
        make_raw_event(user_id="x", event_time=" "),
    ]
    quarantine = quarantine_unparseable(
        bronze(spark, raw_events), stored.path, f"{tmp_path}/quarantine"
    )
    quarantined_df = quarantine.read(spark)
    assert rows(quarantined_df, "user_id", "failed_columns") == [
        ("x", "event_time,user_id")
    ]
    assert rows(stored.read(spark), "price") == [(None,), (10,)]


def test_standardize_text_normalizes_variants_and_is_idempotent(spark):
    # The spelling variants are synthetic.
    events = [
        make_event(kind=" PURCHASE\t", brand="CAFE\u0301", user_session=" Ab "),
        make_event(kind="purchase", brand="caf\u00e9", user_session="Ab"),
        make_event(kind="", brand=" NULL", user_session="null"),
    ]
    standardized_df = standardize_text(silver(spark, events))
    assert rows(standardized_df.distinct(), "event_type", "brand", "user_session") == [
        (None, None, None),
        ("purchase", "caf\u00e9", "Ab"),
    ]
    assert rows(standardize_text(standardized_df)) == rows(standardized_df)


def test_feed_health_reports_each_alert_type(spark):
    def make_daily_events(day_of_month, count, **fields):
        return [make_event(f"2019-10-0{day_of_month} 10:00:00", **fields)] * count

    events = [
        *make_daily_events(1, 10),
        *make_daily_events(3, 10, kind="cart"),
        *make_daily_events(4, 21),
        *make_daily_events(5, 8),
        *make_daily_events(5, 2, user_id=None),
        *make_daily_events(6, 20),
    ]
    daily_alerts = rows(feed_health(silver(spark, events)), "event_date", "alerts")
    assert [alerts for _, alerts in daily_alerts] == [
        "",
        "no_events,volume_drop",
        "no_views",
        "volume_spike",
        "many_flaws",
        "",
    ]


def test_merge_inserts_new_events_once_without_rewriting_files(spark, stored):
    stored.overwrite(silver(spark, [make_event(), make_event(), make_event(None)]))
    files_before = data_files(stored.path)
    new_time = "2019-09-01 08:00:00"
    delivery = [
        make_raw_event(event_time="2019-10-01T14:00:00+02:00", price="1e1"),
        make_raw_event(event_time="unreadable"),
        make_raw_event(event_time=new_time, ingestion_date=parse_utc("2019-12-02")),
        make_raw_event(event_time=new_time, ingestion_date=parse_utc("2019-12-01")),
    ]
    merge_delivery(bronze(spark, delivery), stored.path)
    files_after = data_files(stored.path)
    assert files_before < files_after
    assert [file.parent.name for file in files_after - files_before] == [
        "event_date=2019-09-01"
    ]
    inserted_df = stored.read_partitions(spark, [day("2019-09-01")])
    assert rows(inserted_df, "ingestion_date") == [(parse_utc("2019-12-01"),)]

    merge_delivery(bronze(spark, delivery), stored.path)
    assert data_files(stored.path) == files_after


def test_merge_detects_duplicates_stored_in_wrong_partition(spark, stored):
    mispartitioned = [
        make_event(event_date=day("2001-01-01")),
        make_event(None, event_date=day("2001-01-02")),
    ]
    stored.overwrite(silver(spark, mispartitioned))
    delivery_df = bronze(spark, [make_raw_event(), make_raw_event(event_time=None)])
    assert merge_delivery(delivery_df, stored.path).read(spark).count() == 2


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_jobs_handle_out_of_range_sentinel_timestamps(spark, set_conf, stored, ansi):
    set_conf("spark.sql.ansi.enabled", ansi)
    # Synthetic timestamps whose UTC offsets shift them into the years 0 and 10000.
    times = [
        "0001-01-01T00:00:00+01:00",
        "1970-01-01 00:00:00",
        "9999-12-31T23:59:59-08:00",
    ]
    for user_id in ("1", "2", "2"):
        delivery = [make_raw_event(event_time=time, user_id=user_id) for time in times]
        merge_delivery(bronze(spark, delivery), stored.path)

    events_df = compact(spark, stored.path).read(spark)
    stats_df = file_statistics(events_df).selectExpr(
        "string(event_date)", "row_count", "file_count"
    )
    assert rows(stats_df) == [
        ("+10000-01-01", 2, 1),
        ("0000-12-31", 2, 1),
        ("1970-01-01", 2, 1),
    ]
    assert rows(
        build_latest_user_features(events_df, 31), "user_id", "total_events"
    ) == [(1, 1), (2, 1)]


def test_merge_keeps_distinct_events_on_hash_collision(spark, stored):
    stored.overwrite(silver(spark, [make_event(category_code=None, brand="x")]))
    delivery_df = bronze(spark, [make_raw_event(category_code="x", brand=None)])
    assert merge_delivery(delivery_df, stored.path).read(spark).count() == 2


@pytest.mark.parametrize(
    "step",
    [
        (Table, "append"),
        (Table, "empty_partitions"),
        (HadoopFiles, "move_parquet_files"),
    ],
)
def test_interrupted_backfill_completes_on_retry(spark, stored, step):
    stored.overwrite(
        silver(spark, [make_event(f"2019-10-0{n} 10:00:00") for n in (1, 2, 3)])
    )
    files_outside_period = data_files(f"{stored.path}/event_date=2019-10-03")
    bronze_df = bronze(
        spark,
        [make_raw_event(brand="new"), make_raw_event(event_time="2019-10-03 01:00:00")],
    )
    period = Period(day("2019-10-01"), day("2019-10-03"))
    with patch_to_fail_after(*step), pytest.raises(Stopped):
        backfill_days(bronze_df, stored.path, period)

    result = backfill_days(bronze_df, stored.path, period).read(spark)
    assert rows(result, "event_date", "brand") == [
        (day("2019-10-01"), "new"),
        (day("2019-10-03"), "acme"),
    ]
    assert data_files(f"{stored.path}/event_date=2019-10-03") == files_outside_period


@pytest.fixture
def fragmented(spark, stored):
    """Build silver with large, small and null-date partitions from six appends, plus a compact one."""
    for load in range(6):
        busy_day_events = [make_event(product_id=n % 5) for n in range(15)]
        quiet_day_event = make_event("2019-10-02 10:00:00")
        undated_event = make_event(None, user_id=load)
        stored.append(silver(spark, [*busy_day_events, quiet_day_event, undated_event]))
    stored.append(silver(spark, [make_event("2019-10-03 10:00:00")]))
    return stored


@pytest.mark.parametrize("max_rows", [2, 10, 1000])
def test_compaction_preserves_rows_and_limits_file_size_and_count(
    spark, fragmented, max_rows
):
    rows_before = rows(fragmented.read(spark))
    already_compact_files = data_files(f"{fragmented.path}/event_date=2019-10-03")

    compacted_df = compact(spark, fragmented.path, max_rows).read(spark)

    files = data_files(fragmented.path)
    assert rows(compacted_df) == rows_before
    assert already_compact_files <= files
    assert max(pq.read_metadata(file).num_rows for file in files) <= max_rows
    statistics = rows(file_statistics(compacted_df), "row_count", "file_count")
    assert Counter(n for _, n in statistics) == Counter(
        Counter(f.parent for f in files).values()
    )
    for row_count, file_count in statistics:
        assert file_count < 2 * math.ceil(row_count / max_rows)
    compact(spark, fragmented.path, max_rows)
    assert data_files(fragmented.path) == files


def test_compaction_interrupted_during_partition_swap_loses_no_rows(spark, fragmented):
    rows_before = rows(fragmented.read(spark))
    with patch_to_fail_after(Table, "empty_partitions"), pytest.raises(Stopped):
        compact(spark, fragmented.path)
    fragmented.empty_partitions(spark, [day("2019-10-01")])
    assert rows(compact(spark, fragmented.path).read(spark)) == rows_before


def test_restarted_compaction_skips_completed_steps(spark, fragmented, monkeypatch):
    monkeypatch.setattr(compaction, "FILES_PER_STEP", 0)
    rows_before = rows(fragmented.read(spark))
    small_files = data_files(fragmented.path)
    with patch_to_fail_after(Table, "append", calls_before=1), pytest.raises(Stopped):
        compact(spark, fragmented.path)
    [compacted_file] = data_files(fragmented.path) - small_files

    assert rows(compact(spark, fragmented.path).read(spark)) == rows_before
    assert compacted_file in data_files(fragmented.path)
    assert len(data_files(fragmented.path)) == 4


def test_compaction_leaves_table_unchanged_if_staged_copy_is_incomplete(
    spark, fragmented, monkeypatch
):
    files_before = data_files(fragmented.path)
    original_append = Table.append
    monkeypatch.setattr(
        Table, "append", lambda table, df: original_append(table, df.distinct())
    )
    with pytest.raises(RuntimeError, match="same rows"):
        compact(spark, fragmented.path)
    assert data_files(fragmented.path) == files_before
    assert not list(Path(f"{fragmented.path}/_journal").iterdir())
