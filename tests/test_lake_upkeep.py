"""Tests for lake-wide deliveries and user erasure, including failures and retries."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoptrail.features.store import build_scoring_features
from shoptrail.gold.star import BUILDERS, STAR_TABLES, build_table
from shoptrail.incremental import keyed_star, users
from shoptrail.incremental.deliveries import deliveries_from_boundaries
from shoptrail.lake import Lake
from shoptrail.plans import erasure, queries, sql
from shoptrail.plans.deliveries import apply_bronze_delivery
from shoptrail.silver.conversion import to_silver
from tests.support import (
    Stopped,
    assert_tables_equal,
    parse_utc,
    bronze,
    data_files,
    make_raw_event,
    rows,
    run_sql,
    patch_to_fail_after,
)

FIRST, SECOND = deliveries_from_boundaries([parse_utc("2019-12-01")])

RAW_EVENTS = [
    make_raw_event(user_id="1"),
    make_raw_event(user_id="2", event_time="2019-10-05 09:00:00"),
    make_raw_event(user_id=" 007", brand="only seven's"),
    make_raw_event(user_id="7", event_time=None),
    make_raw_event(user_id="seven"),
    make_raw_event(
        user_id="2",
        event_time="2019-11-03 09:00:00",
        ingestion_date=parse_utc("2019-12-01"),
    ),
    make_raw_event(
        user_id="1", product_id=None, brand=None, ingestion_date=parse_utc("2019-12-01")
    ),
]


def _assert_star_tables_match(lake, events):
    for name in STAR_TABLES:
        published_df = lake.read_published(events.sparkSession, name)
        expected = BUILDERS[name](events)
        assert_tables_equal(published_df.select(*expected.columns), expected)


@pytest.mark.parametrize("data", ["given", "empty"])
@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.lake_apply_deliveries, sql.TOTALS_AFTER_EACH_DELIVERY),
        (queries.lake_erase_users, sql.TOTALS_BEFORE_AND_AFTER_ERASURE),
    ],
    ids=["deliveries", "erasure"],
)
def test_lake_matches_full_rebuild(spark, datasets, query, expected, data):
    assert_tables_equal(query(spark, datasets[data]), run_sql(expected, datasets[data]))


def test_interrupted_or_replayed_delivery_is_applied_exactly_once(spark, tmp_path):
    lake = Lake(str(tmp_path), "delivered")
    bronze_df = bronze(spark, RAW_EVENTS)
    lake.table("silver").overwrite(to_silver(FIRST.rows(bronze_df)))
    apply_bronze_delivery(bronze_df, FIRST, lake)
    unaffected_files = data_files(f"{lake.path('silver')}/event_date=2019-10-05")

    with patch_to_fail_after(users, "upsert_users"), pytest.raises(Stopped):
        apply_bronze_delivery(bronze_df, SECOND, lake)
    apply_bronze_delivery(bronze_df, SECOND, lake)

    assert_tables_equal(lake.read_published(spark, "silver"), to_silver(bronze_df))
    assert (
        data_files(f"{lake.path('silver')}/event_date=2019-10-05") == unaffected_files
    )
    _assert_star_tables_match(lake, to_silver(bronze_df))
    labels = rows(lake.read_published(spark, "churn_features"), "user_id", "label")
    assert labels == [(None, 1), (1, 1), (2, 0), (7, 1)]

    with pytest.raises(ValueError, match="already holds other rows"):
        apply_bronze_delivery(bronze_df.union(bronze_df), FIRST, lake)


def test_retrying_interrupted_erasure_removes_user_from_all_files(spark, tmp_path):
    lake = Lake(str(tmp_path), "erased")
    bronze_df = bronze(spark, RAW_EVENTS)
    lake.table("bronze").overwrite(bronze_df)
    apply_bronze_delivery(bronze_df, FIRST, lake)
    events = lake.table("silver").read(spark)
    keyed_star_path = lake.path("keyed_star")
    build_scoring_features(events, lake.path("scoring_features"))
    build_table("dim_product_attributes", events, lake)
    keyed_star.update_keyed_star(events, FIRST, keyed_star_path)
    other_users_filter = "dimension = 'user' AND natural_id IS DISTINCT FROM 7"
    other_members = rows(
        keyed_star.member_totals(spark, keyed_star_path).filter(other_users_filter)
    )
    silver_path = Path(lake.path("silver"))
    shutil.copytree(
        silver_path / "event_date=2019-10-01",
        silver_path / "_journal/staged-by-a-killed-job",
    )

    erasure_requests_df = spark.createDataFrame(
        [(7,), (7,), (None,), (99,)], "user_id bigint"
    )
    with patch_to_fail_after(erasure, "build_star"), pytest.raises(Stopped):
        erasure.erase_users(erasure_requests_df, lake)
    files_before_retry = data_files(silver_path) | data_files(lake.path("bronze"))
    erasure.erase_users(erasure_requests_df, lake)
    assert (
        data_files(silver_path) | data_files(lake.path("bronze")) == files_before_retry
    )

    for file in tmp_path.rglob("*.parquet"):
        for row in pq.ParquetFile(file).read().to_pylist():
            assert row.get("user_id", row.get("natural_id")) not in (7, "7", " 007")
            assert row.get("brand") != "only seven's"
    assert (
        rows(
            keyed_star.member_totals(spark, keyed_star_path).filter(
                "dimension = 'user'"
            )
        )
        == other_members
    )

    remaining_df = bronze_df.filter("user_id NOT IN ('7', ' 007')")
    assert_tables_equal(lake.read_published(spark, "bronze"), remaining_df)
    apply_bronze_delivery(remaining_df, SECOND, lake)
    _assert_star_tables_match(lake, to_silver(remaining_df))
