"""Tests for incremental loads with replayed, interrupted or late-arriving deliveries."""

from functools import partial

import pytest

from shoptrail.gold import dimensions, facts, star
from shoptrail.incremental import (
    daily_facts,
    keyed_star,
    queries,
    sql,
    surrogate_keys,
    users,
)
from shoptrail.incremental.deliveries import deliveries_from_boundaries
from shoptrail.lake import Lake
from shoptrail.storage.files import HadoopFiles
from shoptrail.storage.journal import Journal
from shoptrail.storage.table import Table
from tests.support import (
    Stopped,
    assert_tables_equal,
    parse_utc,
    data_files,
    make_event,
    rows,
    run_sql,
    silver,
    patch_to_fail_after,
)

FIRST, SECOND = deliveries_from_boundaries([parse_utc("2019-11-01")])


@pytest.fixture
def events(spark):
    late_arrival = {"ingestion_date": parse_utc("2019-11-01")}
    return silver(
        spark,
        [
            make_event("2019-10-02 10:00:00", price="0.01"),
            make_event("2019-10-03 10:00:00", user_id=2, product_id=2),
            make_event(None, "purchase", user_id=None, product_id=None, price=None),
            make_event("2019-10-02 11:00:00", "purchase", **late_arrival),
            make_event("2019-10-01 11:00:00", **late_arrival),
            make_event(
                "2019-11-01 00:00:00", user_id=-3, product_id=-3, **late_arrival
            ),
            make_event(None, user_id=None, product_id=None, **late_arrival),
        ],
    )


@pytest.mark.parametrize(
    ("apply", "table_of", "rebuild"),
    [
        (daily_facts.refresh_daily_kpi, daily_facts.daily_kpi_table, facts.daily_kpi),
        (
            daily_facts.merge_product_daily,
            daily_facts.product_daily_table,
            facts.fact_product_daily,
        ),
    ],
    ids=["daily kpi", "product daily"],
)
def test_daily_facts_apply_each_delivery_exactly_once(
    spark, tmp_path, events, apply, table_of, rebuild
):
    path = f"{tmp_path}/fact"

    def assert_matches_rebuild(source_df):
        expected = rebuild(source_df)
        assert_tables_equal(
            table_of(path).read(spark).select(*expected.columns), expected
        )

    apply(events, FIRST, path)
    assert_matches_rebuild(FIRST.rows(events))
    unaffected_files = data_files(f"{path}/date_key=20191003")

    with patch_to_fail_after(HadoopFiles, "move", calls_before=1), pytest.raises(
        Stopped
    ):
        apply(events, SECOND, path)
    for delivery in (SECOND, SECOND, FIRST):
        apply(events, delivery, path)
    assert_matches_rebuild(events)
    assert (
        unaffected_files and data_files(f"{path}/date_key=20191003") == unaffected_files
    )


def test_user_upsert_does_not_require_earlier_events(spark, tmp_path, events):
    lake = Lake(str(tmp_path))
    users.upsert_users(FIRST.rows(events), FIRST, lake)
    assert_tables_equal(
        lake.table("fact_user").read(spark), facts.fact_user(FIRST.rows(events))
    )

    with patch_to_fail_after(Table, "overwrite"), pytest.raises(Stopped):
        users.upsert_users(SECOND.rows(events), SECOND, lake)
    for delivery in (SECOND, FIRST):
        users.upsert_users(delivery.rows(events), delivery, lake)
    assert_tables_equal(lake.table("fact_user").read(spark), facts.fact_user(events))
    assert_tables_equal(
        lake.table("dim_users").read(spark), dimensions.dim_users(events)
    )


INCREMENTAL_TABLES = ("daily_kpi", "fact_product_daily", "dim_users", "fact_user")


def _build_incremental_jobs(lake):
    return [
        partial(daily_facts.refresh_daily_kpi, path=lake.path("daily_kpi")),
        partial(daily_facts.merge_product_daily, path=lake.path("fact_product_daily")),
        partial(users.upsert_users, lake=lake),
    ]


def _assert_matches_full_rebuild(lake, events):
    lake.publish(events.sparkSession, INCREMENTAL_TABLES)
    for name in INCREMENTAL_TABLES:
        expected = star.BUILDERS[name](events).toArrow()
        assert_tables_equal(lake.table(name).read(events.sparkSession), expected)
        published_df = lake.read_published(events.sparkSession, name)
        assert_tables_equal(published_df.select(expected.column_names), expected)


@pytest.mark.parametrize(
    "stop", [(Journal, "note"), (HadoopFiles, "move_parquet_files")]
)
def test_incremental_jobs_preserve_history_of_batch_built_tables(
    spark, tmp_path, events, stop
):
    lake = Lake(str(tmp_path), f"adopted_{stop[1]}")
    star.build_tables(INCREMENTAL_TABLES, FIRST.rows(events), lake)
    lake.publish(spark, INCREMENTAL_TABLES)
    for job in _build_incremental_jobs(lake):
        with patch_to_fail_after(*stop), pytest.raises(Stopped):
            job(events, SECOND)
        for delivery in (SECOND, FIRST):
            job(events, delivery)
    _assert_matches_full_rebuild(lake, events)


def test_missed_delivery_is_backfilled(tmp_path, events):
    first, _, third = deliveries_from_boundaries(
        [parse_utc("2019-10-03"), parse_utc("2019-11-01")]
    )
    lake = Lake(str(tmp_path), "missed")
    for job in _build_incremental_jobs(lake):
        job(events, first)
        job(events, third)
    _assert_matches_full_rebuild(lake, events)


def test_jobs_fail_without_writing_when_source_lacks_history(tmp_path, events):
    lake = Lake(str(tmp_path))
    star.build_tables(INCREMENTAL_TABLES, FIRST.rows(events), lake)
    files_before = data_files(tmp_path)
    for job in _build_incremental_jobs(lake):
        with pytest.raises(ValueError, match="whole silver table"):
            job(SECOND.rows(events), SECOND)
    assert data_files(tmp_path) == files_before


def test_keyed_star_matches_natural_key_star_and_preserves_keys(
    spark, tmp_path, events
):
    def read_table(name):
        return keyed_star.keyed_table(str(tmp_path), name).read(spark)

    def read_keys():
        members_df = keyed_star.member_totals(spark, str(tmp_path))
        return set(rows(members_df, "dimension", "natural_id", "surrogate_key"))

    keyed_star.update_keyed_star(FIRST.rows(events), FIRST, str(tmp_path))
    first_keys = read_keys()
    for _ in range(2):
        keyed_star.update_keyed_star(SECOND.rows(events), SECOND, str(tmp_path))
    assert {("product", None, 0), ("user", None, 0)} < first_keys < read_keys()

    dimension_by_fact = {
        "fact_user": "dim_users",
        "fact_product_daily": "dim_product_attributes",
    }
    for fact, dimension in dimension_by_fact.items():
        assert not {"user_id", "product_id"} & set(read_table(fact).columns)
        expected = star.BUILDERS[fact](events)
        joined_df = read_table(fact).join(read_table(dimension), "surrogate_key")
        assert_tables_equal(joined_df.select(*expected.columns), expected)
    products_df = dimensions.dim_product_attributes(events)
    stored_products = rows(read_table("dim_product_attributes"), *products_df.columns)
    assert stored_products == [(None,) * 7, *rows(products_df)]


@pytest.mark.parametrize("data", ["odd", "empty"])
def test_every_event_maps_to_its_dimension_member(spark, datasets, data):
    members_df = queries.gold_keyed_star(spark, datasets[data]).drop("surrogate_key")
    assert_tables_equal(members_df, run_sql(sql.MEMBER_TOTALS, datasets[data]))


def test_surrogate_keys_never_change(spark, tmp_path, events):
    def assign_and_read_keys(delivery):
        surrogate_keys.assign_keys(events, delivery, f"{tmp_path}/keys")
        return rows(surrogate_keys.key_map_table(f"{tmp_path}/keys").read(spark))

    first_keys = assign_and_read_keys(FIRST)
    second_keys = assign_and_read_keys(SECOND)
    assert (len(first_keys), len(second_keys)) == (4, 6)
    assert set(first_keys) < set(second_keys)
    assert assign_and_read_keys(SECOND) == assign_and_read_keys(FIRST) == second_keys


@pytest.mark.parametrize("data", ["given", "odd", "empty"])
def test_surrogate_keys_are_unique_and_increase_across_deliveries(
    spark, datasets, monkeypatch, data
):
    monkeypatch.setattr(surrogate_keys, "LANES", 7)
    keys_df = queries.dim_surrogate_keys(spark, datasets[data])
    assert_tables_equal(
        keys_df.drop("surrogate_key"),
        run_sql(sql.FIRST_DELIVERY_OF_IDS, datasets[data]),
    )

    key_rows = rows(keys_df, "dimension", "surrogate_key", "first_delivery")
    assert len({row[:2] for row in key_rows}) == len(key_rows)
    assert all(key > 0 for _, key, _ in key_rows)
    assert key_rows == sorted(key_rows, key=lambda row: (row[0], row[2], row[1]))
