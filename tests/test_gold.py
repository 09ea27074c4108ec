"""Tests for star schema file layout, sort order, query plans and measure edge cases."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from shoptrail.gold import dimensions, facts, queries, reports, sql, star
from shoptrail.lake import Lake
from shoptrail.sources.dataset import silver_events
from tests.support import (
    assert_tables_equal,
    data_files,
    make_event,
    physical_plan,
    rows,
    run_sql,
    silver,
)


def test_build_star_writes_expected_tables_and_file_layout(
    spark, datasets, as_if_large, tmp_path
):
    lake = Lake(f"{tmp_path}/gold", locations={"dim_brands": f"{tmp_path}/elsewhere"})
    source = f"{datasets['odd']}/silver_events.parquet"
    file_limits = {"fact_user": 2, "dim_products": 0}
    for _ in range(2):
        star.build_star(spark, source, lake, file_limits)

    for name in star.STAR_TABLES:
        expected = run_sql(getattr(sql, name.upper()), datasets["odd"])
        assert_tables_equal(lake.table(name).read(spark), expected)

    files = {name: sorted(data_files(lake.path(name))) for name in star.STAR_TABLES}
    assert len(files["dim_date"]) == len(files["daily_kpi"]) == 1
    assert len(files["fact_user"]) == 2
    assert len(files["dim_products"]) > 4
    assert 1 < len(files["dim_users"]) <= 4
    assert all(file.parent.name == "elsewhere" for file in files["dim_brands"])
    assert all(
        file.parent.name.startswith("date_key=")
        for file in files["fact_hourly_traffic"]
    )

    revenue = pq.read_table(files["dim_users"])["total_lifetime_revenue"].to_pylist()
    non_null_revenue = sorted(
        (amount for amount in revenue if amount is not None), reverse=True
    )
    assert revenue == non_null_revenue + [None] * revenue.count(None)


def test_default_file_limits_scale_with_cluster_size():
    small = star.default_file_limits(8)
    large = star.default_file_limits(6400)
    assert (small["dim_users"], small["fact_product_daily"], small["daily_kpi"]) == (
        4,
        20,
        1,
    )
    assert (large["dim_users"], large["fact_product_daily"], large["daily_kpi"]) == (
        400,
        2000,
        1,
    )


def test_revenue_is_null_only_when_all_events_are_null_price_purchases(spark):
    events = [
        make_event("2019-10-01 10:00:00", "purchase", price=None),
        make_event("2019-10-02 10:00:00", "purchase", price=None),
        make_event("2019-10-02 10:00:00", "view"),
        make_event("2019-10-03 10:00:00", "PURCHASE"),
    ]
    kpi_df = facts.daily_kpi(silver(spark, events))
    assert rows(kpi_df, "date_key", "total_revenue", "conversion_rate") == [
        (20191001, None, None),
        (20191002, 0, 1.0),
        (20191003, 0, None),
    ]


@pytest.mark.parametrize(
    ("price", "mean"), [("0.01", "0.000313"), ("-0.01", "-0.000313")]
)
def test_avg_price_rounds_half_away_from_zero(spark, price, mean):
    events = (
        [make_event(price=price)]
        + [make_event(price="0.00")] * 31
        + [make_event(price=None)]
    )
    assert rows(facts.daily_kpi(silver(spark, events)), "avg_price") == [
        (Decimal(mean),)
    ]


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.report_daily_revenue, sql.DAILY_REVENUE),
        (queries.report_top_categories, sql.TOP_CATEGORIES),
    ],
    ids=["daily revenue", "top categories"],
)
def test_reports_are_sorted(spark, datasets, query, expected):
    result = query(spark, datasets["odd"]).toArrow()
    assert result.to_pylist() == run_sql(expected, datasets["odd"]).to_pylist()


def test_reconciliation_checks_each_fact_table_independently(spark, tmp_path):
    lake = Lake(str(tmp_path))
    initial_events = [make_event(), make_event(None)]
    current_df = silver(
        spark,
        [
            make_event(kind="purchase"),
            make_event(None),
            make_event("2019-10-02 10:00:00"),
        ],
    )
    star.build_tables(reports.DAILY_FACT_TABLES, silver(spark, initial_events), lake)
    star.build_table("daily_kpi", current_df, lake)

    results = rows(
        reports.reconcile(current_df, lake), "table_name", "date_key", "status"
    )
    assert [status for _, _, status in results] == ["ok"] * 3 + [
        "ok",
        "stale",
        "missing",
    ] * 2


def test_dimension_scan_prunes_unused_columns(spark, datasets):
    plan = physical_plan(
        dimensions.dim_categories(silver_events(spark, datasets["odd"]))
    )
    assert "ReadSchema: struct<category_code:string>" in plan


@pytest.mark.parametrize("fact", [facts.fact_product_daily, facts.fact_hourly_traffic])
def test_additive_facts_use_one_shuffle_and_no_join(spark, datasets, fact):
    plan = physical_plan(fact(silver_events(spark, datasets["odd"])))
    assert plan.count("Exchange") == 1
    assert "Join" not in plan
