"""End-to-end tests for the workflow, including restarts and catalog publishing."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoptrail.gold import sql as gold_sql
from shoptrail.lake import Lake
from shoptrail.plans import queries, sql, workflow
from shoptrail.schemas import EVENT_COLUMNS
from shoptrail.storage.table import Table
from tests.plain_reading import read_archives_with_stdlib
from tests.support import (
    BRONZE_SCHEMA,
    HEADER,
    Stopped,
    data_files,
    physical_plan,
    make_raw_event,
    rows,
    run_sql,
    patch_to_fail_after,
    build_zip_archive,
)

# Synthetic events.
EXPORT_CSV = f"""{HEADER}
2019-10-05 08:00:00 UTC,view,1,10,garden.tools,acme,5.00,1,s1
2019-10-06 08:00:00 UTC,view,1,10,garden.tools,acme,5.00,2,s2
2019-11-02 08:00:00 UTC,purchase,1,10,garden.tools,acme,5.00,1,s3
"""


@pytest.fixture
def archives(spark):
    zip_bytes = build_zip_archive({"export.csv": EXPORT_CSV})
    return spark.createDataFrame(
        pa.table({"archive_key": ["a.zip"], "zip_bytes": [zip_bytes]})
    )


def _files(lake):
    return {name: data_files(lake.path(name)) for name in workflow.WORKFLOW_TABLES}


def _run_and_get_rewritten_tables(lake, archives, run_id):
    files_before = _files(lake)
    workflow.run_workflow(archives, lake, run_id)
    return {name for name, files in _files(lake).items() if files != files_before[name]}


def test_restart_skips_completed_steps(spark, tmp_path, archives):
    lake = Lake(str(tmp_path), "restarted")
    all_tables = set(workflow.WORKFLOW_TABLES)

    with patch_to_fail_after(workflow, "build_silver"), pytest.raises(Stopped):
        workflow.run_workflow(archives, lake, "monday")
    assert {name for name, files in _files(lake).items() if files} == {"bronze"}

    with patch_to_fail_after(workflow, "build_churn_features"), pytest.raises(Stopped):
        workflow.run_workflow(archives, lake, "monday")
    assert not spark.catalog.tableExists("restarted.churn_features")

    assert _run_and_get_rewritten_tables(lake, archives, "monday") == {"churn_features"}
    assert _run_and_get_rewritten_tables(lake, archives, "monday") == set()
    assert rows(spark.table("restarted.churn_features"), "user_id", "label") == [
        (1, 0),
        (2, 1),
    ]
    assert _run_and_get_rewritten_tables(lake, archives, "tuesday") == all_tables


def test_partially_written_table_and_downstream_tables_are_rebuilt(
    spark, tmp_path, archives
):
    lake = Lake(str(tmp_path), "half_written")
    workflow.run_workflow(archives, lake, "monday")
    single_row_df = spark.createDataFrame(
        lake.table("silver").read(spark).limit(1).toArrow()
    )
    lake.table("silver").overwrite(single_row_df)

    assert _run_and_get_rewritten_tables(lake, archives, "monday") == set(
        workflow.WORKFLOW_TABLES
    ) - {"bronze"}
    assert spark.table("half_written.silver").count() == 3


def test_feature_tables_share_cached_aggregation(
    spark, tmp_path, archives, monkeypatch
):
    lake = Lake(str(tmp_path), "shared")
    plans = {}
    original_overwrite = Table.overwrite

    def capture_plan(table, df):
        plans[table.path] = physical_plan(df)
        return original_overwrite(table, df)

    monkeypatch.setattr(Table, "overwrite", capture_plan)
    workflow.run_workflow(archives, lake, "monday")
    paths_using_cache = {
        path for path, plan in plans.items() if "InMemoryTableScan" in plan
    }
    assert paths_using_cache == {
        lake.path("churn_features"),
        lake.path("propensity_features"),
    }


def test_full_run_control_totals_match_reference_implementation(
    spark, datasets, tmp_path
):
    archives_table = pq.read_table(f"{datasets['given']}/event_archives.parquet")
    _, events = read_archives_with_stdlib(dict(rows(archives_table)))
    raw_events = [
        make_raw_event(**dict(zip(EVENT_COLUMNS, values)))
        for values in events.elements()
    ]
    pq.write_table(
        pa.Table.from_pylist(raw_events, BRONZE_SCHEMA),
        tmp_path / "bronze_events.parquet",
    )

    totals = queries.medallion_full_run(spark, datasets["given"])
    expected = rows(run_sql(sql.TYPED_BRONZE_TOTALS, str(tmp_path)), *totals.columns)
    assert raw_events and rows(totals) == [
        ("bronze", len(raw_events), None, None),
        *expected,
    ]


@pytest.mark.parametrize("data", ["odd", "empty"])
def test_published_tables_include_all_partitions(spark, datasets, data):
    def count_by_partition(table_name, sql, partition_column):
        row_counts = Counter(rows(run_sql(sql, datasets[data]), partition_column))
        return [
            (table_name, str(value or "undated"), count)
            for (value,), count in row_counts.items()
        ]

    table_counts = rows(
        run_sql(gold_sql.STAR_CONTROL_TOTALS, datasets[data]), "table_name", "row_count"
    )
    expected = [
        *count_by_partition("silver", "FROM silver_events", "event_date"),
        *count_by_partition(
            "fact_hourly_traffic", gold_sql.FACT_HOURLY_TRAFFIC, "date_key"
        ),
        *[
            (name, "all", count)
            for name, count in table_counts
            if name != "fact_hourly_traffic"
        ],
    ]
    assert rows(queries.publish_catalog(spark, datasets[data])) == sorted(expected)
