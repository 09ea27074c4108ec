"""Tests for tables, the write journal, the catalog and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoptrail.lake import Lake
from shoptrail.storage import catalog, changelog, scratch
from shoptrail.storage.buckets import bucket_id
from shoptrail.storage.files import HadoopFiles
from shoptrail.storage.journal import append_once, merge_once, upsert_once
from shoptrail.storage.rewrite import finish_rewrite, has_orphan_files, rewrite
from shoptrail.storage.table import Table
from tests.support import (
    Stopped,
    assert_tables_equal,
    data_files,
    make_event,
    rows,
    silver,
    patch_to_fail_after,
)


@pytest.fixture
def table(tmp_path):
    return Table(f"{tmp_path}/table", "day int, key string, amount bigint", "day")


def _create_df(spark, *values):
    return spark.createDataFrame(list(values), "day int, key string, amount bigint")


def _sum_amounts(stored, changes):
    return (
        stored.union(changes).groupBy("day", "key").agg(F.sum("amount").alias("amount"))
    )


def test_overwrite_replaces_all_partitions_even_in_dynamic_mode(spark, set_conf, table):
    set_conf("spark.sql.sources.partitionOverwriteMode", "dynamic")
    table.overwrite(_create_df(spark, (1, "a", 1)))
    table.overwrite(_create_df(spark, (None, "b", 2)))
    assert rows(table.read(spark)) == [(None, "b", 2)]


def test_skewed_partition_is_written_by_multiple_tasks(spark, set_conf, table):
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id < 59990, 1, 2) AS day", "md5(string(id)) AS key", "id AS amount"
    )
    table.overwrite(skewed_df)
    assert len(data_files(f"{table.path}/day=1")) > 4


def test_merge_is_idempotent_and_leaves_other_partitions_unchanged(spark, table):
    table.overwrite(_create_df(spark, (1, "a", 1), (2, "a", 1), (None, None, 1)))
    unaffected_files = data_files(f"{table.path}/day=2")
    for _ in range(2):
        merge_once(
            table,
            "change/1",
            _create_df(spark, (1, "a", 5), (None, None, 7)),
            _sum_amounts,
        )
    assert rows(table.read(spark)) == [(None, None, 8), (1, "a", 6), (2, "a", 1)]
    assert data_files(f"{table.path}/day=2") == unaffected_files
    assert not list(Path(table.path).glob("_journal/staged-*"))


@pytest.mark.parametrize(
    ("owner", "step", "calls_before"),
    [
        (HadoopFiles, "create_text", 0),
        (Table, "empty_partitions", 0),
        *[(HadoopFiles, "move", calls) for calls in (1, 2, 3)],
    ],
    ids=[
        "after staging",
        "once pending",
        "once emptied",
        "before moving",
        "before the receipt",
    ],
)
def test_interrupted_merge_is_applied_exactly_once(
    spark, table, owner, step, calls_before
):
    table.overwrite(_create_df(spark, (1, "a", 1)))
    with patch_to_fail_after(owner, step, calls_before), pytest.raises(Stopped):
        merge_once(table, "1", _create_df(spark, (1, "a", 5)), _sum_amounts)
    merge_once(table, "1", _create_df(spark, (1, "a", 5)), _sum_amounts)
    assert rows(table.read(spark)) == [(1, "a", 6)]


def test_partition_lost_mid_merge_is_recovered_before_next_merge(spark, table):
    table.overwrite(_create_df(spark, (1, "a", 1)))
    with patch_to_fail_after(Table, "empty_partitions"), pytest.raises(Stopped):
        merge_once(table, "1", _create_df(spark, (1, "a", 5)), _sum_amounts)
    table.empty_partitions(spark, [1])
    merge_once(table, "2", _create_df(spark, (1, "a", 10)), _sum_amounts)
    assert rows(table.read(spark)) == [(1, "a", 16)]


def test_merge_writes_each_row_once(spark, table, monkeypatch):
    table.overwrite(_create_df(spark, (1, "a", 1)))
    writer_calls, original_writer = [], Table.writer
    monkeypatch.setattr(
        Table,
        "writer",
        lambda *args: writer_calls.append(args) or original_writer(*args),
    )
    merge_once(table, "1", _create_df(spark, (1, "a", 5)), _sum_amounts)
    assert len(writer_calls) == len(data_files(table.path)) == 1


def test_changelog_compacts_and_applies_each_change_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(changelog, "FOLD_INTERVAL", 2)
    log = changelog.Changelog(
        str(tmp_path), "day int, key string, amount bigint", ["key"]
    )
    steps = [
        ("1", [(1, "a", 1), (1, None, 1)], [(1, None, 1), (1, "a", 1)], 2),
        ("2", [(2, "a", 0), (2, "b", 2)], [(1, None, 1), (2, "b", 2)], 2),
        ("3", [(3, None, 3), (3, "b", 0)], [(3, None, 3)], 4),
        ("1", [(1, "a", 1), (1, None, 1)], [(3, None, 3)], 4),
    ]
    for change_id, changes, expected_rows, expected_stored_count in steps:
        log.writer(spark, is_deleted=col("amount") == 0)(
            change_id, _create_df(spark, *changes)
        )
        assert (rows(log.read(spark)), log.table.read(spark).count()) == (
            expected_rows,
            expected_stored_count,
        )


@pytest.mark.parametrize("moves_before", range(5))
def test_interrupted_rewrite_loses_no_rows(spark, table, moves_before):
    def drop_second_day():
        finish_rewrite(spark, table)
        rewrite(table, table.read(spark).filter("day IS DISTINCT FROM 2"))

    table.overwrite(_create_df(spark, (1, "a", 1), (2, "b", 2), (None, "c", 3)))
    with patch_to_fail_after(HadoopFiles, "move", moves_before), pytest.raises(Stopped):
        drop_second_day()
    drop_second_day()
    assert rows(table.read(spark)) == [(None, "c", 3), (1, "a", 1)]
    assert not has_orphan_files(spark, table)


@pytest.mark.parametrize("moves_before", range(4))
def test_interrupted_append_is_applied_exactly_once(spark, table, moves_before):
    new_df = _create_df(spark, (1, "a", 1), (None, "b", 2))
    with patch_to_fail_after(HadoopFiles, "move", moves_before), pytest.raises(Stopped):
        append_once(table, "1", new_df)
    append_once(table, "1", new_df)
    assert_tables_equal(table.read(spark), new_df)


def test_upsert_updates_inserts_and_can_empty_a_partition(spark, table):
    table.overwrite(_create_df(spark, (1, None, 1), (1, "kept", 1), (2, "gone", 1)))
    changes = _create_df(
        spark, (1, None, 9), (2, "gone", 0), (3, "new", 4), (4, "never", 0)
    )
    upsert_once(table, "1", changes, ["day", "key"], keep=col("amount") > 0)
    assert rows(table.read(spark)) == [(1, None, 9), (1, "kept", 1), (3, "new", 4)]


def test_bucket_count_is_stable_when_shuffle_partitions_change(spark, set_conf, table):
    buckets_before = rows(spark.range(100).select("id", bucket_id(spark, table, "id")))
    set_conf("spark.sql.shuffle.partitions", "3")
    assert (
        rows(spark.range(100).select("id", bucket_id(spark, table, "id")))
        == buckets_before
    )


def test_republishing_syncs_catalog_with_storage(spark, tmp_path):
    lake = Lake(
        f"{tmp_path}/a lake's root", "follows", table_names={"silver": "events"}
    )
    stored = lake.table("silver").overwrite(
        silver(spark, [make_event(), make_event(None)])
    )
    for write in (stored.append, stored.overwrite):
        lake.publish(spark, ["silver"])
        assert_tables_equal(spark.table("follows.events"), stored.read(spark))
        write(silver(spark, [make_event("2019-10-02 10:00:00")]))
    lake.publish(spark, ["silver"])
    assert rows(spark.sql("SHOW PARTITIONS follows.events")) == [
        ("event_date=2019-10-02",)
    ]


def test_republishing_at_new_location_preserves_old_data(spark, tmp_path):
    old_table, new_table = (
        Table(f"{tmp_path}/{name}", "id bigint") for name in ("old", "new")
    )
    catalog.publish(spark, "moving", old_table.overwrite(spark.range(1)))
    catalog.publish(spark, "moving", new_table.overwrite(spark.range(2)))
    assert (spark.table("moving").count(), old_table.read(spark).count()) == (2, 1)


def test_publish_does_not_replace_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("managed")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.publish(spark, "managed", Table(str(tmp_path), "id bigint"))
    assert spark.table("managed").count() == 3


def test_lake_rejects_unknown_table_name_in_config():
    with pytest.raises(ValueError, match="fact_usr"):
        Lake("/lake", locations={"fact_usr": "/elsewhere"})


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    (tmp_path / "of_another_job").write_text("keep")
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())
    scratch.release_scratch()
    assert [path.name for path in tmp_path.iterdir()] == ["of_another_job"]


def test_iteration_checkpointer_keeps_only_latest_state(spark):
    checkpointer = scratch.IterationCheckpointer(spark, "doubling")
    state = spark.range(1, 2)
    for _ in range(3):
        state = checkpointer.advance(state.selectExpr("2 * id AS id"))
    assert rows(state) == [(8,)]
    assert (
        len(
            list(Path(state.inputFiles()[0].removeprefix("file:")).parents[1].iterdir())
        )
        == 1
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[3,2,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    settings = {"spark.checkpoint.dir": "hdfs:///work/"}
    configured_session = SimpleNamespace(conf=settings, sparkContext=context)
    assert scratch.shared_folder(configured_session) == "hdfs:///work"
