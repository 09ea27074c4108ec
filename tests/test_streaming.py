"""Check that streaming jobs match batch results despite out-of-order input and mid-batch crashes."""

import os
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shoptrail.gold import facts
from shoptrail.lake import table_at_path
from shoptrail.silver.compaction import compact
from shoptrail.silver.conversion import to_silver
from shoptrail.storage.table import Table
from shoptrail.streaming import layers, shoppers, traffic
from shoptrail.streaming.run import ROCKSDB_STATE_SETTINGS, Stream
from tests import odd_rows
from tests.support import (
    BRONZE_SCHEMA,
    HEADER,
    SILVER_SCHEMA,
    Stopped,
    assert_tables_equal,
    parse_utc,
    bronze,
    data_files,
    make_event,
    rows,
    silver,
    patch_to_fail_after,
)

EVENTS = odd_rows.silver_rows(600)


class CrashBeforeCommitStream(Stream):
    """A stream that processes a micro-batch, then fails before Spark commits it."""

    def _start(self, df, process_batch, mode):
        def process_then_fail(change_id, batch_df):
            process_batch(change_id, batch_df)
            raise Stopped

        return super()._start(df, process_then_fail, mode)


class FileStreamHarness:
    """Test harness that writes files to a source directory and runs a streaming job on it."""

    def __init__(self, spark, base_dir, job):
        self.spark = spark
        self.job = job
        self.output = f"{base_dir}/output"
        self.source = base_dir / "source"
        self.checkpoint = f"{base_dir}/checkpoint"
        self.source.mkdir()

    def deliver(self, events, schema=SILVER_SCHEMA):
        file_name = f"{len(list(self.source.iterdir()))}.parquet"
        pq.write_table(pa.Table.from_pylist(events, schema), self.source / file_name)

    def run(self, stream_cls=Stream):
        stream = stream_cls(str(self.source), self.checkpoint, max_files_per_batch=1)
        self.job(self.spark, stream, self.output).awaitTermination()

    def run_until_killed(self):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            self.run(CrashBeforeCommitStream)

    def play(self, events, schema=SILVER_SCHEMA):
        shuffled = random.Random(3).sample(events, len(events))
        self.deliver(shuffled[0::3], schema)
        self.run()
        self.deliver(shuffled[1::3], schema)
        self.run_until_killed()
        self.deliver([], schema)
        self.deliver(shuffled[2::3], schema)
        self.run()
        return self.output


def test_csv_files_are_ingested_exactly_once(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, layers.stream_csv_to_bronze)
    (harness.source / "a.csv").write_text(f"{HEADER}\nfirst\n{HEADER}\n")
    harness.run_until_killed()
    (harness.source / "b.csv").write_text(f"\ufeff{HEADER}\r\nsecond", encoding="utf-8")
    os.utime(harness.source / "b.csv", (1e9, 1e9))
    (harness.source / "c.csv").write_text("price,brand\nrejected\n")
    (harness.source / "d.csv.tmp").write_text(f"{HEADER}\nunfinished\n")
    harness.run()

    bronze_df = (
        table_at_path("bronze", harness.output)
        .read(spark)
        .filter("ingestion_date IS NOT NULL")
    )
    assert rows(bronze_df, "event_time") == [("event_time",), ("first",), ("second",)]
    assert rows(
        spark.read.parquet(f"{harness.output}_report"), "file_name", "status"
    ) == [
        ("a.csv", "accepted"),
        ("b.csv", "accepted"),
        ("c.csv", "bad_header"),
    ]


def test_hidden_and_empty_files_are_processed_exactly_once(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, layers.stream_csv_to_bronze)
    (harness.source / "_a.csv").write_text(f"{HEADER}\nfirst\n")
    with patch_to_fail_after(layers, "append_once", calls_before=1), pytest.raises(
        Stopped
    ):
        harness.run()
    (harness.source / ".b.csv").write_text(f"{HEADER}\nsecond\n")
    (harness.source / "c.csv").touch()
    for _ in range(2):
        harness.run()

    bronze_df = table_at_path("bronze", harness.output).read(spark)
    assert rows(bronze_df, "event_time") == [("first",), ("second",)]
    assert rows(
        spark.read.parquet(f"{harness.output}_report"), "file_name", "status"
    ) == [
        (".b.csv", "accepted"),
        ("_a.csv", "accepted"),
        ("c.csv", "bad_header"),
    ]


def test_streamed_silver_matches_batch_and_can_be_compacted(spark, tmp_path):
    raw_events = odd_rows.bronze_rows()
    output = FileStreamHarness(spark, tmp_path, layers.stream_bronze_to_silver).play(
        raw_events, BRONZE_SCHEMA
    )
    assert_tables_equal(
        table_at_path("silver", output).read(spark),
        to_silver(bronze(spark, raw_events)),
    )
    assert_tables_equal(
        compact(spark, output).read(spark), to_silver(bronze(spark, raw_events))
    )


def test_stream_deduplicates_events(spark, tmp_path):
    output = FileStreamHarness(spark, tmp_path, layers.stream_unique_events).play(
        EVENTS
    )
    expected = silver(spark, EVENTS).drop("ingestion_date").distinct()
    assert_tables_equal(layers.deduplicated_events_table(output).read(spark), expected)


def test_hourly_traffic(spark, tmp_path):
    output = FileStreamHarness(spark, tmp_path, traffic.stream_hourly_traffic).play(
        EVENTS
    )
    result = table_at_path("fact_hourly_traffic", output).read(spark)
    assert_tables_equal(result, facts.fact_hourly_traffic(silver(spark, EVENTS)))


def test_daily_kpi(spark, tmp_path):
    output = FileStreamHarness(spark, tmp_path, traffic.stream_daily_kpi).play(EVENTS)
    assert_tables_equal(
        traffic.live_kpi_table(output).read(spark),
        facts.daily_kpi(silver(spark, EVENTS)),
    )


def test_running_stream_reads_new_partitions_of_initially_empty_silver_table(
    spark, tmp_path
):
    source = table_at_path("silver", f"{tmp_path}/silver")
    events_df = silver(spark, EVENTS)
    (tmp_path / "silver").mkdir()
    stream = Stream(source.path, f"{tmp_path}/checkpoint", interval="100 milliseconds")
    query = traffic.stream_hourly_traffic(spark, stream, f"{tmp_path}/hourly")
    try:
        source.append(events_df)
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    result = table_at_path("fact_hourly_traffic", f"{tmp_path}/hourly").read(spark)
    assert_tables_equal(result, facts.fact_hourly_traffic(events_df))


def test_fact_user(spark, tmp_path):
    output = FileStreamHarness(spark, tmp_path, shoppers.stream_fact_user).play(EVENTS)
    assert_tables_equal(
        shoppers.read_fact_user(spark, output), facts.fact_user(silver(spark, EVENTS))
    )


def test_user_state_uses_rocksdb_and_session_conf_is_restored(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, shoppers.stream_fact_user)
    harness.deliver([make_event()])
    harness.run()
    assert list((tmp_path / "checkpoint" / "state").rglob("*.changelog"))
    assert all(spark.conf.get(key, None) is None for key in ROCKSDB_STATE_SETTINGS)


def _count_parquet_rows(files):
    return sum(pq.read_metadata(file).num_rows for file in files)


@pytest.mark.parametrize(
    ("job", "kind", "rows_written"),
    [
        (shoppers.stream_fact_user, "view", 300),
        (shoppers.stream_open_carts, "cart", 300),
        (traffic.stream_daily_kpi, "view", 1),
        (traffic.stream_trending_products, "view", 5),
    ],
)
def test_micro_batch_io_is_independent_of_table_size(
    spark, tmp_path, monkeypatch, job, kind, rows_written
):
    def make_user_events(event_time, count):
        ids = range(count)
        return [
            make_event(event_time, kind, user_id=n, product_id=n, user_session=str(n))
            for n in ids
        ]

    harness = FileStreamHarness(spark, tmp_path, job)
    scanned_row_counts = []
    original_scan = Table._scan
    harness.deliver(
        [
            *make_user_events("2019-10-01 10:00:00", 5000),
            make_event("2019-10-09 10:00:00"),
        ]
    )
    harness.run()

    def count_and_scan(table, reader, *paths):
        scanned_row_counts.extend(
            _count_parquet_rows(data_files(path)) for path in paths
        )
        return original_scan(table, reader, *paths)

    monkeypatch.setattr(Table, "_scan", count_and_scan)
    files_before = data_files(harness.output)
    harness.deliver(make_user_events("2019-10-01 10:30:00", 300))
    harness.run()
    assert (
        _count_parquet_rows(data_files(harness.output) - files_before) == rows_written
    )
    assert sum(scanned_row_counts) <= 5


def test_recency_increases_for_users_absent_from_batch(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, shoppers.stream_fact_user)
    harness.deliver([make_event("2019-10-02 10:00:00", user_id=n) for n in range(40)])
    harness.deliver([make_event("2019-10-05 10:00:00", user_id=1)])
    harness.run()
    recency = rows(shoppers.read_fact_user(spark, harness.output), "recency_days")
    assert Counter(recency) == {(0,): 1, (3,): 39}


def test_open_carts(spark, tmp_path):
    events_by_user_product = defaultdict(list)
    for row in EVENTS:
        if None not in (row["user_id"], row["product_id"], row["event_time"]):
            events_by_user_product[row["user_id"], row["product_id"]].append(row)
    expected = set()
    for key, events in events_by_user_product.items():
        cart_events = [row for row in events if row["event_type"] == "cart"]
        closing_events = [
            r for r in events if r["event_type"] in ("purchase", "remove_from_cart")
        ]
        last_cart_time = max((row["event_time"] for row in cart_events), default=None)
        if last_cart_time and all(
            row["event_time"] < last_cart_time for row in closing_events
        ):
            prices = [
                row["price"]
                for row in cart_events
                if row["event_time"] == last_cart_time
            ]
            expected.add(
                (
                    *key,
                    last_cart_time,
                    max((p for p in prices if p is not None), default=None),
                )
            )

    output = FileStreamHarness(spark, tmp_path, shoppers.stream_open_carts).play(EVENTS)
    assert Counter(rows(shoppers.read_open_carts(spark, output))) == Counter(expected)


def test_purchase_with_same_timestamp_closes_last_open_cart(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, shoppers.stream_open_carts)
    for event_type, expected_open_count in (("cart", 1), ("purchase", 0), ("cart", 0)):
        harness.deliver([make_event(kind=event_type)])
        harness.run()
        assert (
            shoppers.read_open_carts(spark, harness.output).count()
            == expected_open_count
        )


def test_trending_products_are_ranked_and_late_views_are_quarantined(spark, tmp_path):
    future_event = make_event(
        "2030-01-01 00:00:00", ingestion_date=parse_utc("2019-09-01")
    )
    events = [*EVENTS, future_event]
    views_by_hour = defaultdict(Counter)
    late_views = []
    for row in events:
        if row["event_type"] != "view" or None in (
            row["product_id"],
            row["event_time"],
        ):
            continue
        if row["ingestion_date"] - row["event_time"] > timedelta(hours=72):
            late_views.append(row)
        else:
            hour = row["event_time"].replace(minute=0, second=0, microsecond=0)
            views_by_hour[hour][row["product_id"]] += 1
    expected = [
        (hour, rank, *entry)
        for hour, views in views_by_hour.items()
        for rank, entry in enumerate(
            sorted(views.items(), key=lambda e: (-e[1], e[0]))[:5], 1
        )
    ]

    output = FileStreamHarness(spark, tmp_path, traffic.stream_trending_products).play(
        events
    )
    assert rows(
        traffic.trending_table(output).read(spark).drop("event_date")
    ) == sorted(expected)
    assert_tables_equal(
        spark.read.parquet(f"{output}_too_late"), silver(spark, late_views)
    )
