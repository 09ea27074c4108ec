"""Helpers for building small tables and comparing results."""

import io
import itertools
import math
import os
import zipfile
from collections.abc import Iterable
from contextlib import AbstractContextManager
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shoptrail import schemas

UTC_TIMESTAMP = pa.timestamp("us", "UTC")
SILVER_SCHEMA = pa.schema(
    {
        "event_time": UTC_TIMESTAMP,
        "event_type": pa.string(),
        "product_id": pa.int64(),
        "category_id": pa.int64(),
        "category_code": pa.string(),
        "brand": pa.string(),
        "price": pa.decimal128(10, 2),
        "user_id": pa.int64(),
        "user_session": pa.string(),
        "ingestion_date": UTC_TIMESTAMP,
        "event_date": pa.date32(),
    }
)
BRONZE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(schemas.EVENT_COLUMNS, pa.string()),
        "ingestion_date": UTC_TIMESTAMP,
    }
)
HEADER = ",".join(schemas.EVENT_COLUMNS)


def dataset_path(scale: str) -> str:
    """Return the directory of the sample dataset for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def day(text: str) -> date:
    return date.fromisoformat(text)


def make_event(
    time: str | None = "2019-10-01 12:00:00", kind: str | None = "view", **overrides
) -> dict:
    """Build a silver row from default values and the given overrides."""
    event_time = parse_utc(time) if time else None
    row = {
        "event_time": event_time,
        "event_type": kind,
        "product_id": 1,
        "category_id": 10,
        "category_code": "garden.tools",
        "brand": "acme",
        "price": "10.00",
        "user_id": 1,
        "user_session": "s1",
        "ingestion_date": (event_time or parse_utc("2019-10-01")) + timedelta(hours=6),
        "event_date": event_time and event_time.date(),
        **overrides,
    }
    return {**row, "price": row["price"] and Decimal(row["price"])}


def make_raw_event(**overrides) -> dict:
    """Build a bronze row from valid default values and the given overrides."""
    line = "2019-10-01 12:00:00 UTC,view,1,10,garden.tools,acme,10.00,1,s1"
    defaults = dict(zip(schemas.EVENT_COLUMNS, line.split(",")))
    return {**defaults, "ingestion_date": parse_utc("2019-10-02"), **overrides}


def silver(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(events), SILVER_SCHEMA))


def bronze(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(events), BRONZE_SCHEMA))


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted row tuples, nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(
        zip(*values), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    tables = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    assert _column_types(tables[0]) == _column_types(tables[1]), (
        _column_types(tables[0]),
        _column_types(tables[1]),
    )
    assert tables[0].num_rows == tables[1].num_rows, (
        tables[0].num_rows,
        tables[1].num_rows,
    )
    for got, wanted in zip(rows(tables[0]), rows(tables[1])):
        assert got == wanted or all(map(_is_close, got, wanted)), (got, wanted)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-15)
    return got == wanted


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the tables of a dataset."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in ("silver_events", "bronze_events", "staged_csv_lines", "documents"):
            if Path(f"{data_dir}/{name}.parquet").exists():
                conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(conn.sql(sql))


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def data_files(folder: str | Path) -> set[Path]:
    """Return the Parquet files under ``folder``, skipping ``_``-prefixed paths as readers do."""
    files = Path(folder).rglob("*.parquet")
    return {
        f
        for f in files
        if not any(p.startswith("_") for p in f.relative_to(folder).parts)
    }


def build_zip_archive(
    members: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Return the bytes of a zip archive containing the given members."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


class Stopped(Exception):
    """Raised to simulate a job failure."""


def patch_to_fail_after(
    target: object, function_name: str, calls_before: int = 0
) -> AbstractContextManager:
    """Patch a function to raise :class:`Stopped` after ``calls_before`` normal calls."""
    original = getattr(target, function_name)
    call_counter = itertools.count()

    def fail_or_delegate(*args, **kwargs):
        if next(call_counter) >= calls_before:
            raise Stopped
        return original(*args, **kwargs)

    return mock.patch.object(target, function_name, fail_or_delegate)
