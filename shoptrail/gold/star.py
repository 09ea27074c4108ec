"""Write individual gold tables or the full star schema."""

import dataclasses
import math
from collections.abc import Callable, Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from shoptrail.concurrency import run_concurrently
from shoptrail.functions.dates import date_from_key
from shoptrail.gold import dimensions, facts
from shoptrail.lake import Lake
from shoptrail.operators.calendar import latest_day
from shoptrail.session import cluster_cores
from shoptrail.sources.events import read_silver
from shoptrail.storage.scratch import materialized
from shoptrail.storage.table import Table

FileLimits = Mapping[str, int]

BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "dim_date": dimensions.dim_date,
    "dim_categories": dimensions.dim_categories,
    "dim_products": dimensions.dim_products,
    "dim_brands": dimensions.dim_brands,
    "dim_users": dimensions.dim_users,
    "dim_product_attributes": dimensions.dim_product_attributes,
    "dim_product_history": dimensions.dim_product_history,
    "daily_kpi": facts.daily_kpi,
    "fact_product_daily": facts.fact_product_daily,
    "fact_user": facts.fact_user,
    "fact_hourly_traffic": facts.fact_hourly_traffic,
    "fact_session": facts.fact_session,
}

STAR_DIMENSIONS = (
    "dim_date",
    "dim_categories",
    "dim_products",
    "dim_brands",
    "dim_users",
)
STAR_FACTS = ("daily_kpi", "fact_product_daily", "fact_user", "fact_hourly_traffic")
STAR_TABLES = (*STAR_DIMENSIONS, *STAR_FACTS)

# Tables with one row per day always fit in one file.
SINGLE_FILE_TABLES = ("dim_date", "daily_kpi")

# Default file limits per CORES_PER_FILE_LIMIT cluster cores for tables that grow with the data.
# Each file is written by one task, so a fixed limit would cap parallelism on a large cluster.
FILE_LIMITS = {
    "dim_categories": 4,
    "dim_products": 4,
    "dim_brands": 4,
    "dim_users": 4,
    "fact_product_daily": 20,
    "fact_user": 4,
}
CORES_PER_FILE_LIMIT = 64

_REVENUE_COLUMNS = ("total_lifetime_revenue", "total_revenue", "total_spent")


def default_file_limits(num_cores: int) -> dict[str, int]:
    """Return the maximum file count per table for a cluster with ``num_cores`` cores."""
    scale_factor = math.ceil(num_cores / CORES_PER_FILE_LIMIT)
    scaled_limits = {
        name: max_files * scale_factor for name, max_files in FILE_LIMITS.items()
    }
    return dict.fromkeys(SINGLE_FILE_TABLES, 1) | scaled_limits


def build_table(
    name: str, events: DataFrame, lake: Lake, file_limits: FileLimits | None = None
) -> Table:
    """Overwrite one gold table. ``file_limits`` overrides the defaults; 0 means no limit."""
    return _write_table(lake, file_limits, name, BUILDERS[name](events))


def build_tables(
    names: Iterable[str],
    events: DataFrame,
    lake: Lake,
    file_limits: FileLimits | None = None,
) -> None:
    """Overwrite the named gold tables concurrently."""
    build_tasks = [
        partial(build_table, name, events, lake, file_limits) for name in names
    ]
    run_concurrently(events.sparkSession, build_tasks)


def build_star(
    spark: SparkSession, silver: str, lake: Lake, file_limits: FileLimits | None = None
) -> None:
    """Overwrite the five dimensions and four facts from ``silver``, a table name or path.

    Six column-pruned scans run concurrently. The other three tables are derived from their results.
    """
    events = read_silver(spark, silver)
    build = partial(build_table, lake=lake, file_limits=file_limits)

    def build_date_tables() -> None:
        kpi_df = build("daily_kpi", events).read(spark)
        build("dim_date", kpi_df.select(date_from_key()))

    def build_product_tables() -> None:
        build("dim_products", build("fact_product_daily", events).read(spark))

    def build_user_tables() -> None:
        with materialized(facts.user_totals(events), "users") as user_totals:
            as_of = latest_day(user_totals, "last_event_date")
            tables = {
                "dim_users": dimensions.dim_users_from_totals(user_totals),
                "fact_user": facts.fact_user_from_totals(user_totals, as_of),
            }
            run_concurrently(
                spark,
                [partial(_write_table, lake, file_limits, *t) for t in tables.items()],
            )

    independent_tables = ("dim_categories", "dim_brands", "fact_hourly_traffic")
    run_concurrently(
        spark,
        [
            build_user_tables,
            build_date_tables,
            build_product_tables,
            *[partial(build, n, events) for n in independent_tables],
        ],
    )


def _write_table(
    lake: Lake, file_limits: FileLimits | None, name: str, rows: DataFrame
) -> Table:
    num_cores = cluster_cores(rows.sparkSession)
    limits = {**default_file_limits(num_cores), **(file_limits or {})}
    return dataclasses.replace(lake.table(name), max_files=limits.get(name)).overwrite(
        rows
    )


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and the sums of its main measures, where present.

    These totals must reconcile across tables built from the same events.
    """
    return reduce(
        DataFrame.union, [_control_totals_row(name, df) for name, df in tables.items()]
    )


def _control_totals_row(name: str, rows: DataFrame) -> DataFrame:
    def sum_if_present(*candidate_cols: str) -> Column:
        existing_cols = [column for column in candidate_cols if column in rows.columns]
        return coalesce(F.sum(existing_cols[0]), lit(0)) if existing_cols else lit(None)

    return rows.select(
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        sum_if_present("total_events").cast("bigint").alias("event_total"),
        sum_if_present("unique_users").cast("bigint").alias("user_total"),
        sum_if_present("recency_days").cast("bigint").alias("recency_total"),
        sum_if_present("label").cast("bigint").alias("positive_labels"),
        sum_if_present(*_REVENUE_COLUMNS).cast("decimal(32,2)").alias("revenue_total"),
    )
