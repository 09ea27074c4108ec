"""Queries that run the multi-layer pipelines on a dataset."""

from collections.abc import Iterable
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoptrail.concurrency import run_concurrently
from shoptrail.features.store import build_churn_features, build_propensity_features
from shoptrail.gold.star import STAR_TABLES, build_star, control_totals
from shoptrail.incremental.deliveries import deliveries_from_boundaries
from shoptrail.lake import Lake
from shoptrail.plans.deliveries import INCREMENTAL_TABLES, apply_bronze_delivery
from shoptrail.plans.erasure import erase_users
from shoptrail.plans.publishing import published_row_counts
from shoptrail.plans.workflow import WORKFLOW_TABLES, run_workflow
from shoptrail.silver.conversion import build_silver
from shoptrail.sources.dataset import (
    register_input_table,
    bronze_events,
    event_archives,
    scratch_lake,
    silver_events,
)
from shoptrail.storage.scratch import materialize

# Three deliveries: rows ingested before, on and after 1 December 2019.
BRONZE_DELIVERIES = deliveries_from_boundaries(
    [datetime(2019, 12, day, tzinfo=UTC) for day in (1, 2)]
)

# The dataset has no erasure requests, so simulate them with every fiftieth user id.
ERASURE_PREDICATE = "user_id % 50 = 0"


def medallion_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full workflow and return each table's row, event and positive label counts."""
    lake = scratch_lake(spark)
    run_workflow(event_archives(spark, data_dir), lake, run_id="full-run")
    totals = _published_totals(spark, lake, WORKFLOW_TABLES)
    return totals.select("table_name", "row_count", "event_total", "positive_labels")


def publish_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and publish silver and the star schema, and return the published row counts."""
    lake = scratch_lake(spark)
    lake.table("silver").overwrite(silver_events(spark, data_dir))
    lake.publish(spark, ["silver"])
    build_star(spark, lake.published_name("silver"), lake)
    lake.publish(spark, STAR_TABLES)
    return published_row_counts(spark, lake, ["silver", *STAR_TABLES])


def lake_apply_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lake from the first delivery, apply the rest, and return the totals after each."""
    bronze = bronze_events(spark, data_dir)
    lake = scratch_lake(spark)
    delivery_totals = []
    for delivery in BRONZE_DELIVERIES:
        if delivery_totals:
            apply_bronze_delivery(bronze, delivery, lake)
        else:
            build_silver(
                spark, register_input_table(delivery.rows(bronze)), lake.path("silver")
            )
            _build_from_silver(spark, lake, INCREMENTAL_TABLES)
        totals = materialize(
            _published_totals(spark, lake, INCREMENTAL_TABLES), "totals"
        )
        delivery_totals.append(
            totals.select(lit(delivery.number).alias("delivery"), "*")
        )
    return reduce(DataFrame.union, delivery_totals)


def lake_erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lake, erase some users, and return each table's row counts and control totals."""
    events = silver_events(spark, data_dir)
    lake = scratch_lake(spark)
    lake.table("bronze").overwrite(bronze_events(spark, data_dir))
    lake.table("silver").overwrite(events)
    _build_from_silver(spark, lake, WORKFLOW_TABLES)
    get_totals = partial(_published_totals, spark, lake, WORKFLOW_TABLES)
    counts_before = materialize(
        get_totals().selectExpr("table_name", "row_count AS rows_before"), "totals"
    )

    erase_users(events.filter(ERASURE_PREDICATE), lake)
    after_exprs = ("row_count AS rows_after", "event_total", "revenue_total")
    return counts_before.join(
        get_totals().selectExpr("table_name", *after_exprs), "table_name"
    )


def _build_from_silver(
    spark: SparkSession, lake: Lake, tables_to_publish: Iterable[str]
) -> None:
    silver_path = lake.path("silver")
    jobs = [
        partial(build_star, spark, silver_path, lake),
        partial(build_churn_features, spark, silver_path, lake.path("churn_features")),
        partial(
            build_propensity_features,
            spark,
            silver_path,
            lake.path("propensity_features"),
        ),
    ]
    run_concurrently(spark, jobs)
    lake.publish(spark, tables_to_publish)


def _published_totals(
    spark: SparkSession, lake: Lake, names: Iterable[str]
) -> DataFrame:
    return control_totals({name: lake.read_published(spark, name) for name in names})
