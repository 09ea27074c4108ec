"""CLI commands. Each is a thin wrapper that passes its parsed arguments to a library job."""

import dataclasses
from argparse import Namespace
from collections.abc import Callable
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import SparkSession

from shoptrail.analytics import estimates, robots
from shoptrail.bronze import from_archives, from_csv
from shoptrail.cli import options as opt
from shoptrail.cli.analyses import ANALYSES, run_analysis
from shoptrail.cli.options import (
    delivery_from_options,
    lake_from_options,
    location,
    option,
    required_option,
    study_from_options,
)
from shoptrail.features import drift, snapshots, store
from shoptrail.functions.dates import Period
from shoptrail.gold import reports, star
from shoptrail.incremental import daily_facts, keyed_star, surrogate_keys, users
from shoptrail.lake import TABLE_NAMES
from shoptrail.models import prediction, recommendations, segments
from shoptrail.plans import deliveries, erasure, workflow
from shoptrail.silver import cleaning, compaction, conversion, loads, mapping, quality
from shoptrail.sources.archives import read_archive_folder
from shoptrail.sources.events import read_bronze, read_silver
from shoptrail.storage.table import overwrite_folder
from shoptrail.streaming import layers, shoppers, traffic
from shoptrail.streaming.run import Stream

Job = Callable[[SparkSession, Namespace], None]


class Command(NamedTuple):
    name: str
    summary: str
    options: tuple[opt.Option, ...]
    run: Job


COMMANDS: list[Command] = []


def command(*options: opt.Option) -> Callable[[Job], Job]:
    """Register a function as a CLI command of the same name, with its docstring as help text."""

    def register(job: Job) -> Job:
        COMMANDS.append(
            Command(job.__name__.replace("_", "-"), job.__doc__, options, job)
        )
        return job

    return register


@command(
    opt.ARCHIVES,
    *opt.LAKE,
    required_option(
        "--run-id", "name of the run; give it again to resume, or a new one to rebuild"
    ),
    *opt.STUDY,
    opt.FILE_LIMITS,
    option(
        "--also",
        "further gold tables; default: what the reports need",
        nargs="*",
        choices=list(star.BUILDERS),
        default=reports.TOP_CATEGORIES_TABLES,
    ),
)
def run(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline from zip archives to the star schema and both feature tables."""
    archives = read_archive_folder(spark, args.archives)
    workflow.run_workflow(
        archives,
        lake_from_options(args),
        args.run_id,
        study_from_options(args),
        dict(args.max_files),
        args.also,
    )


@command(opt.ARCHIVES, opt.BRONZE_FOLDER, opt.REPORT)
def ingest_archives(spark: SparkSession, args: Namespace) -> None:
    """Overwrite bronze with the CSV files inside zip archives."""
    archives = read_archive_folder(spark, args.archives)
    from_archives.ingest_archives(archives, args.bronze, args.report)


@command(opt.ARCHIVES, opt.OUTPUT)
def list_archives(spark: SparkSession, args: Namespace) -> None:
    """List the members of each archive and whether they would be ingested."""
    archives = read_archive_folder(spark, args.archives)
    overwrite_folder(from_archives.build_archive_inventory(archives), args.output)


@command(opt.STAGING, opt.BRONZE_FOLDER, opt.REPORT)
def ingest_csv(spark: SparkSession, args: Namespace) -> None:
    """Overwrite bronze with the staged CSV files that have the standard header."""
    from_csv.ingest_csv(spark, args.staging, args.bronze, args.report)


@command(opt.STAGING, opt.OUTPUT, opt.REPORT)
def ingest_csv_by_header(spark: SparkSession, args: Namespace) -> None:
    """Load all staged CSV files, mapping columns by the names in each file's header."""
    from_csv.ingest_csv_by_header(spark, args.staging, args.output, args.report)


@command(opt.BRONZE_SOURCE, opt.OUTPUT)
def audit_bronze(spark: SparkSession, args: Namespace) -> None:
    """Count the raw values that are missing or would fail type casting."""
    overwrite_folder(
        quality.audit_type_casts(read_bronze(spark, args.bronze)), args.output
    )


@command(
    opt.BRONZE_SOURCE,
    opt.OUTPUT,
    required_option(
        "--column",
        "a column to keep",
        action="append",
        nargs=4,
        metavar=("SOURCE", "SOURCE_TYPE", "TARGET", "TARGET_TYPE"),
    ),
)
def map_columns(spark: SparkSession, args: Namespace) -> None:
    """Select, rename and cast columns of a raw table."""
    raw = read_bronze(spark, args.bronze)
    overwrite_folder(mapping.apply_mapping(raw, args.column), args.output)


@command(
    opt.BRONZE_SOURCE,
    opt.SILVER_FOLDER,
    option(
        "--quarantine",
        "folder for rows with unreadable values; default: keep them, as nulls",
        type=opt.WrittenFolder,
    ),
)
def build_silver(spark: SparkSession, args: Namespace) -> None:
    """Overwrite silver with the typed bronze events, partitioned by day."""
    if args.quarantine:
        quality.quarantine_unparseable(
            read_bronze(spark, args.bronze), args.silver, args.quarantine
        )
    else:
        conversion.build_silver(spark, args.bronze, args.silver)


@command(opt.BRONZE_SOURCE, opt.SILVER_FOLDER)
def merge_silver(spark: SparkSession, args: Namespace) -> None:
    """Merge a bronze delivery into silver, inserting only new events."""
    loads.merge_delivery(read_bronze(spark, args.bronze), args.silver)


@command(
    opt.BRONZE_SOURCE,
    opt.SILVER_FOLDER,
    opt.period_option("--days", "the days to rebuild"),
)
def backfill_silver(spark: SparkSession, args: Namespace) -> None:
    """Backfill silver from bronze for a date range."""
    loads.backfill_days(
        read_bronze(spark, args.bronze), args.silver, Period(*args.days)
    )


@command(
    opt.SILVER_FOLDER,
    option(
        "--max-rows",
        "most rows per file",
        type=int,
        default=compaction.MAX_ROWS_PER_FILE,
    ),
)
def compact_silver(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files in each daily silver partition."""
    compaction.compact(spark, args.silver, args.max_rows)


@command(opt.SILVER_SOURCE, opt.OUTPUT)
def dedup_silver(spark: SparkSession, args: Namespace) -> None:
    """Write a deduplicated copy of silver."""
    loads.write_deduplicated(read_silver(spark, args.silver), args.output)


@command(opt.SILVER_SOURCE, opt.OUTPUT)
def standardize_silver(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of silver with standardized event types, categories and brands."""
    cleaning.write_standardized(read_silver(spark, args.silver), args.output)


@command(opt.SILVER_SOURCE, opt.OUTPUT)
def enrich_silver(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of silver with the four category levels."""
    conversion.write_with_category_levels(read_silver(spark, args.silver), args.output)


@command(
    opt.SILVER_SOURCE,
    *opt.LAKE,
    opt.FILE_LIMITS,
    option(
        "--tables",
        "default: the star schema's nine",
        nargs="+",
        choices=list(star.BUILDERS),
    ),
)
def build_gold(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the star schema, or selected gold tables, from silver."""
    lake = lake_from_options(args)
    file_limits = dict(args.max_files)
    if args.tables:
        star.build_tables(
            args.tables, read_silver(spark, args.silver), lake, file_limits
        )
    else:
        star.build_star(spark, args.silver, lake, file_limits)


@command(
    *opt.LAKE,
    option(
        "--tables",
        "default: all that a full run writes",
        nargs="+",
        choices=TABLE_NAMES,
        default=workflow.WORKFLOW_TABLES,
    ),
)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Register written tables in the catalog, or refresh their partitions."""
    lake_from_options(args).publish(spark, args.tables)


_REPORTS = {
    "daily-revenue": (reports.daily_revenue, reports.DAILY_REVENUE_TABLES),
    "top-categories": (reports.top_categories, reports.TOP_CATEGORIES_TABLES),
}


@command(option("name", "the report", choices=list(_REPORTS)), *opt.LAKE, opt.OUTPUT)
def report(spark: SparkSession, args: Namespace) -> None:
    """Build a report from the gold tables, registering them in the catalog first if needed."""
    lake, (build_report, tables) = lake_from_options(args), _REPORTS[args.name]
    lake.publish(spark, tables)
    overwrite_folder(build_report(spark, lake), args.output)


@command(opt.SILVER_SOURCE, *opt.LAKE, opt.OUTPUT)
def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Reconcile the fact tables against silver and report the days that differ."""
    overwrite_folder(
        reports.reconcile(read_silver(spark, args.silver), lake_from_options(args)),
        args.output,
    )


@command(opt.BRONZE_SOURCE, *opt.LAKE, *opt.DELIVERY, *opt.STUDY)
def deliver(spark: SparkSession, args: Namespace) -> None:
    """Load one bronze delivery into silver, the star schema and both feature tables."""
    bronze = read_bronze(spark, args.bronze)
    deliveries.apply_bronze_delivery(
        bronze,
        delivery_from_options(args),
        lake_from_options(args),
        study_from_options(args),
    )


# Incremental jobs, each paired with the name of the lake folder it maintains.
_DELIVERY_JOBS = {
    "daily-kpi": (daily_facts.refresh_daily_kpi, "daily_kpi"),
    "product-daily": (daily_facts.merge_product_daily, "fact_product_daily"),
    "surrogate-keys": (surrogate_keys.assign_keys, "surrogate_keys"),
    "keyed-star": (keyed_star.update_keyed_star, "keyed_star"),
}


@command(
    option("table", "what to bring up to date", choices=["users", *_DELIVERY_JOBS]),
    opt.SILVER_SOURCE,
    *opt.LAKE,
    *opt.DELIVERY,
)
def apply_delivery(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update one part of the lake from a delivery already loaded into silver."""
    events = read_silver(spark, args.silver)
    delivery = delivery_from_options(args)
    lake = lake_from_options(args)
    if args.table == "users":
        users.upsert_users(events, delivery, lake)
        lake.publish(spark, ["dim_users", "fact_user"])
    else:
        job, name = _DELIVERY_JOBS[args.table]
        job(events, delivery, lake.path(name))
        lake.publish(spark, {name} & set(TABLE_NAMES))


@command(
    location("--users", "folder of a Parquet table with the column user_id"),
    *opt.LAKE,
    *opt.STUDY,
    opt.FILE_LIMITS,
)
def erase_users(spark: SparkSession, args: Namespace) -> None:
    """Erase the given users from every table in the lake and update the aggregates."""
    users_to_erase = spark.read.parquet(args.users)
    erasure.erase_users(
        users_to_erase,
        lake_from_options(args),
        study_from_options(args),
        dict(args.max_files),
    )


@command(opt.SILVER_SOURCE, opt.OUTPUT, *opt.STUDY)
def churn_features(spark: SparkSession, args: Namespace) -> None:
    """Build user features with churn labels, overwriting the output."""
    store.build_churn_features(
        spark, args.silver, args.output, study_from_options(args)
    )


@command(opt.SILVER_SOURCE, opt.OUTPUT, *opt.STUDY)
def propensity_features(spark: SparkSession, args: Namespace) -> None:
    """Build user features with purchase labels, overwriting the output."""
    store.build_propensity_features(
        spark, args.silver, args.output, study_from_options(args)
    )


@command(
    opt.SILVER_SOURCE,
    opt.OUTPUT,
    option("--days", "length of the period", type=int, default=store.SCORING_DAYS),
)
def scoring_features(spark: SparkSession, args: Namespace) -> None:
    """Build unlabelled user features for the most recent days, overwriting the output."""
    store.build_scoring_features(
        read_silver(spark, args.silver), args.output, args.days
    )


@command(
    opt.SILVER_SOURCE,
    opt.OUTPUT,
    required_option(
        "--cutoffs", "the cut-off days", nargs="+", type=date.fromisoformat
    ),
    option(
        "--feature-days",
        "days before a cutoff",
        type=int,
        default=snapshots.FEATURE_DAYS,
    ),
    option(
        "--label-days", "days from a cutoff on", type=int, default=snapshots.LABEL_DAYS
    ),
)
def feature_snapshots(spark: SparkSession, args: Namespace) -> None:
    """Write or replace the labelled feature snapshots for the given cutoff dates."""
    events = read_silver(spark, args.silver)
    snapshots.backfill_snapshots(
        events, args.output, args.cutoffs, args.feature_days, args.label_days
    )


@command(
    location("--training", "folder of the features of the training"),
    opt.FEATURES,
    opt.OUTPUT,
)
def feature_drift(spark: SparkSession, args: Namespace) -> None:
    """Measure each feature's drift from the training data."""
    training = spark.read.parquet(args.training)
    current = spark.read.parquet(args.features)
    overwrite_folder(drift.feature_drift(training, current), args.output)


@command(
    option("name", "the analysis", choices=list(ANALYSES)),
    opt.SILVER_SOURCE,
    opt.OUTPUT,
    opt.key_value_option(
        "--set", "a parameter of the analysis; durations in minutes", "NAME=NUMBER"
    ),
    option(
        "--without-robots", "folder of verdicts from detect-robots", type=opt.Location
    ),
    *opt.STUDY,
)
def analyze(spark: SparkSession, args: Namespace) -> None:
    """Run one analysis on silver and write its result."""
    events = read_silver(spark, args.silver)
    if args.without_robots:
        events = robots.without_robots(events, spark.read.parquet(args.without_robots))
    overwrite_folder(
        run_analysis(args.name, events, study_from_options(args), dict(args.set)),
        args.output,
    )


@command(
    opt.SILVER_SOURCE,
    opt.OUTPUT,
    opt.key_value_option(
        "--limit",
        "what a person does at most: "
        + ", ".join(dataclasses.asdict(robots.HumanLimits())),
        "NAME=N",
        int,
    ),
)
def detect_robots(spark: SparkSession, args: Namespace) -> None:
    """Classify each account and session as bot or human."""
    limits = robots.HumanLimits(**dict(args.limit))
    overwrite_folder(
        robots.detect_robots(read_silver(spark, args.silver), limits), args.output
    )


@command(
    location("--summaries", "folder of the daily sketches"),
    option(
        "--silver",
        "events whose days to summarise first; default: use the stored sketches",
    ),
    opt.OUTPUT,
)
def category_reach(spark: SparkSession, args: Namespace) -> None:
    """Estimate each category's distinct users by day, week and month."""
    if args.silver:
        estimates.write_reach_sketches(read_silver(spark, args.silver), args.summaries)
    sketches = estimates.reach_sketches_table(args.summaries).read(spark)
    overwrite_folder(estimates.category_reach(sketches), args.output)


_TARGETS = {
    "churn": prediction.CHURN,
    "purchase": prediction.PURCHASE,
    "spend": prediction.SPEND,
}


@command(opt.SILVER_SOURCE, opt.OUTPUT, *opt.STUDY)
def spend_features(spark: SparkSession, args: Namespace) -> None:
    """Build user features with spend labels, overwriting the output."""
    store.build_spend_features(
        spark, args.silver, args.output, study_from_options(args)
    )


@command(
    option("target", "what the label is", choices=list(_TARGETS)),
    opt.FEATURES,
    opt.MODEL,
)
def train(spark: SparkSession, args: Namespace) -> None:
    """Train a model on a labelled feature table, score its users and report evaluation metrics."""
    prediction.train_and_score(
        spark.read.parquet(args.features), _TARGETS[args.target], args.model
    )


@command(
    opt.FEATURES,
    opt.MODEL,
    opt.OUTPUT,
    option(
        "--explain",
        "give each feature's contribution to each score",
        action="store_true",
    ),
)
def score(spark: SparkSession, args: Namespace) -> None:
    """Score a feature table with a saved model."""
    features = spark.read.parquet(args.features)
    model = prediction.load_model(args.model)
    score_fn = prediction.explain if args.explain else prediction.score
    overwrite_folder(score_fn(features, model), args.output)


@command(
    opt.FEATURES,
    opt.OUTPUT,
    option("--segments", "number of segments", type=int, default=segments.SEGMENTS),
)
def segment(spark: SparkSession, args: Namespace) -> None:
    """Cluster the users in a feature table into behavioural segments."""
    segments.segment_users(
        spark.read.parquet(args.features), args.output, args.segments
    )


@command(
    opt.SILVER_SOURCE,
    opt.OUTPUT,
    *opt.STUDY,
    option("--count", "products per user", type=int, default=recommendations.PER_USER),
)
def recommend(spark: SparkSession, args: Namespace) -> None:
    """Recommend new products to each user in the feature period."""
    events = read_silver(spark, args.silver)
    recommendations.recommend_products(
        events, args.output, study_from_options(args), args.count
    )


_STREAMS = {
    "csv-to-bronze": layers.stream_csv_to_bronze,
    "bronze-to-silver": layers.stream_bronze_to_silver,
    "unique-events": layers.stream_unique_events,
    "hourly-traffic": traffic.stream_hourly_traffic,
    "daily-kpi": traffic.stream_daily_kpi,
    "trending-products": traffic.stream_trending_products,
    "fact-user": shoppers.stream_fact_user,
    "open-carts": shoppers.stream_open_carts,
}


@command(
    option("name", "the stream", choices=list(_STREAMS)),
    location("--source", "folder to watch"),
    required_option("--checkpoint", "shared folder for the stream's progress"),
    opt.OUTPUT,
    option(
        "--interval",
        "time between batches, like '5 minutes'; default: catch up and stop",
    ),
    option("--max-files-per-batch", "default: all new files", type=int),
    option("--lateness-hours", "trending-products: how late a view may be", type=float),
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming query that updates a table as files arrive in a source folder."""
    config = Stream(
        args.source, args.checkpoint, args.max_files_per_batch, args.interval
    )
    stream_kwargs = {}
    if args.lateness_hours is not None:
        stream_kwargs["allowed_lateness"] = timedelta(hours=args.lateness_hours)
    _STREAMS[args.name](spark, config, args.output, **stream_kwargs).awaitTermination()


_LIVE_TABLES = {
    "fact-user": shoppers.read_fact_user,
    "open-carts": shoppers.read_open_carts,
}


@command(
    option("name", "the stream", choices=list(_LIVE_TABLES)),
    location("--source", "the stream's output folder"),
    opt.OUTPUT,
)
def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Materialize the current state of a stream's changelog as a table."""
    overwrite_folder(_LIVE_TABLES[args.name](spark, args.source), args.output)
