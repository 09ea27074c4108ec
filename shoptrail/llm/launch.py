"""Run a corpus job as a standalone application."""

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoptrail.session import build_session
from shoptrail.storage.scratch import release_scratch


def add_location_arguments(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument("--corpus", required=True, help="folder of the input tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    return parser


def run_job(
    job: Callable[[SparkSession, str], DataFrame], corpus: str, output: str
) -> None:
    """Write the job's result to ``output``, which must not exist, and clean up scratch storage."""
    spark = build_session(f"shoptrail corpus {job.__name__}")
    try:
        job(spark, corpus).write.parquet(output)
    finally:
        release_scratch()
        spark.stop()
