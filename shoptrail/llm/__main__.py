"""``python -m shoptrail.llm JOB``: run one corpus job and store its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptrail.llm import queries, recipe
from shoptrail.llm.chat import format_conversations
from shoptrail.llm.launch import add_location_arguments, run_job
from shoptrail.llm.warc import read_warc


def warc_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and verify all WARC records in the directory, including their payloads."""
    return read_warc(spark, data_dir)


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML, with a loss mask selecting the assistant's messages."""
    return format_conversations(recipe.table(spark, data_dir, "conversations"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into padded sequences of token ids for training."""
    return recipe.build_packer().sequences(recipe.table(spark, data_dir, "documents"))


JOBS = (
    warc_records,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.exact_duplicates,
    queries.line_dedup,
    queries.simhash_groups,
    queries.domain_mixture,
    queries.token_counts,
    chat_examples,
    packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shoptrail.llm")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__
        )
        add_location_arguments(subparser).set_defaults(job=job)
    args = parser.parse_args(argv)
    run_job(args.job, args.corpus, args.output)


if __name__ == "__main__":
    main()
