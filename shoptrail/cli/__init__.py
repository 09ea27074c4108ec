"""Command-line interface: one subcommand per job, with paths and parameters as options."""

import argparse
import logging
from collections.abc import Sequence

from shoptrail.cli.commands import COMMANDS
from shoptrail.cli.options import find_path_overlap, key_value_parser
from shoptrail.session import build_session
from shoptrail.storage.scratch import release_scratch


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments. Start the selected job with ``options.run(spark, options)``."""
    parser = argparse.ArgumentParser(
        prog="shoptrail",
        description="Clickstream jobs on Spark. @FILE reads arguments from a file, one per line.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument(
        "--conf",
        action="append",
        type=key_value_parser(str),
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.name, help=command.summary, description=command.summary
        )
        subparser.set_defaults(run=command.run)
        for option in command.options:
            subparser.add_argument(option.flag, **option.settings)
    options = parser.parse_args(argv)
    if overlap := find_path_overlap(options):
        parser.error(
            "writing --{} would destroy --{}, which lies in it".format(*overlap)
        )
    return options


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job in its own Spark session."""
    options = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    spark = build_session(f"shoptrail {options.command}", dict(options.conf))
    try:
        options.run(spark, options)
    finally:
        release_scratch()
        spark.stop()
