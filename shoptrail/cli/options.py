"""Shared CLI options and helpers that convert them into configuration objects."""

import os
from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable
from datetime import UTC, date, datetime
from itertools import permutations
from pathlib import PurePath
from typing import Any, NamedTuple

from shoptrail.features.store import Study
from shoptrail.functions.dates import Period
from shoptrail.incremental.deliveries import Delivery
from shoptrail.lake import Lake


class Option(NamedTuple):
    flag: str
    settings: dict[str, Any]


class Location(str):
    """An option value that identifies a data location."""


class WrittenFolder(Location):
    """A location that the command may overwrite."""


def option(flag: str, description: str, **kwargs: Any) -> Option:
    """Define a command argument; ``kwargs`` are passed to ``argparse``."""
    return Option(flag, {"help": description, **kwargs})


def required_option(flag: str, description: str, **kwargs: Any) -> Option:
    """Define a required option."""
    return option(flag, description, required=True, **kwargs)


def location(flag: str, description: str) -> Option:
    """Define a required location option."""
    return required_option(flag, description, type=Location)


def key_value_parser(convert: Callable[[str], Any]) -> Callable[[str], tuple[str, Any]]:
    """Return a parser for ``key=value`` arguments."""

    def parse_pair(text: str) -> tuple[str, Any]:
        key, separator, value = text.partition("=")
        if not separator:
            raise ArgumentTypeError(f"expected key=value, not {text!r}")
        return key, convert(value)

    return parse_pair


def key_value_option(
    flag: str, description: str, metavar: str, convert: Callable[[str], Any] = str
) -> Option:
    """Define a repeatable ``key=value`` option."""
    return option(
        flag,
        description,
        action="append",
        type=key_value_parser(convert),
        default=[],
        metavar=metavar,
    )


def instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def period_option(flag: str, description: str, default: Period | None = None) -> Option:
    """Define a date range option, required unless it has a default."""
    return option(
        flag,
        f"{description}: from START up to, but not including, END",
        nargs=2,
        type=date.fromisoformat,
        metavar=("START", "END"),
        required=default is None,
        default=default and (default.start, default.end),
    )


ARCHIVES = location("--archives", "folder of zip archives")
STAGING = location("--staging", "folder of CSV files")
BRONZE_SOURCE = location(
    "--bronze", "bronze table name, or a location with a slash in it"
)
SILVER_SOURCE = location(
    "--silver", "silver table name, or a location with a slash in it"
)
BRONZE_FOLDER = required_option(
    "--bronze", "folder of the bronze table", type=WrittenFolder
)
SILVER_FOLDER = required_option(
    "--silver", "folder of the silver table", type=WrittenFolder
)
OUTPUT = required_option(
    "--output", "folder to write the result to", type=WrittenFolder
)
REPORT = option(
    "--report",
    "folder for the report on the input; default: beside the output",
    type=WrittenFolder,
)
FEATURES = location("--features", "folder of a user feature table")
MODEL = location("--model", "folder of the model, its scores and its quality report")
FILE_LIMITS = key_value_option(
    "--max-files", "most files of a gold table; 0 for no limit", "TABLE=N", int
)

LAKE = (
    location("--lake", "folder under which the tables live"),
    option("--database", "database in which they are published", default=Lake.database),
    key_value_option("--location", "another folder for one table", "TABLE=FOLDER"),
    key_value_option(
        "--table-name", "another published name for one table", "TABLE=NAME"
    ),
)

DELIVERY = (
    required_option(
        "--number", "the delivery's number, one more than the last", type=int
    ),
    option("--loaded-from", "the delivery's first load time", type=instant),
    option("--loaded-before", "the end of its load times, not included", type=instant),
)

STUDY = (
    period_option(
        "--feature-period", "the days that features describe", Study.features
    ),
    period_option("--label-period", "the days that decide the label", Study.labels),
    option(
        "--as-of",
        "the day up to which recency is counted; default: the last feature day",
        type=date.fromisoformat,
    ),
)


def find_path_overlap(args: Namespace) -> tuple[str, str] | None:
    """Return the option names of an output and another location it would overwrite, if any."""
    locations = {
        name: PurePath(value if "://" in value else os.path.abspath(value))
        for name, value in vars(args).items()
        if isinstance(value, Location)
    }
    for output_name, other_name in permutations(locations, 2):
        is_output = isinstance(getattr(args, output_name), WrittenFolder)
        if is_output and locations[other_name].is_relative_to(locations[output_name]):
            return output_name, other_name
    return None


def lake_from_options(args: Namespace) -> Lake:
    """Build a ``Lake`` from the parsed ``LAKE`` options."""
    return Lake(args.lake, args.database, dict(args.location), dict(args.table_name))


def delivery_from_options(args: Namespace) -> Delivery:
    """Build a ``Delivery`` from the parsed ``DELIVERY`` options."""
    return Delivery(args.number, args.loaded_from, args.loaded_before)


def study_from_options(args: Namespace) -> Study:
    """Build ``Study`` from the parsed ``STUDY`` options."""
    return Study(Period(*args.feature_period), Period(*args.label_period), args.as_of)
