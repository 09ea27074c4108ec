"""Per-file status report written by each ingestion job."""

import logging
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from shoptrail.storage.table import overwrite_folder

log = logging.getLogger(__name__)

# File statuses. A remapped file is loaded despite having a non-standard header.
ACCEPTED = "accepted"
REMAPPED = "remapped"
BAD_HEADER = "bad_header"
NOT_CSV = "not_csv"
UNREADABLE = "unreadable"

# Broadcast a file list only if it has at most this many files.
BROADCAST_FILES = 200_000


class Report:
    """The ``status`` of each input file. Logs a warning for every status except ``accepted``."""

    def __init__(self, rows: DataFrame, location: str) -> None:
        self.rows = rows
        self._counts = Counter(dict(rows.groupBy("status").count().collect()))
        for status, count in self._counts.items():
            if status != ACCEPTED:
                log.warning(
                    "%d input files have the status %s; see %s", count, status, location
                )

    @classmethod
    def store(cls, rows: DataFrame, location: str) -> "Report":
        """Overwrite the report at ``location`` with ``rows``."""
        return cls(overwrite_folder(rows, location).read(rows.sparkSession), location)

    def files(self, status: str) -> DataFrame:
        """Return the rows with ``status``, for joining with the file contents.

        Spark would estimate their size from the whole report and shuffle all file contents to
        join a few rows, so they are broadcast when their count is within ``BROADCAST_FILES``.
        """
        rows = self.rows.filter(col("status") == status)
        return broadcast(rows) if self._counts[status] <= BROADCAST_FILES else rows


def resolve_report_path(output_path: str, report_path: str | None) -> str:
    """Return ``report_path``, defaulting to a sibling folder of the output."""
    return report_path or f"{output_path.rstrip('/')}_report"
