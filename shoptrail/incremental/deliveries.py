"""Incremental batches (deliveries), defined by ingestion time rather than event time."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoptrail.storage.journal import Journal
from shoptrail.storage.table import PartitionValue, null_safe_isin

_CHANGE_PREFIX = "delivery-"


@dataclass(frozen=True)
class Delivery:
    """A batch of rows whose ``ingestion_date`` is in the interval ``[start, end)``.

    Deliveries are numbered consecutively and applied in order. A bound of None means unbounded.
    If ``days`` is set, only those ``event_date`` partitions are scanned.
    """

    number: int
    start: datetime | None = None
    end: datetime | None = None
    days: Collection[PartitionValue] | None = None

    @property
    def change_id(self) -> str:
        return f"{_CHANGE_PREFIX}{self.number}"

    def all_earlier(self) -> "Delivery":
        """Return a single delivery covering all earlier ones, numbered ``number - 1``."""
        return Delivery(
            self.number - 1, end=self.start, days=None if self.start else ()
        )

    def received_so_far(self, events: DataFrame) -> DataFrame:
        """Filter ``events`` to this delivery and all earlier ones."""
        return events.filter(col("ingestion_date") < self.end) if self.end else events

    def rows(self, events: DataFrame) -> DataFrame:
        """Filter ``events`` to this delivery only."""
        df = self.received_so_far(events)
        if self.days is not None:
            df = df.filter(null_safe_isin("event_date", self.days))
        return df.filter(col("ingestion_date") >= self.start) if self.start else df


def deliveries_from_boundaries(boundaries: Iterable[datetime]) -> list[Delivery]:
    """Split the full timeline at ``boundaries`` into consecutive deliveries, numbered from 1."""
    intervals = pairwise([None, *sorted(boundaries), None])
    return [
        Delivery(number, start, end)
        for number, (start, end) in enumerate(intervals, start=1)
    ]


def last_delivery(journal: Journal) -> int | None:
    """Return the number of the latest delivery applied to a table, or None."""
    changes = [
        change for change in journal.applied() if change.startswith(_CHANGE_PREFIX)
    ]
    return max(
        (int(change.removeprefix(_CHANGE_PREFIX)) for change in changes), default=None
    )
