"""Incremental maintenance of aggregate tables, including those first written by another job."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from shoptrail.incremental.deliveries import Delivery, last_delivery
from shoptrail.storage.journal import Journal, merge_once
from shoptrail.storage.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Ledger:
    """A partitioned table of event aggregates, with an optional ``last_delivery`` column.

    The journal records the last applied delivery. If there is a gap before the incoming one, such
    as after a batch build or a missed run, the table is first backfilled from all earlier events.

    Attributes:
        summarize: Aggregates events into rows of the table.
        keys: The columns that uniquely identify a row.
        published: The table whose ``total_events`` a backfill must not reduce for any key.
    """

    table: Table
    summarize: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    published: Table | None = None

    def add(
        self,
        events: DataFrame,
        delivery: Delivery,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the affected partitions by applying ``combine`` to existing and new rows."""
        if self.prepare(events, delivery):
            updates = self.rows_of(delivery.rows(events), delivery).select(
                *self.table.struct.names
            )
            merge_once(
                self.table,
                delivery.change_id,
                updates,
                lambda a, b: combine(a.union(b)),
            )

    def rows_of(self, events: DataFrame, delivery: Delivery) -> DataFrame:
        return self.summarize(events).withColumn("last_delivery", lit(delivery.number))

    def prepare(self, events: DataFrame, delivery: Delivery) -> bool:
        """Backfill earlier deliveries if needed and return whether ``delivery`` is still pending.

        Raises ``ValueError`` before writing anything if the backfill would lose existing history.
        """
        spark = events.sparkSession
        earlier = delivery.all_earlier()
        last_applied = last_delivery(Journal.open(spark, self.table))
        if last_applied is not None and last_applied >= earlier.number:
            return last_applied < delivery.number

        existing = self.published and self.published.read_or_empty(spark)
        has_history = existing is not None and not existing.isEmpty()
        if has_history:
            self._check_covered(
                existing, self.summarize(delivery.received_so_far(events))
            )
        if has_history or delivery.start:
            log.info("seeding %s up to delivery %d", self.table.path, earlier.number)
            self.table.overwrite(self.rows_of(earlier.rows(events), earlier))
            Journal.open(spark, self.table).note(earlier.change_id)
        return True

    def _check_covered(self, existing: DataFrame, rebuilt: DataFrame) -> None:
        key_condition = " AND ".join(f"old.{key} <=> new.{key}" for key in self.keys)
        is_covered = expr(f"{key_condition} AND old.total_events <= new.total_events")
        if (
            not existing.alias("old")
            .join(rebuilt.alias("new"), is_covered, "left_anti")
            .isEmpty()
        ):
            raise ValueError(
                f"{self.published.path} counts events that are not among those delivered so far."
                " To take the table over, give the whole silver table and its latest delivery."
            )
