"""Exactly-once writes to a Parquet table across job interruptions and retries.

Spark's commit protocol replaces partitions one at a time, so an interruption can leave a partial
write with the old rows already deleted. Each change is therefore written once, in its final
layout, to a staging directory. A commit marker then moves through three states: *emptying*
(truncating the replaced partitions), *moving* (moving the staged files in), and *applied*.
Opening the journal resumes from the recorded state. A table must have one writer at a time.
"""

import contextlib
import dataclasses
import json
import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession

from shoptrail.storage.files import HadoopFiles
from shoptrail.storage.scratch import cached
from shoptrail.storage.table import PartitionValue, Table, partition_values

log = logging.getLogger(__name__)


@dataclasses.dataclass(frozen=True)
class _Change:
    change_id: str
    staged_folder: str
    replaced: Sequence[PartitionValue] = ()


class Journal:
    """A table's commit log, stored in its ``_journal`` directory, which readers ignore."""

    def __init__(self, spark: SparkSession, table: Table) -> None:
        self._spark = spark
        self._table = table
        self._files = HadoopFiles(spark, table.path)
        self._folder = f"{table.path}/_journal"
        self._emptying = f"{self._folder}/emptying.json"
        self._moving = f"{self._folder}/moving.json"

    @classmethod
    def open(cls, spark: SparkSession, table: Table) -> "Journal":
        """Open a table's journal and complete any commit interrupted in a previous run."""
        journal = cls(spark, table)
        if change := journal._pending():
            journal._finish(change)
            log.warning(
                "finished interrupted change %s to %s", change.change_id, table.path
            )
        return journal

    def has_applied(self, change_id: str) -> bool:
        """Return whether ``change_id`` has been committed to the table."""
        return self._files.exists(self._receipt(change_id))

    def applied(self) -> list[str]:
        """Return the IDs of all committed changes, in no particular order."""
        applied_dir = f"{self._folder}/applied"
        markers = (
            self._files.walk(applied_dir, ".json")
            if self._files.exists(applied_dir)
            else []
        )
        return [unquote(name.removesuffix(".json")) for name, _ in markers]

    def note(self, change_id: str) -> None:
        """Record a change that was applied by a full table overwrite."""
        self._files.create_text(self._receipt(change_id), "{}")

    def append(self, change_id: str, rows: DataFrame) -> None:
        """Append ``rows`` to the table."""
        with self._staged(rows) as staging_table:
            self._commit(_Change(change_id, staging_table.path))

    def replace(
        self,
        change_id: str,
        rows: DataFrame,
        also_empty: Collection[PartitionValue] = (),
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the partitions present in ``rows``.

        ``rows`` may be derived from the table itself. Partitions in ``also_empty`` are truncated
        even if they receive no new rows. ``check`` validates the staged rows before the table is
        modified and can raise to abort the change.
        """
        with self._staged(rows) as staging_table:
            if check:
                check(staging_table.read(self._spark))
            replaced_partitions = staging_table.stored_partitions(self._spark) | set(
                also_empty
            )
            self._commit(
                _Change(change_id, staging_table.path, list(replaced_partitions))
            )

    @contextlib.contextmanager
    def _staged(self, rows: DataFrame) -> Iterator[Table]:
        """Write ``rows`` to a staging table that is deleted on exit unless a commit is pending."""
        try:
            staging_dir = self._files.absolute(
                self._files.make_own_folder(self._folder, "staged")
            )
            staging_table = dataclasses.replace(self._table, path=staging_dir)
            staging_table.append(rows)
            yield staging_table
        finally:
            if not self._pending():
                self._files.remove_own_folders()

    def _pending(self) -> _Change | None:
        marker_json = self._files.read_text(self._emptying) or self._files.read_text(
            self._moving
        )
        return _Change(**json.loads(marker_json)) if marker_json else None

    def _receipt(self, change_id: str) -> str:
        return f"{self._folder}/applied/{quote(change_id, safe='')}.json"

    def _commit(self, change: _Change) -> None:
        marker_path = self._emptying if change.replaced else self._moving
        self._files.create_text(marker_path, json.dumps(dataclasses.asdict(change)))
        self._finish(change)

    def _finish(self, change: _Change) -> None:
        """Apply a staged change to the table. Each phase is idempotent."""
        if self._files.exists(self._emptying):
            self._table.empty_partitions(self._spark, change.replaced)
            self._files.move(self._emptying, self._moving)
        self._files.move_parquet_files(change.staged_folder, self._table.path)
        self._files.move(self._moving, self._receipt(change.change_id))


def append_once(table: Table, change_id: str, rows: DataFrame) -> None:
    """Append ``rows`` to a table unless ``change_id`` has already been applied."""
    journal = Journal.open(rows.sparkSession, table)
    if not journal.has_applied(change_id):
        journal.append(change_id, rows)


def merge_once(
    table: Table,
    change_id: str,
    changes: DataFrame,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Overwrite the partitions affected by ``changes`` with ``merge(existing_rows, changes)``.

    Other partitions are neither read nor written. This is a no-op if ``change_id`` has already
    been applied.
    """
    spark = changes.sparkSession
    journal = Journal.open(spark, table)
    if journal.has_applied(change_id):
        return
    with cached(changes):
        affected_partitions = partition_values(changes, table.partition_by)
        merged_df = merge(table.read_partitions(spark, affected_partitions), changes)
        journal.replace(change_id, merged_df, also_empty=affected_partitions)


def upsert_once(
    table: Table,
    change_id: str,
    changes: DataFrame,
    keys: Sequence[str],
    keep: Column | None = None,
) -> None:
    """Upsert ``changes`` into a table using :func:`replace_by_key`, once per change ID."""
    merge_once(table, change_id, changes, partial(replace_by_key, keys=keys, keep=keep))


def replace_by_key(
    stored: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    keep: Column | None = None,
) -> DataFrame:
    """Upsert ``changes`` into ``stored`` using a null-safe join on ``keys``.

    If ``keep`` is given, changes for which it is false or null are treated as deletes.
    """
    join_conditions = [stored[key].eqNullSafe(changes[key]) for key in keys]
    upserts_df = changes if keep is None else changes.filter(keep)
    return stored.join(changes, join_conditions, "left_anti").union(
        upserts_df.select(*stored.columns)
    )
