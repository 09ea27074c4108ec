"""A keyed changelog table whose amortized write cost is independent of table size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from shoptrail.operators.ranking import top_per_group
from shoptrail.storage.files import HadoopFiles
from shoptrail.storage.journal import Journal, replace_by_key
from shoptrail.storage.table import Table

# Number of change batches between compaction checks.
FOLD_INTERVAL = 16

_FOLDED, _RECENT = "folded", "recent"


@dataclass(frozen=True)
class Changelog:
    """A merge-on-read table of upserts and deletes, resolved to the latest ``version`` per key.

    The ``recent`` segment is compacted into the base (``folded``) segment once it is as large.
    This keeps write amplification low and limits reads to about twice the table size.
    """

    path: str
    schema: str
    keys: Sequence[str]

    @property
    def table(self) -> Table:
        """The underlying table, including superseded row versions."""
        metadata_ddl = "version bigint, is_deleted boolean, segment string"
        return Table(self.path, f"{self.schema}, {metadata_ddl}", "segment")

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        return self._current(spark).drop("version", "is_deleted", "segment")

    def writer(
        self, spark: SparkSession, is_deleted: Column
    ) -> Callable[[str, DataFrame], None]:
        """Return a batch handler that is idempotent per change ID and expects one row per key."""
        applied_ids = Journal.open(spark, self.table).applied()
        versions = count(
            1 + sum(not change_id.endswith(_FOLDED) for change_id in applied_ids)
        )

        def apply_changes(change_id: str, changes_df: DataFrame) -> None:
            journal = Journal.open(spark, self.table)
            if journal.has_applied(change_id):
                return
            version = next(versions)
            metadata = {
                "version": lit(version),
                "is_deleted": is_deleted,
                "segment": lit(_RECENT),
            }
            journal.append(change_id, changes_df.withColumns(metadata))
            if version % FOLD_INTERVAL == 0 and self._is_fold_due(spark):
                compacted_df = self._current(spark).withColumn("segment", lit(_FOLDED))
                journal.replace(
                    f"{change_id}-{_FOLDED}",
                    compacted_df,
                    also_empty=(_FOLDED, _RECENT),
                )

        return apply_changes

    def _current(self, spark: SparkSession) -> DataFrame:
        base_df, recent_df = (
            self.table.read_partitions(spark, [segment])
            for segment in (_FOLDED, _RECENT)
        )
        latest_df = top_per_group(recent_df, self.keys, [desc("version")], 1)
        return replace_by_key(base_df, latest_df, self.keys, keep=~col("is_deleted"))

    def _is_fold_due(self, spark: SparkSession) -> bool:
        get_size = HadoopFiles(spark, self.path).size
        return get_size(f"{self.path}/segment={_RECENT}") >= get_size(
            f"{self.path}/segment={_FOLDED}"
        )
