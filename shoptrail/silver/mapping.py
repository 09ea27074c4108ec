"""Select, rename and cast columns using a declarative mapping."""

from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StringType

from shoptrail.functions.parsing import parse


class ColumnMapping(NamedTuple):
    """One column to keep. Types are Spark SQL type names, such as ``decimal(10,2)``."""

    source: str
    source_type: str
    target: str
    target_type: str

    def convert(self) -> Column:
        """Cast the source column to the target type, returning null where the cast fails."""
        source_col = col("`" + self.source.replace("`", "``") + "`")
        target_type = DataType.fromDDL(self.target_type)
        if isinstance(DataType.fromDDL(self.source_type), StringType):
            return parse(source_col, target_type)
        return source_col.try_cast(target_type)


def apply_mapping(
    df: DataFrame, mapping: Iterable[tuple[str, str, str, str]]
) -> DataFrame:
    """Select, rename and cast the mapped columns, dropping the rest. All rows are preserved.

    Raises ``ValueError`` if the mapping repeats a target or does not match the schema: a bad value
    only produces one null, but schema drift could silently null out an entire column.
    """
    entries = [ColumnMapping(*entry) for entry in mapping]
    actual_types = dict(df.dtypes)
    for entry in entries:
        if (
            actual_types.get(entry.source)
            != DataType.fromDDL(entry.source_type).simpleString()
        ):
            actual_type = actual_types.get(entry.source, "missing")
            raise ValueError(
                f"column {entry.source} should be {entry.source_type} but is {actual_type}"
            )
    for target, count in Counter(entry.target for entry in entries).items():
        if count > 1:
            raise ValueError(f"column {target} is the target of {count} mappings")
    return df.select(*[entry.convert().alias(entry.target) for entry in entries])
