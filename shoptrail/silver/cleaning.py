"""Text standardisation for event types, categories and brands.

Silver stores text as received and every job compares it exactly, so ``PURCHASE`` is not counted as
revenue and ``Acme`` and ``acme`` are different brands. A standardised copy has the silver schema
and can replace silver as the input of any job.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lower,
    octet_length,
    pandas_udf,
    when,
)

from shoptrail.functions.parsing import trim_white_space
from shoptrail.lake import table_at_path
from shoptrail.storage.table import Table

# Strings that exports use for missing values.
NULL_PLACEHOLDERS = ("", "null")

_CATEGORICAL_COLUMNS = ("event_type", "category_code", "brand")


def standardize_text(events: DataFrame) -> DataFrame:
    """Trim, lowercase and NFC-normalise the categorical columns.

    Session tokens are only trimmed, since they may be case-sensitive. Null placeholders become
    null, so they no longer count as a brand, or as a session that links unrelated users.
    """
    lowercased = {
        name: lower(trim_white_space(col(name))) for name in _CATEGORICAL_COLUMNS
    }
    trimmed = events.withColumns(
        {**lowercased, "user_session": trim_white_space(col("user_session"))}
    )
    normalized = trimmed.withColumns(
        {name: _normalize_nfc(col(name)) for name in _CATEGORICAL_COLUMNS}
    )
    return normalized.replace(
        list(NULL_PLACEHOLDERS), None, [*_CATEGORICAL_COLUMNS, "user_session"]
    )


def write_standardized(events: DataFrame, path: str) -> Table:
    """Overwrite ``path`` with the standardised events, partitioned by day."""
    return table_at_path("silver", path).overwrite(standardize_text(events))


def _normalize_nfc(text: Column) -> Column:
    """Normalise to Unicode NFC. Spark has no built-in for this, so non-ASCII values use a UDF."""

    @pandas_udf("string")
    def to_nfc(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC")

    return coalesce(to_nfc(when(octet_length(text) > length(text), text)), text)
