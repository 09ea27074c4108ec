"""Gap-free date spines covering a DataFrame's date range."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, make_interval, sequence, unix_date


def day_bounds(df: DataFrame, date_col: str = "event_date") -> DataFrame:
    """Return one row with ``first_day`` and ``last_day``, both null if ``df`` has no dates."""
    return df.agg(F.min(date_col).alias("first_day"), F.max(date_col).alias("last_day"))


def latest_day(df: DataFrame, date_col: str = "event_date") -> Column:
    """Return the latest date in ``df`` as a scalar subquery."""
    return df.agg(F.max(date_col)).scalar()


def fetch_latest_day(df: DataFrame, date_col: str = "event_date") -> int | None:
    """Eagerly fetch the latest date in ``df`` as days since the epoch, or None if it has none."""
    return df.agg(unix_date(F.max(date_col))).first()[0]


def calendar(
    df: DataFrame, date_col: str = "event_date", step_days: int = 1
) -> DataFrame:
    """Build a date spine named ``date_col`` over the range of ``df``, in steps of ``step_days``."""
    dates = sequence("first_day", "last_day", make_interval(days=lit(step_days)))
    return day_bounds(df, date_col).select(explode(dates).alias(date_col))
