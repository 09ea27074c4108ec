"""Date and time helpers that do not depend on the session's time zone or locale."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    date_from_unix_date,
    date_sub,
    dayofmonth,
    expr,
    floor,
    get,
    inline,
    lit,
    month,
    pmod,
    struct,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    weekday,
    year,
)

SECONDS_PER_DAY = 86_400

# Ordered to match Spark's weekday(), where Monday = 0.
WEEKDAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(
                f"a period must start before it ends: {self.start} to {self.end}"
            )

    @property
    def last_day(self) -> date:
        return self.end - timedelta(days=1)

    @property
    def days(self) -> list[date]:
        return [
            self.start + timedelta(days=n) for n in range((self.end - self.start).days)
        ]

    def contains(self, date_col: str = "event_date") -> Column:
        """Return a simple range predicate that Spark can use for partition pruning."""
        return (col(date_col) >= self.start) & (col(date_col) < self.end)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(floor(unix_seconds(timestamp) / 3_600), lit(24)).cast("int")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(floor(unix_seconds(timestamp) / 3_600) * 3_600)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size ``width`` containing ``timestamp``."""
    epoch_micros = unix_micros(timestamp)
    width_micros = lit(max(to_micros(width), 1))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, width_micros), width_micros
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds elapsed from ``start`` to a later ``end``."""
    return call_function("div", micros_between(start, end), lit(1_000_000))


def date_key(date_col: Column | str = "event_date") -> Column:
    """Convert a date to a yyyyMMdd integer key, so facts need no join to the date dimension."""
    return (
        year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)
    ).alias("date_key")


def date_from_key(key_col: str = "date_key") -> Column:
    """Convert a yyyyMMdd integer key to a date."""
    event_date = expr(
        f"make_date({key_col} div 10000, {key_col} div 100 % 100, {key_col} % 100)"
    )
    return event_date.alias("event_date")


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date_col, weekday(date_col))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def weekday_name(date_col: Column | str) -> Column:
    """Return the full English weekday name of a date."""
    return get(lit(WEEKDAY_NAMES), weekday(date_col))


def is_weekend(date_col: Column | str) -> Column:
    """Return whether a date is a Saturday or Sunday."""
    return weekday(date_col) >= 5


def explode_periods(date_col: str, *grains: str) -> Column:
    """Explode a date into one ``(grain, period_start)`` row per grain: day, week or month."""
    start_dates = {
        "day": col(date_col),
        "week": week_start(date_col),
        "month": month_start(date_col),
    }
    periods = [
        struct(lit(grain).alias("grain"), start_dates[grain].alias("period_start"))
        for grain in grains
    ]
    return inline(array(*periods))
