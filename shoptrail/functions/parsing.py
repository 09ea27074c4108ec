"""Strict string parsing: malformed input becomes null and never raises an error.

Spark's casts are too lenient for raw events (they accept ``2019`` as a timestamp and ``NaN`` as
a number), so input is validated against a regex first. Leading and trailing ASCII whitespace
is ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, concat, lit, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    TimestampType,
)

_INTEGER = r"[+-]?\d++"
_PLAIN_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_EXPONENT = r"[eE][+-]?\d++"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_DATE_TIME = _DATE + r"[ T]\d\d:\d\d:\d\d(?:\.\d++)?"
_ZONE = r"(?: UTC|Z|[+-]\d\d:\d\d)"
_WHITE_SPACE = " \t\n\x0b\f\r"


def parse(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is invalid."""
    if isinstance(data_type, TimestampType):
        return _parse_timestamp(text)
    if isinstance(data_type, DecimalType):
        return _parse_decimal(text, data_type)
    if isinstance(data_type, IntegralType):
        return when(_matches(text, _INTEGER), text.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        return when(
            _matches(text, f"{_PLAIN_NUMBER}(?:{_EXPONENT})?"), text.try_cast(data_type)
        )
    if isinstance(data_type, DateType):
        return when(_matches(text, _DATE), text.try_cast(data_type))
    return text.try_cast(data_type)


def trim_white_space(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace. Spark's ``trim`` removes only spaces."""
    return btrim(text, lit(_WHITE_SPACE))


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A\s*+{pattern}\s*+\z")


def _parse_timestamp(text: Column) -> Column:
    # Default to UTC if no time zone is given; otherwise the cast would use the session time zone.
    utc_text = concat(trim_white_space(text), lit("Z"))
    text_with_tz = when(_matches(text, _DATE_TIME + _ZONE), text).when(
        _matches(text, _DATE_TIME), utc_text
    )
    return text_with_tz.try_cast(TimestampType())


def _parse_decimal(text: Column, data_type: DecimalType) -> Column:
    # Even try_cast raises or is very slow on extreme exponents like 1e2147483647 or 1e-999999999,
    # so check the magnitude as a double first: underflow becomes 0 and overflow becomes null.
    magnitude = F.abs(text.try_cast("double"))
    bounded_text = when(magnitude < 10.0 ** -(data_type.scale + 1), "0").when(
        magnitude < 1e39, text
    )
    valid_text = when(_matches(text, _PLAIN_NUMBER), text).when(
        _matches(text, _PLAIN_NUMBER + _EXPONENT), bounded_text
    )
    return valid_text.try_cast(data_type)
