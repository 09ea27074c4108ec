"""Tests for parsing raw text into typed values and CSV fields. Malformed values are synthetic."""

import csv
import io
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.functions.csv_text import unquote_field, split_fields
from shoptrail.silver.mapping import apply_mapping
from tests.support import parse_utc, day, rows

PARSING_CASES = {
    "timestamp": {
        "2019-10-05 15:26:19 UTC": parse_utc("2019-10-05 15:26:19"),
        "2019-10-05 15:26:19": parse_utc("2019-10-05 15:26:19"),
        "\t 2019-10-05T15:26:19 \r\n": parse_utc("2019-10-05 15:26:19"),
        "\x0b2019-10-05 15:26:19 UTC\x0c": parse_utc("2019-10-05 15:26:19"),
        "2019-10-05T15:26:19Z ": parse_utc("2019-10-05 15:26:19"),
        "2019-10-05T15:26:19.25 UTC": parse_utc("2019-10-05 15:26:19.250"),
        "2019-10-05 15:26:19.123456789012": parse_utc("2019-10-05 15:26:19.123456"),
        "2019-10-05T01:00:00+09:30": parse_utc("2019-10-04 15:30:00"),
        "2019-10-05 23:00:00.5-08:00": parse_utc("2019-10-06 07:00:00.500"),
        "2020-02-29 00:00:00": parse_utc("2020-02-29"),
        "1969-12-31 23:59:59.5 UTC": parse_utc("1969-12-31 23:59:59.500"),
        "0001-01-01 00:00:00 UTC": parse_utc("0001-01-01"),
        "9999-12-31 23:59:59 UTC": parse_utc("9999-12-31 23:59:59"),
        "2019-02-29 00:00:00 UTC": None,
        "2019-10-05 24:00:00 UTC": None,
        "2019-10-05 23:59:60": None,
        "0000-00-00 00:00:00": None,
        "2019-10-05 15:26:19+25:00": None,
        "2019-10-05 15:26:19 CET": None,
        "2019-10-05 15:26:19UTC": None,
        "2019-10-05 15:26:19.": None,
        "2019-10-05 15:26": None,
        "2019-10-5 15:26:19": None,
        "2019-10-05": None,
        "05/10/2019 15:26": None,
        "1570289179": None,
        "now": None,
        "": None,
    },
    "bigint": {
        "42": 42,
        " +0042\n": 42,
        "-9223372036854775808": -(2**63),
        "3141000000000008985": 3141000000000008985,
        "0" * 30 + "7": 7,
        "9223372036854775808": None,
        "4.2E+09": None,
        "1.0": None,
        "1 2": None,
        "12L": None,
        "١٢": None,
        "\xa012": None,
        "\x0012": None,
        "-": None,
        " ": None,
    },
    "decimal(10,2)": {
        "131072.01": Decimal("131072.01"),
        "99999999.994": Decimal("99999999.99"),
        " 1.005\t": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.00499999999999999999999999999999999999999999": Decimal("1.00"),
        "+.5": Decimal("0.50"),
        "5.": Decimal("5.00"),
        "0" * 50 + "1": Decimal("1.00"),
        "1.005e+02": Decimal("100.50"),
        "5E-3": Decimal("0.01"),
        "0e99": Decimal("0.00"),
        "1e-99999999999": Decimal("0.00"),
        "99999999.995": None,
        "1e8": None,
        "1e2147483647": None,
        "1e99999999999": None,
        "NaN": None,
        "Infinity": None,
        "1,50": None,
        "$1.50": None,
        "1.5d": None,
        ".": None,
    },
    "int": {"7": 7, "2147483648": None},
    "float": {"1.5e1": 15.0, "NaN": None},
    "date": {" 2019-10-05 ": day("2019-10-05"), "2019": None},
    "boolean": {"true": True, "maybe": None},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("target", PARSING_CASES)
def test_parsing_is_strict_and_returns_null_for_invalid_values(
    spark, set_conf, target, ansi
):
    set_conf("spark.sql.ansi.enabled", ansi)
    raw_df = spark.createDataFrame(
        pa.table({"text": [*PARSING_CASES[target], None]})
    ).repartition(2)
    mapping = [("text", "string", "raw", "string"), ("text", "string", "v", target)]
    typed_df = apply_mapping(raw_df, mapping)
    assert dict(rows(typed_df)) == {**PARSING_CASES[target], None: None}


def test_mapping_renames_casts_and_drops_columns(spark):
    raw_df = spark.sql("SELECT '7' AS `odd.name`, 300 AS size, 'x' AS unlisted")
    mapping = [("odd.name", "string", "id", "long"), ("size", "int", "size", "tinyint")]
    mapped_df = apply_mapping(raw_df, mapping)
    assert mapped_df.dtypes == [("id", "bigint"), ("size", "tinyint")]
    assert rows(mapped_df) == [(7, None)]


@pytest.mark.parametrize(
    ("mapping", "complaint"),
    [
        ([("other", "string", "a", "int")], "missing"),
        ([("text", "int", "a", "int")], "should be int"),
        (
            [("text", "string", "a", "int"), ("text", "string", "a", "date")],
            "target of 2",
        ),
    ],
)
def test_rejects_invalid_mapping(spark, mapping, complaint):
    with pytest.raises(ValueError, match=complaint):
        apply_mapping(spark.sql("SELECT '1' AS text"), mapping)


def _fields(spark, lines):
    lines_df = spark.createDataFrame(pa.table({"n": range(len(lines)), "line": lines}))
    fields_expr = (
        f"transform({split_fields('line')}, field -> {unquote_field('field')})"
    )
    parsed_df = lines_df.selectExpr("n", fields_expr)
    return [fields for _, fields in sorted(parsed_df.collect(), key=lambda row: row.n)]


@settings(max_examples=15, deadline=None, database=None)
@given(
    records=st.lists(st.lists(st.text('a ,"\\é#'), min_size=1), min_size=10),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_fields_round_trip_through_csv_writer(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    expected = [[field or None for field in record] for record in records]
    assert _fields(spark, buffer.getvalue().splitlines()) == expected


def test_long_quoted_field_is_not_truncated(spark):
    value = 'say "hi", ' * 50_000
    assert _fields(spark, ['a,"' + value.replace('"', '""') + '",']) == [
        ["a", value, None]
    ]
