"""Tests for column expressions: CSV parsing, timezone-naive timestamp arithmetic and exact decimal division."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import csv_fields, money, places, times
from tallyhouse.operators.frames import create_local_dataframe
from tallyhouse.schema import DATE, INT, MONEY, TIMESTAMP_NTZ
from tests.comparison import collect_tuples


def test_split_record_enforces_strict_csv_syntax(spark):
    expected = {
        "a,b": ["a", "b"],
        ',"", x ': [None, "", " x "],
        '"a,b","say ""hi""","two\r\nlines"': ["a,b", 'say "hi"', "two\r\nlines"],
        'NULL,\\N,"ends in \\"': ["NULL", "\\N", "ends in \\"],
        "": [None],
        'a,"open': None,
        '"shut"x,b': None,
        'in"side,b': None,
        ' "padded"': None,
        "a\nb,c": None,
        "a,b\n": None,
    }
    records_df = create_local_dataframe(
        spark, [(text,) for text in expected], "text string"
    )
    fields = F.transform(csv_fields.split_record(F.col("text")), csv_fields.unquote)
    assert dict(collect_tuples(records_df.select("text", fields))) == expected


def test_split_record_returns_null_for_invalid_utf8(spark):
    latin1 = F.lit("são,paulo".encode("latin-1")).cast("string")
    assert collect_tuples(spark.range(1).select(csv_fields.split_record(latin1))) == [
        (None,)
    ]


def test_long_quoted_field_is_not_truncated(spark):
    record = F.concat(F.lit('id,"'), F.repeat(F.lit('""x\n'), 300_000), F.lit('"'))
    text = csv_fields.unquote(csv_fields.split_record(record)[1])
    assert collect_tuples(spark.range(1).select(F.length(text))) == [(900_000,)]


@pytest.mark.parametrize(
    ("kind", "valid", "invalid"),
    [
        (
            INT,
            {" +01 ": 1, "-2147483648": -(2**31)},
            ["", " ", "1.0", "2147483648", "1e3", "\t1", "1\n", "\u0661"],
        ),
        (
            MONEY,
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "0.00" + "4" * 60: Decimal(0),
                " 7 ": Decimal(7),
            },
            ["1,5", "9999999999.995", ".5", "5.", "NaN", "1e2"],
        ),
        (
            TIMESTAMP_NTZ,
            {
                "2025-03-09 02:30:00.5": datetime(2025, 3, 9, 2, 30, 0, 500000),
                " 2024-02-29 ": datetime(2024, 2, 29),
            },
            [
                "2025-02-29",
                "2025",
                "0000-01-01",
                "2025-01-01T00:00:00",
                "2025-01-01 24:00:00",
                "2025-01-01 10:00",
            ],
        ),
        (
            DATE,
            {"2025-01-31 23:59:59": date(2025, 1, 31)},
            ["2025-01-31 25:00:00", "2025-1-1", "today"],
        ),
    ],
)
def test_field_casting_requires_exact_format(spark, kind, valid, invalid):
    fields_df = create_local_dataframe(
        spark, [(text,) for text in [*valid, *invalid, None]], "text string"
    )
    is_invalid = csv_fields.is_invalid(F.col("text"), kind)
    assert [text for (text,) in collect_tuples(fields_df.filter(is_invalid))] == invalid
    valid_df = fields_df.filter(~is_invalid).select(
        "text", csv_fields.cast_field(F.col("text"), kind).alias("value")
    )
    assert dict(collect_tuples(valid_df)) == valid | {None: None}


def test_durations_ignore_dst_and_differ_in_subsecond_truncation(spark):
    intervals = [
        (datetime(2025, 3, 9, 1, 30), datetime(2025, 3, 9, 2, 30)),
        (datetime(2025, 1, 1, 0, 0, 0, 900000), datetime(2025, 1, 1, 0, 0, 1, 100000)),
        (datetime(1969, 12, 31, 23, 59, 59, 500000), datetime(1970, 1, 1)),
    ]
    durations_df = create_local_dataframe(
        spark, intervals, "a timestamp_ntz, b timestamp_ntz"
    ).select(times.seconds_between("a", "b"), times.elapsed_seconds("a", "b"))
    assert collect_tuples(durations_df) == [(3600, 3600), (1, 0), (1, 0)]


def test_ratio_rounds_half_away_from_zero_without_double_rounding(spark):
    cases = [
        ("0.01", 2, "0.01"),
        ("-0.01", 2, "-0.01"),
        ("49999999999999.99", 10**16, "0.00"),
        ("9" * 19, 3, "3" * 19),
    ]
    operands = [(Decimal(dividend), divisor) for dividend, divisor, _ in cases] + [
        (Decimal(1), 0)
    ]
    ratio = money.rounded_ratio(F.col("a"), F.col("b"))
    ratios_df = create_local_dataframe(
        spark, operands, "a decimal(22,2), b bigint"
    ).select(ratio)
    assert collect_tuples(ratios_df) == [
        (Decimal(expected),) for *_, expected in cases
    ] + [(None,)]


def test_truncate_to_period_returns_first_day(spark):
    sunday_df = create_local_dataframe(
        spark, [(datetime(2025, 11, 2, 23, 59, 59),)], "at timestamp_ntz"
    )
    starts_df = sunday_df.select(
        *[
            times.truncate_to_period("at", period).cast("string").alias(period)
            for period in times.PERIODS
        ]
    )
    assert collect_tuples(starts_df) == [
        ("2025-11-02", "2025-10-27", "2025-11-01", "2025-10-01", "2025-01-01")
    ]
    with pytest.raises(ValueError, match="fortnight"):
        times.truncate_to_period("at", "fortnight")


def test_distance_is_great_circle_and_null_for_missing_endpoint(spark):
    endpoints = [
        ((0, 0), (90, 0)),
        ((0, 179.5), (0, -179.5)),
        ((12, 34), (-12, -146)),
        ((5, 5), (5, 5)),
        ((5, 5), None),
    ]
    points = [
        [point and {"lat": point[0], "lng": point[1]} for point in pair]
        for pair in endpoints
    ]
    pairs_df = create_local_dataframe(
        spark,
        points,
        "a struct<lat: double, lng: double>, b struct<lat: double, lng: double>",
    )
    actual = [
        km
        for (km,) in collect_tuples(
            pairs_df.select(places.distance_km(F.col("a"), F.col("b")))
        )
    ]
    assert actual == pytest.approx([10007.5, 111.2, 20015.1, 0, None], abs=0.1)
