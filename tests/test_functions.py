import math
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from cartstrata.functions.aggregates import leading
from cartstrata.functions.casts import strict_cast, strict_time
from cartstrata.functions.geo import EARTH_RADIUS_KM, great_circle_km
from cartstrata.functions.numbers import read_number
from cartstrata.functions.text import clean_category, five_digit_zip, without_null_words
from cartstrata.functions.times import elapsed_days, read_time, format_timestamp
from cartstrata.sources.scratch import create_small_dataframe
from tests.support import settings


def evaluate_column(spark, column, texts):
    df = create_small_dataframe(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", column).collect())


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (
            five_digit_zip,
            {"01310-100": "01310", "CEP 301400": "30140", "1310": None, None: None},
        ),
        (
            clean_category,
            {"\tMÓVEIS ": "móveis", " A  B\n": "a  b", " ": "", None: None},
        ),
        (
            without_null_words,
            {"": None, "#N/A N/A": None, " NA": " NA", "none": "none"},
        ),
        (
            read_number,
            {" 1.5 ": 1.5, "-1e2": -100, "+.5": 0.5, "0.000001": Decimal("0.000001")},
        ),
        (
            read_number,
            dict.fromkeys(["12,90", "NaN", "inf", "", ".", "1e", "1e-999999999"]),
        ),
        (read_time, {"2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30)}),
        (read_time, {" 2024-02-29 ": datetime(2024, 2, 29)}),
        (
            read_time,
            dict.fromkeys(["2023-02-29", "2024", "now", "2024-01-01 10:00:00Z", ""]),
        ),
    ],
)
def test_cleaning_and_parsing_rules(spark, rule, expected):
    assert evaluate_column(spark, rule("text"), expected) == expected


def test_format_timestamp_includes_microseconds_only_when_nonzero(spark):
    expected = {
        "2024-01-02": "2024-01-02 00:00:00",
        "2024-03-10T02:30:00.000": "2024-03-10 02:30:00",
        "2024-03-10 02:30:00.25": "2024-03-10 02:30:00.250000",
    }
    assert (
        evaluate_column(spark, format_timestamp(read_time("text")), expected)
        == expected
    )


def test_elapsed_days_floors_to_24_hour_periods(spark):
    start = read_time(lit("2024-03-09 23:00:00"))
    expected = {
        "2024-03-10 01:00:00": 0,
        "2024-03-10 22:59:59.999999": 0,
        "2024-03-10 23:00:00": 1,
        "2024-03-09 22:59:59.999999": -1,
        "2024-03-08 23:00:00": -1,
        "2024-03-08 22:00:00": -2,
        None: None,
    }
    assert (
        evaluate_column(spark, elapsed_days(start, read_time("text")), expected)
        == expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("text", "target"), [("soon", "timestamp_ntz"), ("NaN", "double"), ("1.5", "int")]
)
def test_strict_cast_error_includes_invalid_value(spark, ansi, text, target):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(PySparkException, match=f"Column text .* {target}: {text}"):
            evaluate_column(spark, strict_cast("text", "string", target), [text])


def test_strict_time_accepts_custom_format(spark):
    expected = {"02/01/2018": datetime(2018, 1, 2), "": None, None: None}
    assert (
        evaluate_column(spark, strict_time("text", "dd/MM/yyyy"), expected) == expected
    )


def test_leading_skips_nulls_and_breaks_ties_by_name(spark):
    df = create_small_dataframe(
        spark, [(None, 9), ("b", 2), ("a", 2), ("c", -5)], "name string, value int"
    )
    assert df.agg(leading("name", by="value")).first()[0] == "a"


def test_great_circle_distance(spark):
    coordinate_pairs = [
        (-23.5, -46.6, -23.5, -46.6),
        (10.0, 20.0, -10.0, -160.0),
        (1.0, 1.0, None, None),
    ]
    df = create_small_dataframe(
        spark, coordinate_pairs, "a double, b double, c double, d double"
    )
    distances = [
        row[0] for row in df.select(great_circle_km(*map(col, "abcd"))).collect()
    ]
    assert distances == [0.0, pytest.approx(math.pi * EARTH_RADIUS_KM), None]
