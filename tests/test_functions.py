"""Tests for number and date parsing, exact sums and ratios, and labels."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from aerostrata.functions.measures import (
    exact_sum,
    load_factor,
    percentage,
    rounded_ratio,
)
from aerostrata.functions.parsing import (
    try_parse_date,
    try_parse_number,
    round_to_int,
    parse_number_strict,
)
from aerostrata.functions.periods import month_index, month_start, register_season_label
from aerostrata.functions.sql_text import literal, quoted
from aerostrata.session import session_settings
from tests.records import table, values

_MALFORMED_VALUES = [
    "",
    " ",
    "n/d",
    "12A",
    "412 km",
    "01:35",
    "1d",
    "0x1p3",
    "NaN",
    "inf",
    "\t1",
    "1\n",
    "١",
]


@pytest.fixture(params=[True, False], ids=["ansi", "legacy"])
def any_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def convert(spark, expression, inputs, data_type="string"):
    df = table(spark, f"x {data_type}", [(value,) for value in inputs])
    return dict(values(df.selectExpr("x", expression)))


@pytest.mark.parametrize(
    ("data_type", "decimal_comma", "expected"),
    [
        (
            "int",
            False,
            {"2020": 2020, " -7 ": -7, "+007": 7, "2020.0": None, "2147483648": None},
        ),
        ("smallint", False, {"32767": 32767, "32768": None, "1e2": None}),
        (
            "double",
            False,
            {"12.5": 12.5, "12,5": None, "-1e3": -1000.0, ".5": 0.5, "5.": 5.0},
        ),
        (
            "double",
            True,
            {"1,5": 1.5, "1.5": 1.5, "70000,25": 70000.25, "1.234,5": None},
        ),
        ("tinyint", True, {"1,0": 1, "1,9": 1, "-1.9": -1, "127,9": 127, "128": None}),
    ],
)
def test_try_parse_number(any_mode, data_type, decimal_comma, expected):
    expected = {**expected, **dict.fromkeys([*_MALFORMED_VALUES, None])}
    assert (
        convert(any_mode, try_parse_number("x", data_type, decimal_comma), expected)
        == expected
    )


@pytest.mark.parametrize(
    ("text", "data_type"), [("1.234,5", "double"), ("128", "tinyint"), ("", "double")]
)
def test_parse_number_strict_reports_invalid_value(any_mode, text, data_type):
    with pytest.raises(
        PySparkException, match=f"x holds a value that is no {data_type}: {text}"
    ):
        convert(
            any_mode,
            parse_number_strict("x", data_type, decimal_comma=True),
            ["1", text],
        )


def test_parse_number_strict_allows_null(spark):
    assert convert(spark, parse_number_strict("x", "int"), ["4", None]) == {
        "4": 4,
        None: None,
    }


def test_round_to_int_rounds_half_to_even(any_mode):
    expected = {2.5: 2, 3.5: 4, 2.7: 3, -0.4: 0, -0.5: 0, -1.5: -2, None: None}
    assert convert(any_mode, round_to_int("x"), expected, "double") == expected
    with pytest.raises(PySparkException, match="no int"):
        convert(any_mode, round_to_int("x"), [3e9], "double")


def test_try_parse_date(any_mode):
    invalid = [
        "2025-02-30",
        "2025",
        "2025-03",
        "17/03/2025",
        "2025-03-07 10:00",
        "n/d",
        "",
        None,
    ]
    expected = {"2024-02-29": date(2024, 2, 29), "2025-3-7": date(2025, 3, 7)}
    expected |= dict.fromkeys(invalid)
    assert convert(any_mode, try_parse_date("x"), expected) == expected


def test_try_parse_date_with_custom_format(spark):
    expected = {"17/03/2025": date(2025, 3, 17), "2025-03-17": None}
    assert convert(spark, try_parse_date("x", "dd/MM/yyyy"), expected) == expected


@pytest.mark.parametrize("partitions", [1, 7])
def test_exact_sum_has_no_rounding_error(spark, partitions):
    df = spark.range(10_000, numPartitions=partitions).selectExpr(
        "IF(id = 0, 1e12, 0.1D) AS x"
    )
    assert values(df.select(exact_sum("x"))) == [Decimal("1000000000999.9")]


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    pairs = [(201, 200), (-201, 200), (301, 3), (1_004_999_999, 10**9), (5, 0), (5, -2)]
    df = table(spark, "n bigint, d bigint", pairs).select(rounded_ratio("n", "d"))
    assert list(map(str, values(df))) == [
        "1.01",
        "-1.01",
        "100.33",
        "1.00",
        "0.00",
        "0.00",
    ]


def test_zero_denominator_returns_zero_load_factor_and_null_percentage(spark):
    df = table(spark, "n bigint, d double", [(2, 3), (5, 0), (12, 10)])
    assert list(map(str, values(df.select(load_factor("n", "d"))))) == [
        "66.67",
        "0.00",
        "120.00",
    ]
    assert values(df.select(percentage("n", "d"))) == [200 / 3, None, 120]


def test_season_label_is_registered_as_sql_function(spark):
    register_season_label(spark)
    expected = {
        1: "Q1 - Verão/Carnaval",
        4: "Q4 - Primavera/Natal",
        5: None,
        None: None,
    }
    assert convert(spark, "season_label(x)", expected, "int") == expected


def test_month_index_is_continuous_across_years(spark):
    dates_df = table(spark, "day date", [(date(2023, 12, 31),), (date(2024, 1, 1),)])
    indexed_df = dates_df.select(month_index("day").alias("n"))
    assert values(indexed_df.select(month_start("n + 1"))) == [
        date(2024, 1, 1),
        date(2024, 2, 1),
    ]


def test_sql_identifiers_and_literals_escape_special_characters(spark):
    text = "it's a `back\\slash`"
    row = spark.range(1).select(F.expr(f"{literal(text)} AS {quoted(text)}")).first()
    assert row.asDict() == {text: text}
