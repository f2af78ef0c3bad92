"""Parsing raw text: integers, money, times, coordinates and trimming."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from martspark.functions.parsing import (
    is_decimal_text,
    parse_coordinate,
    parse_integer,
    parse_money,
    parse_timestamp,
    trim_spaces,
)


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr).collect()]


def test_integer_text_rounds_half_up(spark):
    got = _one_col(spark, ["01310", "2.0", "1.5", "abc", "", None, "99999999999999999999"], parse_integer("s"))
    assert got == [1310, 2, 2, None, None, None, None]


def test_money_text(spark):
    got = _one_col(spark, ["1.005", "3000000000", "12,50", "R$ 9.90", "n/a", "", "7", "1e3"], parse_money("s"))
    assert got == [Decimal("1.01"), None, None, None, None, None, Decimal("7.00"), None]


def test_time_text_forms(spark):
    got = _one_col(
        spark,
        ["2017-01-01 10:00:00", "2017-01-01T10:00:00", "2017-01-01", "2018", "2018-02-30 10:00:00",
         "0000-00-00 00:00:00", "31/12/2017 10:00", "n/a", "", "2017-01-01 10:00"],
        parse_timestamp("s").cast("string"),
    )
    assert got == [
        "2017-01-01 10:00:00", "2017-01-01 10:00:00", "2017-01-01 00:00:00",
        None, None, None, None, None, None, None,
    ]


def test_trim_removes_spaces_only(spark):
    got = _one_col(spark, ["  a  ", "\ta\t", "  ", "São X "], trim_spaces("s"))
    assert got == ["a", "\ta\t", "", "São X"]


def test_coordinates_round_to_six_places(spark):
    got = _one_col(spark, ["5.2700004", "5.2700005", "x"], parse_coordinate("s"))
    assert got == [Decimal("5.270000"), Decimal("5.270001"), None]


def test_decimal_text(spark):
    got = _one_col(spark, ["12.50", "-1", "1e-3", ".5", "12,50", "n/a", "R$ 9.90", "", None], is_decimal_text("s"))
    assert got == [True, True, True, True, False, False, False, False, None]


def test_parsers_keep_every_row(spark):
    df = spark.createDataFrame([("x",), ("1",)], "s string")
    assert df.select(parse_integer("s"), parse_money("s"), parse_timestamp("s"), F.lit(1)).count() == 2


def test_a_final_line_feed_or_an_exponent_is_other_text(spark):
    row = spark.createDataFrame([("12\n", "2017-01-01\n", "1e3", "2.0")], "m string, t string, e string, i string")
    got = row.select(parse_money("m"), parse_timestamp("t"), parse_integer("e"), parse_integer("m"), parse_integer("i"))
    assert tuple(got.first()) == (None, None, None, None, 2)
