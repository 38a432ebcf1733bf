"""Parsing and formatting expressions on hand-made values, odd ones included."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from gastoflow.functions.fmt import brl_currency, day_label
from gastoflow.functions.parse import (
    amount_is_convertible,
    date_is_convertible,
    parse_amount,
    parse_date,
    parse_unsigned,
    unsigned_is_convertible,
)
from gastoflow.functions.text import ci, clean_text


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {type_}")


def test_amounts_follow_brazilian_notation(spark):
    cases = {
        "1.234,50": Decimal("1234.50"), "1.5": Decimal("15.00"), "0,005": Decimal("0.01"),
        "2,675": Decimal("2.68"), " 10,00 ": Decimal("10.00"), "-1,00": Decimal("-1.00"),
        "": None, "   ": None, None: None,
    }
    rows = one_column(spark, list(cases)).select("x", parse_amount("x").alias("v")).collect()
    assert {r["x"]: r["v"] for r in rows} == cases


def test_unconvertible_amounts_are_flagged_not_raised(spark):
    bad = ["abc", "1,0,0", "100.000.000,00", "1e5", "12 3"]
    rows = one_column(spark, bad + ["", "5,00"]).select(
        "x", amount_is_convertible("x").alias("ok"), parse_amount("x").alias("v")).collect()
    result = {r["x"]: (r["ok"], r["v"]) for r in rows}
    assert all(result[b] == (False, None) for b in bad)
    assert result[""] == (True, None) and result["5,00"] == (True, Decimal("5.00"))


def test_dates_read_day_month_four_digit_year(spark):
    cases = {"30/06/2025": date(2025, 6, 30), "1/2/2025": date(2025, 2, 1),
             "31/02/2025": None, "01/01/25": None, "2025-01-01": None, "": None}
    rows = one_column(spark, list(cases)).select(
        "x", parse_date("x").alias("d"), date_is_convertible("x").alias("ok")).collect()
    assert {r["x"]: r["d"] for r in rows} == cases
    assert {r["x"]: r["ok"] for r in rows} == {k: (v is not None or k == "") for k, v in cases.items()}


def test_sequences_are_non_negative_ints(spark):
    rows = one_column(spark, ["1", " 12 ", "-1", "2147483648", "x", ""]).select(
        "x", parse_unsigned("x").alias("n"), unsigned_is_convertible("x").alias("ok")).collect()
    got = {r["x"]: (r["n"], r["ok"]) for r in rows}
    assert got == {"1": (1, True), " 12 ": (12, True), "-1": (None, False),
                   "2147483648": (None, False), "x": (None, False), "": (None, True)}


def test_currency_format(spark):
    df = spark.createDataFrame([(Decimal("1234.5"),), (Decimal("-1234.5"),), (Decimal("0"),),
                                (Decimal("0.125"),), (Decimal("1234567.891"),), (None,)],
                               "x decimal(12,3)")
    got = [r[0] for r in df.select(brl_currency("x")).collect()]
    assert got == ["R$ 1.234,50", "R$ -1.234,50", "R$ 0,00", "R$ 0,13", "R$ 1.234.567,89", None]


def test_day_label(spark):
    got = [r[0] for r in one_column(spark, [378, 0, None], "int").select(day_label("x")).collect()]
    assert got == ["378 dias", "0 dias", None]


def test_text_cleaning_strips_spaces_only(spark):
    got = [r[0] for r in one_column(spark, ["  a b  ", "   ", "\ta\t", None]).select(
        clean_text("x")).collect()]
    assert got == ["a b", None, "\ta\t", None]


def test_collation_merges_case_accent_and_trailing_space_variants(spark):
    pairs = [("São Paulo", "SAO PAULO "), ("Ministério", "ministerio"), ("a", " a"), ("x", "y")]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r[0] for r in df.select(ci(F.col("a")) == ci(F.col("b"))).collect()]
    assert got == [True, True, False, False]


def test_format_then_parse_is_identity(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    amounts = st.decimals(min_value=Decimal("-99999999.99"), max_value=Decimal("99999999.99"),
                          places=2, allow_nan=False, allow_infinity=False)

    @settings(max_examples=5, deadline=None)
    @given(st.lists(amounts, min_size=1, max_size=200))
    def check(values):
        df = spark.createDataFrame([(v,) for v in values], "x decimal(10,2)")
        text = F.regexp_replace(brl_currency("x"), r"^R\$ ", "")
        rows = df.select("x", parse_amount(text).alias("back")).collect()
        assert all(r["x"] == r["back"] for r in rows)

    check()
