"""Column builders on small rows built here, including the awkward ones."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordersmith.functions import features as feat
from ordersmith.functions.names import name_collisions, normalize_name, normalize_names
from ordersmith.functions.values import nullify_tokens, parse_mixed_date, parse_number
from ordersmith.sources.landed import normalize_name_col
from ordersmith.spec import NULL_TOKENS


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_normalize_name_examples():
    assert normalize_name("ï»¿Row ID") == "Row_ID"
    assert normalize_name("\ufeffRow ID") == "Row_ID"
    assert normalize_name("Sub-Category") == "Sub_Category"
    assert normalize_name("Profit (%)") == "Profit"
    assert normalize_name("  Order Date ") == "Order_Date"
    assert normalize_name("sales") == "sales"


def test_normalize_names_rejects_collisions_and_empty():
    with pytest.raises(ValueError, match="a b"):
        normalize_names(["a b", "a-b"])
    with pytest.raises(ValueError):
        normalize_names(["(%)", "x"])
    assert name_collisions(["a b", "a-b", "c", "!"]) == ["", "a_b"]


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("aZ09 _-()%ï»¿\ufeff\t.é")), max_size=12))
def test_normalize_name_idempotent(name):
    once = normalize_name(name)
    assert normalize_name(once) == once


def test_spark_and_python_normalisation_agree(spark):
    names = ["ï»¿Row ID", "Sub-Category", "Profit (%)", " Sales ", "a\ufeffb", "Rowï»¿ID", "__x__", "é", "", "a  -  b"]
    df = spark.createDataFrame([(n,) for n in names], "v string")
    got = [r[0] for r in df.select(normalize_name_col(df.v)).collect()]
    assert got == [normalize_name(n) for n in names]


def test_nullify_tokens_exact_match(spark):
    values = list(NULL_TOKENS) + ["Null", "None", " NA", "NA ", "N.A.", "-", "nil", None, "5"]
    got = _one(spark, values, nullify_tokens("v", NULL_TOKENS))
    assert got[: len(NULL_TOKENS)] == [None] * len(NULL_TOKENS)
    assert got[len(NULL_TOKENS):] == ["Null", "None", " NA", "NA ", "N.A.", "-", "nil", None, "5"]


def test_parse_number_rules(spark):
    cases = {
        "1e3": 1000.0, "1,200": None, "$5": None, "NAN": None, "NaN": None, "Infinity": None,
        " 12.5": 12.5, "12.5 ": 12.5, "1d": None, "2.619600e+02": 261.96, "1e1": 10.0, "-.5": -0.5,
        "+3": 3.0, "(12.50)": None, "20%": None, "#VALUE!": None, "two": None, "\t1": None,
        "1.2.3": None, "USD 19.99": None, "0": 0.0, "-0.0": -0.0,
    }
    got = _one(spark, list(cases), parse_number("v"))
    assert got == list(cases.values())


def test_parse_mixed_dates(spark):
    cases = {
        "01-09-2023": dt.date(2023, 1, 9), "1/13/2023": dt.date(2023, 1, 13), "02/29/2024": dt.date(2024, 2, 29),
        "1-9-2023": None, "02-30-2023": None, "13-01-2023": None, "1/9/23": None, "20230109": None,
        "2023-01-09": None, " 3/15/2024": None, "2024/03/15": None, "TBD": None, "31-12-2024": None,
        "2/29/2023": None,
    }
    got = _one(spark, list(cases) + [None], parse_mixed_date("v"))
    assert got == list(cases.values()) + [None]


def test_iso_fallback_only_adds_exact_iso(spark):
    values = ["2023-01-09", "2024-3-15", "2024-02-30", "03-15-2024", "1/13/2023", "2023-01-09 "]
    got = _one(spark, values, parse_mixed_date("v", iso_fallback=True))
    assert got == [dt.date(2023, 1, 9), None, None, dt.date(2024, 3, 15), dt.date(2023, 1, 13), None]


def test_bands_and_flags(spark):
    assert _one(spark, [99.99, 100.0, 499.99, 500.0, None], feat.revenue_band("v"), "v double") == \
        ["Low", "Medium", "Medium", "High", None]
    assert _one(spark, [None, 0.0, -0.1, 0.2, 0.21], feat.discount_band("v"), "v double") == \
        ["None", "None", "Low", "Low", "High"]
    assert _one(spark, [0.0, -0.01, None], feat.loss_flag("v"), "v double") == [False, True, None]


def test_ratios_round_half_away_and_null_on_zero(spark):
    df = spark.createDataFrame([(1.005, 1), (2.0, 0), (-1.005, 1), (10.0, 3)], "a double, q int")
    got = [tuple(r) for r in df.select(feat.per_unit("a", "q"), feat.profit_margin("a", "q")).collect()]
    assert got == [(1.01, 100.5), (None, None), (-1.01, -100.5), (3.33, 333.33)]


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 31), dt.date(2024, 4, 2))], "o date, s date")
    row = df.select(feat.order_year("o"), feat.order_month("o"), feat.order_quarter("o"),
                    feat.order_weekday("o"), feat.delivery_days("s", "o")).first()
    assert tuple(row) == (2024, 3, 1, "Sunday", 2)
