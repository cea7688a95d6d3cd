"""Quartiles, fences and clipping: exact selection against sorting, sketches within bounds."""

from __future__ import annotations

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordersmith.operators import outliers
from ordersmith.plans import queries


def _brute_quantile(values, p):
    xs = sorted(values)
    return xs[max(1, math.ceil(p * len(xs))) - 1]


def _within_rank(values, estimate, p, rel_error=0.01):
    """True if ``estimate`` is a value whose rank lies within rel_error * n of p * n.

    For fewer than 1 / rel_error values no rank meets that bound, so the exact
    rank ceil(p * n) is accepted too.
    """
    xs = sorted(values)
    n = len(xs)
    positions = [i + 1 for i, x in enumerate(xs) if x == estimate]
    return any(abs(i - p * n) <= rel_error * n or i == max(1, math.ceil(p * n)) for i in positions)


def test_exact_quantiles_multi_pass_matches_sorting(spark):
    rng = random.Random(7)
    rows = [(rng.choice([rng.gauss(100, 30), rng.randint(0, 5) * 1.0, 1e6]),
             rng.randint(-50, 50) * 0.5, float(rng.randint(1, 14))) for _ in range(5000)]
    df = spark.createDataFrame(rows, "Sales double, Profit double, Quantity double")
    # A small buffer forces several narrowing passes before the final sort.
    got = outliers.exact_quantiles(df, ("Sales", "Profit", "Quantity"), max_buffer=50, accuracy=200)
    for i, c in enumerate(("Sales", "Profit", "Quantity")):
        col = [r[i] for r in rows]
        assert got[c] == (5000, [_brute_quantile(col, 0.25), _brute_quantile(col, 0.75)])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-20, max_value=20), min_size=1, max_size=60))
def test_exact_quantiles_property(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = outliers.exact_quantiles(df, ("x",), max_buffer=4, accuracy=50)
    assert got["x"] == (len(values), [_brute_quantile(values, 0.25), _brute_quantile(values, 0.75)])


def test_empty_and_null_columns(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert outliers.exact_quantiles(df, ("x",)) == {}
    assert outliers.approx_quartiles(df, ("x",)) == {}
    fences = outliers.iqr_fences(df, ("x",))
    assert fences.fences == ()
    assert outliers.winsorize(df, fences).count() == 2


def test_fences_and_clipping_edge_cases(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (100.0,), (None,)], "x double")
    fences = outliers.iqr_fences(df, ("x",), exact=True)
    f = fences["x"]
    assert (f.q1, f.q3, f.lower, f.upper) == (2.0, 4.0, -1.0, 7.0)
    assert [r.x for r in outliers.winsorize(df, fences).collect()] == [1.0, 2.0, 3.0, 4.0, 7.0, None]
    report = outliers.clip_report(df, fences).first()
    assert (report.clipped_low, report.clipped_high) == (0, 1)
    flat = spark.createDataFrame([(5.0,), (5.0,), (5.0,), (5.0,), (9.0,)], "x double")
    ff = outliers.iqr_fences(flat, ("x",), exact=True)
    assert [r.x for r in outliers.winsorize(flat, ff).collect()] == [5.0] * 5


@pytest.fixture(scope="module")
def clean(spark, tables):
    return queries._clean_staged(spark, tables("sf0.01"))


def test_approx_quartiles_within_bound(spark, clean):
    cols = ("Sales", "Profit", "Quantity")
    got = outliers.approx_quartiles(clean, cols)
    data = clean.select(*cols).collect()
    for i, c in enumerate(cols):
        values = [r[i] for r in data]
        n, (q1, q3) = got[c]
        assert n == len(values)
        assert _within_rank(values, q1, 0.25) and _within_rank(values, q3, 0.75)


def test_winsorize_clip_report_and_filter_share_fences(spark, clean):
    fences = outliers.iqr_fences(clean)
    clipped = outliers.winsorize(clean, fences)
    assert clipped.count() == clean.count()
    before = clean.select("Sales", "Profit", "Quantity").collect()
    after = clipped.select("Sales", "Profit", "Quantity").collect()
    report = {r.column_name: r for r in outliers.clip_report(clean, fences).collect()}
    for i, c in enumerate(("Sales", "Profit", "Quantity")):
        f = fences[c]
        assert all(f.lower <= r[i] <= f.upper for r in after)
        assert all(a[i] == b[i] for a, b in zip(after, before) if f.lower <= b[i] <= f.upper)
        assert report[c].clipped_low == sum(1 for b in before if b[i] < f.lower)
        assert report[c].clipped_high == sum(1 for b in before if b[i] > f.upper)
    kept = outliers.iqr_filter(clean, fences).count()
    assert kept == sum(1 for b in before if all(
        fences[c].lower <= b[i] <= fences[c].upper for i, c in enumerate(("Sales", "Profit", "Quantity"))))


def test_sales_quartiles_by_category_within_bound(spark, tables):
    path = tables("sf0.01")
    got = queries.sales_quartiles_by_category(spark, path).collect()
    rows = queries.clean_rows(spark, path).select("Category", "Sales").collect()
    for g in got:
        values = [r.Sales for r in rows if r.Category == g.Category]
        assert g.n == len(values)
        for est, p in ((g.q1, 0.25), (g.median, 0.5), (g.q3, 0.75)):
            assert _within_rank(values, est, p)


def test_fence_drift_matches_separate_runs(spark, tables):
    from pyspark.sql import functions as F

    from ordersmith.operators.cleaning import clean_rows
    from ordersmith.operators.drift import upload_millis
    from ordersmith.plans.enrich_job import prepare_raw
    from ordersmith.sources.tables import read_table

    path = tables("sf0.01")
    raw = prepare_raw(read_table(spark, path, "order_lines_raw"))
    newest = raw.agg(F.max(upload_millis("source_file"))).first()[0]
    earlier = clean_rows(raw.where(~F.coalesce(upload_millis("source_file") == newest, F.lit(False))))
    before = outliers.iqr_fences(earlier, exact=True)
    after = outliers.iqr_fences(clean_rows(raw), exact=True)
    got = {r.column_name: r for r in queries.fence_drift(spark, path).collect()}
    values = earlier.select("Sales", "Profit", "Quantity").collect()
    clipv = lambda v, f: min(max(v, f.lower), f.upper)
    for i, c in enumerate(("Sales", "Profit", "Quantity")):
        r = got[c]
        assert (r.before_lower, r.before_upper) == (before[c].lower, before[c].upper)
        assert (r.after_lower, r.after_upper) == (after[c].lower, after[c].upper)
        assert r.earlier_rows == len(values)
        assert r.changed_rows == sum(1 for v in values if clipv(v[i], before[c]) != clipv(v[i], after[c]))
