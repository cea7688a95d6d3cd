"""Labels, baskets, retention, current lines, run sizes and dashboards against plain Python or hand-worked rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from ordersmith.operators import current_lines, customers, dashboards, labels
from ordersmith.plans import queries
from ordersmith.plans.etl_job import run_report, run_retail_etl
from ordersmith.sources.tables import read_table
from ordersmith.spec import EXPORT_COLUMNS, NULL_TOKENS

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request, tables):
    return tables(request.param)


@pytest.fixture
def clean(spark, folder):
    return queries.clean_rows(spark, folder).collect()


def test_label_standards(spark, folder, clean):
    held = Counter((c, r[c]) for r in clean for c in labels.LABEL_COLUMNS if r[c] is not None)
    by_text = defaultdict(Counter)
    for (c, spelling), n in held.items():
        text = spelling.strip(" ")
        if text not in NULL_TOKENS:
            by_text[c, text.lower()][text] += n
    expected = set()
    for (c, spelling), n in held.items():
        texts = by_text.get((c, spelling.strip(" ").lower()))
        known = texts and spelling.strip(" ") not in NULL_TOKENS
        expected.add((c, spelling, n, min(texts, key=lambda t: (-texts[t], t)) if known else None))
    got = [tuple(r) for r in queries.standardize_labels(spark, folder).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_standard_labels_replace_spellings(spark):
    rows = [("Tech", 1), ("Tech", 2), ("tech ", 3), (" NA", 4), (None, 5), ("Toys", 6)]
    df = spark.createDataFrame(rows, "Category string, n int")
    standards = labels.label_standards(df, ("Category",))
    got = {r.n: r.Category for r in labels.with_standard_labels(df, standards).collect()}
    assert got == {1: "Tech", 2: "Tech", 3: "Tech", 4: None, 5: None, 6: "Toys"}


def test_fill_missing_labels(spark, folder, clean):
    usual = defaultdict(Counter)
    for r in clean:
        for key, columns in labels.LABELS_BY_KEY.items():
            for c in columns:
                if r[key] is not None and r[c] is not None:
                    usual[c, r[key]][r[c]] += 1
    expected = Counter()
    for r in clean:
        row = r.asDict()
        for key, columns in labels.LABELS_BY_KEY.items():
            for c in columns:
                found = usual.get((c, r[key]))
                if row[c] is None and found:
                    row[c] = min(found, key=lambda v: (-found[v], v))
        expected[tuple(row.values())] += 1
    assert Counter(map(tuple, queries.fill_missing_labels(spark, folder).collect())) == expected


def test_products_bought_together(spark, folder, clean):
    baskets = defaultdict(set)
    for r in clean:
        if r.Order_ID is not None and r.Product_ID is not None:
            baskets[r.Order_ID].add(r.Product_ID)
    single = Counter(p for products in baskets.values() for p in products)
    both = Counter(pair for products in baskets.values() for pair in combinations(sorted(products), 2))
    got = {(r.product_a, r.product_b): r for r in queries.products_bought_together(spark, folder).collect()}
    assert {pair: r.orders for pair, r in got.items()} == both
    for (a, b), r in got.items():
        assert (r.orders_a, r.orders_b) == (single[a], single[b])
        assert r.lift == pytest.approx(r.orders * len(baskets) / (single[a] * single[b]))


def test_large_orders_are_paired_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(customers, "BLOCK_PRODUCTS", 3)
    lines = [("o1", f"p{i}") for i in range(10)] + [("o2", "p1"), ("o2", "p2"), ("o3", "p4")]
    got = {(r.product_a, r.product_b): r.orders for r in customers.products_bought_together(
        spark.createDataFrame(lines, "Order_ID string, Product_ID string")).collect()}
    assert got == {pair: 1 + (pair == ("p1", "p2")) for pair in combinations([f"p{i}" for i in range(10)], 2)}


def test_customer_retention(spark, folder, clean):
    months = defaultdict(set)
    for r in clean:
        if r.Customer_ID is not None:
            months[r.Customer_ID].add(r.Order_Date.year * 12 + r.Order_Date.month - 1)
    active = Counter((min(m), x - min(m)) for m in months.values() for x in m)
    got = {(r.cohort_month.year * 12 + r.cohort_month.month - 1, r.months_later): r
           for r in queries.customer_retention(spark, folder).collect()}
    assert {k: r.active for k, r in got.items()} == active
    for (cohort, _), r in got.items():
        assert r.cohort_month.day == 1 and r.cohort_size == active[cohort, 0]
        assert r.share == pytest.approx(r.active / r.cohort_size)


def _line(row_id, sales, upload, **other):
    """A made-up order line of one upload."""
    row = dict.fromkeys(EXPORT_COLUMNS, "x") | {
        "Row_ID": row_id, "Order_Date": "1/2/2024", "Ship_Date": "1/3/2024", "Sales": sales, "Quantity": "1",
        "Discount": "0", "Profit": "1"} | other
    return (*row.values(), f"uploads/{upload}_a.csv")


def test_current_lines_take_the_newest_valid_version(spark):
    schema = ", ".join(f"{c} string" for c in (*EXPORT_COLUMNS, "source_file"))
    first = spark.createDataFrame([_line("1", "10", 9), _line("2", "20", 9), _line("NA", "5", 9)], schema)
    second = spark.createDataFrame([_line("1", "11", 10), _line("2", "abc", 10), _line("3", "30", 10)], schema)
    expected = {"1": 11.0, "2": 20.0, "3": 30.0}
    at_once = current_lines.current_order_lines(first.union(second))
    assert {r.Row_ID: r.Sales for r in at_once.collect()} == expected
    for one, other in ((first, second), (second, first)):
        kept = current_lines.merge_current_lines(current_lines.current_order_lines(one), other)
        assert sorted(kept.collect()) == sorted(at_once.collect())
        assert sorted(current_lines.merge_current_lines(kept, other).collect()) == sorted(at_once.collect())


def test_refresh_impact_fills_months_missing_on_one_side(spark):
    schema = "Order_Year int, Order_Month int, Sales double, Profit double"
    before = spark.createDataFrame([(2025, 1, 10.0, 1.0), (2025, 1, 5.0, 2.0)], schema)
    after = spark.createDataFrame([(2025, 1, 4.0, 1.0), (2025, 2, 7.0, -3.0)], schema)
    got = sorted(tuple(r) for r in dashboards.refresh_impact(before, after).collect())
    assert got == [(2025, 1, 2, 1, 15.0, 4.0, 3.0, 1.0), (2025, 2, 0, 1, 0.0, 7.0, 0.0, -3.0)]


def test_job_keeps_everything_it_reports(spark, tables, scratch):
    landed = read_table(spark, tables("sf0.01"), "landed_files")
    result = run_retail_etl(landed, f"{scratch}/out", exact=True, report_path=f"{scratch}/report")
    again = run_retail_etl(landed, f"{scratch}/out", exact=True, report_path=f"{scratch}/report")
    kept = {tuple(r)[:3]: r.value for r in spark.read.parquet(f"{scratch}/report").collect()}
    assert kept == {tuple(r)[:3]: r.value for r in run_report(again).collect()}
    assert {s for s, _, _ in kept} == {"shape", "summary", "counts", "nulls", "funnel", "date_failures", "clip"}
    assert kept["shape", "table", "rows"] == kept["funnel", "winsorize", "kept"] == result.enriched.count()
    for fence in result.fences.fences:
        assert kept["clip", fence.column, "upper"] == fence.upper
    assert kept["date_failures", "Order_Date", "failures"] > 0


def test_dashboards_on_hand_worked_rows(spark):
    day = dt.date(2025, 1, 6)
    rows = [  # two orders of one customer, one of another; the last line has no category or customer
        ("o1", "c1", "p1", "Tech", "A", "North", "S1", "Home", "Air", 100.0, 10.0, 0.0, 2025, 1, 1, "Monday", 2, 10.0, "Medium", False, "None", day),
        ("o1", "c1", "p2", "Tech", "A", "North", "S1", "Home", "Air", 300.0, -50.0, 0.5, 2025, 1, 1, "Monday", 4, -20.0, "Medium", True, "High", day),
        ("o2", "c1", "p1", "Tech", "B", "North", "S2", "Home", "Sea", 0.0, -20.0, 0.1, 2026, 1, 1, "Friday", 9, None, "Low", True, "Low", day),
        ("o3", None, "p3", None, None, None, None, None, None, 800.0, 80.0, 0.0, 2026, 1, 1, "Friday", 1, 10.0, "High", False, "None", day),
    ]
    df = spark.createDataFrame(rows, (
        "Order_ID string, Customer_ID string, Product_ID string, Category string, Sub_Category string, Region string, "
        "State string, Segment string, Ship_Mode string, Sales double, Profit double, Discount double, Order_Year int, "
        "Order_Month int, Order_Quarter int, Order_DayOfWeek string, Delivery_Days int, Profit_Margin_Pct double, "
        "Revenue_Band string, Is_Loss boolean, Discount_Band string, Order_Date date"))

    def rows_of(report):
        return {tuple(r) for r in report(df).collect()}

    assert rows_of(dashboards.monthly_sales_trend) == {(2025, 1, 2, 1, 400.0, -40.0, -10.0), (2026, 1, 2, 2, 800.0, 60.0, 7.5)}
    assert rows_of(dashboards.category_profitability) == {
        ("Tech", "A", 2, 400.0, -40.0, 1, -10.0), ("Tech", "B", 1, 0.0, -20.0, 1, None), (None, None, 1, 800.0, 80.0, 0, 10.0)}
    assert rows_of(dashboards.region_state_sales) == {
        ("North", "S1", 2, 1, 400.0, -40.0), ("North", "S2", 1, 1, 0.0, -20.0), (None, None, 1, 0, 800.0, 80.0)}
    assert rows_of(dashboards.top_products_by_sales) == {("Tech", "p2", 300.0, 1, 1), ("Tech", "p1", 100.0, 2, 2)}
    assert rows_of(dashboards.top_customers_by_sales) == {("c1", 400.0, 2, 1)}
    assert rows_of(dashboards.ship_mode_delivery) == {("Air", 2, 3.0, 2, 4), ("Sea", 1, 9.0, 9, 9), (None, 1, 1.0, 1, 1)}
    assert rows_of(dashboards.loss_making_products) == {("p1", 2, 100.0, -10.0), ("p2", 1, 300.0, -50.0)}
    assert rows_of(dashboards.quarterly_yoy_growth) == {(2025, 1, 400.0, None, None), (2026, 1, 800.0, 400.0, 100.0)}
    assert rows_of(dashboards.weekday_order_counts) == {("Monday", 1, 2, 400.0), ("Friday", 2, 2, 800.0)}
    assert rows_of(dashboards.customer_order_summary) == {("c1", 2, 3, day, day, 400.0, -60.0)}
    assert ("None", "High", 1, 0, 800.0, 10.0) in rows_of(dashboards.discount_impact)
    segments = {r.Segment: tuple(r)[1:6] for r in dashboards.segment_sales(df).collect()}
    assert segments == {"Home": (3, 2, 1, 400.0, -60.0), None: (1, 1, 0, 800.0, 80.0)}
