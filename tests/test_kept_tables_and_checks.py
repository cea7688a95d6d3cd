"""Tables that uploads add to, and checks and repairs of uploads, against plain Python or hand-worked rows."""

from __future__ import annotations

import datetime as dt
import re
import time
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from math import ceil

import pytest

from ordersmith.operators import completeness, customer_counts, dashboards, publishing, repair, upload_drift
from ordersmith.operators.current_lines import current_order_lines
from ordersmith.plans import queries
from ordersmith.session import remove_staged, stage
from ordersmith.sources.tables import read_table
from ordersmith.spec import EXPORT_COLUMNS, RETAIL
from ordersmith.streaming import order_tables as kept

RAW_SCHEMA = ", ".join(f"{c} string" for c in (*EXPORT_COLUMNS, "source_file"))
FOLDERS = ["sf0.001", "odd"]


def _line(row_id, sales, upload, **other):
    """A made-up order line of one upload."""
    row = dict.fromkeys(EXPORT_COLUMNS, "x") | {
        "Row_ID": row_id, "Order_Date": "1/2/2024", "Ship_Date": "1/3/2024", "Sales": sales, "Quantity": "1",
        "Discount": "0", "Profit": "1"} | other
    return (*row.values(), f"uploads/{upload}_a.csv")



def test_uploads_update_the_kept_tables(spark, scratch):
    uploads = [
        [_line("1", "10", 9, Customer_ID="a"), _line("2", "20", 9, Customer_ID="b")],
        [_line("1", "11", 10, Customer_ID="a"), _line("2", "abc", 10, Customer_ID="c"), _line("3", "30", 10, Customer_ID="d")],
        [_line("1", "10", 9, Customer_ID="a"), _line("2", "20", 9, Customer_ID="b")],  # the first one again
        [_line("4", "5", 11, Customer_ID="a", Order_Date="3/1/2024", Ship_Date="3/1/2024")],
    ]
    tables = {"lines": kept.start_current_lines, "customers": kept.start_daily_customers}
    for upload in uploads:
        spark.createDataFrame(upload, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/raw")
        for name, start in tables.items():  # each start is a restart of the stream
            start(kept.raw_stream(spark, f"{scratch}/raw"), f"{scratch}/{name}", f"{scratch}/{name}-progress").awaitTermination()
    lines = kept.read_current_lines(spark, f"{scratch}/lines")
    assert {r.Row_ID: r.Sales for r in lines.collect()} == {"1": 11.0, "2": 20.0, "3": 30.0, "4": 5.0}
    assert sorted(lines.collect()) == sorted(current_order_lines(spark.read.parquet(f"{scratch}/raw")).collect())
    daily = kept.read_daily_customers(spark, f"{scratch}/customers")
    got = {(r.from_month.month, r.to_month.month): r.customers for r in customer_counts.customers_per_period(daily).collect()}
    assert got == {(1, 1): 3, (1, 3): 3, (3, 3): 1}
    for first, last, expected in (("2024-01-02", "2024-01-02", 3), ("2024-01-03", "2024-03-01", 1), ("2025-01-01", "2025-12-31", 0)):
        assert customer_counts.customers_between(daily, first, last).first()[0] == expected


def test_a_kept_table_without_uploads_is_empty(spark, scratch):
    assert kept.read_current_lines(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("folder", [*FOLDERS, "sf0.01"])
def test_customers_in_any_period(spark, tables, folder):
    months = defaultdict(set)
    everyone = set()
    for r in queries.clean_rows(spark, tables(folder)).select("Order_Date", "Customer_ID").collect():
        everyone.add(r.Order_Date.replace(day=1)) if r.Customer_ID is not None else None
        months[r.Order_Date.replace(day=1)].add(r.Customer_ID)
    got = {(r.from_month, r.to_month): r.customers for r in queries.customers_any_period(spark, tables(folder)).collect()}
    assert set(got) == {(a, b) for a in everyone for b in everyone if a <= b}
    for (start, end), customers in got.items():
        exact = len(set().union(*[c for m, c in months.items() if start <= m <= end]) - {None})
        assert abs(customers - exact) <= ceil(0.05 * exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_upload_drift(spark, tables, folder):
    from ordersmith.operators.cleaning import typed_columns, valid_row
    from ordersmith.sources.landed import csv_scan_folder

    landed = read_table(spark, tables(folder), "landed_files")
    records = defaultdict(list)
    for r in csv_scan_folder(landed).select("path", *typed_columns()).where(valid_row()).collect():
        records[r.path].append(r)
    history = queries.clean_rows(spark, tables(folder)).collect()
    got = {(r.path, r.column_name): tuple(r)[2:] for r in queries.upload_drift_check(spark, tables(folder)).collect()}
    assert set(got) == {(r.path, c) for r in landed.select("path").collect() for c in RETAIL.numeric}
    for (path, column), (n, median, past_median, distance) in got.items():
        ours, past = sorted(r[column] for r in records[path]), sorted(r[column] for r in history)
        assert n == len(ours) and past_median == past[ceil(len(past) / 2) - 1]
        if not ours:
            assert median is None and distance is None
            continue
        assert median == ours[ceil(n / 2) - 1]
        gaps = [abs(cut(ours, x) / n - cut(past, x) / len(past)) for x in {*ours, *past} for cut in (bisect_left, bisect_right)]
        assert distance == pytest.approx(max(gaps))


def test_upload_drift_without_history_or_records(spark):
    paths = spark.createDataFrame([("a",), ("b",)], "path string")
    line = spark.createDataFrame([_line("1", "10", 1)], RAW_SCHEMA).selectExpr("'a' path", *EXPORT_COLUMNS)
    clean = queries.cleaning.clean_rows(spark.createDataFrame([], RAW_SCHEMA))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in upload_drift.upload_drift_check(paths, line, clean).collect()}
    assert got["a", "Sales"] == (1, 10.0, None, None) and got["b", "Sales"] == (0, None, None, None) and len(got) == 8


def test_repairs(spark):
    bad = {  # made-up rows: what the cell holds, and what it is read as
        "$1,234.50": 1234.5, "USD 12": 12.0, "(3.5)": -3.5, "-$7": -7.0, " 25% ": 0.25, "1,23": None, "(5": None, "twelve": None, "$-5": None, "5 USD": None}
    rows = [(*_line(text, text, 1), "bad_number") for text in bad]
    dates = {"2024-01-02": 2, "2024/01/01": 1, "20240103": 3, "1-2-2024": 2, " 1/2/2024": 2, "2024-02-30": None, "20240104": None, "2 Jan 2024": None}
    rows += [(*_line(text, "1", 1, Order_Date=text), "bad_date") for text in dates]  # shipped on January 3rd
    rows += [(*_line("copy", "$1", 1), "duplicate"), (*_line("late", "1", 1, Ship_Date="1/1/2024"), "ship_before_order"), (*_line("gap", "$1", 1, Profit="NA"), "bad_number")]
    given = spark.createDataFrame(rows, RAW_SCHEMA + ", reason string")
    repairs = repair.repair_bad_rows(given)
    back = {r.Row_ID: r for r in repairs.lines.collect()}
    assert {t: r.Sales for t, r in back.items() if t in bad} == {t: v for t, v in bad.items() if v is not None}
    assert {t: r.Order_Date for t, r in back.items() if t in dates} == {t: dt.date(2024, 1, d) for t, d in dates.items() if d}
    assert set(back) <= {*bad, *dates}
    cells = {r.Row_ID: (r.column_name, r.old_text, r.new_value) for r in repairs.cells.collect()}
    assert set(cells) == set(back) and cells["(3.5)"] == ("Sales", "(3.5)", "-3.5") and cells["20240103"] == ("Order_Date", "20240103", "2024-01-03")
    assert Counter(repairs.remaining.collect()) == Counter(r for r in given.collect() if r.Row_ID not in back)


@pytest.mark.parametrize("folder", FOLDERS)
def test_repaired_rows_keep_their_copies(spark, tables, folder):
    quarantined = queries.quarantine_bad_rows(spark, tables(folder))
    repairs = repair.repair_bad_rows(quarantined)
    assert repairs.lines.count() + repairs.remaining.count() == quarantined.count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_public_dataset_hides_rare_places(spark, tables, folder):
    enriched = queries.clean_and_enrich_exact(spark, tables(folder)).collect()
    places = [[r[c] for c in publishing.TRAITS] for r in enriched]

    def customers():
        found = defaultdict(set)
        for r, place in zip(enriched, places, strict=True):
            found[tuple(place)].update({r.Customer_ID} - {None})
        return found

    for i in range(4):
        found = customers()
        rare = [len(found[tuple(place)]) < 5 for place in places]
        for place, hide in zip(places, rare, strict=True):
            place[i] = None if hide else place[i]
    found = customers()
    left = ("Order_Year", "Ship_Mode", "Product_Name", "Sales", "Profit")
    expected = Counter((*place, *[r[c] for c in left]) for r, place in zip(enriched, places, strict=True) if len(found[tuple(place)]) >= 5)
    public = publishing.public_sales_dataset(spark.createDataFrame(enriched, queries.ENRICHED_DDL), "made-up secret").collect()
    assert Counter(tuple(r[c] for c in (*publishing.TRAITS, *left)) for r in public) == expected
    assert len({r.customer for r in public} - {None}) <= len({r.Customer_ID for r in enriched})


def test_customer_names_depend_on_the_secret(spark):
    ids = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "id string")
    one, two = ([r[0] for r in ids.select(publishing.keyed_name("id", secret)).collect()] for secret in ("x", "y"))
    assert one[0] == one[1] != one[2] and one[3] is None and not {*one[:3]} & {*two[:3]}
    with pytest.raises(ValueError):
        publishing.public_sales_dataset(ids, "")


def test_a_line_arrives_with_its_earliest_upload(spark):
    january, march = 1704067200000, 1709251200000  # 2024, first days
    rows = [_line("1", "10", march), _line("1", "10", january), _line("2", "30", march), (*_line("3", "20", 1)[:-1], "by hand")]
    got = {r.arrival_month: tuple(r)[2:] for r in completeness.month_completeness(spark.createDataFrame(rows, RAW_SCHEMA)).collect()}
    assert got == {dt.date(1970, 1, 1): (1, 20.0, 1 / 3), dt.date(2024, 1, 1): (2, 30.0, 2 / 3), dt.date(2024, 3, 1): (3, 60.0, 1.0)}


def test_staged_tables_go_but_for_those_in_use(spark):
    first = stage(spark.range(5), "first")
    second = stage(first.selectExpr("id + 1 AS id"), "second")
    assert remove_staged(second) >= 1
    assert second.count() == 5 and remove_staged(second) == 0
    with pytest.raises(Exception, match="first"):
        spark.read.parquet(first.inputFiles()[0])


def test_shuffle_files_go_with_the_write(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {f for f in disk.getAllFiles().mkString("\n").splitlines() if "shuffle_" in f}
    before, end = files(), time.time() + 10
    numbers = stage(spark.range(1000).repartition(4, "id"), "numbers")
    while files() - before and time.time() < end:  # executors remove them on their own time
        time.sleep(0.1)
    assert not files() - before
    assert numbers.count() == 1000


def test_tasks_of_the_cube_grow_in_number_not_in_size(spark, tables, monkeypatch):
    folder = tables("sf0.001")
    rows = lambda df: sorted(df.drop("sales", "profit").collect(), key=str)
    whole = rows(queries.dashboard_cube(spark, folder))
    monkeypatch.setattr(dashboards, "CUBE_ROWS", 100)
    cube = queries.dashboard_cube(spark, folder)
    lines = queries.clean_rows(spark, folder).count()
    plan = cube._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"hashpartitioning\(kind#\d+, id#\d+, {2 * lines // 100 + 1}\)", plan)
    assert rows(cube) == whole
