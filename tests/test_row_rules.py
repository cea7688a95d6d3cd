"""Counts of failing rows over hand-written order lines, with the expected counts worked out by hand."""

from __future__ import annotations

import pytest

from ordersmith.plans import queries
from ordersmith.spec import EXPORT_COLUMNS

# Made-up order lines: order date, ship date, sales, and what they are for.
LINES = [
    ("01-05-2025", "1/7/2025", "10"),      # fine
    ("01-05-2025", "1/7/2025", "10"),      # an exact copy, which counts once
    ("01-05-2025", "1/7/2025", "10.0"),    # the same in another spelling, which counts
    ("02-30-2025", "3/1/2025", "10"),      # no such order date
    ("2025-01-05", "N/A", "10"),           # neither date reads
    ("01-05-2025", None, "10"),            # no ship date
    ("01-05-2025", "1/4/2025", "10"),      # shipped the day before
    ("12-31-2024", "12/31/2024", "10"),    # shipped the same day
    ("01-05-2025", "1/4/2025", "$10"),     # no number, so its dates don't count
    ("1-9-2025", "1/1/2020", "10"),        # no order date, so it breaks no order
    ("01-05-2025", "1/4/2025", None),      # no number at all
]


@pytest.fixture
def folder(spark, scratch):
    given = {"Order_Date": 0, "Ship_Date": 1, "Sales": 2}
    rows = [tuple(line[given[c]] if c in given else "1" for c in EXPORT_COLUMNS) + ("uploads/1_a.csv",) for line in LINES]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in (*EXPORT_COLUMNS, "source_file"))).write.parquet(f"{scratch}/order_lines_raw.parquet")
    return scratch


def test_date_failures(spark, folder):
    assert sorted(map(tuple, queries.date_failures(spark, folder).collect())) == [("Order_Date", 3), ("Ship_Date", 2)]


def test_date_order_violations(spark, folder):
    assert queries.date_order_violations(spark, folder).collect() == [(1,)]


def test_cast_failure_values(spark, folder):
    found = [r for r in queries.cast_failure_values(spark, folder).collect() if "$10" in tuple(r)]
    assert len(found) == 1 and 1 in tuple(found[0])


def test_reports_without_clipping_need_no_fences(spark, folder, monkeypatch):
    monkeypatch.setattr(queries.outliers, "iqr_fences", None)
    for report, rows in ((queries.year_counts, [(2024, 1), (2025, 2)]), (queries.category_counts, [("1", 3)]), (queries.discount_band_counts, [("High", 3)])):
        assert sorted(map(tuple, report(spark, folder).collect())) == rows
    assert {r.rows for r in queries.table_shape(spark, folder).collect()} == {3}
    assert queries.ship_mode_delivery(spark, folder).first()["lines"] == 3
