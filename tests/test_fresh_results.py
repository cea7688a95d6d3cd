"""Reports follow their table, parsing keeps to its rules, and streams take files of any date."""

from __future__ import annotations

import datetime
import os
import time

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ordersmith.functions.values import parse_number
from ordersmith.plans import queries
from ordersmith.sources.landed import csv_scan, object_key
from ordersmith.spec import RETAIL
from ordersmith.streaming.ingest import landed_stream_from_folder, read_ingested, start_ingest
from ordersmith.streaming.refresh import _batches


def landed(spark, **files):
    """Landed uploads made up for the test."""
    now = datetime.datetime(2026, 1, 1)
    return spark.createDataFrame([(f"landing/uploads/{n}.csv", now, len(c), c) for n, c in files.items()],
                                 "path string, modification_time timestamp, length long, content binary")


def test_reports_follow_a_replaced_table(spark, tables, scratch):
    raw = spark.read.parquet(tables("sf0.001") + "/order_lines_raw.parquet")
    path = f"{scratch}/order_lines_raw.parquet"
    for rows in (raw, raw.limit(40)):
        rows.coalesce(1).write.mode("overwrite").parquet(path)
        funnel = queries.row_funnel(spark, scratch).collect()
        assert funnel[0]["kept"] == rows.count()
        assert queries.clean_rows(spark, scratch).count() == funnel[-1]["kept"]


def test_clean_rows_aggregate_by_hash(spark, tables):
    plan = queries.clean_rows(spark, tables("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan


def test_a_lone_carriage_return_is_data(spark):
    rows = csv_scan(landed(spark, a=b"A,B\r\n1\rx,2\r\n3,4\n")).orderBy("record_no").collect()
    assert [r.fields for r in rows] == [["1\rx", "2"], ["3", "4"]]


def test_a_blank_first_line_is_no_header(spark):
    assert [r.fields for r in csv_scan(landed(spark, a=b"\nA,B\n1,2\n")).collect()] == [["1", "2"]]


def test_a_number_has_no_line_break(spark):
    values = spark.createDataFrame([("5\n",), ("5",), (" 5. ",)], "v string").select(parse_number("v")).collect()
    assert [r[0] for r in values] == [None, 5.0, 5.0]


def test_only_the_landing_root_leaves_the_key(spark):
    paths = spark.createDataFrame([("landing/uploads/3_a/landing/b.csv",), ("s3a://bucket/landing/uploads/1_c.csv",)], "path string")
    assert [r[0] for r in paths.select(object_key("path")).collect()] == ["uploads/3_a/landing/b.csv", "uploads/1_c.csv"]


def test_ingest_takes_files_of_any_date(spark, scratch):
    folder, header = f"{scratch}/landing", ",".join(RETAIL.columns)
    os.makedirs(folder)

    def put(name, days):
        with open(f"{folder}/{name}.csv", "w") as file:
            file.write(f"{header}\n{name}{',x' * (len(RETAIL.columns) - 1)}\n")
        at = time.time() - 86_400 * days
        os.utime(f"{folder}/{name}.csv", (at, at))

    def ingest():
        start_ingest(landed_stream_from_folder(spark, folder), f"{scratch}/raw", f"{scratch}/state").awaitTermination()
        return {r[0] for r in read_ingested(spark, f"{scratch}/raw").select(RETAIL.columns[0]).collect()}

    put("new", 0)
    assert ingest() == {"new"}
    put("late", 3)
    put("older", 30)
    assert ingest() == {"new", "late", "older"}


def test_unreadable_state_is_no_empty_state(spark, scratch):
    assert _batches(spark, f"{scratch}/none", 1, None) is None
    spark.range(1).write.parquet(f"{scratch}/odd")  # not the state's columns
    with pytest.raises(AnalysisException):
        _batches(spark, f"{scratch}/odd", 1, None)
