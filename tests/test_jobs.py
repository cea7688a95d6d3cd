"""The whole clean-up job, its output file, and the schema checks that guard it."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordersmith.functions.names import normalize_name
from ordersmith.operators.schema import MissingColumnsError
from ordersmith.plans import queries
from ordersmith.plans.enrich_job import ENRICHED_DDL, clean_and_enrich, prepare_raw
from ordersmith.plans.etl_job import run_retail_etl
from ordersmith.sources import csv_sink
from ordersmith.sources.landed import LANDED_SCHEMA, csv_scan_folder
from ordersmith.sources.tables import read_table


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_retail_etl_job_end_to_end(spark, tables, scratch):
    landed = read_table(spark, tables("sf0.01"), "landed_files")
    out = f"{scratch}/processed"
    result = run_retail_etl(landed, out, exact=True)
    expected = clean_and_enrich(csv_scan_folder(landed).drop("path", "record_no"), exact=True).enriched
    assert _rows(result.enriched) == _rows(expected)
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(out, files[0]), encoding="utf-8") as f:
        assert f.readline().rstrip("\n").split(",")[:3] == ["Row_ID", "Order_ID", "Order_Date"]
    assert _rows(csv_sink.read_csv(spark, out, ENRICHED_DDL)) == _rows(expected)
    funnel = {r.stage: r for r in result.funnel.collect()}
    assert funnel["winsorize"].kept == expected.count()
    report = {(r.section, r.item, r.metric): r.value for r in result.report.collect()}
    assert report[("shape", "table", "rows")] == expected.count()


def test_job_fails_early_naming_missing_and_found_columns(spark, scratch):
    # Made-up upload whose header lacks Profit and spells sales in lower case.
    content = b"Order Date,Ship Date,sales,Quantity,Discount,Category\n01-02-2024,1/3/2024,5,1,0,Tech\n"
    landed = spark.createDataFrame([("landing/uploads/1_x.csv", None, len(content), bytearray(content))],
                                   LANDED_SCHEMA)
    with pytest.raises(MissingColumnsError, match=r"Sales.*Profit.*found"):
        run_retail_etl(landed, f"{scratch}/out")
    raw = spark.createDataFrame([("1", "2")], "sales string, Profit string")
    with pytest.raises(MissingColumnsError, match="found"):
        prepare_raw(raw)


def test_write_twice_keeps_only_the_second_result(spark, scratch):
    path = f"{scratch}/out"
    first = spark.createDataFrame([(" edge ", 'say "hi", ok', "a\nb", "é")], "a string, b string, c string, d string")
    second = spark.createDataFrame([("x", None, "y", "z")], "a string, b string, c string, d string")
    csv_sink.write_csv(first, path)
    assert [tuple(r) for r in csv_sink.read_csv(spark, path, first.schema).collect()] == \
        [(" edge ", 'say "hi", ok', "a\nb", "é")]
    csv_sink.write_csv(second, path)
    assert [tuple(r) for r in csv_sink.read_csv(spark, path, second.schema).collect()] == [("x", None, "y", "z")]
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1


def test_single_csv_file_is_copied_and_read_in_pieces(spark, scratch, monkeypatch):
    # Made-up texts in which quotes, commas and line breaks fall on the edges of the pieces.
    texts = [None, 'a"b', "\n", '"\n"', 'x,\r\n"', " y ", "é\n\n,", '""', "z"]
    rows = [(i, texts[i % 9], texts[i % 7], i / 7) for i in range(900)]
    df = spark.createDataFrame(rows, "id int, a string, b string, x double").repartition(3)
    monkeypatch.setattr(csv_sink, "PIECE", 5000)
    path = f"{scratch}/out"
    csv_sink.write_csv(df, path)
    [name] = [f for f in os.listdir(path) if f.endswith(".csv")]
    with open(os.path.join(path, name), encoding="utf-8", newline="") as f:
        assert f.readline() == "id,a,b,x\n"
    assert os.path.exists(f"{path}/_SUCCESS")
    sizes = {"spark.sql.files.maxPartitionBytes": "1001b", "spark.sql.files.openCostInBytes": "1b"}
    before = {key: spark.conf.get(key) for key in sizes}
    try:
        for key, value in sizes.items():
            spark.conf.set(key, value)
        got = csv_sink.read_csv(spark, path, df.schema).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted(tuple(r)[:4] for r in got) == rows
    assert max(Counter(r.task for r in got).values()) < 100


def test_column_name_reports(spark, tables):
    path = tables("sf0.001")
    raw = read_table(spark, path, "order_lines_raw")
    names = queries.normalize_columns(spark, path).orderBy("position").collect()
    originals = [c for c in raw.columns if c != "source_file"]
    assert [r.original for r in names] == originals
    assert [r.normalized for r in names] == [normalize_name(c) for c in originals]
    needed = {r.name: (r.needed_by, r.present) for r in queries.require_columns(spark, path).collect()}
    assert needed["Category"] == ("report", True)
    assert needed["Sales"] == ("etl", True)
    assert len(needed) == 7


def test_command_line_lists_and_runs_reports(spark, tables, scratch, capsys):
    from ordersmith.__main__ import main

    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "table_shape" in listed and "fence_drift" in listed
    out = f"{scratch}/shape"
    assert main(["report", "table_shape", "--tables", tables("sf0.001"), "--output", out]) == 0
    shape = spark.read.parquet(out).orderBy("position").collect()
    assert len(shape) == 32 and shape[0].column_name == "Row_ID"
