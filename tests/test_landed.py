"""Landing-folder parsing, header checks, manifest and re-upload detection."""

from __future__ import annotations

import csv
import datetime as dt
import io

from pyspark.sql import functions as F

from ordersmith.operators import uploads
from ordersmith.sources import landed as L
from ordersmith.sources.tables import read_table
from ordersmith.spec import EXPORT_COLUMNS

STANDARD_HEADER = ("Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,"
                   "City,State,Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales,Quantity,"
                   "Discount,Profit")


def _landed(spark, files):
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(p, t0 + dt.timedelta(seconds=i), len(c), bytearray(c)) for i, (p, c) in enumerate(files)]
    return spark.createDataFrame(rows, L.LANDED_SCHEMA)


def test_awkward_csv_records(spark):
    # Made-up file for the test: quoted comma, doubled quote, line break,
    # Latin-1 byte, blank cell, short and long rows, CRLF endings.
    content = (b'a,b,c\r\n'
               b'"x, y","say ""hi""","line1\r\nline2"\r\n'
               b'\xe9,,3\r\n'
               b'short\r\n'
               b'1,2,3,4,5\r\n')
    got = L.csv_scan(_landed(spark, [("landing/uploads/1_t.csv", content)])).orderBy("record_no").collect()
    assert [r.fields for r in got] == [
        ["x, y", 'say "hi"', "line1\r\nline2"],
        ["é", None, "3"],
        ["short", None, None],
        ["1", "2", "3"],
    ]
    assert [r.record_no for r in got] == [1, 2, 3, 4]


def test_bind_by_header_name_not_position(spark):
    # Made-up uploads: one standard, one with the numbers moved, lower-case
    # sales, and an extra Notes column.
    std = STANDARD_HEADER + "\n" + ",".join(f"v{i}" for i in range(21)) + "\n"
    names = STANDARD_HEADER.split(",")
    moved = [names[0], "sales", "Quantity", "Discount", "Profit"] + names[1:17] + ["Notes"]
    values = ["r", "10", "2", "0.1", "5"] + [f"w{i}" for i in range(1, 17)] + ["note"]
    other = ",".join(moved) + "\n" + ",".join(values) + "\n"
    df = _landed(spark, [("landing/uploads/1_a.csv", ("\ufeff" + std).encode("utf-8")),
                         ("landing/uploads/2_b.csv", other.encode("latin-1"))])
    rows = {r.path: r for r in L.csv_scan_folder(df).collect()}
    a, b = rows["landing/uploads/1_a.csv"], rows["landing/uploads/2_b.csv"]
    assert [a[c] for c in EXPORT_COLUMNS] == [f"v{i}" for i in range(21)]
    assert b["Sales"] is None and b["Quantity"] == "2" and b["Profit"] == "5" and b["Order_ID"] == "w1"
    checks = {r.path: r for r in L.header_check(df).collect()}
    assert checks["landing/uploads/1_a.csv"].matches and not checks["landing/uploads/2_b.csv"].matches
    valid = {r.path: r for r in L.schema_validation(df).collect()}
    assert valid["landing/uploads/2_b.csv"].missing == ["Sales"]
    assert valid["landing/uploads/1_a.csv"].passes
    strict = L.csv_scan_folder(df, strict=True).collect()
    assert [r.path for r in strict] == ["landing/uploads/1_a.csv"]
    kept = L.validated_records(L.parse_records(df)).select("path").distinct().collect()
    assert [r.path for r in kept] == ["landing/uploads/1_a.csv"]


def test_collisions_and_header_only_files(spark):
    # Made-up headers: two names that normalise alike, and an empty name.
    content = b"Sales,Profit,Quantity,Discount,Order Date,Order-Date,Ship Date,Category,(%)\n"
    df = _landed(spark, [("landing/uploads/1_c.csv", content), ("landing/uploads/2_e.csv", b"")])
    got = {r.path: r for r in L.schema_validation(df).collect()}
    assert got["landing/uploads/1_c.csv"].collisions == ["", "Order_Date"]
    assert got["landing/uploads/1_c.csv"].missing == []
    assert not got["landing/uploads/1_c.csv"].passes
    assert L.csv_scan(df).count() == 0


def test_csv_scan_matches_python_reader_on_landed_files(spark, tables):
    landed = read_table(spark, tables("sf0.01"), "landed_files")
    got = {(r.path, r.record_no): r.fields for r in L.csv_scan(landed).collect()}
    expected = {}
    for r in landed.select("path", "content").collect():
        recs = [x for x in csv.reader(io.StringIO(bytes(r.content).decode("latin-1"), newline="")) if x]
        width = len(recs[0])
        for i, rec in enumerate(recs[1:], start=1):
            fields = [v if v != "" else None for v in rec[:width]] + [None] * max(0, width - len(rec))
            expected[(r.path, i)] = fields
    assert got == expected


def test_upload_manifest(spark, tables):
    landed = read_table(spark, tables("sf0.01"), "landed_files")
    rows = uploads.upload_manifest(landed).collect()
    records = {}
    for r in L.csv_scan(landed).groupBy("path").count().collect():
        records[r.path.replace("landing/", "", 1)] = r["count"]
    assert len(rows) == landed.count()
    for r in rows:
        ms = int(r.object_key.split("/")[1].split("_")[0])
        assert r.uploaded_at == dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
        assert r.object_key.endswith("_" + r.file_name)
        assert r.records == records.get(r.object_key, 0)


def test_reupload_detection_brute_force(spark):
    # Made-up uploads: b and d repeat a byte for byte; c differs by one byte.
    files = [("landing/uploads/1_a.csv", b"x\n1\n"), ("landing/uploads/2_b.csv", b"x\n1\n"),
             ("landing/uploads/3_c.csv", b"x\n2\n"), ("landing/uploads/4_d.csv", b"x\n1\n")]
    got = sorted(tuple(r) for r in uploads.reupload_detection(_landed(spark, files), buckets=4).collect())
    assert got == [("landing/uploads/2_b.csv", "landing/uploads/1_a.csv"),
                   ("landing/uploads/4_d.csv", "landing/uploads/1_a.csv")]


def test_uploads_above_the_size_limit(spark, scratch):
    # Made-up uploads: quoted commas, quotes and line breaks, Latin-1 letters, short, long and blank lines, moved columns.
    values = ",".join(f"v{i}" for i in range(18))
    files = {
        "1_small.csv": STANDARD_HEADER + f"\n{values},1,0,2\n",
        "2 [large].csv": STANDARD_HEADER + "\r\n" + f'"a, ""b""","x\r\ny",\xe9,"", z \r\n\r\n{values},1,0,2,extra\r\n' * 40,
        "3_moved.csv": "\xef\xbb\xbfSales,Row ID\n" + "1,2\n3\n" * 300,
        "4_head.csv": STANDARD_HEADER + "\n",
    }
    for name, text in files.items():
        with open(f"{scratch}/{name}", "wb") as f:
            f.write(text.encode("latin-1"))
    fields = F.transform(L.fit_to_header(F.col("fields"), F.col("header")), lambda v: F.replace(v, F.lit("\r\n"), F.lit("\n")))
    rows = lambda df: sorted(map(tuple, df.select("path", "landed_at", "record_no", fields, "header").collect()))
    expected = rows(L.parse_records(L.read_landing_folder(spark, scratch)))
    setting = "spark.sql.sources.binaryFile.maxLength"
    given = spark.conf.get(setting)
    try:
        spark.conf.set(setting, 300)
        assert rows(L.read_records(spark, scratch)) == expected and len(expected) == 2 + 81 + 601 + 1
    finally:
        spark.conf.set(setting, given)
    assert rows(L.read_records(spark, scratch)) == rows(L.read_records(spark, scratch, whole_bytes=0)) == expected


def test_drop_repeats_keeps_one_copy_per_chunk(spark):
    # Made-up file: one line repeated many times between two distinct lines.
    content = b"a,b\n" + b"1,2\n" + b"x,y\n" * 50 + b"3,4\n"
    df = _landed(spark, [("landing/uploads/1_r.csv", content)])
    all_records = L.parse_records(df).where("record_no > 0").count()
    kept = L.parse_records(df, drop_repeats=True).where("record_no > 0").orderBy("record_no").collect()
    assert all_records == 52
    assert [r.fields for r in kept] == [["1", "2"], ["x", "y"], ["3", "4"]]
