"""Streams over the landing folder equal batch runs, however files arrive and restart."""

from __future__ import annotations

import os

from ordersmith.operators import outliers
from ordersmith.plans import queries
from ordersmith.plans.enrich_job import ENRICHED_DDL, clean_and_enrich, clean_stage
from ordersmith.sources import csv_sink
from ordersmith.sources.landed import csv_scan_folder
from ordersmith.sources.tables import read_table
from ordersmith.spec import EXPORT_COLUMNS
from ordersmith.streaming.incremental import start_incremental
from ordersmith.streaming.ingest import (
    ingested_rows, landed_stream_from_folder, read_ingested, start_ingest,
)
from ordersmith.streaming.refresh import start_refresh
from ordersmith.streaming.validation import file_validation_counts, read_file_validation, start_file_validation


def _write_files(landed, folder, paths):
    """Put the given uploads' bytes into a real landing folder."""
    os.makedirs(folder, exist_ok=True)
    for r in landed.where(landed.path.isin(paths)).select("path", "content").collect():
        with open(os.path.join(folder, os.path.basename(r.path)), "wb") as f:
            f.write(bytes(r.content))


def _rows(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def test_ingest_split_arrivals_and_restart_equal_batch(spark, tables, scratch):
    landed = read_table(spark, tables("sf0.01"), "landed_files")
    paths = sorted(r.path for r in landed.select("path").collect())
    land, raw, cp = f"{scratch}/landing/uploads", f"{scratch}/raw", f"{scratch}/cp"
    _write_files(landed, land, paths[:1])
    start_ingest(landed_stream_from_folder(spark, f"{scratch}/landing/uploads"), raw, cp).awaitTermination()
    _write_files(landed, land, paths[1:])
    # A restart from the same checkpoint picks up only the new files.
    start_ingest(landed_stream_from_folder(spark, f"{scratch}/landing/uploads", max_files_per_trigger=1),
                 raw, cp).awaitTermination()
    got = read_ingested(spark, raw)
    expected = ingested_rows(landed)
    assert got.count() == expected.count()
    strip = lambda df: df.select(*EXPORT_COLUMNS)
    assert _rows(strip(got)) == _rows(strip(expected))
    keys = {r.source_file.split("/")[-1] for r in got.select("source_file").distinct().collect()}
    assert keys <= {p.split("/")[-1] for p in paths}


def test_refresh_equals_one_batch_run(spark, tables, scratch):
    path = tables("sf0.001")
    landed = read_table(spark, path, "landed_files")
    history = read_table(spark, path, "order_lines_raw")
    paths = sorted(r.path for r in landed.select("path").collect())
    land = f"{scratch}/landing/uploads"
    args = (f"{scratch}/raw", f"{scratch}/out", f"{scratch}/cp")
    _write_files(landed, land, paths[:2])
    start_refresh(landed_stream_from_folder(spark, land), *args, history=history, exact=True).awaitTermination()
    _write_files(landed, land, paths[2:])
    start_refresh(landed_stream_from_folder(spark, land), *args, history=history, exact=True).awaitTermination()
    got = csv_sink.read_csv(spark, f"{scratch}/out", ENRICHED_DDL)
    assert len([f for f in os.listdir(f"{scratch}/out") if f.endswith(".csv")]) == 1
    batch_raw = history.unionByName(ingested_rows(landed))
    expected = clean_and_enrich(batch_raw, exact=True).enriched
    assert _rows(got) == _rows(expected)


def test_file_validation_stream_equals_batch(spark, tables, scratch):
    landed = read_table(spark, tables("sf0.01"), "landed_files")
    land = f"{scratch}/landing"
    _write_files(landed, land, [r.path for r in landed.select("path").collect()])
    start_file_validation(landed_stream_from_folder(spark, land, max_files_per_trigger=1),
                          f"{scratch}/counts", f"{scratch}/cp").awaitTermination()
    got = read_file_validation(spark, f"{scratch}/counts")
    batch = file_validation_counts(landed)
    name = lambda rows: sorted((os.path.basename(r[0]), *r[1:]) for r in rows)
    assert name(got.collect()) == name(batch.collect())
    for r in got.collect():
        assert r.records == r.missing_numbers + r.bad_numbers + r.bad_dates + r.ship_before_order + r.valid


def test_incremental_stream_clips_with_fixed_fences(spark, tables, scratch):
    path = tables("sf0.01")
    fences = outliers.iqr_fences(clean_stage(read_table(spark, path, "order_lines_raw")), exact=True)
    landed = read_table(spark, path, "landed_files")
    land = f"{scratch}/landing"
    _write_files(landed, land, [r.path for r in landed.select("path").collect()])
    start_incremental(landed_stream_from_folder(spark, land), fences, f"{scratch}/out",
                      f"{scratch}/cp").awaitTermination()
    got = spark.read.schema(ENRICHED_DDL).parquet(f"{scratch}/out")
    batch_raw = csv_scan_folder(landed).drop("path", "record_no")
    from ordersmith.operators.cleaning import clean_rows
    from ordersmith.plans.enrich_job import enrich_clean
    expected = enrich_clean(clean_rows(batch_raw), fences)
    assert _rows(got) == _rows(expected)


def test_refresh_with_reupload_and_nulls_equals_one_batch_run(spark, tables, scratch):
    path = tables("odd")
    landed = read_table(spark, path, "landed_files")
    history = read_table(spark, path, "order_lines_raw")
    land = f"{scratch}/landing/uploads"
    args = (f"{scratch}/raw", f"{scratch}/out", f"{scratch}/cp")
    _write_files(landed, land, [r.path for r in landed.select("path").collect()])
    start_refresh(landed_stream_from_folder(spark, land), *args, history=history, exact=True).awaitTermination()
    # A byte copy of the largest upload under a new key: every row is already known.
    biggest = landed.orderBy(landed.length.desc()).first()
    with open(f"{land}/9999999999999_copy.csv", "wb") as f:
        f.write(bytes(biggest.content))
    start_refresh(landed_stream_from_folder(spark, land), *args, history=history, exact=True).awaitTermination()
    got = csv_sink.read_csv(spark, f"{scratch}/out", ENRICHED_DDL)
    expected = clean_and_enrich(history.unionByName(ingested_rows(landed)), exact=True).enriched
    assert _rows(got) == _rows(expected)
    assert spark.read.parquet(f"{scratch}/cp/state/distinct").where("batch = 1").count() == 0


def test_refresh_from_prepared_history_tables(spark, tables, scratch):
    from ordersmith.operators import cleaning
    from ordersmith.plans.enrich_job import prepare_raw

    path = tables("sf0.001")
    landed = read_table(spark, path, "landed_files")
    history = read_table(spark, path, "order_lines_raw")
    distinct = cleaning.distinct_with_copies(prepare_raw(history))
    prepared = (distinct, cleaning.clean_distinct(distinct))
    land = f"{scratch}/landing/uploads"
    _write_files(landed, land, [r.path for r in landed.select("path").collect()])
    start_refresh(landed_stream_from_folder(spark, land, max_files_per_trigger=1), f"{scratch}/raw",
                  f"{scratch}/out", f"{scratch}/cp", history_tables=prepared, exact=True).awaitTermination()
    got = csv_sink.read_csv(spark, f"{scratch}/out", ENRICHED_DDL)
    expected = clean_and_enrich(history.unionByName(ingested_rows(landed)), exact=True).enriched
    assert _rows(got) == _rows(expected)


def _as_folders(spark, path, scratch, *names):
    """The tables ``names`` of ``path``, each written as a folder of files."""
    for name in names:
        read_table(spark, path, name).repartition(2).write.parquet(f"{scratch}/tables/{name}.parquet")
    return f"{scratch}/tables"


def test_refresh_reads_uploads_listed_in_several_files(spark, tables, scratch):
    path = tables("sf0.001")
    folder = _as_folders(spark, path, scratch, "landed_files", "order_lines_raw")
    keys = lambda at: _rows(queries.refresh_on_arrival(spark, at).select("Row_ID", "Order_ID", "Order_Date"))
    assert keys(folder) == keys(path)
