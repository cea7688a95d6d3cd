"""The sketch-fenced enriched table and its report: fences within bound, rows exact given them."""

from __future__ import annotations

from ordersmith.operators import profiling, reports
from ordersmith.plans import queries
from ordersmith.plans.enrich_job import ENRICHED_DDL, clean_and_enrich, enrich_clean
from ordersmith.sources.tables import read_table


def test_clean_and_enrich_is_exact_given_its_fences(spark, tables):
    raw = read_table(spark, tables("odd"), "order_lines_raw")
    table = clean_and_enrich(raw)
    assert [f"{f.name} {f.dataType.simpleString()}" for f in table.enriched.schema.fields] == \
        [c.strip() for c in ENRICHED_DDL.split(",")]
    again = enrich_clean(table.clean, table.fences)
    assert sorted(map(repr, table.enriched.collect())) == sorted(map(repr, again.collect()))
    assert table.enriched.count() == table.clean.count()


def test_quality_report_rows(spark, tables):
    path = tables("sf0.001")
    enriched = queries.clean_and_enrich_exact(spark, path)
    report = {(r.section, r.item, r.metric): r.value for r in reports.quality_report(enriched).collect()}
    n = enriched.count()
    assert report[("shape", "table", "rows")] == n
    assert report[("shape", "table", "columns")] == 32
    bands = {r.Revenue_Band: r.rows for r in reports.value_counts(enriched, "Revenue_Band").collect()}
    for band, rows in bands.items():
        assert report[("counts", "Revenue_Band", band)] == rows
    for item in reports.COUNT_COLUMNS:
        assert sum(v for (s, i, _), v in report.items() if s == "counts" and i == item) == n
    nulls = reports.null_counts(enriched).first()
    for c in reports.NULLABLE_DERIVED:
        assert report[("nulls", c, "null_count")] == nulls[c]
    summary = {r.column_name: r for r in reports.numeric_summary(enriched).collect()}
    assert report[("summary", "Sales", "max")] == summary["Sales"]["max"]


def test_row_funnel_laws(spark, tables):
    path = tables("odd")
    funnel = {r.stage: r for r in queries.row_funnel(spark, path).collect()}
    read = funnel["read"].kept
    assert read == read_table(spark, path, "order_lines_raw").count()
    assert funnel["date_order"].kept == queries.clean_rows(spark, path).count()
    assert sum(r.dropped for r in funnel.values()) == read - funnel["winsorize"].kept
    assert [r.stage for r in sorted(funnel.values(), key=lambda r: r.step)] == list(profiling.FUNNEL_STAGES)


def test_quarantine_accounts_for_every_dropped_row(spark, tables):
    path = tables("odd")
    quarantined = queries.quarantine_bad_rows(spark, path)
    by_reason = {r.reason: r["count"] for r in quarantined.groupBy("reason").count().collect()}
    funnel = {r.stage: r.dropped for r in queries.row_funnel(spark, path).collect()}
    assert by_reason.get("duplicate", 0) == funnel["dedup"]
    assert by_reason.get("missing_number", 0) == funnel["missing_numbers"]
    assert by_reason.get("bad_number", 0) == funnel["bad_numbers"]
    assert by_reason.get("bad_date", 0) == funnel["bad_dates"]
    assert by_reason.get("ship_before_order", 0) == funnel["date_order"]
    total = read_table(spark, path, "order_lines_raw").count()
    assert queries.clean_rows(spark, path).count() + quarantined.count() == total


def test_quarantine_keeps_one_copy_of_each_row(spark):
    from ordersmith.spec import EXPORT_COLUMNS
    base = ["1", "SO-1", "01-02-2024", "1/3/2024", "Same Day", "CU-1", "A", "Consumer", "X", "Y", "Z",
            "1", "North", "P-1", "Cat", "Sub", "Name, with comma", "10", "1", "0", "1"]
    bad = list(base)
    bad[17] = "abc"
    rows = [base + ["uploads/1_a.csv", "f1", 0], base + ["uploads/1_a.csv", "f1", 1],
            base + ["uploads/2_a.csv", "f2", 0], bad + ["uploads/2_a.csv", "f2", 1]]
    schema = ", ".join(f"{c} string" for c in EXPORT_COLUMNS) + \
        f", source_file string, {profiling.ROW_FILE} string, {profiling.ROW_INDEX} long"
    df = spark.createDataFrame(rows, schema)
    out = sorted(r.reason for r in profiling.quarantine_bad_rows(df).collect())
    assert out == ["bad_number", "duplicate", "duplicate"]


def test_quarantine_by_file_counts_every_quarantined_row(spark, tables):
    from collections import Counter

    path = tables("odd")
    rows = queries.quarantine_bad_rows(spark, path).select("source_file", "reason").collect()
    expected = Counter((r.source_file, r.reason) for r in rows)
    got = {(r.source_file, r.reason): r.rows for r in queries.quarantine_by_file(spark, path).collect()}
    assert got == dict(expected)
