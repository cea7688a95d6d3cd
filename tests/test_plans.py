"""Plan properties: operators build lazily, stay JVM-side, prune and push down."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from ordersmith.operators import cleaning, dashboards, enrich, outliers, reports, schema
from ordersmith.plans import queries
from ordersmith.plans.enrich_job import enrich_clean, prepare_raw
from ordersmith.sources.tables import read_table
from ordersmith.spec import NULL_TOKENS, RETAIL


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_operators_start_no_job_while_building(spark, tables):
    raw = read_table(spark, tables("sf0.001"), "order_lines_raw")
    fences = outliers.FenceTable((outliers.fence_from_quartiles("Sales", 10, 1.0, 2.0, 1.5),))
    sc = spark.sparkContext
    sc.setJobGroup("plan-building", "plan-building")
    try:
        named = schema.require_columns(schema.normalize_columns(raw, keep=("source_file",)))
        clean = cleaning.clean_rows(named)
        steps = cleaning.parse_dates(cleaning.cast_numeric(cleaning.drop_null_rows(
            cleaning.nullify_sentinels(cleaning.drop_duplicates(named)))))
        clipped = enrich.add_features(enrich.truncate_quantity(outliers.winsorize(clean, fences)))
        reports.quality_report(clipped)
        outliers.clip_report(clean, fences)
        outliers.iqr_filter(clean, fences)
        dashboards.top_products_by_sales(clipped)
        steps.columns
    finally:
        sc.setJobGroup("after", "after")
    assert list(sc.statusTracker().getJobIdsForGroup("plan-building")) == []


def test_clean_and_enrich_plan_has_no_python(spark, tables):
    raw = prepare_raw(read_table(spark, tables("sf0.001"), "order_lines_raw"))
    fences = outliers.FenceTable(tuple(
        outliers.fence_from_quartiles(c, 10, 1.0, 2.0, 1.5) for c in RETAIL.clipped))
    report = reports.quality_report(enrich_clean(cleaning.clean_rows(raw), fences))
    report.collect()
    plan = _plan(report)
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan
    assert "isFinalPlan=true" in plan and "*(" in plan


def test_dashboards_prune_columns_and_push_filters(spark, tables):
    plan = _plan(queries.top_products_by_sales(spark, tables("sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "IsNotNull(Category)" in scan and "IsNotNull(Product_ID)" in scan
    assert "Customer_Name" not in scan and "Product_Name" not in scan


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.sampled_from(list(NULL_TOKENS) + ["Null", " NA", "x", "5"])),
                min_size=1, max_size=12))
def test_nullify_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "a string")
    once = cleaning.nullify_sentinels(df, RETAIL)
    twice = cleaning.nullify_sentinels(once, RETAIL)
    assert [r.a for r in once.collect()] == [r.a for r in twice.collect()]
    assert once.count() == len(values)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False)),
                min_size=1, max_size=40))
def test_clipping_keeps_rows_and_stays_within_fences(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    fences = outliers.iqr_fences(df, ("x",), exact=True)
    out = [r.x for r in outliers.winsorize(df, fences).collect()]
    assert len(out) == len(values)
    if fences.fences:
        f = fences["x"]
        for before, after in zip(values, out):
            if before is None:
                assert after is None
            else:
                assert f.lower <= after <= f.upper
                if f.lower <= before <= f.upper:
                    assert after == before


def test_parsed_values_are_evaluated_once(spark, tables):
    raw = prepare_raw(read_table(spark, tables("sf0.001"), "order_lines_raw"))
    plan = cleaning.clean_rows(raw)._jdf.queryExecution().optimizedPlan().toString()
    generate = plan.index("Generate inline")
    # The validity filter sits above the generator that produces the parsed values.
    assert plan.index("Filter") < generate
    assert "rlike" not in plan[:generate].lower() and "gettimestamp" not in plan[:generate].lower()
