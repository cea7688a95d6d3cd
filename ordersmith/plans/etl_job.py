"""The retail clean-up job end to end, as it runs after each upload.

Read every upload in the landing folder, bound by header name -> clean ->
clip -> enrich -> write one headed CSV that replaces the old output, and keep
everything the run reports (row funnel, date failures, clipping, quality) as
one table, at a path of the caller's choice.

The parsed uploads are written once under the checkpoint folder, so parsing
(the only Python step) runs once, and the funnel, the cleaned rows and the
report all count the very same rows even if more files land mid-run.  The
raw rows are shuffled once, by the dedup; its distinct rows (with copy
counts) are staged, and both the clean rows and the row funnel derive from
them without another shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.operators import cleaning, outliers, profiling, reports
from ordersmith.operators.outliers import FenceTable
from ordersmith.operators.schema import MissingColumnsError, needed_columns
from ordersmith.plans.enrich_job import enrich_clean
from ordersmith.session import stage
from ordersmith.sources import csv_sink
from ordersmith.sources.landed import bind_by_header, parse_records, validated_records
from ordersmith.spec import RETAIL, RetailSpec


NAMED = 100


@dataclass
class JobResult:
    enriched: DataFrame
    report: DataFrame
    funnel: DataFrame
    date_failures: DataFrame
    clipped: DataFrame
    fences: FenceTable
    output_path: str


def check_landed_columns(records: DataFrame, spec: RetailSpec = RETAIL) -> None:
    """Fail, naming missing and found columns, unless some file supplies every needed name.

    One flag per needed name travels to the Spark driver, however many files
    there are.  A failure names up to ``NAMED`` of the names found.
    """
    headers = records.where(F.col("record_no") == 0)
    needed = [n for n, _ in needed_columns(spec)]
    has = headers.agg(*[F.max(F.array_contains("header", n)).alias(n) for n in needed]).first()
    missing = [n for n in needed if not has[n]]
    if missing:
        names = headers.select(F.explode("header").alias("n")).distinct().orderBy("n").limit(NAMED)
        raise MissingColumnsError(f"no upload has a column {missing}; the columns found are {[r.n for r in names.collect()]}")


def run_report(result: JobResult) -> DataFrame:
    """Everything the run reports, as (section, item, metric, value) rows."""
    return (
        result.report
        .unionByName(reports.as_report_rows(result.funnel, "funnel", "stage", ("kept", "dropped")))
        .unionByName(reports.as_report_rows(result.date_failures, "date_failures", "column_name", ("failures",)))
        .unionByName(reports.as_report_rows(result.clipped, "clip", "column_name",
                                            ("lower", "upper", "clipped_low", "clipped_high")))
    )


def run_retail_etl(landed: DataFrame, output_path: str, spec: RetailSpec = RETAIL, exact: bool = False,
                   encoding: str = "ISO-8859-1", single_file: bool = True,
                   validate_headers: bool = False, report_path: str | None = None) -> JobResult:
    """:func:`run_on_records` over the files in ``landed``."""
    return run_on_records(parse_records(landed, encoding), output_path, spec, exact, single_file, validate_headers, report_path)


def run_on_records(parsed: DataFrame, output_path: str, spec: RetailSpec = RETAIL, exact: bool = False,
                   single_file: bool = True, validate_headers: bool = False, report_path: str | None = None) -> JobResult:
    """Run the whole job over the records of uploads and write the output CSV.

    Records come from :func:`ordersmith.sources.landed.read_records`, which reads a
    landing folder with uploads of any size, or from ``parse_records``.

    ``report_path`` names where :func:`run_report` is kept as Parquet, in place
    of the last run's.

    With ``validate_headers``, files whose header lacks a needed name or has
    colliding names are kept out of the load (see
    :func:`ordersmith.sources.landed.schema_validation` for the per-file verdicts).
    """
    if validate_headers:
        parsed = validated_records(parsed, spec)
    records = stage(parsed, "parsed_uploads")
    check_landed_columns(records, spec)
    raw = bind_by_header(records, spec.columns).drop("path", "record_no")
    distinct = stage(cleaning.distinct_with_copies(raw, spec), "distinct_rows")
    clean = stage(cleaning.clean_distinct(distinct, spec), "clean_rows")
    fences = outliers.iqr_fences(clean, spec.clipped, spec.fence_factor, exact, spec.quantile_rel_error)
    enriched = enrich_clean(clean, fences, spec)
    csv_sink.write_csv(enriched, output_path, single_file=single_file)
    report = stage(reports.quality_report(enriched), "quality_report")
    funnel = stage(profiling.funnel_from_distinct(distinct, spec), "row_funnel")
    dated = cleaning.parse_dates(cleaning.cast_numeric(cleaning.drop_null_rows(
        cleaning.nullify_sentinels(distinct.select(*spec.columns), spec), spec.numeric), spec), spec)
    failures = stage(cleaning.date_failures(dated, spec), "date_failures")
    clipped = stage(outliers.clip_report(clean, fences), "clip_report")
    result = JobResult(enriched, report, funnel, failures, clipped, fences, output_path)
    if report_path:
        run_report(result).coalesce(1).write.mode("overwrite").parquet(report_path)
    return result
