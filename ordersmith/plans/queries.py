"""Ready-made reports over a folder of the project's tables.

Each function takes a session and the folder holding ``order_lines_raw``,
``landed_files``, ``upload_requests`` and ``job_run_states`` (one Parquet
file each) and returns a lazy DataFrame.  Reports over the enriched table use
exact-quartile fences, so they are repeatable from run to run; the
``clean_and_enrich`` report uses the quantile sketch, as the clean-up job does.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from ordersmith.operators import (
    backlog, cleaning, completeness, customer_counts, customers, dashboards, drift, enrich, labels, outliers, profiling,
    publishing, repair, reports, schema, upload_drift, uploads,
)
from ordersmith.plans.enrich_job import (
    ENRICHED_DDL, EnrichedTable, enrich_clean, prepare_raw,
)
from ordersmith.plans.etl_job import run_report, run_retail_etl
from ordersmith.session import scratch_path, stage
from ordersmith.sources import csv_sink, landed as landed_src
from ordersmith.sources.tables import read_raw_with_uid, read_table
from ordersmith.spec import RETAIL
from ordersmith.streaming.incremental import start_incremental
from ordersmith.streaming.ingest import landed_stream_from_table, read_ingested, start_ingest
from ordersmith.streaming.order_tables import (
    raw_stream, read_current_lines, read_daily_customers, start_current_lines, start_daily_customers,
)
from ordersmith.streaming.refresh import start_refresh
from ordersmith.streaming.run_states import read_run_states, snapshot_stream_from_table, start_run_state_upserts
from ordersmith.streaming.validation import read_file_validation, start_file_validation

RAW = "order_lines_raw"
LANDED = "landed_files"
REQUESTS = "upload_requests"
RUN_STATES = "job_run_states"
RUN_INPUTS = "run_inputs"

#: Setting with the secret behind customer names in the public dataset.
PUBLIC_SECRET = "spark.ordersmith.publicSecret"


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return prepare_raw(read_table(spark, folder, RAW))


def _distinct(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct raw rows, each with its copy count: the one shuffle of the raw table."""
    return cleaning.distinct_with_copies(_raw(spark, folder))


def _distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _distinct(spark, folder).select(*RETAIL.columns)


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    """The clean rows, for reports that read them once."""
    return cleaning.clean_distinct(_distinct(spark, folder))


def _clean_staged(spark: SparkSession, folder: str, columns: tuple[str, ...] = RETAIL.columns) -> DataFrame:
    """``columns`` of the clean rows written once for this call, for reports that read them several times."""
    return stage(_clean(spark, folder).select(*columns), "clean_rows")


def _fences(spark: SparkSession, folder: str) -> outliers.FenceTable:
    return outliers.iqr_fences(_clean_staged(spark, folder, RETAIL.clipped), exact=True)


def _exact(spark: SparkSession, folder: str, columns: tuple[str, ...] = RETAIL.columns) -> EnrichedTable:
    clean = _clean_staged(spark, folder, columns)
    fences = outliers.iqr_fences(clean, exact=True)
    return EnrichedTable(clean, fences, enrich_clean(clean, fences))


def _unclipped(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched rows before clipping, for reports on columns that clipping doesn't change."""
    return enrich.add_features(enrich.truncate_quantity(_clean(spark, folder)))


def _exact_enriched(spark: SparkSession, folder: str) -> DataFrame:
    return _exact(spark, folder).enriched


def _measures(spark: SparkSession, folder: str, *labels: str) -> DataFrame:
    """The enriched rows with their numbers, dates and derived columns, and of the other columns only ``labels``."""
    return _exact(spark, folder, (*labels, *RETAIL.date_columns, *RETAIL.numeric)).enriched


# -- cleaning steps ----------------------------------------------------------

def drop_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order lines with exact copies removed; all 21 export columns compared as raw text."""
    return _distinct_rows(spark, folder)


def nullify_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw order line with null-like tokens turned into NULL in every column."""
    return cleaning.nullify_sentinels(cleaning.export_columns(_raw(spark, folder)))


def _nulled(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.nullify_sentinels(_distinct_rows(spark, folder))


def drop_null_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated lines that have all four core numbers after null tokens are nulled."""
    return cleaning.drop_null_rows(_nulled(spark, folder), RETAIL.numeric)


def cast_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Those lines with Sales, Profit, Quantity and Discount parsed strictly; failures dropped."""
    return cleaning.cast_numeric(drop_null_rows(spark, folder))


def parse_mixed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Those lines with order and ship dates parsed by separator; failures NULL."""
    return cleaning.parse_dates(cast_numeric(spark, folder))


def parse_dates_iso_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """As parse_mixed_dates, also accepting exact ISO dates."""
    return cleaning.parse_dates(cast_numeric(spark, folder), iso_fallback=True)


def clean_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, valid order lines before outlier handling."""
    return _clean(spark, folder)


def date_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Per date column, how many lines have no date after parsing."""
    return cleaning.date_failures(parse_mixed_dates(spark, folder))


def date_order_violations(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines with both dates were shipped before they were ordered."""
    return cleaning.date_order_violations(parse_mixed_dates(spark, folder))


def normalize_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw column name with its normalised form."""
    raw = read_table(spark, folder, RAW)
    return schema.column_name_report(spark, [c for c in raw.columns if c != RETAIL.source_column])


def require_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Each column the clean-up and its report need, and whether it is present."""
    raw = read_table(spark, folder, RAW)
    names = schema.normalize_columns(raw, keep=(RETAIL.source_column,)).columns
    return schema.required_columns_report(spark, names)


# -- profiles of the raw rows ---------------------------------------------

def row_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows kept and dropped at each cleaning stage."""
    return profiling.funnel_from_distinct(_distinct(spark, folder))


def raw_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw column: real NULLs and null-like tokens before any cleaning."""
    return profiling.raw_null_profile(_raw(spark, folder))


def cast_failure_values(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct texts that fail number parsing, per core column, with counts."""
    return profiling.cast_failure_values(drop_null_rows(spark, folder))


def conflicting_row_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Row IDs that arrive with more than one version of the line."""
    return profiling.versions_from_distinct(_distinct(spark, folder))


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows, written to their own table and read back from it."""
    raw = prepare_raw(read_raw_with_uid(spark, folder), keep=(profiling.ROW_FILE, profiling.ROW_INDEX))
    return stage(profiling.quarantine_bad_rows(raw), "quarantine")


def quarantine_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows per upload and rule, to trace a bad export to its source."""
    return profiling.quarantine_by_file(quarantine_bad_rows(spark, folder))


def fence_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Fences before and after the newest upload, and the earlier rows it re-clipped."""
    return drift.fence_drift(_raw(spark, folder), after=_fences(spark, folder))


# -- per-row features of clean rows --------------------------------------

def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Year, month, quarter and weekday of each clean line's order date."""
    return enrich.calendar_features(_clean(spark, folder))


def delivery_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days from order to shipment for each clean line."""
    return enrich.delivery_days(_clean(spark, folder))


def profit_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Margin and per-unit ratios for each clean line, NULL at a zero divisor."""
    return enrich.profit_ratios(_clean(spark, folder))


def segment_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue band, discount band and loss flag for each clean line."""
    return enrich.segment_bands(_clean(spark, folder))


# -- quartiles, fences, clipping ------------------------------------------

def exact_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact Q1 and Q3 of Sales, Profit and Quantity over the clean lines."""
    return outliers.quartile_frame(spark, outliers.exact_quantiles(_clean_staged(spark, folder, RETAIL.clipped), RETAIL.clipped))


def approx_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch Q1 and Q3 of Sales, Profit and Quantity within 1% rank error."""
    return outliers.quartile_frame(spark, outliers.approx_quartiles(_clean(spark, folder), RETAIL.clipped))


def iqr_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Clipping fences from the sketch quartiles."""
    return outliers.fence_frame(spark, outliers.iqr_fences(_clean(spark, folder)))


def exact_iqr_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Clipping fences from the exact quartiles."""
    return outliers.fence_frame(spark, _fences(spark, folder))


def winsorize(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines with Sales, Profit and Quantity clipped to the sketch fences."""
    clean = _clean_staged(spark, folder)
    return outliers.winsorize(clean, outliers.iqr_fences(clean))


def clip_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per clipped column, the sketch fences and how many values lie beyond them."""
    clean = _clean_staged(spark, folder, RETAIL.clipped)
    return outliers.clip_report(clean, outliers.iqr_fences(clean))


def exact_clip_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per clipped column, the exact fences and how many values lie beyond them."""
    clean = _clean_staged(spark, folder, RETAIL.clipped)
    return outliers.clip_report(clean, outliers.iqr_fences(clean, exact=True))


def iqr_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines whose clipped columns all lie within the sketch fences."""
    clean = _clean_staged(spark, folder)
    return outliers.iqr_filter(clean, outliers.iqr_fences(clean))


def sales_quartiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch quartiles and median of line Sales per category."""
    return outliers.quartiles_by_group(_clean(spark, folder), "Category", "Sales")


# -- the enriched table and its reports -----------------------------------

def clean_and_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched table, clipped with sketch fences as the clean-up job does."""
    clean = _clean_staged(spark, folder)
    return enrich_clean(clean, outliers.iqr_fences(clean))


def clean_and_enrich_exact(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched table, clipped with exact fences (repeatable)."""
    return _exact_enriched(spark, folder)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The clean-up's quality report over the enriched table, as rows."""
    return reports.quality_report(clean_and_enrich(spark, folder))


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, stddev, min and max of the core measures."""
    return reports.numeric_summary(_measures(spark, folder))


def revenue_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched lines per revenue band."""
    return reports.value_counts(_measures(spark, folder), "Revenue_Band")


def discount_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched lines per discount band."""
    return reports.value_counts(_unclipped(spark, folder), "Discount_Band")


def loss_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched lines per loss flag."""
    return reports.value_counts(_measures(spark, folder), "Is_Loss")


def year_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched lines per order year."""
    return reports.value_counts(_unclipped(spark, folder), "Order_Year")


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched lines per category, NULL a group of its own."""
    return reports.value_counts(_unclipped(spark, folder), "Category")


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of the derived columns that can be NULL."""
    return reports.null_counts(_measures(spark, folder))


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Columns, types and row count of the enriched table."""
    return reports.table_shape(_unclipped(spark, folder))


# -- dashboards -----------------------------------------------------------

def monthly_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, orders, sales, profit and margin per order month."""
    return dashboards.monthly_sales_trend(_measures(spark, folder, "Order_ID"))


def category_profitability(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, profit, loss lines and margin per category and sub-category."""
    return dashboards.category_profitability(_measures(spark, folder, "Category", "Sub_Category"))


def region_state_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, customers, sales and profit per region and state."""
    return dashboards.region_state_sales(_measures(spark, folder, "Region", "State", "Customer_ID"))


def segment_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, orders, customers, sales, profit and mean discount per segment."""
    return dashboards.segment_sales(_measures(spark, folder, "Segment", "Order_ID", "Customer_ID"))


def top_products_by_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-selling products per category, ties kept."""
    return dashboards.top_products_by_sales(_measures(spark, folder, "Category", "Product_ID"))


def top_customers_by_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty customers with the largest sales, ties kept."""
    return dashboards.top_customers_by_sales(_measures(spark, folder, "Customer_ID", "Order_ID"))


def ship_mode_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and delivery days per ship mode."""
    return dashboards.ship_mode_delivery(_unclipped(spark, folder))


def discount_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, losses, sales and mean margin per discount and revenue band."""
    return dashboards.discount_impact(_measures(spark, folder))


def loss_making_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose total clipped profit is negative."""
    return dashboards.loss_making_products(_measures(spark, folder, "Product_ID"))


def quarterly_yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per quarter with growth against the same quarter a year earlier."""
    return dashboards.quarterly_yoy_growth(_measures(spark, folder))


def weekday_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, lines and sales per weekday."""
    return dashboards.weekday_order_counts(_measures(spark, folder, "Order_ID"))


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, lines, first and last order, sales and profit per customer."""
    return dashboards.customer_order_summary(_measures(spark, folder, "Customer_ID", "Order_ID"))


def customer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How recently, how often and for how much each customer buys, scored from 1 to 5."""
    return customers.value_scores(stage(customer_order_summary(spark, folder), "customers"))


def order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines that wait for shipment at the end of each day, and the oldest of them."""
    return backlog.order_backlog(_clean(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products in the same order, and how much more often than chance."""
    return customers.products_bought_together(_clean(spark, folder))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """The share of each month's new customers that order again in later months."""
    return customers.customer_retention(_clean(spark, folder))


def customers_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """About how many customers ordered in each span of months, from the daily summaries that uploads add to."""
    base = scratch_path(spark, "daily_customers")
    start_daily_customers(raw_stream(spark, _stream_path(folder, RAW)), f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return customer_counts.customers_per_period(read_daily_customers(spark, f"{base}/table"))


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, orders and customers for every mix of period, place and product level, totals included."""
    return dashboards.dashboard_cube(_measures(spark, folder, "Order_ID", "Customer_ID", "Region", "State", "Category", "Sub_Category"))


def month_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each order month had arrived by the end of each later month."""
    return completeness.month_completeness(_raw(spark, folder))


def public_sales_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched table as it may be published, in a folder of its own.

    The secret behind the customers' names comes from ``PUBLIC_SECRET``; without it, each call draws a new one.
    """
    secret = spark.conf.get(PUBLIC_SECRET, None) or secrets.token_hex(32)
    return stage(publishing.public_sales_dataset(_exact_enriched(spark, folder), secret), "public_sales")


def refresh_impact(spark: SparkSession, folder: str) -> DataFrame:
    """How the waiting uploads would change each month's figures; nothing published changes."""
    old = stage(_distinct(spark, folder), "distinct_rows")
    waiting = landed_src.csv_scan_folder(read_table(spark, folder, LANDED)).select(*RETAIL.columns)
    both = cleaning.distinct_with_copies(old.select(*RETAIL.columns).unionByName(waiting))
    tables = []
    for distinct in (old, both):
        clean = stage(cleaning.clean_distinct(distinct), "clean_rows")
        tables.append(enrich_clean(clean, outliers.iqr_fences(clean, exact=True)))
    return dashboards.refresh_impact(*tables)


# -- labels and versions of order lines -------------------------------------

def standardize_labels(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every spelling of a label with its standard; the enriched table is written to ``output`` with the standards."""
    table = _exact(spark, folder)
    standards = stage(labels.label_standards(table.clean), "label_standards")
    labels.with_standard_labels(table.enriched, standards).write.parquet(output or scratch_path(spark, "standard_enriched"))
    return standards


def fill_missing_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines with missing labels filled from lines of the same product, customer or state."""
    return labels.fill_missing_labels(_clean_staged(spark, folder))


def current_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The newest valid version of every order line, from the table that each upload updates."""
    base = scratch_path(spark, "current_lines")
    start_current_lines(raw_stream(spark, _stream_path(folder, RAW)), f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return read_current_lines(spark, f"{base}/table")


def repair_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines won back from quarantine; the repaired cells and the rows that stay bad are kept beside them."""
    repairs = repair.repair_bad_rows(quarantine_bad_rows(spark, folder))
    stage(repairs.cells, "repaired_cells")
    stage(repairs.remaining, "still_quarantined")
    return stage(repairs.lines, "repaired_lines")


# -- writing the output ---------------------------------------------------

def write_processed_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the enriched table as one headed CSV file, then read that file back."""
    enriched = _exact_enriched(spark, folder)
    path = scratch_path(spark, "processed_csv")
    csv_sink.write_csv(enriched, path, single_file=True)
    return csv_sink.read_csv(spark, path, enriched.schema)


def retail_etl_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job over the landing folder; returns the enriched rows it wrote."""
    result = run_retail_etl(read_table(spark, folder, LANDED), scratch_path(spark, "processed"))
    return result.enriched


def etl_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Everything one run of the job reports about its uploads, read back from where it was kept."""
    base = scratch_path(spark, "processed")
    run_retail_etl(read_table(spark, folder, LANDED), f"{base}/orders", report_path=f"{base}/report")
    return spark.read.parquet(f"{base}/report")


# -- the landing folder ---------------------------------------------------

def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every data record of every landed upload, as its list of fields."""
    return landed_src.csv_scan(read_table(spark, folder, LANDED))


def csv_scan_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed upload as one table of the export columns, bound by header name."""
    return landed_src.csv_scan_folder(read_table(spark, folder, LANDED))


def file_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each upload's normalised header and whether it is the standard layout."""
    return landed_src.header_check(read_table(spark, folder, LANDED))


def file_schema_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Each upload's missing and colliding header names, and a verdict."""
    return landed_src.schema_validation(read_table(spark, folder, LANDED))


def reupload_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads that repeat an earlier upload byte for byte."""
    return uploads.reupload_detection(read_table(spark, folder, LANDED))


def upload_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed upload's key, client name, times, size and record count."""
    return uploads.upload_manifest(read_table(spark, folder, LANDED))


def upload_drift_check(spark: SparkSession, folder: str) -> DataFrame:
    """How far the numbers of each landed upload stray from the clean rows known so far."""
    landed = read_table(spark, folder, LANDED)
    return upload_drift.upload_drift_check(landed, landed_src.csv_scan_folder(landed), _clean(spark, folder))


# -- runs and requests ----------------------------------------------------


def revenue_bands_of_valid_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many valid order lines fall in each revenue band, sorted by band."""
    return revenue_band_counts(spark, folder).orderBy("Revenue_Band")


# -- streams over the landing folder --------------------------------------
#
# Each runs its stream with an available-now trigger over the landed-file
# listing, then reads back what the sink committed.

def _stream_path(folder: str, name: str) -> str:
    """The table ``name`` as a wildcard, which streams read whether it is one file or a folder of files."""
    return f"{folder.rstrip('/')}/{name}[.]parquet"


def _landed_stream(spark: SparkSession, folder: str) -> DataFrame:
    return landed_stream_from_table(spark, _stream_path(folder, LANDED))


def ingest_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table after streaming every landed upload into it once."""
    base = scratch_path(spark, "ingest")
    start_ingest(_landed_stream(spark, folder), f"{base}/raw", f"{base}/checkpoint").awaitTermination()
    return read_ingested(spark, f"{base}/raw")


def refresh_on_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """The processed output after refreshing it on the arrival of every upload."""
    base = scratch_path(spark, "refresh")
    distinct = stage(_distinct(spark, folder), "distinct_rows")
    history = (distinct.select(*RETAIL.columns), stage(cleaning.clean_distinct(distinct), "clean_rows"))
    start_refresh(_landed_stream(spark, folder), f"{base}/raw", f"{base}/processed", f"{base}/checkpoint",
                  history_tables=history).awaitTermination()
    return csv_sink.read_csv(spark, f"{base}/processed", ENRICHED_DDL)


def file_validation_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed upload, how many records each row rule would drop."""
    base = scratch_path(spark, "file_validation")
    start_file_validation(_landed_stream(spark, folder), f"{base}/counts", f"{base}/checkpoint").awaitTermination()
    return read_file_validation(spark, f"{base}/counts")


def streaming_clean_and_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving uploads cleaned and enriched one row at a time, clipped with the raw table's fences."""
    fences = _fences(spark, folder)
    base = scratch_path(spark, "incremental")
    start_incremental(_landed_stream(spark, folder), fences, f"{base}/enriched",
                      f"{base}/checkpoint").awaitTermination()
    return spark.read.schema(ENRICHED_DDL).parquet(f"{base}/enriched")
