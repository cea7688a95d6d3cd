"""Rebuild the processed output whenever uploads arrive.

Dedup and the clipping fences cover the whole history, so every arrival can
change every output row: the output is rewritten after each arrival batch.
What need not be redone is the dedup.  Clean rows are a per-row function of
distinct rows, so the job keeps two append-only state tables, one folder per
batch: the distinct raw rows seen so far and their clean rows.  A batch

1. appends its raw rows to the raw table (``ingest_batch=<id>``);
2. finds which of its distinct rows are already known, by a semi-join that
   scans the known distinct rows against the batch's own rows, which Spark
   broadcasts if they are small enough;
3. appends only the new distinct rows and their clean rows as ``batch=<id>``;
4. fits the fences over all clean rows and rewrites the output CSV.

Every write replaces only the folder of its
own batch and every read takes only older batches, so a batch re-run after a
failure gives the same state, and the stream checkpoint fixes which files each
batch holds: the output equals one batch run over all files, however they
arrive.  The state lives under the checkpoint by default and belongs to it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordersmith.operators import cleaning, outliers
from ordersmith.plans.enrich_job import enrich_clean, prepare_raw
from ordersmith.session import finished_write, is_missing, stage
from ordersmith.sources import csv_sink
from ordersmith.spec import RETAIL, RetailSpec
from ordersmith.streaming.ingest import ingested_rows

def _same_row(left: str, right: str, columns: tuple[str, ...]):
    """Null-safe equality of every export column: the dedup's notion of equal rows."""
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns])


def _batches(spark: SparkSession, path: str, upto: int, base: DataFrame | None) -> DataFrame | None:
    """``base`` together with the state folders of batches up to ``upto`` (inclusive)."""
    try:
        df = spark.read.parquet(path).where(F.col("batch") <= upto).drop("batch")
    except AnalysisException as error:
        if not is_missing(error):
            raise
        df = None
    if base is None:
        return df
    return base if df is None else base.unionByName(df.select(*base.columns))


def new_distinct_rows(new: DataFrame, known: DataFrame | None, spec: RetailSpec = RETAIL) -> DataFrame:
    """Distinct rows of ``new`` (export columns) that ``known`` does not hold yet.

    The batch's own rows are written once, so Spark knows their size when it
    chooses how to join them with the known ones.
    """
    cols = spec.columns
    fresh = new.select(*cols).distinct()
    if known is None:
        return fresh
    fresh = stage(fresh, "new_rows")
    seen = known.alias("k").join(fresh.alias("f"), _same_row("k", "f", cols), "left_semi")
    return fresh.alias("f").join(seen.alias("s"), _same_row("f", "s", cols), "left_anti")


def start_refresh(landed_stream: DataFrame, raw_table_path: str, output_path: str, checkpoint_path: str,
                  history: DataFrame | None = None, spec: RetailSpec = RETAIL, exact: bool = False,
                  encoding: str = "ISO-8859-1", single_file: bool = True,
                  trigger: dict | None = None, state_path: str | None = None,
                  history_tables: tuple[DataFrame, DataFrame] | None = None) -> StreamingQuery:
    """Ingest each arrival batch once, then refresh and overwrite the output CSV.

    ``history`` holds raw rows that were loaded before the stream started
    (the raw table's layout); it is combined with every ingested row.  Its
    distinct and clean rows are written once into the state as batch -1.
    Callers that already keep them (immutable) pass ``history_tables`` =
    (distinct rows, clean rows) instead, and nothing is copied.
    """
    state = (state_path or f"{checkpoint_path.rstrip('/')}/state").rstrip("/")
    distinct_path, clean_path = f"{state}/distinct", f"{state}/clean"
    base_distinct, base_clean = history_tables if history_tables else (None, None)
    if base_distinct is not None:
        base_distinct = base_distinct.select(*spec.columns)

    def seed(spark: SparkSession) -> None:
        # The history's distinct and clean rows, as batch -1; distinct is
        # written last, so its presence means the seed is whole.
        if history is None or finished_write(spark, f"{distinct_path}/batch=-1"):
            return
        distinct = cleaning.distinct_with_copies(prepare_raw(history, spec), spec)
        cleaning.clean_distinct(distinct, spec).write.mode("overwrite").parquet(f"{clean_path}/batch=-1")
        distinct.select(*spec.columns).write.mode("overwrite").parquet(f"{distinct_path}/batch=-1")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seed(spark)
        raw_batch = f"{raw_table_path.rstrip('/')}/ingest_batch={batch_id}"
        ingested_rows(batch, spec, encoding).write.mode("overwrite").parquet(raw_batch)
        known = _batches(spark, distinct_path, batch_id - 1, base_distinct)
        new = new_distinct_rows(spark.read.parquet(raw_batch), known, spec)
        new.write.mode("overwrite").parquet(f"{distinct_path}/batch={batch_id}")
        added = spark.read.parquet(f"{distinct_path}/batch={batch_id}").withColumn(cleaning.COPIES, F.lit(1))
        cleaning.clean_distinct(added, spec).write.mode("overwrite").parquet(f"{clean_path}/batch={batch_id}")
        clean = _batches(spark, clean_path, batch_id, base_clean)
        fences = outliers.iqr_fences(clean, spec.clipped, spec.fence_factor, exact, spec.quantile_rel_error)
        csv_sink.write_csv(enrich_clean(clean, fences, spec), output_path, single_file=single_file)

    return (
        landed_stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**(trigger or {"availableNow": True})).start()
    )
