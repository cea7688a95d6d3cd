"""Tables that each new upload updates: current order lines, and customers per order day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordersmith.operators.current_lines import current_order_lines, current_schema, merge_current_lines
from ordersmith.operators.customer_counts import DAILY_SCHEMA, daily_customers
from ordersmith.plans.enrich_job import prepare_raw
from ordersmith.streaming.ingest import ANY_AGE
from ordersmith.streaming.versions import read_latest, write_next


def raw_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the raw order lines kept as Parquet under ``path``; a single file has to be named by a wildcard."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start_current_lines(raw: DataFrame, table_path: str, checkpoint_path: str, trigger: dict | None = None) -> StreamingQuery:
    """Merge each arriving batch of raw order lines into the table of current lines, by Row_ID."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        lines = prepare_raw(batch)
        write_next(batch.sparkSession, table_path, current_schema(), batch_id,
                   lambda kept: merge_current_lines(kept, lines) if kept else current_order_lines(lines))

    return raw.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_path) \
        .trigger(**(trigger or {"availableNow": True})).start()


def read_current_lines(spark: SparkSession, table_path: str) -> DataFrame:
    """The table of current lines as the last batch left it; no rows before the first."""
    latest = read_latest(spark, table_path, current_schema())
    return latest if latest else spark.createDataFrame([], current_schema())


def start_daily_customers(raw: DataFrame, table_path: str, checkpoint_path: str, trigger: dict | None = None) -> StreamingQuery:
    """Add the customers of each arriving batch to the daily summaries; earlier lines aren't read again.

    A batch has a folder of its own, which it replaces if it runs again.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        daily_customers(prepare_raw(batch)).write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/batch={batch_id}")

    return raw.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_path) \
        .trigger(**(trigger or {"availableNow": True})).start()


def read_daily_customers(spark: SparkSession, table_path: str) -> DataFrame:
    """The daily summaries of all batches: several rows per day where several batches had orders of it."""
    return spark.read.schema(DAILY_SCHEMA).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(table_path)
