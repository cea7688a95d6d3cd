"""Keep the current state of every clean-up run as an upserted table.

Each micro-batch of status snapshots is merged into the latest version of the
table and written as the next version, ``version=<batch id>``.  Merging is a
per-run maximum (latest observation, most advanced state on a tie), so it is
associative and idempotent: re-running a batch after a failure, or merging
snapshots in any grouping, gives the same table as one pass over all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ordersmith.operators.runs import LATEST_COLUMNS, merge_run_states, run_latest_state
from ordersmith.streaming.ingest import ANY_AGE
from ordersmith.streaming.versions import read_latest, write_next

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("state", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("execution_seconds", T.LongType()),
])


def read_run_states(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The latest version of the run-state table, or None if there is none."""
    latest = read_latest(spark, table_path, SNAPSHOT_SCHEMA)
    return latest.select(*LATEST_COLUMNS) if latest else None


def upsert_run_states(snapshots: DataFrame, table_path: str, version: int) -> None:
    """Merge ``snapshots`` into the table and write the result as ``version``."""
    write_next(snapshots.sparkSession, table_path, SNAPSHOT_SCHEMA, version,
               lambda current: merge_run_states(current, snapshots) if current else run_latest_state(snapshots))


def start_run_state_upserts(snapshot_stream: DataFrame, table_path: str, checkpoint_path: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Upsert each arriving batch of status snapshots into the run-state table."""
    return (
        snapshot_stream.writeStream
        .foreachBatch(lambda batch, batch_id: upsert_run_states(batch, table_path, batch_id))
        .option("checkpointLocation", checkpoint_path)
        .trigger(**(trigger or {"availableNow": True})).start()
    )


def snapshot_stream_from_table(spark: SparkSession, folder: str, glob: str = "*.parquet",
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of status snapshots kept as Parquet files."""
    reader = spark.readStream.schema(SNAPSHOT_SCHEMA).option("pathGlobFilter", glob).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
