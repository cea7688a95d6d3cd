"""Per-file verdicts on uploads as they land: how many records each rule would drop.

Every file arrives whole in exactly one micro-batch, so a per-batch
aggregation by file is already final and the stream keeps no state.  Each
batch writes its counts to its own ``batch=<id>`` folder with overwrite, so a
re-run batch replaces rather than repeats its files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordersmith.operators.profiling import rule_flags, with_rule_helpers
from ordersmith.sources.landed import bind_fields, parse_records
from ordersmith.spec import RETAIL, RetailSpec

VERDICTS = ("missing_numbers", "bad_numbers", "bad_dates", "ship_before_order", "valid")
VALIDATION_SCHEMA = ("path string, records bigint, missing_numbers bigint, bad_numbers bigint, "
                     "bad_dates bigint, ship_before_order bigint, valid bigint")


def file_validation_counts(landed: DataFrame, spec: RetailSpec = RETAIL, encoding: str = "ISO-8859-1") -> DataFrame:
    """Per file: records and how many fall to each row rule (no duplicate check)."""
    bound = with_rule_helpers(bind_fields(parse_records(landed, encoding), spec.columns), spec)
    flags = rule_flags(spec)
    is_record = F.col("record_no") > 0
    any_flag = F.lit(False)
    for f in flags.values():
        any_flag = any_flag | f
    return bound.groupBy("path").agg(
        F.count_if(is_record).alias("records"),
        F.count_if(is_record & flags["missing_number"]).alias("missing_numbers"),
        F.count_if(is_record & flags["bad_number"]).alias("bad_numbers"),
        F.count_if(is_record & flags["bad_date"]).alias("bad_dates"),
        F.count_if(is_record & flags["ship_before_order"]).alias("ship_before_order"),
        F.count_if(is_record & ~any_flag).alias("valid"),
    )


def start_file_validation(landed_stream: DataFrame, output_path: str, checkpoint_path: str,
                          spec: RetailSpec = RETAIL, encoding: str = "ISO-8859-1",
                          trigger: dict | None = None) -> StreamingQuery:
    """Count each landed file's verdicts once, across restarts."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        file_validation_counts(batch, spec, encoding).write.mode("overwrite").parquet(
            f"{output_path.rstrip('/')}/batch={batch_id}")

    return (
        landed_stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**(trigger or {"availableNow": True})).start()
    )


def read_file_validation(spark: SparkSession, output_path: str) -> DataFrame:
    return (
        spark.read.schema(VALIDATION_SCHEMA).option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet").parquet(output_path)
    )
