"""Ingest landed uploads into the raw order-line table as they arrive.

A file stream lists the landing folder, and its checkpoint records which files
each micro-batch took, so after a restart no file is skipped or read twice.
The Parquet file sink commits each batch atomically through its own log, so
the raw table holds every data record of every file exactly once.  A byte
copy under a new key is a new file and is appended again: dedup is the
clean-up's job, over the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ordersmith.sources.landed import LANDED_SCHEMA, bind_by_header, object_key, parse_records
from ordersmith.spec import RETAIL, RetailSpec


# A file stream ignores files much older than the newest one; uploads may carry any date.
ANY_AGE = "36500d"

# The fixed layout of Spark's binaryFile source.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def raw_schema(spec: RetailSpec = RETAIL) -> T.StructType:
    """The raw table's layout: every export column and the source file, as strings."""
    return T.StructType([T.StructField(c, T.StringType()) for c in (*spec.columns, spec.source_column)])


def landed_stream_from_folder(spark: SparkSession, folder: str, glob: str = "*.csv",
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the files landing in ``folder``, one row per file."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", glob).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select(
        "path", F.col("modificationTime").alias("modification_time"), "length", "content")


def landed_stream_from_table(spark: SparkSession, folder: str, glob: str = "*.parquet",
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of file listings kept as Parquet (path, modification_time, length, content)."""
    reader = spark.readStream.schema(LANDED_SCHEMA).option("pathGlobFilter", glob).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def ingested_rows(landed: DataFrame, spec: RetailSpec = RETAIL, encoding: str = "ISO-8859-1") -> DataFrame:
    """The raw-table rows of some landed files: export columns bound by name, plus the key."""
    bound = bind_by_header(parse_records(landed, encoding), spec.columns)
    return bound.select(*spec.columns, object_key("path").alias(spec.source_column))


def read_ingested(spark: SparkSession, path: str, spec: RetailSpec = RETAIL) -> DataFrame:
    """The committed rows of a raw table written by :func:`start_ingest`."""
    return spark.read.schema(raw_schema(spec)).parquet(path)


def start_ingest(landed_stream: DataFrame, raw_table_path: str, checkpoint_path: str,
                 spec: RetailSpec = RETAIL, encoding: str = "ISO-8859-1",
                 trigger: dict | None = None) -> StreamingQuery:
    """Append each newly landed file's records to the raw table, exactly once.

    ``trigger`` defaults to ``{"availableNow": True}``: take what has landed,
    then stop; schedule it per upload, or pass ``{"processingTime": "1 minute"}``
    to keep it running.
    """
    return (
        ingested_rows(landed_stream, spec, encoding).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path).outputMode("append")
        .trigger(**(trigger or {"availableNow": True})).start(raw_table_path)
    )
