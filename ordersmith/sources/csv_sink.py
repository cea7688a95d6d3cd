"""Write the processed table as headed CSV and read it back with its types.

Quotes are doubled inside quoted fields, edge spaces are kept (Spark's CSV
writer trims them unless told not to), NULL is written as an empty field and
dates as ``yyyy-MM-dd``.

A single large file is no single task's work.  On disks that every executor
mounts, the tasks write their own parts, and each part is then copied to its
place in the one file, in pieces.  Other file systems cannot write into the
middle of a file, so there one task writes it all; leave ``single_file`` off
for large outputs on them.  Reading splits a file too, though values may hold
line breaks: an odd number of quotes marks the lines where such a value begins
or ends.
"""

from __future__ import annotations

import os
import shutil
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T

from ordersmith.session import local_path, scratch_path

CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

#: Most bytes that one task copies into the single file.
PIECE = 64 << 20


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Replace whatever ``path`` holds with ``df`` as headed CSV."""
    spark = df.sparkSession
    parts = scratch_path(spark, "csv_parts")
    if single_file and local_path(spark, path) and local_path(spark, parts):
        df.write.options(**CSV_OPTIONS, header="false", compression="none").csv(parts)
        _join_parts(spark, local_path(spark, parts), path, df.schema)
    else:
        out = df.repartition(1) if single_file else df
        out.write.mode("overwrite").options(**CSV_OPTIONS, header="true").csv(path)


def _join_parts(spark: SparkSession, parts: str, path: str, schema: T.StructType) -> None:
    """Replace ``path`` with one file of the header and all ``parts``, and remove the parts."""
    # The header alone replaces the old output; it counts as finished only once the rows are in.
    (spark.createDataFrame([], schema).coalesce(1).write.mode("overwrite")
     .options(**CSV_OPTIONS, header="true", compression="none")
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").csv(path))
    folder = local_path(spark, path)
    [name] = [name for name in os.listdir(folder) if name.endswith(".csv")]
    target, joined = os.path.join(folder, name), os.path.join(folder, f"_joined-{uuid.uuid4().hex}")
    shutil.copyfile(target, joined)
    end, pieces = os.path.getsize(joined), []
    for part in sorted(name for name in os.listdir(parts) if name.endswith(".csv")):
        source = os.path.join(parts, part)
        size = os.path.getsize(source)
        pieces += [(source, start, min(PIECE, size - start), joined, end + start) for start in range(0, size, PIECE)]
        end += size
    if pieces:
        spark.sparkContext.parallelize(pieces, len(pieces)).foreach(_copy_piece)
    if os.path.getsize(joined) != end:
        raise OSError(f"{joined} is incomplete: executors must mount the folder of a single file")
    checksum = os.path.join(folder, f".{name}.crc")  # of the header alone
    if os.path.exists(checksum):
        os.remove(checksum)
    os.replace(joined, target)
    with open(os.path.join(folder, "_SUCCESS"), "wb"):
        pass
    shutil.rmtree(parts)


def _copy_piece(piece: tuple[str, int, int, str, int]) -> None:
    """Copy some bytes of one file to a place in another; doing it again changes nothing."""
    source, start, left, target, place = piece
    with open(source, "rb") as read, open(target, "r+b") as write:
        read.seek(start)
        write.seek(place)
        while left:
            data = read.read(min(left, 1 << 20))
            if not data:
                raise OSError(f"{source} ended early")
            write.write(data)
            left -= len(data)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read CSV written by :func:`write_csv`, typed by ``schema``."""
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    options = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}
    return _records(spark, path).select(F.from_csv("value", schema.toDDL(), options).alias("row")).select("row.*")


def _records(spark: SparkSession, path: str) -> DataFrame:
    """The text of every record below the headers, however many lines it takes.

    Spark reads files in blocks.  A record that crosses into another block is put
    together from its lines on both sides; all others are whole within their block.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        (F.length(F.regexp_replace("value", '[^"]+', "")) % 2 == 1).alias("odd"),
    )
    before = Window.partitionBy("file").orderBy("block")
    blocks = lines.groupBy("file", "block").agg(
        F.min("line").alias("first_line"),
        F.count_if("odd").alias("odd_lines"),
        F.min(F.when(F.col("odd"), F.col("line"))).alias("first_odd"),
        F.max(F.when(F.col("odd"), F.col("line"))).alias("last_odd"),
    ).withColumn("ends_open", F.sum("odd_lines").over(before) % 2 == 1).withColumn(
        "starts_open", F.lag("ends_open", 1, False).over(before)
    ).withColumn("first_of_file", F.row_number().over(before) == 1)
    placed = lines.join(F.broadcast(blocks), ["file", "block"])
    line, first_odd, last_odd = F.col("line"), F.col("first_odd"), F.col("last_odd")
    crossing = (
        (F.col("starts_open") & (first_odd.isNull() | (line <= first_odd)))
        | (F.col("ends_open") & (last_odd.isNull() | (line >= last_odd)))
    )
    header = F.col("first_of_file") & (line == F.col("first_line"))
    whole = placed.where(~crossing & ~header).select("value", "odd").mapInArrow(_join_lines, "value string")
    begins = F.col("odd") & F.col("ends_open") & (line == last_odd)
    crossed = (
        placed.where(crossing & ~header)
        .withColumn("record", F.count_if(begins).over(before.orderBy("block", "line")))
        .groupBy("file", "record")
        .agg(F.array_sort(F.collect_list(F.struct("block", "line", "value"))).alias("lines"))
        .select(F.array_join("lines.value", "\n").alias("value"))
    )
    return whole.unionAll(crossed).where(F.col("value") != "")


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the lines from one with an odd number of quotes to the next such line."""
    started: list[str] = []
    for batch in batches:
        values, odd = batch.columns
        if not started and not odd.true_count:
            yield pa.record_batch([values], ["value"])
            continue
        records = []
        for value, is_odd in zip(values.to_pylist(), odd.to_pylist()):
            if started:
                started.append(value)
                if is_odd:
                    records.append("\n".join(started))
                    started = []
            elif is_odd:
                started = [value]
            else:
                records.append(value)
        yield pa.record_batch([pa.array(records, values.type)], ["value"])
    if started:
        raise ValueError("a quoted value does not end")
