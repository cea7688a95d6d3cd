"""Read uploaded CSV exports from the landing folder.

A landing folder is listed as one row per file -- ``path``,
``modification_time``, ``length``, ``content`` -- which is exactly what
Spark's ``binaryFile`` source gives.  Parsing happens in Spark tasks, one file
at a time, so files are read in parallel across the cluster and no file passes
through the Spark driver.  Each file keeps its own header, which lets columns be
bound by name even when export tools order them differently.

The only Python in the hot path is the standard library's CSV reader, run by
``mapInArrow`` on Arrow batches.  Each file's header is normalised once, by
that reader, and every record carries the normalised header, so binding a
field to its column is one ``array_position`` per record.  Cap the bytes per Arrow batch with
``spark.sql.execution.arrow.maxBytesPerBatch`` when files are large.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark import cloudpickle

from ordersmith.functions import csv_text, names
from ordersmith.spec import RETAIL, RetailSpec

LANDED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

# One row per CSV record of a file: record 0 is the header (fields = the raw
# header names).  header holds the file's normalised header names on every
# record; landed_us is the file's modification time in microseconds.
RECORD_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("landed_us", T.LongType()),
    T.StructField("record_no", T.IntegerType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
    T.StructField("header", T.ArrayType(T.StringType())),
])

# The record and name rules run inside the parsing tasks; ship them by value so
# executors need no copy of this package.
cloudpickle.register_pickle_by_value(names)
cloudpickle.register_pickle_by_value(csv_text)

LANDING_PREFIX = "landing/"
#: Uploads above this size are streamed by Spark's CSV reader instead of being held whole.
WHOLE_BYTES = 256 << 20
#: Lines a header may be spread over by line breaks in quoted names.
HEADER_LINES = 100
_CHUNK_ROWS = 4096


def read_landing_folder(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """List a landing folder as (path, modification_time, length, content)."""
    return (
        spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
        .select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
    )


def parse_records(landed: DataFrame, encoding: str = "ISO-8859-1", drop_repeats: bool = False) -> DataFrame:
    """Split each file into CSV records: (path, landed_at, record_no, fields, header).

    ``header`` is the file's header normalised by
    :func:`ordersmith.functions.names.normalize_name` (an empty name for a
    blank one), repeated on every record.

    ``drop_repeats`` is for consumers that deduplicate anyway: a data record
    equal (same header, same fields) to one already in the same output chunk
    of a few thousand records is left out, so a row repeated across much of
    the input reaches the later dedup shuffle at most once per chunk.  Memory
    stays bounded by the chunk.

    Content is decoded one character per byte by default, as the exports are
    Latin-1; UTF-8 text then shows as mojibake and a byte-order mark as
    ``ï»¿``.  Fields in double quotes may hold commas, line breaks and doubled
    quotes; an empty field is NULL.  Record 0 is the header and is always
    present, so header-only files still appear.  A blank line holds no record.
    """
    chunk_rows = _CHUNK_ROWS

    def split_files(batches: Iterator) -> Iterator:
        import pyarrow as pa

        types = [pa.string(), pa.int64(), pa.int32(), pa.list_(pa.string()), pa.list_(pa.string())]
        schema = pa.schema(list(zip(["path", "landed_us", "record_no", "fields", "header"], types)))

        def flush(buf):
            cols = list(zip(*buf))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cols, types)], schema=schema)

        for batch in batches:
            seen = set()
            paths = batch.column("path").to_pylist()
            landed = batch.column("modification_time").cast(pa.int64()).to_pylist()
            contents = batch.column("content")
            buf = []
            for i, path in enumerate(paths):
                at = landed[i]
                header = None
                n = 0
                for rec in csv_text.csv_records(contents[i].as_py(), encoding):
                    if header is None:
                        header = [names.normalize_name(v) for v in rec]
                        buf.append((path, at, 0, [v if v != "" else None for v in rec], header))
                        continue
                    n += 1
                    if drop_repeats:
                        key = (tuple(header), tuple(rec))
                        if key in seen:
                            continue
                        seen.add(key)
                    buf.append((path, at, n, [v if v != "" else None for v in rec], header))
                    if len(buf) >= chunk_rows:
                        yield flush(buf)
                        buf = []
                        seen = set()
                if header is None:
                    buf.append((path, at, 0, [], []))
            if buf:
                yield flush(buf)

    parsed = landed.select("path", "modification_time", "content").mapInArrow(split_files, RECORD_SCHEMA)
    return parsed.select(
        "path", F.timestamp_micros("landed_us").alias("landed_at"), "record_no", "fields", "header"
    )


def read_records(spark: SparkSession, folder: str, glob: str = "*.csv", encoding: str = "ISO-8859-1",
                 whole_bytes: int = WHOLE_BYTES) -> DataFrame:
    """The records of all uploads in a landing folder, of any size, as :func:`parse_records` gives them.

    An upload above ``whole_bytes``, or above Spark's own limit for binary files, is
    never held in memory: one task streams it through Spark's CSV reader.  Each such
    upload has a plan of its own, so they should be few.  That reader turns a carriage
    return and line feed inside a quoted value into a line feed.
    """
    limit = min(whole_bytes, int(spark.conf.get("spark.sql.sources.binaryFile.maxLength")))
    uploads = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    small = uploads.filter(F.col("length") <= limit).select("path", F.col("modificationTime").alias("modification_time"), "content")
    records = parse_records(small, encoding)
    large = uploads.filter(F.col("length") > limit).select("path", F.unix_micros("modificationTime").alias("at"))
    for path, at in sorted(tuple(row) for row in large.collect()):
        records = records.unionByName(_streamed_records(spark, path, at, encoding))
    return records


def _streamed_records(spark: SparkSession, path: str, landed_us: int, encoding: str) -> DataFrame:
    """The records of one upload; as a file with line breaks in its values it is a single task's, which numbers them."""
    plain = re.sub(r"([\\*?{}\[\]])", r"\\\1", path)  # not a pattern
    top = spark.read.text(plain).select(F.col("value").cast("binary")).head(HEADER_LINES)
    header = next(csv_text.csv_records(b"\n".join(bytes(line.value) for line in top), encoding), [])
    columns = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(max(1, len(header)))])
    rows = spark.read.schema(columns).options(multiLine="true", quote='"', escape='"', encoding=encoding).csv(plain)
    return rows.select(
        F.lit(path).alias("path"), F.timestamp_micros(F.lit(landed_us)).alias("landed_at"),
        F.monotonically_increasing_id().cast("int").alias("record_no"),
        F.array(*[F.nullif(F.col(c), F.lit("")) for c in rows.columns]).alias("fields"),
        F.array(*[F.lit(names.normalize_name(v)) for v in header]).cast("array<string>").alias("header"))


def normalize_name_col(name: Column) -> Column:
    """Spark form of :func:`ordersmith.functions.names.normalize_name`."""
    text = F.regexp_replace(name, r"^\s+|\s+$", "")
    text = F.regexp_replace(text, "\ufeff|ï»¿", "")
    text = F.regexp_replace(text, "[^a-zA-Z0-9]+", "_")
    return F.regexp_replace(text, "^_+|_+$", "")


def fit_to_header(fields: Column, header: Column) -> Column:
    """Fields padded with NULL or cut to the header's length."""
    return F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(header), F.lit(0))),
        lambda i: F.try_element_at(fields, i),
    )


def csv_scan(landed: DataFrame, encoding: str = "ISO-8859-1") -> DataFrame:
    """Every data record of every file as (path, record_no, fields)."""
    recs = parse_records(landed, encoding)
    return (
        recs.where(F.col("record_no") > 0)
        .select(
            "path", "record_no",
            F.when(F.size("header") > 0, fit_to_header(F.col("fields"), F.col("header")))
            .otherwise(F.array().cast("array<string>")).alias("fields"),
        )
    )


def bind_fields(records: DataFrame, columns: tuple[str, ...] = RETAIL.columns,
                extra: tuple[str, ...] = ()) -> DataFrame:
    """Bind each record's fields to ``columns`` by normalised header name.

    Names match exactly (case counts); a name missing from a file's header is
    NULL for its rows, and extra columns are dropped.  The output keeps
    ``path``, ``record_no`` and the record columns named in ``extra``; header
    records (record 0) are kept too.
    """
    norm = F.col("header")
    out = [F.col("path"), F.col("record_no"), *[F.col(c) for c in extra]]
    for name in columns:
        pos = F.array_position(norm, name).cast("int")
        out.append(F.when(pos > 0, F.try_element_at(F.col("fields"), pos)).alias(name))
    return records.select(*out)


def bind_by_header(records: DataFrame, columns: tuple[str, ...] = RETAIL.columns,
                   extra: tuple[str, ...] = ()) -> DataFrame:
    """The data records of :func:`bind_fields`, without the header records."""
    return bind_fields(records.where(F.col("record_no") > 0), columns, extra)


def standard_header(spec: RetailSpec = RETAIL) -> Column:
    return F.array(*[F.lit(c) for c in spec.columns])


def csv_scan_folder(landed: DataFrame, spec: RetailSpec = RETAIL, encoding: str = "ISO-8859-1",
                    strict: bool = False) -> DataFrame:
    """All uploads as one table: path, record_no and the export columns as strings.

    With ``strict``, files whose normalised header is not exactly the standard
    layout are rejected (left out) instead of bound by name.
    """
    records = parse_records(landed, encoding)
    if strict:
        records = records.where(F.col("header") == standard_header(spec))
    return bind_by_header(records, spec.columns)


def object_key(path: str | Column = "path") -> Column:
    """The object key of a landed path: the text after the first ``landing/`` folder."""
    col = F.col(path) if isinstance(path, str) else path
    return F.regexp_replace(col, r"^(.*?/)??" + LANDING_PREFIX, "")


def file_headers(landed: DataFrame, encoding: str = "ISO-8859-1") -> DataFrame:
    """One row per file: path, its raw header names and the normalised ones.

    Reading a file stops after its header.
    """

    def first_records(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            heads = [next(csv_text.csv_records(c.as_py(), encoding), []) for c in batch.column("content")]
            text = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays([
                batch.column("path"), pa.array([[v or None for v in head] for head in heads], text),
                pa.array([[names.normalize_name(v) for v in head] for head in heads], text),
            ], ["path", "raw_header", "header"])

    return landed.select("path", "content").mapInArrow(
        first_records, "path string, raw_header array<string>, header array<string>")


def record_counts(landed: DataFrame, encoding: str = "ISO-8859-1") -> DataFrame:
    """One row per file: path and its number of data records; no record leaves the parser."""

    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            found = [max(sum(1 for _ in csv_text.csv_records(c.as_py(), encoding)) - 1, 0) for c in batch.column("content")]
            yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(found, pa.int64())], ["path", "records"])

    return landed.select("path", "content").mapInArrow(count, "path string, records long")


def header_check(landed: DataFrame, spec: RetailSpec = RETAIL, encoding: str = "ISO-8859-1") -> DataFrame:
    """Per file: normalised header and whether it is exactly the standard layout."""
    return file_headers(landed, encoding).select(
        "path", "header", (F.col("header") == standard_header(spec)).alias("matches")
    )


def missing_names(header: Column, spec: RetailSpec = RETAIL) -> Column:
    """Needed names absent from a normalised header, in the spec's order."""
    needed = list(spec.required) + [c for c in spec.report_required if c not in spec.required]
    return F.filter(F.array(*[F.lit(c) for c in needed]), lambda c: ~F.array_contains(header, c))


def colliding_names(header: Column) -> Column:
    """Normalised names that occur twice or more, plus the empty name, sorted."""
    counted = F.transform(
        F.array_distinct(header),
        lambda n: F.struct(n.alias("name"), F.size(F.filter(header, lambda m: m == n)).alias("k")),
    )
    return F.array_sort(
        F.transform(F.filter(counted, lambda s: (s["k"] > 1) | (s["name"] == "")), lambda s: s["name"])
    )


def header_passes(header: Column, spec: RetailSpec = RETAIL) -> Column:
    """True when a normalised header has every needed name and no collisions."""
    return (F.size(missing_names(header, spec)) == 0) & (F.size(colliding_names(header)) == 0)


def schema_validation(landed: DataFrame, spec: RetailSpec = RETAIL, encoding: str = "ISO-8859-1") -> DataFrame:
    """Per file: needed names missing from its header, colliding names, and a verdict."""
    heads = file_headers(landed, encoding)
    h = F.col("header")
    return heads.select(
        "path",
        missing_names(h, spec).alias("missing"),
        colliding_names(h).alias("collisions"),
        header_passes(h, spec).alias("passes"),
    )


def validated_records(records: DataFrame, spec: RetailSpec = RETAIL) -> DataFrame:
    """Records of the files whose header passes validation; the rest stay out of the load.

    Every record carries its file's header, so the verdict is a per-row
    expression: no join back to a per-file table, whatever the file sizes.
    """
    return records.where(header_passes(F.col("header"), spec))
