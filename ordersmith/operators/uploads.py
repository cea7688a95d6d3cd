"""Per-file views of the landing folder: manifest and byte-for-byte re-uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.operators.skew import salted_lookup_join
from ordersmith.sources.landed import object_key, record_counts


def upload_manifest(landed: DataFrame, encoding: str = "ISO-8859-1") -> DataFrame:
    """One row per landed file: key, client file name, upload and landing times, size, records.

    The key is ``uploads/<epoch-ms>_<client name>``; the milliseconds give the
    upload time.  Records are counted by parsing, so line breaks inside quoted
    fields do not start a record.
    """
    key = object_key("path")
    meta = landed.select(
        "path", key.alias("object_key"),
        F.regexp_extract(key, r"(?s)^uploads/[0-9]+_(.*)$", 1).alias("file_name"),
        F.timestamp_millis(F.regexp_extract(key, r"^uploads/([0-9]+)_", 1).try_cast("bigint")).alias("uploaded_at"),
        F.col("modification_time").alias("landed_at"), F.col("length").alias("bytes"),
    )
    return meta.join(record_counts(landed, encoding), "path", "left").select(
        "object_key", "file_name", "uploaded_at", "landed_at", "bytes",
        F.coalesce("records", F.lit(0).cast("bigint")).alias("records"),
    )


def reupload_detection(landed: DataFrame, buckets: int = 64) -> DataFrame:
    """Files whose content repeats an earlier file's, with the earliest such file.

    Content is compared by SHA-256 digest and length.  Earlier means a smaller
    modification time, then a smaller path.  The earliest file per content is
    an aggregate; only contents seen twice or more are joined back, salted, so
    one content uploaded many times does not load one task.
    """
    files = landed.select("path", "modification_time", "length", F.sha2("content", 256).alias("digest"))
    first = files.groupBy("digest", "length").agg(
        F.min(F.struct("modification_time", "path")).alias("_first"), F.count(F.lit(1)).alias("_files")
    ).where(F.col("_files") > 1).select("digest", "length", F.col("_first.path").alias("original_path"))
    joined = salted_lookup_join(files, first, ["digest", "length"], salt_by=["path"], buckets=buckets)
    return joined.where(F.col("path") != F.col("original_path")).select("path", "original_path")
