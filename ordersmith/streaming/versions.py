"""Tables that a stream keeps by writing a new version, ``version=<batch id>``, for every batch.

A batch reads only versions older than itself, so a batch that runs again after a
failure starts from the same rows and replaces its own version.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ordersmith.session import is_missing

_VERSION = re.compile(r"/version=(\d+)/")


def _read(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return None


def read_latest(spark: SparkSession, table_path: str, schema: str | T.StructType, before: int | None = None) -> DataFrame | None:
    """The latest version of the table (older than ``before``), or None if there is none."""
    every = _read(spark, table_path, schema)
    found = {int(m.group(1)) for f in (every.inputFiles() if every else []) for m in [_VERSION.search(f)] if m}
    older = [v for v in found if before is None or v < before]
    return _read(spark, f"{table_path.rstrip('/')}/version={max(older)}", schema) if older else None


def write_next(spark: SparkSession, table_path: str, schema: str | T.StructType, version: int,
               merge: Callable[[DataFrame | None], DataFrame]) -> None:
    """Write what ``merge`` makes of the version before ``version``.

    Batch ids are consecutive, so that is usually ``version - 1``, found without listing the table.
    """
    base = table_path.rstrip("/")
    previous = _read(spark, f"{base}/version={version - 1}", schema)
    if previous is None:
        previous = read_latest(spark, table_path, schema, before=version)
    merge(previous).write.mode("overwrite").parquet(f"{base}/version={version}")
