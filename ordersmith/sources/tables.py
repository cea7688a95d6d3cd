"""Read the project's Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordersmith.operators.profiling import with_row_uid


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_raw_with_uid(spark: SparkSession, folder: str, name: str = "order_lines_raw") -> DataFrame:
    """The raw order lines with a unique, deterministic row id (file, row index)."""
    return with_row_uid(read_table(spark, folder, name))
