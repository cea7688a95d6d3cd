"""Column-name clean-up and required-column checks.

Both work on the schema alone, on the Spark driver, and start no job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordersmith.functions.names import normalize_name, normalize_names
from ordersmith.spec import RETAIL, RetailSpec


class MissingColumnsError(ValueError):
    """Raised before any data is read when needed columns are absent."""


def normalize_columns(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename every column by :func:`normalize_name`; ``keep`` names stay as they are."""
    names = [c for c in df.columns if c not in keep]
    new = dict(zip(names, normalize_names(names)))
    return df.toDF(*[new.get(c, c) for c in df.columns])


def column_name_report(spark: SparkSession, columns: list[str]) -> DataFrame:
    """One row per name: position (1-based), original and normalised name."""
    rows = [(i + 1, c, normalize_name(c)) for i, c in enumerate(columns)]
    normalize_names(columns)  # raises on collisions and empty names
    return spark.createDataFrame(rows, "position int, original string, normalized string")


def needed_columns(spec: RetailSpec = RETAIL) -> list[tuple[str, str]]:
    """(name, needed_by) for the clean-up's and its report's columns."""
    out = [(c, "etl") for c in spec.required]
    out += [(c, "report") for c in spec.report_required if c not in spec.required]
    return out


def require_columns(df: DataFrame, spec: RetailSpec = RETAIL, with_report: bool = True) -> DataFrame:
    """Return ``df`` unchanged, or raise naming the missing and the found columns."""
    needed = [n for n, by in needed_columns(spec) if with_report or by == "etl"]
    missing = [c for c in needed if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"the order lines lack {missing}; the columns found are {df.columns}")
    return df


def required_columns_report(spark: SparkSession, columns: list[str], spec: RetailSpec = RETAIL) -> DataFrame:
    """One row per needed name with whether it is present (case-sensitive)."""
    present = set(columns)
    rows = [(n, by, n in present) for n, by in needed_columns(spec)]
    return spark.createDataFrame(rows, "name string, needed_by string, present boolean")
