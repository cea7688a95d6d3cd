"""The current version of every order line, as the newest upload with a valid one gives it.

A line's current version is a maximum over (upload, row), so merging uploads into
the kept table one by one, in any order or twice, gives the same table as all at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.operators.cleaning import evaluated_once, typed_columns, valid_row
from ordersmith.spec import RETAIL, RetailSpec


def current_schema(spec: RetailSpec = RETAIL) -> str:
    """Columns and types of the table of current lines."""
    kinds = dict.fromkeys(spec.numeric, "double") | dict.fromkeys(spec.date_columns, "date")
    return ", ".join(f"{c} {kinds.get(c, 'string')}" for c in (*spec.columns, spec.source_column))


def _newest(versions: DataFrame, spec: RetailSpec) -> DataFrame:
    key, upload = spec.columns[0], F.col(spec.source_column)
    number = F.regexp_extract(upload, r"^uploads/([0-9]+)", 1).try_cast("decimal(38,0)")
    rest = [c for c in spec.columns if c != key]
    best = F.max(F.struct(F.coalesce(number, F.lit(0)).alias("_number"), upload, *rest)).alias("_newest")
    return versions.groupBy(key).agg(best).select(
        key, *[F.col("_newest")[c].alias(c) for c in (*rest, spec.source_column)])


def current_order_lines(raw: DataFrame, spec: RetailSpec = RETAIL) -> DataFrame:
    """One typed, valid row per Row_ID of ``raw``, with the upload it came from.

    An invalid correction leaves the older version in place.
    """
    typed = evaluated_once(raw, [*typed_columns(spec), F.col(spec.source_column)])
    return _newest(typed.where(valid_row(spec) & F.col(spec.columns[0]).isNotNull()), spec)


def merge_current_lines(current: DataFrame, raw: DataFrame, spec: RetailSpec = RETAIL) -> DataFrame:
    """The table of current lines after the uploads in ``raw`` have arrived."""
    return _newest(current.unionByName(current_order_lines(raw, spec)), spec)
