"""One spelling for every label, and labels filled in from other lines of the same key.

Both count spellings with partial aggregation, so a value on a third of all
rows costs no more than any other.  The joins back carry no broadcast hint:
Spark broadcasts a lookup that is small, and splits the skewed side otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.functions.values import is_null_token
from ordersmith.spec import RETAIL, RetailSpec

LABEL_COLUMNS = ("Ship_Mode", "Segment", "Country", "City", "State", "Region", "Category", "Sub_Category")
# Key column -> the labels that lines with the same key share.
LABELS_BY_KEY = {
    "Product_ID": ("Category", "Sub_Category", "Product_Name"),
    "Customer_ID": ("Customer_Name", "Segment"),
    "State": ("Region",),
}


def _as_pairs(columns: tuple[str, ...]) -> F.Column:
    """(column_name, value) for each of ``columns``, as rows."""
    return F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))


def label_standards(clean: DataFrame, columns: tuple[str, ...] = LABEL_COLUMNS,
                    spec: RetailSpec = RETAIL) -> DataFrame:
    """Per column and spelling: how many rows hold it, and the text to show instead.

    Spellings that differ only in case and edge spaces share the trimmed text most
    rows hold, the first in code-point order on a tie.  A spelling that is a
    null-like token but for edge spaces has no standard.
    """
    spellings = (
        clean.select(_as_pairs(columns)).where(F.col("value").isNotNull())
        .groupBy("column_name", F.col("value").alias("spelling")).agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("_trimmed", F.trim("spelling"))
        .withColumn("_folded", F.when(~is_null_token("_trimmed", spec.null_tokens), F.lower("_trimmed")))
    )
    standards = (
        spellings.where(F.col("_folded").isNotNull())
        .groupBy("column_name", "_folded", "_trimmed").agg(F.sum("rows").alias("_n"))
        .groupBy("column_name", "_folded")
        .agg(F.min(F.struct((-F.col("_n")).alias("n"), F.col("_trimmed").alias("text")))["text"].alias("standard"))
    )
    return spellings.join(standards, ["column_name", "_folded"], "left") \
        .select("column_name", "spelling", "rows", "standard")


def with_standard_labels(df: DataFrame, standards: DataFrame) -> DataFrame:
    """``df`` with the labels that :func:`label_standards` respells replaced; others stay."""
    changed = standards.where(~F.col("spelling").eqNullSafe(F.col("standard")))
    out = df
    for c in [c for c in LABEL_COLUMNS if c in df.columns]:
        lookup = changed.where(F.col("column_name") == c).select(
            F.col("spelling").alias(c), F.col("standard").alias("_standard"), F.lit(True).alias("_respelt"))
        out = out.join(lookup, c, "left").withColumn(c, F.when(F.col("_respelt"), F.col("_standard")).otherwise(F.col(c))) \
            .drop("_standard", "_respelt")
    return out.select(*df.columns)


def _usual_labels(clean: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """Per key value: the label most of its rows hold in each column, as ``_<column>``."""
    usual = (
        clean.where(F.col(key).isNotNull()).select(key, _as_pairs(columns)).where(F.col("value").isNotNull())
        .groupBy(key, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        .groupBy(key, "column_name")
        .agg(F.min(F.struct((-F.col("n")).alias("n"), F.col("value")))["value"].alias("value"))
    )
    return usual.groupBy(key).agg(*[
        F.max(F.when(F.col("column_name") == c, F.col("value"))).alias(f"_{c}") for c in columns
    ])


def fill_missing_labels(clean: DataFrame, labels_by_key: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Every row of ``clean``, its missing labels taken from rows with the same key.

    The filling value is the one most rows of that key hold, the first in
    code-point order on a tie.  Labels already present never change.
    """
    out = clean
    for key, columns in (labels_by_key or LABELS_BY_KEY).items():
        out = out.join(_usual_labels(clean, key, columns), key, "left")
        for c in columns:
            out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"_{c}"))).drop(f"_{c}")
    return out.select(*clean.columns)
