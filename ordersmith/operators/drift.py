"""How the newest upload moves the clipping fences, and whose values it rewrites.

Fences cover the whole history, so one upload can change the clipped values
of rows that arrived long before it.  This report compares the exact fences
of the clean rows without the newest upload against those with it, and counts
the earlier rows whose clipped value differs between the two.

Both row sets come from one dedup aggregate over all raw rows: a distinct row
belongs to the earlier set unless every one of its copies came from the newest
upload.  Those clean rows are written once, since the exact fences and the
change counts each read them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.operators.cleaning import COPIES, clean_distinct
from ordersmith.operators.outliers import FenceTable, clip, iqr_fences
from ordersmith.session import stage
from ordersmith.spec import RETAIL, RetailSpec

ONLY_NEWEST = "_only_newest"


def upload_millis(source: str | Column) -> Column:
    """The upload time (epoch ms) in an object key ``uploads/<ms>_<name>``; NULL otherwise."""
    col = F.col(source) if isinstance(source, str) else source
    return F.regexp_extract(col, r"^(.*/)?uploads/([0-9]+)_", 2).try_cast("bigint")


def fence_drift(raw: DataFrame, spec: RetailSpec = RETAIL, after: FenceTable | None = None) -> DataFrame:
    """Per clipped column: fences before and after the newest upload, earlier rows, changed rows.

    ``after`` may pass in the exact fences of all of ``raw``'s clean rows when
    they are already known, saving their computation.
    """
    ms = upload_millis(spec.source_column)
    newest = raw.agg(F.max(ms).alias("m")).first()["m"]
    is_newest = F.coalesce(ms == F.lit(newest), F.lit(False)) if newest is not None else F.lit(False)
    distinct = raw.groupBy(*spec.columns).agg(
        F.count(F.lit(1)).alias(COPIES), F.min(is_newest.cast("int")).alias(ONLY_NEWEST))
    clean = stage(clean_distinct(distinct, spec, keep=(ONLY_NEWEST,)), "fence_drift_clean")
    earlier = clean.where(F.col(ONLY_NEWEST) == 0)
    before = iqr_fences(earlier, spec.clipped, spec.fence_factor, exact=True)
    after = after or iqr_fences(clean, spec.clipped, spec.fence_factor, exact=True)
    aggs = [F.count(F.lit(1)).alias("_earlier")]
    for i, c in enumerate(spec.clipped):
        if c in before.columns and c in after.columns:
            b, a = before[c], after[c]
            changed = clip(c, b.lower, b.upper) != clip(c, a.lower, a.upper)
            aggs.append(F.count_if(changed).alias(f"_changed{i}"))
    counts = earlier.agg(*aggs)
    rows = []
    for i, c in enumerate(spec.clipped):
        if c in before.columns and c in after.columns:
            b, a = before[c], after[c]
            rows.append(F.struct(
                F.lit(c).alias("column_name"),
                F.lit(b.lower).cast("double").alias("before_lower"), F.lit(b.upper).cast("double").alias("before_upper"),
                F.lit(a.lower).cast("double").alias("after_lower"), F.lit(a.upper).cast("double").alias("after_upper"),
                F.col("_earlier").alias("earlier_rows"), F.col(f"_changed{i}").alias("changed_rows"),
            ))
    schema = ("column_name string, before_lower double, before_upper double, after_lower double, "
              "after_upper double, earlier_rows bigint, changed_rows bigint")
    if not rows:
        return raw.sparkSession.createDataFrame([], schema)
    return counts.select(F.inline(F.array(*rows)))
