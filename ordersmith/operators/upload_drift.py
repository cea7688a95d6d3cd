"""How far the numbers of an upload stray from the history, before it is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.operators.cleaning import evaluated_once, typed_columns, valid_row
from ordersmith.session import stage
from ordersmith.spec import RETAIL, RetailSpec


def running_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    """``counts`` (keys, value, n; one row per value) with the rows up to each value and in all, as upto and total.

    Rows are dealt out by ranges of key and value, and each range adds what the ranges
    before it hold.  So a key with most of the rows is still counted by many tasks.
    """
    ranged = stage(counts.repartitionByRange(*keys, "value").withColumn("part", F.spark_partition_id()), "value-ranges")
    whole = Window.partitionBy(*keys)
    parts = ranged.groupBy(*keys, "part").agg(F.sum("n").alias("held")).select(
        *keys, "part", (F.sum("held").over(whole.orderBy("part")) - F.col("held")).alias("earlier"), F.sum("held").over(whole).alias("total"))
    inside = F.sum("n").over(Window.partitionBy(*keys, "part").orderBy("value"))
    return ranged.withColumn("inside", inside).join(parts, [*keys, "part"]).select(
        *keys, "value", "n", (F.col("earlier") + F.col("inside")).alias("upto"), "total")


def _value_counts(rows: DataFrame, keys: list[str], spec: RetailSpec) -> DataFrame:
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in spec.numeric])
    return rows.select(*keys, F.inline(values)).groupBy(*keys, "column_name", "value").agg(F.count("*").alias("n"))


def _median() -> F.Column:
    return F.min(F.when(2 * F.col("upto") >= F.col("total"), F.col("value")))


def upload_drift_check(uploads: DataFrame, records: DataFrame, history: DataFrame, spec: RetailSpec = RETAIL) -> DataFrame:
    """Per upload and core number: medians of upload and history, and the distance between their distributions.

    ``uploads`` lists each path, ``records`` holds their raw records with the path, and
    ``history`` the clean rows.  The distance is the largest gap between the shares of
    values up to any number (Kolmogorov-Smirnov).  It lies at a value of the upload or just
    below one, so the history is counted at those values only.
    """
    valid = evaluated_once(records, [*typed_columns(spec), F.col("path")]).where(valid_row(spec))
    in_file = stage(running_counts(_value_counts(valid, ["path"], spec), ["path", "column_name"]), "upload-values")
    asked = in_file.select("column_name", "value", F.lit(0).cast("bigint").alias("n")).distinct()
    known = _value_counts(history, [], spec).unionByName(asked).groupBy("column_name", "value").agg(F.sum("n").alias("n"))
    past = stage(running_counts(known, ["column_name"]), "history-values")

    medians = past.where("total > 0").groupBy("column_name").agg(_median().alias("history_median"))
    then = past.select("column_name", "value", F.col("n").alias("past_n"), F.col("upto").alias("past_upto"), F.col("total").alias("past_total"))
    share = lambda part, total: F.try_divide(part, total)
    at = F.abs(share(F.col("upto"), F.col("total")) - share(F.col("past_upto"), F.col("past_total")))
    below = F.abs(share(F.col("upto") - F.col("n"), F.col("total")) - share(F.col("past_upto") - F.col("past_n"), F.col("past_total")))
    found = in_file.join(then, ["column_name", "value"]).groupBy("path", "column_name").agg(
        F.max("total").alias("records"), _median().alias("file_median"), F.max(F.greatest(at, below)).alias("distance"))
    every = uploads.select("path", F.explode(F.array(*[F.lit(c) for c in spec.numeric])).alias("column_name"))
    return every.join(found, ["path", "column_name"], "left").join(medians, "column_name", "left").select(
        "path", "column_name", F.coalesce("records", F.lit(0)).alias("records"), "file_median", "history_median", "distance")
