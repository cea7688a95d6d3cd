"""Data-quality reports over the enriched table, kept as DataFrames.

Each report is one aggregate: partial aggregation runs map-side, so a skewed
group costs no more than an even one, and only small results are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_COLUMNS = ("Sales", "Profit", "Quantity", "Discount", "Delivery_Days", "Profit_Margin_Pct")
COUNT_COLUMNS = ("Revenue_Band", "Discount_Band", "Is_Loss", "Order_Year", "Category")
NULLABLE_DERIVED = ("Delivery_Days", "Profit_Margin_Pct", "Revenue_Band", "Discount_Band",
                    "Revenue_Per_Unit", "Profit_Per_Unit")
SUMMARY_METRICS = ("count", "mean", "stddev", "min", "max")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct value of ``column``; NULL is a group of its own."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


def _summary_aggs(columns: tuple[str, ...]) -> list:
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"count{i}"), F.avg(v).alias(f"mean{i}"), F.stddev_samp(v).alias(f"stddev{i}"),
            F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}"),
        ]
    return aggs


def numeric_summary(df: DataFrame, columns: tuple[str, ...] = SUMMARY_COLUMNS) -> DataFrame:
    """Per column: count of non-NULL values, mean, sample stddev, min and max, as doubles."""
    stats = df.agg(*_summary_aggs(columns))
    return stats.select(F.inline(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"count{i}").alias("count"), F.col(f"mean{i}").alias("mean"),
            F.col(f"stddev{i}").alias("stddev"), F.col(f"min{i}").alias("min"), F.col(f"max{i}").alias("max"),
        ) for i, c in enumerate(columns)
    ])))


def null_counts(df: DataFrame, columns: tuple[str, ...] = NULLABLE_DERIVED) -> DataFrame:
    """One row: for each column, the number of rows where it is NULL."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])


def _type_name(dt) -> str:
    return {"integer": "int", "long": "bigint"}.get(dt.typeName(), dt.typeName())


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column: position, name, type and the table's row count."""
    counted = df.agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(F.inline(F.array(*[
        F.struct(
            F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
            F.lit(_type_name(f.dataType)).alias("data_type"), F.col("rows"),
        ) for i, f in enumerate(df.schema.fields)
    ])))


def _report_row(section: str, item: str, metric, value) -> F.Column:
    metric_col = metric if isinstance(metric, F.Column) else F.lit(metric)
    return F.struct(
        F.lit(section).alias("section"), F.lit(item).alias("item"),
        metric_col.cast("string").alias("metric"), value.cast("double").alias("value"),
    )


def quality_report(df: DataFrame, summary: tuple[str, ...] = SUMMARY_COLUMNS,
                   counts: tuple[str, ...] = COUNT_COLUMNS,
                   nulls: tuple[str, ...] = NULLABLE_DERIVED) -> DataFrame:
    """The final quality report as (section, item, metric, value) rows.

    Two aggregates: one global (shape, summary, nulls) and one grouping-sets
    count over every count column at once, unioned.
    """
    totals = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *_summary_aggs(summary),
        *[F.count_if(F.col(c).isNull()).alias(f"null{i}") for i, c in enumerate(nulls)],
    )
    rows = [
        _report_row("shape", "table", "rows", F.col("rows")),
        _report_row("shape", "table", "columns", F.lit(len(df.columns))),
    ]
    for i, c in enumerate(summary):
        rows += [_report_row("summary", c, m, F.col(f"{m}{i}")) for m in SUMMARY_METRICS]
    rows += [_report_row("nulls", c, "null_count", F.col(f"null{i}")) for i, c in enumerate(nulls)]
    global_part = totals.select(F.inline(F.array(*rows)))

    grouped = (
        df.groupingSets([[F.col(c)] for c in counts], *[F.col(c) for c in counts])
        .agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid"))
    )
    # grouping_id has one bit per column, the first column in the highest bit;
    # a set grouping only column i leaves every bit but that one set.
    width = len(counts)
    full = (1 << width) - 1
    item = F.lit(None).cast("string")
    metric = F.lit(None).cast("string")
    for i, c in enumerate(counts):
        gid = full & ~(1 << (width - 1 - i))
        item = F.when(F.col("gid") == gid, F.lit(c)).otherwise(item)
        metric = F.when(F.col("gid") == gid, F.col(c).cast("string")).otherwise(metric)
    count_part = grouped.select(
        F.lit("counts").alias("section"), item.alias("item"), metric.alias("metric"),
        F.col("n").cast("double").alias("value"),
    )
    return global_part.unionByName(count_part)


def as_report_rows(table: DataFrame, section: str, item: str, metrics: tuple[str, ...]) -> DataFrame:
    """The columns ``metrics`` of ``table`` as report rows of one section, named by its column ``item``."""
    return table.select(F.inline(F.array(*[
        F.struct(F.lit(section).alias("section"), F.col(item).alias("item"), F.lit(m).alias("metric"),
                 F.col(m).cast("double").alias("value")) for m in metrics
    ])))
