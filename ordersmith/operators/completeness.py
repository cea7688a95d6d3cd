"""How complete a month's figures are while late uploads keep arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.operators.cleaning import COPIES, clean_distinct
from ordersmith.operators.outliers import iqr_fences, winsorize
from ordersmith.session import stage
from ordersmith.spec import RETAIL, RetailSpec

DAY_MILLIS = 86_400_000


def month_completeness(raw: DataFrame, spec: RetailSpec = RETAIL) -> DataFrame:
    """Per order month and month of arrival: the lines that had arrived by then, their sales and their share.

    A line arrives with the earliest upload that holds it, so sending an upload again
    later changes nothing.  An upload's time stands in its key; without one it counts as 1970.
    """
    millis = F.coalesce(F.regexp_extract(spec.source_column, r"^uploads/([0-9]+)", 1).try_cast("bigint"), F.lit(0))
    distinct = raw.groupBy(*spec.columns).agg(F.count("*").alias(COPIES), F.min(millis).alias("arrived"))
    arrival = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("arrived") / DAY_MILLIS).cast("int"))
    lines = stage(clean_distinct(distinct, spec, keep=("arrived",)).select(
        F.trunc(spec.order_date, "month").alias("order_month"), F.trunc(arrival, "month").alias("arrival_month"), "Sales"), "arrivals")
    clipped = winsorize(lines, iqr_fences(lines, ("Sales",), spec.fence_factor, exact=True))
    months = clipped.groupBy("order_month", "arrival_month").agg(F.count("*").alias("n"), F.sum("Sales").alias("s"))
    whole = Window.partitionBy("order_month")
    so_far = whole.orderBy("arrival_month").rowsBetween(Window.unboundedPreceding, 0)
    return months.select("order_month", "arrival_month", F.sum("n").over(so_far).alias("lines"), F.sum("s").over(so_far).alias("sales"),
                         (F.sum("n").over(so_far) / F.sum("n").over(whole)).alias("share"))
