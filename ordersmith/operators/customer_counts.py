"""Different customers in any period, from small summaries of each order day.

A summary is a HyperLogLog sketch of the day's customers.  Sketches of several days or
uploads merge into that of all of them, and repeated lines leave a sketch as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.operators.cleaning import evaluated_once, typed_columns, valid_row
from ordersmith.spec import RETAIL, RetailSpec

DAILY_SCHEMA = "day date, customers binary"
#: Sketches of 2^14 registers: a standard error of 0.8 percent in at most 16 KB.
REGISTERS = 14


def daily_customers(raw: DataFrame, spec: RetailSpec = RETAIL) -> DataFrame:
    """Per order day of the valid lines in ``raw``: a sketch of the customers that ordered."""
    valid = evaluated_once(raw, typed_columns(spec)).where(valid_row(spec) & F.col("Customer_ID").isNotNull())
    return valid.groupBy(F.col(spec.order_date).alias("day")).agg(F.hll_sketch_agg("Customer_ID", REGISTERS).alias("customers"))


def customers_between(daily: DataFrame, first: str, last: str) -> DataFrame:
    """One row: about how many different customers ordered from day ``first`` to day ``last``."""
    days = daily.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return days.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers")), F.lit(0)).alias("customers"))


def customers_per_period(daily: DataFrame) -> DataFrame:
    """About how many different customers ordered in each span of months that starts and ends with orders.

    Days merge into months first.  A span then adds one month to the span before it, so
    the work depends on the length of the calendar alone.
    """
    months = daily.groupBy(F.trunc("day", "month").alias("to_month")).agg(F.hll_union_agg("customers").alias("customers"))
    starts = months.select(F.col("to_month").alias("from_month"))
    since = F.min("to_month").over(Window.partitionBy(F.lit(0)))
    spans = months.withColumn("since", since).select(
        F.explode(F.sequence("since", "to_month", F.expr("interval 1 month"))).alias("from_month"), "to_month", "customers")
    so_far = F.hll_union_agg("customers").over(Window.partitionBy("from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, 0))
    return spans.join(starts, "from_month", "left_semi").select("from_month", "to_month", F.hll_sketch_estimate(so_far).alias("customers"))
