"""Order lines between order and shipment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.spec import RETAIL, RetailSpec


def order_backlog(clean: DataFrame, spec: RetailSpec = RETAIL) -> DataFrame:
    """Per day with orders or shipments: lines ordered, shipped and waiting, and the oldest order date that waits.

    A line waits from its order day until the day before it ships.  Lines are counted
    per pair of dates first, so all that follows works on a calendar, whose size
    doesn't depend on the number of lines.
    """
    ordered, shipped = spec.order_date, spec.ship_date
    spans = clean.groupBy(ordered, shipped).agg(F.count("*").alias("n"))
    moves = spans.select(F.inline(F.array(
        F.struct(F.col(ordered).alias("day"), F.col("n").alias("ordered"), F.lit(0).cast("bigint").alias("shipped")),
        F.struct(F.col(shipped).alias("day"), F.lit(0).cast("bigint").alias("ordered"), F.col("n").alias("shipped")))))
    days = moves.groupBy("day").agg(F.sum("ordered").alias("ordered"), F.sum("shipped").alias("shipped"))
    until = spans.filter(F.col(shipped) > F.col(ordered)).groupBy(ordered).agg(F.max(shipped).alias("until"))
    waits = until.select(F.col(ordered), F.explode(F.sequence(F.col(ordered), F.date_sub("until", 1))).alias("day"))
    oldest = waits.groupBy("day").agg(F.min(ordered).alias("oldest_order"))
    waiting = F.sum(F.col("ordered") - F.col("shipped")).over(Window.orderBy("day"))
    return days.join(oldest, "day", "left").select("day", "ordered", "shipped", waiting.alias("waiting"), "oldest_order")
