"""Positions in an order over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.session import stage


def totals_before(totals: DataFrame) -> DataFrame:
    """(part, before): what all earlier parts of ``totals`` (part, total) add up to.

    A part is what one task held, so there are as many rows as shuffle partitions.
    """
    found, before = [], 0
    for part, total in sorted(tuple(row) for row in totals.select("part", "total").collect()):
        found.append((part, before))
        before += total
    return totals.sparkSession.createDataFrame(found, "part long, before long")


def numbered(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``rows`` with a column ``name``: 1 for the first row in ``order``, 2 for the next, and so on.

    Tasks sort ranges of the order.  Each numbers its own rows, and those of earlier
    ranges are added.  ``rows`` should be stored, as Spark reads them twice.
    """
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stage(ranges.withColumn("_id", F.monotonically_increasing_id()), "ordered")  # task number, then row number in 33 bits
    placed = placed.select(*rows.columns, F.shiftright("_id", 33).alias("_part"), F.col("_id").bitwiseAND((1 << 33) - 1).alias("_place"))
    before = totals_before(placed.groupBy(F.col("_part").alias("part")).agg(F.count("*").alias("total")))
    joined = placed.join(F.broadcast(before), F.col("_part") == before["part"])
    return joined.select(*rows.columns, (F.col("before") + F.col("_place") + 1).alias(name))
