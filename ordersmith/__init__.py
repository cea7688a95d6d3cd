"""ordersmith: clean, enrich and profile dirty retail order exports with Spark.

The library turns uploaded CSV exports of order lines into an analysis-ready
table: it normalises column names, removes duplicates and null-like tokens,
parses numbers and mixed date formats, clips outliers to interquartile fences,
derives calendar, delivery and profitability columns, and reports on data
quality.  Every step is a lazy ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so Catalyst plans the whole job.
"""

from ordersmith.spec import RETAIL, RetailSpec

__all__ = ["RETAIL", "RetailSpec"]
