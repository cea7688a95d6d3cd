"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.session import stage


def components(links: DataFrame) -> DataFrame:
    """One row (node, component) for each node of ``links`` (a, b); a component is named by its smallest node.

    Every step gives each node the smallest name among its neighbours, and then the
    name that one has by now, so names travel ever further per step.
    """
    both = stage(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    names = stage(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select(
        "node", F.least("node", "near").alias("component")), "components")
    while True:
        near = both.join(names, both["b"] == names["node"]).groupBy("a").agg(F.min("component").alias("near"))
        better = names.join(near, names["node"] == near["a"]).select("node", F.col("component").alias("old"), F.least("component", "near").alias("new"))
        jump = names.select(F.col("node").alias("new"), F.col("component").alias("further"))
        step = stage(better.join(jump, "new").select("node", "old", F.least("new", "further").alias("component")), "components")
        names = step.select("node", "component")
        if step.filter("component < old").isEmpty():
            return names
