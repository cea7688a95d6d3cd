"""The dataset as everyone may read it: no customer names or numbers, and no rare places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.session import stage

#: Hidden one after the other until enough customers share the rest.
TRAITS = ("City", "State", "Region", "Segment")
FEWEST = 5
PUBLIC_COLUMNS = (
    "customer", "Segment", "Region", "State", "City", "Order_Year", "Order_Month", "Ship_Mode", "Delivery_Days",
    "Category", "Sub_Category", "Product_Name", "Sales", "Quantity", "Discount", "Profit",
)


def keyed_name(c: str, secret: str) -> Column:
    """A name for a value that only holders of ``secret`` can compute; NULL stays NULL."""
    inner = F.sha2(F.concat(F.lit(f"{secret}:"), F.col(c)), 256)
    return F.sha2(F.concat(F.lit(f"{secret}:"), inner), 256)


def _crowd(people: DataFrame, traits: list[str]) -> DataFrame:
    """Combinations of ``traits`` that fewer than ``FEWEST`` customers share."""
    return people.groupBy(*[F.col(c).alias(f"rare_{c}") for c in traits]).agg(
        F.countDistinct("Customer_ID").alias("customers")).where(F.col("customers") < FEWEST).drop("customers")


def _same(left: list[str], right: list[str]) -> Column:
    same = F.lit(True)
    for a, b in zip(left, right, strict=True):
        same = same & F.col(a).eqNullSafe(F.col(b))
    return same


def public_sales_dataset(enriched: DataFrame, secret: str) -> DataFrame:
    """Each row of ``enriched`` with a keyed customer name, its rare traits hidden.

    City, State, Region and Segment are hidden in this order where fewer than five
    customers share the combination that is left; rows that are still rare stay out.
    Which traits to hide follows from the combination alone, so it is worked out on the
    distinct combinations of customer and traits, not on the order lines.
    """
    if not secret:
        raise ValueError("a secret is needed, or anyone could compute the customers' names")
    shown = [f"shown_{c}" for c in TRAITS]
    rare = [f"rare_{c}" for c in shown]
    people = stage(enriched.select("Customer_ID", *TRAITS).distinct().select(
        "*", *[F.col(c).alias(s) for c, s in zip(TRAITS, shown, strict=True)]), "traits")
    for trait in shown:
        marked = people.join(_crowd(people, shown).withColumn("is_rare", F.lit(True)), _same(shown, rare), "left")
        people = stage(marked.withColumn(trait, F.when(F.col("is_rare").isNull(), F.col(trait))).select(*people.columns), "traits")
    common = people.join(_crowd(people, shown), _same(shown, rare), "left_anti")
    given = [f"given_{c}" for c in TRAITS]
    kept = common.select(*[F.col(c).alias(g) for c, g in zip(TRAITS, given, strict=True)], *shown).distinct()
    public = {"customer": keyed_name("Customer_ID", secret)} | {c: F.col(s) for c, s in zip(TRAITS, shown, strict=True)}
    return enriched.join(kept, _same(list(TRAITS), given)).select(*[public.get(c, F.col(c)).alias(c) for c in PUBLIC_COLUMNS])
