"""What customers buy together, and how many of them come back."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.operators.outliers import exact_quantiles
from ordersmith.session import stage


#: Products of one order that a task pairs with the rest of the order.
BLOCK_PRODUCTS = 1_000


def products_bought_together(clean: DataFrame) -> DataFrame:
    """Pairs of products in the same order, with their lift over chance.

    Each order's products are made distinct and written once; the pairs come
    from joining that narrow table with itself by order, so a pair is counted
    where its order lies and only counts are shuffled again.  An order with very many
    products, such as one that stands for a missing number, is dealt out in blocks.
    """
    baskets = stage(
        clean.where(F.col("Order_ID").isNotNull() & F.col("Product_ID").isNotNull())
        .select("Order_ID", "Product_ID").distinct(), "baskets")
    total = baskets.select("Order_ID").distinct().count()
    sizes = baskets.groupBy("Product_ID").agg(F.count(F.lit(1)).alias("n"))
    large = baskets.groupBy("Order_ID").agg(F.ceil(F.count("*") / BLOCK_PRODUCTS).alias("blocks")).where("blocks > 1")
    blocked = stage(baskets.join(large, "Order_ID", "left").na.fill(1, ["blocks"]), "baskets")
    a = blocked.select("Order_ID", F.pmod(F.xxhash64("Product_ID"), "blocks").alias("block"), F.col("Product_ID").alias("product_a"))
    b = blocked.select("Order_ID", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block"), F.col("Product_ID").alias("product_b"))
    pairs = a.join(b, ["Order_ID", "block"]).where(F.col("product_a") < F.col("product_b")) \
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    for side in "ab":
        pairs = pairs.join(sizes.select(F.col("Product_ID").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}")),
                           f"product_{side}")
    lift = F.col("orders") * F.lit(float(total)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


def customer_retention(clean: DataFrame) -> DataFrame:
    """Customers by the month of their first order, and the share ordering again in each later month.

    Rows shrink to one per customer and month before anything is ranked, so a
    customer with a tenth of all lines is as small as the rest.
    """
    months = clean.where(F.col("Customer_ID").isNotNull()) \
        .select("Customer_ID", F.trunc("Order_Date", "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("Customer_ID"))
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = months.withColumn("cohort_month", first).groupBy("cohort_month", later.cast("int").alias("months_later")) \
        .agg(F.count(F.lit(1)).alias("active"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("active"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "months_later", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("share"))


def value_scores(customers: DataFrame) -> DataFrame:
    """Scores from 1 to 5 for ``customers`` (Customer_ID, last_order, orders, sales), which is read several times.

    A score is 1 and a fifth for each fifth of all customers that do worse.  So it tells
    how many of four bounds a value passes, and the bounds are exact quantiles: no task
    has to rank all customers.
    """
    values = {"recency_score": F.unix_date("last_order"), "frequency_score": F.col("orders"), "money_score": F.round(F.col("sales") * 100)}
    valued = customers.select("*", *[value.cast("double").alias(name) for name, value in values.items()])
    bounds = exact_quantiles(valued, tuple(values), tuple(Fraction(k, 5) for k in range(1, 5)))
    score = lambda name: sum((F.when(F.col(name) > bound, 1).otherwise(0) for bound in bounds[name][1]), F.lit(1))
    return valued.select("Customer_ID", "last_order", "orders", "sales", *[score(name).cast("int").alias(name) for name in values])
