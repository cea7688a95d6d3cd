"""Dashboard aggregates over the enriched table.

Sums and counts aggregate partially map-side.  Distinct counts
(``count(DISTINCT Order_ID)``) are planned by Spark as a first aggregation
keyed on (group, Order_ID), so even a customer holding a tenth of all rows is
spread over many tasks before its final count.  Top-k reports keep only each
map partition's top k before shuffling, so no task ever ranks a whole group.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _margin(profit: Column, sales: Column) -> Column:
    return F.try_divide(100 * profit, F.when(sales != 0, sales))


# Largest k for which Spark plans a rank filter as a partial top-k ahead of
# the shuffle (spark.sql.optimizer.windowGroupLimitThreshold, default 1000).
WINDOW_GROUP_LIMIT = 1000


def _salt_buckets(df: DataFrame) -> int:
    return max(8, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def top_k_with_ties(df: DataFrame, value: str, k: int, entity: list[str],
                    partition: list[str] | None = None, buckets: int | None = None) -> DataFrame:
    """Rows whose ``rank`` (1 + rows in the same partition with a strictly larger
    ``value``) is at most ``k``; ties at the cut are all kept.

    For ``k`` up to the window-group limit, Spark itself keeps only the top k
    of each map partition before the shuffle, so no task ever ranks a whole
    group.  Above it (or when ``buckets`` is given) the ranking runs in two
    stages: within (partition, salt) sub-groups, the salt a hash of the
    entity, then among the survivors; a row of global rank <= k has sub-group
    rank <= k, so the result is the same.
    """
    partition = partition or []
    order = F.col(value).desc()
    final = Window.partitionBy(*partition).orderBy(order) if partition else Window.orderBy(order)
    if buckets is None and k <= WINDOW_GROUP_LIMIT:
        return df.withColumn("rank", F.rank().over(final)).where(F.col("rank") <= k)
    buckets = buckets or _salt_buckets(df)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in entity]), F.lit(buckets)))
    w1 = Window.partitionBy(*partition, "_salt").orderBy(order)
    survivors = salted.withColumn("_r", F.rank().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    return survivors.withColumn("rank", F.rank().over(final)).where(F.col("rank") <= k)


def monthly_sales_trend(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("Order_Year", "Order_Month").agg(
            F.count(F.lit(1)).alias("lines"), F.countDistinct("Order_ID").alias("orders"),
            F.sum("Sales").alias("sales"), F.sum("Profit").alias("profit"),
        ).withColumn("margin_pct", _margin(F.col("profit"), F.col("sales")))
    )


def category_profitability(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("Category", "Sub_Category").agg(
            F.count(F.lit(1)).alias("lines"), F.sum("Sales").alias("sales"), F.sum("Profit").alias("profit"),
            F.count_if(F.col("Is_Loss")).alias("loss_lines"),
        ).withColumn("margin_pct", _margin(F.col("profit"), F.col("sales")))
        .select("Category", "Sub_Category", "lines", "sales", "profit", "loss_lines", "margin_pct")
    )


def region_state_sales(df: DataFrame) -> DataFrame:
    return df.groupBy("Region", "State").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("Customer_ID").alias("customers"),
        F.sum("Sales").alias("sales"), F.sum("Profit").alias("profit"),
    )


def segment_sales(df: DataFrame) -> DataFrame:
    return df.groupBy("Segment").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("Order_ID").alias("orders"),
        F.countDistinct("Customer_ID").alias("customers"), F.sum("Sales").alias("sales"),
        F.sum("Profit").alias("profit"), F.avg("Discount").alias("avg_discount"),
    )


def top_products_by_sales(df: DataFrame, k: int = 10) -> DataFrame:
    per_product = (
        df.where(F.col("Category").isNotNull() & F.col("Product_ID").isNotNull())
        .groupBy("Category", "Product_ID")
        .agg(F.sum("Sales").alias("sales"), F.count(F.lit(1)).alias("lines"))
    )
    return top_k_with_ties(per_product, "sales", k, entity=["Product_ID"], partition=["Category"]) \
        .select("Category", "Product_ID", "sales", "lines", F.col("rank").cast("int"))


def top_customers_by_sales(df: DataFrame, k: int = 20) -> DataFrame:
    per_customer = (
        df.where(F.col("Customer_ID").isNotNull()).groupBy("Customer_ID")
        .agg(F.sum("Sales").alias("sales"), F.countDistinct("Order_ID").alias("orders"))
    )
    return top_k_with_ties(per_customer, "sales", k, entity=["Customer_ID"]) \
        .select("Customer_ID", "sales", "orders", F.col("rank").cast("int"))


def ship_mode_delivery(df: DataFrame) -> DataFrame:
    return df.groupBy("Ship_Mode").agg(
        F.count(F.lit(1)).alias("lines"), F.avg("Delivery_Days").alias("avg_days"),
        F.min("Delivery_Days").alias("min_days"), F.max("Delivery_Days").alias("max_days"),
    )


def discount_impact(df: DataFrame) -> DataFrame:
    return df.groupBy("Discount_Band", "Revenue_Band").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("Is_Loss")).alias("loss_lines"),
        F.sum("Sales").alias("sales"), F.avg("Profit_Margin_Pct").alias("avg_margin_pct"),
    )


def loss_making_products(df: DataFrame) -> DataFrame:
    return (
        df.where(F.col("Product_ID").isNotNull()).groupBy("Product_ID")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("Sales").alias("sales"), F.sum("Profit").alias("profit"))
        .where(F.col("profit") < 0)
    )


def quarterly_yoy_growth(df: DataFrame) -> DataFrame:
    """Sales per year and quarter against the same quarter a year earlier.

    The self-join is between two aggregates with one row per quarter.
    """
    q = df.groupBy("Order_Year", "Order_Quarter").agg(F.sum("Sales").alias("sales"))
    prev = q.select(
        (F.col("Order_Year") + 1).alias("Order_Year"), "Order_Quarter", F.col("sales").alias("prev_sales")
    )
    return (
        q.join(prev, ["Order_Year", "Order_Quarter"], "left")
        .withColumn("growth_pct", F.try_divide(100 * (F.col("sales") - F.col("prev_sales")),
                                               F.when(F.col("prev_sales") != 0, F.col("prev_sales"))))
        .select("Order_Year", "Order_Quarter", "sales", "prev_sales", "growth_pct")
    )


def weekday_order_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("Order_DayOfWeek").agg(
        F.countDistinct("Order_ID").alias("orders"), F.count(F.lit(1)).alias("lines"),
        F.sum("Sales").alias("sales"),
    )


def customer_order_summary(df: DataFrame) -> DataFrame:
    return df.where(F.col("Customer_ID").isNotNull()).groupBy("Customer_ID").agg(
        F.countDistinct("Order_ID").alias("orders"), F.count(F.lit(1)).alias("lines"),
        F.min("Order_Date").alias("first_order"), F.max("Order_Date").alias("last_order"),
        F.sum("Sales").alias("sales"), F.sum("Profit").alias("profit"),
    )


def refresh_impact(before: DataFrame, after: DataFrame) -> DataFrame:
    """Lines, sales and profit per order month in two enriched tables; a month missing from one has zeros there."""
    month = ["Order_Year", "Order_Month"]
    sides = [
        df.groupBy(*month).agg(
            F.count(F.lit(1)).alias(f"lines_{side}"), F.sum("Sales").alias(f"sales_{side}"),
            F.sum("Profit").alias(f"profit_{side}"))
        for df, side in ((before, "before"), (after, "after"))
    ]
    figures = [f"{figure}_{side}" for figure in ("lines", "sales", "profit") for side in ("before", "after")]
    return sides[0].join(sides[1], month, "full").na.fill(0, figures).select(*month, *figures)


# Columns of a drill-down dashboard, from coarse to fine.
DRILL_DOWN = {
    "time_level": {"year": "Order_Year", "month": "Order_Month"},
    "place_level": {"region": "Region", "state": "State"},
    "product_level": {"category": "Category", "sub_category": "Sub_Category"},
}

#: Rows of orders and customers that a task of the drill-down dashboard multiplies by the choices of levels, about.
CUBE_ROWS = 25_000


def dashboard_cube(df: DataFrame) -> DataFrame:
    """Lines, orders, customers, sales and profit for every choice of period, place and product level.

    Lines shrink to one row per finest group before the 27 choices multiply them, and
    orders and customers to one row per finest group and id.  An id counts once in each
    group of each choice.  All rows of an id meet in one task, which settles that for
    about ``CUBE_ROWS`` rows, so its memory doesn't grow with the table.
    """
    columns = [c for levels in DRILL_DOWN.values() for c in levels.values()]
    cuts = [[list(levels.values())[:depth] for depth in range(3)] for levels in DRILL_DOWN.values()]
    sets = [[F.col(c) for part in choice for c in part] for choice in product(*cuts)]
    chosen = [
        F.when(F.grouping(fine) == 0, fine_name).when(F.grouping(coarse) == 0, coarse_name).otherwise("all").alias(name)
        for name, levels in DRILL_DOWN.items() for (coarse_name, coarse), (fine_name, fine) in [levels.items()]
    ]
    keys = [*DRILL_DOWN, *columns]
    zero = F.lit(0).cast("bigint")

    finest = df.groupBy(*columns).agg(F.count("*").alias("n"), F.sum("Sales").alias("s"), F.sum("Profit").alias("p"))
    sums = finest.groupingSets(sets, *columns).agg(*chosen, F.sum("n").alias("lines"), F.sum("s").alias("sales"), F.sum("p").alias("profit")) \
        .select(*keys, "lines", zero.alias("orders"), zero.alias("customers"), "sales", "profit")

    ids = df.select(*columns, F.inline(F.array(*[
        F.struct(F.lit(c).alias("kind"), F.col(c).alias("id")) for c in ("Order_ID", "Customer_ID")]))).where("id is not null").distinct()
    choices = F.array(*[F.struct(
        *[F.lit(("all", *levels)[depth]).alias(name) for (name, levels), depth in zip(DRILL_DOWN.items(), depths)],
        *[F.when(F.lit(place < depth), F.col(c)).alias(c) for levels, depth in zip(DRILL_DOWN.values(), depths) for place, c in enumerate(levels.values())],
    ) for depths in product(range(3), repeat=len(DRILL_DOWN))])
    tasks = 2 * df.count() // CUBE_ROWS + 1
    once = ids.repartition(tasks, "kind", "id").select("kind", "id", F.inline(choices)).distinct()
    counts = once.groupBy(*keys).agg(F.count_if(F.col("kind") == "Order_ID").alias("orders"), F.count_if(F.col("kind") == "Customer_ID").alias("customers")) \
        .select(*keys, zero.alias("lines"), "orders", "customers", F.lit(0.0).alias("sales"), F.lit(0.0).alias("profit"))
    figures = ("lines", "orders", "customers", "sales", "profit")
    return sums.unionByName(counts).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in figures])
