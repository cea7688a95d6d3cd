"""Append the eleven derived columns to clean, clipped order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.functions import features as feat
from ordersmith.spec import RETAIL, RetailSpec


def truncate_quantity(df: DataFrame, column: str = "Quantity") -> DataFrame:
    """Quantity to an integer, truncating toward zero (9.7 gives 9, -0.5 gives 0)."""
    return df.withColumn(column, F.col(column).try_cast("int"))


def add_features(df: DataFrame, spec: RetailSpec = RETAIL) -> DataFrame:
    """Append the derived columns, computed from the values as they stand (clipped)."""
    return df.withColumns(feat.derived_columns(spec))


def calendar_features(df: DataFrame, spec: RetailSpec = RETAIL) -> DataFrame:
    od = spec.order_date
    return df.select(
        "Row_ID", od,
        feat.order_year(od).alias("Order_Year"), feat.order_month(od).alias("Order_Month"),
        feat.order_quarter(od).alias("Order_Quarter"), feat.order_weekday(od).alias("Order_DayOfWeek"),
    )


def delivery_days(df: DataFrame, spec: RetailSpec = RETAIL) -> DataFrame:
    od, sd = spec.order_date, spec.ship_date
    return df.select("Row_ID", od, sd, feat.delivery_days(sd, od).alias("Delivery_Days"))


def profit_ratios(df: DataFrame) -> DataFrame:
    """Margin and per-unit ratios, with Quantity first truncated to an integer."""
    return truncate_quantity(df).select(
        "Row_ID", "Sales", "Profit", "Quantity",
        feat.profit_margin("Profit", "Sales").alias("Profit_Margin_Pct"),
        feat.per_unit("Sales", "Quantity").alias("Revenue_Per_Unit"),
        feat.per_unit("Profit", "Quantity").alias("Profit_Per_Unit"),
    )


def segment_bands(df: DataFrame, spec: RetailSpec = RETAIL) -> DataFrame:
    return df.select(
        "Row_ID", "Sales", "Discount", "Profit",
        feat.revenue_band("Sales", spec.revenue_bounds).alias("Revenue_Band"),
        feat.loss_flag("Profit").alias("Is_Loss"),
        feat.discount_band("Discount", spec.discount_low_max).alias("Discount_Band"),
    )
