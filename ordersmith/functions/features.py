"""The eleven derived columns of an enriched order line, as Column builders.

Ratios divide with ``try_divide`` guarded by a non-zero divisor, so a zero
gives NULL instead of an error or infinity.  ``round`` rounds half away from
zero on the shortest decimal text of the double (1.005 gives 1.01).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordersmith.spec import RETAIL, RetailSpec


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def order_year(d: str | Column) -> Column:
    return F.year(_col(d))


def order_month(d: str | Column) -> Column:
    return F.month(_col(d))


def order_quarter(d: str | Column) -> Column:
    return F.quarter(_col(d))


def order_weekday(d: str | Column) -> Column:
    """Full English weekday name, Monday to Sunday."""
    return F.date_format(_col(d), "EEEE")


def delivery_days(ship: str | Column, order: str | Column) -> Column:
    """Calendar days from the order date to the ship date."""
    return F.datediff(_col(ship), _col(order))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as double, NULL when ``den`` is zero or NULL."""
    d = _col(den).cast("double")
    return F.try_divide(_col(num).cast("double"), F.when(d != 0, d))


def profit_margin(profit: str | Column, sales: str | Column) -> Column:
    """(profit / sales) x 100 to two places; NULL at zero sales."""
    return F.round(safe_ratio(profit, sales) * 100, 2)


def per_unit(amount: str | Column, quantity: str | Column) -> Column:
    """amount / quantity to two places; NULL at zero quantity."""
    return F.round(safe_ratio(amount, quantity), 2)


def revenue_band(sales: str | Column, bounds: tuple[float, float] = RETAIL.revenue_bounds) -> Column:
    """Low below the first bound, Medium below the second, else High; NULL stays NULL."""
    s = _col(sales)
    low, high = bounds
    return F.when(s < low, "Low").when(s < high, "Medium").when(s.isNotNull(), "High")


def loss_flag(profit: str | Column) -> Column:
    """True for a strictly negative profit."""
    return _col(profit) < 0


def discount_band(discount: str | Column, low_max: float = RETAIL.discount_low_max) -> Column:
    """The text None for NULL or zero, Low up to ``low_max`` (negatives too), else High."""
    d = _col(discount)
    return F.when(d.isNull() | (d == 0), "None").when(d <= low_max, "Low").otherwise("High")


def derived_columns(spec: RetailSpec = RETAIL) -> dict[str, Column]:
    """All eleven derived columns, keyed by name, in append order.

    ``Quantity`` must already be the truncated integer quantity.
    """
    od, sd = spec.order_date, spec.ship_date
    return {
        "Order_Year": order_year(od),
        "Order_Month": order_month(od),
        "Order_Quarter": order_quarter(od),
        "Order_DayOfWeek": order_weekday(od),
        "Delivery_Days": delivery_days(sd, od),
        "Profit_Margin_Pct": profit_margin("Profit", "Sales"),
        "Revenue_Band": revenue_band("Sales", spec.revenue_bounds),
        "Is_Loss": loss_flag("Profit"),
        "Discount_Band": discount_band("Discount", spec.discount_low_max),
        "Revenue_Per_Unit": per_unit("Sales", "Quantity"),
        "Profit_Per_Unit": per_unit("Profit", "Quantity"),
    }
