"""Column roles and thresholds of the retail order-line export.

Every operator takes its column names and constants as arguments; this module
holds the defaults for the standard export in one frozen object.
"""

from __future__ import annotations

from dataclasses import dataclass

# The 21 columns of the standard order-line export, in export order, after
# name normalisation.
EXPORT_COLUMNS = (
    "Row_ID", "Order_ID", "Order_Date", "Ship_Date", "Ship_Mode",
    "Customer_ID", "Customer_Name", "Segment", "Country", "City", "State",
    "Postal_Code", "Region", "Product_ID", "Category", "Sub_Category",
    "Product_Name", "Sales", "Quantity", "Discount", "Profit",
)

# Text values that mean "missing" in the exports; matched exactly, without
# trimming or case folding.
NULL_TOKENS = ("", "NULL", "null", "N/A", "n/a", "NA", "na", "NaN", "nan")

# The eleven derived columns, in the order they are appended.
DERIVED_COLUMNS = (
    "Order_Year", "Order_Month", "Order_Quarter", "Order_DayOfWeek",
    "Delivery_Days", "Profit_Margin_Pct", "Revenue_Band", "Is_Loss",
    "Discount_Band", "Revenue_Per_Unit", "Profit_Per_Unit",
)


@dataclass(frozen=True)
class RetailSpec:
    """Roles of the export's columns and the constants of the clean-up."""

    columns: tuple[str, ...] = EXPORT_COLUMNS
    # Needed by the clean-up itself, and by its report.
    required: tuple[str, ...] = ("Sales", "Profit", "Quantity", "Discount", "Order_Date", "Ship_Date")
    report_required: tuple[str, ...] = ("Category",)
    numeric: tuple[str, ...] = ("Sales", "Profit", "Quantity", "Discount")
    order_date: str = "Order_Date"
    ship_date: str = "Ship_Date"
    clipped: tuple[str, ...] = ("Sales", "Profit", "Quantity")
    null_tokens: tuple[str, ...] = NULL_TOKENS
    fence_factor: float = 1.5
    quantile_rel_error: float = 0.01
    # Revenue bands: below the first bound Low, below the second Medium, else High.
    revenue_bounds: tuple[float, float] = (100.0, 500.0)
    # Discounts up to and including this value are Low; above it High.
    discount_low_max: float = 0.2
    # Source-file column carried by the raw table; never part of a row's identity.
    source_column: str = "source_file"

    @property
    def date_columns(self) -> tuple[str, str]:
        return (self.order_date, self.ship_date)

    @property
    def output_columns(self) -> tuple[str, ...]:
        return tuple(self.columns) + DERIVED_COLUMNS


RETAIL = RetailSpec()
