"""The clean-up job's core: raw order lines to the cleaned, clipped, enriched table.

Plan shape, whatever the input size:

1. Check required columns on the schema (no job).
2. Clean rows: one shuffle (the dedup, with map-side partial aggregation),
   then fused projections and filters.  The result is written once under the
   checkpoint folder, so the fence passes and the output read the same rows
   without repeating the shuffle, even if new uploads land meanwhile.
3. Fences: one aggregate over all clipped columns (more for exact quartiles,
   each a scan of three staged columns), returned as literals.
4. Clip, truncate and derive: a single narrow projection over the staged rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ordersmith.operators import cleaning, enrich, outliers, schema
from ordersmith.session import stage
from ordersmith.spec import RETAIL, RetailSpec


# Column names and types of the enriched table, in order.
ENRICHED_DDL = (
    "Row_ID string, Order_ID string, Order_Date date, Ship_Date date, Ship_Mode string, "
    "Customer_ID string, Customer_Name string, Segment string, Country string, City string, "
    "State string, Postal_Code string, Region string, Product_ID string, Category string, "
    "Sub_Category string, Product_Name string, Sales double, Quantity int, Discount double, "
    "Profit double, Order_Year int, Order_Month int, Order_Quarter int, Order_DayOfWeek string, "
    "Delivery_Days int, Profit_Margin_Pct double, Revenue_Band string, Is_Loss boolean, "
    "Discount_Band string, Revenue_Per_Unit double, Profit_Per_Unit double"
)


@dataclass
class EnrichedTable:
    """The enriched rows together with what produced them."""

    clean: DataFrame              # clean rows, staged
    fences: outliers.FenceTable   # the one fence table used for clipping and its report
    enriched: DataFrame           # clipped rows with the derived columns


def prepare_raw(raw: DataFrame, spec: RetailSpec = RETAIL, with_report: bool = True,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Normalise column names and fail early if a needed column is missing.

    The source-file column and the names in ``keep`` are left as they are.
    """
    keep = tuple(c for c in (spec.source_column, *keep) if c in raw.columns)
    named = schema.normalize_columns(raw, keep=keep)
    return schema.require_columns(named, spec, with_report=with_report)


def clean_stage(raw: DataFrame, spec: RetailSpec = RETAIL, iso_fallback: bool = False,
                staged: bool = True) -> DataFrame:
    """Clean rows of ``raw``, written once under the checkpoint folder when ``staged``."""
    clean = cleaning.clean_rows(prepare_raw(raw, spec), spec, iso_fallback)
    return stage(clean, "clean_rows") if staged else clean


def enrich_clean(clean: DataFrame, fences: outliers.FenceTable, spec: RetailSpec = RETAIL) -> DataFrame:
    """Clip with ``fences``, truncate Quantity, append the derived columns."""
    return (
        outliers.winsorize(clean, fences)
        .transform(enrich.truncate_quantity)
        .transform(lambda d: enrich.add_features(d, spec))
    )


def clean_and_enrich(raw: DataFrame, spec: RetailSpec = RETAIL, exact: bool = False,
                     iso_fallback: bool = False, staged: bool = True) -> EnrichedTable:
    """Raw order lines to the enriched table.

    ``exact`` picks exact quartiles for the fences (repeatable runs); the
    default uses the quantile sketch with ``spec.quantile_rel_error``.
    """
    clean = clean_stage(raw, spec, iso_fallback, staged)
    fences = outliers.iqr_fences(clean, spec.clipped, spec.fence_factor, exact, spec.quantile_rel_error)
    return EnrichedTable(clean, fences, enrich_clean(clean, fences, spec))
