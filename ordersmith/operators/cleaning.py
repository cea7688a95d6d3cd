"""Row-level clean-up of raw order lines, in the order the job applies it.

dedup on raw text -> null-like tokens to NULL -> drop rows missing a core
number -> parse numbers, drop failures -> parse mixed dates, drop failures ->
keep rows shipped on or after their order date.

Dedup runs on the raw text, before any other step, so rows that differ only
in spelling (``5`` and ``5.0``) both survive it.  Every other step is a
projection or filter: Spark fuses them into one code-generated stage after the
dedup shuffle, and partial aggregation ahead of that shuffle collapses copies
map-side, however many copies a single row has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.functions.values import nullify_tokens, parse_mixed_date, parse_number
from ordersmith.spec import RETAIL, RetailSpec


def evaluated_once(df: DataFrame, columns: list) -> DataFrame:
    """``df.select(*columns)``, computed once even when a filter reads the results.

    Catalyst pushes a filter below the projection it reads, substituting the
    projected expressions, so a filter on freshly parsed values would parse
    everything twice.  Producing the values from a one-row generator
    (``inline`` of a one-element array) keeps the filter above them.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def export_columns(df: DataFrame, spec: RetailSpec = RETAIL) -> DataFrame:
    """The export's columns only, in export order (the source file is dropped)."""
    return df.select(*spec.columns)


def drop_duplicates(df: DataFrame, spec: RetailSpec = RETAIL) -> DataFrame:
    """One row per distinct combination of the export columns, compared as raw text."""
    return export_columns(df, spec).dropDuplicates(list(spec.columns))


def nullify_sentinels(df: DataFrame, spec: RetailSpec = RETAIL, columns: list[str] | None = None) -> DataFrame:
    """NULL every value equal to a null-like token, in every (or the given) string column."""
    targets = set(columns if columns is not None else
                  [f.name for f in df.schema.fields if f.dataType.typeName() == "string"])
    return df.select(*[
        nullify_tokens(c, spec.null_tokens).alias(c) if c in targets else F.col(c) for c in df.columns
    ])


def drop_null_rows(df: DataFrame, columns: list[str] | tuple[str, ...] = RETAIL.numeric) -> DataFrame:
    """Drop rows where any of ``columns`` is NULL (or NaN, for doubles)."""
    return df.dropna(subset=list(columns))


def cast_numeric(df: DataFrame, spec: RetailSpec = RETAIL) -> DataFrame:
    """Parse the core numbers to double and drop rows where any fails to parse."""
    typed = evaluated_once(df, [parse_number(c).alias(c) if c in spec.numeric else F.col(c) for c in df.columns])
    return drop_null_rows(typed, spec.numeric)


def parse_dates(df: DataFrame, spec: RetailSpec = RETAIL, iso_fallback: bool = False) -> DataFrame:
    """Order and ship dates to DATE by separator-chosen formats; failures are NULL."""
    dates = set(spec.date_columns)
    return df.select(*[
        parse_mixed_date(c, iso_fallback).alias(c) if c in dates else F.col(c) for c in df.columns
    ])


COPIES = "_copies"


def distinct_with_copies(raw: DataFrame, spec: RetailSpec = RETAIL) -> DataFrame:
    """One row per distinct raw row, with how many copies of it the input holds."""
    return export_columns(raw, spec).groupBy(*spec.columns).agg(F.count(F.lit(1)).alias(COPIES))


def typed_columns(spec: RetailSpec = RETAIL, iso_fallback: bool = False) -> list:
    """The export columns with null tokens nulled, numbers and dates parsed."""
    out = []
    for c in spec.columns:
        v = nullify_tokens(c, spec.null_tokens)
        if c in spec.numeric:
            v = parse_number(v)
        elif c in spec.date_columns:
            v = parse_mixed_date(v, iso_fallback)
        out.append(v.alias(c))
    return out


def valid_row(spec: RetailSpec = RETAIL) -> F.Column:
    """A typed row passes every row rule: four numbers, two dates, shipped on or after ordered."""
    cond = F.col(spec.ship_date) >= F.col(spec.order_date)
    for c in (*spec.numeric, *spec.date_columns):
        cond = cond & F.col(c).isNotNull()
    return cond


def clean_distinct(distinct: DataFrame, spec: RetailSpec = RETAIL, iso_fallback: bool = False,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed, valid rows from the output of :func:`distinct_with_copies` (plus columns ``keep``)."""
    typed = evaluated_once(distinct, [*typed_columns(spec, iso_fallback), *[F.col(c) for c in keep], F.col(COPIES)])
    passes = F.col(COPIES) * F.coalesce(valid_row(spec).cast("int"), F.lit(0)) > 0
    return typed.where(passes).drop(COPIES)


def clean_rows(raw: DataFrame, spec: RetailSpec = RETAIL, iso_fallback: bool = False) -> DataFrame:
    """Raw order lines to typed, valid rows, before outlier handling.

    Equivalent to the step-by-step chain (dedup, null tokens, missing numbers,
    number parsing, date parsing, missing dates, date order), planned as one
    aggregate, one projection and one filter.  The filter is tied to the
    dedup's copy count so that Catalyst keeps it above the dedup, and the
    typed values are evaluated once (:func:`evaluated_once`): the parsing runs
    once per distinct row, in the parallel post-shuffle tasks.
    """
    return clean_distinct(distinct_with_copies(raw, spec), spec, iso_fallback)


def date_failures(parsed: DataFrame, spec: RetailSpec = RETAIL) -> DataFrame:
    """Per date column, the rows whose parsed date is NULL (already-missing values count)."""
    od, sd = spec.date_columns
    counts = parsed.agg(
        F.count_if(F.col(od).isNull()).alias("o"), F.count_if(F.col(sd).isNull()).alias("s")
    )
    return counts.select(F.inline(F.array(
        F.struct(F.lit(od).alias("column_name"), F.col("o").alias("failures")),
        F.struct(F.lit(sd).alias("column_name"), F.col("s").alias("failures")),
    )))


def date_order_violations(parsed: DataFrame, spec: RetailSpec = RETAIL) -> DataFrame:
    """Rows with both dates parsed whose ship date is strictly before the order date."""
    od, sd = F.col(spec.order_date), F.col(spec.ship_date)
    return parsed.agg(F.count_if(od.isNotNull() & sd.isNotNull() & (sd < od)).alias("violations"))
