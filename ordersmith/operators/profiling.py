"""Profiles of the raw order lines and of what the clean-up drops.

Every function here is one or two aggregations over the raw table.  Copies of
a row are counted by a group-by on all export columns, whose partial
aggregation collapses copies inside each map task, so a row repeated across a
third of the table still shuffles only one record per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.functions.values import is_null_token, nullify_tokens, parse_fails, parse_mixed_date, parse_number
from ordersmith.operators.cleaning import COPIES, distinct_with_copies, evaluated_once
from ordersmith.spec import RETAIL, RetailSpec

FUNNEL_STAGES = ("read", "dedup", "missing_numbers", "bad_numbers", "bad_dates", "date_order", "winsorize")
QUARANTINE_REASONS = ("duplicate", "missing_number", "bad_number", "bad_date", "ship_before_order")
ROW_FILE, ROW_INDEX = "_row_file", "_row_index"


def _helper(kind: str, column: str) -> str:
    return f"_{kind}_{column}"


def with_rule_helpers(df: DataFrame, spec: RetailSpec = RETAIL, iso_fallback: bool = False) -> DataFrame:
    """Append each core column nulled and parsed once, for :func:`rule_flags` to read.

    Keeping them as their own columns lets every flag refer to them instead
    of repeating the parsing expressions, and :func:`evaluated_once` keeps a
    later filter from pushing the parsing into itself, so each is computed
    once per row.
    """
    tokens = spec.null_tokens
    helpers = []
    for c in spec.numeric:
        nulled = nullify_tokens(c, tokens)
        helpers += [nulled.alias(_helper("n", c)), parse_number(nulled).alias(_helper("p", c))]
    for c in spec.date_columns:
        helpers.append(parse_mixed_date(nullify_tokens(c, tokens), iso_fallback).alias(_helper("d", c)))
    return evaluated_once(df, [F.col(c) for c in df.columns] + helpers)


def rule_flags(spec: RetailSpec = RETAIL) -> dict[str, Column]:
    """Which clean-up rule a row with :func:`with_rule_helpers` columns breaks first.

    Each flag is true only when every earlier rule passed, so at most one is true.
    """
    missing = F.lit(False)
    bad_number = F.lit(False)
    for c in spec.numeric:
        missing = missing | F.col(_helper("n", c)).isNull()
        bad_number = bad_number | F.col(_helper("p", c)).isNull()
    od, sd = (F.col(_helper("d", c)) for c in spec.date_columns)
    bad_date = od.isNull() | sd.isNull()
    return {
        "missing_number": missing,
        "bad_number": ~missing & bad_number,
        "bad_date": ~missing & ~bad_number & bad_date,
        "ship_before_order": ~missing & ~bad_number & ~bad_date & (sd < od),
    }


def first_failed_rule(spec: RetailSpec = RETAIL) -> Column:
    """The name of the first rule a row breaks, or NULL for a clean row (needs the helpers)."""
    reason = F.lit(None).cast("string")
    for name, flag in reversed(list(rule_flags(spec).items())):
        reason = F.when(flag, F.lit(name)).otherwise(reason)
    return reason


def row_funnel(raw: DataFrame, spec: RetailSpec = RETAIL) -> DataFrame:
    """Rows kept and dropped at each cleaning stage, from one pass over the raw rows."""
    return funnel_from_distinct(distinct_with_copies(raw, spec), spec)


def funnel_from_distinct(distinct: DataFrame, spec: RetailSpec = RETAIL) -> DataFrame:
    """The row funnel from distinct rows carrying their copy count (``_copies``)."""
    distinct = with_rule_helpers(distinct, spec)
    flags = rule_flags(spec)
    totals = distinct.agg(
        F.sum(COPIES).alias("read"),
        F.count(F.lit(1)).alias("dedup"),
        *[F.count_if(flag).alias(name) for name, flag in flags.items()],
    )
    read = F.coalesce(F.col("read"), F.lit(0)).cast("bigint")
    kept = [read, F.col("dedup")]
    for name in flags:
        kept.append(kept[-1] - F.col(name))
    kept.append(kept[-1])
    rows = []
    for i, stage_name in enumerate(FUNNEL_STAGES):
        dropped = F.lit(0).cast("bigint") if i == 0 else kept[i - 1] - kept[i]
        rows.append(F.struct(
            F.lit(i + 1).alias("step"), F.lit(stage_name).alias("stage"),
            kept[i].cast("bigint").alias("kept"), dropped.cast("bigint").alias("dropped"),
        ))
    return totals.select(F.inline(F.array(*rows)))


def with_row_uid(df: DataFrame) -> DataFrame:
    """Tag each row of a file-based DataFrame with its file and index in that file.

    The pair is unique and deterministic: a recomputed task gives every row
    the same id again, which a generated id would not guarantee.
    """
    return df.select("*", F.col("_metadata.file_path").alias(ROW_FILE),
                     F.col("_metadata.row_index").alias(ROW_INDEX))


KEEPER = "_keeper"


def distinct_with_keepers(raw: DataFrame, spec: RetailSpec = RETAIL) -> DataFrame:
    """Distinct raw rows with their copy count and the lowest row id among the copies.

    ``raw`` must carry the unique row id of :func:`with_row_uid`.
    """
    return raw.groupBy(*spec.columns).agg(
        F.count(F.lit(1)).alias(COPIES),
        F.min(F.struct(F.col(ROW_FILE), F.col(ROW_INDEX))).alias(KEEPER),
    )


def quarantine_bad_rows(raw: DataFrame, spec: RetailSpec = RETAIL, distinct: DataFrame | None = None) -> DataFrame:
    """Every raw row the clean-up drops, with the first rule it breaks.

    ``raw`` must carry the unique row id of :func:`with_row_uid`; ``distinct``
    is :func:`distinct_with_keepers` of it, computed here unless given.  Of k
    equal rows one (the lowest id) is kept and k-1 are duplicates.  Rules are
    judged once per distinct row, and the verdicts reach the raw rows by a
    join on the unique row id, so the join keys never skew, however many
    copies one row has.
    """
    cols = list(spec.columns)
    distinct = distinct if distinct is not None else distinct_with_keepers(raw, spec)
    verdicts = with_rule_helpers(distinct, spec).select(
        F.col(KEEPER)[ROW_FILE].alias(ROW_FILE), F.col(KEEPER)[ROW_INDEX].alias(ROW_INDEX),
        F.coalesce(first_failed_rule(spec), F.lit("")).alias("_verdict"),
    )
    out_cols = cols + ([spec.source_column] if spec.source_column in raw.columns else [])
    tagged = raw.select(*out_cols, ROW_FILE, ROW_INDEX).join(verdicts, [ROW_FILE, ROW_INDEX], "left")
    reason = F.when(F.col("_verdict").isNull(), F.lit("duplicate")) \
        .when(F.col("_verdict") != "", F.col("_verdict"))
    return tagged.select(*out_cols, reason.alias("reason")).where(F.col("reason").isNotNull())


def quarantine_by_file(quarantined: DataFrame, spec: RetailSpec = RETAIL) -> DataFrame:
    """Per upload and rule: how many of its rows were quarantined."""
    return quarantined.groupBy(spec.source_column, "reason").agg(F.count(F.lit(1)).alias("rows"))


def raw_null_profile(raw: DataFrame, spec: RetailSpec = RETAIL) -> DataFrame:
    """Per export column: rows, real NULLs, null-like tokens and their combined share."""
    cols = list(spec.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"n{i}"),
                 F.count_if(is_null_token(c, spec.null_tokens)).alias(f"t{i}")]
    totals = raw.agg(*aggs)
    return totals.select(F.inline(F.array(*[
        F.struct(
            F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), F.col("_rows").alias("rows"),
            F.col(f"n{i}").alias("nulls"), F.col(f"t{i}").alias("tokens"),
            F.try_divide(F.col(f"n{i}") + F.col(f"t{i}"), F.col("_rows").cast("double")).alias("missing_share"),
        ) for i, c in enumerate(cols)
    ])))


def cast_failure_values(rows: DataFrame, spec: RetailSpec = RETAIL) -> DataFrame:
    """Distinct raw texts that fail number parsing, per core number column, with row counts."""
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), parse_fails(c).alias("fails"))
        for c in spec.numeric
    ])
    return (
        rows.select(F.inline(F.filter(pairs, lambda s: s["fails"])))
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    )


def conflicting_row_versions(raw: DataFrame, spec: RetailSpec = RETAIL) -> DataFrame:
    """Row IDs that occur with more than one distinct version of the export columns."""
    return versions_from_distinct(distinct_with_copies(raw, spec), spec)


def versions_from_distinct(distinct: DataFrame, spec: RetailSpec = RETAIL) -> DataFrame:
    """Conflicting Row IDs from distinct rows carrying their copy count (``_copies``)."""
    key = spec.columns[0]
    return (
        distinct.groupBy(key).agg(F.count(F.lit(1)).alias("versions"), F.sum(COPIES).alias("copies"))
        .where(F.col("versions") > 1)
    )
