"""Win back order lines that were set aside only because a number or date is written unusually."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.functions.values import nullify_tokens, parse_mixed_date, parse_number
from ordersmith.operators.cleaning import evaluated_once
from ordersmith.spec import RETAIL, RetailSpec

REPAIRABLE = ("bad_number", "bad_date")

# Plain or with commas between groups of three, after a currency and before a percent sign.
AMOUNT = r"(\$|USD )?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?%?"
AMOUNT_PATTERN = rf"^(-?{AMOUNT}|\({AMOUNT}\))\z"

# Forms of a date, each with the format that reads it.
DATE_FORMS = {
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z": "yyyy-MM-dd",
    r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z": "yyyy/MM/dd",
    r"^[0-9]{8}\z": "yyyyMMdd",
    r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z": "M-d-yyyy",
    r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z": "M/d/yyyy",
}


def read_amount(c: str) -> Column:
    """A number with a currency, a percent sign, commas or accounting parentheses; anything else is NULL."""
    text = F.trim(F.col(c))
    size = F.regexp_replace(text, r"[^0-9.]", "").try_cast("double")
    size = F.when(text.contains("%"), size / 100).otherwise(size)
    return F.when(text.rlike(AMOUNT_PATTERN), F.when(text.rlike(r"^[-(]"), -size).otherwise(size))


def read_date(c: str) -> Column:
    """A real date in one of the usual forms; anything else is NULL."""
    text = F.trim(F.col(c))
    return F.coalesce(*[F.when(text.rlike(pattern), F.try_to_date(text, form)) for pattern, form in DATE_FORMS.items()])


@dataclass
class Repairs:
    """What became of the rows set aside."""

    lines: DataFrame      # the order lines won back, typed like clean rows
    cells: DataFrame      # every repaired cell: source_file, Row_ID, column_name, old_text, new_value
    remaining: DataFrame  # the rows that stay set aside, unchanged


def repair_bad_rows(quarantined: DataFrame, spec: RetailSpec = RETAIL) -> Repairs:
    """Repair the rows of ``quarantined`` that broke a number or date rule.

    A cell that the clean-up can read keeps that value.  A row comes back only if all its
    numbers and dates can then be read and it wasn't shipped before it was ordered.
    """
    values = []
    for c in spec.columns:
        known = F.col(c)
        if c in spec.numeric:
            known = F.coalesce(parse_number(c), read_amount(c))
        elif c in spec.date_columns:
            known = F.coalesce(parse_mixed_date(c), read_date(c))
        values.append(F.when(nullify_tokens(c, spec.null_tokens).isNotNull(), known).alias(c))
    tried = evaluated_once(quarantined, [F.struct(*values).alias("line"), F.struct(*quarantined.columns).alias("old")])
    wrong = F.col("old.reason").isin(*REPAIRABLE)
    whole = F.col("line").isNotNull()
    for c in (*spec.numeric, *spec.date_columns):
        whole = whole & F.col(f"line.{c}").isNotNull()
    back = wrong & F.coalesce(whole & (F.col(f"line.{spec.ship_date}") >= F.col(f"line.{spec.order_date}")), F.lit(False))
    judged = tried.withColumn("back", back)

    read = {c: parse_number(F.col(f"old.{c}")) for c in spec.numeric} | {c: parse_mixed_date(F.col(f"old.{c}")) for c in spec.date_columns}
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_text"), F.col(f"line.{c}").cast("string").alias("new_value"),
                               usual.isNull().alias("repaired")) for c, usual in read.items()])
    key = spec.columns[0]
    return Repairs(
        judged.where("back").select("line.*"),
        judged.where("back").select(F.col(f"old.{spec.source_column}"), F.col(f"old.{key}"), F.inline(cells)).where("repaired").drop("repaired"),
        judged.where("not back").select("old.*"))
