"""Column expressions that read messy export text: null tokens, numbers, dates.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number: optional sign, digits with an optional fraction (or a point and
# digits), then an optional exponent.  Thousands separators, currency and
# percent signs, parentheses, words, NaN and Infinity do not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Month-first dates: exactly two-digit month and day with dashes, or one- or
# two-digit month and day with slashes; always a four-digit year.
DASH_DATE_PATTERN = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"
DASH_DATE_FORMAT = "MM-dd-yyyy"
SLASH_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
SLASH_DATE_FORMAT = "M/d/yyyy"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_DATE_FORMAT = "yyyy-MM-dd"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nullify_tokens(c: str | Column, tokens: Iterable[str]) -> Column:
    """The value, or NULL when it equals one of ``tokens`` exactly."""
    col = _col(c)
    return F.when(~col.isin(list(tokens)), col)


def is_null_token(c: str | Column, tokens: Iterable[str]) -> Column:
    """True when the value equals one of ``tokens`` exactly (NULL stays false)."""
    return F.coalesce(_col(c).isin(list(tokens)), F.lit(False))


def number_text(c: str | Column) -> Column:
    """The value with edge spaces removed, or NULL unless it is a plain number."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed)


def parse_number(c: str | Column) -> Column:
    """Parse plain decimal or scientific text to double; anything else is NULL."""
    return number_text(c).try_cast("double")


def parse_fails(c: str | Column) -> Column:
    """True for a non-NULL value that :func:`parse_number` rejects."""
    col = _col(c)
    return col.isNotNull() & number_text(col).isNull()


def parse_mixed_date(c: str | Column, iso_fallback: bool = False) -> Column:
    """Parse month-first dates, choosing the format by separator.

    A value containing ``-`` is read only as ``MM-dd-yyyy``; otherwise one
    containing ``/`` only as ``M/d/yyyy``.  ISO ``yyyy-MM-dd`` contains a dash
    and so fails, unless ``iso_fallback`` accepts that exact form.  Impossible
    calendar dates, white space and two-digit years give NULL.
    """
    col = _col(c)
    dash = F.when(col.rlike(DASH_DATE_PATTERN), F.try_to_date(col, DASH_DATE_FORMAT))
    if iso_fallback:
        dash = F.coalesce(dash, F.when(col.rlike(ISO_DATE_PATTERN), F.try_to_date(col, ISO_DATE_FORMAT)))
    slash = F.when(col.rlike(SLASH_DATE_PATTERN), F.try_to_date(col, SLASH_DATE_FORMAT))
    return F.when(col.contains("-"), dash).when(col.contains("/"), slash)
