"""Quartiles, interquartile fences, clipping and the clip report.

Fences are computed once, by one aggregate over all clipped columns, and come
back to the Spark driver as a handful of numbers (:class:`FenceTable`).  Clipping is
then a plain projection with those numbers as literals -- no join, no
broadcast -- and the clip report counts against exactly the same numbers, so
the two can never disagree, however often the plan is re-run.

Approximate quartiles use Spark's mergeable quantile sketch at 1% rank
error.  Exact quartiles use a distributed selection: each pass counts rows
below sketch pivots exactly, narrowing a value bracket around the target rank
until few enough values remain to sort in one bounded buffer.  No pass holds a
whole column in one task.
"""

from __future__ import annotations

import math
from fractions import Fraction
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.spec import RETAIL

QUARTILES = (0.25, 0.75)


@dataclass(frozen=True)
class Fence:
    column: str
    n: int
    q1: float
    q3: float
    lower: float
    upper: float


def fence_from_quartiles(column: str, n: int, q1: float, q3: float, factor: float) -> Fence:
    iqr = q3 - q1
    return Fence(column, n, q1, q3, q1 - factor * iqr, q3 + factor * iqr)


@dataclass(frozen=True)
class FenceTable:
    """Fences for each clipped column, fixed once and shared by every consumer."""

    fences: tuple[Fence, ...]

    def __getitem__(self, column: str) -> Fence:
        for f in self.fences:
            if f.column == column:
                return f
        raise KeyError(column)

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(f.column for f in self.fences)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(f.column, f.n, f.q1, f.q3, f.lower, f.upper) for f in self.fences]
        return spark.createDataFrame(
            rows, "column_name string, n bigint, q1 double, q3 double, lower double, upper double"
        )


# -- quartiles -------------------------------------------------------------

def approx_quartiles(df: DataFrame, columns: tuple[str, ...] = RETAIL.clipped,
                     rel_error: float = RETAIL.quantile_rel_error,
                     probs: tuple[float, ...] = QUARTILES) -> dict[str, tuple[int, list[float]]]:
    """Per column: (n, estimates) from one pass of mergeable quantile sketches.

    Each estimate is a value of the column whose rank is within
    ``rel_error * n`` of the target.  Columns with no values are absent.
    """
    accuracy = max(1, int(round(1.0 / rel_error)))
    aggs = []
    for i, c in enumerate(columns):
        aggs.append(F.count(c).alias(f"n{i}"))
        aggs.append(F.percentile_approx(c, list(probs), accuracy).alias(f"q{i}"))
    row = df.agg(*aggs).first()
    out = {}
    for i, c in enumerate(columns):
        n = row[f"n{i}"]
        if n:
            out[c] = (n, [float(v) for v in row[f"q{i}"]])
    return out


@dataclass
class _Bracket:
    column: str
    k: int          # 1-based target rank among the column's values
    lo: float | None = None   # exclusive lower bound; None is minus infinity
    hi: float | None = None   # exclusive upper bound; None is plus infinity
    below: int = 0  # values <= lo
    m: int = 0      # values strictly between lo and hi
    a: float | None = None
    b: float | None = None
    value: float | None = None

    def inside(self, v: Column) -> Column:
        cond = v.isNotNull()
        if self.lo is not None:
            cond = cond & (v > F.lit(self.lo))
        if self.hi is not None:
            cond = cond & (v < F.lit(self.hi))
        return cond


def exact_quantiles(df: DataFrame, columns: tuple[str, ...] = RETAIL.clipped,
                    probs: tuple[float | Fraction, ...] = QUARTILES, max_buffer: int = 100_000,
                    accuracy: int = 10_000, max_passes: int = 64) -> dict[str, tuple[int, list[float]]]:
    """Per column: (n, values at ranks ceil(p * n)), exact and never interpolated.

    Each target rank sits in an open value bracket.  A bracket holding at most
    ``max_buffer`` values is sorted in one buffer and the value read off.  A
    larger one gets two sketch pivots near its target; the next pass counts
    exactly how many bracket values lie below and at each pivot, which either
    identifies a pivot as the answer or shrinks the bracket to exclude both
    pivots' values.  Sketch accuracy changes only the number of passes, never
    the result, and every pass handles all brackets of all columns at once.
    """
    delta = 2.0 / accuracy
    # The first pass counts each column and, since the first bracket is the
    # whole column, already sketches pivots around every target rank.
    grid = sorted({min(1.0, max(0.0, p + d)) for p in probs for d in (-delta, delta)})
    first = []
    for i, c in enumerate(columns):
        first.append(F.count(c).alias(f"n{i}"))
        first.append(F.percentile_approx(c, grid, accuracy).alias(f"s{i}"))
    counts = df.agg(*first).first()
    brackets: list[_Bracket] = []
    sizes = {}
    for i, c in enumerate(columns):
        n = counts[f"n{i}"]
        sizes[c] = n
        if not n:
            continue
        pivots = dict(zip(grid, counts[f"s{i}"]))
        for p in probs:
            b = _Bracket(c, max(1, math.ceil(p * n)), m=n)
            if n > max_buffer:
                b.a = float(pivots[min(1.0, max(0.0, p - delta))])
                b.b = float(pivots[min(1.0, max(0.0, p + delta))])
            brackets.append(b)
    for _ in range(max_passes):
        open_ = [b for b in brackets if b.value is None]
        if not open_:
            break
        aggs = []
        for j, b in enumerate(open_):
            v = F.col(b.column)
            inside = b.inside(v)
            r = b.k - b.below
            if b.m <= max_buffer:
                aggs.append(F.element_at(F.array_sort(F.collect_list(F.when(inside, v))), r).alias(f"x{j}"))
            elif b.a is None:
                p = r / b.m
                aggs.append(F.percentile_approx(
                    F.when(inside, v), [max(0.0, p - delta), min(1.0, p + delta)], accuracy).alias(f"x{j}"))
            else:
                aggs.append(F.struct(
                    F.count_if(inside & (v < F.lit(b.a))).alias("lt_a"),
                    F.count_if(inside & (v <= F.lit(b.a))).alias("le_a"),
                    F.count_if(inside & (v < F.lit(b.b))).alias("lt_b"),
                    F.count_if(inside & (v <= F.lit(b.b))).alias("le_b"),
                ).alias(f"x{j}"))
        row = df.agg(*aggs).first()
        for j, b in enumerate(open_):
            x = row[f"x{j}"]
            if b.m <= max_buffer:
                b.value = float(x)
            elif b.a is None:
                b.a, b.b = float(x[0]), float(x[1])
            else:
                r = b.k - b.below
                if x["lt_a"] < r <= x["le_a"]:
                    b.value = b.a
                elif x["lt_b"] < r <= x["le_b"]:
                    b.value = b.b
                elif r <= x["lt_a"]:
                    b.hi, b.m = b.a, x["lt_a"]
                elif r <= x["lt_b"]:
                    b.lo, b.hi, b.below, b.m = b.a, b.b, b.below + x["le_a"], x["lt_b"] - x["le_a"]
                else:
                    b.lo, b.below, b.m = b.b, b.below + x["le_b"], b.m - x["le_b"]
                b.a = b.b = None
    else:
        raise RuntimeError("exact quantile selection did not converge")
    out: dict[str, tuple[int, list[float]]] = {}
    for b in brackets:
        out.setdefault(b.column, (sizes[b.column], []))[1].append(b.value)
    return out


def quartile_frame(spark: SparkSession, quartiles: dict[str, tuple[int, list[float]]]) -> DataFrame:
    rows = [(c, n, qs[0], qs[1]) for c, (n, qs) in quartiles.items()]
    return spark.createDataFrame(rows, "column_name string, n bigint, q1 double, q3 double")


# -- fences ----------------------------------------------------------------

def iqr_fences(df: DataFrame, columns: tuple[str, ...] = RETAIL.clipped,
               factor: float = RETAIL.fence_factor, exact: bool = False,
               rel_error: float = RETAIL.quantile_rel_error) -> FenceTable:
    """Fences at ``factor`` interquartile ranges beyond Q1 and Q3, for every column at once."""
    qs = exact_quantiles(df, columns) if exact else approx_quartiles(df, columns, rel_error)
    return FenceTable(tuple(
        fence_from_quartiles(c, qs[c][0], qs[c][1][0], qs[c][1][1], factor) for c in columns if c in qs
    ))


def fence_frame(spark: SparkSession, fences: FenceTable) -> DataFrame:
    """(column_name, q1, q3, lower, upper) per fenced column."""
    return fences.to_frame(spark).drop("n")


# -- clipping --------------------------------------------------------------

def clip(c: str | Column, lower: float, upper: float) -> Column:
    """min(max(v, lower), upper); NULL stays NULL."""
    v = F.col(c) if isinstance(c, str) else c
    return F.when(v.isNotNull(), F.least(F.greatest(v, F.lit(lower)), F.lit(upper)))


def winsorize(df: DataFrame, fences: FenceTable) -> DataFrame:
    """Clip each fenced column to its fences, keeping every row and column order."""
    fenced = {f.column: f for f in fences.fences}
    return df.select(*[
        clip(c, fenced[c].lower, fenced[c].upper).alias(c) if c in fenced else F.col(c)
        for c in df.columns
    ])


def clip_report(df: DataFrame, fences: FenceTable) -> DataFrame:
    """Per fenced column: the fences and how many values lie below or above them."""
    aggs = []
    for i, f in enumerate(fences.fences):
        v = F.col(f.column)
        aggs += [F.count_if(v < F.lit(f.lower)).alias(f"lo{i}"), F.count_if(v > F.lit(f.upper)).alias(f"hi{i}")]
    if not aggs:
        return df.sparkSession.createDataFrame(
            [], "column_name string, lower double, upper double, clipped_low bigint, clipped_high bigint")
    counts = df.agg(*aggs)
    return counts.select(F.inline(F.array(*[
        F.struct(
            F.lit(f.column).alias("column_name"), F.lit(f.lower).cast("double").alias("lower"),
            F.lit(f.upper).cast("double").alias("upper"),
            F.col(f"lo{i}").alias("clipped_low"), F.col(f"hi{i}").alias("clipped_high"),
        ) for i, f in enumerate(fences.fences)
    ])))


def iqr_filter(df: DataFrame, fences: FenceTable) -> DataFrame:
    """Keep rows whose fenced columns all lie within their fences, ends included."""
    cond = F.lit(True)
    for f in fences.fences:
        cond = cond & F.col(f.column).between(F.lit(f.lower), F.lit(f.upper))
    return df.where(cond)


def quartiles_by_group(df: DataFrame, group: str, value: str,
                       rel_error: float = RETAIL.quantile_rel_error) -> DataFrame:
    """Per group: n and approximate Q1, median and Q3 of ``value``.

    Sketches merge across partitions, so a group holding most rows still costs
    one bounded sketch per partition.
    """
    accuracy = max(1, int(round(1.0 / rel_error)))
    q = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    return (
        df.groupBy(group).agg(F.count(value).alias("n"), q.alias("q"))
        .select(group, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    )
