"""Quantile cut points and labelling by them.

Cut points are actual data values and ignore NULL and NaN.  ``approx_quantiles`` is the
Greenwald-Khanna sketch behind ``percentile_approx`` with a stated relative rank error.
``exact_quantiles`` returns, for each p, the smallest value v with at least p*n values
<= v, and never holds all values in one place: it counts them by ranges, at most some
65,000 of them, and counts the range that holds the rank again by smaller ones until it
has one value.  Small whole numbers need a single count, whatever the number of rows.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.functions.names import quoted
from curata.operators.columns import is_numeric_type

DEFAULT_PROBS = (0.33, 0.66)
DEFAULT_LABELS = ("low", "moderate", "high")

# Ranges that values are counted by, and so about as many rows as a count brings to the driver.
RANGES = 1 << 16


def finite_values(df: DataFrame, col: str) -> DataFrame:
    """One double column ``v`` holding the non-NULL, non-NaN values of ``col``; -0.0 is 0.0."""
    v = F.col(quoted(col)).cast("double") + F.lit(0.0)
    return df.select(v.alias("v")).where(v.isNotNull() & ~F.isnan(v))


def is_numeric_column(df: DataFrame, col: str) -> bool:
    return col in df.columns and is_numeric_type(df.schema[col].dataType)


def target_rank(p: float, n: int) -> int:
    """Smallest rank r (from 1) with r >= p*n, computed exactly in decimal."""
    return max(1, math.ceil(Fraction(str(p)) * n))


def approx_quantiles(df: DataFrame, col: str, probs=DEFAULT_PROBS, rel_error: float = 0.05):
    """(cut points, n) from the sketch; cut points are None when there are no values."""
    accuracy = max(1, int(round(1 / rel_error)))
    row = finite_values(df, col).agg(
        F.percentile_approx("v", list(probs), accuracy).alias("q"), F.count("*").alias("n")
    ).first()
    if not row["n"]:
        return None, 0
    return [float(x) for x in row["q"]], row["n"]


def _counted(values: DataFrame, part: Column) -> DataFrame:
    """(part, n, low, high) for each part of the values, which holds all of them from ``low`` to ``high``."""
    return values.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))


def whole_number_ranges(values: DataFrame) -> DataFrame:
    """Counts of a ``v`` column by whole number, at most 65,537 rows; values beyond 32,768 share the last ones."""
    return _counted(values, F.floor(F.greatest(F.least("v", F.lit(RANGES / 2.0)), F.lit(-RANGES / 2.0))))


def equal_ranges(values: DataFrame, low: float, high: float) -> DataFrame:
    """Counts of the values from ``low`` to ``high`` by 65,536 equal ranges between them.

    The two ends have ranges of their own, so no range holds all values and each is narrower than
    the whole, also where an end is infinite.
    """
    v = F.col("v")
    share = (v / 2 - low / 2) / F.lit(high / 2 - low / 2)
    inner = F.least(F.greatest(F.floor(F.nanvl(share, F.lit(0.0)) * RANGES), F.lit(0)), F.lit(RANGES - 1))
    part = F.when(v == F.lit(low), -1).when(v == F.lit(high), RANGES).otherwise(inner)
    return _counted(values.where(v.between(F.lit(low), F.lit(high))), part)


def _holding(ranges: list[tuple], below: int, rank: int) -> tuple[float, float, int]:
    """The ends of the range that holds ``rank``, and how many values are below it."""
    for low, high, n in sorted(ranges):
        if below + n >= rank:
            return low, high, below
        below += n
    raise ValueError(f"rank {rank} is beyond the {below} values")


def cut_points_from_ranges(values: DataFrame, ranges: list[tuple], probs=DEFAULT_PROBS):
    """(cut points, n) from (low, high, n) for ranges that cover all values of the ``v`` column.

    A range that holds the rank looked for and more than one distinct value is counted again by
    smaller ranges.  Each count divides it, so the search always ends.
    """
    n = sum(r[2] for r in ranges)
    if n == 0:
        return None, 0
    points = []
    for p in probs:
        rank = target_rank(p, n)
        low, high, below = _holding(ranges, 0, rank)
        while low != high:
            low, high, below = _holding([(r.low, r.high, r.n) for r in equal_ranges(values, low, high).collect()], below, rank)
        points.append(low)
    return points, n


def exact_quantiles(df: DataFrame, col: str, probs=DEFAULT_PROBS):
    """(cut points, n): for each p the smallest value with at least p*n values at or below.

    Ties take consecutive ranks, so cut points may coincide.
    """
    values = finite_values(df, col)
    return cut_points_from_ranges(values, [(r.low, r.high, r.n) for r in whole_number_ranges(values).collect()], probs)


def quantiles(df: DataFrame, col: str, probs=DEFAULT_PROBS, rel_error: float = 0.05):
    """Cut points by the sketch, or exactly when ``rel_error`` is 0."""
    if rel_error == 0:
        return exact_quantiles(df, col, probs)
    return approx_quantiles(df, col, probs, rel_error)


def label_by_cut_points(c: Column, cut_points, labels=DEFAULT_LABELS, null_label: str | None = None) -> Column:
    """'low' up to the first cut point, then the next label up to the next, then the last.

    NULL and NaN get ``null_label``.  Equal cut points leave the middle label empty.
    """
    if cut_points is None:
        return F.lit(null_label).cast("string")
    missing = c.isNull() | F.isnan(c)
    expr = F.when(missing, F.lit(null_label).cast("string"))
    for q, label in zip(cut_points, labels):
        expr = expr.when(c <= F.lit(q), F.lit(label))
    return expr.otherwise(F.lit(labels[len(cut_points)]))


def quantile_bucket(
    df: DataFrame,
    col: str,
    out: str = "stress_bucket",
    probs=DEFAULT_PROBS,
    labels=DEFAULT_LABELS,
    rel_error: float = 0.05,
    null_label: str | None = None,
    cut_points=None,
):
    """Add a label column by quantile cut points, computed once and fixed as literals.

    Returns (frame, cut points).  When the column is missing, not numeric or holds no
    values, every label is ``null_label``.  Pass ``cut_points`` to reuse earlier ones.
    """
    if cut_points is None and is_numeric_column(df, col):
        cut_points, _ = quantiles(df, col, probs, rel_error)
    if not is_numeric_column(df, col):
        cut_points = None
        return df.withColumn(out, F.lit(null_label).cast("string")), None
    return df.withColumn(out, label_by_cut_points(F.col(quoted(col)), cut_points, labels, null_label)), cut_points
