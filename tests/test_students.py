"""As-of join, least squares and spellings against plain Python and numpy."""

from __future__ import annotations

import random
import unicodedata
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from curata.operators.asof import asof_join
from curata.operators.fit import linear_fit
from curata.operators.spellings import spelling_labels
from curata.plans import students


@pytest.mark.parametrize("period", ["week", "month", "year"])
def test_latest_earlier_row(spark, period):
    """One key holds most rows of both sides."""
    rng, start = random.Random(1), date(2025, 12, 20)
    day = lambda: rng.choice([None, *[start + timedelta(d) for d in range(0, 90, 3)]])
    left = [(rng.choice([7, 7, 7, 1, 2, 3, None]), day(), i) for i in range(800)]
    right = [(rng.choice([7, 7, 7, 1, 2, None]), day(), rng.choice([None, 1.0, 2.0, 3.0])) for _ in range(60)]
    got = asof_join(
        spark.createDataFrame(left, "k int, t date, period int"), spark.createDataFrame(right, "k int, seen date, level double"), "k", "t", "seen", {"row": "seen", "v": "level"}, period
    )
    assert got.columns == ["k", "t", "period", "row", "v"]
    want = []
    for k, t, i in left:
        fits = [(d, v is not None, v) for key, d, v in right if None not in (k, t, d) and key == k and d <= t]
        best = max(fits, key=lambda x: (x[0], x[1], x[2] or 0), default=(None, None, None))
        want.append((k, t, i, best[0], best[2]))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[2]) == want


def test_asof_join_names_clashing_columns(spark):
    table = spark.createDataFrame([(1, date(2025, 1, 1), 2)], "k int, t date, v int")
    with pytest.raises(ValueError, match="v"):
        asof_join(table, table, "k", "t", "t", {"v": "v"})


def test_fit_equals_an_independent_solver(spark):
    rng = np.random.default_rng(2)
    x = np.concatenate([rng.integers(0, 30, (500, 3)), rng.normal(1e6, 1, (500, 1))], 1)
    y = 4 + x @ [0.5, -2, 0, 1e-3] + rng.normal(size=500)
    rows = [(*map(float, r), float(t)) for r, t in zip(x, y)] + [(1.0, None, 1.0, 1.0, 1.0), (1.0, 1.0, 1.0, float("nan"), 1.0)]
    table = spark.createDataFrame(rows, "a double, b double, c double, `d.e` double, y double").repartition(5)
    fit = linear_fit(table, "y", ["a", "b", "c", "d.e"])
    design = np.column_stack([np.ones(500), x - x.mean(0)])
    want, left, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert fit.n == 500 and list(fit.coefficients.values()) == pytest.approx(want[1:], rel=1e-6)
    assert fit.intercept == pytest.approx(want[0] - want[1:] @ x.mean(0), rel=1e-6)
    assert fit.r2 == pytest.approx(1 - left[0] / ((y - y.mean()) ** 2).sum())


def test_fit_of_dependent_constant_and_missing_rows(spark):
    table = spark.range(40).select(F.col("id").alias("a"), (2 * F.col("id") + 1).alias("b"), F.lit(3).alias("c"), (5 - F.col("id")).alias("y"))
    fit = linear_fit(table, "y", ["a", "b", "c"])
    at = lambda i: fit.intercept + fit.coefficients["a"] * i + fit.coefficients["b"] * (2 * i + 1) + fit.coefficients["c"] * 3
    assert [at(i) for i in range(40)] == pytest.approx([5 - i for i in range(40)]) and fit.r2 == pytest.approx(1)
    one = linear_fit(table.where("a = 4"), "y", ["a", "b"])
    assert one.n == 1 and one.r2 is None and one.intercept + 4 * one.coefficients["a"] + 9 * one.coefficients["b"] == pytest.approx(1)
    none = linear_fit(table.limit(0), "y", ["a", "b"])
    assert (none.n, none.intercept, none.r2, none.coefficients) == (0, None, None, {"a": None, "b": None})


def test_fit_over_the_given_tables(spark, sf001):
    rows = {r.term: r for r in students.assessed_stress_fit(spark, sf001).collect()}
    table = students.curated_assessments(spark, sf001).df.select("stress_level", *students.SCORES).dropna().toPandas().to_numpy(float)
    want = np.linalg.lstsq(np.column_stack([np.ones(len(table)), table[:, 1:]]), table[:, 0], rcond=None)[0]
    assert [rows[t].coefficient for t in ("intercept", *students.SCORES)] == pytest.approx(want) and {r.n for r in rows.values()} == {len(table)}


def test_spellings_share_a_label(spark):
    """Composed and decomposed accents, case and spaces; the last value has a letter of its own."""
    apart = unicodedata.normalize("NFD", "Économie")
    rows = [
        ("d", "Économie", 3), ("d", apart, 3), ("d", " économie", 2), ("d", "Economie", 9), ("d", "   ", 5), ("d", None, 4), ("d", "", 1),
        ("d", "Computer  Science", 1), ("d", "computer\tscience", 1), ("g", "computer science", 7), ("g", "F", 1), ("g", "Female", 1),
    ]
    got = {(r.facet, r.value): r.label for r in spelling_labels(spark.createDataFrame(rows, "facet string, value string, rows long")).collect()}
    accents = dict.fromkeys([("d", "Économie"), ("d", apart), ("d", " économie")], apart)
    spaces = dict.fromkeys([("d", "Computer  Science"), ("d", "computer\tscience")], "Computer  Science")
    assert got == accents | spaces | {("d", "Economie"): "Economie", ("g", "computer science"): "computer science", ("g", "F"): "F", ("g", "Female"): "Female"}
