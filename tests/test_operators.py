"""Operators on small frames built here, checked against brute force and the fixtures."""

from __future__ import annotations

import math
import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from curata.functions.names import NameCollisionError
from curata.operators import (
    auto_join,
    deduplicate,
    duplicate_summary,
    exact_quantiles,
    facet_values,
    filter_facets,
    histogram,
    is_empty,
    kpis,
    normalize_columns,
    quantile_bucket,
    stamp_ingestion,
    type_text_columns,
    value_counts,
)
from curata.operators.joins import DuplicateColumnError
from curata.operators.quantiles import approx_quantiles, target_rank

# Responses made up for the test; the last row repeats the second.
RESPONSES = [
    (1, "F", 19, "Arts", 1, 8.0, 2.0),
    (2, "M", 20, "Arts", 2, 7.5, 3.0),
    (3, "F", 20, "Science", 3, 7.0, None),
    (4, "M", 21, "Science", 5, 6.0, 5.0),
    (5, "F", 22, "Science", 8, 5.0, 6.0),
    (6, None, 22, "Law", 9, 4.5, 8.0),
    (7, "M", 23, "Law", None, 7.0, 6.0),
    (2, "M", 20, "Arts", 2, 7.5, 3.0),
]
RESPONSE_SCHEMA = "student_id int, gender string, age int, department string, stress_level int, sleep_duration double, study_hours double"
LEVELS = [(1, 1, 4), (2, 2, 6), (2, 3, 7), (5, 8, 15), (9, 2, 5)]
AT = datetime(2025, 1, 1, tzinfo=timezone.utc)


@pytest.fixture()
def responses(spark):
    return deduplicate(spark.createDataFrame(RESPONSES, RESPONSE_SCHEMA))


def brute_quantile(values, p):
    values = sorted(values)
    n = len(values)
    for i, v in enumerate(values, start=1):
        if i >= p * n - 1e-12 and i >= target_rank(p, n):
            return v


def test_deduplicate_and_cut_points(responses):
    assert responses.count() == 7
    cut, n = exact_quantiles(responses, "stress_level")
    assert cut == [2.0, 5.0] and n == 6


def test_buckets_fixture(responses):
    out, cut = quantile_bucket(responses, "stress_level", rel_error=0)
    labels = {r.student_id: r.stress_bucket for r in out.collect()}
    assert labels == {1: "low", 2: "low", 3: "moderate", 4: "moderate", 5: "high", 6: "high", 7: None}
    ref, _ = quantile_bucket(responses, "stress_level", rel_error=0, null_label="high")
    assert {r.student_id: r.stress_bucket for r in ref.collect()}[7] == "high"


def test_bucket_edge_cases(spark):
    three = spark.createDataFrame([(4.0,), (4.0,), (4.0,)], "x double")
    out, cut = quantile_bucket(three, "x", "b", rel_error=0)
    assert [r.b for r in out.collect()] == ["low"] * 3
    nan = spark.createDataFrame([(1.0,), (3.0,), (float("nan"),)], "x double")
    out, _ = quantile_bucket(nan, "x", "b", rel_error=0)
    assert sorted((r.x if not math.isnan(r.x) else -1, r.b) for r in out.collect())[0] == (-1, None)
    text = spark.createDataFrame([("1",)], "x string")
    out, cut = quantile_bucket(text, "x", "b")
    assert cut is None and out.first().b is None
    empty = spark.createDataFrame([(None,)], "x double")
    assert quantile_bucket(empty, "x", "b", rel_error=0)[1] is None


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_quantiles_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    values = [float(rnd.randint(0, 40)) for _ in range(rnd.randint(1, 300))]
    df = spark.createDataFrame([(v,) for v in values] + [(None,), (float("nan"),)], "x double")
    cut, n = exact_quantiles(df, "x", (0.33, 0.66, 0.5, 1.0))
    assert n == len(values)
    assert cut == [brute_quantile(values, p) for p in (0.33, 0.66, 0.5, 1.0)]


@pytest.mark.parametrize("kind", ["fractions", "far apart", "one neighbour", "infinite"])
def test_exact_quantiles_of_any_values(spark, kind):
    """Values that whole numbers don't tell apart, or that lie too far from each other for equal ranges."""
    rnd = random.Random(7)
    inf, tiny = float("inf"), 5e-324
    values = {
        "fractions": [rnd.random() * 3 for _ in range(3000)] + [1.5] * 900,
        "far apart": [rnd.choice([-1, 1]) * 10 ** rnd.uniform(-300, 308) for _ in range(400)] + [-1.7e308, 1.7e308],
        "one neighbour": [1.0] * 50 + [math.nextafter(1.0, 2)] * 50 + [0.0, -0.0, tiny, tiny * 2],
        "infinite": [-inf] * 30 + [inf] * 30 + [1e9, 2e9, 3e9] * 10,
    }[kind]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(3)
    probs = (0.001, 0.33, 0.5, 0.66, 1.0)
    assert exact_quantiles(df, "x", probs) == ([brute_quantile(values, p) for p in probs], len(values))


def test_approx_quantiles_within_rank_error(spark):
    rnd = random.Random(11)
    values = sorted(float(rnd.randint(1, 10_000)) for _ in range(4000))
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(7)
    cut, n = approx_quantiles(df, "x", (0.33, 0.66), 0.05)
    for q, p in zip(cut, (0.33, 0.66)):
        lo = values.index(q) + 1
        hi = len(values) - values[::-1].index(q)
        assert any(abs(r - p * n) <= 0.05 * n for r in range(lo, hi + 1))


def test_labels_never_fall(spark):
    rnd = random.Random(5)
    df = spark.createDataFrame([(float(rnd.randint(0, 20)),) for _ in range(500)], "x double")
    out, _ = quantile_bucket(df, "x", "b", rel_error=0)
    order = {"low": 0, "moderate": 1, "high": 2}
    rows = sorted((r.x, order[r.b]) for r in out.collect())
    assert all(a[1] <= b[1] for a, b in zip(rows, rows[1:]))


def test_typing_decisions(spark):
    rows = [("12", "12", "1e3", None, "2024-03-05", "2024-03-05 10:11:12", "2024-03-05", "2024-03-05"),
            ("-3.5", "NA", "+5", None, None, "2024-03-05", "2024-02-30", "2024-03-05"),
            ("007", "12", ".5", None, "2024-03-06", "2024-03-06 00:00:01", "2024-03-05", "x")]
    schema = "score string, mixed string, near string, blank string, survey_date string, submit_time string, due_date string, created string"
    df = spark.createDataFrame(rows, schema)
    typed, decided = type_text_columns(df, min_ratio=1.0)
    assert decided == {"score": "double", "survey_date": "date", "submit_time": "timestamp_ntz"}
    types = dict(typed.dtypes)
    assert types["mixed"] == "string" and types["due_date"] == "string" and types["created"] == "string"
    _, loose = type_text_columns(df, min_ratio=0.5)
    assert loose["mixed"] == "double"


def test_normalize_columns_and_collision(spark):
    df = spark.createDataFrame([(1, 2)], "`Student ID` int, `Study-Hours` int")
    assert normalize_columns(df).columns == ["student_id", "study_hours"]
    assert normalize_columns(normalize_columns(df)).columns == ["student_id", "study_hours"]
    with pytest.raises(NameCollisionError):
        normalize_columns(spark.createDataFrame([(1, 2)], "`a-b` int, `a b` int"))


def test_stamp_is_constant(spark):
    df = stamp_ingestion(spark.range(100), AT)
    assert {r.ingested_at for r in df.collect()} == {AT.replace(tzinfo=None)}
    again = stamp_ingestion(df, datetime(2026, 1, 1, tzinfo=timezone.utc))
    assert again.columns == ["id", "ingested_at"]


def _levels(spark):
    return spark.createDataFrame(LEVELS, "student_id int, stress_level int, anxiety_score int")


def test_auto_join_on_student_id(spark, responses):
    left = stamp_ingestion(responses, AT)
    right = stamp_ingestion(_levels(spark), AT)
    out = auto_join(left, right)
    assert out.columns[0] == "student_id"
    assert "stress_level_right" in out.columns and "ingested_at_right" in out.columns
    assert out.count() == 8
    assert out.where(F.col("ingested_at_right").isNotNull()).count() == 4


def test_auto_join_falls_back_and_skips(spark, responses):
    by_level = auto_join(responses, _levels(spark).drop("student_id"))
    assert by_level.count() == 8 and by_level.columns[0] == "stress_level"
    assert by_level.where(F.col("anxiety_score").isNotNull()).count() == 5
    alone = auto_join(responses, _levels(spark).select("anxiety_score"))
    assert alone.count() == 7 and alone.columns == responses.columns


def test_auto_join_rejects_second_clash(spark):
    left = spark.createDataFrame([(1, 2, 3)], "id int, x int, x_right int")
    right = spark.createDataFrame([(1, 5)], "id int, x int")
    with pytest.raises(DuplicateColumnError):
        auto_join(left, right)


@pytest.mark.parametrize("broadcast_bytes", [1 << 30, 0])
@pytest.mark.parametrize("hot", [{"left"}, {"right"}, {"left", "right"}, {"one each"}])
def test_hot_key_split_equals_plain_join(spark, broadcast_bytes, hot):
    # One shared account holds a third of the rows of a side, or of both; the others are ordinary.
    left = [(0 if i % 3 == 0 and hot & {"left", "one each"} else i, i) for i in range(600)] + [(None, -1), (0, 7), (700, 8)]
    right = [(0, 100), (5, 7), (None, 9), (7, 1)] + [(k, k) for k in range(1, 50)]
    right += [(7 if "one each" in hot else 0, i) for i in range(40) if "left" not in hot or "right" in hot]
    l = spark.createDataFrame(left, "id int, v int")
    r = spark.createDataFrame(right, "id int, w int")
    plain = auto_join(l, r, split_hot_keys=False)
    split = auto_join(l, r, hot_min_rows=10, hot_fraction=0.1, max_broadcast_bytes=broadcast_bytes)
    assert sorted(map(tuple, plain.collect()), key=str) == sorted(map(tuple, split.collect()), key=str)
    assert split.count() == sum(max(1, sum(1 for k, _ in right if k == lk and lk is not None)) for lk, _ in left)


def test_dedup_nan_and_idempotence(spark):
    df = spark.createDataFrame([(float("nan"), 1), (float("nan"), 1), (0.0, 1), (-0.0, 1), (None, 1), (None, 1)], "x double, y int")
    once = deduplicate(df)
    assert once.count() == 3 and deduplicate(once).count() == 3
    summary = duplicate_summary({"t": df}).first()
    assert (summary.rows, summary.distinct_rows, summary.repeats) == (6, 3, 3)


def test_kpis_fixture_and_empty(spark, responses):
    row = kpis(responses).first()
    assert (row.rows, row.avg_stress, row.avg_sleep, row.avg_study) == (7, 4.67, 6.43, 5.0)
    empty = kpis(responses.where(F.lit(False))).first()
    assert empty.rows == 0 and empty.avg_stress is None
    half = spark.createDataFrame([(0.125,), (float("nan"),)], "stress_level double")
    assert kpis(half).first().avg_stress == 0.13


def test_histogram_fixture(spark, responses):
    rows = histogram(responses, "stress_level", bins=4).orderBy("bin").collect()
    assert [r.n for r in rows] == [2, 1, 1, 2]
    assert rows[-1].hi == 9.0 and rows[0].lo == 1.0
    const = spark.createDataFrame([(4.0,), (4.0,), (4.0,)], "x double")
    assert [(r.bin, r.n) for r in histogram(const, "x").collect()] == [(0, 3)]
    assert histogram(spark.createDataFrame([(None,)], "x double"), "x").count() == 0


def test_histogram_sums_to_finite_values(spark):
    rnd = random.Random(3)
    vals = [rnd.uniform(-5, 5) for _ in range(999)] + [float("inf"), float("nan"), None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    rows = histogram(df, "x").collect()
    assert len(rows) == 30 and sum(r.n for r in rows) == 999


def test_value_counts_and_facets(spark, responses):
    counts = {r.gender: r.rows for r in value_counts(responses, "gender").collect()}
    assert counts == {"F": 3, "M": 3, None: 1}
    bucketed, _ = quantile_bucket(responses, "stress_level", rel_error=0)
    assert {r.stress_bucket: r.rows for r in value_counts(bucketed, "stress_bucket", dropna=True).collect()} == {
        "high": 2, "low": 2, "moderate": 2
    }
    opts = facet_values(responses, ["gender", "department"], {"gender": ["F"]}).collect()
    got = sorted((r.facet, r.value) for r in opts)
    assert got == [("department", "Arts"), ("department", "Science"), ("gender", "F"), ("gender", "M")]
    chosen = filter_facets(responses, {"gender": ["F"], "department": ["Science"], "missing": ["x"], "age": []})
    assert sorted(r.student_id for r in chosen.collect()) == [3, 5]


def test_is_empty(spark, responses):
    assert is_empty(responses).first().is_empty is False
    assert is_empty(responses.where(F.lit(False))).first().is_empty is True


def test_equal_cut_points_leave_middle_empty(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (1.0,), (1.0,), (2.0,)], "x double")
    out, cut = quantile_bucket(df, "x", "b", rel_error=0)
    assert cut == [1.0, 1.0]
    assert sorted({(r.x, r.b) for r in out.collect()}) == [(1.0, "low"), (2.0, "high")]


def test_cast_modes(spark):
    df = spark.createDataFrame(
        [("12", "2024-03-05", "2024-03-05 10:11:12"), ("007", None, "2024-02-30"), (None, "2024-03-06", "14:22:05")],
        "score string, survey_date string, submit_time string",
    )
    from curata.operators import cast_numeric_strings, cast_temporal_strings

    typed = cast_numeric_strings(df)
    assert dict(typed.dtypes)["score"] == "double" and [r.score for r in typed.collect()] == [12.0, 7.0, None]
    text = cast_numeric_strings(df, mode="text")
    assert [r.score for r in text.collect()] == ["12.0", "7.0", None]
    dates = cast_temporal_strings(df, min_ratio=0.3)
    assert dict(dates.dtypes) == {"score": "string", "survey_date": "date", "submit_time": "timestamp_ntz"}
    legacy = cast_temporal_strings(df, mode="text").collect()
    assert [r.submit_time for r in legacy] == ["2024-03-05", "2024-02-30", "14:22:05"]


def test_facet_options_sorted_on_their_type(spark):
    df = spark.createDataFrame([(10, "b"), (2, "a"), (2, "c"), (None, "")], "year int, course string")
    got = [(r.facet, r.value) for r in facet_values(df, ["year", "course"]).collect()]
    assert got == [("year", "2"), ("year", "10"), ("course", "a"), ("course", "b"), ("course", "c")]


def test_exact_cut_points_ignore_partitioning(spark):
    rnd = random.Random(9)
    df = spark.createDataFrame([(float(rnd.randint(0, 99)),) for _ in range(2000)], "x double")
    cuts = {tuple(exact_quantiles(df.repartition(n), "x")[0]) for n in (1, 3, 13)}
    assert len(cuts) == 1


def test_side_with_long_texts_is_not_broadcast(spark):
    from curata.operators.joins import broadcast_if_small

    texts = spark.range(100).select("id", F.repeat(F.lit("x"), 30_000).alias("text"))
    assert not broadcast_if_small(texts, 2_000_000)[1] and broadcast_if_small(texts, 4_000_000)[1]
    nested = texts.select("id", F.array("text").alias("texts"))
    assert not broadcast_if_small(nested, 2_000_000)[1] and broadcast_if_small(nested.limit(0), 0)[1]
