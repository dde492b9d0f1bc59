"""Words, drift and estimates on small tables made up for the test, and on the given ones."""

from __future__ import annotations

import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from curata.plans import answers


def test_spellings_and_repeats_of_a_word_count_once(spark):
    apart = unicodedata.normalize("NFD", "Étude")
    rows = [(f"étude {apart} ÉTUDE!", "high"), ("sleep, sleep-2", "low"), ("Étude", "low"), ("?!", "high"), (None, "high"), ("étude", None), ("", "low")]
    got = {r.word: tuple(r)[1:] for r in answers.word_lifts(spark.createDataFrame(rows, "comments string, stress_bucket string")).collect()}
    assert got == {"étude": (2, 1, pytest.approx(1.5)), "sleep": (1, 0, 0.0), "2": (1, 0, 0.0)}
    calm = answers.word_lifts(spark.createDataFrame(rows[1:3], "comments string, stress_bucket string"))
    assert {r.lift for r in calm.collect()} == {None}
    assert answers.word_lifts(calm.selectExpr("word comments", "word stress_bucket").limit(0)).isEmpty()


def test_drift_compares_with_earlier_drops_only(spark):
    listing = spark.createDataFrame([("a", "one", 1), ("b", "two", 2), ("c", "three", 2), ("d", "four", 3)], "path string, folder string, modified_at int")
    rows = [("a", "x"), ("a", None), ("b", "x"), ("b", None), ("c", "y"), ("d", "x"), ("unlisted", "z")]
    got = {r.folder: tuple(r)[2:] for r in answers.drift(spark.createDataFrame(rows, "source_file string, v string"), listing, ["v"]).collect()}
    assert got == {"one": (2, 0, None), "two": (2, 2, 0.0), "three": (1, 2, 1.0), "four": (1, 5, 0.6)}


def test_estimates_are_as_good_as_a_line_and_ignore_the_own_level(spark, sf001):
    got = answers.missing_level_estimates(spark, sf001)
    table = answers.typed_responses(spark, sf001)
    assert got.count() == table.count() and got.where("estimate is null or isnan(estimate)").isEmpty()
    estimated = answers.estimated_levels(table).where("stress_level is not null and sleep_duration is not null")
    x, y, mine = estimated.select("sleep_duration", "stress_level", "estimate").toPandas().to_numpy(float).T
    line = np.polyval(np.polyfit(x, y, 1), x)
    assert ((mine - y) ** 2).mean() <= 1.1 * ((line - y) ** 2).mean()


def test_changing_a_level_leaves_its_estimate(spark):
    rows = [(i, float(i % 9), None if i % 7 == 0 else float("nan") if i % 7 == 1 else i % 5 * 1.0, None if i % 11 == 0 else float(i % 10)) for i in range(60)]
    table = spark.createDataFrame(rows, "student_id long, sleep_duration double, study_hours double, stress_level double")
    at = lambda df: answers.estimated_levels(df).where("student_id = 5").first().estimate
    changed = table.withColumn("stress_level", F.when(F.col("student_id") == 5, 1000.0).otherwise(F.col("stress_level")))
    assert at(table) == pytest.approx(at(changed))
    unknown = answers.estimated_levels(table.withColumn("stress_level", F.lit(None).cast("double")))
    assert unknown.count() == 60 and {r.estimate for r in unknown.collect()} == {None}
