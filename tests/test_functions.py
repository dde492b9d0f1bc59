"""Header rules, cell parsing and CSV field splitting on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curata.functions import csv as csvf
from curata.functions.names import NameCollisionError, light_case, rename_all, snake_case
from curata.functions.text import date_text, double_text, iso_date, iso_timestamp, plain_number


@pytest.mark.parametrize(
    "raw, snake, light",
    [
        (" Stress Level ", "stress_level", "stress_level"),
        ("Study-Hours", "study_hours", "study-hours"),
        ("Sleep (hrs/night)", "sleep_hrs_night", "sleep_(hrs/night)"),
        ("Q1. Feeling anxious?", "q1__feeling_anxious?", "q1._feeling_anxious?"),
        ("StressLevel", "stresslevel", "stresslevel"),
        ("Student ID", "student_id", "student_id"),
    ],
)
def test_header_rules(raw, snake, light):
    assert snake_case(raw) == snake
    assert light_case(raw) == light


def test_collision_is_an_error():
    with pytest.raises(NameCollisionError):
        rename_all(["a-b", "a b"], "snake")
    assert rename_all(["a-b", "a b"], "light") == ["a-b", "a_b"]


@given(st.text(max_size=30))
@settings(max_examples=200)
def test_snake_rule_is_idempotent(name):
    once = snake_case(name)
    assert snake_case(once) == once


def test_cell_parsing(spark):
    cells = ["12", "-3.5", "007", None, "NA", "1e3", "+5", ".5", "5.", " 7", "7,5", "7.5 hrs", "", "7\n"]
    df = spark.createDataFrame([(c,) for c in cells], "s string")
    got = {r.s: r.v for r in df.select("s", plain_number(F.col("s")).alias("v")).collect()}
    assert got["12"] == 12.0 and got["-3.5"] == -3.5 and got["007"] == 7.0
    for bad in ["NA", "1e3", "+5", ".5", "5.", " 7", "7,5", "7.5 hrs", "", "7\n"]:
        assert got[bad] is None, bad
    text = {r.s: r.t for r in df.select("s", double_text(F.col("s")).alias("t")).collect()}
    assert text["007"] == "7.0" and text["NA"] == "NA" and text[None] is None


def test_calendar_parsing(spark):
    cells = [
        "2024-03-05",
        "2024-03-05 10:11:12",
        "2024-03-05T10:11:12",
        "2025-09-31",
        "2026-02-30 10:00:00",
        "03/10/2025",
        "14:22:05",
        " 2024-03-05",
        "2024-03-05 24:00:00",
        None,
    ]
    df = spark.createDataFrame([(c,) for c in cells], "s string")
    rows = {
        r.s: (r.ts, r.d, r.t)
        for r in df.select("s", iso_timestamp(F.col("s")).alias("ts"), iso_date(F.col("s")).alias("d"), date_text(F.col("s")).alias("t")).collect()
    }
    assert rows["2024-03-05"][0] == dt.datetime(2024, 3, 5)
    assert rows["2024-03-05T10:11:12"][0] == dt.datetime(2024, 3, 5, 10, 11, 12)
    assert rows["2024-03-05 10:11:12"][1] == dt.date(2024, 3, 5)
    assert rows["2024-03-05 10:11:12"][2] == "2024-03-05"
    for bad in ["2025-09-31", "2026-02-30 10:00:00", "03/10/2025", "14:22:05", " 2024-03-05", "2024-03-05 24:00:00"]:
        assert rows[bad][0] is None and rows[bad][1] is None, bad
        assert rows[bad][2] == bad


def test_timestamp_type_is_zone_free(spark):
    df = spark.createDataFrame([("2024-03-31 02:30:00",)], "s string")
    assert df.select(iso_timestamp(F.col("s")).alias("t")).schema["t"].dataType.simpleString() == "timestamp_ntz"


def test_csv_fields(spark):
    # Lines made up for the test: quoting, doubled quotes, empty and extra fields.
    lines = [
        'a,"b,c",,"d""e",',
        '"x"',
        ",lead",
        'bad"quote,x',
        '"open,never closed',
    ]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = {r.line: (r.ok, r.f) for r in df.select("line", csvf.is_well_formed(F.col("line")).alias("ok"), csvf.fields(F.col("line")).alias("f")).collect()}
    assert got[lines[0]] == (True, ["a", "b,c", None, 'd"e', None])
    assert got[lines[1]] == (True, ["x"])
    assert got[lines[2]] == (True, [None, "lead"])
    assert got[lines[3]][0] is False
    assert got[lines[4]][0] is False


def test_long_quoted_field_does_not_overflow(spark):
    long = '"' + ("word, " * 8000) + '""quoted""' + '"'
    df = spark.createDataFrame([(f"1,{long},2",)], "line string")
    row = df.select(csvf.is_well_formed(F.col("line")).alias("ok"), F.size(csvf.fields(F.col("line"))).alias("n")).first()
    assert row.ok and row.n == 3
