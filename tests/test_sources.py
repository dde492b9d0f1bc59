"""CSV and Parquet sources and sinks, on small files the tests write."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from curata.operators import kpis, value_counts
from curata.operators.quantiles import exact_quantiles
from curata.plans.curation import build_from_exports, curate
from curata.sources.csv import scan_csv
from curata.sources.exports import read_exports
from curata.sources.landing import MissingSourceError
from curata.sources.tables import read_parquet, write_parquet

# A made-up form export: untidy headers, a blank gender, a missing level and one repeated row.
RESPONSES_CSV = """Student ID,Gender,Age,Department,Stress Level,Sleep Duration,Study-Hours
1,F,19,Arts,1,8.0,2.0
2,M,20,Arts,2,7.5,3.0
3,F,20,Science,3,7.0,
4,M,21,Science,5,6.0,5.0
5,F,22,Science,8,5.0,6.0
6,,22,Law,9,4.5,8.0
7,M,23,Law,,7.0,6.0
2,M,20,Arts,2,7.5,3.0
"""

# Made-up text cells with commas and doubled quotes inside quoted fields.
QUOTED_CSV = '''id,note
1,"plain"
2,"has, comma"
3,"says ""hi"""
'''


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as fh:
        fh.write(text)
    return path


def test_scan_and_curate_form_export(spark, scratch):
    path = _write(scratch, "responses.csv", RESPONSES_CSV)
    raw = scan_csv(spark, path)
    assert raw.columns == ["Student ID", "Gender", "Age", "Department", "Stress Level", "Sleep Duration", "Study-Hours"]
    cur = curate(raw, datetime(2025, 1, 1, tzinfo=timezone.utc), bucket_col="stress_level")
    df = cur.df
    assert df.columns[:7] == ["student_id", "gender", "age", "department", "stress_level", "sleep_duration", "study_hours"]
    assert dict(df.dtypes)["student_id"] == "int" and dict(df.dtypes)["stress_level"] == "int"
    assert df.count() == 7
    assert cur.cut_points == [2.0, 5.0]
    labels = {r.student_id: r.stress_bucket for r in df.collect()}
    assert labels == {1: "low", 2: "low", 3: "moderate", 4: "moderate", 5: "high", 6: "high", 7: None}
    m = kpis(df).first()
    assert (m.rows, m.avg_stress, m.avg_sleep, m.avg_study) == (7, 4.67, 6.43, 5.0)
    assert {r.age: r.rows for r in value_counts(df, "age").collect()} == {19: 1, 20: 2, 21: 1, 22: 2, 23: 1}
    assert exact_quantiles(df, "stress_level")[0] == [2.0, 5.0]


def test_quoted_fields_read_whole(spark, scratch):
    path = _write(scratch, "notes.csv", QUOTED_CSV)
    notes = {r.id: r.note for r in scan_csv(spark, path).collect()}
    assert notes == {1: "plain", 2: "has, comma", 3: 'says "hi"'}


def test_parquet_sink_replaces_contents(spark, scratch):
    path = os.path.join(scratch, "t")
    write_parquet(spark.range(10), path)
    write_parquet(spark.range(3).withColumn("x", F.lit(1)), path)
    back = read_parquet(spark, path)
    assert back.columns == ["id", "x"] and back.count() == 3


def test_failed_write_keeps_the_earlier_table(spark, scratch):
    path = os.path.join(scratch, "t")
    write_parquet(spark.range(10), path)
    # Most tasks write their rows; the one with the last row fails.
    broken = spark.range(0, 1000, 1, 8).withColumn("x", F.when(F.col("id") == 999, F.raise_error(F.lit("made up"))).otherwise("x"))
    with pytest.raises(PySparkException):
        write_parquet(broken, path)
    assert sorted(r.id for r in read_parquet(spark, path).collect()) == list(range(10))


# A made-up counsellor form to go with the responses.
LEVELS_CSV = """Student ID,Anxiety Score,Stress Level
1,11,1
1,12,2
6,3,0
"""


def test_tables_from_csv_exports(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "tables")
    drop, other = os.path.join(landing, "site 1"), os.path.join(landing, "site 2")
    os.makedirs(drop)
    os.makedirs(other)
    with pytest.raises(MissingSourceError):
        build_from_exports(spark, landing, out)
    _write(drop, "Stress_Dataset.csv", RESPONSES_CSV)
    with pytest.raises(MissingSourceError, match="stressleveldataset.csv"):
        build_from_exports(spark, landing, out)
    assert not os.path.exists(out)
    _write(drop, "StressLevelDataset.CSV", LEVELS_CSV)
    # A drop without the counsellor form: its response must not be read.
    _write(other, "stress_dataset.csv", RESPONSES_CSV.replace("1,F,19", "77,F,19"))
    counts = build_from_exports(spark, landing, out)
    assert counts == [("curated_student", 7), ("curated_stress_levels", 3), ("master_table", 8), ("left_out_forms", 1)]
    master = read_parquet(spark, os.path.join(out, "master_table"))
    assert sorted(r.anxiety_score for r in master.where("student_id = 1").collect()) == [11, 12]
    left_out = read_parquet(spark, os.path.join(out, "left_out_forms")).first()
    assert left_out.folder.endswith("site 2") and (left_out.required_name, left_out.status) == ("stressleveldataset.csv", "missing")


def test_exports_keep_their_cells(spark, scratch):
    """Made-up exports of one form: other spellings and orders of the header, and cells with everything CSV can quote."""
    first = 'Student ID,"Study-Hours", Comments \n7,NaN," a ""b"",\r\n c "\n8,1.5,""\n,,x\n'
    _write(scratch, "a.csv", first)
    _write(scratch, "b.csv", "COMMENTS,student_id,Extra\nNA,9,07\n\"two\nlines\",old,\n")
    files = spark.createDataFrame([(os.path.join(scratch, n),) for n in ("a.csv", "b.csv")], "path string")
    rows = read_exports(spark, files)
    assert dict(rows.dtypes) == {"student_id": "bigint", "study_hours": "double", "comments": "string", "extra": "string"}
    got = {(r.student_id, str(r.study_hours), r.comments, r.extra) for r in rows.collect()}
    assert got == {(7, "nan", ' a "b",\r\n c ', None), (8, "1.5", None, None), (None, "None", "x", None), (9, "None", "NA", "07"), (None, "None", "two\nlines", None)}


def test_source_manifest_lists_without_reading(spark, scratch):
    from curata.sources.landing import MissingSourceError, require_sources, source_manifest

    drop = os.path.join(scratch, "site-2", "2025-10-01")
    os.makedirs(drop)
    _write(drop, "Responses.csv", "a\n1\n")
    _write(drop, "notes.txt", "x")
    manifest = source_manifest(spark, scratch, required=("responses.csv", "levels.csv"), glob="*.csv")
    got = {r.required_name: (r.status, r.complete) for r in manifest.collect()}
    assert got == {"responses.csv": ("found", False), "levels.csv": ("missing", False)}
    try:
        require_sources(manifest)
        raised = False
    except MissingSourceError as err:
        raised = "levels.csv" in str(err)
    assert raised
