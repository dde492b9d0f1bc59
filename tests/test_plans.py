"""Whole jobs: curation schemas, the transform run, uploads, landing drops and quality."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from conftest import rows_of

from curata.plans import curation, dashboard, quality, uploads
from curata.sources.csv import parse_lines
from curata.sources.landing import list_landing, locate_sources

AT = datetime(2025, 6, 1, 12, 0, tzinfo=timezone.utc)

MASTER_COLUMNS = (
    "student_id bigint, gender string, age int, department string, class string, year int, course string, "
    "stress_level double, sleep_duration double, study_hours double, survey_date date, submit_time timestamp_ntz, "
    "comments string, ingested_at timestamp, stress_bucket string, stress_level_right double, anxiety_score int, "
    "depression_score int, self_esteem int, sleep_quality int, headache_freq int, peer_pressure int, "
    "assessed_on string, ingested_at_right timestamp"
)


def ddl(df):
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


def test_master_schema_and_laws(spark, sf001):
    master = curation.master_frame(spark, sf001, AT)
    assert ddl(master) == MASTER_COLUMNS
    left = curation.curated_responses(spark, sf001, AT).df
    right = curation.curated_assessments(spark, sf001, AT).df
    per_key = right.where(F.col("student_id").isNotNull()).groupBy("student_id").count()
    expected = left.join(per_key, "student_id", "left").select(F.sum(F.coalesce("count", F.lit(1)))).first()[0]
    assert master.count() == expected
    assert master.select("ingested_at", "ingested_at_right").distinct().where(F.col("ingested_at_right").isNotNull()).count() == 1


def test_curated_schemas(spark, odd):
    student = curation.curated_responses(spark, odd, AT)
    assert student.types == {"stress_level": "double", "sleep_duration": "double", "survey_date": "date", "submit_time": "timestamp_ntz"}
    levels = curation.curated_assessments(spark, odd, AT).df
    assert ddl(levels) == (
        "student_id bigint, stress_level double, anxiety_score int, depression_score int, self_esteem int, "
        "sleep_quality int, headache_freq int, peer_pressure int, assessed_on string, ingested_at timestamp"
    )
    assert levels.count() == levels.distinct().count()


def test_build_tables_writes_and_reruns(spark, sf001, scratch):
    raw = spark.read.parquet(os.path.join(sf001, "stress_responses.parquet"))
    raw2 = spark.read.parquet(os.path.join(sf001, "level_assessments.parquet"))
    seen = []

    def stop(name):
        seen.append(name)
        raise curation.StopRun(name)

    with pytest.raises(curation.StopRun):
        curation.build_tables(raw, raw2, scratch, datetime(2020, 1, 1, tzinfo=timezone.utc), on_written=stop)
    counts = dict(curation.build_tables(raw, raw2, scratch, AT))
    assert counts["curated_student"] == curation.curated_responses(spark, sf001, AT).df.count()
    assert counts["master_table"] == curation.master_frame(spark, sf001, AT).count()
    for name, n in counts.items():
        table = spark.read.parquet(os.path.join(scratch, name))
        assert table.count() == n
        assert table.where(F.col("ingested_at") != F.lit(AT)).count() == 0


def test_quality_report(spark, odd):
    report = {r.column_name: r for r in quality.curation_quality_report(spark, odd).collect()}
    assert "source_file" not in report
    assert report["stress_level"].curated_type == "double" and report["stress_level"].nulled > 0
    assert report["submit_time"].curated_type == "timestamp_ntz"
    assert report["age"].raw_type == report["age"].curated_type == "int" and report["age"].nulled == 0
    raw = spark.read.parquet(os.path.join(odd, "stress_responses.parquet"))
    typed = curation.curate(raw, AT).df  # deduplicated, so only the types are compared
    assert {f.name: f.dataType.simpleString() for f in typed.schema.fields if f.name in report} == {
        k: v.curated_type for k, v in report.items()
    }


def test_normalize_headers(spark, sf001):
    rows = quality.normalize_headers_snake(spark, sf001).collect()
    assert all(r.normalized_name == r.original_name.strip().lower() for r in rows)
    light = uploads.normalize_headers_light(spark, sf001).collect()
    assert light and all(r.light_name == r.header_text.strip().lower().replace(" ", "_") for r in light)


def test_parse_lines_on_made_up_file(spark):
    # A made-up export: header, good rows, an empty line, a short row and an extra field.
    lines = [
        (1, "Student ID,Gender,Age,Department,Stress Level,Sleep Duration,Study Hours,Stress Bucket,Comments"),
        (2, '7,F,20,"Arts, Humanities",5,7.5,3,low,"said ""hi"""'),
        (3, ""),
        (4, "8,M,21,Law,NA,6,2"),
        (5, "9,M,22,Law,4,6,2,low,ok,extra"),
        (6, ",,,,,,,,"),
    ]
    df = spark.createDataFrame([("/u/a.csv", n, t) for n, t in lines], "upload_path string, line_no bigint, line string")
    parsed = parse_lines(df)
    recs = {r.line_no: r for r in parsed.records.collect()}
    assert sorted(recs) == [2, 6]
    assert recs[2].department == "Arts, Humanities" and recs[2].comments == 'said "hi"'
    assert recs[6].student_id is None
    assert sorted(r.line_no for r in parsed.quarantine.collect()) == [4, 5]


def test_upload_jobs(spark, sf001):
    records = uploads.parse_upload_csv(spark, sf001)
    lines = spark.read.parquet(os.path.join(sf001, "upload_lines.parquet"))
    body = lines.where((F.col("line_no") != 1) & (F.col("line") != ""))
    assert records.count() <= body.count()
    schema = {r.position: r for r in uploads.infer_upload_schema(spark, sf001).collect()}
    assert sorted(schema) == list(range(1, 10))
    assert schema[1].column_name == "student_id" and schema[9].inferred_type == "string"
    summary = {(r.section, r.key): r.value for r in uploads.upload_dashboard_summary(spark, sf001).collect()}
    assert summary[("metric", "rows")] == records.count()


def test_upload_quarantine_report(spark, sf001):
    report = uploads.upload_quarantine_report(spark, sf001)
    lines = spark.read.parquet(os.path.join(sf001, "upload_lines.parquet"))
    body = lines.where((F.col("line_no") != 1) & (F.col("line") != "")).count()
    records = uploads.parse_upload_csv(spark, sf001).count()
    assert report.agg(F.sum("lines")).first()[0] == body - records
    assert report.where(F.col("first_line") > F.col("last_line")).count() == 0


def test_listing_a_real_folder(spark, scratch):
    drop = os.path.join(scratch, "site-1", "2025-09-02")
    os.makedirs(drop)
    for name, body in [("Stress_Dataset.csv", "a\n1\n"), ("STRESSLEVELDATASET.CSV", "b\n2\n"), ("notes.txt", "x"), ("_Stress_Dataset.csv", "c\n")]:
        with open(os.path.join(drop, name), "w") as fh:
            fh.write(body)
    other = os.path.join(scratch, "site-1", "2025-09-03")
    os.makedirs(other)
    for name in ["stress_dataset.csv", "Stress_Dataset.CSV", "stressleveldataset.csv"]:
        with open(os.path.join(other, name), "w") as fh:
            fh.write("x\n")
    manifest = {(r.folder.rsplit("/", 1)[-1], r.required_name): r for r in locate_sources(list_landing(spark, scratch)).collect()}
    assert manifest[("2025-09-02", "stress_dataset.csv")].status == "found"
    assert manifest[("2025-09-02", "stressleveldataset.csv")].complete is True
    assert manifest[("2025-09-03", "stress_dataset.csv")].status == "ambiguous"
    assert manifest[("2025-09-03", "stressleveldataset.csv")].complete is False


def test_dashboard_jobs_on_odd_rows(spark, odd):
    preview = dashboard.preview_rows(spark, odd)
    passing = dashboard.filter_by_facets(spark, odd)
    assert preview.count() == min(200, passing.count())
    assert set(rows_of(preview)) <= set(rows_of(passing))
    assert {r.column_name for r in dashboard.numeric_columns(spark, odd).collect()} >= {"student_id", "age", "stress_level"}
    with pytest.raises(dashboard.EmptyTableError):
        dashboard.summarize(curation.master_frame(spark, odd, AT).where(F.lit(False)), {})


def test_plan_has_no_python_and_pushes_facets(spark, scratch, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "stress_responses.parquet"))
    raw2 = spark.read.parquet(os.path.join(sf001, "level_assessments.parquet"))
    curation.build_tables(raw, raw2, scratch, AT)
    master = spark.read.parquet(os.path.join(scratch, "master_table"))
    from curata.operators.summaries import filter_facets, kpis

    plan = kpis(filter_facets(master, dashboard.DASHBOARD_SELECTION))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "PushedFilters: [In(gender" in plan or "In(gender" in plan


def test_dashboard_page_parts(spark, odd):
    master = curation.master_frame(spark, odd, AT)
    page = dashboard.dashboard_page(master, dashboard.PAGE_SELECTION)
    assert page.preview.count() <= 200
    assert page.metrics.first().rows == dashboard.filter_facets(master, dashboard.PAGE_SELECTION).count()
    assert page.histogram.agg(F.sum("n")).first()[0] <= page.metrics.first().rows
    assert {r.facet for r in page.options.collect()} <= set(dashboard.FACETS)
    lean = dashboard.summarize(master.drop("stress_bucket"), {})
    assert {r.section for r in lean.collect()} == {"metric", "histogram"}


def test_dashboard_reads_a_served_master(spark, sf001, scratch):
    raw = spark.read.parquet(os.path.join(sf001, "stress_responses.parquet"))
    raw2 = spark.read.parquet(os.path.join(sf001, "level_assessments.parquet"))
    curation.build_tables(raw, raw2, scratch, AT)
    computed = dashboard.headline_metrics(spark, sf001).first()
    spark.conf.set(curation.MASTER_TABLE_CONF, os.path.join(scratch, "master_table"))
    try:
        served = dashboard.headline_metrics(spark, sf001)
        plan = served._jdf.queryExecution().executedPlan().toString()
        assert "master_table" in plan and "stress_responses" not in plan
        assert served.first() == computed
    finally:
        spark.conf.unset(curation.MASTER_TABLE_CONF)


def test_cut_points_and_hot_keys_in_one_pass(spark, monkeypatch):
    # Made-up raw responses: account 9 answers forty times, the others once each.
    rows = [(9, str(i % 10), "c") for i in range(40)] + [(i, str(i % 7), "c") for i in range(1, 30)] + [(None, "5", "c")]
    raw = spark.createDataFrame(rows, "student_id bigint, stress_level string, comments string")
    monkeypatch.setattr(curation, "HOT_MIN_ROWS", 5)
    monkeypatch.setattr(curation, "HOT_FRACTION", 0.1)
    fused = curation.curate(raw, AT, bucket_col="stress_level", hot_key="student_id")
    plain = curation.curate(raw, AT, bucket_col="stress_level")
    assert fused.hot_keys == [9]
    assert fused.cut_points == plain.cut_points
    assert rows_of(fused.df) == rows_of(plain.df)
