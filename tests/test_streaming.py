"""Stream jobs on small files the tests write, each compared with the batch answer."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from curata.plans.curation import curate
from curata.sources.landing import locate_sources
from curata.streaming import jobs

RAW_SCHEMA = (
    "student_id bigint, gender string, age int, department string, class string, year int, course string, "
    "stress_level string, sleep_duration string, study_hours double, survey_date string, submit_time string, "
    "comments string, source_file string"
)


def _row(sid, level, day, late_note=None, src="a"):
    return (sid, "F", 20, "Arts", "A", 1, "PSY101", level, "7.5", 3.0, day, f"{day} 10:00:00", late_note, src)


# Made-up drops: the second repeats a row of the first; the third carries a late response.
DROPS = {
    "/l/a.csv": (datetime(2025, 9, 2, 9), [_row(1, "5", "2025-09-01"), _row(2, "NA", "2025-09-01"), _row(2, "NA", "2025-09-01")]),
    "/l/b.csv": (datetime(2025, 9, 3, 9), [_row(1, "5", "2025-09-01"), _row(3, "07", "2025-09-02"), _row(4, "8", "2025-09-02")]),
    "/l/c.csv": (datetime(2025, 10, 15, 9), [_row(5, "2", "2025-09-03"), _row(6, "9", "2025-10-14")]),
}


def _place(spark, rows, schema, folder, name, when):
    """Write ``rows`` as one Parquet file ``folder/name`` modified at ``when``."""
    staging = os.path.join(os.path.dirname(folder), "_staging_" + name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staging)
    part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    target = os.path.join(folder, name + ".parquet")
    os.rename(os.path.join(staging, part), target)
    t = when.replace(tzinfo=timezone.utc).timestamp()
    os.utime(target, (t, t))


def _write_drop(spark, folder, name, when, rows):
    fixed = [r[:-1] + (name,) for r in rows]
    _place(spark, fixed, RAW_SCHEMA, folder, name.strip("/").replace("/", "_"), when)


def test_curate_stream_survives_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    job = jobs.Stream(landing, os.path.join(scratch, "curated"), os.path.join(scratch, "_cp"))
    schema = spark.createDataFrame([], RAW_SCHEMA).schema
    names = list(DROPS)
    for name in names[:2]:
        _write_drop(spark, landing, name, *DROPS[name])
    jobs.run(jobs.curate_responses_stream(spark, job, schema))
    _write_drop(spark, landing, names[2], *DROPS[names[2]])
    jobs.run(jobs.curate_responses_stream(spark, job, schema))
    jobs.run(jobs.curate_responses_stream(spark, job, schema))
    streamed = jobs.curated_rows(spark, job.sink)
    raw = spark.read.schema(schema).parquet(landing)
    # Two of eight levels are "NA", so the batch rule needs a lower ratio to type them.
    batch = curate(raw, datetime(2025, 1, 1, tzinfo=timezone.utc), min_ratio=0.5).df.drop("ingested_at")
    assert streamed.count() == 6
    assert sorted(map(str, streamed.select(*batch.columns).collect())) == sorted(map(str, batch.collect()))

    out, cp = os.path.join(scratch, "buckets"), os.path.join(scratch, "_cp_b")
    jobs.run(jobs.bucket_counts_stream(spark, job.sink, out, cp, (4.0, 6.0)))
    got = {r.stress_bucket: r.rows for r in jobs.bucket_counts_result(spark, out).collect()}
    assert got == {"low": 1, "moderate": 1, "high": 3}


def test_daily_stream_drops_late_rows_and_closes_days(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    schema = spark.createDataFrame([], RAW_SCHEMA).schema
    for name, (when, rows) in DROPS.items():
        _write_drop(spark, landing, name, when, rows)
    listing = spark.createDataFrame(
        [(n, "/l", n, 10, w) for n, (w, _) in DROPS.items()],
        "path string, folder string, file_name string, size_bytes bigint, modified_at timestamp_ntz",
    )
    job = jobs.Stream(landing, os.path.join(scratch, "days"), os.path.join(scratch, "_cp"))
    jobs.run(jobs.daily_counts_stream(spark, job, schema, listing))
    days = {r.day.isoformat(): (r.rows, r.avg_stress) for r in jobs.daily_counts_result(spark, job.sink).collect()}
    # 2025-09-03 ends 09-04; its file landed 10-15, more than 30 days later: dropped.
    assert days == {"2025-09-01": (4, 5.0), "2025-09-02": (2, 7.5), "2025-10-14": (1, 9.0)}
    finals = spark.read.parquet(job.sink).where(F.col("final")).select("day").collect()
    assert {r.day.isoformat() for r in finals} == {"2025-09-01", "2025-09-02", "2025-09-03"}


def test_daily_stream_keeps_rows_of_tied_and_older_files(spark, scratch):
    """Five files of one landing time, then, after a restart, an older one."""
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    schema = spark.createDataFrame([], RAW_SCHEMA).schema
    row = DROPS[next(iter(DROPS))][1][:1]
    tied, older = datetime(2025, 9, 5), datetime(2025, 9, 4)
    names = {f"tied{i}.csv": tied for i in range(5)} | {"older.csv": older}
    listing = spark.createDataFrame(
        [(n, "/l", n, 10, w) for n, w in names.items()],
        "path string, folder string, file_name string, size_bytes bigint, modified_at timestamp_ntz",
    )
    job = jobs.Stream(landing, os.path.join(scratch, "days"), os.path.join(scratch, "_cp"))
    for i in range(5):
        _write_drop(spark, landing, f"tied{i}.csv", tied, row)
    jobs.run(jobs.daily_counts_stream(spark, job, schema, listing, max_files=1))
    _write_drop(spark, landing, "older.csv", older, row)
    jobs.run(jobs.daily_counts_stream(spark, job, schema, listing))
    assert [r.rows for r in jobs.daily_counts_result(spark, job.sink).collect()] == [6 * len(row)]
    assert jobs.closed_days_result(spark, job.sink).isEmpty()


def test_landing_manifest_stream_equals_batch(spark, scratch):
    rows = [
        ("/l/d1/Stress_Dataset.csv", "/l/d1", "Stress_Dataset.csv", 5, datetime(2025, 9, 1, 1)),
        ("/l/d1/STRESSLEVELDATASET.CSV", "/l/d1", "STRESSLEVELDATASET.CSV", 5, datetime(2025, 9, 1, 2)),
        ("/l/d2/stress_dataset.csv", "/l/d2", "stress_dataset.csv", 5, datetime(2025, 9, 2, 1)),
        ("/l/d2/Stress_Dataset.CSV", "/l/d2", "Stress_Dataset.CSV", 5, datetime(2025, 9, 2, 2)),
        ("/l/d2/StressLevelDataset.csv", "/l/d2", "StressLevelDataset.csv", 0, datetime(2025, 9, 2, 3)),
        ("/l/d3/notes.txt", "/l/d3", "notes.txt", 5, datetime(2025, 9, 3, 1)),
    ]
    schema = "path string, folder string, file_name string, size_bytes bigint, modified_at timestamp_ntz"
    listing = spark.createDataFrame(rows, schema)
    folder = os.path.join(scratch, "listing")
    os.makedirs(folder)
    for i, r in enumerate(rows):
        _place(spark, [r], schema, folder, f"f{i}", r[4])
    job = jobs.Stream(folder, os.path.join(scratch, "out"), os.path.join(scratch, "_cp"))
    jobs.run(jobs.landing_manifest_stream(spark, job, listing.schema))
    streamed = sorted(map(tuple, jobs.landing_manifest_result(spark, job.sink).collect()), key=str)
    assert streamed == sorted(map(tuple, locate_sources(listing).collect()), key=str)


def test_master_pairs_with_salted_hot_key(spark, scratch):
    # Made-up curated sinks: student 1 is a shared account with many responses.
    left_rows = [(1, f"r{i}", float(i % 10)) for i in range(40)] + [(2, "x", 5.0), (None, "y", 3.0), (3, "z", 9.0)]
    right_rows = [(1, 11), (1, 12), (2, 21), (None, 99), (4, 41)]
    left_sink, right_sink = os.path.join(scratch, "left"), os.path.join(scratch, "right")
    spark.createDataFrame(left_rows, "student_id bigint, comments string, stress_level double").write.parquet(left_sink)
    spark.createDataFrame(right_rows, "student_id bigint, anxiety_score int").write.parquet(right_sink)
    results = []
    for hot in ((), (1,)):
        pairs = os.path.join(scratch, f"pairs{len(hot)}")
        jobs.run(jobs.master_pairs_stream(spark, left_sink, right_sink, pairs, pairs + "_cp", (4.0, 6.0), hot_keys=hot))
        results.append(sorted(map(str, jobs.master_result(spark, left_sink, right_sink, pairs, (4.0, 6.0)).collect())))
    assert results[0] == results[1]
    assert len(results[0]) == 40 * 2 + 1 + 1 + 1


def test_master_holds_responses_whose_pairs_are_not_written(spark, scratch):
    # Made-up curated sinks; the last two responses land after the pairs were last written.
    schema = "student_id bigint, gender string, comments string, stress_level double"
    left, right, pairs = (os.path.join(scratch, n) for n in ("left", "right", "pairs"))
    spark.createDataFrame([(1, "F", None, 5.0), (2, None, "F", 5.0), (None, "F", "x", None)], schema).write.parquet(left)
    spark.createDataFrame([(1, 11), (3, 12)], "student_id bigint, anxiety_score int").write.parquet(right)
    jobs.run(jobs.master_pairs_stream(spark, left, right, pairs, pairs + "_cp", (4.0, 6.0)))
    spark.createDataFrame([(1, None, "F", 5.0), (3, "F", "y", 9.0)], schema).write.mode("append").parquet(left)

    def master():
        return sorted(((r.comments, r.student_id, r.anxiety_score) for r in jobs.master_result(spark, left, right, pairs, (4.0, 6.0)).collect()), key=str)

    assert master() == sorted([(None, 1, 11), ("F", 2, None), ("x", None, None), ("F", 1, None), ("y", 3, None)], key=str)
    jobs.run(jobs.master_pairs_stream(spark, left, right, pairs, pairs + "_cp", (4.0, 6.0)))
    assert master() == sorted([(None, 1, 11), ("F", 2, None), ("x", None, None), ("F", 1, 11), ("y", 3, 12)], key=str)


def _waiting_files(spark, scratch, schema, rows, name="landing"):
    """A stream job whose folder holds each of ``rows`` as a file of its own, in order of landing."""
    job = jobs.Stream(*(os.path.join(scratch, name + end) for end in ("", "_out", "_cp")))
    os.makedirs(job.source)
    for i, row in enumerate(rows):
        _place(spark, [row], schema, job.source, f"{name}{i}", datetime(2025, 9, 1 + i))
    return job, spark.createDataFrame([], schema).schema


def _curated_at_once(spark, scratch):
    """Four waiting files, one of them a repeat, curated in one micro-batch."""
    rows = [_row(1, "5", "2025-09-01"), _row(1, "5", "2025-09-01", src="b"), _row(2, "NA", "2025-09-01"), _row(3, "8", "2025-09-02")]
    job, schema = _waiting_files(spark, scratch, RAW_SCHEMA, rows)
    assert jobs.run(jobs.curate_responses_stream(spark, job, schema)).lastProgress["batchId"] == 0
    return job


def test_waiting_responses_are_curated_in_one_micro_batch(spark, scratch):
    job = _curated_at_once(spark, scratch)
    assert sorted(r.student_id for r in jobs.curated_rows(spark, job.sink).collect()) == [1, 2, 3]


def test_waiting_assessments_are_curated_in_one_micro_batch(spark, scratch):
    rows = [(1, "5", None, "a"), (1, "5", None, "b"), (1, None, "5", "c")]
    job, schema = _waiting_files(spark, scratch, "student_id bigint, stress_level string, assessed_on string, source_file string", rows)
    assert jobs.run(jobs.curate_assessments_stream(spark, job, schema)).lastProgress["batchId"] == 0
    assert sorted(map(tuple, jobs.curated_rows(spark, job.sink).collect()), key=str) == [(1, 5.0, None), (1, None, "5")]


def test_bucket_counts_of_files_curated_together(spark, scratch):
    job = _curated_at_once(spark, scratch)
    out = os.path.join(scratch, "buckets")
    jobs.run(jobs.bucket_counts_stream(spark, job.sink, out, out + "_cp", (4.0, 6.0)))
    assert dict(jobs.bucket_counts_result(spark, out).collect()) == {"moderate": 1, "high": 1}


def test_chart_counts_of_files_curated_together(spark, scratch):
    job = _curated_at_once(spark, scratch)
    out = os.path.join(scratch, "charts")
    jobs.run(jobs.chart_counts_stream(spark, job.sink, out, out + "_cp"))
    got = {(r.chart, r.value): r.rows for r in jobs.chart_counts_result(spark, out).collect()}
    assert got == {("stress_level", "5.0"): 1, ("stress_level", "8.0"): 1, ("stress_level", None): 1, ("age", "20"): 3, ("gender", "F"): 3}


def test_headline_of_files_curated_together(spark, scratch):
    job = _curated_at_once(spark, scratch)
    out = os.path.join(scratch, "headline")
    jobs.run(jobs.headline_stream(spark, job.sink, out, out + "_cp"))
    assert [tuple(r) for r in jobs.headline_result(spark, out).collect()] == [(3, 6.5, 7.5, 3.0)]


def test_waiting_listings_are_tallied_in_one_micro_batch(spark, scratch):
    rows = [("/l/d/Stress_Dataset.csv", "/l/d", "Stress_Dataset.csv", 5), ("/l/d/stressleveldataset.csv", "/l/d", "stressleveldataset.csv", 5)]
    job, schema = _waiting_files(spark, scratch, "path string, folder string, file_name string, size_bytes bigint", rows)
    assert jobs.run(jobs.landing_manifest_stream(spark, job, schema)).lastProgress["batchId"] == 0
    assert [(r.status, r.complete) for r in jobs.landing_manifest_result(spark, job.sink).collect()] == [("found", True)] * 2


def test_master_of_files_curated_together(spark, scratch):
    left = _curated_at_once(spark, scratch)
    right, schema = _waiting_files(spark, scratch, "student_id bigint, anxiety_score int, source_file string", [(1, 11, "a"), (1, 12, "b"), (4, 13, "c")], "levels")
    assert jobs.run(jobs.curate_assessments_stream(spark, right, schema)).lastProgress["batchId"] == 0
    pairs = os.path.join(scratch, "pairs")
    jobs.run(jobs.master_pairs_stream(spark, left.sink, right.sink, pairs, pairs + "_cp", (4.0, 6.0), hot_keys=[1]))
    master = jobs.master_result(spark, left.sink, right.sink, pairs, (4.0, 6.0)).collect()
    assert sorted((r.student_id, r.anxiety_score or 0) for r in master) == [(1, 11), (1, 12), (2, 0), (3, 0)]


def test_waiting_uploads_are_parsed_in_one_micro_batch(spark, scratch):
    rows = [("/u/a.csv", 2, '1,F,20,Arts,5,7,3,high,"a ""b"", c"'), ("/u/b.csv", 2, "2,M"), ("/u/b.csv", 3, "3,M,,Arts,5,7,3,low,")]
    job, schema = _waiting_files(spark, scratch, "upload_path string, line_no bigint, line string", rows)
    bad = os.path.join(scratch, "bad")
    assert jobs.run(jobs.parse_uploads_stream(spark, job, schema, bad)).lastProgress["batchId"] == 0
    records = jobs.changelog.appended(spark, job.sink).collect()
    assert sorted((r.student_id, r.age, r.comments) for r in records) == [("1", "20", 'a "b", c'), ("3", None, None)]
    assert jobs.changelog.appended(spark, bad).count() == 1


def _days_file_by_file(spark, scratch):
    """Days of September answered in three files, one micro-batch each; the last lands after the first day's deadline."""
    landed = [datetime(2025, 9, 1, 12), datetime(2025, 9, 2, 12), datetime(2025, 10, 2, 12)]
    rows = [_row(1, "5", "2025-09-01", src="0"), _row(2, "7", "2025-09-02", src="1"), _row(3, "9", "2025-09-01", src="2")]
    job, schema = _waiting_files(spark, scratch, RAW_SCHEMA, rows)
    listing = spark.createDataFrame([(str(i), t) for i, t in enumerate(landed)], "path string, modified_at timestamp_ntz")
    jobs.run(jobs.daily_counts_stream(spark, job, schema, listing, max_files=1))
    return job


def test_each_batch_holds_all_days_so_that_the_next_reads_no_other(spark, scratch):
    job = _days_file_by_file(spark, scratch)
    held = spark.read.parquet(job.sink).groupBy("batch_id").agg(F.sort_array(F.collect_list(F.dayofmonth("day"))).alias("days"))
    assert dict(held.collect()) == {0: [1], 1: [1, 2], 2: [1, 2]}
    assert sorted((r.day.day, r.rows, r.avg_stress) for r in jobs.daily_counts_result(spark, job.sink).collect()) == [(1, 1, 5.0), (2, 1, 7.0)]


def test_days_close_with_the_batch_that_passes_their_deadline(spark, scratch):
    job = _days_file_by_file(spark, scratch)
    closed = jobs.closed_days_result(spark, job.sink).collect()
    assert [(r.day.day, r.batch_id, r.rows, r.dropped_rows) for r in closed] == [(1, 2, 1, 1)]


def _state_parts(query):
    """In how many parts the finished ``query`` keeps its state."""
    return {s.numShufflePartitions for s in jobs.run(query).lastProgress.stateOperators}


def test_bucket_counts_have_a_state_of_few_parts(spark, scratch):
    job, shuffles = _curated_at_once(spark, scratch), spark.conf.get("spark.sql.shuffle.partitions")
    out = os.path.join(scratch, "buckets")
    assert _state_parts(jobs.bucket_counts_stream(spark, job.sink, out, out + "_cp", (4.0, 6.0))) == {jobs.FEW_PARTS}
    assert spark.conf.get("spark.sql.shuffle.partitions") == shuffles


def test_chart_counts_have_a_state_of_few_parts(spark, scratch):
    job, out = _curated_at_once(spark, scratch), os.path.join(scratch, "charts")
    assert _state_parts(jobs.chart_counts_stream(spark, job.sink, out, out + "_cp")) == {jobs.FEW_PARTS}


def test_curated_rows_have_a_state_of_as_many_parts_as_asked_for(spark, scratch):
    rows = [(1, "5", None, "a"), (1, "5", None, "b"), (1, None, "5", "c")]
    job, schema = _waiting_files(spark, scratch, "student_id bigint, stress_level string, assessed_on string, source_file string", rows)
    assert _state_parts(jobs.curate_assessments_stream(spark, job, schema, parts=3)) == {3}
    _place(spark, [(1, "5", None, "d"), (2, "5", None, "d")], schema, job.source, "later", datetime(2025, 9, 9))
    assert _state_parts(jobs.curate_assessments_stream(spark, job, schema)) == {3}
    assert sorted(map(tuple, jobs.curated_rows(spark, job.sink).collect()), key=str) == [(1, 5.0, None), (1, None, "5"), (2, 5.0, None)]
    assert [jobs.state_parts(n) for n in (0, 800_001, 10**8)] == [8, 9, 1000]


def test_headline_metrics_have_a_state_of_few_parts(spark, scratch):
    job, out = _curated_at_once(spark, scratch), os.path.join(scratch, "headline")
    assert _state_parts(jobs.headline_stream(spark, job.sink, out, out + "_cp")) == {jobs.FEW_PARTS}


def test_landing_manifest_has_a_state_of_few_parts(spark, scratch):
    rows = [("/l/d/Stress_Dataset.csv", "/l/d", "Stress_Dataset.csv", 5)]
    job, schema = _waiting_files(spark, scratch, "path string, folder string, file_name string, size_bytes bigint", rows)
    assert _state_parts(jobs.landing_manifest_stream(spark, job, schema)) == {jobs.FEW_PARTS}


def test_days_have_a_state_of_few_parts(spark, scratch):
    job, schema = _waiting_files(spark, scratch, RAW_SCHEMA, [_row(1, "5", "2025-09-01", src="0")])
    listing = spark.createDataFrame([("0", datetime(2025, 9, 1))], "path string, modified_at timestamp_ntz")
    assert _state_parts(jobs.daily_counts_stream(spark, job, schema, listing)) == {jobs.FEW_PARTS}
    assert [(r.day.day, r.rows) for r in jobs.daily_counts_result(spark, job.sink).collect()] == [(1, 1)]


def test_master_pairs_have_a_state_of_as_many_parts_as_asked_for(spark, scratch):
    # Made-up curated sinks.
    left, right, pairs = (os.path.join(scratch, n) for n in ("left", "right", "pairs"))
    spark.createDataFrame([(1, "x", 5.0), (2, "y", 5.0)], "student_id bigint, comments string, stress_level double").write.parquet(left)
    spark.createDataFrame([(1, 11), (1, 12)], "student_id bigint, anxiety_score int").write.parquet(right)
    assert _state_parts(jobs.master_pairs_stream(spark, left, right, pairs, pairs + "_cp", (4.0, 6.0), hot_keys=[1], parts=3)) == {3}
    master = jobs.master_result(spark, left, right, pairs, (4.0, 6.0)).collect()
    assert sorted((r.student_id, r.anxiety_score or 0) for r in master) == [(1, 11), (1, 12), (2, 0)]
