"""Dashboard questions over the master table.

Each job reads the served master table (``curata.master.table``) or, when none is named,
builds it from the raw forms, and answers one dashboard question with a lazy aggregate.  Facet selections are value lists per column; an empty list filters nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.functions.names import quoted
from curata.functions.text import not_nan
from curata.operators.columns import normalize_columns
from curata.operators.columns import numeric_columns as numeric_column_list
from curata.operators.summaries import (
    FACETS,
    MEASURES,
    facet_value_counts as facet_counts,
    facet_values,
    filter_facets,
    grouped_means,
    histogram,
    histogram_bounds,
    is_empty,
    kpis,
    numeric_stats,
    preview,
    value_counts,
)
from curata.plans.curation import MASTER_TABLE_CONF, curated_assessments, master_layout, served_master, session_instant, typed_responses
from curata.plans.curation_sql import CURATED_TABLES_SQL
from curata.sources.tables import read_parquet, read_table

# The dashboard selection the jobs below answer for: two spellings of one gender,
# two departments and the first two years of study; no bucket chosen.
DASHBOARD_SELECTION = {
    "gender": ["Female", "F"],
    "department": ["Science", "Engineering"],
    "year": [1, 2],
    "stress_bucket": [],
}

# The selection of the dashboard page summary: gender and department only.
PAGE_SELECTION = {"gender": ["Female", "F"], "department": ["Science", "Engineering"]}

# A selection no row holds, for the emptiness check.
NO_MATCH_SELECTION = {"gender": ["Unknown"]}

# Departments of the per-bucket anxiety question.
ANXIETY_DEPARTMENTS = {"department": ["Science", "Engineering"]}

ASSESSMENT_MEANS = {
    "avg_anxiety": "anxiety_score",
    "avg_depression": "depression_score",
    "avg_self_esteem": "self_esteem",
    "avg_sleep_quality": "sleep_quality",
}


class EmptyTableError(RuntimeError):
    """The table to summarise holds no row."""


@dataclass
class Page:
    """Everything one dashboard page shows, each part a lazy DataFrame."""

    options: DataFrame
    metrics: DataFrame
    buckets: DataFrame | None
    histogram: DataFrame | None
    preview: DataFrame


def dashboard_page(
    df: DataFrame,
    selections: dict,
    facets=FACETS,
    measures: dict = MEASURES,
    bucket_col: str = "stress_bucket",
    histogram_col: str = "stress_level",
    bins: int = 30,
    preview_rows: int = 200,
) -> Page:
    """The whole page for a table: filter options, metrics, bucket counts, histogram, preview.

    Names are first normalised by the light rule, as for any uploaded table.  Stops with
    ``EmptyTableError`` when the table is empty; a part whose column is missing is None.
    """
    if df.isEmpty():
        raise EmptyTableError("the table holds no row")
    df = normalize_columns(df, "light")
    chosen = filter_facets(df, selections)
    return Page(
        options=facet_values(df, facets, selections),
        metrics=kpis(chosen, measures),
        buckets=value_counts(chosen, bucket_col, dropna=True) if bucket_col in df.columns else None,
        histogram=histogram(chosen, histogram_col, bins) if histogram_col in df.columns else None,
        preview=preview(chosen, preview_rows),
    )


def summarize(master: DataFrame, selections: dict, bins: int = 30, measures: dict = MEASURES,
              bucket_col: str = "stress_bucket", histogram_col: str = "stress_level") -> DataFrame:
    """(section, key, value) rows: metrics, bucket counts and a histogram, as doubles.

    Stops with ``EmptyTableError`` when the table is empty.  The table is read twice: for
    everything but the histogram's counts, then for those.  Cut points inside the table were fixed before this filter.  Sections whose column
    is missing are left out.
    """
    chosen = filter_facets(master, selections)
    present = {k: F.col(quoted(c)).cast("double") for k, c in measures.items() if c in master.columns}
    aggs = [F.count(F.lit(1)).alias("rows")]
    for k, c in present.items():
        aggs += [F.sum(not_nan(c)).alias(f"sum {k}"), F.count(not_nan(c)).alias(f"n {k}")]
    if histogram_col in master.columns:
        aggs += histogram_bounds(histogram_col)
    bucket = F.col(quoted(bucket_col)).cast("string") if bucket_col in master.columns else F.lit(None).cast("string")
    # One row per bucket: their counts, and what the other sections need from the same pass.
    totals = chosen.groupBy(bucket.alias("bucket")).agg(*aggs)
    found = totals.collect()
    if not found and master.isEmpty():
        raise EmptyTableError("the master table holds no row")
    totals = master.sparkSession.createDataFrame(found, totals.schema)

    means = [F.round(F.sum(f"sum {k}") / F.nullif(F.sum(f"n {k}"), F.lit(0)), 2).alias(k) if k in present else F.lit(None).cast("double").alias(k) for k in measures]
    metrics = totals.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), *means)
    entries = [F.struct(F.lit(k).alias("key"), F.col(k).cast("double").alias("value")) for k in ["rows", *measures]]
    out = metrics.select(F.explode(F.array(*entries)).alias("m")).select(F.lit("metric").alias("section"), "m.key", "m.value")
    if bucket_col in master.columns:
        buckets = totals.where("bucket is not null")
        out = out.unionByName(buckets.select(F.lit("bucket").alias("section"), F.col("bucket").alias("key"), F.col("rows").cast("double").alias("value")))
    if histogram_col in master.columns:
        lows, highs = [r.lo for r in found if r.lo is not None], [r.hi for r in found if r.hi is not None]
        bins_ = histogram(chosen, histogram_col, bins, (min(lows, default=None), max(highs, default=None)))
        out = out.unionByName(bins_.select(F.lit("histogram").alias("section"), F.col("bin").cast("string").alias("key"), F.col("n").cast("double").alias("value")))
    return out


# ---------------------------------------------------------------- registered jobs


def filter_by_facets(spark: SparkSession, root: str) -> DataFrame:
    """Master rows matching the dashboard selection, all columns, repeats kept."""
    return filter_facets(served_master(spark, root), DASHBOARD_SELECTION)


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """Up to 200 master rows matching the dashboard selection."""
    return preview(filter_facets(served_master(spark, root), DASHBOARD_SELECTION), 200)


def numeric_columns(spark: SparkSession, root: str) -> DataFrame:
    """Numeric master columns with their position and SQL type name."""
    return numeric_column_list(spark, master_layout(spark, root))


def headline_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Row count and 2-decimal mean stress, sleep and study hours of the master table."""
    return kpis(served_master(spark, root), MEASURES)


def bucket_counts(spark: SparkSession, root: str) -> DataFrame:
    """Master rows per non-NULL stress bucket."""
    return value_counts(served_master(spark, root), "stress_bucket", dropna=True)


def stress_level_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Thirty equal-width bins of the master stress level."""
    return histogram(served_master(spark, root), "stress_level", 30)


def facet_values_cascading(spark: SparkSession, root: str) -> DataFrame:
    """Options of each cascading filter given the selections above it."""
    return facet_values(served_master(spark, root), FACETS, DASHBOARD_SELECTION)


def stress_level_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Master rows per stress level, NULL kept as a group."""
    return value_counts(served_master(spark, root), "stress_level")


def age_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Master rows per age, NULL kept as a group."""
    return value_counts(served_master(spark, root), "age")


def gender_counts(spark: SparkSession, root: str) -> DataFrame:
    """Master rows per gender text exactly as stored, NULL kept as a group."""
    return value_counts(served_master(spark, root), "gender")


def empty_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether the master table, and a selection no row holds, are empty.

    Without a served copy the responses as they arrived answer for the master table, which
    keeps every response and its facets; so nothing is curated or joined.
    """
    served = spark.conf.get(MASTER_TABLE_CONF, None)
    master = read_parquet(spark, served) if served else read_table(spark, root, "stress_responses")
    whole = is_empty(master).select(F.lit("master_table").alias("subject"), "is_empty")
    none = is_empty(filter_facets(master, NO_MATCH_SELECTION)).select(F.lit("no_match_selection").alias("subject"), "is_empty")
    return whole.unionByName(none)


def dashboard_summary(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard page for the page selection: metrics, bucket counts, 30-bin histogram."""
    return summarize(served_master(spark, root), PAGE_SELECTION, 30)


def bucket_metrics_for_selection(spark: SparkSession, root: str) -> DataFrame:
    """For two departments: master rows and mean anxiety per stress bucket."""
    chosen = filter_facets(served_master(spark, root), ANXIETY_DEPARTMENTS)
    return grouped_means(chosen, ["stress_bucket"], {"avg_anxiety": "anxiety_score"})


def department_bucket_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Master rows per (department, stress bucket), NULL a group in either."""
    return served_master(spark, root).groupBy("department", "stress_bucket").agg(F.count("*").alias("rows"))


def assessment_means_by_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Mean counsellor scores per bucket over master rows that found an assessment."""
    matched = served_master(spark, root).where(F.col("stress_bucket").isNotNull() & F.col("ingested_at_right").isNotNull())
    return grouped_means(matched, ["stress_bucket"], ASSESSMENT_MEANS, count_name="matched_rows")


def assessment_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per department: master rows, rows that found an assessment, and that share.

    Shows where counsellor scores can back the self-rated stress figures and where the
    dashboard's assessment means rest on few students.  NULL department is a group.
    """
    master = served_master(spark, root)
    matched = F.col("ingested_at_right").isNotNull() if "ingested_at_right" in master.columns else F.col("anxiety_score").isNotNull()
    return master.groupBy("department").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(matched).alias("assessed_rows"),
        F.round(F.count_if(matched) / F.count(F.lit(1)), 4).alias("assessed_share"),
    )


def facet_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Value counts of every facet column of the master table."""
    return facet_counts(served_master(spark, root), FACETS)


def numeric_column_means(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, min and max of every numeric master column, NaN skipped."""
    return numeric_stats(served_master(spark, root))


def master_join_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Per shared student id: rows on each side and the master rows they make."""
    at = session_instant(spark)
    left = typed_responses(spark, root, at).where(F.col("student_id").isNotNull())
    right = curated_assessments(spark, root, at).df.where(F.col("student_id").isNotNull())
    lc = left.groupBy("student_id").agg(F.count("*").alias("left_rows"))
    rc = right.groupBy("student_id").agg(F.count("*").alias("right_rows"))
    return lc.join(rc, "student_id").withColumn("master_rows", F.col("left_rows") * F.col("right_rows"))


def master_match_summary(spark: SparkSession, root: str) -> DataFrame:
    """How curated responses and assessments match on student id, from per-key counts.

    Only per-key counts are joined, never rows, so a key with a huge fan-out costs no
    more than any other key.
    """
    at = session_instant(spark)
    left = typed_responses(spark, root, at)
    right = curated_assessments(spark, root, at).df
    lc = left.groupBy("student_id").agg(F.count("*").alias("lc"))
    rc = right.groupBy("student_id").agg(F.count("*").alias("rc"))
    keyed = lc.where(F.col("student_id").isNotNull()).join(rc.where(F.col("student_id").isNotNull()), "student_id", "full")
    null_l = lc.where(F.col("student_id").isNull()).select(F.lit(None).cast("bigint").alias("student_id"), "lc", F.lit(None).cast("bigint").alias("rc"))
    null_r = rc.where(F.col("student_id").isNull()).select(F.lit(None).cast("bigint").alias("student_id"), F.lit(None).cast("bigint").alias("lc"), "rc")
    allk = keyed.unionByName(null_l).unionByName(null_r)
    lcn, rcn = F.coalesce("lc", F.lit(0)), F.coalesce("rc", F.lit(0))
    matched = F.col("student_id").isNotNull() & F.col("lc").isNotNull() & F.col("rc").isNotNull()
    out = allk.agg(
        F.sum(lcn).alias("left_rows"),
        F.sum(rcn).alias("right_rows"),
        F.sum(F.when(matched, lcn).otherwise(0)).alias("matched_left"),
        F.sum(F.when(~matched, rcn).otherwise(0)).alias("unmatched_right"),
        F.sum(F.when(matched, lcn * rcn).otherwise(lcn)).alias("master_rows"),
    )
    zero = F.lit(0).cast("bigint")
    return out.select(
        F.coalesce("left_rows", zero).cast("bigint").alias("left_rows"),
        F.coalesce("right_rows", zero).cast("bigint").alias("right_rows"),
        F.coalesce("matched_left", zero).cast("bigint").alias("matched_left"),
        (F.coalesce("left_rows", zero) - F.coalesce("matched_left", zero)).cast("bigint").alias("unmatched_left"),
        F.coalesce("unmatched_right", zero).cast("bigint").alias("unmatched_right"),
        F.coalesce("master_rows", zero).cast("bigint").alias("master_rows"),
    )


# ---------------------------------------------------------------- DuckDB statements

_SEL = "gender IN ('Female', 'F') AND department IN ('Science', 'Engineering')"

HEADLINE_METRICS_SQL = CURATED_TABLES_SQL + """
SELECT count(*) AS rows,
       round(avg(CASE WHEN NOT isnan(stress_level) THEN stress_level END), 2) AS avg_stress,
       round(avg(CASE WHEN NOT isnan(sleep_duration) THEN sleep_duration END), 2) AS avg_sleep,
       round(avg(CASE WHEN NOT isnan(study_hours) THEN study_hours END), 2) AS avg_study
FROM master"""

BUCKET_COUNTS_SQL = CURATED_TABLES_SQL + """
SELECT stress_bucket, count(*) AS rows FROM master WHERE stress_bucket IS NOT NULL GROUP BY stress_bucket"""

STRESS_LEVEL_DISTRIBUTION_SQL = CURATED_TABLES_SQL + "SELECT stress_level, count(*) AS rows FROM master GROUP BY stress_level"

AGE_DISTRIBUTION_SQL = CURATED_TABLES_SQL + "SELECT age, count(*) AS rows FROM master GROUP BY age"

GENDER_COUNTS_SQL = CURATED_TABLES_SQL + "SELECT gender, count(*) AS rows FROM master GROUP BY gender"

DEPARTMENT_BUCKET_CROSSTAB_SQL = CURATED_TABLES_SQL + """
SELECT department, stress_bucket, count(*) AS rows FROM master GROUP BY department, stress_bucket"""

BUCKET_METRICS_FOR_SELECTION_SQL = CURATED_TABLES_SQL + """
SELECT stress_bucket, count(*) AS rows,
       round(avg(anxiety_score), 2) AS avg_anxiety
FROM master WHERE department IN ('Science', 'Engineering') GROUP BY stress_bucket"""

ASSESSMENT_MEANS_BY_BUCKET_SQL = CURATED_TABLES_SQL + """
SELECT stress_bucket, count(*) AS matched_rows,
       round(avg(anxiety_score), 2) AS avg_anxiety, round(avg(depression_score), 2) AS avg_depression,
       round(avg(self_esteem), 2) AS avg_self_esteem, round(avg(sleep_quality), 2) AS avg_sleep_quality
FROM master WHERE stress_bucket IS NOT NULL AND matched GROUP BY stress_bucket"""

STRESS_LEVEL_HISTOGRAM_SQL = CURATED_TABLES_SQL + """,
v AS (SELECT stress_level AS x FROM master WHERE stress_level IS NOT NULL AND NOT isnan(stress_level) AND NOT isinf(stress_level)),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(30)),
counted AS (SELECT CAST(least(floor((x - lo) * 30 / (hi - lo)), 29) AS INTEGER) AS bin, count(*) AS n FROM v, b GROUP BY 1)
SELECT bins.bin, b.lo + bins.bin * ((b.hi - b.lo) / 30) AS lo,
       CASE WHEN bins.bin = 29 THEN b.hi ELSE b.lo + (bins.bin + 1) * ((b.hi - b.lo) / 30) END AS hi,
       coalesce(counted.n, 0) AS n
FROM bins CROSS JOIN b LEFT JOIN counted ON counted.bin = bins.bin
WHERE b.hi > b.lo"""

FACET_VALUES_CASCADING_SQL = CURATED_TABLES_SQL + """
SELECT DISTINCT 'gender' AS facet, gender AS value FROM master WHERE gender <> ''
UNION ALL SELECT DISTINCT 'department', department FROM master
  WHERE gender IN ('Female', 'F') AND department <> ''
UNION ALL SELECT DISTINCT 'class', "class" FROM master WHERE """ + _SEL + """ AND "class" <> ''
UNION ALL SELECT DISTINCT 'year', CAST("year" AS VARCHAR) FROM master WHERE """ + _SEL + """ AND "year" IS NOT NULL
UNION ALL SELECT DISTINCT 'course', course FROM master WHERE """ + _SEL + """ AND "year" IN (1, 2) AND course <> ''
UNION ALL SELECT DISTINCT 'stress_bucket', stress_bucket FROM master WHERE """ + _SEL + """ AND "year" IN (1, 2) AND stress_bucket <> ''"""

FACET_VALUE_COUNTS_SQL = CURATED_TABLES_SQL + """
SELECT 'gender' AS facet, gender AS value, count(*) AS rows FROM master WHERE gender IS NOT NULL GROUP BY 2
UNION ALL SELECT 'department', department, count(*) FROM master WHERE department IS NOT NULL GROUP BY 2
UNION ALL SELECT 'class', "class", count(*) FROM master WHERE "class" IS NOT NULL GROUP BY 2
UNION ALL SELECT 'year', CAST("year" AS VARCHAR), count(*) FROM master WHERE "year" IS NOT NULL GROUP BY 2
UNION ALL SELECT 'course', course, count(*) FROM master WHERE course IS NOT NULL GROUP BY 2
UNION ALL SELECT 'stress_bucket', stress_bucket, count(*) FROM master WHERE stress_bucket IS NOT NULL GROUP BY 2"""

ASSESSMENT_COVERAGE_SQL = CURATED_TABLES_SQL + """
SELECT department, count(*) AS rows, count(*) FILTER (WHERE matched) AS assessed_rows,
       round(count(*) FILTER (WHERE matched) / count(*), 4) AS assessed_share
FROM master GROUP BY department"""

EMPTY_CHECK_SQL = CURATED_TABLES_SQL + """
SELECT 'master_table' AS subject, NOT EXISTS (SELECT 1 FROM master) AS is_empty
UNION ALL SELECT 'no_match_selection', NOT EXISTS (SELECT 1 FROM master WHERE gender IN ('Unknown'))"""

MASTER_JOIN_FANOUT_SQL = CURATED_TABLES_SQL + """,
lc AS (SELECT student_id, count(*) AS left_rows FROM curated_student WHERE student_id IS NOT NULL GROUP BY 1),
rc AS (SELECT student_id, count(*) AS right_rows FROM curated_stress_levels WHERE student_id IS NOT NULL GROUP BY 1)
SELECT student_id, left_rows, right_rows, left_rows * right_rows AS master_rows FROM lc JOIN rc USING (student_id)"""

MASTER_MATCH_SUMMARY_SQL = CURATED_TABLES_SQL + """
SELECT (SELECT count(*) FROM curated_student) AS left_rows,
       (SELECT count(*) FROM curated_stress_levels) AS right_rows,
       (SELECT count(*) FROM curated_student l WHERE l.student_id IN (SELECT student_id FROM curated_stress_levels)) AS matched_left,
       (SELECT count(*) FROM curated_student l WHERE l.student_id IS NULL
            OR l.student_id NOT IN (SELECT student_id FROM curated_stress_levels WHERE student_id IS NOT NULL)) AS unmatched_left,
       (SELECT count(*) FROM curated_stress_levels r WHERE r.student_id IS NULL
            OR r.student_id NOT IN (SELECT student_id FROM curated_student WHERE student_id IS NOT NULL)) AS unmatched_right,
       (SELECT count(*) FROM master) AS master_rows"""

NUMERIC_COLUMN_MEANS_SQL = CURATED_TABLES_SQL + """,
cols AS (
  SELECT 'student_id' AS column_name, CAST(student_id AS DOUBLE) AS v FROM master
  UNION ALL SELECT 'age', age FROM master
  UNION ALL SELECT 'year', "year" FROM master
  UNION ALL SELECT 'stress_level', stress_level FROM master
  UNION ALL SELECT 'sleep_duration', sleep_duration FROM master
  UNION ALL SELECT 'study_hours', study_hours FROM master
  UNION ALL SELECT 'stress_level_right', stress_level_right FROM master
  UNION ALL SELECT 'anxiety_score', anxiety_score FROM master
  UNION ALL SELECT 'depression_score', depression_score FROM master
  UNION ALL SELECT 'self_esteem', self_esteem FROM master
  UNION ALL SELECT 'sleep_quality', sleep_quality FROM master
  UNION ALL SELECT 'headache_freq', headache_freq FROM master
  UNION ALL SELECT 'peer_pressure', peer_pressure FROM master
)
SELECT column_name, count(v) FILTER (WHERE NOT isnan(v)) AS non_null,
       avg(v) FILTER (WHERE NOT isnan(v)) AS mean, min(v) FILTER (WHERE NOT isnan(v)) AS "min",
       max(v) FILTER (WHERE NOT isnan(v)) AS "max"
FROM cols GROUP BY column_name"""

DASHBOARD_SUMMARY_SQL = CURATED_TABLES_SQL + """,
sel AS (SELECT * FROM master WHERE """ + _SEL + """),
v AS (SELECT stress_level AS x FROM sel WHERE stress_level IS NOT NULL AND NOT isnan(stress_level) AND NOT isinf(stress_level)),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(30)),
counted AS (SELECT CAST(least(floor((x - lo) * 30 / (hi - lo)), 29) AS INTEGER) AS bin, count(*) AS n FROM v, b WHERE hi > lo GROUP BY 1)
SELECT 'metric' AS section, 'rows' AS key, CAST(count(*) AS DOUBLE) AS value FROM sel
UNION ALL SELECT 'metric', 'avg_stress', round(avg(CASE WHEN NOT isnan(stress_level) THEN stress_level END), 2) FROM sel
UNION ALL SELECT 'metric', 'avg_sleep', round(avg(CASE WHEN NOT isnan(sleep_duration) THEN sleep_duration END), 2) FROM sel
UNION ALL SELECT 'metric', 'avg_study', round(avg(CASE WHEN NOT isnan(study_hours) THEN study_hours END), 2) FROM sel
UNION ALL SELECT 'bucket', stress_bucket, count(*) FROM sel WHERE stress_bucket IS NOT NULL GROUP BY stress_bucket
UNION ALL SELECT 'histogram', CAST(bins.bin AS VARCHAR), coalesce(counted.n, 0)
  FROM bins CROSS JOIN b LEFT JOIN counted ON counted.bin = bins.bin WHERE b.hi > b.lo
UNION ALL SELECT 'histogram', '0', count(*) FROM v, b WHERE b.hi = b.lo GROUP BY b.lo"""
