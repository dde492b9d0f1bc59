"""Data-quality jobs over the raw forms: headers, type profiles, casts and their losses.

These show what curation does to each column before anyone relies on it: which text
columns hold numbers or dates, the typed and legacy text rewrites, which cells a cast
turns into NULL (quarantined with their source), and raw duplicate and row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.functions.names import quoted, snake_case
from curata.functions.text import (
    date_text,
    double_text,
    is_plain_number,
    iso_date,
    iso_timestamp,
    plain_number,
)
from curata.operators.casting import decide_types, profile_text, text_columns
from curata.operators.columns import header_mapping
from curata.operators.dedup import duplicate_summary as duplicate_table
from curata.operators.summaries import grouped_means, row_counts, unpivot_counts
from curata.plans.curation import ASSESSMENTS, RESPONSES, curated_assessments, typed_responses
from curata.plans.curation_sql import CURATED_TABLES_SQL
from curata.sources.tables import output_root, read_table, read_tables, write_parquet

RAW_TABLES = ("stress_responses", "level_assessments", "landing_files", "upload_lines")

# Text measures of form 1 that the casts rewrite.
MEASURES = ("stress_level", "sleep_duration")
# Text calendar columns of form 1.
CALENDAR = ("survey_date", "submit_time")

SCORES = ("anxiety_score", "depression_score", "self_esteem", "sleep_quality", "headache_freq", "peer_pressure")


def _pairs(df: DataFrame, columns, convert) -> DataFrame:
    cols = []
    for c in columns:
        cols += [F.col(c).alias(f"{c}_text"), convert(F.col(c)).alias(c)]
    return df.select(*cols)


def profile_table(name: str, df: DataFrame, min_ratio: float = 0.9) -> DataFrame:
    """(table_name, column_name, non_null, numeric, ratio, becomes_double) per text column."""
    cols = text_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        col = F.col(quoted(c))
        aggs += [F.count(col).alias(f"n{i}"), F.count_if(is_plain_number(col)).alias(f"d{i}")]
    one = df.agg(*aggs)
    entries = []
    for i, c in enumerate(cols):
        n, d = F.col(f"n{i}"), F.col(f"d{i}")
        ratio = F.when(n > 0, d / n)
        entries.append(
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(c).alias("column_name"),
                n.alias("non_null"),
                d.alias("numeric"),
                ratio.alias("ratio"),
                ((n > 0) & (ratio >= F.lit(min_ratio))).alias("becomes_double"),
            )
        )
    return one.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def quality_report(spark: SparkSession, raw: DataFrame, drop=("source_file",), min_ratio: float = 0.9) -> DataFrame:
    """Per column: raw and curated type, non-NULL cells before and after typing.

    One profiling aggregate gives every number: a converted column keeps exactly the
    cells that parse.
    """
    df = raw.drop(*[c for c in drop if c in raw.columns])
    df = df.toDF(*[snake_case(c) for c in df.columns])
    profiles = profile_text(df)
    decided = decide_types(profiles, min_ratio)
    others = [f.name for f in df.schema.fields if f.name not in profiles]
    counts = df.agg(*[F.count(F.col(quoted(c))).alias(c) for c in others]).first().asDict() if others else {}
    rows = []
    for f in df.schema.fields:
        raw_type = f.dataType.simpleString()
        if f.name in profiles:
            p = profiles[f.name]
            target = decided.get(f.name)
            after = {"double": p.numeric, "date": p.temporal, "timestamp_ntz": p.temporal}.get(target, p.non_null)
            rows.append((f.name, raw_type, target or raw_type, p.non_null, after, p.non_null - after))
        else:
            n = counts[f.name]
            rows.append((f.name, raw_type, raw_type, n, n, 0))
    schema = "column_name string, raw_type string, curated_type string, non_null_before bigint, non_null_after bigint, nulled bigint"
    return spark.createDataFrame(rows, schema)


def cast_failures(raw: DataFrame, columns=MEASURES) -> DataFrame:
    """(source_file, student_id, column_name, raw_value): present cells that are not plain numbers."""
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns]
    cells = raw.select("source_file", "student_id", F.explode(F.array(*pairs)).alias("cell"))
    cells = cells.select("source_file", "student_id", "cell.column_name", "cell.raw_value")
    return cells.where(F.col("raw_value").isNotNull() & ~is_plain_number(F.col("raw_value")))


# ---------------------------------------------------------------- registered jobs


def normalize_headers_snake(spark: SparkSession, root: str) -> DataFrame:
    """Raw form headers and their curated snake-case names; fails on a collision."""
    return header_mapping(spark, read_tables(spark, root, [RESPONSES, ASSESSMENTS]))


def profile_numeric_text(spark: SparkSession, root: str) -> DataFrame:
    """How many cells of each raw text column are plain numbers."""
    return profile_table(RESPONSES, read_table(spark, root, RESPONSES)).unionByName(
        profile_table(ASSESSMENTS, read_table(spark, root, ASSESSMENTS))
    )


def cast_numeric_text(spark: SparkSession, root: str) -> DataFrame:
    """Form-1 text measures beside their double values; other cells NULL."""
    return _pairs(read_table(spark, root, RESPONSES), MEASURES, plain_number)


def cast_numeric_legacy(spark: SparkSession, root: str) -> DataFrame:
    """Form-1 text measures beside the per-cell double-text rewrite."""
    return _pairs(read_table(spark, root, RESPONSES), MEASURES, double_text)


def cast_temporal_text(spark: SparkSession, root: str) -> DataFrame:
    """Survey date as a date and submit time as a timestamp without zone."""
    df = read_table(spark, root, RESPONSES)
    return df.select(
        F.col("survey_date").alias("survey_date_text"),
        iso_date(F.col("survey_date")).alias("survey_date"),
        F.col("submit_time").alias("submit_time_text"),
        iso_timestamp(F.col("submit_time")).alias("submit_time"),
    )


def cast_temporal_legacy(spark: SparkSession, root: str) -> DataFrame:
    """Calendar text rewritten to its 'yyyy-MM-dd' date where it parses."""
    return _pairs(read_table(spark, root, RESPONSES), CALENDAR, date_text)


def curation_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per form-1 column: type before and after curation and cells turned NULL."""
    return quality_report(spark, read_table(spark, root, RESPONSES))


def cast_failure_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Form-1 measure cells that are not plain numbers, written as their own table."""
    path = output_root(spark, "cast_failure_quarantine") + "/cast_failures"
    write_parquet(cast_failures(read_table(spark, root, RESPONSES)), path)
    return spark.read.parquet(path)


def duplicate_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows and exact repeats of each raw table."""
    return duplicate_table(read_tables(spark, root, RAW_TABLES))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each raw table."""
    return row_counts(read_tables(spark, root, RAW_TABLES))


def daily_response_counts(spark: SparkSession, root: str) -> DataFrame:
    """Curated responses and 2-decimal mean stress per survey day, NULL day a group."""
    out = grouped_means(typed_responses(spark, root), ["survey_date"], {"avg_stress": "stress_level"}, "responses")
    return out.select("survey_date", "responses", "avg_stress")


# A student id holding at least this share of the curated responses is a shared account.
SHARED_ACCOUNT_SHARE = 0.01


def shared_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Student ids holding at least 1% of the curated responses, with their share.

    A walk-in kiosk answers under one account; its rows skew every per-student figure
    and every join on student id.  The total is counted first; rows are then counted
    per id with partial aggregation and compared with it, so at most 100 ids pass.
    """
    curated = typed_responses(spark, root)
    total = curated.count()
    per_id = curated.where(F.col("student_id").isNotNull()).groupBy("student_id").agg(F.count(F.lit(1)).alias("rows"))
    return per_id.where(F.col("rows") >= F.lit(total * SHARED_ACCOUNT_SHARE)).select(
        "student_id", "rows", (F.col("rows") / F.lit(total)).alias("share")
    )


def assessment_score_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (score name, score) over the curated assessments, NULL a group."""
    from pyspark.sql import types as T

    return unpivot_counts(curated_assessments(spark, root).df, SCORES, "score_name", "score", T.IntegerType())


# ---------------------------------------------------------------- DuckDB statements

DAILY_RESPONSE_COUNTS_SQL = CURATED_TABLES_SQL + """
SELECT survey_date, count(*) AS responses,
       round(avg(CASE WHEN NOT isnan(stress_level) THEN stress_level END), 2) AS avg_stress
FROM curated_student GROUP BY survey_date"""

SHARED_ACCOUNTS_SQL = CURATED_TABLES_SQL + """,
per_id AS (SELECT student_id, count(*) AS rows FROM curated_student WHERE student_id IS NOT NULL GROUP BY 1),
total AS (SELECT count(*) AS total FROM curated_student)
SELECT student_id, rows, rows / total AS share FROM per_id, total WHERE rows >= total * 0.01"""

ASSESSMENT_SCORE_HISTOGRAMS_SQL = CURATED_TABLES_SQL + """
SELECT 'anxiety_score' AS score_name, anxiety_score AS score, count(*) AS rows FROM curated_stress_levels GROUP BY 2
UNION ALL SELECT 'depression_score', depression_score, count(*) FROM curated_stress_levels GROUP BY 2
UNION ALL SELECT 'self_esteem', self_esteem, count(*) FROM curated_stress_levels GROUP BY 2
UNION ALL SELECT 'sleep_quality', sleep_quality, count(*) FROM curated_stress_levels GROUP BY 2
UNION ALL SELECT 'headache_freq', headache_freq, count(*) FROM curated_stress_levels GROUP BY 2
UNION ALL SELECT 'peer_pressure', peer_pressure, count(*) FROM curated_stress_levels GROUP BY 2"""

_NUM = r"-?[0-9]+(\.[0-9]+)?"
_CAL = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"

CAST_NUMERIC_TEXT_SQL = f"""
SELECT stress_level AS stress_level_text,
       CASE WHEN regexp_full_match(stress_level, '{_NUM}') THEN TRY_CAST(stress_level AS DOUBLE) END AS stress_level,
       sleep_duration AS sleep_duration_text,
       CASE WHEN regexp_full_match(sleep_duration, '{_NUM}') THEN TRY_CAST(sleep_duration AS DOUBLE) END AS sleep_duration
FROM stress_responses"""

CAST_TEMPORAL_TEXT_SQL = f"""
SELECT survey_date AS survey_date_text,
       CAST(CASE WHEN regexp_full_match(survey_date, '{_CAL}') THEN TRY_CAST(replace(survey_date, 'T', ' ') AS TIMESTAMP) END AS DATE) AS survey_date,
       submit_time AS submit_time_text,
       CASE WHEN regexp_full_match(submit_time, '{_CAL}') THEN TRY_CAST(replace(submit_time, 'T', ' ') AS TIMESTAMP) END AS submit_time
FROM stress_responses"""

CAST_TEMPORAL_LEGACY_SQL = f"""
SELECT survey_date AS survey_date_text,
       coalesce(CAST(CAST(CASE WHEN regexp_full_match(survey_date, '{_CAL}') THEN TRY_CAST(replace(survey_date, 'T', ' ') AS TIMESTAMP) END AS DATE) AS VARCHAR), survey_date) AS survey_date,
       submit_time AS submit_time_text,
       coalesce(CAST(CAST(CASE WHEN regexp_full_match(submit_time, '{_CAL}') THEN TRY_CAST(replace(submit_time, 'T', ' ') AS TIMESTAMP) END AS DATE) AS VARCHAR), submit_time) AS submit_time
FROM stress_responses"""

CAST_FAILURE_QUARANTINE_SQL = f"""
SELECT source_file, student_id, 'stress_level' AS column_name, stress_level AS raw_value FROM stress_responses
WHERE stress_level IS NOT NULL AND NOT regexp_full_match(stress_level, '{_NUM}')
UNION ALL
SELECT source_file, student_id, 'sleep_duration', sleep_duration FROM stress_responses
WHERE sleep_duration IS NOT NULL AND NOT regexp_full_match(sleep_duration, '{_NUM}')"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'stress_responses' AS table_name, count(*) AS rows FROM stress_responses
UNION ALL SELECT 'level_assessments', count(*) FROM level_assessments
UNION ALL SELECT 'landing_files', count(*) FROM landing_files
UNION ALL SELECT 'upload_lines', count(*) FROM upload_lines"""

DUPLICATE_SUMMARY_SQL = """
SELECT 'stress_responses' AS table_name, (SELECT count(*) FROM stress_responses) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM stress_responses)) AS distinct_rows
UNION ALL SELECT 'level_assessments', (SELECT count(*) FROM level_assessments),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM level_assessments))
UNION ALL SELECT 'landing_files', (SELECT count(*) FROM landing_files),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM landing_files))
UNION ALL SELECT 'upload_lines', (SELECT count(*) FROM upload_lines),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM upload_lines))"""

DUPLICATE_SUMMARY_SQL = f"SELECT table_name, rows, distinct_rows, rows - distinct_rows AS repeats FROM ({DUPLICATE_SUMMARY_SQL})"

PROFILE_NUMERIC_TEXT_SQL = f"""
WITH cells AS (
  SELECT 'stress_responses' AS table_name, c.column_name, c.v
  FROM stress_responses,
       LATERAL (VALUES ('gender', gender), ('department', department), ('class', "class"), ('course', course),
                       ('stress_level', stress_level), ('sleep_duration', sleep_duration), ('survey_date', survey_date),
                       ('submit_time', submit_time), ('comments', comments), ('source_file', source_file)) c(column_name, v)
  UNION ALL
  SELECT 'level_assessments', c.column_name, c.v
  FROM level_assessments,
       LATERAL (VALUES ('stress_level', stress_level), ('assessed_on', assessed_on), ('source_file', source_file)) c(column_name, v)
)
SELECT table_name, column_name, count(v) AS non_null,
       count(*) FILTER (WHERE regexp_full_match(v, '{_NUM}')) AS numeric,
       CASE WHEN count(v) > 0 THEN (count(*) FILTER (WHERE regexp_full_match(v, '{_NUM}'))) / count(v) END AS ratio,
       count(v) > 0 AND (count(*) FILTER (WHERE regexp_full_match(v, '{_NUM}'))) / count(v) >= 0.9 AS becomes_double
FROM cells GROUP BY table_name, column_name"""
