"""DuckDB statements that state what the curation computes, used to test the Spark jobs.

``CURATED_TABLES_SQL`` is a chain of common table expressions over the raw views
``stress_responses`` and ``level_assessments``: typed rows, distinct rows, exact cut
points, buckets and the master join.  The ingestion instant is left out, since it is a
run parameter.  Each statement constant appends one final SELECT to the chain.
"""

# Cell patterns in RE2 syntax, matched against the whole cell.
_NUMBER = r"-?[0-9]+(\.[0-9]+)?"
_CALENDAR = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_NUMBER}') THEN TRY_CAST({c} AS DOUBLE) END"


def _ts(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_CALENDAR}') THEN TRY_CAST(replace({c}, 'T', ' ') AS TIMESTAMP) END"


def iso_day(column: str) -> str:
    """The calendar day of a text cell, NULL where it holds none."""
    return f"CAST({_ts(column)} AS DATE)"


CURATED_TABLES_SQL = f"""
WITH typed_student AS (
  SELECT student_id, gender, age, department, "class", "year", course,
         {_num('stress_level')} AS stress_level,
         {_num('sleep_duration')} AS sleep_duration,
         study_hours,
         CAST({_ts('survey_date')} AS DATE) AS survey_date,
         {_ts('submit_time')} AS submit_time,
         comments
  FROM stress_responses
),
student_rows AS (SELECT DISTINCT * FROM typed_student),
levels AS (
  SELECT stress_level AS x FROM student_rows WHERE stress_level IS NOT NULL AND NOT isnan(stress_level)
),
ranked AS (
  SELECT x, count(*) OVER (ORDER BY x RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_or_below,
         count(*) OVER () AS n
  FROM levels
),
cuts AS (
  SELECT min(x) FILTER (WHERE at_or_below >= 0.33 * n) AS q1,
         min(x) FILTER (WHERE at_or_below >= 0.66 * n) AS q2,
         (SELECT count(*) FROM levels) AS n
  FROM ranked
),
curated_student AS (
  SELECT s.*,
         CASE WHEN s.stress_level IS NULL OR isnan(s.stress_level) THEN NULL
              WHEN s.stress_level <= c.q1 THEN 'low'
              WHEN s.stress_level <= c.q2 THEN 'moderate'
              ELSE 'high' END AS stress_bucket
  FROM student_rows s CROSS JOIN cuts c
),
curated_stress_levels AS (
  SELECT DISTINCT student_id, {_num('stress_level')} AS stress_level, anxiety_score, depression_score,
         self_esteem, sleep_quality, headache_freq, peer_pressure, assessed_on
  FROM level_assessments
),
master AS (
  SELECT l.student_id, l.gender, l.age, l.department, l."class", l."year", l.course, l.stress_level,
         l.sleep_duration, l.study_hours, l.survey_date, l.submit_time, l.comments, l.stress_bucket,
         r.stress_level AS stress_level_right, r.anxiety_score, r.depression_score, r.self_esteem,
         r.sleep_quality, r.headache_freq, r.peer_pressure, r.assessed_on,
         r.student_id IS NOT NULL AS matched
  FROM curated_student l LEFT JOIN curated_stress_levels r ON l.student_id = r.student_id
)
"""

STRESS_CUT_POINTS_SQL = CURATED_TABLES_SQL + "SELECT q1, q2, n FROM cuts"

STRESS_BUCKETS_SQL = CURATED_TABLES_SQL + "SELECT student_id, submit_time, stress_level, stress_bucket FROM curated_student"

STRESS_BUCKETS_MISSING_AS_HIGH_SQL = (
    CURATED_TABLES_SQL
    + "SELECT student_id, submit_time, stress_level, coalesce(stress_bucket, 'high') AS stress_bucket FROM curated_student"
)

DEDUPLICATE_RESPONSES_SQL = "SELECT DISTINCT * FROM stress_responses"

DEDUPLICATE_ASSESSMENTS_SQL = "SELECT DISTINCT * FROM level_assessments"
