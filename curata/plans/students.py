"""Questions about single students that the master table's multiplied rows would distort.

All jobs read curated responses and assessments.  A student with very many rows, such as a
shared kiosk account, is aggregated in every task before anything is shuffled by student.
"""

from __future__ import annotations

import logging
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curata.functions.names import quoted
from curata.functions.text import iso_date, iso_timestamp, plain_number
from curata.operators.asof import asof_join
from curata.operators.fit import linear_fit
from curata.operators.spellings import spelling_labels
from curata.operators.summaries import facet_value_counts
from curata.plans.curation import ASSESSMENTS, curated_assessments, curated_responses, session_instant, typed_responses
from curata.plans.curation_sql import CURATED_TABLES_SQL, iso_day
from curata.sources.tables import output_root, read_parquet, read_table, reuse, write_parquet

log = logging.getLogger(__name__)

SCORES = ("anxiety_score", "depression_score", "self_esteem", "sleep_quality", "headache_freq", "peer_pressure")

#: What a student's profile tells from their responses.
DETAILS = ("gender", "age", "department", "class", "year", "course")

#: Details of the research release, the last given up first.
RELEASED = ("gender", "department", "year", "age")

_READ = {"date": iso_date, "timestamp_ntz": iso_timestamp, "double": plain_number}


def typed_as(df: DataFrame, **types: str) -> DataFrame:
    """Columns that stayed text, for want of values that would have shown their type, read as it."""
    for name, kind in types.items():
        if isinstance(df.schema[name].dataType, T.StringType):
            df = df.withColumn(name, _READ[kind](F.col(name)))
    return df


def latest_assessments(responses: DataFrame, assessments: DataFrame) -> DataFrame:
    """Each response with the student's latest assessment up to its survey day, and the difference in level.

    Of several assessments on that day the one with the highest level counts.  Assessments without a
    valid day never match.
    """
    days = assessments.select("student_id", iso_date(F.col("assessed_on")).alias("day"), "stress_level")
    found = asof_join(responses, days, "student_id", "survey_date", "day", {"assessed_day": "day", "assessed_level": "stress_level"})
    return found.withColumn("level_gap", F.col("stress_level") - F.col("assessed_level"))


def unassessed_after_high_stress(responses: DataFrame, assessments: DataFrame) -> DataFrame:
    """(student_id, submit_time, stress_level) of students whose latest response is high and who have no assessment.

    Responses without a student, time or level don't count.  Of several at the latest time, the one
    with the highest level does.
    """
    known = responses.where("student_id is not null and submit_time is not null and stress_level is not null")
    latest = known.groupBy("student_id").agg(F.max(F.struct("submit_time", "stress_level", "stress_bucket")).alias("last")).select("student_id", "last.*")
    return latest.where("stress_bucket = 'high'").join(assessments.select("student_id").distinct(), "student_id", "left_anti").drop("stress_bucket")


def high_stress_episodes_of(responses: DataFrame, least: int = 2) -> DataFrame:
    """(student_id, started_at, ended_at, responses, peak_level): runs of successive responses that are all high.

    Responses without a student, time or level neither count nor interrupt.  Those of a student at the
    same time are one, with the highest of their levels.  An episode has ``least`` responses or more.  It
    is known by how many responses of the student before it weren't high.  These are counted by month
    first, so an account with very many responses is the work of many tasks.
    """
    known = responses.where("student_id is not null and submit_time is not null and stress_level is not null")
    rows = known.groupBy("student_id", "submit_time").agg(F.max(F.struct("stress_level", "stress_bucket")).alias("top"))
    calm = F.when(F.col("top.stress_bucket") == "high", 0).otherwise(1)
    rows = rows.select("student_id", "submit_time", F.date_trunc("month", "submit_time").alias("month"), F.col("top.stress_level").alias("level"), calm.alias("calm"))
    earlier = Window.partitionBy("student_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = rows.groupBy("student_id", "month").agg(F.sum("calm").alias("calm")).select("student_id", "month", F.coalesce(F.sum("calm").over(earlier), F.lit(0)).alias("before"))
    upto = Window.partitionBy("student_id", "month").orderBy("submit_time").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("within", F.sum("calm").over(upto)).join(months, ["student_id", "month"]).where("calm = 0")
    episodes = rows.groupBy("student_id", (F.col("before") + F.col("within")).alias("episode")).agg(
        F.min("submit_time").alias("started_at"), F.max("submit_time").alias("ended_at"), F.count(F.lit(1)).alias("responses"), F.max("level").alias("peak_level")
    )
    return episodes.where(F.col("responses") >= least).drop("episode")


def profiles(responses: DataFrame, assessments: DataFrame, details=DETAILS) -> DataFrame:
    """One row per student of either form, with each detail from the latest response that has it.

    NULL and empty text are no values.  A response without a time is the earliest, and of several at
    the same time the greatest value counts.  Rows without a student are left out.
    """
    latest = []
    for name in details:
        value = F.col(quoted(name))
        newest = F.max(F.when(value.isNotNull() & (value.cast("string") != ""), F.struct("submit_time", value.alias("value"))))
        latest.append(newest["value"].alias(name))
    said = responses.where("student_id is not null").groupBy("student_id").agg(
        *latest, F.count(F.lit(1)).alias("responses"), F.max("submit_time").alias("last_response"), F.avg("stress_level").alias("avg_stress")
    )
    assessed = assessments.where("student_id is not null").groupBy("student_id").agg(F.count(F.lit(1)).alias("assessments"), F.avg("stress_level").alias("avg_assessed"))
    none = F.lit(0).cast("bigint")
    both = said.join(assessed, "student_id", "full").withColumns({c: F.coalesce(c, none) for c in ("responses", "assessments")})
    return both.select("student_id", *details, "responses", "last_response", "avg_stress", "assessments", "avg_assessed")


def released_details(responses: DataFrame, details=RELEASED, least: int = 5) -> DataFrame:
    """How much of each combination of ``details`` may be told: (the details, ``told``), without repeats.

    ``told`` is the number of details, from the first on, that ``least`` different students or more
    share, counting only combinations that can't tell more.  It is 0 where even the first is too rare.
    NULL is a value of its own.  Only distinct combinations of details and student are looked at.
    """
    left = reuse(responses.select(*details, "student_id").distinct())
    told = None
    for n in range(len(details), 0, -1):
        some = list(details[:n])
        often = left.groupBy(*some).agg(F.count_distinct("student_id").alias("students")).where(F.col("students") >= least).select(*[F.col(c).alias(f"often {c}") for c in some])
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"`often {c}`")) for c in some])
        now = left.join(often, same, "left_semi").select(*details).distinct().withColumn("told", F.lit(n))
        told = now if told is None else told.unionByName(now)
        left = reuse(left.join(often, same, "left_anti"))
    return told.unionByName(left.select(*details).distinct().withColumn("told", F.lit(0)))


def release(responses: DataFrame, details=RELEASED, least: int = 5) -> DataFrame:
    """Every response with ``told`` and only as many details as its students share with enough others."""
    known = released_details(responses, details, least).withColumnsRenamed({c: f"known {c}" for c in details})
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"`known {c}`")) for c in details])
    shown = {c: F.when(F.col("told") > i, F.col(c)) for i, c in enumerate(details)}
    return responses.join(known, same).select(*[v.alias(c) for c, v in shown.items()], "stress_level", "sleep_duration", "study_hours", "stress_bucket", "told")


# ---------------------------------------------------------------- registered jobs


def response_assessment_gap(spark: SparkSession, root: str) -> DataFrame:
    """Self-rated stress beside the latest counsellor assessment at that time, a row per response."""
    at = session_instant(spark)
    responses = typed_responses(spark, root, at).select("student_id", "survey_date", "submit_time", "stress_level")
    responses = typed_as(reuse(responses), survey_date="date", submit_time="timestamp_ntz", stress_level="double")
    assessments = typed_as(curated_assessments(spark, root, at).df, stress_level="double")
    return latest_assessments(responses, assessments)


def students_to_follow_up(spark: SparkSession, root: str) -> DataFrame:
    """Students who last reported high stress and whom no counsellor has assessed."""
    at = session_instant(spark)
    responses = typed_as(curated_responses(spark, root, at).df, submit_time="timestamp_ntz", stress_level="double")
    return unassessed_after_high_stress(responses, read_table(spark, root, ASSESSMENTS))


def high_stress_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a student stayed highly stressed over two responses or more."""
    return high_stress_episodes_of(typed_as(curated_responses(spark, root).df, submit_time="timestamp_ntz", stress_level="double"))


def student_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One record per student from both forms."""
    at = session_instant(spark)
    responses = typed_as(typed_responses(spark, root, at), submit_time="timestamp_ntz", stress_level="double")
    return profiles(responses, typed_as(curated_assessments(spark, root, at).df, stress_level="double"))


def anonymised_research_release(spark: SparkSession, root: str) -> DataFrame:
    """Answers for researchers, each with only the details that five students or more share, written as a table.

    The table ``withheld_details`` beside it counts the responses by how many details they tell; those
    that tell none are withheld.
    """
    out = output_root(spark, "anonymised_research_release")
    told = reuse(release(typed_as(curated_responses(spark, root).df, stress_level="double", sleep_duration="double")))
    write_parquet(told.where("told > 0").drop("told"), f"{out}/research_release")
    write_parquet(told.groupBy("told").agg(F.count(F.lit(1)).alias("responses")), f"{out}/withheld_details")
    log.info("responses by number of details told: %s", dict(read_parquet(spark, f"{out}/withheld_details").collect()))
    return read_parquet(spark, f"{out}/research_release")


def assessed_stress_fit(spark: SparkSession, root: str) -> DataFrame:
    """How much each counsellor score adds to the assessed stress level, by least squares."""
    assessments = typed_as(curated_assessments(spark, root).df, stress_level="double")
    fit = linear_fit(assessments, "stress_level", list(SCORES))
    rows = [("intercept", fit.intercept), *fit.coefficients.items()]
    return spark.createDataFrame([(term, value, fit.n, fit.r2) for term, value in rows], "term string, coefficient double, n bigint, r2 double")


def facet_label_spellings(spark: SparkSession, root: str) -> DataFrame:
    """One label for all spellings of each dashboard filter value."""
    responses = typed_responses(spark, root)
    return spelling_labels(facet_value_counts(responses, ("gender", "department", "class", "course")))


RESPONSE_ASSESSMENT_GAP_SQL = CURATED_TABLES_SQL + f""", days AS (
  SELECT student_id, {iso_day('assessed_on')} AS day, max(stress_level) AS level
  FROM curated_stress_levels GROUP BY ALL HAVING day IS NOT NULL
)
SELECT l.student_id, l.survey_date, l.submit_time, l.stress_level, r.day AS assessed_day, r.level AS assessed_level,
       l.stress_level - r.level AS level_gap
FROM curated_student l ASOF LEFT JOIN days r ON l.student_id = r.student_id AND l.survey_date >= r.day"""

STUDENTS_TO_FOLLOW_UP_SQL = CURATED_TABLES_SQL + """, numbered AS (
  SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY submit_time DESC, stress_level DESC) AS nth
  FROM curated_student WHERE student_id IS NOT NULL AND submit_time IS NOT NULL AND stress_level IS NOT NULL
)
SELECT student_id, submit_time, stress_level FROM numbered
WHERE nth = 1 AND stress_bucket = 'high'
  AND student_id NOT IN (SELECT student_id FROM level_assessments WHERE student_id IS NOT NULL)"""

FACET_LABEL_SPELLINGS_SQL = CURATED_TABLES_SQL + r""", counted AS (
  SELECT facet, value, count(*) AS rows
  FROM (SELECT gender, department, "class", course FROM curated_student) UNPIVOT (value FOR facet IN (gender, department, "class", course))
  GROUP BY ALL
),
keyed AS (SELECT *, trim(regexp_replace(lower(nfc_normalize(value)), '\s+', ' ', 'g')) AS same FROM counted)
SELECT facet, value, first_value(value) OVER (PARTITION BY facet, same ORDER BY rows DESC, value) AS label, rows
FROM keyed WHERE same != ''"""

HIGH_STRESS_EPISODES_SQL = CURATED_TABLES_SQL + """, moments AS (
  SELECT student_id, submit_time, max(stress_level) AS level, bool_or(stress_bucket = 'high') AS high
  FROM curated_student WHERE student_id IS NOT NULL AND submit_time IS NOT NULL AND stress_level IS NOT NULL
  GROUP BY ALL
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY submit_time)
            - row_number() OVER (PARTITION BY student_id, high ORDER BY submit_time) AS island
  FROM moments
)
SELECT student_id, min(submit_time) AS started_at, max(submit_time) AS ended_at, count(*) AS responses, max(level) AS peak_level
FROM numbered WHERE high GROUP BY student_id, island HAVING count(*) >= 2"""

_LATEST_SQL = ", ".join(
    f"""(SELECT r."{c}" FROM curated_student r WHERE r.student_id = i.student_id AND CAST(r."{c}" AS VARCHAR) != ''
        ORDER BY r.submit_time DESC NULLS LAST, r."{c}" DESC LIMIT 1) AS "{c}\""""
    for c in DETAILS
)

STUDENT_PROFILES_SQL = CURATED_TABLES_SQL + f""", ids AS (
  SELECT student_id FROM curated_student WHERE student_id IS NOT NULL
  UNION SELECT student_id FROM curated_stress_levels WHERE student_id IS NOT NULL
),
said AS (
  SELECT student_id, count(*) AS responses, max(submit_time) AS last_response, avg(stress_level) AS avg_stress FROM curated_student GROUP BY 1
),
assessed AS (SELECT student_id, count(*) AS assessments, avg(stress_level) AS avg_assessed FROM curated_stress_levels GROUP BY 1)
SELECT i.student_id, {_LATEST_SQL}, coalesce(responses, 0) AS responses, last_response, avg_stress,
       coalesce(assessments, 0) AS assessments, avg_assessed
FROM ids i LEFT JOIN said s ON s.student_id = i.student_id LEFT JOIN assessed a ON a.student_id = i.student_id"""

ANONYMISED_RESEARCH_RELEASE_SQL = CURATED_TABLES_SQL + """, first_round AS (
  SELECT *, (SELECT count(DISTINCT o.student_id) FROM curated_student o WHERE o.gender IS NOT DISTINCT FROM s.gender
             AND o.department IS NOT DISTINCT FROM s.department AND o."year" IS NOT DISTINCT FROM s."year" AND o.age IS NOT DISTINCT FROM s.age) >= 5 AS done
  FROM curated_student s
),
left_1 AS (SELECT * EXCLUDE (done) FROM first_round WHERE NOT done),
second_round AS (
  SELECT *, (SELECT count(DISTINCT o.student_id) FROM left_1 o WHERE o.gender IS NOT DISTINCT FROM s.gender
             AND o.department IS NOT DISTINCT FROM s.department AND o."year" IS NOT DISTINCT FROM s."year") >= 5 AS done
  FROM left_1 s
),
left_2 AS (SELECT * EXCLUDE (done) FROM second_round WHERE NOT done),
third_round AS (
  SELECT *, (SELECT count(DISTINCT o.student_id) FROM left_2 o WHERE o.gender IS NOT DISTINCT FROM s.gender
             AND o.department IS NOT DISTINCT FROM s.department) >= 5 AS done
  FROM left_2 s
),
left_3 AS (SELECT * EXCLUDE (done) FROM third_round WHERE NOT done),
fourth_round AS (
  SELECT *, (SELECT count(DISTINCT o.student_id) FROM left_3 o WHERE o.gender IS NOT DISTINCT FROM s.gender) >= 5 AS done FROM left_3 s
)
SELECT gender, department, "year", age, stress_level, sleep_duration, study_hours, stress_bucket FROM first_round WHERE done
UNION ALL SELECT gender, department, "year", NULL, stress_level, sleep_duration, study_hours, stress_bucket FROM second_round WHERE done
UNION ALL SELECT gender, department, NULL, NULL, stress_level, sleep_duration, study_hours, stress_bucket FROM third_round WHERE done
UNION ALL SELECT gender, NULL, NULL, NULL, stress_level, sleep_duration, study_hours, stress_bucket FROM fourth_round WHERE done"""
