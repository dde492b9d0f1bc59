"""What the survey answers say as a whole: words of stressed students, shifted exports, missing levels."""

from __future__ import annotations

import logging
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curata.operators.fit import linear_fit
from curata.plans.curation import RESPONSES, curated_responses, typed_responses
from curata.plans.curation_sql import CURATED_TABLES_SQL
from curata.plans.landing import LANDING
from curata.plans.students import typed_as
from curata.sources.tables import read_table, reuse

log = logging.getLogger(__name__)

#: A letter or decimal digit of any script, with all letters, digits and marks that follow.
WORD = r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*"

#: Answers whose shares are compared between landing drops.
COMPARED = ("gender", "age", "department", "class", "year", "course", "stress_level", "sleep_duration")

#: Answers that a missing stress level is estimated from.
PREDICTORS = ("sleep_duration", "study_hours")


@F.pandas_udf(T.StringType())
def composed(values: pd.Series) -> pd.Series:
    """The text with each accent joined to its letter (NFC), for which Spark has no function."""
    return values.map(lambda v: unicodedata.normalize("NFC", v), na_action="ignore")


def word_lifts(responses: DataFrame) -> DataFrame:
    """(word, responses, high_responses, lift): how much more often highly stressed students use a word.

    Reads ``comments`` and ``stress_bucket``; responses without a bucket or without a word don't count.
    A word counts once a response, whatever its case.  ``lift`` is the share of the high responses
    that hold the word over the share of all that do, NULL where no response is high.
    """
    said = responses.where("stress_bucket is not null and comments is not null")
    words = F.array_distinct(F.regexp_extract_all(composed(F.lower("comments")), F.lit(WORD), F.lit(0)))
    said = said.select((F.col("stress_bucket") == "high").cast("long").alias("high"), words.alias("words")).where(F.size("words") > 0)
    # The row without a word counts each response once.
    each = said.select("high", F.explode(F.concat("words", F.array(F.lit(None).cast("string")))).alias("word"))
    counts = reuse(each.groupBy("word").agg(F.count(F.lit(1)).alias("responses"), F.sum("high").alias("high_responses")))
    total = counts.where("word is null").first()
    lift = F.lit(None).cast("double")
    if total and total.high_responses:
        lift = (F.col("high_responses") / total.high_responses) / (F.col("responses") / total.responses)
    return counts.where("word is not null").withColumn("lift", lift)


def drift(responses: DataFrame, listing: DataFrame, columns=COMPARED) -> DataFrame:
    """(folder, column_name, rows, earlier_rows, distance): how far each drop's answers are from all earlier ones.

    A row belongs to the folder that ``listing`` has for its file; rows of other files are left out.  A
    drop is as old as the oldest of its files that hold rows.  ``distance`` is half the sum of the
    differences between the shares of each value: 0 where all are the same, 1 where no value is
    shared, NULL for the first drop.  NULL is a value of its own.  Values are counted by file before
    anything is joined or compared.
    """
    cells = responses.select("source_file", *[F.col(f"`{c}`").cast("string").alias(c) for c in columns]).unpivot("source_file", list(columns), "column_name", "value")
    by_file = cells.groupBy("source_file", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    placed = by_file.join(listing.select(F.col("path").alias("source_file"), "folder", "modified_at"), "source_file")
    found = placed.groupBy("folder", "column_name", "value").agg(F.sum("n").alias("n"), F.min("modified_at").alias("at"))
    found = reuse(found.withColumn("at", F.min("at").over(Window.partitionBy("folder"))))

    def earlier(*key: str) -> Column:
        """The rows of the same key in all drops before this one; drops of the same time don't count."""
        return F.sum("n").over(Window.partitionBy(*key).orderBy("at")) - F.sum("n").over(Window.partitionBy(*key, "at"))

    drops = found.groupBy("folder", "column_name", "at").agg(F.sum("n").alias("n")).select("folder", "column_name", F.col("n").alias("rows"), earlier("column_name").alias("earlier_rows"))
    shares = found.withColumn("before", earlier("column_name", "value")).join(drops, ["folder", "column_name"])
    was = F.when(F.col("earlier_rows") > 0, F.col("before") / F.col("earlier_rows"))
    # Earlier values that the drop doesn't have differ by their whole share: what the others leave of 1.
    distance = (F.sum(F.abs(F.col("n") / F.col("rows") - was)) + 1 - F.sum(was)) / 2
    return shares.groupBy("folder", "column_name", "rows", "earlier_rows").agg(F.abs(F.round(distance, 6)).alias("distance"))


def estimated_levels(responses: DataFrame, target: str = "stress_level", predictors=PREDICTORS, folds: int = 5) -> DataFrame:
    """Every response with ``estimate``: ``target`` as the other responses' answers suggest it.

    Responses are dealt into ``folds`` parts by their other answers, and each part is estimated by a
    linear fit over the rest, so no row's own level plays a part.  A missing answer has a weight of
    its own in the fit.  Only without any level in the other parts is the estimate NULL.
    """
    others = [F.col(f"`{c}`") for c in responses.columns if c not in (target, "ingested_at")]
    rows = responses.withColumn("fold", F.pmod(F.xxhash64(*others), F.lit(folds)))
    terms = []
    for c in predictors:
        known = F.coalesce(F.abs(c) < float("inf"), F.lit(False))
        rows = rows.withColumns({f"{c} known": F.when(known, F.col(c)).otherwise(0.0), f"{c} missing": F.when(known, 0.0).otherwise(1.0)})
        terms += [f"{c} known", f"{c} missing"]
    estimate = F.lit(None).cast("double")
    seen = reuse(rows.select("fold", target, *terms))
    for k in range(folds):
        fit = linear_fit(seen.where(F.col("fold") != k), target, terms)
        if fit.n:
            value = sum((F.col(f"`{t}`") * w for t, w in fit.coefficients.items()), F.lit(fit.intercept))
            estimate = F.when(F.col("fold") == k, value).otherwise(estimate)
    return rows.withColumn("estimate", estimate).drop("fold", *terms)


# ---------------------------------------------------------------- registered jobs


def comment_words_by_stress(spark: SparkSession, root: str) -> DataFrame:
    """Words that highly stressed students use more often than others in their comments."""
    return word_lifts(curated_responses(spark, root).df)


def drop_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """How far the answers of each landing drop are from those of all earlier drops."""
    return drift(read_table(spark, root, RESPONSES), read_table(spark, root, LANDING))


def missing_level_estimates(spark: SparkSession, root: str) -> DataFrame:
    """An estimated stress level for every response; logs the error over those with a known level."""
    responses = typed_as(typed_responses(spark, root), submit_time="timestamp_ntz", stress_level="double", sleep_duration="double")
    rows = reuse(estimated_levels(reuse(responses)).select("student_id", "submit_time", "stress_level", "estimate"))
    error = rows.agg(F.sqrt(F.avg((F.col("estimate") - F.col("stress_level")) ** 2)).alias("e"), F.count("stress_level").alias("n")).first()
    log.info("root mean squared error of the estimates over %d known levels: %s", error.n, error.e)
    return rows


COMMENT_WORDS_BY_STRESS_SQL = CURATED_TABLES_SQL + r""", said AS (
  SELECT stress_bucket = 'high' AS high, list_distinct(regexp_extract_all(nfc_normalize(lower(comments)), '[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*')) AS words
  FROM curated_student WHERE stress_bucket IS NOT NULL AND comments IS NOT NULL
),
spoken AS (SELECT * FROM said WHERE len(words) > 0),
total AS (SELECT count(*) AS n, count(*) FILTER (WHERE high) AS n_high FROM spoken),
each_word AS (SELECT high, unnest(words) AS word FROM spoken)
SELECT word, count(*) AS responses, count(*) FILTER (WHERE high) AS high_responses,
       (count(*) FILTER (WHERE high) / nullif(any_value(n_high), 0)) / (count(*) / any_value(n)) AS lift
FROM each_word CROSS JOIN total GROUP BY word"""

DROP_DRIFT_REPORT_SQL = f"""
WITH r AS (
  SELECT l.folder, l.modified_at, {', '.join(f'CAST(s."{c}" AS VARCHAR) AS "{c}"' for c in COMPARED)}
  FROM stress_responses s JOIN landing_files l ON l.path = s.source_file
),
drops AS (SELECT folder, min(modified_at) AS at, count(*) AS rows FROM r GROUP BY folder),
cells AS (SELECT folder, column_name, value FROM r UNPIVOT INCLUDE NULLS (value FOR column_name IN ({', '.join(f'"{c}"' for c in COMPARED)}))),
n AS (SELECT folder, column_name, value, count(*) AS n FROM cells GROUP BY ALL),
dealt AS (
  SELECT d.folder, n.column_name, n.value, d.rows, sum(n.n) FILTER (WHERE n.folder = d.folder) AS now, sum(n.n) FILTER (WHERE o.at < d.at) AS before
  FROM drops d JOIN drops o ON o.at < d.at OR o.folder = d.folder JOIN n ON n.folder = o.folder GROUP BY ALL
),
shares AS (SELECT *, sum(before) OVER (PARTITION BY folder, column_name) AS earlier FROM dealt)
SELECT folder, column_name, rows, coalesce(any_value(earlier), 0) AS earlier_rows,
       round(sum(abs(coalesce(now, 0) / rows - coalesce(before, 0) / earlier)) / 2, 6) AS distance
FROM shares GROUP BY folder, column_name, rows"""
