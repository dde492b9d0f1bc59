"""The transform: raw form exports to curated tables and the master table.

``curate`` chains the cleaning operators in the order that matters: rename, type,
stamp, deduplicate, then label.  Typing can make rows equal, and cut points are taken
over the deduplicated rows, once, and fixed as literals before any later filter.

``build_tables`` is one whole run: both forms curated with one ingestion instant, the
curated tables written, the master table joined from the curated tables as written,
and each table's row count read back from what was written.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.operators.casting import type_text_columns
from curata.operators.columns import drop_columns, normalize_columns, run_instant, stamp_ingestion
from curata.operators.dedup import deduplicate
from curata.functions.names import quoted
from curata.operators.joins import DEFAULT_KEYS, auto_join, hot_key_counts, hot_keys, shared_key
from curata.operators.quantiles import (
    approx_quantiles,
    cut_points_from_ranges,
    exact_quantiles,
    finite_values,
    is_numeric_column,
    quantile_bucket,
    whole_number_ranges,
)
from curata.sources.exports import read_exports
from curata.sources.landing import REQUIRED_FORMS, MissingSourceError, found_paths, problems, require_sources, source_manifest
from curata.sources.tables import materialize, read_parquet, read_table, reuse, write_parquet

log = logging.getLogger(__name__)

RESPONSES = "stress_responses"
ASSESSMENTS = "level_assessments"
CURATED_STUDENT = "curated_student"
CURATED_LEVELS = "curated_stress_levels"
MASTER = "master_table"
LEFT_OUT = "left_out_forms"

RUN_AT_CONF = "curata.run.at"

# Facet columns the master table is clustered by when written, most selective first.
MASTER_CLUSTER = ("department", "gender")


@dataclass
class Curated:
    """A curated frame with the typing decisions and cut points that made it."""

    df: DataFrame
    types: dict = field(default_factory=dict)
    cut_points: list | None = None
    kept: DataFrame | None = None
    hot_keys: list | None = None

    def release(self) -> None:
        if self.kept is not None:
            self.kept.unpersist()


def session_instant(spark: SparkSession, at: datetime | None = None) -> datetime:
    """The run instant: ``at``, else the session's ``curata.run.at`` (ISO text), else now."""
    if at is None:
        text = spark.conf.get(RUN_AT_CONF, None)
        if text:
            at = datetime.fromisoformat(text)
    return run_instant(at)


def curate(
    raw: DataFrame,
    at: datetime | None = None,
    bucket_col: str | None = None,
    bucket_out: str = "stress_bucket",
    drop=("source_file",),
    min_ratio: float = 0.9,
    rel_error: float = 0.0,
    null_label: str | None = None,
    keep: bool = False,
    hot_key: str | None = None,
) -> Curated:
    """Clean headers, type text columns, stamp, deduplicate and optionally label.

    ``rel_error=0`` takes exact cut points; a positive value uses the sketch.  With
    ``keep`` the deduplicated rows are materialized once for the cut-point pass and the
    write that follows; call ``release`` afterwards.  Otherwise, when labelling, the
    deduplicated rows are checkpointed if the session names a checkpoint folder, so the
    cut-point pass and later jobs share one deduplication.  ``hot_key`` also finds the
    hot values of that column (for a later join) in the same job as the exact cut points.
    """
    df = normalize_columns(drop_columns(raw, drop), "snake")
    typed, types = type_text_columns(df, min_ratio)
    deduped = deduplicate(stamp_ingestion(typed, at))
    kept = None
    if keep and bucket_col:
        deduped = kept = materialize(deduped)
    elif bucket_col:
        deduped = reuse(deduped)
    cut = hot = None
    if bucket_col and hot_key and rel_error == 0 and is_numeric_column(deduped, bucket_col) and hot_key in deduped.columns:
        cut, hot = _cut_points_and_hot_keys(deduped, bucket_col, hot_key)
    if bucket_col:
        deduped, cut = quantile_bucket(
            deduped, bucket_col, bucket_out, rel_error=rel_error, null_label=null_label, cut_points=cut
        )
    return Curated(deduped, types, cut, kept, hot)


def _cut_points_and_hot_keys(df: DataFrame, col: str, key: str):
    """Exact cut points of ``col`` and hot values of ``key``, both from one job where ``col`` holds small whole numbers.

    Both are bounded aggregates over the same deduplicated rows, so Spark runs them as
    one query and shares the deduplication exchange between them.
    """
    values = finite_values(df, col)
    ranges = whole_number_ranges(values).select("low", "high", "n", F.lit(None).cast(df.schema[key].dataType).alias("k"))
    keys = hot_key_counts(df, key, HOT_MIN_ROWS, HOT_FRACTION)
    keys = keys.select(F.lit(None).cast("double").alias("low"), F.lit(None).cast("double").alias("high"), F.col("count").alias("n"), F.col(quoted(key)).alias("k"))
    rows = ranges.unionByName(keys).collect()
    cut, _ = cut_points_from_ranges(values, [(r.low, r.high, r.n) for r in rows if r.k is None])
    return cut, [r.k for r in rows if r.k is not None]


def curated_responses(spark: SparkSession, root: str, at=None, **kw) -> Curated:
    return curate(read_table(spark, root, RESPONSES), session_instant(spark, at), bucket_col="stress_level", **kw)


def typed_responses(spark: SparkSession, root: str, at=None) -> DataFrame:
    """Curated responses without stress buckets, and so without a search for cut points."""
    return curate(read_table(spark, root, RESPONSES), session_instant(spark, at)).df


# Hot-key thresholds of the master join (see ``auto_join``).
HOT_MIN_ROWS = 100_000
HOT_FRACTION = 0.001


def curated_assessments(spark: SparkSession, root: str, at=None, **kw) -> Curated:
    return curate(read_table(spark, root, ASSESSMENTS), session_instant(spark, at), **kw)


MASTER_TABLE_CONF = "curata.master.table"


def served_master(spark: SparkSession, root: str) -> DataFrame:
    """The master table the dashboard reads.

    The Parquet table named by the session setting ``curata.master.table`` when set (a
    copy written by ``build_tables``), else the master computed from the raw forms.
    """
    path = spark.conf.get(MASTER_TABLE_CONF, None)
    return read_parquet(spark, path) if path else master_frame(spark, root)


def master_frame(spark: SparkSession, root: str, at=None, candidates=DEFAULT_KEYS) -> DataFrame:
    """The master table computed from the raw forms, without writing anything."""
    at = session_instant(spark, at)
    left = curated_responses(spark, root, at, hot_key="student_id")
    right = curated_assessments(spark, root, at).df
    hot = hot_right = None
    if shared_key(left.df, right, candidates) == "student_id":
        # The raw form has every key of the curated one, and counting it takes a scan of one column.
        hot, hot_right = left.hot_keys, hot_keys(read_table(spark, root, ASSESSMENTS), "student_id", HOT_MIN_ROWS, HOT_FRACTION)
    return auto_join(
        left.df, right, candidates, hot_min_rows=HOT_MIN_ROWS, hot_fraction=HOT_FRACTION, known_hot=hot, known_hot_right=hot_right
    )


def master_layout(spark: SparkSession, root: str) -> DataFrame:
    """A frame with the master table's columns and types, for questions about those alone.

    Only the profile that decides the types of text columns runs, no cut points and no join.
    """
    path = spark.conf.get(MASTER_TABLE_CONF, None)
    if path:
        return read_parquet(spark, path)
    left = typed_responses(spark, root).withColumn("stress_bucket", F.lit(None).cast("string"))
    return auto_join(left, curated_assessments(spark, root).df, split_hot_keys=False)


class StopRun(RuntimeError):
    """Raised by a caller's hook to stop a run part-way."""


def build_tables(
    responses: DataFrame,
    assessments: DataFrame,
    out_root: str,
    at: datetime | None = None,
    candidates=DEFAULT_KEYS,
    on_written: Callable[[str], None] | None = None,
) -> list[tuple[str, int]]:
    """Curate both forms, write the curated tables, join and write the master.

    Every table is replaced whole; the master is joined from the curated tables as
    written.  Returns (table_name, rows) read back from the written tables.
    ``on_written`` is called with each table name after its write commits.
    """
    spark = responses.sparkSession
    at = run_instant(at)
    root = out_root.rstrip("/")
    paths = {n: f"{root}/{n}" for n in (CURATED_STUDENT, CURATED_LEVELS, MASTER)}

    student = curate(responses, at, bucket_col="stress_level", keep=True)
    try:
        write_parquet(student.df, paths[CURATED_STUDENT])
    finally:
        student.release()
    if on_written:
        on_written(CURATED_STUDENT)
    write_parquet(curate(assessments, at).df, paths[CURATED_LEVELS])
    if on_written:
        on_written(CURATED_LEVELS)

    left = read_parquet(spark, paths[CURATED_STUDENT])
    right = read_parquet(spark, paths[CURATED_LEVELS])
    # The dashboard filters the master by facet; clustering keeps those filters selective.
    write_parquet(auto_join(left, right, candidates), paths[MASTER], cluster_by=MASTER_CLUSTER)
    if on_written:
        on_written(MASTER)
    counts = [(n, read_parquet(spark, p).count()) for n, p in paths.items()]
    log.info("wrote %s", counts)
    return counts


def build_from_exports(spark: SparkSession, folder: str, out_root: str, at: datetime | None = None) -> list[tuple[str, int]]:
    """Find the forms' CSV files in every drop below ``folder``, and build the tables from them.

    Only folders with both forms are read.  What keeps the others out is written as the table
    ``left_out_forms`` (folder, required_name, status), and its number of rows returned with the
    other counts.  Raises ``MissingSourceError`` before anything is written if no folder is complete.
    """
    manifest = source_manifest(spark, folder, glob="*.[cC][sS][vV]")
    found = reuse(found_paths(manifest))
    if found.isEmpty():
        require_sources(manifest)
        raise MissingSourceError(f"no form files in {folder}")
    left_out = f"{out_root.rstrip('/')}/{LEFT_OUT}"
    write_parquet(problems(manifest), left_out)
    missing = read_parquet(spark, left_out).count()
    if missing:
        log.warning("folders without all forms are left out; %d forms are missing or ambiguous, listed in %s", missing, left_out)
    forms = [read_exports(spark, found.where(F.col("required_name") == form)) for form in REQUIRED_FORMS]
    return [*build_tables(*forms, out_root, at), (LEFT_OUT, missing)]


def counts_frame(spark: SparkSession, counts) -> DataFrame:
    return spark.createDataFrame(list(counts), "table_name string, rows bigint")


# ---------------------------------------------------------------- registered jobs


def _written(spark: SparkSession, job: str, table: str, curated: Curated) -> DataFrame:
    """Write a curated frame as its Parquet table and return the table as written."""
    from curata.sources.tables import output_root

    path = f"{output_root(spark, job)}/{table}"
    try:
        write_parquet(curated.df, path)
    finally:
        curated.release()
    return read_parquet(spark, path)


def curate_responses(spark: SparkSession, root: str) -> DataFrame:
    """Curated student table (clean headers, typed, stamped, deduplicated, bucketed), written."""
    return _written(spark, "curate_responses", CURATED_STUDENT, curated_responses(spark, root, keep=True))


def curate_assessments(spark: SparkSession, root: str) -> DataFrame:
    """Curated stress-level table (clean headers, typed, stamped, deduplicated), written."""
    return _written(spark, "curate_assessments", CURATED_LEVELS, curated_assessments(spark, root))


def build_master_table(spark: SparkSession, root: str) -> DataFrame:
    """Master table: curated responses left-joined to curated assessments, written."""
    return _written(spark, "build_master_table", MASTER, Curated(master_frame(spark, root)))


def build_curated_tables(spark: SparkSession, root: str) -> DataFrame:
    """Whole transform run writing three Parquet tables; returns their row counts."""
    from curata.sources.tables import output_root

    counts = build_tables(
        read_table(spark, root, RESPONSES),
        read_table(spark, root, ASSESSMENTS),
        output_root(spark, "build_curated_tables"),
        session_instant(spark),
    )
    return counts_frame(spark, counts)


def deduplicate_responses(spark: SparkSession, root: str) -> DataFrame:
    """Raw form-1 rows with exact repeats removed (source file included)."""
    return deduplicate(read_table(spark, root, RESPONSES))


def deduplicate_assessments(spark: SparkSession, root: str) -> DataFrame:
    """Raw form-2 rows with exact repeats removed."""
    return deduplicate(read_table(spark, root, ASSESSMENTS))


def stamp_ingestion_time(spark: SparkSession, root: str) -> DataFrame:
    """The landing listing with one run instant stamped on every row."""
    return stamp_ingestion(read_table(spark, root, "landing_files"), session_instant(spark))


def stress_cut_points(spark: SparkSession, root: str) -> DataFrame:
    """Exact 0.33 and 0.66 cut points of the curated stress level, with n."""
    cut, n = exact_quantiles(typed_responses(spark, root), "stress_level")
    q1, q2 = cut if cut else (None, None)
    return spark.createDataFrame([(q1, q2, n)], "q1 double, q2 double, n bigint")


def stress_cut_points_approx(spark: SparkSession, root: str) -> DataFrame:
    """Sketch cut points at 0.33 and 0.66 within 5% rank error, with n."""
    cut, n = approx_quantiles(typed_responses(spark, root), "stress_level", rel_error=0.05)
    q1, q2 = cut if cut else (None, None)
    return spark.createDataFrame([(q1, q2, n)], "q1 double, q2 double, n bigint")


def _bucketed(spark, root, rel_error, null_label=None) -> DataFrame:
    at = session_instant(spark)
    cur = curate(read_table(spark, root, RESPONSES), at, bucket_col="stress_level", rel_error=rel_error, null_label=null_label)
    return cur.df.select("student_id", "submit_time", "stress_level", "stress_bucket")


def stress_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Every curated response labelled low, moderate or high by exact cut points."""
    return _bucketed(spark, root, 0.0)


def stress_buckets_approx(spark: SparkSession, root: str) -> DataFrame:
    """Labels by sketch cut points (5% rank error), fixed once per run."""
    return _bucketed(spark, root, 0.05)


def stress_buckets_missing_as_high(spark: SparkSession, root: str) -> DataFrame:
    """Exact-cut labels where a missing level falls into 'high'."""
    return _bucketed(spark, root, 0.0, null_label="high")


