"""Structured Streaming jobs: curate forms as their files land and keep summaries current.

Each job reads a folder of arriving Parquet files in order of modification time, many in
one micro-batch where many wait, and keeps its progress in a checkpoint folder, so a
restart after a stop neither loses nor repeats results.  The default trigger processes what is
available and stops; pass ``trigger={"processingTime": "1 minute"}`` to keep running.

* The curated form streams deduplicate against every row seen before (the state holds 128
  bits of each distinct row; a RocksDB state store keeps it on disk) and append to
  Parquet sinks.
* Summary streams read those sinks as streams, aggregate in update mode and write the
  changed keys per batch (see ``changelog``).
* The daily stream closes a day once it can accept no more rows, with a state timeout;
  each day is split over several state groups so a busy day is not one task's work.
* The master is kept as matched pairs appended by a stream-stream join; responses that
  are in no pair yet are added at read time, so a provisional unmatched row is replaced
  once its match is written, with no rewrite.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curata.functions.clock import day_start_micros, epoch_micros
from curata.operators.joins import broadcast_if_small, ordered_columns, suffix_clashes
from curata.operators.summaries import MEASURES, kpis
from curata.sources.csv import MASTER_EXPORT_FIELDS, parse_lines
from curata.sources.landing import REQUIRED_FORMS, folder_tallies, manifest_rows
from curata.streaming import changelog
from curata.streaming.rows import (
    ASSESSMENT_TYPES,
    RESPONSE_TYPES,
    row_digest,
    typed_rows,
    with_bucket_label,
)

AVAILABLE_NOW = {"availableNow": True}

# Days stay open for rows whose file lands at most this long after the day ends.
DAY_GRACE_DAYS = 30

# A micro-batch costs about the same for one small file as for hundreds.
FILES_PER_BATCH = 1000

# Every micro-batch loads and commits each part of a stream's state, however little it holds.
# So a state with a row per bucket, day or folder has few parts, others one for so many rows.
FEW_PARTS = 4
ROWS_PER_PART = 100_000


@dataclass
class Stream:
    """Where a stream job reads, writes and keeps its progress."""

    source: str
    sink: str
    checkpoint: str


def arrivals(spark: SparkSession, folder: str, schema, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Files of ``folder`` as a stream, oldest modification time first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files)
        .option("maxFileAge", "36500d")
        .parquet(folder)
    )


def sink_stream(spark: SparkSession, sink: str) -> DataFrame:
    """A Parquet sink of another stream, read as a stream of its committed files."""
    return spark.readStream.schema(spark.read.parquet(sink).schema).parquet(sink)


def state_parts(rows: int) -> int:
    """Parts for a state that keeps something of each of about ``rows`` rows over the life of its stream."""
    return max(2 * FEW_PARTS, -(-rows // ROWS_PER_PART))


def in_parts(spark: SparkSession, parts: int | None) -> SparkSession:
    """A session like ``spark`` for a stream that keeps its state in ``parts`` parts, at most as many as its shuffles have.

    Spark takes their number from the session in which a stream first starts, and keeps it in
    the checkpoint from then on.  ``spark`` itself is not changed, and serves where ``parts`` is None.
    """
    name = "spark.sql.shuffle.partitions"
    if parts is None or parts >= int(spark.conf.get(name)):
        return spark
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if own.conf.get(key, None) != value:
            own.conf.set(key, value)
    own.conf.set(name, parts)
    return own


def _start(writer, trigger) -> StreamingQuery:
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with the available-now trigger to finish."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return query


# ---------------------------------------------------------------- curated forms


def curate_stream(spark: SparkSession, job: Stream, schema, types: dict, trigger=None, parts: int | None = None) -> StreamingQuery:
    """Append each new distinct typed row once to a Parquet sink.

    ``parts`` of the state (see ``state_parts``) are as many as the session's shuffles have unless given.
    """
    rows = typed_rows(arrivals(in_parts(spark, parts), job.source, schema), types)
    digest = row_digest(rows.columns)
    rows = rows.withColumns(digest).dropDuplicates(list(digest)).drop(*digest)
    writer = (
        rows.writeStream.format("parquet")
        .option("path", job.sink)
        .option("checkpointLocation", job.checkpoint)
        .outputMode("append")
    )
    return _start(writer, trigger)


def curate_responses_stream(spark, job: Stream, schema, trigger=None, parts: int | None = None) -> StreamingQuery:
    return curate_stream(spark, job, schema, RESPONSE_TYPES, trigger=trigger, parts=parts)


def curate_assessments_stream(spark, job: Stream, schema, trigger=None, parts: int | None = None) -> StreamingQuery:
    return curate_stream(spark, job, schema, ASSESSMENT_TYPES, trigger=trigger, parts=parts)


def curated_rows(spark: SparkSession, sink: str) -> DataFrame:
    """The committed rows of a curated sink."""
    return spark.read.parquet(sink)


# ---------------------------------------------------------------- summaries of a curated sink


def _update(df: DataFrame, out: str, checkpoint: str, trigger) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(changelog.batch_writer(out))
    )
    return _start(writer, trigger)


def bucket_counts_stream(spark, curated_sink: str, out: str, checkpoint: str, cut_points, trigger=None) -> StreamingQuery:
    """Running rows per stress bucket by fixed cut points; unlabelled rows not counted."""
    rows = with_bucket_label(sink_stream(in_parts(spark, FEW_PARTS), curated_sink), cut_points)
    counts = rows.where(F.col("stress_bucket").isNotNull()).groupBy("stress_bucket").agg(F.count(F.lit(1)).alias("rows"))
    return _update(counts, out, checkpoint, trigger)


def bucket_counts_result(spark, out: str) -> DataFrame:
    return changelog.latest(spark, out, ["stress_bucket"])


CHARTS = ("stress_level", "age", "gender")


def chart_counts_stream(spark, curated_sink: str, out: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Running rows per (chart, value) for the stress level, age and gender charts."""
    rows = sink_stream(in_parts(spark, FEW_PARTS), curated_sink)
    pairs = F.array(*[F.struct(F.lit(c).alias("chart"), F.col(c).cast("string").alias("value")) for c in CHARTS])
    exploded = rows.select(F.explode(pairs).alias("p")).select("p.chart", "p.value")
    counts = exploded.groupBy("chart", "value").agg(F.count(F.lit(1)).alias("rows"))
    return _update(counts, out, checkpoint, trigger)


def chart_counts_result(spark, out: str) -> DataFrame:
    return changelog.latest(spark, out, ["chart", "value"])


def headline_stream(spark, curated_sink: str, out: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Running row count and 2-decimal means of the headline measures."""
    return _update(kpis(sink_stream(in_parts(spark, FEW_PARTS), curated_sink), MEASURES), out, checkpoint, trigger)


def headline_result(spark, out: str) -> DataFrame:
    return changelog.latest(spark, out, [])


# ---------------------------------------------------------------- days closed by arrival time

_DAY_COLUMNS = ["day", "rows", "dropped_rows", "stress_sum", "stress_n", "deadline", "newest"]


def _day_writer(sink: str):
    """``foreachBatch`` function that writes all days so far, and which of them are closed.

    A day closes once a file has landed after its deadline.  Every batch folder holds a row
    for each day, so a batch reads the one before it alone, however many there are.
    """
    write = changelog.batch_writer(sink)

    def close(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(*_DAY_COLUMNS).persist()
        days = changed
        if batch_id:
            before = batch.sparkSession.read.parquet(changelog.batch_folder(sink, batch_id - 1)).select(*_DAY_COLUMNS)
            again = F.broadcast(changed.select(F.col("day").alias("_day")))
            days = changed.unionByName(before.join(again, F.col("day").eqNullSafe(F.col("_day")), "left_anti"))
        newest = days.agg(F.max("newest")).first()[0]
        final = F.coalesce(F.col("deadline") < F.lit(newest), F.lit(False))
        # One row per calendar day fits one file.
        write(days.withColumn("final", final).coalesce(1), batch_id)
        changed.unpersist()

    return close


def daily_counts_stream(
    spark, job: Stream, schema, listing: DataFrame, grace_days: int = DAY_GRACE_DAYS, max_files: int = FILES_PER_BATCH, trigger=None
) -> StreamingQuery:
    """Responses and stress totals per submission day, each day closed when it is old.

    A row's day is the calendar day of its submit time.  A row is too late, and only counted
    as dropped, when its file landed more than ``grace_days`` after the end of its day; the
    order in which files are read decides nothing.  The state is one row per day, and rows
    are added up before the shuffle, so a busy day costs no more than others.
    """
    files, _ = broadcast_if_small(listing.select(F.col("path").alias("source_file"), "modified_at"))
    raw = arrivals(in_parts(spark, FEW_PARTS), job.source, schema, max_files)
    rows = typed_rows(raw, RESPONSE_TYPES, keep=("source_file",)).join(files, "source_file")
    day = F.to_date(F.col("submit_time"))
    deadline, arrival = day_start_micros(F.date_add(day, grace_days + 1)), epoch_micros(F.col("modified_at"))
    rows = rows.select(day.alias("day"), "stress_level", deadline.alias("deadline"), arrival.alias("arrival"), (arrival <= deadline).alias("in_time"))
    level = F.when(F.col("in_time") & ~F.isnan("stress_level"), F.col("stress_level"))
    days = rows.groupBy("day").agg(
        F.count_if("in_time").alias("rows"), F.count_if(~F.col("in_time")).alias("dropped_rows"), F.coalesce(F.sum(level), F.lit(0.0)).alias("stress_sum"),
        F.count(level).alias("stress_n"), F.max("deadline").alias("deadline"), F.max("arrival").alias("newest"),
    )
    writer = days.writeStream.outputMode("update").option("checkpointLocation", job.checkpoint).foreachBatch(_day_writer(job.sink))
    return _start(writer, trigger)


def daily_counts_result(spark, out: str) -> DataFrame:
    """Per day with rows in time: their number and their 2-decimal mean stress."""
    days = changelog.latest(spark, out, ["day"]).where(F.col("day").isNotNull() & (F.col("rows") > 0))
    return days.select("day", "rows", F.round(F.when(F.col("stress_n") > 0, F.col("stress_sum") / F.col("stress_n")), 2).alias("avg_stress"))


def closed_days_result(spark, out: str) -> DataFrame:
    """Per closed day: the micro-batch that closed it, and its rows kept and dropped as too late."""
    closed = spark.read.parquet(out).where("final and day is not null").groupBy("day").agg(F.min(changelog.BATCH_COL).cast("bigint").alias("batch_id"))
    return changelog.latest(spark, out, ["day"]).join(closed, "day").select("day", "batch_id", "rows", "dropped_rows")


# ---------------------------------------------------------------- uploads and the landing listing


def parse_uploads_stream(spark, job: Stream, schema, quarantine: str, trigger=None) -> StreamingQuery:
    """Parse arriving upload lines into records; malformed lines to ``quarantine``."""
    records_out, bad_out = changelog.batch_writer(job.sink), changelog.batch_writer(quarantine)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch, MASTER_EXPORT_FIELDS)
        records_out(parsed.records, batch_id)
        bad_out(parsed.quarantine, batch_id)

    lines = arrivals(spark, job.source, schema).select("upload_path", "line_no", "line")
    writer = lines.writeStream.option("checkpointLocation", job.checkpoint).foreachBatch(write)
    return _start(writer, trigger)


def landing_manifest_stream(spark, job: Stream, schema, required=REQUIRED_FORMS, trigger=None) -> StreamingQuery:
    """Per drop folder, keep match tallies for the required forms as files appear."""
    listing = arrivals(in_parts(spark, FEW_PARTS), job.source, schema)
    return _update(folder_tallies(listing, required), job.sink, job.checkpoint, trigger)


def landing_manifest_result(spark, out: str, required=REQUIRED_FORMS) -> DataFrame:
    return manifest_rows(changelog.latest(spark, out, ["folder"]), required)


# ---------------------------------------------------------------- the master table


def _master_sides(left: DataFrame, right: DataFrame, cut_points):
    left = with_bucket_label(left, cut_points)
    right = suffix_clashes(left, right, "student_id")
    return left, right


def _salted_sides(left: DataFrame, right: DataFrame, hot_keys, buckets: int):
    """Spread the rows of hot keys over ``buckets`` salts; other keys keep salt 0.

    A left row takes one salt from a hash of its columns; a right row of a hot key is
    copied to every salt, so each pair still meets exactly once, in one of ``buckets``
    state partitions instead of one.
    """
    hot = F.col("student_id").isin(list(hot_keys)) if hot_keys else F.lit(False)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(buckets))
    left = left.withColumn("__salt", F.when(hot, salt).otherwise(F.lit(0).cast("bigint")))
    copies = F.when(hot, F.sequence(F.lit(0).cast("bigint"), F.lit(buckets - 1).cast("bigint")))
    right = right.withColumn("__salt", F.explode(copies.otherwise(F.array(F.lit(0).cast("bigint")))))
    return left, right


def master_pairs_stream(
    spark,
    left_sink: str,
    right_sink: str,
    pairs: str,
    checkpoint: str,
    cut_points,
    hot_keys=(),
    salt_buckets: int = 8,
    trigger=None,
    parts: int | None = None,
) -> StreamingQuery:
    """Append every (response, assessment) pair of equal student id once, as either arrives.

    A stream-stream inner join: each side's rows wait in state for matches from the
    other, so a pair is written when its later half arrives, whichever side that is.
    Keys known to be hot (a shared account, say, from a batch ``hot_keys`` pass) are
    salted so their state is spread over several partitions.  ``parts`` are those of the
    state, which holds the rows of both sides.
    """
    spark = in_parts(spark, parts)
    left, right = _master_sides(sink_stream(spark, left_sink), sink_stream(spark, right_sink), cut_points)
    salted_left, salted_right = _salted_sides(left, right, hot_keys, salt_buckets)
    joined = salted_left.join(salted_right, ["student_id", "__salt"]).drop("__salt")
    writer = (
        ordered_columns(joined, "student_id", left, right)
        .writeStream.format("parquet")
        .option("path", pairs)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _start(writer, trigger)


def master_result(spark, left_sink: str, right_sink: str, pairs: str, cut_points) -> DataFrame:
    """The current master table: the written pairs, plus each response that is in none.

    A response stays without a match until its first pair is written, so no response is
    missing while the pairs are behind, and nothing is rewritten.  Responses are told apart
    by 128 bits of hashes, which also spread those of a shared account over all tasks.
    """
    left, right = _master_sides(spark.read.parquet(left_sink), spark.read.parquet(right_sink), cut_points)
    matched = spark.read.parquet(pairs)
    digest = row_digest(left.columns)
    lonely = left.withColumns(digest).join(matched.select(*[c.alias(n) for n, c in digest.items()]), list(digest), "left_anti").drop(*digest)
    for f in right.schema.fields:
        if f.name != "student_id":
            lonely = lonely.withColumn(f.name, F.lit(None).cast(f.dataType))
    return matched.unionByName(ordered_columns(lonely, "student_id", left, right))
