"""Uploaded master-table exports: parse their lines, name their headers, type and summarise.

The dashboard accepts CSV exports of the master table instead of the served table.
The files arrive as physical lines (path, line number, text); these jobs parse them in
parallel without ever gathering a file in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.functions.text import mean_2dp, plain_number
from curata.sources.csv import MASTER_EXPORT_FIELDS, header_fields, infer_field_types, light_names, parse_lines
from curata.sources.tables import output_root, read_table, write_parquet

UPLOADS = "upload_lines"


def upload_summary(records: DataFrame) -> DataFrame:
    """(section, key, value): record count, numeric-cell means and bucket text counts."""
    metrics = records.agg(
        F.count(F.lit(1)).cast("double").alias("rows"),
        mean_2dp(plain_number(F.col("stress_level"))).alias("avg_stress"),
        mean_2dp(plain_number(F.col("sleep_duration"))).alias("avg_sleep"),
        mean_2dp(plain_number(F.col("study_hours"))).alias("avg_study"),
    )
    keys = ["rows", "avg_stress", "avg_sleep", "avg_study"]
    metric_rows = metrics.select(
        F.explode(F.array(*[F.struct(F.lit(k).alias("key"), F.col(k).alias("value")) for k in keys])).alias("m")
    ).select(F.lit("metric").alias("section"), "m.key", "m.value")
    bucket = F.col("stress_bucket")
    buckets = (
        records.where(bucket.isNotNull() & (bucket != ""))
        .groupBy(bucket.alias("key"))
        .agg(F.count(F.lit(1)).cast("double").alias("value"))
        .select(F.lit("bucket").alias("section"), "key", "value")
    )
    return metric_rows.unionByName(buckets)


# ---------------------------------------------------------------- registered jobs


def parse_upload_csv(spark: SparkSession, root: str) -> DataFrame:
    """Records of nine text fields; malformed lines are written to a quarantine table."""
    parsed = parse_lines(read_table(spark, root, UPLOADS))
    write_parquet(parsed.quarantine, output_root(spark, "parse_upload_csv") + "/quarantine")
    return parsed.records


def normalize_headers_light(spark: SparkSession, root: str) -> DataFrame:
    """Every uploaded header field with its light-rule name."""
    return light_names(header_fields(read_table(spark, root, UPLOADS)))


def infer_upload_schema(spark: SparkSession, root: str) -> DataFrame:
    """Field types a header-and-inference read would give, named by the first file's header."""
    lines = read_table(spark, root, UPLOADS)
    types = infer_field_types(parse_lines(lines).records, MASTER_EXPORT_FIELDS)
    heads = light_names(header_fields(lines))
    first = heads.agg(F.min("upload_path").alias("upload_path"))
    names = heads.join(first, "upload_path").select("position", F.col("light_name").alias("column_name"))
    return types.join(names, "position", "left").select("position", "column_name", "inferred_type", "non_null")


def upload_quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Per uploaded file and reason: quarantined lines, and the first and last line number.

    Shows which exports are damaged (cut-short rows, extra fields, broken quoting)
    before their records reach the dashboard.
    """
    bad = parse_lines(read_table(spark, root, UPLOADS)).quarantine
    return bad.groupBy("upload_path", "reason").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
    )


def upload_dashboard_summary(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard metrics and bucket counts over all uploaded records."""
    return upload_summary(parse_lines(read_table(spark, root, UPLOADS)).records)

