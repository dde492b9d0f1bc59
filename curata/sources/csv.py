"""CSV input: whole files through Spark's reader, and uploaded files held as lines.

``scan_csv`` is Spark's CSV reader with a header, type inference and RFC 4180 quote
escaping (Spark's default escape is a backslash, which misreads doubled quotes).
``parse_lines`` turns a table of physical lines (path, line number, text) into records
of text fields; lines with the wrong number of fields go to a quarantine frame.  All of
it is built-in expressions, so lines stay in the JVM and parse in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.functions import csv as csvf
from curata.functions.text import PLAIN_INTEGER, PLAIN_NUMBER, strip_ws

# Field names of a master-table export, by position.
MASTER_EXPORT_FIELDS = (
    "student_id",
    "gender",
    "age",
    "department",
    "stress_level",
    "sleep_duration",
    "study_hours",
    "stress_bucket",
    "comments",
)


def scan_csv(spark: SparkSession, path: str | list[str], schema=None, header: bool = True, infer: bool = True, **options) -> DataFrame:
    """Read CSV files; a given ``schema`` skips the inference pass."""
    reader = spark.read.option("header", header).option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.csv(path)


@dataclass
class ParsedLines:
    records: DataFrame
    quarantine: DataFrame


def _split(lines: DataFrame, line_col: str) -> DataFrame:
    line = F.col(line_col)
    return lines.withColumn("__ok", csvf.is_well_formed(line)).withColumn("__fields", csvf.fields(line))


def parse_lines(
    lines: DataFrame,
    fields=MASTER_EXPORT_FIELDS,
    path_col: str = "upload_path",
    line_no_col: str = "line_no",
    line_col: str = "line",
) -> ParsedLines:
    """Records of ``len(fields)`` text fields from every non-header, non-empty line.

    Line 1 of each file is its header and is skipped, whatever it spells.  Empty fields,
    quoted or not, are NULL; text is kept exactly.  Lines that are not well-formed CSV
    or do not give exactly ``len(fields)`` fields are quarantined with their path, line
    number, text and field count.
    """
    body = lines.where((F.col(line_no_col) != 1) & (F.col(line_col) != ""))
    split = _split(body, line_col)
    good = F.col("__ok") & (F.size("__fields") == len(fields))
    records = split.where(good).select(
        F.col(path_col),
        F.col(line_no_col),
        *[F.get(F.col("__fields"), i).alias(name) for i, name in enumerate(fields)],
    )
    quarantine = split.where(~good).select(
        F.col(path_col),
        F.col(line_no_col),
        F.col(line_col).alias("line"),
        F.when(F.col("__ok"), F.size("__fields")).alias("field_count"),
        F.when(F.col("__ok"), F.lit("wrong field count")).otherwise(F.lit("malformed quoting")).alias("reason"),
    )
    return ParsedLines(records, quarantine)


def header_fields(lines: DataFrame, path_col: str = "upload_path", line_no_col: str = "line_no", line_col: str = "line") -> DataFrame:
    """(path, position, header_text) for line 1 of each file; empty headers give no rows."""
    head = lines.where((F.col(line_no_col) == 1) & (F.col(line_col) != ""))
    split = head.select(F.col(path_col), F.posexplode(csvf.fields(F.col(line_col))).alias("pos", "header_text"))
    return split.select(path_col, (F.col("pos") + 1).cast("int").alias("position"), F.coalesce("header_text", F.lit("")).alias("header_text"))


def light_names(headers: DataFrame) -> DataFrame:
    """Add ``light_name``: trimmed, lower-cased, spaces as '_' (the dashboard's rule)."""
    return headers.withColumn("light_name", F.regexp_replace(F.lower(strip_ws(F.col("header_text"))), " ", "_"))


def infer_field_types(records: DataFrame, fields=MASTER_EXPORT_FIELDS) -> DataFrame:
    """(position, inferred_type, non_null) per field over all records.

    'int' when every non-NULL text is an integer that fits 32 bits, 'bigint' when all are
    integers but some do not, 'double' when all are plain numbers, else 'string'; a
    field with no text is 'string'.  One aggregate with partial aggregation.
    """
    aggs = []
    for i, name in enumerate(fields):
        c = F.col(name)
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.count_if(c.rlike(PLAIN_INTEGER)).alias(f"i{i}"),
            F.count_if(c.rlike(PLAIN_INTEGER) & c.try_cast("int").isNull()).alias(f"w{i}"),
            F.count_if(c.rlike(PLAIN_NUMBER)).alias(f"d{i}"),
        ]
    one = records.agg(*aggs)
    entries = []
    for i, _ in enumerate(fields):
        n, ints, wide, nums = (F.col(f"{p}{i}") for p in "niwd")
        kind = (
            F.when(n == 0, "string")
            .when((ints == n) & (wide == 0), "int")
            .when(ints == n, "bigint")
            .when(nums == n, "double")
            .otherwise("string")
        )
        entries.append(F.struct(F.lit(i + 1).alias("position"), kind.alias("inferred_type"), n.alias("non_null")))
    return one.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


__all__ = [
    "MASTER_EXPORT_FIELDS",
    "ParsedLines",
    "header_fields",
    "infer_field_types",
    "light_names",
    "parse_lines",
    "scan_csv",
]
