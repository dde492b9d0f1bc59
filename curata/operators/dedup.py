"""Exact-row deduplication and duplicate counting.

Both are hash aggregates over every column, with partial aggregation before the
shuffle: a row copied a million times leaves each task as one row.  Grouping keys are
normalised by Spark, so NULL equals NULL, NaN equals NaN and -0.0 equals 0.0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.functions.names import quoted


def deduplicate(df: DataFrame) -> DataFrame:
    """Rows equal in every column kept once.  Applying it twice changes nothing."""
    return df.dropDuplicates()


def duplicate_counts(name: str, df: DataFrame) -> DataFrame:
    """One row: table_name, rows, distinct_rows, repeats — from a single aggregation."""
    per_row = df.groupBy(*[F.col(quoted(c)) for c in df.columns]).agg(F.count(F.lit(1)).alias("copies"))
    return per_row.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("repeats", F.col("rows") - F.col("distinct_rows"))


def duplicate_summary(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [duplicate_counts(n, df) for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
