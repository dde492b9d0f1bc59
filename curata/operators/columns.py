"""Operators on a frame's columns: renaming, numeric selection, ingestion stamps."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curata.functions.names import quoted, rename_all, snake_case

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def normalize_columns(df: DataFrame, style: str = "snake") -> DataFrame:
    """Rename every column by the snake or light rule, failing on a collision."""
    return df.toDF(*rename_all(df.columns, style))


def header_mapping(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, position, original_name, normalized_name) for every column.

    Fails when two columns of one table map to the same snake-case name.
    """
    rows = []
    for table, df in tables.items():
        new = rename_all(df.columns, "snake")
        rows += [(table, i + 1, old, n) for i, (old, n) in enumerate(zip(df.columns, new))]
    schema = "table_name string, position int, original_name string, normalized_name string"
    return spark.createDataFrame(rows, schema)


def is_numeric_type(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC_TYPES)


def numeric_fields(df: DataFrame) -> list[tuple[int, T.StructField]]:
    """(position from 1, field) for every numeric column, in column order."""
    return [(i + 1, f) for i, f in enumerate(df.schema.fields) if is_numeric_type(f.dataType)]


def select_numeric(df: DataFrame) -> DataFrame:
    """Project the numeric columns only."""
    return df.select(*[F.col(quoted(f.name)) for _, f in numeric_fields(df)])


def numeric_columns(spark: SparkSession, df: DataFrame) -> DataFrame:
    """(column_name, position, data_type) of the numeric columns of ``df``."""
    rows = [(f.name, pos, f.dataType.simpleString()) for pos, f in numeric_fields(df)]
    return spark.createDataFrame(rows, "column_name string, position int, data_type string")


def run_instant(at: datetime | None = None) -> datetime:
    """The instant of a run: ``at`` if given, else now, always time-zone aware."""
    if at is None:
        return datetime.now(timezone.utc)
    if at.tzinfo is None:
        return at.replace(tzinfo=timezone.utc)
    return at


def stamp_ingestion(df: DataFrame, at: datetime | None = None, name: str = "ingested_at") -> DataFrame:
    """Add (or replace in place) a timestamp column equal to ``at`` on every row.

    The instant is a literal, so it does not change between actions on the result and
    every table stamped with the same ``at`` carries the same value.
    """
    value = F.lit(run_instant(at)).cast("timestamp")
    return df.withColumn(name, value)


def drop_columns(df: DataFrame, names) -> DataFrame:
    """Drop the named columns that exist; absent names are ignored."""
    present = [n for n in names if n in df.columns]
    return df.drop(*present) if present else df


__all__ = [
    "drop_columns",
    "header_mapping",
    "is_numeric_type",
    "normalize_columns",
    "numeric_columns",
    "numeric_fields",
    "run_instant",
    "select_numeric",
    "snake_case",
    "stamp_ingestion",
]
