"""Idempotent micro-batch output: each batch's changed rows under their own batch folder.

A replayed batch (after a restart) overwrites its own folder, so nothing is counted
twice; readers take, per key, the row of the highest batch.  Aggregate streams run in
update mode, so a batch writes only the keys it changed, never the whole result.  Days,
which are few, are all written by each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "batch_id"


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{BATCH_COL}={batch_id}"


def batch_writer(path: str):
    """``foreachBatch`` function writing each batch to ``<path>/batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(path, batch_id))

    return write


def latest(spark: SparkSession, path: str, keys) -> DataFrame:
    """Per key, the values written by the latest batch."""
    df = spark.read.parquet(path)
    values = [c for c in df.columns if c not in keys and c != BATCH_COL]
    newest = F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("v")
    if keys:
        return df.groupBy(*keys).agg(newest).select(*keys, "v.*")
    return df.agg(newest).select("v.*")


def appended(spark: SparkSession, path: str) -> DataFrame:
    """All rows written by every batch, without the batch column."""
    return spark.read.parquet(path).drop(BATCH_COL)
