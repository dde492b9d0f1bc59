"""Helpers the corpus jobs share: written intermediate tables, running sums, components.

A table that several jobs read is written once as Parquet in the folder that
``spark.checkpoint.dir`` names.  Every executor reads it there, so losing one costs
nothing but the tasks it was running.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a folder in the warehouse where none is set."""
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (named or spark.conf.get("spark.sql.warehouse.dir") + "/intermediate").rstrip("/")


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, read back from a new folder of the shared one."""
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_sum(df: DataFrame, key: str, order: list[Column], weight: Column, name: str, parts: Column) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over the rows of the same key that come before.

    Rows of a key are dealt by the hash of ``order`` into ``parts`` parts, summed part by
    part, and each part starts where the sums of the parts before it end.  So a key that
    holds most rows is still summed by many tasks.  ``key`` and ``weight`` are never null.
    """
    df = df.withColumn("_part", F.pmod(F.xxhash64(*order), parts)).withColumn("_weight", weight.cast("long"))
    before = (Window.unboundedPreceding, -1)
    by_part = Window.partitionBy(key).orderBy("_part").rowsBetween(*before)
    within = Window.partitionBy(key, "_part").orderBy(*order).rowsBetween(*before)
    starts = df.groupBy(key, "_part").agg(F.sum("_weight").alias("_sum")).select(key, "_part", F.coalesce(F.sum("_sum").over(by_part), F.lit(0)).alias("_start"))
    summed = df.withColumn("_before", F.coalesce(F.sum("_weight").over(within), F.lit(0)))
    return summed.join(starts, [key, "_part"]).withColumn(name, F.col("_start") + F.col("_before")).drop("_part", "_weight", "_start", "_before")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected ``links`` (a, b), with a != b.

    The component is its smallest node.  Each turn hangs every node's larger neighbours, then
    its smaller ones, on the smallest of them, until all links are stars; their number of
    turns grows with the logarithm of the longest chain.
    """
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.union(least.where("least < a").select("a", F.col("least").alias("b"))).distinct()
        down = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(down, "a").select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("least").alias("b")), F.struct("a", F.col("least").alias("b")))).alias("e")).select("e.*").where("a > b").distinct()
        edges = written(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
