"""Parquet tables: reading named inputs and replacing curated outputs.

Inputs live as ``<root>/<name>.parquet``.  Outputs are folders replaced whole: the new
table is written beside the old one, which stays readable until the new one is complete.
Then the two change places.  The old one is kept in ``_replaced`` beside the table, from
where it can be brought back; let that folder expire.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "curata.output.dir"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet input table ``name`` under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str, cluster_by=()) -> None:
    """Replace the Parquet folder at ``path`` with the rows of ``df``, unpartitioned.

    ``cluster_by`` sorts each task's rows by those columns before writing (no shuffle),
    so Parquet row-group statistics are narrow and filters on them skip row groups.
    """
    if cluster_by:
        df = df.sortWithinPartitions(*cluster_by)
    path = path.rstrip("/")
    name_at = path.rfind("/") + 1
    folder, name = path[:name_at], f"{path[name_at:]}-{uuid.uuid4().hex}"
    df.write.parquet(f"{folder}_staged/{name}")
    _switch(df.sparkSession, f"{folder}_staged/{name}", path, f"{folder}_replaced/{name}")


def _switch(spark: SparkSession, new: str, path: str, old: str) -> None:
    """Move the folder at ``path``, if any, to ``old``, and ``new`` to ``path``."""
    new, path, old = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (new, path, old))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    replaces = files.exists(path)
    if replaces:
        files.mkdirs(old.getParent())
        if not files.rename(path, old):
            raise OSError(f"cannot move {path} to {old}")
    if not files.rename(new, path):
        if replaces:
            files.rename(old, path)
        raise OSError(f"cannot move {new} to {path}")
    spark.catalog.refreshByPath(path.toString())


def output_root(spark: SparkSession, job: str) -> str:
    """Folder for a job's output tables, from the session.

    ``curata.output.dir`` when set, else ``curata/<job>`` under the session's warehouse
    folder, which a cluster points at shared storage.
    """
    base = spark.conf.get(OUTPUT_CONF, None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/curata"
    return f"{base.rstrip('/')}/{job}"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any.

    Taken from the context, or from ``spark.checkpoint.dir`` (then also given to the
    context so ``checkpoint()`` can use it).  Never invented here.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if named:
        sc.setCheckpointDir(named)
        return sc.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage for a frame read several times.

    With a checkpoint folder configured on the session, the rows are written there
    (reliable storage that survives losing an executor); otherwise the frame is kept
    in memory and on disk, and recomputed from its lineage if a block is lost.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    from pyspark import StorageLevel

    return df.persist(StorageLevel.MEMORY_AND_DISK)


def reuse(df: DataFrame) -> DataFrame:
    """Cut lineage for a frame read by several jobs, when the session has somewhere to put it.

    With a checkpoint folder configured, the rows are written there once and every later
    job reads them instead of recomputing (and reshuffling) them; nothing stays cached in
    executor memory.  Without one the frame is returned as it is and recomputed.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df
