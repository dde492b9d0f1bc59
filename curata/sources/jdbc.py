"""The serving database: Spark's JDBC sink and a range-partitioned JDBC source.

``write_jdbc`` lets Spark create the table from the frame's types when absent and
replaces its contents on every load; with ``truncate=True`` an existing table keeps
its definition.  ``read_jdbc`` splits the read into ranges of a numeric column read in
parallel; Spark adds the NULL keys and the keys outside the bounds to the first and
last ranges, so every stored row is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict | None = None,
    column_types: str | None = None,
    truncate: bool = False,
    batch_size: int = 10_000,
    num_partitions: int | None = None,
) -> None:
    """Replace the contents of ``table`` with the rows of ``df``.

    ``column_types`` overrides created column types, in Spark DDL
    ("name VARCHAR(64), n BIGINT").  ``num_partitions`` caps concurrent connections.
    """
    writer = df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", batch_size).option("truncate", str(truncate).lower())
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int = 8,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a whole table, in ``num_partitions`` key ranges when a column is given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("fetchsize", fetch_size).option("preferTimestampNTZ", "true")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def key_bounds(df: DataFrame, column: str):
    """(min, max) of a key column, to choose JDBC range bounds from a Parquet copy."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    return row["lo"], row["hi"]


def publish(
    tables: dict[str, DataFrame], url: str, properties: dict | None = None, truncate: bool = False, num_partitions: int | None = 8
) -> list[tuple[str, int]]:
    """Load each table in turn over at most ``num_partitions`` connections, counting its rows first.

    Not atomic across tables.
    """
    loaded = []
    for name, df in tables.items():
        rows = df.count()
        write_jdbc(df, url, name, properties, truncate=truncate, num_partitions=num_partitions)
        loaded.append((name, rows))
    return loaded


def publish_tables(spark: SparkSession, root: str, names, url: str, properties: dict | None = None, truncate: bool = False):
    """Load the Parquet tables ``<root>/<name>`` into the database, one after another."""
    tables = {n: spark.read.parquet(f"{root.rstrip('/')}/{n}") for n in names}
    return publish(tables, url, properties, truncate)
