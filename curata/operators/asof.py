"""Joining each row with the latest earlier row of another table that has the same key.

Only distinct (key, time) pairs are compared.  They are dealt by key and calendar period, and
each period starts from the latest row of the periods before it, so one key with very many
times is still the work of many tasks.  What the pairs found is then joined to the left rows by
equality, where Spark can broadcast it or split a key that holds many rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curata.functions.names import quoted


def asof_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, columns: dict[str, str], period: str = "month") -> DataFrame:
    """``left`` with columns of the latest row of ``right`` at or before its time.

    ``columns`` maps output names to columns of ``right``, ``right_time`` among them if it is
    wanted.  Among right rows of the same key and time, the one with the greatest values in the
    order of ``columns`` counts, NULL being the lowest.  Rows with a NULL key or time match
    nothing.  Every left row appears exactly once, whatever matches.  ``period`` is a unit of
    ``date_trunc``; choose one that holds at most some million different times of one key.
    """
    clash = set(columns) & set(left.columns)
    if clash:
        raise ValueError(f"columns already on the left: {sorted(clash)}")
    row = F.struct(F.col(quoted(right_time)).alias("t"), F.struct(*[F.col(quoted(c)).alias(f"v{i}") for i, c in enumerate(columns.values())]).alias("v"))
    known = right.select(F.col(quoted(key)).alias("k"), F.col(quoted(right_time)).alias("t"), row.alias("row"), F.lit(False).alias("asked"))
    asked = left.select(F.col(quoted(key)).alias("k"), F.col(quoted(left_time)).alias("t"), F.lit(None).cast(known.schema["row"].dataType).alias("row"), F.lit(True).alias("asked"))
    times = known.unionByName(asked).where("k is not null and t is not null")
    times = times.groupBy("k", "t").agg(F.max("row").alias("row"), F.max("asked").alias("asked")).withColumn("period", F.date_trunc(period, "t"))

    upto = Window.partitionBy("k", "period").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("k").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    starts = times.groupBy("k", "period").agg(F.max("row").alias("newest"))
    starts = starts.select("k", "period", F.last("newest", ignorenulls=True).over(earlier).alias("before"))
    found = times.withColumn("row", F.last("row", ignorenulls=True).over(upto)).join(starts, ["k", "period"])
    found = found.where("asked").select("k", "t", F.coalesce("row", "before").alias("row")).where("row is not null")

    l, f = left.alias("l"), found.alias("f")
    joined = l.join(f, (F.col(f"l.{quoted(key)}") == F.col("f.k")) & (F.col(f"l.{quoted(left_time)}") == F.col("f.t")), "left")
    return joined.select("l.*", *[F.col(f"f.row.v.v{i}").alias(name) for i, name in enumerate(columns)])
