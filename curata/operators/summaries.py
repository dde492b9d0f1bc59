"""Dashboard summaries as lazy DataFrames: facets, metrics, counts, histograms, previews.

Every summary is one aggregate over the (filtered) frame; partial aggregation runs
before the shuffle, so a value held by a third of the rows costs one partial row per
task.  Only a histogram's min and max come back to the driver, to fix its bin edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curata.functions.names import quoted
from curata.functions.text import mean_2dp, not_nan
from curata.operators.columns import numeric_fields

FACETS = ("gender", "department", "class", "year", "course", "stress_bucket")
MEASURES = {"avg_stress": "stress_level", "avg_sleep": "sleep_duration", "avg_study": "study_hours"}


def _c(name: str) -> Column:
    return F.col(quoted(name))


def facet_predicate(df: DataFrame, selections: dict) -> Column:
    """AND across columns of value-in-selection; OR within one.  NULL never matches.

    Empty selections and columns missing from the frame do not filter.
    """
    cond = F.lit(True)
    for name, values in selections.items():
        values = list(values or [])
        if values and name in df.columns:
            cond = cond & F.coalesce(_c(name).isin(values), F.lit(False))
    return cond


def filter_facets(df: DataFrame, selections: dict) -> DataFrame:
    """Rows matching the facet selection; pushes down to a Parquet scan as IN filters."""
    active = {k: v for k, v in selections.items() if v and k in df.columns}
    if not active:
        return df
    out = df
    for name, values in active.items():
        out = out.where(_c(name).isin(list(values)))
    return out


def value_text(df: DataFrame, name: str) -> Column:
    """A facet value written as text; integers print as plain integers."""
    return _c(name).cast("string")


def facet_values(df: DataFrame, facets=FACETS, selections: dict | None = None) -> DataFrame:
    """(facet, value): distinct non-NULL, non-empty values per facet, cascading.

    A facet's values come from the rows passing the selections on earlier facets only.
    One scan: each row emits (facet, value) pairs, then one distinct.  Options come out
    in facet order, each facet sorted on its own type (year 2 before year 10).
    """
    selections = selections or {}
    present = [f for f in facets if f in df.columns]
    pairs = []
    earlier: dict = {}
    for i, name in enumerate(present):
        passes = facet_predicate(df, earlier)
        numeric = isinstance(df.schema[name].dataType, T.NumericType)
        pairs.append(
            F.struct(
                F.lit(i).alias("pos"),
                F.lit(name).alias("facet"),
                F.when(passes, value_text(df, name)).alias("value"),
                (_c(name).cast("double") if numeric else F.lit(None).cast("double")).alias("num"),
            )
        )
        earlier[name] = selections.get(name, [])
    if not pairs:
        return df.sparkSession.createDataFrame([], "facet string, value string")
    exploded = df.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")
    options = exploded.where(F.col("value").isNotNull() & (F.col("value") != "")).distinct()
    return options.orderBy("pos", "num", "value").select("facet", "value")


def facet_value_counts(df: DataFrame, facets=FACETS) -> DataFrame:
    """(facet, value, rows) for each non-NULL value of each facet; '' is a value."""
    present = [f for f in facets if f in df.columns]
    pairs = [F.struct(F.lit(n).alias("facet"), value_text(df, n).alias("value")) for n in present]
    exploded = df.select(F.explode(F.array(*pairs)).alias("p")).select("p.facet", "p.value")
    return exploded.where(F.col("value").isNotNull()).groupBy("facet", "value").agg(F.count("*").alias("rows"))


def kpis(df: DataFrame, measures: dict = MEASURES) -> DataFrame:
    """One row: ``rows`` and the 2-decimal mean of each measure that exists."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for alias, col in measures.items():
        if col in df.columns:
            aggs.append(mean_2dp(_c(col)).alias(alias))
        else:
            aggs.append(F.lit(None).cast("double").alias(alias))
    return df.agg(*aggs)


def value_counts(df: DataFrame, col: str, dropna: bool = False, name: str = "rows") -> DataFrame:
    """Rows per value of ``col``; NULL is one group unless ``dropna``."""
    src = df.where(_c(col).isNotNull()) if dropna else df
    return src.groupBy(_c(col)).agg(F.count("*").alias(name))


def grouped_means(df: DataFrame, keys, means: dict, count_name: str = "rows") -> DataFrame:
    """Row count and 2-decimal means of ``means`` (alias -> column) per key group."""
    aggs = [F.count("*").alias(count_name)] + [mean_2dp(_c(c)).alias(a) for a, c in means.items()]
    return df.groupBy(*[_c(k) for k in keys]).agg(*aggs)


def histogram_bounds(col: str) -> list[Column]:
    """Aggregates ``lo`` and ``hi``: the least and greatest finite value of ``col``, NULL without any."""
    v = _c(col).cast("double")
    finite = F.when(F.abs(v) < float("inf"), v)
    return [F.min(finite).alias("lo"), F.max(finite).alias("hi")]


def histogram(df: DataFrame, col: str, bins: int = 30, bounds: tuple[float | None, float | None] | None = None) -> DataFrame:
    """(bin, lo, hi, n): equal-width bins over [min, max] of the finite values.

    Bins are closed on the left and the maximum falls in the last bin; empty bins are
    included.  A constant column gives one bin and no values give no rows.  ``bounds`` passes
    the least and greatest value where an earlier pass found them.
    """
    spark = df.sparkSession
    lo, hi = df.agg(*histogram_bounds(col)).first() if bounds is None else bounds
    if lo is None:
        return spark.createDataFrame([], "bin int, lo double, hi double, n bigint")
    v = _c(col).cast("double")
    finite = df.select(v.alias("v")).where(F.abs(v) < float("inf"))
    if lo == hi:
        return finite.agg(F.lit(0).alias("bin"), F.lit(lo).alias("lo"), F.lit(hi).alias("hi"), F.count("*").alias("n"))
    idx = F.least(F.floor((F.col("v") - F.lit(lo)) * F.lit(bins) / F.lit(hi - lo)), F.lit(bins - 1)).cast("int")
    counts = finite.groupBy(idx.alias("bin")).agg(F.count("*").alias("n"))
    width = (hi - lo) / bins
    edges = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    edges = edges.select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lo"),
        F.when(F.col("bin") == bins - 1, F.lit(hi)).otherwise(F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("hi"),
    )
    return edges.join(F.broadcast(counts), "bin", "left").select(
        "bin", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def preview(df: DataFrame, n: int = 200, order_by=None) -> DataFrame:
    """Up to ``n`` rows; ordered by ``order_by`` when given (planned as a top-k)."""
    if order_by:
        df = df.orderBy(*([order_by] if isinstance(order_by, str) else order_by))
    return df.limit(n)


def is_empty(df: DataFrame) -> DataFrame:
    """One row, ``is_empty``, computed from at most one row of ``df``."""
    return df.limit(1).agg((F.count(F.lit(1)) == 0).alias("is_empty"))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows) per named table, one aggregate each, combined lazily."""
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def numeric_stats(df: DataFrame) -> DataFrame:
    """(column_name, non_null, mean, min, max) for every numeric column, NaN skipped."""
    fields = [f for _, f in numeric_fields(df)]
    spark: SparkSession = df.sparkSession
    if not fields:
        return spark.createDataFrame([], "column_name string, non_null bigint, mean double, min double, max double")
    aggs = []
    for i, f in enumerate(fields):
        v = not_nan(_c(f.name).cast("double"))
        aggs += [F.count(v).alias(f"c{i}"), F.avg(v).alias(f"a{i}"), F.min(v).alias(f"l{i}"), F.max(v).alias(f"h{i}")]
    one = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"c{i}").alias("non_null"),
                F.col(f"a{i}").alias("mean"),
                F.col(f"l{i}").alias("min"),
                F.col(f"h{i}").alias("max"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return one.select(F.explode(entries).alias("e")).select("e.*")


def unpivot_counts(df: DataFrame, columns, name_col: str, value_col: str, value_type: T.DataType) -> DataFrame:
    """(name, value, rows) for each column in ``columns``; NULL is one group per column."""
    pairs = [F.struct(F.lit(c).alias(name_col), _c(c).cast(value_type).alias(value_col)) for c in columns if c in df.columns]
    exploded = df.select(F.explode(F.array(*pairs)).alias("p")).select(f"p.{name_col}", f"p.{value_col}")
    return exploded.groupBy(name_col, value_col).agg(F.count("*").alias("rows"))
