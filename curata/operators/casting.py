"""Recover numeric and calendar types from text columns.

A column has one type, so choosing it depends on the data.  ``profile_text`` measures
every text column in a single aggregate (one row comes back to the driver); the typing
operators then rewrite all columns in one ``select``.  A column is converted when at
least ``min_ratio`` of its non-NULL cells parse; the cells that do not parse become
NULL.  Columns with no values, and columns of other types, are left alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curata.functions.names import quoted
from curata.functions.text import (
    date_text,
    double_text,
    has_time_of_day,
    is_plain_number,
    iso_date,
    iso_timestamp,
    plain_number,
)

DEFAULT_HINTS = ("date", "time")


@dataclass(frozen=True)
class TextProfile:
    """Counts over one text column."""

    column: str
    non_null: int
    numeric: int
    temporal: int | None = None
    with_time: int | None = None

    def ratio(self, count: int | None) -> float | None:
        if not self.non_null or count is None:
            return None
        return count / self.non_null


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def has_hint(name: str, hints=DEFAULT_HINTS) -> bool:
    """Name test for temporal candidates: a substring test, as 'candidate' shows."""
    return any(h in name for h in hints)


def profile_text(df: DataFrame, columns=None, hints=DEFAULT_HINTS) -> dict[str, TextProfile]:
    """Profile text columns in one pass: non-NULL, plain-number and ISO-date cells."""
    columns = text_columns(df) if columns is None else list(columns)
    if not columns:
        return {}
    aggs = []
    for i, name in enumerate(columns):
        c = F.col(quoted(name))
        aggs += [F.count(c).alias(f"n{i}"), F.count_if(is_plain_number(c)).alias(f"d{i}")]
        if hints and has_hint(name, hints):
            parsed = iso_timestamp(c)
            aggs += [
                F.count(parsed).alias(f"t{i}"),
                F.count_if(parsed.isNotNull() & has_time_of_day(c)).alias(f"h{i}"),
            ]
    row = df.agg(*aggs).first().asDict()
    out = {}
    for i, name in enumerate(columns):
        out[name] = TextProfile(name, row[f"n{i}"], row[f"d{i}"], row.get(f"t{i}"), row.get(f"h{i}"))
    return out


def decide_types(profiles: dict[str, TextProfile], min_ratio: float = 0.9) -> dict[str, str]:
    """Target type per text column: 'double', 'date', 'timestamp_ntz' or absent.

    Numbers are tried first; calendar types only for name-hinted columns.
    """
    decided = {}
    for name, p in profiles.items():
        if not p.non_null:
            continue
        if p.ratio(p.numeric) >= min_ratio:
            decided[name] = "double"
        elif p.temporal is not None and p.ratio(p.temporal) >= min_ratio:
            decided[name] = "timestamp_ntz" if p.with_time else "date"
    return decided


_CONVERT = {"double": plain_number, "date": iso_date, "timestamp_ntz": iso_timestamp}


def apply_types(df: DataFrame, decided: dict[str, str]) -> DataFrame:
    """Rewrite the decided columns in place with one projection."""
    cols = []
    for name in df.columns:
        c = F.col(quoted(name))
        target = decided.get(name)
        cols.append(_CONVERT[target](c).alias(name) if target else c)
    return df.select(*cols)


def type_text_columns(df: DataFrame, min_ratio: float = 0.9, hints=DEFAULT_HINTS, profiles=None):
    """Typed frame plus the decisions taken, profiling first unless profiles are given."""
    profiles = profile_text(df, hints=hints) if profiles is None else profiles
    decided = decide_types(profiles, min_ratio)
    return apply_types(df, decided), decided


def cast_numeric_strings(df: DataFrame, mode: str = "typed", min_ratio: float = 0.9, columns=None) -> DataFrame:
    """Turn text columns into doubles when enough cells are plain numbers.

    ``mode="text"`` instead rewrites each plain-number cell as its double text and keeps
    every column text (no profiling pass).
    """
    if mode == "text":
        return rewrite_numeric_text(df, columns)
    profiles = profile_text(df, columns, hints=())
    decided = {k: v for k, v in decide_types(profiles, min_ratio).items() if v == "double"}
    return apply_types(df, decided)


def cast_temporal_strings(
    df: DataFrame, hints=DEFAULT_HINTS, mode: str = "typed", min_ratio: float = 0.9, columns=None
) -> DataFrame:
    """Turn name-hinted text columns into date or timestamp_ntz when enough cells parse.

    ``mode="text"`` instead rewrites each parsable cell as its 'yyyy-MM-dd' date text.
    """
    if mode == "text":
        return rewrite_temporal_text(df, hints, columns)
    columns = [c for c in (text_columns(df) if columns is None else columns) if has_hint(c, hints)]
    profiles = {k: TextProfile(k, p.non_null, 0, p.temporal, p.with_time) for k, p in profile_text(df, columns, hints).items()}
    return apply_types(df, decide_types(profiles, min_ratio))


def rewrite_numeric_text(df: DataFrame, columns=None) -> DataFrame:
    """Per-cell rewrite that keeps text: plain numbers become their double text."""
    targets = set(text_columns(df) if columns is None else columns)
    return df.select(*[double_text(F.col(quoted(n))).alias(n) if n in targets else F.col(quoted(n)) for n in df.columns])


def rewrite_temporal_text(df: DataFrame, hints=DEFAULT_HINTS, columns=None) -> DataFrame:
    """Per-cell rewrite that keeps text: valid ISO cells become their 'yyyy-MM-dd' date."""
    pool = text_columns(df) if columns is None else columns
    targets = {c for c in pool if has_hint(c, hints)}
    return df.select(*[date_text(F.col(quoted(n))).alias(n) if n in targets else F.col(quoted(n)) for n in df.columns])
