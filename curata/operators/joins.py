"""Joins: the key-discovering left join behind the master table, and size-checked broadcast.

``auto_join`` keeps ordinary left-join semantics: NULL keys match nothing and repeated
right keys multiply rows.  A key that holds a large share of the rows of a side (a shared
kiosk account, say) would put all its rows into one shuffle task, so such hot keys are
found first from per-key counts and joined apart.  Where the other side's rows of those
keys are proven few, they are broadcast.  Else the many rows are spread over salt buckets
and the others copied to every bucket; rows of keys that are hot on both sides are spread
over a grid, so each is copied to one row or column of it only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curata.functions.names import quoted

DEFAULT_KEYS = ("student_id", "id", "user_id", "uid", "record_id", "stress_level")

# Broadcast limit for a side whose size was measured.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


class DuplicateColumnError(ValueError):
    """A join output would carry the same column name twice."""


def shared_key(left: DataFrame, right: DataFrame, candidates=DEFAULT_KEYS) -> str | None:
    """First candidate present on both sides, or None."""
    for key in candidates:
        if key in left.columns and key in right.columns:
            return key
    return None


def measured_bytes(df: DataFrame) -> int:
    """Bytes that the frame's values take: texts by their real length, others by a bound on their type's."""
    sizes, fixed = [], 8
    for f in df.schema.fields:
        column = F.col(quoted(f.name))
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            sizes.append(F.octet_length(column))
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            sizes.append(F.octet_length(F.to_json(F.struct(column))))
        fixed += 16
    texts = sum((F.coalesce(F.sum(size), F.lit(0)) for size in sizes), F.lit(0))
    rows, held = df.agg(F.count(F.lit(1)), texts).first()
    return rows * fixed + held


def broadcast_if_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> tuple[DataFrame, bool]:
    """Broadcast-hint ``df`` when its measured size, which takes a job to find, is small."""
    small = measured_bytes(df) <= max_bytes
    return (F.broadcast(df) if small else df), small


def suffix_clashes(left: DataFrame, right: DataFrame, key: str, suffix: str = "_right") -> DataFrame:
    """``right`` with non-key columns that clash with ``left`` renamed by ``suffix``."""
    left_names = set(left.columns)
    cols = []
    for name in right.columns:
        if name == key:
            cols.append(F.col(quoted(name)))
            continue
        new = name + suffix if name in left_names else name
        if new in left_names:
            raise DuplicateColumnError(f"right column {name!r} renamed to {new!r} still clashes")
        cols.append(F.col(quoted(name)).alias(new))
    return right.select(*cols)


def ordered_columns(df: DataFrame, key: str, left: DataFrame, right: DataFrame) -> DataFrame:
    """The key, then the other left columns, then the other right columns."""
    names = [key] + [c for c in left.columns if c != key] + [c for c in right.columns if c != key]
    if len(set(names)) != len(names):
        raise DuplicateColumnError(f"join output repeats a column name: {names}")
    return df.select(*[F.col(quoted(n)) for n in names])


def hot_key_counts(df: DataFrame, key: str, min_rows: int, fraction: float) -> DataFrame:
    """Lazy (key, count) of every key that holds at least ``min_rows`` rows and ``fraction`` of all with a key.

    So at most 1/``fraction`` keys pass.
    """
    per_key = df.where(F.col(quoted(key)).isNotNull()).groupBy(quoted(key)).count()
    total = per_key.agg(F.sum("count")).scalar()
    return per_key.where((F.col("count") >= min_rows) & (F.col("count") >= total * F.lit(fraction)))


def hot_keys(df: DataFrame, key: str, min_rows: int, fraction: float) -> list:
    """The keys that ``hot_key_counts`` finds."""
    return [r[0] for r in hot_key_counts(df, key, min_rows, fraction).collect()]


def _spread(left: DataFrame, right: DataFrame, key: str, rows: int, columns: int, how: str) -> DataFrame:
    """Join over a grid: each left row goes to one of ``rows`` rows, each right row to one of ``columns`` columns.

    With more than one column a left row meets its key's right rows in several places, so ``how``
    has to be "inner" then.
    """
    at = lambda df, parts: F.pmod(F.xxhash64(*[F.col(quoted(c)) for c in df.columns]), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    l2 = left.withColumn("__row", at(left, rows)).withColumn("__column", every(columns))
    r2 = right.withColumn("__column", at(right, columns)).withColumn("__row", every(rows))
    return l2.join(r2, [key, "__row", "__column"], how).drop("__row", "__column")


def auto_join(
    left: DataFrame,
    right: DataFrame,
    candidates=DEFAULT_KEYS,
    suffix: str = "_right",
    split_hot_keys: bool = True,
    hot_min_rows: int = 100_000,
    hot_fraction: float = 0.001,
    salt_buckets: int = 64,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    known_hot=None,
    known_hot_right=None,
) -> DataFrame:
    """Left equi-join on the first shared candidate key, or ``left`` when none is shared.

    Output columns: the key once, first; the other left columns; then the other right
    columns, where a name already on the left takes ``suffix``.  Fails if a name still
    repeats.  Output size is the sum over left rows of max(1, matching right rows).
    ``known_hot`` and ``known_hot_right`` pass hot keys of a side found earlier (for instance
    in the same job as the cut points), skipping its detection pass.  Each of the latter has to
    have a row on the right.
    """
    key = shared_key(left, right, candidates)
    if key is None:
        return left
    right = suffix_clashes(left, right, key, suffix)
    ordered = lambda df: ordered_columns(df, key, left, right)
    hot_left, hot_right = [], []
    if split_hot_keys:
        hot_left = hot_keys(left, key, hot_min_rows, hot_fraction) if known_hot is None else list(known_hot)
        hot_right = hot_keys(right, key, hot_min_rows, hot_fraction) if known_hot_right is None else list(known_hot_right)
    if not hot_left and not hot_right:
        return ordered(left.join(right, key, "left"))

    k = F.col(quoted(key))
    apart = k.isin([*hot_left, *hot_right])
    out = ordered(left.where(k.isNull() | ~apart).join(right.where(~apart), key, "left"))
    many_left = [v for v in hot_left if v not in set(hot_right)]
    if many_left:
        those, few = left.where(k.isin(many_left)), right.where(k.isin(many_left))
        few, small = broadcast_if_small(few, max_broadcast_bytes)
        joined = those.join(few, key, "left") if small else _spread(those, few, key, salt_buckets, 1, "left")
        out = out.unionByName(ordered(joined))
    if hot_right:
        # These keys have rows on the right, so an inner join loses no left row.
        few, those = left.where(k.isin(hot_right)), right.where(k.isin(hot_right))
        few, small = broadcast_if_small(few, max_broadcast_bytes)
        side = max(1, round(salt_buckets**0.5))
        joined = few.join(those, key) if small else _spread(few, those, key, side, side, "inner")
        out = out.unionByName(ordered(joined))
    return out
