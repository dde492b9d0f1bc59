"""Column expressions that read numbers and ISO calendar values out of text cells.

Every expression here is a built-in Spark expression, so it runs inside whole-stage
code generation and behaves the same with ANSI mode on or off.  Patterns are anchored
with ``\\A`` and ``\\z`` because Java's ``$`` also matches before a final newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional minus sign, ASCII digits, optional fraction.
# Same language as ^-?\d+(\.\d+)?$ over the whole cell.
PLAIN_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"

# A plain integer: optional minus sign and ASCII digits.
PLAIN_INTEGER = r"\A-?[0-9]+\z"

# yyyy-MM-dd, optionally followed by ' ' or 'T' and HH:mm:ss, and nothing else.
ISO_DATE_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

# The same shape, with the time of day required.
ISO_WITH_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def is_plain_number(c: Column) -> Column:
    """True when the text is a plain decimal number, NULL for NULL."""
    return c.rlike(PLAIN_NUMBER)


def plain_number(c: Column) -> Column:
    """The double value of a plain-number cell; NULL for every other cell."""
    return F.when(is_plain_number(c), c.try_cast("double"))


def iso_timestamp(c: Column) -> Column:
    """A ``timestamp_ntz`` for a valid ISO date or date-time cell, else NULL.

    The pattern fixes the layout; the cast rejects impossible calendar values such as
    2025-09-31 or 24:00:00.  Casting text to ``timestamp_ntz`` does not consult the
    session time zone, so the result is the same in every zone.
    """
    return F.when(c.rlike(ISO_DATE_TIME), c.try_cast("timestamp_ntz"))


def iso_date(c: Column) -> Column:
    """The calendar date of a valid ISO date or date-time cell, else NULL."""
    return iso_timestamp(c).cast("date")


def has_time_of_day(c: Column) -> Column:
    """True when a cell carries a time of day after its date."""
    return c.rlike(ISO_WITH_TIME)


def double_text(c: Column) -> Column:
    """Rewrite a plain-number cell as the text of its double ('007' -> '7.0').

    Other cells, NULL included, are returned unchanged, and the column stays text.
    """
    return F.when(is_plain_number(c), c.try_cast("double").cast("string")).otherwise(c)


def date_text(c: Column) -> Column:
    """Rewrite a valid ISO date or date-time cell as its 'yyyy-MM-dd' date text.

    The time of day is dropped; cells that do not parse are returned unchanged.
    """
    parsed = iso_date(c)
    return F.when(parsed.isNotNull(), parsed.cast("string")).otherwise(c)


def not_nan(c: Column) -> Column:
    """The value with NaN turned into NULL, for means that skip missing values."""
    return F.when(~F.isnan(c), c)


def mean_2dp(c: Column) -> Column:
    """Mean over non-NULL, non-NaN values, rounded half away from zero to 2 decimals."""
    return F.round(F.avg(not_nan(c)), 2)


def strip_ws(c: Column) -> Column:
    """Remove white space (Unicode-aware) from both ends of a text value."""
    return F.regexp_replace(c, r"(?U)\A\s+|\s+\z", "")
