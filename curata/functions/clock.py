"""Wall-clock arithmetic on ``timestamp_ntz`` values that never consults a time zone.

Spark's timestamp difference functions convert zone-less timestamps through the
session time zone, which shifts values around daylight-saving changes.  These
expressions count days and seconds from the calendar fields instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to the wall-clock value ``ts``."""
    days = F.datediff(F.to_date(ts), F.to_date(F.lit("1970-01-01")))
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (
        days.cast("bigint") * F.lit(_MICROS_PER_DAY)
        + F.hour(ts).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(ts).cast("bigint") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("bigint")
    )


def day_start_micros(day: Column) -> Column:
    """Microseconds from the epoch to midnight at the start of ``day`` (a date)."""
    return F.datediff(day, F.to_date(F.lit("1970-01-01"))).cast("bigint") * F.lit(_MICROS_PER_DAY)


def micros_between(start: Column, end: Column) -> Column:
    """``end - start`` in microseconds, both zone-less timestamps."""
    return epoch_micros(end) - epoch_micros(start)
