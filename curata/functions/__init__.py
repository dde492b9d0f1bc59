"""Column-level building blocks: header rules, text parsing and CSV field splitting."""

from curata.functions.names import light_case, quoted, rename_all, snake_case
from curata.functions.text import (
    ISO_DATE_TIME,
    PLAIN_INTEGER,
    PLAIN_NUMBER,
    date_text,
    double_text,
    has_time_of_day,
    is_plain_number,
    iso_date,
    iso_timestamp,
    mean_2dp,
    not_nan,
    plain_number,
)

__all__ = [
    "ISO_DATE_TIME",
    "PLAIN_INTEGER",
    "PLAIN_NUMBER",
    "date_text",
    "double_text",
    "has_time_of_day",
    "is_plain_number",
    "iso_date",
    "iso_timestamp",
    "light_case",
    "mean_2dp",
    "not_nan",
    "plain_number",
    "quoted",
    "rename_all",
    "snake_case",
]
