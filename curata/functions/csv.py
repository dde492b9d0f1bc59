"""Split one CSV line held in a text column into its fields, inside the JVM.

Uploaded exports arrive as physical lines.  A field is either enclosed in double quotes
(it may then hold commas, and a doubled quote inside stands for one quote) or holds no
comma and no quote.  All quantifiers are possessive, so a 30,000-character comment
costs linear time and no deep regex recursion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: quoted (with "" as an escaped quote) or bare.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'

# A whole line that is a comma-separated sequence of such fields.
WELL_FORMED_LINE = r"\A" + _FIELD + r"(?:," + _FIELD + r")*+\z"

# Each field with the comma before it; group 1 is the field.  Lines get a leading
# comma first, so every match consumes at least that comma.
FIELD_WITH_SEPARATOR = r",(" + _FIELD + r")"


def is_well_formed(line: Column) -> Column:
    """True when the line parses as CSV fields under the quoting rule above."""
    return line.rlike(WELL_FORMED_LINE)


def raw_fields(line: Column) -> Column:
    """Array of the line's fields as written, quotes still on.

    An empty line gives one empty field, like any CSV reader.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_WITH_SEPARATOR), 1)


def unquote(field: Column) -> Column:
    """Remove enclosing quotes and turn doubled quotes into one; empty becomes NULL."""
    body = field.substr(F.lit(2), F.length(field) - 2)
    inner = F.when(field.startswith('"'), F.regexp_replace(body, '""', '"')).otherwise(field)
    return F.when(inner == "", F.lit(None).cast("string")).otherwise(inner)


def fields(line: Column) -> Column:
    """Array of unquoted field texts, empty fields (quoted or not) as NULL."""
    return F.transform(raw_fields(line), unquote)
