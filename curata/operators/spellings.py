"""One label for all spellings of a value: case, accents and spaces don't tell values apart."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def same_label(values: pd.Series) -> pd.Series:
    """The text composed (NFC), in lower case, with one space between words and none at its ends."""
    return values.map(lambda v: " ".join(unicodedata.normalize("NFC", v).lower().split()), na_action="ignore")


def spelling_labels(counts: DataFrame) -> DataFrame:
    """Add ``label`` to (facet, value, rows), one row per distinct value of each facet.

    The label is the value with the most rows among those of the same composed, lower-case and
    evenly spaced text, the first in code point order where several have the most.  NULL values and
    those of white space alone are left out.  Facets don't influence each other.  Spark has no
    function that composes characters, so the distinct values, and only they, pass through Python.
    """
    same = Window.partitionBy("facet", "same").orderBy(F.desc("rows"), "value")
    keyed = counts.withColumn("same", same_label("value")).where("same != ''")
    return keyed.select("facet", "value", F.first("value").over(same).alias("label"), "rows")
