"""Form exports: CSV files of one form, whose headers are spelled in many ways.

The header of each file is read first, by one job over the list of files.  Files with the same
header are then read together, with its curated names and the known types of the form's
columns, so no pass over the data is needed to guess types and no header becomes a row.
"""

from __future__ import annotations

import csv
import io
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.functions.names import quoted, rename_all

#: Types of the forms' columns that don't hold free text, by curated name.
FORM_TYPES = {
    "student_id": "bigint",
    "age": "int",
    "year": "int",
    "study_hours": "double",
    "anxiety_score": "int",
    "depression_score": "int",
    "self_esteem": "int",
    "sleep_quality": "int",
    "headache_freq": "int",
    "peer_pressure": "int",
}


def _open(path: str):
    """A stream over the file at ``path``, a local path or a URI as Spark lists it."""
    if path.startswith("file:") or ":" not in path.split("/")[0]:
        return fs.LocalFileSystem().open_input_stream("/" + path.removeprefix("file:").lstrip("/"))
    store, name = fs.FileSystem.from_uri(quote(path, safe=":/@?&=%"))
    return store.open_input_stream(name)


def _headers(batches):
    for batch in batches:
        headers = []
        for path in batch.column(0).to_pylist():
            with _open(path) as file:
                headers.append(next(csv.reader(io.TextIOWrapper(file, "utf-8-sig", newline="")), []))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(headers, pa.list_(pa.string()))], ["path", "header"])


def read_exports(spark: SparkSession, files: DataFrame, types: dict[str, str] | None = None) -> DataFrame:
    """All rows of the CSV files in ``files`` (path), under snake-case names.

    Cells keep their text exactly: spaces, quotes, commas and line breaks.  An empty cell, quoted
    or not, is NULL, and so is one that doesn't fit the type that ``types`` gives its column.  Other
    columns are text.  Files may have their columns in any order; one that lacks a column has NULL
    there.  Only the list of files and their headers reach the driver.
    """
    types = FORM_TYPES if types is None else types
    found = files.select("path").repartition(max(1, min(files.count(), 1000))).mapInArrow(_headers, "path string, header array<string>")
    alike = found.groupBy("header").agg(F.sort_array(F.collect_list("path")).alias("paths")).orderBy(F.col("paths")[0]).collect()
    rows = None
    for header, paths in alike:
        schema = ", ".join(f"{quoted(name)} {types.get(name, 'string')}" for name in rename_all(header))
        part = spark.read.csv(paths, schema, header=True, escape='"', multiLine=True)
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    if rows is None:
        raise ValueError("no files to read")
    return rows
