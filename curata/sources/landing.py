"""The landing folder: listing it and locating the required form files in each drop.

``list_landing`` lists files with Spark's ``binaryFile`` source and selects only path,
length and modification time, so no file content is read.  ``locate_sources`` works on
any listing with (path, folder, file_name, size_bytes, modified_at) columns: one
aggregate per drop folder, then two rows per folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The two form exports every drop must hold, as lower-cased file names.
REQUIRED_FORMS = ("stress_dataset.csv", "stressleveldataset.csv")


class MissingSourceError(RuntimeError):
    """A required source file is missing or ambiguous."""


def list_landing(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Recursive listing of ``root`` without reading contents."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(root).select("path", "length", "modificationTime")
    return files.select(
        F.col("path"),
        F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("folder"),
        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )


def usable_file(file_name, size_bytes):
    """Empty files and names starting with '_' (temporary or hidden) never count."""
    return (size_bytes > 0) & ~file_name.startswith("_")


def folder_tallies(listing: DataFrame, required=REQUIRED_FORMS) -> DataFrame:
    """Per folder: how many usable files match each required name, and the largest path.

    An aggregate that also runs on a stream, where it is kept up to date per folder.
    """
    name = F.lower(F.col("file_name"))
    ok = usable_file(F.col("file_name"), F.col("size_bytes"))
    aggs = []
    for i, req in enumerate(required):
        hit = ok & (name == F.lit(req))
        aggs += [F.count_if(hit).alias(f"n{i}"), F.max(F.when(hit, F.col("path"))).alias(f"p{i}")]
    return listing.groupBy("folder").agg(*aggs)


def manifest_rows(tallies: DataFrame, required=REQUIRED_FORMS) -> DataFrame:
    """Two rows per folder from its tallies: status, path and completeness."""
    complete = F.lit(True)
    for i in range(len(required)):
        complete = complete & (F.col(f"n{i}") == 1)
    entries = []
    for i, req in enumerate(required):
        n = F.col(f"n{i}")
        entries.append(
            F.struct(
                F.lit(req).alias("required_name"),
                F.when(n == 1, "found").when(n == 0, "missing").otherwise("ambiguous").alias("status"),
                F.when(n == 1, F.col(f"p{i}")).alias("path"),
            )
        )
    return tallies.select("folder", F.explode(F.array(*entries)).alias("e"), complete.alias("complete")).select(
        "folder", "e.required_name", "e.status", "e.path", "complete"
    )


def locate_sources(listing: DataFrame, required=REQUIRED_FORMS) -> DataFrame:
    """(folder, required_name, status, path, complete) for every folder of the listing.

    A file matches when its whole lower-cased name equals the required name.  Status is
    'found' with the single match's path, 'missing', or 'ambiguous' for two or more.
    ``complete`` is true on both rows of a folder when every required name is found.
    """
    return manifest_rows(folder_tallies(listing, required), required)


def source_manifest(spark: SparkSession, root: str, required=REQUIRED_FORMS, glob: str | None = None) -> DataFrame:
    """List a landing folder and report every required form per drop folder."""
    return locate_sources(list_landing(spark, root, glob), required)


def found_paths(manifest: DataFrame) -> DataFrame:
    """Paths of the required files in complete folders, one row each."""
    return manifest.where(F.col("complete") & (F.col("status") == "found")).select("folder", "required_name", "path")


def problems(manifest: DataFrame) -> DataFrame:
    """Rows reporting a missing or ambiguous source, by folder and name."""
    return manifest.where(F.col("status") != "found").select("folder", "required_name", "status")


def require_sources(manifest: DataFrame) -> None:
    """Raise naming every missing or ambiguous source, if any."""
    bad = problems(manifest).collect()
    if bad:
        listed = ", ".join(f"{r.folder}/{r.required_name} ({r.status})" for r in bad)
        raise MissingSourceError(f"sources not usable: {listed}")
