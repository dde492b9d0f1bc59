"""Extracting the main text of web pages."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm.labelled_pages import labelled_pages
from curata.llm.page_tree import PageModel
from curata.llm.shared import read
from curata.llm.tokens import small_batches


def extract_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """Add ``text``, the main text of ``html``, to the other columns of ``pages``.

    A null, empty or broken page, and one without content, has an empty text.  A column
    already named text is replaced.  Without a model, one is learned from the example pages.
    """
    rest = [F.col(f"`{c}`") for c in pages.columns if c not in ("html", "text")]
    rows = pages.select("html", F.struct(*rest).alias("row"))
    learned = pages.sparkSession.sparkContext.broadcast(model or PageModel().fit(labelled_pages()))

    def extract(batches):
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array([learned.value.main_text(x) for x in batch.column(0).to_pylist()], pa.string())], ["row", "text"])

    return rows.mapInArrow(extract, f"row {rows.schema['row'].dataType.simpleString()}, text string").select("row.*", "text")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every row of ``pages``, and its length in code points."""
    return extract_text(read(spark, root, "pages").select("page_id", "url", "html")).withColumn("n_chars", F.length("text").cast("long"))
