"""Scoring documents for quality with a classifier learned from labelled ones."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm.shared import read
from curata.llm.subwords import SubwordClassifier
from curata.llm.tokens import small_batches
from curata.llm.words import text_blocks


def held_out() -> Column:
    """Every third document by the checksum of its id is kept out of training, to measure on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % 3 == 1


def fit_quality(documents: DataFrame, labels: DataFrame, rows: int = 4000, max_chars: int = 50_000) -> SubwordClassifier:
    """Learn from at most ``rows`` labelled documents of at most ``max_chars`` characters.

    They are chosen by the hash of their ids.  Null labels, and labels without a document,
    teach nothing; with no label at all every score is 0.5.
    """
    marked = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    chosen = marked.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    texts = documents.select("doc_id", "text").where(F.length("text") <= max_chars)
    found = texts.join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id", "text"), "quality").limit(rows).select("text", "quality").toArrow()
    return SubwordClassifier.fit(found["text"].to_pylist(), found["quality"].to_pylist())


def score_quality(documents: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Add ``score``, the probability of good quality, and ``predicted`` (1 from 0.5 up) to every document.

    Whole texts are read.  Columns of ``documents`` that share a name with an added one are
    replaced.
    """
    rest = [c for c in documents.columns if c not in ("score", "predicted")]
    rows = documents.select("text", F.struct(*[F.col(f"`{c}`") for c in rest]).alias("row"))
    weights = documents.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    def score(batches):
        own = SubwordClassifier(*weights.value)
        for batch in small_batches(batches, 2048):
            for first, part in text_blocks(batch.column(0).to_pylist(), 1 << 19):
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, len(part)), pa.array(own.scores(part), pa.float64())], ["row", "score"])

    scored = rows.mapInArrow(score, f"row {rows.schema['row'].dataType.simpleString()}, score double")
    return scored.select("row.*", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document of ``documents``: its score, its class, and whether training left it out."""
    documents = read(spark, root, "documents")
    model = fit_quality(documents, read(spark, root, "labels"))
    scored = score_quality(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
