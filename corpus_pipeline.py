"""From raw documents to packed training sequences, a stage at a time.

Each stage takes the documents that the one before it kept, and its result is written before
the next one reads it.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm.line_rules import clean_lines
from curata.llm.mixing import mixed_texts
from curata.llm.packing import pack, token_pieces
from curata.llm.quality_model import fit_quality, score_quality
from curata.llm.shared import read, written
from curata.llm.shingle_join import one_of_each


def _like(result: DataFrame, documents: DataFrame) -> DataFrame:
    """The columns of ``documents``, with the length of the new text where they have it."""
    if "n_chars" in documents.columns:
        result = result.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return result.select(*[F.col(f"`{c}`") for c in documents.columns])


def good_quality(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Documents that a classifier learned from the labelled ones finds good."""
    model = fit_quality(documents, read(spark, root, "labels"))
    return score_quality(documents, model).where("predicted = 1").select(*[F.col(f"`{c}`") for c in documents.columns])


def clean(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Documents without their failed lines, but for those that lose too much."""
    return _like(clean_lines(documents).where("kept"), documents)


def distinct(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each(documents)


def mixed(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """What a mix of the sources to their target weights takes of each document."""
    return _like(mixed_texts(documents), documents)


def packed(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Every document's pieces with their places in the training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Python workers still hold what the stages before left in them, so this one keeps few words.
    return pack(token_pieces(documents, tokenizer, kept_words=150_000))


STAGES = [("quality", good_quality), ("lines", clean), ("near copies", distinct), ("mix", mixed), ("pack", packed)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages, from the ``documents`` table on."""
    documents = read(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        documents = written(stage(spark, documents, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, documents, root)
