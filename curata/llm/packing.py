"""Packing documents into as few token sequences as possible.

The lengths are counted, :mod:`curata.llm.bins` plans the sequences from the counts, and
every document finds its place in the plan from its length and its number among the
documents of that length.
"""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm.bins import plan_sequences
from curata.llm.shared import read, running_sum, written
from curata.llm.tokens import KEPT_WORDS, small_batches, word_ids

PIECES_PER_PART = 1024


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 1024, kept_words: int = KEPT_WORDS) -> DataFrame:
    """Encode (doc_id, text) and cut what is longer than ``capacity`` into pieces.

    A null text is an empty one and has only the end id.  Of a long document's pieces, the
    first holds what is left over and the others are full.  ``kept_words`` bounds the memory of a
    Python worker, at 300 bytes a word; fewer take more time.
    """
    end = end_id.to_bytes(4, "little")

    def encode(batches):
        ids = word_ids(tokenizer, kept_words)
        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                tokens = ids.encode(text) + end
                total = len(tokens) // 4
                cuts = [0, *range(total % capacity or capacity, total, capacity), total]
                rows += [(doc_id, k, a, b - a, zlib.crc32(tokens[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0 and filled without gaps.  Rows that are equal in every
    column get places of their own.  Other columns may have any names; those of the two new
    ones are replaced.
    """
    spark = pieces.sparkSession
    rest = [F.col(f"`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset")]
    pieces = written(pieces.select(F.struct(*rest).alias("row"), F.col("length").cast("long").alias("length")), "pieces")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places, used, first = [], dict.fromkeys(counts, 0), 0
    for many, held in plan_sequences(counts, capacity):
        offset = 0
        for length, each in held:
            places.append((length, used[length], used[length] + many * each, each, first, offset))
            used[length] += many * each
            offset += length * each
        first += many
    assert used == counts, "the plan holds every document once"
    # At most some thousand rows, whatever the number of documents: the plan is made for lengths.
    plan = spark.createDataFrame(places, "length long, from long, upto long, each long, first long, at long")
    parts = spark.createDataFrame([(k, -(-n // PIECES_PER_PART)) for k, n in counts.items()], "length long, parts long")
    order = [F.xxhash64("row")]
    numbered = running_sum(pieces.join(F.broadcast(parts), "length"), "length", order, F.lit(1), "nth", F.col("parts"))
    placed = numbered.join(F.broadcast(plan), "length").where("nth >= `from` and nth < upto")
    nth = F.col("nth") - F.col("from")
    return placed.select("row.*", (F.col("first") + F.floor(nth / F.col("each"))).alias("sequence_id"), (F.col("at") + nth % F.col("each") * F.col("length")).alias("offset"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each piece of ``documents`` with its place in a sequence of at most 1,024 tokens."""
    return pack(token_pieces(read(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
