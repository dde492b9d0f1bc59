"""The tree of shared beginnings of conversations, and the tokens that sharing them saves.

Equal conversations collapse to one sequence with a weight and the list of those that end
there.  Only sequences are then taken apart into their beginnings, the nodes of the tree.  A
sequence that is the beginning of another is no leaf.  What a node's subtree holds is summed
over the sequences that pass through it, from sums along each sequence, so a beginning that
most conversations share is an ordinary sum with a part from every task.

A beginning is known by the XOR of 128-bit hashes of its turns with their places.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curata.llm.shared import written

#: Ids of one list are first joined within ranges of this many numbers, each by its own task.
IDS_PER_PIECE = 8192

NODE = ["depth", "x", "y"]


def _end_lists(ends: DataFrame) -> DataFrame:
    """(depth, x, y, ends_sha256): the checksum of the ascending, comma-joined conv_ids of each sequence."""
    piece = F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece")
    pieces = ends.groupBy(*NODE, piece).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    ordered = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece").select(*NODE, "ids")

    def digest(batches):
        now, held = None, None
        for batch in batches:
            done = []
            for *node, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if node == now:
                    held.update(b"," + ids.encode())
                    continue
                if now:
                    done.append((*now, held.hexdigest()))
                now, held = node, hashlib.sha256(ids.encode())
            yield _rows(done)
        yield _rows([(*now, held.hexdigest())] if now else [])

    def _rows(rows):
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int32(), pa.int64(), pa.int64(), pa.string()))], [*NODE, "ends_sha256"])

    return ordered.mapInArrow(digest, "depth int, x long, y long, ends_sha256 string")


def _parents(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``.  Parents of a thousandth of all nodes or more, at most 1,000, are sent to every task."""
    up = [F.col("depth").alias("parent_depth"), F.col("x").alias("parent_x"), F.col("y").alias("parent_y"), F.col("conv_id").alias("parent_conv_id")]
    on = ["parent_depth", "parent_x", "parent_y"]
    many = F.col("n_children") * 1000 >= nodes.count()
    often = F.broadcast(nodes.where(many & (F.col("n_children") > 0)).select(*up))
    few = nodes.where(~many).select(*up)
    return nodes.join(often, on).unionByName(nodes.join(often, on, "left_anti").join(few, on, "left"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    The turns of a conversation follow each other by ``turn``, a null one first, then by role and
    text.  Null roles and texts are empty ones.  ``conversations`` lists all conv_ids where some have
    no turns; those end at the root.  Rows without a conv_id belong to no conversation and are left
    out.  No conversation gives no rows, not even a root.

    Returns, for each node: conv_id, the smallest member; depth; parent_conv_id; n_convs; n_children;
    n_leaves; saved_tokens, the bytes of last texts in its subtree that members after the first
    needn't repeat; ends_sha256, the checksum of the ids of the conversations that end there.
    """
    rows = turns.where("conv_id is not null").select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = rows.withColumn("depth", F.row_number().over(order))
    rows = rows.select("conv_id", "depth", F.xxhash64("depth", "role", "text").alias("own_x"), F.xxhash64(F.lit("second"), "text", "role", "depth").alias("own_y"), F.octet_length("text").cast("long").alias("bytes"))
    upto = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    rows = written(rows.withColumn("x", F.bit_xor("own_x").over(upto)).withColumn("y", F.bit_xor("own_y").over(upto)), "turns")

    # Whole conversations, and the sequences they collapse to.
    whole = rows.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end"))
    ids = (turns if conversations is None else conversations).select("conv_id").where("conv_id is not null").distinct()
    at_root = F.struct(F.lit(0).alias("depth"), F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"))
    ends = written(ids.join(whole, "conv_id", "left").select("conv_id", F.coalesce("end", at_root).alias("end")).select("conv_id", "end.*"), "ends")
    sequences = ends.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"))
    sequences = written(sequences.withColumnRenamed("depth", "turns"), "sequences").withColumnsRenamed({"x": "end_x", "y": "end_y"})

    # The beginnings of every sequence, the root included.
    steps = rows.select("conv_id", *NODE, (F.col("depth") - 1).alias("parent_depth"), F.col("x").bitwiseXOR(F.col("own_x")).alias("parent_x"), F.col("y").bitwiseXOR(F.col("own_y")).alias("parent_y"), "bytes")
    root = sequences.select("conv_id", F.expr("0 depth"), F.expr("0L x"), F.expr("0L y"), F.expr("-1 parent_depth"), F.expr("0L parent_x"), F.expr("0L parent_y"), F.expr("0L bytes"))
    steps = steps.unionByName(root).join(sequences.select("conv_id", "turns", "weight"), "conv_id")
    inner = steps.where("depth < turns").select(*NODE).distinct()
    leaves = sequences.select("conv_id", F.col("turns").alias("depth"), F.col("end_x").alias("x"), F.col("end_y").alias("y")).join(inner, NODE, "left_anti")
    steps = written(steps.join(leaves.select("conv_id", F.lit(1).alias("leaf")), "conv_id", "left"), "steps")

    up = ["parent_depth", "parent_x", "parent_y", "bytes"]
    nodes = written(steps.groupBy(*NODE, *up).agg(F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs")), "nodes")
    # All members but one of a node save its text: each sequence counts its weight, and the first one takes off the one.
    first = nodes.select("conv_id", "depth", F.lit(1).alias("first"))
    saved = F.col("bytes") * (F.col("weight") - F.coalesce("first", F.lit(0)))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    sums = steps.join(first, ["conv_id", "depth"], "left").withColumn("saved", F.sum(saved).over(below))
    sums = sums.groupBy(*NODE).agg(F.sum("saved").alias("saved_tokens"), F.count("leaf").alias("n_leaves"))
    children = nodes.groupBy("parent_depth", "parent_x", "parent_y").agg(F.count("*").alias("n_children")).withColumnsRenamed({"parent_depth": "depth", "parent_x": "x", "parent_y": "y"})
    nodes = nodes.join(sums, NODE).join(children, NODE, "left").join(_end_lists(ends), NODE, "left")
    nodes = written(nodes.withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))), "counted")
    return _parents(nodes).select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )
