"""Joining documents whose sets of word shingles are similar, by parity sketches.

Sets that are equal become one node.  Nodes of like size meet where a part of their sketches
is equal.  In each part where nodes meet, all are first compared with one centre, the node that
shares its parts with most others.  What two other nodes have in common is at most what the
centre's set holds of each, and what they share outside it.  So two nodes that are still in
different components are compared only if they share enough outside the centre's set: members
of a large group of near copies, or documents around a frequent passage, don't all meet again.
The sketches then bound how much two sets have in common, and the sets themselves decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curata.llm.shared import components, read, written
from curata.llm.sketches import keys, shingle_sets, sketch
from curata.llm.tokens import small_batches
from curata.llm.words import text_blocks

#: Sets of up to so many shingles have a part for each of them in both of their size bands.
SMALL = 24
#: Nodes that have to share more shingles than this outside a centre's set meet in about so many.
#: They do without the ``SPARED`` most frequent of these: a similar pair has no more in common once in ten million times.
MEET_IN, SPARED = 22, 2
#: Ids that are sent to every task to pick rows before these are shuffled; 1,000,000 take some 20 MB.
SENT_IDS = 1_000_000


def _only(rows: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """The ``rows`` whose ``name`` is among ``ids``, picked before any shuffle unless there are too many ids to send."""
    return rows.join(F.broadcast(ids) if ids.count() <= SENT_IDS else ids, name, "left_semi")


def document_sets(documents: DataFrame, width: int) -> DataFrame:
    """(doc_id, text_hash, n_shingles, first, second, keys, sketch, shingles) per document, nulls for empty sets.

    ``first`` and ``second`` are 128 bits that tell sets apart; ``shingles`` holds 32 bits of
    each hash, in ascending order.
    """

    def build(batches):
        for batch in small_batches(batches, 2048):
            for at, part in text_blocks(batch.column(0).to_pylist()):
                grams, starts = shingle_sets(part, width)
                sets = [grams[a:b] for a, b in zip(starts, starts[1:])]
                some = [s if len(s) else None for s in sets]
                each = lambda f: [None if s is None else f(s) for s in some]
                yield pa.RecordBatch.from_arrays([
                    batch.column(1).slice(at, len(part)), batch.column(2).slice(at, len(part)), pa.array(np.diff(starts)), pa.array(each(lambda s: int(np.bitwise_xor.reduce(s).view(np.int64))), pa.int64()),
                    pa.array(each(lambda s: int(s.sum(dtype=np.uint64).view(np.int64))), pa.int64()), pa.array(each(lambda s: [k.view(np.int64) for k in keys(s)]), pa.list_(pa.list_(pa.int64()))),
                    pa.array(each(sketch), pa.binary()), pa.array(each(lambda s: np.unique((s >> np.uint64(32)).astype("<u4")).tobytes()), pa.binary()),
                ], ["doc_id", "text_hash", "n_shingles", "first", "second", "keys", "sketch", "shingles"])

    return documents.select("text", F.col("doc_id").cast("long"), F.xxhash64("text")).mapInArrow(build, "doc_id long, text_hash long, n_shingles long, first long, second long, keys array<array<long>>, sketch binary, shingles binary")


def _spare(size: Column, parts: Column, similarity: float) -> Column:
    """How many of its most frequent parts in a size band a set of ``size`` shingles can do without.

    A similar set has at least ``similarity`` of these shingles, and differs from this one in
    ``size * (1 - similarity) / similarity`` at most, each of which changes one part.  All
    other parts are shared, and the rarest of them is left to both sets if each spares one
    less than it is bound to share.
    """
    bound = F.when(size <= SMALL, F.ceil(similarity * size)).otherwise(parts - F.floor(size * (1 - similarity) / similarity))
    return F.greatest(F.lit(0), bound - 1)


def _with_both(pairs: DataFrame, sets: DataFrame, *names: str) -> DataFrame:
    """The written ``pairs`` (a, b) with the columns ``names`` of both nodes: those of a, then those of b."""

    def side(name: str) -> DataFrame:
        met = _only(sets, pairs.select(F.col(name).alias("node")).distinct(), "node")
        return met.select(F.col("node").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in names])

    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", *[f"{side}_{c}" for side in "ab" for c in names])


def _around_centres(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Compare pairs of a centre and a node: (centre, node, centre_size, size, common, whole, outside).

    ``outside`` holds the node's shingles that the centre lacks.  If a node similar to this one
    has to share more than ``MEET_IN`` of them, it holds those of the smallest hashes, among
    which both have about ``MEET_IN`` in common, and ``whole`` is false.
    """

    def compare(batches):
        for batch in small_batches(batches, 1024):
            rows = []
            for p, q in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                centre, own = np.frombuffer(p, "<u4"), np.frombuffer(q, "<u4")
                held = centre[np.minimum(np.searchsorted(centre, own), len(centre) - 1)] == own
                common, outside = int(held.sum()), own[~held]
                needed = similarity * len(own) - common
                if needed > MEET_IN:
                    outside = outside[outside < MEET_IN / needed * 2**32]
                rows.append((len(centre), len(own), common, needed <= MEET_IN, outside.view("<i4")))
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *(pa.array(c, t) for c, t in zip(columns, types))], ["centre", "node", "centre_size", "size", "common", "whole", "outside"])

    return _with_both(pairs, sets, "shingles").mapInArrow(compare, "centre long, node long, centre_size long, size long, common long, whole boolean, outside array<int>")


def _similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The written ``pairs`` (a, b) of nodes whose sets are similar.

    Sketches rule out most of the others, so that few pairs need the sets, which are much larger.
    """

    def may_be(batches):
        for batch in small_batches(batches, 1024):
            size = np.add(*(batch.column(i).to_numpy() for i in (2, 4)))
            x, y = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint64).reshape(len(size), -1) for i in (3, 5))
            differ = np.bitwise_count(x ^ y).sum(1, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(size - differ >= similarity * (size + differ)))

    def are(batches):
        for batch in small_batches(batches, 1024):
            keep = []
            for p, q in zip(*(c.to_pylist() for c in batch.columns[2:])):
                both = len(np.intersect1d(np.frombuffer(p, "<u4"), np.frombuffer(q, "<u4"), assume_unique=True))
                keep.append(both >= similarity * ((len(p) + len(q)) // 4 - both))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    close = written(_with_both(pairs, sets, "n_shingles", "sketch").mapInArrow(may_be, "a long, b long"), "close")
    return _with_both(close, sets, "shingles").mapInArrow(are, "a long, b long")


def _pairs_left(around: DataFrame, found: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of nodes around a centre that may be similar, though no links join them yet."""
    share = similarity / (1 + similarity)
    around = around.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = around.groupBy("centre").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("size").alias("least_size")).where("low < high")
    placed = written(around.join(mixed.select("centre", "least_size"), "centre"), "around")
    apart = (F.col("x.centre") == F.col("y.centre")) & (F.col("x.component") != F.col("y.component"))
    apart &= F.least("x.size", "y.size") >= similarity * F.greatest("x.size", "y.size")
    # What two sets have in common beyond this has to lie outside the centre's set.
    needed = share * (F.col("x.size") + F.col("y.size")) - F.least("x.common", "y.common")
    columns = [F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")]

    # A node that has to share several shingles can spare its most frequent ones but for one.  It
    # spares half of ``MEET_IN`` at most, so that it still meets nodes that hold a part of theirs.
    partner = F.greatest("least_size", similarity * F.col("size"))
    spare = F.when(F.col("whole"), F.greatest(F.lit(0), F.least(F.lit(MEET_IN // 2), F.ceil(share * (F.col("size") + partner) - F.col("common") - 1e-6) - 1))).otherwise(SPARED)
    met = placed.select("centre", "node", "component", "size", "common", "whole", spare.alias("spare"), F.explode("outside").alias("shingle"))
    met = met.join(met.groupBy("centre", "shingle").agg(F.count("*").alias("nodes")).where("nodes > 1"), ["centre", "shingle"])
    own = Window.partitionBy("centre", "node")
    met = met.withColumns({"held": F.count("*").over(own), "nth": F.row_number().over(own.orderBy(F.desc("nodes"), "shingle"))})
    met = written(met.where("nth > spare").drop("nth", "nodes"), "met")
    # Two nodes can't share more than either holds.
    enough = ~F.col("x.whole") | ~F.col("y.whole") | (F.least("x.held", "y.held") >= needed)
    met = met.alias("x").join(met.alias("y"), apart & enough & (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.node") < F.col("y.node")))
    met = met.select("x.centre", *columns, (needed - F.col("x.spare") - F.col("y.spare")).alias("needed"), (F.col("x.whole") & F.col("y.whole")).alias("whole"))
    met = met.groupBy("centre", "a", "b", "needed", "whole").agg(F.count("*").alias("n")).where("n >= needed or not whole").select("a", "b")

    # Only a node just short of similar to the centre can do without, with one smaller than the centre.
    short = placed.where((F.col("common") < share * (F.col("size") + F.col("centre_size"))) & (F.col("common") >= share * (F.col("size") + F.col("least_size"))))
    within = short.alias("x").join(placed.where("size < centre_size").alias("y"), apart & (needed <= 0)).select(*columns)
    return met.union(within).distinct()


def link_documents(documents: DataFrame, similarity: float = 0.75, width: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id, component, text_hash) for every document of (doc_id, text).

    Documents link when the Jaccard similarity of their sets is at least ``similarity``, which
    is 0.75 or more; the component is the smallest id that links reach.  One without words
    links with nothing and is its own component.  Words are compared with A to Z in lower case.
    Rows that share an id are documents of their own, which ``component`` (null without words)
    and ``text_hash`` tell apart; a null id is only given to a component that has no other.
    """
    least = similarity - 1e-9
    sets = written(document_sets(documents, width).withColumn("row", F.monotonically_increasing_id()), "sets")
    nodes = written(sets.where("n_shingles > 0").groupBy("first", "second", "n_shingles").agg(F.min("row").alias("node"), F.min("doc_id").alias("doc_id")), "nodes")
    own = _only(sets, nodes.select(F.col("node").alias("row")), "row").withColumnRenamed("row", "node")

    meets = own.select("node", "n_shingles", F.posexplode("keys").alias("band", "keys"))
    meets = meets.select("node", "band", _spare(F.col("n_shingles"), F.size("keys"), least).alias("spare"), F.explode("keys").alias("key"))
    shared = meets.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    meets = written(meets.join(shared, "key"), "meets")
    common = Window.partitionBy("node", "band").orderBy(F.desc("n"), "key")
    meets = meets.withColumns({"others": F.avg("n").over(Window.partitionBy("node")), "nth": F.row_number().over(common)}).where("nth > spare").select("node", "key", "others")
    centres = meets.groupBy("key").agg(F.max(F.struct("others", "node")).alias("centre"), F.count("*").alias("n")).where("n > 1").select("key", "centre.node")
    pairs = meets.select("key", F.col("node").alias("b")).join(centres.withColumnRenamed("node", "a"), "key").where("a != b").select("a", "b").distinct()

    around = written(_around_centres(written(pairs, "pairs"), own, least), "compared")
    links = around.where(F.col("common") >= least * (F.col("size") + F.col("centre_size") - F.col("common"))).select(F.col("centre").alias("a"), F.col("node").alias("b"))
    found = components(links)
    more = written(_similar(written(_pairs_left(around, found, least), "pairs-left"), own, least), "links")
    if not more.isEmpty():
        found = components(links.union(more))

    named = nodes.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    classes = named.join(names, "component").select("first", "second", "n_shingles", "component_id", "component")
    some = sets.where("n_shingles > 0").select("doc_id", "text_hash", "first", "second", "n_shingles").join(classes, ["first", "second", "n_shingles"])
    columns = ["doc_id", "n_shingles", "component_id", "component", "text_hash"]
    return some.select(*columns).union(sets.where("n_shingles = 0").withColumns({"component_id": F.col("doc_id"), "component": F.lit(None).cast("long")}).select(*columns))


def one_of_each(documents: DataFrame, similarity: float = 0.75) -> DataFrame:
    """The rows of ``documents`` without near copies: of each component, the one of the smallest id stays.

    Documents without words all stay.
    """
    linked = link_documents(documents, similarity)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash")).alias("stays")
    stay = linked.where("component is not null").groupBy("component").agg(first).select("stays.doc_id", "stays.text_hash", F.lit(1).alias("n"))
    stay = stay.union(linked.where("component is null").select("doc_id", "text_hash", F.lit(1)))
    stay = stay.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(F.sum("n").alias("_stay"))
    found = documents.join(stay, F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")))
    equal = Window.partitionBy("_id", "_hash").orderBy(F.lit(1))
    return found.withColumn("_nth", F.row_number().over(equal)).where("_nth <= _stay").select(*[F.col(f"`{c}`") for c in documents.columns])


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document of ``documents`` with the size of its set and the component it is in."""
    return link_documents(read(spark, root, "documents")).select("doc_id", "n_shingles", "component_id")
