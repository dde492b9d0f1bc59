"""Fingerprints of documents by MinHash, and the near copies that they find.

A text is the set of its five-word shingles.  Each of many universal hash functions orders all
shingles differently, and the share of functions under which two texts have the same least
shingle comes near the share of shingles they have in common.  A fingerprint holds 16 bits
for each function.

To find near copies, fingerprints are cut into bands of a few functions, and documents that
agree in a whole band are compared by their real shingles.  A band that many documents agree
in is compared turn by turn: first with about one of them, then two, four and so on.  What a
turn links is one group, and the documents of a group aren't compared again, so copies in
thousands cost little and yet no document of a band is left out.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.llm.shared import components, written
from curata.llm.sketches import shingle_sets
from curata.llm.tokens import small_batches
from curata.llm.words import Texts, mixed, text_blocks, windows

#: A pair that shares three quarters of its shingles agrees in one band or more 999 times of 1,000.
BANDS, ROWS = 25, 5

_rng = np.random.default_rng(13)
_FACTORS = _rng.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64)


def signatures(texts: list[str | None], width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """16 bits per hash function for every text, and which texts have a word at all.

    The case of A to Z doesn't count.  A text of fewer words than ``width`` is one shingle.
    """
    t = Texts(texts)
    hashes = t.hashes(lower=True)
    grams = windows(hashes, width)
    inside = t.of[: len(grams)] == t.of[width - 1 :] if len(grams) else np.zeros(0, bool)
    short = np.flatnonzero((t.count > 0) & (t.count < width))
    whole = [windows(hashes[t.first[i] : t.first[i + 1]], int(t.count[i]))[0] + np.uint64(t.count[i]) for i in short]
    shingles = np.concatenate([grams[inside], np.array(whole, np.uint64)])
    long = np.flatnonzero(t.count >= width)
    counts = t.count[long] - width + 1
    starts = np.concatenate([np.cumsum(counts) - counts, counts.sum() + np.arange(len(short))]).astype(np.int64)
    least = np.zeros((len(texts), BANDS * ROWS), np.uint64)
    if len(shingles):
        owners, held = np.concatenate([long, short]), np.empty_like(shingles)
        for i, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
            np.multiply(shingles, factor, out=held)
            held += shift
            least[owners, i] = np.minimum.reduceat(held, starts)
    return mixed(least).astype("<u2"), t.count > 0


def with_fingerprints(rows: DataFrame, texts: dict[str, str], likeness: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Replace the text columns that ``texts`` names by their fingerprints, under the names it gives.

    ``likeness`` adds columns with the likeness of two fingerprints, from 0 to 1.  Fingerprints
    are text.  That of a text without words, a null one included, is empty, and is like no other
    but another empty one.  Texts that follow each other in several columns or rows are read once.
    Other columns stay, unless they have the name of an added one.
    """
    likeness = likeness or {}
    added = [*texts.values(), *likeness]
    others = [c for c in rows.columns if c not in texts and c not in added]
    kept = F.struct(*[F.col(f"`{c}`") for c in others] or [F.lit(1).alias("none")]).alias("row")
    source = rows.select(kept, *[F.col(f"`{c}`").alias(f"t{i}") for i, c in enumerate(texts)])

    def mark(batches):
        for batch in small_batches(batches, 1024):
            columns = [c.to_pylist() for c in batch.columns[1:]]
            place: dict = {}
            index = [np.array([place.setdefault(t, len(place)) for t in column], int) for column in columns]
            distinct = list(place)
            parts = [signatures(part) for _, part in text_blocks(distinct)]
            marks, filled = (np.concatenate(x) for x in zip(*parts))
            printed = [base64.b64encode(m.tobytes()).decode() if f else "" for m, f in zip(marks, filled)]
            named = dict(zip(texts.values(), index))
            out = [pa.array([printed[i] for i in at], pa.string()) for at in index]
            for a, b in likeness.values():
                a, b = named[a], named[b]
                out.append(pa.array(np.where(filled[a] & filled[b], (marks[a] == marks[b]).mean(1), filled[a] == filled[b])))
            yield pa.RecordBatch.from_arrays([batch.column(0), *out], ["row", *added])

    kind = source.schema["row"].dataType.simpleString()
    fields = [f"row {kind}", *(f"`{c}` string" for c in texts.values()), *(f"`{c}` double" for c in likeness)]
    return source.mapInArrow(mark, ", ".join(fields)).select(*[F.col(f"row.`{c}`") for c in others], *[F.col(f"`{c}`") for c in added])


def _sets(batches):
    """(node, shingles): each text's sorted distinct shingles as bytes."""
    for batch in small_batches(batches, 1024):
        texts = batch.column(1).to_pylist()
        for first, part in text_blocks(texts):
            shingles, starts = shingle_sets(part)
            held = [shingles[a:b].tobytes() for a, b in zip(starts, starts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(part)), pa.array(held, pa.binary())], ["node", "shingles"])


def _band_keys(batches):
    """(doc_id, same, bands): a key for equal shingle sets, and one per band."""
    for batch in small_batches(batches, 1024):
        texts = batch.column(1).to_pylist()
        for first, part in text_blocks(texts):
            marks, filled = signatures(part)
            shingles, starts = shingle_sets(part)
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(shingles + np.uint64(1)), dtype=np.uint64)])
            same = mixed(sums[starts[1:]] - sums[starts[:-1]] + np.diff(starts).astype(np.uint64))
            keys = windows_of_bands(marks)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(part)), pa.array(same.view(np.int64), mask=~filled), pa.array(list(keys.view(np.int64)), pa.list_(pa.int64()))], ["doc_id", "same", "bands"]
            )


def windows_of_bands(marks: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    bands = marks.reshape(len(marks), BANDS, ROWS).astype(np.uint64)
    keys = np.arange(BANDS, dtype=np.uint64)[None, :].repeat(len(marks), 0)
    for k in range(ROWS):
        keys = mixed(keys) + bands[:, :, k]
    return mixed(keys)


def _similar(similarity: float):
    def verify(batches):
        for batch in small_batches(batches, 1024):
            links = []
            for a, b, x, y in zip(*(c.to_pylist() for c in batch.columns)):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                if both >= similarity * (len(x) + len(y) - both):
                    links.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([e[i] for e in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    return verify


def near_copies(documents: DataFrame, similarity: float = 0.75) -> DataFrame:
    """(doc_id, component_id) for every row of (doc_id, text): the smallest id reachable by links.

    Two documents link when they share at least ``similarity`` of all shingles of the two.  Texts
    without words, null ones included, link with nothing.  Rows without an id are left out.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    marked = written(documents.mapInArrow(_band_keys, "doc_id long, same long, bands array<long>"), "bands")
    groups = marked.where("same is not null").groupBy("same").agg(F.min(F.struct("doc_id", "bands")).alias("first"))
    keys = groups.select(F.col("first.doc_id").alias("node"), F.explode("first.bands").alias("band"))
    full = keys.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    # A node's turn in a band: one or so in the first, twice as many in each later one.
    chance = F.pmod(F.xxhash64("node", "band"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    members = written(keys.join(full, "band").withColumn("at", chance * F.col("size")).withColumn("turn", F.floor(F.log2(1 + F.col("at")))), "members")
    nodes = members.select("node").distinct()
    sets = written(documents.withColumnRenamed("doc_id", "node").join(nodes, "node", "left_semi").mapInArrow(_sets, "node long, shingles binary"), "shingle-sets")
    placed = nodes.withColumn("component", F.col("node"))
    links = None
    for turn in range((members.agg(F.max("turn")).first()[0] or 0) + 1 if not members.isEmpty() else 0):
        now = members.where(F.col("turn") >= turn).join(placed, "node")
        split = now.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("band")
        now = now.join(split, "band")
        centres = now.where(F.col("turn") == turn).select("band", F.col("node").alias("a"), F.col("at").alias("from"), F.col("component").alias("other"))
        pairs = now.join(centres, "band").where("at > from and component != other").select("a", F.col("node").alias("b")).distinct()
        read = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a").join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
        found = written(read.select("a", "b", "x", "y").mapInArrow(_similar(similarity), "a long, b long"), "similar")
        if found.isEmpty():
            continue
        links = found if links is None else links.union(found)
        linked = components(links)
        placed = written(nodes.join(linked, "node", "left").select("node", F.coalesce("component", "node").alias("component")), "placed")
    first = groups.select("same", F.col("first.doc_id").alias("node")).join(placed, "node", "left")
    home = first.select("same", F.coalesce("component", "node").alias("component_id"))
    return marked.join(home, "same", "left").select("doc_id", F.coalesce("component_id", "doc_id").alias("component_id"))
