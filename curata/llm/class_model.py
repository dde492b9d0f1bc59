"""A class-based n-gram model of a corpus, and the log probability it gives each document.

Every word of the training documents is sorted into a class by exchange.  The most frequent
words, and one group of all others for each ending, are exchanged one by one first.  Then
each other word leaves its group for the class that suits its own neighbours best, which
Spark decides for all words at once from counts by word and class.  A text's probability is
that of its classes one after another, and of each word within its class.  Tasks hold the
classes of frequent words; those of the others, as many as the corpus has, are joined by word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm.classes import best_classes, exchange_classes, moves_log10
from curata.llm.shared import read, written
from curata.llm.tokens import small_batches
from curata.llm.words import Texts, text_blocks

#: Words exchanged one by one, endings whose words start together, and classes.
OWN_TYPES, ENDINGS, CLASSES = 511, 256, 48
END = OWN_TYPES + ENDINGS
#: Words whose classes and counts every task holds.
KNOWN_TO_ALL = 400_000


def held_out() -> Column:
    """Every seventh document by the checksum of its id is kept out of training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % 7 == 2


def endings(t: Texts) -> np.ndarray:
    """A number below ``ENDINGS`` from the last three bytes of each word, case ignored."""
    total = np.zeros(len(t.ends), np.int64)
    for k in range(1, 4):
        at = t.ends - k
        total = total * 37 + np.where(at >= t.starts, t.data[np.maximum(at, 0)] | np.uint8(32), 0)
    return total * 2654435761 % 4294967291 % ENDINGS


def _texts(batches):
    for batch in small_batches(batches, 2048):
        for first, part in text_blocks(batch.column(0).to_pylist()):
            yield batch.slice(first, len(part)), Texts(part)


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    unique, at = np.unique(np.concatenate(keys), return_inverse=True)
    return unique, np.bincount(at, weights=np.concatenate(counts), minlength=len(unique)).astype(np.int64)


def count_words(documents: DataFrame) -> DataFrame:
    """(word, n): how often each word, given by its number, is in the texts."""

    def count(batches):
        keys, counts, held = [], [], 0
        for _, t in _texts(batches):
            for out, x in zip((keys, counts), np.unique(_words(t), return_counts=True)):
                out.append(x)
            held += len(keys[-1])
            if held > 2_000_000:
                keys, counts = ([x] for x in _summed(keys, counts))
                if len(keys[0]) > 1_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(keys[0]), pa.array(counts[0])], ["word", "n"])
                    keys, counts = [], []
                held = sum(map(len, keys))
        if keys:
            word, n = _summed(keys, counts)
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(n)], ["word", "n"])

    return documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _words(t: Texts) -> np.ndarray:
    """A number for each word, case ignored: 56 bits of its hash, then its ending."""
    return ((t.hashes(lower=True) & ~np.uint64(ENDINGS - 1)) | endings(t).astype(np.uint64)).view(np.int64)


def _lookup(table: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word is in the sorted table, and whether it is there."""
    at = np.minimum(np.searchsorted(table, words), max(0, len(table) - 1))
    return at, table[at] == words if len(table) else np.zeros(len(words), bool)


def _types(t: Texts, words: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The types of all texts one after another, each text with its end."""
    at, is_own = _lookup(own, words)
    return np.insert(np.where(is_own, at, OWN_TYPES + (words & (ENDINGS - 1))), t.first[1:], END)


def count_pairs(documents: DataFrame, own: np.ndarray) -> np.ndarray:
    """How often each type comes before each other one; a text begins after an end."""
    size = END + 1

    def count(batches):
        grid = np.zeros(size * size, np.int64)
        for _, t in _texts(batches):
            types = _types(t, _words(t), own)
            grid += np.bincount(np.append(END, types[:-1]) * size + types, minlength=size * size)
        at = np.flatnonzero(grid)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(grid[at])], ["pair", "n"])

    cells = documents.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    grid = np.zeros(size * size)
    grid[cells["pair"].to_numpy()] = cells["n"].to_numpy()
    return grid.reshape(size, size)


def class_words(documents: DataFrame, own: np.ndarray, classes: np.ndarray, grid: np.ndarray) -> DataFrame:
    """(word, n, class) of every word outside ``own``: the class that suits its neighbours best.

    ``classes`` has the class of each type and ``grid`` how often one class follows another.
    All words move at once, so the result doesn't depend on how the texts are dealt.
    """
    size = len(grid)

    def counted(words, before, after):
        """How often each class is after each word, and before it with ``size`` added to its number."""
        words, at = np.unique(np.concatenate(words), return_inverse=True)
        cells, n = np.unique(np.append(at * 2 * size + np.concatenate(after), at * 2 * size + size + np.concatenate(before)), return_counts=True)
        whole = pa.RecordBatch.from_arrays([pa.array(words[cells // (2 * size)]), pa.array((cells % (2 * size)).astype(np.int32)), pa.array(n)], ["word", "beside", "n"])
        yield from (whole.slice(k, 1 << 17) for k in range(0, len(cells), 1 << 17))

    def neighbours(batches):
        held, n = ([], [], []), 0
        for _, t in _texts(batches):
            words = _words(t)
            types = _types(t, words, own)
            kinds = classes[types]
            at = np.flatnonzero((types >= OWN_TYPES) & (types < END))
            for out, x in zip(held, (np.insert(words, t.first[1:], 0)[at], np.append(classes[END], kinds)[at], kinds[at + 1])):
                out.append(x)
            n += len(at)
            if n > 2_000_000:
                yield from counted(*held)
                held, n = ([], [], []), 0
        if n:
            yield from counted(*held)

    def choose(batches):
        for batch in (b.slice(k, 2048) for b in batches for k in range(0, b.num_rows, 2048)):
            words, lists = batch.column(0).to_numpy(), batch.column(1)
            cells, of = lists.flatten().to_numpy(), np.repeat(np.arange(len(words)), lists.value_lengths().to_numpy())
            near = np.bincount(of * 2 * size + cells % (2 * size), cells // (2 * size), len(words) * 2 * size).reshape(-1, 2 * size)
            best = best_classes(grid, near[:, :size], near[:, size:], classes[OWN_TYPES + (words & (ENDINGS - 1))])
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(near[:, :size].sum(1).astype(np.int64)), pa.array(best.astype(np.int32))], ["word", "n", "class"])

    seen = documents.select("text").mapInArrow(neighbours, "word long, beside int, n long").groupBy("word", "beside").agg(F.sum("n").alias("n"))
    # A word has at most one row for each class on either side.
    return seen.groupBy("word").agg(F.collect_list(F.col("n") * 2 * size + F.col("beside")).alias("beside")).mapInArrow(choose, "word long, n long, class int")


def class_sequences(documents: DataFrame, known: tuple[np.ndarray, ...], rest: DataFrame, classes: np.ndarray) -> DataFrame:
    """(doc_id, learns, kinds, known, logs): the class of each word and of the end, a byte each.

    ``known`` has the sorted words that every task holds, their classes and counts; the other
    words of a text are looked up in ``rest``, and those that training never had keep the
    class of their ending.  ``known`` counts the words that training had, and ``logs`` sums
    log10(n + 1) over them.
    """
    model = documents.sparkSession.sparkContext.broadcast((*known, classes))

    def label(batches):
        words, of, n, classes = model.value
        logs = np.log10(n + 1.0)
        for batch, t in _texts(batches):
            found = _words(t)
            at, is_known = _lookup(words, found)
            kinds = classes[OWN_TYPES + (found & (ENDINGS - 1))]
            kinds[is_known] = of[at[is_known]]
            kinds = np.insert(kinds, t.first[1:], classes[END]).astype(np.uint8)
            stops = np.append(0, t.first[1:] + np.arange(1, len(t.count) + 1)).astype(np.int32)
            binary = pa.Array.from_buffers(pa.binary(), len(t.count), [None, pa.py_buffer(stops), pa.py_buffer(kinds)])
            by = lambda values: np.bincount(t.of, weights=values, minlength=len(t.count))
            missing = np.flatnonzero(~is_known)
            left = pa.array(np.append(0, np.cumsum(np.bincount(t.of[missing], minlength=len(t.count)))).astype(np.int32))
            places = (missing - t.first[t.of[missing]]).astype(np.int32)
            sums = by(is_known).astype(np.int64), by(np.where(is_known, logs[at] if len(logs) else 0.0, 0.0))
            lists = [pa.ListArray.from_arrays(left, pa.array(x)) for x in (found[missing], places)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], binary, *map(pa.array, sums), *lists], ["doc_id", "learns", "kinds", "known", "logs", "left", "places"])

    def fill(batches):
        for batch in batches:
            kinds = []
            for row, more in zip(batch.column(2).to_pylist(), batch.column(5)):
                if more.is_valid:
                    row = np.frombuffer(row, np.uint8).copy()
                    place = more.values.to_numpy()
                    row[place >> 8] = place & 255
                    row = row.tobytes()
                kinds.append(row)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(kinds, pa.binary()), *batch.columns[3:5]], ["doc_id", "learns", "kinds", "known", "logs"])

    schema = "doc_id long, learns boolean, kinds binary, known long, logs double"
    parts = documents.select("text", "doc_id", "learns").mapInArrow(label, schema + ", left array<long>, places array<int>")
    parts = written(parts.withColumn("row", F.monotonically_increasing_id()), "labelled")
    each = parts.select("row", F.explode(F.arrays_zip("left", "places")).alias("e")).select("row", F.col("e.left").alias("word"), F.col("e.places").cast("long").alias("place"))
    found = each.join(rest, "word").groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_logs"), F.collect_list(F.col("place") * 256 + F.col("class")).alias("filled"))
    whole = parts.join(found, "row", "left").na.fill(0, ["more", "more_logs"])
    whole = whole.select("doc_id", "learns", "kinds", (F.col("known") + F.col("more")).alias("known"), (F.col("logs") + F.col("more_logs")).alias("logs"), "filled")
    return written(whole.mapInArrow(fill, schema), "classes")


def _steps(batch: pa.RecordBatch, end: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every step from one class to the next in a batch of sequences, the classes, and where each text starts."""
    kinds = np.frombuffer(b"".join(batch.column("kinds").to_pylist()), np.uint8).astype(np.int64)
    sizes = np.array([len(k) for k in batch.column("kinds").to_pylist()], np.int64)
    return np.append(end, kinds[:-1]) * size + kinds, kinds, np.cumsum(sizes) - sizes


def count_steps(sequences: DataFrame, end: int, size: int) -> np.ndarray:
    """How often each class follows each other one."""

    def count(batches):
        grid = np.zeros(size * size, np.int64)
        for batch in small_batches(batches, 1024):
            if batch.num_rows:
                grid += np.bincount(_steps(batch, end, size)[0], minlength=size * size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(grid)], ["step", "n"])

    grid = np.zeros(size * size)
    for r in sequences.select("kinds").mapInArrow(count, "step long, n long").groupBy("step").agg(F.sum("n").alias("n")).collect():
        grid[r.step] = r.n
    return grid.reshape(size, size)


def score_documents(documents: DataFrame, learns: Column, known_to_all: int = KNOWN_TO_ALL) -> DataFrame:
    """Score every document (doc_id, text) by a model of those where ``learns`` is true.

    Adds ``n_tokens`` (words and one end), ``n_known`` (those that training has),
    ``train_tokens``, ``base_score`` (by word counts alone, one added to each) and ``score``
    (by the class model), both as log10 probabilities; perplexity is
    10 ** (-score / n_tokens).  A null text is an empty one and has only its end.
    """
    documents = documents.select("text", F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(learns, F.lit(False)).alias("learns"))
    training = documents.where("learns")
    counts = written(count_words(training), "words")
    ends = training.count()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).first()
    tokens, distinct = total.n + ends, total.words + (ends > 0)
    top = counts.orderBy(F.desc("n"), "word").limit(OWN_TYPES).toArrow().sort_by("word")
    own, own_n = (top[c].to_numpy() for c in ("word", "n"))

    pairs = count_pairs(training, own)
    classes = exchange_classes(pairs, CLASSES)
    member = np.eye(CLASSES)[classes]
    rest = written(class_words(training, own, classes, member.T @ pairs @ member), "word-classes")
    often = rest.orderBy(F.desc("n"), "word").limit(known_to_all).toArrow()
    known = [np.append(a, often[c].to_numpy()) for a, c in ((own, "word"), (classes[: len(own)], "class"), (own_n, "n"))]
    order = np.argsort(known[0])
    sequences = class_sequences(documents, tuple(x[order] for x in known), rest, classes)

    # One is added to the count of each word; each ending has one more, for words that training never had.
    room = np.bincount(classes[: len(own)], own_n + 1.0, CLASSES) + np.bincount(classes[OWN_TYPES:END], minlength=CLASSES)
    room[classes[END]] += ends + 1
    for r in rest.groupBy("class").agg((F.sum("n") + F.count("*")).alias("room")).collect():
        room[r["class"]] += r.room
    end = int(classes[END])
    steps = moves_log10(count_steps(sequences.where("learns"), end, CLASSES)) - np.log10(np.maximum(room, 1))
    base_room, end_log = float(np.log10(tokens + distinct + 1)), float(np.log10(ends + 1))

    def score(batches):
        for batch in small_batches(batches, 1024):
            if batch.num_rows:
                taken, kinds, starts = _steps(batch, end, CLASSES)
                sizes = np.diff(np.append(starts, len(kinds)))
                logs, known = batch.column("logs").to_numpy() + end_log, batch.column("known").to_numpy() + int(ends > 0)
                columns = sizes, known, np.full(len(sizes), tokens), logs - sizes * base_room, logs + np.add.reduceat(steps.ravel()[taken], starts)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return sequences.mapInArrow(score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document of ``documents``: its log probability, and whether training left it out."""
    documents = read(spark, root, "documents").select("doc_id", "text")
    scored = score_documents(documents, ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
