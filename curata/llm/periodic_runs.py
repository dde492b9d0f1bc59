"""Stretches of a text that repeat the same words over and over, and texts without them.

A run is a stretch of words with a smallest period that no neighbouring word extends.  To find
runs, the factors of one, two, four and more words that begin at each place get a name, from
the names of their halves.  Where a factor occurs again after at most its own length, and again
after the same distance, its occurrences form an arithmetic progression that proposes a period.
Places in a row that propose the same one make up the run.  A factor can only recur if both its
halves do, so few places are left to look at for the longer factors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.llm.tokens import small_batches
from curata.llm.words import Texts, mixed, text_blocks

RUNS = "array<struct<start:long,length:long,period:long>>"


def find_runs(texts: list[str | None], min_words: int = 6, min_repeats: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, length, period) of all runs, in order of text, start and period.

    A run has at least ``min_words`` words and ``min_repeats`` periods, which have to be three or
    more.  A period is found by the factors of at least its own, and less than twice its length.
    Such a factor can't come back sooner within the run, or the period wouldn't be the smallest.
    """
    t = Texts(texts)
    n = len(t.starts)
    found = [np.zeros((4, 0), np.int64)]
    at = np.arange(n)
    name = t.hashes()
    width = 1
    step = np.zeros(n + 1, np.int64)  # distance to the next occurrence of the factor that begins here
    names = np.zeros(n + 1, np.uint64)
    while len(at):
        keys = mixed(name ^ mixed(t.of[at].astype(np.uint64) + np.uint64(1)))
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        step[:] = 0
        step[at[order[:-1][same]]] = np.diff(at[order])[same]
        near = at[(step[at] > width // 2) & (step[at] <= width)]
        near = near[step[near + step[near]] == step[near]]
        if len(near):
            first = np.flatnonzero(np.concatenate([[True], (np.diff(near) > 1) | (np.diff(step[near]) != 0)]))
            last = near[np.concatenate([first[1:], [len(near)]]) - 1]
            start, period = near[first], step[near[first]]
            length = last - start + 2 * period + width
            long = length >= np.maximum(min_words, min_repeats * period)
            of = t.of[start[long]]
            found.append(np.stack([of, start[long] - t.first[of], length[long], period[long]]))
        again = np.zeros(n + 1, bool)
        again[at[order[:-1][same]]] = True
        again[at[order[1:][same]]] = True
        names[at] = name
        at = at[again[at]]
        at = at[at + width < n]
        at = at[again[at + width] & (t.of[at] == t.of[at + width])]
        name = mixed(names[at]) + names[at + width]
        width *= 2
    runs = np.concatenate(found, 1)
    return tuple(runs[:, np.lexsort((runs[3], runs[1], runs[0]))])


def collapse_runs(documents: DataFrame, min_words: int = 6, min_repeats: int = 4) -> DataFrame:
    """Add ``runs`` to every document, and ``collapsed``: its words without the repeats.

    ``runs`` lists start (a word's number, from 0), length and period in words, by start and then
    period.  Of each run only the first period stays; a word goes if it repeats in any run.  The
    words left are joined by one space.  A null text has no runs and is collapsed to an empty one.
    Columns of ``documents`` with the name of an added one are replaced.
    """
    others = [c for c in documents.columns if c not in ("runs", "collapsed")]
    source = documents.select("text", F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"))
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapse(batches):
        for batch in small_batches(batches, 1024):
            for first, part in text_blocks(batch.column(0).to_pylist()):
                text, *columns = find_runs(part, min_words, min_repeats)
                ends = np.searchsorted(text, np.arange(len(part) + 1))
                collapsed = []
                for i, t in enumerate(part):
                    words = (t or "").encode().split()  # bytes part at the six ASCII white-space characters only
                    if ends[i] < ends[i + 1]:
                        change = np.zeros(len(words) + 1, int)
                        start, length, period = (c[ends[i] : ends[i + 1]] for c in columns)
                        np.add.at(change, start + period, 1)
                        np.add.at(change, start + length, -1)
                        words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                    collapsed.append(b" ".join(words).decode())
                runs = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(run)))
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, len(part)), runs, pa.array(collapsed, pa.string())], ["row", "runs", "collapsed"])

    kind = source.schema["row"].dataType.simpleString()
    done = source.mapInArrow(collapse, f"row {kind}, runs {RUNS}, collapsed string")
    return done.select(*[F.col(f"row.`{c}`") for c in others], "runs", "collapsed")


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document: its number of runs, the longest one, and checksums of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the shorter period.
    """
    done = collapse_runs(documents.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    done = done.withColumn("longest", longest)
    start, length, period = -F.col("longest.start"), F.col("longest.length"), -F.col("longest.period")
    return done.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
