"""Cleaning documents line by line, and rejecting those that lose too much.

A line fails if it is a list of links or of symbols, if it shouts, if it is standard wording
about licences, cookies and the like, or if it repeats an earlier line of the document.
Failed lines go.  A document whose failed lines held too large a share of its words is
rejected, and so is one that is too short or repeats itself too much.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm.shared import read
from curata.llm.tokens import small_batches
from curata.llm.words import Texts, mixed, span_hashes, text_blocks, windows

SYMBOLS = b"#*$%&|<>"

#: Wording that says nothing about a document's subject, in lower case.
STANDARD_WORDING = (
    "all rights reserved",
    "apache license",
    "mit license",
    "gnu general public license",
    "creative commons",
    "terms of use",
    "terms of service",
    "privacy policy",
    "use cookies",
    "enable javascript",
    "permission is hereby granted",
    "subscribe to our newsletter",
    "spdx-license-identifier",
)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "kept_words")

_wording = re.compile("|".join(map(re.escape, STANDARD_WORDING)).encode(), re.IGNORECASE)
_symbol = np.isin(np.arange(256), list(SYMBOLS))
_upper, _lower_case = (np.isin(np.arange(256), list(s)) for s in (range(65, 91), range(97, 123)))
_closing = np.isin(np.arange(256), list(b".,:;!?\"')]}|") + [0xA6, 0x9D, 0xBB, 0x82])


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does it occur twice or more; did it occur before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice, later


def check_lines(texts: list[str | None], max_symbols: float = 0.34, max_upper: float = 0.6, nav_words: int = 3) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Counts per text, and for every line whether it stays and to which text it belongs."""
    t = Texts(texts)
    n = len(texts)
    own = mixed(np.arange(1, n + 1, dtype=np.uint64))  # tells equal lines of different texts apart
    counts = {"n_words": t.count, "word_chars": t.per_text(~t.white & ((t.data & 0xC0) != 0x80)), "n_symbols": t.per_text(_symbol[t.data])}

    ends = np.flatnonzero(t.data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    text = np.searchsorted(t.text_starts, starts, "right") - 1
    first = np.searchsorted(t.starts, np.concatenate([starts, [len(t.data)]]))
    words = np.diff(first)
    keys = np.where(words > 0, span_hashes(t.data, starts, ends) ^ own[text], mixed(np.arange(len(starts), dtype=np.uint64)))
    again = _repeated(keys)[1] & (words > 0)
    counts["n_dup_lines"] = np.bincount(text[again], minlength=n)

    grams = windows(t.hashes(), 3)
    inside = t.of[: len(grams)] == t.of[2:] if len(grams) else np.zeros(0, bool)
    at = np.flatnonzero(inside)
    twice = at[_repeated(grams[at] ^ own[t.of[at]])[0]]
    repeat = np.zeros(len(t.starts), bool)
    for k in range(3):
        repeat[twice + k] = True
    counts["n_repeat_words"] = np.bincount(t.of[repeat], minlength=n)

    def per_line(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks[t.data])])[np.concatenate([starts, [len(t.data)]])])

    upper, lower = per_line(_upper), per_line(_lower_case)
    last = np.zeros(len(starts), np.uint8)
    last[words > 0] = t.data[t.ends[first[1:][words > 0] - 1] - 1]
    wording = np.zeros(len(starts), bool)
    raw = t.data.tobytes()
    wording[[np.searchsorted(ends, m.start()) for m in _wording.finditer(raw)]] = True
    fails = again | wording | (per_line(_symbol) > max_symbols * words)
    fails |= (upper > max_upper * (upper + lower)) & (upper >= 10)
    fails |= (words <= nav_words) & ~_closing[last]
    stays = ~fails | (words == 0)
    counts["kept_words"] = np.bincount(text, weights=words * stays, minlength=n).astype(np.int64)
    return counts, stays, text


def clean_lines(documents: DataFrame, min_words: int = 50, max_repeat: float = 0.5, max_lost: float = 0.3, with_text: bool = True) -> DataFrame:
    """Add the counts in ``COUNTS``, ``base_failed`` and ``kept`` to every document, with cleaned texts.

    A null text has no words, stays null and is rejected.  ``base_failed`` means fewer than
    ``min_words`` words, or more than ``max_repeat`` of them in repeated three-word windows;
    other documents are kept unless failed lines held more than ``max_lost`` of their words.
    Columns of ``documents`` that share a name with an added one are replaced.
    """
    added = {*COUNTS, "base_failed", "kept"}
    columns = [c for c in documents.columns if c not in added and (with_text or c != "text")]
    rows = documents.select("text", F.struct(*[F.col(f"`{c}`") for c in columns if c != "text"] or [F.lit(1).alias("none")]).alias("row"))

    def check(batches):
        for batch in small_batches(batches, 2048):
            texts = batch.column(0).to_pylist()
            for first, part in text_blocks(texts):
                counts, stays, of = check_lines(part)
                out = list(part)
                if with_text:
                    begin = np.searchsorted(of, np.arange(len(part) + 1))
                    for i in np.unique(of[~stays]):
                        out[i] = "\n".join(x for x, ok in zip(part[i].split("\n"), stays[begin[i] : begin[i + 1]]) if ok)
                yield pa.RecordBatch.from_arrays([pa.array(out if with_text else [None] * len(part), pa.string()), batch.column(1).slice(first, len(part)), *(pa.array(counts[c], pa.int64()) for c in COUNTS)], ["text", "row", *COUNTS])

    kind = documents.select(F.struct(*[F.col(f"`{c}`") for c in columns if c != "text"] or [F.lit(1).alias("none")]).alias("row")).schema["row"].dataType.simpleString()
    done = rows.mapInArrow(check, f"text string, row {kind}, " + ", ".join(f"{c} long" for c in COUNTS))
    done = done.withColumn("base_failed", (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeat * F.col("n_words")))
    kept = ~F.col("base_failed") & (F.col("kept_words") >= (1 - max_lost) * F.col("n_words"))
    return done.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in columns], *COUNTS, "base_failed", kept.alias("kept"))


def line_rule_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document of ``documents``: what the rules counted, and whether it is kept."""
    return clean_lines(read(spark, root, "documents").select("doc_id", "text"), with_text=False).drop("kept_words")
