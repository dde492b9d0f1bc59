"""Fingerprints, shared beginnings and repeated words, against plain Python versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from curata.llm import minhash, periodic_runs, prefix_trie

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def words(rng, n, letters="abcdefgh"):
    return ["".join(rng.choices(letters, k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def copies():
    """Made-up texts: groups of near copies of several sizes, one shared passage, and odd ones."""
    rng, texts = random.Random(3), [None, "", " \n", "one", "One", "a b c", "größte 漢字 🙂 x y z"]
    for group in (2, 5, 300):
        base = words(rng, 120)
        for _ in range(group):
            changed = list(base)
            for i in rng.sample(range(120), rng.choice([0, 1, 2, 4, 7])):
                changed[i] = words(rng, 1)[0]
            texts.append(" ".join(changed))
    passage = words(rng, 80)
    texts += [" ".join(passage + words(rng, rng.choice([10, 30, 60]))) for _ in range(120)]
    texts += [" ".join(words(rng, rng.randint(1, 90))) for _ in range(60)]
    return texts


def test_likeness_comes_near_the_share_of_common_shingles(spark, copies):
    rows = [(i, t, copies[i - 1], "clash") for i, t in enumerate(copies)]
    table = spark.createDataFrame(rows, "doc_id long, text string, other string, mark string").repartition(3)
    done = minhash.with_fingerprints(table, {"text": "mark", "other": "other_mark"}, {"near": ("mark", "other_mark")})
    assert done.columns == ["doc_id", "mark", "other_mark", "near"]
    marks = {}
    for r in done.collect():
        a, b = shingles(copies[r.doc_id]), shingles(copies[r.doc_id - 1])
        assert abs(r.near - (len(a & b) / len(a | b) if a | b else 1)) < 0.2
        marks.setdefault(frozenset(a), set()).add(r.mark)
    assert all(len(m) == 1 for m in marks.values()) and len(set().union(*marks.values())) == len(marks)


def test_near_copies_reach_each_other(spark, copies):
    table = spark.createDataFrame([*enumerate(copies), (None, "one")], "doc_id long, text string").repartition(3)
    got = dict(minhash.near_copies(table).collect())
    sets = [shingles(t) for t in copies]
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and root[i] != root[j] and len(a & sets[j]) >= 0.75 * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert got == dict(enumerate(root))


def runs_of(text, min_words=6, repeats=4):
    """All runs, by looking at every start and period."""
    w, found = WORD.findall(text or ""), []
    for q in range(1, len(w) // repeats + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            length = j - i + q
            if j > i and length >= max(min_words, repeats * q):
                part = w[i : i + length]
                if not any(part[p:] == part[:-p] for p in range(1, q)):
                    found.append((i, length, q))
            i = max(j, i + 1) if j > i else i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_those_found_one_by_one(spark):
    rng, texts = random.Random(6), [None, "", "\x1f a\x1fa", "a " * 5, "a " * 6, "A a " * 9]
    for _ in range(400):
        parts = []
        for _ in range(rng.randint(1, 4)):
            unit = words(rng, rng.randint(1, 12), rng.choice(["a", "ab", "abcdefgh"]))
            parts += (unit * rng.randint(1, 9))[: rng.randint(1, 80)]
        texts.append("\n ".join(parts))
    texts.append(" ".join(words(rng, 700) * 5))
    rows = periodic_runs.collapse_runs(spark.createDataFrame(list(enumerate(texts)), "runs long, text string").withColumn("doc_id", F.col("runs")).repartition(3)).collect()
    assert len(rows) == len(texts) and rows[0].__fields__ == ["text", "doc_id", "runs", "collapsed"]
    for r in rows:
        want, w = runs_of(texts[r.doc_id]), WORD.findall(texts[r.doc_id] or "")
        assert [tuple(x) for x in r.runs] == want
        again = {i for start, length, q in want for i in range(start + q, start + length)}
        assert r.collapsed == " ".join(x for i, x in enumerate(w) if i not in again)


def test_run_digests_name_the_longest_run(spark):
    row = periodic_runs.run_digests(spark.createDataFrame([(1, "x " + "a b " * 5 + "c " * 10)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 1, 10, 2, 5000)
    assert row.runs_sha256 == hashlib.sha256(b"1,10,2\n11,10,1\n").hexdigest() and row.collapsed_sha256 == hashlib.sha256(b"x a b c").hexdigest()


def trie_of(conversations):
    """Every beginning with its members, from a dict of turns by conversation."""
    members = defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
    kids = defaultdict(list)
    for node in members:
        if node:
            kids[node[:-1]].append(node)

    def below(node):
        leaves, saved = 0 if kids[node] else 1, (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        for kid in kids[node]:
            more = below(kid)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    rows = []
    for node, who in members.items():
        ends = ",".join(str(c) for c in sorted(who) if len(conversations[c]) == len(node))
        leaves, saved = below(node)
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(who), len(node), parent, len(who), len(kids[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("pieces", [2, 8192])
def test_trie_of_conversations(spark, monkeypatch, pieces):
    """The turns are made up; many conversations are equal, some have none, and numbers and texts are missing."""
    monkeypatch.setattr(prefix_trie, "IDS_PER_PIECE", pieces)
    rng, rows = random.Random(2), [(None, 1, "user", "of no conversation")]
    for c in range(-2, 200):
        for turn in range(rng.choice([0, 1, 2, 3, 3, 5])):
            rows.append((c, rng.choice([None, turn, turn, turn]), rng.choice(["user", None]), rng.choice(["é", "bb", None, "bb"])))
    conversations = {c: [] for c in range(-2, 200)}
    for c, _, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        conversations[c].append((role or "", text or ""))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    ids = spark.range(-2, 200).select(F.col("id").alias("conv_id"))
    assert sorted(map(tuple, prefix_trie.prefix_trie(table, ids).collect()), key=str) == trie_of(conversations)
    assert sorted(map(tuple, prefix_trie.prefix_trie(table).collect()), key=str) == trie_of({c: t for c, t in conversations.items() if t})


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert minhash.near_copies(none).isEmpty() and minhash.with_fingerprints(none, {"text": "mark"}).isEmpty() and periodic_runs.run_digests(none).isEmpty()
    assert prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).isEmpty()


def test_bands_of_equal_signatures_are_equal():
    marks = np.arange(250, dtype="<u2").reshape(2, 125)
    keys = minhash.windows_of_bands(np.concatenate([marks, marks]))
    assert (keys[:2] == keys[2:]).all() and len(np.unique(keys)) == 50
