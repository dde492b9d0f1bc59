"""The corpus jobs on small, odd tables, against plain Python versions of what they return."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curata.llm import bins, chat_format, class_model, classes, line_rules, mixing, packing, page_text, page_tree, quality_model, shingle_join, token_files, vector_graph
from curata.llm.labelled_pages import labelled_pages
from curata.llm.tokens import word_ids

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, score string, size string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: null, empty, blank, one word, repeated, very long, similar, and in other scripts."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(3000)]
    long = " ".join(rng.choices(words, k=60_000))
    base = rng.choices(words, k=120)
    near = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 120, 12)]
    return [None, "", " \n\t ", "one", "one", "Two words", "ONE", long, long + " end", *near, near[0], "größte Élan 漢字 🙂. " * 30, "<|endoftext|> a  b\r\n", *(" ".join(rng.choices(words, k=rng.randint(1, 200))) + ".\n" for _ in range(40))]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """Every column has nulls, ids repeat, and two columns have the names of results."""
    rows = [(None if i % 17 == 5 else i // 2 if i % 19 == 3 else i, t, (None, "b", "a", "b")[i % 4], "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


def tokens(text, name):
    ids = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name)).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 2], "<u4")


def test_mix_comes_near_its_targets_and_repeats(documents):
    placed, runs = mixing.mix(documents, block_words=16)
    taken = {tuple(r)[:2]: r.n for r in runs.groupBy("source_rank", "word_start").agg(F.sum("run_words").alias("n")).collect()}
    rows = placed.where("size > 0").collect()
    by_source = Counter()
    for r in rows:
        got = taken.get((r.source_rank, r.word_start), 0)
        assert got <= 3 * r["size"]
        by_source[r.source_rank, r.target] += got
    assert all(abs(n - target) <= 0.02 * target + 64 for (_, target), n in by_source.items())
    again = mixing.mix(documents, block_words=16)[1]
    assert again.exceptAll(runs).isEmpty()


def test_block_numbers_of_very_large_sources_stay_in_range():
    for n in (1, 7, 1 << 33, (1 << 40) + 3):
        factor, shift = mixing._permutation(n, random.Random(5))
        assert factor * (n - 1) + shift < 1 << 63 and 0 <= shift < n


def test_targets_stop_at_the_limit_and_share_the_rest():
    assert mixing.target_sizes([10, 1000, 0], [5, 1, 3], 3) == [30, 980, 0]


def test_mixed_texts_are_runs_of_the_documents_words(documents):
    out = mixing.mixed_texts(documents.select("doc_id", "source", "text"), block_words=16).collect()
    known = {(r.doc_id, r.source, r.text) for r in documents.select("doc_id", "source", "text").collect()}
    assert out and all(any(r.text in t for i, s, t in known if t and (i, s) == (r.doc_id, r.source)) for r in out)


@pytest.mark.parametrize("lengths", [[1], [1024] * 5, [342] * 10, list(range(1, 1025)), [600, 500, 424, 400, 24] * 40])
def test_sequences_hold_every_document(lengths):
    counts = dict(Counter(lengths))
    plan = bins.plan_sequences(counts, 1024)
    held = Counter()
    for many, inside in plan:
        assert sum(a * n for a, n in inside) <= 1024
        for a, n in inside:
            held[a] += many * n
    assert held == counts


@pytest.mark.parametrize("low, high", [(250, 520), (180, 360)])
def test_large_documents_are_grouped_well(low, high):
    """Close to what the linear programme over the lengths themselves needs."""
    lengths = Counter(random.Random(5).choices(range(low, high + 1, 9), k=20_000))
    needed = sum(used for _, used in bins.fill_patterns(list(lengths), list(lengths.values()), 1024))
    assert sum(many for many, _ in bins.plan_sequences(dict(lengths), 1024)) <= 1.03 * needed


def test_packing_keeps_all_tokens(documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.pack(packing.token_pieces(documents, path)).collect()
    assert sum(r.length for r in rows) == sum(len(tokens(t, "byte_bpe_50k.json")) for t in texts)
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 1024


def test_packing_keeps_columns_of_any_name(spark):
    names = ["first", "parts", "each", "at", "from", "nth", "upto", "row", "offset"]
    rows = spark.createDataFrame([(n, *names) for n in (5, 5, 7, 1000)], ["length", *names])
    packed = packing.pack(rows)
    assert packed.columns == ["length", *names[:-1], "sequence_id", "offset"]
    assert sorted((r.length, r["from"], r.row) for r in packed.collect()) == [(n, "from", "row") for n in (5, 5, 7, 1000)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_ids_equal_the_tokenizers(name):
    ids, rng = word_ids(os.path.join(os.environ["TOKENIZER_DIR"], name)), random.Random(2)
    parts = [" ", "  ", "\n", "\n\n", "a", "The", "größte", ".", ",", "'s", "12", "\t", "\xa0", "Σ", "é", "漢字", "🙂", "<|endoftext|>", "!?", "\x1c", "_", "%%%", "@", "`", "'"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 10)))
        assert ids.encode(text) == (ids.direct(text) if text else b"")


def test_token_files_give_back_every_document(documents, texts, scratch):
    files = token_files.write_token_files(documents, f"file://{scratch}", os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), length=64)
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    assert sorted(r.ids_crc32 for r in rows) == sorted(zlib.crc32(tokens(t, "word_bpe_49k.json").tobytes()) for t in texts)
    ids = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert ids == sorted(ids)
    stream = []
    for path in [r.path for r in files.orderBy("part").collect()]:
        file = token_files.TokenFile(path)
        for n in random.Random(1).sample(range(len(file)), len(file)):
            sequence, mask, ends = file[n]
            assert len(sequence) == len(mask) == len(ends) == 64 and not sequence.flags.owndata
            stream.append((path, n, sequence[np.array(mask)]))
        with pytest.raises(IndexError):
            file[len(file)]
    assert sum(len(s) for *_, s in stream) == sum(r.n_tokens for r in rows)
    first = np.concatenate([s for p, _, s in sorted(stream, key=lambda x: x[:2]) if p == path])
    last = rows[-1]
    assert zlib.crc32(first[-last.n_tokens :].astype("<u4").tobytes()) == last.ids_crc32


def test_line_rules_count_and_clean(spark, documents, texts):
    rows = line_rules.clean_lines(documents).collect()
    want = []
    for text in texts:
        words = WORD.findall(text or "")
        grams = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i, g in enumerate(zip(words, words[1:], words[2:])) if grams[g] > 1 for k in range(3)}
        want.append((len(words), sum(map(len, words)), len(again)))
    assert sorted((r.n_words, r.word_chars, r.n_repeat_words) for r in rows) == sorted(want)
    good = [" ".join(f"word{i * 8 + k}" for k in range(8)) + "." for i in range(12)]
    page = "\n".join([*good, "Home | News | Shop | About", "All rights reserved."])
    row = line_rules.clean_lines(spark.createDataFrame([(1, page)], "doc_id long, text string")).first()
    assert row.kept and row.text == "\n".join(good)


def test_quality_is_learned_from_labels(spark, sf001):
    scores = quality_model.quality_scores(spark, sf001)
    marked = scores.join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out").select("quality", "predicted").collect()
    assert np.mean([r.quality == r.predicted for r in marked]) > 0.95


def test_quality_scores_odd_documents_without_labels(spark, documents):
    model = quality_model.fit_quality(documents, spark.createDataFrame([(None, 1), (3, None)], "doc_id long, quality int"))
    rows = quality_model.score_quality(documents, model).collect()
    assert len(rows) == documents.count() and all(r.score == 0.5 for r in rows if not r.text)


def test_pages_give_their_article(spark):
    page = "<body><nav><a href='/'>Home</a></nav><article><h1>Title &amp; more</h1><p>First <b>bold</b>\n text.<p>Second text.</article><section class='comments'><p>I agree.</p></section><footer>Imprint</footer>"
    left_open = page.replace("<p>Second", "<p><button>Second")
    closed_later = left_open.replace("<footer>", "<button>Up</button><footer>")
    rows = page_text.extract_text(spark.createDataFrame([(1, page, "x"), (2, None, None), (3, "", ""), (3, "", ""), (4, left_open, ""), (5, closed_later, "")], "page_id long, html string, text string")).collect()
    article = "Title & more First bold text. Second text."
    assert sorted((r.page_id, r.text) for r in rows) == [(1, article), (2, ""), (3, ""), (3, ""), (4, article), (5, article)]


def test_page_layouts_not_trained_on():
    model, right = page_tree.PageModel().fit(labelled_pages()), 0
    for source in labelled_pages(100, seed=99):
        page, labels = page_tree.Page(source), []
        for i, names in enumerate(page.names):
            labels.append(1 if "c:yes" in names else 0 if "c:no" in names or i == 0 else labels[page.parents[i]])
        right += model.main_text(re.sub(r" data-main='\w+'", "", source)) == " ".join(t for b, t in page.pieces if labels[b])
    assert right >= 80


def test_conversations_survive_the_round_trip(spark):
    """The turns are made up of control strings and parts of them."""
    rng = random.Random(1)
    parts = ["<", "[", "\\", "|im_start|>", "/s>", "INST]", "<<SYS>>", "</s>", "a", "\n", "<|im_end|>", "<|im_sep|>", "$1", "é🙂"]
    rows = [(None if i < 3 else i // 3, i % 3, rng.choice(["user", "assistant", "</s>", "", None]), rng.choice([None, "".join(rng.choices(parts, k=rng.randint(0, 8)))])) for i in range(900)]
    got = {r.conv_id: r for r in chat_format.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    for conv in {r[0] for r in rows}:
        turns = [(a or "", b or "") for c, _, a, b in rows if c == conv]
        learned = "".join(b for a, b in turns if a == "assistant")
        assert (got[conv].n_turns, got[conv].loss_chars) == (len(turns), len(learned))
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


@pytest.fixture(scope="module")
def copies(spark):
    """One made-up text in 700 copies, each with other words changed, dropped or added, and a passage that others share."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    base, rows = [word() for _ in range(150)], []
    for i in range(700):
        rate = rng.choice([0.01, 0.03, 0.05, 0.08])
        rows.append((i, " ".join(w for b in base for w in ([b] if rng.random() > rate else rng.choice([[word()], [], [b, word()]])))))
    rows += [(700 + i, " ".join(base[:60] + [word() for _ in range(rng.choice([5, 15, 40]))])) for i in range(100)]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3).persist()


@pytest.fixture(scope="module")
def beside_groups(spark):
    """Made-up groups of more than 16 near copies, each with a shorter and a longer text that are similar to them."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdefghij", k=8))
    run = lambda n: [word() for _ in range(n)]
    small = run(22)
    texts = [small, *(small + run(6) for _ in range(17))]
    for length in (60, 150, 400, 1000):
        for _ in range(4):
            base = run(length)
            texts += [base + run(length // 50) for _ in range(24)]
            texts += [base[: int(length * 0.79)], base + run(int(length * 0.28))]
    return spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3).persist()


@pytest.fixture(scope="module")
def around_passages(spark):
    """Made-up documents that share frequent passages, and copies of some with 4 to 6 other words at the end."""
    rng = random.Random(23)
    run = lambda n: ["".join(rng.choices("abcdefghij", k=8)) for _ in range(n)]
    frequent = [run(12) for _ in range(4)]
    texts = [frequent[0] + frequent[1 + i % 3] + run(20) for i in range(240)]
    texts += [t[:-n] + run(n) for i, t in enumerate(texts[::4]) for n in [4 + i % 3]]
    return spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3).persist()


def test_frequent_passages_bring_few_documents_together(around_passages, monkeypatch):
    rows, write = Counter(), shingle_join.written

    def written(df, name):
        df = write(df, name)
        rows[name] += df.count()
        return df

    monkeypatch.setattr(shingle_join, "written", written)
    assert shingle_join.link_documents(around_passages).count() == 300
    assert 40 <= rows["pairs"] + rows["pairs-left"] <= 300


@pytest.mark.parametrize("table", ["documents", "copies", "beside_groups", "around_passages"])
def test_similar_documents_link(table, request):
    documents = request.getfixturevalue(table)
    rows = documents.select("doc_id", "text").collect()
    sets = []
    for r in rows:
        words = WORD.findall((r.text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()})
    near = [[] for _ in rows]
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                near[i].append(j)
                near[j].append(i)
    root = [None] * len(rows)
    for i in range(len(rows)):
        reached = [i] if root[i] is None else []
        while reached:
            j = reached.pop()
            if root[j] is None:
                root[j] = i
                reached += near[j]
    want = []
    for i, r in enumerate(rows):
        ids = [rows[j].doc_id for j in range(len(rows)) if root[j] == root[i] and rows[j].doc_id is not None]
        want.append((r.doc_id, len(sets[i]), min(ids, default=None)))
    got = shingle_join.link_documents(documents).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert shingle_join.one_of_each(documents).count() == len({root[i] for i in range(len(rows)) if sets[i]}) + sum(not s for s in sets)


def test_near_vectors_link(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 16))
    vectors = [(centres[i % 40] + rng.normal(size=16) * 0.15).tolist() for i in range(900)] + [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 16, [1.0] * 16]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    result = vector_graph.near_copies(table).persist()
    good = [i for i, v in enumerate(vectors) if v and v[0] is not None and np.isfinite(v).all() and any(v)]
    unit = np.array([vectors[i] for i in good])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    want = dict.fromkeys(range(len(vectors)), 0) | dict(zip(good, ((unit @ unit.T) >= 0.9).sum(1) - 1))
    got = {r.vec_id: r.n_links for r in result.collect()}
    assert all(got[i] <= want[i] for i in want) and sum(got.values()) >= 0.99 * sum(want.values())
    assert vector_graph.linked_share(table, result) >= 0.99
    assert vector_graph.linked_share(table, result.withColumn("n_links", F.lit(0))) == 0


def test_dense_group_over_many_clusters_links(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "CLUSTER", 20)
    rng = np.random.default_rng(8)
    dense = rng.normal(size=64) + rng.normal(size=(1500, 64)) * 0.22
    vectors = np.concatenate([dense, rng.normal(size=(500, 64))])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = ((unit @ unit.T) >= 0.9).sum(1) - 1
    got = {r.vec_id: r.n_links for r in vector_graph.near_copies(table).collect()}
    assert [got[i] for i in range(len(vectors))] == want.tolist()


def test_class_model_beats_word_counts(spark, sf001):
    rows = class_model.text_scores(spark, sf001).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert rows[0] > rows[1]


def test_words_move_to_the_class_of_highest_likelihood():
    rng = np.random.default_rng(3)
    pairs = rng.poisson(rng.choice([0.2, 3.0], (40, 40))).astype(float)
    np.fill_diagonal(pairs, 0)
    now = np.arange(40) % 5

    def likelihood(of):
        member = np.eye(5)[of]
        grid = member.T @ pairs @ member
        return sum((x * np.log(np.maximum(x, 1))).sum() * sign for x, sign in ((grid, 1), (grid.sum(0), -1), (grid.sum(1), -1)))

    member = np.eye(5)[now]
    got = classes.best_classes(member.T @ pairs @ member, pairs @ member, pairs.T @ member, now)
    for word, best in enumerate(got):
        moved = [likelihood(np.where(np.arange(40) == word, c, now)) for c in range(5)]
        assert moved[best] == pytest.approx(max(moved), abs=1e-6)


@pytest.mark.parametrize("known_to_all", [5, 400_000])
def test_rare_words_score_alike_however_they_are_looked_up(documents, known_to_all):
    learns = F.crc32(F.coalesce("text", F.lit(""))) % 3 > 0
    want = class_model.score_documents(documents, learns).collect()
    got = class_model.score_documents(documents, learns, known_to_all).collect()
    key = lambda r: (r.doc_id is None, r.doc_id or 0, r.n_tokens, r.score)
    for a, b in zip(sorted(got, key=key), sorted(want, key=key), strict=True):
        assert tuple(a)[:4] == tuple(b)[:4] and tuple(a)[4:] == pytest.approx(tuple(b)[4:])


def test_class_model_counts_odd_documents(documents, texts):
    got = class_model.score_documents(documents, F.lit(True)).collect()
    words = Counter(w.lower() for t in texts for w in WORD.findall(t or ""))
    total = sum(words.values()) + len(texts)
    assert {r.train_tokens for r in got} == {total} and all(r.n_known == r.n_tokens for r in got)
    want = sum(n * np.log10((n + 1) / (total + len(words) + 2)) for n in [*words.values(), len(texts)])
    assert sum(r.base_score for r in got) == pytest.approx(want)


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert mixing.mixed_texts(none).isEmpty() and packing.pack(packing.token_pieces(none, path)).isEmpty()
    assert shingle_join.one_of_each(none).isEmpty() and line_rules.clean_lines(none).isEmpty()
    assert class_model.score_documents(none, F.lit(True)).isEmpty()
    assert vector_graph.near_copies(spark.createDataFrame([], "vec_id long, embedding array<float>")).isEmpty()
