"""Mixing sources to target weights, in DataFrame operations only.

The words of each source are laid end to end and cut into blocks of equal length.  The mix is
a number of shards with equally many slots.  Each shard draws how many of its slots go to
each source: the whole part of the expected number is certain, and the slots left over are
drawn from the multinomial distribution of the fractions.  A source's slots, numbered over
all shards, go through a pseudorandom permutation of its block numbers, a new one for each
pass over the source, and are joined to the blocks by number.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curata.llm.shared import WORD, read, running_sum, written

#: The documents that one task of the layout lays end to end.
DOCUMENTS_PER_PART = 1024

#: The shards of a source that one task numbers.
SHARDS_PER_PART = 65_536

#: Columns of the mixed documents that replace those of the same names.
ADDED = ("text", "row_hash", "text_hash", "size", "source_size", "target", "source_rank", "word_start")


def _row_hash(documents: DataFrame) -> Column:
    """A hash of all columns but the text."""
    return F.xxhash64(*[F.col(f"`{c}`") for c in documents.columns if c != "text"])


def target_sizes(sizes: list[int], weights: list[float], max_passes: int) -> list[float]:
    """Share sum(sizes) by weight, with at most ``max_passes`` times its size for each source.

    What a source can't take goes to the others by weight, until none is above its limit.
    """
    targets, left, open_ = [0.0] * len(sizes), float(sum(sizes)), [i for i, (n, w) in enumerate(zip(sizes, weights)) if n and w > 0]
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit > max_passes * sizes[i]]
        for i in full or open_:
            targets[i] = float(max_passes * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return targets


def _permutation(n: int, rng: random.Random) -> tuple[int, int]:
    """Factor and shift of k -> (factor * k + shift) mod n, which meets each of 0..n-1 once."""
    limit = min(n, 1 << 30, (1 << 62) // n)  # the product stays below 2 ** 63
    while math.gcd(factor := rng.randrange(1, limit + 1), n) > 1:
        pass
    return factor, rng.randrange(n)


def mix(documents: DataFrame, weight=lambda rank: 1 + rank % 3, block_words: int = 64, shard_slots: int = 1024, max_passes: int = 3, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Mix ``documents`` (source, text, and any other columns) to the sources' target weights.

    ``weight`` gives the weight of a source from its rank by code point, null last.  Returns
    two tables.  The first has a row per document: its columns but for the text, which stays
    behind, with ``size`` (words; a null text has none), ``source_size``, ``target``, and its
    place: ``source_rank`` and ``word_start``.  The second has a row for each run of words of
    a document in a slot: source_rank, word_start, ``shard``, ``pass``, ``run_start`` (the
    words of the document before it) and ``run_words``.  Words are taken at most
    ``max_passes`` times; draws beyond that are void.  The sources' names and sizes are
    known to the driver, as weights are set by source.
    """
    spark = documents.sparkSession
    rest = [F.col(f"`{c}`") for c in documents.columns if c not in ADDED]
    kept = documents.select(F.struct(*rest).alias("row"), _row_hash(documents).alias("row_hash"), F.xxhash64("text").alias("text_hash"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    kept = written(kept, "sizes")
    sources = kept.groupBy(F.col("row.source").alias("source")).agg(F.sum("size").alias("size"), F.count("*").alias("documents")).collect()
    sources.sort(key=lambda r: (r.source is None, r.source))
    targets = target_sizes([r["size"] for r in sources], [weight(i) for i in range(len(sources))], max_passes)
    rng, table, expected = random.Random(seed), [], []
    for i, (r, target) in enumerate(zip(sources, targets)):
        blocks = -(-r["size"] // block_words)
        turns = [_permutation(blocks, rng) for _ in range(max_passes)] if blocks else []
        table.append((i, r.source, r["size"], target, -(-r.documents // DOCUMENTS_PER_PART), blocks, [t[0] for t in turns], [t[1] for t in turns]))
        expected.append(target * blocks / r["size"] if r["size"] else 0.0)
    stats = spark.createDataFrame(table, "source_rank int, source string, source_size long, target double, parts long, blocks long, factors array<long>, shifts array<long>")

    laid = kept.join(F.broadcast(stats.select("source_rank", F.col("source").alias("_name"), "source_size", "target", "parts")), F.col("row.source").eqNullSafe(F.col("_name"))).drop("_name")
    laid = running_sum(laid, "source_rank", [F.col("row_hash"), F.col("text_hash")], F.col("size"), "word_start", F.col("parts")).drop("parts")
    laid = written(laid, "layout")

    last = F.greatest(F.col("word_start") + F.col("size") - 1, F.col("word_start"))
    pieces = laid.where("size > 0").select("source_rank", "word_start", "size", F.explode(F.sequence(F.floor(F.col("word_start") / block_words), F.floor(last / block_words))).alias("block"))
    begin = F.greatest(F.col("block") * block_words, F.col("word_start"))
    end = F.least((F.col("block") + 1) * block_words, F.col("word_start") + F.col("size"))
    pieces = pieces.select("source_rank", "word_start", "block", (begin - F.col("word_start")).alias("run_start"), (end - begin).alias("run_words"))
    slots = _slots(spark, stats, expected, shard_slots, max_passes, seed)
    return laid.select("row.*", "row_hash", "text_hash", "size", "source_size", "target", "source_rank", "word_start"), slots.join(pieces, ["source_rank", "block"]).drop("block")


def _slots(spark: SparkSession, stats: DataFrame, expected: list[float], shard_slots: int, max_passes: int, seed: int) -> DataFrame:
    """(source_rank, block, shard, pass) for every slot of the mix."""
    total = round(sum(expected))
    shards = max(1, -(-total // shard_slots))
    sure = [int(x / shards) for x in expected]
    part = [x / shards - n for x, n in zip(expected, sure)]
    bounds, upto = [], 0.0
    for x in part:
        upto += x / (sum(part) or 1)
        bounds.append(upto)
    shard = spark.range(shards).withColumnRenamed("id", "shard")
    slots = F.floor((F.col("shard") + 1) * F.lit(total) / shards) - F.floor(F.col("shard") * F.lit(total) / shards)
    drawn = shard.select("shard", F.explode(F.sequence(F.lit(1).cast("long"), F.greatest(slots - sum(sure), F.lit(0)) + 1)).alias("draw")).where(F.col("draw") <= slots - sum(sure))
    point = F.pmod(F.xxhash64("shard", "draw", F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    picked = F.aggregate(F.array(*[F.lit(b) for b in bounds[:-1]] or [F.lit(2.0)]), F.lit(0), lambda n, b: n + (point >= b).cast("int"))
    extra = drawn.select("shard", picked.alias("source_rank"), F.lit(1).cast("long").alias("n"))
    certain = shard.select("shard", F.posexplode(F.array(*[F.lit(n).cast("long") for n in sure] or [F.lit(0).cast("long")])).alias("source_rank", "n"))
    counts = extra.union(certain).groupBy("source_rank", "shard").agg(F.sum("n").alias("n")).where("n > 0")
    counts = running_sum(counts, "source_rank", [F.col("shard")], F.col("n"), "first", F.lit(1 + shards // SHARDS_PER_PART))
    counts = counts.join(F.broadcast(stats.select("source_rank", "blocks", "factors", "shifts")), "source_rank").where("blocks > 0")
    numbered = counts.withColumn("k", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("n") - 1))).withColumn("pass", F.floor(F.col("k") / F.col("blocks")).cast("int")).where(F.col("pass") < max_passes)
    block = F.expr("(factors[pass] * (k % blocks) + shifts[pass]) % blocks")
    return numbered.select("source_rank", block.alias("block"), "shard", "pass")


def mix_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document of ``documents``: its size, its source's size and target, and the words the mix takes."""
    documents, runs = mix(read(spark, root, "documents").select("doc_id", "source", "text"))
    taken = runs.groupBy("source_rank", "word_start").agg(F.sum("run_words").alias("taken"))
    some = documents.where("size > 0").join(taken, ["source_rank", "word_start"], "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    return some.union(documents.where("size = 0").select("doc_id", "size", "source_size", "target", F.lit(0).cast("long")))


def mixed_texts(documents: DataFrame, **settings) -> DataFrame:
    """The mix as documents: the columns of ``documents``, a row for each run of words taken in one pass.

    Neighbouring blocks that the same pass takes stay together, so a document whose blocks
    are all taken comes out whole, white space included.
    """
    placed, runs = mix(documents, **settings)
    row = ["source_rank", "word_start", "pass"]
    order = Window.partitionBy(*row).orderBy("run_start")
    new = F.coalesce(F.lag(F.col("run_start") + F.col("run_words")).over(order) != F.col("run_start"), F.lit(True))
    runs = runs.withColumn("new", new.cast("int")).withColumn("run", F.sum("new").over(order))
    runs = runs.groupBy(*row, "run").agg(F.min("run_start").alias("run_start"), F.sum("run_words").alias("run_words"))
    taken = runs.groupBy("source_rank", "word_start").agg(F.sort_array(F.collect_list(F.struct("pass", "run_start", "run_words"))).alias("runs"))
    # Equal rows are interchangeable: the n-th of them takes the n-th list of runs.
    lists = placed.where("size > 0").join(taken, ["source_rank", "word_start"]).groupBy(F.col("row_hash").alias("_row"), F.col("text_hash").alias("_text")).agg(F.collect_list("runs").alias("_lists"))
    texts = documents.withColumn("_row", _row_hash(documents)).withColumn("_text", F.xxhash64("text"))
    texts = texts.withColumn("_copy", F.row_number().over(Window.partitionBy("_row", "_text").orderBy(F.lit(1))))
    texts = texts.join(lists, ["_row", "_text"]).where("_copy <= size(_lists)").withColumn("_run", F.explode(F.expr("_lists[_copy - 1]")))
    units = F.regexp_extract_all("text", F.lit(rf"({WORD}[\x20\x09-\x0D]*)"), F.lit(1))
    part = F.array_join(F.slice(units, (F.col("_run.run_start") + 1).cast("int"), F.col("_run.run_words").cast("int")), "")
    return texts.withColumn("text", part).select(*[F.col(f"`{c}`") for c in documents.columns])
