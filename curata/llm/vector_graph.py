"""Near copies among embeddings, found by greedy search in a pruned neighbour graph.

Equal vectors become one node.  Nodes are dealt to the clusters of their nearest centres, so
that clusters overlap, and each cluster builds its part of one flat graph: every node keeps a
few neighbours, none of which another makes needless.  The parts' neighbour lists are then
united.  Each node searches the graph from its clusters' medoids, widening its range as long
as that finds more.  Nodes are dealt twice, to other centres each time, since two similar ones
may share none of their nearest.  The links found join nodes to components, which can span many
clusters; all nodes of a component are then compared block by block, and the cosine in double
precision decides.  A sample of nodes is compared with all others to measure the share of links found.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm.shared import components, read, written

#: Nodes for each centre, clusters that a node is in, and neighbours that it keeps.
CLUSTER, OVERLAP, DEGREE = 400, 3, 24
CENTRES = 16_384
#: How often nodes are dealt, and the nodes of a block when a component is compared.
DEALS, BLOCK = 2, 1024


def _unit(rows) -> np.ndarray:
    vectors = np.stack(list(rows)).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def pruned_neighbours(vectors: np.ndarray, degree: int = DEGREE, slack: float = 1.2) -> list[np.ndarray]:
    """For each unit vector up to ``degree`` neighbours, nearest first.

    One is left out if a kept one is nearer to it, by the factor ``slack``, than the vector is:
    the search gets there through the kept one.
    """
    out = []
    for start in range(0, len(vectors), 256):
        near = vectors[start : start + 256] @ vectors.T
        pool = min(len(vectors), 4 * degree + 1)
        best = np.argpartition(-near, pool - 1, axis=1)[:, :pool]
        for i, candidates in enumerate(best, start):
            candidates = candidates[np.argsort(-near[i - start, candidates], kind="stable")]
            candidates = candidates[candidates != i]
            far = np.sqrt(np.maximum(0, 2 - 2 * near[i - start, candidates]))
            between = np.sqrt(np.maximum(0, 2 - 2 * vectors[candidates] @ vectors[candidates].T))
            open_, kept = np.ones(len(candidates), bool), []
            for k in range(len(candidates)):
                if open_[k]:
                    kept.append(candidates[k])
                    open_ &= slack * between[k] > far
                    if len(kept) == degree:
                        break
            out.append(np.array(kept, int))
    return out


def greedy_search(vectors: np.ndarray, neighbours: list[np.ndarray], start: int, query: int, least: float, width: int = 32) -> np.ndarray:
    """Nodes whose cosine with node ``query`` is at least ``least``.

    Always looks at the neighbours of the nearest node not yet looked at, and ends when the
    ``width`` nearest and all within range are done; the range grows with what it holds.
    """
    begin = np.unique(np.append(neighbours[query], [start, query]))
    seen = np.zeros(len(vectors), bool)
    seen[begin] = True
    nodes, near = begin, vectors[begin] @ vectors[query]
    done = np.zeros(len(nodes), bool)
    while True:
        within = int((near >= least).sum())
        order = np.argsort(-near, kind="stable")[: max(width, 2 * within)]
        nodes, near, done = nodes[order], near[order], done[order]
        turn = np.flatnonzero(~done)[:8]
        if not len(turn):
            return nodes[near >= least]
        done[turn] = True
        more = np.unique(np.concatenate([neighbours[n] for n in nodes[turn]]))
        more = more[~seen[more]]
        seen[more] = True
        nodes, near, done = np.append(nodes, more), np.append(near, vectors[more] @ vectors[query]), np.append(done, np.zeros(len(more), bool))


def link_vectors(embeddings: DataFrame, cosine: float = 0.9, seed: int = 3) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Links between the nodes of (vec_id, embedding), the nodes' rows, and the nodes.

    Returns (a, b), nodes whose cosine is at least ``cosine``; (row, vec_id, node), where
    node is null for a vector that is null, zero or not finite; and (vector, node).  Equal
    directions in the same scale share a node.  The links join what is similar, but nodes of
    one component can have more, which :func:`count_links` finds.  In each deal, centres are nodes chosen by hash, one for ``CLUSTER`` nodes and at
    most ``CENTRES``, which every task knows.  A dense region has as many more centres as it has
    nodes, so no cluster draws a large share of all.
    """
    spark = embeddings.sparkSession
    numbers = F.col("embedding").cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists(numbers, lambda x: x != 0), F.lit(False))
    rows = written(embeddings.select("vec_id", F.when(usable, F.transform(numbers, lambda x: x + 0.0)).alias("vector")).withColumn("row", F.monotonically_increasing_id()), "vectors")
    nodes = written(rows.where("vector is not null").groupBy("vector").agg(F.min("row").alias("node")), "nodes")
    members = rows.join(nodes, "vector", "left").select("row", "vec_id", "node")
    count = nodes.count()
    if count < 2:
        return spark.createDataFrame([], "a long, b long"), members, nodes

    centres = min(CENTRES, -(-count // CLUSTER))
    deals = DEALS if centres > OVERLAP else 1
    sample = nodes.orderBy(F.xxhash64("node", F.lit(seed))).limit(deals * centres).toPandas()
    known = spark.sparkContext.broadcast([_unit(sample["vector"][i::deals]) for i in range(deals)])

    def deal(frames):
        for frame in frames:
            if len(frame):
                unit = _unit(frame["vector"])
                best = np.hstack([np.argsort(-(unit @ c.T), axis=1, kind="stable")[:, :OVERLAP] + i * centres for i, c in enumerate(known.value)])
                yield pd.DataFrame({"node": np.repeat(frame["node"], best.shape[1]), "vector": np.repeat(frame["vector"], best.shape[1]), "cluster": best.ravel()})

    dealt = written(nodes.mapInPandas(deal, "node long, vector array<double>, cluster long"), "clusters")

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        ids = frame["node"].to_numpy()
        near = pruned_neighbours(_unit(frame["vector"]))
        return pd.DataFrame({"node": ids, "neighbours": [ids[n] for n in near]})

    lists = dealt.groupBy("cluster").applyInPandas(build, "node long, neighbours array<long>")
    graph = written(lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours")), "graph")

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("node")
        ids, vectors = frame["node"].to_numpy(), _unit(frame["vector"])
        place = lambda n: np.searchsorted(ids, n[np.isin(n, ids)])
        neighbours = [place(np.asarray(n)) for n in frame["neighbours"]]
        back = [[] for _ in ids]
        for i, own in enumerate(neighbours):
            for j in own:
                back[j].append(i)
        neighbours = [np.union1d(n, b).astype(int) for n, b in zip(neighbours, back)]
        medoid = int(np.argmax(vectors @ vectors.mean(0)))
        found = [greedy_search(vectors, neighbours, medoid, i, cosine - 1e-6) for i in range(len(ids))]
        a, b = np.repeat(np.arange(len(ids)), [len(f) for f in found]), np.concatenate(found)
        a, b = np.minimum(a, b), np.maximum(a, b)
        exact = (vectors[a] * vectors[b]).sum(1) >= cosine
        return pd.DataFrame({"a": ids[a], "b": ids[b]})[exact & (a != b)].drop_duplicates()

    links = dealt.join(graph, "node").groupBy("cluster").applyInPandas(search, "a long, b long").distinct()
    return written(links, "links"), members, nodes


def count_links(nodes: DataFrame, cosine: float) -> DataFrame:
    """(node, others) for (node, component, copies, vector): the copies of all nodes of its component that are similar.

    A large component is cut into blocks, and each two of them are a task's group; small
    components share groups.
    """
    sizes = nodes.groupBy("component").agg(F.count("*").alias("size"))
    groups = max(1, nodes.count() // BLOCK)
    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    group = F.when(F.col("size") > BLOCK, F.col("component")).otherwise(-1 - F.pmod(F.xxhash64("component"), F.lit(groups)))
    placed = nodes.join(sizes, "component").select("node", "component", "copies", "vector", group.alias("group"), F.pmod(F.xxhash64("node"), parts).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    placed = placed.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        ids, of, copies, block = (frame[c].to_numpy() for c in ("node", "component", "copies", "block"))
        vectors, others = _unit(frame["vector"]), np.zeros(len(frame), np.int64)
        x, y = np.flatnonzero(block == frame["low"].iloc[0]), np.flatnonzero(block == frame["high"].iloc[0])
        for part in np.array_split(x, -(-len(x) // 256) or 1):
            near = (vectors[part] @ vectors[y].T >= cosine) & (of[part, None] == of[y]) & (part[:, None] != y)
            others[part] += near @ copies[y]
            if frame["low"].iloc[0] != frame["high"].iloc[0]:
                others[y] += copies[part] @ near
        return pd.DataFrame({"node": ids, "others": others})

    return placed.groupBy("group", "low", "high").applyInPandas(compare, "node long, others long").groupBy("node").agg(F.sum("others").alias("others"))


def near_copies(embeddings: DataFrame, cosine: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of (vec_id, embedding).

    Rows of one node link with each other and with all rows of linked nodes.  The component is
    the smallest id that links reach, and the row of that id is kept.  Vectors that are null,
    zero or not finite link with nothing.
    """
    links, members, nodes = link_vectors(embeddings, cosine)
    sizes = members.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"))
    found = written(components(links), "components")
    more = count_links(nodes.join(found, "node").join(sizes, "node"), cosine)
    placed = members.join(sizes, "node", "left").join(more, "node", "left").join(found, "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node", -1 - F.col("row")))
    names = placed.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    n_links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("others", F.lit(0))
    return placed.join(names, "component").select("vec_id", n_links.alias("n_links"), "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def linked_share(embeddings: DataFrame, result: DataFrame, cosine: float = 0.9, queries: int = 256) -> float:
    """The share of links in ``result``, from :func:`near_copies`, measured on ``queries`` rows.

    They are chosen by the hash of their ids, which have to be unique, from all rows with a
    usable vector, linked or not, and compared with all rows in blocks.  Without a link to
    find, the share is 1.
    """
    usable = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where("forall(vector, x -> x is not null and abs(x) < double('infinity')) and exists(vector, x -> x != 0)")
    asked = usable.orderBy(F.xxhash64("vec_id")).limit(queries).join(result.select("vec_id", "n_links"), "vec_id", "left").na.fill(0, ["n_links"]).toPandas()
    if not len(asked):
        return 1.0
    known = embeddings.sparkSession.sparkContext.broadcast(_unit(asked["vector"]))

    def count(frames):
        for frame in frames:
            if len(frame):
                yield pd.DataFrame({"n": [int((_unit(frame["vector"]) @ known.value.T >= cosine).sum())]})

    true = usable.mapInPandas(count, "n long").agg(F.sum("n")).first()[0] - len(asked)
    return float(asked["n_links"].sum() / true) if true else 1.0


def copied_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every row of ``embeddings`` with its links, its component, and whether it is kept."""
    return near_copies(read(spark, root, "embeddings"))
