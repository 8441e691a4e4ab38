"""Approximate nearest neighbours by inner product, with one navigable graph per shard.

Similar vectors share a cell, and a cell of many vectors is dealt to several shards.  In each shard
every node gets a random top level, and enters the levels below it by searching the graph built so
far; on each level it links to near nodes that lie in different directions.  Links are kept as flat
arrays of node numbers.  A search goes down from the top level, then keeps the best nodes seen on
the bottom level and follows their links until none of them is new.

A query only searches the cells that suit it best.  How many it needs is measured: a few queries
are compared with every vector, and all queries then take as many cells as held the neighbours of
those.  The shards' results are merged by exact scores.

Inner products become distances by one more coordinate, which gives all vectors equal length.
Equal vectors share a node, so ties are complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.llm.common import saved


@dataclass(frozen=True)
class GraphSettings:
    shard_rows: int = 8192  # vectors of a usual shard; one holds up to about twice as many
    links: int = 16  # links that a new node chooses on a level; it holds up to twice as many
    near: int = 64  # nearest nodes that links are chosen from
    beam: int = 160  # best nodes kept during a search
    together: int = 256  # nodes that enter a graph at a time
    block: int = 2048  # queries that one task takes through one shard
    most_cells: int = 4096
    fit_rows: int = 65536  # about as many vectors are sampled to place the cells
    trials: int = 200  # queries compared with every vector to find how many cells a query needs
    recall: float = 0.98  # share of those queries' neighbours that the cells must hold


def _choose(vectors: np.ndarray, nodes: np.ndarray, options: np.ndarray, width: int) -> np.ndarray:
    """For each node, up to ``width`` of its options: near ones in different directions, then the nearest others.

    A node's own number among the options, and in the result, marks an unused place.
    """
    out = np.tile(nodes[:, None], width)
    step = max(1, (1 << 23) // (options.shape[1] * vectors.shape[1]))
    for a in range(0, len(nodes), step):
        own, some = nodes[a:a + step, None], options[a:a + step]
        near = vectors[some]
        like = np.where(some == own, -np.inf, np.einsum("nd,nkd->nk", vectors[own[:, 0]], near))
        between = near @ near.transpose(0, 2, 1)
        kept, rival, rows = np.zeros_like(like, bool), np.full_like(like, -np.inf), np.arange(len(some))
        for x in np.argsort(-like, axis=1, kind="stable").T:  # linked if nearer to the node than to any option linked before
            kept[rows, x] = new = like[rows, x] > rival[rows, x]
            rival[new] = np.maximum(rival[new], between[rows[new], x[new]])
        first = np.lexsort((-like, ~kept), axis=1)[:, :width]
        out[a:a + step, :first.shape[1]] = np.take_along_axis(some, first, 1)
    return out


def _level(vectors: np.ndarray, upper: list[np.ndarray], s: GraphSettings) -> np.ndarray:
    """Links of one level, whose nodes enter in order; ``upper`` holds the finished levels above it."""
    n = len(vectors)
    links = np.tile(np.arange(n, dtype=np.int32)[:, None], 2 * s.links)
    for a in range(0, n, s.together):
        new = np.arange(a, min(n, a + s.together))
        like = vectors[new] @ vectors[new].T
        options = np.tile(new, (len(new), 1))
        if a:
            above = upper if upper and len(upper[-1]) <= a else []
            found = search_graph(vectors[:a], [*above, links[:a]], vectors[new], s.near)
            scores = np.einsum("nd,nkd->nk", vectors[new], vectors[found])
            like = np.concatenate([like, np.where(found < 0, -np.inf, scores)], axis=1)
            options = np.concatenate([options, np.where(found < 0, new[:, None], found)], axis=1)
        if like.shape[1] > s.near:
            options = np.take_along_axis(options, np.argpartition(-like, s.near, axis=1)[:, :s.near + 1], 1)
        chosen = _choose(vectors, new, options, s.links)
        links[new, :s.links] = chosen
        # The chosen nodes link back, and choose anew among all that they are linked with.
        to, from_ = chosen.ravel(), np.repeat(new, s.links)
        to, from_ = to[to != from_], from_[to != from_]
        order = np.lexsort((-np.einsum("nd,nd->n", vectors[to], vectors[from_]), to))
        to, from_ = to[order], from_[order]
        place = np.arange(len(to)) - np.searchsorted(to, to)
        to, from_, place = (x[place < s.links] for x in (to, from_, place))
        nodes, row = np.unique(to, return_inverse=True)
        back = np.tile(nodes[:, None], s.links)
        back[row, place] = from_
        known = (back[:, :, None] == links[nodes][:, None]).any(axis=2)
        links[nodes] = _choose(vectors, nodes, np.concatenate([links[nodes], np.where(known, nodes[:, None], back)], axis=1), 2 * s.links)
    return links


def build_graph(vectors: np.ndarray, s: GraphSettings) -> tuple[np.ndarray, list[np.ndarray]]:
    """An order of the vectors, and the links of each level from the top down.

    Links are places in that order.  Nodes of high levels come first, so each level holds the first so many.
    """
    top = np.random.default_rng(len(vectors)).geometric(1 - 1 / s.links, len(vectors)) - 1
    order = np.argsort(-top, kind="stable")
    vectors, levels = vectors[order], []
    for level in range(int(top.max()), -1, -1):
        levels.append(_level(vectors[:np.count_nonzero(top >= level)], levels, s))
    return order, levels


def search_graph(vectors: np.ndarray, levels: list[np.ndarray], queries: np.ndarray, beam: int) -> np.ndarray:
    """Nodes near each query, best first, ``beam`` of them or all; -1 fills unused places."""
    n, rows = len(vectors), np.arange(len(queries))
    if n <= beam:
        return np.argsort(-(queries @ vectors.T), axis=1, kind="stable")
    at = np.zeros(len(queries), np.int64)
    for links in levels[:-1]:
        while True:
            options = links[at]
            like = np.einsum("qd,qkd->qk", queries, vectors[options])
            best = like.argmax(axis=1)
            better = like[rows, best] > np.einsum("qd,qd->q", queries, vectors[at])
            if not better.any():
                break
            at = np.where(better, options[rows, best], at)
    links = levels[-1]
    found = np.full((len(queries), beam), -1, np.int64)
    like = np.full((len(queries), beam), -np.inf, np.float32)
    done = np.ones((len(queries), beam), bool)
    seen = np.zeros((len(queries), n), bool)
    found[:, 0], like[:, 0], done[:, 0] = at, np.einsum("qd,qd->q", queries, vectors[at]), False
    seen[rows, at] = True
    open_rows = rows
    while len(open_rows):
        waiting = np.where(done[open_rows], -np.inf, like[open_rows])
        pick = np.argpartition(-waiting, 3, axis=1)[:, :4]  # four nodes at a time
        real = np.take_along_axis(waiting, pick, 1) > -np.inf
        done[open_rows[:, None], pick] = True
        nodes = np.where(real, found[open_rows[:, None], pick], found[open_rows, :1])
        options = np.sort(links[nodes].reshape(len(open_rows), -1), axis=1)
        new = ~seen[open_rows[:, None], options]
        new[:, 1:] &= options[:, 1:] != options[:, :-1]
        seen[open_rows[:, None], options] = True
        scores = np.einsum("qd,qkd->qk", queries[open_rows], vectors[options])
        all_like = np.concatenate([like[open_rows], np.where(new, scores, -np.inf)], axis=1)
        best = np.argpartition(-all_like, beam - 1, axis=1)[:, :beam]
        like[open_rows] = np.take_along_axis(all_like, best, 1)
        found[open_rows] = np.take_along_axis(np.concatenate([found[open_rows], options], axis=1), best, 1)
        done[open_rows] = np.take_along_axis(np.concatenate([done[open_rows], ~new], axis=1), best, 1)
        open_rows = open_rows[~done[open_rows].all(axis=1)]
    found = np.where(like > -np.inf, found, -1)
    return np.take_along_axis(found, np.argsort(-like, axis=1, kind="stable"), 1)


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _cells_needed(nodes: DataFrame, asked: np.ndarray, centres: np.ndarray, k: int, share: float) -> int:
    """How many of its best cells a query must search to meet ``share`` of the ``k`` nearest nodes, by exact search."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores, cells = np.zeros((len(asked), 0)), np.zeros((len(asked), 0), np.int64)
        for batch in batches:
            if len(batch):
                scores = np.concatenate([scores, asked @ np.stack(batch.embedding.to_numpy()).T], axis=1)
                cells = np.concatenate([cells, np.tile(batch.cell.to_numpy(), (len(asked), 1))], axis=1)
                best = np.argsort(-scores, axis=1)[:, :k]
                scores, cells = np.take_along_axis(scores, best, 1), np.take_along_axis(cells, best, 1)
        yield pd.DataFrame({"query": np.repeat(np.arange(len(asked)), scores.shape[1]), "score": scores.ravel(), "cell": cells.ravel()})

    best = Window.partitionBy("query").orderBy(F.desc("score"))
    near = (nodes.select("cell", "embedding").mapInPandas(scan, "query int, score double, cell int")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query", "cell").collect())
    place = np.argsort(np.argsort(-(asked @ centres.T), axis=1), axis=1)
    places = np.sort([place[r.query, r.cell] for r in near])
    return int(places[int(np.ceil(share * len(places))) - 1]) + 1


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, settings: GraphSettings | None = None) -> DataFrame:
    """Each query's ``k`` nearest rows of ``vectors`` (vec_id, embedding): query_id, rank, vec_id, score.

    ``is_query`` picks the queries.  A query doesn't find rows with its own id; on equal scores the
    smaller id comes first.  Null, zero and non-finite vectors take no part, nor do vectors whose
    length isn't the table's most frequent one.  Rows repeated in full count once.
    """
    s = settings or GraphSettings()
    norm = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x)
    rows = vectors.withColumn("earshot_query", is_query).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
        F.col("earshot_query").alias("asks")).filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    size, count, longest = rows.agg(F.mode(F.size("embedding"), True), F.count("*"), F.max(F.sqrt(norm))).first()
    count, size, longest = count or 0, size or 0, longest or 0.0
    rows = rows.filter(F.size("embedding") == size)
    n_cells = min(s.most_cells, -(-count // s.shard_rows))

    # A vector's k + 1 smallest ids are all that any query can need of it.
    ids = Window.partitionBy("embedding").orderBy("vec_id")
    nodes = (rows.select("vec_id", "embedding").distinct().withColumn("place", F.row_number().over(ids)).filter(F.col("place") <= k + 1)
             .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    queries = rows.filter("asks").select("vec_id", "embedding").distinct()
    centres, probes = np.zeros((1, size)), 1
    if n_cells > 1:
        # Scaled so that all have length 1, as in the graphs.
        level = array_to_vector(F.concat(F.transform("embedding", lambda x: x / longest),
                                         F.array(F.sqrt(F.greatest(F.lit(0.0), 1 - norm / longest**2)))))
        sample = rows.filter(F.pmod(F.xxhash64("embedding"), F.lit(max(1, count // s.fit_rows))) == 0).select("embedding").distinct()
        model = KMeans(k=n_cells, initMode="random", maxIter=8, seed=1, featuresCol="level", predictionCol="cell").fit(
            saved(sample.select(level.alias("level")), "cell-sample"))
        centres = np.array(model.clusterCenters())[:, :size]
        nodes = saved(model.transform(nodes.withColumn("level", level)).select("cell", "ids", "embedding"), "cells")
        trials = queries.orderBy(F.xxhash64("vec_id")).limit(s.trials).collect()
        if trials:
            probes = _cells_needed(nodes, np.array([r.embedding for r in trials]), centres, k, s.recall)
    else:
        nodes = saved(nodes.select(F.lit(0).alias("cell"), "ids", "embedding"), "cells")

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                best = np.argsort(-(np.stack(batch.embedding.to_numpy()) @ centres.T), axis=1)[:, :probes]
                yield batch.assign(cells=list(best.astype(np.int32)))

    asked = saved(queries.mapInPandas(route, "vec_id long, embedding array<double>, cells array<int>")
                  .select("vec_id", "embedding", F.explode("cells").alias("cell")), "routes")
    parts = lambda table, rows, name: table.groupBy("cell").agg(F.ceil(F.count("*") / rows).cast("int").alias(name))
    cells = F.broadcast(parts(nodes, 2 * s.shard_rows, "shards").join(parts(asked, s.block, "blocks"), "cell"))  # at most most_cells rows
    each = lambda n, name: F.explode(F.sequence(F.lit(0), F.col(n) - 1)).alias(name)
    level_vectors = lambda raw: (np.column_stack([raw, np.sqrt(np.maximum(longest**2 - np.square(raw).sum(axis=1), 0))]) / longest).astype(np.float32)

    def index(part: pd.DataFrame) -> pd.DataFrame:
        raw = np.stack(part.embedding.to_numpy())
        order, levels = build_graph(level_vectors(raw), s)
        ids = part.ids.to_numpy()[order]
        return pd.DataFrame({
            "cell": part.cell.iloc[:1], "shard": part.shard.iloc[:1], "ids": [np.concatenate(ids).astype(np.int64).tobytes()],
            "starts": [np.cumsum([0, *map(len, ids)]).astype(np.int64).tobytes()], "vectors": [raw[order].tobytes()],
            "levels": [[x.astype(np.int32).tobytes() for x in levels]]})

    dealt = nodes.join(cells, "cell").select("cell", F.pmod(F.xxhash64("embedding"), F.col("shards")).cast("int").alias("shard"), "ids", "embedding")
    graphs = saved(dealt.repartition(max(1, -(-count // s.shard_rows)) * 2, "cell", "shard").groupBy("cell", "shard").applyInPandas(
        index, "cell int, shard int, ids binary, starts binary, vectors binary, levels array<binary>"), "graphs")

    def search(batch: pd.DataFrame, graph: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        if batch.empty or graph.empty:
            return none
        g = graph.iloc[0]
        raw, ids, starts = np.frombuffer(g.vectors).reshape(-1, size), np.frombuffer(g.ids, np.int64), np.frombuffer(g.starts, np.int64)
        scaled, levels = level_vectors(raw), [np.frombuffer(x, np.int32).reshape(-1, 2 * s.links) for x in g.levels]
        out = []
        for a in range(0, len(batch), 256):
            part = batch.iloc[a:a + 256]
            wanted = np.stack(part.embedding.to_numpy())
            found = search_graph(scaled, levels, np.pad(wanted, ((0, 0), (0, 1))).astype(np.float32), max(s.beam, 2 * k))
            for query, vector, near in zip(part.vec_id, wanted, found):
                near = near[near >= 0]
                mine = np.concatenate([ids[starts[x]:starts[x + 1]] for x in near])
                score = np.repeat(raw[near] @ vector, starts[near + 1] - starts[near])
                mine, score = mine[mine != query], score[mine != query]
                best = np.lexsort((mine, -score))[:k]
                out.append(pd.DataFrame({"query_id": query, "vec_id": mine[best], "score": score[best]}))
        return pd.concat([none, *out]).astype({"query_id": "int64", "vec_id": "int64"})

    key = ["cell", "shard", "block"]
    asked = asked.join(cells, "cell").select("vec_id", "embedding", "cell", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int").alias("block"),
                                             each("shards", "shard"))
    found = asked.groupBy(*key).cogroup(graphs.join(cells, "cell").select(*graphs.columns, each("blocks", "block")).groupBy(*key)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
