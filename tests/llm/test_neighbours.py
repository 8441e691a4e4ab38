"""Graph search against exact search over small random vectors, with ties and unusable rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from earshot.llm.neighbours import GraphSettings, _cells_needed, nearest


def exact(rows, k):
    good = {i: np.array(v) for i, v in rows if v and None not in v and len(v) == 16 and np.isfinite(v).all() and any(v)}
    ids = np.array(sorted(good))
    matrix = np.stack([good[i] for i in ids])
    out = {}
    for q in ids[ids % 20 == 0]:
        scores = matrix @ good[q]
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != q][:k]
        out[q] = [(int(ids[j]), float(scores[j])) for j in order]
    return out


def test_recall_scores_and_odd_rows(spark):
    rng = np.random.default_rng(0)
    rows = [(i, (rng.normal(size=16) * rng.uniform(0.5, 2)).tolist()) for i in range(3000)]
    rows += [(i, rows[7][1]) for i in range(3000, 3100)]  # ties
    rows += [(4000, None), (4020, [0.0] * 16), (4040, [float("nan")] * 16), (4060, [None] * 16), (4080, [1.0]), rows[5]]
    got = {}
    for r in nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, 20,
                     GraphSettings(shard_rows=900)).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = r.vec_id, r.score
    as_float = [(i, v and [x if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    want = exact(as_float, 20)
    assert got.keys() == want.keys()
    hits = 0
    for q, near in want.items():
        assert sorted(got[q]) == list(range(1, 21))
        listed = [got[q][r] for r in range(1, 21)]
        assert listed == sorted(listed, key=lambda x: (-x[1], x[0])) and q not in dict(listed)
        hits += len(dict(listed).keys() & dict(near).keys())
        assert all(abs(s - dict(near)[i]) < 1e-9 for i, s in listed if i in dict(near))
    assert hits / (20 * len(want)) >= 0.95


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [-1.0, 0.0])], "vec_id long, embedding array<float>")
    assert [(r["rank"], r.vec_id, r.score) for r in nearest(few, F.col("vec_id") == 0).orderBy("rank").collect()] == [(1, 1, 0.5), (2, 2, -1.0)]
    assert nearest(few.limit(0), F.col("vec_id") == 0).count() == 0


def test_clustered_vectors_search_few_of_many_shards(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    rows = [(i, (centres[i % 40 if i % 3 else 0] + 0.2 * rng.normal(size=16)).astype(np.float32).tolist()) for i in range(6000)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    settings = GraphSettings(shard_rows=500, trials=50)
    got = {}
    for r in nearest(table, F.col("vec_id") % 20 == 0, 20, settings).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    want = exact(rows, 20)
    assert got.keys() == want.keys()
    assert sum(len(got[q] & dict(near).keys()) for q, near in want.items()) / (20 * len(want)) >= 0.9


def test_cells_needed_follow_the_neighbours(spark):
    # Twelve cells of 50 vectors each, all in the direction of their own centre.
    centres = np.eye(12)
    rows = [(c, (centres[c] * (1 + i / 100)).tolist()) for c in range(12) for i in range(50)]
    nodes = spark.createDataFrame(rows, "cell int, embedding array<double>").repartition(5)
    assert _cells_needed(nodes, centres, centres, 20, 0.98) == 1
    assert _cells_needed(nodes, centres[:1] + 0.9 * centres[1:2], centres, 60, 0.98) == 2


def test_one_vector_in_a_third_of_all_rows(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [6.0, 0.0, 0.0, 1.0] if i % 3 == 0 else rng.normal(size=4).tolist()) for i in range(3000)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest(table, F.col("vec_id") % 300 == 0, 5, GraphSettings(shard_rows=800)).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    same = [i for i in range(0, 3000, 3)]
    assert all(6 * v[0] + v[3] <= 37 for _, v in rows)  # nothing beats the common vector itself
    assert got == {q: [i for i in same if i != q][:5] for q in range(0, 3000, 300)}
