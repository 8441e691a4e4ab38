"""Groups of near copies against all pairs of brute-force shingle sets."""

from __future__ import annotations

import random
import re

from earshot.llm.components import components
from earshot.llm.jaccard import similar_groups


def brute(rows):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    root = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and 100 * len(a & b) >= 75 * len(a | b) and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = {k: new if r == old else r for k, r in root.items()}
    return {i: (len(s), root[i]) for i, s in sets.items()}


def test_groups_equal_brute_force(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n", "One two", "one TWO", "one two three four five", "É é", "é é", "a " * 4000]
    bases = [rng.choices(vocabulary, k=rng.choice([7, 20, 60, 200])) for _ in range(12)]
    passage = rng.choices(vocabulary, k=60)
    for _ in range(330):
        words = list(rng.choice(bases))
        for _ in range(rng.randint(0, 1 + len(words) // 25)):
            k = rng.randrange(len(words))
            words[k:k + 1] = rng.choice([[], ["edited"], [words[k], rng.choice(vocabulary)]])
        if rng.random() < 0.3:
            words = rng.choices(vocabulary, k=rng.randint(5, 90)) + passage
        texts.append(" ".join(words).title() if rng.random() < 0.2 else " ".join(words))
    rows = [(i * 3 % 1009, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n int").repartition(6)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs).collect()}
    assert got == brute(rows)


def test_no_documents(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 150)] + [(7, 7), (900, 800)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)} | {900: 800, 800: 800}
