"""Both classifiers learn from made-up documents and are judged on documents held out of training."""

from __future__ import annotations

import random

import pytest

from earshot.llm import quality, toxicity

# Made-up text: invented words, some standing in for insults, and deliberately broken markup.
WORDS = ["anona", "therin", "wesh", "ondia", "lorem", "tiva", "Sorbo", "enka", "mirel", "ouda"]
RUDE = ["grubnak", "grubnaks", "Zorgle", "zorgled"]


def texts(n, seed):
    rng, out = random.Random(seed), []
    for i in range(n):
        words = rng.choices(WORDS, k=rng.randint(4, 60))
        toxic, good = int(i % 4 == 0), int(i % 3 != 0)
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(RUDE))
        if not good:
            words = [w + rng.choice(["###", "%%%"]) for w in words] if i % 2 else [w for w in words for _ in range(6)]
        out.append((i, " ".join(words), toxic, good))
    return out


@pytest.mark.parametrize("model,column", [(toxicity, 2), (quality, 3)])
def test_held_out_accuracy_and_odd_rows(spark, model, column):
    rows = texts(400, 3)
    docs = spark.createDataFrame([(i, t, 0) for i, t, *_ in rows] + [(900, None, 0), (901, "", 0), (902, "x" * 50_000, 0),
                                                                   (3, rows[3][1], 0)], "doc_id long, text string, label int")
    labels = spark.createDataFrame([(r[0], r[column]) for r in rows if r[0] % 5] + [(1, None), (None, 1), (5000, 1)],
                                   "doc_id long, label int")
    scores = [(r.doc_id, r.score) for r in model.score(docs, model.train(docs, labels)).collect()]
    assert len(scores) == 404 and all(0 <= s <= 1 for _, s in scores)
    held = [(s >= 0.5) == bool(rows[i][column]) for i, s in scores if i < 400 and i % 5 == 0]
    assert sum(held) / len(held) >= 0.95


@pytest.mark.parametrize("model", [toxicity, quality])
def test_no_labels_and_no_documents(spark, model):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, label int")
    weights = model.train(docs, none)
    assert [r.score for r in model.score(docs, weights).collect()] == [0.5]
    assert model.score(docs.limit(0), weights).count() == 0
