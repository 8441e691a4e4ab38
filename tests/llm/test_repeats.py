"""Removed bytes against a brute-force search for repeated strings."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from earshot.llm.repeats import remove_repeats, repeated_starts


def brute(texts, n):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + n] for r in raw for i in range(len(r) - n + 1))
    out = []
    for r in raw:
        gone = np.zeros(len(r), bool)
        for i in range(len(r) - n + 1):
            if seen[r[i:i + n]] > 1:
                gone[i:i + n] = True
        spans = int(gone[:1].sum() + (np.diff(gone.astype(int)) == 1).sum())
        out.append((len(r), int(gone.sum()), spans, bytes(np.frombuffer(r, np.uint8)[~gone])))
    return out


@pytest.mark.parametrize("crowd_bytes", [1 << 20, 2000])
def test_removed_bytes_equal_brute_force(spark, crowd_bytes):
    rng = random.Random(1)
    prose = lambda n: "".join(rng.choices("abcde éü\n", k=n))
    passages = [prose(n) for n in (399, 400, 401, 700, 1500)]
    texts = [None, "", "x" * 1500, "abcab" * 200, prose(300) * 3, prose(5000)]
    for _ in range(60):
        t = prose(rng.randint(0, 900)) + rng.choice(passages) + prose(rng.randint(0, 900))
        if rng.random() < 0.5:
            k = rng.randrange(len(t))
            t = t[:k] + "#" + t[k:]
        texts.append(t)
    texts += [texts[10]] * 3
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + [rows[5]], "doc_id long, text string, first string").repartition(7)
    got = sorted(remove_repeats(docs, crowd_bytes=crowd_bytes).withColumn("kept", F.col("kept")).collect())
    assert len(got) == len(rows) + 1
    want = brute(texts, 400)
    for r in got:
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == want[r.doc_id], r.doc_id


def test_sorted_suffixes_find_short_repeats():
    rng = random.Random(3)
    for _ in range(40):
        raw = bytes(rng.choices(b"abc", k=rng.randint(16, 300)))
        first, last = np.array([0]), np.array([len(raw) - 8])
        seen = Counter(raw[i:i + 8] for i in range(len(raw) - 7))
        want = [seen[raw[i:i + 8]] > 1 for i in range(len(raw) - 7)] + [False] * 7
        assert repeated_starts(raw, first, last, 8).tolist() == want


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
