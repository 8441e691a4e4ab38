"""Weighted draws against a plain word-by-word version."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

from earshot.llm.resampling import DrawSettings, feature_buckets, resample, run_pattern

TEXTS = [None, "", " . ", "Über-Größe x2 X2", "one two three " * 9, "one two three " * 9, "a" * 5000, "tail\x00of\x7fwords\n" * 12,
         "the quick brown fox " * 300, *(f"word{i} common words stand here and there {i % 7} " * 4 for i in range(60))]
TARGET = ["common words stand here", None, "fox fox FOX", ""]


def plain_words(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def brute_force(texts, target, s):
    def buckets(text):
        words = plain_words(text)
        runs = [" ".join(words[i:i + n]) for n in range(1, s.longest + 1) for i in range(len(words) - n + 1)]
        return [zlib.crc32(r.encode()) % s.buckets for r in runs], len(words)
    rows = {i: buckets(t) for i, t in texts.items()}
    source, wanted = Counter(b for r, _ in rows.values() for b in r), Counter(b for t in target for b in buckets(t)[0])
    all_s, all_t = sum(source.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (all_s + s.buckets) / ((source[b] + 1) * (all_t + s.buckets))))
    out = {}
    for i, (found, n_words) in rows.items():
        h = int(hashlib.sha256(f"{s.seed}:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        out[i] = [n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    order = sorted((i for i in out if out[i][0] >= s.min_words), key=lambda i: (-out[i][3], i))
    for rank, i in enumerate(order[:s.percent * len(order) // 100], 1):
        out[i][4] = rank
    return {i: tuple(v) for i, v in out.items()}


def test_equals_brute_force(spark):
    texts = dict(enumerate(TEXTS))
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, score string")
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    for s in (DrawSettings(), DrawSettings(percent=60, min_words=4, longest=3, buckets=50, seed=7)):
        rows = resample(docs, target, s).collect()
        assert {r.doc_id: tuple(r)[1:] for r in rows} == brute_force(texts, TARGET, s) and len(rows) == len(texts)


def test_overlapping_runs():
    found, = feature_buckets(b"A b--c  D", [run_pattern(2)], 10**6)
    assert found.tolist() == [zlib.crc32(x) % 10**6 for x in (b"a b", b"b c", b"c d")]


def test_empty_tables_and_missing_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(None, "a b " * 20), (None, "a b " * 20), (1, "c " * 20)], "doc_id long, text string")
    assert resample(none, some).count() == 0
    drawn = resample(some, none, DrawSettings(percent=100)).collect()
    assert sorted(r["rank"] for r in drawn) == [1, 2, 3]
