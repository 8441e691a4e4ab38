"""Benchmark leaks and licence notices against brute force on small made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from earshot.llm.decontaminate import find_leaks, likely
from earshot.llm.licence_texts import NOTICES
from earshot.llm.licences import find_notices, stretches

WORDS = [f"{a}{b}" for a in ("an", "the", "on", "wi", "ret", "so") for b in ("ra", "no", "li", "ke", "du", "mo", "st")]


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def test_leaks_are_found_after_edits_and_nothing_else(spark):
    rng = random.Random(2)
    items = [(i, prose(rng, rng.randint(12, 50))) for i in range(40)] + [(90, "so mo"), (91, None), (92, "")]
    docs, planted = [(500, None), (501, ""), (502, "wira " * 3000), (503, "so mo")], {}
    for d in range(240):
        words = prose(rng, rng.randint(0, 300)).split()
        if d % 2:
            item = rng.randrange(40)
            passage = items[item][1].split()
            for _ in range(rng.randint(0, len(passage) // 10)):
                k = rng.randrange(len(passage))
                passage[k:k + 1] = rng.choice([[], ["changed"], [passage[k], "added"]])
            at = rng.randint(0, len(words))
            words[at:at] = [w.upper() + "," for w in passage]
            planted[d] = item
        docs.append((d, " ".join(words)))
    docs.append(docs[5])
    found = {(r.doc_id, r.item_id) for r in find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found <= set(planted.items())
    assert len(found) >= 0.95 * len(planted)
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(spark.createDataFrame(docs[:9], "doc_id long, text string"), none).count() == 0


def test_leaks_are_found_behind_words_of_other_items(spark):
    rng = random.Random(6)
    items = [(i, prose(rng, rng.randint(20, 40))) for i in range(60)] + [(60, "so " * 30)]
    # Another item leads into the first words of each, so shared triples start long before the passage.
    leads = [(100 + i, f"{prose(rng, 20)} {' '.join(text.split()[:4])}") for i, text in items]
    docs = [(i, " ".join(lead.split()[9:20] + text.split())) for (i, text), (_, lead) in zip(items, leads)]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                       spark.createDataFrame(items + leads, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.edits) for r in found.collect()} == {(i, i, 0) for i, _ in items}


def test_inserted_words_count_as_edits(spark):
    words = prose(random.Random(7), 50).split()
    text = " ".join(w if k % 7 else f"{w} added" for k, w in enumerate(words[:-1])) + " " + words[-1]
    found = find_leaks(spark.createDataFrame([(1, f"so it begins {text} and ends")], "doc_id long, text string"),
                       spark.createDataFrame([(2, " ".join(words))], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.n_words, r.edits) for r in found] == [(1, 2, 50, 7)]


def test_only_documents_that_may_leak_are_joined_with_their_texts(spark, capsys):
    docs, ids = spark.range(-50_000, 50_000).withColumnRenamed("id", "doc_id"), spark.range(-3, 400, 4).withColumnRenamed("id", "doc_id")
    kept = [r.doc_id for r in likely(docs.union(docs.filter("doc_id = 5")), ids.union(ids)).collect()]
    assert set(range(-3, 400, 4)) <= set(kept) and kept.count(5) == 2 and len(kept) < 110
    # Rows that share an id are one document, also if only one of them has the passage.
    item = prose(random.Random(3), 30)
    rows = [(1, f"so {item} no"), (1, "so it goes"), (1, None), (None, item), (2, item[:60]), (3, "")]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(9, item)], "item_id long, text string"))
    assert [tuple(r) for r in found.collect()] == [(1, 9, 30, 0)]
    found.explain()
    assert "LeftSemi" in capsys.readouterr().out


def edits_to_part(item, text):
    """Fewest edits from ``item`` to any part of ``text``, by the plain table."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        new = [i]
        for j, other in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (word != other)))
        row = new
    return min(row)


def test_recall_holds_for_long_items_up_to_the_limit(spark):
    rng = random.Random(11)
    vocabulary = [f"{w}{i}" for i in range(20) for w in WORDS]
    items = [(i, rng.choices(vocabulary, k=n)) for i, n in enumerate([10, 20, 30, 40, 41, 60, 120, 250, 500] * 20)]
    docs, want = [], {}
    for i, item in items:
        passage = list(item)
        for place in rng.sample(range(len(item)), int(len(item) * rng.choice([0.1, 0.15, 0.2]))):
            passage[place] = rng.choice(["", "changed", f"{passage[place]} added"])
        words = " ".join([*rng.choices(vocabulary, k=rng.randint(0, 30)), *passage, *rng.choices(vocabulary, k=rng.randint(0, 30))]).split()
        docs.append((i, " ".join(words)))
        distance = edits_to_part(item, words)
        if distance <= len(item) // 5:
            want[i] = distance
    found = {(r.doc_id, r.item_id): r.edits for r in find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id long, text string")).collect()}
    assert {(i, i) for i in want} >= set(found) and all(want[i] == edits for (i, _), edits in found.items())
    for part in range(9):
        group = [i for i in want if i % 9 == part]
        assert sum((i, i) in found for i in group) >= 0.9 * len(group), (part, len(group))


def test_every_notice_is_named_and_prose_is_not(spark):
    rng = random.Random(4)
    docs, want = [(-1, None), (-2, ""), (-3, prose(rng, 400)), (-4, "License"), (-5, "licensed under the sun")], set()
    for i, (name, text) in enumerate((n, t) for n, texts in NOTICES.items() for t in texts):
        docs.append((i, f"{prose(rng, 20)}\n{text.upper()}\n{prose(rng, 9)}"))
        want.add((i, name, 1, 1))
    words = NOTICES["MIT"][-1].split()
    docs.append((100, "\n".join([prose(rng, 8)] + [" ".join(words[k:k + 13]) for k in range(0, len(words), 13)])))
    want.add((100, "MIT", 1, -(-len(words) // 13)))
    got = find_notices(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license, r.line, r.n_lines) for r in got} == want and len(got) == len(want)


def test_notices_are_found_inside_lines_and_over_many(spark):
    rng = random.Random(8)
    mit, isc, bsd = NOTICES["MIT"][-1], NOTICES["ISC"][-1], NOTICES["BSD-3-Clause"][-1]
    docs = [(1, f"Copyright (c) 2020 Ann Example {mit}"), (2, f"{prose(rng, 30)} {isc} {prose(rng, 30)}"),
            (3, "\n * ".join([prose(rng, 5), *(bsd[k:k + 300] for k in range(0, len(bsd), 300))])),
            (4, f"{prose(rng, 12)}. Released under the MIT License. {prose(rng, 12)}"),
            (5, f"{isc}\n\n{mit}\n{isc}"), (6, "the software " * 5000), (7, "This license document is about the terms of use.")]
    got = find_notices(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.license) for r in sorted(got, key=lambda r: (r.doc_id, r.line))] == [
        (1, "MIT"), (2, "ISC"), (3, "BSD-3-Clause"), (4, "MIT"), (5, "ISC"), (5, "MIT"), (5, "ISC")]
    assert find_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def dice(a, b):
    return 2 * (a & b).total() / (a.total() + b.total())


def test_stretches_reach_what_trying_every_stretch_finds():
    rng = random.Random(9)
    for _ in range(300):
        template = Counter(rng.choices(range(6), k=rng.randint(3, 9)))
        pairs = np.array(rng.choices(range(12), k=rng.randint(1, 40)))
        places = np.flatnonzero(np.isin(pairs, list(template)))
        every = [dice(Counter(pairs[a:b + 1].tolist()), template) for a in places for b in places if a <= b]
        found = list(stretches(pairs, places, template, 0.8))
        assert bool(found) == (max(every, default=0) >= 0.8)
        assert all(score == dice(Counter(pairs[a:b + 1].tolist()), template) >= 0.8 for _, score, a, b in found)
