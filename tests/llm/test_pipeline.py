"""The whole pipeline over a small folder: what must go is gone, and clean documents stay."""

from __future__ import annotations

import random

from corpus_pipeline import STAGES, run
from earshot.llm.common import saved

# Made-up text: invented words, one of which stands in for an insult.
WORDS = [f"{a}{b}" for a in ("an", "the", "on", "wi", "ret", "so", "ku") for b in ("ra", "no", "li", "ke", "du", "mo", "st")]


def test_pipeline(spark, tmp_path):
    rng = random.Random(6)
    prose = lambda n=60: " ".join(rng.choices(WORDS, k=n))
    docs = [(i, prose() + (" grubnak" if i % 4 == 0 else ""), "en", "s", 0) for i in range(200)]
    item = prose(30)
    docs += [(300, docs[1][1], "en", "s", 0), (301, docs[2][1] + " more", "en", "s", 0), (302, f"{prose()} {item} {prose()}", "en", "s", 0),
             (303, "mail jo@mail.example.com now", "en", "s", 0), (304, None, None, None, None), (305, "", "en", "s", 0)]
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    write(docs, "doc_id long, text string, lang string, source string, n_chars long", "documents")
    write([(i, int(i % 4 == 0), 1) for i in range(160)], "doc_id long, toxic int, quality int", "labels")
    write([(0, item)], "item_id long, text string", "benchmark")
    out = {r.doc_id: r for r in run(spark, str(tmp_path)).collect()}
    assert set(out) == {i for i in range(200) if i % 4} | {303, 304, 305}
    assert "jo@" not in out[303].decoded.replace("</w> ", "") and out[304].ids == []
    assert len(STAGES) == 5


def test_columns_of_any_name_and_empty_tables(spark, tmp_path):
    names = ["source.url", "text", "doc_id", "label", "value", "found", "a`b", "c0", "n_chars"]
    schema = "a string, b string, c long, d int, e string, f int, g int, h int, i int"
    docs = spark.createDataFrame([("u", "some words in a text about nothing at all", 1, 1, "v", 0, 2, 3, 9), ("u", None, 2, 1, "v", 0, 2, 3, 0)], schema).toDF(*names)
    for name, rows in (("labels", "doc_id long, toxic int, quality int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    for table in (docs, docs.limit(0)):
        size = table.count()
        for name, stage in STAGES:
            table = saved(stage(spark, table, str(tmp_path)), name)
            assert table.count() == size
            if name != STAGES[-1][0]:
                assert table.columns == names
