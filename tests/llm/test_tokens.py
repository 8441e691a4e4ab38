"""Encoding, decoding and token files against the tokenizers library on small and odd texts."""

from __future__ import annotations

import hashlib
import os
import random
import time
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from earshot.llm import bpe, token_files

# Made up for the test: apostrophes, digits, other scripts, control characters, special tokens.
ODD = [None, "", " ", "Hello,  World's 123 can't éÉ ß", "a<|endoftext|>b <|STARTOFTEXT|>", "'s 'S'LL ...!!! ½ 中文",
       "\x00\x01 \x1c\x1d x\x85y\xa0z q", "é ́x ﬁ İ ΣΑΣ Ⅳ ٣", "ab" * 400, "\U0001f600\U0001f600 ok\tq\r\nz",
       "<|startoftext|><|endoftext|>", "a_b  c.d\n\n\ne"]


@pytest.fixture(scope="module")
def library():
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    t.no_truncation()
    t.no_padding()
    return t


def random_texts(n):
    rng = random.Random(5)
    letters = "aabcdeeinorst'.,-19 \néü<|>Z"
    return ["".join(rng.choices(letters, k=rng.randint(0, 300))) for _ in range(n)]


def test_ids_and_text_equal_the_library(spark, library):
    texts = ODD + random_texts(60)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = {r.doc_id: r for r in bpe.encode_texts(docs).collect()}
    digests = {r.doc_id: r for r in bpe.encode_digests(docs).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert got[i].ids == ids and got[i].decoded == decoded, text
        assert digests[i].n_tokens == len(ids)
        assert digests[i].ids_sha256 == hashlib.sha256(np.asarray(ids, "<u4").tobytes()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_long_words_merge_as_short_ones(monkeypatch):
    model = bpe.WordBpe(bpe.vocabulary_text())
    words = ["".join(random.Random(i).choices("aetinsho", k=40)) for i in range(50)]
    short = [model.merge(w) for w in words]
    monkeypatch.setattr(bpe, "SCAN_PARTS", 1)
    assert [model.merge(w) for w in words] == short


def test_token_files_round_trip(spark, library, tmp_path):
    texts = ODD + random_texts(40)
    rows = [(7 * i % 101, t) for i, t in enumerate(texts)] + [(7, texts[1])]
    path = str(tmp_path / "ids")
    token_files.write_token_ids(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), path)
    at = 0
    got = token_files.token_index(spark, path).orderBy("doc_id", "start").collect()
    for row, (doc_id, text) in zip(got, sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or "")), strict=True):
        ids = np.asarray([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc_id, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    some = token_files.read_documents(spark, path, [14, 21]).collect()
    assert sorted(r.doc_id for r in some) == [14, 21]


def test_no_documents(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode_digests(none).count() == 0
    token_files.write_token_ids(none, str(tmp_path / "none"))
    assert token_files.token_index(spark, str(tmp_path / "none")).count() == 0


def test_words_with_closing_signs_are_encoded_like_the_whole_text():
    import os

    from tokenizers import Tokenizer

    from earshot.llm.bpe import vocabulary_text
    from earshot.llm.token_files import _Pieces

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["", "a, b. c", "a., b", "x_, y", "3, 4. 5", "(a), b", "é, ². é, z", "it's, don't. ", "a.\nb,\nc.",
             " , . ,, .. ", "一, Ⅷ. x", "A, B\t, c.\t d"]
    want = [whole.encode(t, add_special_tokens=False).ids + [2] for t in texts]
    got = [list(memoryview(ids).cast("I")) for ids in _Pieces(vocabulary_text(None)).encode(texts, 2)]
    assert got == want


def test_encoding_keeps_to_the_calling_thread():
    rng = random.Random(3)
    text = " ".join("".join(rng.choices("aetinshor", k=9)) for _ in range(60_000))
    pieces = token_files._Pieces(bpe.vocabulary_text())
    own, all_threads = time.thread_time(), time.process_time()
    pieces.encode([text], 2)
    own, all_threads = time.thread_time() - own, time.process_time() - all_threads
    assert all_threads < 1.3 * own
