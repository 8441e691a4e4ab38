"""Secret scans on short made-up source, configuration and prose; every credential is invented for the test."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from earshot.llm.credentials import CLUE, SENSITIVE, TOGETHER, find_secrets, secret_spans

KEY = "AKIA" + "Q7" * 8
HEX = "0123456789abcdef" * 2

NAMED = [
    ('x = "vT9plk2Qz"\nclient.password = x', ["vT9plk2Qz"]),
    ('first = "abc1"\nother = first\npwd = other + "def2GH"', ["abc1", "def2GH"]),
    ('{"apiKey": "abcDEF123456", "user": "anna1"}', ["abcDEF123456"]),
    ('let signing_key: &str = "k3yM4terial!";', ["k3yM4terial!"]),
    ("credentials:\n  auth_pass: s3cretValue9", ["s3cretValue9"]),
    ("AUTH_TOKEN => 'zz9PluralZa'", ["zz9PluralZa"]),
    ('password = "changeme"; token = "${TOKEN}"; secret = "<your secret>"', []),
    ("password_file: /etc/app/pw1\ntoken_count = 1234567a", []),
    ("They kept the secret: nobody knew. The key: patience.", []),
    ('if password == "hunter2xyz": pass', []),
    ('password = "never closed', []),
]


@pytest.mark.parametrize("text, expected", NAMED)
def test_named_literals(text, expected):
    assert [text[s["start"]:s["end"]] for s in secret_spans(text) if s["kind"] == "named"] == expected


def known_shapes(text):
    """The fixed patterns, written out and filtered afterwards."""
    found = [("assign", m) for m in re.finditer(
        r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", text, re.I | re.A) if len(m[2]) >= 6]
    found += [("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    order = ["assign", "access", "hex"]
    return [(k, *m.span()) for k, m in sorted(found, key=lambda f: (f[1].start(), order.index(f[0])))]


def test_known_shapes_equal_plain_patterns(spark):
    texts = [None, "", "é😀 token=" + HEX, f"x{HEX}g {HEX[:23]} {KEY} {KEY[:19]} AKIA{KEY}", f"API_KEY='{KEY}' apikey:short toKen=abcdefgh",
             "password=secret=token=abcdef", "token = a\ntoken=abcdef" * 3, f"secret:{HEX}" * 2000]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, texts[2], 0)] * 2
    out = find_secrets(spark.createDataFrame(rows, "doc_id long, text string, spans int")).collect()
    assert len(out) == len(rows)
    for row in out:
        text = texts[2 if row.doc_id is None else row.doc_id] or ""
        assert [(s.kind, s.start, s.end) for s in row.spans if s.kind != "named"] == known_shapes(text)


def test_long_texts_take_linear_time():
    for text in ("g" * 10**6, '="' * 10**5, "a = a+a\n" * 10**4, "a:" * 10**5, '"\\' * 10**5):
        assert secret_spans(text) == []


def has_clue(texts):
    return pc.match_substring_regex(pa.array(texts, pa.string()), CLUE).to_pylist()


def test_only_texts_with_a_clue_are_searched():
    assert has_clue(["", None, "The author said: keep the keys, pass the salt; x = no.", "a = b: c", f"{KEY[:19]} {HEX[:23]}"]) == [False, None, False, False, False]
    assert has_clue(["x\nclient.Password : y", '"api\u212aEY" = 3', "pwd_été`\t=> 1", f"a{KEY}b", f"g{HEX[:24]}g"]) == [True] * 5


def test_every_text_with_a_secret_has_a_clue(spark):
    rng = random.Random(5)
    names = [*SENSITIVE, *("_".join(pair) for pair in TOGETHER), "x", "é", "api\u212aey", "Auth.Token", "my-PIN", "$salt"]
    parts = [" ", "\t", "\n", '"', "'", "`", "=", ":", ":=", "=>", ": &str =", " + ", ";", KEY, KEY[:19], HEX, HEX[:23], "vT9plk2Qz", '"k3yM4terial!"']
    texts = ["".join(rng.choice(names if rng.random() < 0.3 else parts) for _ in range(rng.randint(1, 9))) for _ in range(20_000)]
    want = [[(s["kind"], s["start"], s["end"], s["name"]) for s in secret_spans(text)] for text in texts]
    assert 2000 < sum(map(bool, want)) < 18_000
    assert all(clue or not spans for spans, clue in zip(want, has_clue(texts)))
    rows = [(i, text) for i, text in enumerate(texts[:2000])]
    got = find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: [(s.kind, s.start, s.end, s.name) for s in r.spans] for r in got} == dict(enumerate(want[:2000]))
