"""Find secrets in text: known shapes, and literals assigned to names that say what they hold.

Source code and configuration are read as assignments.  Each one gives a name and a value made of
literals and other names.  A name that was assigned before stands for its literal, so a secret is
found where it is written even if only another name gives it away::

    x = "vT9...k2"
    client.password = x

A literal's score is the product of how sensitive the name is and how much the text looks like a
secret.  Prose is no assignment: an unquoted value counts only if it mixes in digits or signs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from earshot.llm.common import slices

KINDS = ("assign", "access", "hex", "named")  # order of spans that start together
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}+")
LEAST = {"assign": 6, "access": 20}

_STRING = r'''"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'|`(?:[^`\\\n]|\\.)*+`'''
_BARE = r"""[^\s"'`,;+#(){}\[\]][^\s"'`,;+#(){}\[\]]*+"""
TERM = re.compile(rf"{_STRING}|{_BARE}")
PAIR = re.compile(rf"""
    (?<![\w$.-])(["'`]?)([^\W\d][\w$.-]*+)\1              # a name, or a quoted key
    (?:[ \t]*:[ \t]*[A-Za-z&][\w<>&.|?]{{0,80}}(?=[ \t]*=[^=]))?  # its type
    [ \t]*(?:=>|:=|=(?![=>~])|:(?![:=]))[ \t]*
    ((?:{_STRING}|{_BARE})(?:[ \t]*\+[ \t]*(?:{_STRING}|{_BARE}))*+)""", re.X)

# Words of a name that tell of a secret, with how surely they do.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "apikey": 1.0, "credential": 0.9, "credentials": 0.9,
    "token": 0.9, "bearer": 0.9, "auth": 0.7, "pass": 0.7, "signature": 0.6, "salt": 0.6, "pin": 0.6, "key": 0.5,
}
TOGETHER = {("api", "key"), ("private", "key"), ("access", "key"), ("signing", "key"), ("encryption", "key"), ("client", "key")}
# What every text with a secret has: a name with such a word before a colon or an equals sign, an access key id or a
# long number.  Arrow searches whole batches for it in one pass, so its syntax is RE2's.
CLUE = rf"""(?i:{"|".join(SENSITIVE)})[^\s"'`:=]*["'`]?[ \t]*[:=]|AKIA[A-Z0-9]{{16}}|[0-9a-f]{{24}}"""
# Words that turn such a name into one about secrets, such as password_file or token_count.
ABOUT = {"count", "length", "len", "size", "file", "path", "dir", "url", "uri", "name", "field", "label", "type", "policy", "hint", "id",
         "expiry", "expires", "ttl", "timeout", "min", "max", "enabled", "required", "public", "prompt", "placeholder"}
EMPTY = re.compile(r"(?i)(?:change|replace|enter|insert)[ _-]?(?:me|this|it|here|with)|your|example|dummy|placeholder|redacted"
                   r"|(?:none|null|undefined|true|false)(?![a-z])|[<$%{\[]|x{3,}|\*{3,}|(.)\1*+$")
ENOUGH = 0.5
LONGEST = 4096  # characters; longer literals are data, not secrets
_WORDS = re.compile(r"[A-Z]?[^\W\d_A-Z]+|[A-Z]+(?![a-z])")


def name_score(name: str) -> float:
    """How sensitive a name is, from 0 to 1, by the words it is made of."""
    words = [w.lower() for w in _WORDS.findall(name)]
    if not ABOUT.isdisjoint(words):
        return 0.0
    if not TOGETHER.isdisjoint(zip(words, words[1:])):
        return 1.0
    return max((SENSITIVE.get(w, 0.0) for w in words), default=0.0)


def literal_score(text: str, quoted: bool) -> float:
    """How much a literal looks like a secret, from 0 to 1, by its length and the kinds of its characters."""
    if not 6 <= len(text) <= LONGEST or EMPTY.match(text):
        return 0.0
    letters, digits = any(c.isalpha() for c in text), any(c.isdigit() for c in text)
    signs = any(not c.isalnum() for c in text.strip(".!?:"))
    cases = text != text.lower() and text[1:] != text[1:].lower()
    if not quoted and not (letters and (digits or cases)):
        return 0.0
    variety = min(1.0, len(set(text)) / 8)
    return min(1.0, 0.4 + 0.2 * (letters + digits + signs + cases) - 0.2 * (" " in text)) * variety


def named_literals(text: str) -> list[tuple[int, int, str, float]]:
    """Literals given to a sensitive name, directly or through other names: start, end, name, score."""
    known: dict[str, tuple[str, bool, tuple[tuple[int, int], ...]]] = {}
    found: dict[tuple[int, int], tuple[float, str]] = {}
    for pair in PAIR.finditer(text):
        name, value, places, quoted = pair[2], "", (), False
        for term in TERM.finditer(text, *pair.span(3)):
            if term[0][0] in "\"'`":
                part, is_quoted, spans = term[0][1:-1], True, ((term.start() + 1, term.end() - 1),)
            else:
                part, is_quoted, spans = known.get(term[0]) or (term[0], False, (term.span(),))
            value, places, quoted = value + part, (*places, *spans), quoted or is_quoted
            if len(value) > LONGEST:
                break
        if len(value) > LONGEST:
            known.pop(name, None)
            continue
        known[name] = value, quoted, places
        sensitive = name_score(name)
        score = sensitive and sensitive * literal_score(value, quoted)
        if score >= ENOUGH:
            for place in places:
                found[place] = max(found.get(place, (0.0, "")), (score, name))
    return [(*place, name, score) for place, (score, name) in found.items() if place[0] < place[1]]


def secret_spans(text: str) -> list[dict]:
    """All secrets of one text in order, as rows of the column that ``find_secrets`` returns."""
    spans = [("assign", *m.span(), None, 1.0) for m in ASSIGN.finditer(text) if len(m[1]) >= LEAST["assign"]]
    spans += [("access", *m.span(), None, 1.0) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST["access"]]
    spans += [("hex", *m.span(), None, 1.0) for m in HEX.finditer(text)]
    spans += [("named", *row) for row in named_literals(text)]
    spans.sort(key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
    return [dict(zip(("kind", "start", "end", "name", "score"), s)) for s in spans]


def find_secrets(docs: DataFrame) -> DataFrame:
    """The secrets of every document: doc_id, spans (array of kind, start, end, name, score).

    ``start`` and ``end`` count code points, the end not included.  Kinds: ``assign`` (a value after
    password, secret, token or api key, with that word), ``access`` (an access key id), ``hex`` (a
    long lower-case hexadecimal number) and ``named`` (a literal given to a sensitive name, which
    ``name`` holds).  One literal can have several kinds.  Null and empty texts have no spans, and
    each row is answered by itself, repeated or without an id.
    """
    row = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("name", pa.string()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column(1)
            clues = pc.match_substring_regex(texts, CLUE).to_pylist()
            found = [secret_spans(texts[i].as_py()) if clue else [] for i, clue in enumerate(clues)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(row))], names=["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, spans array<struct<kind: string, start: bigint, end: bigint, name: string, score: double>>")
