"""Byte-pair encoding and decoding with a published vocabulary.

A word is held as a short array of parts beside an array with the rank of each adjacent pair.
The smallest rank is merged, the boundary is deleted, and only the two neighbouring ranks are
looked up again.  For words of a few letters this scan over one contiguous array is faster than
a heap.  Words longer than ``SCAN_PARTS`` (base64 blobs, unspaced scripts) use a heap, whose cost
does not grow with the square of the length; both give the same parts.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.common import slices

SCAN_PARTS = 64
CACHE_WORDS = 600_000
NO_PAIR = 1 << 60
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for U+0100 onwards.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(others)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for a vocabulary file whose words end in a marker such as ``</w>``."""

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pairs: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            self.pairs[self.ids[left], self.ids[right]] = rank, self.ids[left + right]
        self.tokens = [""] * (1 + max(*self.ids.values(), *self.special.values()))
        for token, i in (self.ids | self.special).items():
            self.tokens[i] = token
        self.letters = byte_letters()
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split.replace("[^\\s", f"[^{SPACE}"))
        names = sorted(self.special, key=len, reverse=True)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self.cache = _Cache(self)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text, as unsigned 32-bit integers.

        Tokens never span white space, so the text is cut there and repeated pieces are encoded once.
        """
        pieces = text.replace("\n", " ").split(" ")
        return np.frombuffer(b"".join(map(self.cache.__getitem__, pieces)), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' own text with a space between tokens, special tokens included."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))

    def piece(self, text: str) -> list[int]:
        """Token ids of a piece of text, special tokens recognised."""
        out: list[int] = []
        for part in self.specials.split(text) if self.specials and "<" in text else (text,):
            if part in self.special:
                out.append(self.special[part])
                continue
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for word in self.words.findall(plain):
                out += self.merge(word)
        return out

    def merge(self, word: str) -> list[int]:
        """Parts of one word after all merges, lowest rank first and leftmost on a tie."""
        letters = [self.letters[b] for b in word.encode()]
        letters[-1] += self.end
        parts = [self.ids[x] for x in letters]
        if len(parts) > SCAN_PARTS:
            return self._merge_long(parts)
        pairs, none = self.pairs, (NO_PAIR, 0)
        ranks = [pairs.get(p, none)[0] for p in zip(parts, parts[1:])]
        while ranks:
            least = min(ranks)
            if least == NO_PAIR:
                break
            i = ranks.index(least)
            parts[i] = pairs[parts[i], parts[i + 1]][1]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = pairs.get((parts[i - 1], parts[i]), none)[0]
            if i < len(ranks):
                ranks[i] = pairs.get((parts[i], parts[i + 1]), none)[0]
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        after = [*range(1, len(parts)), -1]
        before = [-1, *range(len(parts) - 1)]
        waiting = [(self.pairs[p][0], i, *p) for i, p in enumerate(zip(parts, parts[1:])) if p in self.pairs]
        heapq.heapify(waiting)
        while waiting:
            _, i, left, right = heapq.heappop(waiting)
            j = after[i]
            if parts[i] != left or j < 0 or parts[j] != right:
                continue  # one of the two has been merged since
            parts[i], parts[j] = self.pairs[left, right][1], -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (parts[a], parts[b]) in self.pairs:
                    heapq.heappush(waiting, (self.pairs[parts[a], parts[b]][0], a, parts[a], parts[b]))
        return [p for p in parts if p >= 0]


class _Cache(dict):
    """Packed ids of pieces seen before; emptied when full, so memory stays bounded."""

    def __init__(self, bpe: WordBpe) -> None:
        super().__init__()
        self.bpe = bpe

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHE_WORDS:
            self.clear()
        packed = np.asarray(self.bpe.piece(piece), "<u4").tobytes()
        if len(piece) <= 100:
            self[piece] = packed
        return packed


_LOADED: dict[str, WordBpe] = {}


def loaded(vocabulary: str) -> WordBpe:
    """The encoder of a vocabulary, built once in each Python worker."""
    key = hashlib.sha256(vocabulary.encode()).hexdigest()
    if key not in _LOADED:
        _LOADED[key] = WordBpe(vocabulary)
    return _LOADED[key]


def vocabulary_text(path: str | None = None) -> str:
    """A vocabulary file's text; by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Token ids and decoded text of every document: doc_id, ids array<int>, decoded string.

    ``vocabulary`` is a file's path.  A null or empty text has no ids and decodes to an empty text.
    Repeated rows stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_text(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(shared.value)
        for batch in slices(batches):
            ids = [bpe.encode(t or "") for t in batch.column(1).to_pylist()]
            lengths = np.cumsum([0, *map(len, ids)])
            flat = np.concatenate(ids).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(flat)),
                 pa.array([bpe.decode(x) for x in ids], pa.string())], names=["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, ids array<int>, decoded string")


def encode_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Size and digests of every document's ids and decoded text, made where the text is encoded.

    Columns: doc_id, n_tokens, ids_sha256 (over little-endian unsigned 32-bit ids), decoded_sha256.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_text(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(shared.value)
        for batch in slices(batches):
            sizes, ids_sha, text_sha = [], [], []
            for text in batch.column(1).to_pylist():
                ids = bpe.encode(text or "")
                sizes.append(len(ids))
                ids_sha.append(hashlib.sha256(ids).hexdigest())
                text_sha.append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids_sha), pa.array(text_sha)],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
