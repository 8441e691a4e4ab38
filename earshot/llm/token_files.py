"""Token-id files: ORC tables whose metadata lets a reader skip what it does not need.

Documents are written in ascending doc_id order, one range of ids per file.  ORC stores the ids
with integer run-length encoding in stripes that tasks read in parallel.  Row indexes hold the
doc_id range of every few thousand rows and Bloom filters answer whether an id can be there, so
``read_documents`` opens only the stripes that hold the documents asked for.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from earshot.llm.bpe import vocabulary_text
from earshot.llm.common import slices

CACHE_WORDS = 1_000_000
FILE_SCHEMA = "doc_id long, ids array<int>, n_ids int, file_no int, start_in_file long"
# A full stop or comma between a letter and a space, where the vocabulary always splits.
CLOSED = re.compile(r"(?<=[^\W\d_])([.,])(?= )")
# One that follows another sign, with which the vocabulary may merge it.
MERGED = re.compile(r"[.,](?= )(?<=[^\w\s].|_.)")
_LOADED: dict[str, "_Pieces"] = {}


class _Pieces(dict):
    """Packed ids of white-space-free pieces, encoded by the tokenizers library when first seen.

    Most pieces differ from known ones only in case or in a closing full stop or comma, which are
    tokens of their own.  Lower-casing first and cutting those off saves most library calls.
    Pieces are encoded one by one: the library spreads a batch over threads of its own, which
    compete with the other tasks of an executor and cost more time than they save.
    """

    def __init__(self, vocabulary: str) -> None:
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        super().__init__()
        # A lower-cased run of letters is one word, so it needs neither normalising nor splitting.
        self.tokenizer, self.letters = (Tokenizer.from_str(vocabulary) for _ in range(2))
        self.letters.normalizer = normalizers.Sequence([])
        self.letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        for tokenizer in (self.tokenizer, self.letters):
            tokenizer.no_truncation()
            tokenizer.no_padding()

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHE_WORDS:
            self.clear()
        tokenizer = self.letters if piece.isalpha() and piece.islower() else self.tokenizer
        packed = self[piece] = array("I", tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        return packed

    def encode(self, texts: list[str], end: int) -> list[bytes]:
        last = array("I", [end]).tobytes()
        return [b"".join(map(self.__getitem__, apart(plain(t).replace("\n", " ")).split(" "))) + last for t in texts]


def apart(text: str) -> str:
    """The text with a space before each full stop or comma that closes a word."""
    if MERGED.search(text):
        return CLOSED.sub(r" \1", text)
    return text.replace(", ", " , ").replace(". ", " . ")


def plain(text: str) -> str:
    """The text lower-cased as the vocabulary's normaliser does, or unchanged where that could differ."""
    low = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
    return text if "<|" in text or not unicodedata.is_normalized("NFC", low) else low


def _pieces(vocabulary: str) -> _Pieces:
    key = hashlib.sha256(vocabulary.encode()).hexdigest()
    if key not in _LOADED:
        _LOADED[key] = _Pieces(vocabulary)
    return _LOADED[key]


def write_token_ids(docs: DataFrame, path: str, vocabulary: str | None = None, end_id: int = 2) -> None:
    """Encode every document, append ``end_id``, and write ORC files to ``path``, a new folder.

    Columns: doc_id, ids array<int>, n_ids, file_no, start_in_file (ids before the document in its file).
    A null or empty text gives ``end_id`` alone.  Null ids come first; rows with equal ids are
    all kept, ordered by their text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_text(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, file_no, before = _pieces(shared.value), TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            packed = pieces.encode([t or "" for t in batch.column(1).to_pylist()], end_id)
            ends = np.cumsum([0, *(len(x) // 4 for x in packed)])
            flat = np.frombuffer(b"".join(packed), "<u4").astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)),
                 pa.array(np.diff(ends).astype(np.int32)), pa.array(np.full(len(packed), file_no, np.int32)),
                 pa.array(before + ends[:-1], pa.int64())],
                names=["doc_id", "ids", "n_ids", "file_no", "start_in_file"])
            before += int(ends[-1])

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, FILE_SCHEMA)
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true")
     .option("orc.row.index.stride", "2000").option("compression", "zstd").orc(path))


def read_documents(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Token ids from the files at ``path``; with ``doc_ids``, only stripes that may hold them are read."""
    files = spark.read.schema(FILE_SCHEMA).orc(path)
    return files if doc_ids is None else files.filter(F.col("doc_id").isin(doc_ids))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in the whole sequence of ids: doc_id, start, n_tokens, ids_crc32.

    ``ids_crc32`` is the unsigned checksum of the ids as little-endian unsigned 32-bit integers.
    """
    files = read_documents(spark, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(1)
            flat, at = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
            sums = [zlib.crc32(flat[a:b].astype("<u4")) for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(at), pa.int64()), pa.array(sums, pa.int64()),
                 batch.column(2), batch.column(3)],
                names=["doc_id", "n_tokens", "ids_crc32", "file_no", "start_in_file"])

    docs = files.drop("n_ids").mapInArrow(run, "doc_id long, n_tokens long, ids_crc32 long, file_no int, start_in_file long")
    sizes = files.groupBy("file_no").agg(F.sum("n_ids").alias("size"))
    # One row per file, so the running total over all files is small.
    before = F.coalesce(F.sum("size").over(Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (docs.join(sizes.select("file_no", before.alias("before")), "file_no")
            .select("doc_id", (F.col("before") + F.col("start_in_file")).alias("start"), "n_tokens", "ids_crc32"))
