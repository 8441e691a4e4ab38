"""Draw the documents that look most like a target text collection.

Words are turned into features by overlapped matching.  Separators shrink to single spaces, so a
run of n words is one pattern, and a match may start inside the match before it.  Each matched span
is hashed into one of a fixed number of buckets.  A bucket's gain tells how much more frequent it is
in the target than in the documents, and a document's weight is the sum of its features' gains.
Noise that depends on the document's id alone turns "take the highest scores" into a weighted draw
without replacement, which a later run repeats exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.llm.common import saved, slices, utf8

# Lower-cases A-Z; every other ASCII character that is not a digit or letter separates words.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


@dataclass(frozen=True)
class DrawSettings:
    percent: int = 10  # of the documents with enough words
    min_words: int = 20
    longest: int = 1  # words in the longest feature
    buckets: int = 10_000
    seed: int = 2024


def run_pattern(n: int) -> regex.Pattern:
    """Matches every run of ``n`` words of a text with single spaces, when matches may overlap."""
    return regex.compile(rb"(?<![^ ])[^ ]++" + rb"(?: [^ ]++)" * (n - 1) + rb"(?![^ ])")


def feature_buckets(text: bytes, patterns: list[regex.Pattern], buckets: int) -> list[np.ndarray]:
    """The bucket of each run of words in UTF-8 ``text``, one array for each pattern."""
    plain = b" ".join(text.translate(_PLAIN).split())
    return [np.fromiter((crc32(m[0]) for m in p.finditer(plain, overlapped=True)), np.uint32) % buckets for p in patterns]


def features(docs: DataFrame, s: DrawSettings) -> DataFrame:
    """Each text's features: doc_id, n_words, n_features, buckets (little-endian 32-bit numbers)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [run_pattern(n) for n in range(1, s.longest + 1)]
        for batch in slices(batches):
            data, at = utf8(batch.column(1))
            found = [feature_buckets(data[a:b].tobytes(), patterns, s.buckets) for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(f[0]) for f in found], pa.int64()), pa.array([sum(map(len, f)) for f in found], pa.int64()),
                 pa.array([np.concatenate(f).astype("<u4").tobytes() for f in found], pa.binary())],
                names=["doc_id", "n_words", "n_features", "buckets"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, buckets binary")


def bucket_totals(rows: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket; every task adds up its own before anything is shuffled."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches, "buckets"):
            data, _ = utf8(batch.column(0))
            total += np.bincount(data.view("<u4"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    sums = rows.select("buckets").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of each bucket's share in ``target`` over its share in ``source``, rounded down."""
    n, s, t = len(source), source.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n)))).astype(np.int64)


def places(rows: DataFrame, *order) -> DataFrame:
    """``rows`` with their place in the given order, from 1, in column ``place``.

    Sorted ranges are numbered in parallel; only the sizes of the ranges are added up in one task.
    """
    at = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "ordered")
    part, within = F.shiftright("at", 33), F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = at.groupBy(part.alias("part")).agg((F.max(within) + 1).alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return at.withColumn("part", part).join(F.broadcast(before), "part").withColumn("place", F.col("before") + within + 1).select(*rows.columns, "place")


def resample(docs: DataFrame, target: DataFrame, settings: DrawSettings | None = None) -> DataFrame:
    """Every document's weight, score and place in the draw: doc_id, n_words, n_features, weight, score, rank.

    ``rank`` counts the drawn documents from the highest score on and is null for all others; equal
    scores go to the smaller id.  Documents with fewer than ``min_words`` words are never drawn.
    Null and empty texts have no features and weight 0.  A null id takes part as an empty one, and
    repeated rows count each.  Without documents the result is empty; with an empty target every
    word counts as equally frequent there.
    """
    s = settings or DrawSettings()
    rows = saved(features(docs, s), "features")
    gains = bucket_gains(bucket_totals(rows, s.buckets), bucket_totals(features(target.select(F.lit(0).alias("doc_id"), "text"), s), s.buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "buckets"):
            data, at = utf8(batch.column(3))
            sums = np.concatenate([[0], np.cumsum(gains[data.view("<u4")])])
            weight = np.diff(sums[at // 4])
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(weight)], names=["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    weighed = rows.mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")
    name = F.concat(F.lit(f"{s.seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    enough = F.col("n_words") >= s.min_words
    drawn = rows.filter(enough).count() * s.percent // 100
    return places(scored, F.when(enough, 0).otherwise(1), F.desc("score"), F.col("doc_id")).select(
        "doc_id", "n_words", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
