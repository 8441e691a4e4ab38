"""Toxicity scores from an online logistic regression with per-coordinate learning rates.

Features are hashed words, their first letters (so inflected forms share evidence), word pairs and
skip-grams (pairs around one word), each counted once per document.  The FTRL-proximal update
gives every coordinate its own rate and keeps weights at exactly zero until the evidence outweighs
an L1 penalty.  The few weights left are a small array that every scoring task receives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm import grams
from earshot.llm.common import slices, utf8

# Bytes between words: everything in ASCII but letters and digits.  Other scripts' bytes are letters.
BREAKS = np.ones(256, bool)
BREAKS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
STEM = 4  # bytes of a word's first letters


@dataclass(frozen=True)
class FtrlSettings:
    """``max_rows`` bounds the labelled documents that training reads, chosen by a hash of doc_id.

    Training passes over them ``epochs`` times, or more often until it has made ``least_updates``.
    """

    bits: int = 20
    max_rows: int = 16_000
    epochs: int = 3
    least_updates: int = 20_000
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.1


def features(data: np.ndarray, at: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates of each row's words, stems, word pairs and skip-grams, repeats included, and the row of each."""
    first, last = grams.runs(BREAKS[data], at)
    hashes = grams.hash_runs(grams.LOWER[data], first, last)
    starts = np.searchsorted(first, at)
    row = np.repeat(np.arange(len(at) - 1), np.diff(starts))
    long = last - first > STEM
    stems = grams.combine([grams.hash_runs(grams.LOWER[data], first[long], first[long] + STEM)])
    found, rows = [hashes, stems], [row, row[long]]
    for gap in (1, 2):
        if len(hashes) > gap:
            same = row[gap:] == row[:-gap]
            skip = np.full(same.sum(), gap, np.uint64)
            found.append(grams.combine([hashes[:-gap][same], hashes[gap:][same], skip]))
            rows.append(row[gap:][same])
    index = (np.concatenate(found) >> np.uint64(64 - bits)).astype(np.int32)
    return index, np.concatenate(rows)


def distinct(index: np.ndarray, row: np.ndarray, n_rows: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct coordinates in one array, and where rows start."""
    keys = np.unique((row.astype(np.int64) << bits) | index)
    return (keys & ((1 << bits) - 1)).astype(np.int32), np.searchsorted(keys >> bits, np.arange(n_rows + 1))


def fit_ftrl(examples: list[np.ndarray], labels: np.ndarray, s: FtrlSettings) -> np.ndarray:
    """Weights fitted to examples, each an array of active coordinates; the last entry is the bias."""
    size = (1 << s.bits) + 1
    z, n = np.zeros(size), np.zeros(size)
    bias = np.array([size - 1], np.int32)
    order = np.random.default_rng(1)

    def weights(i: np.ndarray) -> np.ndarray:
        penalty = np.where(i == size - 1, 0.0, s.l1)
        pull = np.sign(z[i]) * np.maximum(np.abs(z[i]) - penalty, 0)
        return -pull / ((s.beta + np.sqrt(n[i])) / s.alpha + s.l2)

    for _ in range(max(s.epochs, -(-s.least_updates // len(examples)))):
        for k in order.permutation(len(examples)):
            i = np.concatenate([examples[k], bias])
            w = weights(i)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[k]
            squared = gradient * gradient
            rate = (np.sqrt(n[i] + squared) - np.sqrt(n[i])) / s.alpha
            z[i] += gradient - rate * w
            n[i] += squared
    return weights(np.arange(size)).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, settings: FtrlSettings | None = None) -> np.ndarray:
    """Fit on the documents that ``labels`` (doc_id, label) names and return the dense weights.

    Documents with a null label are left out; of several labels for one document the largest counts.
    Without any labelled document the weights are zero.
    """
    s = settings or FtrlSettings()
    known = sample(labels, s.max_rows)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(known, "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            index, starts = distinct(*features(*utf8(batch.column(1)), s.bits), batch.num_rows, s.bits)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2),
                 pa.array([index[a:b].tobytes() for a, b in zip(starts, starts[1:])], pa.binary())],
                names=["doc_id", "label", "active"])

    def fit(examples: pd.DataFrame) -> pd.DataFrame:
        examples = examples.sort_values(["doc_id", "active"])
        active = [np.frombuffer(x, np.int32) for x in examples.active]
        w = fit_ftrl(active, examples.label.to_numpy(float), s)
        kept = np.flatnonzero(w).astype(np.int32)
        return pd.DataFrame({"at": [kept.tobytes()], "weight": [w[kept].tobytes()]})

    model = (rows.select("doc_id", "text", "label").mapInArrow(count, "doc_id long, label int, active binary")
             .groupBy().applyInPandas(fit, "at binary, weight binary").collect())
    weights = np.zeros((1 << s.bits) + 1, np.float32)
    for row in model:
        weights[np.frombuffer(row["at"], np.int32)] = np.frombuffer(row["weight"], np.float32)
    return weights


def sample(labels: DataFrame, max_rows: int) -> DataFrame:
    """About ``max_rows`` labelled documents at most, chosen by a hash of their id: doc_id, label."""
    known = (labels.filter("doc_id is not null and label is not null")
             .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("label").cast("int").alias("label")))
    share = min(1.0, max_rows / max(1, known.count()))
    return known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))


def probabilities(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """How likely each text is toxic; an empty text gets the bias alone."""
    bits = int(len(weights) - 1).bit_length() - 1
    index, row = features(*utf8(column), bits)
    used = weights[index] != 0
    index, starts = distinct(index[used], row[used], len(column), bits)
    total = np.concatenate([[0.0], np.cumsum(weights[index], dtype=float)])
    return 1 / (1 + np.exp(-np.clip(total[starts[1:]] - total[starts[:-1]] + weights[-1], -30, 30)))


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """The probability that each document is toxic: doc_id, score."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(probabilities(batch.column(1), shared.value))],
                                             names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, score double")


def drop_toxic(docs: DataFrame, weights: np.ndarray, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose probability exceeds ``threshold``, all columns kept.

    A model that learned from no labels gives 0.5 to every text and so drops nothing.
    """
    shared, at = docs.sparkSession.sparkContext.broadcast(weights), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, f"c{at}"):
            yield batch.filter(pa.array(probabilities(batch.column(at), shared.value) <= threshold))

    plain = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))  # any column name is allowed, dots included
    return plain.mapInArrow(run, plain.schema).toDF(*docs.columns)
