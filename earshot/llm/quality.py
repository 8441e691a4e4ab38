"""Quality scores from naive Bayes features and a linear support-vector machine.

A document is a set of token n-grams.  Each indicator is scaled by how much more often it occurs
in good documents than in bad ones (the log-count ratio), and dual coordinate descent fits a
hinge-loss model on the scaled indicators.  Tokens are runs of letters and digits and runs of
symbols, so broken markup and tables show up as symbol tokens; a token that repeats the one
before it becomes a single "again" token, so stuttering text does too.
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
from earshot.llm.toxicity import BREAKS, distinct, sample

SYMBOLS = BREAKS & ~grams.WHITE
AGAIN = np.uint64(0xA6A1)


@dataclass(frozen=True)
class SvmSettings:
    """``max_rows`` bounds the labelled documents that training reads, chosen by a hash of doc_id."""

    bits: int = 20
    max_rows: int = 16_000
    epochs: int = 8
    smoothing: float = 1.0
    cost: float = 1.0


def features(data: np.ndarray, at: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates of each row's tokens and token pairs, repeats included, and the row of each."""
    low = grams.LOWER[data]
    letters = grams.runs(BREAKS[data], at)
    symbols = grams.runs(~SYMBOLS[data], at)
    first, last = np.concatenate([letters[0], symbols[0]]), np.concatenate([letters[1], symbols[1]])
    order = np.argsort(first, kind="stable")
    first, last = first[order], last[order]
    hashes, starts = grams.hash_runs(low, first, last), np.searchsorted(first, at)
    row = np.repeat(np.arange(len(at) - 1), np.diff(starts))
    if len(hashes) > 1:
        same = row[1:] == row[:-1]
        hashes[1:][same & (hashes[1:] == hashes[:-1])] = AGAIN
        pairs = grams.combine([hashes[:-1][same], hashes[1:][same]])
        index, row = np.concatenate([grams.mix(hashes), pairs]), np.concatenate([row, row[1:][same]])
    else:
        index = grams.mix(hashes)
    return (index >> np.uint64(64 - bits)).astype(np.int32), row


def fit_nbsvm(examples: list[np.ndarray], labels: np.ndarray, s: SvmSettings) -> tuple[np.ndarray, np.ndarray]:
    """Weights per coordinate with the ratio multiplied in and the bias last, and the log-count ratios."""
    size = 1 << s.bits
    counts = [np.full(size, s.smoothing) for _ in range(2)]
    for active, label in zip(examples, labels):
        counts[int(label)][active] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    w, bias, duals = np.zeros(size), 0.0, np.zeros(len(examples))
    sign = np.where(labels > 0, 1.0, -1.0)
    # Unit-length examples keep long documents from dominating.
    scaled = [ratio[a] / max(1e-9, np.sqrt(np.square(ratio[a]).sum())) for a in examples]
    order = np.random.default_rng(1)
    # Both classes weigh the same in total, however rare one is.
    size_of = np.bincount(labels.astype(int), minlength=2).clip(1)
    cost = s.cost * len(labels) / size_of[labels.astype(int)]
    for _ in range(s.epochs):
        for k in order.permutation(len(examples)):
            active, x = examples[k], scaled[k]
            gradient = sign[k] * (w[active] @ x + bias) - 1
            new = min(max(duals[k] - gradient / 2.0, 0.0), cost[k])  # |x|^2 + bias term = 2
            step = (new - duals[k]) * sign[k]
            if step:
                duals[k] = new
                w[active] += step * x
                bias += step
    return np.append(w * ratio, bias).astype(np.float32), ratio.astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, settings: SvmSettings | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Fit on the documents that ``labels`` (doc_id, label) names; returns weights and ratios.

    Documents with a null label are left out.  With no labelled document every weight is zero.
    """
    s = settings or SvmSettings()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(sample(labels, s.max_rows), "doc_id")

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
        w, ratio = fit_nbsvm(active, examples.label.to_numpy(), s)
        return pd.DataFrame({"weights": [w.tobytes()], "ratios": [ratio.tobytes()]})

    model = (rows.select("doc_id", "text", "label").mapInArrow(count, "doc_id long, label int, active binary")
             .groupBy().applyInPandas(fit, "weights binary, ratios binary").collect())
    if not model:
        return np.zeros((1 << s.bits) + 1, np.float32), np.zeros(1 << s.bits, np.float32)
    return np.frombuffer(model[0].weights, np.float32), np.frombuffer(model[0].ratios, np.float32)


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """How likely each document is of good quality: doc_id, score.  An empty text gets the bias alone."""
    bits = len(model[1]).bit_length() - 1
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w, ratio = shared.value
        for batch in slices(batches):
            index, starts = distinct(*features(*utf8(batch.column(1)), bits), batch.num_rows, bits)
            total, length = (np.concatenate([[0.0], np.cumsum(x, dtype=float)]) for x in (w[index], np.square(ratio[index])))
            length = np.sqrt(np.maximum(length[starts[1:]] - length[starts[:-1]], 1e-18))
            margin = (total[starts[1:]] - total[starts[:-1]]) / length + w[-1]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(2 * margin, -30, 30))))],
                                             names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, score double")
