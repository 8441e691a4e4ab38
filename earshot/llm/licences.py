"""Find licence notices by their likeness to known ones, wherever they stand in a text.

A stretch of a document is compared with a template by the Dice coefficient of their word pairs:
twice the pairs in common over the pairs in both.  The coefficient bounds how long a stretch can be
and how many pairs it must share, so a template is only tried where enough of its pairs lie close
together, and lines or punctuation play no part.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm import grams
from earshot.llm.common import slices, utf8
from earshot.llm.licence_texts import NOTICES
from earshot.llm.toxicity import BREAKS

LEAST_DICE = 0.8


def word_pairs(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each word and the one behind it, and the first and last-plus-one bytes of all words."""
    first, last = grams.runs(BREAKS[data], at)
    hashes = grams.hash_runs(grams.LOWER[data], first, last)
    return (grams.combine([hashes[:-1], hashes[1:]]) if len(hashes) > 1 else hashes[:0]), first, last


def likeliest_end(pairs: list[int], template: Counter) -> tuple[float, int, int]:
    """The coefficient, pairs in common and length of the beginning of ``pairs`` most like ``template``."""
    left, size, shared, best = dict(template), template.total(), 0, (0.0, 0, 0)
    for length, pair in enumerate(pairs, 1):
        if left.get(pair):
            left[pair] -= 1
            shared += 1
            best = max(best, (2 * shared / (length + size), shared, length))
    return best


def stretches(pairs: np.ndarray, places: np.ndarray, template: Counter, least_dice: float) -> Iterator[tuple[int, float, int, int]]:
    """Stretches like ``template``: shared pairs, coefficient, first and last pair; they don't overlap.

    ``places`` are the positions in ``pairs`` that hold one of the template's pairs.
    """
    size = template.total()
    least, most = int(np.ceil(size * least_dice / (2 - least_dice) - 1e-9)), int(size * (2 - least_dice) / least_dice + 1e-9)
    starts = np.flatnonzero(np.searchsorted(places, places + most) - np.arange(len(places)) >= least)
    k = 0
    while k < len(starts):
        near = starts[k:np.searchsorted(places[starts], places[starts[k]] + most)]
        ends = np.arange(near[0], np.searchsorted(places, places[near[-1]] + most))
        length = places[ends] - places[near][:, None] + 1
        # Every template pair counts here, however often it comes, so no coefficient is above its bound.
        shared = np.minimum(ends - near[:, None] + 1, size)
        bound = np.where((length > 0) & (length <= most), 2 * shared / (np.maximum(length, 1) + size), 0).max(axis=1)
        best, first = (0.0, 0, 0), 0
        for i in np.argsort(-bound, kind="stable"):
            if bound[i] < least_dice or bound[i] <= best[0]:
                break
            start = int(places[near[i]])
            found = likeliest_end(pairs[start:start + most].tolist(), template)
            if found[0] > best[0]:
                best, first = found, start
        if best[0] >= least_dice:
            yield best[1], best[0], first, first + best[2] - 1
            k = int(np.searchsorted(places[starts], first + best[2]))
        else:
            k += len(near)


def find_notices(docs: DataFrame, notices: Mapping[str, list[str]] = NOTICES, least_dice: float = LEAST_DICE) -> DataFrame:
    """Notices found in the texts: doc_id, license, dice, line (from 0), n_lines.

    Of overlapping finds the one that shares most word pairs with its template stays (on a tie the
    likeliest, then the first by name).  Null and empty texts have none; repeated rows are each reported.
    """
    templates = []
    for name in sorted(notices):
        for text in notices[name]:
            raw = np.frombuffer(text.encode(), np.uint8)
            templates.append((name, Counter(word_pairs(raw, np.array([0, len(raw)]))[0].tolist())))
    known = np.array(sorted(set().union(*(t for _, t in templates))), np.uint64)
    member = np.array([[pair in t for pair in known.tolist()] for _, t in templates])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, at = utf8(batch.column(1))
            pairs, first, last = word_pairs(data, at)
            if not len(pairs):
                continue
            owner = np.searchsorted(at, first, "right") - 1
            slot = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
            hits = np.flatnonzero((known[slot] == pairs) & (owner[1:] == owner[:-1]))
            found = []
            for (name, template), has in zip(templates, member):
                places = hits[has[slot[hits]]]
                for row in np.split(places, np.flatnonzero(np.diff(owner[places])) + 1) if len(places) else []:
                    found += [(-shared, -score, name, a, b) for shared, score, a, b in stretches(pairs, row, template, least_dice)]
            taken = np.zeros(len(first), bool)
            kept = []
            for _, score, name, a, b in sorted(found):
                if not taken[a:b + 2].any():
                    taken[a:b + 2] = True
                    kept.append((a, b, name, -score))
            if kept:
                a, b, names, scores = zip(*sorted(kept))
                breaks = np.flatnonzero(data == 10)
                own = owner[list(a)]
                line = np.searchsorted(breaks, first[list(a)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(own)), pa.array(names), pa.array(scores, pa.float64()),
                     pa.array((line - np.searchsorted(breaks, at[own])).astype(np.int32)),
                     pa.array((np.searchsorted(breaks, last[np.array(b) + 1]) - line + 1).astype(np.int32))],
                    names=["doc_id", "license", "dice", "line", "n_lines"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, license string, dice double, line int, n_lines int")
