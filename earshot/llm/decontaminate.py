"""Find documents that repeat benchmark items, exactly or after small edits.

Windows of a document are compared with items by the edit distance between their words.  Long items
are cut into pieces for the search: if a fifth of an item's words changed, no more than a fifth did
in some of its pieces, so the search gets surer with an item's length, not weaker.
A random walk over a window's words (the CGK embedding) turns that distance into a Hamming
distance between longer sequences: both walks repeat or skip words by the same coin flips, so they
fall back into step soon after an edit.  Sampling a few places of the embedded sequences then gives
keys that close pairs often share.  Several walks and samples make it very likely that a pair
shares at least one key, and the exact edit distance to the whole item decides.

Windows are only taken where a document has word triples of some piece.  That loses nothing: up to
a fifth of a piece's words may be changed, which leaves more than a third of its triples whole.
Each of those triples also tells where the piece would start, and a window is taken at every such
start, whatever stands before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm import grams
from earshot.llm.common import saved, slices, utf8
from earshot.llm.toxicity import BREAKS

MIN_WORDS = 8  # shorter items are everyday phrases and never count as leaks
EDITS = 0.2  # words of an item that may be inserted, deleted or replaced
PIECE = 40  # most words of an item that one window covers
GAP = int(EDITS * PIECE)  # words that a window may reach past the end of a text
WALKS, SAMPLES, PLACES = 6, 10, 5
LEAST_BITS, MOST_BITS = 22, 28  # size of a filter; a full one costs time, not results
BLOCK = 20_000  # windows held at once


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of each text, without case and punctuation, and where each row's words start."""
    data, at = utf8(column)
    first, last = grams.runs(BREAKS[data], at)
    return grams.hash_runs(grams.LOWER[data], first, last), np.searchsorted(first, at)


def window_keys(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Sampled keys of the embedded windows of ``length`` words: one row per window, one column per sample."""
    steps, keys = 2 * length, []
    for walk in range(WALKS):
        rng = np.random.default_rng((length, walk))
        places = np.sort(rng.random((SAMPLES, PLACES)) * steps).astype(int)
        key = np.full((len(starts), SAMPLES), np.uint64((length << 8) + walk))
        at = np.zeros(len(starts), np.int64)
        for step, salt in enumerate(rng.integers(0, 2**63, steps, dtype=np.uint64)):
            word = np.where(at < length, words[np.minimum(starts + at, len(words) - 1)], np.uint64(0))
            for sample in np.flatnonzero((places == step).any(axis=1)):
                key[:, sample] = grams.mix(key[:, sample] ^ word) + np.uint64(sample)
            at += (grams.mix(word ^ salt) >> np.uint64(63)).astype(np.int64)
        keys.append(key)
    return np.concatenate(keys, axis=1)


def key_filter(keys: DataFrame) -> np.ndarray:
    """Bits, 64 to a number, that tell which 64-bit values column ``key`` may hold.

    Two bits stand for each value.  There are at least 32 bits a value, up to 2**28 (32 MB) in all.
    """
    bits = min(max(LEAST_BITS, keys.count().bit_length() + 5), MOST_BITS)
    buckets = keys.select(F.explode(F.array("key", F.shiftleft("key", 32))).alias("part")).select(
        F.shiftrightunsigned("part", 64 - bits).alias("bucket"))
    table = buckets.groupBy(F.shiftright("bucket", 6).alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, cast(bucket & 63 as int)))").alias("bits")).toArrow()
    seen = np.zeros(1 << (bits - 6), np.uint64)
    seen[table["at"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return seen


def passes(keys: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Which values the filter may hold; it never misses one that it does."""
    found, shift = np.ones(keys.shape, bool), np.uint64(59 - len(seen).bit_length())
    for part in (keys, keys << np.uint64(32)):
        bucket = part >> shift
        found &= (seen[(bucket >> np.uint64(6)).astype(np.int64)] >> (bucket & np.uint64(63))) & np.uint64(1) > 0
    return found


def placed(triples: np.ndarray, place: np.ndarray | int, size: int) -> np.ndarray:
    """Hashes of word triples together with their places in a piece and its number of words."""
    return grams.mix(triples + (np.asarray(place) + size * 2 * PIECE).astype(np.uint64))


def pieces(n: int) -> np.ndarray:
    """Where the pieces of an item of ``n`` words start, and its end; their sizes differ by one word at most."""
    return np.arange(-(-n // PIECE) + 1) * n // -(-n // PIECE)


def item_words(items: DataFrame) -> DataFrame:
    """Each long enough item's word hashes: item_id, n_words, words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, at = tokens(batch.column(1))
            rows = np.flatnonzero(np.diff(at) >= MIN_WORDS)
            yield pa.RecordBatch.from_pydict({
                "item_id": batch.column(0).take(pa.array(rows)), "n_words": np.diff(at)[rows].astype(np.int32),
                "words": pa.array([words[at[r]:at[r + 1]].tobytes() for r in rows], pa.binary())})

    return items.select(F.col("item_id").cast("long").alias("item_id"), "text").mapInArrow(run, "item_id long, n_words int, words binary")


def item_keys(items: DataFrame) -> DataFrame:
    """Sampled keys of each item's pieces, their word triples, and the triples with their places, told apart by ``kind``.

    ``first`` is where the piece starts in its item and ``size`` its number of words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, n, data in zip(*(batch.column(i).to_pylist() for i in range(3))):
                words, cuts = np.frombuffer(data, np.uint64), pieces(n)
                for first, last in zip(cuts, cuts[1:]):
                    keys = window_keys(words, np.array([first]), int(last - first))[0]
                    own = grams.ngrams(words[first:last], np.array([0, last - first]), 3)[0]
                    every = np.concatenate([keys, own, placed(own, np.arange(len(own)), int(last - first))]).astype(np.int64)
                    kind = np.repeat(["key", "triple", "placed"], [len(keys), len(own), len(own)])
                    yield pa.RecordBatch.from_pydict({
                        "item_id": np.full(len(every), item), "n_words": np.full(len(every), n, np.int32), "key": every, "kind": pa.array(kind.tolist()),
                        "first": np.full(len(every), first, np.int32), "size": np.full(len(every), last - first, np.int32)})

    return items.mapInArrow(run, "item_id long, n_words int, key long, kind string, first int, size int")


def edit_distance(item: np.ndarray, text: np.ndarray) -> int:
    """Fewest word edits that turn ``item`` into some run of words of ``text``."""
    row, steps = np.zeros(len(text) + 1, np.int64), np.arange(len(text) + 1)
    for i, word in enumerate(item, 1):
        new = np.minimum(row + 1, np.concatenate([[i], row[:-1] + (text != word)]))
        row = np.minimum.accumulate(new - steps) + steps
    return int(row.min())


def window_hits(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Windows that may share a sampled key with a piece: doc_id, key, place (the window's first word)."""
    filters = [key_filter(keys.filter(F.col("kind") == kind)) for kind in ("triple", "placed", "key")]
    lengths = np.array(sorted(r["size"] for r in keys.select("size").distinct().collect()), np.int64)  # PIECE of them at most
    shared = docs.sparkSession.sparkContext.broadcast((*filters, lengths))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        in_triples, in_placed, in_keys, sizes = shared.value
        for batch in slices(batches):
            words, at = tokens(batch.column(1))
            triples, from_ = grams.ngrams(words, at, 3)
            row = np.repeat(np.arange(batch.num_rows), np.diff(from_))
            place = np.arange(len(triples)) + (at[:-1] - from_[:-1])[row]  # first word of each triple
            hit = passes(triples, in_triples)
            is_hit = np.zeros(len(words), bool)
            is_hit[place[hit]] = True
            hits = np.concatenate([[0], np.cumsum(is_hit)])
            # A triple equal to the one before it, as in stuttering text, tells no new start.
            hit[1:] &= (triples[1:] != triples[:-1]) | (row[1:] != row[:-1])
            triples, place, begin = triples[hit], place[hit], at[row[hit]]
            # Texts are set apart by zeros, which windows at their ends run into.
            apart = np.zeros(len(words) + GAP * (batch.num_rows + 1), np.uint64)
            apart[np.arange(len(words)) + GAP * np.repeat(np.arange(batch.num_rows), np.diff(at))] = words
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for size in sizes.tolist() if len(triples) else ():
                heads = []
                for k in range(size - 2):
                    opens = passes(placed(triples, k, size), in_placed)
                    heads.append(np.maximum(place[opens] - k, begin[opens]))
                heads = np.unique(np.concatenate(heads))
                doc = np.searchsorted(at, heads, "right") - 1
                last = heads + size
                enough = hits[np.minimum(last, at[doc + 1])] - hits[heads] >= max(1, (1 - 3 * EDITS) * size - 3)
                chosen = np.flatnonzero(enough & (last <= at[doc + 1] + int(EDITS * size)))
                for a in range(0, len(chosen), BLOCK):
                    rows = chosen[a:a + BLOCK]
                    found = window_keys(apart, heads[rows] + GAP * doc[rows], size)
                    which, sample = np.nonzero(passes(found, in_keys))
                    rows = rows[which]
                    yield pa.RecordBatch.from_pydict({"doc_id": ids[doc[rows]], "key": found[which, sample].astype(np.int64),
                                                      "place": heads[rows] - at[doc[rows]]})

    return docs.mapInArrow(windows, "doc_id long, key long, place long")


def likely(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``, and a few others.

    The ids are broadcast as marks, 64 to a row, at places that their hashes give.  However many ids there are, that
    is at most 2**20 rows; a million ids let 1.5 % of the other documents through.
    """
    place, mark = F.expr("shiftrightunsigned(xxhash64(doc_id), 44)"), F.expr("shiftleft(1L, cast(xxhash64(doc_id) & 63 as int))")
    marks = ids.groupBy(place.alias("at")).agg(F.bit_or(mark).alias("marks"))
    return docs.join(F.broadcast(marks), (place == F.col("at")) & (F.col("marks").bitwiseAND(mark) != 0), "left_semi")


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a document and an item it repeats: doc_id, item_id, n_words, edits.

    ``n_words`` is the item's length and ``edits`` the distance of its best match in the document.
    Null and empty texts, rows without an id and items of fewer than 8 words match nothing.  Rows with the same ids
    are treated as one document or item.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null and text is not null")
    items = saved(item_words(items), "benchmark-words")
    keys = saved(item_keys(items), "benchmark-keys")
    # Starts within one reach of each other are looked at together.
    reach = F.floor(F.lit(EDITS) * F.col("n_words")) + 1
    slots = saved(window_hits(docs, keys).join(keys.filter("kind = 'key'"), "key")
                  .select("doc_id", "item_id", reach.alias("reach"), F.floor((F.col("place") - F.col("first")) / reach).alias("slot")).distinct(),
                  "benchmark-slots")
    regions = (slots.join(items, "item_id")
               .groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "words", "reach", "slot")).alias("regions")))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, at = tokens(batch.column(1))
            out = []
            for row, doc in enumerate(batch.column(0).to_pylist()):
                text, best = words[at[row]:at[row + 1]], {}
                for region in batch.column(2)[row].as_py():
                    item, wanted = region["item_id"], np.frombuffer(region["words"], np.uint64)
                    begin = max(0, (region["slot"] - 1) * region["reach"])
                    near = text[begin:(region["slot"] + 2) * region["reach"] + len(wanted)]
                    if best.get((item, region["words"]), 1):
                        edits = 0 if near.tobytes().find(region["words"]) % 8 == 0 else edit_distance(wanted, near)
                        best[item, region["words"]] = min(edits, best.get((item, region["words"]), edits))
                out += [(doc, item, len(data) // 8, edits) for (item, data), edits in best.items() if edits <= int(EDITS * (len(data) // 8))]
            yield pa.RecordBatch.from_pydict({c: pa.array([r[i] for r in out], t) for i, (c, t) in enumerate(
                (("doc_id", pa.int64()), ("item_id", pa.int64()), ("n_words", pa.int32()), ("edits", pa.int32())))})

    # Few documents have a region, so the texts of the others are left out before the join moves them.
    return (likely(docs, slots).join(regions, "doc_id").select("doc_id", "text", "regions")
            .mapInArrow(verify, "doc_id long, item_id long, n_words int, edits int")
            .groupBy("doc_id", "item_id").agg(F.max("n_words").alias("n_words"), F.min("edits").alias("edits")))
