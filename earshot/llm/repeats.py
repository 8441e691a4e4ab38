"""Remove long byte strings that occur more than once, by sorted suffixes.

All starts of 400-byte strings cannot be sorted in one place, so strings that could be equal are
first brought together.  Each string is represented by the smallest hash of its 64-byte pieces,
which depends on nothing outside the string.  Neighbouring starts mostly share it and form one
segment.  Segments that occur whole more than once are repeats already.  Only different segments
with the same hash need a closer look, and their texts go to the same task.

There a suffix array is built in two stages.  Starts whose byte is not larger than the next one are
sorted directly; all others follow from those by one scan over the buckets of first bytes.  Equal
strings are then neighbours, found by comparing common prefixes.

A passage that very many documents share, each with its own surroundings, gives more different
segments than one task can sort.  Such a crowd is spread by what its strings have in common around
the smallest piece: first for blocks of neighbouring starts, then, where blocks with one core still
differ, for every start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm import grams
from earshot.llm.common import saved, slices, utf8

LENGTH = 400  # a multiple of 8
PIECE = 64
CHUNK_BYTES = 1 << 20
BLOCK = 16  # neighbouring starts of a crowd that are compared together at first
PLACE = (1 << 24) - 1


def smallest_pieces(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Running sums and factors of ``data``, and each string's smallest piece hash and its first place."""
    window = length - PIECE + 1
    sums, back = grams.prefix_sums(data)
    pieces = grams.mix((sums[PIECE:] - sums[:-PIECE]) * back[:len(data) - PIECE + 1])
    n = len(pieces)
    # The place in the low bits makes the first of equal hashes the smallest.
    value = (pieces & ~np.uint64(PLACE)) | (np.arange(n, dtype=np.uint64) & np.uint64(PLACE))
    blocks = np.pad(value, (0, -n % window), constant_values=np.uint64(2**64 - 1)).reshape(-1, window)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(after[:n - window + 1], before[window - 1:n])
    starts = np.arange(len(least))
    place = starts + (((least & np.uint64(PLACE)).astype(np.int64) - starts) & PLACE)
    return sums, back, pieces[place], place


def segments(data: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of string starts in one text that share their smallest piece hash.

    ``loops`` marks runs in which a string may equal another of the same run.
    """
    sums, back, key, place = smallest_pieces(data, length)
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    last = np.append(first[1:] - 1, len(key) - 1)
    context = grams.mix((sums[last + length] - sums[first]) * back[first] + (last - first).astype(np.uint64))
    return {"key": key[first].view(np.int64), "context": context.view(np.int64), "first": first, "last": last,
            "loops": place[first] != place[last]}


def blocks_of_starts(data: np.ndarray, at: np.ndarray, length: int, width: int) -> dict[str, np.ndarray]:
    """Runs of up to ``width`` starts within rows, by how far the smallest piece lies behind the start.

    Equal strings have it at the same distance, so they lie in blocks with an equal ``core``: a hash of
    the bytes that all strings of a block have in common.  Blocks with an equal ``whole`` are equal.
    """
    sums, back, _, place = smallest_pieces(data, length)
    starts = np.arange(len(place))
    row = np.searchsorted(at, starts, "right") - 1
    starts = starts[starts + length <= at[row + 1]]
    row, place = row[starts], place[starts]
    block = (place - starts) // width
    edge = np.flatnonzero((np.diff(row) != 0) | (np.diff(place) != 0) | (np.diff(block) != 0)) + 1
    begin = np.concatenate([[0], edge])
    first, last = starts[begin], starts[np.append(edge, len(starts)) - 1]
    row, place, block = row[begin], place[begin], block[begin]
    a, b = place - block * width, place - (block + 1) * width + 1 + length
    core = grams.mix((sums[b] - sums[a]) * back[a] + block.astype(np.uint64))
    whole = grams.mix((sums[last + length] - sums[first]) * back[first] + (place - first).astype(np.uint64))
    return {"row": row, "a": first - at[row], "b": last - at[row], "core": core.view(np.int64), "whole": whole.view(np.int64)}


def repeated_starts(raw: bytes, first: np.ndarray, last: np.ndarray, length: int) -> np.ndarray:
    """Which positions of ``raw`` start a string that another one equals; only first..last of each range count."""
    text = np.frombuffer(raw, np.uint8)
    direct = np.append(text[:-1] <= text[1:], True)
    places = np.flatnonzero(direct)
    # Each range goes on to a directly sorted start, so that the starts before it can follow from it.
    end = places[np.searchsorted(places, last)]
    mark = np.zeros(len(text) + 1, np.int64)
    mark[first] += 1
    np.add.at(mark, end + 1, -1)
    used = np.cumsum(mark[:-1]) > 0
    wanted = np.zeros(len(text) + 1, np.int64)
    wanted[first] += 1
    np.add.at(wanted, last + 1, -1)
    wanted = np.cumsum(wanted[:-1]) > 0

    chosen = np.flatnonzero(used & direct)
    chosen = chosen[np.argsort(text[chosen], kind="stable")]
    bounds = np.searchsorted(text[chosen], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    suffixes = []
    for byte in range(256):
        own = sorted(chosen[bounds[byte]:bounds[byte + 1]].tolist(), key=lambda i: raw[i:i + length])
        bucket = np.concatenate([*induced[byte], np.array(own, np.int64)])
        suffixes.append(bucket)
        earlier = bucket[bucket > 0] - 1
        earlier = earlier[used[earlier] & (text[earlier] > byte)]
        if len(earlier):
            earlier = earlier[np.argsort(text[earlier], kind="stable")]
            cuts = np.flatnonzero(np.diff(text[earlier])) + 1
            for part in np.split(earlier, cuts):
                induced[text[part[0]]].append(part)
    order = np.concatenate(suffixes)
    order = order[wanted[order]]

    eight = np.ndarray((max(0, len(text) - 7),), "<u8", raw, strides=(1,))
    a, b = order[:-1], order[1:]
    for step in range(0, length, 8):
        same = eight[a + step] == eight[b + step]
        a, b = a[same], b[same]
    found = np.zeros(len(text), bool)
    found[a] = found[b] = True
    return found


def _runs(flags: np.ndarray) -> np.ndarray:
    """First and last positions of the runs of true flags, one row each."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return edges.reshape(-1, 2) - [0, 1]


def crowd_repeats(texts: DataFrame, length: int) -> DataFrame:
    """Starts of repeated strings in crowded segments (key, context, bytes): key, context, a, b.

    No group is gathered anywhere: strings meet as hashes, which are only counted.
    """
    def blocks(rows: DataFrame, width: int) -> DataFrame:
        def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "bytes"):
                found = blocks_of_starts(*utf8(batch.column(3)), length, width)
                row = pa.array(found["row"])
                yield pa.RecordBatch.from_pydict({
                    "key": batch.column(0).take(row), "context": batch.column(1).take(row),
                    "a": found["a"] + batch.column(2).to_numpy()[found["row"]], "b": found["b"] + batch.column(2).to_numpy()[found["row"]],
                    "core": found["core"], "whole": found["whole"]})

        parts = saved(rows.select("key", "context", "at", "bytes").mapInArrow(
            split, "key long, context long, a long, b long, core long, whole long"), "crowd-blocks")
        shared = parts.groupBy("key", "core").agg(F.count("*").alias("n"), (F.min("whole") != F.max("whole")).alias("differ"))
        # Saved first: Spark can then split the blocks of a very common core over several tasks of the join.
        shared = saved(shared.filter("n > 1").drop("n"), "crowd-cores")
        return parts.join(shared, ["key", "core"]).select("key", "context", "a", "b", "differ")

    coarse = saved(blocks(texts.withColumn("at", F.lit(0).cast("long")), BLOCK), "crowd-shared")
    rest = texts.join(coarse.filter("differ"), ["key", "context"]).select(
        "key", "context", F.col("a").alias("at"),
        F.expr(f"substring(bytes, cast(a + 1 as int), cast(b - a + {length} as int))").alias("bytes"))
    return coarse.filter("not differ").unionByName(blocks(rest, 1)).drop("differ")


def repeated_runs(docs: DataFrame, length: int = LENGTH, crowd_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Starts of repeated strings: doc (a hash of id and text), runs (first and last starts); several rows a document.

    Different segments with one piece hash are sorted together up to ``crowd_bytes``, and spread beyond.
    """
    docs = docs.select(F.xxhash64("doc_id", "text").alias("doc"), "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, at = utf8(batch.column(1))
            found, owner = [], []
            for row in np.flatnonzero(np.diff(at) >= length):
                found.append(segments(data[at[row]:at[row + 1]], length))
                owner.append(np.full(len(found[-1]["key"]), row))
            if found:
                columns = {c: pa.array(np.concatenate([f[c] for f in found])) for c in found[0]}
                yield pa.RecordBatch.from_pydict({"doc": batch.column(0).take(pa.array(np.concatenate(owner)))} | columns)

    parts = saved(docs.mapInArrow(cut, "doc long, key long, context long, first long, last long, loops boolean"), "segments")
    keys = parts.groupBy("key").agg(F.count("*").alias("n"), F.max("loops").alias("loop")).filter("n > 1 or loop").select("key")
    parts = saved(parts.join(keys, "key", "left_semi"), "repeated-segments")
    place = F.struct("doc", "first", "last")
    contexts = saved(parts.groupBy("key", "context").agg(F.min(place).alias("place"), F.max(place).alias("other"), F.max("loops").alias("loops"))
                     .select("key", "context", "place", "loops", (F.col("place") != F.col("other")).alias("copied")), "contexts")
    size = F.sum(F.col("place.last") - F.col("place.first") + length)
    unclear = contexts.join(contexts.groupBy("key").agg(F.count("*").alias("n"), F.max("loops").alias("loop"), (size > crowd_bytes).alias("crowd"))
                            .filter("n > 1 or loop").select("key", "crowd"), "key")
    wanted = unclear.groupBy("place.doc").agg(F.collect_list(F.struct("key", "context", "place.first", "place.last", "crowd")).alias("wanted"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, at = utf8(batch.column(1))
            lists = batch.column(2)
            rows = lists.flatten()
            key, context, first, last, crowd = (rows.field(i) for i in range(5))
            start = at[np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))]
            a, b = start + first.to_numpy(), start + last.to_numpy() + length
            texts = [data[i:j].tobytes() for i, j in zip(a, b)]
            yield pa.RecordBatch.from_arrays([key, context, pa.array(texts, pa.binary()), crowd], names=["key", "context", "bytes", "crowd"])

    texts = saved(docs.join(wanted, "doc").select("doc", "text", "wanted").mapInArrow(
        extract, "key long, context long, bytes binary, crowd boolean"), "segment-texts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finish(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
            sizes = np.array([len(r[2]) for r in rows])
            begin = np.cumsum(sizes) - sizes
            found = repeated_starts(b"".join(r[2] for r in rows), begin, begin + sizes - length, length)
            runs = [_runs(found[a:a + n]) for a, n in zip(begin, sizes)]
            row = np.repeat(np.arange(len(rows)), [len(r) for r in runs])
            first, last = np.concatenate(runs).T
            return pa.RecordBatch.from_pydict({
                "key": np.array([r[0] for r in rows])[row], "context": np.array([r[1] for r in rows])[row], "a": first, "b": last})

        rows: list[tuple[int, int, bytes]] = []
        size = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if rows and row[0] != rows[-1][0] and size >= CHUNK_BYTES:
                    yield finish(rows)
                    rows, size = [], 0
                if not rows or row[:2] != rows[-1][:2]:  # rows repeated in full bring the same segment twice
                    rows.append(row)
                    size += len(row[2])
        if rows:
            yield finish(rows)

    partly = (texts.filter("not crowd").drop("crowd").repartition("key").sortWithinPartitions("key", "context")
              .mapInArrow(compare, "key long, context long, a long, b long"))
    partly = partly.unionByName(crowd_repeats(texts.filter("crowd").drop("crowd").distinct(), length))
    partly = partly.groupBy("key", "context").agg(F.collect_list(F.struct("a", "b")).alias("runs"))
    whole = contexts.filter("copied").select(
        "key", "context", F.array(F.struct(F.lit(0).cast("long").alias("a"), F.expr("place.last - place.first").alias("b"))).alias("runs"))
    partly = partly.join(contexts.filter("copied").select("key", "context"), ["key", "context"], "left_anti")
    return parts.join(whole.unionByName(partly), ["key", "context"]).select(
        "doc", F.expr("transform(runs, r -> struct(first + r.a as first, first + r.b as last))").alias("runs"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, crowd_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Each document without the bytes of any ``length``-byte string that also starts elsewhere.

    Columns: doc_id, kept (binary; a cut can fall inside a character), n_bytes, n_removed, n_spans.
    Matches stay within documents and are judged on the input.  Null text counts as empty.  Rows
    that repeat both id and text are one document and don't count as each other's copies.
    """
    spans = repeated_runs(docs, length, crowd_bytes).groupBy("doc").agg(F.flatten(F.collect_list("runs")).alias("runs"))
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc")).join(spans, "doc", "left").select("doc_id", "text", "runs")

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, at = utf8(batch.column(1))
            kept, removed, count = [], [], []
            for row, runs in enumerate(batch.column(2)):
                text = data[at[row]:at[row + 1]]
                if runs.is_valid:
                    first, last = (runs.values.field(i).to_numpy() for i in range(2))
                    cover = np.zeros(len(text) + 1, np.int64)
                    np.add.at(cover, first, 1)
                    np.add.at(cover, last + length, -1)
                    gone = np.cumsum(cover[:-1]) > 0
                    removed.append(int(gone.sum()))
                    count.append(len(_runs(gone)))
                    text = text[~gone]
                else:
                    removed.append(0)
                    count.append(0)
                kept.append(text.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), pa.array(np.diff(at)), pa.array(removed, pa.int64()), pa.array(count, pa.int64())],
                names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return rows.mapInArrow(strip, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, kept binary, n_bytes long, n_removed long, n_spans long")
