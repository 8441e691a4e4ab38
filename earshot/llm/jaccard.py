"""Link texts whose sets of word 5-grams have a Jaccard similarity of 0.75 or more.

The join is exact.  An inverted index lists, for each rare shingle, the sets that hold it near the
front of their rarity order; similar sets must meet in such a list.  Two relations between sets
save most of the work:

* Within a list, sets are compared block by block.  A block is skipped when the sizes or the
  positions of its entries leave no room for enough common shingles.
* Answers carry over between similar sets.  Each list first links its sets to a few leaders.  What
  is connected by then needs no further comparison, so a group of near copies costs about one
  comparison for each copy and not one for each pair.  A second pass compares the sets that are
  still apart.

Equal sets are one set throughout.  Shingles and sets are named by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm import grams
from earshot.llm.common import saved, slices, utf8
from earshot.llm.components import components
from earshot.llm.decontaminate import key_filter, passes

SHINGLE = 5
BITS = 1024
BLOCK = 512
MOST = 1 << 20  # shingles in more sets than this count as equally frequent


def shingle_sets(column: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Each text's sorted distinct shingles, and a hash that names the whole set."""
    words, at = grams.words(*utf8(column))
    found, starts = grams.ngrams(words, at, SHINGLE)
    sets = [np.unique(found[a:b]) for a, b in zip(starts, starts[1:])]
    for row in np.flatnonzero((np.diff(at) < SHINGLE) & (np.diff(at) > 0)):
        sets[row] = grams.combine([words[k:k + 1] for k in range(at[row], at[row + 1])])
    names = [grams.mix(x * grams._ODD).sum(dtype=np.uint64) ^ np.uint64(len(x)) for x in sets]
    return sets, np.array(names, np.uint64).view(np.int64)


def need(n: np.ndarray | int) -> np.ndarray | int:
    """Fewest shingles that a set of ``n`` shares with any similar set."""
    return -(-3 * n // 4)


def _bitmaps(sets: list[np.ndarray]) -> list[bytes]:
    """A bit per bucket that an odd number of shingles fall into: maps differ in no more bits than sets in shingles."""
    return [np.packbits(np.bincount((x >> np.uint64(54)).astype(np.int64), minlength=BITS).astype(np.uint8) & 1).tobytes() for x in sets]


def rare_entries(docs: DataFrame) -> DataFrame:
    """Sets that may have a partner, each with the index entries it needs: name, n, entries(token, rest).

    Only the smaller-hashed half of a set's shingles is looked at; similar sets share at least a
    quarter of either set's size there.  ``rest`` counts the shingles from an entry to the end.
    """
    def half(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in slices(batches):
            sets, names = shingle_sets(batch.column(0))
            new = [i for i, name in enumerate(names.tolist()) if len(sets[i]) and not (name in done or done.add(name))]
            if new:
                parts = [sets[i][:len(sets[i]) - need(len(sets[i])) + max(1, len(sets[i]) // 4)] for i in new]
                sizes = [len(p) for p in parts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(parts).view(np.int64)), pa.array(np.repeat(names[new], sizes)),
                     pa.array(np.repeat([len(sets[i]) for i in new], sizes).astype(np.int32))], names=["token", "name", "n"])
            if len(done) > 1_000_000:
                done.clear()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep shingles of two or more sets, with that number; rows come sorted by shingle and set."""
        carry = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)]
        flushed = False  # whether rows of the carried shingle were already sent on

        def send(columns: list[np.ndarray], known_full: bool) -> Iterator[pa.RecordBatch]:
            token, name, n = columns
            start = np.flatnonzero(np.append(True, token[1:] != token[:-1]))
            sizes = np.diff(np.append(start, len(token)))
            if known_full:
                sizes[0] = MOST
            df = np.repeat(np.minimum(sizes, MOST), np.diff(np.append(start, len(token)))).astype(np.int32)
            keep = df > 1
            if keep.any():
                yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (name, n, token, df)], names=["name", "n", "token", "df"])

        for batch in batches:
            new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            token, name, n = (np.concatenate(x) for x in zip(carry, new))
            if not len(token):
                continue
            once = np.append(True, (token[1:] != token[:-1]) | (name[1:] != name[:-1]))
            token, name, n = token[once], name[once], n[once]
            cut = int(np.searchsorted(token, token[-1]))
            if cut:
                yield from send([token[:cut], name[:cut], n[:cut]], flushed)
                flushed = False
            carry = [token[cut:], name[cut:], n[cut:]]
            if len(carry[0]) > MOST:
                yield from send([x[:-1] for x in carry], True)
                carry, flushed = [x[-1:] for x in carry], True
        if len(carry[0]):
            yield from send(carry, flushed)

    shared = (docs.select("text").mapInArrow(half, "token long, name long, n int")
              .repartition("token").sortWithinPartitions("token", "name")
              .mapInArrow(count, "name long, n int, token long, df int"))
    least = F.greatest(F.lit(1), F.expr(f"{need_sql('n')} div 4"))
    return (shared.groupBy("name", "n").agg(F.sort_array(F.collect_list(F.struct("df", "token"))).alias("common"))
            .filter(F.size("common") >= least)
            .select("name", F.transform(F.slice("common", F.lit(1), F.size("common") - least + 1),
                                        lambda x, i: F.struct(x["token"].alias("token"), (F.size("common") - i).alias("rest"))).alias("entries")))


def need_sql(n: str) -> str:
    return f"((3 * {n} + 3) div 4)"


def _candidates(index: DataFrame, leaders: bool) -> DataFrame:
    """Pairs of sets (a < b) of different groups that share an index list and could be similar.

    With ``leaders``, every set of a list is only paired with one leader that it could be similar to.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[tuple[int, int]] = set()

        def similar(x: dict[str, np.ndarray], y: dict[str, np.ndarray]) -> np.ndarray:
            n, m = x["n"][:, None], y["n"][None]
            least, most = np.minimum(n, m), np.maximum(n, m)
            fits = (4 * least >= 3 * most) & (x["group"][:, None] != y["group"][None])
            fits &= np.minimum(x["rest"][:, None], y["rest"][None]) >= np.maximum(1, least // 4)
            i, j = np.nonzero(fits)
            apart = np.bitwise_count(x["bits"][i] ^ y["bits"][j]).sum(axis=1, dtype=np.int64)
            fits[i, j] = 7 * apart <= x["n"][i] + y["n"][j]
            return fits

        def pairs(rows: dict[str, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            order = np.lexsort((rows["name"], -rows["rest"], rows["n"]))
            rows = {k: v[order] for k, v in rows.items()}
            blocks = [{k: v[a:a + BLOCK] for k, v in rows.items()} for a in range(0, len(order), BLOCK)]
            if leaders:
                heads: list[dict[str, np.ndarray]] = []
                for block in blocks:
                    open_ = np.arange(len(block["name"]))
                    for head in heads:
                        if len(open_) and 4 * head["n"].max() >= 3 * block["n"].min():
                            fits = similar({k: v[open_] for k, v in block.items()}, head)
                            hit = fits.any(axis=1)
                            yield block["name"][open_[hit]], head["name"][fits[hit].argmax(axis=1)]
                            open_ = open_[~hit]
                    rest = {k: v[open_] for k, v in block.items()}
                    fits, left, chosen = similar(rest, rest), np.ones(len(open_), bool), []
                    for _ in range(len(open_)):
                        degree = np.where(left, (fits & left).sum(axis=1), -1)
                        head = int(degree.argmax())
                        if degree[head] <= 0:
                            break
                        mine = fits[head] & left
                        yield rest["name"][mine], np.full(mine.sum(), rest["name"][head])
                        left &= ~mine
                        left[head] = False
                        chosen.append(head)
                    chosen = np.append(np.array(chosen, int), np.flatnonzero(left))
                    heads.append({k: v[chosen] for k, v in rest.items()})
                    heads = [h for h in heads if len(h["name"])]
            else:
                for i, x in enumerate(blocks):
                    for y in blocks[i:]:
                        if 4 * x["n"].max() < 3 * y["n"].min():
                            break  # later blocks hold only larger sets
                        a, b = np.nonzero(similar(x, y))
                        yield x["name"][a], y["name"][b]

        def finish(columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            token, name, group, n, rest, bits = columns
            new = []
            for part in np.split(np.arange(len(token)), np.flatnonzero(np.diff(token)) + 1):
                if len(part) > 1 and (group[part] != group[part[0]]).any():
                    rows = {"name": name[part], "group": group[part], "n": n[part].astype(np.int64), "rest": rest[part], "bits": bits[part]}
                    for a, b in pairs(rows):
                        fresh = {(min(p), max(p)) for p in zip(a.tolist(), b.tolist())} - sent
                        sent.update(fresh)
                        new += fresh
            if len(sent) > 1_000_000:
                sent.clear()
            if new:
                a, b = zip(*new)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

        carry: list[np.ndarray] | None = None
        for batch in batches:
            if batch.num_rows:
                new = [c.to_numpy(zero_copy_only=False) for c in batch.columns[:5]]
                new.append(np.frombuffer(utf8(batch.column(5))[0], np.uint64).reshape(-1, BITS // 64))
                columns = new if carry is None else [np.concatenate(x) for x in zip(carry, new)]
                cut = int(np.searchsorted(columns[0], columns[0][-1]))
                if cut:
                    yield from finish([c[:cut] for c in columns])
                carry = [c[cut:] for c in columns]
        if carry is not None:
            yield from finish(carry)

    return (index.select("token", "name", "group", "n", "rest", "bits").repartition("token").sortWithinPartitions("token")
            .mapInArrow(scan, "a long, b long").distinct())


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sets are similar."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "x"):
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= 75 * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda name, column: sets.select(F.col("name").alias(name), F.col("shingles").alias(column))
    return pairs.join(side("a", "x"), "a").join(side("b", "y"), "b").select("a", "b", "x", "y").mapInArrow(check, "a long, b long")


def similar_groups(docs: DataFrame) -> DataFrame:
    """Each document's group of linked texts: doc_id, n_shingles, component_id (the group's smallest doc_id).

    Texts are compared by their distinct runs of five lower-cased words; a shorter text is one run.
    Null texts and texts without words have no shingles and are linked with nothing.
    """
    def size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets, names = shingle_sets(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names), pa.array([len(x) for x in sets], pa.int64())],
                                             names=["doc_id", "name", "n_shingles"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sizes = saved(docs.mapInArrow(size, "doc_id long, name long, n_shingles long"), "set-sizes")
    entries = saved(rare_entries(docs), "rare-entries")
    wanted = docs.sparkSession.sparkContext.broadcast(key_filter(entries.select(F.col("name").alias("key"))))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in slices(batches):
            sets, names = shingle_sets(batch.column(0))
            new = [i for i in np.flatnonzero(passes(names.view(np.uint64), wanted.value)) if not (names[i] in done or done.add(names[i]))]
            if new:
                chosen = [sets[i] for i in new]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[new]), pa.array([len(x) for x in chosen], pa.int32()),
                     pa.array([x.tobytes() for x in chosen], pa.binary()), pa.array(_bitmaps(chosen), pa.binary())],
                    names=["name", "n", "shingles", "bits"])

    sets = saved(docs.select("text").mapInArrow(collect, "name long, n int, shingles binary, bits binary")
                 .join(entries, "name").dropDuplicates(["name"]), "sets")
    index = sets.select("name", "n", "bits", F.inline("entries")).select("token", "name", F.col("name").alias("group"), "n", "rest", "bits")
    links = saved(_verified(_candidates(index, leaders=True), sets), "leader-links")
    groups = components(links)
    index = index.drop("group").join(groups.select(F.col("node").alias("name"), "root"), "name", "left").withColumn(
        "group", F.coalesce("root", "name"))
    links = links.unionByName(saved(_verified(_candidates(index, leaders=False), sets), "other-links"))
    groups = components(links).select(F.col("node").alias("name"), "root")

    member = sizes.join(groups, "name", "left").select("doc_id", "n_shingles", F.coalesce("root", "name").alias("group"))
    first = member.filter("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return (member.filter("n_shingles > 0").join(first, "group").select("doc_id", "n_shingles", "component_id")
            .unionByName(member.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))))
