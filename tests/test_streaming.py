"""Streams equal batch: across micro-batches, a restart, a late chunk and replayed deliveries."""

from __future__ import annotations

import tracemalloc

import numpy as np
from pyspark.sql import functions as F
from earshot.operators.backends import ChecksumSpeech, checksum_word
from earshot.sources.tables import read_table


def land(df, folder: str, name: str, table: str = "feed_records") -> None:
    """Write one table file into a landing folder, as a producer would drop it."""
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/_stage_{table}_{name}")
    import glob
    import os
    import shutil
    src = glob.glob(f"{folder.removeprefix('file:')}/_stage_{table}_{name}/part-*.parquet")[0]
    shutil.copy(src, f"{folder.removeprefix('file:')}/{table}-{name}.parquet")
    os.utime(f"{folder.removeprefix('file:')}/{table}-{name}.parquet")


def split_feed(spark, folder):
    feed = read_table(spark, folder, "feed_records")
    cut = feed.agg(F.percentile_approx(F.unix_micros("timestamp"), 0.5).alias("m")).first().m
    first = feed.filter(F.unix_micros("timestamp") < cut)
    second = feed.filter(F.unix_micros("timestamp") >= cut)
    return feed, first, second


class LetterSpeech:
    """A made-up speech backend for the test: each sample is a letter code, the reply is its upper case."""
    stage = "speech"

    def encode(self, samples):
        return samples

    def connect(self):
        def call(samples):
            return 200, "".join(chr(int(round(x * 32768))).upper() for x in samples)
        return call


class _HeardSamples(ChecksumSpeech):
    """Counts the samples it hears."""

    def connect(self):
        reply = super().connect()

        def call(request):
            self.heard.add(len(request))
            return reply(request)

        return call


def test_checksum_of_long_audio_needs_little_memory():
    audio = (np.arange(3_000_000) % 60_000 - 30_000).astype(np.float32) / 32768
    tracemalloc.start()
    word = checksum_word(audio)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert word == f"w{sum((i % 60_000 - 30_000) * (i + 1) for i in range(3_000_000)) % 17:02d}"
    assert peak < audio.nbytes / 2
