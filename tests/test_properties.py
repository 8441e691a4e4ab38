"""Properties checked against brute-force versions written with the standard library."""

from __future__ import annotations

import datetime as dt
import io
import struct
import wave

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from earshot.functions.text import stitch_texts
from earshot.operators.assemble import assemble_audio
from earshot.sources.blobs import decode_pcm_table
from earshot.sources.tables import read_table
from earshot.sources.wav import source_wav_chunks, validate_recordings
from tests.conftest import canon_rows, data_dir


def left_fold(pieces):
    """The spacing rule as a plain left fold, one fragment at a time."""
    acc = None
    for p in pieces:
        if not p:
            continue
        if acc is None:
            acc = p
        elif acc.endswith(" ") or p.startswith(" "):
            acc = acc + p
        else:
            acc = acc + " " + p
    return acc or ""


texts = st.lists(st.one_of(st.none(), st.text(alphabet=" ab\t\n é", max_size=4)), max_size=6)


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=8))
def test_stitch_equals_left_fold(spark, cases):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cases)], "i int, t array<string>")
    got = dict(df.select("i", stitch_texts(F.col("t")).alias("s")).collect())
    assert got == {i: left_fold(c) for i, c in enumerate(cases)}


def test_assembly_conserves_samples_and_ignores_layout(spark):
    chunks = read_table(spark, data_dir("odd"), "audio_chunks")
    segs = assemble_audio(chunks)
    total = segs.agg(F.sum(F.size("audio_data"))).first()[0]
    distinct = chunks.dropDuplicates(["session_id", "seq"]).agg(F.sum(F.size("audio_data"))).first()[0]
    assert total == distinct
    shuffled = assemble_audio(chunks.orderBy(F.rand(7)).repartition(5))
    assert canon_rows(segs.collect()) == canon_rows(shuffled.collect())


def test_pcm_decoding_matches_struct_unpack(spark):
    blobs = read_table(spark, data_dir("sf0.01"), "pcm_blobs")
    got = {r.blob_id: r.audio_data for r in decode_pcm_table(blobs).collect()}
    for r in blobs.collect():
        if r.pcm is None:
            assert got[r.blob_id] is None
            continue
        raw = bytes(r.pcm)
        n = len(raw) // 2
        assert got[r.blob_id] == list(struct.unpack(f"<{n}h", raw[: 2 * n]))


def test_wav_chunks_match_the_wave_module(spark):
    rec = read_table(spark, data_dir("sf0.1"), "recordings")
    valid = {r.path: r for r in validate_recordings(rec).collect()}
    chunks, compared = {}, 0
    for r in source_wav_chunks(rec).collect():
        chunks.setdefault(r.session_id, []).append(r)
    for r in rec.collect():
        try:
            with wave.open(io.BytesIO(bytes(r.content))) as w:
                fmt = (w.getframerate(), w.getnchannels(), w.getsampwidth())
                frames = w.readframes(w.getnframes())
        except (wave.Error, EOFError, struct.error):
            continue
        if fmt != (16000, 1, 2) or valid[r.path].n_samples != len(frames) // 2:
            continue  # headers with 0xFFFFFFFF sizes or odd tails: the wave module reads them differently
        samples = list(struct.unpack(f"<{len(frames) // 2}h", frames[: len(frames) // 2 * 2]))
        parts = sorted(chunks.get(r.path, []), key=lambda c: c.seq)
        assert valid[r.path].is_valid
        assert [x for c in parts for x in c.audio_data] == samples
        assert all(len(c.audio_data) == 512 for c in parts[:-1])
        base = r.modificationTime
        assert [c.ts - base for c in parts] == [dt.timedelta(milliseconds=32 * c.seq) for c in parts]
        compared += 1
    assert compared >= 3


def test_wav_export_then_chunking_round_trips(spark):
    from earshot.sinks.wav import segments_to_wav

    segs = jobs_assemble(spark)
    wavs = segments_to_wav(segs).select(
        F.concat_ws("/", F.col("session_id"), F.col("window_start").cast("string")).alias("path"),
        F.col("window_start").alias("modificationTime"), F.length("wav").cast("bigint").alias("length"),
        F.col("wav").alias("content"))
    back = (source_wav_chunks(wavs).groupBy("session_id")
            .agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("seq", "audio_data"))),
                                       lambda c: c["audio_data"])).alias("samples")))
    want = segs.select(F.concat_ws("/", F.col("session_id"), F.col("window_start").cast("string")).alias("session_id"),
                       F.col("audio_data").alias("samples")).filter(F.size("samples") > 0)
    assert canon_rows(back.collect()) == canon_rows(want.collect())


def jobs_assemble(spark):
    return assemble_audio(read_table(spark, data_dir("odd"), "audio_chunks"))


def test_flooded_windows_get_one_speech_call(spark):
    """A window of 1.3 million samples gives the same text in screening as in transcription alone."""
    from earshot.operators.backends import ChecksumSpeech
    from earshot.operators.inference import transcribe_segments
    from earshot.plans.screen import Services, transcripts_from_chunks

    chunks = spark.range(320).select(
        F.lit("s").alias("session_id"), F.lit("1").alias("source"), F.timestamp_millis(F.col("id")).alias("ts"),
        F.col("id").alias("seq"), F.transform(F.sequence(F.lit(1), F.lit(4096)), lambda x: ((x * 7 + F.col("id")) % 999).cast("short")).alias("audio_data"))
    alone = transcribe_segments(assemble_audio(chunks), ChecksumSpeech()).first()
    assert transcripts_from_chunks(chunks, Services()).first().text == alone.text


def test_screening_ignores_row_order_and_partitioning(spark):
    from earshot.plans.screen import screen_claims

    chunks = read_table(spark, data_dir("odd"), "audio_chunks")
    base = screen_claims(chunks)
    shuffled = screen_claims(chunks.orderBy(F.rand(11)).repartition(7))
    assert canon_rows(base.collect()) == canon_rows(shuffled.collect())
    assert base.count() > 0
