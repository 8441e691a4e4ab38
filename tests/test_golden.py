"""Golden cases for the operators, on small rows built here (odd rows included)."""

from __future__ import annotations

import datetime as dt
import struct
import wave
import io

import pytest
from pyspark.sql import functions as F

from earshot.functions.pcm import pcm_to_samples, scale_to_float, wav_header
from earshot.functions.text import stitch_texts
from earshot.operators.assemble import assemble_audio
from earshot.operators.inference import decode_fact_check, flag_from_reply
from earshot.operators.stitch import stitch_transcripts
from earshot.schemas import AUDIO_CHUNKS
from earshot.sinks.wav import segments_to_wav
from earshot.sources.feed import check_messages
from earshot.sources.wav import parse_wav, source_wav_chunks, validate_recordings

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


FEED_CASES = [
    ('{"source":"a","audio_data":[1,-2],"session_id":"s"}', None),
    ('{source:"0",audio_data:[1, 2],session_id:"s"}', None),
    ('{"source":7,"audio_data":[],"session_id":"s","x":1}', None),
    ('{ "session_id" : "s",\n "audio_data" : [ 3 ] }', None),
    ('{"source":"a","source":"b","audio_data":[1],"session_id":"s"}', None),
    ('{"source":"a","audio_data":[40000],"session_id":"s"}', "bad_sample"),
    ('{"source":"a","audio_data":["7"],"session_id":"s"}', "bad_sample"),
    ('{"source":"a","audio_data":[1,null],"session_id":"s"}', "bad_sample"),
    ('{"source":"a","audio_data":[1.5],"session_id":"s"}', "bad_sample"),
    ('{"source":"a","audio_data":[1]}', "missing_session"),
    ('{"source":"a","audio_data":[1],"session_id":null}', "missing_session"),
    ('{"source":"a","audio_data":[1],"session_id":5}', "missing_session"),
    ('{"source":"a","session_id":"s"}', "missing_audio"),
    ('{"source":"a","audio_data":null,"session_id":"s"}', "missing_audio"),
    ('{"source":', "malformed"),
    ('[1,2]', "malformed"),
    ('', "malformed"),
    (None, "malformed"),
]


def test_feed_validation(spark):
    df = spark.createDataFrame([(v,) for v, _ in FEED_CASES], "value string")
    got = check_messages(df, out="m").select("m").collect()
    assert [r.m.reason for r in got] == [r for _, r in FEED_CASES]
    valid = [r.m for r in got if r.m.reason is None]
    assert [v.source for v in valid] == ["a", "0", "7", None, "b"]
    assert [v.audio_data for v in valid] == [[1, -2], [1, 2], [], [3], [1]]


def chunks_df(spark, rows):
    return spark.createDataFrame(rows, AUDIO_CHUNKS)


def test_assembly_each_chunk_once_and_repeat_tail(spark):
    rows = [("s", "z", at(0), 0, [1, 2]), ("s", "a", at(1), 1, [3]), ("t", "m", at(2), 2, [9]),
            ("s", "b", at(3.999), 3, [4, 5]), ("s", "c", at(4), 4, [6]),
            ("s", "a", at(1), 1, [3])]  # an exact repeat counts once
    df = chunks_df(spark, rows)
    got = {(r.session_id, r.window_start.second): (r.source, r.n_chunks, r.audio_data)
           for r in assemble_audio(df).collect()}
    assert got == {("s", 0): ("z", 3, [1, 2, 3, 4, 5]), ("s", 4): ("c", 1, [6]), ("t", 0): ("m", 1, [9])}
    tail = {(r.session_id, r.window_start.second): r.audio_data
            for r in assemble_audio(df, repeat_tail=True).collect()}
    assert tail[("s", 0)] == [1, 2, 3, 3, 4, 5, 4, 5]
    assert tail[("s", 4)] == [6]


def test_assembly_keeps_null_first_source_and_empty_chunks(spark):
    rows = [("s", None, at(0), 5, []), ("s", "x", at(0), 6, [7]), ("s", "y", at(2), 1, [8])]
    r = assemble_audio(chunks_df(spark, rows)).collect()[0]
    assert (r.source, r.n_chunks, r.audio_data) == (None, 3, [7, 8])


def test_normalisation_is_exact(spark):
    df = spark.createDataFrame([([-32768, 0, 1, 16384, 32767],)], "a array<smallint>")
    got = df.select(scale_to_float("a").alias("f")).first().f
    assert got == [-1.0, 0.0, 0.000030517578125, 0.5, 0.999969482421875]


STITCH_CASES = [
    (["a", "b"], "a b"), (["a ", "b"], "a b"), (["a", " b"], "a b"), (["a ", " b"], "a  b"),
    (["a\n", "b"], "a\n b"), (["a\t", "b"], "a\t b"), ([""], ""), (["a", "", "b"], "a b"),
    ([None, "a", None], "a"), ([None], ""), (["\"q\"", "b "], "\"q\" b "),
]


@pytest.mark.parametrize("pieces,expected", STITCH_CASES)
def test_stitch_rule(spark, pieces, expected):
    df = spark.createDataFrame([(pieces,)], "t array<string>")
    assert df.select(stitch_texts(F.col("t")).alias("s")).first().s == expected


def test_stitch_transcripts_windows_and_sources(spark):
    rows = [("s", at(0), at(4), None, "a "), ("s", at(4), at(8), "x", " b"), ("s", at(16), at(20), "y", ""),
            ("s", at(20), at(24), "z", "c"), ("s", at(4), at(8), "x", " b")]
    df = spark.createDataFrame(rows, "session_id string, window_start timestamp, window_end timestamp, "
                                     "source string, text string")
    got = sorted((r.window_start.second, r.source, r.n_fragments, r.text)
                 for r in stitch_transcripts(df).collect())
    assert got == [(0, None, 3, "a  b"), (20, "z", 1, "c")]


@pytest.mark.parametrize("body,flag", [("true", True), ("untrue", True), (" true\n", True),
                                       ('{"fake":false,"ok":true}', True), ("false", False),
                                       ("True", False), ("", False), (None, False)])
def test_classifier_reply_rule(spark, body, flag):
    df = spark.createDataFrame([(body,)], "b string")
    assert df.select(flag_from_reply(F.col("b")).alias("f")).first().f is flag


@pytest.mark.parametrize("body,expected", [
    ('{"is_fake_news":true,"fact_source":"u"}', (True, "u", False)),
    ('{"is_fake_news":"true"}', (True, None, False)),
    ('{"is_fake_news":"TRUE","fact_source":5}', (True, None, False)),
    ('{"is_fake_news":false}', (False, None, False)),
    ('{"is_fake_news":null}', (False, None, False)),
    ("{}", (False, None, False)),
    ('{"is_fake_news":true}\n', (True, None, False)),
    ("oops", (None, None, True)),
    ("", (None, None, True)),
    ("[{}]", (None, None, True)),
])
def test_fact_check_reply_decoding(spark, body, expected):
    df = spark.createDataFrame([(body,)], "b string")
    r = df.select(decode_fact_check(F.col("b")).alias("v")).first().v
    assert (r.is_fake_news, r.fact_source, r.decode_error) == expected


def test_pcm_decoding(spark):
    df = spark.createDataFrame([(bytes.fromhex("0100FFFF0080FF7F"),), (bytes.fromhex("010002"),),
                                (b"",), (None,)], "pcm binary")
    got = [r.a for r in df.select(pcm_to_samples(F.col("pcm")).alias("a")).collect()]
    assert got == [[1, -1, -32768, 32767], [1], [], None]


def test_wav_export_bytes(spark):
    seg = spark.createDataFrame([("s", T0, [1, -1, -32768, 32767])],
                                "session_id string, window_start timestamp, audio_data array<smallint>")
    wav = bytes(segments_to_wav(seg).first().wav)
    assert wav.hex().upper() == ("524946462C00000057415645666D74201000000001000100803E0000007D0000"
                                 "0200100064617461080000000100FFFF0080FF7F")
    with wave.open(io.BytesIO(wav)) as w:
        assert (w.getframerate(), w.getnchannels(), w.getsampwidth()) == (16000, 1, 2)
        assert struct.unpack("<4h", w.readframes(4)) == (1, -1, -32768, 32767)


def make_wav(samples, rate=16000, channels=1, bits=16, extra=b"", data_size=None) -> bytes:
    """A WAV file made up for the test, optionally with a chunk before the data."""
    pcm = struct.pack(f"<{len(samples)}h", *samples)
    hdr = bytearray(wav_header(len(samples), rate))
    hdr[22:24] = channels.to_bytes(2, "little")
    hdr[34:36] = bits.to_bytes(2, "little")
    if data_size is not None:
        hdr[40:44] = data_size.to_bytes(4, "little")
    return bytes(hdr[:36]) + extra + bytes(hdr[36:]) + pcm


def test_wav_header_checks_and_chunking(spark):
    files = [
        ("a.wav", make_wav(list(range(1100)))),
        ("b.wav", make_wav([5, 6, 7], extra=b"LIST" + (4).to_bytes(4, "little") + b"INFO")),
        ("c.wav", make_wav([1, 2], data_size=0xFFFFFFFF) + b"\x07"),
        ("d.wav", make_wav([1, 2], rate=8000)),
        ("e.wav", b""),
        ("f.wav", make_wav([1])[:30]),
        ("g.wav", make_wav([])),
    ]
    rows = [(p, T0, len(b), b) for p, b in files]
    rec = spark.createDataFrame(rows, "path string, modificationTime timestamp, length bigint, content binary")
    info = {r.path: (r.is_valid, r.sample_rate, r.n_samples) for r in validate_recordings(rec).collect()}
    assert info == {"a.wav": (True, 16000, 1100), "b.wav": (True, 16000, 3), "c.wav": (True, 16000, 2),
                    "d.wav": (False, 8000, None), "e.wav": (False, None, None),
                    "f.wav": (False, None, None), "g.wav": (True, 16000, 0)}
    chunks = source_wav_chunks(rec).collect()
    a = sorted((r.seq, r.source, len(r.audio_data), r.ts) for r in chunks if r.session_id == "a.wav")
    assert [(s, src, n) for s, src, n, _ in a] == [(0, "0", 512), (1, "1", 512), (2, "2", 76)]
    assert a[2][3] == T0.replace(tzinfo=None) + dt.timedelta(milliseconds=64)
    assert {r.session_id for r in chunks} == {"a.wav", "b.wav", "c.wav"}
    assert parse_wav(make_wav([1, 2]))[0]["n_samples"] == 2
