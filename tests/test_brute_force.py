"""Jobs without reference SQL, checked against brute-force Python, round trips or held-out accuracy."""

from __future__ import annotations

import io
import json
import re
import struct
import wave
from urllib.parse import unquote_plus

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from earshot.operators.backends import checksum_word
from earshot.operators.claim_model import label_sample
from earshot.plans import jobs
from earshot.sources.tables import read_table
from tests.conftest import canon_rows, data_dir

SF = data_dir("sf0.01")


def test_speech_requests_hold_exact_scaled_samples(spark):
    segs = {(r.session_id, r.window_start): r.audio_data for r in jobs.assemble_audio(spark, SF).collect()}
    reqs = jobs.build_speech_requests(spark, SF).collect()
    assert len(reqs) == len(segs)
    for r in reqs:
        body = json.loads(r.request)
        assert list(body) == ["stt_input"]
        want = (np.asarray(segs[(r.session_id, r.window_start)], dtype=np.float64) / 32768.0).astype(np.float32)
        assert np.array_equal(np.asarray(body["stt_input"], dtype=np.float32), want)


def test_fact_check_queries_decode_to_the_text(spark):
    texts = {(r.session_id, r.window_start): r.text
             for r in jobs.classify_transcripts(spark, SF).filter("is_fake_news").collect()}
    rows = jobs.build_fact_check_queries(spark, SF).collect()
    assert len(rows) == len(texts) > 0
    for r in rows:
        name, _, value = r.query.partition("=")
        assert name == "news_to_check" and unquote_plus(value) == texts[(r.session_id, r.window_start)]


_KEY = re.compile(r'([{,]\s*)([A-Za-z_][A-Za-z0-9_]*)(\s*:)')


def brute_check(value: str | None):
    """A message checked by hand: (reason, session_id, source, samples)."""
    if value is None or not value.strip():
        return "malformed", None, None, None
    try:
        msg = json.loads(_KEY.sub(r'\1"\2"\3', value))
    except ValueError:
        return "malformed", None, None, None
    if not isinstance(msg, dict):
        return "malformed", None, None, None
    sid = msg.get("session_id")
    if not isinstance(sid, str):
        return "missing_session", None, None, None
    audio = msg.get("audio_data")
    if audio is None:
        return "missing_audio", None, None, None
    if not isinstance(audio, list) or not all(
            isinstance(x, int) and not isinstance(x, bool) and -32768 <= x <= 32767 for x in audio):
        return "bad_sample", None, None, None
    src = msg.get("source")
    if src is not None and not isinstance(src, str):
        src = json.dumps(src)
    return None, sid, src, audio


def test_feed_parsing_matches_a_hand_parser(spark):
    for folder in (SF, data_dir("odd")):
        feed = read_table(spark, folder, "feed_records").collect()
        want_valid, want_rejects = [], set()
        for r in feed:
            value = None if r.value is None else bytes(r.value).decode("utf-8", errors="replace")
            reason, sid, src, audio = brute_check(value)
            if reason is None:
                want_valid.append((r.topic, r.partition, r.offset, sid, src, audio))
            else:
                want_rejects.add((r.topic, r.partition, r.offset, reason))
        got = [(r.topic, r.partition, r.seq, r.session_id, r.source, r.audio_data)
               for r in jobs.parse_chunk_feed(spark, folder).collect()]
        assert sorted(got, key=repr) == sorted(want_valid, key=repr)
        rejects = {(r.topic, r.partition, r.offset, r.reason)
                   for r in jobs.quarantine_feed_rejects(spark, folder).collect()}
        assert rejects == want_rejects


def test_feed_health_matches_the_hand_parser(spark):
    from collections import Counter, defaultdict

    from earshot.plans.audits import feed_health

    for folder in (SF, data_dir("odd")):
        rows = read_table(spark, folder, "feed_records").collect()
        copies = Counter((r.topic, r.partition, r.offset) for r in rows)
        first = {}
        for r in rows:
            first.setdefault((r.topic, r.partition, r.offset), r)
        want = defaultdict(Counter)
        for pos, r in first.items():
            value = None if r.value is None else bytes(r.value).decode("utf-8", errors="replace")
            reason = brute_check(value)[0]
            t = want[pos[0]]
            t["messages"] += copies[pos]
            t["positions"] += 1
            t["redelivered"] += copies[pos] - 1
            t["unkeyed"] += r.key is None
            t["valid" if reason is None else reason] += 1
        got = {r.topic: r.asDict() for r in feed_health(spark, folder).collect()}
        assert set(got) == set(want)
        for topic, t in want.items():
            for k in ("messages", "positions", "redelivered", "unkeyed", "valid", "malformed",
                      "missing_session", "missing_audio", "bad_sample"):
                assert got[topic][k] == t[k], (topic, k)


def test_each_chunk_gets_its_own_reply(spark):
    chunks = {(r.session_id, r.seq): r.audio_data for r in read_table(spark, SF, "audio_chunks").collect()}
    got = jobs.enrich_concurrent(spark, SF).collect()
    assert len(got) == len(chunks)
    for r in got:
        samples = np.asarray(chunks[(r.session_id, r.seq)], dtype=np.float64) / 32768.0
        assert (r.status, r.error, r.body) == (200, None, checksum_word(samples))


def test_speech_model_is_deterministic_and_speaks_words(spark):
    a = jobs.transcribe_segments_model(spark, SF)
    b = jobs.transcribe_segments_model(spark, SF)
    assert canon_rows(a.collect()) == canon_rows(b.collect())
    assert a.count() == jobs.assemble_audio(spark, SF).count()
    words = {r.word for r in read_table(spark, SF, "speech_models").select("word").collect()}
    assert {w for r in a.collect() for w in r.text.split()} <= words
    assert a.filter(F.col("text") != "").count() > 0


def test_claim_model_generalises_to_unlabelled_transcripts(spark):
    folder = data_dir("sf0.1")
    scored = jobs.classify_transcripts_model(spark, folder)
    rules = jobs.classify_transcripts(spark, folder).select(
        "session_id", "window_start", F.col("is_fake_news").alias("rule"))
    held = scored.filter(~label_sample(scored)).join(rules, ["session_id", "window_start"])
    total = held.count()
    right = held.filter(F.col("is_fake_news") == F.col("rule")).count()
    assert total > 300 and right / total >= 0.95


def test_wav_export_reads_back(spark):
    segs = {(r.session_id, r.window_start): r.audio_data for r in jobs.assemble_audio(spark, SF).collect()}
    for r in jobs.sink_wav_segments(spark, SF).collect():
        with wave.open(io.BytesIO(bytes(r.wav))) as w:
            assert (w.getframerate(), w.getnchannels(), w.getsampwidth()) == (16000, 1, 2)
            frames = w.readframes(w.getnframes())
        samples = list(struct.unpack(f"<{len(frames) // 2}h", frames))
        assert samples == segs[(r.session_id, r.window_start)]


# Made-up feed messages for the property below: every field may be missing, null, of another
# JSON type or out of range, keys may be unquoted and a message may be cut short.
_samples = st.lists(st.one_of(st.integers(-40000, 40000), st.none(), st.just("7"), st.just(1.5)),
                    max_size=6)
_field = {
    "session_id": st.one_of(st.text(alphabet="s0123456789abcdef", min_size=1, max_size=8), st.none(),
                            st.integers(0, 9)),
    "audio_data": st.one_of(_samples, st.none(), st.integers(0, 3)),
    "source": st.one_of(st.text(alphabet="ab:-1", max_size=5), st.none(), st.integers(0, 99)),
}


@st.composite
def messages(draw):
    body = {k: draw(v) for k, v in _field.items() if draw(st.booleans()) or k != "source"}
    if draw(st.integers(0, 4)) == 0:
        body.pop(draw(st.sampled_from(sorted(body))), None)
    text = json.dumps(body, separators=(",", ":"))
    if draw(st.booleans()):
        text = re.sub(r'"(session_id|audio_data|source)":', r"\1:", text)
    if draw(st.integers(0, 6)) == 0:
        text = text[: draw(st.integers(0, max(0, len(text) - 1)))]
    return text


@settings(max_examples=10, deadline=None)
@given(st.lists(messages(), min_size=20, max_size=40))
def test_feed_checks_match_the_hand_parser_on_generated_messages(spark, values):
    from earshot.sources.feed import check_messages

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    got = {r.i: (r.m.reason, r.m.session_id, r.m.source, r.m.audio_data)
           for r in check_messages(df, out="m").select("i", "m").collect()}
    for i, v in enumerate(values):
        reason, sid, src, audio = brute_check(v)
        assert got[i] == (reason, sid, src, audio), v
