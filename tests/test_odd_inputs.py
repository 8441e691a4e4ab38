"""Odd but possible inputs: each case has one right answer that a looser check would miss."""

from __future__ import annotations

import datetime as dt
import struct
from pyspark.sql import functions as F

from earshot.operators.inference import decode_fact_check
from earshot.plans.audits import retry_report
from earshot.sources.feed import check_messages
from earshot.sources.wav import validate_recordings


def test_feed_messages_are_exactly_one_json_object(spark):
    # Messages made up for the test.
    good = b'{"session_id":"s","source":"a","audio_data":[1,-2]}'
    cases = {
        good: (None, "a", [1, -2]), good + b" junk": ("malformed", None, None), good + good: ("malformed", None, None),
        good + b"," + good: ("malformed", None, None), good.replace(b'"a"', b'"\xff"'): ("malformed", None, None),
        b'{"session_id":"s","audio_data":"x","audio_data":[1,2]}': (None, None, [1, 2]),
        b'{"session_id":"s","source":12345678901234567890.10,"audio_data":[]}': (None, "12345678901234567890.1", []),
        b'{"session_id":1,"audio_data":[]}': ("missing_session", None, None),
        b'{"session_id":"s","audio_data":[1.5]}': ("bad_sample", None, None), b"": ("malformed", None, None),
    }
    rows = [(bytearray(k),) for k in cases]
    out = check_messages(spark.createDataFrame(rows, "raw binary").withColumn("value", F.col("raw").cast("string"))).collect()
    assert [(r._m.reason, r._m.source, r._m.audio_data) for r in out] == list(cases.values())


def test_fact_check_replies_are_exactly_one_json_object(spark):
    bodies = ['{"is_fake_news":true} x', '{"is_fake_news":{"a":1,"a":2}}', '{"is_fake_news":"True","fact_source":"u"}', "{}", "[]", None]
    out = spark.createDataFrame([(b,) for b in bodies], "b string").select(decode_fact_check(F.col("b")).alias("d")).collect()
    assert [(r.d.is_fake_news, r.d.decode_error) for r in out] == [
        (None, True), (False, False), (True, False), (False, False), (None, True), (None, True)]


def test_corrupt_wav_rate_marks_the_file_invalid(spark):
    head = b"RIFF" + struct.pack("<I", 36) + b"WAVEfmt " + struct.pack("<IHHIIHH", 16, 1, 1, 0xFFFFFFFF, 0, 2, 16) + b"data\0\0\0\0"
    row = validate_recordings(spark.createDataFrame([("a", bytearray(head))], "path string, content binary")).first()
    assert (row.is_valid, row.sample_rate, row.channels) == (False, None, 1)


def test_only_a_later_success_recovers_a_call(spark):
    at = lambda s: dt.datetime(2026, 3, 2, 0, 0, s)
    rows = [("speech", "a", at(0), 200, at(1)), ("speech", "a", at(0), 500, at(2)),
            ("speech", "b", at(0), None, at(1)), ("speech", "b", at(0), 200, at(2))]
    out = retry_report(spark.createDataFrame(rows, "stage string, session_id string, window_start timestamp, status int, sent_at timestamp"))
    assert {r.session_id: r.recovered for r in out.collect()} == {"a": False, "b": True}


OBJECT = '{"session_id":"s","audio_data":[1],"is_fake_news":true}'
# Made-up texts that start with a whole object, but don't end with it.
TRAILING = ["] [" + OBJECT, "] junk {}", OBJECT, "," + OBJECT, " x", '] junk "', ',{"end_of_text":"1"}] [{}', ", ", "//"]


def test_text_after_a_json_object_makes_it_unreadable(spark):
    texts = spark.createDataFrame([(OBJECT + t,) for t in TRAILING] + [(f" {OBJECT}\n",)], "value string")
    reasons = {r.value: r.reason for r in check_messages(texts).select("value", "_m.reason").collect()}
    errors = {r.value: r.error for r in texts.select("value", decode_fact_check(F.col("value"))["decode_error"].alias("error")).collect()}
    for text in (OBJECT + t for t in TRAILING):
        assert reasons[text] == "malformed" and errors[text], text
    assert reasons[f" {OBJECT}\n"] is None and errors[f" {OBJECT}\n"] is False
