"""Concurrent service calls: one call per row, replies on their own rows, failures routed or fatal."""

from __future__ import annotations

import json
import threading
import time
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark.sql import functions as F

from earshot.operators.backends import (
    HttpAlerts,
    HttpClassifier,
    HttpFactChecker,
    HttpSpeech,
    KeywordClassifier,
    KeywordFactChecker,
    ChecksumSpeech,
)
from earshot.operators.enrich import enrich_concurrent
from earshot.operators.inference import classify_transcripts, fact_check_claims
from earshot.plans import jobs
from earshot.plans.screen import Services, screen_claims
from earshot.sources.tables import read_table
from tests.conftest import data_dir


class EchoBackend:
    """Replies with the request itself, after a short random delay, so misaligned replies show."""
    stage = "echo"

    def __init__(self, calls=None, status=200, fail_on=None, sleep=0.002):
        self.calls, self.status, self.fail_on, self.sleep = calls, status, fail_on, sleep

    def encode(self, c):
        return c

    def connect(self):
        import random
        calls, status, fail_on, sleep = self.calls, self.status, self.fail_on, self.sleep
        inflight, peak, lock = [0], [0], threading.Lock()

        def call(req):
            if calls is not None:
                calls.add(1)
            with lock:
                inflight[0] += 1
                peak[0] = max(peak[0], inflight[0])
            time.sleep(random.random() * sleep)
            with lock:
                inflight[0] -= 1
            if fail_on is not None and req == fail_on:
                raise ConnectionError("reset by peer")
            return status, f"{req}|peak={peak[0]}"

        return call


def test_replies_stay_on_their_rows_and_calls_are_bounded(spark):
    calls = spark.sparkContext.accumulator(0)
    df = spark.range(0, 2000, numPartitions=4).select(F.col("id").cast("string").alias("r"))
    out = enrich_concurrent(df, "r", EchoBackend(calls), concurrency=5).select("r", "reply.*").collect()
    assert calls.value == 2000
    for row in out:
        body, peak = row.body.split("|peak=")
        assert body == row.r and row.status == 200 and row.error is None
        assert int(peak) <= 5


def test_null_requests_make_no_call(spark):
    calls = spark.sparkContext.accumulator(0)
    df = spark.createDataFrame([("a",), (None,), ("b",)], "r string")
    out = enrich_concurrent(df, "r", EchoBackend(calls)).select("reply.body").collect()
    assert calls.value == 2 and [r.body is None for r in out] == [False, True, False]


def test_errors_fail_or_are_kept(spark):
    df = spark.createDataFrame([("a",), ("b",)], "r string")
    with pytest.raises(Exception, match="call failed"):
        enrich_concurrent(df, "r", EchoBackend(status=204)).collect()
    kept = enrich_concurrent(df, "r", EchoBackend(fail_on="b"), on_error="keep").select("r", "reply.*")
    rows = {r.r: r for r in kept.collect()}
    assert rows["a"].status == 200 and rows["b"].status is None
    assert "ConnectionError" in rows["b"].error


def test_timeout_is_reported(spark):
    df = spark.createDataFrame([("a",)], "r string")
    out = enrich_concurrent(df, "r", SlowBackend(), timeout=0.2, on_error="keep").select("reply.*").first()
    assert out.status is None and "timeout" in out.error


class SlowBackend(EchoBackend):
    def connect(self):
        def call(req):
            time.sleep(1.0)
            return 200, req
        return call


def test_one_call_per_stage_and_no_fact_check_for_negatives(spark):
    chunks = read_table(spark, data_dir("sf0.01"), "audio_chunks")
    acc = [spark.sparkContext.accumulator(0) for _ in range(3)]
    services = Services(speech=ChecksumSpeech(acc[0]), classifier=KeywordClassifier(calls=acc[1]),
                        fact_checker=KeywordFactChecker(calls=acc[2]))
    confirmed = screen_claims(chunks, services).count()
    segments = jobs.assemble_audio(spark, data_dir("sf0.01")).count()
    transcripts = jobs.transcribe_segments(spark, data_dir("sf0.01")).select(
        "session_id", F.window("window_start", "20 seconds")).distinct().count()
    flagged = jobs.classify_transcripts(spark, data_dir("sf0.01")).count()  # archive, not chunks
    assert acc[0].value == segments
    assert acc[1].value == transcripts
    assert confirmed <= acc[2].value < transcripts
    assert flagged > 0


class RecordingService:
    """A made-up service that logs each request to a file and answers like the offline rules."""

    def __init__(self, log_path):
        self.log_path = str(log_path)

    def __call__(self, method, url, body, timeout):
        with open(self.log_path, "a", encoding="utf-8") as fh:
            fh.write(json.dumps([method, url, body.decode("utf-8") if body else None]) + "\n")
        path = urlsplit(url).path
        if path.endswith("/api/v1/stt"):
            return 200, "w03"
        if path.endswith("/api/v1/fake-news/predict"):
            return 200, "true" if "w03" in json.loads(body)["fake_news"] else "false"
        if path.endswith("/api/v1/fact-check"):
            text = parse_qs(urlsplit(url).query)["news_to_check"][0]
            return 200, json.dumps({"is_fake_news": True, "fact_source": "u:" + text})
        return 200, ""


def test_http_clients_send_the_service_requests(spark, tmp_path):
    transport = RecordingService(tmp_path / "requests.jsonl")

    def seen():
        with open(transport.log_path, encoding="utf-8") as fh:
            return [json.loads(line) for line in fh]

    df = spark.createDataFrame([("s", "a <b> & = é", [16384, -32768])],
                               "session_id string, text string, audio array<smallint>")
    sp = enrich_concurrent(df.withColumn("f", F.transform("audio", lambda x: x / 32768.0)), "f",
                           HttpSpeech("http://stt", transport=transport), concurrency=1)
    assert sp.select("reply.body").first().body == "w03"
    pred = classify_transcripts(df, HttpClassifier("http://cls/", transport=transport), concurrency=1)
    assert pred.first().is_fake_news is False
    claim = spark.createDataFrame([("s", "w03 a+b é", True)],
                                  "session_id string, text string, is_fake_news boolean")
    ver = fact_check_claims(claim, HttpFactChecker("http://fc", transport=transport), concurrency=1).first()
    assert ver.is_fake_news is True and ver.fact_source == "u:w03 a+b é"
    log = seen()
    assert [(m, urlsplit(u).netloc + urlsplit(u).path) for m, u, _ in log] == [
        ("POST", "stt/api/v1/stt"), ("POST", "cls/api/v1/fake-news/predict"), ("GET", "fc/api/v1/fact-check")]
    assert json.loads(log[0][2]) == {"stt_input": [0.5, -1.0]}
    assert json.loads(log[1][2]) == {"fake_news": "a <b> & = é"}
    alerts = enrich_concurrent(df.select(F.lit("{}").alias("p")), "p",
                               HttpAlerts("http://feed", transport=transport), on_error="keep")
    assert alerts.first().reply.status == 200
    assert urlsplit(seen()[-1][1]).path == "/v1/api/fact-check-events/emit"



class UnreadableFactChecker(KeywordFactChecker):
    """Answers 200 with a body that is not JSON, as a broken service might."""

    def connect(self):
        def call(text):
            return 200, "oops"
        return call


def test_unreadable_fact_check_reply_fails_or_is_marked(spark):
    claims = spark.createDataFrame([("s", "w03", True), ("t", "w11", False)],
                                   "session_id string, text string, is_fake_news boolean")
    with pytest.raises(Exception, match="unreadable fact-check reply"):
        fact_check_claims(claims, UnreadableFactChecker()).collect()
    kept = fact_check_claims(claims, UnreadableFactChecker(), on_error="keep").collect()
    assert len(kept) == 1
    assert (kept[0].decode_error, kept[0].is_fake_news, kept[0].status) == (True, None, 200)


def test_cluster_budgets_become_per_task_limits(spark):
    from earshot.operators.enrich import per_task_concurrency

    assert per_task_concurrency(spark, 100, slots=8) == 12
    assert per_task_concurrency(spark, 10, slots=64) == 1
    s = Services().within_budgets(spark, speech=10, classifier=100, fact_check=100)
    slots = spark.sparkContext.defaultParallelism
    assert s.speech_concurrency == max(1, 10 // slots)
    assert s.classifier_concurrency == max(1, 100 // slots)


def test_replies_stay_aligned_across_many_arrow_batches(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key)
    spark.conf.set(key, "50")
    try:
        calls = spark.sparkContext.accumulator(0)
        df = spark.range(0, 1000, numPartitions=2).select(F.col("id").cast("string").alias("r"))
        out = enrich_concurrent(df, "r", EchoBackend(calls, sleep=0.004), concurrency=4).select(
            "r", "reply.*").collect()
    finally:
        spark.conf.set(key, old)
    assert calls.value == 1000 and len(out) == 1000
    assert all(row.body.split("|peak=")[0] == row.r and int(row.body.split("|peak=")[1]) <= 4 for row in out)
