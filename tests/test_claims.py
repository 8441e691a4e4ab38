"""Claim clips, claim spread and finished runs against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from earshot.operators.backends import FrameSpeechModel, checksum_word
from earshot.plans import claims, jobs
from earshot.schemas import SERVICE_REPLIES
from earshot.sources.tables import read_table
from tests.conftest import canon_rows, data_dir

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def test_clips_are_the_segments_of_their_window_end_to_end(spark):
    folder = data_dir("sf0.01")
    clips = claims.export_claim_clips(spark, folder)
    confirmed = jobs.screen_claims(spark, folder)
    same = ["session_id", "window_start", "window_end", "text", "fact_source"]
    assert canon_rows(clips.select(*same).collect()) == canon_rows(confirmed.select(*same).collect())
    audio = defaultdict(list)
    for r in jobs.assemble_audio(spark, folder).orderBy("window_start").collect():
        start = r.window_start - dt.timedelta(seconds=r.window_start.second % 20)
        audio[r.session_id, start] += r.audio_data
    rows = clips.collect()
    assert rows
    for r in rows:
        want = np.asarray(audio[r.session_id, r.window_start], dtype="<i2")
        assert bytes(r.wav[44:]) == want.tobytes() and r.n_samples == want.size


def test_finished_run_makes_only_the_missing_calls(spark):
    def call(i, stage, session, second, request, status, body, sent=None):
        at = T0 + dt.timedelta(seconds=second)
        return (i, stage, session, at, request, status, body, None, T0 + dt.timedelta(seconds=sent or i), 1)

    samples = [3 / 32768]  # the offline speech service hears w03
    speech, text = json.dumps({"stt_input": samples}), lambda t: json.dumps({"fake_news": t})
    # Made-up call log: one session per case.
    log = [
        call(1, "speech", "a", 0, speech, 200, "hello"), call(2, "speech", "a", 4, speech, 500, ""),
        call(3, "speech", "b", 0, speech, None, None), call(4, "classify", "b", 0, text("calm"), 200, "false"),
        call(5, "classify", "c", 20, text("old w07"), 200, "true", sent=50), call(6, "classify", "c", 20, text("new"), 200, "false"),
        call(7, "fact_check", "c", 20, "", 200, "oops"), call(8, "alert", "c", 20, "{}", 500, ""),
        call(9, "classify", "d", 0, text("x"), 200, "true"),
        call(10, "fact_check", "d", 0, "", 200, '{"is_fake_news":true,"fact_source":"u"}'), call(11, "alert", "d", 0, "{}", 200, ""),
        call(12, "fact_check", "e", 0, "", 200, "{}"),
    ]
    got = claims.finish_run(spark.createDataFrame(log, SERVICE_REPLIES))
    assert checksum_word(samples) == "w03"
    assert {r.session_id: tuple(r)[2:] for r in got.collect()} == {
        "a": ("hello w03", True, True, "https://facts.example/w03", 4),
        "b": ("calm", False, None, None, 0),
        "c": ("old w07", True, True, "https://facts.example/w07", 2),
        "d": ("x", True, True, "u", 0),
    }


def test_finished_run_covers_every_window_of_the_log(spark):
    for scale in ("sf0.01", "odd"):
        log = read_table(spark, data_dir(scale), "service_replies")
        done = claims.finish_broken_run(spark, data_dir(scale))
        windows = log.filter("stage IN ('speech', 'classify')").select(
            "session_id", F.window("window_start", "20 seconds")["start"]).distinct()
        assert done.count() == windows.count() > 0
        assert done.filter("flagged IS NULL OR text IS NULL OR (flagged AND confirmed IS NULL)").count() == 0


def test_frame_model_says_each_run_of_a_word_once():
    model = FrameSpeechModel([None, "up", "down", "up"], [1, 0, 0, 0], [[0, 0], [1, 0], [-1, 0], [0, 1]])
    frames = [[5, 0], [0, 5], [0, 0], [5, 0], [-5, 0], [-5]]  # the last frame is half a frame
    assert model.predict([x / 32768 for f in frames for x in f]) == "up up down"
    assert model.predict([]) == ""
