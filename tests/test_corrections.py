"""Corrections of stored results, trial runs of speech models, and published networks."""

from __future__ import annotations

import datetime as dt

from earshot.operators.components import connected_groups
from earshot.plans import trials
from earshot.plans.jobs import load_speech_model, speech_model_backend
from earshot.plans.publish import claim_networks, session_captions
from earshot.plans.screen import Services, screen_claims, screen_transcripts, transcripts_from_chunks
from earshot.schemas import SPEECH_MODELS
from earshot.sources.tables import read_table
from tests.conftest import data_dir

KEY = ["session_id", "window_start"]


def test_trial_equals_two_separate_runs(spark):
    folder = data_dir("sf0.001")
    models, chunks = read_table(spark, folder, "speech_models"), read_table(spark, folder, "audio_chunks")
    newest = sorted(r.version for r in models.select("version").distinct().collect())[-2:]
    texts, links = [], []
    for version in newest:
        services = Services(speech=speech_model_backend(models, version))
        transcripts = transcripts_from_chunks(chunks, services).drop("n_fragments").persist()
        texts.append({(r.session_id, r.window_start): r.text for r in transcripts.collect()})
        links.append({(r.session_id, r.window_start): r.fact_source for r in screen_transcripts(transcripts, services).collect()})
    want = {k: (texts[0][k], texts[1][k], links[0].get(k), links[1].get(k)) for k in texts[0] if links[0].get(k) != links[1].get(k)}
    got = {(r.session_id, r.window_start): tuple(r)[2:] for r in trials.trial_speech_model(spark, folder).collect()}
    assert got == want and want


def test_trial_needs_two_versions(spark, tmp_path):
    spark.createDataFrame([(1, 0, "w03", 0, [1] * 64)], SPEECH_MODELS).write.parquet(str(tmp_path / "speech_models.parquet"))
    assert trials.trial_speech_model(spark, str(tmp_path)).count() == 0
    assert load_speech_model(spark.read.parquet(str(tmp_path / "speech_models.parquet"))).words == ["w03"]


def test_groups_of_chains_stars_and_single_nodes(spark):
    links = [(f"n{i:03}", f"n{i + 1:03}") for i in range(0, 99)] + [("x", f"star{i}") for i in range(40)] + [("alone", "alone"), ("x", "x")]
    got = {r.node: r.root for r in connected_groups(spark.createDataFrame(links, "a string, b string")).collect()}
    assert got == {**{f"n{i:03}": "n000" for i in range(100)}, **{f"star{i}": "star0" for i in range(40)}, "x": "star0", "alone": "alone"}


def test_networks_of_shared_claims(spark, tmp_path):
    rows = [("s1", "a"), ("s2", "a"), ("s2", "b"), ("s3", "b"), ("s4", "c"), ("s4", "c"), ("s5", None)]
    out = claim_networks(spark.createDataFrame(rows, "session_id string, fact_source string"), str(tmp_path)).collect()
    assert {tuple(r) for r in out} == {("s1", "s1", 3, 2), ("s2", "s1", 3, 2), ("s3", "s1", 3, 2), ("s4", "s4", 1, 1)} and len(out) == 4
    assert spark.read.parquet(str(tmp_path / "nodes")).count() == 7
    assert {tuple(r) for r in spark.read.parquet(str(tmp_path / "edges")).filter("session_id = 's4'").collect()} == {("s4", "c", 2)}


def test_captions_escape_and_count_from_the_first_fragment(spark):
    at = lambda second: dt.datetime(2026, 3, 1, 23, 59, 20) + dt.timedelta(seconds=second)
    rows = [("s", at(t), at(t + 4), text) for t, text in [(0, None), (4, " a\t<b> &\n"), (4, " a\t<b> &\n"), (8, " \r\n"), (360_000, "late")]]
    fragments = spark.createDataFrame(rows, "session_id string, window_start timestamp, window_end timestamp, text string")
    claims = spark.createDataFrame([("s", at(0), "x&y")], "session_id string, window_start timestamp, fact_source string")
    row, = session_captions(fragments, claims).collect()
    assert (row.n_cues, row.n_marked) == (2, 1)
    assert row.captions == ("WEBVTT\n\n00:00:04.000 --> 00:00:08.000\n[false: x&y] a &lt;b&gt; &amp;\n\n"
                            "100:00:00.000 --> 100:00:04.000\nlate\n\n")
