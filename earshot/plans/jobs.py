"""Batch jobs over an archive folder of tables.

Each job takes (spark, folder), reads the tables it needs from
``<folder>/<table>.parquet`` with declared schemas, and returns a DataFrame.
Jobs that deliver to a sink write under the session's shared checkpoint
folder and return what they wrote, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.config import work_path
from earshot.operators import inference as inf
from earshot.operators.assemble import assemble_audio as _assemble
from earshot.operators.backends import (
    ChecksumSpeech,
    FrameSpeechModel,
    HttpClassifier,
    HttpFactChecker,
    HttpSpeech,
    KeywordClassifier,
    KeywordFactChecker,
    ModelBackend,
    OfflineAlerts,
    OfflineTransport,
)
from earshot.operators.claim_model import apply_claim_model, fit_claim_model, label_sample
from earshot.operators.enrich import enrich_concurrent as _enrich
from earshot.operators.stitch import stitch_transcripts as _stitch
from earshot.plans.screen import Services, screen_claims as _screen, screen_transcripts
from earshot.sinks.alerts import send_alerts
from earshot.sinks.feed import chunk_messages, read_feed, write_feed
from earshot.sinks.jdbc import RESULTS_TABLE, append_jdbc, jdbc_rows, read_jdbc
from earshot.sinks.logs import confirmed_lines, prediction_lines, write_lines
from earshot.sinks.results import confirmed_deliveries, merge_results
from earshot.sinks.wav import segments_to_wav, write_wav_table
from earshot.sources import feed as feeds
from earshot.sources.blobs import blobs_to_chunks, decode_pcm_table as _decode_pcm
from earshot.sources.tables import read_table
from earshot.sources.wav import source_wav_chunks as _wav_chunks
from earshot.sources.wav import validate_recordings as _validate


def _chunks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "audio_chunks")


def _transcripts(spark: SparkSession, folder: str) -> DataFrame:
    return _stitch(read_table(spark, folder, "transcript_fragments"))


def _predictions(spark: SparkSession, folder: str) -> DataFrame:
    return inf.classify_transcripts(_transcripts(spark, folder).drop("n_fragments"), KeywordClassifier())


# ------------------------------------------------------------ assembly

def assemble_audio(spark: SparkSession, folder: str) -> DataFrame:
    """4-second segments of the chunk archive, each chunk once."""
    return _assemble(_chunks(spark, folder))


def assemble_audio_repeat_tail(spark: SparkSession, folder: str) -> DataFrame:
    """4-second segments with every chunk after the first repeated: c1 c2 c2 c3 c3 ..."""
    return _assemble(_chunks(spark, folder), repeat_tail=True)


def normalize_pcm(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct chunk with its samples scaled to floats."""
    chunks = _chunks(spark, folder).dropDuplicates(["session_id", "seq"])
    return inf.normalize_pcm(chunks.select("session_id", "seq", "source", "ts", "audio_data"))


def stitch_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """20-second transcripts stitched from the speech-fragment archive."""
    return _transcripts(spark, folder)


# ------------------------------------------------------------ requests

def build_speech_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The speech request body of every 4-second segment, as the speech service receives it."""
    return inf.build_speech_requests(_assemble(_chunks(spark, folder)))


def build_classifier_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The classifier request body of every 20-second transcript."""
    return inf.build_classifier_requests(_transcripts(spark, folder))


def build_fact_check_queries(spark: SparkSession, folder: str) -> DataFrame:
    """The fact-check query string of every flagged transcript; unflagged ones are never sent."""
    return inf.build_fact_check_queries(_predictions(spark, folder))


# ------------------------------------------------------------ inference

def enrich_concurrent(spark: SparkSession, folder: str) -> DataFrame:
    """One speech reply per distinct chunk, errors kept in the row."""
    chunks = _chunks(spark, folder).dropDuplicates(["session_id", "seq"])
    scaled = inf.normalize_pcm(chunks.select("session_id", "seq", "audio_data"))
    out = _enrich(scaled, "audio_data", ChecksumSpeech(), concurrency=inf.SPEECH_CONCURRENCY,
                  on_error="keep")
    return out.select("session_id", "seq", "reply.status", "reply.body", "reply.error")


def transcribe_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Every 4-second segment transcribed by the speech backend, one call per segment."""
    segments = _assemble(_chunks(spark, folder)).drop("n_chunks")
    return inf.transcribe_segments(segments, ChecksumSpeech())


def transcribe_segments_model(spark: SparkSession, folder: str) -> DataFrame:
    """Segments transcribed on the executors by the newest version in the folder's model table."""
    segments = _assemble(_chunks(spark, folder)).drop("n_chunks")
    models = read_table(spark, folder, "speech_models")
    return inf.transcribe_segments(segments, speech_model_backend(models))


def speech_model_backend(models: DataFrame, version: int | None = None) -> ModelBackend:
    """A speech backend that holds one version of the model table on each executor; the newest by default."""
    model = load_speech_model(models, version)
    return ModelBackend("speech", lambda: model, key=f"speech-{uuid.uuid4().hex}")


def load_speech_model(versions: DataFrame, version: int | None = None, max_tokens: int = 100_000) -> FrameSpeechModel:
    """One version of a speech model; one with over ``max_tokens`` tokens is refused, as too big to ship."""
    version = versions.agg(F.max("version")).first()[0] if version is None else version
    rows = (versions.filter(F.col("version") == F.lit(version)).dropDuplicates(["token"])
                    .orderBy("token").limit(max_tokens + 1).collect())
    if not 0 < len(rows) <= max_tokens:
        raise ValueError(f"speech model version {version} has no tokens or more than {max_tokens}")
    return FrameSpeechModel([r.word for r in rows], [r.bias for r in rows], [r.weights for r in rows])


def classify_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Every stitched transcript labelled by the classifier backend, negatives included."""
    return _predictions(spark, folder)


def classify_transcripts_model(spark: SparkSession, folder: str, fraction: float = 0.3) -> DataFrame:
    """Transcripts classified by a model held on the executors.

    A deterministic sample of about ``fraction`` of the transcripts is
    labelled by the classifier backend; the model fitted on it scores them all.
    """
    transcripts = _transcripts(spark, folder).drop("n_fragments")
    sample = transcripts.filter(label_sample(transcripts, fraction))
    # Persisted so the fit's passes over the sample never repeat a classifier call.
    labelled = inf.classify_transcripts(sample, KeywordClassifier()).persist()
    model = fit_claim_model(labelled, label_col="is_fake_news")
    labelled.unpersist()
    return apply_claim_model(model, transcripts)


def fact_check_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged transcripts with the fact-checker's verdict and source link, before filtering."""
    return inf.fact_check_claims(_predictions(spark, folder), KeywordFactChecker())


def filter_flagged(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered predictions that the classifier flagged, replays kept."""
    return inf.filter_flagged(read_table(spark, folder, "screen_results"), "flagged")


def filter_confirmed(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered verdicts that the fact-checker confirmed, replays kept."""
    return inf.filter_confirmed(read_table(spark, folder, "screen_results"), "confirmed")


def decode_speech_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded speech replies with status 200 as fragments; the raw body is the text."""
    return inf.decode_speech_replies(read_table(spark, folder, "service_replies"))


def decode_classifier_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded classifier replies with status 200 as flags: any body containing 'true'."""
    return inf.decode_classifier_replies(read_table(spark, folder, "service_replies"))


def decode_fact_check_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded fact-check replies with status 200 as verdicts, unreadable bodies marked."""
    return inf.decode_fact_check_replies(read_table(spark, folder, "service_replies"))


def route_failed_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded service calls that did not succeed, kept for the caller to retry or inspect."""
    return inf.route_failed_calls(read_table(spark, folder, "service_replies"))


# ------------------------------------------------------------ screening

def screen_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Confirmed false claims in the chunk archive."""
    return _screen(_chunks(spark, folder))


def screen_claims_repeat_tail(spark: SparkSession, folder: str) -> DataFrame:
    """Confirmed false claims when segment audio repeats every chunk after the first."""
    return _screen(_chunks(spark, folder), repeat_tail=True)


def screen_transcript_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Confirmed false claims in the archived speech fragments."""
    return screen_transcripts(_transcripts(spark, folder).drop("n_fragments"), Services())


def screen_pcm_blobs(spark: SparkSession, folder: str) -> DataFrame:
    """Confirmed false claims in captured raw PCM blobs, one chunk per blob."""
    return _screen(blobs_to_chunks(read_table(spark, folder, "pcm_blobs")))


def screen_recordings(spark: SparkSession, folder: str) -> DataFrame:
    """Confirmed false claims in a WAV archive, one session per valid file."""
    return _screen(_wav_chunks(read_table(spark, folder, "recordings")))


def screen_claims_live_services(spark: SparkSession, folder: str,
                                urls: dict[str, str] | None = None) -> DataFrame:
    """Screening through the HTTP service clients.

    ``urls`` holds STT_API_URL, PREDICTION_API_URL and FACT_CHECK_API_URL.
    Without it the clients talk to an in-process transport that answers with
    the offline rules, which exercises the full request and reply path.
    """
    transport = None if urls else OfflineTransport()
    urls = urls or {"STT_API_URL": "http://speech.offline", "PREDICTION_API_URL": "http://classifier.offline",
                    "FACT_CHECK_API_URL": "http://facts.offline"}
    services = Services(speech=HttpSpeech(urls["STT_API_URL"], transport=transport),
                        classifier=HttpClassifier(urls["PREDICTION_API_URL"], transport=transport),
                        fact_checker=HttpFactChecker(urls["FACT_CHECK_API_URL"], transport=transport))
    return _screen(_chunks(spark, folder), services)


# ------------------------------------------------------------ feed

def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.raw_messages(read_table(spark, folder, "feed_records"))


def parse_chunk_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Valid feed messages as typed chunks; invalid ones are routed out."""
    return feeds.parse_chunk_feed(_messages(spark, folder))


def quarantine_feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every invalid feed position with its reason, written to a quarantine table and read back."""
    out = work_path(spark, "feed-quarantine")
    feeds.quarantine_feed_rejects(_messages(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def dedupe_feed_replays(spark: SparkSession, folder: str) -> DataFrame:
    """The feed with redelivered copies of a position dropped."""
    return feeds.dedupe_feed_replays(read_table(spark, folder, "feed_records"))


def screen_feed_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the raw feed: quarantine bad messages, screen valid chunks, write confirmed rows."""
    out = work_path(spark, "feed-backfill")
    feeds.write_checked(_messages(spark, folder), f"{out}/checked")
    chunks, rejects = feeds.read_checked(spark, f"{out}/checked")
    rejects.dropDuplicates(feeds.POSITION).write.mode("overwrite").parquet(f"{out}/quarantine")
    confirmed = _screen(chunks, order=feeds.FEED_ORDER)
    confirmed.write.mode("overwrite").parquet(f"{out}/results")
    return spark.read.parquet(f"{out}/results")


def sink_chunk_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The chunk archive published as a keyed JSON feed folder, read back."""
    out = work_path(spark, "chunk-feed")
    write_feed(chunk_messages(_chunks(spark, folder)), out)
    return read_feed(spark, out)


# ------------------------------------------------------------ recordings and blobs

def validate_recordings(spark: SparkSession, folder: str) -> DataFrame:
    """Header check of every recording; rejected files go to a quarantine table with a reason."""
    checked = _validate(read_table(spark, folder, "recordings"))
    out = work_path(spark, "recordings-check")
    checked.write.mode("overwrite").parquet(out)
    checked = spark.read.parquet(out)
    checked.filter(~F.col("is_valid")).select("path", "reason").write.mode("overwrite").parquet(
        f"{out}-quarantine")
    return checked.drop("reason")


def source_wav_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Valid recordings cut into 512-sample chunks, one session per file."""
    return _wav_chunks(read_table(spark, folder, "recordings")).select(
        "session_id", "seq", "source", "ts", "audio_data")


def replay_recordings_to_feed(spark: SparkSession, folder: str) -> DataFrame:
    """A WAV archive published as a keyed JSON feed folder, read back."""
    out = work_path(spark, "recordings-feed")
    write_feed(chunk_messages(_wav_chunks(read_table(spark, folder, "recordings"))), out)
    return read_feed(spark, out)


def decode_pcm_table(spark: SparkSession, folder: str) -> DataFrame:
    """Captured PCM blobs decoded to signed 16-bit samples."""
    return _decode_pcm(read_table(spark, folder, "pcm_blobs"))


def sink_wav_segments(spark: SparkSession, folder: str) -> DataFrame:
    """4-second segments exported as 16 kHz mono WAV files in a Parquet table, read back."""
    out = work_path(spark, "wav-segments")
    write_wav_table(segments_to_wav(_assemble(_chunks(spark, folder))), out)
    return spark.read.parquet(out)


# ------------------------------------------------------------ delivered results

def sink_prediction_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered prediction as a log line, written to a text log and returned."""
    lines = prediction_lines(read_table(spark, folder, "screen_results"))
    out = work_path(spark, "prediction-log")
    lines.write.mode("overwrite").parquet(out)
    lines = spark.read.parquet(out)
    write_lines(lines, f"{out}-text")
    return lines


def sink_confirmed_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered confirmed claim as a log line, written to a text log and returned."""
    lines = confirmed_lines(read_table(spark, folder, "screen_results"))
    out = work_path(spark, "confirmed-log")
    lines.write.mode("overwrite").parquet(out)
    lines = spark.read.parquet(out)
    write_lines(lines, f"{out}-text")
    return lines


def sink_jdbc_confirmed(spark: SparkSession, folder: str, url: str | None = None,
                        properties: dict[str, str] | None = None) -> DataFrame:
    """Append confirmed deliveries to the relational table and read it back.

    Without ``url`` the table lives in an in-memory embedded Derby database
    that only this process can see.
    """
    if url is None:
        url = f"jdbc:derby:memory:{work_path(spark, 'results').rsplit('/', 1)[-1]};create=true"
        properties = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    append_jdbc(jdbc_rows(read_table(spark, folder, "screen_results")), url, properties=properties)
    return read_jdbc(spark, url, RESULTS_TABLE, properties)


def sink_alert_events(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per delivered confirmed claim, with its delivery status, read back."""
    out = work_path(spark, "alerts")
    sent = send_alerts(read_table(spark, folder, "screen_results"), OfflineAlerts())
    sent.write.mode("overwrite").parquet(f"{out}/deliveries")
    return spark.read.parquet(f"{out}/deliveries")


def upsert_confirmed_results(spark: SparkSession, folder: str) -> DataFrame:
    """Confirmed deliveries merged into a results table keyed by session and window, read back."""
    out = work_path(spark, "results-table")
    return merge_results(spark, out, confirmed_deliveries(read_table(spark, folder, "screen_results")))
