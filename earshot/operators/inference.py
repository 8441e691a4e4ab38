"""Inference stages: transcribe, classify, fact-check, and their reply decoders.

Each stage is a DataFrame -> DataFrame function over the frames of the
screening flow.  Requests are built in the JVM by the backend's ``encode``;
replies come back through ``enrich_concurrent`` and are decoded with column
expressions.  Only flagged transcripts reach the fact-checker: the filter is
applied before the call, since the optimizer does not push filters through a
nondeterministic service call.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.pcm import scale_to_float
from earshot.operators.backends import classifier_request, fact_check_query, speech_request
from earshot.operators.enrich import enrich_concurrent
from earshot.schemas import FACT_CHECK_REPLY_DDL
from earshot.sources.feed import only_object

# Calls in flight per task for each stage.
SPEECH_CONCURRENCY = 10
CLASSIFIER_CONCURRENCY = 100
FACT_CHECK_CONCURRENCY = 100


def normalize_pcm(df: DataFrame, col: str = "audio_data") -> DataFrame:
    """Replace 16-bit samples by floats x / 32768, keeping length and order."""
    return df.withColumn(col, scale_to_float(col))


def build_speech_requests(segments: DataFrame) -> DataFrame:
    """The speech request body of every segment: ``{"stt_input":[x / 32768, ...]}``."""
    return segments.select("session_id", "window_start",
                           speech_request(scale_to_float("audio_data")).alias("request"))


def build_classifier_requests(transcripts: DataFrame) -> DataFrame:
    """The classifier request body of every transcript: ``{"fake_news": text}``."""
    return transcripts.select("session_id", "window_start",
                              classifier_request(F.col("text")).alias("request"))


def build_fact_check_queries(predictions: DataFrame) -> DataFrame:
    """The fact-check query of every flagged transcript: ``news_to_check=<text>``."""
    return filter_flagged(predictions).select("session_id", "window_start",
                                              fact_check_query(F.col("text")).alias("query"))


def _reply_columns(df: DataFrame, on_error: str, keep: list[str]) -> DataFrame:
    extra = [F.col("reply.status").alias("status"), F.col("reply.error").alias("error")] \
        if on_error == "keep" else []
    return df.select(*keep, *extra)


def transcribe_segments(segments: DataFrame, backend, *, concurrency: int = SPEECH_CONCURRENCY,
                        timeout: float = 600.0, on_error: str = "fail") -> DataFrame:
    """One speech call per segment; the raw reply body is the text.  Audio is dropped.

    Extra columns of ``segments`` (other than the audio) are carried along.
    """
    scaled = segments.withColumn("audio_data", scale_to_float("audio_data"))
    replied = enrich_concurrent(scaled, "audio_data", backend, concurrency=concurrency,
                                timeout=timeout, on_error=on_error)
    keep = [c for c in segments.columns if c != "audio_data"]
    return _reply_columns(replied.withColumn("text", F.col("reply.body")), on_error, keep + ["text"])


def flag_from_reply(body: Column) -> Column:
    """True when the reply body contains lowercase ``true`` anywhere; null body is false."""
    return F.coalesce(F.contains(body, F.lit("true")), F.lit(False))


def classify_transcripts(transcripts: DataFrame, backend, *,
                         concurrency: int = CLASSIFIER_CONCURRENCY, timeout: float = 600.0,
                         on_error: str = "fail") -> DataFrame:
    """One classifier call per transcript; adds ``is_fake_news``."""
    replied = enrich_concurrent(transcripts, "text", backend, concurrency=concurrency,
                                timeout=timeout, on_error=on_error)
    out = replied.withColumn("is_fake_news", flag_from_reply(F.col("reply.body")))
    return _reply_columns(out, on_error, transcripts.columns + ["is_fake_news"])


def decode_fact_check(body: Column) -> Column:
    """struct<is_fake_news, fact_source, decode_error> from a fact-check reply body.

    A JSON object is read with typed checks: the flag is true for boolean
    ``true`` or a string equal to ``true`` ignoring case, false otherwise
    (absent included); ``fact_source`` is kept only when it is a string.  An
    empty, null or non-object body is a decode error with null fields.
    """
    j = only_object(body, FACT_CHECK_REPLY_DDL)
    flag_t = F.schema_of_variant(j["is_fake_news"])
    src_t = F.schema_of_variant(j["fact_source"])
    bad = j.isNull()
    flag = (
        F.when(flag_t == "BOOLEAN", F.variant_get(j["is_fake_news"], "$", "boolean"))
         .when(flag_t == "STRING", F.lower(F.variant_get(j["is_fake_news"], "$", "string")) == "true")
         .otherwise(F.lit(False))
    )
    source = F.when(src_t == "STRING", F.variant_get(j["fact_source"], "$", "string"))
    return F.struct(
        F.when(~bad, F.coalesce(flag, F.lit(False))).alias("is_fake_news"),
        F.when(~bad, source).alias("fact_source"),
        bad.alias("decode_error"),
    )


def fact_check_claims(predictions: DataFrame, backend, *,
                      concurrency: int = FACT_CHECK_CONCURRENCY, timeout: float = 600.0,
                      on_error: str = "fail") -> DataFrame:
    """Fact-check the flagged predictions only; the verdict replaces ``is_fake_news``.

    Adds ``fact_source``.  An unreadable reply fails the job with
    ``on_error="fail"``; with ``"keep"`` it is marked in ``decode_error``.
    """
    flagged = filter_flagged(predictions)
    replied = enrich_concurrent(flagged, "text", backend, concurrency=concurrency,
                                timeout=timeout, on_error=on_error)
    verdict = decode_fact_check(F.col("reply.body"))
    if on_error == "fail":
        verdict = F.when(verdict["decode_error"], F.raise_error(
            F.concat(F.lit("unreadable fact-check reply: "), F.coalesce(F.col("reply.body"), F.lit("null"))))
        ).otherwise(verdict)
    out = replied.withColumn("_verdict", verdict)
    base = [c for c in predictions.columns if c != "is_fake_news"]
    cols = [*(F.col(c) for c in base),
            F.col("_verdict.is_fake_news").alias("is_fake_news"),
            F.col("_verdict.fact_source").alias("fact_source")]
    if on_error == "keep":
        cols += [F.col("_verdict.decode_error").alias("decode_error"),
                 F.col("reply.status").alias("status"), F.col("reply.error").alias("error")]
    return out.select(*cols)


def filter_flagged(predictions: DataFrame, col: str = "is_fake_news") -> DataFrame:
    """Keep the rows the classifier flagged (null counts as not flagged)."""
    return predictions.filter(F.coalesce(F.col(col), F.lit(False)))


def filter_confirmed(verdicts: DataFrame, col: str = "is_fake_news") -> DataFrame:
    """Keep the rows the fact-checker confirmed (null counts as not confirmed)."""
    return verdicts.filter(F.coalesce(F.col(col), F.lit(False)))


# ------------------------------------------------- recorded service replies

def _succeeded(replies: DataFrame, stage: str) -> DataFrame:
    return replies.filter((F.col("stage") == stage) & (F.col("status") == 200))


def decode_speech_replies(replies: DataFrame) -> DataFrame:
    """Successful speech calls as fragments; the body is the text, exactly as received."""
    return _succeeded(replies, "speech").select(
        "call_id", "session_id", "window_start", F.coalesce("body", F.lit("")).alias("text"))


def decode_classifier_replies(replies: DataFrame) -> DataFrame:
    """Successful classifier calls with their flag."""
    return _succeeded(replies, "classify").select(
        "call_id", "session_id", "window_start", flag_from_reply(F.col("body")).alias("is_fake_news"))


def decode_fact_check_replies(replies: DataFrame) -> DataFrame:
    """Successful fact-check calls with their verdict, source link and decode status."""
    v = decode_fact_check(F.col("body"))
    return _succeeded(replies, "fact_check").select(
        "call_id", "session_id", "window_start",
        v["is_fake_news"].alias("is_fake_news"), v["fact_source"].alias("fact_source"),
        v["decode_error"].alias("decode_error"))


def route_failed_calls(replies: DataFrame) -> DataFrame:
    """Every call whose status is null (transport error) or anything but 200."""
    failed = F.col("status").isNull() | (F.col("status") != 200)
    return replies.filter(failed).select("call_id", "stage", "session_id", "window_start",
                                         "status", "error")
