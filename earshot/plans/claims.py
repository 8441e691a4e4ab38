"""Jobs about confirmed claims: their audio, their spread, and runs that broke off before the end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.config import TEXT_WINDOW, work_path
from earshot.functions.text import stitch_texts
from earshot.operators.assemble import assemble_audio
from earshot.operators.backends import OfflineAlerts, alert_payload
from earshot.operators.enrich import enrich_concurrent
from earshot.operators.inference import decode_fact_check, flag_from_reply
from earshot.plans.screen import Services, screen_claims
from earshot.sinks.results import confirmed_deliveries, latest_deliveries
from earshot.sinks.wav import segments_to_wav
from earshot.sources.tables import read_table

WAV_HEADER_BYTES = 44
WINDOW_KEY = ["session_id", "window_start"]


def export_claim_clips(spark: SparkSession, folder: str) -> DataFrame:
    """The audio behind every confirmed claim as a WAV clip, written to a table and read back."""
    out = work_path(spark, "claim-clips")
    chunks = read_table(spark, folder, "audio_chunks")
    # Written first, so that the services are called once although the claims are read twice.
    screen_claims(chunks).write.mode("overwrite").parquet(f"{out}/claims")
    claim_clips(chunks, spark.read.parquet(f"{out}/claims")).write.mode("overwrite").parquet(f"{out}/clips")
    return spark.read.parquet(f"{out}/clips")


def claim_clips(chunks: DataFrame, claims: DataFrame, window: str = TEXT_WINDOW) -> DataFrame:
    """One WAV clip per claim: all chunks of its session and window, each once, in (ts, seq) order.

    Chunks outside the claims' windows are dropped before any audio is grouped.
    """
    keys = claims.select("session_id", F.col("window_start").alias("_start"))
    heard = (chunks.withColumn("_start", F.window("ts", window)["start"])
                   .join(keys, ["session_id", "_start"], "left_semi"))
    audio = assemble_audio(heard, window)
    clips = segments_to_wav(audio).withColumn("n_samples", ((F.length("wav") - WAV_HEADER_BYTES) / 2).cast("bigint"))
    return (claims.join(clips, WINDOW_KEY)
                  .select(*WINDOW_KEY, "window_end", "text", "fact_source", "n_samples", "wav"))


def trace_claim_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Where each fact-checked claim was aired: first session and time, last time, and how widely."""
    return claim_spread(latest_deliveries(confirmed_deliveries(read_table(spark, folder, "screen_results"))))


def claim_spread(airings: DataFrame) -> DataFrame:
    """One row per ``fact_source`` over airings that are unique by session and window.

    Airings without a source link name no claim and are left out.
    """
    first = F.min(F.struct("window_start", "session_id", "text"))
    return (airings.filter(F.col("fact_source").isNotNull()).groupBy("fact_source")
                   .agg(F.count(F.lit(1)).alias("n_airings"), F.count_distinct("session_id").alias("n_sessions"),
                        first.alias("first"), F.max("window_start").alias("last_heard"))
                   .select("fact_source", "n_airings", "n_sessions", F.col("first.window_start").alias("first_heard"),
                           "last_heard", F.col("first.session_id").alias("first_session_id"),
                           F.col("first.text").alias("first_text")))


def finish_broken_run(spark: SparkSession, folder: str) -> DataFrame:
    """Finish a run from its call log with only the missing calls; written to a table and read back."""
    out = work_path(spark, "finished-run")
    finish_run(read_table(spark, folder, "service_replies")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _last_calls(replies: DataFrame, window: str) -> DataFrame:
    """Per stage, session and call window: the last call's request and the last answer.

    ``text_start`` is the transcript window.  ``answer`` is null when no call
    was answered; a fact-check reply that cannot be read is no answer.
    """
    order = F.struct("sent_at", "call_id")
    readable = (F.col("stage") != "fact_check") | ~decode_fact_check(F.col("body"))["decode_error"]
    answered = F.coalesce((F.col("status") == 200) & readable, F.lit(False))
    # Only classify requests are read again once answered; the others, audio above all, stay behind.
    answer = F.struct("body", F.when(F.col("stage") == "classify", F.col("request")).alias("request"))
    return (replies.withColumn("text_start", F.window("window_start", window)["start"])
                   .groupBy("stage", "session_id", "text_start", "window_start")
                   .agg(F.max_by("request", order).alias("request"),
                        F.max_by(answer, F.when(answered, order)).alias("answer")))


def _call_missing(df: DataFrame, request: Column, needed: Column, backend, output: str, concurrency: int,
                  timeout: float) -> DataFrame:
    """Call ``backend`` where ``needed``; other rows make no call.  Adds ``output`` and ``<output>_called``."""
    asked = df.withColumn(f"{output}_called", F.coalesce(needed, F.lit(False)))
    asked = asked.withColumn("_request", F.when(F.col(f"{output}_called"), request))
    return enrich_concurrent(asked, "_request", backend, output=output, concurrency=concurrency,
                             timeout=timeout).drop("_request")


def finish_run(replies: DataFrame, services: Services | None = None, alerts=None,
               window: str = TEXT_WINDOW) -> DataFrame:
    """The results of a broken screening run, completed from its log of service calls.

    Every recorded answer is used as it is, the last one where there are
    several.  A speech call is made only for a window without a classifier
    call, whose text is not known otherwise.  ``new_calls`` counts the calls
    made now, alerts included.

    Columns: session_id, window_start, text, flagged, confirmed, fact_source, new_calls.
    """
    services, alerts = services or Services(), alerts or OfflineAlerts()
    calls = _last_calls(replies, window)
    key = ["session_id", "text_start"]

    def of(stage: str, field: str) -> Column:
        return F.max_by(field, F.when(F.col("stage") == stage, F.col("window_start")))

    later = calls.filter(F.col("stage") != "speech").groupBy(*key).agg(
        *[of(stage, field).alias(f"{stage}_{field}")
          for stage in ("classify", "fact_check", "alert") for field in ("request", "answer")])
    classified = later.filter(F.col("classify_request").isNotNull()).select(*key)

    spoken = calls.filter(F.col("stage") == "speech").join(classified, key, "left_anti")
    samples = F.from_json("request", "stt_input ARRAY<DOUBLE>")["stt_input"]
    spoken = _call_missing(spoken, services.speech.encode(samples), F.col("answer").isNull(), services.speech,
                           "speech", services.speech_concurrency, services.timeout)
    part = F.struct("window_start", F.coalesce("answer.body", "speech.body").alias("text"))
    counted = spoken.groupBy(*key).agg(F.array_sort(F.collect_list(part)).alias("parts"),
                                       F.count_if("speech_called").alias("speech_calls"))
    heard = counted.select(*key, stitch_texts(F.col("parts.text")).alias("heard"), "speech_calls")

    asked = F.from_json(F.coalesce("classify_answer.request", "classify_request"), "fake_news STRING")["fake_news"]
    rows = (later.join(heard, key, "full_outer")
                 .filter(F.col("classify_request").isNotNull() | F.col("heard").isNotNull())
                 .withColumn("text", F.coalesce(asked, "heard", F.lit(""))))
    rows = _call_missing(rows, services.classifier.encode(F.col("text")), F.col("classify_answer").isNull(),
                         services.classifier, "label", services.classifier_concurrency, services.timeout)
    rows = rows.withColumn("flagged", flag_from_reply(
        F.when(F.col("label_called"), F.col("label.body")).otherwise(F.col("classify_answer.body"))))
    rows = _call_missing(rows, services.fact_checker.encode(F.col("text")),
                         F.col("flagged") & F.col("fact_check_answer").isNull(), services.fact_checker, "check",
                         services.fact_check_concurrency, services.timeout)
    verdict = decode_fact_check(F.coalesce("fact_check_answer.body", "check.body"))
    rows = rows.withColumn("verdict", F.when(F.col("flagged"), verdict))
    rows = rows.withColumn("verdict", F.when(F.col("verdict.decode_error"), F.raise_error(F.concat(
        F.lit("unreadable fact-check reply: "), F.coalesce("check.body", F.lit("null"))))).otherwise(F.col("verdict")))
    source = F.from_json("alert_request", "source STRING")["source"]
    rows = _call_missing(rows, alert_payload(source, F.col("session_id"), F.col("text"), F.col("verdict.fact_source")),
                         F.col("verdict.is_fake_news") & F.col("alert_answer").isNull(), alerts, "sent",
                         services.fact_check_concurrency, services.timeout)
    made = F.coalesce("speech_calls", F.lit(0)) + sum(F.col(f"{c}_called").cast("int") for c in ("label", "check", "sent"))
    return rows.select("session_id", F.col("text_start").alias("window_start"), "text", "flagged",
                       F.col("verdict.is_fake_news").alias("confirmed"),
                       F.col("verdict.fact_source").alias("fact_source"), made.cast("int").alias("new_calls"))
