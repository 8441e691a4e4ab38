"""Operational audits over recorded service calls and delivered results.

These answer the questions a team running the screening service asks every
day: how each service behaves, whether retries recover failed calls, and
whether replayed deliveries changed an answer.  Every aggregate is
distributive (counts, sums, min/max, min_by/max_by), so partial aggregation
runs before each shuffle and no group is ever collected whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.sources import feed as feeds
from earshot.sources.tables import read_table



def _ok():
    return F.col("status") == 200


def _failed():
    return F.col("status").isNull() | (F.col("status") != 200)


def call_stats(replies: DataFrame) -> DataFrame:
    """Per stage: calls, successes, failures, transport errors, targets called more than once,
    and mean and greatest latency."""
    per_target = (replies.groupBy("stage", "session_id", "window_start")
                         .agg(F.count("*").alias("n"), F.sum(F.when(_ok(), 1).otherwise(0)).alias("ok"),
                              F.sum(F.when(_failed(), 1).otherwise(0)).alias("failed"),
                              F.sum(F.when(F.col("status").isNull(), 1).otherwise(0)).alias("transport"),
                              F.sum("latency_ms").alias("latency_sum"), F.max("latency_ms").alias("latency_max")))
    return (per_target.groupBy("stage")
            .agg(F.sum("n").alias("calls"), F.sum("ok").alias("succeeded"), F.sum("failed").alias("failed"),
                 F.sum("transport").alias("transport_errors"),
                 F.sum(F.when(F.col("n") > 1, 1).otherwise(0)).alias("retried_targets"),
                 F.round(F.sum("latency_sum") / F.sum("n"), 3).alias("mean_latency_ms"),
                 F.max("latency_max").alias("max_latency_ms"))
            .select("stage", *[F.col(c).cast("bigint") for c in ("calls", "succeeded", "failed",
                                                                 "transport_errors", "retried_targets")],
                    "mean_latency_ms", "max_latency_ms"))


def retry_report(replies: DataFrame) -> DataFrame:
    """Per call target (stage, session, window) with at least one failed call: how many calls
    and failures it took, whether a call succeeded after the first failure, and when the first failure and the first
    success were sent."""
    return (replies.groupBy("stage", "session_id", "window_start")
            .agg(F.count("*").cast("bigint").alias("n_calls"),
                 F.sum(F.when(_failed(), 1).otherwise(0)).cast("bigint").alias("n_failed"),
                 (F.max(F.when(_ok(), F.col("sent_at"))) > F.min(F.when(_failed(), F.col("sent_at")))).alias("recovered"),
                 F.min(F.when(_failed(), F.col("sent_at"))).alias("first_failure_at"),
                 F.min(F.when(_ok(), F.col("sent_at"))).alias("first_success_at"))
            .filter(F.col("n_failed") > 0)
            .withColumn("recovered", F.coalesce(F.col("recovered"), F.lit(False))))


def replay_changes(results: DataFrame) -> DataFrame:
    """Session windows delivered in more than one batch whose first and last deliveries disagree
    on the flag, the verdict or the source link."""
    first = F.min_by(F.struct("flagged", "confirmed", "fact_source"), F.col("batch_id"))
    last = F.max_by(F.struct("flagged", "confirmed", "fact_source"), F.col("batch_id"))
    per_window = (results.groupBy("session_id", "window_start")
                  .agg(F.countDistinct("batch_id").cast("bigint").alias("n_deliveries"),
                       F.min("batch_id").alias("first_batch_id"), F.max("batch_id").alias("last_batch_id"),
                       first.alias("f"), last.alias("l")))
    changed = (~F.col("f.flagged").eqNullSafe(F.col("l.flagged"))
               | ~F.col("f.confirmed").eqNullSafe(F.col("l.confirmed"))
               | ~F.col("f.fact_source").eqNullSafe(F.col("l.fact_source")))
    return per_window.filter((F.col("n_deliveries") > 1) & changed).select(
        "session_id", "window_start", "n_deliveries", "first_batch_id", "last_batch_id",
        F.col("f.flagged").alias("first_flagged"), F.col("l.flagged").alias("last_flagged"),
        F.col("f.confirmed").alias("first_confirmed"), F.col("l.confirmed").alias("last_confirmed"),
        F.col("f.fact_source").alias("first_fact_source"), F.col("l.fact_source").alias("last_fact_source"))


def session_summary(results: DataFrame) -> DataFrame:
    """Per session, from the latest delivery of each window: windows screened, flagged and
    confirmed, the first and last window, deliveries received and windows delivered again."""
    latest = F.max_by(F.struct("flagged", "confirmed"), F.col("batch_id"))
    per_window = (results.groupBy("session_id", "window_start")
                  .agg(latest.alias("l"), F.count("*").alias("rows"),
                       F.countDistinct("batch_id").alias("batches")))
    return (per_window.groupBy("session_id")
            .agg(F.count("*").cast("bigint").alias("windows"),
                 F.sum(F.when(F.col("l.flagged"), 1).otherwise(0)).cast("bigint").alias("flagged"),
                 F.sum(F.when(F.col("l.confirmed"), 1).otherwise(0)).cast("bigint").alias("confirmed"),
                 F.min("window_start").alias("first_window"), F.max("window_start").alias("last_window"),
                 F.sum("rows").cast("bigint").alias("deliveries"),
                 F.sum(F.when(F.col("batches") > 1, 1).otherwise(0)).cast("bigint").alias("replayed_windows")))


def feed_report(records: DataFrame) -> DataFrame:
    """Per topic: messages delivered, distinct positions, redelivered copies, unkeyed positions,
    valid positions and rejected positions by reason.

    Copies are counted in one aggregation by position before the per-topic
    totals, so the only shuffles are on (topic, partition, offset) and on topic,
    both after partial aggregation.  Copies are byte-identical, so any copy's
    check stands for the position.
    """
    msgs = records.select("topic", "partition", F.col("offset").alias("seq"),
                          F.col("value").cast("string").alias("value"),
                          F.col("key").isNotNull().alias("has_key"))
    per_position = (feeds.check_messages(msgs)
                    .groupBy("topic", "partition", "seq")
                    .agg(F.count("*").alias("copies"), F.first("_m.reason").alias("reason"),
                         F.first("has_key").alias("has_key")))
    counts = [F.sum(F.when(F.col("reason") == r, 1).otherwise(0)).cast("bigint").alias(r)
              for r in feeds.REJECT_REASONS]
    return (per_position.groupBy("topic")
            .agg(F.sum("copies").cast("bigint").alias("messages"),
                 F.count("*").cast("bigint").alias("positions"),
                 (F.sum("copies") - F.count("*")).cast("bigint").alias("redelivered"),
                 F.sum(F.when(~F.col("has_key"), 1).otherwise(0)).cast("bigint").alias("unkeyed"),
                 F.sum(F.when(F.col("reason").isNull(), 1).otherwise(0)).cast("bigint").alias("valid"),
                 *counts))


def delivery_delays(results: DataFrame) -> DataFrame:
    """Per delivering batch: deliveries, and the smallest, mean and greatest delay in seconds from
    a window's end to its delivery."""
    delay = (F.unix_micros("emitted_at") - F.unix_micros("window_end")) / F.lit(1_000_000.0)
    return (results.withColumn("_delay", delay).groupBy("batch_id")
            .agg(F.count("*").cast("bigint").alias("deliveries"),
                 F.round(F.min("_delay"), 3).alias("min_delay_s"),
                 F.round(F.avg("_delay"), 3).alias("mean_delay_s"),
                 F.round(F.max("_delay"), 3).alias("max_delay_s")))


def service_call_stats(spark: SparkSession, folder: str) -> DataFrame:
    """How each service stage behaves: calls, failures, retries and latency."""
    return call_stats(read_table(spark, folder, "service_replies"))


def retry_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every call target that failed at least once, and whether a retry recovered it."""
    return retry_report(read_table(spark, folder, "service_replies"))


def session_screening_summary(spark: SparkSession, folder: str) -> DataFrame:
    """What screening found for each session, counting each window once at its latest delivery."""
    return session_summary(read_table(spark, folder, "screen_results"))


def feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """The state of the message feed per topic: copies, unkeyed producers and rejects by reason."""
    return feed_report(read_table(spark, folder, "feed_records"))


def delivery_delay(spark: SparkSession, folder: str) -> DataFrame:
    """How long after a window closes its result is delivered, per delivering batch."""
    return delivery_delays(read_table(spark, folder, "screen_results"))


def replay_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Windows whose replayed deliveries answered differently from the first delivery."""
    return replay_changes(read_table(spark, folder, "screen_results"))
