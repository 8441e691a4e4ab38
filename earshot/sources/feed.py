"""The chunk feed: raw messages, typed chunks, rejects and replays.

The feed is a message log with Kafka's own columns.  A live deployment reads
it from Kafka; backfills and replays read the same columns from files.  Every
message is parsed in the JVM with ``from_json`` against a declared schema
whose session and audio fields are VARIANT, so the checks can tell a JSON
string from a number and an integer from a string or a null without any
Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.schemas import FEED_MESSAGE_DDL, FEED_TYPED_DDL

# Reasons a message is rejected, in the order the checks apply.
REJECT_REASONS = ("malformed", "missing_session", "missing_audio", "bad_sample")

POSITION = ["topic", "partition", "offset"]

# Order of chunks inside a window when they come from the feed.
FEED_ORDER = ("ts", "seq", "topic", "partition")


CHECKED_DDL = ("topic STRING, partition INT, seq BIGINT, ts TIMESTAMP, session_id STRING, source STRING, "
               "audio_data ARRAY<SMALLINT>, value STRING, reason STRING, valid BOOLEAN")


def read_kafka_feed(spark: SparkSession, servers: str, topics: Sequence[str] | str, *,
                    starting_offsets: str = "latest",
                    max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the feed topics on Kafka (needs the Kafka connector on the classpath).

    ``topics`` may be a list or a comma-separated string.  A fresh query starts
    at ``starting_offsets``; a restarted one resumes from its checkpoint.
    """
    if not isinstance(topics, str):
        topics = ",".join(topics)
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def raw_messages(records: DataFrame, topics: Sequence[str] | None = None) -> DataFrame:
    """Feed records as raw messages: topic, partition, seq, ts and the value as UTF-8 text."""
    if topics is not None:
        records = records.filter(F.col("topic").isin(list(topics)))
    return records.select(
        "topic", "partition",
        F.col("offset").alias("seq"),
        F.col("timestamp").alias("ts"),
        F.col("value").cast("string").alias("value"),
    )


_PARSE_OPTIONS = {"allowUnquotedFieldNames": "true"}


def only_object(text: Column, fields: str, options: dict[str, str] | None = None) -> Column:
    """The fields of a text that is exactly one JSON object, else null.

    A JSON parser stops where a value ends and ignores what follows.  So the text is parsed as the
    first of two array elements, and the second must come out as the text's own hash: that proves
    that the object ends where the text does, since no text can hold its own hash.
    """
    end = F.xxhash64(text).cast("string")
    both = F.concat(F.lit("["), text, F.lit(',{"end_of_text":"'), end, F.lit('"}]'))
    parsed = F.from_json(both, f"ARRAY<STRUCT<{fields}, end_of_text STRING>>", options or {})
    whole = (F.size(parsed) == 2) & (F.get(parsed, 1)["end_of_text"] == end)
    return F.when(F.is_valid_utf8(text) & text.rlike(r"^\s*\{") & whole, F.get(parsed, 0))


def _reject_reason(j: Column) -> Column:
    """The first failing check of a message parsed with every JSON type kept; null when it is valid."""
    sid_type = F.schema_of_variant(j["session_id"])
    audio_type = F.schema_of_variant(j["audio_data"])
    samples = F.try_variant_get(j["audio_data"], "$", "array<bigint>")
    out_of_range = F.exists(samples, lambda x: x.isNull() | (x < -32768) | (x > 32767))
    return (
        F.when(j.isNull(), F.lit("malformed"))
         .when(sid_type.isNull() | (sid_type != "STRING"), F.lit("missing_session"))
         .when(audio_type.isNull() | (audio_type == "VOID"), F.lit("missing_audio"))
         .when(~audio_type.isin("ARRAY<BIGINT>", "ARRAY<VOID>") | samples.isNull() | out_of_range,
               F.lit("bad_sample"))
    )


def check_messages(messages: DataFrame, value_col: str = "value", out: str = "_m") -> DataFrame:
    """Add ``out`` = struct<reason, session_id, source, audio_data>; reason is null when valid.

    Valid: UTF-8 text that is one JSON object (field names may be unquoted)
    with ``session_id`` a string and ``audio_data`` an array of JSON integers
    in -32768..32767 (possibly empty).  ``source`` keeps a string as is, a
    number as its decimal text, and is null when absent.  Unknown fields are
    ignored and a repeated field keeps its last value.

    The audio is parsed straight into ``ARRAY<SMALLINT>``.  Only the few
    messages that fail it are parsed again with every type kept, which names
    the first failing check or finds the message valid after all.  Parses and
    checks are separate projections, so each is computed once per message.
    """
    value = F.col(value_col)
    t, v = F.col("_t"), F.col("_v")
    plain = F.coalesce((F.schema_of_variant(t["session_id"]) == "STRING")
                       & ~F.exists(t["audio_data"], lambda x: x.isNull()), F.lit(False))
    parsed = (messages.withColumn("_t", only_object(value, FEED_TYPED_DDL, _PARSE_OPTIONS)).withColumn("_plain", plain)
              .withColumn("_v", F.when(~F.col("_plain"), only_object(value, FEED_MESSAGE_DDL, _PARSE_OPTIONS)))
              .withColumn("_reason", F.when(~F.col("_plain"), _reject_reason(v))))
    valid, is_plain = F.col("_reason").isNull(), F.col("_plain")
    text = lambda field: F.when(is_plain, F.try_variant_get(t[field], "$", "string")).otherwise(
        F.try_variant_get(v[field], "$", "string"))
    checked = F.struct(
        F.col("_reason").alias("reason"),
        F.when(valid, text("session_id")).alias("session_id"),
        F.when(valid, text("source")).alias("source"),
        F.when(valid, F.when(is_plain, t["audio_data"]).otherwise(
            F.try_variant_get(v["audio_data"], "$", "array<smallint>"))).alias("audio_data"),
    )
    return parsed.withColumn(out, checked).drop("_t", "_v", "_plain", "_reason")


def _rows_where(df: DataFrame, keep: Column) -> DataFrame:
    """Rows of ``df`` where ``keep`` holds.

    Written as a generator rather than a filter: the optimizer pushes a filter
    below the projections that parse the message, which would parse every
    message a second time.
    """
    return df.select(F.inline(F.when(keep, F.array(F.struct(*df.columns)))))


def parse_chunk_feed(messages: DataFrame, *, on_error: str = "route") -> DataFrame:
    """Typed chunks from raw messages (one per valid record, repeats kept).

    ``on_error="route"`` leaves invalid messages out (see
    ``quarantine_feed_rejects``); ``"fail"`` fails the job on the first one.
    Columns: topic, partition, seq, ts, session_id, source, audio_data.
    """
    checked = check_messages(messages)
    if on_error == "fail":
        checked = checked.withColumn("_m", F.when(F.col("_m.reason").isNotNull(), F.raise_error(
            F.concat(F.lit("invalid feed message: "), F.col("_m.reason")))).otherwise(F.col("_m")))
    elif on_error != "route":
        raise ValueError("on_error must be 'route' or 'fail'")
    return _rows_where(checked, F.col("_m.reason").isNull()).select(
        "topic", "partition", "seq", "ts",
        F.col("_m.session_id").alias("session_id"),
        F.col("_m.source").alias("source"),
        F.col("_m.audio_data").alias("audio_data"),
    )


def write_checked(messages: DataFrame, path: str) -> None:
    """Parse each message once and store the outcome, valid and rejected messages in folders of their own."""
    m, valid = F.col("_m"), F.col("_m.reason").isNull()
    (check_messages(messages)
        .select("topic", "partition", "seq", "ts", m["session_id"].alias("session_id"), m["source"].alias("source"),
                m["audio_data"].alias("audio_data"), F.when(~valid, F.col("value")).alias("value"),
                m["reason"].alias("reason"), valid.alias("valid"))
        .write.mode("overwrite").partitionBy("valid").parquet(path))


def read_checked(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """What ``write_checked`` stored, as ``parse_chunk_feed`` and ``feed_rejects`` return it."""
    checked = spark.read.schema(CHECKED_DDL).parquet(path)
    chunks = checked.filter("valid").select("topic", "partition", "seq", "ts", "session_id", "source", "audio_data")
    rejects = checked.filter("NOT valid").select("topic", "partition", F.col("seq").alias("offset"), "value", "reason")
    return chunks, rejects


def feed_rejects(messages: DataFrame) -> DataFrame:
    """Invalid messages with their reason, repeats kept: topic, partition, offset, value, reason."""
    checked = check_messages(messages)
    return _rows_where(checked, F.col("_m.reason").isNotNull()).select(
        "topic", "partition", F.col("seq").alias("offset"), "value", F.col("_m.reason").alias("reason"))


def quarantine_feed_rejects(messages: DataFrame) -> DataFrame:
    """One row per distinct position whose message is invalid, with the reason.

    Rejects are filtered before the deduplication, so only the few invalid
    messages are shuffled.
    """
    return feed_rejects(messages).dropDuplicates(POSITION)


def dedupe_feed_replays(records: DataFrame) -> DataFrame:
    """One record per (topic, partition, offset): redelivered copies are dropped."""
    return records.dropDuplicates(POSITION)
