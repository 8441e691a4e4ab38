"""Declared schemas of the inputs, frames and wire messages.  Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

SAMPLES = T.ArrayType(T.ShortType(), containsNull=False)
FLOAT_SAMPLES = T.ArrayType(T.FloatType(), containsNull=False)

# Kafka's own record columns; the file stand-in for a topic uses the same ones.
FEED_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

AUDIO_CHUNKS = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("audio_data", T.ArrayType(T.ShortType())),
])

TRANSCRIPT_FRAGMENTS = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("text", T.StringType()),
])

SERVICE_REPLIES = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("stage", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("request", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("latency_ms", T.IntegerType()),
])

SCREEN_RESULTS = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("flagged", T.BooleanType()),
    T.StructField("confirmed", T.BooleanType()),
    T.StructField("fact_source", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("emitted_at", T.TimestampType()),
])

# A binary-file listing, as spark.read.format("binaryFile") returns it.
RECORDINGS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

PCM_BLOBS = T.StructType([
    T.StructField("blob_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("pcm", T.BinaryType()),
])

# When each feed message first reached the job, one row per log position.
FEED_ARRIVALS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.LongType()),
    T.StructField("offset", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
])

# Versions of a linear speech model, one row per version and token; no word means silence.
SPEECH_MODELS = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("token", T.LongType()),
    T.StructField("word", T.StringType()),
    T.StructField("bias", T.LongType()),
    T.StructField("weights", T.ArrayType(T.ShortType())),
])

TABLES = {
    "feed_records": FEED_RECORDS,
    "audio_chunks": AUDIO_CHUNKS,
    "transcript_fragments": TRANSCRIPT_FRAGMENTS,
    "service_replies": SERVICE_REPLIES,
    "screen_results": SCREEN_RESULTS,
    "recordings": RECORDINGS,
    "pcm_blobs": PCM_BLOBS,
    "feed_arrivals": FEED_ARRIVALS,
    "speech_models": SPEECH_MODELS,
}

# A service reply attached to a row by the enrichment operator.
REPLY = T.StructType([
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

# Wire message of the chunk feed, parsed with typed checks afterwards.
FEED_MESSAGE_DDL = "source VARIANT, session_id VARIANT, audio_data VARIANT"
FEED_TYPED_DDL = "source VARIANT, session_id VARIANT, audio_data ARRAY<SMALLINT>"
FACT_CHECK_REPLY_DDL = "is_fake_news VARIANT, fact_source VARIANT"

# Typed chunks parsed from the feed, with their log position.
FEED_CHUNKS = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("audio_data", T.ArrayType(T.ShortType())),
])

# The landed feed: chunks and rejects share these columns, and each leaves the other's empty.
LANDED = T.StructType([*FEED_CHUNKS.fields, T.StructField("value", T.StringType()), T.StructField("reason", T.StringType())])

# Ranges of feed offsets that have landed, cut at block borders.
LANDED_RANGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("block", T.LongType()),
    T.StructField("low", T.LongType()),
    T.StructField("high", T.LongType()),
])

# Output frames.
SCREENED = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("is_fake_news", T.BooleanType()),
    T.StructField("fact_source", T.StringType()),
])
SCREENED_COLUMNS = SCREENED.fieldNames()

# Windows whose verdict changes with another speech model.
TRIAL_VERDICTS = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("old_text", T.StringType()),
    T.StructField("new_text", T.StringType()),
    T.StructField("old_fact_source", T.StringType()),
    T.StructField("new_fact_source", T.StringType()),
])

# The relational results table has four columns.
JDBC_RESULTS = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("sessionid", T.StringType()),
    T.StructField("audiodata", T.StringType()),
    T.StructField("isfakenews", T.BooleanType()),
])
