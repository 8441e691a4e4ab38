"""Publish chunks as the JSON message feed that the screening job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


FEED_PARTITIONS = 64
MESSAGE_COLUMNS = ["key", "value", "ts", "seq"]


def chunk_messages(chunks: DataFrame, feed_partitions: int = FEED_PARTITIONS) -> DataFrame:
    """One message per distinct chunk, laid out as a keyed feed.

    key = session id as UTF-8 bytes; value = compact JSON holding source,
    audio_data and session_id in that order, with no white space (a null
    source is left out); ts and seq are kept.  ``feed_partition`` is the same
    for all messages of a session, as on a keyed topic.

    Chunks are dealt out by ranges of (feed_partition, session, ts, seq), so
    several tasks share a busy session and each holds a stretch of it in
    order.  Copies of a chunk fall into one range and are dropped there.  The
    JSON is built after this only shuffle, which moves the compact arrays.
    """
    order = ["feed_partition", "session_id", "ts", "seq"]
    dealt = (chunks.withColumn("feed_partition", F.pmod(F.xxhash64("session_id"), F.lit(feed_partitions)).cast("int"))
                   .select(*order, "source", "audio_data")
                   .repartitionByRange(*order).dropDuplicates(order).sortWithinPartitions(*order))
    value = F.to_json(F.struct("source", "audio_data", "session_id"))
    return dealt.select(F.col("session_id").cast("binary").alias("key"), value.alias("value"), "ts", "seq",
                        "feed_partition")


def write_feed(messages: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a feed folder that keeps ts: one folder per feed partition, its files in name order."""
    messages.write.mode(mode).partitionBy("feed_partition").parquet(path)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The messages of a feed folder."""
    return spark.read.parquet(path).select(*MESSAGE_COLUMNS)


def write_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish messages to a Kafka topic, keyed by session (needs the Kafka connector)."""
    (messages.select("key", F.col("value").cast("binary").alias("value"))
             .write.format("kafka").option("kafka.bootstrap.servers", servers)
             .option("topic", topic).save())
