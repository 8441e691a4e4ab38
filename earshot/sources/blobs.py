"""Raw captured PCM blobs as typed chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.pcm import pcm_to_samples


def decode_pcm_table(blobs: DataFrame) -> DataFrame:
    """blob_id, session_id, captured_at and the blob decoded to 16-bit samples."""
    return blobs.select("blob_id", "session_id", "captured_at",
                        pcm_to_samples(F.col("pcm")).alias("audio_data"))


def blobs_to_chunks(blobs: DataFrame) -> DataFrame:
    """Each non-null blob as one chunk of its session: ts = captured_at, seq = blob_id, no source."""
    return blobs.filter(F.col("pcm").isNotNull()).select(
        "session_id",
        F.lit(None).cast("string").alias("source"),
        F.col("captured_at").alias("ts"),
        F.col("blob_id").alias("seq"),
        pcm_to_samples(F.col("pcm")).alias("audio_data"),
    )
