"""Export audio segments as WAV files stored in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.config import SAMPLE_RATE
from earshot.functions.pcm import wav_bytes_udf


def segments_to_wav(segments: DataFrame, rate: int = SAMPLE_RATE) -> DataFrame:
    """session_id, window_start and a mono 16-bit WAV file of the segment's samples."""
    to_wav = wav_bytes_udf(rate)
    return segments.select("session_id", "window_start", to_wav(F.col("audio_data")).alias("wav"))


def write_wav_table(wavs: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store the WAV table as Parquet (the binary-file format is read-only in Spark)."""
    wavs.write.mode(mode).parquet(path)
