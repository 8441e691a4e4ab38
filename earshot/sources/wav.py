"""WAV recording archives: header checks and cutting into chunks.

Recordings are read as a binary-file listing (path, modificationTime, length,
content), one row per file.  The header walk needs a loop over RIFF chunks,
so it runs in an Arrow-batched pandas UDF; samples are decoded with numpy and
cut into fixed chunks in the same pass, so a file's audio is never copied
once per chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earshot.config import SAMPLE_RATE

CHUNK_SAMPLES = 512

WAV_INFO = T.StructType([
    T.StructField("is_valid", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("sample_rate", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("bits_per_sample", T.IntegerType()),
    T.StructField("n_samples", T.LongType()),
])

_INFO_FIELDS = [f.name for f in WAV_INFO.fields]


def read_recordings(spark: SparkSession, path: str, pattern: str = "*.wav") -> DataFrame:
    """List a folder tree of WAV files as (path, modificationTime, length, content)."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", "true").load(path))


def parse_wav(buf: bytes, rate: int = SAMPLE_RATE, channels: int = 1, bits: int = 16):
    """Walk a RIFF/WAVE header.  Returns (info dict, data start, data end)."""
    info = dict(is_valid=False, reason=None, sample_rate=None, channels=None,
                bits_per_sample=None, n_samples=None)
    size = len(buf)
    if size == 0:
        info["reason"] = "empty"
        return info, 0, 0
    if size < 12 or buf[0:4] != b"RIFF" or buf[8:12] != b"WAVE":
        info["reason"] = "truncated_header" if size < 12 else "not_riff_wave"
        return info, 0, 0
    pos, fmt_ok = 12, False
    while True:
        if pos + 8 > size:
            info["reason"] = "truncated_header" if pos < size else ("no_data" if fmt_ok else "no_fmt")
            return info, 0, 0
        cid = buf[pos:pos + 4]
        csize = int.from_bytes(buf[pos + 4:pos + 8], "little")
        body = pos + 8
        if cid == b"fmt ":
            if csize < 16 or body + 16 > size:
                info["reason"] = "truncated_header"
                return info, 0, 0
            fmt = int.from_bytes(buf[body:body + 2], "little")
            info["channels"] = int.from_bytes(buf[body + 2:body + 4], "little")
            info["sample_rate"] = int.from_bytes(buf[body + 4:body + 8], "little")
            info["bits_per_sample"] = int.from_bytes(buf[body + 14:body + 16], "little")
            if fmt != 1:
                info["reason"] = "not_pcm"
                return info, 0, 0
            fmt_ok = True
        elif cid == b"data":
            if not fmt_ok:
                info["reason"] = "no_fmt"
                return info, 0, 0
            if (info["sample_rate"], info["channels"], info["bits_per_sample"]) != (rate, channels, bits):
                info["reason"] = "unsupported_format"
                return info, 0, 0
            end = size if csize == 0xFFFFFFFF or body + csize > size else body + csize
            info["is_valid"] = True
            info["n_samples"] = (end - body) // 2
            return info, body, end
        pos = body + csize + (csize & 1)


@F.pandas_udf(WAV_INFO)
def wav_info(contents: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Header fields and sample count of each WAV file, with a reason when invalid."""
    for batch in contents:
        rows = [parse_wav(bytes(b))[0] if b is not None else
                dict(is_valid=False, reason="empty", sample_rate=None, channels=None,
                     bits_per_sample=None, n_samples=None) for b in batch]
        out = pd.DataFrame(rows, columns=_INFO_FIELDS)
        for c in ("sample_rate", "channels", "bits_per_sample"):
            fits = pd.to_numeric(out[c]).le(2**31 - 1)  # a corrupt header can hold more
            out[c] = pd.array(out[c].where(fits, None), dtype="Int32")
        out["n_samples"] = pd.array(out["n_samples"], dtype="Int64")
        out["is_valid"] = out["is_valid"].astype(bool)
        yield out


def wav_chunker(chunk_samples: int = CHUNK_SAMPLES):
    """A pandas UDF cutting a valid file's samples into chunks of ``chunk_samples``.

    The last chunk holds the remaining samples and nothing follows it; an
    invalid file or one with no samples gives an empty list.
    """

    @F.pandas_udf(T.ArrayType(T.ArrayType(T.ShortType())))
    def cut(contents: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in contents:
            out = []
            for b in batch:
                if b is None:
                    out.append([])
                    continue
                raw = bytes(b)
                info, start, end = parse_wav(raw)
                if not info["is_valid"]:
                    out.append([])
                    continue
                n = (end - start) // 2
                samples = np.frombuffer(raw[start:start + 2 * n], dtype="<i2").astype(np.int16)
                out.append([samples[i:i + chunk_samples] for i in range(0, n, chunk_samples)])
            yield pd.Series(out, dtype=object)

    return cut


def validate_recordings(recordings: DataFrame) -> DataFrame:
    """One row per file: path, is_valid, sample_rate, channels, bits_per_sample, n_samples, reason."""
    info = wav_info(F.col("content"))
    return recordings.select("path", info.alias("i")).select("path", "i.*").select(
        "path", "is_valid", "sample_rate", "channels", "bits_per_sample", "n_samples", "reason")


def source_wav_chunks(recordings: DataFrame, chunk_samples: int = CHUNK_SAMPLES,
                      rate: int = SAMPLE_RATE) -> DataFrame:
    """Cut each valid recording into chunks; one session per file (the path).

    seq counts chunks from 0 and is also the source; ts is the file's
    modification time plus seq times the chunk duration.
    """
    step_us = chunk_samples * 1_000_000 // rate
    cut = wav_chunker(chunk_samples)
    chunks = recordings.select("path", "modificationTime",
                               F.posexplode(cut(F.col("content"))).alias("seq", "audio_data"))
    return chunks.select(
        F.col("path").alias("session_id"),
        F.col("seq").cast("bigint").alias("seq"),
        F.col("seq").cast("string").alias("source"),
        F.timestamp_micros(F.unix_micros("modificationTime") + F.col("seq") * F.lit(step_us)).alias("ts"),
        F.col("audio_data"),
    )
