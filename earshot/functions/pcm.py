"""Column functions for 16-bit PCM audio.

Scaling stays in JVM expressions.  Reinterpreting bytes as samples has no
built-in Spark function, so the two byte-level conversions run as Arrow-batched
pandas UDFs over numpy buffers; they are per-row, never per-sample, in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earshot.config import SAMPLE_RATE

FULL_SCALE = 32768.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scale_to_float(samples: Column | str) -> Column:
    """Each signed 16-bit sample divided by 32768 as a 32-bit float; exact for all inputs."""
    return F.transform(_col(samples), lambda x: (x.cast("double") / F.lit(FULL_SCALE)).cast("float"))


def _decode_one(buf) -> np.ndarray | None:
    if buf is None:
        return None
    raw = bytes(buf)
    usable = len(raw) - (len(raw) % 2)
    return np.frombuffer(raw[:usable], dtype="<i2").astype(np.int16)


@F.pandas_udf(T.ArrayType(T.ShortType()))
def pcm_to_samples(blobs: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Little-endian signed 16-bit PCM bytes to a sample array.

    An odd final byte is dropped, an empty blob gives an empty array and a
    null blob a null array.
    """
    for batch in blobs:
        yield pd.Series([_decode_one(b) for b in batch], dtype=object)


def wav_header(n_samples: int, rate: int = SAMPLE_RATE, channels: int = 1, bits: int = 16) -> bytes:
    """The canonical 44-byte RIFF/WAVE header of an uncompressed PCM file."""
    block = channels * bits // 8
    data = n_samples * block
    return b"".join([
        b"RIFF", (36 + data).to_bytes(4, "little"), b"WAVE",
        b"fmt ", (16).to_bytes(4, "little"), (1).to_bytes(2, "little"),
        channels.to_bytes(2, "little"), rate.to_bytes(4, "little"),
        (rate * block).to_bytes(4, "little"), block.to_bytes(2, "little"),
        bits.to_bytes(2, "little"), b"data", data.to_bytes(4, "little"),
    ])


def wav_bytes_udf(rate: int = SAMPLE_RATE):
    """A pandas UDF turning a sample array into a mono 16-bit WAV file."""

    @F.pandas_udf(T.BinaryType())
    def to_wav(samples: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in samples:
            out = []
            for arr in batch:
                if arr is None:
                    out.append(None)
                    continue
                pcm = np.asarray(arr, dtype="<i2").tobytes()
                out.append(wav_header(len(pcm) // 2, rate) + pcm)
            yield pd.Series(out, dtype=object)

    return to_wav
