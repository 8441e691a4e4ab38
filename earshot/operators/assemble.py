"""Ordered per-session assembly of audio chunks into fixed windows.

A segment is the audio of one session over one epoch-aligned tumbling window.
The window, not the session, is the grouping key, so a session that carries a
large share of all chunks is spread over as many groups as it has windows, and
each group holds only the audio of one window.  Chunks are gathered with a
partial (map-side) and a final aggregation, deduplicated by value, sorted by
an explicit order key and concatenated with built-in array functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.config import AUDIO_WINDOW


def _window_keys(time_col: Column | str, size: str) -> Column:
    c = F.col(time_col) if isinstance(time_col, str) else time_col
    return F.window(c, size).alias("window")


def gather_parts(df: DataFrame, time_col: Column | str, size: str, part: Column,
                 keys: Sequence[str] = ("session_id",)) -> DataFrame:
    """Group rows by ``keys`` and tumbling window; ``parts`` is the sorted set of ``part`` structs.

    ``collect_set`` removes exact repeats of a row already in the partial
    aggregation; ``array_sort`` orders the structs by their leading fields.
    """
    return (df.groupBy(*keys, _window_keys(time_col, size))
              .agg(F.array_sort(F.collect_set(part)).alias("parts")))


def assemble_audio(chunks: DataFrame, size: str = AUDIO_WINDOW, *, repeat_tail: bool = False,
                   order: Sequence[str] = ("ts", "seq"), time_col: str = "ts",
                   keys: Sequence[str] = ("session_id",)) -> DataFrame:
    """Concatenate each session's chunks in ``order`` over tumbling windows of ``size``.

    Rows that are equal in every field count once.  ``source`` is the first
    chunk's, even when null; ``n_chunks`` counts distinct chunks, empty ones
    included.  With ``repeat_tail`` every chunk after the first appears twice
    (c1 c2 c2 c3 c3 ...), as a reducer that appends each new chunk twice builds it.

    Columns: ``keys``, window_start, window_end, source, n_chunks, audio_data.
    """
    part = F.struct(*[F.col(c) for c in order], F.col("source"), F.col("audio_data"))
    grouped = gather_parts(chunks, time_col, size, part, keys)
    parts = F.col("parts")
    if repeat_tail:
        audio = F.flatten(F.transform(parts, lambda p, i: F.when(
            i == 0, p["audio_data"]).otherwise(F.concat(p["audio_data"], p["audio_data"]))))
    else:
        audio = F.flatten(F.transform(parts, lambda p: p["audio_data"]))
    return grouped.select(
        *keys,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        F.get(parts, 0)["source"].alias("source"),
        F.size(parts).alias("n_chunks"),
        audio.alias("audio_data"),
    )

