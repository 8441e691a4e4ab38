"""Ordered per-session stitching of text fragments into transcripts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.config import TEXT_WINDOW
from earshot.functions.text import stitch_texts
from earshot.operators.assemble import gather_parts


def stitch_transcripts(fragments: DataFrame, size: str = TEXT_WINDOW, *,
                       time_col: Column | str = "window_start",
                       keys: Sequence[str] = ("session_id",),
                       order_col: Column | str = "window_start") -> DataFrame:
    """Join each session's fragments in ``order_col`` order over tumbling windows of ``size``.

    A fragment lands in the window holding ``time_col``; for a nested 4-second
    window that is the window holding its start.  Rows equal in every field
    count once.  ``source`` is the earliest fragment's (even if its text is
    empty or its source null); ``n_fragments`` counts distinct fragments.

    Columns: ``keys``, window_start, window_end, source, n_fragments, text.
    """
    at = F.col(order_col) if isinstance(order_col, str) else order_col
    part = F.struct(at.alias("at"), F.col("source"), F.col("text"))
    grouped = gather_parts(fragments, time_col, size, part, keys)
    parts = F.col("parts")
    return grouped.select(
        *keys,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        F.get(parts, 0)["source"].alias("source"),
        F.size(parts).alias("n_fragments"),
        stitch_texts(F.transform(parts, lambda p: p["text"])).alias("text"),
    )
