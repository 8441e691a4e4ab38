"""Column functions for transcripts and log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stitch_texts(texts: Column) -> Column:
    """Join ordered text fragments the way the screening job always has.

    Null and empty fragments add nothing.  Between two kept fragments one
    space (U+0020) is added unless the left one ends with, or the right one
    starts with, a space; tabs, new lines and other blanks do not count.
    Nothing is trimmed.  This equals a left fold over the fragments, because
    the folded text always ends with the previous fragment, but it runs in
    linear time.
    """
    kept = F.filter(texts, lambda x: x.isNotNull() & (x != F.lit("")))

    def piece(x: Column, i: Column) -> Column:
        prev = F.get(kept, i - 1)  # the fragment before x; null before the first
        joiner = F.when(
            (i > 0) & ~(F.endswith(prev, F.lit(" ")) | F.startswith(x, F.lit(" "))),
            F.lit(" "),
        ).otherwise(F.lit(""))
        return F.concat(joiner, x)

    return F.coalesce(F.array_join(F.transform(kept, piece), ""), F.lit(""))


def log_line(source: Column, flag: Column, text: Column) -> Column:
    """``source:flag:text`` with null printed as ``null``, as Java string concatenation does."""
    return F.format_string("%s:%s:%s", source, flag, text)
