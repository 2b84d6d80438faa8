"""Runs of consecutive words as table rows, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Everything in ASCII that is no digit or letter parts words; all other characters belong to them.
WORD_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Rows of a table that is sent to every executor at most.
BROADCAST_ROWS = 500_000


def words_of(text: Column) -> Column:
    """The lower-cased words of a text; an empty array for a null text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), WORD_BREAKS), "")


def word_runs(texts: DataFrame, key: str, length: int) -> DataFrame:
    """``key``, ``start`` (word number from 0) and ``run`` (hash) of every ``length`` consecutive words.

    Texts of fewer words give no row.
    """
    words = texts.select(key, words_of(F.col("text")).alias("words"))
    starts = F.when(F.size("words") >= length, F.sequence(F.lit(0), F.size("words") - length))
    places = words.select(key, "words", F.explode(starts).alias("start"))
    return places.select(key, "start", F.xxhash64(*[F.get("words", F.col("start") + k) for k in range(length)]).alias("run"))


def sent_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a table for broadcasting if it has at most ``rows`` rows; a larger one is joined by shuffling.

    The table is counted, so pass one that is cheap to read again.
    """
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table
