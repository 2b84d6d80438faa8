"""Warning and label normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_warning(c: Column | str = "warning") -> Column:
    """Archive warnings use the text ``NaN`` for "no warning"; make it null."""
    w = _col(c)
    return F.when(w == F.lit("NaN"), F.lit(None).cast("string")).otherwise(w)


def normalize_label(c: Column | str, collapse_spaces: bool = False) -> Column:
    """Trim and lower-case a free-text label; optionally collapse inner spaces."""
    text = F.trim(_col(c))
    if collapse_spaces:
        text = F.regexp_replace(text, r"\s+", " ")
    return F.lower(text)


def join_labels(labels: Column) -> Column:
    """Distinct, sorted labels joined by ``;``; null when there are none."""
    cleaned = F.filter(labels, lambda x: x.isNotNull() & (x != F.lit("")))
    return F.nullif(F.array_join(F.array_sort(F.array_distinct(cleaned)), ";"), F.lit(""))
