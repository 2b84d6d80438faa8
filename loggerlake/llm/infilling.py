"""Fill-in-the-middle training texts, cut at line ends found by a learned index.

The line ends of many texts form one rising sequence of offsets. Straight
segments with a bounded error predict the offset of any line number, and the
stored difference to the true offset makes each prediction exact. So the index
needs two bytes for each line, and any cut costs one look-up.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loggerlake.llm.text_blocks import text_blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: How far a segment's prediction may be off; differences must fit two bytes.
LARGEST_ERROR = 32_000
_STRIDE = 4_096


class RankIndex(NamedTuple):
    """Straight segments over the ranks of a rising sequence, and how far each prediction is off."""

    starts: np.ndarray
    bases: np.ndarray
    slopes: np.ndarray
    residuals: np.ndarray

    def _predicted(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.starts, ranks, "right") - 1
        return self.bases[segment] + np.rint(self.slopes[segment] * (ranks - self.starts[segment])).astype(np.int64)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """The exact offset at each rank."""
        return self._predicted(ranks) + self.residuals[ranks]


def fit_rank_index(offsets: np.ndarray, largest_error: int = LARGEST_ERROR) -> RankIndex:
    """Cover a rising sequence with as few straight segments from point to point as the error allows.

    A segment goes on while one slope keeps all its points within
    ``largest_error``; the range of such slopes narrows with each point.
    """
    starts, slopes = [], []
    start, n = 0, len(offsets)
    while start < n:
        low, high, end = 0.0, np.inf, start + 1
        while end < n:
            steps = np.arange(end, min(end + _STRIDE, n)) - start
            rise = (offsets[end : end + _STRIDE] - offsets[start]).astype(np.float64)
            lows = np.maximum(np.maximum.accumulate((rise - largest_error) / steps), low)
            highs = np.minimum(np.minimum.accumulate((rise + largest_error) / steps), high)
            fits = int(np.argmax(lows > highs)) if (lows > highs).any() else len(steps)
            if fits:
                low, high = lows[fits - 1], highs[fits - 1]
            end += fits
            if fits < len(steps):
                break
        starts.append(start)
        slopes.append((low + high) / 2 if np.isfinite(high) else 0.0)
        start = end
    index = RankIndex(np.array(starts, np.int64), offsets[starts].astype(np.int64), np.array(slopes), np.zeros(0, np.int16))
    return index._replace(residuals=(offsets - index._predicted(np.arange(n))).astype(np.int16))


def line_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets between lines of joined texts, and the rank of each text's beginning.

    A line ends after its line feed or where its text ends. Each text has its
    beginning and the ends of its lines, so a text of n lines has n + 1 offsets.
    """
    feeds = np.flatnonzero(data == 10) + 1
    inner = feeds[~np.isin(feeds, offsets, kind="sort")] if len(feeds) else feeds
    lengths = np.diff(offsets)
    marks = np.concatenate([offsets[:-1], inner, offsets[1:][lengths > 0]])
    # at equal offsets the end of a text comes before the beginning of the next
    begins = np.concatenate([np.ones(len(lengths), np.int8), np.zeros(len(marks) - len(lengths), np.int8)])
    owner = np.concatenate(
        [np.arange(len(lengths)), np.searchsorted(offsets, inner, "right") - 1, np.flatnonzero(lengths > 0)]
    )
    order = np.lexsort((marks, 1 - begins, owner))
    return marks[order], np.flatnonzero(begins[order])


def _digits(seed: int) -> list[Column]:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint") for k in range(4)]


def infilling_texts(texts: DataFrame, seed: int = 7, rate_percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """Each text with a middle part moved to its end, for training a model to fill gaps.

    Columns: ``doc_id``, ``n`` (lines), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``. Both cuts are line ends, chosen by a hash of
    ``seed`` and ``doc_id``. ``form`` is ``psm`` (prefix, suffix, middle),
    ``spm`` (suffix first, for ``spm_percent`` of texts), or ``plain`` for
    unchanged texts: those beyond ``rate_percent``, empty ones, and texts that
    contain one of the markers. Null texts read as empty ones and null ids as an
    empty id. Repeated rows stay and are cut alike. Only ``doc_id`` and ``text``
    are read; other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            hashes = np.stack([batch.column(f"h{k}").to_numpy() for k in range(1, 5)])
            for block in text_blocks(batch.column("text")):
                marks, begins = line_ends(block.data, block.offsets)
                index = fit_rank_index(marks)
                lines = np.diff(np.append(begins, len(marks))) - 1
                h = hashes[:, block.first : block.last]
                cuts = np.sort(np.stack([h[0] % (lines + 1), h[1] % (lines + 1)]), axis=0)
                first, second = index.offsets(begins + cuts[0]), index.offsets(begins + cuts[1])
                raw = block.data.tobytes()
                forms, outputs, prefixes, middles = [], [], [], []
                for k, (a, b) in enumerate(zip(first.tolist(), second.tolist(), strict=True)):
                    low, high = int(block.offsets[k]), int(block.offsets[k + 1])
                    text = raw[low:high]
                    if not text or h[2, k] % 100 >= rate_percent or any(m.encode() in text for m in (PREFIX, SUFFIX, MIDDLE)):
                        forms.append("plain"), outputs.append(text.decode()), prefixes.append(None), middles.append(None)
                        continue
                    prefix, middle, suffix = raw[low:a].decode(), raw[a:b].decode(), raw[b:high].decode()
                    suffix_first = h[3, k] % 100 < spm_percent
                    forms.append("spm" if suffix_first else "psm")
                    outputs.append(
                        f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
                        if suffix_first
                        else f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
                    )
                    prefixes.append(len(prefix)), middles.append(len(middle))
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": ids.slice(block.first, block.last - block.first),
                        "n": pa.array(lines, pa.int64()),
                        "form": pa.array(forms, pa.string()),
                        "prefix_chars": pa.array(prefixes, pa.int64()),
                        "middle_chars": pa.array(middles, pa.int64()),
                        "output": pa.array(outputs, pa.string()),
                    }
                )

    rows = texts.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        *[h.alias(f"h{k}") for k, h in enumerate(_digits(seed), 1)],
    )
    return rows.mapInArrow(
        cut, "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    )


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``infilling_texts`` has rearranged, from its output and form alone."""

    def part(marker: str) -> Column:
        found = F.substring_index(output, marker, -1)
        for other in (PREFIX, SUFFIX, MIDDLE):
            found = F.substring_index(found, other, 1)
        return found

    return F.when(form == "plain", output).otherwise(F.concat(part(PREFIX), part(MIDDLE), part(SUFFIX)))


def infilling_digests(cut: DataFrame) -> DataFrame:
    """SHA-256 digests of each output and of the text restored from it, to compare whole corpora."""
    return cut.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
