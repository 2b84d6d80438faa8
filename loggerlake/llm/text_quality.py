"""Text quality scores from a regularised quadratic discriminant.

Every text is described by a few statistics of its words and characters. Each
quality class has a mean and a covariance over these statistics, shrunk towards
the pooled variances; a text's score compares its log density under both.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loggerlake.llm.shingles import word_hashes
from loggerlake.llm.text_blocks import text_blocks

STATISTICS = (
    "word_length",
    "letters",
    "capitals",
    "digits",
    "signs",
    "line_breaks",
    "distinct_words",
    "repeated_neighbours",
    "bare_signs",
)
SHRINKAGE = 0.1
#: Standard deviations beyond which a statistic says no more.
LIMIT = 4.0

_CLASS = np.zeros(256, np.uint8)
_CLASS[[32, 9, 11, 12, 13]] = 1
_CLASS[10] = 2
_CLASS[48:58] = 3
_CLASS[65:91] = 4
_CLASS[97:123] = 5
_CLASS[128:] = 5
_SIGN = _CLASS == 0


class QualityModel(NamedTuple):
    """Of each class: mean, inverse Cholesky factor of the covariance, and log weight."""

    centre: np.ndarray
    spread: np.ndarray
    means: np.ndarray
    whiteners: np.ndarray
    offsets: np.ndarray


def _share(part: np.ndarray, whole: np.ndarray, usual: float, weight: int = 60) -> np.ndarray:
    """Logarithm of a share, drawn towards a usual one as if by ``weight`` more signs, so that short texts don't stand out."""
    return np.log((part + usual * weight) / (whole + weight) + 0.002)


def text_statistics(column: pa.Array) -> np.ndarray:
    """A row of ``STATISTICS`` for every text, over the whole text."""
    rows = [np.zeros((0, len(STATISTICS)))]
    for block in text_blocks(column):
        n, offsets = len(block.offsets) - 1, block.offsets
        text_of = np.repeat(np.arange(n), np.diff(offsets))
        kinds = np.bincount(text_of * 6 + _CLASS[block.data], minlength=n * 6).reshape(n, 6)
        words, first_word = word_hashes(block)
        n_words = np.diff(first_word)
        word_of = np.repeat(np.arange(n), n_words)
        again = np.bincount(word_of[1:][(words[1:] == words[:-1]) & (word_of[1:] == word_of[:-1])], minlength=n)
        distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(first_word[:-1], first_word[1:], strict=True)])
        blank = np.ones(len(block.data) + 2, bool)
        blank[1:-1] = (_CLASS[block.data] == 1) | (_CLASS[block.data] == 2)
        lone = _SIGN[block.data] & blank[:-2] & blank[2:]
        bare = np.bincount(text_of[lone], minlength=n)
        full = kinds.sum(axis=1) - kinds[:, 1] - kinds[:, 2]
        letters = kinds[:, 4] + kinds[:, 5]
        rows.append(
            np.stack(
                [
                    np.log((full + 300) / (n_words + 50)),
                    _share(full - letters, full, 0.04),
                    _share(kinds[:, 4], letters, 0.03),
                    _share(kinds[:, 3], full, 0.005),
                    _share(kinds[:, 0], full, 0.04),
                    _share(kinds[:, 2], n_words, 0.03, 20),
                    np.log((distinct + 20) / (n_words**0.8 + 20)),
                    _share(again, n_words, 0.005, 20),
                    _share(bare, n_words, 0.002, 20),
                ],
                axis=1,
            )
        )
    return np.concatenate(rows)


def statistics_table(texts: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` (array<double>) of every row; null texts count as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = text_statistics(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(list(values), pa.list_(pa.float64()))], ["doc_id", "statistics"]
            )

    columns = texts.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(measure, "doc_id bigint, statistics array<double>")


def fit_quality_model(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> QualityModel:
    """Fit on all rows of ``labelled``: ``statistics`` and ``quality`` (0 or 1; others are left out).

    Only sums, sums of products and counts of each class reach Spark's driver.
    A class without rows takes the pooled mean, and an empty table gives a
    model that scores every text 0.5.
    """
    size = len(STATISTICS)
    x = [F.element_at("statistics", i + 1) for i in range(size)]
    products = [(i, j) for i in range(size) for j in range(i, size)]
    sums = [F.sum(v) for v in x] + [F.sum(x[i] * x[j]) for i, j in products]
    found = labelled.where("quality IN (0, 1)").groupBy("quality").agg(F.count(F.lit(1)), *sums).collect()
    counts, totals, squares = np.zeros(2), np.zeros((2, size)), np.zeros((2, size, size))
    for row in found:
        k, counts[int(row[0])] = int(row[0]), row[1]
        totals[k] = row[2 : 2 + size]
        for (i, j), value in zip(products, row[2 + size :], strict=True):
            squares[k, i, j] = squares[k, j, i] = value
    n = max(1.0, counts.sum())
    centre = totals.sum(axis=0) / n
    spread = np.sqrt(np.maximum(np.diag(squares.sum(axis=0)) / n - centre**2, 1e-6))
    means, whiteners, offsets = np.zeros((2, size)), np.zeros((2, size, size)), np.zeros(2)
    for k in (0, 1):
        m = max(1.0, counts[k])
        mean = totals[k] / m if counts[k] else centre
        own = squares[k] / m - np.outer(mean, mean) if counts[k] else np.diag(spread**2)
        covariance = (1 - shrinkage) * own / np.outer(spread, spread) + shrinkage * np.eye(size)
        factor = np.linalg.cholesky(covariance)
        means[k], whiteners[k] = (mean - centre) / spread, np.linalg.inv(factor)
        offsets[k] = np.log((counts[k] + 1) / (n + 2)) - np.log(np.diag(factor)).sum()
    return QualityModel(centre, spread, means, whiteners, offsets)


def quality_scores(statistics: np.ndarray, model: QualityModel) -> np.ndarray:
    """Probability of good quality from the difference of both classes' log densities."""
    x = np.clip((statistics - model.centre) / model.spread, -LIMIT, LIMIT)
    density = [model.offsets[k] - 0.5 * (((x - model.means[k]) @ model.whiteners[k].T) ** 2).sum(axis=1) for k in (0, 1)]
    return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def score_quality(measured: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``measured`` (see ``statistics_table``)."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("statistics").flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(quality_scores(values, model))], ["doc_id", "score"])

    return measured.select("doc_id", "statistics").mapInArrow(score, "doc_id bigint, score double")
