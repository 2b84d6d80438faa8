"""Whitening of embeddings with exact covariances found by polarisation.

Vector entries become whole numbers, so all sums below are exact. For every
dimension and every sum of two dimensions the squared centred values are added
up; half of what the square of a sum exceeds the squares of its parts is the
covariance of the two. The eigenvectors of that matrix turn vectors into
uncorrelated components of variance one.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loggerlake.session import new_job_folder

SCALE = 256
_BLOCK_ROWS = 4096
#: Sums of squares travel in two halves, as the largest ones exceed Spark's decimals.
_HALF = 2**60
#: Eigenvalues under this share of the largest are rounding errors of zero.
_LEAST_SHARE = 1e-13


class Whitening(NamedTuple):
    """``n`` fitted vectors with per-dimension ``sums``; ``components`` has a unit eigenvector in each row."""

    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float


def whole_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``x`` array<bigint>, each entry times 256 and rounded down.

    Vectors that are null, empty or hold null or non-finite entries are left out.
    """
    entries = F.col(vector_column).cast("array<double>")
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    return vectors.where(usable & (F.size(entries) > 0)).select(
        F.col(id_column).cast("bigint").alias("vec_id"),
        F.transform(entries, lambda c: F.floor(c * SCALE).cast("bigint")).alias("x"),
    )


def _matrices(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_ROWS):
            values = batch.column("x").slice(start, _BLOCK_ROWS).flatten()
            yield values.to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _sums(distinct: DataFrame, dimensions: int) -> tuple[int, list[int]]:
    """Number of vectors and the exact sum of each dimension."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in _matrices(batches, dimensions):
            # two halves of each value, so that no sum exceeds 64 bits
            halves = [(x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)]
            arrays = [pa.array(np.arange(dimensions)), *map(pa.array, halves), pa.array(np.full(dimensions, len(x)))]
            yield pa.RecordBatch.from_arrays(arrays, ["i", "high", "low", "n"])

    parts = distinct.select("x").mapInArrow(add_up, "i bigint, high bigint, low bigint, n bigint")
    added = parts.groupBy("i").agg(*[F.sum(c).alias(c) for c in ("high", "low", "n")]).orderBy("i").collect()
    return (added[0]["n"] if added else 0), [(r["high"] << 32) + r["low"] for r in added]


def squared_sums(distinct: DataFrame, centre: list[int]) -> dict[tuple[int, int], int]:
    """Exact sums of squares of ``x - centre`` for dimensions (i, i) and of the sum of two for pairs (i, j), i < j."""
    dimensions = len(centre)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((dimensions, dimensions), object)
        for x in _matrices(batches, dimensions):
            # far entries have squares beyond 64 bits and are added up as Python's whole numbers
            kind = object if np.abs(x.astype(np.float64) - np.array(centre, np.float64)).max() > 2**24 else np.int64
            x = x.astype(kind) - np.array(centre, kind)
            for i in range(dimensions):
                both = x[:, i:] + x[:, i : i + 1]
                both[:, 0] = x[:, i]
                totals[i, i:] += (both * both).sum(axis=0)
        i, j = np.triu_indices(dimensions)
        halves = [[str(half) for half in column] for column in zip(*(divmod(int(t), _HALF) for t in totals[i, j]), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), *map(pa.array, halves)], ["i", "j", "high", "low"])

    parts = distinct.select("x").mapInArrow(add_up, "i bigint, j bigint, high string, low string")
    added = parts.groupBy("i", "j").agg(*[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low")])
    return {(r["i"], r["j"]): int(r["high"]) * _HALF + int(r["low"]) for r in added.collect()}


def covariance_matrix(n: int, sums: list[int], centre: list[int], squares: dict[tuple[int, int], int]) -> np.ndarray:
    """Covariances with divisor ``n``, each exact before it is rounded to a double.

    ``centre`` holds the means rounded down; what they lack is put right here.
    """
    rest = [s - n * c for s, c in zip(sums, centre, strict=True)]

    def variance(i: int, j: int) -> int:
        lacking = rest[i] if i == j else rest[i] + rest[j]
        return n * squares[i, j] - lacking * lacking

    matrix = np.empty((len(sums), len(sums)))
    for i in range(len(sums)):
        matrix[i, i] = Fraction(variance(i, i), n * n)
        for j in range(i + 1, len(sums)):
            matrix[i, j] = matrix[j, i] = Fraction(variance(i, j) - variance(i, i) - variance(j, j), 2 * n * n)
    return matrix


def fit_whitening(distinct: DataFrame, dimensions: int, components: int) -> Whitening:
    """Fit on the vectors ``x`` of ``distinct``, which must be cheap to read twice."""
    n, sums = _sums(distinct, dimensions)
    if n == 0:
        return Whitening(0, sums, np.zeros((0, dimensions)), np.zeros(0), 0.0)
    centre = [s // n for s in sums]
    covariances = covariance_matrix(n, sums, centre, squared_sums(distinct, centre))
    values, directions = np.linalg.eigh(covariances)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > max(values.max(), 0) * _LEAST_SHARE]
    return Whitening(n, sums, directions.T[order], values[order], float(np.trace(covariances)))


def deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """For each vector the sum of the squares of ``n * x - sums``, exact; None if it exceeds 64 bits."""
    size = np.abs(x.astype(np.float64) * n - np.array(sums, np.float64)).max(initial=0)
    if size * size * len(sums) < 2**62:
        gaps = n * x - np.array(sums, np.int64)
        return (gaps * gaps).sum(axis=1).tolist()
    gaps = n * x.astype(object) - np.array(sums, object)
    return [total if total < 2**63 else None for total in (gaps * gaps).sum(axis=1)]


def _project(rows: DataFrame, fitted: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` and ``parts`` array<double>, the whitened components."""
    mean = np.array([float(Fraction(s, fitted.n)) for s in fitted.sums])
    turned = fitted.components / np.sqrt(fitted.eigenvalues)[:, None]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BLOCK_ROWS):
                part = batch.slice(start, _BLOCK_ROWS)
                x = part.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(mean))
                ends = np.arange(len(part) + 1, dtype=np.int32) * len(turned)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(((x - mean) @ turned.T).ravel()))
                far = pa.array(deviations(x, fitted.n, fitted.sums), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("vec_id"), far, lists], ["vec_id", "deviation", "parts"])

    return rows.mapInArrow(project, "vec_id bigint, deviation bigint, parts array<double>")


def _identity_error(distinct: DataFrame, fitted: Whitening) -> float:
    """The largest difference between the measured covariance of the whitened fit list and the identity."""
    k = len(fitted.components)
    parts = _project(distinct.select(F.lit(0).cast("bigint").alias("vec_id"), "x"), fitted)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    found = parts.agg(*[F.covar_pop(F.get("parts", F.lit(i)), F.get("parts", F.lit(j))) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs, strict=True))


def whiten(vectors: DataFrame, components: int = 4, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row per vector and component: its whitened value and how well the fit holds.

    Columns: ``vec_id``, ``component`` (from 1, by falling eigenvalue), ``n``
    (vectors fitted on), ``deviation`` (see ``deviations``), ``whitened``, ``explained`` (share of
    the total variance) and ``identity_error``. Equal vectors count once in the
    fit, but each row gets its result, repeated rows too. Null, empty and
    non-finite vectors are left out. If lengths differ, only vectors of the most
    frequent length (the longer one if tied) take part. Directions without any
    variance have no whitened value and give no rows, so a table of equal vectors
    gives none, as does an empty one. A null id stays null; other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, id_column, vector_column)
    folder = new_job_folder(spark, "whitening")
    rows.select("x").distinct().write.parquet(folder)
    distinct = spark.read.schema("x array<bigint>").parquet(folder)
    length = distinct.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    dimensions = length["length"] if length else 0
    distinct = distinct.where(F.size("x") == dimensions)
    fitted = fit_whitening(distinct, dimensions, components)
    if not len(fitted.components):
        schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], schema)
    error = _identity_error(distinct, fitted)
    explained = F.array(*[F.lit(float(e / fitted.trace)) for e in fitted.eigenvalues])
    found = _project(rows.where(F.size("x") == dimensions), fitted)
    return found.select("vec_id", "deviation", F.posexplode("parts").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
