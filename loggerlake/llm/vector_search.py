"""Nearest vectors by multi-index hashing.

A rotation learned on a sample turns every vector into a 64-bit code. Codes are
split into eight substrings, each with its own index. Two codes within a radius
r agree in some substring up to r / 8 bits, so probing all substring values
that near retrieves every code within the radius; the vectors themselves then
rank what was retrieved.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 8
BITS = 8 * PARTS
#: Vectors that the rotation and the radius are learned from at most.
SAMPLE_VECTORS = 10_000
#: Share of true neighbours in the sample whose codes lie within the radius.
WITHIN_RADIUS = 0.96
INDEX_BLOCK = 20_000
QUERY_BLOCK = 2_000

_DISTANCE = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


class CodeModel(NamedTuple):
    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Eight bytes for each vector."""
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1)


def _learned_rotation(x: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Principal axes, rotated so that signs lose as little as possible."""
    axes = np.linalg.svd(x, full_matrices=False)[2].T[:, :BITS]
    turn = np.linalg.qr(rng.standard_normal((axes.shape[1], axes.shape[1])))[0]
    flat = x @ axes
    for _ in range(20):
        left, _, right = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
        turn = (left @ right).T
    return axes @ turn


def fit_codes(sample: np.ndarray, neighbours: int) -> CodeModel:
    """Learn centre, rotation and radius from the rows of ``sample``.

    Vectors of fewer than 64 components get several rotations side by side.
    """
    rng = np.random.default_rng(7)
    centre = sample.mean(axis=0)
    blocks, width = [], 0
    while width < BITS:
        blocks.append(_learned_rotation(sample - centre, rng))
        width += blocks[-1].shape[1]
    model = CodeModel(centre, np.concatenate(blocks, axis=1)[:, :BITS], BITS)
    codes = model.codes(sample).view(np.uint64)[:, 0]
    near = []
    for i in range(0, len(sample), max(1, len(sample) // 200)):
        distance = ((sample - sample[i]) ** 2).sum(axis=1)
        distance[i] = np.inf
        closest = np.argsort(distance, kind="stable")[: min(neighbours, len(sample) - 1)]
        near.extend(np.bitwise_count(codes[closest] ^ codes[i]))
    return model._replace(radius=int(np.ceil(np.quantile(near, WITHIN_RADIUS)))) if near else model


class MultiIndex:
    """Substring indexes over the codes of a block of vectors."""

    def __init__(self, model: CodeModel, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.model, self.ids, self.vectors = model, ids, vectors
        codes = model.codes(vectors)
        self.codes = codes.view(np.uint64)[:, 0]
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.starts = [np.searchsorted(codes[self.order[:, p], p], np.arange(257)) for p in range(PARTS)]
        self.squares = (vectors**2).sum(axis=1)

    def within_radius(self, code: np.ndarray) -> np.ndarray:
        """Rows whose codes differ from ``code`` in at most the model's radius of bits."""
        seen = np.zeros(len(self.ids), bool)
        for p in range(PARTS):
            starts, order = self.starts[p], self.order[:, p]
            for value in np.flatnonzero(_DISTANCE[code[p]] <= self.model.radius // PARTS):
                seen[order[starts[value] : starts[value + 1]]] = True
        rows = np.flatnonzero(seen)
        return rows[np.bitwise_count(self.codes[rows] ^ code.view(np.uint64)[0]) <= self.model.radius]

    def nearest(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest retrieved vectors, ties to smaller ids."""
        rows = self.within_radius(self.model.codes(query[None])[0])
        rows = rows[self.ids[rows] != query_id]
        if len(rows) < k:
            rows = np.flatnonzero(self.ids != query_id)
        if len(rows) > k:
            rough = self.squares[rows] - 2 * (self.vectors[rows] @ query)
            limit = np.partition(rough, k - 1)[k - 1]
            rows = rows[rough <= limit + 1e-9 * (1 + abs(limit) + query @ query)]
        exact = np.sqrt(((self.vectors[rows] - query) ** 2).sum(axis=1))
        best = np.lexsort((self.ids[rows], exact))[:k]
        return self.ids[rows][best], exact[best]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    vectors = column.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of vectors that can be compared.

    Left out are null and zero vectors, those with null or non-finite
    components, and those of another length than most.
    """
    vectors = table.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    lengths = sound.groupBy(F.size("embedding").alias("n")).agg(F.count(F.lit(1)).alias("rows"))
    usual = lengths.orderBy(F.desc("rows"), "n").first()
    return sound.where(F.size("embedding") == (usual["n"] if usual else 0))


def _one_of(blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")


def _each_of(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def nearest_vectors(table: DataFrame, every: int = 100, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors of each query: ``query_id``, ``rank``, ``vec_id``, ``score`` (Euclidean distance).

    Queries are the rows whose ``vec_id`` is divisible by ``every``; they are
    searched among all other rows. Rows are dealt into index blocks and queries
    into query blocks, and each pair of blocks is one task. The rotation is
    fitted on at most about ``SAMPLE_VECTORS`` rows; every row is indexed. A
    block where the radius holds fewer than ``k`` vectors is ranked whole. An
    empty table, or one with a single usable vector, gives no row.
    """
    vectors = usable_vectors(table).checkpoint()
    n = vectors.count()
    chosen = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(max(1, n))) < SAMPLE_VECTORS).select("embedding").toArrow()
    schema = "query_id bigint, vec_id bigint, score double"
    if not n:
        return table.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    sample = _matrix(chosen.column("embedding")) if chosen.num_rows else np.zeros((1, len(vectors.first()["embedding"])))
    model = fit_codes(sample, k)
    queries = vectors.where(F.col("vec_id") % every == 0)
    index_blocks, query_blocks = -(-n // INDEX_BLOCK), -(-max(1, queries.count()) // QUERY_BLOCK)
    indexed = vectors.select("*", F.lit(False).alias("query"), _one_of(index_blocks).alias("i"), _each_of(query_blocks).alias("j"))
    asking = queries.select("*", F.lit(True).alias("query"), _one_of(query_blocks).alias("j"), _each_of(index_blocks).alias("i"))
    dealt = indexed.unionByName(asking)

    def search(rows: pa.Table) -> pa.Table:
        asked = rows.column("query").to_numpy()
        ids, x = rows.column("vec_id").to_numpy(), _matrix(rows.column("embedding"))
        found = {"query_id": [], "vec_id": [], "score": []}
        if not asked.all():
            index = MultiIndex(model, ids[~asked], x[~asked])
            for query_id, query in zip(ids[asked], x[asked], strict=True):
                near, scores = index.nearest(query_id, query, k)
                found["query_id"].extend([query_id] * len(near))
                found["vec_id"].extend(near)
                found["score"].extend(scores)
        return pa.Table.from_pandas(pd.DataFrame(found).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"}), preserve_index=False)

    near = dealt.groupBy("i", "j").applyInArrow(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
