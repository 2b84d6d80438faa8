"""Near-duplicate texts by bottom-k sketches.

One hash function gives every text the set of its hashed five-word shingles;
the ``sketch_size`` smallest values are its sketch. Texts with equal sets form
one class from the start. For the classes, inverted lists of retained values
find texts whose sketches overlap, the overlap bounds the similarity from
above and so filters, and the exact Jaccard similarity of the full sets
decides every remaining pair.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loggerlake.llm.graph import connected_components
from loggerlake.llm.shingles import shingle_sets
from loggerlake.llm.word_runs import sent_if_small

SIMILARITY_PERCENT = 75
SKETCH_SIZE = 32
BLOCK_TEXTS = 512
_CHUNK = 4096


def least_overlap(size: int, similarity: float = SIMILARITY_PERCENT / 100) -> int:
    """Retained values that two similar texts share at least.

    Sketches that hold whole sets share at least ``similarity`` of them. If only
    the other text's sketch is cut, at most ``size * (1 / similarity - 1)`` of
    its values are missing from this text, and all others are shared. For
    longer texts the shared number is binomial around that; this bound lies
    more than five standard deviations below, a chance under one in 100,000
    for a pair right at the similarity, and far less for closer ones.
    """
    if size < SKETCH_SIZE:
        foreign = math.floor(size * (1 / similarity - 1) + 1e-9)
        return max(1, min(math.ceil(similarity * size), SKETCH_SIZE - foreign))
    return max(1, math.floor(similarity * size - 5.1 * math.sqrt(size * similarity * (1 - similarity))))


def text_sketches(texts: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (null if empty) and ``sketch`` of each text."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, lows = [], [], []
            for values in shingle_sets(batch.column("text")):
                sizes.append(len(values))
                keys.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest() if len(values) else None)
                lows.append(values[:sketch_size].view(np.int64))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "set_key": pa.array(keys, pa.binary()),
                    "sketch": pa.array(lows, pa.list_(pa.int64())),
                }
            )

    columns = texts.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(sketch, "doc_id bigint, n_shingles bigint, set_key binary, sketch array<bigint>")


def _candidate_groups(classes: DataFrame) -> DataFrame:
    """``group_id``, ``doc_id``: texts that may be similar share at least one group.

    A value's list is named by its smallest text, so the many lists of one
    group of copies fall together. Two similar texts share ``least_overlap``
    retained values or more; of its m listed values a text therefore needs
    only the m - overlap + 1 with the shortest lists, and a text with fewer
    listed values than the overlap needs none. Passages that very many texts
    quote make long lists, and these are the ones left out.
    """
    retained = classes.select("doc_id", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    lists = (
        retained.groupBy("value")
        .agg(F.count(F.lit(1)).alias("length"), F.min("doc_id").alias("group_id"))
        .where("length > 1")
    )
    overlap = F.element_at(F.array(*[F.lit(least_overlap(n)) for n in range(1, SKETCH_SIZE + 1)]), F.col("size"))
    listed = (
        retained.join(lists, "value")
        .groupBy("doc_id", "size")
        .agg(F.sort_array(F.collect_list(F.struct("length", "value", "group_id"))).alias("lists"))
        .withColumn("needed", F.size("lists") - overlap + 1)
        .where("needed > 0")
    )
    groups = F.array_distinct(F.slice("lists", F.lit(1), F.col("needed")).getField("group_id"))
    return listed.select("doc_id", F.explode(groups).alias("group_id"))


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count > 1
    number = np.cumsum(common) - 1
    keep = common[element]
    owner, element = owner[keep], number[element[keep]]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(element[-1]) + 1 if len(element) else 0, _CHUNK):
        a, b = np.searchsorted(element, [low, low + _CHUNK])
        holds = np.zeros((len(sets), _CHUNK), np.float32)
        holds[owner[a:b], element[a:b] - low] = 1
        shared += holds @ holds.T
    return shared


def linked_texts(ids: np.ndarray, sets: list[np.ndarray], percent: int = SIMILARITY_PERCENT) -> Iterator[tuple[int, int]]:
    """Links that join every local component of similar texts, one per text.

    Sketches are compared first; only texts whose sketch overlaps another's
    enough have their full sets compared.
    """
    lows = [s[:SKETCH_SIZE] for s in sets]
    least = np.array([least_overlap(max(1, len(s))) for s in lows])
    close = _shared(lows) >= np.minimum.outer(least, least)
    np.fill_diagonal(close, False)
    left = np.flatnonzero(close.any(axis=1))
    if len(left) < 2:
        return
    ids, sizes = ids[left], np.array([len(sets[i]) for i in left], np.float64)
    shared = _shared([sets[i] for i in left]).astype(np.float64)
    similar = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
    np.fill_diagonal(similar, False)
    unseen = np.ones(len(left), bool)
    for start in np.argsort(ids):
        reached = np.zeros(len(left), bool)
        reached[start] = unseen[start]
        edge = reached.copy()
        while edge.any():
            edge = similar[edge].any(axis=0) & unseen & ~reached
            reached |= edge
        unseen &= ~reached
        yield from ((int(ids[start]), int(ids[k])) for k in np.flatnonzero(reached) if k != start)


def _compare_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
    return pd.DataFrame(linked_texts(rows["doc_id"].to_numpy(), sets), columns=["a", "b"]).astype("int64")


def similar_links(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all similar texts among ``classes``.

    A group of more than ``BLOCK_TEXTS`` texts is dealt into blocks, and every
    two blocks meet in one task, so no task holds a whole group and every pair
    is still compared. Pairs are compared inside the task and not emitted.
    """
    members = _candidate_groups(classes).checkpoint()
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    dealt = members.join(sizes, "group_id").withColumn("blocks", F.ceil(F.col("size") / BLOCK_TEXTS).cast("int"))
    block = F.pmod(F.xxhash64("doc_id", "group_id"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block"))
    )
    tasks = (
        dealt.withColumn("block", block)
        .withColumn("other", F.explode(others))
        .select("doc_id", "group_id", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [values.tobytes() for values in shingle_sets(batch.column("text"))]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "shingles": pa.array(sets, pa.binary())})

    wanted = tasks.select("doc_id").distinct()
    sets = (
        texts.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .join(wanted, "doc_id", "left_semi")
        .mapInArrow(full_sets, "doc_id bigint, shingles binary")
        .dropDuplicates(["doc_id"])
    )
    return tasks.join(sets, "doc_id").groupBy("group_id", "low", "high").applyInPandas(_compare_blocks, "a bigint, b bigint")


def near_duplicate_components(texts: DataFrame) -> DataFrame:
    """One row per text: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Texts are linked when their shingle sets have a Jaccard similarity of 0.75
    or more. ``component_id`` is the smallest ``doc_id`` reachable over links,
    and ``kept`` marks the text that bears it. Null, empty and white-space
    texts have an empty set and stay alone. Only ``doc_id`` (unique, not null)
    and ``text`` are read; other columns are ignored. An empty table gives an
    empty result.
    """
    sketches = text_sketches(texts).checkpoint()
    classes = (
        sketches.where("set_key IS NOT NULL")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"))
        .checkpoint()
    )
    components = connected_components(similar_links(texts, classes)).withColumnRenamed("id", "doc_id")
    named = classes.join(components, "doc_id", "left").select(
        "set_key", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    found = sketches.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def without_near_duplicates(texts: DataFrame) -> DataFrame:
    """The rows of ``texts`` that stay when each group of near duplicates keeps one text.

    Rows with a null ``doc_id`` stay, as do rows that repeat the kept one's id.
    """
    surplus = near_duplicate_components(texts).where("NOT kept").select("doc_id").checkpoint()
    return texts.join(sent_if_small(surplus), "doc_id", "left_anti")
