"""Joins texts whose word n-gram sets are nearly equal, by trees of signatures.

A signature is a bitmap with one bit for each hashed n-gram. A tree's nodes
hold the combined bitmaps of all texts below them and the range of their set
sizes. Two nodes are compared from the top down: what their bitmaps have in
common bounds how many n-grams any two of their texts can share, and pairs of
nodes that can't share enough are left out with everything below them. Pairs
of texts that remain are decided on their whole sets.

Texts meet in a tree only if they share some of their rarest n-grams. Of two
similar sets, each has so few n-grams of its own that the rarest ones of both
can't all be among them, so no pair is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loggerlake.llm.graph import connected_components
from loggerlake.llm.shingles import shingle_sets
from loggerlake.llm.word_runs import sent_if_small

NGRAM_WORDS = 3
SIMILARITY_PERCENT = 90
#: Counters of how common n-grams are; each stands for all n-grams with the same last bits.
COUNTERS = 1 << 18
#: Two similar texts must share so many of their rare n-grams, and one more for every ``SHARED_STEP`` that they share in all.
SHARED_RARE = 8
SHARED_STEP = 20
#: N-grams of all texts in one part of a large group.
PART_NGRAMS = 100_000
SIGNATURE_BITS = 4096
BRANCHES = 8
_BATCH_TEXTS = 2_000


class Level(NamedTuple):
    """Nodes of one level of a tree: combined bitmaps, and the ranges of sizes below them.

    ``hidden`` is the largest number of n-grams that a text below the node has
    beyond its own set bits.
    """

    bits: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray


def build_tree(sets: list[np.ndarray]) -> list[Level]:
    """Levels of a signature tree from the texts up to the root; sets must be in order of size."""
    bits = np.zeros((len(sets), SIGNATURE_BITS // 8), np.uint8)
    for row, values in zip(bits, sets, strict=True):
        flags = np.zeros(SIGNATURE_BITS, bool)
        flags[(values % np.uint64(SIGNATURE_BITS)).astype(np.int64)] = True
        row[:] = np.packbits(flags)
    bits = bits.view(np.uint64)
    sizes = np.array([len(s) for s in sets], np.int64)
    levels = [Level(bits, sizes, sizes, sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64))]
    while len(levels[-1].bits) > 1:
        below, first = levels[-1], np.arange(0, len(levels[-1].bits), BRANCHES)
        levels.append(
            Level(
                np.bitwise_or.reduceat(below.bits, first),
                np.minimum.reduceat(below.smallest, first),
                np.maximum.reduceat(below.largest, first),
                np.maximum.reduceat(below.hidden, first),
            )
        )
    return levels


def _may_link(level: Level, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of nodes can hold two similar texts."""
    needed = percent * np.maximum(level.smallest[a], level.smallest[b])
    fits = 100 * np.minimum(level.largest[a], level.largest[b]) >= needed
    a, b, needed = a[fits], b[fits], needed[fits]
    common = np.concatenate(
        [
            np.bitwise_count(level.bits[a[k : k + 4096]] & level.bits[b[k : k + 4096]]).sum(axis=1, dtype=np.int64)
            for k in range(0, len(a), 4096)
        ]
        or [np.zeros(0, np.int64)]
    )
    fits[fits] = 100 * (common + np.minimum(level.hidden[a], level.hidden[b])) >= needed
    return fits


def pairs_that_may_link(levels: list[Level], percent: int = SIMILARITY_PERCENT) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of texts left by the traversal, a few nodes of the upper levels at a time."""
    top = np.zeros(1, np.int64)
    waiting = [(len(levels) - 1, top, top)]
    while waiting:
        depth, a, b = waiting.pop()
        fits = _may_link(levels[depth], a, b, percent)
        a, b = a[fits], b[fits]
        if depth == 0:
            yield a[a < b], b[a < b]
            continue
        for k in range(0, len(a), 64):
            children = np.arange(BRANCHES)
            left = np.repeat(a[k : k + 64, None] * BRANCHES + children, BRANCHES, axis=1).ravel()
            right = np.tile(b[k : k + 64, None] * BRANCHES + children, BRANCHES).ravel()
            within = (left <= right) & (right < len(levels[depth - 1].bits))
            waiting.append((depth - 1, left[within], right[within]))


def similar(a: np.ndarray, b: np.ndarray, percent: int = SIMILARITY_PERCENT) -> bool:
    """Whether two sorted sets have a Jaccard similarity of ``percent`` or more."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def first_reachable(ids: np.ndarray, sets: list[np.ndarray], percent: int = SIMILARITY_PERCENT) -> np.ndarray:
    """For each text the smallest id that it reaches over links among these texts.

    Texts that reach each other already are not compared again.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    label = ids[order].copy()
    ordered = [sets[k] for k in order]
    for left, right in pairs_that_may_link(build_tree(ordered), percent):
        by_left = np.argsort(left, kind="stable")
        left, right = left[by_left], right[by_left]
        for part in np.split(right, np.flatnonzero(np.diff(left)) + 1) if len(left) else []:
            text, left = left[0], left[len(part) :]
            while len(part := part[label[part] != label[text]]):
                other, part = part[0], part[1:]
                if similar(ordered[text], ordered[other], percent):
                    one, two = label[text], label[other]
                    label[(label == one) | (label == two)] = min(one, two)
    found = np.empty_like(label)
    found[order] = label
    return found


def _text_columns(texts: DataFrame) -> DataFrame:
    return texts.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))


def _ngram_frequencies(texts: DataFrame) -> np.ndarray:
    """How many n-grams of all texts fall to each counter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for start in range(0, len(batch), _BATCH_TEXTS):
                sets = list(shingle_sets(batch.column("text").slice(start, _BATCH_TEXTS), NGRAM_WORDS))
                totals += np.bincount((np.concatenate(sets) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        counter = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(counter.astype(np.int32)), pa.array(totals[counter])], ["counter", "n"])

    counted = texts.select("text").mapInArrow(count, "counter int, n bigint").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(COUNTERS, np.int64)
    frequency[counted["counter"]] = counted["n"]
    return frequency


def least_shared(size: int, percent: int = SIMILARITY_PERCENT) -> int:
    """N-grams that a set of ``size`` shares with any similar set at least."""
    return -(-percent * size // 100)


def rarest_ngrams(values: np.ndarray, frequency: np.ndarray, percent: int = SIMILARITY_PERCENT) -> np.ndarray:
    """As many of a set's rarest n-grams as make sure that a similar set shares enough of them.

    Enough are ``SHARED_RARE`` and one for every ``SHARED_STEP`` n-grams that both
    sets share in all, or simply all of these if they are fewer. The number grows
    more slowly than what similar sets share, so it also holds between sets of
    different sizes.
    """
    shared = least_shared(len(values), percent)
    enough = min(SHARED_RARE + shared // SHARED_STEP, shared)
    common = frequency[(values % np.uint64(len(frequency))).astype(np.int64)]
    return values[np.lexsort((values, common))[: len(values) - shared + enough]]


def text_classes(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (null if empty) and ``rarest`` n-grams of each text."""
    sent = texts.sparkSession.sparkContext.broadcast(_ngram_frequencies(texts))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, rarest = [], [], []
            for values in shingle_sets(batch.column("text"), NGRAM_WORDS):
                sizes.append(len(values))
                keys.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest() if len(values) else None)
                rarest.append(rarest_ngrams(values, sent.value).view(np.int64) if len(values) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(rarest, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "rarest"],
            )

    return texts.mapInArrow(describe, "doc_id bigint, n_shingles bigint, set_key binary, rarest array<bigint>")


def _members(classes: DataFrame) -> DataFrame:
    """``group_id``, ``doc_id``, ``n_shingles``: similar texts share at least one group.

    Each n-gram has a list of the texts that it is rare in, named by the smallest
    of them. As similar texts share several lists, each text can leave out all but
    one of those that a similar text must share, and leaves out the longest.
    """
    listed = classes.select("doc_id", F.explode("rarest").alias("value"))
    lists = listed.groupBy("value").agg(F.count(F.lit(1)).alias("length"), F.min("doc_id").alias("group_id")).where("length > 1")
    shared = F.expr(f"({SIMILARITY_PERCENT} * n_shingles + 99) div 100")
    enough = F.least(SHARED_RARE + F.floor(shared / SHARED_STEP), shared)
    return (
        listed.join(lists, "value")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("length", "value", "group_id"))).alias("lists"))
        .join(classes.select("doc_id", "n_shingles"), "doc_id")
        .withColumn("needed", (F.size("lists") - enough + 1).cast("int"))
        .where("needed > 0")
        .select("doc_id", "n_shingles", F.explode(F.array_distinct(F.slice("lists", F.lit(1), F.col("needed")).getField("group_id"))).alias("group_id"))
    )


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    ids = rows["doc_id"].to_numpy()
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
    return pd.DataFrame({"group_id": rows["group_id"], "a": ids, "b": first_reachable(ids, sets)})


def _with_sets(tasks: DataFrame, texts: DataFrame) -> DataFrame:
    """``tasks`` with the whole n-gram set of each ``doc_id``; only texts that some task needs are read into sets."""

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [values.tobytes() for values in shingle_sets(batch.column("text"), NGRAM_WORDS)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    wanted = texts.join(sent_if_small(tasks.select("doc_id").distinct().checkpoint()), "doc_id", "left_semi")
    return tasks.join(wanted.mapInArrow(whole_sets, "doc_id bigint, shingles binary"), "doc_id")


def similar_links(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all similar texts among ``classes``.

    A large group is dealt into parts of bounded size, and each part gets a tree
    together with the group's first text. Texts that reach the first text are
    settled for the whole group. Only the others go on to be compared with the
    group's other parts, and only with those whose range of sizes allows a link.
    """
    members = _members(classes).checkpoint()
    parts = F.ceil(F.sum("n_shingles") / PART_NGRAMS).cast("int").alias("parts")
    groups = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("texts"), parts).where("texts > 1")
    dealt = members.join(groups, "group_id").withColumn("part", F.pmod(F.xxhash64("doc_id", "group_id"), F.col("parts")).cast("int"))
    every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    with_first = dealt.where("doc_id <> group_id").select("group_id", "part", "doc_id").unionByName(
        dealt.where("doc_id = group_id").select("group_id", every_part.alias("part"), "doc_id")
    )
    found = (
        _with_sets(with_first, texts)
        .groupBy("group_id", "part")
        .applyInPandas(_compare, "group_id bigint, a bigint, b bigint")
        .checkpoint()
    )
    large = dealt.where("parts > 1").select("group_id", "doc_id", "part", "n_shingles")
    unsettled = large.join(found.where("a <> group_id AND b <> group_id").select("group_id", F.col("a").alias("doc_id")), ["group_id", "doc_id"])
    node = [F.min("n_shingles").alias("smallest"), F.max("n_shingles").alias("largest")]
    nodes = large.groupBy("group_id", "part").agg(*node)
    left = unsettled.groupBy("group_id", F.col("part").alias("own")).agg(F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"))
    meetings = (
        nodes.join(left, "group_id")
        .where("part <> own")
        .where(100 * F.least("largest", "high") >= SIMILARITY_PERCENT * F.greatest("smallest", "low"))
        .select("group_id", "own", "part")
        .checkpoint()
    )
    if meetings.isEmpty():
        return found.select("a", "b")
    sides = (
        unsettled.withColumnRenamed("part", "own").join(meetings, ["group_id", "own"]).select("group_id", "own", "part", "doc_id")
    ).unionByName(large.join(meetings, ["group_id", "part"]).select("group_id", "own", "part", "doc_id"))
    across = _with_sets(sides, texts).groupBy("group_id", "own", "part").applyInPandas(_compare, "group_id bigint, a bigint, b bigint")
    return found.select("a", "b").unionByName(across.select("a", "b"))


def ngram_components(documents: DataFrame) -> DataFrame:
    """One row per text: ``doc_id``, ``n_shingles`` and ``component_id``.

    Texts are linked when their sets of three-word shingles have a Jaccard
    similarity of 0.9 or more; ``component_id`` is the smallest ``doc_id``
    reachable over links. A text of one or two words has its whole word sequence
    as its only shingle. Null, empty and white-space texts have an empty set and
    stay alone. Repeated rows stay, and rows with the same id always share a
    component. A row without an id gets the component of an equal text, or null.
    Only ``doc_id`` and ``text`` are read; other columns are ignored. An empty
    table gives an empty result.
    """
    texts = _text_columns(documents)
    described = text_classes(texts).checkpoint()
    classes = (
        described.where("set_key IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("set_key", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), F.first("rarest").alias("rarest"))
        .checkpoint()
    )
    reached = connected_components(similar_links(texts, classes)).withColumnRenamed("id", "doc_id")
    named = classes.join(reached, "doc_id", "left").select("set_key", F.coalesce("component_id", "doc_id").alias("component_id"))
    return (
        described.select("doc_id", "n_shingles", "set_key")
        .join(named, "set_key", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )
