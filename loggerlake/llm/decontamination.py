"""Benchmark items inside training documents, by containment search.

An item is a set of hashed five-word shingles. Items are partitioned by size:
those of up to ``SKETCH_SIZE`` shingles are searched by all of them, larger
ones by their ``SKETCH_SIZE`` smallest hash values. These values are a random
sample of the item, so the share of them found in a document estimates how much
of the item it contains, however long the document is. Exact containment of
the whole shingle set decides every candidate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loggerlake.llm.word_runs import sent_if_small, word_runs, words_of

SHINGLE_WORDS = 5
CONTAINMENT = 0.75
SKETCH_SIZE = 32
#: Share of a sketch that makes a candidate; of 32 values an item contained to 75 % shares fewer once in 100,000 times.
SKETCH_SHARE = 0.34


def _item_shingles(items: DataFrame) -> tuple[DataFrame, list[int]]:
    """``item_id``, ``run`` of distinct items' shingles, and the run lengths that occur (items of fewer words are one run)."""
    texts = items.select("item_id", F.col("text").cast("string").alias("text")).distinct()
    size = F.least(F.size(words_of(F.col("text"))), F.lit(SHINGLE_WORDS))
    sized = texts.withColumn("size", size).where("size > 0").checkpoint()
    lengths = sorted(r["size"] for r in sized.select("size").distinct().collect())
    runs = [word_runs(sized.where(F.col("size") == n), "item_id", n) for n in lengths]
    shingles = runs[0] if runs else word_runs(sized, "item_id", SHINGLE_WORDS)
    for more in runs[1:]:
        shingles = shingles.unionByName(more)
    return shingles.select("item_id", "run").distinct().checkpoint(), lengths or [SHINGLE_WORDS]


def _shared_shingles(documents: DataFrame, shingles: DataFrame, lengths: list[int]) -> DataFrame:
    """``doc_id``, ``item_id``, ``shared``: how many distinct shingles of an item a document holds."""
    searched = sent_if_small(shingles)
    found = None
    for n in lengths:
        part = word_runs(documents, "doc_id", n).join(searched, "run").select("doc_id", "item_id", "run")
        found = part if found is None else found.unionByName(part)
    return found.distinct().groupBy("doc_id", "item_id").agg(F.count(F.lit(1)).alias("shared"))


def contained_items(documents: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``doc_id``, ``item_id``, ``n_shared``, ``containment`` for every item that a document holds.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored. Words ignore case and punctuation. An
    item of fewer than five words counts as one shingle. Null or empty texts
    hold and match nothing; repeated rows count once. Items that share an id
    are one item with all their shingles.
    """
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    shingles, lengths = _item_shingles(items)
    sketches = (
        shingles.groupBy("item_id")
        .agg(F.sort_array(F.collect_set("run")).alias("runs"))
        .select("item_id", F.size("runs").alias("n_shingles"), F.slice("runs", 1, SKETCH_SIZE).alias("sketch"))
        .checkpoint()
    )
    sampled = sketches.select("item_id", F.explode("sketch").alias("run"))
    needed = F.greatest(F.lit(1), F.ceil(F.size("sketch") * F.when(F.col("n_shingles") > SKETCH_SIZE, SKETCH_SHARE).otherwise(containment)))
    candidates = (
        _shared_shingles(texts, sampled, lengths)
        .join(sketches.select("item_id", "n_shingles", needed.alias("needed")), "item_id")
        .where("shared >= needed")
        .select("doc_id", "item_id", "n_shingles")
        .checkpoint()
    )
    suspects = texts.join(sent_if_small(candidates.select("doc_id").distinct()), "doc_id", "left_semi")
    return (
        _shared_shingles(suspects, shingles, lengths)
        .join(candidates, ["doc_id", "item_id"])
        .select("doc_id", "item_id", F.col("shared").alias("n_shared"), (F.col("shared") / F.col("n_shingles")).alias("containment"))
        .where(F.col("containment") >= containment)
    )


def without_contained_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark item."""
    leaks = contained_items(documents, items).select("doc_id").distinct().checkpoint()
    return documents.join(sent_if_small(leaks), "doc_id", "left_anti")
