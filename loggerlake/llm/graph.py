"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every id in ``links`` (``a``, ``b`` bigint).

    Returns ``id`` and ``component_id``. Every round lets each id adopt the
    smallest label among its neighbours and then jump to that label's own
    label, so the number of rounds grows with the logarithm of the longest
    chain. Each round is written to the shared checkpoint folder; only one
    number, the count of changed labels, reaches Spark's driver. Null ids and
    links of an id to itself add nothing.
    """
    pairs = links.where("a IS NOT NULL AND b IS NOT NULL AND a <> b").select("a", "b")
    edges = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = edges.groupBy(F.col("a").alias("id")).agg(F.least(F.min("a"), F.min("b")).alias("label")).checkpoint()
    while True:
        near = (
            edges.join(labels.select(F.col("id").alias("b"), F.col("label").alias("near")), "b")
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("near").alias("near"))
        )
        lower = labels.join(near, "id").select("id", "label", F.least("label", "near").alias("lower"))
        # an id's old label learns of the smaller label too, so whole groups move at once
        told = lower.groupBy(F.col("label").alias("id")).agg(F.min("lower").alias("told"))
        lower = lower.join(told, "id", "left").select("id", "label", F.least("lower", F.col("told")).alias("lower"))
        roots = lower.select(F.col("id").alias("lower"), F.col("lower").alias("root"))
        moved = (
            lower.join(roots, "lower")
            .select("id", F.col("root").alias("label"), (F.col("root") != F.col("label")).alias("changed"))
            .checkpoint()
        )
        labels = moved.select("id", "label")
        if moved.where("changed").isEmpty():
            return labels.withColumnRenamed("label", "component_id")
