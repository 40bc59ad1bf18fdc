"""Connected components of a link table, by rounds of distributed joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.text import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` (its smallest node) for every node of the links ``a``, ``b``.

    Alternates two steps until nothing moves: every node hangs its larger neighbours
    on its smallest one, then its smaller neighbours. Both keep components whole and
    end in stars around the smallest nodes after a logarithmic number of rounds. Only
    one count and one sum per round reach the driver; every round is checkpointed.
    """

    def summary(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links = checkpoint(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = summary(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.distinct()
        root = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(root, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = checkpoint(small.unionByName(root.select("a", F.col("least").alias("b"))).distinct())
        now = summary(links)
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
