"""Connected components of an edge table, by star contractions that keep every group small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _closer(pairs: DataFrame) -> DataFrame:
    """Link every ``v`` beside ``u`` to the least node around ``u``."""
    least = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    return pairs.join(least, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionAll(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    return _closer(both).where("v > u").select(F.col("v").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = _closer(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")))
    ends = F.explode(F.array("u", "v")).alias("a")
    return down.select(ends, F.col("least").alias("b")).where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges (a, b)`` that is not the least of its component.

    The component's name is its least node. Each round links nodes to smaller ones,
    first upwards, then downwards, and ends when nothing changes. Rounds are
    checkpointed, so a lost executor costs one round at most.
    """
    edges, seen = edges.select("a", "b").where("a <> b").checkpoint(), None
    while True:
        state = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        edges, seen = _small_star(_large_star(edges)).checkpoint(), state
