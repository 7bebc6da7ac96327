"""Exact de-duplication that takes very frequent texts out before the shuffle.

A few texts can make up a large share of a corpus. A Misra-Gries summary of text
digests names every digest that may be that frequent, in bounded space. Their exact
sizes and winners are then counted and broadcast, so their rows never meet in one
task. All other digests go through an ordinary grouping and join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vecshard.session import checkpoint_dir

COUNTERS = 1000


def _reduced(counts: DataFrame, counters: int, *keys: str) -> DataFrame:
    """Per ``keys``: take the count at rank ``counters + 1`` off every count and keep what is left."""
    ranked = Window.partitionBy(*keys).orderBy(F.desc("n"), "digest")
    top = counts.withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= counters + 1)
    taken = F.max(F.when(F.col("place") == counters + 1, F.col("n"))).over(Window.partitionBy(*keys))
    return top.withColumn("n", F.col("n") - F.coalesce(taken, F.lit(0))).where("n > 0").drop("place")


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Misra-Gries summary of column ``digest``: at most ``counters`` rows.

    Each scan partition is summarised by itself; the summaries are then added and
    reduced the same way. A digest that is missing from the result has at most
    ``2 * rows / (counters + 1)`` rows. Digests counted once are left out.
    """
    local = digests.groupBy(F.spark_partition_id().alias("part"), "digest").agg(F.count("*").alias("n"))
    merged = _reduced(local, counters, "part").groupBy("digest").agg(F.sum("n").alias("n")).where("n > 1")
    top = merged.orderBy(F.desc("n"), "digest").limit(counters + 1)
    return _reduced(top, counters).select("digest")


def exact_groups(docs: DataFrame, text: Column, order: Column | None = None, counters: int = COUNTERS) -> DataFrame:
    """Group rows of equal ``text`` and name the row that stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row for each input
    row. Texts are equal when all their characters are; a null text equals an empty
    one. The row with the largest ``order`` (default: ``doc_id``) stays; ``doc_id`` is
    expected to be unique. An empty table gives an empty result, and other columns of
    ``docs`` are not looked at.
    """
    checkpoint_dir(docs.sparkSession)
    order = F.col("doc_id") if order is None else order
    rows = docs.select("doc_id", order.alias("rank"), F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)).alias("digest")).checkpoint()
    groups = (F.max_by("doc_id", F.struct("rank", "doc_id")).alias("keep_id"), F.count("*").alias("group_size"))
    frequent = frequent_digests(rows, counters)
    winners = rows.join(F.broadcast(frequent), "digest").groupBy("digest").agg(*groups).checkpoint()
    marked = rows.join(F.broadcast(winners), "digest", "left")
    rest = marked.where("group_size IS NULL").select("doc_id", "digest")
    rest_groups = rows.join(F.broadcast(winners), "digest", "left_anti").groupBy("digest").agg(*groups)
    done = marked.where("group_size IS NOT NULL").select("doc_id", "digest", "keep_id", "group_size")
    return done.unionByName(rest.join(rest_groups, "digest")).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


EXACT_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW w AS (PARTITION BY coalesce(text, ''))
"""


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact duplicate groups of ``documents``; of each group the largest ``doc_id`` stays."""
    return exact_groups(spark.read.parquet(f"{source_dir}/documents.parquet"), F.col("text"))
