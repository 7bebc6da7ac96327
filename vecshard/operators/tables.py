"""Keyed-table steps: group sizes, counts, cluster filters, previews and placement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecshard.session import checkpoint_dir
from vecshard.sources.tables import written

HOT_ONE_IN = 1000
#: Rows of a small table, such as one row per cluster, that are sent to all tasks.
MOST_SENT = 100_000


def with_group_size(df: DataFrame, key: str, count_col: str = "count") -> DataFrame:
    """Attach to every row the number of rows sharing its key; null keys drop out.

    Rows of hot keys, with more than one row in ``HOT_ONE_IN``, get their counts where they lie: there are
    fewer such keys than that. All others meet their counts by a shuffle on the key.
    """
    checkpoint_dir(df.sparkSession)
    rows = df.where(F.col(key).isNotNull())
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias(count_col)).checkpoint()
    total = counts.agg(F.sum(count_col)).first()[0] or 0
    is_hot = F.col(count_col) * HOT_ONE_IN > total
    hot, rest = counts.where(is_hot), counts.where(~is_hot)
    others = rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(rest, key)
    return rows.join(F.broadcast(hot), key).unionByName(others).select(key, count_col, *[c for c in df.columns if c != key])


def cluster_sizes(assigned: DataFrame) -> DataFrame:
    """Items per used cluster; an empty cluster gets no row."""
    return assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))


def with_cluster_size(assigned: DataFrame, keys: tuple[str, ...] = ("cluster_id",)) -> DataFrame:
    """Attach ``cluster_size``, the number of rows with the same ``keys``, to assigned rows.

    The rows are written first: they are labelled once, then counted and joined. There are
    as many sizes as clusters; up to ``MOST_SENT`` of them go to the rows where they lie. Only
    more than that would make Spark choose how to join.
    """
    labelled = written(assigned, None, "labelled")
    sizes = labelled.groupBy(*keys).agg(F.count(F.lit(1)).alias("cluster_size")).checkpoint()
    return labelled.join(F.broadcast(sizes) if sizes.count() <= MOST_SENT else sizes, list(keys))


def with_known_size(assigned: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """Attach ``cluster_size`` to assigned rows from the sizes of their clusters."""
    known = assigned.sparkSession.createDataFrame(list(sizes.items()), "cluster_id INT, cluster_size BIGINT")
    return assigned.join(F.broadcast(known) if len(sizes) <= MOST_SENT else known, "cluster_id")


def keyed_name_counts(df: DataFrame) -> DataFrame:
    """Per exact name (null is one group): rows, rows with a null num, and the 64-bit total."""
    return df.groupBy("name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("num").isNull(), F.lit(1))).alias("null_nums"),
        F.sum(F.col("num").cast("bigint")).alias("total"),
    )


def filter_cluster(df: DataFrame, cluster_id: int) -> DataFrame:
    """Rows of one cluster."""
    return df.where(F.col("cluster_id") == F.lit(int(cluster_id)))


def preview_rows(df: DataFrame, order_by: str, n: int = 1) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a top-n, not a full sort)."""
    return df.orderBy(order_by).limit(n)


def place_clusters(assigned: DataFrame, workers: DataFrame) -> DataFrame:
    """Tag each row with the worker whose slot is ``cluster_id mod w``; every cluster is placed.

    The list of index hosts is short, so it goes into the plan and no row is joined.
    """
    hosts = {r["slot"]: r["worker"] for r in workers.select("slot", "worker").collect()}
    if not hosts:
        raise ValueError("no workers to place clusters on")
    names = F.create_map(*[F.lit(x) for pair in sorted(hosts.items()) for x in pair])
    return assigned.withColumn("worker", names[F.pmod(F.col("cluster_id"), F.lit(len(hosts)))])


def shard_manifest(centroids: DataFrame, sizes: DataFrame, workers: DataFrame) -> DataFrame:
    """One row per centre: centroid, item count (0 when empty) and serving worker."""
    manifest = centroids.join(sizes, "cluster_id", "left").withColumn(
        "cluster_size", F.coalesce(F.col("cluster_size"), F.lit(0).cast("bigint"))
    )
    placed = place_clusters(manifest, workers)
    return placed.select("cluster_id", "centroid", "cluster_size", "worker")
