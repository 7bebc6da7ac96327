"""Cluster shards: one folder per cluster, as headerless CSV or as Parquet.

A shard row is ``cluster_id, cluster_size, item_index, vector``. Both writers make
one pass for all clusters: rows are hash-partitioned on ``(cluster_id, salt)``
with ``salt = item_index mod files_per_shard``, so a cluster is spread over at
most ``files_per_shard`` tasks (and files) and a large cluster is not written by
one task. Folders are named ``cluster_id=<c>`` so readers can prune them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecshard.functions import vectors as V
from vecshard.sources import fs

CSV_SHARD_SCHEMA = "cluster_id INT, cluster_size BIGINT, item_index BIGINT, vector_text STRING"
DEFAULT_FILES_PER_SHARD = 5


def _spread(df: DataFrame, files_per_shard: int, keys: tuple[str, ...] = ("cluster_id",)) -> DataFrame:
    salt = F.pmod(F.col("item_index"), F.lit(files_per_shard))
    parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(parts, *keys, salt)


def write_shards(rows: DataFrame, root: str, keys: tuple[str, ...], files_per_shard: int = DEFAULT_FILES_PER_SHARD) -> None:
    """Write all columns of ``rows`` to one folder of at most ``files_per_shard`` Parquet files per value of ``keys``."""
    _spread(rows, files_per_shard, keys).write.option("compression", "zstd").partitionBy(*keys).parquet(root)


def write_cluster_shards_csv(shards: DataFrame, root: str, files_per_shard: int = DEFAULT_FILES_PER_SHARD,
                             mode: str = "errorifexists") -> None:
    """Headerless CSV records ``cluster_id,cluster_size,item_index,"[v1,...]"`` per cluster folder."""
    rows = shards.select(
        F.col("cluster_id").alias("_record_cluster"),
        "cluster_size",
        "item_index",
        V.format_vector("vector").alias("vector_text"),
        "cluster_id",
    )
    _spread(rows, files_per_shard).write.mode(mode).partitionBy("cluster_id").option("header", "false").csv(root)


def write_cluster_shards_parquet(shards: DataFrame, root: str, files_per_shard: int = DEFAULT_FILES_PER_SHARD,
                                 mode: str = "errorifexists", extra: tuple[str, ...] = ()) -> None:
    """Parquet shards partitioned by ``cluster_id``."""
    rows = shards.select("cluster_size", "item_index", "vector", *extra, "cluster_id")
    _spread(rows, files_per_shard).write.mode(mode).partitionBy("cluster_id").parquet(root)


def read_parquet_shards(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(root)


def read_cluster_shard(spark: SparkSession, root: str, cluster_id: int) -> DataFrame:
    """One cluster's Parquet shard; the filter on the partition column prunes other folders."""
    return read_parquet_shards(spark, root).where(F.col("cluster_id") == F.lit(int(cluster_id))).drop("cluster_id")


def read_csv_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every CSV shard record with typed columns (the folder name is not used)."""
    return (
        spark.read.schema(CSV_SHARD_SCHEMA)
        .option("header", "false")
        .option("recursiveFileLookup", "true")
        .csv(root)
    )


def read_csv_shard(spark: SparkSession, root: str, cluster_id: int) -> DataFrame:
    """One cluster's CSV shard folder with an explicit schema; none when the cluster is empty."""
    folder = f"{root.rstrip('/')}/cluster_id={int(cluster_id)}"
    if not fs.exists(spark, folder):
        return spark.createDataFrame([], CSV_SHARD_SCHEMA)
    return spark.read.schema(CSV_SHARD_SCHEMA).option("header", "false").csv(folder)
