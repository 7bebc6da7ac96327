"""Jobs that write shards, centroids and keyed tables and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecshard.functions import vectors as V
from vecshard.operators import tables as OT
from vecshard.plans.cluster_jobs import shard_rows
from vecshard.session import fresh_dir
from vecshard.sources import keyed as KY
from vecshard.sources import shards as SH
from vecshard.sources import tables
from vecshard.sources import text as TX

KEYED_SCHEMA = "name STRING, num INT"
KEYED_COUNT_SCHEMA = "name STRING, count BIGINT, num INT"

# Every non-null-name row with the number of rows sharing its exact name.
GROUP_SIZE_SQL = """
SELECT k.name, c.count, k.num FROM keyed_values k
JOIN (SELECT name, count(*) AS count FROM keyed_values WHERE name IS NOT NULL GROUP BY name) c
  ON k.name = c.name
"""

# Rows, null nums and 64-bit totals per exact name.
KEYED_NAME_COUNTS_SQL = """
SELECT name, count(*) AS rows, count(*) FILTER (WHERE num IS NULL) AS null_nums, sum(num)::BIGINT AS total
FROM keyed_values GROUP BY name
"""

# The keyed table unchanged.
KEYED_TABLE_SQL = "SELECT name, num FROM keyed_values"

# Rows with a non-null name.
KEYED_SPLIT_SQL = "SELECT name, num FROM keyed_values WHERE name IS NOT NULL"


def write_centroids(spark: SparkSession, source_dir: str, out: str | None = None,
                    mode: str = "errorifexists") -> DataFrame:
    """Save the numbered centres as one text file of ``(cluster,[values])`` records and read them back."""
    target = out or fresh_dir(spark, "centroids_text")
    TX.write_centroids(tables.start_centroids(spark, source_dir), target, fmt="text", mode=mode)
    return TX.read_centroid_records(spark, target)


def _csv_shards(spark: SparkSession, source_dir: str, out: str | None) -> str:
    root = out or fresh_dir(spark, "shards_csv")
    SH.write_cluster_shards_csv(shard_rows(spark, source_dir), root)
    return root


def _parquet_shards(spark: SparkSession, source_dir: str, out: str | None) -> str:
    root = out or fresh_dir(spark, "shards_parquet")
    SH.write_cluster_shards_parquet(shard_rows(spark, source_dir), root)
    return root


def write_cluster_shards_csv(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Write the start assignment as CSV shards (one folder per cluster) and read every record back."""
    root = _csv_shards(spark, source_dir, out)
    return SH.read_csv_shards(spark, root).select(
        "cluster_id", "cluster_size", "item_index", V.parse_vector_text("vector_text").alias("vector")
    )


def write_cluster_shards_parquet(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Write the start assignment as Parquet partitioned by cluster and read it back."""
    root = _parquet_shards(spark, source_dir, out)
    return SH.read_parquet_shards(spark, root).select("cluster_id", "cluster_size", "item_index", "vector")


def read_cluster_shard(spark: SparkSession, source_dir: str, cluster_id: int = 0, out: str | None = None) -> DataFrame:
    """Write Parquet shards, then load cluster ``cluster_id`` alone (its folder only)."""
    root = _parquet_shards(spark, source_dir, out)
    return SH.read_cluster_shard(spark, root, cluster_id).select("cluster_size", "item_index", "vector")


def read_csv_shard(spark: SparkSession, source_dir: str, cluster_id: int = 0, out: str | None = None) -> DataFrame:
    """Write CSV shards, then read cluster ``cluster_id``'s folder with an explicit schema."""
    root = _csv_shards(spark, source_dir, out)
    return SH.read_csv_shard(spark, root, cluster_id)


def shard_roundtrip_check(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Write CSV shards, read them all back and count missing, extra and mismatched records."""
    expected = shard_rows(spark, source_dir).select("item_index", "cluster_id", "cluster_size", "vector")
    root = out or fresh_dir(spark, "shards_csv")
    SH.write_cluster_shards_csv(expected, root)
    got = SH.read_csv_shards(spark, root).select(
        "item_index",
        F.col("cluster_id").alias("r_cluster"),
        F.col("cluster_size").alias("r_size"),
        V.parse_vector_text("vector_text").alias("r_vector"),
    )
    exp = expected.withColumn("_in", F.lit(True))
    joined = exp.join(got.withColumn("_got", F.lit(True)), "item_index", "full_outer")
    both = F.col("_in") & F.col("_got")
    differs = (
        (F.col("r_cluster") != F.col("cluster_id"))
        | (F.col("r_size") != F.col("cluster_size"))
        | ~F.coalesce(F.col("r_vector") == F.col("vector"), F.lit(False))
    )
    return joined.agg(
        F.count_distinct(F.when(F.col("_in"), F.col("item_index"))).alias("rows_written"),
        F.count(F.when(F.col("_got"), F.lit(1))).alias("rows_read"),
        F.count(F.when(F.col("_in") & F.col("_got").isNull(), F.lit(1))).alias("missing"),
        (
            F.count(F.when(F.col("_got") & F.col("_in").isNull(), F.lit(1)))
            + F.count(F.when(both, F.lit(1)))
            - F.count_distinct(F.when(both, F.col("item_index")))
        ).alias("extra"),
        F.count(F.when(both & differs, F.lit(1))).alias("mismatched"),
    )


def write_parquet_table(spark: SparkSession, source_dir: str, out: str | None = None,
                        mode: str = "errorifexists") -> DataFrame:
    """Save the keyed table as Parquet and read it back unchanged."""
    target = out or fresh_dir(spark, "keyed_parquet")
    KY.write_parquet_table(tables.keyed_values(spark, source_dir).select("name", "num"), target, mode)
    return spark.read.parquet(target)


def split_by_key_csv(spark: SparkSession, source_dir: str, names: list[str] | None = None,
                     out: str | None = None) -> DataFrame:
    """One headerless CSV folder per listed name (all non-null names by default); rows read back."""
    root = out or fresh_dir(spark, "keyed_split")
    KY.split_by_key_csv(tables.keyed_values(spark, source_dir), "name", root, names, ["name", "num"])
    return KY.read_split_csv(spark, root, KEYED_SCHEMA)


def with_group_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every non-null-name row of the keyed table with the size of its name group."""
    return OT.with_group_size(tables.keyed_values(spark, source_dir).select("name", "num"), "name")


def keyed_name_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, null nums and 64-bit totals per exact name of the keyed table."""
    return OT.keyed_name_counts(tables.keyed_values(spark, source_dir))


def keyed_split_job(spark: SparkSession, source_dir: str, names: list[str] | None = None,
                    out: str | None = None, read: str | None = None) -> DataFrame:
    """Save the keyed table, join group sizes back, split by name into CSV folders and read them back.

    With ``read``, only that name's folder is read.
    """
    root = out or fresh_dir(spark, "keyed_split_job")
    KY.write_parquet_table(tables.keyed_values(spark, source_dir).select("name", "num"), f"{root}/table")
    saved = spark.read.parquet(f"{root}/table")
    counted = OT.with_group_size(saved, "name")
    KY.split_by_key_csv(counted, "name", f"{root}/by_name", names, ["name", "count", "num"])
    if read is not None:
        return KY.read_split_folder(spark, f"{root}/by_name/{KY.SPLIT_COLUMN}={read}", KEYED_COUNT_SCHEMA)
    return KY.read_split_csv(spark, f"{root}/by_name", KEYED_COUNT_SCHEMA)
