"""Jobs that make shards fit their hosts: compressed vectors, splits of large shards, one index per embedding model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecshard.functions.vectors import is_finite_vector
from vecshard.operators import centroids as OC
from vecshard.operators import ids as OI
from vecshard.operators import kmeans as OK
from vecshard.operators import quantize as OQ
from vecshard.operators import splitting as SP
from vecshard.operators import tables as OT
from vecshard.plans.common import indexed_current, start_model
from vecshard.session import fresh_dir
from vecshard.sources import shards as SH
from vecshard.sources import tables
from vecshard.sources.tables import written

HOST_SHARE = 0.2


def quantize_vectors(spark: SparkSession, source_dir: str, parts: int = 8, out: str | None = None) -> DataFrame:
    """Eight small codes for every item, with codebooks trained on all items.

    Writes ``<out>/codebooks`` (``part, code, codeword``) and ``<out>/codes``, which is returned:
    ``item_index, item_id, codes, error``.
    """
    folder, items = out or fresh_dir(spark, "quantized"), indexed_current(spark, source_dir)
    books = OQ.train_codebooks(items, start_model(spark, source_dir), parts)
    OQ.codebook_table(spark, books).write.parquet(f"{folder}/codebooks")
    return written(OQ.quantize(items, books).select("item_index", "item_id", "codes", "error"), f"{folder}/codes", "codes")


def split_large_shards(spark: SparkSession, source_dir: str, share: float = HOST_SHARE, out: str | None = None) -> DataFrame:
    """Split every shard of the start assignment that holds more than ``share`` of all items.

    Writes ``<out>/shards``, a folder per final shard with the original vectors, and
    ``<out>/centroids`` (``shard, centroid``). Returns ``item_index, cluster_id, shard, shard_size``.
    """
    folder, model = out or fresh_dir(spark, "split-shards"), start_model(spark, source_dir)
    items = indexed_current(spark, source_dir)
    assigned = OC.assign(items, model).select("item_index", "cluster_id", "vector")
    rows, centres = SP.split_large_clusters(assigned, model, share * items.count())
    SH.write_shards(rows.withColumn("folder", F.col("shard")), f"{folder}/shards", ("folder",))
    shards = spark.read.parquet(f"{folder}/shards").drop("folder")
    used = [r["shard"] for r in shards.select("shard").distinct().collect()]
    final = [(s, c) for s, c in sorted(centres.items()) if s in set(used) or not any(o.startswith(f"{s}.") for o in centres)]
    spark.createDataFrame(final, "shard STRING, centroid ARRAY<DOUBLE>").coalesce(1).write.parquet(f"{folder}/centroids")
    return shards.select("item_index", "cluster_id", "shard", "shard_size")


def build_model_indexes(spark: SparkSession, source_dir: str, k: int = OK.DEFAULT_K, out: str | None = None) -> DataFrame:
    """One sharded index for every embedding model and vector length, all trained together.

    Start centres are the vectors of an index's ``k`` lowest ids. Writes under ``<out>``, with the number
    of the index as the first folder level of the last three:

    - ``quarantine``: rows whose vector is null, empty or not finite;
    - ``indexes``: number, model, vector length and size of each index;
    - ``dictionary`` (``item_id, item_index``), ``centroids`` and ``shards``, one folder per cluster.

    Returns the rows of all shards. The driver holds ``k`` centres per index.
    """
    folder, rows = out or fresh_dir(spark, "model-indexes"), tables.model_vectors(spark, source_dir)
    rows.where(~is_finite_vector("vector")).write.parquet(f"{folder}/quarantine")
    kept = rows.where(is_finite_vector("vector")).select("model", F.size("vector").alias("dim"), "item_id", F.col("vector").cast("array<double>").alias("vector"))
    ranked = OI.dense_rank_ids(kept.select(F.struct("model", "dim", "item_id").alias("key"), "vector"), "key", "rank", unique=True)
    indexes = ranked.groupBy("key.model", "key.dim").agg(F.min("rank").alias("first"), F.count("*").alias("items")).orderBy("first").collect()
    if not indexes:
        return spark.createDataFrame([], "model STRING, dim INT, item_index BIGINT, item_id STRING, cluster_id INT, cluster_size BIGINT, vector ARRAY<DOUBLE>")
    numbered = spark.createDataFrame([(n, *r) for n, r in enumerate(indexes)], "index INT, model STRING, dim INT, first BIGINT, items BIGINT")
    numbered.drop("first").coalesce(1).write.parquet(f"{folder}/indexes")
    items = ranked.select("key.*", "rank", "vector").join(F.broadcast(numbered.drop("items")), ["model", "dim"])
    items = items.select("index", "model", "dim", (F.col("rank") - F.col("first")).alias("item_index"), "item_id", "vector")
    items.select("index", "item_id", "item_index").write.partitionBy("index").parquet(f"{folder}/dictionary")

    starts = [[] for _ in indexes]
    for r in items.where(F.col("item_index") < k).select("index", F.col("item_index").cast("int"), "vector").collect():
        starts[r["index"]].append((r["item_index"], r["vector"]))
    models = [m.centroids for m in OK.train_models(items, starts, model="index")]
    centres = spark.createDataFrame([(n, i, c) for n, model in enumerate(models) for i, c in model], "index INT, cluster_id INT, centroid ARRAY<DOUBLE>")
    centres.repartition("index").write.partitionBy("index").parquet(f"{folder}/centroids")
    assigned = items.withColumn("cluster_id", OK.nearest_of_models(models)("index", "vector"))
    SH.write_shards(OT.with_cluster_size(assigned, ("index", "cluster_id")), f"{folder}/shards", ("index", "cluster_id"))
    return spark.read.parquet(f"{folder}/shards").select("model", "dim", "item_index", "item_id", "cluster_id", "cluster_size", "vector")
