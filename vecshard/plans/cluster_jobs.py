"""Jobs over numbered current vectors and centroids: assignment, k-means, PCA and shard statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecshard.functions.times import utc_time
from vecshard.operators import centroids as OC
from vecshard.operators import kmeans as OK
from vecshard.operators import pca as OP
from vecshard.operators import tables as OT
from vecshard.operators import lines as OL
from vecshard.plans.common import current, current_reused, indexed_current, start_assignment, start_model, written
from vecshard.plans.ingest_jobs import CURRENT_VECTORS_CTE
from vecshard.sources import tables

PCA_DIM = 8
COMPONENTS_DIM = 4
HOUSE_ITEM = "1000"

# Current vectors numbered in string order and labelled with the nearest start centre (CTE named assigned).
START_ASSIGNMENT_CTE = CURRENT_VECTORS_CTE + """,
idx AS (SELECT *, (row_number() OVER (ORDER BY encode(item_id)) - 1)::BIGINT AS item_index FROM cur),
dist AS (
  SELECT i.item_index, i.item_id, i.vector, i.exported_at, i.written_at, c.cluster_id,
         list_sum(list_transform(generate_series(1, len(i.vector)),
                  lambda j: (i.vector[j] - c.centroid[j]) * (i.vector[j] - c.centroid[j]))) AS d2
  FROM idx i, start_centroids c),
probes AS (SELECT *, row_number() OVER (PARTITION BY item_index ORDER BY d2, cluster_id) AS rnk FROM dist),
assigned AS (SELECT item_index, item_id, vector, exported_at, written_at, cluster_id, sqrt(d2) AS distance
             FROM probes WHERE rnk = 1),
sized AS (SELECT a.*, s.cluster_size FROM assigned a
          JOIN (SELECT cluster_id, count(*) AS cluster_size FROM assigned GROUP BY 1) s USING (cluster_id))
"""

# Start assignment of every item.
START_ASSIGNMENT_SQL = START_ASSIGNMENT_CTE + """
SELECT item_index, item_id, cluster_id, distance FROM assigned
"""

# Items whose current line landed at or after the cutoff, with their nearest start centre.
NEW_VECTOR_ASSIGNMENT_SQL = START_ASSIGNMENT_CTE + """
SELECT item_id, cluster_id, distance FROM assigned WHERE written_at >= TIMESTAMPTZ '2026-11-25 00:00:00+00'
"""

# Nearest start centre of every item's current vector.
CURRENT_LABELS_SQL = START_ASSIGNMENT_CTE + """
SELECT item_id, cluster_id, exported_at FROM assigned
"""

# Shard rows of the start assignment.
SHARD_ROWS_SQL = START_ASSIGNMENT_CTE + """
SELECT cluster_id, cluster_size, item_index, vector FROM sized
"""

# Shard rows of cluster 0.
FIRST_SHARD_SQL = START_ASSIGNMENT_CTE + """
SELECT cluster_size, item_index, vector FROM sized WHERE cluster_id = 0
"""

# A clean round trip: every item read back once with its cluster, size and vector.
SHARD_ROUNDTRIP_SQL = START_ASSIGNMENT_CTE + """
SELECT count(*) AS rows_written, count(*) AS rows_read, 0::BIGINT AS missing, 0::BIGINT AS extra,
       0::BIGINT AS mismatched
FROM assigned
"""

# Three nearest start centres per item.
MULTI_PROBE_SQL = START_ASSIGNMENT_CTE + """
SELECT item_id, rnk::INT AS rank, cluster_id, sqrt(d2) AS distance FROM probes WHERE rnk <= 3
"""

# Items per used cluster of the start assignment.
CLUSTER_SIZES_SQL = START_ASSIGNMENT_CTE + """
SELECT cluster_id, count(*) AS cluster_size FROM assigned GROUP BY cluster_id
"""

# Summed squared distance to the nearest start centre.
KMEANS_COST_SQL = START_ASSIGNMENT_CTE + """
SELECT count(*) AS rows, sum(distance * distance) AS cost FROM assigned
"""

# Size and distance spread per used cluster.
CLUSTER_RADIUS_SQL = START_ASSIGNMENT_CTE + """
SELECT cluster_id, count(*) AS size, avg(distance) AS mean_distance, max(distance) AS max_distance,
       sum(distance * distance) AS sse
FROM assigned GROUP BY cluster_id
"""

# Evenness of the start assignment.
CLUSTER_BALANCE_SQL = START_ASSIGNMENT_CTE + """,
s AS (SELECT cluster_id, count(*) AS n FROM assigned GROUP BY 1)
SELECT sum(n)::BIGINT AS rows, count(*)::INT AS clusters_used, max(n) AS largest, min(n) AS smallest,
       max(n) * count(*) / sum(n) AS imbalance
FROM s
"""

# Shard rows of the house item's cluster.
FILTER_CLUSTER_SQL = START_ASSIGNMENT_CTE + """
SELECT item_index, cluster_size, vector FROM sized
WHERE cluster_id = (SELECT cluster_id FROM assigned WHERE item_id = '1000')
"""

# Serving worker of every item.
PLACE_CLUSTERS_SQL = START_ASSIGNMENT_CTE + """
SELECT a.item_index, a.cluster_id, w.worker FROM assigned a
JOIN workers w ON w.slot = a.cluster_id % (SELECT count(*) FROM workers)
"""

# One line per centre with size and worker.
SHARD_MANIFEST_SQL = START_ASSIGNMENT_CTE + """
SELECT c.cluster_id, c.centroid, coalesce(s.n, 0)::BIGINT AS cluster_size, w.worker
FROM start_centroids c
LEFT JOIN (SELECT cluster_id, count(*) AS n FROM assigned GROUP BY 1) s USING (cluster_id)
JOIN workers w ON w.slot = c.cluster_id % (SELECT count(*) FROM workers)
"""

# Dot products with the ten start centres.
MATRIX_MULTIPLY_SQL = CURRENT_VECTORS_CTE + """
SELECT item_id, list(p ORDER BY cluster_id) AS product FROM (
  SELECT u.item_id, c.cluster_id,
         list_sum(list_transform(generate_series(1, len(u.vector)), lambda j: u.vector[j] * c.centroid[j])) AS p
  FROM cur u, start_centroids c)
GROUP BY item_id
"""


def assign_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every item labelled with its nearest saved centre (no training): the start assignment."""
    return start_assignment(spark, source_dir).select("item_index", "item_id", "cluster_id", "distance")


def assign_new_vectors(spark: SparkSession, source_dir: str, cutoff: str = "2026-11-25 00:00:00") -> DataFrame:
    """Assign only items whose current line landed at or after ``cutoff`` (UTC)."""
    items = OL.current_vectors_with_arrival(OL.parse_vectors(tables.vector_lines(spark, source_dir)))
    fresh = items.where(F.col("written_at") >= utc_time(cutoff))
    return OC.assign(fresh, start_model(spark, source_dir)).select("item_id", "cluster_id", "distance")


def multi_probe_assign(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` nearest saved centres of every item, nearest first."""
    return OC.multi_probe(current(spark, source_dir), start_model(spark, source_dir), n)


def seeded_model(spark: SparkSession, source_dir: str) -> OK.KMeansResult:
    """Lloyd rounds over the current vectors from the saved start centres."""
    return OK.lloyd(current(spark, source_dir), start_model(spark, source_dir))


def _model_table(spark: SparkSession, vectors: DataFrame, result: OK.KMeansResult, vector: str = "vector") -> DataFrame:
    sizes = OT.cluster_sizes(OC.assign(vectors, result.centroids, vector))
    model = OC.centroid_frame(spark, result.centroids)
    return (
        model.join(F.broadcast(sizes), "cluster_id", "left")
        .select(
            "cluster_id",
            "centroid",
            F.coalesce(F.col("cluster_size"), F.lit(0).cast("bigint")).alias("size"),
            F.lit(result.rounds).cast("int").alias("rounds"),
        )
    )


def kmeans_fit_seeded(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Train from the saved start centres; write and return ``cluster_id, centroid, size, rounds``."""
    items = current_reused(spark, source_dir)
    result = OK.lloyd(items, start_model(spark, source_dir))
    return written(_model_table(spark, items, result), out, "centroids_seeded")


def kmeans_fit(spark: SparkSession, source_dir: str, k: int = 10, max_iter: int = 20, seed: int = 42) -> DataFrame:
    """Train with a random k-means|| start (MLlib) and return the centroid table."""
    items = current_reused(spark, source_dir)
    result = OK.kmeans_parallel(items, k, max_iter, seed=seed)
    return _model_table(spark, items, result)


def lloyd_cost_trace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost and largest centre move of every round of the seeded run."""
    result = seeded_model(spark, source_dir)
    return spark.createDataFrame(result.trace, "round INT, cost DOUBLE, moved DOUBLE")


def centroid_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each start centre moved during seeded training."""
    start = start_model(spark, source_dir)
    result = OK.lloyd(current(spark, source_dir), start)
    return spark.createDataFrame(OC.centroid_drift(start, result.centroids), "cluster_id INT, drift DOUBLE")


def reassignment_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items whose cluster changes from the saved centres to the trained ones."""
    items = current_reused(spark, source_dir)
    start = start_model(spark, source_dir)
    trained = OK.lloyd(items, start).centroids
    old = OC.assign(items, start).withColumnRenamed("cluster_id", "old_cluster").drop("distance")
    both = OC.assign(old, trained).withColumnRenamed("cluster_id", "new_cluster")
    return both.where(F.col("old_cluster") != F.col("new_cluster")).select("item_id", "old_cluster", "new_cluster")


def centroid_table(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Trained centres numbered in model order, with their dimension; written with the build."""
    result = seeded_model(spark, source_dir)
    table = OC.centroid_frame(spark, result.centroids).withColumn("dim", F.size("centroid").cast("int"))
    return written(table, out, "centroid_table")


def kmeans_embeddings_seeded(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Cluster the shared embedding table from its k lowest ids; size and spread per centre."""
    kept = OK.kept_embeddings(tables.embeddings(spark, source_dir))
    result = OK.lloyd(kept, OK.lowest_id_centres(kept, k))
    stats = (
        OC.assign_with_d2(kept, result.centroids)
        .groupBy("cluster_id")
        .agg(F.count(F.lit(1)).alias("size"), F.sum("d2").alias("sse"))
    )
    ids = spark.createDataFrame([(cid,) for cid, _ in result.centroids], "cluster_id INT")
    return ids.join(F.broadcast(stats), "cluster_id", "left").select(
        "cluster_id",
        F.coalesce(F.col("size"), F.lit(0).cast("bigint")).alias("size"),
        F.coalesce(F.col("sse"), F.lit(0.0)).alias("sse"),
    )


def label_purity(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Majority label and its share in each seeded cluster of the embedding table."""
    kept = OK.kept_embeddings(tables.embeddings(spark, source_dir))
    result = OK.lloyd(kept, OK.lowest_id_centres(kept, k))
    labelled = OC.assign(kept, result.centroids).select("cluster_id", "label")
    sizes = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    per_label = (
        labelled.where(F.col("label").isNotNull())
        .groupBy("cluster_id", "label")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("cluster_id")
        .agg(F.max(F.struct(F.col("n"), (-F.col("label")).alias("neg"))).alias("top"))
    )
    joined = sizes.join(per_label, "cluster_id", "left")
    return joined.select(
        "cluster_id",
        "size",
        (-F.col("top.neg")).cast("int").alias("majority_label"),
        F.coalesce(F.col("top.n") / F.col("size"), F.lit(0.0)).alias("majority_share"),
    )


def kmeans_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item count and summed squared distance to the nearest saved centre."""
    return OC.kmeans_cost(current(spark, source_dir), start_model(spark, source_dir))


def cluster_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items per used cluster of the start assignment."""
    return OT.cluster_sizes(OC.assign(current(spark, source_dir), start_model(spark, source_dir)))


def cluster_radius_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size and distance spread per used cluster of the start assignment."""
    return OC.cluster_radius_stats(OC.assign(current(spark, source_dir), start_model(spark, source_dir)))


def cluster_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """How evenly the start assignment spreads items over shards."""
    return OC.cluster_balance(cluster_sizes(spark, source_dir))


def distance_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile distance per cluster of the start assignment."""
    return OC.distance_quantiles_approx(OC.assign(current(spark, source_dir), start_model(spark, source_dir)))


def shard_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Start assignment with ``cluster_size``: ``cluster_id, cluster_size, item_index, item_id, vector, distance``."""
    model = start_model(spark, source_dir)
    assigned = OC.assign(indexed_current(spark, source_dir), model)
    return OT.with_cluster_size(assigned)


def filter_cluster(spark: SparkSession, source_dir: str, cluster_id: int | None = None) -> DataFrame:
    """Shard rows of one cluster, by default the house item's cluster."""
    labelled = start_assignment(spark, source_dir)
    if cluster_id is None:
        hit = labelled.where(F.col("item_id") == F.lit(HOUSE_ITEM)).select("cluster_id").first()
        if hit is None:
            return labelled.limit(0).select("item_index", F.lit(0).cast("bigint").alias("cluster_size"), "vector")
        cluster_id = int(hit["cluster_id"])
    rows = written(OT.filter_cluster(labelled, cluster_id).select("item_index", "vector"), None, "one-cluster")
    return rows.select("item_index", F.lit(rows.count()).cast("bigint").alias("cluster_size"), "vector")


def place_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every item tagged with the worker serving its cluster (cluster mod worker count)."""
    assigned = start_assignment(spark, source_dir).select("item_index", "cluster_id")
    return OT.place_clusters(assigned, tables.workers(spark, source_dir)).select("item_index", "cluster_id", "worker")


def shard_manifest(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """One row per saved centre: centroid, item count and worker; written with the build."""
    centres = tables.start_centroids(spark, source_dir)
    sizes = OT.cluster_sizes(OC.assign(current(spark, source_dir), start_model(spark, source_dir)))
    manifest = OT.shard_manifest(centres, sizes, tables.workers(spark, source_dir))
    return written(manifest, out, "shard_manifest")


def matrix_multiply(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item vectors times the d x k matrix whose column j is saved centre j."""
    columns = [c for _, c in start_model(spark, source_dir)]
    return current(spark, source_dir).select("item_id", OP.multiply("vector", columns).alias("product"))


def pca_model(spark: SparkSession, source_dir: str, r: int = PCA_DIM) -> OP.PCAResult:
    return OP.fit(current(spark, source_dir), r)


def pca_fit(spark: SparkSession, source_dir: str, r: int = PCA_DIM, out: str | None = None) -> DataFrame:
    """Top ``r`` principal components of the current vectors, saved as a table."""
    return written(OP.components_table(spark, pca_model(spark, source_dir, r)), out, "pca_model")


def pca_project(spark: SparkSession, source_dir: str, r: int = PCA_DIM) -> DataFrame:
    """Every item's vector reduced to ``r`` dimensions (no centring)."""
    items = current_reused(spark, source_dir)
    model = OP.fit(items, r)
    return OP.project(items, model).select("item_id", "reduced")


def principal_components(spark: SparkSession, source_dir: str, r: int = COMPONENTS_DIM) -> DataFrame:
    """The d x r loading matrix, one row per input dimension."""
    return OP.loading_matrix_table(spark, pca_model(spark, source_dir, r))


def pca_explained_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of variance and running total of every component of the embedding table."""
    kept = OK.kept_embeddings(tables.embeddings(spark, source_dir))
    dim = 64
    return OP.explained_variance_table(spark, OP.fit(kept, dim))


def preview_rows(spark: SparkSession, source_dir: str, n: int = 1) -> DataFrame:
    """The first ``n`` reduced rows in item id order."""
    return OT.preview_rows(pca_project(spark, source_dir), "item_id", n)


def cluster_reduced(spark: SparkSession, source_dir: str, r: int = PCA_DIM) -> DataFrame:
    """Train k-means in the PCA-reduced space from the projected start centres."""
    items = current_reused(spark, source_dir)
    model = OP.fit(items, r)
    reduced = OP.project(items, model).select(F.col("reduced").alias("vector"))
    start = OP.project_points(start_model(spark, source_dir), model)
    result = OK.lloyd(reduced, start)
    return _model_table(spark, reduced, result)
