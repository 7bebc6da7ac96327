"""Centroid tables and nearest-centroid assignment.

A centroid table (``cluster_id INT, centroid ARRAY<DOUBLE>``) is a model: k rows
of d numbers. Assignment brings it to the driver once and ships it to the tasks inside
the plan, so every vector is labelled where it lies with no shuffle and no join.
Distances are computed with NumPy on whole Arrow batches, in the same order at any size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

Centroids = list[tuple[int, list[float]]]
#: Numbers of a matrix that are compared with a centre at once.
_NUMBERS = 1 << 17

CENTROID_SCHEMA = T.StructType(
    [T.StructField("cluster_id", T.IntegerType(), False), T.StructField("centroid", T.ArrayType(T.DoubleType()), False)]
)


def collect_centroids(table: DataFrame) -> Centroids:
    """Bring a centroid table to the driver, sorted by ``cluster_id``."""
    rows = table.select("cluster_id", "centroid").collect()
    model = sorted((int(r["cluster_id"]), [float(x) for x in r["centroid"]]) for r in rows)
    dims = {len(c) for _, c in model}
    if len(dims) > 1:
        raise ValueError(f"centroids have different dimensions: {sorted(dims)}")
    return model


def centroid_frame(spark: SparkSession, centroids: Centroids) -> DataFrame:
    """A small table from driver-side centroids."""
    return spark.createDataFrame([(int(i), [float(x) for x in c]) for i, c in centroids], CENTROID_SCHEMA)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every centre; equal inputs give equal results wherever they stand."""
    d2 = np.empty((len(points), len(centres)))
    step = max(1, _NUMBERS // max(1, centres.shape[1]))
    for at in range(0, len(points), step):
        some = points[at: at + step]
        for j, centre in enumerate(centres):
            d2[at: at + step, j] = ((some - centre) ** 2).sum(axis=1)
    return d2


def _ranked_struct(vector: str, centroids: Centroids, n: int):
    """Array of the n nearest ``struct(d2, cluster_id)``, nearest first; null for a null vector."""
    ids = np.array(sorted(i for i, _ in centroids), dtype=np.int32)
    mat = np.array([c for _, c in sorted(centroids)], dtype=np.float64)
    n = min(n, len(ids))

    def nearest(vectors: pa.Array) -> pa.Array:
        missing = vectors.is_null().to_numpy(zero_copy_only=False)
        x = vectors.drop_null().flatten().to_numpy(zero_copy_only=False).reshape(-1, mat.shape[1])
        d2 = squared_distances(x, mat)
        order = np.argsort(d2, axis=1, kind="stable")[:, :n]
        found = pa.StructArray.from_arrays(
            [pa.array(np.take_along_axis(d2, order, axis=1).ravel()), pa.array(ids[order].ravel())], ["d2", "cluster_id"])
        offsets = np.concatenate([[0], np.cumsum(np.where(missing, 0, n))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), found, mask=pa.array(missing))

    return F.arrow_udf(nearest, "array<struct<d2:double,cluster_id:int>>")(F.col(vector))


def ranked_clusters(vector: str, centroids: Centroids) -> Column:
    """All cluster ids from the nearest centroid to the farthest; a tie goes to the lower id."""
    return F.transform(_ranked_struct(vector, centroids, len(centroids)), lambda c: c["cluster_id"])


def assign(df: DataFrame, centroids: Centroids, vector: str = "vector") -> DataFrame:
    """Add ``cluster_id`` and ``distance`` (Euclidean) of the nearest centroid.

    A distance tie goes to the lower ``cluster_id``.
    """
    if not centroids:
        raise ValueError("no centroids to assign to")
    best = _ranked_struct(vector, centroids, 1)[0]
    return (
        df.withColumn("_best", best)
        .withColumn("cluster_id", F.col("_best.cluster_id"))
        .withColumn("distance", F.sqrt(F.col("_best.d2")))
        .drop("_best")
    )


def assign_with_d2(df: DataFrame, centroids: Centroids, vector: str = "vector") -> DataFrame:
    """Add ``cluster_id`` and the squared distance ``d2`` of the nearest centroid."""
    best = _ranked_struct(vector, centroids, 1)[0]
    return (
        df.withColumn("_best", best)
        .withColumn("cluster_id", F.col("_best.cluster_id"))
        .withColumn("d2", F.col("_best.d2"))
        .drop("_best")
    )


def multi_probe(df: DataFrame, centroids: Centroids, n: int = 3, vector: str = "vector",
                keep: Sequence[str] = ("item_id",)) -> DataFrame:
    """``n`` rows per vector: ``rank`` 1..n, ``cluster_id`` and ``distance``, nearest first."""
    ranked = df.select(*keep, F.posexplode(_ranked_struct(vector, centroids, n)).alias("_pos", "_c"))
    return ranked.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_c.cluster_id").alias("cluster_id"),
        F.sqrt(F.col("_c.d2")).alias("distance"),
    )


def kmeans_cost(df: DataFrame, centroids: Centroids, vector: str = "vector") -> DataFrame:
    """One row: ``rows`` and the summed squared distance to the nearest centroid."""
    return assign_with_d2(df, centroids, vector).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("d2").alias("cost")
    )


def cluster_radius_stats(assigned: DataFrame) -> DataFrame:
    """Per used cluster: size and the mean, largest and summed squared distance."""
    return assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("size"),
        F.avg("distance").alias("mean_distance"),
        F.max("distance").alias("max_distance"),
        F.sum(F.col("distance") * F.col("distance")).alias("sse"),
    )


def cluster_balance(sizes: DataFrame) -> DataFrame:
    """One row summarising how evenly items spread over the used clusters."""
    return sizes.agg(
        F.sum("cluster_size").alias("rows"),
        F.count(F.lit(1)).cast("int").alias("clusters_used"),
        F.max("cluster_size").alias("largest"),
        F.min("cluster_size").alias("smallest"),
    ).withColumn("imbalance", F.col("largest") * F.col("clusters_used") / F.col("rows"))


def distance_quantiles_approx(assigned: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile distance per cluster (mergeable sketches)."""
    return assigned.groupBy("cluster_id").agg(
        F.percentile_approx("distance", 0.5, accuracy).alias("p50"),
        F.percentile_approx("distance", 0.9, accuracy).alias("p90"),
    )


def centroid_drift(start: Centroids, final: Centroids) -> list[tuple[int, float]]:
    """Euclidean distance each centre moved, by ``cluster_id``."""
    fin = dict(final)
    out = []
    for cid, c in start:
        f = fin.get(cid, c)
        out.append((cid, float(np.sqrt(np.sum((np.asarray(f) - np.asarray(c)) ** 2)))))
    return out
