"""Euclidean k-means over vector tables.

Two trainers:

- ``train_models``: Lloyd rounds from given centres, reproducible for any partitioning, for any
  number of separate models at once (``lloyd`` is the case of one). A round is one Spark job
  for all models that still move: every task labels its vectors with the nearest centre
  and folds them into sums per centre with NumPy, a grouped aggregate adds those of all
  tasks, and only the sums reach the driver. Even a cluster holding half of the items is
  combined in every task before anything moves. The driver moves the centres and checks the
  stop rule. An empty cluster keeps its centre; ties go to the lower cluster id.
- ``kmeans_parallel``: Spark MLlib's k-means with a random k-means|| start.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecshard.functions.vectors import is_finite_vector
from vecshard.operators.centroids import Centroids, squared_distances

DEFAULT_K = 10
DEFAULT_MAX_ITER = 20
DEFAULT_TOL = 1e-4


@dataclass
class KMeansResult:
    """Final centres, the rounds run and, for Lloyd runs, one ``(round, cost, moved)`` per round."""

    centroids: Centroids
    rounds: int
    trace: list[tuple[int, float, float]] = field(default_factory=list)


def model_points(batch: pa.RecordBatch, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """``model, points`` for the rows ``(model, vector)`` of a batch; see ``train_models`` for the numbers."""
    models = batch.column(0).to_numpy(zero_copy_only=False)
    for m in np.unique(models):
        own = batch if len(models) and (models == m).all() else batch.filter(pa.array(models == m))
        x = own.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(own), -1)
        for p, part in enumerate(np.split(x, parts, axis=1)):
            yield int(m) * parts + p, part


def _centre_sums(centres: list[np.ndarray | None], parts: int):
    """Over all batches of a task: count, cost and element sums per centre, one row per number."""
    first = np.cumsum([0] + [0 if c is None else len(c) * (c.shape[1] + 2) for c in centres])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [None if c is None else np.zeros((len(c), c.shape[1] + 2)) for c in centres]
        for batch in batches:
            for m, x in model_points(batch, parts):
                if centres[m] is None:
                    continue
                d2 = squared_distances(x, centres[m])
                best = d2.argmin(axis=1)
                for j in np.unique(best):
                    own = best == j
                    sums[m][j] += [own.sum(), d2[own, j].sum(), *x[own].sum(axis=0)]
        for m, found in enumerate(sums):
            if found is not None and found[:, 0].any():
                used = np.flatnonzero(np.repeat(found[:, 0] > 0, found.shape[1]))
                yield pa.RecordBatch.from_arrays([pa.array(first[m] + used), pa.array(found.ravel()[used])], ["place", "value"])

    return run, first


def _add_up(data: DataFrame, centres: list[np.ndarray | None], parts: int) -> list[np.ndarray | None]:
    """Per model that is not None: a row ``count, cost, element sums`` for each centre."""
    run, first = _centre_sums(centres, parts)
    total = np.zeros(first[-1])
    for place, value in data.mapInArrow(run, "place BIGINT, value DOUBLE").groupBy("place").agg(F.sum("value")).collect():
        total[place] = value
    return [None if c is None else total[a:b].reshape(len(c), -1) for c, a, b in zip(centres, first, first[1:])]


def train_models(vectors: DataFrame, starts: list[Centroids], max_iter: int = DEFAULT_MAX_ITER, tol: float = DEFAULT_TOL,
                 vector: str = "vector", model: str | None = None, parts: int = 1) -> list[KMeansResult]:
    """Train one k-means model per entry of ``starts``, all in the same Spark job per round.

    Column ``model`` holds a row's number ``m`` (0 for all rows when None). Its vector is cut into
    ``parts`` equal parts, and part ``p`` belongs to the model started at ``starts[m * parts + p]``.
    Each model stops on its own, when no centre moves more than ``tol`` or after ``max_iter``
    rounds. All centres are held by the driver and sent to the tasks.
    """
    if not starts or not all(starts):
        raise ValueError("k-means needs at least one start centre")
    ids = [[i for i, _ in sorted(s)] for s in starts]
    centres = [np.array([c for _, c in sorted(s)], dtype=np.float64) for s in starts]
    traces: list[list[tuple[int, float, float]]] = [[] for _ in starts]
    number = F.lit(0) if model is None else F.col(model)
    data = vectors.select(number.cast("int").alias("model"), F.col(vector).alias("vector")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        moving = set(range(len(starts)))
        for rnd in range(1, max_iter + 1):
            sums = _add_up(data, [c if m in moving else None for m, c in enumerate(centres)], parts)
            for m in sorted(moving):
                n, cost, total = sums[m][:, :1], sums[m][:, 1], sums[m][:, 2:]
                new = np.where(n > 0, total / np.maximum(n, 1), centres[m])
                moved = float(np.sqrt(((new - centres[m]) ** 2).sum(axis=1)).max())
                centres[m] = new
                traces[m].append((rnd, float(cost.sum()), moved))
                if moved <= tol:
                    moving.discard(m)
            if not moving:
                break
        return [KMeansResult(list(zip(i, c.tolist())), len(t), t) for i, c, t in zip(ids, centres, traces)]
    finally:
        data.unpersist()


def lloyd(vectors: DataFrame, start: Centroids, max_iter: int = DEFAULT_MAX_ITER, tol: float = DEFAULT_TOL,
          vector: str = "vector") -> KMeansResult:
    """Lloyd rounds from ``start`` until no centre moves more than ``tol`` or ``max_iter`` rounds."""
    return train_models(vectors, [start], max_iter, tol, vector)[0]


def nearest_of_models(models: list[Centroids]):
    """A function of columns ``(model, vector)``: the id of the nearest centre of a row's own model.

    A tie goes to the lower id.
    """
    ids = [np.array([i for i, _ in sorted(m)], np.int32) for m in models]
    centres = [np.array([c for _, c in sorted(m)]) for m in models]

    def nearest(model: pa.Array, vectors: pa.Array) -> pa.Array:
        out, numbers = np.zeros(len(model), np.int32), model.to_numpy(zero_copy_only=False)
        for m, x in model_points(pa.RecordBatch.from_arrays([model, vectors], ["model", "vector"]), 1):
            out[numbers == m] = ids[m][squared_distances(x, centres[m]).argmin(axis=1)]
        return pa.array(out)
    return F.arrow_udf(nearest, "int")


def kmeans_parallel(vectors: DataFrame, k: int = DEFAULT_K, max_iter: int = DEFAULT_MAX_ITER,
                    tol: float = DEFAULT_TOL, seed: int = 42, vector: str = "vector") -> KMeansResult:
    """MLlib k-means with a k-means|| start; fewer than k centres when points are fewer.

    For k = 1 the single centre is the mean, which MLlib does not train.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    if k == 1:
        dim_row = vectors.select(F.size(vector).alias("d")).first()
        if dim_row is None:
            raise ValueError("k-means needs at least one vector")
        dim = int(dim_row["d"])
        means = vectors.agg(*[F.avg(F.get(F.col(vector), i)).alias(f"m{i}") for i in range(dim)]).first()
        return KMeansResult([(0, [float(means[f"m{i}"]) for i in range(dim)])], 1)
    features = vectors.select(array_to_vector(vector).alias("features")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = KMeans(k=k, maxIter=max_iter, tol=tol, seed=seed, initMode="k-means||").fit(features)
        centres = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
        return KMeansResult(centres, int(model.summary.numIter))
    finally:
        features.unpersist()


def kept_embeddings(embeddings: DataFrame, dim: int = 64) -> DataFrame:
    """Embedding rows cast to double, without null, ragged or non-finite vectors."""
    cast = embeddings.withColumn("vector", F.col("embedding").cast("array<double>"))
    return cast.where(is_finite_vector("vector") & (F.size("vector") == dim))


def lowest_id_centres(kept: DataFrame, k: int = DEFAULT_K, id_col: str = "vec_id") -> Centroids:
    """Start centres: the vectors of the k rows with the smallest id, centre j the (j+1)-th."""
    rows = kept.orderBy(id_col).select("vector").limit(k).collect()
    return [(j, [float(x) for x in r["vector"]]) for j, r in enumerate(rows)]
