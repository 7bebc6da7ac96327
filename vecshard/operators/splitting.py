"""Split clusters that are too large for one host by clustering their items again."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecshard.operators import kmeans as OK
from vecshard.operators.centroids import Centroids, squared_distances
from vecshard.sources.tables import written


_FARTHEST = pa.schema({"model": pa.int32(), "d2": pa.float64(), "neg": pa.int64(), "vector": pa.list_(pa.float64())})


def _farthest(rows: DataFrame, points: list[np.ndarray]) -> list[tuple[float, np.ndarray]]:
    """For each model's rows, the one farthest from ``points[model]``: its squared distance and vector.

    A tie goes to the lower ``item_index``. Every task sends one row per model.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {}
        for batch in batches:
            index = batch.column(2).to_numpy()
            models = batch.column(0).to_numpy()
            for m, x in OK.model_points(batch, 1):
                d2 = squared_distances(x, points[m][None, :])[:, 0]
                top = np.flatnonzero(d2 == d2.max())
                own = index[models == m]
                i = top[own[top].argmin()]
                best[m] = max(best.get(m, (-1.0, 0, None)), (float(d2[i]), -int(own[i]), x[i].tolist()))
        if best:
            yield pa.RecordBatch.from_pylist([{"model": m, "d2": d, "neg": i, "vector": v} for m, (d, i, v) in best.items()], _FARTHEST)

    found = rows.select("model", "vector", "item_index").mapInArrow(run, "model INT, d2 DOUBLE, neg BIGINT, vector ARRAY<DOUBLE>")
    best = {r["model"]: r["b"] for r in found.groupBy("model").agg(F.max(F.struct("d2", "neg", "vector")).alias("b")).collect()}
    return [(best[m]["d2"], np.array(best[m]["vector"])) for m in range(len(points))]


def _looked_up(values: dict[str, int], kind: str) -> Column:
    """The value of a row's ``shard``."""
    found = F.create_map(*[F.lit(x) for pair in values.items() for x in pair]) if values else F.lit(None).cast("map<string,int>")
    return found[F.col("shard")].cast(kind)


def split_large_clusters(assigned: DataFrame, centroids: Centroids, limit: float) -> tuple[DataFrame, dict[str, list[float]]]:
    """Split clusters of more than ``limit`` items in two until none is larger, or all its vectors are equal.

    ``assigned`` has ``item_index, vector, cluster_id``. Returns it with ``shard``, the cluster id followed by
    ``.0`` or ``.1`` for each split, and ``shard_size``, and the centre of every shard. A split
    starts k-means at the item farthest from the cluster's mean and the item farthest from that one.
    All clusters that are too large are split together: a level of splits takes as many jobs as
    its slowest k-means. Only their items are read and written again. Vectors so close that
    rounding leaves one half empty count as equal.
    """
    centres = {str(i): list(c) for i, c in centroids}
    rows, done = assigned.withColumn("shard", F.col("cluster_id").cast("string")), []
    whole, before = set(), {}  # shards whose vectors are all equal; sizes one level up
    while True:
        rows = written(rows, None, "split-level")
        sizes = {r["shard"]: r["count"] for r in rows.groupBy("shard").count().collect()}
        whole |= {s for s, n in sizes.items() if before.get(s[:-2]) == n}
        before = sizes
        large = sorted(s for s, n in sizes.items() if n > limit and s not in whole)
        done.append(rows.where(~F.col("shard").isin(large)).withColumn("shard_size", _looked_up(sizes, "bigint")))
        if not large:
            break
        rows = rows.where(F.col("shard").isin(large)).withColumn("model", _looked_up({s: m for m, s in enumerate(large)}, "int"))
        means = [[(0, c)] for c in (centres[s] for s in large)]
        means = [np.array(m.centroids[0][1]) for m in OK.train_models(rows, means, max_iter=1, model="model")]
        first = [x for _, x in _farthest(rows, means)]
        second = _farthest(rows, first)
        whole |= {s for s, (d2, _) in zip(large, second) if d2 == 0}
        starts = [[(0, a.tolist()), (1, b.tolist())] for a, (_, b) in zip(first, second)]
        models = [m.centroids for m in OK.train_models(rows, starts, model="model")]
        for s, model in zip(large, models):
            if s not in whole:
                centres |= {f"{s}.{half}": centre for half, centre in model}
        half = F.concat(F.col("shard"), F.lit("."), OK.nearest_of_models(models)("model", "vector").cast("string"))
        rows = rows.withColumn("shard", F.when(F.col("shard").isin(sorted(whole)), F.col("shard")).otherwise(half)).drop("model")
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out, centres
