"""Principal components of a vector table and projections onto them.

``fit`` uses Spark MLlib's PCA: the d x d sample covariance (divisor n - 1) is
aggregated across the cluster and decomposed on the driver, which bounds d but
not n. Components come in order of falling variance; each is flipped so that its
element of largest magnitude is positive, because the decomposition may return
either sign. Projections are ``vector x loadings`` without subtracting the mean.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F



@dataclass
class PCAResult:
    """Loadings as a d x r array (column j is component j) and each component's share of variance."""

    loadings: np.ndarray
    explained_variance: np.ndarray

    @property
    def columns(self) -> list[list[float]]:
        return [[float(x) for x in self.loadings[:, j]] for j in range(self.loadings.shape[1])]


def fix_signs(loadings: np.ndarray) -> np.ndarray:
    """Flip each column so that its largest-magnitude element is positive."""
    out = np.array(loadings, dtype=np.float64, copy=True)
    for j in range(out.shape[1]):
        i = int(np.argmax(np.abs(out[:, j])))
        if out[i, j] < 0:
            out[:, j] = -out[:, j]
    return out


def fit(vectors: DataFrame, r: int, vector: str = "vector") -> PCAResult:
    """Top ``r`` principal components of the sample covariance of ``vector``."""
    from pyspark.ml.feature import PCA
    from pyspark.ml.functions import array_to_vector

    features = vectors.select(array_to_vector(vector).alias("features")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = PCA(k=r, inputCol="features", outputCol="reduced").fit(features)
        return PCAResult(fix_signs(model.pc.toArray()), np.asarray(model.explainedVariance.toArray()))
    finally:
        features.unpersist()


def multiply(vector: Column | str, columns: Sequence[Sequence[float]]) -> Column:
    """``vector`` times a small fixed matrix given by its columns, as ``ARRAY<DOUBLE>``."""
    mat = np.array(columns, dtype=np.float64).T

    def product(vectors: pa.Array) -> pa.Array:
        missing = vectors.is_null().to_numpy(zero_copy_only=False)
        found = vectors.drop_null().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(mat)) @ mat
        offsets = np.concatenate([[0], np.cumsum(np.where(missing, 0, mat.shape[1]))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel()), mask=pa.array(missing))

    return F.arrow_udf(product, "array<double>")(F.col(vector) if isinstance(vector, str) else vector)


def project(df: DataFrame, model: PCAResult, vector: str = "vector", out: str = "reduced") -> DataFrame:
    """Add the reduced vector ``out`` = ``vector`` x loadings."""
    return df.withColumn(out, multiply(vector, model.columns))


def project_points(points: Sequence[tuple[int, Sequence[float]]], model: PCAResult) -> list[tuple[int, list[float]]]:
    """Project a few driver-side points (such as start centres) with the same loadings."""
    return [(cid, [float(x) for x in np.asarray(p, dtype=np.float64) @ model.loadings]) for cid, p in points]


def components_table(spark: SparkSession, model: PCAResult) -> DataFrame:
    """``component, loading, explained_variance``: one row per component."""
    rows = [
        (j, [float(x) for x in model.loadings[:, j]], float(model.explained_variance[j]))
        for j in range(model.loadings.shape[1])
    ]
    return spark.createDataFrame(rows, "component INT, loading ARRAY<DOUBLE>, explained_variance DOUBLE")


def loading_matrix_table(spark: SparkSession, model: PCAResult) -> DataFrame:
    """``dim, loadings``: one row per input dimension, element j from component j."""
    rows = [(i, [float(x) for x in model.loadings[i, :]]) for i in range(model.loadings.shape[0])]
    return spark.createDataFrame(rows, "dim INT, loadings ARRAY<DOUBLE>")


def explained_variance_table(spark: SparkSession, model: PCAResult) -> DataFrame:
    """``component, explained_variance, cumulative`` over all fitted components."""
    ev = [float(x) for x in model.explained_variance]
    cum = np.cumsum(ev)
    rows = [(j, ev[j], float(cum[j])) for j in range(len(ev))]
    return spark.createDataFrame(rows, "component INT, explained_variance DOUBLE, cumulative DOUBLE")
