"""Product quantization: a vector as a few small codes, one for each of its parts.

Each part has its own codebook, trained by k-means on that part of all vectors. Index hosts
keep the codes in memory instead of the vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecshard.operators import centroids as OC
from vecshard.operators import kmeans as OK


def train_codebooks(vectors: DataFrame, start: OC.Centroids, parts: int = 8) -> list[OC.Centroids]:
    """One codebook per part of ``vector``, from Lloyd rounds started at the same part of ``start``.

    All codebooks are trained in the same job per round and stop on their own.
    """
    width, rest = divmod(len(start[0][1]), parts)
    if rest:
        raise ValueError(f"vectors of {len(start[0][1])} elements have no {parts} equal parts")
    starts = [[(i, c[at: at + width]) for i, c in start] for at in range(0, parts * width, width)]
    return [model.centroids for model in OK.train_models(vectors, starts, parts=parts)]


def codebook_table(spark: SparkSession, codebooks: list[OC.Centroids]) -> DataFrame:
    """``part, code, codeword`` for every codeword."""
    rows = [(p, code, word) for p, book in enumerate(codebooks) for code, word in book]
    return spark.createDataFrame(rows, "part INT, code INT, codeword ARRAY<DOUBLE>")


def quantize(vectors: DataFrame, codebooks: list[OC.Centroids]) -> DataFrame:
    """Add ``codes``, the nearest codeword of each part, and ``error``, the distance to the joined codewords.

    A tie goes to the lower code.
    """
    codes = [np.array([code for code, _ in sorted(book)], np.int32) for book in codebooks]
    words = [np.array([word for _, word in sorted(book)]) for book in codebooks]

    def encode(column: pa.Array) -> pa.Array:
        x = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
        d2 = [OC.squared_distances(part, book) for part, book in zip(np.split(x, len(words), axis=1), words)]
        found = np.stack([own[d.argmin(axis=1)] for own, d in zip(codes, d2)], axis=1)
        ends = np.arange(len(x) + 1, dtype=np.int32) * len(words)
        error = np.sqrt(sum(d.min(axis=1) for d in d2))
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel())), pa.array(error)], ["codes", "error"])

    coded = vectors.withColumn("_code", F.arrow_udf(encode, "codes ARRAY<INT>, error DOUBLE")("vector"))
    return coded.select(*vectors.columns, "_code.codes", "_code.error")
