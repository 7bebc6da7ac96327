"""The audit of finished builds, on a small build that the test writes with known faults. All ids and vectors are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from vecshard.operators import centroids as OC
from vecshard.plans import build as B

CENTRES = [(0, [0.0] * 32), (1, [10.0] * 32)]
GOOD_DICTIONARY = [("a", 0), ("b", 1), ("c", 2), ("d", 3)]
GOOD_SHARDS = [(0, 0.0, 2, 0), (1, 1.0, 2, 0), (2, 10.0, 2, 1), (3, 11.0, 2, 1)]


def _audit(spark, folder, dictionary, shards) -> tuple:
    items = {"a": 0.0, "b": 1.0, "c": 10.0, "d": 11.0}
    lines = [("f", n, i + "\t" + ",".join([str(v)] * 32)) for n, (i, v) in enumerate(items.items())]
    lines = spark.createDataFrame([*lines, lines[0], ("f", 9, "broken")], "file_name STRING, line_no BIGINT, line STRING")
    out = B.BuildOutput(str(folder), 0, 0)
    spark.createDataFrame(dictionary, "item_id STRING, item_index BIGINT").write.parquet(out.dictionary)
    OC.centroid_frame(spark, CENTRES).write.parquet(out.centroids)
    rows = [(n, None if v is None else [v] * 32, size, c) for n, v, size, c in shards]
    rows = spark.createDataFrame(rows, "item_index BIGINT, vector ARRAY<DOUBLE>, cluster_size BIGINT, cluster_id INT")
    rows.write.partitionBy("cluster_id").parquet(out.shards)
    return tuple(B.audit(spark, lines, out).first())


@pytest.mark.parametrize("dictionary, shards, found", [
    (GOOD_DICTIONARY, GOOD_SHARDS, (4, 4, 0, 0, 0, 0, 0, 0)),
    # An item that is gone, one id twice and an index beyond the last; rows without an item, twice and with another vector.
    ([("a", 0), ("b", 1), ("b", 2), ("gone", 3), ("d", 7)],
     [(0, 0.0, 3, 0), (0, 0.0, 3, 0), (1, 12.0, 3, 0), (2, 1.0, 2, 1), (3, 11.0, 2, 1), (5, 11.0, 2, 1)], (4, 5, 4, 2, 2, 2, 3, 3)),
    # Entries without an id or an index, and rows without a vector, an index, a size or a cluster.
    ([("a", 0), ("a", None), (None, 1), ("c", 2), ("d", 2)], [(0, None, 1, 0), (None, 10.0, None, 1), (1, 1.0, 5, None)], (4, 3, 3, 3, 0, 0, 0, 3)),
])
def test_audit_counts_every_fault(spark, tmp_path, dictionary, shards, found):
    assert _audit(spark, tmp_path / "build", dictionary, shards) == found


def test_audit_reads_shard_vectors_once(spark, tmp_path, monkeypatch):
    seen, read = spark.sparkContext.accumulator(0), DataFrameReader.parquet

    @F.udf("array<double>")
    def noted(vector):
        seen.add(1)
        return vector

    def parquet(reader, *paths):
        table = read(reader, *paths)
        return table.withColumn("vector", noted.asNondeterministic()("vector")) if paths[0].endswith("/shards") else table

    monkeypatch.setattr(DataFrameReader, "parquet", parquet)
    assert _audit(spark, tmp_path / "build", GOOD_DICTIONARY, GOOD_SHARDS) == (4, 4, 0, 0, 0, 0, 0, 0)
    assert seen.value == len(GOOD_SHARDS)
