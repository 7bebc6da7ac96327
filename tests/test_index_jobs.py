"""Whole builds and indexes kept up to date, on export files that the tests write. All ids and vectors are made up."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from test_shard_jobs import _items, _labels, _lloyd
from vecshard.operators import tables as OT
from vecshard.plans import build as B
from vecshard.plans.common import start_model
from vecshard.sources import tables

CENTRES = [(0, [0.0] * 32), (1, [10.0] * 32), (2, [99.0] * 32)]


def _line(item: str, value: float) -> str:
    return item + "\t" + ",".join([str(value)] * 32)


def _write(folder, name: str, lines: list[str], at: int) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as f:
        f.write("".join(f"{line}\n" for line in lines))
    os.utime(f"{folder}/{name}", (at, at))


def _rows(df) -> dict:
    rows = {r["item_id"]: (r["item_index"], r["cluster_id"], r["cluster_size"], r["vector"][0]) for r in df.collect()}
    assert len(rows) == df.count()
    return rows


def _current(spark, items: dict[str, float]):
    rows = [(i, [float(v)] * 32, "f", 1) for i, v in items.items()]
    return spark.createDataFrame(rows, "item_id STRING, vector ARRAY<DOUBLE>, file_name STRING, line_no BIGINT")


def _noted(spark, df, column: str):
    """``df`` and a count of the values of ``column`` that were computed."""
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def note(value):
        seen.add(1)
        return value

    return df.withColumn(column, note.asNondeterministic()(column)), seen


def test_a_build_keeps_no_second_copy_of_its_vectors(spark, monkeypatch):
    lines = spark.createDataFrame([("f", n, _line(i, v)) for n, (i, v) in enumerate([("a", 0), ("b", 9), ("c", 11)])], "file_name STRING, line_no BIGINT, line STRING")
    monkeypatch.setattr(OT, "written", None)
    build = B.prepare(lines, lambda items: CENTRES)
    assert build.sizes == {0: 1, 1: 2} and {(r["item_index"], r["cluster_size"]) for r in build.shards.collect()} == {(0, 1), (1, 2), (2, 2)}


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_build_equals_plain_kmeans(spark, data_root, which, tmp_path):
    source = f"{data_root}/{which}"
    ids, x = _items(spark, source)
    best = _labels(x, _lloyd(x, np.array([c for _, c in start_model(spark, source)])))
    found = {r["item_index"]: r for r in B.build_index_seeded(spark, source, str(tmp_path), "b").collect()}
    assert [found[i]["item_id"] for i in range(len(x))] == ids and len(found) == len(x)
    for i, r in found.items():
        assert (r["cluster_id"], r["cluster_size"]) == (best[i], (best == best[i]).sum()) and r["vector"] == x[i].tolist()

    lines = tables.vector_lines(spark, source).select("file_name", "line_no", "line").distinct().orderBy("file_name", "line_no").collect()
    for name in {r["file_name"] for r in lines}:
        _write(tmp_path / "exports", name, [r["line"] for r in lines if r["file_name"] == name], 1000)
    workers = tables.workers(spark, source)
    hosts = dict(workers.collect())
    placed = B.build_index_from_files(spark, str(tmp_path / "exports"), start_model(spark, source), workers, str(tmp_path), "f").collect()
    assert {r["item_index"]: (r["cluster_id"], r["cluster_size"], r["vector"], r["worker"]) for r in placed} == {
        i: (r["cluster_id"], r["cluster_size"], r["vector"], hosts[r["cluster_id"] % len(hosts)]) for i, r in found.items()}
    assert spark.read.parquet(f"{tmp_path}/f/manifest").count() == 10
    assert len(spark.read.text(f"{tmp_path}/f/dictionary").inputFiles()) == 1


def test_completion_joins_the_signal_table(spark, small_dir, tmp_path):
    signals = str(tmp_path / "signals")
    tables.build_signals(spark, small_dir).write.parquet(signals)
    before = spark.read.parquet(signals).count()
    row = B.publish_ready(spark, small_dir, "made-up-build", str(tmp_path), signals).collect()
    assert [(r["build_id"], r["channel"], r["clusters"] > 0) for r in row] == [("made-up-build", "completions", True)]
    assert spark.read.parquet(signals).count() == before + 1
