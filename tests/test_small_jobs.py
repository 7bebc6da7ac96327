"""Jobs without reference SQL, against values computed from the same tables in plain Python."""

from __future__ import annotations

import numpy as np
import pytest

from test_shard_jobs import _items, _labels, _lloyd
from vecshard.plans import cluster_jobs, ingest_jobs, io_jobs
from vecshard.plans.common import start_model
from vecshard.sources import keyed, tables


@pytest.fixture(scope="module")
def items(spark, data_root):
    ids, x = _items(spark, f"{data_root}/sf0.001")
    return ids, x, np.array([c for _, c in start_model(spark, f"{data_root}/sf0.001")])


def _components(x, r):
    values, vectors = np.linalg.eigh(np.cov(x.T))
    top = vectors[:, np.argsort(-values)[:r]]
    return top * np.sign(top[np.abs(top).argmax(axis=0), range(r)])


def test_trained_tables_hold_the_final_centres(spark, small_dir, items):
    _, x, start = items
    want = _lloyd(x, start)
    for job in (cluster_jobs.centroid_table, cluster_jobs.kmeans_fit_seeded):
        found = job(spark, small_dir).orderBy("cluster_id").collect()
        assert np.allclose([r["centroid"] for r in found], want)
    assert [r["size"] for r in found] == np.bincount(_labels(x, want), minlength=10).tolist()


def test_reduced_jobs(spark, small_dir, items):
    ids, x, start = items
    four, eight = _components(x, 4), _components(x, 8)
    loadings = cluster_jobs.principal_components(spark, small_dir).orderBy("dim").collect()
    assert np.allclose([r["loadings"] for r in loadings], four, atol=1e-6)
    (first,) = cluster_jobs.preview_rows(spark, small_dir).collect()
    assert first["item_id"] == ids[0] and np.allclose(first["reduced"], x[0] @ eight, atol=1e-6)
    found = cluster_jobs.cluster_reduced(spark, small_dir).orderBy("cluster_id").collect()
    assert np.allclose([r["centroid"] for r in found], _lloyd(x @ eight, start @ eight), atol=1e-5)


def test_one_csv_shard_and_saved_centroids(spark, small_dir, items):
    _, x, start = items
    label = _labels(x, start)
    found = io_jobs.read_csv_shard(spark, small_dir, int(label[0])).collect()
    assert sorted(r["item_index"] for r in found) == np.flatnonzero(label == label[0]).tolist()
    saved = io_jobs.write_centroids(spark, small_dir).orderBy("cluster_id").collect()
    assert [r["centroid"] for r in saved] == start.tolist()


def test_rebalanced_lines_are_the_same_lines(spark, small_dir):
    lines = ingest_jobs.rebalance(spark, small_dir)
    given = tables.vector_lines(spark, small_dir).select(*lines.columns)
    assert lines.rdd.getNumPartitions() == 200
    assert lines.exceptAll(given).count() == 0 and lines.count() == given.count()


def test_a_hot_key_gets_as_many_files_as_it_needs(spark, tmp_path):
    rows = spark.range(1000).selectExpr("if(id < 900, 'hot', concat('k', id % 5)) AS name", "7 AS num")
    keyed.split_by_key_csv(rows, "name", str(tmp_path / "split"), rows_per_file=100)
    files = lambda name: len(list((tmp_path / "split" / f"key={name}").glob("part-*")))
    assert files("hot") > 3 and files("k1") == 1
    assert keyed.read_split_folder(spark, str(tmp_path / "split" / "key=hot"), "name STRING, num INT").count() == 900
