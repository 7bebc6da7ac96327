"""Compression, splits and per-model indexes against plain NumPy versions over whole tables."""

from __future__ import annotations

import numpy as np
import pytest

from vecshard.operators import splitting as SP
from vecshard.plans import shard_jobs
from vecshard.plans.common import current, start_model


def _labels(x, centres):
    return np.stack([((x - c) ** 2).sum(axis=1) for c in centres], axis=1).argmin(axis=1)


def _lloyd(x, centres, max_iter=20, tol=1e-4):
    for _ in range(max_iter):
        best = _labels(x, centres)
        new = np.array([x[best == j].mean(axis=0) if (best == j).any() else c for j, c in enumerate(centres)])
        moved, centres = np.sqrt(((new - centres) ** 2).sum(axis=1)).max(), new
        if moved <= tol:
            break
    return centres


def _items(spark, source):
    """Ids in binary order and the matrix of their current vectors."""
    rows = sorted(current(spark, source).select("item_id", "vector").collect(), key=lambda r: r["item_id"].encode())
    return [r["item_id"] for r in rows], np.array([r["vector"] for r in rows])


@pytest.fixture(params=["sf0.001", "odd"])
def source(request, data_root):
    return f"{data_root}/{request.param}"


def test_codes_of_all_items(spark, source, tmp_path):
    ids, x = _items(spark, source)
    start = np.array([c for _, c in start_model(spark, source)])
    found = {r["item_index"]: r for r in shard_jobs.quantize_vectors(spark, source, out=str(tmp_path / "q")).collect()}
    assert [found[i]["item_id"] for i in range(len(ids))] == ids and len(found) == len(ids)
    joined = np.zeros_like(x)
    for p in range(8):
        own = slice(4 * p, 4 * p + 4)
        book = _lloyd(x[:, own], start[:, own])
        best = _labels(x[:, own], book)
        assert [found[i]["codes"][p] for i in range(len(ids))] == best.tolist()
        joined[:, own] = book[best]
    assert np.allclose([found[i]["error"] for i in range(len(ids))], np.sqrt(((x - joined) ** 2).sum(axis=1)))
    assert spark.read.parquet(str(tmp_path / "q" / "codebooks")).count() == 80


def _split(x, own, name, limit, out):
    """Name the shard of every item in ``own``."""
    points = x[own]
    if len(own) <= limit or (points == points[0]).all():
        out.update({i: (name, len(own)) for i in own})
        return
    first = points[((points - points.mean(axis=0)) ** 2).sum(axis=1).argmax()]
    second = points[((points - first) ** 2).sum(axis=1).argmax()]
    half = _labels(points, _lloyd(points, np.array([first, second])))
    for h in (0, 1):
        _split(x, own[half == h], f"{name}.{h}", limit, out)


def test_large_shards_are_split_until_they_fit(spark, source, tmp_path):
    _, x = _items(spark, source)
    label, want = _labels(x, [c for _, c in start_model(spark, source)]), {}
    for c in np.unique(label):
        _split(x, np.flatnonzero(label == c), str(c), len(x) / 5, want)
    found = shard_jobs.split_large_shards(spark, source, out=str(tmp_path / "s")).collect()
    assert {r["item_index"]: (r["shard"], r["shard_size"]) for r in found} == want and len(found) == len(x)
    assert all(r["cluster_id"] == label[r["item_index"]] for r in found)
    centres = {r["shard"] for r in spark.read.parquet(str(tmp_path / "s" / "centroids")).collect()}
    assert centres >= {s for s, _ in want.values()}


def test_equal_vectors_stay_together(spark):
    rows = [(i, 0, [1.0, 2.0]) for i in range(20)] + [(20 + i, 0, [9.0, float(i % 2)]) for i in range(5)] + [(30, 1, [0.0, 0.0])]
    df = spark.createDataFrame(rows, "item_index BIGINT, cluster_id INT, vector ARRAY<DOUBLE>")
    found, centres = SP.split_large_clusters(df, [(0, [5.0, 5.0]), (1, [0.0, 0.0]), (2, [7.0, 7.0])], 3)
    sizes = {(r["shard"], r["shard_size"]) for r in found.collect()}
    assert sorted(n for _, n in sizes) == [1, 2, 3, 20]
    assert {s for s, _ in sizes} <= set(centres) and "2" in centres


def test_one_index_per_model_and_length(spark, source, tmp_path):
    from vecshard.sources import tables

    indexes, bad = {}, 0
    for r in tables.model_vectors(spark, source).collect():
        v = r["vector"]
        if not v or any(e is None or not np.isfinite(e) for e in v):
            bad += 1
            continue
        indexes.setdefault((r["model"], len(v)), []).append((r["item_id"].encode(), r["item_id"], v))
    found = {r["item_id"]: r for r in shard_jobs.build_model_indexes(spark, source, out=str(tmp_path / "m")).collect()}
    assert len(found) == sum(map(len, indexes.values()))
    for (model, dim), rows in indexes.items():
        rows.sort()
        x = np.array([v for *_, v in rows], float)
        best = _labels(x, _lloyd(x, x[:10]))
        for i, (_, item, v) in enumerate(rows):
            r = found[item]
            assert (r["model"], r["dim"], r["item_index"], r["cluster_id"]) == (model, dim, i, best[i])
            assert r["cluster_size"] == (best == best[i]).sum() and r["vector"] == [float(e) for e in v]
    assert spark.read.parquet(str(tmp_path / "m" / "quarantine")).count() == bad
    assert spark.read.parquet(str(tmp_path / "m" / "dictionary")).count() == len(found)
