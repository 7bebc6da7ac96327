"""Vector codes against a direct evaluation over all vectors. All vectors are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from vecshard.llm import vector_codes

SCHEMA = "code INT, embedding ARRAY<FLOAT>, vec_id BIGINT, label INT, size STRING, vector INT"


def slow_codes(rows: list[tuple], entries: int = 256) -> dict[int, tuple]:
    """``code, error, label_error, digest`` per id, with every part compared with every entry."""
    rows = sorted((i, v, label) for i, v, label in rows if v and None not in v and np.isfinite(v).all())
    points = np.floor(np.array([v for _, v, _ in rows], np.float32).astype(float) * 1024).astype(np.int64)
    codes, error, books = [], 0, []
    for part in np.split(points, 4, axis=1):
        book = part[:entries].copy()
        for turn in range(5):
            gaps = ((part[:, None] - book[None]) ** 2).sum(2)
            own = gaps.argmin(1)
            if turn < 4:
                for e in set(own.tolist()):
                    book[e] = part[own == e].sum(0) // (own == e).sum()
        codes.append(own)
        error = error + gaps.min(1)
        books.append(book)
    digest = hashlib.sha256(",".join(map(str, np.concatenate([b.ravel() for b in books]).tolist())).encode()).hexdigest()
    totals = defaultdict(int)
    for (_, _, label), e in zip(rows, error.tolist()):
        totals[label] += e
    return {i: ("".join(f"{c[k]:02x}" for c in codes), int(error[k]), totals[label], digest) for k, (i, _, label) in enumerate(rows)}


def found_codes(table) -> dict[int, tuple]:
    rows = vector_codes.compress_vectors(table).select("vec_id", "code", "error", "label_error", "codebooks_sha256").collect()
    assert len(rows) == len({r[0] for r in rows})
    return {r[0]: tuple(r[1:]) for r in rows}


@pytest.mark.parametrize("n,leaf", [(3000, 256), (1500, 8), (40, 256)])
def test_codes_equal_direct_evaluation(spark, monkeypatch, n, leaf):
    monkeypatch.setattr(vector_codes, "LEAF_POINTS", leaf)
    rng = np.random.default_rng(n)
    groups = rng.normal(0, 0.3, (12, 8))
    vectors = (groups[rng.integers(0, 12, n)] + rng.normal(0, 0.02, (n, 8))).astype(np.float32).tolist()
    vectors[n // 3: n // 2] = [vectors[0]] * (n // 2 - n // 3)
    vectors[5:9] = [None, [None] * 8, [float("nan")] * 8, [0.1] * 7 + [float("-inf")]]
    rows = [(3 * i - 50, v, None if i % 7 == 0 else i % 3) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([(7, v, i, label, "x", None) for i, v, label in rows], SCHEMA).repartition(3)
    assert found_codes(table) == slow_codes(rows)


def test_owned_balls_and_equal_entries():
    """Far groups are given to their entries as whole balls; of equal entries the first one counts."""
    rng = np.random.default_rng(1)
    points = (rng.integers(0, 6, (2000, 1)) * 10_000 + rng.integers(0, 9, (2000, 3))).astype(np.int64)
    balls = vector_codes.Balls(points)
    assert sorted(balls.order.tolist()) == list(range(2000)) and (points[balls.order] == balls.points).all()
    book = np.array([[10_000 * k] * 3 for k in (0, 1, 1, 2, 3, 4, 5)])
    own, whole = np.full(2000, -1), 0
    for ball, first, last, entries in vector_codes.nearest_entries(balls.first, balls.last, balls.after, balls.centres, balls.radii, balls.points, book):
        own[first:last] = entries
        whole += last - first if ball is not None else 0
    assert (own == vector_codes.squared_distances(balls.points, book).argmin(1)).all()
    assert whole > 1000


def test_odd_tables(spark):
    table = spark.createDataFrame([(1, [0.5] * 8, 1, None, "x", 2), (1, [0.5] * 4, 2, None, "x", 2), (1, [], 0, None, "x", 2)], SCHEMA)
    assert list(found_codes(table)) == [1]
    assert found_codes(table.where(F.lit(False))) == {}
    with pytest.raises(Exception, match="can't be coded"):
        found_codes(spark.createDataFrame([(1, [1e9] * 8, 1, None, "x", 2)], SCHEMA))
