"""Operators checked against brute-force NumPy/Python versions on small tables built here.

The tables mix ordinary rows with odd ones: repeated lines, repeated items,
ties, empty clusters, a hot cluster, nulls and malformed export lines.
"""

from __future__ import annotations

import datetime as dt
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from vecshard.functions import lines as L
from vecshard.functions import vectors as V
from vecshard.operators import centroids as OC
from vecshard.operators import ids as OI
from vecshard.operators import kmeans as OK
from vecshard.operators import lines as OL
from vecshard.operators import pca as OP
from vecshard.operators import tables as OT

UTC = dt.timezone.utc
LINE_SCHEMA = "file_name STRING, exported_at TIMESTAMP, written_at TIMESTAMP, line_no BIGINT, line STRING"


def _ts(hour: int) -> dt.datetime:
    return dt.datetime(2026, 11, 1, hour, tzinfo=UTC)


def _lines(spark, rows):
    return spark.createDataFrame(
        [(f, _ts(h), _ts(h + 1), n, line) for f, h, n, line in rows], LINE_SCHEMA
    )


def _vectors(spark, items):
    return spark.createDataFrame([(i, [float(x) for x in v]) for i, v in items], "item_id STRING, vector ARRAY<DOUBLE>")


# Export lines with every kind of defect; the ids and numbers are made up for the test.
ODD_LINES = [
    ("f1", 0, 1, "a\t1,2,3", None),
    ("f1", 0, 2, "b\t 1, 2 ,3,,", None),
    ("f1", 0, 3, "c 1,2,3", "no_vector"),
    ("f1", 0, 4, "d\t", "no_vector"),
    ("f1", 0, 5, "e\t1,x,3", "not_a_number"),
    ("f1", 0, 6, "f\t1,NaN,3", "not_finite"),
    ("f1", 0, 7, "g\t1,1e400,3", "not_finite"),
    ("f1", 0, 8, "h\t1,2", "wrong_dimension"),
    ("f1", 0, 9, "i\t1,2,3\tignored", None),
    ("f1", 0, 10, "j\t-.5,+2.,3e-1", None),
    ("f1", 0, 11, "k\t1,,3", "not_a_number"),
    ("f1", 0, 12, "café\t1,2,3", None),
    ("f1", 0, 13, "l\t1,2,3\r", None),
    ("f1", 0, 14, "m\t1d,2,3", "not_a_number"),
    ("f1", 0, 15, "n\t0x1p3,2,3", "not_a_number"),
    ("f1", 0, 16, "o\t-Infinity,2,3", "not_finite"),
    ("f1", 0, 17, "p\t1,2,3,4", "wrong_dimension"),
    ("f1", 0, 18, "q\t1e2 ,2, \x0c3", None),
    ("f1", 0, 19, "r\t1,2,inf", "not_a_number"),
    ("f1", 0, 20, "s\t1,NaN,x", "not_a_number"),
]


def test_line_checks_give_first_reason(spark):
    lines = _lines(spark, [(f, h, n, line) for f, h, n, line, _ in ODD_LINES])
    got = {
        r["line_no"]: r["reason"]
        for r in OL.checked_lines(lines, dim=3).select("line_no", "reason").collect()
    }
    assert got == {n: reason for _, _, n, _, reason in ODD_LINES}


def test_parse_vectors_values(spark):
    lines = _lines(spark, [(f, h, n, line) for f, h, n, line, _ in ODD_LINES])
    got = {r["item_id"]: r["vector"] for r in OL.parse_vectors(lines, dim=3).collect()}
    assert got == {
        "a": [1.0, 2.0, 3.0],
        "b": [1.0, 2.0, 3.0],
        "i": [1.0, 2.0, 3.0],
        "j": [-0.5, 2.0, 0.3],
        "café": [1.0, 2.0, 3.0],
        "l": [1.0, 2.0, 3.0],
        "q": [100.0, 2.0, 3.0],
    }


def test_very_long_lines_are_checked_whole(spark):
    dim = 200_000
    good = ",".join(str(i % 7) for i in range(dim))
    lines = _lines(spark, [
        ("f2", 0, 1, "long\t" + good),
        ("f2", 0, 2, "tail\t" + good[:-1] + "x"),
        ("f2", 0, 3, "short\t" + good + ",1"),
    ])
    got = {r["line_no"]: r["reason"] for r in OL.checked_lines(lines, dim=dim).select("line_no", "reason").collect()}
    assert got == {1: None, 2: "not_a_number", 3: "wrong_dimension"}
    vec = OL.parse_vectors(lines, dim=dim).select("vector").first()["vector"]
    assert vec == [float(i % 7) for i in range(dim)]


def test_strict_parse_names_the_bad_line(spark):
    lines = _lines(spark, [("f9", 0, 1, "a\t1,2,3"), ("f9", 0, 2, "b\t1,2")])
    with pytest.raises(Exception, match="f9:2"):
        OL.parse_vectors(lines, dim=3, on_error="fail").collect()


def test_current_vectors_latest_wins_with_tie_break(spark):
    rows = [
        ("f1", 0, 1, "x\t1,1,1"),
        ("f2", 5, 1, "x\t2,2,2"),
        ("f2", 5, 1, "x\t2,2,2"),  # the same line sent twice
        ("f1", 5, 9, "x\t3,3,3"),  # same time, lower file name: loses
        ("f3", 1, 1, "y\t4,4,4"),
        ("f3", 1, 2, "y\t5,5,5"),  # same time and file, later line: wins
    ]
    valid = OL.parse_vectors(OL.distinct_lines(_lines(spark, rows)), dim=3)
    got = {r["item_id"]: (r["vector"], r["file_name"]) for r in OL.current_vectors(valid).collect()}
    assert got == {"x": ([2.0, 2.0, 2.0], "f2"), "y": ([5.0, 5.0, 5.0], "f3")}


def test_hot_item_keeps_one_current_row(spark):
    rows = [("hot", h % 20, n, f"z\t{n},0,0") for n, h in enumerate(range(3000))]
    rows += [("cold", 0, n, f"c{n}\t0,{n},0") for n in range(50)]
    valid = OL.parse_vectors(_lines(spark, rows).repartition(8), dim=3)
    current = {r["item_id"]: r["vector"] for r in OL.current_vectors(valid).collect()}
    assert len(current) == 51
    # Latest hour is 19; among lines of that hour in file "hot" the greatest line_no wins.
    best = max(n for n, h in enumerate(range(3000)) if h % 20 == 19)
    assert current["z"] == [float(best), 0.0, 0.0]


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_dense_ids_follow_string_order(spark, partitions):
    # Repeated ids, non-ASCII ids and ids that differ only in case.
    raw = ["b", "a", "B", "é", "a", "zz", "z", "", "ä", "b", "10", "9"] + [f"id{n:04d}" for n in range(300)]
    df = spark.createDataFrame([(x,) for x in raw], "item_id STRING").repartition(5)
    got = {r["item_id"]: r["item_index"] for r in OI.dense_rank_ids(df, partitions=partitions).collect()}
    want_order = sorted(set(raw), key=lambda s: s.encode("utf-8"))
    assert got == {x: i for i, x in enumerate(want_order)}


def test_extend_dictionary_keeps_old_indexes(spark):
    prev = spark.createDataFrame([("m", 0), ("c", 1), ("x", 7)], "item_id STRING, item_index BIGINT")
    items = spark.createDataFrame([(x,) for x in ["c", "a", "zz", "a", "m", "b"]], "item_id STRING")
    got = {r["item_id"]: r["item_index"] for r in OI.extend_id_dictionary(prev, items).collect()}
    assert got == {"m": 0, "c": 1, "x": 7, "a": 8, "b": 9, "zz": 10}


def _brute_nearest(x, centres):
    ids = sorted(centres)
    d2 = np.array([[float(((row - np.asarray(centres[c])) ** 2).sum()) for c in ids] for row in x])
    return [ids[int(np.argmin(r))] for r in d2], d2.min(axis=1)


def test_assign_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, 5))
    centres = {c: list(rng.normal(size=5)) for c in range(6)}
    # Two identical centres: every tie must go to the lower id.
    centres[6] = list(centres[2])
    df = _vectors(spark, [(f"i{n}", v) for n, v in enumerate(x)])
    got = {r["item_id"]: (r["cluster_id"], r["distance"]) for r in OC.assign(df, sorted(centres.items())).collect()}
    labels, d2 = _brute_nearest(x, centres)
    for n in range(len(x)):
        cid, dist = got[f"i{n}"]
        assert cid == labels[n]
        assert dist == pytest.approx(np.sqrt(d2[n]), rel=1e-9, abs=1e-12)
    assert 6 not in {c for c, _ in got.values()}


def test_multi_probe_ranks(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 4))
    centres = {c: list(rng.normal(size=4)) for c in range(5)}
    df = _vectors(spark, [(f"i{n}", v) for n, v in enumerate(x)])
    got = {}
    for r in OC.multi_probe(df, sorted(centres.items()), n=3).collect():
        got.setdefault(r["item_id"], []).append((r["rank"], r["cluster_id"]))
    for n, row in enumerate(x):
        d2 = [(float(((row - np.asarray(centres[c])) ** 2).sum()), c) for c in sorted(centres)]
        want = [c for _, c in sorted(d2)[:3]]
        assert [c for _, c in sorted(got[f"i{n}"])] == want


def _brute_lloyd(x, start, max_iter, tol):
    centres = {c: np.asarray(v, dtype=np.float64) for c, v in start}
    rounds = 0
    for rnd in range(1, max_iter + 1):
        rounds = rnd
        ids = sorted(centres)
        mat = np.stack([centres[c] for c in ids])
        d2 = ((x[:, None, :] - mat[None, :, :]) ** 2).sum(axis=2)
        best = d2.argmin(axis=1)
        moved = 0.0
        new = dict(centres)
        for j, c in enumerate(ids):
            members = x[best == j]
            if len(members):
                new[c] = members.mean(axis=0)
                moved = max(moved, float(np.linalg.norm(new[c] - centres[c])))
        centres = new
        if moved <= tol:
            break
    return centres, rounds


def test_lloyd_matches_brute_force_with_hot_and_empty_clusters(spark):
    rng = np.random.default_rng(11)
    hot = rng.normal(loc=0.0, scale=0.3, size=(900, 3))  # most items sit in one cluster
    rest = np.vstack([rng.normal(loc=m, scale=0.3, size=(50, 3)) for m in (5.0, -5.0)])
    x = np.vstack([hot, rest])
    start = [(0, [0.1, 0.0, 0.0]), (1, [5.0, 5.0, 5.0]), (2, [-5.0, -5.0, -5.0]), (3, [100.0, 100.0, 100.0])]
    df = _vectors(spark, [(f"i{n}", v) for n, v in enumerate(x)]).repartition(7)
    result = OK.lloyd(df, start, max_iter=20, tol=1e-6)
    want, rounds = _brute_lloyd(x, start, 20, 1e-6)
    assert result.rounds == rounds
    got = dict(result.centroids)
    for c in want:
        assert got[c] == pytest.approx(list(want[c]), rel=1e-9, abs=1e-9)
    # The far start centre never gets an item and keeps its place.
    assert got[3] == [100.0, 100.0, 100.0]
    assert [r for r, _, _ in result.trace] == list(range(1, rounds + 1))


def test_lloyd_does_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 4))
    start = [(c, list(x[c])) for c in range(4)]
    base = _vectors(spark, [(f"i{n}", v) for n, v in enumerate(x)])
    a = OK.lloyd(base.repartition(1), start, max_iter=5)
    b = OK.lloyd(base.repartition(9), start, max_iter=5)
    for (ca, va), (cb, vb) in zip(a.centroids, b.centroids):
        assert ca == cb
        assert va == pytest.approx(vb, rel=1e-12, abs=1e-12)


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(250, 6)) @ rng.normal(size=(6, 6))
    df = _vectors(spark, [(f"i{n}", v) for n, v in enumerate(x)])
    model = OP.fit(df, 3)
    cov = np.cov(x, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:3]
    want = OP.fix_signs(vecs[:, order])
    assert model.loadings == pytest.approx(want, abs=1e-6)
    assert model.explained_variance[:3] == pytest.approx(vals[order] / vals.sum(), abs=1e-6)
    projected = {r["item_id"]: r["reduced"] for r in OP.project(df, model).collect()}
    for n in (0, 17, 249):
        assert projected[f"i{n}"] == pytest.approx(list(x[n] @ model.loadings), rel=1e-9, abs=1e-9)


def test_vector_text_round_trip(spark):
    vals = [[1.0, -2.5, 3e-7], [0.0], [1e300, -1e-300, 0.1]]
    df = spark.createDataFrame([(v,) for v in vals], "vector ARRAY<DOUBLE>")
    back = [r["back"] for r in df.select(V.parse_vector_text(V.format_vector("vector")).alias("back")).collect()]
    assert back == vals


def test_group_size_counts_hot_key(spark):
    rows = [("hot", n) for n in range(500)] + [("a", 1), ("b", 2), ("b", 3), (None, 4)]
    df = spark.createDataFrame(rows, "name STRING, value INT")
    got = {(r["name"], r["value"]): r["count"] for r in OT.with_group_size(df, "name").collect()}
    assert got[("hot", 7)] == 500
    assert got[("a", 1)] == 1
    assert got[("b", 3)] == 2
    assert len(got) == len(rows) - 1  # the null key has no group


def test_cluster_filter_and_sizes(spark):
    df = spark.createDataFrame([(c % 3, n) for n, c in enumerate(range(31))], "cluster_id INT, n INT")
    sizes = {r["cluster_id"]: r["cluster_size"] for r in OT.cluster_sizes(df).collect()}
    assert sizes == {0: 11, 1: 10, 2: 10}
    assert OT.filter_cluster(df, 2).count() == 10
    assert OT.filter_cluster(df, 5).count() == 0


def test_kmeans_cost_equals_sum_of_squared_distances(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(120, 3))
    centres = {c: list(rng.normal(size=3)) for c in range(4)}
    df = _vectors(spark, [(f"i{n}", v) for n, v in enumerate(x)])
    row = OC.kmeans_cost(df, sorted(centres.items())).collect()[0]
    _, d2 = _brute_nearest(x, centres)
    assert row["rows"] == 120
    assert row["cost"] == pytest.approx(float(d2.sum()), rel=1e-9)


def test_lowest_id_centres_skip_bad_embeddings(spark):
    rows = [(5, [1.0, 2.0]), (1, [float("nan"), 0.0]), (2, None), (3, [1.0]), (4, [0.5, 0.5]), (9, [3.0, 3.0])]
    emb = spark.createDataFrame(rows, "vec_id INT, embedding ARRAY<FLOAT>")
    kept = OK.kept_embeddings(emb, dim=2)
    assert sorted(r["vec_id"] for r in kept.collect()) == [4, 5, 9]
    assert OK.lowest_id_centres(kept, k=2) == [(0, [0.5, 0.5]), (1, [1.0, 2.0])]


def test_nearest_centroid_expression_ignores_row_order(spark):
    df = _vectors(spark, [("p", [0.0, 0.0]), ("q", [10.0, 10.0])]).orderBy(F.desc("item_id"))
    got = {r["item_id"]: r["cluster_id"] for r in OC.assign(df, [(0, [9.0, 9.0]), (1, [1.0, 1.0])]).collect()}
    assert got == {"p": 1, "q": 0}


def test_null_vectors_get_no_cluster(spark):
    df = spark.createDataFrame([("p", [0.0, 0.0]), ("n", None), ("q", [4.0, 4.0])], "item_id STRING, vector ARRAY<DOUBLE>")
    got = {r["item_id"]: r["cluster_id"] for r in OC.assign(df, [(0, [0.0, 0.0]), (1, [5.0, 5.0])]).collect()}
    assert got == {"p": 0, "n": None, "q": 1}


def test_projection_multiplies_by_the_loadings(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(40, 6))
    df = _vectors(spark, [(f"i{n}", v) for n, v in enumerate(x)])
    model = OP.PCAResult(rng.normal(size=(6, 2)), np.array([0.6, 0.4]))
    got = {r["item_id"]: r["reduced"] for r in OP.project(df, model).collect()}
    for n, row in enumerate(x @ model.loadings):
        assert got[f"i{n}"] == pytest.approx(row, rel=1e-12, abs=1e-12)


def test_lloyd_matches_a_plain_numpy_run(spark):
    rng = np.random.default_rng(17)
    x = np.vstack([rng.normal(size=(400, 3)), np.full((200, 3), 4.0)])  # one tight, hot group
    start = [(0, [0.0, 0.0, 0.0]), (1, [4.0, 4.0, 4.0]), (2, [50.0, 50.0, 50.0])]
    df = _vectors(spark, [(f"i{n}", v) for n, v in enumerate(x)]).repartition(5)
    found = OK.lloyd(df, start, max_iter=6)
    centres = np.array([c for _, c in start])
    for _ in range(found.rounds):
        labels = ((x[:, None] - centres[None]) ** 2).sum(2).argmin(1)
        centres = np.array([x[labels == k].mean(0) if (labels == k).any() else centres[k] for k in range(3)])
    for k, centre in found.centroids:
        assert centre == pytest.approx(centres[k], rel=1e-9, abs=1e-9)


def test_strict_parse_stops_whatever_is_read(spark):
    lines = spark.createDataFrame([("f", 1, "a\t1,2"), ("f", 2, "no vector")], "file_name STRING, line_no LONG, line STRING")
    with pytest.raises(Exception, match="invalid export line f:2"):
        OL.parse_vectors(lines, dim=2, on_error="fail").count()


def test_shard_rows_are_labelled_once(spark):
    df = _vectors(spark, [("p", [0.0, 0.0]), ("q", [1.0, 0.0]), ("r", [9.0, 9.0])])
    sized = OT.with_cluster_size(OC.assign(df, [(0, [0.0, 0.0]), (1, [9.0, 9.0])]))
    assert "ArrowEvalPython" not in sized._jdf.queryExecution().executedPlan().toString()
    assert {r["item_id"]: r["cluster_size"] for r in sized.collect()} == {"p": 2, "q": 2, "r": 1}


def test_group_size_with_one_hot_key(spark):
    df = spark.range(1000).selectExpr("if(id < 900, 'hot', if(id < 990, cast(id AS STRING), NULL)) AS name", "id AS num")
    got = OT.with_group_size(df, "name")
    assert got.count() == 990
    assert {(r["name"] == "hot", r["count"]) for r in got.select("name", "count").distinct().collect()} == {(True, 900), (False, 1)}


def test_distances_to_centres_need_little_memory_beside_the_points():
    points, centres = np.random.default_rng(2).random((4000, 768)), np.random.default_rng(3).random((3, 768))
    tracemalloc.start()
    found = OC.squared_distances(points, centres)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < points.nbytes / 4
    assert (found == np.stack([((points - c) ** 2).sum(axis=1) for c in centres], axis=1)).all()


def test_numbers_are_cast_at_once_and_still_checked(spark):
    made_up = ["1", "1e99", "9" * 200 + "e99", "9" * 201, "9" * 400, "1e309", "-1E400", "1e-999", " +1. ", ".5", "1d", ""]
    df = spark.createDataFrame([(f"a\t{x},2",) for x in made_up], "line STRING")
    checked = df.select(L.is_valid_line(F.col("line"), 2).alias("valid"), L.line_reason(F.col("line"), 2).alias("reason"), L.vector_numbers(F.col("line")).alias("v"))
    assert [r["reason"] for r in checked.collect()] == [None] * 4 + ["not_finite"] * 3 + [None] * 3 + ["not_a_number"] * 2
    assert all(r["valid"] == (r["reason"] is None) for r in checked.collect())
    assert "lambda" not in df.select(L.vector_numbers(F.col("line")))._jdf.queryExecution().optimizedPlan().toString()
