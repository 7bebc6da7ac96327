"""Streams of landing export lines. All ids and vectors are made up."""

from __future__ import annotations

import datetime as dt

from vecshard.sources.tables import VECTOR_LINES_SCHEMA
from vecshard.streaming import vectors as SV

CENTRES = [(0, [0.0] * 32), (1, [10.0] * 32)]


def _land(spark, folder: str, day: int, lines: list[tuple[int, str, float | None]]) -> None:
    at = dt.datetime(2026, 11, day, tzinfo=dt.timezone.utc)
    rows = [(f"e{day}", at, at, n, item if v is None else item + "\t" + ",".join([str(v)] * 32)) for n, item, v in lines]
    spark.createDataFrame(rows, VECTOR_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_lines_are_logged_where_they_are_read(spark, tmp_path):
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    _land(spark, landing, 5, [(1, "a", 1.0), (2, "a", 2.0), (2, "a", 2.0), (3, "broken", None), (3, "broken", None), (4, "b", 9.0)])
    vectors = lambda: {r["item_id"]: (r["vector"][0], r["file_name"], r["line_no"]) for r in SV.stream_upsert_vectors(spark, landing, out).collect()}
    labels = lambda: {r["item_id"]: r["cluster_id"] for r in SV.stream_assign_new_vectors(spark, landing, out, CENTRES).collect()}
    assert vectors() == {"a": (2.0, "e5", 2), "b": (9.0, "e5", 4)} and labels() == {"a": 0, "b": 1}
    assert spark.read.parquet(f"{out}/upserts").count() == 6  # no line was moved to be compared with others
    _land(spark, landing, 3, [(1, "a", 7.0), (2, "late", 8.0)])  # an older export that lands late
    _land(spark, landing, 6, [(1, "b", 0.0)])
    assert vectors() == {"a": (2.0, "e5", 2), "b": (0.0, "e6", 1), "late": (8.0, "e3", 2)}
    assert labels() == {"a": 0, "b": 0, "late": 1}
    assert [(r["line_no"], r["line"], r["reason"]) for r in spark.read.parquet(f"{out}/quarantine").collect()] == [(3, "broken", "no_vector")]
