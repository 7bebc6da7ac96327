"""Run reference SQL in DuckDB over the test tables and compare its rows with a Spark result."""

from __future__ import annotations

import os

import duckdb

TABLES = ["vector_lines", "prev_dictionary", "build_signals", "keyed_values", "workers", "start_centroids", "embeddings",
          "search_queries", "model_vectors"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``source_dir`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = f"{source_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    import datetime as dt
    import math

    import numpy as np
    import pandas as pd

    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (np.floating, float)):
        v = float(v)
        if math.isnan(v):
            return None
        r = round(v, 6)
        # integral floats compare (and sort) like the integers a nullable int column holds
        return int(r) if r.is_integer() else r
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def rows(df, cols=None) -> list[tuple]:
    """Rows of a pandas frame as sorted tuples, with floats rounded and times in UTC."""
    cols = list(df.columns) if cols is None else cols
    return sorted((tuple(_norm(x) for x in rec) for rec in df[cols].itertuples(index=False, name=None)), key=repr)


def assert_same(got, want) -> None:
    """``got`` (Spark) holds exactly the rows of ``want`` (pandas), columns in any order."""
    got_pd = got.toPandas()
    assert sorted(got_pd.columns) == sorted(want.columns)
    cols = list(want.columns)
    a, b = rows(got_pd, cols), rows(want, cols)
    assert len(a) == len(b)
    assert a == b
