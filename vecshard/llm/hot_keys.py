"""Attach per-key values to rows when a few keys may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than one row in this many is hot, so there are fewer hot keys than this.
HOT_ONE_IN = 1000


def attach(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Each row of ``rows`` with the other columns of its key's row in ``groups``.

    ``groups`` has one row for every key, with its number of rows in column ``size``; nulls
    are one key. Rows of hot keys meet a broadcast table of fewer than ``HOT_ONE_IN`` keys
    where they lie. All others are shuffled by key. Both inputs are read more than once, so
    they should be written or checkpointed.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    named = groups.withColumnRenamed(key, "_key")
    hot, rest = (named.where(c) for c in (F.col(size) * HOT_ONE_IN > total, F.col(size) * HOT_ONE_IN <= total))
    same = F.col(key).eqNullSafe(F.col("_key"))
    spread = rows.join(F.broadcast(hot.select("_key")), same, "left_anti").join(rest, same)
    return rows.join(F.broadcast(hot), same).unionByName(spread).drop("_key", size)
