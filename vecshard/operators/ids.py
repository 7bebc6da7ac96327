"""Dense integer ids for string item ids.

An item's index is the 0-based rank of its id in binary UTF-8 order (Spark's
string order), so the dictionary does not depend on input order or partitioning.

A global ``row_number()`` would send every id to one task. Instead the distinct ids
are range-partitioned and sorted within partitions; each row gets its position
inside its partition; the per-partition counts (one number per partition) give
cumulative offsets; index = offset of the partition + position. The numbered
table is checkpointed before counting because range bounds come from a sample
and must not change between the count and the final pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecshard.session import checkpoint_dir

_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def _partitions_for(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def dense_rank_ids(ids: DataFrame, id_col: str = "item_id", index_col: str = "item_index",
                   start: int = 0, partitions: int | None = None, unique: bool = False) -> DataFrame:
    """Number the distinct values of ``id_col`` ``start, start+1, ...`` in string order.

    With ``unique=True`` the ids of ``ids`` are already distinct and every column
    is carried through, which saves a join back to the numbered ids.
    """
    spark = ids.sparkSession
    checkpoint_dir(spark)
    n = _partitions_for(ids, partitions)
    rows = ids if unique else ids.select(id_col).distinct()
    carried = [c for c in rows.columns if c != id_col]
    numbered = (
        rows.repartitionByRange(n, F.col(id_col))
        .sortWithinPartitions(id_col)
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = (
        numbered.groupBy(F.shiftright(F.col("_rid"), _POSITION_BITS).alias("_part"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .collect()
    )
    by_part = sorted((int(r["_part"]), int(r["_n"])) for r in counts)
    offsets = {}
    running = start
    for part, size in by_part:
        offsets[part] = running
        running += size
    if not offsets:
        return numbered.select(F.col(id_col), F.lit(None).cast("bigint").alias(index_col), *carried).limit(0)
    by_position = F.lit([offsets.get(p, start) for p in range(max(offsets) + 1)]).cast("array<bigint>")
    index = F.get(by_position, F.shiftright(F.col("_rid"), _POSITION_BITS).cast("int")) + F.col("_rid").bitwiseAND(F.lit(_POSITION_MASK))
    return numbered.select(F.col(id_col), index.cast("bigint").alias(index_col), *carried)


def build_id_dictionary(items: DataFrame, id_col: str = "item_id") -> DataFrame:
    """``item_id, item_index`` for every distinct id, indexes ``0..n-1`` in string order."""
    return dense_rank_ids(items, id_col, "item_index")


def extend_id_dictionary(prev: DataFrame, items: DataFrame) -> DataFrame:
    """Keep every earlier index and number new ids after the earlier maximum.

    New ids are those of ``items`` with no exactly equal id in ``prev``; they get
    ``max(prev.item_index) + 1, + 2, ...`` in string order. ``is_new`` marks them.
    """
    top = prev.agg(F.max("item_index").alias("m")).first()["m"]
    base = -1 if top is None else int(top)
    fresh = items.select("item_id").distinct().join(prev.select("item_id"), "item_id", "left_anti")
    numbered = dense_rank_ids(fresh, "item_id", "item_index", start=base + 1)
    return prev.select("item_id", "item_index", F.lit(False).alias("is_new")).unionByName(
        numbered.withColumn("is_new", F.lit(True))
    )


def encode_ids(vectors: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Inner join on the exact id: ``item_index, item_id, vector``."""
    return vectors.join(dictionary, "item_id", "inner").select("item_index", "item_id", "vector")


def ids_missing_from_dictionary(current: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Current items whose id the dictionary does not know."""
    return current.join(dictionary.select("item_id"), "item_id", "left_anti").select("item_id", "exported_at")


def retired_dictionary_ids(dictionary: DataFrame, live_ids: DataFrame) -> DataFrame:
    """Dictionary entries whose id has no valid line any more."""
    return dictionary.join(live_ids.select("item_id").distinct(), "item_id", "left_anti").select(
        "item_id", "item_index"
    )


def check_id_dictionary(dictionary: DataFrame) -> DataFrame:
    """One row of bijection and density checks for a stored dictionary."""
    stats = dictionary.agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("item_id").alias("distinct_ids"),
        F.count_distinct("item_index").alias("distinct_indexes"),
        F.min("item_index").alias("min_index"),
        F.max("item_index").alias("max_index"),
    )
    dense = (
        (F.col("min_index") == 0)
        & (F.col("max_index") == F.col("entries") - 1)
        & (F.col("distinct_indexes") == F.col("entries"))
    )
    return stats.withColumn("dense", F.coalesce(dense, F.lit(False)))


def decode_item_index(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Attach the verbatim ``item_id`` to rows keyed by ``item_index``."""
    return rows.join(dictionary.select("item_index", "item_id"), "item_index", "inner")
