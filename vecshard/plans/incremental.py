"""Incremental jobs: merge newly landed lines into current vectors and fold changed items into shards.

Parquet files cannot be rewritten in place, so a merge writes a new version of the table and then
switches to it. The version before stays intact for readers and rollback. Both jobs are
idempotent: the same new lines change nothing a second time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecshard.functions.times import utc_time
from vecshard.operators import centroids as OC
from vecshard.operators import lines as OL
from vecshard.plans.index_store import IndexStore, labelled_items, move_items, with_new_indexes
from vecshard.sources import fs
from vecshard.sources.tables import written

_ORDER = ["exported_at", "file_name", "line_no"]


def _key(prefix: str) -> F.Column:
    return F.struct(*[F.col(f"{prefix}{c}") for c in _ORDER])


def current_version(spark: SparkSession, root: str) -> DataFrame | None:
    """The current-vectors table kept under ``root``, or None before its first version."""
    switches = [name for name, *_ in fs.list_files(spark, f"{root}/switches") if name.isdigit()]
    return spark.read.parquet(fs.read_text_file(spark, f"{root}/switches/{max(switches)}")) if switches else None


def save_version(table: DataFrame, root: str) -> None:
    """Write ``table`` as the next version under ``root`` and switch to it last."""
    spark, folder = table.sparkSession, f"{root}/versions/{uuid.uuid4().hex}"
    table.write.parquet(folder)
    number = sum(name.isdigit() for name, *_ in fs.list_files(spark, f"{root}/switches"))
    fs.commit_text_file(spark, f"{root}/switches/{number:09d}", folder)


def upsert_current_vectors(root: str, new_lines: DataFrame) -> DataFrame:
    """Merge ``new_lines`` into the current-vectors table kept under ``root``.

    A new line replaces an item's row only when its ``(exported_at, file_name, line_no)`` is greater.
    Invalid new lines are written to a folder of their own under ``<root>/quarantine``. Returns the merged
    table with ``action`` (``inserted``, ``updated`` or ``unchanged``) per item. If no row
    was inserted or updated, the table stays at its version.
    """
    spark = new_lines.sparkSession
    settled = written(OL.settled_lines(new_lines), None, "new-lines")
    settled.where("reason IS NOT NULL").select("file_name", "line_no", "line", "reason").write.parquet(f"{root}/quarantine/{uuid.uuid4().hex}")
    incoming = settled.where("reason IS NULL").select("item_id", *[F.col(c).alias(f"n_{c}") for c in ["vector", *_ORDER]])
    target = current_version(spark, root)
    target = incoming.limit(0).toDF("item_id", "vector", *_ORDER) if target is None else target
    existing = target.select("item_id", *[F.col(c).alias(f"o_{c}") for c in ["vector", *_ORDER]])
    merged = existing.join(incoming, "item_id", "full_outer")
    take_new = F.col("o_exported_at").isNull() | (
        F.col("n_exported_at").isNotNull() & (_key("n_") > _key("o_"))
    )
    action = (
        F.when(F.col("o_exported_at").isNull(), F.lit("inserted"))
        .when(take_new, F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    picked = [F.when(take_new, F.col(f"n_{c}")).otherwise(F.col(f"o_{c}")).alias(c) for c in ["vector", *_ORDER]]
    result = written(merged.select("item_id", *picked, action.alias("action")), None, "merged-vectors")
    if result.where("action <> 'unchanged'").limit(1).count():
        save_version(result.drop("action"), root)
    return result


def incremental_shard_update(store: IndexStore, lines: DataFrame, centroids: OC.Centroids, cutoff: str) -> DataFrame:
    """Fold items whose current line landed at or after ``cutoff`` into the shards of ``store``, without retraining.

    New ids extend the dictionary. Changed items leave the shard that held them and join that of their
    nearest centre; live items that no shard holds join one as well. Only shards that lose or gain a
    row are written, so the same lines change none a second time. Returns the changed items:
    ``item_index, item_id, cluster_id, vector, is_new``.
    """
    first_new = store.state["next_index"]
    current = OL.current_vectors_with_arrival(OL.parse_vectors(lines))
    labelled, new_ids = labelled_items(store, current, centroids)
    held = store.rows().select("item_id", F.struct("file_name", "line_no").alias("_held"))
    changed, place = F.col("written_at") >= utc_time(cutoff), F.struct("file_name", "line_no")
    # Changed items that already lie in their shard are returned, but not moved.
    found = with_new_indexes(labelled, new_ids).join(held, "item_id", "left").where(F.col("_held").isNull() | changed)
    moves = F.col("_held").isNull() | (F.col("_held") != place)
    found = written(found.withColumns({"_changed": changed, "_moves": moves}).drop("_held", "exported_at", "written_at"), None, "changed-items")
    move_items(store, found.where("_moves").drop("_changed", "_moves"))
    store.commit()
    return found.where("_changed").select("item_index", "item_id", "cluster_id", "vector", (F.col("item_index") >= first_new).alias("is_new"))
