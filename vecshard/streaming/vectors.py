"""Vector streams: keep current vectors and cluster assignments up to date as export files land.

Landing lines are validated with the batch rules. Every micro-batch checks its lines where they are
read and logs them, then copies the invalid ones to a quarantine folder, both in a folder of the
batch's own. The current table is the newest logged row per item, by ``(exported_at, file_name,
line_no)``. Because the winner is a maximum, replaying a batch or reading a late file with an
old export changes nothing. The stream itself keeps no state and moves no vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecshard.operators import centroids as OC
from vecshard.operators import lines as OL
from vecshard.sources import fs
from vecshard.sources.tables import VECTOR_LINES_SCHEMA, written
from vecshard.streaming.runner import drain


def line_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(VECTOR_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _run_upserts(spark: SparkSession, landing_dir: str, out_dir: str, log_name: str, shape,
                 max_files_per_trigger: int | None) -> str:
    log_dir = f"{out_dir}/{log_name}"

    def log(batch: DataFrame, batch_id: int) -> None:
        own, line = f"batch_id={batch_id}", F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
        checked = OL.checked_lines(batch).select("item_id", "exported_at", "file_name", "line_no", "vector", line, "reason")
        logged = written(shape(checked), f"{log_dir}/{own}", log_name, mode="overwrite")
        rejects = OL.distinct_lines(logged.where("reason IS NOT NULL").select("file_name", "line_no", "line", "reason"))
        rejects.write.mode("overwrite").parquet(f"{out_dir}/quarantine/{own}")

    lines = line_stream(spark, landing_dir, max_files_per_trigger)
    drain(lines.writeStream.option("checkpointLocation", f"{out_dir}/checkpoints/{log_name}").foreachBatch(log).trigger(availableNow=True).start())
    return log_dir


def _latest(log: DataFrame, value_cols: list[str]) -> DataFrame:
    key = F.struct(*[F.col(c) for c in ["exported_at", "file_name", "line_no"]], *[F.col(c) for c in value_cols])
    best = log.where("reason IS NULL").groupBy("item_id").agg(F.max(key).alias("_b"))
    return best.select("item_id", *[F.col(f"_b.{c}").alias(c) for c in ["exported_at", "file_name", "line_no"]],
                       *[F.col(f"_b.{c}").alias(c) for c in value_cols])


def stream_upsert_vectors(spark: SparkSession, landing_dir: str, out_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the upsert stream over ``landing_dir``; return the current-vectors table."""
    log_dir = _run_upserts(spark, landing_dir, out_dir, "upserts", lambda lines: lines, max_files_per_trigger)
    if not fs.exists(spark, log_dir):
        return spark.createDataFrame(
            [], "item_id STRING, vector ARRAY<DOUBLE>, exported_at TIMESTAMP, file_name STRING, line_no BIGINT"
        )
    current = _latest(spark.read.parquet(log_dir), ["vector"])
    return current.select("item_id", "vector", "exported_at", "file_name", "line_no")


def stream_assign_new_vectors(spark: SparkSession, landing_dir: str, out_dir: str, centroids: OC.Centroids,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep every item's nearest-centroid label current as lines land; return the final labels."""

    def shape(lines: DataFrame) -> DataFrame:
        return OC.assign(lines, centroids).drop("vector", "distance")

    log_dir = _run_upserts(spark, landing_dir, out_dir, "assignments", shape, max_files_per_trigger)
    if not fs.exists(spark, log_dir):
        return spark.createDataFrame([], "item_id STRING, cluster_id INT, exported_at TIMESTAMP")
    return _latest(spark.read.parquet(log_dir), ["cluster_id"]).select("item_id", "cluster_id", "exported_at")
