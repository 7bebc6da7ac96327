"""Named Parquet tables of a source folder.

A source folder holds one Parquet file or folder per table, ``<name>.parquet``.
Only the columns a job selects are read, and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vecshard.session import fresh_dir

VECTOR_LINES_SCHEMA = (
    "file_name STRING, exported_at TIMESTAMP, written_at TIMESTAMP, line_no BIGINT, line STRING"
)
SIGNALS_SCHEMA = "signal_id STRING, ts TIMESTAMP, channel STRING, message STRING"
PREV_DICTIONARY_SCHEMA = "item_id STRING, item_index BIGINT"
CENTROIDS_SCHEMA = "cluster_id INT, centroid ARRAY<DOUBLE>"
WORKERS_SCHEMA = "slot INT, worker STRING"
KEYED_VALUES_SCHEMA = "name STRING, num INT"


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def vector_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "vector_lines")


def build_signals(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "build_signals")


def prev_dictionary(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "prev_dictionary")


def start_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "start_centroids")


def workers(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "workers")


def keyed_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "keyed_values")


def embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "embeddings")


def search_queries(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "search_queries")


def model_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "model_vectors")


def written(df: DataFrame, path: str | None, name: str, fmt: str = "parquet", mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` to ``path`` (a fresh folder when None) and return the table read back."""
    spark = df.sparkSession
    target = path or fresh_dir(spark, name)
    writer = df.write.mode(mode).format(fmt)
    (writer.option("compression", "zstd") if fmt == "parquet" else writer).save(target)
    return spark.read.format(fmt).load(target)
