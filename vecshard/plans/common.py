"""Inputs shared by many jobs: valid lines, current vectors, numbered items, start model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vecshard.operators import centroids as OC
from vecshard.operators import ids as OI
from vecshard.operators import lines as OL
from vecshard.session import checkpoint_dir
from vecshard.sources import tables
from vecshard.sources.tables import written

__all__ = ["current", "current_reused", "indexed_current", "start_assignment", "start_model", "valid_lines", "written"]


def valid_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return OL.parse_vectors(tables.vector_lines(spark, source_dir))


def current(spark: SparkSession, source_dir: str) -> DataFrame:
    """``item_id, vector, exported_at, file_name, line_no``: one current vector per item."""
    return OL.current_vectors(valid_lines(spark, source_dir))


def current_reused(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current vectors, checkpointed to the shared folder for jobs that read them more than once.

    Training rounds and the later assignment then read the checkpoint instead of
    parsing the export again, and a lost executor costs a re-read, not a re-parse.
    """
    checkpoint_dir(spark)
    return current(spark, source_dir).checkpoint(eager=True)


def indexed_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current vectors with ``item_index``, the rank of ``item_id`` in string order."""
    return OI.dense_rank_ids(current(spark, source_dir), unique=True)


def start_model(spark: SparkSession, source_dir: str) -> OC.Centroids:
    return OC.collect_centroids(tables.start_centroids(spark, source_dir))


def start_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every numbered item labelled with its nearest start centre and the distance."""
    return OC.assign(indexed_current(spark, source_dir), start_model(spark, source_dir))
