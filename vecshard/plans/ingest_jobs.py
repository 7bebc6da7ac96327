"""Jobs over raw export lines: validation, rejects, current vectors and export health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecshard.functions import vectors as V
from vecshard.operators import lines as OL
from vecshard.plans.common import current, valid_lines, written
from vecshard.sources import tables

# Distinct export lines with id, vector field elements and the first failing reason.
CHECKED_LINES_SQL = r"""
WITH d AS (SELECT DISTINCT file_name, line_no, line, exported_at, written_at FROM vector_lines),
f AS (
  SELECT *,
    CASE WHEN strpos(line, chr(9)) > 0 THEN split_part(line, chr(9), 1) END AS item_id,
    CASE WHEN strpos(line, chr(9)) > 0 THEN regexp_replace(split_part(line, chr(9), 2), ',+$', '') END AS field
  FROM d),
e AS (
  SELECT *, list_transform(string_split(field, ','),
      lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS elems
  FROM f),
c AS (
  SELECT *, list_transform(elems, lambda x:
      CASE WHEN regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN CASE WHEN TRY_CAST(x AS DOUBLE) IS NULL OR isinf(TRY_CAST(x AS DOUBLE)) THEN 2 ELSE 0 END
           WHEN regexp_full_match(x, '[+-]?(NaN|Infinity)') THEN 2
           ELSE 1 END) AS codes
  FROM e),
checked AS (
  SELECT file_name, line_no, line, exported_at, written_at, item_id,
    CASE WHEN field IS NULL OR field = '' THEN 'no_vector'
         WHEN list_contains(codes, 1) THEN 'not_a_number'
         WHEN list_contains(codes, 2) THEN 'not_finite'
         WHEN len(elems) <> 32 THEN 'wrong_dimension' END AS reason,
    list_transform(elems, lambda x: TRY_CAST(x AS DOUBLE)) AS vector
  FROM c)
"""

# Valid lines: id and vector per distinct (file_name, line_no).
PARSED_LINES_SQL = CHECKED_LINES_SQL + """
SELECT file_name, line_no, item_id, vector FROM checked WHERE reason IS NULL
"""

# Invalid distinct lines with their first failing reason.
REJECTED_LINES_SQL = CHECKED_LINES_SQL + """
SELECT file_name, line_no, line, reason FROM checked WHERE reason IS NOT NULL
"""

# Distinct lines per file and status.
LINE_STATUS_SQL = CHECKED_LINES_SQL + """
SELECT file_name, coalesce(reason, 'valid') AS status, max(exported_at) AS exported_at, count(*) AS lines
FROM checked GROUP BY 1, 2
"""

# Newest valid line per item, as a reusable CTE named cur.
CURRENT_VECTORS_CTE = CHECKED_LINES_SQL + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY exported_at DESC, file_name DESC, line_no DESC) AS rn
  FROM checked WHERE reason IS NULL),
cur AS (SELECT item_id, vector, exported_at, file_name, line_no, written_at FROM ranked WHERE rn = 1)
"""

# Newest valid line per item.
CURRENT_VECTORS_SQL = CURRENT_VECTORS_CTE + """
SELECT item_id, vector, exported_at, file_name, line_no FROM cur
"""

# Items on two or more distinct valid lines.
DUPLICATE_IDS_SQL = CHECKED_LINES_SQL + """
SELECT item_id, count(*) AS lines, count(DISTINCT vector) AS distinct_vectors,
       min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at
FROM checked WHERE reason IS NULL GROUP BY item_id HAVING count(*) >= 2
"""

# Per export file: landing time, line counts, delay and lateness.
EXPORT_ARRIVAL_SQL = CHECKED_LINES_SQL + """
SELECT file_name, max(exported_at) AS exported_at, max(written_at) AS written_at,
       count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS valid_lines,
       (epoch_us(max(written_at)) - epoch_us(max(exported_at))) / 60000000.0 AS delay_minutes,
       (epoch_us(max(written_at)) - epoch_us(max(exported_at))) / 60000000.0 > 24 * 60 AS late
FROM checked GROUP BY file_name
"""

# Per snapshot: valid lines, items and vector length spread.
VECTOR_NORMS_SQL = CHECKED_LINES_SQL + """,
n AS (SELECT exported_at, item_id, sqrt(list_sum(list_transform(vector, lambda x: x * x))) AS nrm
      FROM checked WHERE reason IS NULL)
SELECT exported_at, count(*) AS valid_lines, count(DISTINCT item_id) AS items,
       avg(nrm) AS mean_norm, min(nrm) AS min_norm, max(nrm) AS max_norm
FROM n GROUP BY exported_at
"""

# Current vectors without keys.
SELECTED_VECTORS_SQL = CURRENT_VECTORS_CTE + """
SELECT vector FROM cur
"""

# Current vectors keyed by id.
CURRENT_ID_VECTORS_SQL = CURRENT_VECTORS_CTE + """
SELECT item_id, vector FROM cur
"""

# Number of items with a current vector.
ITEM_COUNT_SQL = CHECKED_LINES_SQL + """
SELECT count(DISTINCT item_id) AS rows FROM checked WHERE reason IS NULL
"""


def parse_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid export lines as ``file_name, line_no, item_id, vector``; invalid ones are left out."""
    # Parsed before de-duplication: the shuffle carries doubles of valid lines, not text.
    parsed = OL.parse_vectors(tables.vector_lines(spark, source_dir))
    return OL.distinct_lines(parsed.select("file_name", "line_no", "item_id", "vector"))


def parse_vectors_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strict parse: evaluating the result fails at the first invalid line, naming it."""
    lines = tables.vector_lines(spark, source_dir)
    return OL.parse_vectors(lines, on_error="fail").select("file_name", "line_no", "item_id", "vector")


def quarantine_bad_lines(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Write every invalid line with its first reason to a quarantine table and return it."""
    rejects = OL.quarantine_bad_lines(tables.vector_lines(spark, source_dir))
    return written(rejects, out, "quarantine")


def bad_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct lines per export file and status (``valid`` or the reject reason)."""
    return OL.line_status_report(tables.vector_lines(spark, source_dir)).select(
        "file_name", "status", "exported_at", "lines"
    )


def current_vectors(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Write the current-vectors table (newest valid line per item) and return it."""
    return written(current(spark, source_dir), out, "current_vectors")


def duplicate_id_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items on more than one valid line, with their count of distinct vectors."""
    return OL.duplicate_id_report(valid_lines(spark, source_dir)).select(
        "item_id", "lines", "distinct_vectors", "first_exported_at", "last_exported_at"
    )


def export_arrival_report(spark: SparkSession, source_dir: str, late_after_hours: float = 24.0) -> DataFrame:
    """Per export file: export and landing times, line counts, delay and lateness."""
    return OL.export_arrival_report(tables.vector_lines(spark, source_dir), late_after_hours)


def vector_norm_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per export snapshot: valid lines, distinct items and vector length spread."""
    return OL.vector_norm_stats(valid_lines(spark, source_dir))


def approx_distinct_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct items per export snapshot (HyperLogLog++)."""
    return OL.approx_distinct_items(valid_lines(spark, source_dir))


def rebalance(spark: SparkSession, source_dir: str, partitions: int = 200) -> DataFrame:
    """The raw lines spread over exactly ``partitions`` partitions, rows unchanged."""
    lines = tables.vector_lines(spark, source_dir).select("file_name", "exported_at", "written_at", "line_no", "line")
    return OL.rebalance(lines, partitions)


def count_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of items a build will index."""
    return OL.count_rows(current(spark, source_dir))


def select_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training set: current vectors without keys."""
    return OL.select_vectors(current(spark, source_dir))


def format_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current vectors rendered as ``[a,b,...]`` text."""
    return current(spark, source_dir).select("item_id", V.format_vector("vector").alias("vector_text"))


def parse_vector_text(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Round trip of the text export: write ``item_id, vector_text``, read it and parse the vectors."""
    texts = written(format_vectors(spark, source_dir), out, "vector_text")
    return texts.select("item_id", V.parse_vector_text("vector_text").alias("vector"))


def current_vectors_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current vectors without writing them (for callers that write elsewhere)."""
    return current(spark, source_dir)


def lines_with_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """All raw lines with ``item_id``, ``vector`` and ``reason`` columns."""
    return OL.checked_lines(tables.vector_lines(spark, source_dir)).withColumn(
        "valid", F.col("reason").isNull()
    )
