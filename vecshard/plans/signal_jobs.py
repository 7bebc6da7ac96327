"""Batch jobs over the signal table: accepted requests, completions and channel health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vecshard.operators import signals as OS
from vecshard.sources import tables

# Rows whose channel and message match exactly.
MATCH_SIGNALS_SQL = "SELECT signal_id, ts FROM build_signals WHERE channel = 'requests' AND message = 'ready'"

# One row per signal id.
DEDUPE_SIGNALS_SQL = "SELECT DISTINCT signal_id, ts, channel, message FROM build_signals"

# Deliveries, distinct signals and null payloads per verbatim channel.
CHANNEL_COUNTS_SQL = """
SELECT channel, count(*) AS deliveries, count(DISTINCT signal_id) AS signals,
       count(*) FILTER (WHERE message IS NULL) AS null_messages
FROM build_signals GROUP BY channel
"""

# Completion payload fields with JSON type checks (CTE named comp).
COMPLETIONS_CTE = """
WITH d AS (SELECT DISTINCT signal_id, ts, message FROM build_signals WHERE channel = 'completions'),
j AS (SELECT *, CASE WHEN json_valid(message) AND json_type(message) = 'OBJECT' THEN message::JSON END AS js FROM d),
comp AS (
  SELECT signal_id, ts,
    CASE WHEN json_type(js, '$.build') = 'VARCHAR' THEN js ->> '$.build' END AS build,
    CASE WHEN json_type(js, '$.rows') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(js ->> '$.rows' AS BIGINT) END AS rows,
    CASE WHEN json_type(js, '$.clusters') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(js ->> '$.clusters' AS INT) END
      AS clusters
  FROM j),
req AS (SELECT DISTINCT signal_id, ts FROM build_signals WHERE channel = 'requests' AND message = 'ready'),
done AS (SELECT build, min(ts) AS completed_at FROM comp WHERE build IS NOT NULL GROUP BY build)
"""

# Parsed completion messages.
PARSE_COMPLETIONS_SQL = COMPLETIONS_CTE + "SELECT signal_id, ts, build, rows, clusters FROM comp"

# Accepted requests no completion names.
PENDING_REQUESTS_SQL = COMPLETIONS_CTE + "SELECT signal_id, ts FROM req WHERE signal_id NOT IN (SELECT build FROM done)"

# Time from each completed request to its first completion.
BUILD_TURNAROUND_SQL = COMPLETIONS_CTE + """
SELECT r.signal_id, r.ts, d.completed_at, (epoch_us(d.completed_at) - epoch_us(r.ts)) / 1000000.0 AS seconds
FROM req r JOIN done d ON d.build = r.signal_id
"""


def match_signals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signals whose channel is exactly ``requests`` and message exactly ``ready``; copies kept."""
    return OS.match_signals(tables.build_signals(spark, source_dir))


def dedupe_signals(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per signal id."""
    return OS.dedupe_signals(tables.build_signals(spark, source_dir)).select("signal_id", "ts", "channel", "message")


def parse_completions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completion messages read into build id, row count and cluster count."""
    return OS.parse_completions(tables.build_signals(spark, source_dir))


def pending_build_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted requests that no completion names yet."""
    return OS.pending_build_requests(tables.build_signals(spark, source_dir))


def build_turnaround(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seconds from each completed request to its first completion."""
    return OS.build_turnaround(tables.build_signals(spark, source_dir))


def signal_channel_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries, distinct signals and null payloads per channel."""
    return OS.signal_channel_counts(tables.build_signals(spark, source_dir))
