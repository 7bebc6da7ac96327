"""Export lines to validated, current item vectors.

The raw table has one row per export line (``file_name``, ``line_no``, ``line``,
``exported_at``, ``written_at``). Re-sent chunks repeat a line exactly; a line is
identified by ``(file_name, line_no)``, so repeats collapse on that key. Every
aggregation here is a hash or sort aggregate with a map-side partial step, so a
hot item (one id on a large share of the lines) is pre-combined in each task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecshard.functions import lines as L
from vecshard.functions import vectors as V

LINE_KEY = ["file_name", "line_no"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file_name, line_no)``; re-sent copies of a line are equal rows."""
    return lines.dropDuplicates(LINE_KEY)


def checked_lines(lines: DataFrame, dim: int = L.DEFAULT_DIM) -> DataFrame:
    """All lines with ``item_id``, ``vector`` and ``reason`` (null when valid)."""
    return L.with_line_checks(lines, "line", dim)


def parse_vectors(lines: DataFrame, dim: int = L.DEFAULT_DIM, on_error: str = "drop") -> DataFrame:
    """Valid lines as ``file_name, line_no, item_id, vector`` plus any other input columns.

    ``on_error='drop'`` leaves invalid lines out (see ``quarantine_bad_lines`` for
    them); ``on_error='fail'`` stops the job at the first invalid line it meets,
    naming its file, line number and reason.
    """
    line = F.col("line")
    keep = [F.col(c) for c in lines.columns]
    if on_error == "fail":
        failure = F.raise_error(
            F.concat(
                F.lit("invalid export line "),
                F.col("file_name"),
                F.lit(":"),
                F.col("line_no").cast("string"),
                F.lit(" ("),
                L.line_reason(line, dim),
                F.lit(")"),
            )
        )
        # In a filter, the check runs whichever columns are read later.
        lines = lines.where(F.when(L.is_valid_line(line, dim), F.lit(True)).otherwise(failure.cast("boolean")))
        return lines.select(*keep, L.item_id(line).alias("item_id"), L.vector_numbers(line).alias("vector"))
    if on_error != "drop":
        raise ValueError("on_error must be 'drop' or 'fail'")
    # The filter decides validity with one pattern per line; the cast runs again
    # only for the lines that pass.
    return lines.where(L.is_valid_line(line, dim)).select(
        *keep, L.item_id(line).alias("item_id"), L.vector_numbers(line).alias("vector")
    )


def quarantine_bad_lines(lines: DataFrame, dim: int = L.DEFAULT_DIM) -> DataFrame:
    """Invalid distinct lines with the first reason each fails.

    Lines are checked where they are read and only the invalid ones are
    de-duplicated, so the shuffle carries the rejects, not the whole export.
    """
    line = F.col("line")
    rejects = lines.where(~L.is_valid_line(line, dim)).select(
        "file_name", "line_no", "line", L.line_reason(line, dim).alias("reason")
    )
    return distinct_lines(rejects)


def line_status_report(lines: DataFrame, dim: int = L.DEFAULT_DIM) -> DataFrame:
    """Distinct lines counted per file and status (``valid`` or a reject reason)."""
    status = F.coalesce(L.line_reason(F.col("line"), dim), F.lit("valid"))
    # Only the line key, time and status reach the de-duplicating shuffle, not the text.
    per_line = distinct_lines(lines.select("file_name", "line_no", "exported_at", status.alias("status")))
    return (
        per_line.groupBy("file_name", "status")
        .agg(F.max("exported_at").alias("exported_at"), F.count(F.lit(1)).alias("lines"))
    )


def _newest(prefix_cols: list[str]) -> F.Column:
    return F.max(F.struct(*[F.col(c) for c in prefix_cols]))


def current_vectors(valid: DataFrame) -> DataFrame:
    """One row per item: the valid line with the latest ``exported_at``, if ``valid`` has that column.

    Ties go to the greatest ``file_name``, then the greatest ``line_no``. The
    choice is a ``max`` over ``(exported_at, file_name, line_no, vector)`` per
    item, which is order-independent, ignores exact repeats and combines partial
    maxima before the shuffle, so a hot item costs one row per task.
    """
    order = [c for c in ("exported_at", "file_name", "line_no") if c in valid.columns]
    best = valid.groupBy("item_id").agg(_newest([*order, "vector"]).alias("_best"))
    return best.select("item_id", *[F.col(f"_best.{c}").alias(c) for c in ("vector", *order)])


def settled_lines(lines: DataFrame, dim: int = L.DEFAULT_DIM) -> DataFrame:
    """The current vector of every item and every invalid distinct line, from one scan and one shuffle.

    Returns ``item_id, file_name, line_no, vector, line, reason`` (and ``exported_at`` if ``lines`` has it).
    ``reason`` is null for items, ``item_id`` and ``vector`` for invalid lines. Without ``exported_at``,
    the line with the greatest ``file_name``, then the greatest ``line_no``, is an item's current one.
    """
    checked, bad = checked_lines(lines, dim), F.col("reason").isNotNull()
    keys = [F.when(~bad, F.col("item_id")).alias("item_id"), F.when(bad, F.col("file_name")).alias("_file"), F.when(bad, F.col("line_no")).alias("_no")]
    order = [c for c in ("exported_at", "file_name", "line_no") if c in lines.columns]
    newest = F.max(F.struct(*order, "vector", F.when(bad, F.col("line")).alias("line"), "reason"))
    return checked.groupBy(*keys).agg(newest.alias("_best")).select("item_id", "_best.*")


def current_vectors_with_arrival(valid: DataFrame) -> DataFrame:
    """``current_vectors`` plus the ``written_at`` of the winning line."""
    best = valid.groupBy("item_id").agg(
        _newest(["exported_at", "file_name", "line_no", "vector", "written_at"]).alias("_best")
    )
    return best.select(
        "item_id",
        F.col("_best.vector").alias("vector"),
        F.col("_best.exported_at").alias("exported_at"),
        F.col("_best.file_name").alias("file_name"),
        F.col("_best.line_no").alias("line_no"),
        F.col("_best.written_at").alias("written_at"),
    )


def duplicate_id_report(valid: DataFrame) -> DataFrame:
    """Items on two or more distinct valid lines, with their count of distinct vectors."""
    per_line = distinct_lines(valid.select("file_name", "line_no", "exported_at", "item_id", "vector"))
    per_item = per_line.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("vector").alias("distinct_vectors"),
        F.min("exported_at").alias("first_exported_at"),
        F.max("exported_at").alias("last_exported_at"),
    )
    return per_item.where(F.col("lines") >= 2)


def export_arrival_report(lines: DataFrame, late_after_hours: float = 24.0, dim: int = L.DEFAULT_DIM) -> DataFrame:
    """Per export file: export and landing time, line counts and lateness."""
    valid = L.is_valid_line(F.col("line"), dim)
    # Only the line key, times and validity reach the de-duplicating shuffle, not the text.
    per_line = distinct_lines(lines.select("file_name", "line_no", "exported_at", "written_at", valid.alias("valid")))
    per_file = per_line.groupBy("file_name").agg(
        F.max("exported_at").alias("exported_at"),
        F.max("written_at").alias("written_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("valid"), F.lit(1))).alias("valid_lines"),
    )
    delay = (F.unix_micros(F.col("written_at")) - F.unix_micros(F.col("exported_at"))) / F.lit(60_000_000.0)
    return per_file.select(
        "file_name",
        "exported_at",
        "written_at",
        "lines",
        "valid_lines",
        delay.alias("delay_minutes"),
        (delay > F.lit(late_after_hours * 60.0)).alias("late"),
    )


def vector_norm_stats(valid: DataFrame) -> DataFrame:
    """Per export snapshot: valid lines, items and the spread of vector lengths."""
    norms = valid.select("file_name", "line_no", "exported_at", "item_id", V.norm("vector").alias("_norm"))
    per_line = distinct_lines(norms)
    return per_line.groupBy("exported_at").agg(
        F.count(F.lit(1)).alias("valid_lines"),
        F.count_distinct("item_id").alias("items"),
        F.avg("_norm").alias("mean_norm"),
        F.min("_norm").alias("min_norm"),
        F.max("_norm").alias("max_norm"),
    )


def approx_distinct_items(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct items per export snapshot (no exact shuffle of ids)."""
    return valid.groupBy("exported_at").agg(
        F.approx_count_distinct("item_id", rsd).cast("double").alias("items_estimate")
    )


def rebalance(df: DataFrame, partitions: int = 200) -> DataFrame:
    """Round-robin the rows over exactly ``partitions`` partitions, rows unchanged."""
    return df.repartition(partitions)


def count_rows(current: DataFrame) -> DataFrame:
    """Number of items a build will index (one per current vector)."""
    return current.agg(F.count(F.lit(1)).alias("rows"))


def select_vectors(current: DataFrame) -> DataFrame:
    """The training set: vectors without keys."""
    return current.select("vector")
