"""Keyed plain tables: Parquet copies and one headerless CSV folder per key value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# CSV options that keep values byte for byte: no trimming on write or read.
EXACT_CSV = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
SPLIT_COLUMN = "key"


def write_parquet_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Save a whole table as Parquet; an existing path fails unless a mode is given."""
    df.write.mode(mode).parquet(path)


def split_by_key_csv(df: DataFrame, key: str, root: str, values: Sequence[str] | None = None,
                     columns: Sequence[str] | None = None, rows_per_file: int = 1_000_000, mode: str = "errorifexists") -> None:
    """Write one headerless CSV folder ``key=<value>`` per listed key value.

    Rows whose key is null or not listed are not written. ``values=None`` lists
    every non-null value. A key with more than about ``rows_per_file`` rows is spread over as many tasks
    and files as it needs. Only the sizes of such keys are sent to the tasks.
    """
    cols = list(columns) if columns is not None else list(df.columns)
    rows = df.where(F.col(key).isNotNull())
    if values is not None:
        rows = rows.where(F.col(key).isin(list(values)))
    out = rows.select(*[F.col(c) for c in cols], F.col(key).alias(SPLIT_COLUMN))
    large = out.groupBy(SPLIT_COLUMN).agg(F.ceil(F.count("*") / rows_per_file).alias("_files")).where("_files > 1")
    # Rows that are read again after a failure have the same place, so they go to the same file.
    salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.coalesce("_files", F.lit(1)))
    parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    placed = out.join(F.broadcast(large), SPLIT_COLUMN, "left").withColumn("_file", salt)
    out = placed.repartition(parts, SPLIT_COLUMN, "_file").select(*cols, SPLIT_COLUMN)
    out.write.mode(mode).partitionBy(SPLIT_COLUMN).options(**EXACT_CSV).csv(root)


def read_split_csv(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Every written CSV row with an explicit schema (folder names are not used)."""
    return spark.read.schema(schema).options(**EXACT_CSV).option("recursiveFileLookup", "true").csv(root)


def read_split_folder(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """One key's CSV folder with an explicit schema."""
    return spark.read.schema(schema).options(**EXACT_CSV).csv(folder)
