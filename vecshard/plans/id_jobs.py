"""Jobs over the id dictionary: numbering, saving, extending, encoding and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecshard.operators import ids as OI
from vecshard.plans.common import current, indexed_current, start_model, valid_lines, written
from vecshard.operators import centroids as OC
from vecshard.session import fresh_dir
from vecshard.sources import tables
from vecshard.sources import text as TX
from vecshard.plans.cluster_jobs import START_ASSIGNMENT_CTE
from vecshard.plans.ingest_jobs import CHECKED_LINES_SQL, CURRENT_VECTORS_CTE

# Dense rank of every distinct valid item id in binary string order.
ID_DICTIONARY_SQL = CHECKED_LINES_SQL + """
SELECT item_id, (row_number() OVER (ORDER BY encode(item_id)) - 1)::BIGINT AS item_index
FROM (SELECT DISTINCT item_id FROM checked WHERE reason IS NULL)
"""

# Dictionary records '(id,index)'.
ID_DICTIONARY_RECORDS_SQL = CHECKED_LINES_SQL + """
SELECT '(' || item_id || ',' || (row_number() OVER (ORDER BY encode(item_id)) - 1)::BIGINT::VARCHAR || ')' AS record
FROM (SELECT DISTINCT item_id FROM checked WHERE reason IS NULL)
"""

# Earlier dictionary plus new ids numbered after its maximum.
EXTENDED_DICTIONARY_SQL = CHECKED_LINES_SQL + """,
fresh AS (SELECT DISTINCT item_id FROM checked WHERE reason IS NULL
          AND item_id NOT IN (SELECT item_id FROM prev_dictionary))
SELECT item_id, item_index, false AS is_new FROM prev_dictionary
UNION ALL
SELECT item_id, (SELECT max(item_index) FROM prev_dictionary) + row_number() OVER (ORDER BY encode(item_id)),
       true FROM fresh
"""

# Current vectors keyed by the earlier dictionary's index.
ENCODED_IDS_SQL = CURRENT_VECTORS_CTE + """
SELECT p.item_index, c.item_id, c.vector FROM cur c JOIN prev_dictionary p USING (item_id)
"""

# Current items the earlier dictionary does not know.
MISSING_IDS_SQL = CURRENT_VECTORS_CTE + """
SELECT item_id, exported_at FROM cur WHERE item_id NOT IN (SELECT item_id FROM prev_dictionary)
"""

# Start assignment keyed by the build's own dictionary index, decoded to ids.
DECODED_INDEX_SQL = START_ASSIGNMENT_CTE + """
SELECT item_index, item_id, cluster_id FROM assigned
"""

# Dictionary entries whose id has no valid line.
RETIRED_IDS_SQL = CHECKED_LINES_SQL + """
SELECT item_id, item_index FROM prev_dictionary
WHERE item_id NOT IN (SELECT item_id FROM checked WHERE reason IS NULL)
"""

# Bijection and density checks of the earlier dictionary.
DICTIONARY_CHECK_SQL = """
SELECT count(*) AS entries, count(DISTINCT item_id) AS distinct_ids, count(DISTINCT item_index) AS distinct_indexes,
       min(item_index) AS min_index, max(item_index) AS max_index,
       coalesce(min(item_index) = 0 AND max(item_index) = count(*) - 1
                AND count(DISTINCT item_index) = count(*), false) AS dense
FROM prev_dictionary
"""


def build_id_dictionary(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Number every distinct valid item id ``0..n-1`` in string order; write and return the dictionary."""
    dictionary = OI.build_id_dictionary(valid_lines(spark, source_dir).select("item_id"))
    return written(dictionary, out, "dictionary")


def write_id_dictionary(spark: SparkSession, source_dir: str, out: str | None = None,
                        mode: str = "errorifexists") -> DataFrame:
    """Save the dictionary as one text file of ``(id,index)`` records and read the records back."""
    dictionary = OI.build_id_dictionary(valid_lines(spark, source_dir).select("item_id"))
    target = out or fresh_dir(spark, "dictionary_text")
    TX.write_id_dictionary(dictionary, target, fmt="text", mode=mode, single_file=True)
    return spark.read.text(target).withColumnRenamed("value", "record")


def extend_id_dictionary(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Write a new dictionary version: earlier indexes kept, new ids numbered after the maximum."""
    prev = tables.prev_dictionary(spark, source_dir)
    extended = OI.extend_id_dictionary(prev, valid_lines(spark, source_dir).select("item_id"))
    return written(extended, out, "dictionary_extended")


def encode_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current vectors keyed by the earlier dictionary's index (items in both only)."""
    return OI.encode_ids(current(spark, source_dir), tables.prev_dictionary(spark, source_dir))


def ids_missing_from_dictionary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current items the earlier dictionary does not know."""
    return OI.ids_missing_from_dictionary(current(spark, source_dir), tables.prev_dictionary(spark, source_dir))


def retired_dictionary_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earlier dictionary entries whose id has no valid line any more."""
    return OI.retired_dictionary_ids(
        tables.prev_dictionary(spark, source_dir), valid_lines(spark, source_dir).select("item_id")
    )


def check_id_dictionary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row of bijection and density checks of the stored dictionary."""
    return OI.check_id_dictionary(tables.prev_dictionary(spark, source_dir))


def decode_item_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard rows keyed by index, decoded back to verbatim ids with the same build's dictionary."""
    items = current(spark, source_dir)
    dictionary = OI.build_id_dictionary(items.select("item_id"))
    encoded = OI.encode_ids(items, dictionary)
    shard_rows = OC.assign(encoded, start_model(spark, source_dir)).select("item_index", "cluster_id")
    return OI.decode_item_index(shard_rows, dictionary).select("item_index", "item_id", "cluster_id")


def numbered_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current vectors with their dense ``item_index``."""
    return indexed_current(spark, source_dir)
