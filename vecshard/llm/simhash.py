"""Near-duplicate documents by SimHash fingerprints, found by multi-index hashing.

Each bit of a text's 64-bit fingerprint is the majority of that bit over the hashes of all
its three-word shingles, so texts that share most shingles differ in few bits. Two
fingerprints at most two bits apart either differ in at most one bit of their upper half
or agree in the lower one. So the distinct fingerprints are put into one table per half.
Each then looks up the small Hamming ball around its upper half and its own lower half,
and whole distances decide.

Copies that were changed a little crowd into the same halves. Where a table entry has more
fingerprints than the other half can still take within the distance, those possible
fingerprints are looked up one by one instead. Thus no fingerprint makes more than a fixed
number of rows, however many are alike, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vecshard.llm.components import components
from vecshard.llm.hot_keys import attach
from vecshard.session import checkpoint_dir

SHINGLE_WORDS = 3
SEED = 42
MOST_APART = 2
HALF = 32
BLOCK_WORDS = 1 << 16

#: Changes of at most 0, 1 and 2 bits of one half.
BALLS = [[sum(1 << b for b in bits) for n in range(most + 1) for bits in combinations(range(HALF), n)] for most in range(MOST_APART + 1)]


def fingerprint(text: bytes | None) -> int:
    """SimHash of a UTF-8 text; 0 for a text without words, or null.

    Words are parted by ASCII white space, and A-Z count as a-z. Repeated shingles count
    as often as they occur. A text of fewer than three words is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(SHINGLE_WORDS, len(words))
    ones, total = np.zeros(64, np.int64), len(words) - width + 1
    for first in range(0, total, BLOCK_WORDS):
        part = words[first: min(first + BLOCK_WORDS, total) + width - 1]
        joined = map(b" ".join, zip(*(part[i:] for i in range(width))))
        hashes = np.fromiter(map(xxh64_intdigest, joined, repeat(SEED)), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        found = np.fromiter((fingerprint(t.as_py()) for t in texts), np.uint64, len(batch))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "bits"])


def _half(bits: Column, side: Column | int) -> Column:
    """The upper (0) or lower (1) half of 64 bits, with the number of the half above it."""
    upper, lower = F.shiftrightunsigned(bits, HALF), bits.bitwiseAND(F.lit((1 << HALF) - 1))
    return F.when(F.lit(side) == 0, upper).otherwise(lower.bitwiseOR(F.lit(1 << HALF)))


def _other_half(changes: Column, side: Column) -> Column:
    """``changes`` of a half's 32 bits, moved to where they lie for those who looked up half ``side``."""
    return F.when(side == 0, changes).otherwise(F.shiftleft(changes, HALF))


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """``a, b`` for all pairs of the distinct fingerprints ``bits`` that differ in 1 or 2 bits.

    A pair may come twice.
    """
    table = prints.select("bits", F.explode(F.array(_half(F.col("bits"), 0), _half(F.col("bits"), 1))).alias("half"))
    sizes = table.groupBy("half").agg(F.count("*").alias("size"))

    # Of two upper halves one bit apart, the one without that bit looks the other up.
    unset = F.filter(F.lit([1 << b for b in range(HALF)]), lambda bit: _half(F.col("bits"), 0).bitwiseAND(bit) == 0)
    flipped = F.transform(unset, lambda bit: F.struct((_half(F.col("bits"), 0) + bit).alias("half"), F.lit(1).alias("apart")))
    own = F.array(*[F.struct(_half(F.col("bits"), side).alias("half"), F.lit(0).alias("apart")) for side in (0, 1)])
    probes = prints.select("bits", F.inline(F.concat(own, flipped)))
    found = probes.join(sizes, "half").where("size > 1 OR apart = 1")

    possible = F.when(F.col("apart") == 0, len(BALLS[MOST_APART])).otherwise(len(BALLS[MOST_APART - 1]))
    few = found.where(F.col("size") <= possible).drop("size")
    listed = few.join(table.withColumnRenamed("bits", "other"), "half")

    side = F.shiftrightunsigned("half", HALF)
    changes = F.when(F.col("apart") == 0, F.lit(BALLS[MOST_APART])).otherwise(F.lit(BALLS[MOST_APART - 1]))
    many = found.where(F.col("size") > possible).select("bits", "half", "apart", F.explode(changes).alias("change"))
    moved = F.when(F.col("apart") == 1, _half(F.col("bits"), 0).bitwiseXOR(F.col("half"))).otherwise(F.lit(0))
    other = F.col("bits").bitwiseXOR(F.shiftleft(moved, HALF)).bitwiseXOR(_other_half(F.col("change"), side))
    enumerated = many.select("bits", "apart", other.alias("other"))

    in_order = (F.col("apart") == 1) | (F.col("bits") < F.col("other"))
    near = F.bit_count(F.col("bits").bitwiseXOR(F.col("other"))).between(1, MOST_APART)
    enumerated = enumerated.where(in_order & near).join(prints.select(F.col("bits").alias("other")), "other")
    return listed.where(in_order & near).select("bits", "other").unionByName(enumerated.select("bits", "other")).toDF("a", "b")


def simhash_groups(docs: DataFrame) -> DataFrame:
    """Group documents linked by fingerprints at most two bits apart.

    Returns ``doc_id, fingerprint, component_id``, one row per input row: the fingerprint as
    16 hexadecimal digits, and the least ``doc_id`` that can be reached over links. All texts
    without words, null ones included, have fingerprint zero and are linked like any others.
    Copies share one entry in the tables. An empty table gives an empty result. Only
    ``doc_id``, expected to be unique, and ``text`` are read.
    """
    checkpoint_dir(docs.sparkSession)
    marked = docs.select("doc_id", "text").mapInArrow(_fingerprints, "doc_id BIGINT, bits BIGINT").checkpoint()
    prints = marked.groupBy("bits").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")).checkpoint()
    node = lambda end: prints.select(F.col("bits").alias(end), F.col("node").alias(f"node_{end}"))
    links = near_fingerprints(prints.select("bits")).join(node("a"), "a").join(node("b"), "b")
    groups = components(links.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct())
    named = prints.join(groups.withColumnRenamed("component", "component_id"), "node", "left")
    named = named.select("bits", "copies", F.coalesce("component_id", "node").alias("component_id")).checkpoint()
    return attach(marked, named, "bits", "copies").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def fingerprint_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of ``documents`` with nearly equal SimHash fingerprints."""
    return simhash_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
