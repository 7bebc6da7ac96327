"""Find short benchmark items inside long documents by size-partitioned MinHash.

Similarity to a whole document says little about a short item in it. So items are
partitioned by size, and for each partition documents are cut into half-overlapping
windows of about that size: an item that a document holds fills a good part of one
window. Windows and items that agree in the least value of some hash function are
candidates, and the exact share of the item's shingles found in the document decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecshard.llm.text import hash_factors, minima, mix, shingles, slices

CONTAINED = 0.8
HASHES = 64
SMALLEST = 16
TINY = SMALLEST // 2
ITEM_BLOCK = 20_000
_FACTORS = hash_factors(HASHES, 3)
_FILTER_BITS = 22

LEAK_SCHEMA = "doc_id BIGINT, item BIGINT, item_shingles BIGINT, shared BIGINT"


class _Partition:
    """Lookup of items by hash keys; a small bit table answers most misses."""

    def __init__(self, keys: np.ndarray, items: np.ndarray):
        order = np.argsort(keys, kind="stable")
        self.keys, self.items = keys[order], items[order]
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self._slot(keys)] = True

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _FILTER_BITS)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``keys`` and items that go together."""
        at = np.flatnonzero(self.maybe[self._slot(keys)])
        low, high = (np.searchsorted(self.keys, keys[at], side) for side in ("left", "right"))
        n = high - low
        return np.repeat(at, n), self.items[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]


def _keyed(least: np.ndarray) -> np.ndarray:
    """One key for the number of the hash function and its least value."""
    return least.astype(np.uint64) | np.arange(len(least), dtype=np.uint64)[:, None] << np.uint64(32)


class ItemIndex:
    """Shingle sets of a bounded block of items and their hash keys by size."""

    def __init__(self, texts: list[str | None]):
        found = shingles(pa.array(texts, pa.string()))
        self.sets = [np.unique(found.of(i)) for i in range(len(texts))]
        sizes = np.array([len(s) for s in self.sets])
        self.partitions: dict[int, _Partition] = {}
        tiny = np.flatnonzero((sizes > 0) & (sizes <= TINY))
        if len(tiny):
            self.partitions[0] = _Partition(np.concatenate([self.sets[i] for i in tiny]), np.repeat(tiny, sizes[tiny]))
        width = SMALLEST
        while (sizes > width // 2).any():
            own = np.flatnonzero((sizes > width // 2) & (sizes <= width))
            if len(own):
                joined, starts = np.concatenate([self.sets[i] for i in own]), np.cumsum(sizes[own]) - sizes[own]
                self.partitions[width] = _Partition(_keyed(minima(joined, starts, _FACTORS)).ravel(), np.tile(own, HASHES))
            width *= 2

    def candidates(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Distinct ``row, item`` pairs for rows of shingles that begin at ``starts``."""
        found, sizes = [], np.diff(starts)
        if 0 in self.partitions:
            at, items = self.partitions[0].find(hashes)
            found.append(np.stack([np.searchsorted(starts, at, "right") - 1, items]))
        rows, width = np.flatnonzero(sizes), SMALLEST
        least = None
        while len(rows) and width <= max(self.partitions, default=0):
            counts = -(-sizes[rows] // width)
            if least is None:
                cuts = np.repeat(starts[rows] - (np.cumsum(counts) - counts) * width, counts) + np.arange(counts.sum()) * width
                least = minima(hashes, cuts, _FACTORS)
            else:
                before = -(-sizes[rows] * 2 // width)
                cuts = np.repeat(np.cumsum(before) - before - (np.cumsum(counts) - counts) * 2, counts) + np.arange(counts.sum()) * 2
                least = np.minimum.reduceat(least, cuts, axis=1)
            owner = np.repeat(rows, counts)
            if width in self.partitions:
                windows = least.copy()
                together = np.flatnonzero(owner[1:] == owner[:-1])
                windows[:, together] = np.minimum(least[:, together], least[:, together + 1])
                at, items = self.partitions[width].find(_keyed(windows).ravel())
                found.append(np.stack([owner[at % windows.shape[1]], items]))
            width *= 2
        return np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), np.int64)


def _search(index: ItemIndex, least_share: float):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column("text")):
                part = batch.slice(first, last - first)
                found = shingles(part.column("text"))
                rows = []
                for row, item in index.candidates(found.hashes, found.starts).T:
                    shared = int(np.isin(index.sets[item], found.of(row)).sum())
                    if shared >= least_share * len(index.sets[item]):
                        rows.append((row, item, len(index.sets[item]), shared))
                if rows:
                    row, *rest = np.array(rows, np.int64).T
                    yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(row)), *map(pa.array, rest)],
                                                     ["doc_id", "item", "item_shingles", "shared"])
    return find


def benchmark_matches(docs: DataFrame, items: DataFrame, least_share: float = CONTAINED, block: int = ITEM_BLOCK) -> DataFrame:
    """Items whose five-word shingles are found in a document to a share of ``least_share`` or more.

    Returns ``doc_id, item_id, item_shingles, shared, containment``, one row per
    document and item; documents without a match have no row. All items are searched
    for in all documents, ``block`` items at a time, so memory does not grow with the
    benchmark. Items without words, or null, match nothing. Repeated items count once.
    """
    spark = docs.sparkSession
    items = items.select("item_id", "text").distinct()
    blocks = max(1, -(-items.count() // block))
    parts = []
    for k in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        index = spark.sparkContext.broadcast(ItemIndex([r["text"] for r in own]))
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(own)], f"item BIGINT, item_id {items.schema['item_id'].dataType.simpleString()}")
        search = lambda batches, index=index: _search(index.value, least_share)(batches)
        parts.append(docs.select("doc_id", "text").mapInArrow(search, LEAK_SCHEMA).join(F.broadcast(names), "item"))
    found = reduce(DataFrame.unionAll, parts).withColumn("containment", F.col("shared") / F.col("item_shingles"))
    return found.groupBy("doc_id", "item_id").agg(F.max(F.struct("containment", "item_shingles", "shared")).alias("m")).select(
        "doc_id", "item_id", "m.item_shingles", "m.shared", "m.containment")


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    return docs.join(benchmark_matches(docs, items).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items of ``benchmark`` found in ``documents``."""
    return benchmark_matches(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
