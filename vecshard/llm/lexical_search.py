"""Ranked lexical search that scans the texts themselves and needs no index of documents.

All terms of a bounded block of items go into one Aho-Corasick automaton, each between
spaces, so that it only matches whole terms. One pass over a text counts every item's terms
in it. The counts are kept in a small table. With the numbers of documents per term from
that table, a second pass over it scores documents and keeps the best ones of each item.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vecshard.plans.common import written

BEST = 20
#: Text of the items that are searched for in one pass; bounds the automaton.
BLOCK_CHARS = 4_000_000
#: Scores held at once while documents are ranked.
MOST_CELLS = 1_000_000
MERGE_GROUPS = 256

# ASCII letters (A-Z as a-z), digits and all bytes of non-ASCII characters are parts of terms.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

COUNTS_SCHEMA = "doc_id BIGINT, n_terms BIGINT, terms ARRAY<INT>, counts ARRAY<BIGINT>"


def spaced_terms(text: bytes | None) -> bytes:
    """A UTF-8 text with only its lower-cased terms and spaces between them left."""
    return (text or b"").translate(_TERM_BYTES)


class ItemTerms:
    """The distinct terms of a block of items, and which items have each of them how often."""

    def __init__(self, texts: list[str]):
        counts = [Counter(spaced_terms(t.encode()).split()) for t in texts]
        self.items = len(texts)
        self.terms = sorted(set().union(*counts))
        place = {term: i for i, term in enumerate(self.terms)}
        entries = sorted((place[term], item, n) for item, found in enumerate(counts) for term, n in found.items())
        term, self.item, self.times = np.array(entries, np.int64).reshape(-1, 3).T
        self.first = np.searchsorted(term, np.arange(len(self.terms) + 1))

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for i, term in enumerate(self.terms):
            found.add_word(f" {term.decode()} ", i)
        found.make_automaton()
        return found


def _count_terms(items: ItemTerms):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = items.automaton()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.large_binary())):
                line = spaced_terms(text.as_py())
                if n_terms := len(line.split()):
                    found = Counter(map(itemgetter(1), automaton.iter(f" {line.decode()} "))) if items.terms else {}
                    rows.append((doc_id, n_terms, list(found), list(found.values())))
            columns = zip(*rows) if rows else [[]] * 4
            types = pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "n_terms", "terms", "counts"])
    return count


def _documents_per_term(n_terms: int):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=n_terms)
        term = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(term, pa.int32()), pa.array(total[term])], ["term", "documents"])
    return add


def best_rows(item: np.ndarray, score: np.ndarray, doc_id: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` best entries of each item: highest score, then least ``doc_id``."""
    order = np.lexsort((doc_id, -score, item))
    item = item[order]
    return order[np.arange(len(item)) - np.searchsorted(item, item) < most]


def _rank(items: ItemTerms, weights: np.ndarray, documents: int, all_terms: int, most: int):
    """Score documents against all items of a block; each task keeps only the best of its own."""
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64)] * 3
        least = np.ones(items.items, np.int64)
        step = max(1, MOST_CELLS // items.items)
        for whole in batches:
            for at in range(0, len(whole), step):
                batch = whole.slice(at, step)
                doc_ids, terms, counts = batch.column("doc_id").to_numpy(), batch.column("terms").flatten().to_numpy(), batch.column("counts").flatten().to_numpy()
                # Python's integers can't overflow here.
                norm = np.array([75 + 25 * n * documents // all_terms for n in batch.column("n_terms").to_pylist()], np.int64)
                row = np.repeat(np.arange(len(batch)), batch.column("terms").value_lengths().to_numpy())
                value = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * norm[row]))
                users = items.first[terms + 1] - items.first[terms]
                entry = np.repeat(items.first[terms] - np.cumsum(users) + users, users) + np.arange(users.sum())
                scores = np.zeros((len(batch), items.items), np.int64)
                np.add.at(scores, (np.repeat(row, users), items.item[entry]), np.repeat(value, users) * items.times[entry])
                if len(batch) > most:
                    least = np.maximum(least, np.partition(scores, -most, axis=0)[-most])
                row, item = np.nonzero(scores >= least)
                best = [np.concatenate(c) for c in zip(best, (item, scores[row, item], doc_ids[row]))]
                kept = best_rows(*best, most)
                best = [c[kept] for c in best]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, best)), ["item", "score", "doc_id"])
    return rank


def _merged(found: DataFrame, most: int) -> DataFrame:
    """The best of all tasks' best documents, first in groups of tasks, so that no task gets all of them."""
    found = found.withColumn("part", F.spark_partition_id() % MERGE_GROUPS)
    for keys in (["item", "part"], ["item"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return found.select("item", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, most: int = BEST, block: int = BLOCK_CHARS) -> DataFrame:
    """The ``most`` documents of ``docs`` that match each item's terms best.

    Returns ``item_id, rank, doc_id, score``; equal scores rank by ``doc_id``. Terms are runs
    of ASCII letters and digits and non-ASCII characters, with A-Z as a-z. A term weighs more
    the fewer documents have it, and counts less the more often a document repeats it and the
    longer that document is. Documents with a score of 0 are left out, so an item without
    terms, or with terms that no document has, gives no row. Items are searched for in blocks
    of about ``block`` characters, so memory does not grow with their number. Rows of ``items`` with
    one ``item_id`` are one item with the terms of all their different texts. A null text has
    no terms. ``doc_id`` is expected to be unique; other columns are not looked at.
    """
    spark = docs.sparkSession
    items = items.select("item_id", "text").distinct().groupBy("item_id").agg(F.concat_ws(" ", F.sort_array(F.collect_list("text"))).alias("text"))
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block
    name = f"item BIGINT, item_id {items.schema['item_id'].dataType.simpleString()}"
    parts = []
    for k in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).collect()
        if not own:
            continue
        terms = ItemTerms([r["text"] for r in own])
        shared = spark.sparkContext.broadcast(terms)
        counted = written(docs.select("doc_id", "text").mapInArrow(lambda b, t=shared: _count_terms(t.value)(b), COUNTS_SCHEMA), None, "term-counts")
        documents, all_terms = counted.agg(F.count("*"), F.sum("n_terms")).first()
        per_term = np.zeros(len(terms.terms), np.int64)
        partial = counted.select("terms").mapInArrow(_documents_per_term(len(per_term)), "term INT, documents BIGINT")
        for term, n in partial.groupBy("term").agg(F.sum("documents")).collect():
            per_term[term] = n
        weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * per_term + 1))).astype(np.int64)
        rank = lambda b, t=shared, w=weights, n=documents, total=all_terms: _rank(t.value, w, n, total, most)(b)
        found = _merged(counted.mapInArrow(rank, "item BIGINT, score BIGINT, doc_id BIGINT"), most)
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(own)], name)
        parts.append(found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], f"{name.split(', ')[1]}, rank INT, doc_id BIGINT, score BIGINT")


def benchmark_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that match each item of ``benchmark`` best."""
    return best_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
