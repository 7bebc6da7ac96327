"""Score texts by a language model learnt from the other part of the corpus.

Two models are used: word frequencies with additive smoothing, and causal self-attention
over subword ids. Counts come from all training texts. Very frequent words are sent to
every task as a table of bounded size; counts of the others are joined. The same holds for
sequences of subword ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vecshard.llm.attention import (
    DISCOUNT, WEIGHTS, KeyTable, common_ids, fit_attention, id_classes, mean_weights, neighbour_cells, sequences, train_further,
)
from vecshard.llm.subwords import RANKS_FILE, encoder
from vecshard.llm.text import slices, word_hashes
from vecshard.session import checkpoint_dir, fresh_dir
from vecshard.sources.tables import written

FOLDS, HELD_OUT = 5, 1
FREQUENT_WORDS = 100_000
FIRST_TEXTS = 2000
TURNS, PARTS = 4, 16
SEQUENCES = 2_000_000
END_ID = 0
_END_WORD = np.uint64(1)
_KEPT = 1 << 20


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[begins], np.add.reduceat(values[order], begins) if len(keys) else values


def _added(parts: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Counts of 64-bit keys, added up within a task while they fit."""
    keys, values, waiting = [], [], 0
    for k, n in parts:
        keys.append(k)
        values.append(n)
        waiting += len(k)
        if waiting > 2 * _KEPT:
            k, n = _sums(np.concatenate(keys), np.concatenate(values))
            keys, values, waiting = [k], [n], len(k)
            if len(k) > _KEPT:
                yield pa.RecordBatch.from_arrays([pa.array(k.view(np.int64)), pa.array(n)], ["key", "n"])
                keys, values, waiting = [], [], 0
    if keys:
        k, n = _sums(np.concatenate(keys), np.concatenate(values))
        yield pa.RecordBatch.from_arrays([pa.array(k.view(np.int64)), pa.array(n)], ["key", "n"])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def parts():
        for batch in batches:
            for first, last in slices(batch.column("text")):
                yield np.unique(word_hashes(batch.column("text")[first:last])[0], return_counts=True)
                yield np.array([_END_WORD]), np.array([last - first])
    return _added(parts())


def _sequence_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sequences of all texts with their counts in the training texts."""
    def parts():
        for batch in batches:
            for held_out in (False, True):
                column = batch.column("ids").filter(pc.equal(batch.column("held_out"), held_out))
                for at in range(0, len(column), 256):
                    keys, n = np.unique(sequences(*_joined(column[at: at + 256])), return_counts=True)
                    yield keys, n * (not held_out)
    return _added(parts())


def _neighbour_counts(column: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts():
            for batch in batches:
                yield neighbour_cells(batch.column("key").to_numpy().view(np.uint64), column), np.tile(batch.column("n").to_numpy(), 2)
        return _added(parts())
    return count


def _trained(model):
    """Weights after training on a task's texts, as :func:`train_further` gives them, in ``PARTS`` pieces."""
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, classes = model.value
        parts = (_joined(batch.column("ids")[at: at + 256])[0].astype(np.int64) for batch in batches for at in range(0, len(batch), 256))
        first = next(parts, None)
        if first is not None:
            pieces = np.array_split(train_further(weights, classes, chain([first], parts)).astype(np.float32), PARTS)
            yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array([x.tobytes() for x in pieces], pa.binary())], ["part", "sums"])
    return train


def _added_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = {}
    for batch in batches:
        for part, piece in zip(batch.column("part").to_pylist(), batch.column("sums")):
            sums[part] = sums.get(part, 0) + np.frombuffer(piece.as_buffer(), np.float32).astype(float)
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["part", "sums"])


def _train_on_all(training: DataFrame, weights: dict, classes: np.ndarray) -> dict:
    """Go on training with every text of ``training``: in each turn all tasks start from the same weights, and the mean of theirs is kept."""
    for turn in range(TURNS):
        model = training.sparkSession.sparkContext.broadcast((weights, classes))
        own = training.where(F.pmod(F.xxhash64("doc_id"), F.lit(TURNS)) == turn).select("ids")
        pieces = own.mapInArrow(_trained(model), "part INT, sums BINARY").repartition("part").mapInArrow(_added_pieces, "part INT, sums BINARY").collect()
        if pieces:
            sums = np.concatenate([np.frombuffer(r["sums"]) for r in sorted(pieces)])
            weights = mean_weights(weights, sums.reshape(-1, weights["query"].shape[1] * 3 + 1))
    return weights


def _joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts one after another, and how many each has."""
    texts = column.to_pylist()
    return np.frombuffer(b"".join(texts), np.uint16), np.array([len(t) // 2 for t in texts])


def _least_count(counts: DataFrame, most: int) -> int:
    """The count ``n`` that at most ``most`` rows reach; rows of similar counts stay together."""
    sizes = counts.where("n > 0").groupBy(F.floor(8 * F.log2("n")).alias("level")).agg(F.count("*").alias("rows"), F.min("n").alias("least")).orderBy(F.desc("level")).collect()
    kept = int((np.cumsum([r["rows"] for r in sizes]) <= most).sum())
    return sizes[kept - 1]["least"] if kept else 1 << 62


def sequence_chances(counts: DataFrame, fewer: DataFrame, order: int) -> DataFrame:
    """``key, n, class, chance`` of the last id of each sequence within its class, after the ``order`` ids before it.

    ``counts`` has :func:`sequences` of that order and their counts ``n``, which may be 0; ``fewer`` has
    ``key, class, chance`` of the sequences without their first id. Every count gives up ``DISCOUNT``.
    What a class gains by that after some ids goes to all its ids by their chance after fewer ids.
    """
    low, alike = F.col("key").bitwiseAND(F.lit((1 << 16 * order) - 1)), Window.partitionBy(F.shiftright("key", 16), "class")
    total, gain = F.sum("n").over(alike), DISCOUNT * F.sum(F.least("n", F.lit(1))).over(alike)
    chance = F.when(total > 0, (F.greatest(F.col("n") - DISCOUNT, F.lit(0.0)) + gain * F.col("fewer")) / total).otherwise(F.col("fewer"))
    found = counts.join(fewer.select(F.col("key").alias("low"), "class", F.col("chance").alias("fewer")), low == F.col("low"))
    return found.select("key", "n", "class", chance.alias("chance"))


def _repeats(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values of each row, their rows and how often they occur there."""
    order = np.lexsort((values, rows))
    values, rows = values[order], rows[order]
    new = np.flatnonzero(np.concatenate([[True], (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])])) if len(values) else np.zeros(0, np.int64)
    return values[new], rows[new], np.diff(np.concatenate([new, [len(values)]]))


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last in slices(batch.column("text")):
            ids, sizes = encoder(file=RANKS_FILE).encode([t or "" for t in batch.column("text")[first:last].to_pylist()], END_ID)
            parts = np.split(ids.astype(np.uint16), np.cumsum(sizes)[:-1])
            yield pa.RecordBatch.from_arrays([batch.column("row")[first:last], batch.column("doc_id")[first:last], batch.column("held_out")[first:last], pa.array([p.tobytes() for p in parts], pa.binary())],
                                             ["row", "doc_id", "held_out", "ids"])


def _known_words(words: np.ndarray, logs: np.ndarray):
    """Sum up frequent words of each text; list the others. A text's own row has no word."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column("text")):
                found, starts = word_hashes(batch.column("text")[first:last])
                rows = np.repeat(np.arange(last - first), np.diff(starts))
                at = np.minimum(np.searchsorted(words, found), len(words) - 1)
                known = words[at] == found if len(words) else np.zeros(len(found), bool)
                own = (np.diff(starts), np.bincount(rows[known], minlength=last - first), np.bincount(rows[known], logs[at[known]] if len(words) else None, last - first))
                rare, owner, times = _repeats(found[~known], rows[~known])
                ids = batch.column("doc_id")[first:last]
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([ids, ids.take(pa.array(owner))]), pa.concat_arrays([pa.nulls(last - first, pa.int64()), pa.array(rare.view(np.int64))]),
                     pa.array(np.concatenate([own[0], times])), pa.array(np.concatenate([own[1], np.zeros(len(rare), np.int64)])), pa.array(np.concatenate([own[2], np.zeros(len(rare))]))],
                    ["doc_id", "word", "n", "known", "logs"])
    return tally


def word_scores(docs: DataFrame, frequent: int = FREQUENT_WORDS) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score`` from smoothed word frequencies.

    ``docs`` has ``doc_id, text, held_out``. A text's end counts as a token. With c the
    count of a token among all N training tokens of V kinds, it adds
    log10((c + 0.5) / (N + 0.5 (V + 1))).
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "words")
    docs.where("NOT held_out").select("text").mapInArrow(_word_counts, "key BIGINT, n BIGINT").groupBy(F.col("key").alias("word")).agg(F.sum("n").alias("c")).write.parquet(path + "/counts")
    counts = spark.read.parquet(path + "/counts")
    total, kinds = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    scale = float(np.log10(total + 0.5 * (kinds + 1)))
    end = counts.where(F.col("word") == int(_END_WORD)).first()
    end_count = end["c"] if end else 0
    top = counts.orderBy(F.desc("c"), "word").limit(frequent).toArrow()
    words, logs = top.column("word").to_numpy().view(np.uint64), np.log10(top.column("c").to_numpy() + 0.5)
    order = np.argsort(words)
    docs.select("doc_id", "text").mapInArrow(_known_words(words[order], logs[order]), "doc_id BIGINT, word BIGINT, n BIGINT, known BIGINT, logs DOUBLE").write.parquet(path + "/tallies")
    tallies = spark.read.parquet(path + "/tallies")
    c = F.coalesce("c", F.lit(0))
    rare = (tallies.where("word IS NOT NULL").join(counts, "word", "left").groupBy("doc_id")
            .agg(F.sum(F.when(c > 0, F.col("n")).otherwise(0)).alias("more"), F.sum(F.col("n") * F.log10(c + 0.5)).alias("more_logs")))
    tokens = F.col("n") + 1
    return tallies.where("word IS NULL").join(rare, "doc_id", "left").select(
        "doc_id", tokens.alias("n_tokens"), (F.col("known") + F.coalesce("more", F.lit(0)) + int(end_count > 0)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) + float(np.log10(end_count + 0.5)) - tokens * scale).alias("base_score"))


def attention_scores(docs: DataFrame, first_texts: int = FIRST_TEXTS, frequent: int = SEQUENCES) -> DataFrame:
    """``doc_id, score``: log10 chance of each whole text by the attention model.

    The attention weights are fitted on all training texts. They start from a fit on
    ``first_texts`` of them, picked by a hash of their id. Classes of ids come from the
    neighbours of each id in all training texts. Ids and sequences of two and three ids are
    counted in all of them too. Up to ``frequent`` sequences are sent to every task, the others
    are joined; the scores do not depend on that number.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "ids")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "text")
    rows.mapInArrow(_encoded, "row BIGINT, doc_id BIGINT, held_out BOOLEAN, ids BINARY").write.option("compression", "zstd").parquet(path + "/texts")
    encoded = spark.read.parquet(path + "/texts")
    training = encoded.where("NOT held_out")
    encoded.select("held_out", "ids").mapInArrow(_sequence_counts, "key BIGINT, n BIGINT").groupBy("key").agg(F.sum("n").alias("n")).write.parquet(path + "/sequences")
    triples = spark.read.parquet(path + "/sequences")
    shorter = lambda n: triples.groupBy(F.col("key").bitwiseAND(F.lit((1 << 16 * n) - 1)).alias("key")).agg(F.sum("n").alias("n"))
    found = shorter(1).toArrow()
    counts = np.zeros(encoder(file=RANKS_FILE).size, np.int64)
    counts[found.column("key").to_numpy()] = found.column("n").to_numpy()
    cells = (shorter(2).mapInArrow(_neighbour_counts(common_ids(counts)), "key BIGINT, n BIGINT").groupBy("key").agg(F.sum("n").alias("n"))
             .select(F.col("key").cast("int"), F.col("n").cast("float")).toArrow())
    classes = id_classes(cells.column("key").to_numpy(), cells.column("n").to_numpy(), counts)
    texts = training.orderBy(F.xxhash64("doc_id"), "doc_id").limit(first_texts).select("ids").toArrow().column("ids").to_pylist()
    ids = np.concatenate([np.zeros(1, np.int64), *(np.frombuffer(t, np.uint16).astype(np.int64) for t in texts)])
    start = fit_attention(ids, counts, classes=classes)
    known = spark.createDataFrame(pa.table({"key": np.arange(len(counts)), "class": classes, "chance": start.within.share}))
    # Chances of pairs are written, so that Spark knows their size and need not move the longer sequences to a small table.
    pairs = written(sequence_chances(shorter(2), known, 1).drop("n"), path + "/pairs", "pairs")
    chances = written(sequence_chances(triples, pairs, 2).select("key", "n", F.log10("chance").cast("float").alias("logs")), path + "/chances", "chances")
    weights = _train_on_all(training, {k: getattr(start, k) for k in WEIGHTS}, classes)
    least = _least_count(chances, frequent)
    top, rest = chances.where(F.col("n") >= least).select("key", "logs").toArrow(), chances.where(F.col("n") < least)
    table, logs = KeyTable(top.column("key").to_numpy().view(np.uint64)), top.column("logs").to_numpy()
    model = spark.sparkContext.broadcast((replace(start, within=None, **weights), table, np.append(logs[table.order], np.float32(0))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attention, table, logs = model.value
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids, sizes = _joined(part.column("ids"))
                found = sequences(ids, sizes)
                places, known = table.find(found)
                own = attention.score(ids, sizes) + np.add.reduceat(np.where(known, logs[places], 0), np.cumsum(sizes) - sizes, dtype=float)
                rare, owner, times = _repeats(found[~known], np.repeat(np.arange(len(sizes)), sizes)[~known])
                rows = part.column("row").to_numpy()
                # A text's own row has a key below 0, which no sequence has.
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([rows, rows[owner]])), pa.concat_arrays([part.column("doc_id"), pa.nulls(len(rare), pa.int64())]),
                     pa.array(np.concatenate([-1 - rows, rare.view(np.int64)])), pa.array(np.concatenate([own, times]))], ["row", "doc_id", "key", "value"])
    parts = encoded.select("row", "doc_id", "ids").mapInArrow(score, "row BIGINT, doc_id BIGINT, key BIGINT, value DOUBLE")
    return (parts.join(rest.select("key", "logs"), "key", "left").groupBy("row")
            .agg(F.max("doc_id").alias("doc_id"), F.sum(F.col("value") * F.coalesce("logs", F.lit(1.0))).alias("score")).select("doc_id", "score"))


def score_texts(docs: DataFrame) -> DataFrame:
    """Both scores of every text, one row per input row.

    Texts whose crc32 of the id, as text, leaves 1 when divided by 5 are held out; the
    models learn from the others. A null text is empty: only its end is scored. Without
    training texts all counts are 0. ``doc_id`` is expected to be unique.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text", (F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT).alias("held_out"))
    return docs.select("doc_id", "held_out").join(word_scores(docs), "doc_id").join(attention_scores(docs), "doc_id")


def language_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language-model scores of ``documents``."""
    return score_texts(spark.read.parquet(f"{source_dir}/documents.parquet"))
