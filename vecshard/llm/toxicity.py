"""Toxicity grades by cumulative-link ordinal regression on sparse text features.

Features are the words of a text and their beginnings, hashed. One weight per feature
serves all grades; ordered thresholds turn the score into the chance of each grade. The
model gives the expected severity, from 0 for clean to the highest grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecshard.llm.text import BASE, BASE_INVERSE, mix, powers_of, slices, text_offsets

SAMPLE_ROWS = 12_000
GRADES = 3
FEATURE_BITS = 22
PREFIXES = (4, 5, 6, 7)
LEAST_TOXIC_ROWS = 3
LEAST_LIFT = 5.0
MOST_FEATURES = 20_000

_values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_values[65:91] = _values[97:123]
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def word_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hashed feature of every word and word beginning (in bytes; a word is a run of letters)."""
    offsets = text_offsets(column) if len(column) else np.zeros(1, np.int64)
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.int64), np.zeros(0, np.uint32)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]: offsets[-1]]
    offsets = offsets - offsets[0]
    inside = np.concatenate([[False], _LETTER[data], [False]])
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[edges], ends[edges - 1] = inside[1:-1][edges], inside[1:-1][edges - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_values[data] * powers_of(BASE, len(data)), dtype=np.uint64)])
    unshift, rows = powers_of(BASE_INVERSE, len(data))[first], np.searchsorted(offsets, first, "right") - 1
    out_rows, out = [rows], [mix((sums[last] - sums[first]) * unshift)]
    for n in PREFIXES:
        longer = last - first > n
        out_rows.append(rows[longer])
        out.append(mix((sums[first[longer] + n] - sums[first[longer]]) * unshift[longer] + np.uint64(n)))
    return np.concatenate(out_rows), (np.concatenate(out) >> np.uint64(64 - FEATURE_BITS)).astype(np.uint32)


def _present(column: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each row, in row order; only ``known`` ones if given."""
    rows, features = word_features(column)
    if known is not None:
        rows, features = rows[known[features]], features[known[features]]
    both = np.unique(rows.astype(np.uint64) << np.uint64(32) | features)
    return (both >> np.uint64(32)).astype(np.int64), both.astype(np.uint32)


@dataclass
class SeverityModel:
    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def expected(self, scores: np.ndarray) -> np.ndarray:
        """Expected grade: the sum over thresholds of the chance to lie above."""
        return (1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -50, 50)))).sum(1)

    def chance(self, scores: np.ndarray) -> np.ndarray:
        """Chance of any grade above 0."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[0] - scores, -50, 50)))


def fit_severity(texts: pa.Array | list[str | None], toxic: list[int], grades: int = GRADES, steps: int = 400, decay: float = 2e-4) -> SeverityModel:
    """Fit on labelled texts; labels say toxic or not.

    Features count if they favour toxic texts clearly. Grades among the toxic texts are
    equal parts by how many such features they have. Without toxic texts or without
    clean ones, the model calls everything clean.
    """
    toxic = np.array(toxic, bool)
    column = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())
    hits, all_hits = np.zeros((2, 1 << FEATURE_BITS), np.int32)
    for a, b in slices(column):
        rows, features = _present(column[a:b])
        np.add.at(all_hits, features, 1)
        np.add.at(hits, features[toxic[rows + a]], 1)
    lift = (hits / max(1, toxic.sum())) / ((all_hits - hits + 0.5) / max(1, (~toxic).sum()))
    chosen = np.flatnonzero((hits >= LEAST_TOXIC_ROWS) & (lift >= LEAST_LIFT))
    chosen = np.sort(chosen[np.argsort(-hits[chosen], kind="stable")[:MOST_FEATURES]])
    if not toxic.any() or toxic.all() or not len(chosen):
        return SeverityModel(np.zeros(0, np.uint32), np.zeros(0), np.full(grades, 50.0))
    known = np.zeros(1 << FEATURE_BITS, bool)
    known[chosen] = True
    parts = [(a, *_present(column[a:b], known)) for a, b in slices(column)]
    rows, features = np.concatenate([r + a for a, r, _ in parts]), np.searchsorted(chosen, np.concatenate([f for _, _, f in parts]))

    found = np.bincount(rows, minlength=len(toxic))
    grade = np.zeros(len(toxic), np.int64)
    order = np.flatnonzero(toxic)[np.argsort(found[toxic], kind="stable")]
    grade[order] = 1 + np.arange(len(order)) * grades // len(order)

    params = np.concatenate([np.zeros(len(chosen)), [2.0], np.zeros(grades - 1)])
    moment, scale = np.zeros_like(params), np.zeros_like(params)
    for t in range(1, steps + 1):
        weights, gaps = params[: len(chosen)], np.exp(params[len(chosen) + 1:])
        thresholds = params[len(chosen)] + np.concatenate([[0], np.cumsum(gaps)])
        scores = np.bincount(rows, weights[features], len(toxic))
        # Each grade is one interval between thresholds; its likelihood is a difference of two logistic curves.
        upper = 1 / (1 + np.exp(-np.clip(np.column_stack([thresholds[None, :] - scores[:, None], np.full(len(toxic), 50.0)]), -50, 50)))
        lower = np.column_stack([np.zeros(len(toxic)), upper[:, :-1]])
        at = np.arange(len(toxic)), grade
        u, v = upper[at], lower[at]
        inverse = 1 / np.maximum(u - v, 1e-12)
        by_score = (u * (1 - u) - v * (1 - v)) * inverse
        by_upper, by_lower = -u * (1 - u) * inverse, v * (1 - v) * inverse
        by_threshold = np.array([by_upper[grade == k].sum() + by_lower[grade == k + 1].sum() for k in range(grades)])
        gradient = np.concatenate([np.bincount(features, by_score[rows], len(chosen)) / len(toxic) + decay * weights,
                                   [by_threshold.sum() / len(toxic)],
                                   [by_threshold[k:].sum() / len(toxic) * gaps[k - 1] for k in range(1, grades)]])
        moment, scale = 0.9 * moment + 0.1 * gradient, 0.99 * scale + 0.01 * gradient**2
        params = params - 0.05 * moment / (1 - 0.9**t) / (np.sqrt(scale / (1 - 0.99**t)) + 1e-8)
    thresholds = params[len(chosen)] + np.concatenate([[0], np.cumsum(np.exp(params[len(chosen) + 1:]))])
    return SeverityModel(chosen.astype(np.uint32), params[: len(chosen)], thresholds)


def train_severity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> SeverityModel:
    """Fit on at most ``rows`` labelled documents, picked by a hash of their id."""
    labels = labels.where("toxic IS NOT NULL").select("doc_id", "toxic")
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    own = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic", F.xxhash64("doc_id").alias("place")).toArrow().sort_by("place")
    return fit_severity(own.column("text").combine_chunks(), own.column("toxic").to_pylist())


def score_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Expected severity of every whole text.

    Returns ``doc_id, severity, toxic``, one row per input row; ``toxic`` means that any
    grade above 0 is likelier than not. A null or empty text scores like one without
    known words, which is clean. An empty table gives an empty result.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        table[model.features] = model.weights
        known = np.zeros(1 << FEATURE_BITS, bool)
        known[model.features] = True
        for batch in batches:
            texts = batch.column("text")
            for a, b in slices(texts):
                rows, features = _present(texts[a:b], known)
                scores = np.bincount(rows, table[features], b - a)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[a:b], pa.array(model.expected(scores)), pa.array(model.chance(scores) > 0.5)],
                                                 ["doc_id", "severity", "toxic"])
    return docs.select("doc_id", "text").mapInArrow(score, "doc_id BIGINT, severity DOUBLE, toxic BOOLEAN")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected severity of all ``documents``, learnt from ``labels``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return score_toxicity(docs, train_severity(docs, spark.read.parquet(f"{source_dir}/labels.parquet")))


def clean_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the toxic ones, learnt from ``labels``."""
    toxic = score_toxicity(docs, train_severity(docs, labels)).where("toxic").select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)
