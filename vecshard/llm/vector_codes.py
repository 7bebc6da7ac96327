"""Compress vectors to one byte per part, with codebooks trained through metric trees.

Vectors are cut into parts, and each part position has a codebook of up to 256 entries,
trained by rounds of nearest-entry assignment. To compare few parts with few entries, every
task first puts the parts of each block of its rows into a tree of balls: anchors far apart
share the points out between them, are merged pairwise into larger balls up to the root, and
are divided further by anchors of their own. A ball knows its points' number and sum. In a
round, a ball takes over from its parent the entries that may be nearest to any of its
points, drops those that another entry always beats, and once one is left, gives it the
number and sum as they are. The trees are written once and read in every round.

All arithmetic that decides a result is on integers, so the codes do not depend on how rows
are dealt to tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecshard.llm.hot_keys import attach
from vecshard.plans.common import written

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
BLOCK_ROWS = 16_384
LEAF_POINTS = 256
#: Larger numbers could have squared distances beyond 64 bits.
LARGEST = 1 << 27


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """``floor(1024 * x)`` of every component."""
    found = np.floor(vectors.astype(np.float64) * SCALE)
    if len(found) and np.abs(found).max() > LARGEST:
        raise ValueError(f"vectors with components beyond {LARGEST // SCALE} can't be coded")
    return found.astype(np.int64)


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of each point from each entry."""
    top = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    kind = np.float64 if 4 * points.shape[1] * int(top) ** 2 < 1 << 53 else np.int64  # both are exact
    points, entries = points.astype(kind), entries.astype(kind)
    return ((points**2).sum(1)[:, None] + (entries**2).sum(1)[None, :] - 2 * (points @ entries.T)).astype(np.int64)


class Balls:
    """A metric tree over points. Ball i holds points ``first[i]:last[i]``; the balls inside it come next, up to ``after[i]``."""

    def __init__(self, points: np.ndarray):
        self.points, self.order, self.nodes = points, np.arange(len(points)), []
        if len(points):
            self._divide(0, len(points))
        self.first, self.last, self.after = np.array(self.nodes, np.int64).reshape(-1, 3).T
        self.points = points[self.order]
        pairs = list(zip(self.first, self.last))
        self.sums = np.array([self.points[a:b].sum(0) for a, b in pairs]).reshape(len(pairs), -1)
        self.centres = self.sums / np.maximum(self.last - self.first, 1)[:, None]
        self.radii = np.array([np.sqrt(((self.points[a:b] - c) ** 2).sum(1).max()) for (a, b), c in zip(pairs, self.centres)])

    def _anchors(self, points: np.ndarray) -> list[np.ndarray]:
        """Share points out between about sqrt(n) anchors: each new one is the point farthest from its anchor."""
        owner, anchors = np.zeros(len(points), np.int64), [points[0]]
        far = np.sqrt(((points - points[0]) ** 2).sum(1))
        while len(anchors) ** 2 < len(points) and far.max() > 0:
            new = points[far.argmax()]
            gaps = np.sqrt(((np.array(anchors) - new) ** 2).sum(1))
            near = np.flatnonzero(far > gaps[owner] / 2)  # no other point can be closer to the new anchor
            to_new = np.sqrt(((points[near] - new) ** 2).sum(1))
            won = to_new < far[near]
            owner[near[won]], far[near[won]] = len(anchors), to_new[won]
            anchors.append(new)
        return [own for own in (np.flatnonzero(owner == i) for i in range(len(anchors))) if len(own)]

    def _divide(self, first: int, last: int) -> None:
        """Add the ball of these places of ``order`` and all balls in it."""
        own = self.order[first:last]
        groups = self._anchors(self.points[own]) if last - first > LEAF_POINTS else []
        if len(groups) < 2:
            self.nodes.append([first, last, len(self.nodes) + 1])
            return
        centres = np.array([self.points[own[g]].mean(0) for g in groups])
        radii = np.array([np.sqrt(((self.points[own[g]] - c) ** 2).sum(1).max()) for g, c in zip(groups, centres)])
        trees = [own[g] for g in groups]
        # Join the two balls that fit into the smallest common one, until one is left.
        joint = np.sqrt(((centres[:, None] - centres[None, :]) ** 2).sum(2)) + radii[:, None] + radii[None, :]
        np.fill_diagonal(joint, np.inf)
        for _ in range(len(trees) - 1):
            a, b = sorted(divmod(int(joint.argmin()), len(trees)))
            trees[a], trees[b] = self._joined(trees[a], trees[b]), None
            size = joint[a, b]
            joint[a] = np.maximum(np.maximum(joint[a], joint[b]), size)
            joint[:, a], joint[a, a] = joint[a], np.inf
            joint[b] = joint[:, b] = np.inf
        self._place(trees[0], first)

    @staticmethod
    def _joined(a, b):
        """One group of points if both are groups that fit into a leaf together, else the pair."""
        groups = isinstance(a, np.ndarray) and isinstance(b, np.ndarray)
        return np.concatenate([a, b]) if groups and len(a) + len(b) <= LEAF_POINTS else (a, b)

    def _place(self, tree, first: int) -> int:
        """Write the points of ``tree`` to ``order`` from ``first`` on, with their balls; returns where they end."""
        if isinstance(tree, np.ndarray):
            self.order[first: first + len(tree)] = tree
            self._divide(first, first + len(tree))
            return first + len(tree)
        node = [first, 0, 0]
        self.nodes.append(node)
        for part in tree:
            first = self._place(part, first)
        node[1:] = first, len(self.nodes)
        return first


def nearest_entries(first, last, after, centres, radii, points: np.ndarray, book: np.ndarray) -> Iterator[tuple[int | None, int, int, np.ndarray]]:
    """``ball, first, last, entries`` for ranges of points that cover all of them.

    A wholly owned ball comes with its one entry; points of a divided leaf have no ball and
    an entry each. Of equally near entries, the first one counts.
    """
    _, distinct = np.unique(book, axis=0, return_index=True)
    waiting = [(0, np.sort(distinct))] if len(points) else []
    while waiting:
        ball, near = waiting.pop()
        gaps = ((book[near] - centres[ball]) ** 2).sum(1)
        best = gaps.argmin()
        apart = np.sqrt(((book[near] - book[near[best]]) ** 2).sum(1))
        # The margin keeps entries that rounding could drop; exact distances decide between them.
        near = near[gaps - gaps[best] <= 2 * radii[ball] * apart + 1e-9 * gaps + 1e-6]
        if len(near) == 1:
            yield ball, first[ball], last[ball], near
        elif after[ball] == ball + 1:
            own = slice(first[ball], last[ball])
            yield None, own.start, own.stop, near[squared_distances(points[own], book[near]).argmin(1)]
        else:
            inner = ball + 1
            while inner < after[ball]:
                waiting.append((inner, near))
                inner = after[inner]


_TREE_FIELDS = {"part": pa.int32(), "first": pa.list_(pa.int64()), "last": pa.list_(pa.int64()), "after": pa.list_(pa.int64()), "sums": pa.list_(pa.int64()),
                "centres": pa.list_(pa.float64()), "radii": pa.list_(pa.float64()), "points": pa.list_(pa.int32()), "places": pa.list_(pa.int32())}
TREE_SCHEMA = ("part INT, first ARRAY<BIGINT>, last ARRAY<BIGINT>, after ARRAY<BIGINT>, sums ARRAY<BIGINT>, centres ARRAY<DOUBLE>, "
               "radii ARRAY<DOUBLE>, points ARRAY<INT>, places ARRAY<INT>")


def _trees(width: int):
    """One row per part position and block of rows; the first part's row also holds the block's ids and labels."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                block = batch.slice(at, BLOCK_ROWS)
                vectors = whole_numbers(block.column("vector").flatten().to_numpy().reshape(len(block), PARTS * width))
                rows = []
                for part in range(PARTS):
                    balls = Balls(vectors[:, part * width: (part + 1) * width])
                    rows.append([part, balls.first, balls.last, balls.after, balls.sums.ravel(), balls.centres.ravel(), balls.radii, balls.points.ravel(), balls.order])
                columns = {name: pa.array(values, kind) for (name, kind), values in zip(_TREE_FIELDS.items(), zip(*rows))}
                for name in ("vec_id", "label"):
                    values = block.column(name)
                    columns[f"{name}s"] = pa.ListArray.from_arrays(pa.array([0] + [len(block)] * PARTS, pa.int32()), values)
                yield pa.RecordBatch.from_pydict(columns)
    return build


def _read_tree(batch: pa.RecordBatch, i: int, width: int) -> dict[str, np.ndarray]:
    tree = {name: batch.column(name)[i].values.to_numpy() for name in _TREE_FIELDS if name != "part"}
    return tree | {"centres": tree["centres"].reshape(-1, width), "sums": tree["sums"].reshape(-1, width), "points": tree["points"].reshape(-1, width).astype(np.int64)}


def _searched(tree: dict[str, np.ndarray], book: np.ndarray):
    return nearest_entries(*(tree[k] for k in ("first", "last", "after", "centres", "radii", "points")), book)


def _entry_sums(books: list[np.ndarray], width: int):
    """Number and sum of the parts nearest to each entry, over all trees of a task."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = np.zeros((PARTS, len(books[0])), np.int64), np.zeros((PARTS, len(books[0]), width), np.int64)
        for batch in batches:
            for i, part in enumerate(batch.column("part").to_pylist()):
                tree = _read_tree(batch, i, width)
                for ball, first, last, entries in _searched(tree, books[part]):
                    if ball is not None:
                        n[part, entries[0]] += last - first
                        sums[part, entries[0]] += tree["sums"][ball]
                    else:
                        n[part] += np.bincount(entries, minlength=len(books[0]))
                        np.add.at(sums[part], entries, tree["points"][first:last])
        part, entry = np.nonzero(n)
        columns = {"part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32()), "n": pa.array(n[part, entry])}
        yield pa.RecordBatch.from_pydict(columns | {f"s{k}": pa.array(sums[part, entry, k]) for k in range(width)})
    return add


def _codes(books: list[np.ndarray], width: int):
    """Code and squared error of every vector; a block's trees come one after another."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, part in enumerate(batch.column("part").to_pylist()):
                tree = _read_tree(batch, i, width)
                entries = np.zeros(len(tree["places"]), np.int64)
                for _, first, last, found in _searched(tree, books[part]):
                    entries[first:last] = found
                if part == 0:
                    ids, labels = (batch.column(name)[i].values for name in ("vec_ids", "labels"))
                    codes, error = np.zeros((len(ids), PARTS), np.uint8), np.zeros(len(ids), np.int64)
                codes[tree["places"], part] = entries
                error[tree["places"]] += ((tree["points"] - books[part][entries]) ** 2).sum(1)
                if part == PARTS - 1:
                    text = codes.tobytes().hex()
                    texts = [text[k: k + 2 * PARTS] for k in range(0, len(text), 2 * PARTS)]
                    yield pa.RecordBatch.from_arrays([ids, labels, pa.array(texts, pa.string()), pa.array(error)], ["vec_id", "label", "code", "error"])
    return code


def train_codebooks(trees: DataFrame, books: list[np.ndarray], rounds: int = ROUNDS) -> list[np.ndarray]:
    """Move each entry to the mean of its parts, rounded down, ``rounds`` times; an unused entry stays."""
    width = books[0].shape[1]
    names = ["n", *(f"s{k}" for k in range(width))]
    for _ in range(rounds):
        partial = trees.drop("vec_ids", "labels").mapInArrow(_entry_sums(books, width), "part INT, entry INT, " + ", ".join(f"{c} BIGINT" for c in names))
        books = [book.copy() for book in books]
        for part, entry, n, *sums in partial.groupBy("part", "entry").agg(*(F.sum(c) for c in names)).collect():
            books[part][entry] = [s // n for s in sums]
    return books


def compress_vectors(vectors: DataFrame, vector: str = "embedding", entries: int = ENTRIES) -> DataFrame:
    """Code every vector of ``vectors (vec_id, label, <vector>)`` by the nearest entry for each of its parts.

    Returns ``vec_id, code, error, label_error, codebooks_sha256``: two hexadecimal digits per
    part, the squared distance from the coded entries in units of 1/1024, that error summed
    over all rows of the same label (nulls are one label), and a digest of the final
    codebooks. They start as the parts of the ``entries`` vectors with the least ids; with fewer
    vectors they are as many. Vectors that are null or empty, hold a null or non-finite
    component, or are not as long as the one with the least id are left out. Repeated rows
    each count. A length that can't be cut into equal parts, or a component beyond 131,072,
    is an error. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select("vec_id", "label", F.col(vector).alias("vector")).where(finite & (F.size(vector) > 0))
    start = kept.orderBy("vec_id", "vector").select("vector").limit(1).first()
    if start is None:
        return spark.createDataFrame([], "vec_id BIGINT, code STRING, error BIGINT, label_error BIGINT, codebooks_sha256 STRING")
    length = len(start["vector"])
    if length % PARTS:
        raise ValueError(f"vectors of {length} components can't be cut into {PARTS} equal parts")
    width = length // PARTS
    kept = kept.where(F.size("vector") == length)
    first = whole_numbers(np.array([r["vector"] for r in kept.orderBy("vec_id", "vector").select("vector").limit(entries).collect()]))
    books = [first[:, p * width: (p + 1) * width] for p in range(PARTS)]

    kinds = {f"{c}s": T.ArrayType(kept.schema[c].dataType) for c in ("vec_id", "label")}
    schema = T.StructType([*T.StructType.fromDDL(TREE_SCHEMA), *(T.StructField(c, kind) for c, kind in kinds.items())])
    trees = written(kept.mapInArrow(_trees(width), schema), None, "vector-trees")
    books = train_codebooks(trees, books)
    coded_schema = T.StructType([kept.schema["vec_id"], kept.schema["label"], *T.StructType.fromDDL("code STRING, error BIGINT")])
    coded = written(trees.mapInArrow(_codes(books, width), coded_schema), None, "vector-codes")
    errors = coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("size")).checkpoint()
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    return attach(coded, errors, "label", "size").select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four-byte codes of all usable ``embeddings``."""
    return compress_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
