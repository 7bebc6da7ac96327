"""Near-duplicate documents by SetSketch registers, verified on full shingle sets.

A document is its set of five-word shingles. Each of its registers is the least of one
hash function over the set, as an exponential variable on a logarithmic scale: equal
registers are likely for similar sets, and the registers of a union are the larger ones
of its parts. Documents that agree in a band of registers share a bucket.

A bucket's hub, the document that meets most others overall, is compared with all the rest by
their full sets. Copies of one text that were changed often may be close to each other but not to their
hub. What two documents differ in from the same hub tells exactly how they differ from each
other, so all documents that met a hub and are still in different groups are compared by these
short lists, many at a time. Every two documents that share a bucket are thus linked, found to be
in one group already, or compared. No pair is dropped by an estimate.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecshard.llm.components import components
from vecshard.llm.text import hash_factors, minima, mix, shingles, slices
from vecshard.session import checkpoint_dir, fresh_dir

PERCENT = 85
BANDS, BAND_ROWS = 32, 4
BASE, RATE, TOP = 1.001, 20.0, (1 << 16) - 2
#: Documents, and hashes of what they differ in from their hub, on each side of a cell of comparisons.
CELL_ROWS, CELL_HASHES = 1000, 1_000_000
_COLUMNS = 2048
_FACTORS = hash_factors(BANDS * BAND_ROWS, 1)
_BAND_FACTORS = hash_factors(BAND_ROWS, 2).astype(np.uint64)

SKETCH_SCHEMA = "doc_id BIGINT, n_shingles BIGINT, digest BINARY, bands ARRAY<BIGINT>"
COMPARED_SCHEMA = "a BIGINT, b BIGINT, linked BOOLEAN, n BIGINT, apart ARRAY<BIGINT>"


def band_keys(rows: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band and column from a matrix with one row per register."""
    parts = rows.reshape(bands, -1, rows.shape[1]).astype(np.uint64)
    sums = (mix(parts + np.uint64(1)) * _BAND_FACTORS[None, : parts.shape[1], None]).sum(1, dtype=np.uint64)
    return mix(sums + np.arange(bands, dtype=np.uint64)[:, None] + np.uint64(parts.shape[1] << 32)).view(np.int64)


def registers(least: np.ndarray) -> np.ndarray:
    """SetSketch registers from the least 32-bit hashes: 1 - log_base of an exponential minimum, truncated."""
    exponential = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, TOP + 1).astype(np.uint16)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Registers of the union of two sets."""
    return np.maximum(a, b)


def estimate_jaccard(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, steps: int = 200) -> np.ndarray:
    """Most likely Jaccard similarity of each row's two sets, from both sketches and set sizes together.

    The share of registers where ``a`` is larger tells how much of the union is in
    ``a`` alone, and the other way round.
    """
    share = (size_a / (size_a + size_b))[:, None]
    more, less = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    similar = np.linspace(0, 1, steps + 1)[None, :]
    chance = lambda x: -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)
    only_a, only_b = share - (1 - share) * similar, 1 - share - share * similar
    p, q = np.maximum(chance(only_a), 1e-12), np.maximum(chance(only_b), 1e-12)
    likelihood = more * np.log(p) + less * np.log(q) + (a.shape[1] - more - less) * np.log(np.maximum(1 - p - q, 1e-12))
    likelihood[(only_a < -1e-9) | (only_b < -1e-9)] = -np.inf
    return similar[0, likelihood.argmax(1)]


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        for first, last in slices(texts):
            found = shingles(texts[first:last])
            full = np.flatnonzero(np.diff(found.starts))
            sets = [np.unique(found.of(i)) for i in full]
            out = {"n_shingles": np.zeros(last - first, np.int64)}
            out["n_shingles"][full] = [len(s) for s in sets]
            columns = {k: np.full(last - first, None, object) for k in ("digest", "bands")}
            if len(full):
                keys = band_keys(registers(minima(found.hashes, found.starts[full], _FACTORS)), BANDS)
                for k, i in enumerate(full):
                    columns["digest"][i] = hashlib.blake2b(sets[k].tobytes(), digest_size=16).digest()
                    columns["bands"][i] = keys[:, k]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[first:last], pa.array(out["n_shingles"]), pa.array(columns["digest"], pa.binary()),
                 pa.array(columns["bands"], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "bands"])


def _compare(percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column("text_a")):
                part = batch.slice(first, last - first)
                a, b = shingles(part.column("text_a")), shingles(part.column("text_b"))
                linked, sizes, apart = np.zeros(len(part), bool), np.zeros(len(part), np.int64), []
                for i in range(len(part)):
                    x, y = np.unique(a.of(i)), np.unique(b.of(i))
                    apart.append(np.setxor1d(x, y, assume_unique=True))
                    sizes[i], both = len(y), (len(x) + len(y) - len(apart[i])) // 2
                    linked[i] = 100 * both >= percent * (both + len(apart[i]))
                ends = pa.array(np.cumsum([0, *map(len, apart)]), pa.int32())
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(apart).view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b"), pa.array(linked), pa.array(sizes), lists],
                                                 ["a", "b", "linked", "n", "apart"])
    return compare


def shared_hashes(x: pa.ListArray, y: pa.ListArray) -> np.ndarray:
    """How many hashes each list of ``x`` has in common with each list of ``y``; a list holds none twice."""
    sides = [(np.repeat(np.arange(len(s)), s.value_lengths().to_numpy()), s.flatten().to_numpy(), len(s)) for s in (x, y)]
    common = np.intersect1d(sides[0][1], sides[1][1])
    found = np.zeros((len(x), len(y)), np.float32)
    for at in range(0, len(common), _COLUMNS):
        some, holds = common[at: at + _COLUMNS], []
        for rows, hashes, n in sides:
            place = np.minimum(np.searchsorted(some, hashes), len(some) - 1)
            own = some[place] == hashes
            holds.append(np.zeros((n, len(some)), np.float32))
            holds[-1][rows[own], place[own]] = 1
        found += holds[0] @ holds[1].T
    return found.astype(np.int64)


def _link_cell(percent: int):
    """Links ``a, b`` between the groups of a cell's asking rows and those of its others, as few as join them."""
    def link(cell: pa.Table) -> pa.Table:
        asks = cell.column("asks").to_numpy()
        sides = [cell.filter(pa.array(own)) for own in (asks, ~asks)]
        if not all(map(len, sides)):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        x, y = (pa.concat_arrays(s.column("apart").chunks) for s in sides)
        (n_x, n_y), (of_x, of_y) = ([s.column(c).to_numpy() for s in sides] for c in ("n", "component"))
        apart = x.value_lengths().to_numpy()[:, None] + y.value_lengths().to_numpy() - 2 * shared_hashes(x, y)
        both = (n_x[:, None] + n_y - apart) // 2
        linked, none = 100 * both >= percent * (both + apart), np.iinfo(np.int64).max
        least_x, least_y, before = of_x, of_y, None
        while before is None or (least_x != before).any():
            before = least_x
            least_y = np.minimum(least_y, np.where(linked, least_x[:, None], none).min(0))
            least_x = np.minimum(least_x, np.where(linked, least_y, none).min(1))
        pairs = np.unique(np.stack([np.concatenate([of_x, of_y]), np.concatenate([least_x, least_y])]), axis=1)
        pairs = pairs[:, pairs[0] != pairs[1]]
        return pa.table({"a": pairs[0], "b": pairs[1]})
    return link


def _saved(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as a written table: Spark knows its size, and joins a small one without moving the other side."""
    path = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _with_hubs(members: DataFrame) -> DataFrame:
    """``a, b`` for the hub ``a`` of each bucket and its other members, each pair once."""
    reach = members.groupBy("set_id").agg(F.sum("size").alias("reach"))
    hubs = members.join(reach, "set_id").groupBy("bucket").agg(F.max_by("set_id", F.struct("reach", -F.col("set_id"))).alias("a"))
    return members.join(hubs, "bucket").where("a <> set_id").select("a", F.col("set_id").alias("b")).distinct()


def _compared(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Compare the full sets of all ``pairs (a, b)``: linked or not, the size of b's set, and the hashes that only one of them has."""
    pairs = _saved(pairs, "pairs")
    wanted = _saved(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "wanted")
    texts = _saved(docs.select("doc_id", "text").join(wanted, "doc_id"), "texts")
    text = lambda x: texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}"))
    return _saved(pairs.join(text("b"), "b").join(text("a"), "a").mapInArrow(_compare(percent), COMPARED_SCHEMA), "compared")


def _links_beside_hubs(compared: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """``a, b``: links between ``groups`` among documents that were compared with the same hub.

    Documents outside their hub's group are compared with all others of that hub, in cells of bounded size.
    """
    of = lambda x: groups.select(F.col("node").alias(x), F.col("component").alias(f"group_{x}"))
    component = F.coalesce("group_b", "b")
    named = compared.join(of("b"), "b", "left").join(of("a"), "a", "left").select(
        "a", "b", "n", "apart", component.alias("component"), (component != F.coalesce("group_a", "a")).alias("asks"))
    parts = lambda own: F.ceil(F.greatest(F.count(F.when(own, 1)) / CELL_ROWS, F.sum(F.when(own, F.size("apart"))) / CELL_HASHES)).cast("int")
    sizes = named.groupBy("a").agg(F.count("*").alias("rows"), parts(F.col("asks")).alias("asking"), parts(F.lit(True)).alias("others"))
    rows = named.join(_saved(sizes.where("rows > 1 AND asking > 0").drop("rows"), "hubs"), "a")
    own = lambda n: F.pmod(F.xxhash64("b"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["a", "n", "apart", "component"]
    cells = rows.where("asks").select(*columns, "asks", own("asking").alias("i"), every("others").alias("j")).unionByName(
        rows.select(*columns, F.lit(False).alias("asks"), own("others").alias("j"), every("asking").alias("i")))
    return cells.groupBy("a", "i", "j").applyInArrow(_link_cell(percent), "a BIGINT, b BIGINT").distinct().checkpoint()


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Returns ``doc_id, n_shingles, component_id, kept``, one row per input row:
    ``component_id`` is the least id that can be reached over links, and that document
    is kept. Documents with equal sets form one node, so copies make no pairs. A text
    without words, or null, has no links. A text
    shorter than a shingle is one shingle. An empty table gives an empty result.
    Only ``doc_id``, expected to be unique, and ``text`` are read.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    path = fresh_dir(spark, "sketches")
    docs.select("doc_id", "text").mapInArrow(_sketches, SKETCH_SCHEMA).write.parquet(path)
    sketches = spark.read.schema(SKETCH_SCHEMA).parquet(path)

    ids = sketches.groupBy("digest").agg(F.min("doc_id").alias("set_id")).where("digest IS NOT NULL").checkpoint()
    sets = sketches.join(ids.select(F.col("set_id").alias("doc_id")), "doc_id").withColumnRenamed("doc_id", "set_id")
    banded = sets.select("set_id", F.explode("bands").alias("bucket"))
    crowded = banded.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = banded.join(crowded, "bucket").checkpoint()

    compared = _compared(_with_hubs(members), docs, percent)
    groups = _saved(components(compared.where("linked")), "groups")
    more = _links_beside_hubs(compared, groups, percent)
    if not more.isEmpty():
        groups = _saved(components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionAll(more)), "groups")

    named = sketches.select("doc_id", "n_shingles", "digest").join(ids, "digest", "left")
    return (named.join(groups, named["set_id"] == groups["node"], "left")
            .withColumn("component_id", F.coalesce("component", "set_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``; the least ``doc_id`` of each group stays."""
    return near_duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the least ``doc_id``."""
    dropped = near_duplicate_groups(docs).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
