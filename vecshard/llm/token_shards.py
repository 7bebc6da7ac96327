"""Token ids of a corpus in compressed shards that answer rank and select queries.

A shard is a wavelet matrix: one bit plane per bit of a token id, most significant
first, with the tokens reordered stably by that bit before the next plane. Any token
can be read, counted in a range or located without unpacking the rest. Every shard is
one Parquet file of one row, so Spark's committer makes retried tasks safe and any
store that Spark writes to will do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vecshard.llm.subwords import KEPT_WORDS, encoder
from vecshard.llm.text import slices
from vecshard.session import fresh_dir

END_ID = 0
SHARD_BYTES = 8 << 20
BLOCK = 512

SHARD_SCHEMA = ("shard INT, n_tokens BIGINT, planes ARRAY<BINARY>, ranks ARRAY<BINARY>, zeros ARRAY<BIGINT>, "
                "doc_ids BINARY, doc_sizes BINARY")
DOCUMENT_SCHEMA = "shard INT, doc_id BIGINT, before BIGINT, n_tokens BIGINT, ids_crc32 BIGINT"


class WaveletMatrix:
    """Sequence of ids as bit planes. ``ranks`` has the ones before every block of 512 bits."""

    def __init__(self, size: int, planes: list[bytes], ranks: list[bytes], zeros: list[int]):
        self.size, self.zeros = size, [int(z) for z in zeros]
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ranks = [np.frombuffer(r, "<u4") for r in ranks]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> "WaveletMatrix":
        planes, ranks, zeros = [], [], []
        for level in reversed(range(bits)):
            ones = (ids >> level & 1).astype(bool)
            plane = np.packbits(ones)
            counts = np.bitwise_count(np.pad(plane, (0, -len(plane) % (BLOCK // 8)))).reshape(-1, BLOCK // 8).sum(1)
            planes.append(plane.tobytes())
            ranks.append(np.concatenate([[0], np.cumsum(counts)]).astype("<u4").tobytes())
            zeros.append(len(ids) - int(ones.sum()))
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(len(ids), planes, ranks, zeros)

    def _ones(self, level: int, at: int) -> int:
        """Ones before position ``at`` in a plane."""
        block, rest = divmod(at, BLOCK)
        part = np.unpackbits(self.planes[level][block * BLOCK // 8: (at + 7) // 8])[:rest]
        return int(self.ranks[level][block]) + int(part.sum())

    def _bit(self, level: int, at: int) -> int:
        return int(self.planes[level][at >> 3]) >> (7 - (at & 7)) & 1

    def access(self, at: int) -> int:
        """The id at position ``at``."""
        token = 0
        for level, zeros in enumerate(self.zeros):
            bit, ones = self._bit(level, at), self._ones(level, at)
            token, at = token << 1 | bit, zeros + ones if bit else at - ones
        return token

    def _range(self, token: int, low: int, high: int) -> tuple[int, int]:
        for level, zeros in enumerate(self.zeros):
            a, b = self._ones(level, low), self._ones(level, high)
            low, high = (zeros + a, zeros + b) if token >> (len(self.zeros) - 1 - level) & 1 else (low - a, high - b)
        return low, high

    def count(self, token: int, low: int = 0, high: int | None = None) -> int:
        """How often ``token`` occurs in positions ``low`` to ``high``, end exclusive."""
        if token < 0 or token >> len(self.zeros):
            return 0
        a, b = self._range(token, low, self.size if high is None else high)
        return b - a

    def locate(self, token: int, k: int) -> int:
        """Position of the k-th occurrence of ``token``, from 0; -1 beyond the last."""
        if not 0 <= k < self.count(token):
            return -1
        at = self._range(token, 0, self.size)[0] + k
        for level in reversed(range(len(self.zeros))):
            one = token >> (len(self.zeros) - 1 - level) & 1
            at = self._find(level, one, at - self.zeros[level] if one else at)
        return at

    def _find(self, level: int, one: int, k: int) -> int:
        """Position of the k-th one, or zero, of a plane."""
        ranks = self.ranks[level].astype(np.int64)
        before = ranks if one else np.arange(len(ranks)) * BLOCK - ranks
        block = int(np.searchsorted(before[:-1], k, "right")) - 1
        bits = np.unpackbits(self.planes[level][block * BLOCK // 8: (block + 1) * BLOCK // 8])
        return block * BLOCK + int(np.flatnonzero(bits == one)[k - before[block]])

    def all(self) -> np.ndarray:
        """The whole sequence, put back in order plane by plane from the last."""
        ids = np.zeros(self.size, np.uint32 if len(self.zeros) > 16 else np.uint16)
        for level in reversed(range(len(self.zeros))):
            ones = np.unpackbits(self.planes[level], count=self.size).view(bool)
            earlier = np.empty_like(ids)
            earlier[~ones], earlier[ones] = ids[: self.zeros[level]], ids[self.zeros[level]:]
            ids = earlier | ones.astype(ids.dtype) << ids.dtype.type(len(self.zeros) - 1 - level)
        return ids


def _shard_rows(tokenizer: str | None, kept_words: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, ids, doc_ids, sizes = encoder(tokenizer, kept_words=kept_words), [], [], []
        for batch in batches:
            texts = batch.column("text")
            for a, b in slices(texts):
                part, n = coder.encode([t or "" for t in texts[a:b].to_pylist()], END_ID)
                ids.append(part.astype(np.uint32 if coder.size > 1 << 16 else np.uint16))
                sizes.append(n)
            doc_ids.append(batch.column("doc_id").to_numpy(zero_copy_only=False).astype("<i8"))
        if ids:
            matrix = WaveletMatrix.build(np.concatenate(ids), (coder.size - 1).bit_length())
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([TaskContext.get().partitionId()], pa.int32()), "n_tokens": pa.array([matrix.size], pa.int64()),
                "planes": pa.array([[p.tobytes() for p in matrix.planes]], pa.list_(pa.binary())),
                "ranks": pa.array([[r.tobytes() for r in matrix.ranks]], pa.list_(pa.binary())),
                "zeros": pa.array([matrix.zeros], pa.list_(pa.int64())),
                "doc_ids": pa.array([np.concatenate(doc_ids).tobytes()], pa.binary()),
                "doc_sizes": pa.array([np.concatenate(sizes).astype("<i8").tobytes()], pa.binary())})
    return build


def write_token_shards(docs: DataFrame, path: str, tokenizer: str | None = None, shard_bytes: int = SHARD_BYTES, kept_words: int = KEPT_WORDS) -> None:
    """Encode ``doc_id, text`` and write shards in ascending ``doc_id`` order to a new folder.

    Every text is encoded whole and ends with id 0; a null text is empty. Rows with
    equal ids stay side by side. An empty table writes a folder without shards. The
    shards hold about ``shard_bytes`` of text each, or one longer text. Python workers keep the
    ids of ``kept_words`` words; fewer take less memory and more time.
    """
    rows = docs.select("doc_id", "text")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = rows.repartitionByRange(-(-total // shard_bytes) or 1, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_shard_rows(tokenizer, kept_words), SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = WaveletMatrix(row["n_tokens"], row["planes"], row["ranks"], row["zeros"]).all().astype("<u4")
            sizes = np.frombuffer(row["doc_sizes"], "<i8")
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array(np.full(len(sizes), row["shard"], np.int32)), "doc_id": pa.array(np.frombuffer(row["doc_ids"], "<i8")),
                "before": pa.array(ends - sizes), "n_tokens": pa.array(sizes),
                "ids_crc32": pa.array([zlib.crc32(ids[e - n: e]) for e, n in zip(ends, sizes)], pa.int64())})


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents found in the shards: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before; the checksum is over the
    document's ids as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("shard", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("offset"))
    return (shards.mapInArrow(_documents, DOCUMENT_SCHEMA).join(offsets, "shard")
            .select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"))


def count_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Occurrences of one id in every shard, ``shard, n, first_at``, from rank and select alone."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                matrix = WaveletMatrix(row["n_tokens"], row["planes"], row["ranks"], row["zeros"])
                yield pa.RecordBatch.from_pydict({"shard": pa.array([row["shard"]], pa.int32()), "n": pa.array([matrix.count(token)], pa.int64()),
                                                  "first_at": pa.array([matrix.locate(token, 0)], pa.int64())})
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path).select("shard", "n_tokens", "planes", "ranks", "zeros")
    return shards.mapInArrow(count, "shard INT, n BIGINT, first_at BIGINT")


def token_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write ``documents`` as token shards to a fresh work folder and list what the files hold."""
    return encoded_documents(spark, spark.read.parquet(f"{source_dir}/documents.parquet"))


def encoded_documents(spark: SparkSession, docs: DataFrame, kept_words: int = KEPT_WORDS) -> DataFrame:
    """Write ``docs`` as token shards to a fresh work folder and list what the files hold."""
    path = fresh_dir(spark, "token-shards")
    write_token_shards(docs, path, kept_words=kept_words)
    return read_token_documents(spark, path)
