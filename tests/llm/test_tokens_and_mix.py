"""Token shards, language scores and source mixing on small made-up texts."""

from __future__ import annotations

import os
import tempfile
import zlib
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from by_document import by_id
from vecshard.llm import attention, lm_score, mixing, subwords, token_shards

TEXTS = ["plain words here", None, "", " lead", "trail \n", "two  spaces\n\nbreak", "tab\there", "é à ü\nß", "x" * 3000, "it's 12,000 <|endoftext|> ok", "no break", "a\nb c\nd", "plain words here"]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], subwords.MODEL_FILE))


def test_shards_hold_the_library_ids(spark, documents, library):
    path = tempfile.mkdtemp() + "/shards"
    token_shards.write_token_shards(documents(TEXTS), path, shard_bytes=1000)
    got, start = by_id(token_shards.read_token_documents(spark, path)), 0
    for i, text in enumerate(TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (got[i]["start"], got[i]["n_tokens"], got[i]["ids_crc32"]) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    counts = token_shards.count_token(spark, path, 0).agg(F.sum("n")).first()[0]
    assert counts == len(TEXTS)
    empty = tempfile.mkdtemp() + "/shards"
    token_shards.write_token_shards(documents([]), empty)
    assert token_shards.read_token_documents(spark, empty).count() == 0


def test_wavelet_matrix_answers():
    ids = np.random.default_rng(0).integers(0, 37, 2000).astype(np.uint16)
    matrix = token_shards.WaveletMatrix.build(ids, 6)
    assert (matrix.all() == ids).all()
    for at in (0, 511, 512, 1999):
        assert matrix.access(at) == ids[at]
    for token in (0, 5, 36, 40):
        places = np.flatnonzero(ids == token)
        assert matrix.count(token, 100, 1500) == ((places >= 100) & (places < 1500)).sum()
        assert [matrix.locate(token, k) for k in range(len(places) + 1)] == [*places, -1]


def test_ranks_and_tokenizer_files_agree():
    whole = [t or "" for t in TEXTS if "<|" not in (t or "")]
    a, b = (subwords.encoder(file=f).encode(whole, 0) for f in (subwords.MODEL_FILE, subwords.RANKS_FILE))
    assert (a[0] == b[0]).all() and (a[1] == b[1]).all()


def test_attention_chances_sum_to_one_and_use_the_past():
    ids = np.tile(np.arange(1, 21), 200)
    model = attention.fit_attention(ids, np.bincount(ids, minlength=30), steps=150)
    for n in (1, 16, 17, 40):
        past = ids[:n]
        after = model.score(np.concatenate([np.append(past, k) for k in range(30)]), np.full(30, n + 1)) - model.score(past, np.array([n]))[0]
        assert (10**after).sum() == pytest.approx(1, abs=1e-3)  # single precision
    assert model.score(ids[:400], np.array([400]))[0] > 400 * log10(1 / 20)


def test_counted_sequences_give_chances_and_help():
    rng = np.random.default_rng(2)
    # More ids than classes, so that classes hold several ids.
    texts = [np.append((rng.integers(200) + np.cumsum(rng.choice([1, 2], 12, p=[0.9, 0.1]))) % 199 + 1, 0) for _ in range(300)]
    ids, sizes = np.concatenate(texts), np.full(300, 13)
    followed = tuple(np.unique(attention.sequences(ids, sizes, n), return_counts=True) for n in (1, 2))
    assert attention.sequences(np.array([7, 0, 5, 6, 0]), np.array([2, 3])).tolist() == [7, 7 << 16, 5, 5 << 16 | 6, 5 << 32 | 6 << 16]
    counts = np.bincount(ids, minlength=200)
    plain, counted = (attention.fit_attention(ids, counts, f, steps=60) for f in ((), followed))
    past = texts[0][:5]
    after = counted.score(np.concatenate([np.append(past, k) for k in range(200)]), np.full(200, 6)) - counted.score(past, np.array([5]))[0]
    assert (10**after).sum() == pytest.approx(1, abs=1e-3)  # single precision
    assert counted.score(ids, sizes).sum() > plain.score(ids, sizes).sum()


def test_rare_sequences_count_like_frequent_ones(spark, documents):
    rng = np.random.default_rng(3)
    parts = [np.append(rng.integers(1, 9, 12), 0) for _ in range(80)]
    ids, sizes = np.concatenate(parts), np.full(80, 13)
    classes, counts = np.arange(9) % 2, np.bincount(ids[:780], minlength=9)
    share = (counts + 0.5) / np.bincount(classes, counts + 0.5)[classes]
    want = attention.Shares(share)
    for n in (1, 2):
        want = attention.Continuations(*np.unique(attention.sequences(ids[:780], sizes[:60], n), return_counts=True), n, classes, want)
    keys = np.unique(attention.sequences(ids, sizes))
    seen = dict(zip(*np.unique(attention.sequences(ids[:780], sizes[:60]), return_counts=True)))
    triples = spark.createDataFrame([(int(k), int(seen.get(k, 0))) for k in keys], "key BIGINT, n BIGINT")
    pairs = triples.groupBy(F.expr("key & 4294967295").alias("key")).agg(F.sum("n").alias("n"))
    known = spark.createDataFrame([(i, int(classes[i]), float(share[i])) for i in range(9)], "key BIGINT, class BIGINT, chance DOUBLE")
    got = {r["key"]: r["chance"] for r in lm_score.sequence_chances(triples, lm_score.sequence_chances(pairs, known, 1), 2).collect()}
    assert [got[int(k)] for k in keys] == pytest.approx(want.chance(keys).tolist(), rel=1e-5)
    words = "time year people way day man thing woman life child".split()
    docs = documents([" ".join(rng.choice(words, 20)) for _ in range(60)] + [None]).withColumn("held_out", F.col("doc_id") % 5 == 1)
    few, all_ = (by_id(lm_score.attention_scores(docs, 1, frequent)) for frequent in (5, 100_000))
    assert len(few) == 61 and all(few[i]["score"] == pytest.approx(r["score"], rel=1e-5) for i, r in all_.items())


def test_word_scores(documents):
    texts = ["a b a", "A c", None, "", "new words", "a"] * 5
    got = by_id(lm_score.score_texts(documents(texts)))
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in range(len(texts))}
    tokens = {i: (t or "").lower().split() + ["end of text"] for i, t in enumerate(texts)}
    train = [w for i, t in tokens.items() if not held[i] for w in t]
    for i, own in tokens.items():
        want = sum(log10((train.count(w) + 0.5) / (len(train) + 0.5 * (len(set(train)) + 1))) for w in own)
        assert got[i]["base_score"] == pytest.approx(want)
        assert (got[i]["held_out"], got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (held[i], len(own), sum(w in train for w in own), len(train))
        assert got[i]["score"] < 0


def test_ids_outside_the_first_texts_are_learnt(documents):
    words = "time year people way day man thing woman life child world school state family student group country problem hand part".split()
    rng = np.random.default_rng(4)
    texts = [" ".join(rng.choice(words[i % 4 * 5: i % 4 * 5 + 5], 40)) for i in range(200)]
    got = by_id(lm_score.attention_scores(documents(texts).withColumn("held_out", F.lit(False)), 1))
    assert min(r["score"] for r in got.values()) > 41 * log10(0.01 / 2 / len(words))  # never far below a word's share


def test_mix_meets_targets(documents):
    rng = np.random.default_rng(5)
    sources = ["a"] * 300 + ["b"] * 40 + [None] * 5 + ["c"] * 60
    texts = [None if i % 50 == 0 else "w " * int(rng.integers(1, 60)) for i in range(len(sources))]
    rows = list(by_id(mixing.mix_sources(documents(texts, sources), F.col("text"), F.col("source"))).values())
    sizes, weights = {}, {"a": 1, "b": 2, "c": 3, None: 1}
    for text, source in zip(texts, sources):
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    target, total = {}, sum(sizes.values())
    while True:  # hold sources at three times their size and share the rest again
        rest = {s: w for s, w in weights.items() if s not in target}
        shares = {s: (total - sum(target.values())) * w / sum(rest.values()) for s, w in rest.items()}
        over = {s: 3.0 * sizes[s] for s in rest if shares[s] > 3 * sizes[s]}
        if not over:
            target |= shares
            break
        target |= over
    for source in weights:
        own = [r for r in rows if sources[r["doc_id"]] == source]
        assert own[0]["target"] == pytest.approx(target[source]) and own[0]["source_size"] == sizes[source]
        assert abs(sum(r["taken"] for r in own) - target[source]) <= 3
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    assert mixing.mix_sources(documents([]), F.col("text"), F.col("source")).count() == 0
    assert mixing.mix_sources(documents([None, ""]), F.col("text"), F.col("source")).agg(F.sum("taken")).first()[0] == 0
