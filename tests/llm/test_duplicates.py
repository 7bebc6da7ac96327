"""Exact, near and line de-duplication against brute force on small made-up texts."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from by_document import by_id
from vecshard.llm import exact_dedup, line_dedup, near_dedup


def test_exact_groups(documents):
    texts = ["a", "b", "a", None, "", "A", "a "] + ["hot"] * 50
    got = by_id(exact_dedup.exact_groups(documents(texts), F.col("text"), counters=3))
    for i, text in enumerate(texts):
        same = [j for j, other in enumerate(texts) if (other or "") == (text or "")]
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (same[-1], len(same), i == same[-1])
        assert got[i]["text_sha256"] == sha256((text or "").encode()).hexdigest()
    assert exact_dedup.exact_groups(documents([]), F.col("text")).count() == 0


def test_misra_gries_keeps_every_frequent_digest(spark):
    df = spark.range(1200).select(F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 3 == 1, "warm").otherwise(F.col("id").cast("string")).cast("binary").alias("digest"))
    found = {bytes(r["digest"]) for r in exact_dedup.frequent_digests(df, 5).collect()}
    assert {b"hot", b"warm"} <= found and len(found) <= 5


def _set(text):
    table = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = (text or "").translate(table).split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(documents):
    rng = random.Random(3)
    words = ["w%d" % i for i in range(500)]
    base = [rng.choice(words) for _ in range(150)]
    texts = [None, "", " \n", "one two", "One  TWO", "É x", "é x", " ".join(base)]
    for _ in range(60):  # copies with up to six changed words: near to each other, or only to other copies
        copy = list(base)
        for place in rng.sample(range(0, 150, 10), rng.randint(0, 6)):
            copy[place] = "changed"
        texts.append(" ".join(copy))
    sets = [_set(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            group[i] = min(group[j] for j, b in enumerate(sets) if i == j or a and 100 * len(a & b) >= 85 * len(a | b))
    got = by_id(near_dedup.near_duplicate_groups(documents(texts)))
    assert {i: r["component_id"] for i, r in got.items()} == dict(enumerate(group))
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert near_dedup.near_duplicate_groups(documents([])).count() == 0


def test_all_documents_that_met_one_hub_are_compared(spark, monkeypatch):
    """Made-up versions of one set, none linked to their hub; few of them are alike."""
    monkeypatch.setattr(near_dedup, "CELL_ROWS", 30)
    rng, hub = random.Random(5), set(range(100))
    sets = {0: hub} | {n: hub - set(rng.sample(range(40), 20)) for n in range(1, 120)}
    compared = [(0, n, False, len(s), sorted(hub ^ s)) for n, s in sets.items() if n]
    groups = spark.createDataFrame([(9, 3)], "node BIGINT, component BIGINT")
    links = near_dedup._links_beside_hubs(spark.createDataFrame(compared, near_dedup.COMPARED_SCHEMA), groups, 85)
    group = lambda pairs: {min(g): g for g in _joined(sets, [(9, 3), *pairs])}
    alike = [(a, b) for a in sets for b in sets if 0 < a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    assert alike and len(group(alike)) > 10
    assert group([(r["a"], r["b"]) for r in links.collect()]) == group(alike)


def _joined(nodes, pairs):
    groups = {n: {n} for n in nodes}
    for a, b in pairs:
        groups[a] |= groups[b]
        for n in groups[a]:
            groups[n] = groups[a]
    return groups.values()


def test_sketches_estimate_and_merge():
    from vecshard.llm.text import minima
    values = np.random.default_rng(1).integers(0, 1 << 63, 3000, dtype=np.uint64)
    sketch = lambda x: near_dedup.registers(minima(x, np.array([0]), near_dedup._FACTORS))[:, 0]
    a, b = values[:2000], values[500:2500]
    assert (near_dedup.merge(sketch(a), sketch(b)) == sketch(values[:2500])).all()
    found = near_dedup.estimate_jaccard(sketch(a)[None], sketch(b)[None], np.array([2000]), np.array([2000]))[0]
    assert abs(found - 1500 / 2500) < 0.17


def test_unlike_texts_of_one_bucket_are_compared_too(spark, documents):
    pairs = spark.createDataFrame([(0, 1)], "a BIGINT, b BIGINT")
    found = near_dedup._compared(pairs, documents(["a b c d e f", "u v w x y z"]), 85).collect()
    assert [(r["a"], r["b"], r["linked"], r["n"], len(r["apart"])) for r in found] == [(0, 1, False, 2, 4)]


def test_repeated_runs_go_and_short_ones_stay(documents):
    line = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    run = [line("a", 20), line("b", 20), line("c", 20)]
    texts = ["\n".join([line("x", 9), *run, line("y", 9)]), "\n".join([line("z", 30), *run]), line("a", 20) + "\n" + line("q", 60),
             None, "", "\n".join([line("r", 55), line("r", 55)]), "\n".join(run), "\n".join(["same"] * 120)]
    got = by_id(line_dedup.without_repeated_runs(documents(texts)))
    assert [got[i]["removed_lines"] for i in range(7)] == [0, 3, 0, 0, 0, 1, 3]
    assert got[0]["text"] == texts[0] and got[1]["text"] == line("z", 30) and got[2]["text"] == texts[2]
    assert got[3]["text"] is None and got[5]["text"] == line("r", 55) and got[6]["text"] == ""
    assert got[7]["removed_lines"] == 70  # the first 50 words stay
    assert line_dedup.without_repeated_runs(documents([])).count() == 0


def test_repeats_between_two_later_texts_go(documents):
    run = [" ".join(f"{name}{i}" for i in range(12)) for name in "abcde"]
    for texts in ([run[:4], run, run], [run[1:], run[:4], ["x", *run], ["y", *run, "z"]]):  # the first texts share only 48 words with the others
        got = by_id(line_dedup.without_repeated_runs(documents(["\n".join(t) for t in texts])))
        assert [got[i]["removed_lines"] for i in range(len(texts))] == [0] * (len(texts) - 1) + [5]


def test_short_lines_beside_a_long_repeated_one_go(documents):
    long, short = (" ".join(f"{name}{i}" for i in range(n)) for name, n in (("p", 80), ("c", 20)))
    got = by_id(line_dedup.without_repeated_runs(documents([f"{name}\n{short}\n{long}\n{short}" for name in "qr"])))
    assert (got[0]["removed_lines"], got[1]["removed_lines"], got[1]["text"]) == (0, 3, "r")


def _repeated(texts, least):
    """Positions that any equal run of ``least`` words or more, before them and apart from them, also has."""
    docs = [[(i, line, len(line.split())) for i, line in enumerate(t.split("\n")) if line.split()] for t in texts]
    gone = [set() for _ in docs]
    for d, later in enumerate(docs):
        for e, earlier in enumerate(docs[: d + 1]):
            for p in range(len(later)):
                for q in range(len(earlier) if e < d else p):
                    words = n = 0
                    while p + n < len(later) and q + n < (len(earlier) if e < d else p) and later[p + n][1] == earlier[q + n][1]:
                        words, n = words + later[p + n][2], n + 1
                    if words >= least:
                        gone[d] |= {i for i, *_ in later[p: p + n]}
    return [len(g) for g in gone]


def test_repeated_runs_equal_brute_force(documents):
    rng = random.Random(8)
    lines = ["a b c", "d", "e f", "g h i j k l m", "", "n o", "p  q"]
    texts = ["\n".join(rng.choices(lines[: rng.choice([2, 4, 7])], k=rng.randrange(1, 25))) for _ in range(60)]
    got = by_id(line_dedup.without_repeated_runs(documents(texts), 8))
    assert [got[i]["removed_lines"] for i in range(len(texts))] == _repeated(texts, 8)
