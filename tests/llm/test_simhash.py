"""SimHash groups against a brute-force comparison of all pairs. All texts are made up for the tests."""

from __future__ import annotations

import re

import numpy as np
from by_document import by_id
from pyspark.sql import functions as F
from xxhash import xxh64

from vecshard.llm import simhash


def slow_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i: i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints: dict[int, int]) -> dict[int, int]:
    """Least id that each id can reach over fingerprints at most two bits apart."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            least = min(group[j] for j, b in prints.items() if (a ^ b).bit_count() <= 2)
            changed, group[i] = changed or least < group[i], min(least, group[i])
    return group


def test_groups_equal_brute_force(documents):
    words = "Oak ash ELM fir yew Äpfel beech".split()
    rng = np.random.default_rng(7)
    base = [" ".join(rng.choice(words, 400)) for _ in range(3)]
    texts = [None, "", " \t\n", "one", "One  two", "one two", "one two three x"]
    for text in base:
        texts += [text, text, text + " end"]
        for _ in range(12):
            changed = text.split()
            changed[rng.integers(400)] = "new"
            texts.append("\n".join(changed))
    found = by_id(simhash.simhash_groups(documents(texts)))
    prints = {i: slow_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r["fingerprint"] for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    groups = slow_groups(prints)
    assert {i: r["component_id"] for i, r in found.items()} == groups
    assert len(set(groups.values())) < len(set(prints.values()))


def test_crowded_halves_lose_no_pair(spark):
    """Over 529 fingerprints with one upper half, and over 33 beside it, are looked up one by one."""
    rng = np.random.default_rng(3)
    upper, lower = 0x9234567800000000, 0x0F0F0F0F
    alike = {upper | int(x) for x in rng.integers(0, 1 << 11, 1200)}
    alike |= {upper ^ 1 << 63 | int(x) for x in rng.integers(0, 1 << 11, 60)} | {upper ^ 1 << 32 | int(x) for x in rng.integers(0, 1 << 9, 30)}
    alike |= {int(x) << 32 | lower for x in rng.integers(0, 1 << 11, 1200)} | {0, 1, (1 << 64) - 1}
    prints = np.array(sorted(alike), np.uint64)
    found = simhash.near_fingerprints(spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "bits BIGINT"))
    pairs = {frozenset(np.array([r["a"], r["b"]], np.int64).view(np.uint64).tolist()) for r in found.collect()}
    near = np.argwhere(np.triu(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2, 1))
    assert pairs == {frozenset((int(prints[i]), int(prints[j]))) for i, j in near}


def test_empty_table_and_one_hot_text(documents):
    assert simhash.simhash_groups(documents(["x"]).where(F.lit(False))).count() == 0
    found = by_id(simhash.simhash_groups(documents(["a b c d"] * 40 + ["other words here"])))
    assert [found[i]["component_id"] for i in range(41)] == [0] * 40 + [40]
