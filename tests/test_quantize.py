"""Product quantization against a NumPy version."""

import numpy as np

from vecshard.operators import quantize as OQ


def test_codes_and_error_match_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 4)).round(3)
    start = [(i, x[i].tolist()) for i in range(3)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "item_index BIGINT, vector ARRAY<DOUBLE>")
    books = OQ.train_codebooks(rows, start, parts=2)
    found = {r["item_index"]: r for r in OQ.quantize(rows, books).collect()}
    assert len(found) == len(x)
    codes, joined = [], []
    for p in range(2):
        part, words = x[:, 2 * p: 2 * p + 2], x[:3, 2 * p: 2 * p + 2]
        for _ in range(20):
            best = ((part[:, None] - words) ** 2).sum(2).argmin(1)
            moved = np.array([part[best == j].mean(0) if (best == j).any() else words[j] for j in range(3)])
            step, words = np.sqrt(((moved - words) ** 2).sum(1)).max(), moved
            if step <= 1e-4:
                break
        best = ((part[:, None] - words) ** 2).sum(2).argmin(1)
        codes.append(best)
        joined.append(words[best])
    error = np.sqrt(((x - np.hstack(joined)) ** 2).sum(1))
    for i in range(len(x)):
        assert found[i]["codes"] == [int(c[i]) for c in codes]
        assert abs(found[i]["error"] - error[i]) < 1e-9
