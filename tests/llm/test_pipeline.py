"""The corpus pipeline on small made-up tables with nulls, repeated texts and columns whose names clash."""

from __future__ import annotations

import random

import corpus_pipeline

DOCUMENTS = "doc_id BIGINT, text STRING, source STRING, copy STRING, copies INT, component_id BIGINT, item BIGINT, toxic BOOLEAN"


def _tables(spark, folder, docs, labels, items):
    spark.createDataFrame(docs, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id BIGINT, toxic INT").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id STRING, text STRING").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_every_stage_takes_effect_and_keeps_columns(spark, tmp_path):
    rng = random.Random(2)
    words = lambda n, kind: " ".join(f"{kind}{rng.randrange(400)}" for _ in range(n))
    leak, copied = words(30, "q"), words(80, "c")
    texts = [words(60, "w") for _ in range(90)] + [copied, copied + " end", f"{words(40, 'w')} {leak} {words(40, 'w')}", None, ""]
    texts += [words(40, "w") + " vile nasty filth" * 3 for _ in range(60)]  # made-up words that stand for abuse
    docs = [(i, t, [None, "a", "b"][i % 3], "x", 1, 5, 7, None) for i, t in enumerate(texts)]
    labels = [(i, int("vile" in (t or ""))) for i, t in enumerate(texts)]
    folder = _tables(spark, tmp_path / "in", docs, labels, [("i", leak), ("none", None)])
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        done = stage(spark, docs, folder)
        if name != "token_shards":
            assert done.schema == docs.schema
        done.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        kept[name] = [r["doc_id"] for r in docs.select("doc_id").collect()]
    clean = set(range(95))
    assert set(kept["toxicity"]) == clean
    assert set(kept["near_duplicates"]) == clean - {91}
    assert set(kept["decontamination"]) == clean - {91, 92}
    assert set(kept["source_mix"]) <= set(kept["decontamination"])
    assert sorted(kept["token_shards"]) == sorted(kept["source_mix"])


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, _tables(spark, tmp_path / "in", [], [], [])).count() == 0
