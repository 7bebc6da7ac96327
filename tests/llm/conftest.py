"""Small document tables for the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import pytest

SCHEMA = "text STRING, extra STRING, doc_id BIGINT, lang STRING, source STRING, n_chars BIGINT, size INT, digest STRING"


@pytest.fixture(scope="session")
def documents(spark):
    """``documents(texts, sources)``: a table with ids from 0 and extra columns whose names clash with results."""
    def make(texts, sources=None):
        sources = sources or ["s"] * len(texts)
        return spark.createDataFrame([(t, None, i, "en", s, None, -1, "x") for i, (t, s) in enumerate(zip(texts, sources))], SCHEMA)
    return make
