"""Helper for tests that look at single documents."""

from __future__ import annotations


def by_id(df) -> dict:
    """Rows of a result by their ``doc_id``."""
    return {r["doc_id"]: r for r in df.collect()}
