"""Vector expressions on ``ARRAY<DOUBLE>`` columns: text rendering and norms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal as Spark and most exporters spell doubles, e.g. 0.5, -1.0E-4.
VECTOR_TEXT_ELEMENT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A bracketed, comma-separated list with at least one element and no spaces.
VECTOR_TEXT_PATTERN = r"^\[[^\[\]\s]+\]\z"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_vector(vector: Column | str) -> Column:
    """Render a vector as ``[a,b,...]`` with no spaces.

    Each element is Spark's text for the double, which parses back to exactly the
    same value (for example ``1.0E-4``).
    """
    v = _as_col(vector)
    return F.concat(F.lit("["), F.array_join(F.transform(v, lambda x: x.cast("string")), ","), F.lit("]"))


def parse_vector_text(text: Column | str) -> Column:
    """Read ``[a,b,...]`` back into doubles; anything else gives null, never an error."""
    t = _as_col(text)
    elems = F.split(F.substring(t, 2, F.length(t) - 2), ",")
    nums = F.transform(elems, lambda e: F.when(e.rlike(VECTOR_TEXT_ELEMENT_PATTERN), e.try_cast("double")))
    ok = t.rlike(VECTOR_TEXT_PATTERN) & F.forall(
        nums, lambda x: x.isNotNull() & (F.abs(x) != F.lit(float("inf")))
    )
    return F.when(ok, nums)


def is_finite_vector(vector: Column | str) -> Column:
    """True for a vector with elements that are all finite numbers; false for a null or empty one."""
    v = _as_col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return v.isNotNull() & (F.size(v) > 0) & F.coalesce(finite, F.lit(False))


def squared_norm(vector: Column | str) -> Column:
    v = _as_col(vector)
    return F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x)


def norm(vector: Column | str) -> Column:
    return F.sqrt(squared_norm(vector))
