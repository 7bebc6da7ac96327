"""Validation and parsing of embedding export lines as column expressions.

An export line is ``item_id<TAB>v1,v2,...``. The item id is the text before the
first tab, kept verbatim. The vector field runs from after the first tab to the
next tab or the end of the line; later fields are ignored. Trailing commas are
dropped, the rest splits on commas, and each element, stripped of surrounding
white space, must be a decimal number whose double is finite.

A line that fails gets the first reason that applies, in this order:

- ``no_vector``: no tab, or an empty vector field after dropping trailing commas;
- ``not_a_number``: an element is neither a decimal number nor a signed
  ``NaN`` / ``Infinity`` spelling;
- ``not_finite``: an element is ``NaN`` / ``Infinity`` or overflows a double;
- ``wrong_dimension``: the element count differs from the expected dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction or a bare
# fraction, and an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Spellings of non-finite values that a double parser would accept.
NON_FINITE_PATTERN = r"^[+-]?(NaN|Infinity)\z"
# Leading or trailing white space of an element, carriage returns included.
EDGE_SPACE_PATTERN = r"^\s+|\s+\z"
# A whole vector field of such numbers, comma-separated, each with optional
# surrounding white space. Groups are non-capturing and every quantifier is
# possessive: no number or space run can give characters back to a comma, so
# nothing is lost, and the match runs as a loop, not a recursion, on long lines.
FIELD_PATTERN = (
    r"^\s*+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+"
    r"(?:,\s*+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+)*+\z"
)

# A number that is finite whatever its digits are: 200 of them and an exponent of 99 at most.
_SURE_NUMBER = r"\s*+[+-]?(?:[0-9]{1,200}+(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]{1,2}+)?\s*+"

REASONS = ("no_vector", "not_a_number", "not_finite", "wrong_dimension")
DEFAULT_DIM = 32

_INF = float("inf")


def item_id(line: Column) -> Column:
    """Text before the first tab; null when the line has no tab."""
    return F.when(F.instr(line, "\t") > 0, F.substring_index(line, "\t", 1))


def vector_field(line: Column) -> Column:
    """The field after the first tab, up to the next tab; null without a tab."""
    return F.get(F.split(line, "\t", 3), 1)


def vector_text(line: Column) -> Column:
    """The vector field without its trailing commas; null without a tab."""
    return F.rtrim(vector_field(line), F.lit(","))


def vector_numbers(line: Column) -> Column:
    """Each comma-separated element of the vector field cast to double (null if it fails).

    The cast skips the white space around a number, so only valid lines need no
    further cleaning; ``is_valid_line`` says which lines those are.
    """
    return F.split(vector_text(line), ",").try_cast("array<double>")


def _all_finite(nums: Column) -> Column:
    return F.forall(nums, lambda x: x.isNotNull() & (F.abs(x) != F.lit(_INF)))


def _surely_valid(text: Column, dim: int) -> Column:
    """True for nearly all valid fields: one pattern finds ``dim`` numbers that cannot overflow a double."""
    return text.rlike(rf"^{_SURE_NUMBER}(?:,{_SURE_NUMBER}){{{dim - 1}}}+\z")


def is_valid_line(line: Column, dim: int = DEFAULT_DIM) -> Column:
    """True when the line has an id field, ``dim`` decimal numbers and all are finite doubles.

    One pattern checks the whole field. Only when it leaves a doubt are the numbers looked at.
    """
    text = vector_text(line)
    return text.isNotNull() & (
        _surely_valid(text, dim)
        | (
            (text != "")
            & text.rlike(FIELD_PATTERN)
            & (F.size(F.split(text, ",")) == F.lit(dim))
            & _all_finite(vector_numbers(line))
        )
    )


def _element_reason(elems: Column) -> Column:
    """Reason for a field whose elements are not all finite decimals: the worst element code.

    Element codes: 0 finite decimal, 1 not a number, 2 a spelling of a non-finite value.
    Only lines that fail the whole-field pattern reach this per-element check.
    """
    codes = F.transform(
        elems,
        lambda e: F.when(F.regexp_replace(e, EDGE_SPACE_PATTERN, "").rlike(DECIMAL_PATTERN), F.lit(0))
        .when(F.regexp_replace(e, EDGE_SPACE_PATTERN, "").rlike(NON_FINITE_PATTERN), F.lit(2))
        .otherwise(F.lit(1)),
    )
    return F.when(F.array_contains(codes, 1), F.lit("not_a_number")).otherwise(F.lit("not_finite"))


def line_reason(line: Column, dim: int = DEFAULT_DIM) -> Column:
    """The first reason the line fails, or null for a valid line."""
    text = vector_text(line)
    elems = F.split(text, ",")
    return (
        F.when(_surely_valid(text, dim), F.lit(None).cast("string"))
        .when(text.isNull() | (text == ""), F.lit("no_vector"))
        .when(~text.rlike(FIELD_PATTERN), _element_reason(elems))
        .when(~_all_finite(vector_numbers(line)), F.lit("not_finite"))
        .when(F.size(elems) != F.lit(dim), F.lit("wrong_dimension"))
    )


def with_line_checks(df: DataFrame, line_col: str = "line", dim: int = DEFAULT_DIM) -> DataFrame:
    """Add ``item_id``, ``vector`` and ``reason`` columns for the lines of ``line_col``.

    ``reason`` is null for a valid line, whose ``vector`` then holds its doubles.
    """
    line = F.col(line_col)
    checked = df.select(
        *[F.col(c) for c in df.columns],
        item_id(line).alias("item_id"),
        vector_numbers(line).alias("_nums"),
        line_reason(line, dim).alias("reason"),
    )
    return checked.select(
        *[F.col(c) for c in df.columns],
        "item_id",
        F.when(F.col("reason").isNull(), F.col("_nums")).alias("vector"),
        "reason",
    )
