"""String helpers. As in the practice system, comparisons ignore case but not surrounding whitespace."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, expr, lit, lower, nullif

WHITESPACE = " \t\n\v\f\r"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace. Spark's ``trim`` would leave tabs and line breaks."""
    return btrim(text, lit(WHITESPACE))


def is_non_empty(column: str) -> Column:
    """Check that the column is neither null nor an empty string."""
    return col(column) != ""


def blank_as_null(column: str) -> Column:
    return nullif(column, lit(""))


def equals_any(column: str, *values: str) -> Column:
    """Check whether the column equals any of the values. Booleans compare as the strings ``true`` and ``false``."""
    return lower(col(column).cast("string")).isin([value.lower() for value in values])


def contains(column: str, substring: str) -> Column:
    """Check whether the column contains the literal substring, ignoring word boundaries."""
    return lower(column).contains(lower(lit(substring)))


def first_matching_label(column: str, rules: Mapping[str, Sequence[str]]) -> Column:
    """Return the first label in ``rules`` with a keyword that occurs in the column, or null.

    Substring checks are several times faster than a regex alternation. They are built as a SQL string
    because composing dozens of them with the Column API takes thousands of JVM calls.
    """
    cases = (
        f"WHEN {_contains_any_sql(column, keywords)} THEN {_quote_sql_literal(label)}"
        for label, keywords in rules.items()
    )
    return expr(f"CASE {' '.join(cases)} END")


def _contains_any_sql(column: str, substrings: Sequence[str]) -> str:
    return " OR ".join(
        f"contains(lower(`{column}`), {_quote_sql_literal(substring.lower())})"
        for substring in substrings
    )


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
