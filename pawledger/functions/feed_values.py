"""Parse raw feed strings into typed values. Malformed input never raises, even in ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_replace,
    regexp_substr,
    when,
    zeroifnull,
)

from pawledger.functions.json_nodes import GUARD_CHAR, leaf_text
from pawledger.functions.text import equals_any

# Exclude exponents of magnitude 1000 or more: they underflow to 0 or overflow, and are very slow to cast.
_LEADING_NUMBER_PATTERN = (
    r"^\s*+([+-]?(?>\d+\.?\d*|\.\d+)(?![eE][+-]?0*[1-9]\d{3})(?:[eE][+-]?\d+)?)"
)

_TIMESTAMP_PATTERN = (
    r"^\s*(\d\d?)/(\d\d?)/(?!0000)(\d{4})((?: \d\d?:\d\d(?::\d\d)?)?)\s*\z"
)


def first_non_empty(*paths: str) -> Column:
    """Return the first non-empty field, or null. Empty strings and ``{}`` count as empty; zero does not."""
    cases = (f"WHEN {path} NOT IN ('', '{{}}') THEN {path}" for path in paths)
    return expr(f"replace(CASE {' '.join(cases)} END, '{GUARD_CHAR}')")


def first_non_empty_or_blank(*paths: str) -> Column:
    """Like :func:`first_non_empty`, but return an empty string instead of null so it can be used in a key."""
    return coalesce(first_non_empty(*paths), lit(""))


def parse_feed_number(text: Column | str, decimal_type: str) -> Column:
    """Parse the leading number in a string, so ``12.5 net`` is 12.5 and ``1,200`` is 1.

    Returns 0 if there is no leading number or it overflows ``decimal_type``.
    """
    number = regexp_substr(leaf_text(text), lit(_LEADING_NUMBER_PATTERN)).try_cast(
        decimal_type
    )
    return zeroifnull(number).cast(decimal_type)


def parse_feed_timestamp(path: str) -> Column:
    """Parse ``M/D/YYYY`` with an optional ``H:MM[:SS]``. Returns null for other formats and invalid dates."""
    text = leaf_text(path)
    ymd_text = regexp_replace(text, _TIMESTAMP_PATTERN, "$3-$1-$2$4")
    return when(text.rlike(_TIMESTAMP_PATTERN), ymd_text.try_cast("timestamp_ntz"))


def is_date_only(path: str) -> Column:
    return ~col(path).contains(":")


def parse_feed_boolean(path: str) -> Column:
    return coalesce(equals_any(path, "TRUE"), lit(False))
