"""URL parsing, manual allow/block rules, and heuristic junk labels for fetched pages."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    struct,
    translate,
    when,
)

from pawledger.llm.corpus import sanitize_text

ALLOW, BLOCK = "allow", "block"

# Keywords common in the URLs of gambling, pharmacy spam and adult sites.
SPAM_WORDS = (
    "casino",
    "poker",
    "slots",
    "bet",
    "bets",
    "betting",
    "pills",
    "viagra",
    "porn",
    "xxx",
    "escort",
)
MIN_PAGE_WORDS = 50

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LONG_ID = r"(?<![0-9A-Za-z])(?:\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}|\p{XDigit}{16,}+)(?![0-9A-Za-z])"
# An unclosed element matches to the end of the input, so no part of a page is scanned twice.
_MARKUP = r"(?is:<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[^<>]*+>?))"
_NEXT_VISIBLE_WORD = rf"(?:\s++|{_MARKUP})*+[^\s<]++"


class UrlRule(NamedTuple):
    """An allow/block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url_col: str = "url") -> Column:
    """Extract the text from the first ``://`` to the path, query or fragment, ASCII-lowercased; empty if absent."""
    host = regexp_extract(sanitize_text(url_col), _HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url_col: str = "url") -> Column:
    """Extract the URL path, excluding the query and fragment, without normalizing it."""
    return regexp_extract(sanitize_text(url_col), _HOST_AND_PATH, 2)


def normalize_path_segments(path: Column) -> Column:
    """Split a path into segments, replacing numbers, UUIDs and hashes with ``#`` and percent-encoding literal wildcards."""
    normalized = regexp_replace(path, rf"{_LONG_ID}|[0-9]+", "#")
    for character in "*{":
        normalized = replace(normalized, lit(character), lit(f"%{ord(character):X}"))
    return array_remove(split(normalized, "/"), "")


def find_matching_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null. Ties go to the first rule."""
    matched_rule = when(
        lit(False), lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_struct = struct(
            lit(rule.host + rule.path).alias("name"), lit(rule.verdict).alias("verdict")
        )
        matched_rule = matched_rule.when(is_match, rule_struct)
    return matched_rule


def label_pages(pages: DataFrame, min_words: int = MIN_PAGE_WORDS) -> DataFrame:
    """Return heuristic labels (``url``, ``junk``) for fetched ``pages``, for use when no manual labels exist.

    A page is junk if it has fewer than ``min_words`` visible words or its URL contains one of the
    :data:`SPAM_WORDS`. Otherwise, a page with null ``html`` was not fetched and gets a null label.
    """
    host_and_path = lower(concat(extract_host(), extract_path()))
    has_spam_word = host_and_path.rlike(
        rf"(?<![a-z])(?:{'|'.join(SPAM_WORDS)})(?![a-z])"
    )
    has_enough_words = col("html").rlike(rf"\A(?:{_NEXT_VISIBLE_WORD}){{{min_words}}}+")
    return pages.select("url", (has_spam_word | ~has_enough_words).alias("junk"))
