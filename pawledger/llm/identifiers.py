"""Extract fixed-format identifiers, candidate identifiers and their context patterns from a single text."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import xxhash

BASE_KINDS = ("email", "ip", "card", "phone")

# Placeholders for identifier shapes in context patterns. A pattern applies only to strings of its own shape.
CODE = "<>"
SHORT_CODE = "<short>"
NAME = "<name>"
WORD = "<word>"

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
_IP_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# A code contains a digit, @ or _. It is either digit groups with separators or a word with internal punctuation.
# Each digit group has its own lookahead, so a long run of groups is scanned only once.
_CODE_HINT_RE = re.compile(r"[0-9@_]")
_DIGIT_GROUP_PATTERN = r"[0-9]++(?:[./-][0-9]++)*+(?![\w@])"
_CODE_OR_WORD_RE = re.compile(
    rf"[+(]?{_DIGIT_GROUP_PATTERN}(?:(?:\) ?| \(?){_DIGIT_GROUP_PATTERN})*+|\w++(?:[.@+/-]\w++)*+"
)
_FULL_CODE_LENGTH = 6
# Dates and amounts have fewer alphanumeric characters than this, so a longer code is unlikely to recur by chance.
_MIN_DISTINCTIVE_LENGTH = 9
_NON_DIGIT_RE = re.compile(r"[^0-9]")
_TOKEN_RE = re.compile(r"[^\W\d_]++|\d++|\S")


class SeedMatcher:
    """Case-insensitive token trie for matching known identifiers of any shape."""

    def __init__(self, values: Iterable[str] = ()):
        self.shapes, self._tree = {CODE}, {}
        for value in filter(str.strip, values):
            self.shapes.add(_classify_shape(value.strip()))
            node = self._tree
            for token in _TOKEN_RE.findall(value):
                node = node.setdefault(token.lower(), {})
            node[None] = True

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield ``(start, end)`` for each occurrence of a seed that is not part of a longer word."""
        partial_matches = []
        for token in _TOKEN_RE.finditer(text) if self._tree else ():
            start, end = token.span()
            if not text[start - 1 : start].isalnum():
                partial_matches.append((start, self._tree))
            partial_matches = [
                (match_start, node[token[0].lower()])
                for match_start, node in partial_matches
                if token[0].lower() in node
            ]
            yield from (
                (match_start, end)
                for match_start, node in partial_matches
                if None in node and not text[end : end + 1].isalnum()
            )


def find_base_spans(text: str) -> list[tuple[int, int, str]]:
    """Return ``(start, end, kind)`` for every email address, IP address, card number and international phone number.

    Matches of each kind are leftmost and non-overlapping. A match that fails validation is discarded,
    and its substrings are not retried. Runs in time linear in the text length.
    """
    spans = [(start, end, "email") for start, end in _find_email_spans(text)]
    for kind, regex, is_valid in (
        ("ip", _IP_RE, _is_ip),
        ("card", _CARD_RE, _is_card),
        ("phone", _PHONE_RE, _is_phone),
    ):
        spans += [
            (*match.span(), kind)
            for match in regex.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def mentions(text: str, seeds: SeedMatcher) -> list[dict]:
    """Return the base spans, seed matches and candidates with a seed's shape, each with its context patterns.

    Only base spans have a ``kind``. Strings whose shape matches no seed are skipped, because a pattern for
    that shape could never be trusted.
    """
    if seeds.shapes == {CODE} and not _CODE_HINT_RE.search(text):
        return []
    spans, base_span_mask, reversed_text = (
        find_base_spans(text),
        bytearray(len(text)),
        text[::-1],
    )
    for start, end, _ in spans:
        base_span_mask[start:end] = b"\1" * (end - start)
    candidate_spans = sorted(
        set(chain(seeds.spans(text), _find_candidate_spans(text, seeds.shapes)))
    )
    spans += [
        (start, end, None)
        for start, end in candidate_spans
        if 1 not in base_span_mask[start:end]
    ]
    return [
        {
            "start": start,
            "end": end,
            "kind": kind,
            "instance": hash_identifier(text[start:end]),
            "distinctive": _is_distinctive(text[start:end]),
            "patterns": _extract_context_patterns(text, reversed_text, start, end),
        }
        for start, end, kind in spans
    ]


def hash_identifier(value: str) -> int:
    """Hash an identifier to a signed 64-bit integer, ignoring case and spacing between tokens but not punctuation."""
    return (
        xxhash.xxh64_intdigest(" ".join(_TOKEN_RE.findall(value.lower())).encode())
        - 2**63
    )


def _classify_shape(value: str) -> str:
    if _CODE_HINT_RE.search(value):
        return CODE if len(value) >= _FULL_CODE_LENGTH else SHORT_CODE
    return NAME if value[0].isupper() else WORD


def _is_distinctive(value: str) -> bool:
    return sum(map(str.isalnum, value)) >= _MIN_DISTINCTIVE_LENGTH and (
        _classify_shape(value) == CODE or " " in value
    )


def _find_candidate_spans(text: str, shapes: set[str]) -> Iterator[tuple[int, int]]:
    """Yield the spans of strings that have one of the given shapes.

    A name is a run of capitalized words. It is yielded both with and without its first word, which may be
    capitalized only because it starts a sentence.
    """
    name_runs = []
    for match in _CODE_OR_WORD_RE.finditer(text):
        shape, (start, end) = _classify_shape(match[0]), match.span()
        if shape not in shapes:
            continue
        if shape != NAME:
            yield start, end
        elif name_runs and start == name_runs[-1][-1][1] + 1 and text[start - 1] == " ":
            name_runs[-1].append((start, end))
        else:
            name_runs.append([(start, end)])
    yield from ((start, run[-1][1]) for run in name_runs for start, _ in run[:2])


def _extract_context_patterns(
    text: str, reversed_text: str, start: int, end: int
) -> list[str]:
    """Return a span's context patterns that contain a word: up to three whole tokens before, two after, or one on each side."""

    def read_tokens(source: str, offset: int, count: int) -> list[str]:
        return [
            "0" if token[0].isdecimal() else token[0]
            for token in islice(_TOKEN_RE.finditer(source, offset), count)
        ]

    left = [
        token[::-1].lower()
        for token in reversed(read_tokens(reversed_text, len(text) - start, 3))
    ]
    right = [token.lower() for token in read_tokens(text, end, 2)]
    placeholder = _classify_shape(text[start:end])
    contexts = (
        (left[-1:], []),
        (left[-2:], []),
        (left[-3:], []),
        (left[-1:], right[:1]),
        ([], right[:2]),
    )
    return sorted(
        {
            " ".join([*prefix, placeholder, *suffix])
            for prefix, suffix in contexts
            if any(map(str.isalpha, prefix + suffix))
        }
    )


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans. Matching the domain first and scanning back for the local part avoids quadratic time on long words."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_RE.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start() + 1


def _extract_digits(value: str) -> str:
    return _NON_DIGIT_RE.sub("", value)


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    """Return whether the value has 12 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(value)
    weighted_digits = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return (
        12 <= len(digits) <= 19
        and sum(number // 10 + number % 10 for number in weighted_digits) % 10 == 0
    )


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15
