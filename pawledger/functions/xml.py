"""Serialize columns to XML strings."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Union

from pyspark.sql import Column
from pyspark.sql.functions import format_string, lit, regexp_replace, replace

# Maps each element name, in document order, to its text column or its child elements.
Elements = Mapping[str, Union[Column, "Elements"]]

XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>'

# Matches any character that is not allowed in XML 1.0.
_INVALID_CHARS_PATTERN = (
    r"[^\t\n\r\x{20}-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"
)

# Parsers normalize an unescaped carriage return to a line feed. Escaping both also keeps a document on one line.
_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;", "\n": "&#10;"}


def strip_invalid_xml_chars(text: Column) -> Column:
    return regexp_replace(text, _INVALID_CHARS_PATTERN, "")


def get_leaf_columns(elements: Elements) -> list[Column]:
    """Return the text columns of all leaf elements in document order."""
    leaf_groups = (
        [content] if isinstance(content, Column) else get_leaf_columns(content)
        for content in elements.values()
    )
    return [leaf for group in leaf_groups for leaf in group]


def build_xml_document(
    root: str, attributes: Mapping[str, str], elements: Elements
) -> Column:
    """Build a well-formed, single-line XML document. Valid text round-trips exactly, including whitespace."""
    start_tag = " ".join(
        [root, *(f'{name}="{value}"' for name, value in attributes.items())]
    )
    template = f"{XML_DECLARATION}<{start_tag}>{_build_template(elements)}</{root}>"
    leaf_columns = get_leaf_columns(elements)
    for character, escape in _ESCAPES.items():
        search, replacement = lit(character), lit(escape)
        leaf_columns = [replace(column, search, replacement) for column in leaf_columns]
    return strip_invalid_xml_chars(format_string(template, *leaf_columns))


def _build_template(elements: Elements) -> str:
    return "".join(
        f"<{name}>{'%s' if isinstance(content, Column) else _build_template(content)}</{name}>"
        for name, content in elements.items()
    )
