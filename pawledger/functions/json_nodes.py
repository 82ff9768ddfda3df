"""Helpers for parsing the practice system's JSON.

Responses are converted from XML, so a repeatable element arrives as either a single object or an array
of objects, and an empty element arrives as ``{}``. Declaring such a *node* as an array would parse every
single object as null. It is instead read as a compact JSON string and parsed with :func:`elements`.

Reading values as strings is lossy in three ways: Spark normalizes ``7.10`` to ``7.1``, the string ``"[1]"``
looks like an array, and the array element ``"7"`` looks like a number. :func:`parse_document` therefore
*guards* these values by encoding them as strings tagged with a sentinel character. Spark's variant type would
preserve types but not number formatting. :func:`leaf_text` and :func:`restore_json` restore the original values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    from_json,
    get,
    json_array_length,
    lit,
    map_contains_key,
    map_values,
    regexp_replace,
    replace,
    size,
    to_json,
    transform,
    when,
    zeroifnull,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_MARKER = "pawledger: end of document"

# Sentinel: a Unicode noncharacter, reserved for internal use. Shown as |, 7.10 is "|7.10|" and "[1]" is "||[1]".
GUARD_CHAR = "\ufdd0"

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# Tokens that need no guard: punctuation, literals, string properties that cannot look like a node, keys and integers.
_SAFE_TOKEN_PATTERN = (
    r'[^":\d-]++'
    rf'|:(?:\s*+"(?! *+[\[{{\\{GUARD_CHAR}]){_STRING_BODY_PATTERN}")?+'
    rf'|"{_STRING_BODY_PATTERN}"(?=\s*:)'
    r"|(?:0|-?[1-9]\d*+)(?![.eE])"
)
_NEXT_UNSAFE_VALUE_PATTERN = rf'\G((?:{_SAFE_TOKEN_PATTERN})*+)(?:({_NUMBER_PATTERN})(?!\s*:)|"({_STRING_BODY_PATTERN})")'
_GUARDED_VALUE_PATTERN = rf'(?="{GUARD_CHAR})(?<!\\)(?!"{_STRING_BODY_PATTERN}":)(?:"{GUARD_CHAR}({_NUMBER_PATTERN}){GUARD_CHAR}"|("){GUARD_CHAR}{GUARD_CHAR})'

# Matches from the end of the previous match to the next ":{}" outside a string literal.
_NEXT_EMPTY_PROPERTY_PATTERN = r'\G((?:[^":]++|"(?:[^"\\]++|\\.)*+"|:(?!\{\}))*+):\{\}'


def evaluate_once(expression: Column) -> Column:
    """Wrap an expression so that it is evaluated only once per row.

    Spark inlines a projected expression into the filters that reference it, which repeats any parsing.
    Generator output is not inlined.
    """
    return explode(array(expression))


def parse_document(text: str, schema: str) -> Column:
    """Parse a string containing exactly one JSON object as the given map type. Returns null for other input.

    ``from_json`` ignores trailing content after the first value. To detect it, the input is wrapped in
    an array with an end marker, which parses as the second element only if nothing lies in between.
    """

    def ends_at_marker(values: Column) -> Column:
        return (size(values) == 2) & map_contains_key(get(values, 1), _END_MARKER)

    guarded_json = regexp_replace(
        text, _NEXT_UNSAFE_VALUE_PATTERN, f'$1"{GUARD_CHAR}$2{GUARD_CHAR}$3"'
    )
    wrapped_json = concat(lit("["), guarded_json, lit(f',{{"{_END_MARKER}":null}}]'))
    parsed_array = from_json(wrapped_json, f"array<{schema}>", _STRICT_JSON_OPTIONS)
    return get(flatten(F.filter(array(parsed_array), ends_at_marker)), 0)


def leaf_text(value: Column | str) -> Column:
    """Return the original text of a parsed string or number by removing guard characters."""
    return replace(value, lit(GUARD_CHAR))


def restore_json(node: Column | str) -> Column:
    """Return a parsed node as JSON with guarded strings and numbers restored to their original form."""
    return regexp_replace(node, _GUARDED_VALUE_PATTERN, "$1$2")


def is_non_empty_object(node: str) -> Column:
    return col(node).startswith('{"')


def element_count(node: str) -> Column:
    return when(is_non_empty_object(node), 1).otherwise(
        zeroifnull(json_array_length(node))
    )


def to_string_array(node: str) -> Column:
    """Parse a node as an array of strings. Returns null if the node is missing."""
    return when(is_non_empty_object(node), array(node)).otherwise(
        from_json(node, "array<string>")
    )


def element_to_json(element: Column | str) -> Column:
    """Convert an element of :func:`to_string_array` to JSON. Only guarded values need to be re-quoted."""
    text = coalesce(element, lit("null"))
    return when(text.startswith(GUARD_CHAR), to_json(text.cast("variant"))).otherwise(
        text
    )


def elements(node: str, struct_type: str) -> Column:
    """Parse a node as an array of structs, or null if it is missing. Non-object elements have null fields.

    A top-level array schema also accepts a single object. A non-object element fails that parse, and
    only then does parsing fall back to one element at a time.
    """
    parsed_array = from_json(
        when(col(node) != "{}", col(node)), f"array<{struct_type}>"
    )
    parsed_per_element = transform(
        from_json(node, "array<string>"), lambda text: from_json(text, struct_type)
    )
    return coalesce(parsed_array, parsed_per_element)


def nullify_empty_properties(compact_json: Column | str) -> Column:
    """Replace ``{}`` property values with null at any depth. Array elements that are ``{}`` are kept."""
    return regexp_replace(compact_json, _NEXT_EMPTY_PROPERTY_PATTERN, "$1:null")


def to_clean_json(node: Column | str) -> Column:
    """Return a parsed node as JSON for downstream use, with original values and null for empty properties."""
    return restore_json(nullify_empty_properties(node))


def property_values(json_object: str) -> Column:
    """Return the top-level values of a JSON object as an array of strings, including nulls."""
    return map_values(from_json(json_object, "map<string,string>"))
