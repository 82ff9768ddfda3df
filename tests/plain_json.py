"""Pure-Python reference implementation of response body parsing."""

import json


def get_nested(value, *keys):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def parse_json_object(body):
    try:
        document = json.loads(body or "")
    except json.JSONDecodeError:
        return {}
    return document if isinstance(document, dict) else {}


def listed(node) -> list:
    return (
        node
        if isinstance(node, list)
        else [node] if isinstance(node, dict) and node else []
    )


def clean_json_value(value):
    if isinstance(value, dict):
        return {
            key: None if child == {} else clean_json_value(child)
            for key, child in value.items()
        }
    return (
        [clean_json_value(child) for child in value]
        if isinstance(value, list)
        else value
    )


def count_non_null_fields(record: dict) -> int:
    return sum(value is not None for value in record.values())


def extract_records(body) -> list:
    section = next(
        (
            value
            for value in parse_json_object(body).values()
            if get_nested(value, "@attributes", "total_pages") is not None
        ),
        {},
    )
    return listed(
        next((node for key, node in section.items() if key != "@attributes"), None)
    )
