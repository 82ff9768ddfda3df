"""Fuzz the text parsers against pure-Python reference implementations using thousands of mutated synthetic inputs."""

import json
import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from pawledger.functions.amounts import MONEY
from pawledger.functions.feed_values import parse_feed_number, parse_feed_timestamp
from pawledger.operators.frames import create_literal_df
from pawledger.schemas import FEED_PAGES
from pawledger.sources.feeds import payment_records
from pawledger.sources.pages import extract_records_as_json
from tests.plain_json import clean_json_value, get_nested, extract_records
from tests.support import make_response_body, make_df, page


def generate_mutations(
    originals: list[str], alphabet: str, count: int = 4000
) -> list[str]:
    """Generate distinct strings by applying up to three character insertions, substitutions or deletions."""
    rng, texts = random.Random(1), set()
    for _ in range(count):
        text = rng.choice(originals)
        for _ in range(rng.randint(0, 3)):
            index = rng.randint(0, len(text))
            text = (
                text[:index]
                + rng.choice(["", *alphabet])
                + text[index + rng.randint(0, 1) :]
            )
        texts.add(text)
    return sorted(texts)


def evaluate_expression(spark, texts: list[str], expression) -> dict:
    return dict(
        create_literal_df(spark, "text string", [(text,) for text in texts])
        .select("text", expression)
        .collect()
    )


def parse_leading_number(text: str) -> Decimal:
    text = text.lstrip()
    for end in range(len(text), 0, -1):
        try:
            number = Decimal(text[:end])
        except InvalidOperation:
            continue
        in_range = number.copy_abs() < Decimal("999999999999.995")
        return (
            number.quantize(Decimal("0.01"), ROUND_HALF_UP) if in_range else Decimal(0)
        )
    return Decimal(0)


def parse_month_first_timestamp(text: str) -> datetime | None:
    match = re.fullmatch(
        r"(\d\d?)/(\d\d?)/(\d{4})(?: (\d\d?):(\d\d)(?::(\d\d))?)?", text.strip()
    )
    if not match:
        return None
    month, day, year, *time_parts = map(int, match.groups("0"))
    try:
        return datetime(year, month, day, *time_parts)
    except ValueError:
        return None


def test_number_parsing_matches_reference(spark):
    texts = generate_mutations(
        ["1234.565", "-0.5e3", " +.005", "999999999999.99", "1,200.50"], "0159.eE+- x\t"
    )
    assert evaluate_expression(spark, texts, parse_feed_number("text", MONEY)) == {
        text: parse_leading_number(text) for text in texts
    }


def test_timestamp_parsing_matches_reference(spark):
    texts = generate_mutations(
        ["2/28/2026", "12/31/2025 23:59:59", "3/8/2026 2:30"], "0123469/: T\n"
    )
    assert evaluate_expression(spark, texts, parse_feed_timestamp("text")) == {
        text: parse_month_first_timestamp(text) for text in texts
    }


def test_malformed_page_parsing_matches_reference(spark):
    records = [
        {"Client": {"ClientID": "1", "Tags": [{}, {"A": {}}]}, "PaymentID": "7"},
        {"Client": "", "PaymentID": "8"},
    ]
    bodies = generate_mutations(
        [
            make_response_body(records),
            '{"Note": 1, ' + make_response_body(records[0])[1:],
        ],
        '{}[]",: \\1',
    )
    pages_df = make_df(
        spark,
        FEED_PAGES,
        [
            page(page_id, "payment", None, body=body)
            for page_id, body in enumerate(bodies)
        ],
    )
    expected = {
        (page_id, position): record
        for page_id, body in enumerate(bodies)
        for position, record in enumerate(clean_json_value(extract_records(body)), 1)
    }
    assert {
        row[:2]: json.loads(row.record)
        for row in extract_records_as_json(pages_df).collect()
    } == expected
    parsed_ids = {
        row.version[1:]: (row.payment_id, row.client_id)
        for row in payment_records(pages_df).collect()
    }
    assert parsed_ids == {
        key: (
            get_nested(record, "PaymentID") or None,
            get_nested(record, "Client", "ClientID") or None,
        )
        for key, record in expected.items()
    }
