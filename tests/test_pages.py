"""Tests for parsing landed feed pages, using Python's JSON parser as the reference."""

import json
import os
import random

from pawledger.operators.front_desk import extract_staff_availability
from pawledger.plans import feeds as feed_plans
from pawledger.plans import front_desk
from pawledger.schemas import FEED_PAGES, QUARANTINE
from pawledger.sources import feeds
from pawledger.sources.pages import parse_envelopes, extract_records_as_json
from pawledger.sources.responses import read_response_files
from pawledger.sources.warehouse import read_table
from tests.plain_json import (
    clean_json_value,
    get_nested,
    count_non_null_fields,
    listed,
    parse_json_object,
    extract_records,
)
from tests.support import (
    at,
    make_response_body,
    make_df,
    invoice_record,
    item_record,
    on,
    page,
    read_stored_rows,
    collect_tuples,
)


def test_feed_records(spark, any_dir):
    expected = {
        (row["page_id"], position): (
            row["entity"],
            len(record),
            count_non_null_fields(record),
            record,
        )
        for row in read_stored_rows(any_dir, FEED_PAGES)
        for position, record in enumerate(
            clean_json_value(extract_records(row["body"])), 1
        )
    }
    rows = feed_plans.read_feed_records(spark, any_dir).collect()
    assert len(rows) == len(expected)
    assert {row[:2]: (*row[2:5], json.loads(row.record)) for row in rows} == expected


def test_staff_availability(spark, any_dir):
    expected = {}
    for row in read_stored_rows(any_dir, FEED_PAGES):
        if row["entity"] == "staffavailability":
            node = get_nested(
                parse_json_object(row["body"]), "StaffRotas", "StaffAvailability"
            )
            document = clean_json_value(node) if listed(node) else None
            expected[row["page_id"]] = (
                row["clinic_id"],
                row["request_day"],
                len(listed(node)),
                document,
            )
    rows = front_desk.staff_availability_documents(spark, any_dir).collect()
    assert {
        row.page_id: (*row[1:4], row.document and json.loads(row.document))
        for row in rows
    } == expected


def test_account_summaries(spark, any_dir):
    expected = {}
    for row in sorted(
        read_stored_rows(any_dir, FEED_PAGES),
        key=lambda row: (row["fetched_at"], row["page_id"]),
    ):
        if row["entity"] == "clientaccsummary" and row["client_id"]:
            response_count, *latest = expected.get(
                row["client_id"], (0, None, None, None)
            )
            summary = clean_json_value(
                parse_json_object(row["body"]).get("ClientAccountSummary")
            )
            if isinstance(summary, dict) and summary:
                latest = (row["page_id"], count_non_null_fields(summary), summary)
            expected[row["client_id"]] = (response_count + 1, *latest)
    rows = front_desk.client_account_summaries(spark, any_dir).collect()
    assert {
        row.client_id: (*row[1:4], row.document and json.loads(row.document))
        for row in rows
    } == expected


def test_body_must_be_exactly_one_json_document(spark):
    valid = make_response_body([{"Id": "1"}])
    # Synthetic, deliberately malformed response bodies.
    corrupt = [
        valid + " trailing",
        valid + valid,
        f"{valid},{valid}",
        valid + "]",
        valid[:-1],
        valid.replace('"', "'"),
        f"[{valid}]",
        valid.replace('"1"}]', "NaN}]"),
        "null",
        valid.replace('"Id"', "1.5"),
        *(
            valid.replace('"1"}]', number + "}]")
            for number in ("01.5", "1.", ".5", "1e", "-", "1.5.5")
        ),
    ]
    bodies = [f" \n{valid}\n", *corrupt]
    pages_df = make_df(
        spark,
        FEED_PAGES,
        [
            page(page_id, "staff", None, body=body)
            for page_id, body in enumerate(bodies)
        ],
    )
    assert collect_tuples(parse_envelopes(pages_df).filter("readable"), "page_id") == [
        (0,)
    ]


def test_non_object_elements_keep_position_and_do_not_affect_valid_records(spark):
    records = [
        7,
        None,
        "text",
        [1],
        invoice_record("1", "5/1/2026", items=["", item_record("a", 5)]),
    ]
    pages_df = make_df(spark, FEED_PAGES, [page(1, "invoice", records)])
    items_df = feeds.invoice_items(feeds.explode_invoice_items(pages_df))
    assert collect_tuples(
        items_df, "version.record_pos", "item_pos", "sales_id", "item_total"
    ) == [(5, 1, "", 0), (5, 2, "a", 5)]
    assert [
        json.loads(row.record) for row in extract_records_as_json(pages_df).collect()
    ] == clean_json_value(records)


def test_preserves_json_element_types(spark):
    values = [
        "7",
        "true",
        "null",
        "7.10",
        "1e400",
        "123456789012345678901234567890123456789012",
        "[]",
        "{}",
    ]
    elements = [
        *values,
        *map(json.dumps, values),
        '""',
        '"a\\"b"',
        '["7",7,{"a":["null",null]}]',
    ]
    body = make_response_body(["elements"]).replace(
        '["elements"]', f"[ {' , '.join(elements)} ]"
    )
    pages_df = make_df(spark, FEED_PAGES, [page(1, "payment", None, body=body)])
    assert [
        row.record for row in extract_records_as_json(pages_df).collect()
    ] == elements
    assert [
        row.raw for row in feeds.payment_records(pages_df, audit=True).collect()
    ] == elements


def test_preserves_numeric_literals_verbatim(spark):
    numbers = [
        "12345678901234567.89",
        "1e400",
        "12345678.0",
        "7.10",
        "7.1",
        "-0",
        "2E-3",
        "42",
    ]
    records = [
        f'{{"PaymentID":{number},"More":[{{"a":{number}}},"{number}"]}}'
        for number in numbers
    ]
    body = make_response_body(["records"]).replace(
        '["records"]', f"[{', '.join(records)}]"
    )
    pages_df = make_df(spark, FEED_PAGES, [page(1, "payment", None, body=body)])
    assert [
        row.record for row in extract_records_as_json(pages_df).collect()
    ] == records
    assert [
        row.payment_id for row in feeds.payment_records(pages_df).collect()
    ] == numbers


def test_string_values_are_not_parsed_as_nested_json(spark):
    texts = ["[1,2]", " [1,2]", "\n[1]", '{"PaymentID":"1"}', "{}"]
    pages = [
        page(
            index,
            "payment",
            None,
            body=make_response_body(["node"]).replace('["node"]', json.dumps(text)),
        )
        for index, text in enumerate(texts)
    ]
    pages += [page(9, "payment", [{"PaymentID": text} for text in texts])]
    pages += [
        page(
            10 + index,
            "staffavailability",
            None,
            body=json.dumps({"StaffRotas": {"StaffAvailability": text}}),
        )
        for index, text in enumerate(texts)
    ]
    pages_df = make_df(spark, FEED_PAGES, pages)
    assert collect_tuples(
        feeds.payment_records(pages_df), "version.page_id", "payment_id"
    ) == [(9, text) for text in texts]
    assert collect_tuples(
        extract_staff_availability(pages_df), "entries", "document"
    ) == [(0, None)] * len(texts)


def test_random_records_round_trip(spark):
    rng = random.Random(1)

    def random_text():
        return "".join(
            rng.choices(
                [*'"\\{}[]:, \n-é\ufdd0', "1.5", "{}", "\ufdd0\ufdd0"],
                k=rng.randrange(6),
            )
        )

    def random_value(depth):
        children = (
            [random_value(depth - 1) for _ in range(rng.randrange(4))] if depth else []
        )
        scalars = [
            random_text(),
            random_text(),
            rng.uniform(-1e9, 1e9),
            rng.randint(-3, 3),
            None,
            True,
        ]
        return rng.choice(
            [*scalars, children, {random_text(): child for child in children}]
        )

    records = [{random_text(): random_value(3) for _ in range(4)} for _ in range(500)]
    payload = json.loads(make_response_body(records))
    bodies = [json.dumps(payload), json.dumps(payload, ensure_ascii=False, indent=1)]
    pages_df = make_df(
        spark,
        FEED_PAGES,
        [
            page(page_id, "staff", None, body=body)
            for page_id, body in enumerate(bodies)
        ],
    )
    for row, record in zip(
        extract_records_as_json(pages_df).collect(),
        clean_json_value(records) * 2,
        strict=True,
    ):
        assert json.loads(row.record) == record


def test_duplicate_json_key_does_not_drop_page(spark):
    body = make_response_body(
        [{"PaymentID": "1", "Note": "a", "Twice": "b"}, {"PaymentID": "2"}]
    ).replace("Twice", "Note")
    payments_df = feeds.payment_records(
        make_df(spark, FEED_PAGES, [page(1, "payment", None, body=body)])
    )
    assert collect_tuples(payments_df, "payment_id") == [("1",), ("2",)]


def test_quarantine_stores_raw_text_of_rejected_records(spark, export, tmp_path):
    bad_date_invoice = invoice_record("2", "soon")
    missing_id_payment = {"PaymentAmount": "5"}
    pages = [
        page(1, "invoice", [invoice_record("1", "5/1/2026"), bad_date_invoice]),
        page(2, "payment", missing_id_payment),
        page(3, "stock", None, body='"Busy"'),
    ]
    feed_plans.rejected_feed_records(
        spark, export(feed_pages=pages), warehouse_dir=f"{tmp_path}/warehouse"
    )
    rejected_rows = read_table(spark, f"{tmp_path}/warehouse", QUARANTINE).collect()
    payload_by_reason = {row.reason: json.loads(row.raw) for row in rejected_rows}
    assert payload_by_reason == {
        "bad_date": bad_date_invoice,
        "missing_id": missing_id_payment,
        "unreadable_page": "Busy",
    }


def test_reads_response_files_as_feed_pages(spark, tmp_path):
    response_path = (
        tmp_path
        / "entity=invoice/request_day=2026-05-01/clinic_id=08/extract_id=41/2.json"
    )
    response_path.parent.mkdir(parents=True)
    response_path.write_text('{\n"a": "é"}', encoding="utf-8")
    os.utime(response_path, (86_400, 86_400))
    pages_df = read_response_files(spark, str(tmp_path))
    assert pages_df.dtypes == make_df(spark, FEED_PAGES, []).dtypes
    assert pages_df.first()[1:] == (
        "invoice",
        41,
        2,
        on("2026-05-01"),
        "08",
        None,
        at("1970-01-02"),
        '{\n"a": "é"}',
    )
