"""Synthetic edge-case data for a small clinic, used only in tests.

Values are sampled from small pools of nulls, blanks, boundary values, ties and misspellings, so that
keys collide and edge cases occur in combination.
"""

from __future__ import annotations

import json
import random
from decimal import Decimal

from pawledger.schemas import PUSH_REQUESTS
from tests.support import (
    make_arrow_table,
    at,
    make_response_body,
    invoice_record,
    item_record,
    page,
    payment_record,
    stock_record,
)

# Timestamps on both sides of every date range and shift boundary, plus one in New York's DST gap.
TIMES = [
    at(text)
    for text in """2025-03-24T12:00 2025-03-31T23:59:59.999999 2025-04-01T00:00 2025-04-03T08:59:59 2025-06-30T23:59:59
    2025-07-01T00:00 2026-01-29T09:00 2026-01-30T20:59:59 2026-01-31T21:00 2026-02-01T00:00 2026-02-28T10:00
    2026-03-01T10:00 2026-03-02T00:00 2026-03-08T02:30:00.5 2026-03-30T13:00 2026-03-31T23:59:59 2026-04-01T00:00
    2026-04-11T00:00 2026-04-16T23:00 2026-04-17T09:00 2026-04-23T22:00 2026-04-24T00:00 2026-04-30T23:59:59
    2026-05-01T00:00""".split()
]
AMOUNTS = [
    Decimal(text)
    for text in "0 0.01 -2.50 99.50 100 100 100.51 999.99 1000 -1000 123456.78".split()
]
QUANTITIES = [Decimal(text) for text in "0 0 -1 -1 0.3333 0.5 1 5 5 12".split()]
CLIENTS = [None, "", " ", "1", "2", "9", "10", "10", "100", "100", "100", "404"]
PATIENTS = ["", "7", "8", "70", "310"]
SPECIES = [
    None,
    "",
    "Canine",
    "Canine",
    "canine",
    " Canine ",
    "\tFeline\n",
    "Feline",
    "FELINE",
    "Avian",
]
CATEGORIES = [
    None,
    "",
    "Pharmacy",
    "PRESCRIPTION 12%",
    "Prescription 128",
    "CT Scan",
    "Treatment",
    "Spay",
    "Boarding",
    "Diet Tablets",
    "Pet Food",
    "pet food",
    "Follow up",
    "Toys",
]
SUBCATEGORIES = [None, "", " ", "NSAID", "nsaid", "Écailles", "～", "\U0001f415"]
ITEM_NAMES = [
    None,
    "",
    "X-RAY",
    "X-ray ",
    "x-ray x 2 views",
    "Breakfast bowl",
    "Ultrasound",
    "Laser Therapy upto 5 mins",
]
NAMES = [None, "", "Kora", "MAKORI", "Bella", "Isabel", "Zoë", "100%"]
METHODS = [None, "", "Cash", "cash", " Cash", "Unknown"]
FLAGS = [
    None,
    "",
    "FALSE",
    "FALSE",
    "FALSE",
    "false",
    "FALSE ",
    "TRUE",
    "true",
    "1",
    "Yes",
    "no",
]
STATUSES = [
    None,
    "",
    "Check Out",
    "check out",
    "Check Out ",
    "CANCEL",
    "completed",
    "Pending",
    "pending",
]
REASONS = [
    None,
    "",
    "Skin and ear",
    "heart check",
    "NOT EATING, fever",
    "Bath",
    "x" * 9000 + " limping",
]
PHONES = [
    None,
    "",
    "none",
    "0000000000",
    "12345",
    "+91 55500 01001",
    "5550001001",
    "555-000-2002",
    None,
    None,
]
EMAILS = [
    None,
    "",
    "none",
    " A@Example.org ",
    "a@example.org",
    "b@example.org",
    None,
    None,
]

MISSING_VALUES = [None, "", {}]
FEED_TIMES = [
    *MISSING_VALUES,
    "4/16/2026 21:00",
    "04/30/2026",
    " 5/1/2026 9:00:00 ",
    "5/12/2026 8:59:59",
    "6/30/2026 20:59",
    "3/8/2026 2:30:00",
    "11/1/2025 10:00",
    "7/1/2026",
    "2/30/2026",
    "5/1/2026 24:00",
    "2026-05-01",
    "5/1/26",
]
FEED_NUMBERS = [
    *MISSING_VALUES,
    0,
    12.5,
    "0",
    "1,200.50",
    " 12.5 net",
    "1e3",
    ".5",
    "-0.005",
    "+7",
    "Rs 40",
    "1e15",
    "3.",
]
REQUEST_DAYS = [
    None,
    "2025-10-31",
    "2025-11-01",
    "2026-04-14",
    "2026-04-15",
    "2026-04-30",
    "2026-05-01",
    "2026-05-12",
    "2026-06-03",
    "2026-06-15",
    "2026-06-16",
    "2026-06-30",
    "2026-06-30",
    "2026-06-30",
]
MALFORMED_BODIES = [
    None,
    "",
    "[]",
    "Invalid Token",
    '{"Result": {"@attributes": {"total_pages": 1}, "Row": [{',
    '{"Error": "x"}',
]
MESSAGE_TEXTS = [
    None,
    "",
    " padded ",
    "a & b <c> ]]> \"d\" 'e'",
    "two\r\nlines\tand %s",
    "bell\x07",
    "Zoë \U0001f415",
    "&amp;",
]
REPLIES = [
    None,
    "",
    "OK|1|insert",
    "OK|2|modify|more",
    " \tOK||x\r\n",
    "ok|3",
    "OK |4",
    "ERROR|No such clinic",
    "OK",
]
REQUEST_KINDS = [
    "client_insert",
    "client_update",
    "patient_insert",
    "patient_update",
    "appointment_insert",
    "appointment_cancel",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    invoice_ids = [str(number) for number in range(1, 121)]
    sales_ids = ["", *map(str, range(1, 9))]
    nullable_times = [None, *TIMES]

    def make_rows(keys, **pools) -> list[dict]:
        return [
            key | {column: rng.choice(pool) for column, pool in pools.items()}
            for key in keys
        ]

    def make_keys(column: str, values) -> list[dict]:
        return [{column: value} for value in values]

    item_keys = sorted(
        {
            (rng.choice(invoice_ids), rng.choice(sales_ids), rng.choice(PATIENTS))
            for _ in range(200)
        }
    )
    struct_fields = [
        field
        for field in make_arrow_table(PUSH_REQUESTS, []).schema
        if field.type.num_fields
    ]
    requests = make_rows(
        make_keys("request_id", range(60)),
        kind=REQUEST_KINDS,
        requested_at=TIMES,
        **{
            field.name: [
                None,
                *make_rows(
                    [{}] * 9,
                    **{subfield.name: MESSAGE_TEXTS for subfield in field.type},
                ),
            ]
            for field in struct_fields
        },
    )
    return {
        "invoices": make_rows(
            make_keys("invoice_id", invoice_ids[:-5]),
            invoice_date=TIMES,
            invoice_amount=AMOUNTS,
            cancelled=[False, False, False, True],
            client_id=CLIENTS,
        ),
        "invoice_items": make_rows(
            [
                dict(zip(("invoice_id", "sales_id", "patient_id"), key))
                for key in item_keys
            ],
            invoice_date=TIMES,
            item_total=AMOUNTS,
            patient_species=SPECIES,
            plan_category_name=CATEGORIES,
            plan_sub_category_name=SUBCATEGORIES,
        ),
        "invoice_lines": make_rows(
            make_keys("id", range(600, 0, -1)),
            sales_id=[None, *sales_ids],
            invoice_id=[None, None, "", *invoice_ids[3:]],
            invoice_date=nullable_times,
            invoice_amount=[None, *AMOUNTS],
            invoice_type=[None, "", "Service", "service"],
            cancelled=FLAGS,
            client_id=CLIENTS,
            client_first_name=NAMES,
            client_last_name=[None, "Rao"],
            mobile_phone=[None, "1"],
            patient_id=[None, *PATIENTS],
            patient_species=SPECIES,
            plan_item_id=[None, "", "1", "2"],
            plan_item_name=ITEM_NAMES,
            plan_category_name=CATEGORIES,
            quantity=[None, *QUANTITIES],
            fees=[None, *AMOUNTS],
            item_discount=[None, *AMOUNTS],
            item_tax_amount=[None, *AMOUNTS],
            total=[None, *AMOUNTS],
            purchase_cost=[None, *AMOUNTS],
            provider_name=NAMES,
            clinic_id=[None, "", "1", "2", "2", "10"],
        ),
        "payments": make_rows(
            make_keys(
                "payment_id", [*invoice_ids, *(f"{number}-R" for number in range(40))]
            ),
            clinic_id=[None, "1"],
            client_id=CLIENTS,
            invoice_id=[None, None, "", *invoice_ids[:40]],
            payment_date=nullable_times,
            payment_amount=AMOUNTS,
            payment_type_name=METHODS,
            returned=[False, False, True],
            receipt_no=[None, "R1"],
        ),
        "stock": make_rows(
            [
                {
                    "stock_consumed_id": str(n),
                    "stock_id": str(n // 3),
                    "clinic_id": ("1", "2", "10")[n % 3],
                }
                for n in range(150)
            ],
            stock_name=["Gauze", ""],
            plan_item_id=[None, "", "1", "2", "3"],
            plan_category_name=CATEGORIES,
            plan_sub_category_name=SUBCATEGORIES,
            onhand_qty=QUANTITIES,
            threshold_qty=QUANTITIES,
            reorder_qty=[None, *QUANTITIES],
            purchase_cost=AMOUNTS,
        ),
        "pet_owners": make_rows(
            make_keys(
                "client_id", ["", " ", "1", "2", "9", "10", "100", "1000", "77", "78"]
            ),
            first_name=NAMES,
            last_name=NAMES,
            mobile_phone=PHONES,
            home_phone=PHONES,
            work_phone=PHONES[:5],
            email_id=EMAILS,
            city=[None, "Pune"],
            first_activity=nullable_times,
            last_activity=nullable_times,
        ),
        "patients": 2
        * make_rows(
            [{}] * 80,
            patient_id=[None, *PATIENTS],
            client_id=CLIENTS,
            patient_name=NAMES,
            species=SPECIES,
            first_seen=nullable_times,
        ),
        "appointments": make_rows(
            make_keys("appointment_id", map(str, range(300))),
            client_id=CLIENTS,
            patient_id=[None, "404", *PATIENTS],
            clinic_id=[None, "", "1"],
            appointment_type_name=NAMES,
            reason_for_visit_name=REASONS,
            appointment_start_time=nullable_times,
            appointment_status=STATUSES,
            check_in_time=nullable_times,
            check_out_time=nullable_times,
            is_no_show=FLAGS,
        ),
        "lab_reports": make_rows(
            make_keys("lab_report_id", map(str, range(40))),
            sales_id=[None, "404", *sales_ids],
            clinic_id=[None, "1"],
            client_id=CLIENTS,
            plan_category_name=CATEGORIES,
            report_date=nullable_times,
            result_date=nullable_times,
            status=STATUSES,
        ),
        "push_requests": requests + requests[:20],
        "push_replies": make_rows(
            [{}] * 150, request_id=range(20, 70), received_at=TIMES[:2], reply=REPLIES
        ),
        "feed_pages": _generate_edge_case_pages(rng),
        "reminder_history": make_rows(
            make_keys("id", range(200)),
            reminder_id=["", *map(str, range(20, 130))],
            due_date=[time and time.date() for time in nullable_times],
            reminder_type=[*NAMES[:3], "Unspecified"],
            client_id=CLIENTS,
            patient_id=[None, "404", *PATIENTS],
            clinic_id=[None, "1"],
        ),
    }


def _generate_edge_case_pages(rng: random.Random) -> list[dict]:
    pick = rng.choice
    pick_detail = random.Random(0).choice
    product_ids = [*MISSING_VALUES, "1", "1", 2, 2]
    ids = [*MISSING_VALUES, 5, *map(str, range(100, 135))]
    flags = [{}, True, *FLAGS]

    def make_node(factory):
        return pick(
            [
                *MISSING_VALUES,
                [],
                [{}],
                factory(),
                factory(),
                [factory()],
                [factory(), factory()],
                [factory(), {}, factory(), factory()],
            ]
        )

    def make_item():
        record = item_record(
            pick([*MISSING_VALUES, "1", 2]),
            pick(FEED_NUMBERS),
            pick(CATEGORIES),
            pick(SUBCATEGORIES),
        )
        record["PlanItem"] |= {
            "PlanItemID": pick_detail(product_ids),
            "PlanItemName": pick_detail(ITEM_NAMES),
        }
        record["Quantity"] = pick_detail(FEED_NUMBERS)
        return record | {
            "ItemID": pick([*MISSING_VALUES, "3"]),
            "ItemAmount": pick(FEED_NUMBERS),
        }

    def make_patient():
        return {
            "PatientId": pick([*MISSING_VALUES, "7"]),
            "PatientSpecies": pick([{}, *SPECIES]),
            "Species": pick([*MISSING_VALUES, {"SpeciesName": "Feline"}]),
            "Items": pick(
                ["", {"Item": make_node(make_item)}, {"Item": make_node(make_item)}]
            ),
        }

    def make_invoice():
        header = invoice_record(
            pick(ids),
            pick(FEED_TIMES),
            pick(FEED_NUMBERS),
            None,
            pick([{}, *CLIENTS]),
            pick(flags),
        )
        header["InvoiceDetails"]["InvoiceType"] = pick_detail(
            [*MISSING_VALUES, "Service"]
        )
        return header | {"Patients": {"Patient": make_node(make_patient)}}

    def make_payment():
        return payment_record(
            pick(ids),
            pick(FEED_TIMES),
            pick(FEED_NUMBERS),
            pick(ids),
            pick(METHODS),
            pick(flags),
        )

    def make_stock():
        record = stock_record(
            pick(ids[:9]),
            pick(["1", 2]),
            pick(FEED_NUMBERS),
            pick([{}, *NAMES]),
            pick(CATEGORIES),
        )
        record["Stock"]["PlanItemDetails"]["PlanItem"]["PlanItemID"] = pick_detail(
            product_ids
        )
        return record | {
            "StockID": pick(ids[:5]),
            "StockName": pick([*MISSING_VALUES, "Tape"]),
            "PurchaseCost": pick(FEED_NUMBERS),
        }

    def make_appointment():
        return {
            "AppointmentID": pick(ids),
            "AppointmentStartTime": pick(FEED_TIMES),
            "AppointmentStatus": pick(STATUSES),
            "AppointmentType": {
                "AppointmentTypeName": pick(
                    [*MISSING_VALUES, "Consultation", "CONSULTATION", "Unspecified"]
                )
            },
            "Client": pick([*MISSING_VALUES, {"ClientID": 1}]),
        }

    def make_reminder():
        return {
            "ReminderID": pick(ids),
            "DueDate": pick(FEED_TIMES),
            "ReminderType": pick([*MISSING_VALUES, "Deworming"]),
        }

    def make_body(factory) -> str | None:
        document = json.loads(
            make_response_body(
                make_node(factory),
                pick([None, "2", 3, "many", "1.5"]),
                pick(["1", 2, "n/a"]),
            )
        )
        section = document["Result"]
        extra_section = {"@attributes": {"total_pages": "9"}, "Row": factory()}
        layouts = [
            document,
            {
                "Version": "2",
                "Echo": {"@attributes": {"action": "x"}, "Row": {}},
                "Zeta": section,
                "Alpha": extra_section,
            },
            {
                "Zeta": {
                    "Zulu": section["Row"],
                    "Alfa": factory(),
                    "@attributes": section["@attributes"],
                },
                "Alpha": extra_section,
            },
        ]
        return (
            pick(MALFORMED_BODIES)
            if rng.random() < 0.1
            else json.dumps(pick(layouts), indent=pick([None, 1]))
        )

    def make_generic_record():
        return {
            "StaffID": "1",
            "Room": pick([*MISSING_VALUES, "2"]),
            "Slots": [{}, {"To": {}}],
            "Note": '":{} \\',
        }

    factories = {
        "invoice": make_invoice,
        "payment": make_payment,
        "stock": make_stock,
        "appointment": make_appointment,
        "reminder": make_reminder,
        "staff": make_generic_record,
    }
    bodies = [
        (entity, make_body(factory))
        for entity, factory in factories.items()
        for _ in range(90)
    ]
    for _ in range(30):
        bodies += [
            (
                "staffavailability",
                json.dumps(
                    {
                        "StaffRotas": {
                            "StaffAvailability": make_node(make_generic_record)
                        }
                    }
                ),
            ),
            (
                "clientaccsummary",
                json.dumps({"ClientAccountSummary": make_node(make_generic_record)}),
            ),
            (pick(["staffavailability", "clientaccsummary"]), pick(MALFORMED_BODIES)),
        ]
    return [
        page(
            page_id,
            entity,
            None,
            pick(REQUEST_DAYS),
            pick(["2026-06-01", "2026-06-02", "2026-06-30"]),
            body=body,
            extract_id=rng.randrange(25),
            page_no=pick([1, 2]),
            clinic_id=pick([None, "1"]),
            client_id=pick(CLIENTS),
        )
        for page_id, (entity, body) in enumerate(bodies)
    ]
