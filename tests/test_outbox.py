"""Check that outbox XML parses into exactly the elements and text values the practice system expects."""

import re
from xml.etree import ElementTree

import pytest

from pawledger.operators.push import build_client_inserts
from pawledger.plans.catalog import discover_plans
from pawledger.schemas import PUSH_REQUESTS
from pawledger.sources.outbox import append_new_messages, read_outbox
from tests.support import to_multiset, make_df, read_stored_rows

PATIENT_XML_PATHS = "PatientName BirthDate Species/SpeciesName Breed/BreedName Gender/GenderName Gender/Neutered Comment Status"
VISIT_XML_PATHS = (
    "Client/ClientID Patient/PatientID AppointmentType/AppointmentTypeName"
)
SLOT_XML_PATHS = """Clinic/ClinicName AppointmentStartTime AppointmentEndTime AppointmentStatus
    AppointmentResources/Providers/Staff/StaffID"""
XML_LAYOUTS = {
    "client_insert": """ClinicName CRMClientID FirstName LastName HomePhone Address1 Address2 City Zip State Email
        MobilePhone Status""",
    "client_update": """ClinicName CRMClientID ClientID FirstName LastName MobilePhone Email Address1 City State Zip
        Status""",
    "patient_insert": f"ClinicName ClientID CRMClientID CRMPatientID {PATIENT_XML_PATHS}",
    "patient_update": f"ClinicName ClientID PatientID {PATIENT_XML_PATHS}",
    "appointment_insert": f"CRMAppointmentID {VISIT_XML_PATHS} ReasonForVisit/ReasonForVisitName {SLOT_XML_PATHS}",
    "appointment_cancel": f"AppointmentID {VISIT_XML_PATHS} {SLOT_XML_PATHS} AppointmentCancel/CancelledBy AppointmentCancel/CancelledOn",
}
DEFAULTS = {
    "Status": "Active",
    "SpeciesName": "Canine",
    "Neutered": "FALSE",
    "AppointmentStatus": "Pending",
    "CancelledBy": "reception",
    "CancelledOn": "6/30/2026 00:00:00",
}


def iter_leaf_elements(element, prefix=""):
    for child in element:
        yield from (
            iter_leaf_elements(child, f"{prefix}{child.tag}/")
            if len(child)
            else [(prefix + child.tag, child.text or "")]
        )


def expected_text(request: dict, path: str) -> str:
    tag = path.rpartition("/")[2]
    if (request["kind"], tag) == ("appointment_cancel", "AppointmentStatus"):
        return "Cancel"
    fields = {
        key.replace("_", ""): value
        for key, value in (request[request["kind"].partition("_")[0]] or {}).items()
    }
    defaults = DEFAULTS | {"CRMAppointmentID": f"mcp-{request['request_id']}"}
    return re.sub(
        r"[\x00-\x08\x0b\x0c\x0e-\x1f]",
        "",
        fields.get(tag.lower()) or defaults.get(tag, ""),
    )


@pytest.mark.parametrize("kind", XML_LAYOUTS)
def test_messages_round_trip_through_xml(spark, any_dir, tmp_path, kind):
    requests = {
        row["request_id"]: row
        for row in read_stored_rows(any_dir, PUSH_REQUESTS)
        if row["kind"] == kind
    }
    messages = discover_plans()[f"outbox_{kind}s"](
        spark, any_dir, outbox_dir=f"{tmp_path}/outbox"
    ).collect()
    assert sorted(message.request_id for message in messages) == sorted(requests)
    assert to_multiset(read_outbox(spark, f"{tmp_path}/outbox")) == to_multiset(
        (message.request_id, message.xml) for message in messages
    )

    entity = kind.partition("_")[0].title()
    action = "insert" if kind.endswith("insert") else "modify"
    for message in messages:
        root = ElementTree.fromstring(message.xml.encode())
        assert message.xml.startswith('<?xml version="1.0" encoding="UTF-8"?>')
        assert (root.tag, root.attrib) == (
            "DataXML",
            {"Action": action, "Type": entity, "App": "CRM"},
        )
        expected = {
            path: expected_text(requests[message.request_id], path)
            for path in XML_LAYOUTS[kind].split()
        }
        assert list(iter_leaf_elements(root)) == [
            (f"{entity}/{path}", text) for path, text in expected.items()
        ]
        assert expected.pop("CRMAppointmentID", None) == message.asDict().get(
            "crm_appointment_id"
        )
        assert message.leaf_text == "|".join(expected.values())


def test_rerun_appends_only_new_requests(spark, tmp_path):
    for request_ids in ([1, 2], [1, 2, 3, 3]):
        requests_df = make_df(
            spark,
            PUSH_REQUESTS,
            [
                {"request_id": request_id, "kind": "client_insert"}
                for request_id in request_ids
            ],
        )
        append_new_messages(build_client_inserts(requests_df), str(tmp_path))
    assert sorted(
        row.request_id for row in read_outbox(spark, str(tmp_path)).collect()
    ) == [1, 2, 3]
