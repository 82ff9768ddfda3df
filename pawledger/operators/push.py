"""Build outbound XML messages for the practice system and parse its pipe-delimited replies."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnotnull,
    lit,
    nullif,
    split_part,
    struct,
    when,
    zeroifnull,
)

from pawledger.functions.text import blank_as_null, strip
from pawledger.functions.xml import (
    Elements,
    get_leaf_columns,
    strip_invalid_xml_chars,
    build_xml_document,
)

# Defaults sent to the practice system when a request leaves a field empty.
DEFAULT_STATUS = "Active"
DEFAULT_SPECIES = "Canine"
DEFAULT_NEUTERED = "FALSE"
DEFAULT_APPOINTMENT_STATUS = "Pending"
DEFAULT_CANCELLED_BY = "reception"
EXTERNAL_ID_PREFIX = "mcp-"


def build_client_inserts(requests: DataFrame) -> DataFrame:
    get_field = _make_field_getter("client")
    client = {
        "ClinicName": get_field("clinic_name"),
        "CRMClientID": get_field("crm_client_id"),
        "FirstName": get_field("first_name"),
        "LastName": get_field("last_name"),
        "HomePhone": get_field("home_phone"),
        "Address1": get_field("address1"),
        "Address2": get_field("address2"),
        "City": get_field("city"),
        "Zip": get_field("zip"),
        "State": get_field("state"),
        "Email": get_field("email"),
        "MobilePhone": get_field("mobile_phone"),
        "Status": get_field("status", DEFAULT_STATUS),
    }
    return _build_messages(
        requests,
        "client_insert",
        _build_xml("insert", "Client", client),
        _leaf_text(client),
    )


def build_client_updates(requests: DataFrame) -> DataFrame:
    get_field = _make_field_getter("client")
    client = {
        "ClinicName": get_field("clinic_name"),
        "CRMClientID": get_field("crm_client_id"),
        "ClientID": get_field("client_id"),
        "FirstName": get_field("first_name"),
        "LastName": get_field("last_name"),
        "MobilePhone": get_field("mobile_phone"),
        "Email": get_field("email"),
        "Address1": get_field("address1"),
        "City": get_field("city"),
        "State": get_field("state"),
        "Zip": get_field("zip"),
        "Status": get_field("status", DEFAULT_STATUS),
    }
    return _build_messages(
        requests,
        "client_update",
        _build_xml("modify", "Client", client),
        _leaf_text(client),
    )


def build_patient_inserts(requests: DataFrame) -> DataFrame:
    get_field = _make_field_getter("patient")
    patient = _patient_elements(
        {
            "CRMClientID": get_field("crm_client_id"),
            "CRMPatientID": get_field("crm_patient_id"),
        }
    )
    return _build_messages(
        requests,
        "patient_insert",
        _build_xml("insert", "Patient", patient),
        _leaf_text(patient),
    )


def build_patient_updates(requests: DataFrame) -> DataFrame:
    """Build patient update messages. Defaults apply here too, so omitting the species overwrites it with Canine."""
    patient = _patient_elements(
        {"PatientID": _make_field_getter("patient")("patient_id")}
    )
    return _build_messages(
        requests,
        "patient_update",
        _build_xml("modify", "Patient", patient),
        _leaf_text(patient),
    )


def build_appointment_inserts(requests: DataFrame) -> DataFrame:
    """Build appointment insert messages. A missing external id is derived from the request id so retries are idempotent."""
    get_field = _make_field_getter("appointment")
    external_id = get_field(
        "crm_appointment_id",
        concat(lit(EXTERNAL_ID_PREFIX), col("request_id").cast("string")),
    )
    booking = {
        **_visit_elements(),
        "ReasonForVisit": {"ReasonForVisitName": get_field("reason_for_visit_name")},
        **_slot_elements(get_field("appointment_status", DEFAULT_APPOINTMENT_STATUS)),
    }
    return _build_messages(
        requests,
        "appointment_insert",
        strip_invalid_xml_chars(external_id).alias("crm_appointment_id"),
        _build_xml(
            "insert", "Appointment", {"CRMAppointmentID": external_id, **booking}
        ),
        _leaf_text(booking),
    )


def build_appointment_cancels(requests: DataFrame, today: date) -> DataFrame:
    get_field = _make_field_getter("appointment")
    cancellation = {
        "AppointmentID": get_field("appointment_id"),
        **_visit_elements(),
        **_slot_elements(lit("Cancel")),
        "AppointmentCancel": {
            "CancelledBy": get_field("cancelled_by", DEFAULT_CANCELLED_BY),
            "CancelledOn": get_field(
                "cancelled_on", f"{today.month}/{today.day}/{today.year} 00:00:00"
            ),
        },
    }
    xml = _build_xml("modify", "Appointment", cancellation)
    return _build_messages(
        requests, "appointment_cancel", xml, _leaf_text(cancellation)
    )


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse replies such as ``OK|2000311|modify`` into a success flag, the assigned id and the action taken."""
    reply_text = strip(coalesce("reply", lit("")))
    delimiter = lit("|")
    status, upstream_id, action = (
        split_part(reply_text, delimiter, lit(part_num)) for part_num in (1, 2, 3)
    )
    return replies.select(
        "request_id",
        "received_at",
        (status == "OK").alias("success"),
        nullif(upstream_id, lit("")).alias("upstream_id"),
        nullif(action, lit("")).alias("action"),
        col("reply").alias("raw"),
    )


def delivery_status(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Classify each request as ``delivered``, ``failed`` (no successful reply yet) or ``unanswered``.

    Both inputs must be deduplicated. The earliest successful reply takes precedence over any later replies.
    """
    successful_reply = when(col("success"), struct("received_at", "raw", "upstream_id"))
    outcomes = (
        parse_replies(replies)
        .groupBy("request_id")
        .agg(count("*").alias("attempts"), F.min(successful_reply).alias("won"))
    )
    status = (
        when(isnotnull("won"), "delivered")
        .when(isnotnull("attempts"), "failed")
        .otherwise("unanswered")
    )
    return requests.join(outcomes, "request_id", "left").select(
        "request_id",
        "kind",
        zeroifnull("attempts").alias("attempts"),
        status.alias("status"),
        col("won.received_at").alias("delivered_at"),
        "won.upstream_id",
    )


def _make_field_getter(struct_column: str) -> Callable[..., Column]:
    def get_field(name: str, default: Column | str = "") -> Column:
        path = f"{struct_column}.{name}"
        return coalesce(blank_as_null(path), lit(default))

    return get_field


def _patient_elements(id_elements: Elements) -> Elements:
    get_field = _make_field_getter("patient")
    return {
        "ClinicName": get_field("clinic_name"),
        "ClientID": get_field("client_id"),
        **id_elements,
        "PatientName": get_field("patient_name"),
        "BirthDate": get_field("birth_date"),
        "Species": {"SpeciesName": get_field("species_name", DEFAULT_SPECIES)},
        "Breed": {"BreedName": get_field("breed_name")},
        "Gender": {
            "GenderName": get_field("gender_name"),
            "Neutered": get_field("neutered", DEFAULT_NEUTERED),
        },
        "Comment": get_field("comment"),
        "Status": get_field("status", DEFAULT_STATUS),
    }


def _visit_elements() -> Elements:
    get_field = _make_field_getter("appointment")
    return {
        "Client": {"ClientID": get_field("client_id")},
        "Patient": {"PatientID": get_field("patient_id")},
        "AppointmentType": {"AppointmentTypeName": get_field("appointment_type_name")},
    }


def _slot_elements(status: Column) -> Elements:
    get_field = _make_field_getter("appointment")
    return {
        "Clinic": {"ClinicName": get_field("clinic_name")},
        "AppointmentStartTime": get_field("appointment_start_time"),
        "AppointmentEndTime": get_field("appointment_end_time"),
        "AppointmentStatus": status,
        "AppointmentResources": {
            "Providers": {"Staff": {"StaffID": get_field("staff_id")}}
        },
    }


def _build_xml(action: str, entity_type: str, elements: Elements) -> Column:
    return build_xml_document(
        "DataXML",
        {"Action": action, "Type": entity_type, "App": "CRM"},
        {entity_type: elements},
    ).alias("xml")


def _leaf_text(elements: Elements) -> Column:
    """Concatenate a message's leaf values without XML markup, for display and search."""
    return strip_invalid_xml_chars(concat_ws("|", *get_leaf_columns(elements))).alias(
        "leaf_text"
    )


def _build_messages(requests: DataFrame, kind: str, *columns: Column) -> DataFrame:
    """Build one message per request of the given kind. Rows sharing a request id are assumed to be exact duplicates."""
    struct_column = kind.partition("_")[0]
    unique_requests = (
        requests.filter(col("kind") == kind)
        .select("request_id", struct_column)
        .distinct()
    )
    return unique_requests.select("request_id", *columns)
