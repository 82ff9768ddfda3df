"""Parse feed pages into typed records, for the feeds whose fields the jobs read.

Each parser returns one row per fetched version of a record, valid or not. ``version`` is its sort key
in feed order and ``fault`` is its rejection reason, or null if it is valid. With ``audit``, an
unparseable page also gets a row, and rows include ``entity``, ``readable`` and their ``raw`` text.

Leaf fields are declared as strings and cast afterwards, because the practice system may send the
same field as a number, a string or ``{}``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnull, lit, struct, when

from pawledger.functions.amounts import MONEY, QUANTITY
from pawledger.functions.feed_values import (
    parse_feed_boolean,
    parse_feed_number,
    parse_feed_timestamp,
    first_non_empty,
    is_date_only,
    first_non_empty_or_blank,
)
from pawledger.functions.tags import in_day_shift, shift_label
from pawledger.sources.pages import (
    explode_records_with_raw,
    feed_sort_key,
    explode_page_records,
    filter_by_entity,
    explode_node,
)

_CLIENT_FIELD = "Client struct<ClientID string>"
_PATIENT_FIELD = "Patient struct<PatientID string>"
_CATEGORY_FIELDS = """PlanCategory struct<PlanCategoryName string>,
    PlanSubCategory struct<PlanSubCategoryName string>"""
_INVOICE_HEADER_FIELDS = f"""InvoiceDetails struct<InvoiceId string, InvoiceDate string, InvoiceAmount string,
    Cancelled string, InvoiceType string>, {_CLIENT_FIELD}"""

INVOICE_HEADER_SCHEMA = f"struct<{_INVOICE_HEADER_FIELDS}>"

INVOICE_RECORD_SCHEMA = (
    f"struct<{_INVOICE_HEADER_FIELDS}, Patients struct<Patient string>>"
)

INVOICE_PATIENT_SCHEMA = """struct<
    PatientId string, PatientSpecies string, Species struct<SpeciesName string>, Items struct<Item string>>"""

INVOICE_ITEM_SCHEMA = f"""struct<
    SalesID string, ItemID string, Total string, ItemAmount string, PlanItem struct<{_CATEGORY_FIELDS}>>"""

DETAILED_ITEM_SCHEMA = f"""struct<
    SalesID string, ItemID string, Total string, ItemAmount string, Quantity string,
    PlanItem struct<PlanItemID string, PlanItemName string, {_CATEGORY_FIELDS}>>"""

PAYMENT_RECORD_SCHEMA = f"""struct<
    PaymentID string, PaymentDate string, PaymentAmount string, Returned string,
    Invoice struct<InvoiceID string>, {_CLIENT_FIELD}, PaymentType struct<PaymentTypeName string>>"""

STOCK_RECORD_SCHEMA = f"""struct<
    StockID string, StockName string, OnhandQty string, ThresholdQty string, PurchaseCost string,
    Clinic struct<ClinicID string, ClinicName string>,
    Stock struct<StockID string, StockName string,
        PlanItemDetails struct<PlanItem struct<PlanItemID string, CostPrice string, {_CATEGORY_FIELDS}>>>>"""

APPOINTMENT_RECORD = f"""struct<
    AppointmentID string, AppointmentStartTime string, AppointmentStatus string,
    AppointmentType struct<AppointmentTypeName string>, {_CLIENT_FIELD}, {_PATIENT_FIELD}>"""

REMINDER_RECORD = f"struct<ReminderID string, DueDate string, ReminderType string, {_CLIENT_FIELD}, {_PATIENT_FIELD}>"


def invoice_records(pages: DataFrame, audit: bool = False) -> DataFrame:
    """Parse invoice headers. A date without a time is stored as midnight but assigned to the day shift."""
    return _parse_invoices(pages, INVOICE_HEADER_SCHEMA, audit)


def explode_invoice_items(pages: DataFrame, in_detail: bool = False) -> DataFrame:
    """Explode invoices by patient and item into one row per item, repeating the header columns.

    An invoice or patient without items keeps one row with a null ``item_pos``, so a load can parse
    its pages once and derive both headers and items from the result. ``in_detail`` adds the invoice
    type, the page's clinic, and each item's product and quantity.
    """
    header_fields, item_fields = {}, {}
    if in_detail:
        header_fields = {
            "invoice_type": first_non_empty("record.InvoiceDetails.InvoiceType"),
            "clinic_id": col("clinic_id"),
        }
        item_fields = {
            "plan_item_id": first_non_empty("item.PlanItem.PlanItemID"),
            "plan_item_name": first_non_empty("item.PlanItem.PlanItemName"),
            "quantity": parse_feed_number("item.Quantity", QUANTITY),
        }
    invoices = _parse_invoices(
        pages,
        INVOICE_RECORD_SCHEMA,
        patients=col("record.Patients.Patient"),
        **header_fields,
    )
    patients = explode_node(
        invoices, "patients", INVOICE_PATIENT_SCHEMA, "patient", keep_empty=True
    )
    item_schema = DETAILED_ITEM_SCHEMA if in_detail else INVOICE_ITEM_SCHEMA
    return explode_node(
        patients, "patient.Items.Item", item_schema, "item", keep_empty=True
    ).select(
        *(column for column in invoices.columns if column != "patients"),
        "patient_pos",
        "item_pos",
        first_non_empty_or_blank("item.SalesID", "item.ItemID").alias("sales_id"),
        first_non_empty_or_blank("patient.PatientId").alias("patient_id"),
        parse_feed_number(
            first_non_empty("item.Total", "item.ItemAmount"), MONEY
        ).alias("item_total"),
        first_non_empty("patient.PatientSpecies", "patient.Species.SpeciesName").alias(
            "patient_species"
        ),
        first_non_empty("item.PlanItem.PlanCategory.PlanCategoryName").alias(
            "plan_category_name"
        ),
        first_non_empty("item.PlanItem.PlanSubCategory.PlanSubCategoryName").alias(
            "plan_sub_category_name"
        ),
        *(value.alias(name) for name, value in item_fields.items()),
    )


def is_first_record_row() -> Column:
    """Return a predicate matching the first row of each record in :func:`explode_invoice_items` output."""
    return greatest("patient_pos", "item_pos", lit(1)) == 1


def deduplicate_to_record_level(exploded_df: DataFrame) -> DataFrame:
    """Deduplicate :func:`explode_invoice_items` output to one row per record."""
    return exploded_df.filter(is_first_record_row())


def get_latest_valid_records(exploded_df: DataFrame) -> DataFrame:
    """Filter materialized :func:`explode_invoice_items` output to each invoice's latest valid record.

    The join key includes the version to avoid skew from invoices that were fetched many times.
    """
    latest_versions = (
        sound(deduplicate_to_record_level(exploded_df))
        .groupBy("invoice_id")
        .agg(F.max("version").alias("version"))
    )
    return sound(exploded_df).join(latest_versions, ["invoice_id", "version"], "semi")


def invoice_items(exploded_df: DataFrame) -> DataFrame:
    """Return the item rows of valid invoices from :func:`explode_invoice_items` output."""
    items = sound(exploded_df).filter(col("item_pos").isNotNull())
    return items.withColumn("version", struct("version.*", "patient_pos", "item_pos"))


def payment_records(pages: DataFrame, audit: bool = False) -> DataFrame:
    """Parse payments. One without a valid date is still money received, so it is kept with a null date."""
    records = _parse_records(
        filter_by_entity(pages, "payment"),
        PAYMENT_RECORD_SCHEMA,
        audit,
        payment_id=first_non_empty("record.PaymentID"),
        payment_date=parse_feed_timestamp("record.PaymentDate"),
        payment_amount=parse_feed_number("record.PaymentAmount", MONEY),
        returned=parse_feed_boolean("record.Returned"),
        invoice_id=first_non_empty("record.Invoice.InvoiceID"),
        client_id=first_non_empty("record.Client.ClientID"),
        payment_type_name=first_non_empty("record.PaymentType.PaymentTypeName"),
    )
    return records.withColumn("fault", _first_null_reason(payment_id="missing_id"))


def stock_records(pages: DataFrame, audit: bool = False) -> DataFrame:
    """Parse stock levels per product and clinic."""
    plan_item_path = "record.Stock.PlanItemDetails.PlanItem"
    records = _parse_records(
        filter_by_entity(pages, "stock"),
        STOCK_RECORD_SCHEMA,
        audit,
        stock_id=first_non_empty("record.Stock.StockID", "record.StockID"),
        clinic_id=first_non_empty("record.Clinic.ClinicID"),
        clinic_name=first_non_empty("record.Clinic.ClinicName"),
        stock_name=first_non_empty("record.Stock.StockName", "record.StockName"),
        plan_item_id=first_non_empty(f"{plan_item_path}.PlanItemID"),
        plan_category_name=first_non_empty(
            f"{plan_item_path}.PlanCategory.PlanCategoryName"
        ),
        plan_sub_category_name=first_non_empty(
            f"{plan_item_path}.PlanSubCategory.PlanSubCategoryName"
        ),
        onhand_qty=parse_feed_number("record.OnhandQty", QUANTITY),
        threshold_qty=parse_feed_number("record.ThresholdQty", QUANTITY),
        purchase_cost=parse_feed_number(
            first_non_empty("record.PurchaseCost", f"{plan_item_path}.CostPrice"), MONEY
        ),
    )
    rejection_reason = _first_null_reason(
        stock_id="missing_id", stock_name="missing_name", clinic_id="missing_clinic"
    )
    return records.withColumn("fault", rejection_reason)


def parse_appointment_records(pages: DataFrame) -> DataFrame:
    records = _parse_records(
        filter_by_entity(pages, "appointment"),
        APPOINTMENT_RECORD,
        appointment_id=first_non_empty("record.AppointmentID"),
        clinic_id=col("clinic_id"),
        start_time=parse_feed_timestamp("record.AppointmentStartTime"),
        type_name=first_non_empty("record.AppointmentType.AppointmentTypeName"),
        status=first_non_empty("record.AppointmentStatus"),
        client_id=first_non_empty("record.Client.ClientID"),
        patient_id=first_non_empty("record.Patient.PatientID"),
    )
    return records.withColumn("fault", _first_null_reason(appointment_id="missing_id"))


def parse_reminder_records(pages: DataFrame) -> DataFrame:
    records = _parse_records(
        filter_by_entity(pages, "reminder"),
        REMINDER_RECORD,
        reminder_id=first_non_empty("record.ReminderID"),
        due_date=parse_feed_timestamp("record.DueDate").cast("date"),
        clinic_id=col("clinic_id"),
        reminder_type=first_non_empty("record.ReminderType"),
        client_id=first_non_empty("record.Client.ClientID"),
        patient_id=first_non_empty("record.Patient.PatientID"),
    )
    return records.withColumn("fault", _first_null_reason(reminder_id="missing_id"))


def sound(records: DataFrame) -> DataFrame:
    """Return the valid records, i.e. those with a null ``fault``."""
    return records.filter(col("fault").isNull())


def _parse_invoices(
    pages: DataFrame, record_schema: str, audit: bool = False, **extra_fields: Column
) -> DataFrame:
    date_field = "record.InvoiceDetails.InvoiceDate"
    records = _parse_records(
        filter_by_entity(pages, "invoice"),
        record_schema,
        audit,
        invoice_id=first_non_empty("record.InvoiceDetails.InvoiceId"),
        invoice_date=parse_feed_timestamp(date_field),
        invoice_amount=parse_feed_number("record.InvoiceDetails.InvoiceAmount", MONEY),
        cancelled=parse_feed_boolean("record.InvoiceDetails.Cancelled"),
        client_id=first_non_empty_or_blank("record.Client.ClientID"),
        untimed=is_date_only(date_field),
        **extra_fields,
    )
    shift = shift_label(col("untimed") | in_day_shift("invoice_date"))
    return records.withColumns(
        {
            "shift": shift,
            "fault": _first_null_reason(
                invoice_id="missing_id", invoice_date="bad_date"
            ),
        }
    )


def _parse_records(
    pages: DataFrame, record_schema: str, audit: bool = False, **fields: Column
) -> DataFrame:
    columns = [
        *(value.alias(name) for name, value in fields.items()),
        feed_sort_key("record_pos").alias("version"),
    ]
    if audit:
        return explode_records_with_raw(pages, record_schema).select(
            *columns, "request_day", "entity", "readable", "raw"
        )
    return explode_page_records(pages, record_schema).select(*columns, "request_day")


def _first_null_reason(**reasons: str) -> Column:
    """Return the rejection reason for the first of the named columns that is null, or null if none is."""
    return coalesce(
        *(when(isnull(column), reason) for column, reason in reasons.items())
    )
