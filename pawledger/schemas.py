"""Table definitions.

Business ids are strings. Timestamps are in the clinic's local time and have no time zone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Table:
    """A table's schema, constraints and warehouse partitioning.

    ``key`` is the primary key and, like the ``required`` columns, is never null. ``dated_by`` is the
    column used for date range filters and partitioning. A table without a date column can be
    range-partitioned on the increasing numeric column in ``numbered_by``.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    dated_by: str | None = None
    numbered_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()


# Raw responses from the practice system. An extract is one request with all its pages.
FEED_PAGES = Table(
    "feed_pages",
    """page_id bigint, entity string, extract_id bigint, page_no int, request_day date,
    clinic_id string, client_id string, fetched_at timestamp_ntz, body string""",
    key=("page_id",),
    required=("entity", "extract_id", "page_no", "fetched_at"),
    dated_by="request_day",
)

# Invoice headers, maintained by the load jobs.
INVOICES = Table(
    "invoices",
    """invoice_id string, invoice_date timestamp_ntz, invoice_amount decimal(14,2), cancelled boolean,
    client_id string""",
    key=("invoice_id",),
    required=("invoice_date", "invoice_amount", "cancelled"),
    dated_by="invoice_date",
)

# Invoice line items per patient, maintained by the load jobs. The last two key columns may be empty strings.
INVOICE_ITEMS = Table(
    "invoice_items",
    """invoice_id string, sales_id string, patient_id string, invoice_date timestamp_ntz,
    item_total decimal(14,2), patient_species string, plan_category_name string,
    plan_sub_category_name string""",
    key=("invoice_id", "sales_id", "patient_id"),
    required=("invoice_date", "item_total"),
    dated_by="invoice_date",
)

# The same billing data from a separate, denormalized export. Each line repeats its invoice's header,
# and an invoice without lines has one row with an empty sales id.
INVOICE_LINES = Table(
    "invoice_lines",
    """id bigint, sales_id string, invoice_id string, invoice_no string, invoice_date timestamp_ntz,
    invoice_amount decimal(14,2), invoice_type string, cancelled string, roundoff decimal(14,4),
    client_id string, client_first_name string, client_last_name string, mobile_phone string,
    patient_id string, patient_name string, patient_species string, plan_item_id string,
    plan_item_name string, plan_category_name string, plan_sub_category_name string,
    quantity decimal(14,4), fees decimal(14,2), item_discount decimal(14,2),
    item_tax_amount decimal(14,2), total decimal(14,2), purchase_cost decimal(14,2), expiry string,
    provider_id string, provider_name string, clinic_id string, clinic_name string""",
    key=("id",),
    dated_by="invoice_date",
)

# Payments received. A payment on account has no invoice id.
PAYMENTS = Table(
    "payments",
    """payment_id string, clinic_id string, client_id string, invoice_id string,
    payment_date timestamp_ntz, payment_amount decimal(14,2), payment_type_name string,
    returned boolean, receipt_no string""",
    key=("payment_id",),
    required=("payment_amount", "returned"),
    dated_by="payment_date",
)

# Current stock per product and clinic. The threshold is the reorder point, or 0 if none is set.
STOCK = Table(
    "stock",
    """stock_consumed_id string, stock_id string, clinic_id string, clinic_name string,
    stock_name string, plan_item_id string, plan_category_name string, plan_sub_category_name string,
    onhand_qty decimal(14,4), threshold_qty decimal(14,4), reorder_qty decimal(14,4),
    purchase_cost decimal(14,2), orderable string, bin_name string""",
    key=("stock_consumed_id",),
    required=(
        "stock_id",
        "clinic_id",
        "stock_name",
        "onhand_qty",
        "threshold_qty",
        "purchase_cost",
    ),
)

# Client records. One person can have several, and walk-in sales share one over-the-counter account.
PET_OWNERS = Table(
    "pet_owners",
    """client_id string, clinic_id string, first_name string, last_name string, mobile_phone string,
    home_phone string, work_phone string, email_id string, address1 string, city string,
    first_activity timestamp_ntz, last_activity timestamp_ntz, status string, is_otc_client string""",
    key=("client_id",),
)

# Raw patient (animal) records. Contains duplicates, and an id can appear with several spellings.
PATIENTS = Table(
    "patients",
    """patient_id string, client_id string, patient_name string, species string, breed string,
    gender string, birth_date date, first_seen timestamp_ntz, remark string""",
)

# Appointments. Many have no scheduled times, so check-out time is the date column.
APPOINTMENTS = Table(
    "appointments",
    """appointment_id string, client_id string, patient_id string, clinic_id string, provider_id string,
    appointment_type_name string, reason_for_visit_name string, appointment_start_time timestamp_ntz,
    appointment_end_time timestamp_ntz, appointment_status string, check_in_time timestamp_ntz,
    check_out_time timestamp_ntz, is_no_show string""",
    key=("appointment_id",),
    dated_by="check_out_time",
)

# Diagnostic reports. The sales id is the join key to the invoice line that billed them.
LAB_REPORTS = Table(
    "lab_reports",
    """lab_report_id string, sales_id string, clinic_id string, client_id string, client_name string,
    patient_id string, patient_name string, plan_item_name string, plan_category_name string,
    report_date timestamp_ntz, result_date timestamp_ntz, status string""",
    key=("lab_report_id",),
    dated_by="report_date",
)

# Exported reminders, one row per version. Later versions of a reminder have larger ids.
REMINDER_HISTORY = Table(
    "reminder_history",
    """id bigint, reminder_id string, due_date date, reminder_type string, client_id string, patient_id string,
    clinic_id string""",
    key=("id",),
    required=("reminder_id",),
    dated_by="due_date",
)

# The latest state of each reminder, with its source page if it ever appeared in the feed.
REMINDERS = Table(
    "reminders",
    """reminder_id string, due_date date, reminder_type string, client_id string, patient_id string,
    clinic_id string, page_id bigint""",
    key=("reminder_id",),
    dated_by="due_date",
)

# The sets of reminder pages already loaded, each identified by request day, page count and a checksum of page ids.
REMINDER_PAGES = Table(
    "reminder_pages", "request_day date, pages bigint, checksum bigint"
)

# Changes to send to the practice system. Only the struct matching ``kind`` is populated.
PUSH_REQUESTS = Table(
    "push_requests",
    """request_id bigint, kind string, requested_at timestamp_ntz,
    client struct<clinic_name string, client_id string, crm_client_id string, first_name string,
        last_name string, home_phone string, mobile_phone string, email string, address1 string,
        address2 string, city string, state string, zip string, status string>,
    patient struct<clinic_name string, client_id string, patient_id string, crm_client_id string,
        crm_patient_id string, patient_name string, birth_date string, species_name string,
        breed_name string, gender_name string, neutered string, comment string, status string>,
    appointment struct<clinic_name string, client_id string, patient_id string, appointment_id string,
        crm_appointment_id string, appointment_type_name string, reason_for_visit_name string,
        appointment_start_time string, appointment_end_time string, appointment_status string,
        staff_id string, cancelled_by string, cancelled_on string>""",
    required=("request_id", "kind", "requested_at"),
    dated_by="requested_at",
)

# Responses from the practice system, zero or more per request.
PUSH_REPLIES = Table(
    "push_replies",
    "request_id bigint, received_at timestamp_ntz, reply string",
    required=("request_id", "received_at"),
    dated_by="received_at",
)

# One row per loaded date range or streaming micro-batch.
LOAD_LOG = Table(
    "load_log",
    """load_type string, start_day date, end_day date, batch_id bigint, finished_at timestamp_ntz,
    status string, records_fetched bigint""",
    dated_by="finished_at",
)

# Pages and records rejected by the load jobs, with their raw text.
QUARANTINE = Table(
    "quarantine",
    "page_id bigint, position int, entity string, reason string, request_day date, raw string",
    dated_by="request_day",
)

# Every version of each invoice (SCD type 2).
INVOICE_HISTORY = Table(
    "invoice_history",
    """invoice_id string, version int, invoice_date timestamp_ntz, invoice_amount decimal(14,2), cancelled boolean,
    client_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, revenue_change decimal(24,2)""",
    key=("invoice_id", "version"),
    dated_by="invoice_date",
)

# Daily aggregates of the three fact tables, using the same column names.
INVOICE_TOTALS = Table(
    "invoice_totals",
    """invoice_date date, cancelled boolean, shift string, is_new_client boolean, invoice_amount decimal(24,2),
    summed_rows bigint""",
)
ITEM_TOTALS = Table(
    "item_totals",
    """invoice_date date, shift string, species_group string, std_category string, plan_sub_category_name string,
    item_total decimal(24,2), summed_rows bigint""",
)
PAYMENT_TOTALS = Table(
    "payment_totals",
    "payment_date date, payment_type_name string, returned boolean, payment_amount decimal(24,2), summed_rows bigint",
)

# Upserted from the invoice and payment feeds.
FACT_TABLES = (INVOICES, INVOICE_ITEMS, PAYMENTS)

# Available to analysts for profiling and sampling.
REPORTING_TABLES = (
    INVOICE_LINES,
    PET_OWNERS,
    APPOINTMENTS,
    PAYMENTS,
    STOCK,
    LAB_REPORTS,
)

# Copied into a new warehouse.
WAREHOUSE_TABLES = (INVOICES, INVOICE_ITEMS, *REPORTING_TABLES)

# Found in an export directory.
EXPORTED_TABLES = (
    *WAREHOUSE_TABLES,
    PATIENTS,
    REMINDER_HISTORY,
    FEED_PAGES,
    PUSH_REQUESTS,
    PUSH_REPLIES,
)


def get_table_by_name(name: str, tables: tuple[Table, ...]) -> Table:
    """Look up a table by a user-supplied name."""
    for table in tables:
        if table.name == name:
            return table
    raise ValueError(
        f"Unknown table {name!r}; choose from {', '.join(table.name for table in tables)}"
    )
