"""Replace the lines of incoming invoices in the wide line table, which has more columns than the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    struct,
    upper,
    when,
)

from pawledger.operators.filters import filter_non_blank
from pawledger.operators.frames import union_by_name
from pawledger.operators.merge import LAST_VERSION
from pawledger.schemas import INVOICE_LINES

# These columns are missing from the feed, so their stored values are preserved.
PRESERVED_INVOICE_COLUMNS = ("invoice_no", "roundoff", "clinic_name")
PRESERVED_LINE_COLUMNS = (
    "patient_name",
    "fees",
    "item_discount",
    "item_tax_amount",
    "purchase_cost",
    "expiry",
    "provider_id",
    "provider_name",
)

_FEED_INVOICE_COLUMNS = (
    "invoice_id",
    "invoice_date",
    "invoice_amount",
    "invoice_type",
    "clinic_id",
    "client_id",
)
_FEED_LINE_COLUMNS = (
    "patient_id",
    "patient_species",
    "plan_item_id",
    "plan_item_name",
    "plan_category_name",
    "plan_sub_category_name",
    "quantity",
    "total",
)

# Number of interleaved sequences for new ids, which avoids numbering all rows in a single task.
_ID_SERIES = 16_384


def build_incoming_lines(latest_records: DataFrame) -> DataFrame:
    """Build one line per item of the exploded invoice records, or a header-only row for an invoice with no items."""
    is_item = isnotnull("item_pos")
    position = struct("patient_pos", "item_pos")
    invoice_window = Window.partitionBy("invoice_id")
    is_header_only = ~bool_or(is_item).over(invoice_window) & (
        position == F.min(position).over(invoice_window)
    )
    return (
        latest_records.withColumns(
            {"listed": is_item | is_header_only, "total": col("item_total")}
        )
        .filter("listed")
        .select(
            *_FEED_INVOICE_COLUMNS,
            upper(col("cancelled").cast("string")).alias("cancelled"),
            "sales_id",
            *(when(is_item, col(name)).alias(name) for name in _FEED_LINE_COLUMNS),
            position.alias("place"),
            col("version").alias(LAST_VERSION),
        )
    )


def merge_lines(
    stored: DataFrame, incoming: DataFrame, owners: DataFrame, last_id: int
) -> DataFrame:
    """Replace all stored lines of each incoming invoice with its lines from :func:`build_incoming_lines`.

    Lines are matched within an invoice on a non-blank sales id. A matched line keeps its ``id`` and the columns
    missing from the feed; any other line gets a new id above ``last_id``. Each line stores its version, so an
    older version that arrives late is ignored.
    """
    if LAST_VERSION not in stored.columns:
        stored = stored.withColumn(
            LAST_VERSION, lit(None).cast(incoming.schema[LAST_VERSION].dataType)
        )
    affected_lines = stored.join(incoming, "invoice_id", "semi")
    headers = affected_lines.groupBy("invoice_id").agg(
        F.min(struct("id", *PRESERVED_INVOICE_COLUMNS)).alias("header"),
        F.max(LAST_VERSION).alias("stored_version"),
    )
    first_line = F.min(struct("id", *PRESERVED_LINE_COLUMNS)).alias("line")
    existing_lines = (
        filter_non_blank(affected_lines, "sales_id")
        .groupBy("invoice_id", "sales_id")
        .agg(first_line)
    )
    is_same_or_newer = isnull("stored_version") | (
        col(LAST_VERSION) >= col("stored_version")
    )
    replacements = incoming.join(headers, "invoice_id", "left").filter(is_same_or_newer)

    line_window = Window.partitionBy("invoice_id", "sales_id").orderBy("place")
    bucket = pmod(F.hash("invoice_id"), _ID_SERIES)
    bucket_row_number = (
        row_number()
        .over(Window.partitionBy(bucket).orderBy("invoice_id", "place"))
        .cast("bigint")
    )
    contacts = filter_non_blank(owners, "client_id").selectExpr(
        "client_id",
        "first_name AS client_first_name",
        "last_name AS client_last_name",
        "mobile_phone",
    )
    updated_lines = (
        replacements.join(existing_lines, ["invoice_id", "sales_id"], "left")
        .withColumn("id", when(row_number().over(line_window) == 1, col("line.id")))
        .withColumn(
            "id", coalesce("id", bucket_row_number * _ID_SERIES + bucket + last_id)
        )
        .withColumns(
            {name: col(f"header.{name}") for name in PRESERVED_INVOICE_COLUMNS}
        )
        .withColumns({name: col(f"line.{name}") for name in PRESERVED_LINE_COLUMNS})
        .withColumn(
            "cancelled", col("cancelled").cast(stored.schema["cancelled"].dataType)
        )
        .join(contacts, "client_id", "left")
    )
    unchanged_lines = stored.join(
        replacements.select("invoice_id"), "invoice_id", "anti"
    )
    return union_by_name(
        df.select(*INVOICE_LINES.columns, LAST_VERSION)
        for df in (unchanged_lines, updated_lines)
    )
