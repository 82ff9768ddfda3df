"""Warehouse loads, each returning a report of what it wrote.

Without a ``warehouse_dir``, a load is a dry run against a new warehouse initialised as a copy
of ``data_dir``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    datediff,
    isnull,
    lit,
    zeroifnull,
)

from pawledger.days import DayRange
from pawledger.functions.amounts import (
    QUANTITY_TOTAL,
    SOURCE_ROW_COUNT,
    sum_money,
    total,
)
from pawledger.functions.times import to_day, format_year_month, truncate_to_month
from pawledger.jobs import facts, stock
from pawledger.jobs.bootstrap import bootstrap
from pawledger.jobs.daily_totals import DAILY_TOTALS, refresh_totals
from pawledger.jobs.lines import load_lines
from pawledger.operators.frames import (
    create_literal_df,
    cross_join_totals,
    union_by_name,
)
from pawledger.operators.inventory import STOCK_KEY
from pawledger.operators.merge import INSERTED_BY
from pawledger.operators.payments import payment_totals
from pawledger.operators.revenue import revenue_total
from pawledger.operators.tagging import tag_stock
from pawledger.plans.defaults import TODAY
from pawledger.schemas import (
    FACT_TABLES,
    INVOICE_ITEMS,
    INVOICE_LINES,
    INVOICES,
    PAYMENTS,
    STOCK,
    WAREHOUSE_TABLES,
    Table,
)
from pawledger.sources.warehouse import open_warehouse

RELOAD_DAYS = DayRange(date(2026, 4, 15), date(2026, 6, 15))
RELOAD_STEPS = (
    DayRange(RELOAD_DAYS.first, date(2026, 5, 31)),
    DayRange(date(2026, 6, 1), RELOAD_DAYS.last),
)
BACKFILL_DAYS = DayRange(date(2025, 11, 1), TODAY)
DASHBOARD_REQUESTS = (
    DayRange(date(2026, 4, 1), date(2026, 5, 10)),
    DayRange(date(2026, 5, 11), TODAY),
    DayRange(date(2026, 6, 1), TODAY),
)

_AMOUNT_COLUMNS = {
    INVOICES: "invoice_amount",
    INVOICE_ITEMS: "item_total",
    PAYMENTS: "payment_amount",
    STOCK: "onhand_qty",
}
_FLAG_COLUMNS = ("cancelled", "returned", "is_no_show")


def summarize_facts_by_day(
    tables: Mapping[Table, DataFrame], flag_col: str
) -> DataFrame:
    """Return the row count, count of rows where ``flag_col`` is true, and amount per fact table and day."""
    count_exprs = count("*").alias("row_count"), count_if(flag_col).alias(flag_col)
    return union_by_name(
        df.groupBy(
            lit(table.name).alias("table_name"), to_day(table.dated_by).alias("day")
        ).agg(*count_exprs, F.sum(_AMOUNT_COLUMNS[table]).alias("amount"))
        for table, df in tables.items()
    )


def bootstrap_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Create the warehouse and return total and flagged row counts per table and month."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    bootstrap(warehouse)

    def select_summary_columns(table: Table) -> DataFrame:
        df = warehouse.read(table)
        return df.select(
            lit(table.name).alias("table_name"),
            *(
                [truncate_to_month(table.dated_by).alias("month")]
                if table.dated_by
                else []
            ),
            *(
                col(flag_col).alias("flag")
                for flag_col in _FLAG_COLUMNS
                if flag_col in df.columns
            ),
        )

    return (
        union_by_name(map(select_summary_columns, WAREHOUSE_TABLES))
        .groupBy("table_name", "month")
        .agg(count("*").alias("row_count"), count_if("flag").alias("flagged"))
        .withColumn("month", format_year_month("month"))
    )


def load_date_range(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = RELOAD_DAYS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load the pages requested for a date range and return row count, inserts and amount per table and day."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    is_inserted = col(INSERTED_BY) > warehouse.version
    facts.load_range(warehouse, days)
    flagged_dfs = {
        table: warehouse.read_partitions(table).withColumn("inserted", is_inserted)
        for table in FACT_TABLES
    }
    return summarize_facts_by_day(flagged_dfs, "inserted")


def refresh_daily_totals(
    spark: SparkSession,
    data_dir: str,
    loads: Sequence[DayRange] = RELOAD_STEPS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load each date range in order, refreshing totals incrementally, and return the totals per table and day."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    for days in loads:
        facts.load_range(warehouse, days)
        refresh_totals(warehouse)
    return union_by_name(
        warehouse.read(summary.table)
        .groupBy(lit(table.name).alias("table_name"), col(table.dated_by).alias("day"))
        .agg(
            F.sum(SOURCE_ROW_COUNT).alias("row_count"),
            sum_money(_AMOUNT_COLUMNS[table]).alias("amount"),
        )
        for table, summary in DAILY_TOTALS.items()
    )


def nightly_catch_up(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load incrementally from the latest stored invoice date, replace the stock, and compare before and after."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    before_dfs = {
        table: warehouse.read(table).select(lit(True).alias("earlier"))
        for table in _AMOUNT_COLUMNS
    }
    load_result, _ = facts.run_incremental_load(warehouse, today)
    next_checkpoint = facts.get_resume_day(warehouse, today)
    return union_by_name(
        union_by_name(
            [before_dfs[table], warehouse.read(table).select(amount_col)]
        ).agg(
            lit(table.name).alias("table_name"),
            lit(load_result.days.first).alias("checkpoint"),
            lit(next_checkpoint).alias("next_checkpoint"),
            count("earlier").alias("rows_before"),
            count_if(isnull("earlier")).alias("rows_after"),
            total(amount_col).cast(QUANTITY_TOTAL).alias("total_after"),
        )
        for table, amount_col in _AMOUNT_COLUMNS.items()
    )


def historical_backfill(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = BACKFILL_DAYS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Backfill an empty warehouse from the feed and return each weekly chunk's status and row counts for its dates."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    load_results, _ = facts.backfill(warehouse, days)
    chunks = create_literal_df(
        spark,
        "chunk_start date, chunk_end date, status string, records_fetched bigint",
        [
            (
                result.days.first,
                result.days.last,
                "failed" if result.error else "success",
                result.records_fetched,
            )
            for result in load_results
        ],
    )

    tables_by_kind = {
        "invoices": INVOICES,
        "items": INVOICE_ITEMS,
        "payments": PAYMENTS,
    }
    fact_rows = union_by_name(
        warehouse.read(table, days).select(
            lit(name).alias("kind"),
            to_day(table.dated_by).alias("day"),
            _AMOUNT_COLUMNS[table],
        )
        for name, table in tables_by_kind.items()
    )
    chunk_start = date_sub("day", datediff("day", lit(days.first)) % facts.CHUNK_DAYS)
    totals = fact_rows.groupBy(chunk_start.alias("chunk_start")).agg(
        *(count_if(col("kind") == name).alias(name) for name in tables_by_kind),
        F.sum("invoice_amount").alias("invoiced"),
    )
    return chunks.join(totals, "chunk_start", "left").withColumns(
        {name: zeroifnull(name) for name in totals.columns[1:]}
    )


def dashboard_load_on_demand(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[DayRange] = DASHBOARD_REQUESTS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return totals for each requested date range in order, first loading any range with no stored invoices."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    results = []
    for request_no, days in enumerate(requests, 1):
        loaded = facts.ensure_loaded(warehouse, days)
        totals = cross_join_totals(
            revenue_total(warehouse.read(INVOICES, days)),
            payment_totals(warehouse.read(PAYMENTS, days)),
        )
        request = {
            "request_no": request_no,
            "from_day": days.first,
            "to_day": days.last,
            "loaded": loaded,
        }
        results.append(
            totals.select(
                *(lit(value).alias(name) for name, value in request.items()),
                "invoices",
                "revenue",
                "collected",
            )
        )
    return union_by_name(results)


def upsert_invoices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert all invoices from the feed; the latest version overwrites every column."""
    return _upsert_and_read(spark, data_dir, warehouse_dir, INVOICES)


def upsert_invoice_items(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert all invoice items from the feed; an item keeps its original date and is never deleted."""
    return _upsert_and_read(spark, data_dir, warehouse_dir, INVOICE_ITEMS).select(
        *INVOICE_ITEMS.key,
        "invoice_date",
        "item_total",
        "species_group",
        "std_category",
        "plan_sub_category_name",
    )


def upsert_payments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert all payments from the feed; a payment keeps its original invoice and client."""
    return _upsert_and_read(spark, data_dir, warehouse_dir, PAYMENTS).select(
        "payment_id",
        "payment_date",
        "payment_amount",
        "returned",
        "invoice_id",
        "client_id",
        "payment_type_name",
    )


def load_invoice_lines(
    spark: SparkSession,
    data_dir: str,
    days: DayRange | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Replace the lines of every invoice in the feed in the wide line table, and return its main columns."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    load_lines(warehouse, days)
    return warehouse.read(INVOICE_LINES).select(
        "invoice_id",
        "sales_id",
        "invoice_date",
        "invoice_amount",
        "invoice_type",
        "cancelled",
        "clinic_id",
        "client_id",
        "client_first_name",
        "client_last_name",
        "mobile_phone",
        "patient_id",
        "patient_species",
        "plan_item_id",
        "plan_item_name",
        "plan_category_name",
        "plan_sub_category_name",
        "quantity",
        "total",
        "provider_name",
    )


def refresh_stock_snapshot(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the stock table with the latest snapshot if it is valid, and return the current stock."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    stock.refresh_stock(warehouse)
    return tag_stock(warehouse.read(STOCK)).select(
        *STOCK_KEY,
        "clinic_name",
        "stock_name",
        "plan_category_name",
        "plan_sub_category_name",
        "std_category",
        "onhand_qty",
        "threshold_qty",
        "purchase_cost",
        "stock_status",
    )


def rekey_stock_by_clinic(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the stock table keyed by product and clinic, and report what a product-only key would lose."""
    return stock.rekey_stock(open_warehouse(spark, data_dir, warehouse_dir))[1]


def _upsert_and_read(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, table: Table
) -> DataFrame:
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    facts.merge_feed(warehouse, table)
    return warehouse.read(table)
