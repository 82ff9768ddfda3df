"""Daily totals of the fact tables, materialized so that dashboards do not re-aggregate the same history."""

from __future__ import annotations

from functools import partial
from itertools import chain

from pyspark.sql import DataFrame

from pawledger.days import DayRange
from pawledger.jobs.summaries import SummarySpec
from pawledger.operators.totals import invoice_totals, item_totals, method_totals
from pawledger.schemas import (
    INVOICE_ITEMS,
    INVOICE_TOTALS,
    INVOICES,
    ITEM_TOTALS,
    PAYMENT_TOTALS,
    PAYMENTS,
    Table,
)
from pawledger.session import run_concurrently
from pawledger.sources.tables import TableSource
from pawledger.sources.warehouse import Warehouse

DAILY_TOTALS = {
    INVOICES: SummarySpec(
        INVOICE_TOTALS, INVOICES, partial(invoice_totals, daily=True)
    ),
    INVOICE_ITEMS: SummarySpec(
        ITEM_TOTALS, INVOICE_ITEMS, partial(item_totals, daily=True)
    ),
    PAYMENTS: SummarySpec(PAYMENT_TOTALS, PAYMENTS, partial(method_totals, daily=True)),
}


def refresh_totals(warehouse: Warehouse) -> list[Table]:
    """Re-aggregate the partitions that changed since the last refresh and return the totals tables written."""
    tasks = (partial(summary.stage, warehouse) for summary in DAILY_TOTALS.values())
    staged_writes = list(chain.from_iterable(run_concurrently(warehouse.spark, tasks)))
    if staged_writes:
        warehouse.publish(staged_writes)
    return [write.table for write in staged_writes]


def read_totals_or_facts(
    tables: TableSource, table: Table, days: DayRange
) -> DataFrame:
    """Read a fact table's daily totals for ``days`` if materialized, otherwise its rows. Both give the same sums."""
    summary = DAILY_TOTALS[table]
    if isinstance(tables, Warehouse) and tables.holds(summary.table):
        return summary.read(tables, days)
    return tables.read(table, days)
