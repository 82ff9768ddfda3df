"""Initialize a warehouse from exported tables."""

from __future__ import annotations

from functools import partial

from pawledger.jobs.storing import to_storage_format, validate_keys
from pawledger.schemas import LOAD_LOG, WAREHOUSE_TABLES, Table
from pawledger.session import run_concurrently
from pawledger.sources.warehouse import StagedWrite, Warehouse


def bootstrap(warehouse: Warehouse) -> list[Table]:
    """Copy the source tables into typed, tagged and partitioned warehouse tables, and return those created.

    Existing tables are skipped. Nothing is written if any input has a missing column, a duplicate key
    or a missing required value.
    """
    missing_tables = [table for table in WAREHOUSE_TABLES if not warehouse.holds(table)]
    run_concurrently(
        warehouse.spark,
        (partial(_validate_source_keys, warehouse, table) for table in missing_tables),
    )
    staged_writes = run_concurrently(
        warehouse.spark,
        (partial(_stage_copy, warehouse, table) for table in missing_tables),
    )
    if not warehouse.holds(LOAD_LOG):
        staged_writes.append(warehouse.stage_empty(LOAD_LOG))
    if staged_writes:
        warehouse.publish(staged_writes)
    return [staged_write.table for staged_write in staged_writes]


def _validate_source_keys(warehouse: Warehouse, table: Table) -> None:
    if missing_columns := warehouse.missing_columns(table):
        raise ValueError(f"{table.name} lacks the columns {', '.join(missing_columns)}")
    validate_keys(table, warehouse.read_source(table))


def _stage_copy(warehouse: Warehouse, table: Table) -> StagedWrite:
    return warehouse.stage(
        table, to_storage_format(warehouse, table, warehouse.read_source(table))
    )
