"""Ad hoc bulk updates, deletes and inserts. Only partitions with affected rows are rewritten."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from pawledger.functions.tags import in_day_shift, shift_label
from pawledger.jobs.storing import DERIVED_TAGS, to_storage_format, validate_keys
from pawledger.operators.frames import create_literal_df, union_by_name
from pawledger.schemas import INVOICES, Table
from pawledger.session import run_concurrently, cut_lineage
from pawledger.sources.warehouse import Warehouse

OPERATIONS = ("update", "delete", "insert")

ColumnValues = Mapping[str, Column]


def apply_change(
    warehouse: Warehouse,
    table: Table,
    operation: str,
    where: Column | None = None,
    values: ColumnValues | None = None,
) -> int:
    """Apply one of :data:`OPERATIONS` atomically and return the number of affected rows.

    An insert copies each row that matches ``where`` and applies ``values`` to the copy. Without ``where``,
    it adds a single row built from ``values``. Updates and deletes require a condition, even if just ``true``.
    """
    if operation == "insert":
        null_row_df = create_literal_df(
            warehouse.spark, table.schema, [[None] * len(table.columns)]
        )
        template_df = (
            null_row_df
            if where is None
            else warehouse.read(table).filter(where).select(*table.columns)
        )
        return insert_rows(
            warehouse,
            table,
            template_df.withColumns(_cast_to_schema(template_df, values)),
        )
    if operation not in OPERATIONS or where is None:
        raise ValueError(
            f"Cannot {operation}: give update or delete with a condition, or insert"
        )
    if operation == "update":
        return update_rows(warehouse, table, where, values)
    return delete_rows(warehouse, table, where)


def update_rows(
    warehouse: Warehouse, table: Table, where: Column, values: ColumnValues
) -> int:
    """Set columns on the rows that match ``where``. Rows that already have those values are not counted.

    Tags are recomputed from the new values and cannot be set directly, except for an invoice's ``shift``.
    """
    current_df = to_storage_format(warehouse, table, warehouse.read(table))
    assignments = _cast_to_schema(current_df, values)
    needs_update = where & reduce(
        or_, (~col(name).eqNullSafe(value) for name, value in assignments.items())
    )
    if table is INVOICES and table.dated_by in assignments:
        assignments.setdefault(
            "shift", shift_label(in_day_shift(assignments[table.dated_by]))
        )

    def apply_update(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: when(needs_update, value).otherwise(col(name))
                for name, value in assignments.items()
            }
        )

    if assignments.keys() & {*table.key, *table.required}:
        validate_keys(table, apply_update(current_df))
    affected_df = current_df.filter(needs_update)
    moved_dfs = (
        [affected_df.withColumns(assignments)] if table.dated_by in assignments else []
    )
    return _rewrite_partitions(warehouse, table, apply_update, affected_df, *moved_dfs)


def delete_rows(warehouse: Warehouse, table: Table, where: Column) -> int:
    """Delete the rows that match ``where``. As in SQL, rows where the condition is null are kept."""
    affected_df = to_storage_format(warehouse, table, warehouse.read(table)).filter(
        where
    )
    return _rewrite_partitions(
        warehouse, table, lambda df: df.filter(~where.eqNullSafe(True)), affected_df
    )


def insert_rows(warehouse: Warehouse, table: Table, df: DataFrame) -> int:
    """Insert the rows whose key is not already in the table."""
    new_df = cut_lineage(
        to_storage_format(
            warehouse,
            table,
            df.join(warehouse.read(table), list(table.key), "left_anti"),
        )
    )
    validate_keys(table, new_df)
    return _rewrite_partitions(
        warehouse,
        table,
        lambda existing_df: union_by_name([existing_df, new_df]),
        new_df,
    )


def _cast_to_schema(df: DataFrame, values: ColumnValues | None) -> dict[str, Column]:
    writable_columns = df.drop(*DERIVED_TAGS).columns
    if not values or not values.keys() <= set(writable_columns):
        raise ValueError(
            f"Give values for one or more of {', '.join(writable_columns)}"
        )
    return {
        name: value.cast(df.schema[name].dataType) for name, value in values.items()
    }


def _rewrite_partitions(
    warehouse: Warehouse,
    table: Table,
    transform: Callable[[DataFrame], DataFrame],
    affected_df: DataFrame,
    *moved_dfs: DataFrame,
) -> int:
    """Apply ``transform`` to the partitions that contain ``affected_df`` rows or will receive ``moved_dfs`` rows."""
    affected_count, partitions = run_concurrently(
        warehouse.spark,
        [
            affected_df.count,
            lambda: warehouse.partitions_holding(
                table, union_by_name([affected_df, *moved_dfs])
            ),
        ],
    )
    if affected_count:
        existing_df = to_storage_format(
            warehouse, table, warehouse.read_partitions(table, partitions), partitions
        )
        transformed_df = to_storage_format(
            warehouse, table, transform(existing_df), partitions
        )
        warehouse.publish(
            [warehouse.stage(table, transformed_df, replacing=partitions)]
        )
    return affected_count
