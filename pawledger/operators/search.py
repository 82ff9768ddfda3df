"""Front-desk search queries. Text matching is literal and case-insensitive; all filters are optional."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pawledger.days import DayRange
from pawledger.functions.text import contains, equals_any
from pawledger.operators.filters import filter_day_range
from pawledger.operators.frames import get_top_rows
from pawledger.operators.inventory import LEVEL_COLUMNS, STOCK_KEY


def search_clients(
    owners: DataFrame, text: str = "", first_visit: DayRange | None = None
) -> DataFrame:
    """Return owners whose id equals ``text`` or whose name or phone number contains it."""
    matches = _filter_by_search_text(
        owners,
        text,
        "client_id",
        "first_name",
        "last_name",
        "mobile_phone",
        "home_phone",
        "work_phone",
    )
    return filter_day_range(matches, "first_activity", first_visit).select(
        lit(text).alias("search_text"),
        "client_id",
        "first_name",
        "last_name",
        "mobile_phone",
        "first_activity",
    )


def search_patients(
    patients: DataFrame,
    text: str = "",
    species: str | None = None,
    first_seen: DayRange | None = None,
) -> DataFrame:
    """Return patients whose id equals ``text`` or whose name contains it. Duplicate feed rows are removed."""
    matches = filter_day_range(
        _filter_by_search_text(patients, text, "patient_id", "patient_name"),
        "first_seen",
        first_seen,
    )
    if species is not None:
        matches = matches.filter(equals_any("species", species))
    columns = ["patient_id", "client_id", "patient_name", "species", "first_seen"]
    return matches.select(lit(text).alias("search_text"), *columns).distinct()


def search_stock(stock: DataFrame, category: str = "", limit: int = 200) -> DataFrame:
    """Return the first ``limit`` stock levels, ordered by stock key, whose raw category contains ``category``."""
    matches = (
        stock.filter(contains("plan_category_name", category)) if category else stock
    )
    return get_top_rows(matches.select(*LEVEL_COLUMNS), limit, *STOCK_KEY)


def _filter_by_search_text(
    df: DataFrame, text: str, id_column: str, *text_columns: str
) -> DataFrame:
    if not text:
        return df
    return df.filter(
        reduce(
            or_,
            (contains(column, text) for column in text_columns),
            col(id_column) == text,
        )
    )
