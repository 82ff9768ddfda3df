"""Exact decimal arithmetic for money and quantities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    floor,
    lit,
    nullifzero,
    when,
    zeroifnull,
)

MONEY = "decimal(14,2)"
MONEY_TOTAL = "decimal(24,2)"
QUANTITY = "decimal(14,4)"
QUANTITY_TOTAL = "decimal(24,4)"
PERCENT = "decimal(20,1)"

# Column of a pre-aggregated table that holds the number of source rows in each group.
SOURCE_ROW_COUNT = "summed_rows"


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum ``amount``, optionally filtered by ``where``. Returns 0 if there are no values to sum."""
    if where is not None:
        amount = when(where, col(amount) if isinstance(amount, str) else amount)
    return coalesce(F.sum(amount), lit(0))


def row_count(df: DataFrame, where: Column | None = None) -> Column:
    """Count source rows in a detail or pre-aggregated table, optionally filtered by ``where``."""
    return total(SOURCE_ROW_COUNT if SOURCE_ROW_COUNT in df.columns else lit(1), where)


def sum_money(amount: str, where: Column | None = None) -> Column:
    """Return :func:`total` cast to a fixed decimal type, whether or not the input is pre-aggregated."""
    return total(amount, where).cast(MONEY_TOTAL)


def safe_divide(dividend: Column, divisor: Column, places: int) -> Column:
    """Divide and round half away from zero. Returns null if the divisor is 0.

    Decimal division already rounds, and double rounding can change the last digit. Integer division
    instead truncates the quotient one digit past ``places``, so the result is rounded only once.
    """
    scale = 10 ** (places + 1)
    scaled_quotient = call_function("div", dividend * scale, nullifzero(divisor))
    return F.round(scaled_quotient.cast("decimal(20,0)") / scale, places)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the percentage to one decimal place, or 0 if the denominator is 0."""
    return zeroifnull(safe_divide(numerator * 100, denominator, 1)).cast(PERCENT)


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percentage change to one decimal place, or null if ``previous`` is 0 or null."""
    return safe_divide((current - previous) * 100, previous, 1).cast(PERCENT)


def round_to_whole_units(amount: Column) -> Column:
    """Round to an integer with ties toward positive infinity, matching the dashboard: -2.5 becomes -2."""
    return floor(amount + expr("0.5"))
