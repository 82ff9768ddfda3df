"""Payment collections and outstanding balances."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    datediff,
    desc,
    hour,
    isnull,
    least,
    left,
    lit,
    minute,
    row_number,
    when,
    zeroifnull,
)

from pawledger.functions.amounts import MONEY, MONEY_TOTAL, sum_money, row_count, total
from pawledger.functions.text import blank_as_null
from pawledger.functions.times import to_day, format_year_month, truncate_to_month
from pawledger.operators.filters import (
    active_invoices,
    active_lines,
    exclude_returned_payments,
    filter_non_blank,
)
from pawledger.operators.frames import get_top_rows
from pawledger.operators.sales import collapse_invoices

_SHARED_ID_CHARACTERS = 5


def payment_totals(payments: DataFrame) -> DataFrame:
    """Return one row with the count and amount of non-returned and returned payments."""
    is_returned = col("returned")
    return payments.agg(
        row_count(payments, ~is_returned).alias("payments"),
        sum_money("payment_amount", ~is_returned).alias("collected"),
        row_count(payments, is_returned).alias("returned_payments"),
        sum_money("payment_amount", is_returned).alias("returned_amount"),
    )


def payment_methods(payments: DataFrame) -> DataFrame:
    """Aggregate non-returned payments by raw method. Null and empty methods are separate groups, both labelled Unknown."""
    return payment_methods_gross(exclude_returned_payments(payments)).select(
        "payment_type_name",
        coalesce(blank_as_null("payment_type_name"), lit("Unknown")).alias("method"),
        col("transactions").alias("payments"),
        "amount",
    )


def payment_methods_gross(payments: DataFrame) -> DataFrame:
    """Aggregate all payments, including returned ones, by raw method, sorted by amount descending."""
    return (
        payments.groupBy("payment_type_name")
        .agg(
            row_count(payments).alias("transactions"),
            sum_money("payment_amount").alias("amount"),
        )
        .orderBy(desc("amount"), "payment_type_name")
    )


def monthly_collections(payments: DataFrame) -> DataFrame:
    """Sum all payments by month, including returned ones. Undated payments are grouped under a null month."""
    monthly_totals = payments.groupBy(
        truncate_to_month("payment_date").alias("month")
    ).agg(F.sum("payment_amount").alias("collected"))
    return monthly_totals.withColumn("month", format_year_month("month")).orderBy(
        "month"
    )


def duplicate_payments(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Find overpaid invoices that have multiple non-returned payments of the same amount.

    ``excess`` is the amount to refund: the overpayment, capped at the total value of the ``surplus_copies``.
    Equal instalments whose total does not exceed the invoice amount are not reported.
    """
    amount = col("payment_amount")
    duplicate_count = when(amount > 0, col("copies") - 1)
    paid_per_invoice = (
        filter_non_blank(exclude_returned_payments(payments), "invoice_id")
        .groupBy("invoice_id", "payment_amount")
        .agg(count("*").alias("copies"), F.max("payment_date").alias("last_paid"))
        .groupBy("invoice_id")
        .agg(
            F.sum(amount * col("copies")).cast(MONEY_TOTAL).alias("paid"),
            total(duplicate_count).alias("surplus_copies"),
            F.max("last_paid").alias("last_paid"),
            total(amount * duplicate_count).alias("excess"),
        )
    )
    excess = least("excess", col("paid") - col("invoice_amount")).cast(MONEY_TOTAL)
    invoice_amounts = invoices.select("invoice_id", "client_id", "invoice_amount")
    return (
        invoice_amounts.join(paid_per_invoice, "invoice_id")
        .withColumn("excess", excess)
        .filter(col("excess") > 0)
    )


def find_unpaid_invoices(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Return invoices with a positive ``balance`` after subtracting ``paid``. Expects one row per invoice.

    Payments are aggregated per invoice before the join to avoid fan-out.
    """
    paid_per_invoice = payments.groupBy("invoice_id").agg(
        F.sum("payment_amount").alias("paid")
    )
    return (
        invoices.join(paid_per_invoice, "invoice_id", "left")
        .withColumn("paid", zeroifnull("paid"))
        .withColumn("balance", (col("invoice_amount") - col("paid")).cast(MONEY_TOTAL))
        .filter(col("balance") > 0)
    )


def outstanding_balances(
    lines: DataFrame, payments: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the active invoices with the largest balances. Returned payments count as paid here."""
    unpaid_invoices = find_unpaid_invoices(
        collapse_invoices(active_lines(lines)), payments
    )
    return get_top_rows(
        unpaid_invoices.withColumnRenamed("invoice_amount", "billed"),
        limit,
        desc("balance"),
        "invoice_id",
    )


def receivables_ageing(
    invoices: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Bucket each client's unpaid balance on ``as_of`` by invoice age. Overpayments do not offset other invoices."""
    issued_invoices = active_invoices(invoices).filter(to_day("invoice_date") <= as_of)
    received_payments = exclude_returned_payments(payments).filter(
        isnull("payment_date") | (to_day("payment_date") <= as_of)
    )
    age_days = datediff(lit(as_of), to_day("invoice_date"))
    age_buckets = {
        "balance": None,
        "due_0_30": age_days <= 30,
        "due_31_60": age_days.between(31, 60),
        "due_61_90": age_days.between(61, 90),
        "due_over_90": age_days > 90,
    }
    return (
        find_unpaid_invoices(issued_invoices, received_payments)
        .groupBy("client_id")
        .agg(
            count("*").alias("open_invoices"),
            *(
                total("balance", condition).cast(MONEY_TOTAL).alias(name)
                for name, condition in age_buckets.items()
            ),
            F.max(age_days).alias("oldest_days"),
        )
    )


def build_account_statements(
    invoices: DataFrame, payments: DataFrame, summaries: DataFrame
) -> DataFrame:
    """List each client's active invoices and non-returned payments chronologically, with a running balance.

    Undated payments come last. To avoid skew, the running balance is computed within buckets and offset by the
    total of the client's earlier buckets, so no task sorts a high-volume account or even a full day of one.
    Dated entries are bucketed by minute and undated entries by id prefix.
    """

    def to_ledger_entries(df: DataFrame, entry_type: str, sign: int) -> DataFrame:
        return filter_non_blank(df, "client_id").select(
            "client_id",
            lit(entry_type).alias("entry_type"),
            col(f"{entry_type}_id").alias("entry_id"),
            col(f"{entry_type}_date").alias("entry_time"),
            (sign * col(f"{entry_type}_amount")).cast(MONEY).alias("amount"),
        )

    entries = to_ledger_entries(active_invoices(invoices), "invoice", 1).union(
        to_ledger_entries(exclude_returned_payments(payments), "payment", -1)
    )
    is_undated = isnull("entry_time")
    bucket_columns = {
        "day": coalesce(to_day("entry_time"), lit(date.max)),
        "minute": when(is_undated, 24 * 60).otherwise(
            hour("entry_time") * 60 + minute("entry_time")
        ),
        "id_start": when(
            is_undated, left("entry_id", lit(_SHARED_ID_CHARACTERS))
        ).otherwise(""),
    }
    entries = entries.withColumns(bucket_columns)
    prior_buckets_window = (
        Window.partitionBy("client_id")
        .orderBy(*bucket_columns)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_balances = (
        entries.groupBy("client_id", *bucket_columns)
        .agg(count("*").alias("entries"), F.sum("amount").alias("opening"))
        .withColumns(
            {
                name: zeroifnull(F.sum(name).over(prior_buckets_window))
                for name in ("entries", "opening")
            }
        )
        .join(
            summaries.select("client_id", col("page_id").alias("summary_page_id")),
            "client_id",
            "left",
        )
    )
    sort_keys = asc_nulls_last("entry_time"), "entry_type", "entry_id"
    running_window = (
        Window.partitionBy("client_id", *bucket_columns)
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return entries.join(opening_balances, ["client_id", *bucket_columns]).select(
        "client_id",
        (col("entries") + row_number().over(running_window))
        .cast("int")
        .alias("position"),
        "entry_type",
        "entry_id",
        "entry_time",
        "amount",
        (col("opening") + F.sum("amount").over(running_window))
        .cast(MONEY_TOTAL)
        .alias("balance"),
        "summary_page_id",
    )
