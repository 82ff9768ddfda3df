"""Group client records into households by shared phone numbers and email addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    isnotnull,
    length,
    lit,
    lower,
    regexp_replace,
    repeat,
    right,
    substring,
    trim,
    when,
)

from pawledger.functions.amounts import MONEY_TOTAL, total
from pawledger.operators.components import connected_components
from pawledger.operators.filters import active_invoices
from pawledger.operators.skew import with_group_aggregates

PHONE_COLUMNS = ("mobile_phone", "home_phone", "work_phone")
PHONE_DIGITS = 10


def extract_contact_points(owners: DataFrame) -> DataFrame:
    """Return each owner's normalized phone numbers and email address, one per row."""
    email = lower(trim("email_id"))
    contacts = array(
        *map(_normalize_phone, PHONE_COLUMNS), when(email.contains("@"), email)
    )
    return owners.select("client_id", explode(contacts).alias("contact")).filter(
        isnotnull("contact")
    )


def build_household_links(owners: DataFrame) -> DataFrame:
    """Link each client to the minimum client id sharing a contact: n - 1 edges for n clients, not all pairs."""
    contacts = with_group_aggregates(
        extract_contact_points(owners),
        "contact",
        "client_id",
        F.min("client_id").alias("holder"),
    )
    return contacts.select("client_id", "holder")


def link_households(owners: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return each owner's household id (its minimum client id), with the household's size and total spend."""
    components = connected_components(build_household_links(owners)).toDF(
        "client_id", "component"
    )
    client_spend = (
        active_invoices(invoices)
        .groupBy("client_id")
        .agg(F.sum("invoice_amount").alias("spend"))
    )
    members = (
        owners.join(components, "client_id", "left")
        .join(client_spend, "client_id", "left")
        .select(
            "client_id",
            coalesce("component", "client_id").alias("household_id"),
            "spend",
        )
    )
    aggregates = count("*").alias("members"), total("spend").cast(MONEY_TOTAL).alias(
        "household_spend"
    )
    households = with_group_aggregates(
        members, "household_id", "client_id", *aggregates
    )
    return households.select("client_id", "household_id", "members", "household_spend")


def _normalize_phone(column: str) -> Column:
    """Keep the last ``PHONE_DIGITS`` digits to strip the country code. Return null if too short or a placeholder."""
    digits = right(regexp_replace(column, "[^0-9]", ""), lit(PHONE_DIGITS))
    is_placeholder = digits == repeat(substring(digits, 1, 1), PHONE_DIGITS)
    return when((length(digits) == PHONE_DIGITS) & ~is_placeholder, digits)
