"""Behavioural analytics on billing and visit data: lapsed clients, market basket analysis and clinic occupancy."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from pawledger.functions.amounts import sum_money
from pawledger.functions.text import equals_any
from pawledger.functions.times import to_day
from pawledger.operators.filters import (
    active_lines,
    filter_non_blank,
    filter_sold_lines,
)


def lapsed_clients(
    owners: DataFrame,
    lines: DataFrame,
    as_of: date,
    min_visits: int = 4,
    min_days_absent: int = 60,
    gap_multiplier: int = 3,
) -> DataFrame:
    """Find regular clients absent for at least ``min_days_absent`` and over ``gap_multiplier`` times their median gap.

    A visit is a day with an active invoice. Over-the-counter accounts are not individual clients and are excluded.
    """
    billed_lines = filter_non_blank(active_lines(lines), "client_id").filter(
        to_day("invoice_date") <= as_of
    )
    clients = (
        billed_lines.groupBy("client_id", "invoice_id")
        .agg(
            F.max("invoice_amount").alias("amount"),
            collect_set(to_day("invoice_date")).alias("days"),
        )
        .groupBy("client_id")
        .agg(
            sort_array(array_distinct(flatten(collect_set("days")))).alias("days"),
            sum_money("amount", isnotnull("invoice_id")).alias("spend"),
        )
    )
    visit_count = size("days")
    last_visit = array_max("days")
    next_days = F.slice("days", 2, visit_count - 1)
    previous_days = F.slice("days", 1, visit_count - 1)
    gaps = sort_array(
        zip_with(
            next_days, previous_days, lambda later, earlier: datediff(later, earlier)
        )
    )
    middle_gaps_sum = get(gaps, shiftright(visit_count - 2, 1)) + get(
        gaps, shiftright(visit_count - 1, 1)
    )
    visit_stats = clients.select(
        "client_id",
        visit_count.cast("bigint").alias("visits"),
        last_visit.alias("last_visit"),
        (middle_gaps_sum / 2).cast("decimal(10,1)").alias("usual_gap_days"),
        datediff(lit(as_of), last_visit).alias("days_absent"),
        "spend",
    )
    days_absent = col("days_absent")
    is_overdue = (days_absent >= min_days_absent) & (
        days_absent > gap_multiplier * col("usual_gap_days")
    )
    non_otc_owners = owners.filter(
        ~equals_any("is_otc_client", "TRUE").eqNullSafe(True)
    )
    contacts = non_otc_owners.select(
        "client_id", "first_name", "last_name", "mobile_phone"
    )
    return contacts.join(
        visit_stats.filter(is_overdue & (col("visits") >= min_visits)), "client_id"
    )


def find_product_pairs(lines: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find product pairs that co-occur on at least ``min_baskets`` invoices, with their confidence and lift.

    Baskets are deduplicated, so the catalogue size bounds both the basket size and the number of pairs.
    Pairs are pre-aggregated within each basket's partition, so only the counts are shuffled.
    """
    sold_lines = filter_non_blank(
        filter_non_blank(filter_sold_lines(lines), "invoice_id"), "plan_item_id"
    ).filter(col("quantity") > 0)
    baskets = sold_lines.groupBy("invoice_id").agg(
        sort_array(collect_set("plan_item_id")).alias("items")
    )
    basket_items = baskets.select("items", posexplode("items").alias("place", "item_a"))
    subsequent_items = F.slice("items", col("place") + 2, size("items"))
    pair_counts = (
        basket_items.select("item_a", explode(subsequent_items).alias("item_b"))
        .groupBy("item_a", "item_b")
        .count()
    )
    item_counts = basket_items.groupBy("item_a").count()

    support_count = col("count").cast("double")
    return (
        pair_counts.filter(col("count") >= min_baskets)
        .join(item_counts.toDF("item_a", "baskets_a"), "item_a")
        .join(item_counts.toDF("item_b", "baskets_b"), "item_b")
        .select(
            "item_a",
            "item_b",
            col("count").alias("together"),
            "baskets_a",
            "baskets_b",
            (support_count / col("baskets_a")).alias("confidence_a"),
            (support_count / col("baskets_b")).alias("confidence_b"),
            (
                support_count
                * baskets.agg(count("*")).scalar()
                / col("baskets_a")
                / col("baskets_b")
            ).alias("lift"),
        )
    )


def compute_occupancy(appointments: DataFrame) -> DataFrame:
    """Compute stay counts, patient hours and peak concurrency of completed visits, per clinic and day.

    Stays are split at midnight, so the sweep line runs independently per day. Back-to-back stays do not overlap.
    """
    check_in = col("check_in_time")
    check_out = col("check_out_time")
    midnight, next_midnight = (
        date_add("day", offset).cast("timestamp_ntz") for offset in (0, 1)
    )
    stay_start = greatest(check_in, midnight)
    stay_end = least(check_out, next_midnight)

    def make_event(timestamp: Column, delta: int) -> Column:
        return struct(timestamp.alias("instant"), lit(delta).alias("step"))

    is_arrival = col("step") == 1
    events = (
        appointments.filter(
            equals_any("appointment_status", "Check Out") & (check_out > check_in)
        )
        .withColumn(
            "day", explode(sequence(to_day("check_in_time"), to_day("check_out_time")))
        )
        .filter(stay_end > stay_start)
        .select("*", inline(array(make_event(stay_start, 1), make_event(stay_end, -1))))
        .groupBy("clinic_id", "day", "instant")
        .agg(
            F.sum("step").alias("step"),
            count_if(is_arrival).alias("stays"),
            count_if(is_arrival & (check_in < midnight)).alias("carried_over"),
            F.sum(
                when(is_arrival, (stay_end - stay_start).cast("decimal(12,6)"))
            ).alias("seconds"),
        )
    )
    occupancy = F.sum("step").over(
        Window.partitionBy("clinic_id", "day").orderBy("instant")
    )
    return (
        events.withColumn("present", occupancy)
        .groupBy("clinic_id", "day")
        .agg(
            F.sum("stays").alias("stays"),
            F.sum("carried_over").alias("carried_over"),
            (F.sum("seconds").cast("double") / 3600).alias("patient_hours"),
            F.max("present").alias("peak"),
            F.min(struct(-col("present"), "instant"))["instant"].alias("peak_at"),
        )
    )
