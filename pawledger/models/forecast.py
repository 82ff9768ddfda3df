"""Forecast daily revenue per clinic.

Per-clinic weekday averages are noisy, since one hospital stay can double a day's revenue. The model
therefore multiplies three more stable estimates: recent chain-wide weekly revenue, the clinic's
share of the chain, and the weekday's share of a week. The two shares change slowly, so they are
fitted on the full history with exponentially decaying weights.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    map_from_entries,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from pawledger.functions.amounts import total
from pawledger.functions.times import to_day
from pawledger.operators.filters import filter_non_blank, filter_sold_lines
from pawledger.session import cut_lineage

BASELINE_WEEKS = 8
HALF_LIFE_WEEKS = 16

# Weight of the clinic's own weekday averages when blended with the pooled estimate.
CLINIC_PATTERN_WEIGHT = 0.25


def forecast_revenue(
    lines: DataFrame, cutoff_date: date, horizon_days: int = 28
) -> DataFrame:
    """Return ``actual`` revenue, a same-weekday ``baseline`` and the ``forecast`` per clinic and forecast day.

    Lines dated after ``cutoff_date`` are used only to compute ``actual``.
    """
    clinic_histories = cut_lineage(
        _build_clinic_histories(lines, cutoff_date, horizon_days)
    )
    chain_totals = clinic_histories.agg(
        struct(
            F.sum(_sum_weekdays("recent")).alias("recent_week"),
            array(*(F.sum(col("usual")[weekday]) for weekday in range(7))).alias(
                "usual"
            ),
        )
    )
    forecast_dates = lit(
        [cutoff_date + timedelta(days=offset) for offset in range(1, horizon_days + 1)]
    )

    weekday = F.weekday("day")
    chain_weekly_mean = _sum_weekdays("chain.usual")
    clinic_share = try_divide(_sum_weekdays("usual"), chain_weekly_mean)
    weekday_share = try_divide(col("chain.usual")[weekday], chain_weekly_mean)
    baseline = col("recent")[weekday]
    pooled = coalesce(col("chain.recent_week") * clinic_share * weekday_share, baseline)
    return clinic_histories.select(
        "*", chain_totals.scalar().alias("chain"), explode(forecast_dates).alias("day")
    ).select(
        "clinic_id",
        "day",
        zeroifnull(col("actuals")[col("day")]).alias("actual"),
        baseline.alias("baseline"),
        greatest(pooled + CLINIC_PATTERN_WEIGHT * (baseline - pooled), lit(0.0)).alias(
            "forecast"
        ),
    )


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return one row with the root mean squared error (RMSE) of the forecast and of the baseline."""
    errors = {name: col(name) - col("actual") for name in ("forecast", "baseline")}
    return forecast.agg(
        *(
            sqrt(avg(error * error)).alias(f"{name}_rmse")
            for name, error in errors.items()
        )
    )


def _build_clinic_histories(
    lines: DataFrame, cutoff_date: date, horizon_days: int
) -> DataFrame:
    """Return one row per clinic with sales on or before ``cutoff_date``.

    ``usual`` holds the exponentially weighted mean revenue per weekday, ``recent`` the mean per weekday
    over the baseline window, and ``actuals`` the daily revenue within the forecast horizon.
    """
    age_days = datediff(lit(cutoff_date), "day")
    revenue = col("revenue")
    daily_revenue = (
        filter_non_blank(filter_sold_lines(lines), "clinic_id")
        .withColumn("day", to_day("invoice_date"))
        .filter(col("day") <= cutoff_date + timedelta(days=horizon_days))
        .groupBy("clinic_id", "day")
        .agg(total("total").alias("revenue"))
    )

    def weekday_means(amount: Column, in_window: Column, weeks: Column | int) -> Column:
        sums = (
            total(amount, in_window & (F.weekday("day") == weekday))
            for weekday in range(7)
        )
        return array(*(amount_sum.cast("double") / weeks for amount_sum in sums))

    decay = 0.5 ** (1 / HALF_LIFE_WEEKS)
    weeks_ago = floor(age_days / 7)
    weight_sum = (1 - decay ** (greatest(F.max(weeks_ago), lit(0)) + 1)) / (1 - decay)
    return (
        daily_revenue.groupBy("clinic_id")
        .agg(
            F.min("day").alias("opened"),
            weekday_means(
                revenue * decay**weeks_ago, age_days >= 0, weight_sum
            ).alias("usual"),
            weekday_means(
                revenue, age_days.between(0, 7 * BASELINE_WEEKS - 1), BASELINE_WEEKS
            ).alias("recent"),
            map_from_entries(
                collect_list(when(age_days < 0, struct("day", "revenue")))
            ).alias("actuals"),
        )
        .filter(col("opened") <= cutoff_date)
    )


def _sum_weekdays(column: str) -> Column:
    return aggregate(column, lit(0.0), lambda acc, x: acc + x)
