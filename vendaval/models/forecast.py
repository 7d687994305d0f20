"""Forecast daily late orders per state.

Most states have too few late orders for their own time series, so the forecast is top-down: the overall weekly trend is
extrapolated, then allocated proportionally to weekdays and states. All past weeks are used, with exponential decay.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.plans.lateness import count_late_orders_by_customer_day
from vendaval.session import materialize


def forecast_late_orders(
    customers: DataFrame,
    sales: DataFrame,
    cutoff_date: date,
    days: int = 14,
    half_life_weeks: float = 8.0,
) -> DataFrame:
    """Return forecast and actual late-order counts per state for each of the ``days`` after ``cutoff_date``.

    Only states with a late order on or before ``cutoff_date`` are included. A week's weight in the trend and in the
    allocation halves every ``half_life_weeks``.
    """
    sale_date = F.col("sale_date")
    orders = F.col("orders")
    daily = count_late_orders_by_customer_day(customers, sales).groupBy(
        "estado", F.col("data_venda").alias("sale_date")
    )
    daily = materialize(
        daily.agg(F.sum(orders).alias("orders")), "late-by-state-and-day"
    )
    training = daily.where(sale_date <= cutoff_date).withColumn(
        "age", F.datediff(F.lit(cutoff_date), sale_date)
    )

    decay = 0.5 ** (1 / half_life_weeks)
    # Safe to collect: one row per calendar day.
    factors = _compute_growth_factors(
        dict(training.groupBy("age").agg(F.sum(orders)).collect()), decay, days
    )
    # Cast to decimal so that the sum does not depend on row order.
    weighted_orders = (orders * F.pow(decay, F.floor(F.col("age") / 7))).cast(
        "decimal(38,20)"
    )
    forecasts = (
        training.groupBy("estado")
        .agg(F.sum(weighted_orders).cast("double").alias("weighted_orders"))
        .select("*", F.posexplode(F.lit(factors)).alias("ahead", "factor"))
        .withColumn("sale_date", F.date_add(F.lit(cutoff_date), F.col("ahead") + 1))
    )
    return forecasts.join(daily, ["estado", "sale_date"], "left").select(
        "estado",
        "sale_date",
        F.coalesce(orders, F.lit(0)).alias("actual_count"),
        (F.col("weighted_orders") * F.col("factor")).alias("forecast_count"),
    )


def _compute_growth_factors(
    totals_by_age: dict[int, int], decay: float, days: int
) -> list[float]:
    """Return each forecast day's expected late orders per weighted historical late order."""
    daily_totals = np.zeros(7 * (max(totals_by_age, default=0) // 7 + 1))
    daily_totals[list(totals_by_age)] = list(totals_by_age.values())
    weeks = daily_totals[::-1].reshape(-1, 7)
    week_lags = np.arange(len(weeks))[::-1]
    weights = decay**week_lags
    weekday_totals = weights @ weeks
    if weekday_totals.sum() ** 2 == 0:
        return [0.0] * days
    trend = np.polyfit(
        -week_lags, weeks.sum(axis=1), deg=min(1, len(weeks) - 1), w=np.sqrt(weights)
    )
    week, weekday = np.divmod(np.arange(days), 7)
    return (
        np.polyval(trend, week + 1).clip(min=0)
        * weekday_totals[weekday]
        / weekday_totals.sum() ** 2
    ).tolist()
