"""Prediction queries. Models are trained on earlier data, with later data held out for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vendaval.models import amounts, forecast, late_risk, outlook, segments
from vendaval.queries.snapshot import REPORT_DATE, Snapshot
from vendaval.session import new_scratch_path

FIRST_HOLDOUT_DAY = date(2025, 8, 1)
FORECAST_DAY = date(2025, 8, 3)


def late_order_classifier(
    spark: SparkSession, folder: str, first_scored_day: date = FIRST_HOLDOUT_DAY
) -> DataFrame:
    """Return each recent order's predicted probability of becoming late, alongside the actual outcome."""
    tables = Snapshot(spark, folder)
    model_path = new_scratch_path(spark, "late-risk-model")
    return late_risk.train_and_score(
        tables["clientes"], tables["vendas_hist"], first_scored_day, model_path
    )


def missing_amount_model(
    spark: SparkSession, folder: str, first_holdout_day: date = FIRST_HOLDOUT_DAY
) -> DataFrame:
    """Estimate missing sale amounts, and score a holdout set of recent sales to measure the error."""
    tables = Snapshot(spark, folder)
    return amounts.estimate_missing_and_holdout(
        tables["clientes"], tables["vendas"], first_holdout_day
    )


def late_orders_forecast(
    spark: SparkSession, folder: str, last_known_day: date = FORECAST_DAY
) -> DataFrame:
    """Return a two-week forecast of daily late orders per state, alongside the actual counts."""
    tables = Snapshot(spark, folder)
    return forecast.forecast_late_orders(
        tables["clientes"], tables["vendas"], last_known_day
    )


def status_outlook(
    spark: SparkSession, folder: str, today: date = REPORT_DATE
) -> DataFrame:
    """Forecast the status distribution of existing sales per state for the 14 days after ``today``."""
    tables = Snapshot(spark, folder)
    return outlook.forecast_status_counts(
        tables["clientes"], tables["vendas_hist"], today
    )


def customer_segments(
    spark: SparkSession, folder: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Group customers into four segments by recency, frequency and monetary value (RFM)."""
    tables = Snapshot(spark, folder)
    return segments.segment_customers(tables["clientes"], tables["vendas"], report_date)
