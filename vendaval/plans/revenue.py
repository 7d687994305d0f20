"""Revenue reports. Includes only sales whose status is exactly "delivered" and whose customer is stored.

Sales are pre-aggregated by customer before the customer join, so large accounts do not skew it.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.functions.dates import month_start, is_in_report_window
from vendaval.functions.status import DELIVERED
from vendaval.operators.keyed import lookup_join
from vendaval.operators.ranking import top
from vendaval.operators.versions import is_valid_on
from vendaval.plans.history import SALES_HISTORY
from vendaval.schemas import TOTAL_TYPE

REVENUE_WINDOW_DAYS = 7
TOP_N = 10
RANKING_COLUMNS = ("id_cliente", "nome", "total_vendas", "qtd_compras")


def compute_revenue_by_customer(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute each customer's revenue, order count, and first and last sale dates."""
    date_aggs = F.min("data_venda").alias("first_sale"), F.max("data_venda").alias(
        "last_sale"
    )
    totals = _aggregate_revenue(sales, more=date_aggs).join(customers, "id_cliente")
    return totals.select(*RANKING_COLUMNS, "first_sale", "last_sale")


def compute_revenue_by_person(
    customers: DataFrame, sales: DataFrame, id_mapping: DataFrame
) -> DataFrame:
    """Compute revenue per customer after remapping each ``id_cliente`` in ``id_mapping`` to its ``kept_id``."""
    account_totals = _aggregate_revenue(sales).join(id_mapping, "id_cliente", "left")
    person_totals = account_totals.groupBy(
        F.coalesce("kept_id", "id_cliente").alias("id_cliente")
    ).agg(
        F.sum("total_vendas").cast(TOTAL_TYPE).alias("total_vendas"),
        F.sum("qtd_compras").alias("qtd_compras"),
        F.count("*").alias("account_count"),
    )
    return person_totals.join(customers, "id_cliente").select(
        *RANKING_COLUMNS, "account_count"
    )


def top_customers(
    customers: DataFrame,
    sales: DataFrame,
    report_date: date,
    days: int = REVENUE_WINDOW_DAYS,
    limit: int = TOP_N,
) -> DataFrame:
    """Return the customers with the highest revenue since ``days`` before the report date."""
    totals = _aggregate_revenue(
        sales.where(is_in_report_window("data_venda", report_date, days))
    ).join(customers, "id_cliente")
    return top(totals.select(*RANKING_COLUMNS), _revenue_sort_order(), limit)


def build_chart_series(ranking: DataFrame) -> DataFrame:
    """Build bar chart data from a `top_customers` ranking, averaging revenue across customers with the same name."""
    mean = F.try_divide(F.sum("total_vendas").cast("double"), F.count("total_vendas"))
    return (
        ranking.where(F.col("nome").isNotNull())
        .groupBy("nome")
        .agg(
            mean.alias("mean_total"),
            F.count("*").alias("customer_count"),
            F.min("place").alias("first_place"),
        )
    )


def get_top_customers_by_state(
    customers: DataFrame, sales: DataFrame, limit: int = TOP_N
) -> DataFrame:
    """Return the top customers by revenue per state and month, excluding null sale dates and null states."""
    dated_sales = sales.where(F.col("data_venda").isNotNull()).withColumn(
        "sale_month", month_start("data_venda")
    )
    totals = _aggregate_revenue(dated_sales, per=["sale_month"]).join(
        customers.where(F.col("estado").isNotNull()), "id_cliente"
    )
    group_cols = ("estado", "sale_month")
    return top(totals, _revenue_sort_order(), limit, per=group_cols).select(
        *group_cols, "place", *RANKING_COLUMNS
    )


def get_top_customers_as_of(
    customers: DataFrame,
    history: DataFrame,
    report_dates: Sequence[date],
    days: int = REVENUE_WINDOW_DAYS,
    limit: int = TOP_N,
) -> DataFrame:
    """Return point-in-time `top_customers` for each report date, using the versions valid on that date.

    Only delivered versions in the report windows are read in full, and each is repeated only for the one or two
    reports whose window it falls in. For those sales only, a map column stores the version valid on each date.
    """
    dates = sorted(set(report_dates))
    valid_to = F.col("valid_to")
    versions_in_range = history.where(
        (F.col("valid_from") <= dates[-1]) & (valid_to.isNull() | (valid_to > dates[0]))
    )
    delivered = versions_in_range.where(
        (F.col("status_pedido") == DELIVERED)
        & is_in_report_window("data_venda", dates[0], days)
    )
    matching_dates = (
        F.when(
            is_valid_on(day) & is_in_report_window("data_venda", day, days), F.lit(day)
        )
        for day in dates
    )
    candidates = delivered.withColumn(
        "report_date", F.explode(F.array(*matching_dates))
    ).dropna(subset="report_date")
    max_version_ids = F.array(
        *(F.max(F.when(is_valid_on(day), F.col("id_venda"))) for day in dates)
    )
    related_versions = SALES_HISTORY.about(versions_in_range, delivered)
    version_lookup = related_versions.groupBy("sale_key").agg(
        F.map_from_arrays(F.lit(dates), max_version_ids).alias("held")
    )
    is_effective = F.col("sale_key").isNull() | (
        F.col("held")[F.col("report_date")] == F.col("id_venda")
    )
    sales_as_of = lookup_join(candidates, version_lookup, "sale_key").where(
        is_effective
    )
    totals = _aggregate_revenue(sales_as_of, per=["report_date"]).join(
        customers, "id_cliente"
    )
    return top(totals, _revenue_sort_order(), limit, per=["report_date"]).select(
        "report_date", "place", *RANKING_COLUMNS
    )


def _aggregate_revenue(
    sales: DataFrame, per: Sequence[str] = (), more: Sequence[Column] = ()
) -> DataFrame:
    return (
        sales.where(F.col("status_pedido") == DELIVERED)
        .groupBy("id_cliente", *per)
        .agg(
            F.sum("valor_venda").alias("total_vendas"),
            F.count("*").alias("qtd_compras"),
            *more
        )
    )


def _revenue_sort_order() -> list[Column]:
    return [F.desc_nulls_last("total_vendas"), F.asc("id_cliente")]
