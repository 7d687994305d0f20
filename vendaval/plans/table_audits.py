"""Consistency checks across stored tables. Audits return violations as rows rather than raising exceptions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.functions.status import DELIVERED, map_status
from vendaval.functions.text import fold
from vendaval.operators.expectations import find_duplicate_values
from vendaval.operators.frames import union_with_label
from vendaval.plans.cleaning import sale_key
from vendaval.plans.history import SALES_HISTORY
from vendaval.plans.lateness import is_late
from vendaval.schemas import TOTAL_TYPE


def find_uniqueness_violations(
    customers: DataFrame, staged_customers: DataFrame, history: DataFrame
) -> DataFrame:
    """Find duplicate customer emails and sales with multiple current versions."""
    checks = {
        "clientes_email": find_duplicate_values(customers, F.col("email")),
        "clientes_email_normalized": find_duplicate_values(customers, fold("email")),
        "clientes_raw_email": find_duplicate_values(staged_customers, F.col("email")),
        "current_version": find_duplicate_values(
            history.where("is_current"), F.col("sale_key")
        ),
    }
    return union_with_label("check_name", checks)


def summarize_orphan_sales(
    sales: DataFrame, customers: DataFrame, join_key: str
) -> DataFrame:
    """Return the count and total amount of sales excluded from reports, per null or unmatched customer id."""
    totals = sales.groupBy(join_key).agg(
        F.count("*").alias("row_count"), F.sum("valor_venda").alias("total_amount")
    )
    return totals.join(customers, join_key, "left_anti").withColumnRenamed(
        join_key, "customer_id"
    )


def reconcile_layers(staged_sales: DataFrame, history: DataFrame) -> DataFrame:
    """Compare each sale's latest recognized status in staging with the status of its current version."""
    mapped = staged_sales.select(
        "id_venda_raw", sale_key().alias("sale_key"), map_status().alias("status")
    )
    staged = (
        mapped.where(F.col("status").isNotNull())
        .groupBy("sale_key")
        .agg(F.max_by("status", "id_venda_raw").alias("staged_status"))
    )
    current_versions = (
        SALES_HISTORY.keyed(history.where("is_current"))
        .groupBy("sale_key")
        .agg(
            F.max_by("status_pedido", "id_venda").alias("history_status"),
            F.max("id_venda").alias("version"),
        )
    )
    outcome = (
        F.when(F.col("version").isNull(), "staged_only")
        .when(F.col("staged_status").isNull(), "history_only")
        .when(F.col("staged_status") == F.col("history_status"), "agree")
        .otherwise("differs")
    )
    return (
        staged.join(current_versions, "sale_key", "full")
        .withColumn("outcome", outcome)
        .drop("version")
    )


def find_version_drift(customers: DataFrame, history: DataFrame) -> DataFrame:
    """Find customers whose late count or revenue differs between all versions and current versions only."""
    is_delivered = F.col("status_pedido") == DELIVERED
    is_current = F.col("is_current")

    def sum_revenue(condition: Column) -> Column:
        return F.coalesce(
            F.sum(F.when(condition, F.col("valor_venda"))), F.lit(0)
        ).cast(TOTAL_TYPE)

    totals = (
        history.where(is_late() | is_delivered)
        .groupBy("id_cliente")
        .agg(
            F.count_if(is_late()).alias("late_all"),
            F.count_if(is_late() & is_current).alias("late_current"),
            sum_revenue(is_delivered).alias("revenue_all"),
            sum_revenue(is_delivered & is_current).alias("revenue_current"),
        )
    )
    has_drift = (F.col("late_all") != F.col("late_current")) | (
        F.col("revenue_all") != F.col("revenue_current")
    )
    return totals.where(has_drift).join(customers.select("id_cliente"), "id_cliente")
