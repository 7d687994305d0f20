"""Estimate sale amounts from each customer's historical spending.

Amounts vary far more between customers than within one, and the variation is multiplicative. The model is therefore
each customer's mean log amount, shrunk towards the state mean (more strongly for customers with fewer sales). State
means are likewise shrunk towards the global mean. It uses only aggregations and joins, so it scales to any number of
customers.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.functions.status import coalesce_unknown
from vendaval.operators.keyed import lookup_join
from vendaval.session import materialize

# Prior weights as pseudo-counts: the state mean is weighted in sales, and the global mean in customers.
_CUSTOMER_PRIOR_SALES = 0.3
_STATE_PRIOR_CUSTOMERS = 30.0
# Decimal sums are exact, so the estimates do not depend on row order.
_LOG_AMOUNT_TYPE = "decimal(12,8)"


def estimate_amounts(
    customers: DataFrame, training: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return ``sales`` with an ``estimated_amount`` learned from the positive amounts in ``training``."""
    spending = (
        training.where((F.col("valor_venda") > 0) & F.col("id_cliente").isNotNull())
        .groupBy("id_cliente")
        .agg(
            F.avg(F.log("valor_venda").cast(_LOG_AMOUNT_TYPE)).alias("own_mean"),
            F.count("*").alias("own_sales"),
        )
    )
    profiles = spending.join(
        customers.select("id_cliente", "estado"), "id_cliente", "full"
    )
    profiles = materialize(
        profiles.withColumn("estado", coalesce_unknown(F.upper("estado"))), "spending"
    )
    # Weight customers equally so that one large account does not dominate its state's mean.
    states = profiles.groupBy("estado").agg(
        F.avg("own_mean").alias("state_mean"), F.count("own_mean").alias("buyers")
    )
    global_mean = profiles.agg(
        F.coalesce(F.avg("own_mean").cast("double"), F.lit(0.0))
    ).scalar()

    state_mean = _shrink_to_prior(
        "state_mean", "buyers", global_mean, _STATE_PRIOR_CUSTOMERS
    )
    customer_mean = _shrink_to_prior(
        "own_mean", "own_sales", state_mean, _CUSTOMER_PRIOR_SALES
    )
    log_means = lookup_join(profiles, states, "estado").select(
        "id_cliente", customer_mean.alias("level")
    )
    estimate = F.exp(F.coalesce("level", global_mean))
    return sales.join(log_means, "id_cliente", "left").select(
        *sales.columns, estimate.alias("estimated_amount")
    )


def estimate_missing_and_holdout(
    customers: DataFrame, sales: DataFrame, first_holdout_day: date
) -> DataFrame:
    """Train on sales before ``first_holdout_day``; estimate ``missing`` amounts and the ``holdout`` evaluation set."""
    amount = F.col("valor_venda")
    sale_date = F.col("data_venda")
    sale_group = F.when(amount.isNull(), "missing").when(
        (amount > 0) & (sale_date >= first_holdout_day), "holdout"
    )
    target_sales = sales.withColumn("sale_group", sale_group).where(
        F.col("sale_group").isNotNull()
    )
    estimated = estimate_amounts(
        customers, sales.where(sale_date < first_holdout_day), target_sales
    )
    return estimated.select("id_venda", "sale_group", "valor_venda", "estimated_amount")


def _shrink_to_prior(
    mean_col: str, count_col: str, prior: Column, prior_weight: float
) -> Column:
    weight = F.col(count_col) / (F.col(count_col) + prior_weight)
    return F.coalesce(
        weight * F.col(mean_col).cast("double") + (1 - weight) * prior, prior
    )
