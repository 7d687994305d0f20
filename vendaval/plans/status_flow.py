"""Status transition, backlog and lead time metrics derived from the sales history."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendaval.functions.dates import date_range
from vendaval.functions.status import DELIVERED, IN_TRANSIT, LATE, coalesce_unknown
from vendaval.operators.keyed import first_per_key, sort_key
from vendaval.operators.versions import has_valid_interval
from vendaval.plans.history import SALES_HISTORY
from vendaval.schemas import TOTAL_TYPE


def summarize_transitions(history: DataFrame) -> DataFrame:
    """Compute the frequency, distinct sale count and mean elapsed days of each status transition."""
    versions = history.select(
        "sale_key",
        *SALES_HISTORY.order,
        coalesce_unknown("status_pedido").alias("from_status")
    )
    transitions = (
        SALES_HISTORY.timeline(versions)
        .with_next("next", F.struct("from_status", "valid_from"))
        .rows()
    )
    per_sale = (
        transitions.where(F.col("next").isNotNull())
        .groupBy(
            "sale_key", "from_status", F.col("next.from_status").alias("to_status")
        )
        .agg(
            F.count("*").alias("moves"),
            F.sum(F.datediff("next.valid_from", "valid_from")).alias("days"),
        )
    )
    totals = per_sale.groupBy("from_status", "to_status").agg(
        F.sum("moves").alias("transition_count"),
        F.count("*").alias("sale_count"),
        F.sum("days").alias("days"),
    )
    count = F.col("transition_count")
    share = count / F.sum(count).over(Window.partitionBy("from_status"))
    return totals.withColumns(
        {"share": share, "mean_days": F.col("days") / count}
    ).drop("days")


def compute_time_in_status(history: DataFrame, report_date: date) -> DataFrame:
    """Compute each sale's days in transit and days late up to the report date, and how many times it became late."""
    status = F.col("status_pedido")
    duration_days = F.greatest(
        F.datediff(F.least("valid_to", F.lit(report_date)), "valid_from"), F.lit(0)
    )
    versions = history.select(
        "sale_key", *SALES_HISTORY.order, status, duration_days.alias("days")
    )

    def sum_days_in_status(target_status: str) -> Column:
        return F.sum(F.when(status == target_status, F.col("days")).otherwise(0))

    return (
        SALES_HISTORY.timeline(versions)
        .with_previous("before", status)
        .rows()
        .groupBy("sale_key")
        .agg(
            F.count("*").alias("version_count"),
            sum_days_in_status(IN_TRANSIT).alias("days_in_transit"),
            sum_days_in_status(LATE).alias("days_late"),
            F.count_if((status == LATE) & ~F.col("before").eqNullSafe(LATE)).alias(
                "late_spells"
            ),
            F.max_by(status, sort_key(SALES_HISTORY.order)).alias("last_status"),
        )
    )


def compute_daily_backlog(history: DataFrame, report_date: date) -> DataFrame:
    """Compute the daily count and total amount of active versions per status, up to the report date.

    Each version emits a positive delta at ``valid_from`` and a negative delta at ``valid_to``, so the cost does not
    grow with version duration. Running totals are computed only over days with changes.
    """

    def build_delta(date_col: str, sign: int) -> Column:
        amount = F.coalesce("valor_venda", F.lit(0)) * sign
        return F.struct(
            F.col(date_col).alias("day"),
            F.lit(sign).alias("versions"),
            amount.alias("amount"),
        )

    deltas = history.where(has_valid_interval()).select(
        coalesce_unknown("status_pedido").alias("status_pedido"),
        F.inline(F.array(build_delta("valid_from", 1), build_delta("valid_to", -1))),
    )
    daily_deltas = (
        deltas.where(F.col("day") <= report_date)
        .groupBy("status_pedido", "day")
        .agg(F.sum("versions").alias("versions"), F.sum("amount").alias("amount"))
    )
    status_window = Window.partitionBy("status_pedido").orderBy("day")
    running_totals = daily_deltas.withColumns(
        {
            "version_count": F.sum("versions").over(status_window),
            "total_amount": F.sum("amount").over(status_window).cast(TOTAL_TYPE),
            "last_day": F.coalesce(
                F.date_sub(F.lead("day").over(status_window), 1), F.lit(report_date)
            ),
        }
    )
    return running_totals.where(F.col("version_count") > 0).select(
        F.explode(date_range("day", "last_day")).alias("status_date"),
        "status_pedido",
        "version_count",
        "total_amount",
    )


def compute_delivery_lead_time(customers: DataFrame, history: DataFrame) -> DataFrame:
    """Compute lead time statistics per state, in days from the sale date to the first delivered version.

    Exact percentiles are computed from a histogram of whole days to avoid sorting each state's sales.
    """
    delivered = SALES_HISTORY.keyed(history).where(F.col("status_pedido") == DELIVERED)
    lead_times = delivered.select(
        "sale_key",
        *SALES_HISTORY.order,
        "id_cliente",
        F.datediff("valid_from", "data_venda").alias("days")
    )
    histogram = (
        first_per_key(lead_times, "sale_key", SALES_HISTORY.order)
        .where(F.col("days") >= 0)
        .join(customers, "id_cliente")
        .groupBy(coalesce_unknown("estado").alias("estado"), "days")
        .agg(F.count("*").alias("sales"))
    )
    state_window = Window.partitionBy("estado")
    cumulative = histogram.withColumns(
        {
            "within": F.sum("sales").over(state_window.orderBy("days")),
            "total": F.sum("sales").over(state_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("within") * 100 >= F.col("total") * percent, F.col("days"))
        )

    return cumulative.groupBy("estado").agg(
        F.sum("sales").alias("sale_count"),
        (F.sum(F.col("days") * F.col("sales")) / F.sum("sales")).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        F.max("days").alias("max_days"),
    )
