"""Forecast the order statuses of current sales with one Markov chain per customer state (``estado``)."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendaval.functions.status import coalesce_unknown
from vendaval.plans.history import SALES_HISTORY


def count_daily_transitions(
    customers: DataFrame, history: DataFrame, today: date
) -> DataFrame:
    """Count day-to-day transitions (``moves``) per state and status pair, including self-transitions.

    Each self-transition row also holds the number of sales in that status today (``standing``). A period of n days
    contributes n - 1 self-transitions, which avoids exploding the history into daily rows.
    """
    periods = SALES_HISTORY.periods(
        history.withColumn("status", coalesce_unknown("status_pedido")),
        today,
        ["id_cliente", "status"],
    )
    # A sale's periods do not overlap, so each window partition has at most one row per calendar day.
    window = Window.partitionBy("sale_key").orderBy("valid_from")
    next_status = F.when(
        F.lead("valid_from").over(window) == F.col("valid_to"),
        F.lead("status").over(window),
    )

    def make_edge(
        from_col: str,
        to_col: str,
        transition_count: Column | int,
        current_count: Column | int,
    ) -> Column:
        statuses = F.col(from_col).alias("from_status"), F.col(to_col).alias(
            "to_status"
        )
        return F.struct(
            *statuses,
            F.lit(transition_count).alias("moves"),
            F.lit(current_count).alias("standing")
        )

    loop = make_edge(
        "status",
        "status",
        F.datediff("valid_to", "valid_from") - 1,
        (F.col("valid_to") > today).cast("int"),
    )
    change = make_edge("status", "following", 1, 0)
    # The next period may belong to another state, but this state's chain still needs a self-transition for its status.
    next_loop = make_edge("following", "following", 0, 0)
    edges = periods.withColumn("following", next_status).select(
        "id_cliente", F.inline(F.array(loop, change, next_loop))
    )
    aggregations = F.sum("moves").alias("moves"), F.sum("standing").alias("standing")
    return (
        edges.where(F.col("to_status").isNotNull())
        .groupBy("id_cliente", "from_status", "to_status")
        .agg(*aggregations)
        .join(customers, "id_cliente", "left")
        .groupBy(coalesce_unknown("estado").alias("estado"), "from_status", "to_status")
        .agg(*aggregations)
    )


def forecast_status_counts(
    customers: DataFrame, history: DataFrame, today: date, days: int = 14
) -> DataFrame:
    """Forecast ``expected_sales`` per state and status for each of the next ``days``.

    A state's transition matrix has one entry per status pair regardless of sales volume, so it fits in a single row.
    All days are computed within that row, which avoids one join per day.
    """
    total_outgoing = F.sum("moves").over(Window.partitionBy("estado", "from_status"))
    probability = F.coalesce(F.try_divide("moves", total_outgoing), F.lit(1.0))
    chains = (
        count_daily_transitions(customers, history, today)
        .repartition("estado")
        .withColumn("chance", probability)
        .groupBy("estado", F.col("to_status").alias("status"))
        .agg(
            F.sum("standing").cast("double").alias("standing"),
            F.sort_array(F.collect_list(F.struct("from_status", "chance"))).alias(
                "inflows"
            ),
        )
        .groupBy("estado")
        .agg(F.collect_list(F.struct("status", "standing", "inflows")).alias("chain"))
    )

    def append_next_day(daily_counts: Column, _: Column) -> Column:
        counts = F.element_at(daily_counts, -1)

        def sum_inflows(inflows: Column) -> Column:
            return F.aggregate(
                inflows,
                F.lit(0.0),
                lambda acc, inflow: acc + counts[inflow.from_status] * inflow.chance,
            )

        return F.array_append(
            daily_counts,
            F.map_from_arrays(
                "chain.status", F.transform("chain.inflows", sum_inflows)
            ),
        )

    initial_counts = F.array(F.map_from_arrays("chain.status", "chain.standing"))
    forecasts = F.aggregate(
        F.array_repeat(F.lit(0), days), initial_counts, append_next_day
    )
    return (
        chains.select("estado", F.posexplode(forecasts).alias("days_ahead", "sales"))
        .select(
            "estado",
            "days_ahead",
            F.explode("sales").alias("status_pedido", "expected_sales"),
        )
        .where((F.col("days_ahead") > 0) & (F.col("expected_sales") > 0))
    )
