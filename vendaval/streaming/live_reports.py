"""Streaming queries that incrementally update events and aggregates as deliveries arrive.

Each query writes to its own directory, given by `get_output_warehouse`. A micro-batch writes only what it changes, runs
the same skew-resistant operators as a batch job, and commits its state together with its output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vendaval.functions.dates import arrived_in_time, week_start
from vendaval.functions.parsing import parse_amount, parse_date
from vendaval.functions.status import DELIVERED
from vendaval.functions.validity import amount_valid
from vendaval.operators.frames import with_columns_no_pushdown
from vendaval.operators.keyed import last_per_key, get_rows_to_insert
from vendaval.operators.timeline import Timeline
from vendaval.plans.feed import status_updates
from vendaval.plans.lateness import is_late
from vendaval.session import materialize
from vendaval.sources.feed import Inbox
from vendaval.sources.warehouse import Changes, Warehouse
from vendaval.streaming.follow import follow, get_output_warehouse
from vendaval.streaming.memory import (
    ARRIVAL_ORDER,
    update_totals,
    lookup_state,
    write_state,
)


def emit_status_changes(
    warehouse: Warehouse, inbox: Inbox, every: str | None = None
) -> StreamingQuery:
    """Append to ``status_events`` each line that is its sale's first or changes its mapped status."""
    output = get_output_warehouse(warehouse, emit_status_changes)

    def process_batch(batch_df: DataFrame) -> Changes:
        updates = status_updates(batch_df).withColumnRenamed(
            "status_pedido", "new_status"
        )
        updates = materialize(
            updates.select("id_venda", *ARRIVAL_ORDER, "new_status"), "status-updates"
        )
        previous_states = (
            lookup_state(output.read("status_events"), updates)
            .groupBy("id_venda")
            .agg(
                F.max_by("new_status", "change_no").alias("last_status"),
                F.max("change_no").alias("earlier_changes"),
            )
        )
        events = (
            Timeline.of(updates, "id_venda", ARRIVAL_ORDER)
            .join(previous_states)
            .with_previous("old_status", F.col("new_status"))
            .with_column("old_status", F.coalesce("old_status", "last_status"))
            .where(~F.col("old_status").eqNullSafe(F.col("new_status")))
            .with_running_count("change_no", F.lit(True))
            .with_column(
                "change_no",
                (F.col("change_no") + F.coalesce("earlier_changes", F.lit(0))).cast(
                    "int"
                ),
            )
        )
        columns = (
            "seq",
            "id_venda",
            "run_date",
            "old_status",
            "new_status",
            "change_no",
        )
        return Changes(
            append={
                "status_events": write_state(
                    output, "status_events", events.rows().select(*columns)
                )
            }
        )

    return follow(output, inbox, "emit_status_changes", process_batch, every)


def count_late_by_day(
    warehouse: Warehouse, inbox: Inbox, every: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_counts``: the number of sales and of currently late sales per sale date.

    A sale's state is its on-time line with the highest ``seq``. When the state changes, the sale is retracted from its
    previous count and added to the new one, so deliveries may arrive in any order.
    """
    output = get_output_warehouse(warehouse, count_late_by_day)

    def build_delta(state_column: str, sign: int) -> Column:
        late_delta = F.when(F.col(f"{state_column}.late"), sign).otherwise(0)
        return F.struct(
            f"{state_column}.data_venda",
            F.lit(sign).alias("sale_count"),
            late_delta.alias("qtd_atrasos"),
        )

    def process_batch(batch_df: DataFrame) -> Changes:
        state = F.struct("data_venda", is_late().alias("late"))
        states = _drop_late_arrivals(batch_df).select(
            "id_venda", "seq", state.alias("state")
        )
        latest_states = materialize(
            last_per_key(states, "id_venda", "seq"), "sale-states"
        )
        previous_states = last_per_key(
            lookup_state(output.read("sale_states"), latest_states), "id_venda", "seq"
        )
        joined = latest_states.join(
            previous_states.toDF("id_venda", "known_seq", "previous"),
            "id_venda",
            "left",
        )
        is_newer = F.col("known_seq").isNull() | (F.col("seq") > F.col("known_seq"))
        part = write_state(
            output, "sale_states", joined.where(is_newer).drop("known_seq")
        )
        deltas = output.read_part(part).select(
            F.inline(F.array(build_delta("state", 1), build_delta("previous", -1)))
        )
        counts = update_totals(
            output.read("daily_counts"), deltas.dropna(), ["data_venda"]
        )
        return Changes(
            replace={"daily_counts": counts.where(F.col("sale_count") > 0)},
            append={"sale_states": part},
        )

    return follow(output, inbox, "count_late_by_day", process_batch, every)


def total_weekly_revenue(
    warehouse: Warehouse, inbox: Inbox, every: str | None = None
) -> StreamingQuery:
    """Maintain ``weekly_revenue`` per customer and week. A sale counts once, using its first valid delivered line."""
    output = get_output_warehouse(warehouse, total_weekly_revenue)

    def process_batch(batch_df: DataFrame) -> Changes:
        eligible = (
            (F.col("status_pedido") == DELIVERED)
            & F.col("id_cliente").isNotNull()
            & amount_valid("valor_venda")
        )
        parsed = with_columns_no_pushdown(
            _drop_late_arrivals(batch_df), {"valor_venda": parse_amount("valor_venda")}
        )
        lines = parsed.where(eligible).select(
            "id_venda",
            "id_cliente",
            week_start("data_venda").alias("week_start"),
            "valor_venda",
            *ARRIVAL_ORDER,
        )
        lines = materialize(lines, "delivered-lines")
        existing_sales = lookup_state(output.read("counted_sales"), lines)
        new_sales = get_rows_to_insert(existing_sales, lines, "id_venda", ARRIVAL_ORDER)
        part = write_state(output, "counted_sales", new_sales.drop(*ARRIVAL_ORDER))
        deltas = output.read_part(part).select(
            "week_start",
            "id_cliente",
            F.col("valor_venda").alias("total_vendas"),
            F.lit(1).alias("qtd_compras"),
        )
        affected_totals, unchanged_partitions = output.split("weekly_revenue", deltas)
        return Changes(
            replace={
                "weekly_revenue": update_totals(
                    affected_totals, deltas, ["week_start", "id_cliente"]
                )
            },
            keep={"weekly_revenue": unchanged_partitions},
            append={"counted_sales": part},
        )

    return follow(output, inbox, "total_weekly_revenue", process_batch, every)


def get_weekly_revenue_with_names(warehouse: Warehouse) -> DataFrame:
    """Return ``weekly_revenue`` with current customer names, null for customers missing from ``clientes``."""
    totals = get_output_warehouse(warehouse, total_weekly_revenue).read(
        "weekly_revenue"
    )
    joined = totals.join(warehouse.read("clientes"), "id_cliente", "left")
    return joined.select(
        "week_start", "id_cliente", "nome", "total_vendas", "qtd_compras"
    )


def _drop_late_arrivals(batch_df: DataFrame) -> DataFrame:
    parsed = with_columns_no_pushdown(
        status_updates(batch_df), {"data_venda": parse_date("data_venda")}
    )
    return parsed.where(arrived_in_time("data_venda", "run_date"))
