"""Finalize the totals for each sale date once no delivery can change them.

A line counts only if it arrives within 30 days of its sale, so a day is settled as soon as a delivery dated 30 days
later arrives. Each sale is booked once, using its latest line. While its day is open, a resent line can change its
status or date. Once the day is settled, the sale is final and resent lines go to ``late_corrections`` for manual review.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vendaval.functions.dates import arrived_in_time
from vendaval.operators.frames import union_with_label
from vendaval.operators.keyed import last_per_key
from vendaval.plans.feed import parse_feed, status_updates
from vendaval.schemas import SALE_FIELDS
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

_SALE_LINE_COLUMNS = ("id_venda", *ARRIVAL_ORDER, *SALE_FIELDS)


def settle_days(
    warehouse: Warehouse, inbox: Inbox, every: str | None = None
) -> StreamingQuery:
    """Maintain sale counts and totals per day and status in ``open_days``, and move closed days to ``settled_days``."""
    output = get_output_warehouse(warehouse, settle_days)

    def process_batch(batch_df: DataFrame) -> Changes:
        lines = materialize(
            parse_feed(batch_df).select(*_SALE_LINE_COLUMNS), "typed-lines"
        )
        (last_run_date,) = output.read("latest_delivery").agg(F.max("run_date")).first()
        latest_delivery = lines.agg(
            F.greatest(F.max("run_date"), F.lit(last_run_date)).alias("run_date")
        )

        flagged = materialize(
            _flag_current_and_late_lines(
                output.read("booked_sales"), lines, last_run_date
            ),
            "judged-lines",
        )
        added = flagged.where("stands AND NOT booked")
        retracted = flagged.where("booked AND NOT stands")
        deltas = added.select(*_signed_entry_columns(1)).union(
            retracted.select(*_signed_entry_columns(-1))
        )
        daily_totals = materialize(
            update_totals(
                output.read("open_days"), deltas, ["data_venda", "status_pedido"]
            ),
            "days",
        )
        daily_totals = daily_totals.where("sale_count > 0")
        is_open = arrived_in_time("data_venda", latest_delivery.scalar())
        total_amount = F.when(F.col("priced_count") > 0, F.col("total_vendas"))
        return Changes(
            replace={
                "open_days": daily_totals.where(is_open),
                "latest_delivery": latest_delivery,
            },
            append={
                "settled_days": daily_totals.where(~is_open)
                .withColumn("total_vendas", total_amount)
                .drop("priced_count"),
                "booked_sales": write_state(
                    output, "booked_sales", added.select(*_SALE_LINE_COLUMNS)
                ),
                "late_corrections": flagged.where("too_late AND NOT booked").select(
                    *_SALE_LINE_COLUMNS
                ),
            },
        )

    return follow(output, inbox, "settle_days", process_batch, every)


def _flag_current_and_late_lines(
    booked_sales: DataFrame, lines: DataFrame, last_run_date: date | None
) -> DataFrame:
    """Return each sale's ``booked`` line and last line per delivery, with ``stands`` (current) and ``too_late`` flags.

    Deduplicating first limits each sale's window partition to one line per delivery, however often the sale is resent.
    """
    on_time_lines = status_updates(lines).where(
        arrived_in_time("data_venda", "run_date")
    )
    lines_by_booked_flag = {
        True: last_per_key(
            lookup_state(booked_sales, lines), "id_venda", ARRIVAL_ORDER
        ),
        False: last_per_key(on_time_lines, ["id_venda", "run_date"], "seq"),
    }
    sale_window = Window.partitionBy("id_venda")
    is_booked = F.col("booked")
    arrival = F.struct(*ARRIVAL_ORDER)
    # An out-of-order delivery may contain lines for settled days, or lines older than the booked one.
    is_settled = F.coalesce(
        ~arrived_in_time("data_venda", F.lit(last_run_date)), F.lit(False)
    )
    is_rejected = ~is_booked & (
        is_settled | F.bool_or(is_booked & is_settled).over(sale_window)
    )
    is_stale = F.coalesce(
        arrival < F.max(F.when(is_booked, arrival)).over(sale_window), F.lit(False)
    )
    flagged = (
        union_with_label("booked", lines_by_booked_flag)
        .withColumns({"barred": is_rejected, "stale": is_stale})
        .where("NOT stale")
    )

    arrival_window = Window.partitionBy("id_venda", "barred").orderBy(
        *ARRIVAL_ORDER, "booked"
    )
    flagged = flagged.withColumn(
        "after_close",
        ~arrived_in_time(F.lag("data_venda").over(arrival_window), "run_date"),
    )
    flagged = flagged.withColumn(
        "too_late",
        F.col("barred") | (F.count_if("after_close").over(arrival_window) > 0),
    )
    return flagged.withColumn(
        "stands",
        ~F.col("too_late") & F.lead("too_late", default=True).over(arrival_window),
    )


def _signed_entry_columns(sign: int) -> list[Column]:
    return [
        F.col("data_venda"),
        F.col("status_pedido"),
        F.lit(sign).alias("sale_count"),
        (F.col("valor_venda").isNotNull().cast("int") * sign).alias("priced_count"),
        (F.col("valor_venda") * sign).alias("total_vendas"),
    ]
