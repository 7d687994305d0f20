"""Outputs of the streaming jobs after replaying the full feed, with a restart halfway through."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendaval.operators.frames import union_with_label
from vendaval.queries.snapshot import Snapshot
from vendaval.schemas import SALE_FIELDS, STORED_TABLES
from vendaval.sources.warehouse import Warehouse
from vendaval.streaming import ingest, live_reports, settlement
from vendaval.streaming.follow import get_output_warehouse


def stream_first_seen_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales inserted by the stream: the first occurrence of each sale that was not already stored."""
    warehouse = Snapshot(spark, folder).replay(ingest.insert_first_seen)
    sales = warehouse.read(
        "vendas", f"{STORED_TABLES['vendas']}, seq bigint, run_date date"
    )
    return sales.where(F.col("seq").isNotNull()).select(
        "id_venda", "seq", "run_date", "id_cliente", *SALE_FIELDS
    )


def stream_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return one event per sale status change, for downstream customer notifications."""
    return _replay_stream(spark, folder, live_reports.emit_status_changes).read(
        "status_events"
    )


def stream_late_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return total and late sale counts per sale date, based on the latest feed line for each sale."""
    return _replay_stream(spark, folder, live_reports.count_late_by_day).read(
        "daily_counts"
    )


def stream_weekly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue from delivered sales per customer and week, deduplicated by sale id."""
    return live_reports.get_weekly_revenue_with_names(
        Snapshot(spark, folder).replay(live_reports.total_weekly_revenue)
    )


def stream_settled_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return final sale counts and amounts by date and status, for dates too old for a feed delivery to update."""
    return _replay_stream(spark, folder, settlement.settle_days).read("settled_days")


def stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feed line's route (accepted or quarantine) and any rejection reasons."""
    warehouse = _replay_stream(spark, folder, ingest.route_lines)
    schema = "seq bigint, run_date date, id_venda bigint, reasons string"
    dfs_by_route = {
        "accepted": warehouse.read("accepted_lines", schema),
        "quarantine": warehouse.read("rejected_lines", schema),
    }
    return union_with_label("route", dfs_by_route).select(
        "seq", "run_date", "id_venda", "route", "reasons"
    )


def _replay_stream(spark: SparkSession, folder: str, stream: Callable) -> Warehouse:
    return get_output_warehouse(Snapshot(spark, folder).replay(stream), stream)
