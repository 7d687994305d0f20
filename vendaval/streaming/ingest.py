"""Streaming ingestion of deliveries: history loads, inserts into the unversioned sales table, and row validation."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vendaval.functions.parsing import parse_feed_fields
from vendaval.functions.validity import customer_checks, reasons, sale_checks
from vendaval.jobs.deliveries import process_delivery
from vendaval.operators.frames import with_columns_no_pushdown
from vendaval.operators.keyed import get_rows_to_insert
from vendaval.plans.feed import parse_feed
from vendaval.plans.loading import remap_retired_ids
from vendaval.schemas import SALE_COLUMNS, TEXT_FIELDS
from vendaval.session import materialize
from vendaval.sources.feed import Inbox, select_feed_columns
from vendaval.sources.warehouse import Changes, Warehouse
from vendaval.streaming.follow import follow, get_output_warehouse, start
from vendaval.streaming.memory import ARRIVAL_ORDER, lookup_state


def ingest_deliveries(
    warehouse: Warehouse, inbox: Inbox, every: str | None = None
) -> StreamingQuery:
    """Stage, validate and version each new delivery, oldest first, as a run timestamped at noon on its ``run_date``.

    Files are deduplicated by content, so replayed micro-batches and re-uploaded files are not applied twice, and this
    stream can resume from a backfill. An additional file for the same date is processed as a separate run.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        typed_df = parse_feed(select_feed_columns(batch_df, dated=True, traced=True))
        for run_date, feed_part in warehouse.write_by(
            "feed", typed_df, "run_date"
        ).items():
            process_delivery(warehouse, date.fromisoformat(run_date), feed_part)

    return start(warehouse, inbox.stream(), "ingest_deliveries", process_batch, every)


def insert_first_seen(
    warehouse: Warehouse, inbox: Inbox, every: str | None = None
) -> StreamingQuery:
    """Append the first record of each sale that is not yet in ``vendas``, including its ``run_date`` and ``seq``.

    The table itself is the deduplication state, so a duplicate is ignored no matter how late it arrives.
    """

    def build_changes(feed_df: DataFrame) -> Changes:
        sales_df = materialize(
            parse_feed(feed_df).select(*SALE_COLUMNS, *ARRIVAL_ORDER), "sale-lines"
        )
        existing_df = lookup_state(warehouse.read("vendas"), sales_df)
        new_df = get_rows_to_insert(existing_df, sales_df, "id_venda", ARRIVAL_ORDER)
        return Changes(
            append={
                "vendas": remap_retired_ids(
                    new_df, warehouse.read("customer_aliases")
                ).drop("moved")
            }
        )

    return follow(warehouse, inbox, "insert_first_seen", build_changes, every)


def route_lines(
    warehouse: Warehouse, inbox: Inbox, every: str | None = None
) -> StreamingQuery:
    """Parse and validate each row, then append it to ``accepted_lines`` or ``rejected_lines``.

    Rejected rows include the failure ``reasons`` and their ``original`` raw values.
    """
    output_warehouse = get_output_warehouse(warehouse, route_lines)

    def build_changes(feed_df: DataFrame) -> Changes:
        typed_df = with_columns_no_pushdown(
            feed_df.withColumn("original", F.struct(*TEXT_FIELDS)), parse_feed_fields()
        )
        is_rejected = F.col("reasons").isNotNull()
        validated_df = typed_df.withColumn(
            "reasons", reasons(customer_checks() | sale_checks())
        ).withColumns(
            {
                "original": F.when(is_rejected, F.col("original")),
                "route": F.when(is_rejected, "rejected_lines").otherwise(
                    "accepted_lines"
                ),
            }
        )
        return Changes(
            append=output_warehouse.write_by("routed_lines", validated_df, "route")
        )

    return follow(output_warehouse, inbox, "route_lines", build_changes, every)
