"""Direct-load jobs for the unversioned sales table, keyed by source ids, with no staging or history."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from vendaval.jobs.reporting import export_reports
from vendaval.jobs.run_log import log_entries
from vendaval.operators.keyed import deduplicate_rows, get_removed_duplicates
from vendaval.plans import loading
from vendaval.plans.feed import parse_feed
from vendaval.schemas import FEED_COLUMNS
from vendaval.session import run_in_parallel, materialize, scratch_scope
from vendaval.sources.feed import feed_exists, read_feed
from vendaval.sources.warehouse import Changes, Warehouse

log = logging.getLogger(__name__)

_ABSENT_ROWS = {"clientes": loading.absent_customers, "vendas": loading.absent_sales}


def load(
    warehouse: Warehouse, feed_path: str, run_date: date | None = None
) -> dict[str, DataFrame]:
    """Atomically insert the customers and sales with new ids from a UTF-8 feed.

    Returns the inserted rows by table and logs their counts under ``run_date``. The feed must have all nine columns.
    A missing feed is a no-op, and reloading a feed inserts nothing.
    """
    spark = warehouse.spark
    if not feed_exists(spark, feed_path):
        log.warning("No feed at %s; the tables stay as they are", feed_path)
        return {table: warehouse.read(table).limit(0) for table in _ABSENT_ROWS}
    with scratch_scope(spark):
        feed = materialize(
            parse_feed(read_feed(spark, feed_path, required=FEED_COLUMNS)),
            "typed-feed",
            packed=True,
        )
        remapped_feed = loading.remap_retired_ids(
            feed, warehouse.read("customer_aliases")
        )
        writes = {
            table: partial(
                warehouse.write,
                table,
                get_new_rows(warehouse.read(table), remapped_feed),
                gather=True,
            )
            for table, get_new_rows in _ABSENT_ROWS.items()
        }
        parts = run_in_parallel(spark, writes)
        inserted = {table: warehouse.read_part(part) for table, part in parts.items()}
        metrics = {
            "feed_rows": feed,
            "customers_inserted": inserted["clientes"],
            "sales_inserted": inserted["vendas"],
        }
        log_rows = log_entries(warehouse, "direct_load", run_date, metrics)
        warehouse.commit("direct_load", Changes(append={**parts, "run_log": log_rows}))
    return inserted


def load_and_report(
    warehouse: Warehouse, feed_path: str, report_date: date
) -> dict[str, str]:
    """`load` the feed if it exists, then export the weekly report from the stored tables and return its paths."""
    load(warehouse, feed_path, report_date)
    return export_reports(warehouse, report_date, sales_table="vendas")


def update_sales(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Upsert each sale's latest record from a parsed feed into ``vendas`` and return it with an ``outcome`` column."""
    remapped_feed = loading.remap_retired_ids(feed, warehouse.read("customer_aliases"))
    return warehouse.save(
        "vendas", loading.upsert_latest_sales(warehouse.read("vendas"), remapped_feed)
    )


def remove_duplicate_sales(warehouse: Warehouse) -> DataFrame:
    """Deduplicate ``vendas``, log the removed rows in ``removed_sales``, and return the remaining rows."""
    sales = warehouse.read("vendas")
    part = warehouse.write("vendas", deduplicate_rows(sales, "id_venda"))
    deduplicated = warehouse.read_part(part)
    removed = get_removed_duplicates(sales, deduplicated, "id_venda")
    warehouse.commit(
        "remove_duplicate_sales",
        Changes(replace={"vendas": part}, append={"removed_sales": removed}),
    )
    return deduplicated
