"""Queries that build, read and repair SCD2 history tables and analyze order status transitions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vendaval.jobs import history as jobs
from vendaval.plans import cleaning, history, status_flow
from vendaval.plans.history import SALES_HISTORY
from vendaval.queries.snapshot import REPORT_DATE, Snapshot
from vendaval.schemas import STORED_TABLES, VERSION_COLUMNS
from vendaval.session import materialize

MONTH_BEFORE = date(2025, 7, 31)
ROLLBACK_DAY = date(2025, 8, 17)


def scd2_bootstrap(
    spark: SparkSession, folder: str, day: date = REPORT_DATE
) -> DataFrame:
    """Migrate the unversioned sales table to an SCD2 history with every sale marked as current."""
    return jobs.bootstrap_history(Snapshot(spark, folder).warehouse(["vendas"]), day)


def scd2_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the history load by classifying each valid staged sale as new, changed, unchanged or already loaded."""
    tables = Snapshot(spark, folder)
    valid_sales = cleaning.clean_strict(tables.staged()).sales.select(
        "id_venda_raw", "sale_key", "status_pedido"
    )
    return history.classify_sales(
        tables["vendas_hist"], materialize(valid_sales, "valid-sales")
    )


def scd2_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all deliveries into the history in one batch, using each change's delivery date as its effective date."""
    tables = Snapshot(spark, folder)
    warehouse = tables.warehouse()
    jobs.merge_deliveries(warehouse, tables.feed(), "archive")
    merged = warehouse.read(
        "vendas_hist", f"{STORED_TABLES['vendas_hist']}, seq bigint"
    )
    return merged.select(
        *tables.origin("vendas_hist", "id_venda", "seq"), *VERSION_COLUMNS
    ).drop("id_venda")


def scd2_track_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Build a history from the feed that also tracks amount corrections, which the status history omits."""
    tables = Snapshot(spark, folder)
    return jobs.build_amount_history(tables.warehouse(), tables.feed())


def scd2_current(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current version of each sale."""
    versions = Snapshot(spark, folder)["vendas_hist"].drop("valid_to", "raw_sale_id")
    return SALES_HISTORY.current(versions).drop("is_current")


def scd2_as_of(spark: SparkSession, folder: str, day: date = MONTH_BEFORE) -> DataFrame:
    """Return the version of each sale that was valid on ``day``."""
    return SALES_HISTORY.as_of(
        Snapshot(spark, folder)["vendas_hist"].drop("is_current", "raw_sale_id"), day
    )


def scd2_changes_between(
    spark: SparkSession,
    folder: str,
    before: date = MONTH_BEFORE,
    after: date = REPORT_DATE,
) -> DataFrame:
    """Return the sales that were added, were removed or changed status between two dates."""
    return history.get_status_changes_between(
        Snapshot(spark, folder)["vendas_hist"], before, after
    )


def scd2_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Drop versions with an empty validity interval and merge contiguous versions with the same status."""
    compacted = jobs.compact_history(Snapshot(spark, folder).warehouse())
    return compacted.select(*VERSION_COLUMNS, "merged_versions", "raw_sale_id")


def scd2_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair gaps, overlaps and incorrect ``is_current`` flags caused by manual edits to the history."""
    return jobs.repair_history(Snapshot(spark, folder).warehouse()).drop("raw_sale_id")


def scd2_rollback(
    spark: SparkSession, folder: str, day: date = ROLLBACK_DAY
) -> DataFrame:
    """Roll back all history loads after ``day``."""
    return jobs.roll_back_history(Snapshot(spark, folder).warehouse(), day).drop(
        "raw_sale_id"
    )


def customer_address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD2 history of each customer's city and state, preserving values that staging would overwrite."""
    tables = Snapshot(spark, folder)
    return jobs.build_address_history(tables.warehouse(), tables.feed())


def sales_with_address_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Join each feed sale to its customer's address as of the sale date."""
    tables = Snapshot(spark, folder)
    feed = tables.feed()
    return history.join_address_as_of(
        feed, history.address_history(feed), tables["clientes"]
    )


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the frequency and mean duration of each status transition."""
    return status_flow.summarize_transitions(Snapshot(spark, folder)["vendas_hist"])


def time_in_status(
    spark: SparkSession, folder: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute each sale's days in transit, days late and number of times it became late."""
    return status_flow.compute_time_in_status(
        Snapshot(spark, folder)["vendas_hist"], report_date
    )


def daily_status_backlog(
    spark: SparkSession, folder: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute the daily count and total amount of sales in each status."""
    return status_flow.compute_daily_backlog(
        Snapshot(spark, folder)["vendas_hist"], report_date
    )


def delivery_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize lead time by state, measured in days from the sale date to the first delivered version."""
    tables = Snapshot(spark, folder)
    return status_flow.compute_delivery_lead_time(
        tables["clientes"], tables["vendas_hist"]
    )
