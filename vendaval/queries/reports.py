"""Revenue and late-order reports on the curated tables, and their exports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vendaval.functions.dates import weekly
from vendaval.jobs import reporting, transfer
from vendaval.plans import identity, lateness, revenue
from vendaval.queries.snapshot import REPORT_DATE, Snapshot
from vendaval.sources.database import Database

FIRST_VERSIONED_REPORT = date(2025, 6, 29)


def top_customers(
    spark: SparkSession, folder: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the top ten customers by delivered revenue in the last seven days."""
    tables = Snapshot(spark, folder)
    return revenue.top_customers(tables["clientes"], tables["vendas"], report_date)


def revenue_chart_series(
    spark: SparkSession, folder: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Build the revenue bar chart series, with one row per distinct name among the top ten customers."""
    return revenue.build_chart_series(top_customers(spark, folder, report_date))


def revenue_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all-time delivered revenue and order counts per customer."""
    tables = Snapshot(spark, folder)
    return revenue.compute_revenue_by_customer(tables["clientes"], tables["vendas"])


def revenue_by_person(spark: SparkSession, folder: str) -> DataFrame:
    """Compute delivered revenue with near-duplicate customers merged, so a mistyped email does not split a total."""
    tables = Snapshot(spark, folder)
    return revenue.compute_revenue_by_person(
        tables["clientes"],
        tables["vendas"],
        identity.resolve_surviving_ids(tables["clientes"]),
    )


def top_customers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten customers per state and month, for regional account managers."""
    tables = Snapshot(spark, folder)
    return revenue.get_top_customers_by_state(tables["clientes"], tables["vendas"])


def weekly_top_customers_as_known(
    spark: SparkSession,
    folder: str,
    first: date = FIRST_VERSIONED_REPORT,
    last: date = REPORT_DATE,
) -> DataFrame:
    """Return the top ten customers as of each past Sunday, ignoring later status changes."""
    tables = Snapshot(spark, folder)
    return revenue.get_top_customers_as_of(
        tables["clientes"], tables["vendas_hist"], weekly(first, last)
    )


def late_orders(
    spark: SparkSession, folder: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return late orders in the last 30 days with contact details, sorted for support follow-up."""
    return _load_late_orders(spark, folder, report_date).orderBy(
        *lateness.contact_sort_order()
    )


def top_late_customers(
    spark: SparkSession, folder: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the ten customer names with the most late orders in the last 30 days."""
    return lateness.top_late_customers(_load_late_orders(spark, folder, report_date))


def late_by_state(
    spark: SparkSession, folder: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Count late orders in the last 30 days per customer state, highest count first."""
    return lateness.late_by_state(_load_late_orders(spark, folder, report_date))


def late_by_day(
    spark: SparkSession, folder: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Count late orders in the last 30 days per sale date."""
    return lateness.late_by_day(_load_late_orders(spark, folder, report_date))


def open_order_aging(
    spark: SparkSession, folder: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return orders older than the 30-day reporting window that are still in transit or late."""
    tables = Snapshot(spark, folder)
    return lateness.get_aging_orders(
        tables["clientes"], tables["vendas_hist"], report_date
    )


def late_rate_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the late-order rate per city, per state and overall, to locate delivery problems."""
    tables = Snapshot(spark, folder)
    return lateness.compute_late_rate_rollup(tables["clientes"], tables["vendas"])


def rolling_late_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Count late orders for every calendar day, with rolling totals and the number of customers affected."""
    tables = Snapshot(spark, folder)
    return lateness.compute_rolling_late_orders(tables["clientes"], tables["vendas"])


def repurchase_after_late(
    spark: SparkSession, folder: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compare 30-day repurchase rates after late and delivered orders, per month."""
    return lateness.compute_repurchase_rates(
        Snapshot(spark, folder)["vendas"], report_date
    )


def approx_late_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct count of customers with a late order, per state and month and across all months."""
    tables = Snapshot(spark, folder)
    return lateness.estimate_late_customers(tables["clientes"], tables["vendas"])


def report_bundle(
    spark: SparkSession, folder: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Export the weekly report, and return its five datasets as one table."""
    warehouse = Snapshot(spark, folder).warehouse()
    reporting.export_reports(warehouse, report_date, sales_table="vendas")
    return reporting.read_latest_report(warehouse.child(reporting.REPORT_FOLDER))


def report_from_history(
    spark: SparkSession, folder: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Export the weekly report and all sales from the history's current versions, and return the report's datasets."""
    warehouse = Snapshot(spark, folder).warehouse()
    reporting.export_from_history(
        warehouse, report_date, warehouse.root.child(reporting.REPORT_FOLDER)
    )
    return reporting.read_latest_report(warehouse.child(reporting.REPORT_FOLDER))


def export_sales_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export all sales with their customers as sorted CSV files, and read the files back."""
    warehouse = Snapshot(spark, folder).warehouse()
    reporting.export_sales(warehouse, sales_table="vendas")
    return reporting.read_sales_export(warehouse)


def database_round_trip(
    spark: SparkSession, folder: str, database: Database | None = None
) -> DataFrame:
    """Append the curated tables to a SQL database, and return its sales with their customers.

    If ``database`` is omitted, an embedded database is used, which is only accessible from a local Spark session.
    """
    database = database or Database.embedded(spark)
    transfer.append_curated(Snapshot(spark, folder).warehouse(), database)
    return transfer.read_published_sales(database)


def _load_late_orders(spark: SparkSession, folder: str, report_date: date) -> DataFrame:
    tables = Snapshot(spark, folder)
    return lateness.late_orders(tables["clientes"], tables["vendas"], report_date)
