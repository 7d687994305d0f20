"""Warehouse exports: the weekly report and the full CSV export.

Each export is written to a new folder and replaces the previous one only once complete. `Warehouse.locations` returns
the latest location. On-demand exports use separate folders, so they can run concurrently with a load.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.functions.status import DELIVERED, LATE
from vendaval.plans import lateness, revenue
from vendaval.plans.history import SALES_HISTORY
from vendaval.plans.weekly_report import DATASETS, bundle_datasets
from vendaval.schemas import AMOUNT_TYPE, CUSTOMER_FIELDS, SALE_FIELDS
from vendaval.session import run_in_parallel
from vendaval.sources.csv_files import read_exported_csv, write_sorted_csv
from vendaval.sources.warehouse import Changes, FileWriter, Warehouse

SALES_TABLES = ("vendas", "vendas_hist")
REPORT_FOLDER = "exports/report"
SALES_FOLDER = "exports/sales"

_EXPORT_SCHEMA = (
    "id_venda bigint, id_cliente bigint, nome string, email string, cidade string, estado string, "
    f"data_venda date, valor_venda {AMOUNT_TYPE}, status_pedido string"
)


def get_latest_sales_table(warehouse: Warehouse) -> str:
    """Return the name of the most recently written table in `SALES_TABLES`. Ties resolve to ``vendas``."""
    return next(
        (
            name
            for step in warehouse.steps()
            for name in SALES_TABLES
            if name in step.tables
        ),
        "vendas",
    )


def reported_sales(
    warehouse: Warehouse, sales_table: str, report_date: date
) -> DataFrame:
    """Read delivered and late sales from only the month partitions covered by the weekly report's windows.

    For the history table, only current versions are returned, so each sale is counted once in its latest state.
    """
    start_date = report_date - timedelta(
        max(lateness.LATE_WINDOW_DAYS, revenue.REVENUE_WINDOW_DAYS)
    )
    recent = warehouse.read(sales_table, since=start_date).where(
        F.col("status_pedido").isin(DELIVERED, LATE)
    )
    return (
        recent
        if sales_table == "vendas"
        else SALES_HISTORY.current_among(warehouse.read(sales_table), recent)
    )


def build_weekly_report(
    output: Warehouse, customers: DataFrame, sales: DataFrame, report_date: date
) -> Changes:
    """Build the report's datasets and two CSV files, all derived from the same customer ranking and late orders."""
    base_datasets = {
        "top_customers": revenue.top_customers(customers, sales, report_date),
        "late_orders": lateness.late_orders(customers, sales, report_date),
    }
    parts = run_in_parallel(
        output.spark,
        {name: partial(output.write, name, df) for name, df in base_datasets.items()},
    )
    ranking, orders = (output.read_part(part) for part in parts.values())
    derived_outputs = {
        "top_10_clientes": _make_csv_writer(
            ranking, ["place"], revenue.RANKING_COLUMNS
        ),
        "pedidos_atrasados": _make_csv_writer(
            orders, lateness.contact_sort_order(), lateness.LATE_ORDER_COLUMNS
        ),
        "revenue_chart_series": revenue.build_chart_series(ranking),
        "top_late_customers": lateness.top_late_customers(orders),
        "late_by_state": lateness.late_by_state(orders),
        "late_by_day": lateness.late_by_day(orders),
    }
    return Changes(replace=parts | derived_outputs)


def export_reports(
    warehouse: Warehouse,
    report_date: date,
    output_folder: str | None = None,
    sales_table: str | None = None,
) -> dict[str, str]:
    """Build the weekly report without loading new data, and return the path of each dataset and CSV report.

    By default, reads the table chosen by `get_latest_sales_table` and writes to `REPORT_FOLDER` in the warehouse.
    """
    output = _get_output_warehouse(warehouse, output_folder, REPORT_FOLDER)
    sales = reported_sales(
        warehouse, sales_table or get_latest_sales_table(warehouse), report_date
    )
    report = build_weekly_report(output, warehouse.read("clientes"), sales, report_date)
    output.commit("export_reports", report)
    return {name: output.locations(name)[0] for name in report.replace}


def read_latest_report(output: Warehouse, source_ids: bool = True) -> DataFrame:
    """Read the latest report saved to ``output`` as a single DataFrame. See `bundle_datasets`."""
    return bundle_datasets({name: output.read(name) for name in DATASETS}, source_ids)


def export_sales(
    warehouse: Warehouse,
    output_folder: str | None = None,
    sales_table: str | None = None,
) -> str:
    """Export all current sales with a matching customer as sorted CSV files, and return their folder.

    By default, reads the table chosen by `get_latest_sales_table` and writes to `SALES_FOLDER` in the warehouse.
    """
    output = _get_output_warehouse(warehouse, output_folder, SALES_FOLDER)
    table = sales_table or get_latest_sales_table(warehouse)
    current_sales = (
        warehouse.read(table)
        if table == "vendas"
        else SALES_HISTORY.current(warehouse.read(table))
    )
    sales = current_sales.join(warehouse.read("clientes"), "id_cliente")
    columns = ("id_venda", "id_cliente", *CUSTOMER_FIELDS, *SALE_FIELDS)
    output.commit(
        "export_sales",
        Changes(
            replace={
                "sales_export": _make_csv_writer(
                    sales, lateness.contact_sort_order(), columns
                )
            }
        ),
    )
    return output.locations("sales_export")[0]


def export_from_history(
    warehouse: Warehouse, report_date: date, output_folder: str
) -> dict[str, str]:
    """Write the weekly report and all current sales from ``vendas_hist`` to one folder, and return their paths."""
    paths = export_reports(warehouse, report_date, output_folder, "vendas_hist")
    return paths | {
        "sales_export": export_sales(warehouse, output_folder, "vendas_hist")
    }


def read_sales_export(
    warehouse: Warehouse, output_folder: str | None = None
) -> DataFrame:
    """Read the latest output of `export_sales`."""
    paths = _get_output_warehouse(warehouse, output_folder, SALES_FOLDER).locations(
        "sales_export"
    )
    return read_exported_csv(warehouse.spark, paths, _EXPORT_SCHEMA)


def _get_output_warehouse(
    warehouse: Warehouse, folder: str | None, default_folder: str
) -> Warehouse:
    return (
        Warehouse(warehouse.spark, folder)
        if folder
        else warehouse.child(default_folder)
    )


def _make_csv_writer(
    df: DataFrame, order_by: Sequence[Column | str], columns: Sequence[str]
) -> FileWriter:
    return lambda folder: write_sorted_csv(df, folder.path, order_by, columns)
