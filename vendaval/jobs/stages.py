"""Pipeline stages. Each stage reads the outputs of earlier stages and writes its own tables in a single commit."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.functions.dates import (
    EXTRACT_DAYS,
    get_window_start_date,
    month_number,
    is_in_extract_window,
)
from vendaval.functions.status import STATUS_SYNONYMS
from vendaval.jobs import history, reporting, suites
from vendaval.jobs.customers import build_customer_inserts
from vendaval.jobs.runs import Run, stage
from vendaval.operators.guards import require_rows, require_not_null
from vendaval.operators.keyed import UNTOUCHED
from vendaval.plans import cleaning, loading, staging
from vendaval.plans.history import build_versions_from_staging
from vendaval.schemas import SALE_COLUMNS, VERSION_COLUMNS
from vendaval.session import materialize
from vendaval.sources.warehouse import Changes


@stage("stage")
def stage_feed(run: Run) -> Changes:
    """Upsert the feed's customers into ``clientes_raw`` and append every feed line to ``vendas_raw``."""
    run.require_latest_at("stage")
    warehouse = run.warehouse
    feed = run.saved("land", "feed")
    lines = staging.number_lines(feed)
    existing_sales = warehouse.read("vendas_raw")
    max_id = staging.max_customer_id(warehouse.read("clientes_raw"), existing_sales)
    upsert_target, unaffected = warehouse.split(
        "clientes_raw", feed.where(F.col("email").isNotNull()).limit(1)
    )
    customers = warehouse.write(
        "clientes_raw", staging.upsert_customers(upsert_target, lines, max_id)
    )
    upserted = warehouse.read_part(customers).where(F.col("outcome") != UNTOUCHED)
    sales = warehouse.write(
        "vendas_raw",
        staging.new_sales(existing_sales, lines, upserted),
        gather=_is_outside_recent_months(run),
    )
    return Changes(
        replace={"clientes_raw": customers},
        keep={"clientes_raw": unaffected},
        append={"vendas_raw": sales},
    )


def read_recent_staged_sales(run: Run, days: int | None = EXTRACT_DAYS) -> DataFrame:
    """Read staged sales from the last ``days`` days, pruning earlier months. Read all sales if ``days`` is None."""
    return run.warehouse.read(
        "vendas_raw",
        since=None if days is None else get_window_start_date(run.time, days),
    )


@stage("extract")
def extract(run: Run, days: int | None = EXTRACT_DAYS) -> Changes:
    """Join the sales from `read_recent_staged_sales` to their customers and save the result as ``extract``.

    Sales from earlier runs are included, so a rejected sale can be loaded once its customer record is fixed.
    """
    return Changes(
        replace={
            "extract": staging.extract(
                read_recent_staged_sales(run, days), run.warehouse.read("clientes_raw")
            )
        }
    )


@stage("extract")
def extract_own_sales(run: Run) -> Changes:
    """Like `extract`, but limited to the sales staged by this run."""
    sales = run.appended("stage", "vendas_raw").where(
        is_in_extract_window("data_venda", run.time)
    )
    return Changes(
        replace={"extract": staging.extract(sales, run.saved("stage", "clientes_raw"))}
    )


@stage("clean")
def clean_leniently(run: Run, synonyms: Mapping[str, str] = STATUS_SYNONYMS) -> Changes:
    """Save ``cleaned_customers`` and ``cleaned_sales`` with defaults filled in. Raise if the extract is empty."""
    extracted = run.saved("extract", "extract")
    require_rows(extracted, "the extract")
    cleaned = cleaning.clean_lenient(extracted, synonyms)
    return Changes(
        replace={"cleaned_customers": cleaned.customers, "cleaned_sales": cleaned.sales}
    )


@stage("clean")
def clean_strictly(
    run: Run, synonyms: Mapping[str, str] = STATUS_SYNONYMS, allow_empty: bool = False
) -> Changes:
    """Save valid rows as ``cleaned_customers`` and ``cleaned_sales``, and append invalid rows to ``quarantine``.

    Undated sales staged by this run are also quarantined, since they never appear in an extract. The quarantine is a
    log by run date, so a row appears once for every run that rejected it.
    """
    extracted = run.saved("extract", "extract")
    if not allow_empty:
        require_rows(extracted, "the extract")
    cleaned = cleaning.clean_strict(extracted, synonyms)
    return Changes(
        replace={
            "cleaned_customers": cleaned.customers,
            "cleaned_sales": cleaned.sales,
        },
        append={
            "quarantine": run.dated(
                cleaning.get_rejected_records(
                    extracted, _extract_new_undated_sales(run), synonyms
                )
            )
        },
    )


def read_cleaned_tables(run: Run) -> cleaning.CleanedTables:
    """Read the tables saved by this run's cleaning stage."""
    return cleaning.CleanedTables(
        run.saved("clean", "cleaned_customers"), run.saved("clean", "cleaned_sales")
    )


@stage("check")
def check_suites(run: Run) -> Changes:
    """Record expectation suite results for the cleaned tables. Failed expectations do not stop the run."""
    return suites.build_expectation_changes(
        run.warehouse, read_cleaned_tables(run), run.day
    )


@stage("customers")
def load_customers(run: Run) -> Changes:
    """Insert cleaned customers with a new email into ``clientes``."""
    return build_customer_inserts(
        run.warehouse, run.saved("clean", "cleaned_customers")
    )


@stage("sales")
def append_sales(run: Run) -> Changes:
    """Append all cleaned sales to ``vendas``, matching each to its curated customer by email."""
    warehouse = run.warehouse
    sales = run.saved("clean", "cleaned_sales")
    require_not_null(sales, "email", "the cleaned sales")
    customers = warehouse.read("clientes")
    aliases = warehouse.read("customer_aliases")
    new_sales = loading.get_sales_to_append(
        warehouse.read("vendas"), sales, customers, aliases
    )
    return Changes(
        append={
            "vendas": warehouse.write(
                "vendas", new_sales, gather=_is_outside_recent_months(run)
            )
        }
    )


@stage("history")
def load_history(run: Run) -> Changes:
    """Insert an SCD2 version into ``vendas_hist`` for each new sale or status change, closing the previous version."""
    run.require_latest_at("history")
    warehouse = run.warehouse
    sales = run.saved("clean", "cleaned_sales")
    existing_versions = history.known_versions(warehouse, sales)
    new_versions = build_versions_from_staging(
        existing_versions, sales, run.day, history.get_max_version_id(warehouse)
    )
    # Recent and outlier dates are written separately; materialize to avoid running the window functions twice.
    new_versions = materialize(
        new_versions.drop("id_cliente_raw"), "opened-versions", packed=True
    )
    new_versions = loading.with_customer_id(
        new_versions, warehouse.read("clientes"), warehouse.read("customer_aliases")
    )
    new_versions = new_versions.select(*VERSION_COLUMNS, "raw_sale_id")
    return history.build_scd2_changes(
        warehouse,
        existing_versions,
        new_versions,
        gather=_is_outside_recent_months(run),
    )


@stage("reports")
def report(run: Run, sales_table: str) -> Changes:
    """Build and export the weekly report from the sales table loaded by this run."""
    warehouse = run.warehouse
    sales = reporting.reported_sales(warehouse, sales_table, run.day)
    if sales_table == "vendas_hist":
        # Selecting current versions requires shuffles; materialize so the ranking and late orders don't repeat them.
        sales = materialize(sales.select(*SALE_COLUMNS, "sale_key"), "reported-sales")
    return reporting.build_weekly_report(
        warehouse, warehouse.read("clientes"), sales, run.day
    )


def _is_outside_recent_months(run: Run) -> Column:
    """Check whether a sale is undated or falls outside the months covering the run's last 30 days.

    Those recent months have enough rows to fill a file in every task.
    """
    first_month, last_month = (
        month_number(F.lit(day))
        for day in (get_window_start_date(run.time, EXTRACT_DAYS), run.day)
    )
    return F.col("data_venda").isNull() | ~month_number(F.col("data_venda")).between(
        first_month, last_month
    )


def _extract_new_undated_sales(run: Run) -> DataFrame | None:
    if not run.finished("stage"):
        return None
    undated_sales = run.appended("stage", "vendas_raw").where(
        F.col("data_venda").isNull()
    )
    # Materialize the ids so Spark knows this side is small and can join without shuffling the customer table.
    customer_ids = materialize(
        undated_sales.select("id_cliente_raw").distinct(), "undated-buyers"
    )
    return staging.extract(
        undated_sales,
        run.saved("stage", "clientes_raw").join(
            customer_ids, "id_cliente_raw", "left_semi"
        ),
    )
