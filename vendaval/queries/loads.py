"""Queries that load the curated tables, as standalone steps or as part of end-to-end jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendaval.functions.dates import get_run_time
from vendaval.jobs import (
    deliveries,
    direct,
    intake,
    reporting,
    stages,
    tracing,
    transfer,
    weekly,
)
from vendaval.jobs.customers import build_customer_inserts
from vendaval.jobs.landing import Feed
from vendaval.operators.frames import union_with_label
from vendaval.operators.keyed import first_per_key
from vendaval.plans import cleaning, feed_audits, staging
from vendaval.queries.snapshot import LAST_DELIVERY_DATE, STAGED_RUN_DATE, Snapshot
from vendaval.queries.staging import create_reprocessing_run
from vendaval.schemas import (
    CUSTOMER_COLUMNS,
    CUSTOMER_FIELDS,
    SALE_FIELDS,
    STORED_TABLES,
)
from vendaval.sources.database import Database
from vendaval.sources.warehouse import Warehouse
from vendaval.streaming.ingest import ingest_deliveries


def direct_load(
    spark: SparkSession, folder: str, run_date: date = LAST_DELIVERY_DATE
) -> DataFrame:
    """Insert the feed's new customers and sales with their source IDs, and return all customers and sales."""
    tables = Snapshot(spark, folder)
    inserted = direct.load(tables.warehouse(), tables.inbox().path, run_date)

    def union_with_inserts(table: str, key: str) -> DataFrame:
        return union_with_label(
            "is_new", {False: tables[table], True: inserted[table]}
        ).withColumn("id", F.col(key))

    entities = {
        "cliente": union_with_inserts("clientes", "id_cliente"),
        "venda": union_with_inserts("vendas", "id_venda"),
    }
    return union_with_label("entity", entities).select(
        "entity", "id", *CUSTOMER_COLUMNS, *SALE_FIELDS, "is_new"
    )


def direct_load_and_report(
    spark: SparkSession, folder: str, report_date: date = LAST_DELIVERY_DATE
) -> DataFrame:
    """Run the simplest end-to-end job: load the feed directly and return the resulting weekly report."""
    tables = Snapshot(spark, folder)
    warehouse = tables.warehouse()
    direct.load_and_report(warehouse, tables.inbox().path, report_date)
    return reporting.read_latest_report(warehouse.child(reporting.REPORT_FOLDER))


def direct_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the customers and sales a direct load inserts and the rows it ignores, per delivery."""
    tables = Snapshot(spark, folder)
    return feed_audits.summarize_direct_load(
        tables["novas_vendas"], tables["clientes"], tables["vendas"]
    )


def upsert_latest_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each sale's latest feed row into the unversioned sales table, applying updates a direct load ignores."""
    tables = Snapshot(spark, folder)
    return direct.update_sales(tables.warehouse(), tables.feed())


def remove_append_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the unversioned sales table after overlapping append loads."""
    return direct.remove_duplicate_sales(Snapshot(spark, folder).warehouse())


def insert_new_by_email(spark: SparkSession, folder: str) -> DataFrame:
    """Insert valid staged customers with a new email, and return all curated customers."""
    tables = Snapshot(spark, folder)
    warehouse = tables.warehouse()
    first_sales = first_per_key(tables["vendas_raw"], "id_cliente_raw", "id_venda_raw")
    valid_customers = cleaning.clean_strict(
        staging.extract(first_sales, tables["clientes_raw"])
    ).customers
    warehouse.commit(
        "insert_new_by_email", build_customer_inserts(warehouse, valid_customers)
    )
    customers = warehouse.read(
        "clientes", f"{STORED_TABLES['clientes']}, id_cliente_raw bigint"
    )
    return customers.select(
        *tables.origin("clientes", "id_cliente", "id_cliente_raw"), *CUSTOMER_COLUMNS
    )


def load_append(spark: SparkSession, folder: str) -> DataFrame:
    """Apply lenient cleaning to all staged rows, append them, and return the unversioned sales table."""
    tables = Snapshot(spark, folder)
    run = create_reprocessing_run(tables)
    stages.clean_leniently(run)
    stages.load_customers(run)
    stages.append_sales(run)
    return _read_loaded_sales(tables, run.warehouse)


def lenient_run(
    spark: SparkSession, folder: str, run_date: date = LAST_DELIVERY_DATE
) -> DataFrame:
    """Run the lenient job to stage, clean, check and append the feed, and return the unversioned sales table."""
    tables = Snapshot(spark, folder)
    run = weekly.run_lenient(
        tables.warehouse(), Feed(tables.inbox().path), get_run_time(run_date)
    )
    return _read_loaded_sales(tables, run.warehouse)


def load_history(
    spark: SparkSession, folder: str, run_date: date = STAGED_RUN_DATE
) -> DataFrame:
    """Validate all staged rows, merge the valid ones into the sales history, and return the history."""
    tables = Snapshot(spark, folder)
    run = create_reprocessing_run(tables, run_date)
    stages.clean_strictly(run)
    stages.load_customers(run)
    stages.load_history(run)
    return _read_loaded_history(tables, run.warehouse)


def weekly_run(
    spark: SparkSession, folder: str, run_date: date = LAST_DELIVERY_DATE
) -> DataFrame:
    """Run the main job to stage, validate and load the feed into the history, and return its weekly report."""
    tables = Snapshot(spark, folder)
    run = weekly.run_weekly(
        tables.warehouse(), Feed(tables.inbox().path), get_run_time(run_date)
    )
    return reporting.read_latest_report(run.warehouse, source_ids=False)


def run_metrics(
    spark: SparkSession, folder: str, run_date: date = LAST_DELIVERY_DATE
) -> DataFrame:
    """Return the main job's logged counts of rows read, staged, rejected and loaded."""
    tables = Snapshot(spark, folder)
    run = weekly.run_weekly(
        tables.warehouse(), Feed(tables.inbox().path), get_run_time(run_date), "metrics"
    )
    return run.warehouse.read("run_log").select("metric", "row_count")


def load_run_log(
    spark: SparkSession, folder: str, run_date: date = LAST_DELIVERY_DATE
) -> DataFrame:
    """Return a run log comparing a direct load, its rerun, and the lenient job run on a separate warehouse."""
    tables = Snapshot(spark, folder)
    direct_warehouse = tables.warehouse()
    lenient_warehouse = tables.warehouse()
    feed_path = tables.inbox().path
    direct.load(direct_warehouse, feed_path, run_date)
    direct.load(direct_warehouse, feed_path, run_date)
    lenient_warehouse.save("run_log", direct_warehouse.read("run_log"))
    weekly.run_lenient(lenient_warehouse, Feed(feed_path), get_run_time(run_date))
    return lenient_warehouse.read("run_log")


def publish_run_to_database(
    spark: SparkSession,
    folder: str,
    run_date: date = LAST_DELIVERY_DATE,
    database: Database | None = None,
) -> DataFrame:
    """Publish to a SQL database before and after a weekly run, and return its staged customers and sale versions.

    The run is published twice to demonstrate idempotency. If ``database`` is omitted, an embedded database is used,
    which is only accessible from a local Spark session.
    """
    tables = Snapshot(spark, folder)
    database = database or Database.embedded(spark)
    warehouse = tables.warehouse()
    table_names = ("clientes_raw", "vendas_raw", "clientes", "vendas_hist")
    transfer.publish_tables(warehouse, database, table_names)
    run = weekly.run_weekly(
        warehouse, Feed(tables.inbox().path), get_run_time(run_date)
    )
    for _ in range(2):
        transfer.publish_tables(warehouse, database, table_names)

    first_seq_by_customer = run.saved("stage", "clientes_raw").select(
        "id_cliente_raw", "seq"
    )
    staged_customers = (
        database.read("clientes_raw", "id_cliente_raw")
        .join(first_seq_by_customer, "id_cliente_raw", "left")
        .select(
            *tables.origin("clientes_raw", "id_cliente_raw", "seq"),
            F.col("id_cliente_raw").alias("id"),
            "*",
        )
    )
    history = database.read("vendas_hist", "id_venda")
    curated_customers = database.read("clientes", "id_cliente")
    versions = tables.versions_afterwards(history, curated_customers).withColumnRenamed(
        "id_venda", "id"
    )
    return union_with_label(
        "entity", {"cliente_raw": staged_customers, "versao": versions}
    ).select(
        *(
            "entity",
            "origin",
            "origin_id",
            "id",
            "id_cliente",
            *CUSTOMER_FIELDS,
            "flag_valid",
            *SALE_FIELDS,
        ),
        *("sale_key", "valid_from", "valid_to", "is_current"),
    )


def weekly_run_restart(
    spark: SparkSession, folder: str, run_date: date = LAST_DELIVERY_DATE
) -> DataFrame:
    """Simulate recovery: stop the main job twice, complete it, rerun it, and return the sales history.

    Each attempt reopens the warehouse, so it only sees state committed by earlier attempts.
    """
    tables = Snapshot(spark, folder)
    warehouse_path = tables.warehouse().root.path
    feed = Feed(tables.inbox().path)
    for last_stage in ("stage", "customers", "reports", "reports"):
        weekly.run_weekly(
            Warehouse(spark, warehouse_path),
            feed,
            get_run_time(run_date),
            stop_after=last_stage,
        )
    return _read_loaded_history(tables, Warehouse(spark, warehouse_path))


def backfill_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill all deliveries in date order, and return the ledger with the results of each run."""
    tables = Snapshot(spark, folder)
    return deliveries.backfill(tables.warehouse(), tables.inbox()).drop(
        "lines_set_aside"
    )


def trace_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Report when each feed row was loaded into the sales history, or why it was not."""
    tables = Snapshot(spark, folder)
    warehouse = tables.warehouse()
    deliveries.backfill(warehouse, tables.inbox())
    return tracing.trace_lines(warehouse)


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the deliveries as a stream, with one run per delivery, and return the sales history."""
    tables = Snapshot(spark, folder)
    return _read_loaded_history(tables, tables.replay(ingest_deliveries))


def load_branch_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Stage, validate and load each day's branch uploads in date order, and return the sales history."""
    tables = Snapshot(spark, folder)
    warehouse = tables.warehouse()
    intake.load_uploads(warehouse, tables["feed_files"])
    return _read_loaded_history(tables, warehouse)


def _read_loaded_sales(tables: Snapshot, warehouse: Warehouse) -> DataFrame:
    sales = warehouse.read("vendas", f"{STORED_TABLES['vendas']}, id_venda_raw bigint")
    return sales.join(warehouse.read("clientes"), "id_cliente", "left").select(
        *tables.origin("vendas", "id_venda", "id_venda_raw"),
        "id_venda",
        "id_cliente",
        "nome",
        "email",
        *SALE_FIELDS,
    )


def _read_loaded_history(tables: Snapshot, warehouse: Warehouse) -> DataFrame:
    return tables.versions_afterwards(
        warehouse.read("vendas_hist"), warehouse.read("clientes")
    )
