"""Staging layer queries: feed ingestion, cleaning and validation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendaval.functions.dates import get_run_time
from vendaval.jobs import stages, suites, weekly
from vendaval.jobs.landing import Feed
from vendaval.jobs.runs import Run
from vendaval.operators.frames import union_with_label
from vendaval.plans import cleaning, staging
from vendaval.queries.snapshot import LAST_DELIVERY_DATE, STAGED_RUN_DATE, Snapshot
from vendaval.schemas import CUSTOMER_FIELDS
from vendaval.sources.warehouse import Changes


def upsert_raw_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed's customers into staging by email and return all staged customers with their outcome."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse()
    feed_lines = staging.number_lines(snapshot.feed())
    max_id = staging.max_customer_id(
        warehouse.read("clientes_raw"), warehouse.read("vendas_raw")
    )
    customers = warehouse.save(
        "clientes_raw",
        staging.upsert_customers(warehouse.read("clientes_raw"), feed_lines, max_id),
    )
    origin_id = F.coalesce("seq", "id_cliente_raw").alias("origin_id")
    return customers.select(
        "outcome", origin_id, "id_cliente_raw", *CUSTOMER_FIELDS, "flag_valid"
    )


def append_raw_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Append every feed line to staging, looking up already staged customers, and return all staged sales."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse()
    feed_lines = staging.number_lines(snapshot.feed())
    new_sales = staging.new_sales(
        warehouse.read("vendas_raw"), feed_lines, warehouse.read("clientes_raw")
    )
    warehouse.commit("append_raw_sales", Changes(append={"vendas_raw": new_sales}))
    return warehouse.read("vendas_raw")


def stage_raw(
    spark: SparkSession, folder: str, run_date: date = LAST_DELIVERY_DATE
) -> DataFrame:
    """Stage the feed, including invalid lines, and return the last 30 days of staged sales with their customers."""
    snapshot = Snapshot(spark, folder)
    extract = weekly.run_staging(
        snapshot.warehouse(), Feed(snapshot.inbox().path), get_run_time(run_date)
    )
    return extract.select(*staging.EXTRACT_COLUMNS)


def clean_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged customers and sales with defaults applied and missing values flagged."""
    run = create_reprocessing_run(Snapshot(spark, folder))
    stages.clean_leniently(run)
    customers, sales = stages.read_cleaned_tables(run)
    return _union_entities(customers, sales.drop("email"))


def clean_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize and return the valid staged customers and sales. Invalid records are quarantined."""
    run = create_reprocessing_run(Snapshot(spark, folder))
    stages.clean_strictly(run)
    return _union_entities(*stages.read_cleaned_tables(run))


def quarantine_rejects(
    spark: SparkSession, folder: str, run_date: date = STAGED_RUN_DATE
) -> DataFrame:
    """Quarantine and return the staged customers and sales that fail strict validation, with all rejection reasons."""
    snapshot = Snapshot(spark, folder)
    run = Run(snapshot.warehouse(), get_run_time(run_date))
    rejects = cleaning.get_rejected_records(snapshot.staged())
    return run.warehouse.save("quarantine", run.dated(rejects)).select(
        "entity", "id", "reasons"
    )


def reject_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize rejected row counts and sale amounts by reason, to help prioritize fixes."""
    return cleaning.summarize_reject_reasons(
        cleaning.get_rejected_records(Snapshot(spark, folder).staged())
    )


def expectation_suite(
    spark: SparkSession, folder: str, run_date: date = STAGED_RUN_DATE
) -> DataFrame:
    """Validate the leniently cleaned customers and sales, returning per-rule results and an overall success flag."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse()
    warehouse.commit(
        "expectation_suite",
        suites.build_expectation_changes(
            warehouse, cleaning.clean_lenient(snapshot.staged()), run_date
        ),
    )
    return warehouse.read("expectation_results").drop("run_date")


def create_reprocessing_run(tables: Snapshot, run_date: date = STAGED_RUN_DATE) -> Run:
    """Create a run that extracts all staged data without ingesting a feed."""
    run = Run(tables.warehouse(), get_run_time(run_date))
    stages.extract(run, days=None)
    return run


def _union_entities(customers: DataFrame, sales: DataFrame) -> DataFrame:
    dfs_by_entity = {
        "cliente": customers.select(
            F.col("id_cliente_raw").alias("id"), "id_cliente_raw", *CUSTOMER_FIELDS
        ),
        "venda": sales.withColumnRenamed("id_venda_raw", "id"),
    }
    return union_with_label("entity", dfs_by_entity)
