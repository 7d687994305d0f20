"""Audits of the stored tables: key violations, mismatches between layers, and duplicate customers."""

from pyspark.sql import DataFrame, SparkSession

from vendaval.operators.frames import union_with_label
from vendaval.plans import identity, table_audits
from vendaval.plans.history import SALES_HISTORY
from vendaval.queries.snapshot import Snapshot


def expect_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate customer emails and sales with multiple current versions. Parquet cannot enforce uniqueness."""
    tables = Snapshot(spark, folder)
    return table_audits.find_uniqueness_violations(
        tables["clientes"], tables["clientes_raw"], tables["vendas_hist"]
    )


def scd2_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find SCD Type 2 violations in the sales history: gaps, overlaps, reversed dates and incorrect current flags."""
    return SALES_HISTORY.audit(Snapshot(spark, folder)["vendas_hist"])


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize sales with no matching customer in each layer, including the amount excluded from reports."""
    tables = Snapshot(spark, folder)
    orphans = {
        "vendas_raw": table_audits.summarize_orphan_sales(
            tables["vendas_raw"], tables["clientes_raw"], "id_cliente_raw"
        ),
        "vendas": table_audits.summarize_orphan_sales(
            tables["vendas"], tables["clientes"], "id_cliente"
        ),
        "vendas_hist": table_audits.summarize_orphan_sales(
            tables["vendas_hist"], tables["clientes"], "id_cliente"
        ),
    }
    return union_with_label("table_name", orphans)


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each sale's latest staged status with its current version to find changes missing from the history."""
    tables = Snapshot(spark, folder)
    return table_audits.reconcile_layers(tables["vendas_raw"], tables["vendas_hist"])


def report_version_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers whose late count or revenue is wrong if a report does not filter to current versions."""
    tables = Snapshot(spark, folder)
    return table_audits.find_version_drift(tables["clientes"], tables["vendas_hist"])


def remap_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Match each staged sale to a curated customer, showing which sales an exact email join would drop."""
    tables = Snapshot(spark, folder)
    return identity.match_staged_sales(
        tables["vendas_raw"], tables["clientes_raw"], tables["clientes"]
    )


def near_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicate pairs of curated customers: the same name, and emails that differ by at most a typo."""
    return identity.near_duplicates(Snapshot(spark, folder)["clientes"])


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster source customer ids that are linked directly or transitively by shared emails."""
    return identity.build_identity_clusters(Snapshot(spark, folder)["novas_vendas"])
