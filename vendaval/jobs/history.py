"""Jobs that create, update and repair the SCD Type 2 history tables. Each job returns the table it wrote."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.errors import JobError
from vendaval.operators.numbering import max_id
from vendaval.operators.versions import roll_back
from vendaval.plans.history import (
    SALES_HISTORY,
    address_history,
    amount_history,
    build_versions_from_feed,
)
from vendaval.plans.loading import remap_retired_ids
from vendaval.session import materialize, scratch_scope
from vendaval.sources.warehouse import Changes, Warehouse


def known_versions(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Materialize the stored versions needed for a batch's sale keys. The rest of the load works on this subset.

    A closed version only provides its key's high-water mark in staging, so those predating the batch are excluded.
    """
    required_columns = (
        "sale_key",
        "id_venda",
        "data_venda",
        "status_pedido",
        "is_current",
        "raw_sale_id",
    )
    is_relevant = F.col("is_current")
    if "id_venda_raw" in batch.columns:
        is_relevant |= F.col("raw_sale_id") >= batch.agg(F.min("id_venda_raw")).scalar()
    versions = (
        warehouse.read("vendas_hist").where(is_relevant).select(*required_columns)
    )
    return materialize(SALES_HISTORY.about(versions, batch), "known-versions")


def get_max_version_id(warehouse: Warehouse) -> Column:
    """Return the maximum id in ``vendas_hist``."""
    return max_id(warehouse.read("vendas_hist"), "id_venda")


def build_scd2_changes(
    warehouse: Warehouse,
    existing: DataFrame,
    new_versions: DataFrame,
    gather: bool | Column = True,
) -> Changes:
    """Build a change set that appends ``new_versions`` to ``vendas_hist`` and closes superseded ``existing`` versions.

    Only the month partitions containing a superseded version are rewritten. For ``gather``, see `Warehouse.write`.
    """
    part = warehouse.write("vendas_hist", new_versions, gather=gather)
    new_versions = warehouse.read_part(part)
    affected_months, unchanged_months = warehouse.split(
        "vendas_hist", SALES_HISTORY.superseded(existing, new_versions)
    )
    return Changes(
        replace={
            "vendas_hist": SALES_HISTORY.close_versions(affected_months, new_versions)
        },
        keep={"vendas_hist": unchanged_months},
        append={"vendas_hist": part},
    )


def merge_deliveries(
    warehouse: Warehouse, feed: DataFrame, batch_name: str
) -> DataFrame:
    """Merge status changes from any number of parsed deliveries into ``vendas_hist``, once per ``batch_name``."""
    step = f"merge_deliveries/{batch_name}"
    if not warehouse.finished(step):
        with scratch_scope(warehouse.spark):
            existing = known_versions(
                warehouse,
                feed.select(F.col("id_venda").cast("string").alias("sale_key")),
            )
            remapped_feed = remap_retired_ids(feed, warehouse.read("customer_aliases"))
            new_versions = build_versions_from_feed(
                existing, remapped_feed, get_max_version_id(warehouse)
            )
            warehouse.commit(
                step, build_scd2_changes(warehouse, existing, new_versions)
            )
    return warehouse.read("vendas_hist")


def require_empty_history(warehouse: Warehouse) -> None:
    """Raise `JobError` if ``vendas_hist`` is not empty, to prevent data loss."""
    if not warehouse.read("vendas_hist").isEmpty():
        raise JobError(
            f"{warehouse.root.path} has a sales history already, which is never replaced"
        )


def bootstrap_history(warehouse: Warehouse, effective_date: date) -> DataFrame:
    """Initialize an empty ``vendas_hist`` from ``vendas``, with every sale current as of ``effective_date``."""
    require_empty_history(warehouse)
    return warehouse.save(
        "vendas_hist", SALES_HISTORY.bootstrap(warehouse.read("vendas"), effective_date)
    )


def compact_history(warehouse: Warehouse) -> DataFrame:
    """Drop versions in ``vendas_hist`` that were never in effect, and merge adjacent ones with the same status."""
    return warehouse.save(
        "vendas_hist",
        SALES_HISTORY.compact(warehouse.read("vendas_hist"), "raw_sale_id"),
    )


def repair_history(warehouse: Warehouse) -> DataFrame:
    """Recompute the end dates and current flags in ``vendas_hist`` so that it passes its audit."""
    return warehouse.save(
        "vendas_hist", SALES_HISTORY.repair(warehouse.read("vendas_hist"))
    )


def roll_back_history(warehouse: Warehouse, cutoff_date: date) -> DataFrame:
    """Roll back every load of ``vendas_hist`` after ``cutoff_date``.

    The rows remain in staging, so the next run reloads the recent ones. To remove a bad delivery, reprocess it.
    """
    return warehouse.save(
        "vendas_hist", roll_back(warehouse.read("vendas_hist"), cutoff_date)
    )


def build_amount_history(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Rebuild ``amount_history`` from the full parsed feed."""
    return warehouse.save("amount_history", amount_history(feed))


def build_address_history(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Rebuild ``address_history`` from the full parsed feed."""
    return warehouse.save("address_history", address_history(feed))
