"""Identity management for curated customers: id assignment and deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.operators.frames import union_by_name
from vendaval.plans import identity, loading
from vendaval.schemas import CUSTOMER_FIELDS
from vendaval.session import scratch_scope
from vendaval.sources.warehouse import Changes, Warehouse

_REFERENCING_TABLES = ("vendas", "vendas_hist")


def build_customer_inserts(
    warehouse: Warehouse, cleaned_customers: DataFrame
) -> Changes:
    """Build a change set that appends to ``clientes`` the cleaned customers whose email is neither stored nor retired.

    New ids start above every id that is retired or referenced by a sale, so existing sales are never misattributed.
    """
    aliases = warehouse.read("customer_aliases")
    reserved_ids = union_by_name(
        aliases.select(F.col("retired_id").alias("id_cliente")),
        *(warehouse.read(table).select("id_cliente") for table in _REFERENCING_TABLES),
    )
    inserts = loading.get_new_customers_by_email(
        warehouse.read("clientes"), cleaned_customers, aliases, reserved_ids
    )
    return Changes(append={"clientes": inserts})


def merge_duplicates(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Merge each connected group of near-duplicate customers into its lowest id, atomically across curated tables.

    The other records move to ``customer_aliases``, which later loads use to resolve a retired id or email to the
    surviving customer. Returns the written tables by name. In the sales tables, ``moved`` flags reassigned rows.
    """
    with scratch_scope(warehouse.spark):
        customers = warehouse.read("clientes")
        retired = customers.join(
            identity.resolve_surviving_ids(customers), "id_cliente"
        ).select(
            F.col("id_cliente").alias("retired_id"),
            F.col("kept_id").alias("id_cliente"),
            *CUSTOMER_FIELDS,
        )
        part = warehouse.write("customer_aliases", retired)
        retired = warehouse.read_part(part)
        remapped = {
            table: loading.remap_retired_ids(warehouse.read(table), retired)
            for table in (*_REFERENCING_TABLES, "customer_aliases")
        }
        survivors = customers.join(
            retired.select(F.col("retired_id").alias("id_cliente")),
            "id_cliente",
            "left_anti",
        )
        changes = Changes(
            replace={"clientes": survivors, **remapped},
            append={"customer_aliases": part},
        )
        warehouse.commit("merge_duplicates", changes)
    sales = {
        table: warehouse.replaced_by("merge_duplicates", table)
        for table in _REFERENCING_TABLES
    }
    return {
        table: warehouse.read(table) for table in ("clientes", "customer_aliases")
    } | sales
