"""Per-sale state tables and running totals for the streaming queries.

A sale can be resent at any time, so no watermark could ever evict its state. State is therefore stored in append-only
tables rather than Spark's state store. The tables are sorted by sale id, and since ids increase over time, filtering on
a micro-batch's id range lets the scan skip most of the data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.operators.keyed import last_per_key, lookup_join, enable_skew_join
from vendaval.sources.warehouse import Part, Warehouse

ARRIVAL_ORDER = ("run_date", "seq")
COMPACTION_THRESHOLD = 32

# Maps each state table to the ordering columns that pick a sale's latest row. Empty means compaction keeps all rows.
_STATE_TABLES = {
    "sale_states": ("seq",),
    "booked_sales": ARRIVAL_ORDER,
    "counted_sales": (),
    "status_events": (),
}


def write_state(warehouse: Warehouse, table_name: str, df: DataFrame) -> Part:
    """Write rows for a state table, to be committed with the micro-batch's output."""
    return warehouse.write(table_name, df.sortWithinPartitions("id_venda"))


def lookup_state(state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the rows of a large state table whose sale ids appear in a materialized micro-batch.

    Only the batch's id range is read. Spark knows the size of a materialized batch, and broadcasts it if it is small.
    """
    min_id, max_id = batch_df.agg(F.min("id_venda"), F.max("id_venda")).first()
    in_range = state_df.where(F.col("id_venda").between(F.lit(min_id), F.lit(max_id)))
    return enable_skew_join(
        lookup_join(
            in_range, batch_df.select("id_venda").distinct(), "id_venda", "left_semi"
        ),
        "id_venda",
    )


def compact_state_tables(warehouse: Warehouse, max_parts: int = 1) -> None:
    """Compact each state table with more than ``max_parts`` parts, sorting by sale id and dropping superseded rows."""
    for table_name, order_by in _STATE_TABLES.items():
        if len(warehouse.locations(table_name)) > max_parts:
            df = warehouse.read(table_name)
            warehouse.save(
                table_name,
                (last_per_key(df, "id_venda", order_by) if order_by else df).orderBy(
                    "id_venda"
                ),
            )


def update_totals(
    totals: DataFrame, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the totals per key after adding ``deltas``, which may be negative."""
    sums = (
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in totals.dtypes
        if name not in keys
    )
    return totals.unionByName(deltas).groupBy(*keys).agg(*sums)
