"""Combine the five weekly report datasets into a single table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.operators.frames import union_with_label

DATASETS = (
    "top_customers",
    "late_orders",
    "top_late_customers",
    "late_by_state",
    "late_by_day",
)


def bundle_datasets(
    datasets: Mapping[str, DataFrame], use_source_ids: bool = True
) -> DataFrame:
    """Union the datasets into a common schema: ``report`` label, ``item`` identifier, name, total and quantity.

    Set ``use_source_ids`` to false when the ids are surrogate keys with no meaning outside their tables. Top customers
    are then identified by rank and late orders by sale key.
    """

    def project_dataset(
        name: str, item: Column, quantity: Column, *extra_cols: str
    ) -> DataFrame:
        return datasets[name].select(
            item.cast("string").alias("item"), *extra_cols, quantity.alias("quantity")
        )

    late_count = F.col("qtd_atrasos")
    customer_key = F.col("id_cliente")
    order_key = F.col("id_venda")
    if not use_source_ids:
        customer_key = F.col("place")
        order_key = F.coalesce(
            F.concat(F.lit("key:"), "sale_key"), F.concat(F.lit("id:"), order_key)
        )
    return union_with_label(
        "report",
        {
            "top_customers": project_dataset(
                "top_customers",
                customer_key,
                F.col("qtd_compras"),
                "nome",
                "total_vendas",
            ),
            "late_orders": project_dataset("late_orders", order_key, F.lit(1), "nome"),
            "top_late_customers": project_dataset(
                "top_late_customers", F.col("nome"), late_count, "nome"
            ),
            "late_by_state": project_dataset(
                "late_by_state", F.col("estado"), late_count
            ),
            "late_by_day": project_dataset(
                "late_by_day", F.col("data_venda"), late_count
            ),
        },
    )
