"""Extract cleaning: lenient mode fills defaults and flags missing values, while strict mode drops invalid rows.

The modes must not be chained, because a status can be mapped only once. The extract is denormalized, with customer
details on every sale, so each sale is validated from its own row without a join.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.functions.status import STATUS_SYNONYMS, map_status, coalesce_unknown
from vendaval.functions.text import fold, has_text, state_code, strip, title_case
from vendaval.functions.validity import (
    Checks,
    customer_checks,
    passes_checks,
    reasons,
    sale_checks,
)
from vendaval.operators.frames import union_by_name, union_with_label
from vendaval.operators.keyed import enable_skew_join
from vendaval.schemas import CUSTOMER_FIELDS, SALE_FIELDS, TOTAL_TYPE

# Defaults for a missing name, email and city.
DEFAULT_NAME = "Nome Desconhecido"
DEFAULT_EMAIL = "sem_email@dominio.com"
DEFAULT_CITY = "Desconhecido"


class CleanedTables(NamedTuple):
    """Cleaned customers, each with the id of its ``first_sale``, and cleaned sales, each with its customer's email."""

    customers: DataFrame
    sales: DataFrame


def sale_key() -> Column:
    """Return the key that identifies a staged sale across resends: its source id, falling back to its staging id."""
    return F.when(has_text("sale_key"), strip("sale_key")).otherwise(
        F.concat(F.lit("raw-"), F.col("id_venda_raw"))
    )


def clean_lenient(
    extract: DataFrame, synonyms: Mapping[str, str] = STATUS_SYNONYMS
) -> CleanedTables:
    """Fill defaults and flag missing amounts and dates. Only sales without a customer id are dropped."""
    email = F.coalesce("email", F.lit(DEFAULT_EMAIL))
    customers = _get_distinct_customers(extract).withColumns(
        {
            "nome": title_case(F.coalesce("nome", F.lit(DEFAULT_NAME))),
            "email": email,
            "estado": coalesce_unknown("estado"),
        }
    )
    sales = extract.where(F.col("id_cliente_raw").isNotNull()).select(
        "id_venda_raw",
        "id_cliente_raw",
        email.alias("email"),
        "data_venda",
        "valor_venda",
        coalesce_unknown(map_status(synonyms=synonyms)).alias("status_pedido"),
        F.col("valor_venda").isNull().alias("venda_incompleta"),
        F.col("data_venda").isNull().alias("data_venda_invalida"),
    )
    return CleanedTables(customers, sales)


def clean_strict(
    extract: DataFrame, synonyms: Mapping[str, str] = STATUS_SYNONYMS
) -> CleanedTables:
    """Standardize valid customers and their valid sales. `get_rejected_records` returns the rest."""
    customers = _get_distinct_customers(extract).where(passes_checks(customer_checks()))
    standardized_columns = {
        "nome": title_case("nome"),
        "email": fold("email"),
        "cidade": F.coalesce(strip("cidade"), F.lit(DEFAULT_CITY)),
        "estado": state_code("estado"),
    }
    sales = extract.where(passes_checks(_staged_sale_checks(synonyms))).select(
        "id_venda_raw",
        "id_cliente_raw",
        standardized_columns["email"].alias("email"),
        "data_venda",
        "valor_venda",
        map_status(synonyms=synonyms).alias("status_pedido"),
        sale_key().alias("sale_key"),
    )
    return CleanedTables(customers.withColumns(standardized_columns), sales)


def get_rejected_records(
    extract: DataFrame,
    undated_sales: DataFrame | None = None,
    synonyms: Mapping[str, str] = STATUS_SYNONYMS,
) -> DataFrame:
    """Return the customers and sales rejected by `clean_strict`, with their original values and all ``reasons``.

    ``undated_sales`` adds sales that the extract's date filter excludes from validation. It has the extract's schema.
    """

    def select_invalid_rows(
        df: DataFrame, id_col: str, checks: Checks, *extra_columns: str
    ) -> DataFrame:
        source_columns = ("id_cliente_raw", *CUSTOMER_FIELDS, *extra_columns)
        invalid_rows = df.where(~passes_checks(checks))
        return invalid_rows.select(
            F.col(id_col).alias("id"), reasons(checks).alias("reasons"), *source_columns
        )

    sales = extract if undated_sales is None else extract.unionByName(undated_sales)
    return union_with_label(
        "entity",
        {
            "cliente": select_invalid_rows(
                _get_distinct_customers(extract.where("has_customer")),
                "id_cliente_raw",
                customer_checks(),
            ),
            "venda": select_invalid_rows(
                sales,
                "id_venda_raw",
                _staged_sale_checks(synonyms),
                *SALE_FIELDS,
                "sale_key"
            ),
        },
    )


def summarize_reject_reasons(rejected: DataFrame) -> DataFrame:
    """Summarize `get_rejected_records` by reason: rows, excluded sales and amount, and what fixing it alone recovers.

    Rejecting a customer also excludes that customer's sales. A sale with several reasons counts towards each of them.
    """
    amount = F.col("valor_venda")
    sales = rejected.where(F.col("entity") == "venda")
    customer_totals = sales.groupBy("id_cliente_raw").agg(
        F.count("*").alias("sales"),
        F.sum(amount).alias("amount"),
        F.sum(F.when(F.col("reasons") == "bad_customer", amount)).alias(
            "otherwise_valid"
        ),
    )
    rejected_with_totals = union_by_name(
        rejected.where(F.col("entity") == "cliente").join(
            customer_totals, "id_cliente_raw", "left"
        ),
        sales.withColumns(
            {"sales": F.lit(1), "amount": amount, "otherwise_valid": amount}
        ),
    )
    is_only_reason = F.col("reason") == F.col("reasons")
    return (
        rejected_with_totals.withColumn("reason", F.explode(F.split("reasons", ",")))
        .groupBy("entity", "reason")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("sales").alias("sale_count"),
            F.sum("amount").cast(TOTAL_TYPE).alias("total_amount"),
            F.count_if(is_only_reason).alias("only_reason_rows"),
            F.sum(F.when(is_only_reason, F.col("otherwise_valid")))
            .cast(TOTAL_TYPE)
            .alias("only_reason_amount"),
        )
    )


def _get_distinct_customers(extract: DataFrame) -> DataFrame:
    by_customer = enable_skew_join(extract, "id_cliente_raw").groupBy(
        "id_cliente_raw", *CUSTOMER_FIELDS
    )
    return by_customer.agg(F.min("id_venda_raw").alias("first_sale"))


def _staged_sale_checks(synonyms: Mapping[str, str]) -> Checks:
    return {**sale_checks(synonyms), "bad_customer": passes_checks(customer_checks())}
