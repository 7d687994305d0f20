"""Staging layer transformations. Every feed line is retained, even if invalid, so it can be repaired later."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.functions.text import has_text, state_code
from vendaval.functions.validity import email_present
from vendaval.operators.keyed import last_per_key, lookup_join, upsert
from vendaval.operators.numbering import max_id, number_by_position
from vendaval.schemas import CUSTOMER_FIELDS, SALE_FIELDS

EXTRACT_COLUMNS = (
    "id_venda_raw",
    "id_cliente_raw",
    *CUSTOMER_FIELDS,
    *SALE_FIELDS,
    "sale_key",
)


def number_lines(feed: DataFrame) -> DataFrame:
    """Add ``line_no`` to a typed feed in arrival order. Staging ids are derived from it."""
    return number_by_position(feed, "seq", "line_no")


def deduplicate_customers(lines: DataFrame) -> DataFrame:
    """Deduplicate on all customer fields, keeping the ``seq`` and ``line_no`` of the first occurrence."""
    return lines.groupBy(*CUSTOMER_FIELDS).agg(
        F.min("seq").alias("seq"), F.min("line_no").alias("line_no")
    )


def max_customer_id(customers: DataFrame, sales: DataFrame) -> Column:
    """Return the highest customer staging id, including ids referenced only by staged sales."""
    return max_id(
        customers.select("id_cliente_raw").union(sales.select("id_cliente_raw")),
        "id_cliente_raw",
    )


def upsert_customers(stored: DataFrame, lines: DataFrame, last_id: Column) -> DataFrame:
    """Upsert a batch into the staged customers, adding each row's ``outcome`` and, for inserts, its source ``seq``.

    Rows are matched on exact email. The latest distinct combination of fields is kept per email, ordered by first
    occurrence, so cities A, B, A resolve to B. Customers without an email cannot be matched and are always inserted.
    New ids are greater than ``last_id``.
    """
    latest = last_per_key(
        deduplicate_customers(lines), "email", "seq", null_keys_apart=True
    )
    batch = latest.withColumns(
        {"estado": state_code("estado"), "flag_valid": email_present("email")}
    )
    staging_id = F.coalesce("id_cliente_raw", last_id + F.col("line_no"))
    return (
        upsert(stored, batch, "email")
        .withColumn("id_cliente_raw", staging_id)
        .drop("line_no")
    )


def new_sales(stored: DataFrame, lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Build one staged sale per line, with an id above the stored maximum and a customer matched by exact email."""
    email_lookup = (
        customers.where(has_text("email"))
        .groupBy("email")
        .agg(F.min("id_cliente_raw").alias("id_cliente_raw"))
    )
    return lookup_join(lines, email_lookup, "email").select(
        (max_id(stored, "id_venda_raw") + F.col("line_no")).alias("id_venda_raw"),
        "id_cliente_raw",
        *SALE_FIELDS,
        F.col("id_cliente_raw").isNotNull().alias("flag_valid"),
        F.col("id_venda").cast("string").alias("sale_key"),
        "seq",
    )


def extract(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Left-join staged sales to customer details. Unmatched sales have ``has_customer`` set to false."""
    details = customers.select(
        "id_cliente_raw", *CUSTOMER_FIELDS, F.lit(True).alias("found")
    )
    joined = sales.join(details, "id_cliente_raw", "left")
    return joined.select(
        *EXTRACT_COLUMNS, F.col("found").isNotNull().alias("has_customer")
    )
