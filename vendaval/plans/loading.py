"""Insert, upsert and append logic for the curated customers table and the unversioned sales table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.functions.text import fold
from vendaval.operators.keyed import (
    last_per_key,
    lookup_join,
    get_rows_to_insert,
    upsert,
)
from vendaval.operators.numbering import max_id, number_rows, rebase_ids
from vendaval.plans.feed import status_updates
from vendaval.schemas import (
    CUSTOMER_COLUMNS,
    CUSTOMER_FIELDS,
    SALE_COLUMNS,
    SALE_FIELDS,
)


def absent_customers(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the first feed record for each customer whose source id is not yet stored."""
    return get_rows_to_insert(
        stored, feed.select("seq", *CUSTOMER_COLUMNS), "id_cliente", "seq"
    ).drop("seq")


def absent_sales(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the first feed record for each sale whose source id is not yet stored. Later statuses are ignored."""
    return get_rows_to_insert(
        stored, feed.select("seq", *SALE_COLUMNS), "id_venda", "seq"
    ).drop("seq")


def upsert_latest_sales(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert each sale's latest feed record with a recognized status into the stored sales."""
    latest = last_per_key(
        status_updates(feed).select("seq", *SALE_COLUMNS), "id_venda", "seq"
    )
    return upsert(stored, latest.drop("seq"), "id_venda", primary_key=True)


def remap_retired_ids(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace each ``id_cliente`` that matches a ``retired_id`` with the surviving id and flag the row as ``moved``."""
    id_mapping = aliases.select(
        F.col("retired_id").alias("id_cliente"), F.col("id_cliente").alias("_survivor")
    )
    remapped_cols = {
        "id_cliente": F.coalesce("_survivor", "id_cliente"),
        "moved": F.col("_survivor").isNotNull(),
    }
    return (
        df.join(id_mapping, "id_cliente", "left")
        .withColumns(remapped_cols)
        .select(*df.columns, "moved")
    )


def get_new_customers_by_email(
    stored: DataFrame, cleaned: DataFrame, aliases: DataFrame, used_ids: DataFrame
) -> DataFrame:
    """Return cleaned customers whose email is neither stored nor retired, with new ids and their ``id_cliente_raw``.

    Deduplicates by email, keeping the customer with the earliest sale. New ids start above the stored ids and
    ``used_ids`` and are assigned in email order, so reports that break ties by id do not depend on arrival order.
    """
    candidates = cleaned.join(
        _build_retired_email_lookup(aliases),
        fold("email") == F.col("_retired_email"),
        "left_anti",
    )
    numbered = number_rows(
        get_rows_to_insert(stored, candidates, "email", "first_sale"), "email", "number"
    )
    new_id = max_id(stored.select("id_cliente").union(used_ids), "id_cliente") + F.col(
        "number"
    )
    return numbered.select(
        new_id.alias("id_cliente"), *CUSTOMER_FIELDS, "id_cliente_raw"
    )


def with_customer_id(
    sales: DataFrame, customers: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Add the lowest curated ``id_cliente`` matching each cleaned sale's email, falling back to retired emails."""
    email_lookup = customers.groupBy("email").agg(
        F.min("id_cliente").alias("id_cliente")
    )
    matched = lookup_join(sales, email_lookup, "email").withColumn(
        "_retired_email", fold("email")
    )
    matched = lookup_join(
        matched, _build_retired_email_lookup(aliases), "_retired_email"
    )
    return matched.select(
        *sales.columns, F.coalesce("id_cliente", "_survivor").alias("id_cliente")
    )


def get_sales_to_append(
    stored: DataFrame, cleaned: DataFrame, customers: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Build a new sales table row for every cleaned sale, keeping ``id_venda_raw`` for lineage."""
    new_id = max_id(stored, "id_venda") + rebase_ids(cleaned, "id_venda_raw")
    return with_customer_id(cleaned, customers, aliases).select(
        new_id.alias("id_venda"), "id_cliente", *SALE_FIELDS, "id_venda_raw"
    )


def _build_retired_email_lookup(aliases: DataFrame) -> DataFrame:
    return aliases.groupBy(fold("email").alias("_retired_email")).agg(
        F.min("id_cliente").alias("_survivor")
    )
