"""Customer identity resolution based on email addresses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.functions.text import fold, has_text
from vendaval.functions.validity import customer_checks, email_valid, passes_checks
from vendaval.operators.components import connected_components
from vendaval.operators.frames import union_by_name
from vendaval.operators.keyed import lookup_join
from vendaval.operators.similarity import (
    find_edges_within_one_edit,
    find_pairs_within_one_edit,
)
from vendaval.session import materialize


def match_staged_sales(
    staged_sales: DataFrame, staged_customers: DataFrame, customers: DataFrame
) -> DataFrame:
    """Match each staged sale to a curated customer by email. ``match_kind`` gives the match type or failure reason.

    Emails are matched once per staged customer, so the sales need only one join, on a numeric key.
    """

    def get_min_id_by_email(email: Column, join_key: str, output_col: str) -> DataFrame:
        return customers.groupBy(email.alias(join_key)).agg(
            F.min("id_cliente").alias(output_col)
        )

    staged_emails = staged_customers.where(has_text("email")).select(
        "id_cliente_raw", "email", fold("email").alias("folded")
    )
    joined = lookup_join(
        staged_emails, get_min_id_by_email(F.col("email"), "email", "exact"), "email"
    )
    joined = lookup_join(
        joined, get_min_id_by_email(fold("email"), "folded", "normalized"), "folded"
    )
    match_kind = F.when(F.col("exact").isNotNull(), "exact").when(
        F.col("normalized").isNotNull(), "normalized"
    )
    matches = joined.select(
        "id_cliente_raw",
        F.coalesce("exact", "normalized").alias("id_cliente"),
        match_kind.otherwise("unmatched").alias("match_kind"),
    )
    sales = staged_sales.join(matches, "id_cliente_raw", "left").fillna(
        {"match_kind": "no_email"}
    )
    return sales.select("id_venda_raw", "id_cliente_raw", "id_cliente", "match_kind")


def near_duplicates(customers: DataFrame) -> DataFrame:
    """Return pairs of customers with the same name and emails within an edit distance of one."""
    return find_pairs_within_one_edit(
        _normalize_valid_customers(customers), "id_cliente", group="nome", text="email"
    )


def resolve_surviving_ids(customers: DataFrame) -> DataFrame:
    """Map each duplicate ``id_cliente`` to ``kept_id``, the lowest id in its connected component of `near_duplicates`."""
    edges = find_edges_within_one_edit(
        _normalize_valid_customers(customers), "id_cliente", group="nome", text="email"
    )
    return connected_components(edges, "id_low", "id_high").toDF(
        "id_cliente", "kept_id"
    )


def build_identity_clusters(raw_feed: DataFrame) -> DataFrame:
    """Assign each source customer id to a cluster of ids transitively connected by shared emails.

    Ids that share an email are linked to the lowest of them rather than pairwise, so the edge count grows linearly
    even if thousands of customers use the same email.
    """
    raw_emails = (
        raw_feed.where(F.col("id_cliente").isNotNull())
        .select("id_cliente", "email")
        .distinct()
    )
    customer_emails = materialize(
        raw_emails.withColumn("email", F.when(email_valid("email"), fold("email"))),
        "email-uses",
    )
    email_owners = (
        customer_emails.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.min("id_cliente").alias("owner"))
    )
    components = connected_components(
        lookup_join(customer_emails, email_owners, "email", "inner"),
        "id_cliente",
        "owner",
    )
    components = components.withColumnRenamed("node", "id_cliente")

    owned_emails = email_owners.select(F.col("owner").alias("id_cliente"), "email")
    email_counts = (
        union_by_name(customer_emails.select("id_cliente"), owned_emails)
        .groupBy("id_cliente")
        .agg(F.count("email").alias("emails"))
    )
    members = email_counts.join(components, "id_cliente", "left").withColumn(
        "cluster_id", F.coalesce("root", "id_cliente")
    )
    clusters = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"), F.sum("emails").alias("email_count")
    )
    return lookup_join(members, clusters, "cluster_id").select(
        "id_cliente", "cluster_id", "cluster_size", "email_count"
    )


def _normalize_valid_customers(customers: DataFrame) -> DataFrame:
    return customers.where(passes_checks(customer_checks())).withColumns(
        {"nome": fold("nome"), "email": fold("email")}
    )
