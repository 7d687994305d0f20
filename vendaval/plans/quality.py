"""Data quality rule suites for customers, sales and the feed."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendaval.operators.expectations import (
    Suite,
    between,
    match_regex,
    not_null,
    of_type,
)
from vendaval.operators.frames import union_by_name

# Required email pattern and plausible range for sale amounts.
EMAIL_RULE = match_regex("email", r"[^@]+@[^@]+\.[^@]+")
AMOUNT_RULE = between("valor_venda", 0, 100_000)

CUSTOMER_SUITE = Suite("clientes_suite", (not_null("nome"), EMAIL_RULE))
SALES_SUITE = Suite(
    "vendas_suite",
    (not_null("id_cliente_raw"), AMOUNT_RULE, of_type("data_venda", "date")),
)

# The same rules for the typed feed, checked before default values can mask invalid data.
FEED_SUITE = Suite(
    "feed_suite",
    (
        not_null("nome").named("nome_not_null"),
        not_null("id_cliente").named("id_cliente_not_null"),
        EMAIL_RULE.named("email_regex"),
        AMOUNT_RULE.named("valor_between"),
        not_null("data_venda").named("data_is_date"),
    ),
)


def verdict(validations: Iterable[tuple[Suite, DataFrame]]) -> DataFrame:
    """Run each suite on its table and return one row per rule. ``all_success`` is true if every rule passed."""
    results = union_by_name(*(suite.check(table) for suite, table in validations))
    all_success = F.bool_and("success").over(Window.partitionBy())
    return results.select(
        "suite",
        "rule_name",
        "column_name",
        "total_rows",
        "unexpected_rows",
        "success",
        all_success.alias("all_success"),
    )


def validate_deliveries(feed: DataFrame, suite: Suite = FEED_SUITE) -> DataFrame:
    """Validate the feed and return one result row per delivery and rule."""
    return suite.check(feed, per=["run_date"]).select(
        "run_date",
        "rule_name",
        "checked_rows",
        "unexpected_rows",
        "unexpected_share",
        "success",
    )
