"""Row-level validation checks. Checks never return null, so every row is either valid or rejected."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from vendaval.functions.status import STATUS_SYNONYMS, map_status
from vendaval.functions.text import as_column, fold, has_text

Checks = Mapping[str, Column]


def email_present(email: Column | str) -> Column:
    """Check that the email is not null, blank or ``nan``."""
    return F.coalesce(~fold(email).isin("", "nan"), F.lit(False))


def email_valid(email: Column | str) -> Column:
    """Check that the email contains an ``@``."""
    return F.coalesce(as_column(email).contains("@"), F.lit(False))


def amount_valid(amount: Column | str) -> Column:
    """Check that the amount is non-null and non-negative."""
    return F.coalesce(as_column(amount) >= 0, F.lit(False))


def customer_checks() -> dict[str, Column]:
    """Return the validation checks for customer fields, keyed by rejection reason."""
    return {"bad_email": email_valid("email"), "bad_name": has_text("nome")}


def sale_checks(synonyms: Mapping[str, str] = STATUS_SYNONYMS) -> dict[str, Column]:
    """Return the validation checks for parsed sale fields, keyed by rejection reason."""
    return {
        "bad_status": map_status(synonyms=synonyms).isNotNull(),
        "bad_date": F.col("data_venda").isNotNull(),
        "bad_amount": amount_valid("valor_venda"),
    }


def passes_checks(checks: Checks) -> Column:
    """Return whether all checks pass."""
    return reduce(and_, checks.values())


def reasons(checks: Checks) -> Column:
    """Return the comma-separated rejection reasons in check order, or null if all checks pass."""
    failures = (F.when(~is_valid, reason) for reason, is_valid in checks.items())
    return F.nullif(F.concat_ws(",", *failures), F.lit(""))
