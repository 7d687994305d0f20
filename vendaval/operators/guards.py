"""Fail-fast checks that stop a job before it writes any output."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.errors import EmptyInputError, MissingColumnsError, MissingValuesError


def require_columns(
    columns: Iterable[str], required: Iterable[str], dataset_name: str
) -> None:
    """Raise if a required column is missing. Names must match exactly; order and extra columns are ignored."""
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(
            f"Columns missing from {dataset_name}: {', '.join(missing)}"
        )


def require_rows(df: DataFrame, dataset_name: str) -> None:
    """Raise if the DataFrame is empty."""
    if df.isEmpty():
        raise EmptyInputError(f"No rows in {dataset_name}")


def require_not_null(df: DataFrame, column: str, dataset_name: str) -> None:
    """Raise if the column is missing or contains nulls."""
    require_columns(df.columns, [column], dataset_name)
    if not df.where(F.col(column).isNull()).isEmpty():
        raise MissingValuesError(f"Rows without {column} in {dataset_name}")
