"""Helpers for creating and combining DataFrames."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given DDL schema that the optimizer knows to be empty."""
    fields = StructType.fromDDL(schema)
    return (
        spark.range(1)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in fields)
        )
        .limit(0)
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str | bool, DataFrame]) -> DataFrame:
    """Like `union_by_name`, but prepend ``label_col`` to identify each row's source DataFrame."""
    return union_by_name(
        *(df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items())
    )


def count_rows(dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row with a row-count column for each named DataFrame, computed in a single Spark job."""
    labels = union_with_label("table", {name: df.select() for name, df in dfs.items()})
    return labels.agg(*(F.count_if(F.col("table") == name).alias(name) for name in dfs))


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but block predicate pushdown for expensive columns that are filtered on later.

    Spark pushes a filter below a projection by inlining the expressions, so they would be evaluated more than once.
    It cannot push such a filter below a generator, and this generator yields exactly one row per input row.
    """
    generator = F.inline(
        F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
    )
    return df.select(*df.drop(*columns).columns, generator).select(
        *dict.fromkeys([*df.columns, *columns])
    )
