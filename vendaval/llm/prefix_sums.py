"""Distributed prefix sums over groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendaval.llm.columns import temp_column_name
from vendaval.session import get_shuffle_partitions


def hash_range(spark: SparkSession, key: Column) -> Column:
    """Map a 64-bit hash to an equal-width range, with a few ranges per shuffle partition.

    Hashes are uniformly distributed, so the ranges need no sampling and are deterministic across runs and task retries.
    """
    return F.shiftright(key, 64 - (2 * get_shuffle_partitions(spark)).bit_length())


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    *,
    group: Column,
    key_range: Column,
    order: Sequence[Column]
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` within each ``group``. Nulls form their own group.

    Rows are ordered by ``key_range`` and then by ``order``. Each range is sorted and summed independently, then offset
    by the totals of the preceding ranges, so no task processes more of a group than one range or one row per range.
    ``df`` is scanned twice and must return the same rows both times.
    """
    partition_col = temp_column_name("cell")
    offset_col = temp_column_name("carried")
    keyed = df.withColumn(
        partition_col, F.struct(group.alias("group"), key_range.alias("range"))
    )
    totals = keyed.groupBy(partition_col).agg(F.sum(value).alias("total"))
    group_window = Window.partitionBy(F.col(partition_col)["group"]).orderBy(
        F.col(partition_col)["range"]
    )
    offsets = totals.select(
        partition_col,
        _exclusive_prefix_sum(F.col("total"), group_window).alias(offset_col),
    )
    local_sum = _exclusive_prefix_sum(
        value, Window.partitionBy(partition_col).orderBy(*order)
    )
    return (
        keyed.join(offsets, partition_col)
        .withColumn(output_col, F.col(offset_col) + local_sum)
        .drop(partition_col, offset_col)
    )


def _exclusive_prefix_sum(value: Column, window) -> Column:
    return F.coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
