"""Generate surrogate keys without moving all rows to a single partition, as a global ``row_number`` would.

The ids depend only on the data, so a retried task produces the same ids.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendaval.operators.keyed import ColumnNames, to_column_list
from vendaval.session import materialize

# `number_by_position` looks for contiguous ranges in blocks of 2**26 positions, and falls back to sorting if the number
# of blocks or ranges exceeds these limits.
_BLOCK_BITS = 26
_MAX_BLOCKS = 50_000
_MAX_RUNS = 64


def max_id(df: DataFrame, id_col: str) -> Column:
    """Return the maximum id, or 0 for an empty DataFrame, as a scalar subquery."""
    return df.agg(F.coalesce(F.max(id_col), F.lit(0))).scalar()


def rebase_ids(source: DataFrame, id_col: str) -> Column:
    """Offset ``id_col`` so that its minimum in ``source`` becomes 1.

    For rows that already have a generated id, this produces new ids in the same order without a shuffle. Filtered-out
    rows leave gaps, as in a database sequence.
    """
    return F.col(id_col) - source.agg(F.min(id_col)).scalar() + 1


def number_rows(df: DataFrame, order_by: ColumnNames, output_col: str) -> DataFrame:
    """Assign consecutive row numbers starting at 1, ordered by ``order_by``, which must be unique.

    The sorted rows are materialized with their partition id and position within the partition. Each partition's offset
    is then computed from the cumulative partition sizes, which take only one row per partition.
    """
    indexed = df.orderBy(*to_column_list(order_by)).withColumns(
        {"_slice": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
    )
    indexed = materialize(indexed, "numbered")
    partition_stats = indexed.groupBy("_slice").agg(
        F.count("*").alias("size"), F.max("_place").alias("last_place")
    )
    cumulative_count = F.sum("size").over(Window.orderBy("_slice"))
    offsets = partition_stats.select(
        "_slice", (cumulative_count - F.col("last_place")).alias("_offset")
    )
    joined = indexed.join(F.broadcast(offsets), "_slice")
    return joined.select(
        *df.columns, (F.col("_place") + F.col("_offset")).alias(output_col)
    )


def number_by_position(df: DataFrame, position_col: str, output_col: str) -> DataFrame:
    """Like `number_rows` for a unique integer column, but avoid the shuffle if its values form a few contiguous ranges.

    This is typical of feeds, whose lines are numbered consecutively within each delivery.
    """
    ranges = _find_contiguous_ranges(df, position_col)
    if ranges is None:
        return number_rows(df, position_col, output_col)
    row_number, offset = F.lit(None).cast("bigint"), 0
    for start, end in ranges:
        row_number = F.when(
            F.col(position_col) >= start, F.col(position_col) - start + offset + 1
        ).otherwise(row_number)
        offset += end - start + 1
    return df.withColumn(output_col, row_number)


def _find_contiguous_ranges(
    df: DataFrame, position_col: str
) -> list[tuple[int, int]] | None:
    blocks = (
        df.groupBy(F.shiftright(position_col, _BLOCK_BITS))
        .agg(F.min(position_col), F.max(position_col), F.count("*"))
        .take(_MAX_BLOCKS + 1)
    )
    ranges: list[tuple[int, int]] = []
    for _, start, end, row_count in sorted(blocks):
        if end - start + 1 != row_count:
            return None
        is_adjacent = ranges and ranges[-1][1] + 1 == start
        ranges.append((ranges.pop()[0] if is_adjacent else start, end))
    return ranges if len(blocks) <= _MAX_BLOCKS and len(ranges) <= _MAX_RUNS else None
