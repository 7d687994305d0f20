"""Skew-tolerant ``lag``, ``lead`` and running totals per key.

A window function sends all rows of a key to one task. That works for most keys, so they use a regular window. Hot keys
are instead range-partitioned into consecutive slices. The window runs within each slice, and one summary row per slice
propagates state across slice boundaries. Both paths produce the same result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vendaval.operators.keyed import ColumnNames, to_column_list, sort_key
from vendaval.session import materialize, get_shuffle_partitions

# Session config: the approximate minimum row count for a key to be treated as hot.
HOT_KEY_ROWS_CONF = "spark.vendaval.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 20_000
# Expected number of sampled rows for a key at that threshold.
_SAMPLES_PER_HOT_KEY = 50


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the keys that each exceed half of an average task's rows, so at most two per shuffle partition.

    Counts are estimated from a sample. This is safe because they affect only partitioning, never the result.
    """
    spark = df.sparkSession
    min_rows = int(spark.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))
    max_keys = 2 * get_shuffle_partitions(spark)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    sample_counts = (
        df.select(key)
        .where(F.col(key).isNotNull())
        .sample(fraction, seed=0)
        .rollup(key)
        .count()
    )
    top_counts = dict(
        sample_counts.where(F.col("count") >= min_rows * fraction)
        .orderBy(F.desc("count"))
        .take(max_keys + 1)
    )
    total = top_counts.pop(None, 0)
    return [value for value, count in top_counts.items() if count * max_keys > total]


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. Create one with `of`, add columns, and get the resulting DataFrame with `rows`."""

    key: str
    order: list[str]
    ordinary: DataFrame
    hot_keys: Sequence = ()
    sliced: DataFrame | None = None
    slices_placed: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        order_by: ColumnNames,
        hot_keys: Sequence | None = None,
    ) -> Self:
        """Build a timeline from rows with a non-null ``key``. ``order_by`` must be non-null and unique within a key.

        Pass ``hot_keys`` if they are known, or cheaper to find in another table; otherwise ``df`` is scanned.
        """
        df = df.where(F.col(key).isNotNull())
        order_by = to_column_list(order_by)
        hot_keys = find_hot_keys(df, key) if hot_keys is None else hot_keys
        if not hot_keys:
            return cls(key, order_by, df)
        is_hot = F.col(key).isin(*hot_keys)
        # Spark resamples range boundaries on every execution, so materialize the slices to keep them stable.
        sliced = (
            df.where(is_hot)
            .repartitionByRange(key, *order_by)
            .withColumn("_slice", F.spark_partition_id())
        )
        return cls(
            key, order_by, df.where(~is_hot), hot_keys, materialize(sliced, "hot-keys")
        )

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added so far."""
        return (
            self.ordinary
            if self.sliced is None
            else self.ordinary.unionByName(self.sliced.drop("_slice"))
        )

    def where(self, condition: Column) -> Self:
        """Filter rows by ``condition``. Subsequent operations apply only to the matching rows."""
        return self._each(lambda df: df.where(condition))

    def with_column(self, name: str, value: Column) -> Self:
        """Add a column from a row-level expression."""
        return self._each(lambda df: df.withColumn(name, value))

    def join(self, lookup: DataFrame) -> Self:
        """Left-join a table with at most one row per key. The join and the windows share one shuffle."""
        joined = replace(self, ordinary=self.ordinary.join(lookup, self.key, "left"))
        if self.sliced is None:
            return joined
        hot_key_lookup = F.broadcast(lookup.where(F.col(self.key).isin(*self.hot_keys)))
        return replace(
            joined, sliced=self.sliced.join(hot_key_lookup, self.key, "left")
        )

    def with_previous(self, name: str, value: Column) -> Self:
        """Add ``value`` from the key's previous row (``lag``), or null for its first row."""
        return self._neighbour(name, value, F.lag, F.max_by)

    def with_next(self, name: str, value: Column) -> Self:
        """Add ``value`` from the key's next row (``lead``), or null for its last row."""
        return self._neighbour(name, value, F.lead, F.min_by)

    def with_running_count(self, name: str, condition: Column) -> Self:
        """Add a running count of rows matching ``condition``, including the current row."""
        return self._scan(
            name,
            within=lambda window: F.count_if(condition).over(
                _cumulative_window(window, 0)
            ),
            summary=F.count_if(condition),
            across=lambda window: F.sum("_summary").over(
                _cumulative_window(window, -1)
            ),
            combine=lambda slice_count, offset: slice_count
            + F.coalesce(offset, F.lit(0)),
        )

    def _each(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        sliced = None if self.sliced is None else transform(self.sliced)
        return replace(self, ordinary=transform(self.ordinary), sliced=sliced)

    def _neighbour(
        self, name: str, value: Column, offset_fn: Callable, boundary_agg: Callable
    ) -> Self:
        # Wrap the value in a struct to distinguish a null value from having no adjacent row in the slice.
        wrapped = F.struct(value.alias("value"))
        shifted = self._scan(
            name,
            within=lambda window: offset_fn(wrapped).over(window),
            summary=boundary_agg(wrapped, sort_key(self.order)),
            across=lambda window: offset_fn("_summary").over(window),
            combine=F.coalesce,
        )
        return shifted.with_column(name, F.col(name)["value"])

    def _scan(
        self,
        name: str,
        within: Callable[[WindowSpec], Column],
        summary: Column,
        across: Callable[[WindowSpec], Column],
        combine: Callable[[Column, Column], Column],
    ) -> Self:
        """Add a window column that combines ``within``, run on each slice, with ``across``, run on slice summaries."""
        key_window = Window.partitionBy(self.key)
        windowed = replace(
            self,
            ordinary=self.ordinary.withColumn(
                name, within(key_window.orderBy(*self.order))
            ),
        )
        if self.sliced is None:
            return windowed
        slice_keys = [self.key, "_slice"]
        summaries = self.sliced.groupBy(*slice_keys).agg(summary.alias("_summary"))
        # Safe to broadcast: at most one row per hot key plus one per shuffle partition.
        boundary_state = F.broadcast(
            summaries.select(
                *slice_keys, across(key_window.orderBy("_slice")).alias("_carried")
            )
        )
        value = combine(
            within(Window.partitionBy(*slice_keys).orderBy(*self.order)),
            F.col("_carried"),
        )
        sliced = (
            self._one_slice_per_task()
            .join(boundary_state, slice_keys)
            .withColumn(name, value)
            .drop("_carried")
        )
        return replace(windowed, sliced=sliced, slices_placed=True)

    def _one_slice_per_task(self) -> DataFrame:
        """Repartition by slice id if needed. Hash partitioning would overload some tasks and leave others idle."""
        num_partitions = get_shuffle_partitions(self.sliced.sparkSession)
        return (
            self.sliced
            if self.slices_placed
            else self.sliced.repartitionById(num_partitions, "_slice")
        )


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)
