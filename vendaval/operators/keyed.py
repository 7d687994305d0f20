"""Key-based deduplication, lookups, inserts and upserts.

Deduplication uses aggregation rather than a window: partial aggregation reduces each key to one row per task before
the shuffle, so a skewed key with a third of all rows costs no more than any other.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.operators.frames import union_by_name

ColumnNames = str | Sequence[str]

INSERTED = "inserted"
UPDATED = "updated"
UNTOUCHED = "untouched"


def to_column_list(names: ColumnNames) -> list[str]:
    """Convert a column name or a sequence of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def sort_key(order_by: ColumnNames) -> Column:
    """Combine the ``order_by`` columns into a single sortable expression."""
    names = to_column_list(order_by)
    return F.col(names[0]) if len(names) == 1 else F.struct(*names)


def first_per_key(
    df: DataFrame,
    key: ColumnNames,
    order_by: ColumnNames,
    *,
    null_keys_apart: bool = False,
) -> DataFrame:
    """Return the full row with the lowest ``order_by`` per key. ``order_by`` must be non-null and unique within a key.

    Rows with a null key form one group, or are all kept if ``null_keys_apart`` is set.
    """
    return _select_row_per_key(
        F.min_by, df, to_column_list(key), order_by, null_keys_apart
    )


def last_per_key(
    df: DataFrame,
    key: ColumnNames,
    order_by: ColumnNames,
    *,
    null_keys_apart: bool = False,
) -> DataFrame:
    """Like `first_per_key`, but return the row with the highest ``order_by``."""
    return _select_row_per_key(
        F.max_by, df, to_column_list(key), order_by, null_keys_apart
    )


def enable_skew_join(df: DataFrame, key: str) -> DataFrame:
    """Let Spark split the skewed partitions of a join on ``key``, where ``df`` is an input or the output of that join.

    Adaptive query execution (AQE) does so only if both sides come directly from a shuffle and the next operator does
    not rely on the join's partitioning. Neither holds next to an aggregation on the same key, unless the key is wrapped
    in an expression.
    """
    return df.withColumn(key, F.greatest(key, key))


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table with at most one row per key.

    Spark broadcasts ``lookup`` if it is small enough, and otherwise splits the skewed partitions of ``df``.
    """
    return df.join(enable_skew_join(lookup, key), key, how)


def get_rows_to_insert(
    target: DataFrame, source: DataFrame, key: str, order_by: ColumnNames
) -> DataFrame:
    """Return the first ``source`` row for each key that is not in ``target``. Rows with a null key are skipped."""
    candidates = first_per_key(source.where(F.col(key).isNotNull()), key, order_by)
    return _anti_join(candidates, target, key).select(*source.columns)


def upsert(
    target: DataFrame, source: DataFrame, key: str, *, primary_key: bool = False
) -> DataFrame:
    """Upsert ``source`` into ``target`` and return the result with each row's ``outcome``.

    ``source`` must have at most one row per key. That row overwrites the shared columns of every matching target row,
    even with nulls. Null keys never match. Source-only columns are populated only on inserted rows.

    If ``primary_key`` is set, a single full join is used. Otherwise ``target`` may be skewed, and because Spark cannot
    split the skewed partitions of a full join, a left join and an anti join are used instead.
    """
    old = target.select(key, F.struct(*target.drop(key).columns).alias("old"))
    new = source.select(key, F.struct(*source.drop(key).columns).alias("new"))
    joined = (
        old.join(new, key, "full")
        if primary_key
        else union_by_name(lookup_join(old, new, key), _anti_join(new, target, key))
    )
    is_inserted = F.col("old").isNull()
    is_untouched = F.col("new").isNull()

    def merge_column(name: str) -> Column:
        if name not in source.columns:
            return F.col("old")[name]
        if name not in target.columns:
            return F.when(is_inserted, F.col("new")[name])
        return F.when(is_untouched, F.col("old")[name]).otherwise(F.col("new")[name])

    names = dict.fromkeys(target.columns + source.columns)
    columns = (
        name if name == key else merge_column(name).alias(name) for name in names
    )
    outcome = (
        F.when(is_inserted, INSERTED).when(is_untouched, UNTOUCHED).otherwise(UPDATED)
    )
    return joined.select(*columns, outcome.alias("outcome"))


def deduplicate_rows(df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate rows that differ only in ``id_col``, keeping the lowest id and adding the group size as ``copies``."""
    value_cols = [name for name in df.columns if name != id_col]
    deduplicated = df.groupBy(*value_cols).agg(
        F.min(id_col).alias(id_col), F.count("*").alias("copies")
    )
    return deduplicated.select(*df.columns, "copies")


def get_removed_duplicates(
    df: DataFrame, deduplicated: DataFrame, id_col: str
) -> DataFrame:
    """Map each ``removed_id`` dropped by `deduplicate_rows` to the ``kept_id`` of the retained row."""
    join_key = F.struct(*(name for name in df.columns if name != id_col)).alias(
        "_content"
    )
    retained = deduplicated.where(F.col("copies") > 1).select(
        join_key, F.col(id_col).alias("kept_id")
    )
    joined = lookup_join(
        df.select(join_key, F.col(id_col).alias("removed_id")),
        retained,
        "_content",
        "inner",
    )
    return joined.where(F.col("removed_id") != F.col("kept_id")).drop("_content")


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: list[str],
    order_by: ColumnNames,
    null_keys_apart: bool,
) -> DataFrame:
    ordering = sort_key(order_by)
    if null_keys_apart:
        null_salts = (F.when(F.col(key).isNull(), ordering) for key in keys)
        return (
            df.groupBy(*keys, *null_salts)
            .agg(agg_func(F.struct(*df.columns), ordering).alias("_row"))
            .select("_row.*")
        )
    payload = F.struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(agg_func(payload, ordering).alias("_row"))
    return deduplicated.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def _anti_join(df: DataFrame, target: DataFrame, key: str) -> DataFrame:
    return df.join(target.select(key).distinct(), key, "left_anti")
