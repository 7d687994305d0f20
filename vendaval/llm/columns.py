"""Shared helpers for operators implemented with native Spark functions."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.session import materialize

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = rf"[^{WHITESPACE_CHARS}]+"

BROADCAST_KEYS_CONF = "spark.vendaval.broadcastKeys"


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it in a loop over an array."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def positions(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def coalesce_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.regexp_count(coalesce_empty(text), F.lit(WORD_PATTERN)).cast("bigint")


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().int % 10**12}"


def broadcast_if_small(df: DataFrame, num_keys: int) -> DataFrame:
    """Broadcast ``df`` if it has few fixed-width keys, to avoid shuffling the text on the other side of the join.

    Above ``spark.vendaval.broadcastKeys`` (default: one million), the join shuffles both sides with the same result.
    """
    return (
        F.broadcast(df)
        if num_keys <= int(df.sparkSession.conf.get(BROADCAST_KEYS_CONF, "1000000"))
        else df
    )


def exclude_ids(docs: DataFrame, doc_id: str, ids: DataFrame) -> DataFrame:
    """Drop rows whose id is in ``ids``, a single-column DataFrame of distinct ids, using a null-safe anti join."""
    join_key = temp_column_name("id")
    excluded_ids = materialize(ids.toDF(join_key), "unwanted")
    return docs.join(
        broadcast_if_small(excluded_ids, excluded_ids.count()),
        F.col(doc_id).eqNullSafe(F.col(join_key)),
        "left_anti",
    )
