"""Parse the raw feed into typed columns and extract its status updates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.functions.parsing import (
    ISO,
    DateFormat,
    date_format_name,
    parse_date,
    parse_feed_fields,
)
from vendaval.functions.status import STATUS_SYNONYMS, map_status, coalesce_unknown
from vendaval.operators.frames import with_columns_no_pushdown


def parse_feed(
    raw_feed: DataFrame, date_formats: Sequence[DateFormat] = (ISO,)
) -> DataFrame:
    """Parse the feed into typed columns, keeping every row. ``date_invalid`` and ``amount_missing`` flag nulls."""
    flags = {
        "date_invalid": F.col("data_venda").isNull(),
        "amount_missing": F.col("valor_venda").isNull(),
    }
    return raw_feed.withColumns(parse_feed_fields(date_formats)).withColumns(flags)


def recover_dates(raw_feed: DataFrame, date_formats: Sequence[DateFormat]) -> DataFrame:
    """Parse each row's sale date using ``date_formats`` and report which format matched."""
    return raw_feed.select(
        "seq",
        parse_date("data_venda", date_formats).alias("data_venda"),
        date_format_name("data_venda", date_formats).alias("date_format"),
    )


def status_updates(
    feed: DataFrame, synonyms: Mapping[str, str] = STATUS_SYNONYMS
) -> DataFrame:
    """Return the rows with a sale id and a recognized status, mapped to its canonical value."""
    mapped = with_columns_no_pushdown(
        feed, {"status_pedido": map_status(synonyms=synonyms)}
    )
    return mapped.where(
        F.col("id_venda").isNotNull() & F.col("status_pedido").isNotNull()
    )


def count_status_spellings(
    raw_feed: DataFrame, synonyms: Mapping[str, str] = STATUS_SYNONYMS
) -> DataFrame:
    """Return each distinct raw status with its canonical status and row count."""
    status_counts = raw_feed.groupBy(F.col("status_pedido").alias("status_raw")).agg(
        F.count("*").alias("row_count")
    )
    mapped = map_status("status_raw", synonyms)
    return status_counts.select(
        "status_raw",
        coalesce_unknown(mapped).alias("status_pedido"),
        mapped.isNotNull().alias("is_mapped"),
        "row_count",
    )
