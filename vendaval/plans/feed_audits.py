"""Data quality checks and profiling for feed deliveries before they are loaded.

``raw_feed`` arguments hold the unparsed string columns, and ``feed`` arguments hold the parsed, typed feed.
"""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendaval.functions.dates import arrived_in_time, run_label
from vendaval.functions.parsing import is_missing_token, parse_date
from vendaval.functions.text import fold, is_padded
from vendaval.functions.validity import email_valid
from vendaval.operators.frames import union_by_name
from vendaval.operators.keyed import lookup_join
from vendaval.schemas import AMOUNT_TYPE, TEXT_FIELDS
from vendaval.session import materialize

# A KLL sketch of this size has a rank error of about 0.02 percent.
_QUANTILE_SKETCH_SIZE = 16_384


def check_delivery_completeness(
    deliveries: Mapping[date, DataFrame], expected_dates: Collection[date]
) -> DataFrame:
    """Report whether each daily delivery was expected and received, and its size. Empty deliveries are included."""
    records = union_by_name(
        *(
            delivery.select("run_date", "seq", "id_venda")
            for delivery in deliveries.values()
        )
    )
    run_dates = records.sparkSession.range(1).select(
        F.explode(F.lit(list(deliveries))).alias("run_date")
    )
    return (
        union_by_name(records, run_dates)
        .groupBy("run_date")
        .agg(
            F.col("run_date").isin(*expected_dates).alias("expected"),
            (F.count("seq") > 0).alias("delivered"),
            F.count("seq").alias("row_count"),
            F.count_distinct("id_venda").alias("sale_count"),
        )
    )


def date_verdicts(raw_feed: DataFrame) -> DataFrame:
    """Check that all non-missing sale dates in each delivery parse, and report the first one that fails."""
    is_missing = F.coalesce(is_missing_token("data_venda"), F.lit(True))
    invalid_date = F.when(
        ~is_missing & parse_date("data_venda").isNull(), F.struct("seq", "data_venda")
    )
    date_checks = raw_feed.select(
        "run_date", is_missing.alias("missing"), invalid_date.alias("offender")
    )
    return date_checks.groupBy("run_date").agg(
        F.count("*").alias("row_count"),
        F.count_if("missing").alias("missing_dates"),
        F.count("offender").alias("bad_dates"),
        (F.count("offender") == 0).alias("accepted"),
        F.min("offender")["seq"].alias("first_bad_seq"),
        F.min("offender")["data_venda"].alias("first_bad_value"),
    )


def profile_columns(raw_feed: DataFrame) -> DataFrame:
    """Profile text columns per delivery: null, missing-value token, padded and distinct counts, and maximum length.

    Rows are pre-aggregated by value, so each value is checked once and the distinct count becomes a plain count.
    """
    unpivoted = raw_feed.unpivot("run_date", TEXT_FIELDS, "column_name", "value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        unpivoted.groupBy("run_date", "column_name", "value")
        .count()
        .groupBy("run_date", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(F.col("value").isNull()).alias("null_count"),
            count_rows_where(is_missing_token("value")).alias("token_count"),
            count_rows_where(is_padded("value")).alias("padded_count"),
            F.count("value").alias("distinct_count"),
            F.max(F.length("value")).alias("max_length"),
        )
    )


def summarize_direct_load(
    raw_feed: DataFrame, customers: DataFrame, sales: DataFrame
) -> DataFrame:
    """Count the rows a direct load would insert and ignore per delivery, loading the oldest delivery first."""

    def find_new_keys(key: str, target: DataFrame, output_col: str) -> DataFrame:
        first_seen = (
            raw_feed.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.min("run_date").alias("run_date"))
        )
        return first_seen.join(target, key, "left_anti").select(
            "run_date", F.col(key).alias(output_col)
        )

    events = union_by_name(
        raw_feed.select("run_date", "seq", "id_venda"),
        find_new_keys("id_cliente", customers, "new_customer"),
        find_new_keys("id_venda", sales, "new_sale"),
    )
    return events.groupBy("run_date").agg(
        run_label("run_date").alias("run_label"),
        F.count("seq").alias("rows_read"),
        F.count("new_customer").alias("customers_inserted"),
        F.count("new_sale").alias("sales_inserted"),
        (F.count("seq") - F.count("id_venda")).alias("rows_without_sale_id"),
        (F.count("id_venda") - F.count("new_sale")).alias("sales_ignored"),
    )


def find_late_arrivals(feed: DataFrame) -> DataFrame:
    """Return rows that arrived too late for their run's extract. ``seen_in_time`` flags sales also received on time."""
    is_on_time = arrived_in_time("data_venda", "run_date")
    on_time_sales = (
        feed.where(is_on_time)
        .select("id_venda")
        .distinct()
        .withColumn("seen", F.lit(True))
    )
    return lookup_join(feed.where(~is_on_time), on_time_sales, "id_venda").select(
        "seq",
        "id_venda",
        "run_date",
        "data_venda",
        "valor_venda",
        F.datediff("run_date", "data_venda").alias("age_days"),
        F.col("seen").isNotNull().alias("seen_in_time"),
    )


def find_conflicting_resends(feed: DataFrame) -> DataFrame:
    """Return the sales that were sent with more than one customer, date or amount.

    Conflicts are rare and distinct counts are expensive, so conflicts are detected first by comparing each sale's
    minimum and maximum values. Distinct counts are computed only for those sales.
    """
    compared_columns = {
        "customer_count": "id_cliente",
        "date_count": "data_venda",
        "amount_count": "valor_venda",
    }
    records = feed.where(F.col("id_venda").isNotNull())
    seq_with_amount = F.when(F.col("valor_venda").isNotNull(), F.col("seq"))
    sales = records.groupBy("id_venda").agg(
        F.count("*").alias("row_count"),
        F.min_by("valor_venda", seq_with_amount).alias("first_amount"),
        F.max_by("valor_venda", seq_with_amount).alias("last_amount"),
        F.greatest(
            *(F.min(name) != F.max(name) for name in compared_columns.values())
        ).alias("conflicts"),
    )
    conflicts = materialize(sales.where("conflicts"), "conflicts")
    distinct_counts = (
        records.join(conflicts, "id_venda", "left_semi")
        .groupBy("id_venda")
        .agg(
            *(
                F.count_distinct(column).alias(name)
                for name, column in compared_columns.items()
            )
        )
    )
    return conflicts.join(distinct_counts, "id_venda").select(
        "id_venda", "row_count", *compared_columns, "first_amount", "last_amount"
    )


def estimate_amount_quantiles(feed: DataFrame) -> DataFrame:
    """Return the exact count, minimum and maximum of amounts per delivery, with approximate p50, p90 and p99.

    The sketch stores integer cents rather than floats, so every estimate is an amount that occurs in the delivery.
    """
    cents = (F.col("valor_venda") * 100).cast("bigint")
    summaries = feed.groupBy("run_date").agg(
        F.count("valor_venda").alias("amount_count"),
        F.min("valor_venda").alias("min_amount"),
        F.max("valor_venda").alias("max_amount"),
        F.kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )

    def estimate_quantile(percentile: int) -> Column:
        quantile_cents = F.kll_sketch_get_quantile_bigint(
            "sketch", F.lit(percentile / 100)
        )
        return (quantile_cents.cast("decimal(18,0)") / 100).cast(AMOUNT_TYPE)

    quantiles = {
        f"p{percentile}": estimate_quantile(percentile) for percentile in (50, 90, 99)
    }
    return (
        summaries.where(F.col("amount_count") > 0).withColumns(quantiles).drop("sketch")
    )


def find_frequent_emails(raw_feed: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Return the normalized emails found in at least a ``min_support`` fraction of the rows with a valid email.

    A frequent-items sketch yields a bounded candidate set with no false negatives. Only candidates are counted
    individually, so the long tail of rare emails is never shuffled.
    """
    emails = raw_feed.where(email_valid("email")).select(fold("email").alias("email"))
    candidates = emails.freqItems(["email"], min_support / 2).first()[0]
    candidate = F.when(F.col("email").isin(*candidates), F.col("email"))
    counts = emails.groupBy(candidate.alias("email")).agg(
        F.count("*").alias("row_estimate")
    )
    return counts.withColumn(
        "total_rows", F.sum("row_estimate").over(Window.partitionBy())
    ).where(
        F.col("email").isNotNull()
        & (F.col("row_estimate") / F.col("total_rows") >= min_support)
    )
