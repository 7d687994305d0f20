"""Queries that parse and validate the feed and branch uploads before loading."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vendaval.functions.dates import weekly
from vendaval.functions.parsing import KNOWN_DATE_FORMATS
from vendaval.jobs import intake
from vendaval.plans import feed, feed_audits, quality
from vendaval.queries.snapshot import FIRST_DELIVERY_DATE, LAST_DELIVERY_DATE, Snapshot
from vendaval.sources import uploads


def parse_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the feed into typed columns. Missing and unparseable values become null and are flagged."""
    return Snapshot(spark, folder).feed()


def parse_dates_listed_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each line's sale date, also accepting day-first and timestamp formats, and report the matched format."""
    return feed.recover_dates(
        Snapshot(spark, folder)["novas_vendas"], KNOWN_DATE_FORMATS
    )


def normalize_status(spark: SparkSession, folder: str) -> DataFrame:
    """Map each raw status value to its canonical status, showing how many lines the synonym list misses."""
    return feed.count_status_spellings(Snapshot(spark, folder)["novas_vendas"])


def scan_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the branch uploads into one typed feed, regardless of each file's encoding and column order."""
    tables = Snapshot(spark, folder)
    return intake.ingest_uploads(tables.warehouse(), tables["feed_files"])


def feed_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each upload has the nine feed columns and at least one record."""
    return uploads.check_headers(Snapshot(spark, folder)["feed_files"])


def latin1_damage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each upload would be corrupted or lost if decoded as Latin-1."""
    return uploads.count_latin1_corruption(
        uploads.split_records(Snapshot(spark, folder)["feed_files"])
    )


def scan_optional_deliveries(
    spark: SparkSession,
    folder: str,
    first: date = FIRST_DELIVERY_DATE,
    last: date = LAST_DELIVERY_DATE,
) -> DataFrame:
    """Report which weekly deliveries arrived and their sizes. Missing deliveries are treated as empty."""
    inbox = Snapshot(spark, folder).inbox()
    expected_dates = weekly(first, last)
    deliveries = {
        day: inbox.read(day) for day in sorted({*expected_dates, *inbox.days()})
    }
    return feed_audits.check_delivery_completeness(deliveries, expected_dates)


def strict_date_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Accept only deliveries whose sale dates all parse, and report the first failure in each rejected delivery."""
    tables = Snapshot(spark, folder)
    return intake.gate_on_dates(tables.warehouse(), tables["novas_vendas"])


def feed_expectations(spark: SparkSession, folder: str) -> DataFrame:
    """Run the data quality rules on each delivery before cleaning, so default values cannot mask invalid data."""
    return quality.validate_deliveries(Snapshot(spark, folder).feed())


def feed_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each text column per delivery to detect changes in source formatting."""
    return feed_audits.profile_columns(Snapshot(spark, folder)["novas_vendas"])


def late_arriving_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Find late-arriving records that miss the 30-day extract window and never reach the curated layer."""
    return feed_audits.find_late_arrivals(Snapshot(spark, folder).feed())


def conflicting_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Find sales re-sent with a different customer, date or amount. The loads ignore these changes."""
    return feed_audits.find_conflicting_resends(Snapshot(spark, folder).feed())


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and upper amount quantiles per delivery to detect drift and assess the amount rule's bounds."""
    return feed_audits.estimate_amount_quantiles(Snapshot(spark, folder).feed())


def approx_frequent_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Find emails that account for at least 0.5 percent of the feed."""
    return feed_audits.find_frequent_emails(Snapshot(spark, folder)["novas_vendas"])
