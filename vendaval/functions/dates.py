"""Date utilities. The current time is always passed in, so that past runs are reproducible."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from vendaval.functions.text import as_column

EXTRACT_DAYS = 30
RUN_TIME_OF_DAY = time(12)


def get_run_time(day: date) -> datetime:
    """Return the run timestamp for the delivery of ``day``."""
    return datetime.combine(day, RUN_TIME_OF_DAY)


def weekly(start_date: date, end_date: date) -> list[date]:
    """Return dates at weekly intervals from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days)
        for days in range(0, (end_date - start_date).days + 1, 7)
    ]


def is_in_report_window(
    day: Column | str, report_date: Column | date, days: int
) -> Column:
    """Check whether ``day`` is on or after ``report_date`` minus ``days``. There is no upper bound."""
    return as_column(day) >= F.date_sub(F.lit(report_date), days)


def get_window_start_date(now: datetime, days: int = EXTRACT_DAYS) -> date:
    """Return the first date that starts at or after ``now`` minus ``days``."""
    start = now - timedelta(days)
    return start.date() if start.time() == time.min else start.date() + timedelta(1)


def is_in_extract_window(
    day: Column | str, now: datetime, days: int = EXTRACT_DAYS
) -> Column:
    """Check whether ``day`` is on or after `get_window_start_date`. There is no upper bound.

    The bound is a date literal, so the filter is pushed down to the Parquet scan and is independent of time zone.
    """
    return as_column(day) >= F.lit(get_window_start_date(now, days))


def arrived_in_time(
    day: Column | str, run_date: Column | str, days: int = EXTRACT_DAYS
) -> Column:
    """Check whether a sale falls within the extract window of the run triggered by its delivery."""
    return F.datediff(run_date, day) < days


def week_start(day: Column | str) -> Column:
    """Return the Sunday on or before ``day``."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def month_start(day: Column | str) -> Column:
    """Truncate ``day`` to the first day of its month."""
    return F.trunc(day, "month")


def month_number(day: Column | str) -> Column:
    """Return the year and month as a ``yyyyMM`` integer such as 202510, or 0 if ``day`` is null."""
    return F.coalesce(F.year(day) * 100 + F.month(day), F.lit(0))


def date_range(start: Column | str, end: Column | str) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, or null if ``end`` is before ``start``."""
    span = F.datediff(end, start)
    return F.when(
        span >= 0,
        F.transform(
            F.sequence(F.lit(0), span), lambda offset: F.date_add(start, offset)
        ),
    )


def run_label(day: Column | str) -> Column:
    """Format ``day`` as ``dd-MM-yy`` for operator-facing messages."""
    return F.date_format(day, "dd-MM-yy")
