"""Tests for incremental delivery ingestion in batch and streaming modes."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests.line_by_line import ReferenceWarehouse
from tests.support import (
    LARGE_DATA_CONF,
    SimulatedCrash,
    assert_same_rows,
    configured,
    crashing_at,
    line,
    reopened,
    collect_sorted_rows,
    write_csv,
)
from vendaval.errors import FeedConflictError
from vendaval.jobs.deliveries import backfill
from vendaval.jobs.tracing import trace_lines
from vendaval.queries import loads
from vendaval.sources.feed import Inbox
from vendaval.streaming.ingest import ingest_deliveries

FIRST = date(2025, 10, 19)
SECOND = date(2025, 10, 26)


def test_stream_matches_reference(spark, snapshot):
    history = loads.incremental_ingest(spark, snapshot)
    assert_same_rows(
        history.drop("id_venda", "id_cliente").collect(),
        ReferenceWarehouse(snapshot).versions(),
    )
    assert history.select("id_venda").distinct().count() == history.count()


def test_ledger_matches_reference(spark, sample_data):
    snapshot = str(sample_data / "sf0.01")
    assert (
        collect_sorted_rows(loads.backfill_deliveries(spark, snapshot))
        == ReferenceWarehouse(snapshot).ledger
    )


def test_ledger_matches_reference_with_large_data_conf(spark, odd_snapshot):
    with configured(spark, LARGE_DATA_CONF):
        assert (
            collect_sorted_rows(loads.backfill_deliveries(spark, odd_snapshot))
            == ReferenceWarehouse(odd_snapshot).ledger
        )


def test_trace_matches_reference(spark, odd_snapshot):
    trace = loads.trace_feed_lines(spark, odd_snapshot).collect()
    assert_same_rows(
        [row[:-1] for row in trace], ReferenceWarehouse(odd_snapshot).fates()
    )
    assert all((row.reasons is None) == (row.fate != "rejected") for row in trace)


@pytest.fixture
def inbox(spark, tmp_path):
    """Create an inbox where sale 1 first arrives without a customer name, which the second delivery supplies."""
    write_csv(
        tmp_path / "inbox" / f"run_date={FIRST}" / "a.csv",
        [line(nome="", status_pedido="atrasado")],
    )
    write_csv(
        tmp_path / "inbox" / f"run_date={SECOND}" / "a.csv",
        [line(id_venda=2), line(data_venda="2025-09-26")],
    )
    return Inbox(spark, str(tmp_path / "inbox"))


def assert_applied_once(warehouse):
    assert collect_sorted_rows(
        warehouse.read("vendas_raw"), "id_venda_raw", "sale_key"
    ) == [(1, "1"), (2, "2"), (3, "1")]
    assert collect_sorted_rows(
        warehouse.read("vendas_hist"), "sale_key", "status_pedido", "valid_from"
    ) == [
        ("1", "atrasado", SECOND),
        ("2", "em transporte", SECOND),
    ]
    quarantined = collect_sorted_rows(
        warehouse.read("quarantine"), "run_date", "reasons"
    )
    assert quarantined == [(FIRST, "bad_customer"), (FIRST, "bad_name")]


def test_backfill_resumes_from_first_incomplete_delivery(warehouse, inbox):
    with crashing_at(f"{SECOND}T12:00:00/history"), pytest.raises(SimulatedCrash):
        backfill(warehouse, inbox)
    ledger = backfill(reopened(warehouse), inbox)
    assert collect_sorted_rows(ledger) == [
        (FIRST, 1, 1, 0, 0, 0, 0, 0, 0),
        (SECOND, 2, 2, 2, 1, 2, 0, 2, 0),
    ]
    assert_applied_once(reopened(warehouse))
    outcomes = collect_sorted_rows(
        trace_lines(reopened(warehouse)),
        "id_venda_raw",
        "fate",
        "decided_on",
        "reasons",
    )
    assert outcomes == [
        (1, "versioned", SECOND, None),
        (2, "versioned", SECOND, None),
        (3, "too_old", SECOND, None),
    ]


def test_stream_recovers_from_crash_and_skips_duplicate_upload(
    warehouse, inbox, tmp_path
):
    with crashing_at(f"{SECOND}T12:00:00/extract"), pytest.raises(
        StreamingQueryException
    ):
        ingest_deliveries(warehouse, inbox).awaitTermination()
    write_csv(
        tmp_path / "inbox" / f"run_date={FIRST}" / "retry.csv",
        [line(nome="", status_pedido="atrasado")],
    )
    ingest_deliveries(reopened(warehouse), inbox).awaitTermination()
    assert_applied_once(reopened(warehouse))


def test_empty_extract_loads_no_rows(spark, warehouse, tmp_path):
    write_csv(
        tmp_path / "old" / f"run_date={FIRST}" / "a.csv",
        [line(data_venda="2025-01-01")],
    )
    assert collect_sorted_rows(
        backfill(warehouse, Inbox(spark, str(tmp_path / "old")))
    ) == [(FIRST, 1, 0, 0, 0, 0, 0, 0, 0)]


@pytest.mark.parametrize(
    "job", [backfill, lambda *args: ingest_deliveries(*args).awaitTermination()]
)
def test_stages_late_arriving_file_and_skips_duplicates(
    spark, warehouse, tmp_path, job
):
    inbox = Inbox(spark, str(tmp_path / "inbox"))
    partition_dir = tmp_path / "inbox" / f"run_date={SECOND}"
    for files in ({"a.csv": 1, "a_again.csv": 1}, {"b.csv": 2, "a_once_more.csv": 1}):
        for name, sale_id in files.items():
            write_csv(partition_dir / name, [line(id_venda=sale_id)])
        job(warehouse, inbox)
    assert collect_sorted_rows(
        warehouse.read("vendas_raw"), "id_venda_raw", "sale_key"
    ) == [(1, "1"), (2, "2")]
    assert collect_sorted_rows(
        warehouse.read("vendas_hist"), "sale_key", "valid_from"
    ) == [("1", SECOND), ("2", SECOND)]
    assert (
        collect_sorted_rows(warehouse.read("ledger"), "run_date", "rows_staged")
        == [(SECOND, 1)] * 2
    )

    write_csv(partition_dir / "b.csv", [line(id_venda=2, valor_venda="20")])
    with pytest.raises(FeedConflictError):
        backfill(warehouse, inbox)
