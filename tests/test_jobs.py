"""Tests for batch job outputs, idempotency and handling of missing or invalid input."""

from datetime import date, datetime

import pytest

from tests.support import line, reopened, collect_sorted_rows, table, write_csv
from vendaval.errors import JobError, MissingColumnsError
from vendaval.functions.parsing import KNOWN_DATE_FORMATS
from vendaval.jobs import direct, history, intake
from vendaval.operators.expectations import Suite, between
from vendaval.plans.history import SALES_HISTORY
from vendaval.queries.snapshot import REPORT_DATE, Snapshot
from vendaval.schemas import TEXT_FIELDS

SUNDAY, MONDAY, TUESDAY = (datetime(2025, 10, day, 12) for day in (26, 27, 28))


def test_direct_load_validates_header_before_writing(warehouse, tmp_path):
    with pytest.raises(MissingColumnsError, match="id_cliente, id_venda"):
        direct.load(
            warehouse, write_csv(tmp_path / "feed.csv", [line()], columns=TEXT_FIELDS)
        )
    assert warehouse.root.names() == []


def test_invalid_date_rejects_entire_delivery(spark, warehouse):
    accepted_date = SUNDAY.date()
    rejected_date = MONDAY.date()
    rows = [
        (1, accepted_date, " 2025-10-20"),
        (2, accepted_date, "NA"),
        (3, rejected_date, "2025-10-20"),
        (5, rejected_date, "ontem"),
        (4, rejected_date, "zero "),
    ]
    results_df = intake.gate_on_dates(
        warehouse, table(spark, "seq bigint, run_date date, data_venda string", *rows)
    )
    assert collect_sorted_rows(results_df) == [
        (accepted_date, 2, 1, 0, True, None, None),
        (rejected_date, 3, 0, 2, False, 4, "zero "),
    ]
    assert collect_sorted_rows(warehouse.read("accepted_deliveries")) == [
        (1, accepted_date, date(2025, 10, 20)),
        (2, accepted_date, None),
    ]


def test_removed_duplicates_reference_retained_row(spark, odd_snapshot):
    warehouse = Snapshot(spark, odd_snapshot).warehouse()
    first_ids, duplicates = {}, []
    for sale_id, *values in collect_sorted_rows(warehouse.read("vendas")):
        if (retained_id := first_ids.setdefault(tuple(values), sale_id)) != sale_id:
            duplicates.append((sale_id, retained_id))
    assert duplicates
    for _ in range(2):
        direct.remove_duplicate_sales(warehouse)
        assert collect_sorted_rows(warehouse.read("removed_sales")) == duplicates
        assert collect_sorted_rows(warehouse.read("vendas")) == [
            (sale_id, *values) for values, sale_id in first_ids.items()
        ]


def test_merge_assigns_unique_ids_and_is_idempotent(spark, odd_snapshot):
    tables = Snapshot(spark, odd_snapshot)
    warehouse = tables.warehouse()
    merged = collect_sorted_rows(
        history.merge_deliveries(warehouse, tables.feed(), "backlog")
    )
    assert (
        len({row[0] for row in merged}) == len(merged) > tables["vendas_hist"].count()
    )
    assert (
        collect_sorted_rows(
            history.merge_deliveries(warehouse, tables.feed(), "backlog")
        )
        == merged
    )


def test_history_starts_on_bootstrap_date(spark, odd_snapshot):
    tables = Snapshot(spark, odd_snapshot)
    with pytest.raises(JobError, match="history already"):
        history.bootstrap_history(tables.warehouse(), REPORT_DATE)
    versions = history.bootstrap_history(tables.warehouse(["vendas"]), REPORT_DATE)
    assert collect_sorted_rows(
        SALES_HISTORY.as_of(versions, REPORT_DATE), *tables["vendas"].columns
    ) == collect_sorted_rows(tables["vendas"])
    assert SALES_HISTORY.as_of(versions, date(2025, 8, 30)).isEmpty()


def test_repaired_history_passes_audit(spark, odd_snapshot):
    warehouse = Snapshot(spark, odd_snapshot).warehouse()
    assert SALES_HISTORY.audit(history.repair_history(warehouse)).isEmpty()
    assert history.repair_history(warehouse).where("repaired").isEmpty()


def test_rollback_preserves_as_of_state_and_is_idempotent(spark, odd_snapshot):
    warehouse = Snapshot(spark, odd_snapshot).warehouse()
    rollback_date = date(2025, 8, 17)
    expected_ids = collect_sorted_rows(
        SALES_HISTORY.as_of(warehouse.read("vendas_hist"), rollback_date), "id_venda"
    )
    restored_df = history.roll_back_history(warehouse, rollback_date).drop("reopened")
    assert (
        collect_sorted_rows(SALES_HISTORY.as_of(restored_df, rollback_date), "id_venda")
        == expected_ids
    )
    assert collect_sorted_rows(
        history.roll_back_history(warehouse, rollback_date).drop("reopened")
    ) == collect_sorted_rows(restored_df)
