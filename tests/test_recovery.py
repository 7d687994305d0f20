"""Tests for reprocessing bad deliveries and loading late-arriving ones."""

from datetime import date

import pytest

from tests.support import line, collect_sorted_rows, write_csv
from vendaval.jobs.deliveries import backfill
from vendaval.jobs.recovery import admit_overtaken, reprocess_delivery
from vendaval.sources.feed import Inbox

FIRST = date(2025, 10, 21)
SECOND = date(2025, 10, 26)


def test_late_arriving_delivery_is_recorded_in_ledger_and_can_be_loaded(
    spark, warehouse, tmp_path
):
    inbox = Inbox(spark, str(tmp_path / "mixed"))
    for run_date, status in [(SECOND, "concluído"), (FIRST, "atrasado")]:
        write_csv(
            tmp_path / "mixed" / f"run_date={run_date}" / "a.csv",
            [line(status_pedido=status)],
        )
        backfill(warehouse, inbox)
    ledger_columns = ("run_date", "rows_staged", "lines_set_aside")
    assert collect_sorted_rows(backfill(warehouse, inbox), *ledger_columns) == [
        (FIRST, 0, 1),
        (SECOND, 1, 0),
    ]
    assert collect_sorted_rows(
        warehouse.read("vendas_hist"), "status_pedido", "is_current"
    ) == [("entregue", True)]
    assert collect_sorted_rows(
        warehouse.read("overtaken_lines"), "run_date", "status_pedido"
    ) == [(FIRST, "atrasado")]

    admit_overtaken(warehouse)
    assert collect_sorted_rows(warehouse.read("ledger"), *ledger_columns) == [
        (FIRST, 1, 0),
        (SECOND, 1, 0),
    ]
    versions = collect_sorted_rows(
        warehouse.read("vendas_hist"), "status_pedido", "valid_from", "valid_to"
    )
    assert versions == [("atrasado", FIRST, SECOND), ("entregue", SECOND, None)]
    assert warehouse.read("overtaken_lines").isEmpty()
