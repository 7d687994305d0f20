"""Check that streams process records exactly once, regardless of failure point or delivery batching."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import crashing_at, line, reopened, collect_sorted_rows, write_csv
from vendaval.queries.snapshot import Snapshot
from vendaval.sources.feed import Inbox
from vendaval.streaming import ingest, live_reports, settlement
from vendaval.streaming.follow import get_output_warehouse
from vendaval.streaming.memory import compact_state_tables


@pytest.mark.parametrize(
    ("start", "outputs", "newest_first"),
    [
        (ingest.insert_first_seen, ["vendas"], False),
        (ingest.route_lines, ["accepted_lines", "rejected_lines"], True),
        (live_reports.emit_status_changes, ["status_events"], False),
        (live_reports.count_late_by_day, ["daily_counts"], True),
        (live_reports.total_weekly_revenue, ["weekly_revenue"], False),
        (settlement.settle_days, ["settled_days", "late_corrections"], False),
    ],
)
def test_incremental_runs_with_crashes_match_single_run(
    spark, odd_snapshot, start, outputs, newest_first
):
    tables = Snapshot(spark, odd_snapshot)
    archive = tables.inbox()
    baseline = tables.warehouse()
    recovered = tables.warehouse()
    start(baseline, archive).awaitTermination()

    inbox = replace(archive, path=f"{archive.path}-again")
    for index, run_date in enumerate(sorted(archive.days(), reverse=newest_first)):
        inbox.receive(archive, [run_date])
        with crashing_at(start.__name__, committed=index % 2 == 0), pytest.raises(
            StreamingQueryException
        ):
            start(reopened(recovered), inbox).awaitTermination()
        start(reopened(recovered), inbox).awaitTermination()
    if start is not ingest.insert_first_seen:
        baseline = get_output_warehouse(baseline, start)
        recovered = get_output_warehouse(recovered, start)
    for name in outputs:
        assert collect_sorted_rows(
            reopened(recovered).read(name)
        ) == collect_sorted_rows(baseline.read(name))


def test_running_stream_ingests_deliveries_without_position_column(
    spark, warehouse, tmp_path
):
    statuses_by_date = {
        "2025-10-21": ["finalizado", "pendente", "atrasado"],
        "2025-10-22": ["finalizado"],
    }
    for run_date, statuses in statuses_by_date.items():
        write_csv(
            tmp_path / "sender" / f"run_date={run_date}" / "feed.csv",
            [line(status_pedido=status) for status in statuses],
        )
    (tmp_path / "inbox").mkdir()
    source = Inbox(spark, str(tmp_path / "sender"))
    inbox = Inbox(spark, str(tmp_path / "inbox"))

    stream = live_reports.count_late_by_day(warehouse, inbox, every="200 milliseconds")
    observed_counts = []
    try:
        for run_date in source.days():
            inbox.receive(source, [run_date])
            stream.processAllAvailable()
            output = get_output_warehouse(warehouse, live_reports.count_late_by_day)
            observed_counts += collect_sorted_rows(
                output.read("daily_counts"), "sale_count", "qtd_atrasos"
            )
    finally:
        stream.stop()
    assert observed_counts == [(1, 1), (1, 0)]
    assert output.read("sale_states").count() == 2
    compact_state_tables(output)
    assert collect_sorted_rows(
        output.read("sale_states"), "id_venda", "state.late"
    ) == [(1, False)]


def test_streams_run_concurrently_on_same_warehouse(spark, warehouse, tmp_path):
    write_csv(
        tmp_path / "inbox" / "run_date=2025-10-26" / "feed.csv",
        [line(status_pedido="atrasado")],
    )
    start_fns = (
        live_reports.emit_status_changes,
        live_reports.count_late_by_day,
        ingest.insert_first_seen,
    )
    for stream in [
        start(reopened(warehouse), Inbox(spark, str(tmp_path / "inbox")))
        for start in start_fns
    ]:
        stream.awaitTermination()
    assert (
        get_output_warehouse(warehouse, start_fns[0]).read("status_events").count() == 1
    )
    assert (
        get_output_warehouse(warehouse, start_fns[1]).read("daily_counts").count() == 1
    )
    assert reopened(warehouse).read("vendas").count() == 1


def test_sale_is_settled_once_when_sale_date_changes(spark, warehouse, tmp_path):
    def make_sale(sale_id, month_day, status="atrasado"):
        return line(
            id_venda=sale_id,
            data_venda=f"2025-{month_day}",
            status_pedido=status,
            valor_venda="100",
        )

    deliveries = {
        "09-14": [make_sale(1, "09-10"), make_sale(2, "09-15"), make_sale(3, "09-12")],
        "09-21": [make_sale(1, "09-11", "concluído")],
        "10-26": [make_sale(3, "10-20", "concluído")],
        "09-28": [make_sale(4, "09-13"), make_sale(5, "09-27")],
    }
    for batch_days in (["09-14"], ["09-21", "10-26"], ["09-28"]):
        for day in batch_days:
            write_csv(
                tmp_path / "inbox" / f"run_date=2025-{day}" / "feed.csv",
                deliveries[day],
            )
        settlement.settle_days(
            warehouse, Inbox(spark, str(tmp_path / "inbox"))
        ).awaitTermination()
    output = get_output_warehouse(warehouse, settlement.settle_days)
    assert collect_sorted_rows(output.read("settled_days")) == [
        (date(2025, 9, 11), "entregue", 1, 100),
        (date(2025, 9, 12), "atrasado", 1, 100),
        (date(2025, 9, 15), "atrasado", 1, 100),
    ]
    assert collect_sorted_rows(
        output.read("open_days"), "data_venda", "sale_count"
    ) == [(date(2025, 9, 27), 1)]
    assert collect_sorted_rows(output.read("late_corrections"), "id_venda") == [
        (3,),
        (4,),
    ]


def test_rejected_lines_keep_their_original_text(spark, warehouse, tmp_path):
    write_csv(
        tmp_path / "inbox" / "run_date=2025-10-26" / "feed.csv",
        [line(data_venda="ontem", valor_venda="1,50")],
    )
    ingest.route_lines(
        warehouse, Inbox(spark, str(tmp_path / "inbox"))
    ).awaitTermination()
    output = get_output_warehouse(warehouse, ingest.route_lines)
    rejected = collect_sorted_rows(
        output.read("rejected_lines"),
        "original.data_venda",
        "original.valor_venda",
        "reasons",
    )
    assert rejected == [("ontem", "1,50", "bad_date,bad_amount")]
