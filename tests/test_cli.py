import shlex

import pytest

from tests.support import line, reopened, collect_sorted_rows, write_csv
from vendaval import cli


@pytest.fixture
def vendaval(spark, warehouse, capsys):
    def run(command: str) -> str:
        common_args = (
            [] if command.startswith("query") else ["--warehouse", warehouse.root.path]
        )
        cli.execute(
            spark, cli.build_parser().parse_args([*shlex.split(command), *common_args])
        )
        return capsys.readouterr().out

    return run


def test_direct_load_to_history_end_to_end(vendaval, warehouse, tmp_path):
    first_feed = write_csv(tmp_path / "first.csv", [line(), line(id_venda=2)])
    second_feed = write_csv(
        tmp_path / "second.csv", [line(id_venda=3, data_venda="21/10/2025")]
    )
    assert "pedidos_atrasados\tfile:" in vendaval(
        f"direct --feed {first_feed} --date 2025-10-20"
    )
    vendaval("deduplicate")
    vendaval("bootstrap --date 2025-10-20")
    vendaval(
        f"weekly --feed {second_feed} --time 2025-10-26T12:00 --date-formats day_first --stop-after history"
    )
    assert collect_sorted_rows(
        reopened(warehouse).read("vendas_hist"), "id_cliente", "sale_key"
    ) == [(1, None), (1, "3")]

    vendaval("rollback --date 2025-10-25")
    vendaval("compact")
    vendaval("repair")
    assert reopened(warehouse).read("vendas_hist").count() == 1
    assert "Ana Lima" in vendaval("show clientes")
    assert "vendas_hist\tfile:" in vendaval("show")
    assert vendaval("export").split() == warehouse.child("exports/sales").locations(
        "sales_export"
    )


def test_stream_and_uploads_commands(vendaval, warehouse, tmp_path):
    write_csv(
        tmp_path / "inbox" / "run_date=2025-10-26" / "feed.csv",
        [line(status_pedido="concluído")],
        "latin1",
    )
    vendaval(f"stream status-changes --inbox {tmp_path}/inbox --encoding latin1")
    vendaval(f"uploads --feed {tmp_path}/inbox --date 2025-10-26")
    events = warehouse.child("streams/emit_status_changes").read("status_events")
    assert collect_sorted_rows(events, "new_status") == [("entregue",)]
    assert collect_sorted_rows(
        reopened(warehouse).read("vendas_hist"), "status_pedido"
    ) == [("entregue",)]


def test_report_on_attached_tables_matches_query(
    spark, vendaval, warehouse, odd_snapshot, tmp_path
):
    vendaval(
        f"attach clientes={odd_snapshot}/clientes.parquet vendas={odd_snapshot}/vendas.parquet"
    )
    vendaval("report --date 2025-08-31")
    vendaval(f"query late_by_day --snapshot {odd_snapshot} --output {tmp_path}/result")
    report_df = warehouse.child("exports/report").read("late_by_day")
    assert collect_sorted_rows(report_df) == collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/result")
    )
