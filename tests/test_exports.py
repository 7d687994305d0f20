import csv
import random
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import LARGE_DATA_CONF, configured, collect_sorted_rows, table
from vendaval.jobs import reporting
from vendaval.queries import reports
from vendaval.queries.snapshot import REPORT_DATE, Snapshot
from vendaval.schemas import STORED_TABLES


def read_export_files(location: str) -> tuple[set[str], list[list[str]]]:
    """Read an export's CSV files in filename order and return the distinct headers and all records."""
    headers, records = set(), []
    for file in sorted(Path(location.removeprefix("file:")).glob("*.csv")):
        with file.open(encoding="utf-8", newline="") as stream:
            header, *data_rows = csv.reader(stream)
        headers.add(",".join(header))
        records += data_rows
    return headers, records


def stringify_rows(rows) -> list[list[str]]:
    return [["" if value is None else str(value) for value in row] for row in rows]


def test_report_exports_preserve_sort_order(spark, odd_snapshot, tmp_path):
    with configured(spark, LARGE_DATA_CONF):
        paths = reporting.export_reports(
            Snapshot(spark, odd_snapshot).warehouse(), REPORT_DATE, str(tmp_path)
        )
        late_orders = reports.late_orders(spark, odd_snapshot).collect()
    ranking = reports.top_customers(spark, odd_snapshot).orderBy("place").drop("place")
    assert late_orders == sorted(
        late_orders,
        key=lambda row: (row.id_cliente, -row.data_venda.toordinal(), row.id_venda),
    )
    assert read_export_files(paths["pedidos_atrasados"])[1] == stringify_rows(
        late_orders
    )
    assert read_export_files(paths["top_10_clientes"])[1] == stringify_rows(
        ranking.collect()
    )
    assert all(path.startswith(f"file:{tmp_path}/") for path in paths.values())


def test_empty_exports_include_headers(warehouse):
    paths = reporting.export_reports(warehouse, REPORT_DATE)
    assert read_export_files(paths["top_10_clientes"]) == (
        {"id_cliente,nome,total_vendas,qtd_compras"},
        [],
    )
    late_header = "id_cliente,nome,id_venda,data_venda,email,estado,status_pedido"
    assert read_export_files(paths["pedidos_atrasados"]) == ({late_header}, [])
    sales_header = "id_venda,id_cliente,nome,email,cidade,estado,data_venda,valor_venda,status_pedido"
    assert read_export_files(reporting.export_sales(warehouse)) == ({sales_header}, [])


def test_sales_export_is_globally_sorted_and_overwrites_previous_export(
    spark, odd_snapshot
):
    warehouse = Snapshot(spark, odd_snapshot).warehouse()
    with configured(spark, LARGE_DATA_CONF):
        _, records = read_export_files(reporting.export_sales(warehouse))
    assert len(reporting.read_sales_export(warehouse).inputFiles()) > 1
    assert records == sorted(
        records,
        key=lambda row: (int(row[1]), -int(row[6].replace("-", "") or 0), int(row[0])),
    )

    warehouse.save(
        "vendas",
        warehouse.read("vendas").where(F.col("id_venda") == int(records[0][0])),
    )
    reporting.export_sales(warehouse)
    assert (
        stringify_rows(reporting.read_sales_export(warehouse).collect()) == records[:1]
    )


def test_export_round_trips_special_characters(spark, warehouse):
    # Generate synthetic names from characters that CSV dialects treat specially.
    rng = random.Random(11)
    alphabet = "a \t\n\r\",\\#'\0\N{ZERO WIDTH NO-BREAK SPACE}\N{LINE SEPARATOR}"
    names = list(
        enumerate(
            "".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(5000)
        )
    )
    warehouse.save("clientes", table(spark, "id_cliente bigint, nome string", *names))
    sales = ((key, key, name) for key, name in names)
    warehouse.save(
        "vendas",
        table(
            spark, "id_venda bigint, id_cliente bigint, status_pedido string", *sales
        ),
    )
    reporting.export_sales(warehouse)
    exported = collect_sorted_rows(
        reporting.read_sales_export(warehouse), "id_cliente", "nome", "status_pedido"
    )
    assert exported == [(key, name, name) for key, name in names]


@pytest.fixture
def sales(spark):
    ids = [*range(200), *range(2**62, 2**62 + 10)]
    rows = [
        (
            key,
            None,
            date(2025, 1, 1),
            Decimal("9999999999999999.99"),
            "é " * key.bit_length(),
        )
        for key in ids
    ]
    return table(
        spark, STORED_TABLES["vendas"], *rows, (-(2**63), 1, None, None, "x" * 50_000)
    )
