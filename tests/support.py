"""Helpers for building inputs and comparing results."""

import csv
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from functools import cache
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from vendaval import schemas
from vendaval.sources.files import Folder
from vendaval.sources.warehouse import Warehouse

SCHEMAS = {
    **schemas.STORED_TABLES,
    "novas_vendas": schemas.FEED_SCHEMA,
    "feed_files": schemas.UPLOADS_SCHEMA,
}

# Forces large-table query plans on small inputs: multiple partitions, no broadcast joins and a low hot-key threshold.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.vendaval.hotKeyRows": "12",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "string": pa.string(),
    schemas.AMOUNT_TYPE: pa.decimal128(18, 2),
}


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def crashing_at(step: str, *, committed: bool = False) -> Iterator[None]:
    """Simulate a crash in the step whose name ends with `step`, after its files are written.

    The crash occurs just before the commit, or just after it if `committed` is true.
    """
    original_commit = Warehouse.commit

    def failing_commit(warehouse: Warehouse, name: str, *args, **kwargs) -> None:
        if not name.endswith(step):
            return original_commit(warehouse, name, *args, **kwargs)
        with (
            nullcontext()
            if committed
            else patch.object(Folder, "move_in", side_effect=SimulatedCrash)
        ):
            original_commit(warehouse, name, *args, **kwargs)
        raise SimulatedCrash

    with patch.object(Warehouse, "commit", failing_commit):
        yield


def reopened(warehouse: Warehouse) -> Warehouse:
    """Return a new Warehouse instance for the same path, simulating a process restart."""
    return Warehouse(warehouse.spark, warehouse.root.path)


def table(spark: SparkSession, schema: str, *rows: Sequence) -> DataFrame:
    column_names = _arrow_schema(schema).names
    records = [dict(zip(column_names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, _arrow_schema(schema)))


def write_snapshot(snapshot_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write a Parquet snapshot. Omitted tables are empty and omitted columns are null."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), _arrow_schema(schema)),
            snapshot_dir / f"{name}.parquet",
        )
    return str(snapshot_dir)


def read_table(snapshot_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{snapshot_dir}/{name}.parquet").to_pylist()


def run_sql(snapshot_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against a snapshot and return the column names and rows."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{snapshot_dir}/{name}.parquet'"
        )
    result = connection.sql(statement)
    return list(result.columns), result.fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    rows = (tuple(row) for row in df.select(*columns or df.columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing floats to 11 significant digits."""

    def count_rows(rows: Iterable[Sequence]) -> Counter:
        return Counter(
            tuple(
                f"{value:.10e}" if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    actual = count_rows(actual)
    expected = count_rows(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus {unexpected[:3]}, {len(missing)} missing {missing[:3]}"


def line(**overrides) -> dict:
    """Build a valid raw feed record with optional field overrides. The customer data is synthetic."""
    return {
        "id_cliente": 1,
        "nome": "Ana Lima",
        "email": "ana@loja.example",
        "cidade": "Natal",
        "estado": "RN",
        "id_venda": 1,
        "data_venda": "2025-10-20",
        "valor_venda": "10.00",
        "status_pedido": "pendente",
    } | overrides


def write_csv(
    path: Path,
    records: Sequence[dict],
    encoding: str = "UTF-8",
    columns: Sequence[str] = (),
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding=encoding, newline="") as stream:
        writer = csv.DictWriter(
            stream, columns or list(records[0]), extrasaction="ignore"
        )
        writer.writeheader()
        writer.writerows(records)
    return str(path)


@cache
def edit_distance(one: str, other: str) -> int:
    costs = list(range(len(other) + 1))
    for row, left_char in enumerate(one, 1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(other):
            costs.append(
                min(
                    prev_costs[column] + (left_char != right_char),
                    prev_costs[column + 1] + 1,
                    costs[column] + 1,
                )
            )
    return costs[-1]


def _arrow_schema(schema: str) -> pa.Schema:
    return pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, schema.split(", "))
    )
