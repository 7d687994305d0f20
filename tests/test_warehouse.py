from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import reopened, collect_sorted_rows, table
from vendaval import session
from vendaval.errors import ConcurrentWriteError
from vendaval.jobs.history import build_scd2_changes, known_versions
from vendaval.plans.history import SALES_HISTORY
from vendaval.sources.warehouse import Changes, Warehouse


def test_declared_tables_start_empty(warehouse):
    assert warehouse.tables() == []
    assert warehouse.read("clientes").columns == [
        "id_cliente",
        "nome",
        "email",
        "cidade",
        "estado",
    ]
    assert warehouse.read("clientes").isEmpty()


def test_table_supports_self_overwrite_and_time_travel(spark, warehouse):
    warehouse.commit("first", Changes(append={"numbers": spark.range(2)}))
    warehouse.commit("second", Changes(append={"numbers": spark.range(2, 3)}))
    warehouse.save("numbers", warehouse.read("numbers").where("id > 0"))
    warehouse = reopened(warehouse)
    assert collect_sorted_rows(warehouse.read("numbers")) == [(1,), (2,)]
    assert collect_sorted_rows(warehouse.after("first").read("numbers")) == [(0,), (1,)]
    assert collect_sorted_rows(warehouse.appended_by("second", "numbers")) == [(2,)]


def test_commit_is_atomic_when_one_write_fails(spark, warehouse):
    warehouse.commit(
        "first", Changes(replace={"one": spark.range(1), "two": spark.range(1)})
    )
    failing_df = spark.range(9).where(F.assert_true(F.col("id") < 8).isNull())
    with pytest.raises(PySparkException):
        warehouse.commit(
            "second", Changes(replace={"one": spark.range(5), "two": failing_df})
        )
    for instance in (warehouse, reopened(warehouse)):
        assert not instance.finished("second")
        assert (
            collect_sorted_rows(instance.read("one"))
            == collect_sorted_rows(instance.read("two"))
            == [(0,)]
        )


def test_unused_paths_include_replaced_parts_but_not_pending_writes(spark, warehouse):
    warehouse.save("numbers", spark.range(1))
    replaced_paths = warehouse.locations("numbers")
    parts = warehouse.write_by(
        "numbers", spark.range(4).withColumn("large", F.col("id") > 1), "large"
    )
    warehouse.commit("split", Changes(replace={"numbers": parts["true"]}))
    warehouse.write("numbers", spark.range(1))
    assert warehouse.unused_paths() == [*replaced_paths, parts["false"].path]
    assert collect_sorted_rows(warehouse.read("numbers")) == [(2,), (3,)]


def test_concurrent_write_is_rejected(spark, warehouse):
    concurrent_writer = reopened(warehouse)
    warehouse.save("numbers", spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        concurrent_writer.save("numbers", spark.range(5))
    assert reopened(warehouse).read("numbers").count() == 1


def test_attached_files_are_never_changed(spark, warehouse, tmp_path):
    source = tmp_path / "customers"
    table(spark, "id_cliente bigint", (1,)).write.parquet(str(source))
    original_contents = {file: file.read_bytes() for file in source.iterdir()}
    warehouse.attach({"clientes": str(source)})
    warehouse.commit(
        "add", Changes(append={"clientes": table(spark, "id_cliente bigint", (2,))})
    )
    warehouse.attach({"clientes": str(source)})
    assert collect_sorted_rows(warehouse.read("clientes"), "id_cliente") == [(1,), (2,)]
    assert {file: file.read_bytes() for file in source.iterdir()} == original_contents


def test_partitioned_table_can_be_attached_and_appended_to(spark, warehouse, tmp_path):
    schema = "id_cliente bigint, estado string"
    table(spark, schema, (1, "RN"), (2, "PE")).write.partitionBy("estado").parquet(
        str(tmp_path / "customers")
    )
    warehouse.attach({"clientes": str(tmp_path / "customers")})
    warehouse.commit(
        "add", Changes(append={"clientes": table(spark, schema, (3, "BA"))})
    )
    assert collect_sorted_rows(warehouse.read("clientes"), "id_cliente", "estado") == [
        (1, "RN"),
        (2, "PE"),
        (3, "BA"),
    ]


def test_load_rewrites_only_partitions_with_versions_to_close(spark, tmp_path):
    def make_versions(id_offset: int, keys: range, day: int):
        df = spark.range(keys.start, keys.stop, 1, 8).select(
            (F.col("id") + id_offset).alias("id_venda"),
            F.col("id").cast("string").alias("sale_key"),
            F.when(
                F.col("id") > 0,
                F.date_add(F.lit(date(2024, 10, 1)), F.col("id").cast("int")),
            ).alias("data_venda"),
        )
        return SALES_HISTORY.bootstrap(df, date(2025, 1, day))

    warehouse = Warehouse(spark, str(tmp_path / "depósito 100% novo"))
    warehouse.save("vendas_hist", make_versions(0, range(80), 1))
    (original_path,) = warehouse.locations("vendas_hist")
    for day in (3, 4):
        new_versions_df = make_versions(day * 100, range(78, 82), day)
        warehouse.commit(
            "load",
            build_scd2_changes(
                warehouse, known_versions(warehouse, new_versions_df), new_versions_df
            ),
        )

    history_df = reopened(warehouse).read("vendas_hist")
    assert history_df.count() == 88 and SALES_HISTORY.audit(history_df).isEmpty()
    *unchanged_paths, rewritten_path, appended_path = warehouse.locations("vendas_hist")
    assert unchanged_paths == [
        f"{original_path}/sale_month={month}" for month in (0, 202410, 202411)
    ]
    assert f"{original_path}/sale_month=202412" in warehouse.unused_paths()
    assert not {rewritten_path, appended_path} & {*warehouse.unused_paths()}


def test_commit_file_size_is_independent_of_file_count_and_prior_commits(
    spark, warehouse
):
    for num_files in (1, 40):
        warehouse.save("numbers", spark.range(0, 40, 1, num_files))
    commit_files = Path(warehouse.root.child("commits").removeprefix("file:")).glob(
        "*.json"
    )
    assert len({file.stat().st_size for file in commit_files}) == 1


def test_scratch_tables_use_checkpoint_dir_and_cleanup_preserves_other_entries(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "other-job").mkdir()
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda name, default: {"spark.checkpoint.dir": str(tmp_path)}.get(name),
    )
    [file] = session.materialize(spark.range(0, 3, 1, 1), "numbers").inputFiles()
    assert Path(file.removeprefix("file://")).is_relative_to(tmp_path)
    session.remove_scratch_dir(spark)
    assert [entry.name for entry in tmp_path.iterdir()] == ["other-job"]


def test_scratch_scope_removes_only_its_own_tables(spark):
    outside_df = session.materialize(spark.range(3), "outside")
    with session.scratch_scope(spark):
        [file] = session.materialize(spark.range(0, 3, 1, 1), "inside").inputFiles()
    assert not Path(file.removeprefix("file://")).exists()
    assert outside_df.count() == 3


def test_missing_checkpoint_dir_raises_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.new_scratch_path(mock_spark, "numbers")
