"""Tests for query plan properties that affect performance on large tables."""

import io
import re
from contextlib import redirect_stdout
from datetime import date, datetime
from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import (
    LARGE_DATA_CONF,
    configured,
    line,
    collect_sorted_rows,
    table,
    write_csv,
)
from vendaval.jobs import direct, reporting, stages
from vendaval.jobs.history import known_versions
from vendaval.jobs.runs import Run, stage
from vendaval.operators.keyed import lookup_join
from vendaval.operators.numbering import number_by_position
from vendaval.operators.timeline import Timeline
from vendaval.plans.history import SALES_HISTORY
from vendaval.queries import audits, history, reports
from vendaval.queries.snapshot import Snapshot
from vendaval.sources.feed import NUMBERED_COLUMNS, Inbox
from vendaval.sources.warehouse import Changes, Warehouse
from vendaval.streaming.memory import lookup_state


def get_query_plan(df: DataFrame) -> str:
    full_metadata_conf = configured(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "999"}
    )
    with redirect_stdout(io.StringIO()) as stdout, full_metadata_conf:
        df.explain()
    return stdout.getvalue()


@pytest.fixture
def many_customers(spark, warehouse) -> Warehouse:
    # Synthetic customer records.
    columns = (
        "id id_cliente_raw",
        "'Ana' nome",
        "concat(id, '@example.com') email",
        "true flag_valid",
    )
    warehouse.save("clientes_raw", spark.range(1, 501).selectExpr(*columns))
    return warehouse


def test_report_pushes_down_filters_and_prunes_columns(spark, odd_snapshot):
    plan = get_query_plan(reports.top_customers(spark, odd_snapshot))
    assert "GreaterThanOrEqual(data_venda,2025-08-24)" in plan
    assert "EqualTo(status_pedido,entregue)" in plan
    assert "ReadSchema: struct<id_cliente:bigint,nome:string>" in plan
    assert "TakeOrderedAndProject" in plan


def test_extract_and_reports_prune_partitions_before_date_range(
    spark, odd_snapshot, warehouse
):
    for name in ("vendas_raw", *reporting.SALES_TABLES):
        warehouse.save(name, Snapshot(spark, odd_snapshot)[name])
    run = Run(warehouse, datetime(2025, 10, 26, 12))
    report_dfs = (
        reporting.reported_sales(warehouse, name, run.day)
        for name in reporting.SALES_TABLES
    )
    for df in (stages.read_recent_staged_sales(run), *report_dfs):
        assert re.search(
            r"PartitionFilters: \[[^]]*sale_month#\d+ >= 202509", get_query_plan(df)
        )


def test_history_reports_filter_before_shuffle(spark, odd_snapshot):
    as_of_plan = get_query_plan(
        reports.weekly_top_customers_as_known(spark, odd_snapshot)
    )
    assert (
        "GreaterThanOrEqual(data_venda,2025-06-22)" in as_of_plan
        and "GreaterThan(valid_to,2025-06-29)" in as_of_plan
    )
    assert "LessThan(data_venda,2025-08-01)" in get_query_plan(
        reports.open_order_aging(spark, odd_snapshot)
    )


def test_state_lookup_pushes_down_batch_id_range(spark, odd_snapshot):
    plan = get_query_plan(
        lookup_state(
            Snapshot(spark, odd_snapshot)["vendas"],
            spark.range(40, 50).toDF("id_venda"),
        )
    )
    assert "GreaterThanOrEqual(id_venda,40), LessThanOrEqual(id_venda,49)" in plan


def test_close_versions_shuffles_only_current_versions(spark, odd_snapshot):
    history_df = Snapshot(spark, odd_snapshot)["vendas_hist"]
    new_versions_df = spark.range(50).selectExpr(
        "string(id) sale_key", "DATE '2025-10-26' valid_from"
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        updated_df = SALES_HISTORY.close_versions(history_df, new_versions_df)
        assert re.search(
            r"Exchange hashpartitioning\(sale_key.*\n.*Filter .*is_current",
            get_query_plan(updated_df),
        )
        assert updated_df.count() == history_df.count()


def test_tables_are_written_with_zstd_compression(
    spark, odd_snapshot, warehouse, tmp_path
):
    tables = Snapshot(spark, odd_snapshot)
    for name in ("clientes", "vendas_hist"):
        warehouse.save(name, tables[name])
    footers = (pq.read_metadata(path) for path in tmp_path.rglob("*.parquet"))
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_load_skips_closed_versions_older_than_batch(spark, warehouse):
    columns = (
        "id id_venda",
        "id raw_sale_id",
        "string(id % 2) sale_key",
        "id IN (1, 8) is_current",
    )
    warehouse.save("vendas_hist", spark.range(9).selectExpr(*columns))
    batch_df = table(spark, "sale_key string, id_venda_raw bigint", ("0", 6), ("1", 20))
    assert collect_sorted_rows(known_versions(warehouse, batch_df), "id_venda") == [
        (1,),
        (6,),
        (7,),
        (8,),
    ]
    assert collect_sorted_rows(
        known_versions(warehouse, batch_df.select("sale_key")), "id_venda"
    ) == [(1,), (8,)]


def test_only_outlier_dates_are_repartitioned_before_write(spark, warehouse, tmp_path):
    date_expr = "CASE id % 10 WHEN 0 THEN NULL WHEN 1 THEN DATE '2020-01-05' ELSE DATE '2025-10-20' END data_venda"
    sales_df = spark.range(0, 400, 1, 4).selectExpr("id id_venda", date_expr)
    part = warehouse.write("vendas", sales_df, gather=F.year("data_venda") < 2025)
    assert collect_sorted_rows(
        warehouse.read_part(part), *sales_df.columns
    ) == collect_sorted_rows(sales_df, *sales_df.columns)
    assert [
        len(list(tmp_path.rglob(f"sale_month={month}/*.parquet")))
        for month in (202001, 202510)
    ] == [1, 4]


def test_direct_load_compresses_materialized_feed(warehouse, tmp_path):
    codecs, log_entries = set(), direct.log_entries

    def log_entries_spy(*args):
        footers = (
            pq.read_metadata(urlparse(path).path)
            for path in args[-1]["feed_rows"].inputFiles()
        )
        codecs.update(
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        )
        return log_entries(*args)

    with patch.object(direct, "log_entries", log_entries_spy):
        direct.load(warehouse, write_csv(tmp_path / "feed.csv", [line()]))
    assert codecs == {"ZSTD"}


def test_stage_balances_scan_partitions_despite_many_small_files(
    spark, warehouse, tmp_path
):
    input_dir = str(tmp_path / "files")
    partition_sizes = []
    for num_rows, num_files in ((1_200_000, 4), (60, 60)):
        spark.range(num_rows, numPartitions=num_files).select(
            F.xxhash64("id").alias("value")
        ).write.parquet(input_dir, "append")

    @stage("scan")
    def scan(run: Run) -> Changes:
        counts_df = (
            spark.read.parquet(input_dir).groupBy(F.spark_partition_id()).count()
        )
        partition_sizes.extend(row["count"] for row in counts_df.collect())
        return Changes()

    with configured(spark, {"spark.sql.files.minPartitionNum": "8"}):
        original_conf = spark.conf.getAll
        scan(Run(warehouse, datetime(2025, 10, 26, 12)))
        assert spark.conf.getAll == original_conf
    assert sum(partition_sizes) == 1_200_060 and max(partition_sizes) < 400_000


def test_replayed_sales_are_filtered_before_window_functions(spark, odd_snapshot):
    history_df = Snapshot(spark, odd_snapshot)["vendas_hist"]
    changes = Timeline.of(
        history_df.drop("valid_to", "is_current"),
        "sale_key",
        "raw_sale_id",
        hot_keys=[],
    )
    window_input_plan = get_query_plan(
        SALES_HISTORY.open_versions(history_df, changes, "raw_sale_id")
    ).rpartition("Window")[2]
    assert re.search(r"Filter .*_loaded_through", window_input_plan)


def test_sequential_ids_are_encoded_compactly(spark, warehouse, tmp_path):
    warehouse.save("ids", spark.range(0, 200_000, 1, 1))
    assert sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 20_000


def test_archived_deliveries_are_written_with_gzip_compression(
    spark, odd_snapshot, tmp_path
):
    tables = Snapshot(spark, odd_snapshot)
    inbox = Inbox(spark, str(tmp_path / "inbox"), columns=NUMBERED_COLUMNS)
    inbox.fill(tables["novas_vendas"])
    assert {path.suffix for path in (tmp_path / "inbox").rglob("part-*")} == {".gz"}
    run_date = inbox.days()[0]
    assert (
        inbox.read(run_date).count()
        == tables["novas_vendas"].where(F.col("run_date") == run_date).count()
    )


def test_top_n_per_group_applies_limit_before_shuffle(spark, odd_snapshot):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_query_plan(reports.top_customers_by_state(spark, odd_snapshot)),
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (history.scd2_current, 1),
        (history.scd2_changes_between, 1),
        (history.time_in_status, 1),
        (audits.scd2_integrity_audit, 1),
        (audits.layer_reconciliation, 2),
        (reports.revenue_by_customer, 2),
    ],
)
def test_each_table_is_shuffled_once(spark, odd_snapshot, query, shuffles):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert get_query_plan(query(spark, odd_snapshot)).count("Exchange") == shuffles


def test_numbering_contiguous_ranges_avoids_shuffle(spark):
    df = spark.range(1, 1000).union(spark.range(10**10, 10**10 + 1000))
    assert "Exchange" not in get_query_plan(number_by_position(df, "id", "number"))


def test_lookup_join_against_aggregate_supports_aqe_skew_join(spark):
    conf = LARGE_DATA_CONF | {
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    skewed_df = spark.range(0, 200_000, 1, 8).withColumn(
        "key", F.greatest(F.col("id") - 120_000, F.lit(0))
    )
    lookup_df = spark.range(1000).groupBy((F.col("id") * 2).alias("key")).count()
    with configured(spark, conf):
        totals_df = lookup_join(skewed_df, lookup_df, "key").agg(
            F.sum("id"), F.sum("count")
        )
        totals_df.collect()
        assert "skew=true" in get_query_plan(totals_df)
