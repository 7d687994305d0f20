"""Tests for model holdout accuracy, target leakage and edge-case inputs."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml.clustering import KMeansSummary
from pyspark.sql import functions as F

from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    configured,
    read_table,
    collect_sorted_rows,
    run_sql,
    table,
    write_snapshot,
)
from vendaval.errors import JobError
from vendaval.models import amounts, forecast, late_risk
from vendaval.queries import predictions
from vendaval.queries.predictions import FIRST_HOLDOUT_DAY, FORECAST_DAY
from vendaval.queries.snapshot import REPORT_DATE, Snapshot


@pytest.fixture(params=["sf0.01", "sf0.1"])
def realistic(request, sample_data):
    return str(sample_data / request.param)


def test_late_risk_ranks_late_orders_higher(spark, realistic):
    scored = predictions.late_order_classifier(spark, realistic).toPandas()
    late_count = scored.was_late.sum()
    rank_sum = scored.late_probability.rank()[scored.was_late].sum()
    roc_auc = (rank_sum - late_count * (late_count + 1) / 2) / (
        late_count * (len(scored) - late_count)
    )
    assert roc_auc >= 0.62


def test_late_risk_is_independent_of_partitioning_and_holdout_labels(
    spark, odd_snapshot, tmp_path
):
    scored = collect_sorted_rows(predictions.late_order_classifier(spark, odd_snapshot))
    _, expected = run_sql(
        odd_snapshot,
        """SELECT sale_key, first(data_venda ORDER BY valid_from, id_venda) AS sold,
            count(*) FILTER (status_pedido = 'atrasado') > 0
        FROM vendas_hist WHERE sale_key IS NOT NULL GROUP BY sale_key HAVING sold >= DATE '2025-08-01'""",
    )
    assert_same_rows([row[:3] for row in scored], expected)
    assert all(0 <= row[3] <= 1 for row in scored)

    tables = Snapshot(spark, odd_snapshot)
    status = F.when(
        F.col("sale_key").isin([row[0] for row in scored]), "atrasado"
    ).otherwise(F.col("status_pedido"))
    modified_df = (
        tables["vendas_hist"].withColumn("status_pedido", status).repartition(5)
    )
    with configured(spark, LARGE_DATA_CONF):
        rescored_df = late_risk.train_and_score(
            tables["clientes"], modified_df, FIRST_HOLDOUT_DAY, str(tmp_path / "model")
        )
        assert collect_sorted_rows(rescored_df, "sale_key", "late_probability") == [
            (row[0], row[3]) for row in scored
        ]


def test_amount_estimates_outperform_median_baseline(spark, realistic):
    holdout = (
        predictions.missing_amount_model(spark, realistic)
        .where("sale_group = 'holdout'")
        .toPandas()
    )
    _, [(median,)] = run_sql(
        realistic,
        "SELECT median(valor_venda) FROM vendas WHERE valor_venda > 0 AND data_venda < DATE '2025-08-01'",
    )
    log_actual = np.log(holdout.valor_venda.astype(float))
    assert (
        abs(log_actual - np.log(holdout.estimated_amount)).mean()
        <= 0.8 * abs(log_actual - math.log(median)).mean()
    )


def test_amount_estimates_cover_missing_and_holdout_sales_without_leakage(
    spark, odd_snapshot
):
    estimates = collect_sorted_rows(
        predictions.missing_amount_model(spark, odd_snapshot)
    )
    _, expected = run_sql(
        odd_snapshot,
        """SELECT id_venda, if(valor_venda IS NULL, 'missing', 'holdout'), valor_venda FROM vendas
        WHERE valor_venda IS NULL OR (valor_venda > 0 AND data_venda >= DATE '2025-08-01')""",
    )
    assert_same_rows([row[:3] for row in estimates], expected)
    assert all(0 < row[3] < math.inf for row in estimates)

    tables = Snapshot(spark, odd_snapshot)
    amount = F.col("valor_venda")
    modified_amount = F.when(
        F.col("data_venda") >= FIRST_HOLDOUT_DAY, amount / 2
    ).otherwise(amount)
    modified_df = tables["vendas"].withColumn("valor_venda", modified_amount)
    rescored_df = amounts.estimate_missing_and_holdout(
        tables["clientes"], modified_df, FIRST_HOLDOUT_DAY
    )
    assert_same_rows(
        collect_sorted_rows(rescored_df, "id_venda", "estimated_amount"),
        [(row[0], row[3]) for row in estimates],
    )


def test_forecast_error_is_within_tolerance(spark, realistic):
    forecast_df = predictions.late_orders_forecast(spark, realistic).toPandas()
    actual_total = forecast_df.actual_count.sum()
    assert abs(forecast_df.forecast_count.sum() - actual_total) <= 0.35 * actual_total
    assert (
        actual_total < 1000
        or abs(forecast_df.forecast_count - forecast_df.actual_count).sum()
        <= 0.6 * actual_total
    )


def test_forecast_covers_every_state_and_ignores_future_sales(spark, odd_snapshot):
    forecast_rows = collect_sorted_rows(
        predictions.late_orders_forecast(spark, odd_snapshot)
    )
    _, expected = run_sql(
        odd_snapshot,
        """SELECT coalesce(estado, 'desconhecido'), DATE '2025-08-04' + range::INT AS coming,
            count(*) FILTER (data_venda = DATE '2025-08-04' + range::INT)
        FROM vendas JOIN clientes USING (id_cliente), range(14) WHERE status_pedido = 'atrasado'
        GROUP BY 1, 2 HAVING min(data_venda) <= DATE '2025-08-03'""",
    )
    assert_same_rows([row[:3] for row in forecast_rows], expected)
    assert all(0 <= row[3] < math.inf for row in forecast_rows)

    tables = Snapshot(spark, odd_snapshot)
    train_df = tables["vendas"].where(F.col("data_venda") <= FORECAST_DAY)
    train_only_forecast_df = forecast.forecast_late_orders(
        tables["clientes"], train_df, FORECAST_DAY
    )
    assert [row[3] for row in collect_sorted_rows(train_only_forecast_df)] == [
        row[3] for row in forecast_rows
    ]


def test_forecast_gives_nonzero_weight_to_old_late_orders(spark):
    customers = table(spark, "id_cliente bigint, estado string", (1, "RN"), (2, "PE"))
    late_orders = [
        (1, FORECAST_DAY - timedelta(age_days), "atrasado") for age_days in range(300)
    ]
    schema = "id_cliente bigint, data_venda date, status_pedido string"
    sales = table(
        spark, schema, *late_orders, (2, FORECAST_DAY - timedelta(200), "atrasado")
    )
    forecast_df = forecast.forecast_late_orders(customers, sales, FORECAST_DAY)
    totals = dict(forecast_df.groupBy("estado").sum("forecast_count").collect())
    assert totals["RN"] == pytest.approx(14, rel=0.05) and 0 < totals["PE"] < 0.1


def test_status_forecast_matches_reference_markov_chain(spark, snapshot):
    state_by_customer = {
        row["id_cliente"]: row["estado"] for row in read_table(snapshot, "clientes")
    }
    daily_status = {}
    for version in sorted(
        read_table(snapshot, "vendas_hist"), key=lambda row: row["id_venda"]
    ):
        raw_state_status = (
            state_by_customer.get(version["id_cliente"]),
            version["status_pedido"],
        )
        state_status = tuple(
            "desconhecido" if value is None else value for value in raw_state_status
        )
        end_date = min(version["valid_to"] or date.max, REPORT_DATE + timedelta(1))
        if version["sale_key"] is not None:
            days = range(version["valid_from"].toordinal(), end_date.toordinal())
            daily_status |= {(version["sale_key"], day): state_status for day in days}
    transitions = defaultdict(Counter)
    for (sale_key, day), state_status in daily_status.items():
        if (sale_key, day + 1) in daily_status:
            transitions[state_status][daily_status[sale_key, day + 1][1]] += 1

    counts, expected = (
        Counter(
            state_status
            for (_, day), state_status in daily_status.items()
            if day == REPORT_DATE.toordinal()
        ),
        {},
    )
    for horizon in range(1, 15):
        prev_counts, counts = counts, Counter()
        for (state, status), count in prev_counts.items():
            outgoing = transitions[state, status] or Counter([status])
            counts.update(
                {
                    (state, next_status): count * frequency / outgoing.total()
                    for next_status, frequency in outgoing.items()
                }
            )
        expected |= {
            (state, horizon, status): count for (state, status), count in counts.items()
        }
    assert {
        row[:3]: row[3] for row in predictions.status_outlook(spark, snapshot).collect()
    } == pytest.approx(expected)


def test_segments_have_low_within_cluster_variance(spark, realistic):
    customers = predictions.customer_segments(spark, realistic).toPandas()
    features = np.log1p(
        customers[["recency_days", "qtd_compras", "total_vendas"]]
        .astype(float)
        .to_numpy()
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[customers.segment == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(features)), customers.segment].sum()
        <= 0.5 * (features**2).sum()
    )


def test_segments_are_independent_of_partitioning(spark, snapshot):
    segmented = collect_sorted_rows(predictions.customer_segments(spark, snapshot))
    _, expected = run_sql(
        snapshot,
        """SELECT id_cliente, DATE '2025-08-31' - max(data_venda), count(*), sum(valor_venda)
        FROM vendas JOIN clientes USING (id_cliente)
        WHERE status_pedido = 'entregue' AND valor_venda > 0 AND data_venda <= DATE '2025-08-31' GROUP BY 1""",
    )
    assert_same_rows([row[:4] for row in segmented], expected)
    with configured(spark, LARGE_DATA_CONF):
        assert (
            collect_sorted_rows(predictions.customer_segments(spark, snapshot))
            == segmented
        )


@pytest.mark.parametrize(
    "totals", [["5"], ["5", "5", "6"], ["5"] * 50 + ["1000.00", "1000.01", "1000.02"]]
)
def test_all_segments_are_populated_given_enough_distinct_customers(
    spark, tmp_path, totals
):
    sale = {"data_venda": REPORT_DATE, "status_pedido": "entregue"}
    rows = [
        sale | {"id_venda": key, "id_cliente": key, "valor_venda": Decimal(total)}
        for key, total in enumerate(totals)
    ]
    segmented = predictions.customer_segments(
        spark, write_snapshot(tmp_path, {"clientes": rows, "vendas": rows})
    )
    assert {row.segment for row in segmented.collect()} == set(range(len(set(totals))))


def test_empty_segment_raises_job_error(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KMeansSummary, "clusterSizes", [2, 0])
    sale = {"data_venda": REPORT_DATE, "status_pedido": "entregue"}
    rows = [
        sale | {"id_venda": key, "id_cliente": key, "valor_venda": Decimal(key)}
        for key in (1, 2)
    ]
    with pytest.raises(JobError, match="left a segment empty"):
        predictions.customer_segments(
            spark, write_snapshot(tmp_path, {"clientes": rows, "vendas": rows})
        )
