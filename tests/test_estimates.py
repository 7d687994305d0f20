"""Tests comparing approximate and fuzzy-matching queries with exact brute-force results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.line_by_line import fold, to_amount
from tests.support import assert_same_rows, edit_distance, read_table, run_sql
from vendaval.queries import audits, feeds, reports


@pytest.fixture(params=["largest", "odd"])
def snapshot(request, sample_data, odd_snapshot):
    """Use the largest sample as well as the edge-case snapshot, because sketches are exact on small inputs."""
    return str(sample_data / "sf0.1") if request.param == "largest" else odd_snapshot


def test_late_customer_estimates_are_within_five_percent(spark, snapshot):
    _, exact_rows = run_sql(
        snapshot,
        """SELECT coalesce(estado, 'desconhecido'), period, count(*), count(DISTINCT id_cliente)
        FROM (SELECT *, unnest([strftime(data_venda, '%Y-%m'), 'all']) AS period FROM vendas)
        JOIN clientes USING (id_cliente) WHERE status_pedido = 'atrasado' AND data_venda IS NOT NULL GROUP BY 1, 2""",
    )
    estimates = sorted(reports.approx_late_customers(spark, snapshot).collect())
    for estimate, exact_row in zip(estimates, sorted(exact_rows), strict=True):
        assert estimate[:3] == exact_row[:3]
        assert abs(estimate.customer_estimate - exact_row[3]) <= max(
            2, 0.05 * exact_row[3]
        )


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, snapshot):
    amounts_by_run_date = defaultdict(list)
    for record in read_table(snapshot, "novas_vendas"):
        if (amount := to_amount(record["valor_venda"])) is not None:
            amounts_by_run_date[record["run_date"]].append(amount)
    rows = feeds.approx_amount_quantiles(spark, snapshot).collect()
    assert sorted(row.run_date for row in rows) == sorted(amounts_by_run_date)
    for row in rows:
        amounts = sorted(amounts_by_run_date[row.run_date])
        assert (row.amount_count, row.min_amount, row.max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            tolerance = 0.001 * len(amounts) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
            )


def test_finds_all_frequent_emails(spark, snapshot):
    emails = (record["email"] or "" for record in read_table(snapshot, "novas_vendas"))
    counts = Counter(fold(email) for email in emails if "@" in email)
    total = counts.total()
    expected = [
        (email, count, total) for email, count in counts.items() if count * 200 >= total
    ]
    assert_same_rows(feeds.approx_frequent_emails(spark, snapshot).collect(), expected)


@pytest.fixture
def near_duplicates(snapshot):
    customers_by_name = defaultdict(list)
    for customer in read_table(snapshot, "clientes"):
        if fold(customer["nome"]) and "@" in (customer["email"] or ""):
            customers_by_name[fold(customer["nome"])].append(
                (customer["id_cliente"], fold(customer["email"]))
            )
    pairs = (
        pair
        for customers in customers_by_name.values()
        for pair in combinations(sorted(customers), 2)
    )
    scored_pairs = [
        (id_a, id_b, edit_distance(email_a, email_b))
        for (id_a, email_a), (id_b, email_b) in pairs
    ]
    return [pair for pair in scored_pairs if pair[2] <= 1]


def test_near_duplicates_match_pairwise_comparison(spark, snapshot, near_duplicates):
    assert near_duplicates
    assert_same_rows(
        audits.near_duplicate_customers(spark, snapshot).collect(), near_duplicates
    )


def test_revenue_by_person_aggregates_transitive_near_duplicates(
    spark, snapshot, near_duplicates
):
    component_by_id = {}
    for id_a, id_b, _ in near_duplicates:
        component = component_by_id.get(id_a, {id_a}) | component_by_id.get(
            id_b, {id_b}
        )
        component_by_id |= dict.fromkeys(component, component)
    id_mapping_sql = ", ".join(
        f"({customer_id}, {min(member_ids)})"
        for customer_id, member_ids in component_by_id.items()
    )
    _, expected = run_sql(
        snapshot,
        f"""SELECT c.id_cliente, nome, sum(valor_venda), count(*), count(DISTINCT v.id_cliente)
        FROM vendas v LEFT JOIN (VALUES {id_mapping_sql}) merged (account, kept) ON account = v.id_cliente
        JOIN clientes c ON c.id_cliente = coalesce(kept, v.id_cliente) WHERE status_pedido = 'entregue' GROUP BY ALL""",
    )
    assert_same_rows(reports.revenue_by_person(spark, snapshot).collect(), expected)
