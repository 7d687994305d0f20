"""Check that every query with reference SQL returns the same result as DuckDB."""

import pytest

from tests.odd_shop import generate_dirty_tables
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    configured,
    run_sql,
    write_snapshot,
)
from vendaval.operators.timeline import find_hot_keys
from vendaval.queries.catalog import get_all_queries, get_reference_sql
from vendaval.queries.snapshot import Snapshot

parametrize_queries = pytest.mark.parametrize(
    "query",
    [
        pytest.param(query, id=name)
        for name, query in get_all_queries().items()
        if get_reference_sql(query)
    ],
)


def assert_matches_sql(spark, query, snapshot_dir):
    columns, expected = run_sql(snapshot_dir, get_reference_sql(query))
    result_df = query(spark, snapshot_dir)
    assert result_df.columns == columns
    assert expected, "the tables give this query nothing to find"
    assert_same_rows(result_df.collect(), expected)


@parametrize_queries
def test_matches_sql(spark, query, snapshot):
    assert_matches_sql(spark, query, snapshot)


@pytest.fixture(scope="module")
def skewed_snapshot(spark, tmp_path_factory):
    tables = Snapshot(
        spark,
        write_snapshot(
            tmp_path_factory.mktemp("skewed"), generate_dirty_tables(seed=2)
        ),
    )
    with configured(spark, LARGE_DATA_CONF):
        assert find_hot_keys(tables["vendas_hist"], "sale_key") == ["1"]
        assert find_hot_keys(tables["novas_vendas"], "id_venda") == [1]
    return tables.folder


@parametrize_queries
def test_matches_sql_with_large_table_plans(spark, query, skewed_snapshot):
    with configured(spark, LARGE_DATA_CONF):
        assert_matches_sql(spark, query, skewed_snapshot)
