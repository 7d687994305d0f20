"""Check that token offsets and mixing budgets are unchanged when Spark recomputes lost shuffle outputs."""

import pytest

from tests.support import LARGE_DATA_CONF, configured, collect_sorted_rows
from tests.test_lost_executors import losing_shuffle_outputs
from vendaval.llm import queries


@pytest.mark.parametrize("query", [queries.token_file_round_trip, queries.source_mix])
def test_results_are_unchanged_after_shuffle_output_loss(spark, sample_data, query):
    data_dir = str(sample_data / "sf0.001")
    with configured(spark, LARGE_DATA_CONF), losing_shuffle_outputs(spark):
        recomputed_rows = collect_sorted_rows(query(spark, data_dir))
    assert recomputed_rows == collect_sorted_rows(query(spark, data_dir))
