"""Tests that jobs produce the same rows and IDs when Spark recomputes lost shuffle outputs."""

import threading
from contextlib import contextmanager

import pytest

from tests.support import LARGE_DATA_CONF, assert_same_rows, configured, run_sql
from vendaval.queries import history, loads
from vendaval.queries.catalog import get_reference_sql


@contextmanager
def losing_shuffle_outputs(spark, times=15, every_seconds=0.7):
    """Simulate executor loss by periodically unregistering all shuffle outputs."""
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()

    def remove_shuffle_outputs():
        for _ in range(times):
            if stop_event.wait(every_seconds):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = threading.Thread(target=remove_shuffle_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize("query", [loads.weekly_run_restart, history.scd2_merge])
def test_results_match_reference_after_shuffle_output_loss(spark, odd_snapshot, query):
    with configured(spark, LARGE_DATA_CONF), losing_shuffle_outputs(spark):
        rows = query(spark, odd_snapshot).collect()
    assert_same_rows(rows, run_sql(odd_snapshot, get_reference_sql(query))[1])
