"""Tests that each query returns the expected row count or raises a specific error on empty tables."""

import pytest

from tests.support import write_snapshot
from vendaval.errors import EmptyInputError, MissingFeedError
from vendaval.queries.catalog import get_all_queries

EXPECTED_ERRORS = {
    **dict.fromkeys(
        ["clean_lenient", "clean_strict", "load_append", "load_history"],
        EmptyInputError,
    ),
    **dict.fromkeys(
        ["lenient_run", "weekly_run", "weekly_run_restart", "run_metrics"],
        MissingFeedError,
    ),
    **dict.fromkeys(["load_run_log", "publish_run_to_database"], MissingFeedError),
}
# These queries return one row per scheduled delivery and one row per rule, respectively, even on empty input.
FIXED_ROW_COUNTS = {"scan_optional_deliveries": 7, "expectation_suite": 5}


@pytest.mark.parametrize("name", get_all_queries())
def test_empty_tables(spark, tmp_path, name):
    query = get_all_queries()[name]
    snapshot_dir = write_snapshot(tmp_path, {})
    if name in EXPECTED_ERRORS:
        with pytest.raises(EXPECTED_ERRORS[name]):
            query(spark, snapshot_dir)
    else:
        assert len(query(spark, snapshot_dir).collect()) == FIXED_ROW_COUNTS.get(
            name, 0
        )
