"""Expectation suites, stored by name as JSON in the warehouse."""

from datetime import date

from pyspark.sql import functions as F

from vendaval.operators.expectations import Suite
from vendaval.plans import quality
from vendaval.plans.cleaning import CleanedTables
from vendaval.sources.files import Folder
from vendaval.sources.warehouse import Changes, FileWriter, Warehouse

_SUITE_FILENAME = "suite.json"


def build_expectation_changes(
    warehouse: Warehouse, cleaned: CleanedTables, run_date: date
) -> Changes:
    """Build a change set that appends suite results for the cleaned customers and sales to ``expectation_results``.

    Suites saved in the warehouse override the built-in defaults, which are saved on first use.
    """
    active_suites = [
        load_suite_or_default(warehouse, default)
        for default in (quality.CUSTOMER_SUITE, quality.SALES_SUITE)
    ]
    results = quality.verdict(zip(active_suites, cleaned, strict=True)).select(
        F.lit(run_date).alias("run_date"), "*"
    )
    return Changes(
        replace=_make_suite_writers(*active_suites),
        append={"expectation_results": results},
    )


def save_suite(warehouse: Warehouse, suite: Suite) -> None:
    """Save ``suite`` for later runs, replacing any suite with the same name."""
    warehouse.commit("save_suite", Changes(replace=_make_suite_writers(suite)))


def load_suite_or_default(warehouse: Warehouse, default: Suite) -> Suite:
    """Load the saved suite with the same name as ``default``, or return ``default`` if none exists."""
    locations = warehouse.locations(_get_entry_name(default))
    return (
        Suite.from_json(
            Folder(warehouse.spark, locations[0]).read_text(_SUITE_FILENAME)
        )
        if locations
        else default
    )


def _make_suite_writers(*suites: Suite) -> dict[str, FileWriter]:
    def make_writer(suite: Suite) -> FileWriter:
        return lambda folder: folder.create_text(_SUITE_FILENAME, suite.to_json())

    return {_get_entry_name(suite): make_writer(suite) for suite in suites}


def _get_entry_name(suite: Suite) -> str:
    return f"suite.{suite.name}"
