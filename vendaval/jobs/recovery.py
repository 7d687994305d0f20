"""Recovery jobs for reprocessing a bad delivery and loading late-arriving ones.

Both roll the tables back to before the first affected run in a single commit, then replay the landed feeds in order.
Readers never see partially written tables, and an interrupted job can be resumed by rerunning it.
The folders of the earlier snapshot and the landed feeds must still exist. Any compactions, repairs and rollbacks of
the history since that snapshot are also reverted.
"""

from dataclasses import replace
from datetime import date

from vendaval.errors import JobError
from vendaval.jobs.deliveries import (
    DELIVERY_KINDS,
    apply_pending_deliveries,
    list_landed_feeds,
)
from vendaval.jobs.landing import Feed, have_same_files
from vendaval.jobs.runs import list_finished_stages
from vendaval.session import scratch_scope
from vendaval.sources.warehouse import Changes, Warehouse

_LOADED_TABLES = {
    "clientes_raw",
    "vendas_raw",
    "clientes",
    "vendas_hist",
    "quarantine",
    "ledger",
    "overtaken_lines",
}


def reprocess_delivery(warehouse: Warehouse, day: date, corrected_feed: Feed) -> None:
    """Rebuild the tables with ``corrected_feed`` as the only delivery for ``day``, replaying later deliveries."""
    spark = warehouse.spark
    previous = list_landed_feeds(warehouse, day, "weekly")
    if not previous:
        raise JobError(f"No delivery of {day} has been loaded")
    run = previous[0].run
    note = corrected_feed.note(spark)
    with scratch_scope(spark):
        feed_part = warehouse.write("feed", corrected_feed.lines(spark))
    is_retry = (
        len(previous) == 1
        and previous[0].step.withdraw
        and previous[0].step.note["synonyms"] == note["synonyms"]
    )
    if not (
        is_retry
        and have_same_files(warehouse.read_part(feed_part), run.saved("land", "feed"))
    ):
        rollback = _build_rollback_changes(warehouse, day)
        withdrawn = [*rollback.withdraw, *(landed.step.version for landed in previous)]
        warehouse.commit(
            run.step("land"),
            replace(
                rollback, replace={"feed": feed_part}, note=note, withdraw=withdrawn
            ),
        )
    apply_pending_deliveries(warehouse)


def admit_overtaken(warehouse: Warehouse) -> None:
    """Rebuild the tables as if the late deliveries in ``overtaken_lines`` had arrived on time."""
    if days := [
        entry.run.day
        for entry in list_finished_stages(warehouse)
        if entry.stage == "set_aside"
    ]:
        warehouse.commit(
            "admit_overtaken", _build_rollback_changes(warehouse, min(days))
        )
    apply_pending_deliveries(warehouse)


def _build_rollback_changes(warehouse: Warehouse, day: date) -> Changes:
    """Build a change set that reverts every stage except ``land`` for deliveries on or after ``day``."""
    stages = [
        entry
        for entry in list_finished_stages(warehouse)
        if entry.run.kind in DELIVERY_KINDS and entry.stage != "land"
    ]
    first_version = min(
        (entry.step.version for entry in stages if entry.run.day >= day), default=None
    )
    if first_version is None:
        return Changes()
    to_revert = [
        entry.step.version for entry in stages if entry.step.version >= first_version
    ]
    for step in warehouse.steps():
        is_unrelated = (
            step.version > first_version
            and step.version not in to_revert
            and step.name != "save/vendas_hist"
        )
        if is_unrelated and step.tables & _LOADED_TABLES:
            raise JobError(
                f"Going back to {day} would lose the changes of {step.name}, which cannot be applied again"
            )
    snapshot = warehouse.at(first_version - 1)
    restored = {
        name: snapshot.locations(name)
        for name in _LOADED_TABLES.intersection(warehouse.tables())
    }
    return Changes(keep=restored, withdraw=to_revert)
