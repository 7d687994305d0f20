"""Apply deliveries sequentially, each as a separate run on the tables committed by the previous one.

Files are identified by content digest. A file already received for the same day is a retry and is skipped. Any other
file is applied, in an additional run if its day already has one, or archived if a later day has since been applied.
"""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.errors import FeedConflictError
from vendaval.functions.dates import get_run_time
from vendaval.jobs import stages
from vendaval.jobs.landing import Feed, land_written_feed, synonyms_of
from vendaval.jobs.runs import FinishedStage, Run, list_finished_stages, stage
from vendaval.operators.frames import empty_table, count_rows, union_by_name
from vendaval.session import scratch_scope
from vendaval.sources.feed import Inbox, compute_file_digests
from vendaval.sources.files import Folder
from vendaval.sources.warehouse import Changes, Part, Warehouse

log = logging.getLogger(__name__)

# Run kinds that load a landed feed into the history table.
DELIVERY_KINDS = ("weekly", "uploads")

_TERMINAL_STAGES = ("ledger", "set_aside", "metrics")


def backfill(warehouse: Warehouse, inbox: Inbox) -> DataFrame:
    """Apply the inbox's deliveries in chronological order and return the ``ledger`` of runs.

    Folders that are unchanged since they were applied are skipped. A folder whose files were replaced is rejected.
    """
    apply_pending_deliveries(warehouse)
    for day in inbox.days():
        step = f"inbox/{day}"
        fingerprint = Folder(warehouse.spark, inbox.folder(day)).stamp()
        if warehouse.note(step) != fingerprint:
            with scratch_scope(warehouse.spark):
                feed_part = warehouse.write(
                    "feed",
                    Feed(inbox.folder(day), inbox.encoding).lines(warehouse.spark),
                )
            process_delivery(warehouse, day, feed_part, whole_day=True)
            warehouse.commit(step, Changes(note=fingerprint))
    return warehouse.read("ledger")


def process_delivery(
    warehouse: Warehouse,
    day: date,
    part: Part,
    kind: str = "weekly",
    *,
    whole_day: bool = False,
) -> None:
    """Apply the files not yet received for ``day`` from ``part``, a written feed with lineage columns.

    If ``whole_day`` is set, the feed covers the entire day and must extend, not replace, the files already received.
    """
    previous = list_landed_feeds(warehouse, day, kind, withdrawn_too=True)
    if new_part := _filter_new_files(
        warehouse, part, [landed.step.replace["feed"] for landed in previous], whole_day
    ):
        run_time = max(
            [
                get_run_time(day),
                *(landed.run.time + timedelta(seconds=1) for landed in previous),
            ]
        )
        land_written_feed(Run(warehouse, run_time, kind), new_part)
    else:
        log.info("The delivery of %s holds nothing that was not received before", day)
    apply_pending_deliveries(warehouse)


def list_landed_feeds(
    warehouse: Warehouse, day: date, kind: str, *, withdrawn_too: bool = False
) -> list[FinishedStage]:
    """List the completed ``land`` stages for the given day and run kind."""
    finished = list_finished_stages(warehouse, withdrawn_too=withdrawn_too)
    return [
        entry
        for entry in finished
        if (entry.stage, entry.run.day, entry.run.kind) == ("land", day, kind)
    ]


def apply_pending_deliveries(warehouse: Warehouse) -> None:
    """Stage, validate and load every landed but unfinished delivery into the history table, oldest first."""
    finished = list_finished_stages(warehouse)
    completed_runs = {
        entry.run for entry in finished if entry.stage in _TERMINAL_STAGES
    }
    landed_runs = (
        entry.run
        for entry in finished
        if entry.stage == "land" and entry.run.kind in DELIVERY_KINDS
    )
    for run in sorted(
        (run for run in landed_runs if run not in completed_runs),
        key=lambda run: run.time,
    ):
        if not run.finished("stage") and run.overtaken_at("stage"):
            log.warning(
                "The delivery of %s came after a later one and is set aside", run.day
            )
            _archive_stale_delivery(run)
        elif run.finished("history") or not run.overtaken_at("history"):
            stages.stage_feed(run)
            stages.extract(run)
            stages.clean_strictly(run, synonyms_of(run), allow_empty=True)
            stages.load_customers(run)
            stages.load_history(run)
            _add_to_ledger(run)


def _filter_new_files(
    warehouse: Warehouse, part: Part, previous_parts: list[Part], whole_day: bool
) -> Part | None:
    feed = warehouse.read_part(part)
    known_files = union_by_name(
        empty_table(warehouse.spark, "source_file string, digest string"),
        *(
            compute_file_digests(warehouse.read_part(previous_part))
            for previous_part in previous_parts
        ),
    )
    files = compute_file_digests(feed)
    for column, flag in (("digest", "known_content"), ("source_file", "known_name")):
        files = files.join(
            known_files.select(column, F.lit(True).alias(flag)).distinct(),
            column,
            "left",
        )
    is_new = F.col("known_content").isNull()
    total_count, new_count, known_count, overwritten_count = files.agg(
        F.count("*"),
        F.count_distinct(F.when(is_new, F.col("digest"))),
        F.count("known_content"),
        F.count_if(is_new & F.col("known_name")),
    ).first()
    if overwritten_count or (
        whole_day and previous_parts and new_count and not known_count
    ):
        raise FeedConflictError(
            "Files that were applied have been replaced by others; redo their day to load these"
        )
    if new_count == total_count:
        return part if new_count or not previous_parts else None
    unique_new_files = (
        files.where(is_new)
        .groupBy("digest")
        .agg(F.min("source_file").alias("source_file"))
    )
    return (
        warehouse.write("feed", feed.join(unique_new_files, "source_file", "left_semi"))
        if new_count
        else None
    )


@stage("set_aside")
def _archive_stale_delivery(run: Run) -> Changes:
    feed = run.saved("land", "feed")
    counts = count_rows(
        {"lines_set_aside": feed, "history_rows": run.warehouse.read("vendas_hist")}
    )
    return Changes(
        append={
            "overtaken_lines": run.dated(feed),
            "ledger": _build_ledger_row(run, counts),
        }
    )


@stage("ledger")
def _add_to_ledger(run: Run) -> Changes:
    new_versions = run.appended("history", "vendas_hist")
    rewritten = run.saved("history", "vendas_hist")
    counts = count_rows(
        {
            "rows_staged": run.appended("stage", "vendas_raw"),
            "rows_extracted": run.saved("extract", "extract"),
            "sales_valid": run.saved("clean", "cleaned_sales"),
            "customers_inserted": run.appended("customers", "clientes"),
            "versions_opened": new_versions,
            "versions_closed": union_by_name(
                rewritten.where("just_closed"), new_versions.where(~F.col("is_current"))
            ),
            "history_rows": run.warehouse.after(run.step("history")).read(
                "vendas_hist"
            ),
        }
    )
    return Changes(append={"ledger": _build_ledger_row(run, counts)})


def _build_ledger_row(run: Run, counts: DataFrame) -> DataFrame:
    return union_by_name(
        run.warehouse.read("ledger").limit(0), run.dated(counts)
    ).fillna(0)
