"""Row-level lineage for every feed line, reconstructed from the intermediate outputs of each run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.jobs.runs import Run, list_finished_stages
from vendaval.operators.frames import union_by_name
from vendaval.sources.warehouse import Warehouse


def trace_lines(warehouse: Warehouse) -> DataFrame:
    """Save and return ``feed_trace``: the outcome (``fate``) of each line staged by a run that loaded the history.

    A line is ``versioned`` if any run created a version from it, or else ``no_change`` if any run found it valid.
    Other extracted lines are ``rejected``, with the reasons from the last run that extracted them. Lines that were
    never extracted are ``undated`` or ``too_old``. ``decided_on`` is the date of the run that determined the outcome,
    falling back to the run that staged the line.
    """
    runs = [
        finished.run
        for finished in list_finished_stages(warehouse)
        if finished.stage == "history"
    ]
    staged = [
        run.dated(run.appended("stage", "vendas_raw"))
        for run in runs
        if run.finished("stage")
    ]
    if not staged:
        return warehouse.save("feed_trace", warehouse.read("feed_trace").limit(0))
    outcomes = (
        union_by_name(*map(_get_run_outcomes, runs))
        .groupBy("id_venda_raw")
        .agg(
            F.min("versioned").alias("versioned"),
            F.min("no_change").alias("no_change"),
            F.max("rejected").alias("rejected"),
            F.max_by("reasons", "rejected_at").alias("reasons"),
        )
    )
    outcome_columns = ("versioned", "no_change", "rejected")
    skip_reason = F.when(F.col("data_venda").isNull(), "undated").otherwise("too_old")
    outcome = F.coalesce(
        *(F.when(F.col(name).isNotNull(), name) for name in outcome_columns),
        skip_reason
    )
    feed_trace = (
        union_by_name(*staged)
        .join(outcomes, "id_venda_raw", "left")
        .select(
            "seq",
            "run_date",
            F.col("sale_key").cast("bigint").alias("id_venda"),
            "id_venda_raw",
            outcome.alias("fate"),
            F.coalesce(*outcome_columns, "run_date").alias("decided_on"),
            F.when(outcome == "rejected", F.col("reasons")).alias("reasons"),
        )
    )
    return warehouse.save("feed_trace", feed_trace)


def _get_run_outcomes(run: Run) -> DataFrame:
    """Return the staged sales a run versioned, found valid or rejected, with the run date in that outcome's column."""
    run_date = F.lit(run.day)
    commit_version = F.lit(run.warehouse.step(run.step("clean")).version)
    new_versions = run.appended("history", "vendas_hist").withColumnRenamed(
        "raw_sale_id", "id_venda_raw"
    )
    quarantined = run.appended("clean", "quarantine").withColumnRenamed(
        "id", "id_venda_raw"
    )
    rejected = quarantined.where("entity = 'venda' AND data_venda IS NOT NULL")
    return union_by_name(
        new_versions.select("id_venda_raw", run_date.alias("versioned")),
        run.saved("clean", "cleaned_sales").select(
            "id_venda_raw", run_date.alias("no_change")
        ),
        rejected.select(
            "id_venda_raw",
            run_date.alias("rejected"),
            commit_version.alias("rejected_at"),
            "reasons",
        ),
    )
