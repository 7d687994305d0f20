"""Resumable pipeline runs. A run processes one batch through the stages and can be restarted at any point."""

import logging
import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from functools import wraps
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.errors import StaleRunError
from vendaval.session import default_settings, scratch_scope
from vendaval.sources.warehouse import Changes, Commit, Warehouse

log = logging.getLogger(__name__)

_STAGE_STEP_PATTERN = re.compile(
    r"(?P<kind>\w+)/(?P<time>\d{4}-\d\d-\d\dT[^/]+)/(?P<stage>\w+)"
)

# Outlier dates produce many small files. At Spark's default open cost of 4 MB each, they fill all tasks but one,
# leaving the remaining data in a single skewed task.
_STAGE_SETTINGS = {"spark.sql.files.openCostInBytes": "256k"}


@dataclass(frozen=True)
class Run:
    """A pipeline run, identified by its time and kind. Restarting it resumes after the last completed stage."""

    warehouse: Warehouse
    time: datetime
    kind: str = "weekly"

    @property
    def day(self) -> date:
        """The run date."""
        return self.time.date()

    def step(self, stage_name: str) -> str:
        """Return the warehouse step name for a stage of this run."""
        return f"{self.kind}/{self.time.isoformat()}/{stage_name}"

    def finished(self, stage_name: str) -> bool:
        """Check whether this run has completed the stage."""
        return self.warehouse.finished(self.step(stage_name))

    def overtaken_at(self, stage_name: str) -> bool:
        """Check whether the stage was completed by any run for a later day, or by a later run of the same kind."""
        runs = (
            entry.run
            for entry in list_finished_stages(self.warehouse)
            if entry.stage == stage_name
        )
        return any(
            run.day > self.day or (run.kind == self.kind and run.time > self.time)
            for run in runs
        )

    def require_latest_at(self, stage_name: str) -> None:
        """Raise `StaleRunError` if a later run has completed the stage, to avoid overwriting newer statuses."""
        if self.overtaken_at(stage_name):
            raise StaleRunError(
                f"A later run than that of {self.time} has passed the stage '{stage_name}' already"
            )

    def saved(self, stage_name: str, table: str) -> DataFrame:
        """Read a table as saved by a stage of this run, even if later runs have replaced it."""
        return self.warehouse.replaced_by(self.step(stage_name), table)

    def appended(self, stage_name: str, table: str) -> DataFrame:
        """Read the rows that a stage of this run appended to a table."""
        return self.warehouse.appended_by(self.step(stage_name), table)

    def dated(self, df: DataFrame) -> DataFrame:
        """Prepend a ``run_date`` column, for writing to a log table shared by all runs."""
        return df.select(F.lit(self.day).alias("run_date"), "*")


class FinishedStage(NamedTuple):
    """A completed stage of a run and its warehouse commit."""

    run: Run
    stage: str
    step: Commit


def list_finished_stages(
    warehouse: Warehouse, *, withdrawn_too: bool = False
) -> list[FinishedStage]:
    """List the completed stages of all runs in completion order."""
    matches = (
        (_STAGE_STEP_PATTERN.fullmatch(step.name), step)
        for step in warehouse.steps(withdrawn_too=withdrawn_too)
    )
    return [
        FinishedStage(
            Run(warehouse, datetime.fromisoformat(match["time"]), match["kind"]),
            match["stage"],
            step,
        )
        for match, step in matches
        if match
    ][::-1]


def stage(name: str) -> Callable[[Callable[..., Changes]], Callable[..., None]]:
    """Wrap a function that takes a run and returns a `Changes` as an idempotent stage that commits once per run."""

    def decorator(func: Callable[..., Changes]) -> Callable[..., None]:
        @wraps(func)
        def wrapper(run: Run, *args, **kwargs) -> None:
            if run.finished(name):
                log.info("Skipping %s, which has finished before", run.step(name))
                return
            with scratch_scope(run.warehouse.spark), default_settings(
                run.warehouse.spark, _STAGE_SETTINGS
            ):
                run.warehouse.commit(run.step(name), func(run, *args, **kwargs))
            log.info("Finished %s", run.step(name))

        return wrapper

    return decorator
