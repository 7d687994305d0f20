"""Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, so nothing is written in place. Each job step writes to new directories and then adds
a small commit file that names the step and lists the directories of every table. Readers use the latest commit, so they
never see a partial write, and a restarted job uses the commit log to determine which steps have finished.

Large tables use Spark's native Parquet partitioning. A step that updates some of their rows replaces whole partitions.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import partial
from typing import Any, NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vendaval.errors import ConcurrentWriteError, JobError
from vendaval.functions.dates import month_number
from vendaval.operators.frames import empty_table, union_by_name
from vendaval.schemas import DECLARED_TABLES
from vendaval.session import COMPRESSED_WRITE_OPTIONS, run_in_parallel
from vendaval.sources.files import Folder

# Callback that writes output other than a Parquet table, such as an export, to the given new directory.
FileWriter = Callable[[Folder], None]

_PART_NAME_PATTERN = re.compile(r"part=(?P<version>[0-9]{8})-[0-9a-f]{8}")


class Partitioning(NamedTuple):
    """A table's integer partition column, and how its value is derived from the ``source`` column."""

    column: str
    source: str
    derive: Callable[[Column], Column]

    def value(self) -> Column:
        """Return the expression that computes each row's partition value."""
        return self.derive(F.col(self.source)).cast("int").alias(self.column)


PARTITIONINGS = {
    **dict.fromkeys(
        ["vendas_raw", "vendas", "vendas_hist"],
        Partitioning("sale_month", "data_venda", month_number),
    ),
    "weekly_revenue": Partitioning("week_month", "week_start", month_number),
    # Staged customers without an email never change, so their partition is append-only.
    "clientes_raw": Partitioning("has_email", "email", F.isnotnull),
}


@dataclass(frozen=True)
class Part:
    """A directory of written data, with its schema if it contains Parquet."""

    path: str
    schema: str | None = None

    @classmethod
    def of(cls, path: str, df: DataFrame) -> Self:
        """Create a part for the Parquet files at ``path``, using the schema of ``df``."""
        return cls(path, ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes))


@dataclass(frozen=True)
class Changes:
    """One step's changes, keyed by table: replacement data, existing directories to keep, and data to append.

    ``note`` is any small JSON value to store as commit metadata. ``withdraw`` lists the versions of steps to
    invalidate, so that they no longer count as finished.
    """

    replace: Mapping[str, DataFrame | Part | FileWriter] = field(default_factory=dict)
    keep: Mapping[str, Sequence[str]] = field(default_factory=dict)
    append: Mapping[str, DataFrame | Part] = field(default_factory=dict)
    note: Any = None
    withdraw: Sequence[int] = ()


@dataclass(frozen=True)
class Commit:
    """The commit log entry for a `Changes`."""

    name: str
    version: int
    replace: Mapping[str, Part]
    append: Mapping[str, Part]
    note: Any
    withdraw: Sequence[int]

    @property
    def tables(self) -> set[str]:
        """The tables that the step wrote to."""
        return {*self.replace, *self.append}


class Warehouse:
    """The tables under a root directory, as of the latest commit or an earlier ``version``. Single-writer only."""

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self.root = Folder(spark, Folder(spark, root).qualified())
        self._commits = Folder(spark, self.root.child("commits"))
        self._version = version or int(
            max(self._commits.names(), default="0").removesuffix(".json")
        )
        self._tables: dict[str, dict] = (
            self._read_commit(self._version)["tables"] if self._version else {}
        )
        self._steps: dict[int, Commit] = {}

    def child(self, name: str) -> Self:
        """Open an independent warehouse in a subdirectory, for a job that runs concurrently with the loads."""
        return type(self)(self.spark, self.root.child(name))

    def at(self, version: int) -> Self:
        """Return a snapshot of the warehouse as of an earlier commit."""
        return type(self)(self.spark, self.root.path, version)

    def tables(self) -> list[str]:
        """List the names of all tables and exports."""
        return sorted(self._tables)

    def locations(self, name: str) -> list[str]:
        """List the directories that make up a table or export."""
        return self._tables.get(name, {}).get("paths", [])

    def read(
        self, name: str, schema: str | None = None, since: date | None = None
    ) -> DataFrame:
        """Read a table. A table with a declared or explicit schema reads as empty until its first write.

        For date-partitioned tables, ``since`` selects rows on or after that date and prunes earlier monthly partitions.
        """
        return self._scan(name, self.locations(name), self._schema(name, schema), since)

    def read_part(self, part: Part) -> DataFrame:
        """Read a written part, whether or not it has been committed."""
        partition_columns = {
            spec.column
            for spec in PARTITIONINGS.values()
            if f"`{spec.column}`" not in part.schema
        }
        return (
            self.spark.read.schema(part.schema)
            .parquet(part.path)
            .drop(*partition_columns)
        )

    def split(self, name: str, affected_df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return all rows of the partitions that ``affected_df`` touches, and the paths of the other partitions.

        Attached data always counts as affected, so the first change to a table rewrites it into partitions.
        """
        partitioning = PARTITIONINGS[name]
        managed_paths = [path for path in self.locations(name) if self._is_own(path)]
        values = (
            affected_df.select(partitioning.value()).distinct().collect()
            if managed_paths
            else []
        )
        suffixes = tuple(f"/{partitioning.column}={value}" for (value,) in values)
        affected_paths = [
            path for path in self.locations(name) if path not in managed_paths
        ]
        unaffected_paths = []
        for path in managed_paths:
            partitions = self._partitions(path)
            matched = [
                partition for partition in partitions if partition.endswith(suffixes)
            ]
            affected_paths += matched
            unaffected_paths += (
                [partition for partition in partitions if partition not in matched]
                if matched or not partitions
                else [path]
            )
        return self._scan(name, affected_paths, self._schema(name)), unaffected_paths

    def unused_paths(self) -> list[str]:
        """List the directories that were superseded by later commits or never committed.

        They are not deleted here: unfinished runs and reruns need them, so cleanup is left to a retention policy.
        """
        used = {path for name in self._tables for path in self.locations(name)}
        partly_used = {path.rpartition("/")[0] for path in used}
        folders = [
            Folder(self.spark, self.root.child(name)) for name in self.root.names()
        ]
        parts = (
            (folder, _PART_NAME_PATTERN.fullmatch(entry))
            for folder in folders
            for entry in folder.names()
        )
        candidates = (
            folder.child(part[0])
            for folder, part in parts
            if part and int(part["version"]) <= self._version
        )
        paths = (
            subpath
            for path in candidates
            for subpath in (self._partitions(path) if path in partly_used else [path])
        )
        return [path for path in paths if path not in used]

    def steps(self, *, withdrawn_too: bool = False) -> Iterator[Commit]:
        """Yield the commits of finished steps, newest first."""
        withdrawn_versions: set[int] = set()
        for version in range(self._version, 0, -1):
            if version not in self._steps:
                self._steps[version] = _parse_commit(self._read_commit(version)["step"])
            if withdrawn_too or version not in withdrawn_versions:
                yield self._steps[version]
            withdrawn_versions.update(self._steps[version].withdraw)

    def step(self, name: str) -> Commit | None:
        """Return the latest finished step with this name, or None."""
        return next((step for step in self.steps() if step.name == name), None)

    def finished(self, step: str) -> bool:
        """Return whether a step has been committed."""
        return self.step(step) is not None

    def note(self, step: str) -> Any:
        """Return the metadata stored with a step's latest commit, or None."""
        commit = self.step(step)
        return commit and commit.note

    def after(self, step: str) -> Self:
        """Return a snapshot of the warehouse as of a finished step's commit."""
        return self.at(self.step(step).version)

    def replaced_by(self, step: str, name: str) -> DataFrame:
        """Read the rows that a finished step replaced a table with, including any extra columns it wrote."""
        return self.read_part(self.step(step).replace[name])

    def appended_by(self, step: str, name: str) -> DataFrame:
        """Read the rows that a finished step appended to a table, including any extra columns it wrote."""
        return self.read_part(self.step(step).append[name])

    def attach(self, locations: Mapping[str, str]) -> None:
        """Register existing Parquet data as tables, read in place and never modified. Existing tables are skipped."""
        sources = {
            name: Folder(self.spark, path)
            for name, path in locations.items()
            if name not in self._tables
        }
        for source in sources.values():
            if not source.names():
                raise JobError(f"Nothing to attach at {source.path}")
        parts = {
            name: Part(source.qualified(), self._schema(name))
            for name, source in sources.items()
        }
        self.commit("attach", Changes(replace=parts))

    def write(
        self, name: str, data: DataFrame | FileWriter, *, gather: bool | Column = False
    ) -> Part:
        """Write data for a table without committing it, for a step that needs to read it back first.

        ``gather`` rebalances rows by the partition column first, so that outlier dates do not produce a small file in
        every task. If it is a condition, only the matching rows are shuffled.
        """
        path = self._new_path(name)
        if not isinstance(data, DataFrame):
            data(Folder(self.spark, path))
            return Part(path)
        if partitioning := PARTITIONINGS.get(name):
            if partitioning.source not in data.columns:
                data = union_by_name(data, empty_table(self.spark, self._schema(name)))
            output_df = data.select("*", partitioning.value())
            if isinstance(gather, Column):
                rebalanced_df = output_df.where(gather).hint(
                    "rebalance", partitioning.column
                )
                output_df = union_by_name(
                    output_df.where(~gather.eqNullSafe(True)), rebalanced_df
                )
            elif gather:
                output_df = output_df.hint("rebalance", partitioning.column)
            output_df.write.options(**COMPRESSED_WRITE_OPTIONS).partitionBy(
                partitioning.column
            ).parquet(path)
        else:
            data.write.options(**COMPRESSED_WRITE_OPTIONS).parquet(path)
        return Part.of(path, data)

    def write_by(self, name: str, df: DataFrame, column: str) -> dict[str, Part]:
        """Like `write`, but write one part per value of a low-cardinality column in a single pass.

        Return the parts in sorted order, keyed by the value as a string.
        """
        folder = Folder(self.spark, self._new_path(name))
        df.write.options(**COMPRESSED_WRITE_OPTIONS).partitionBy(column).parquet(
            folder.path
        )
        return {
            entry.partition("=")[2]: Part.of(folder.child(entry), df.drop(column))
            for entry in folder.names()
        }

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite one table and return the written rows. ``df`` may be derived from that same table."""
        part = self.write(name, df)
        self.commit(f"save/{name}", Changes(replace={name: part}))
        return self.read_part(part)

    def commit(self, step: str, changes: Changes) -> None:
        """Write any pending data, then atomically publish all changes and mark the step finished."""
        entries = {(name, False): data for name, data in changes.replace.items()}
        entries |= {(name, True): data for name, data in changes.append.items()}
        pending = (
            (key, data) for key, data in entries.items() if not isinstance(data, Part)
        )
        writes = {
            (name, is_append): partial(self.write, name, data, gather=is_append)
            for (name, is_append), data in pending
        }
        entries |= run_in_parallel(self.spark, writes)

        tables = dict(self._tables)
        for name, retained_paths in (
            dict.fromkeys(changes.replace, ()) | dict(changes.keep)
        ).items():
            tables[name] = {**tables.get(name, {}), "paths": list(retained_paths)}
        for (name, _), part in entries.items():
            tables[name] = {
                "paths": [*tables.get(name, {}).get("paths", []), part.path],
                "schema": part.schema,
            }

        replaced = {name: entries[name, False] for name in changes.replace}
        appended = {name: entries[name, True] for name in changes.append}
        record = Commit(
            step,
            self._version + 1,
            replaced,
            appended,
            changes.note,
            list(changes.withdraw),
        )
        commit_json = json.dumps({"step": asdict(record), "tables": tables}, indent=1)
        try:
            self._commits.create_text(_commit_file_name(record.version), commit_json)
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.root.path} has changed since it was opened"
            ) from exc
        self._version, self._tables, self._steps[record.version] = (
            record.version,
            tables,
            record,
        )

    def _read_commit(self, version: int) -> dict:
        return json.loads(self._commits.read_text(_commit_file_name(version)))

    def _new_path(self, name: str) -> str:
        return self.root.child(
            f"{name}/part={self._version + 1:08d}-{uuid.uuid4().hex[:8]}"
        )

    def _is_own(self, path: str) -> bool:
        return (
            path.startswith(self.root.child(""))
            and _PART_NAME_PATTERN.search(path) is not None
        )

    def _partitions(self, path: str) -> list[str]:
        folder = Folder(self.spark, path)
        return (
            list(map(folder.child, folder.names()))
            if _PART_NAME_PATTERN.fullmatch(path.rpartition("/")[2])
            else [path]
        )

    def _schema(self, name: str, schema_override: str | None = None) -> str:
        schema = (
            schema_override
            or DECLARED_TABLES.get(name)
            or self._tables.get(name, {}).get("schema")
        )
        if not schema:
            raise JobError(f"{self.root.path} knows no Parquet table named {name}")
        return schema

    def _scan(
        self, name: str, paths: Sequence[str], schema: str, since: date | None = None
    ) -> DataFrame:
        """Read and union ``paths``. Attached data has its own layout, so it is read separately from managed paths."""
        partitioning = PARTITIONINGS.get(name)
        managed_paths = [path for path in paths if self._is_own(path)]
        scans = [
            self.spark.read.schema(schema).parquet(path)
            for path in paths
            if path not in managed_paths
        ]
        if managed_paths and partitioning:
            reader = self.spark.read.schema(
                f"{schema}, part string, {partitioning.column} int"
            )
            scan = reader.option("basePath", self.root.child(name)).parquet(
                *managed_paths
            )
            scans.append(
                scan.where(
                    F.col(partitioning.column) >= partitioning.derive(F.lit(since))
                )
                if since
                else scan
            )
        elif managed_paths:
            scans.append(self.spark.read.schema(schema).parquet(*managed_paths))
        columns = StructType.fromDDL(schema).names
        df = union_by_name(
            *[scan.select(*columns) for scan in scans]
            or [empty_table(self.spark, schema)]
        )
        return df.where(F.col(partitioning.source) >= since) if since else df


def _commit_file_name(version: int) -> str:
    return f"{version:08d}.json"


def _parse_commit(record: dict) -> Commit:
    parts = {
        action: {name: Part(**part) for name, part in record[action].items()}
        for action in ("replace", "append")
    }
    return Commit(**record | parts)
