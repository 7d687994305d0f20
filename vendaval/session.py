"""Spark session setup, shared scratch storage, and concurrent execution of independent actions."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from vendaval.sources.files import Folder

K = TypeVar("K")
T = TypeVar("T")

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting a partition skewed by a high-volume customer is worth an extra shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Runs reuse a few hundred generated classes, which exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Parquet options for tables where file size matters more than compression time. The v2 writer
# uses delta encoding for ids.
COMPRESSED_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_SCRATCH_DIR_NAME = f"vendaval-{uuid.uuid4().hex}"
_scratch_lock = threading.Lock()
_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("made_in_scope")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("vendaval").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, which every executor can reach."""
    relative_path = f"{_SCRATCH_DIR_NAME}/{prefix}-{uuid.uuid4().hex[:12]}"
    _scoped_scratch_paths.get([]).append(relative_path)
    return f"{_get_checkpoint_root(spark)}/{relative_path}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables created in this context so they do not accumulate in long-running jobs."""
    scratch_paths: list[str] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for relative_path in scratch_paths:
            Folder(spark, _get_checkpoint_root(spark)).remove(relative_path)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring its previous value on exit."""
    previous_value = spark.conf.get(name)
    if previous_value == value:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def remove_scratch_dir(spark: SparkSession) -> None:
    """Delete this process's scratch directory, invalidating any DataFrames that read from it."""
    Folder(spark, _get_checkpoint_root(spark)).remove(_SCRATCH_DIR_NAME)


def materialize(df: DataFrame, prefix: str, *, packed: bool = False) -> DataFrame:
    """Write ``df`` to a scratch table and read it back. Set ``packed`` to use `COMPRESSED_WRITE_OPTIONS`.

    Unlike caching, this truncates the lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.options(**COMPRESSED_WRITE_OPTIONS if packed else {}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_steps(
    spark: SparkSession, build_df: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete any intermediate scratch tables it created."""
    path = new_scratch_path(spark, prefix)
    with scratch_scope(spark):
        df = build_df()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_in_parallel(
    spark: SparkSession, actions: Mapping[K, Callable[[], T]]
) -> dict[K, T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    if len(actions) < 2:
        return {name: action() for name, action in actions.items()}
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    with _scratch_lock:
        return _get_local_temp_dir().name


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="vendaval-", ignore_cleanup_errors=True)
