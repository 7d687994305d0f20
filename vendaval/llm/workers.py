"""Utilities for running this package's Python code on executors with bounded memory."""

import zipfile
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, SparkFiles
from pyspark.sql import SparkSession

CHUNK_BYTES = 2 << 20


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors, once per application, so they can import it without installing it."""
    _add_library_archive(spark.sparkContext)


def iter_chunk_slices(
    row_sizes: np.ndarray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``chunk_bytes`` each, given the row sizes in bytes. A row is never split."""
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(row_sizes, dtype=np.int64) // chunk_bytes)) + 1
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(row_sizes)])
        if start < end
    )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about ``chunk_bytes`` in their ``text`` column.

    Python workers are reused across tasks, so unused memory is released from the Arrow pools after each input batch.
    """
    for batch in batches:
        for row_slice in iter_chunk_slices(byte_lengths(batch["text"]), chunk_bytes):
            yield batch[row_slice]
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


@cache
def _add_library_archive(context: SparkContext) -> None:
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        # The library was submitted as an archive, which Spark already distributes.
        return
    archive = Path(
        SparkFiles.getRootDirectory(), f"{package_dir.name}-{context.applicationId}.zip"
    )
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in sorted(package_dir.rglob("*.py")):
            zip_file.write(source, source.relative_to(package_dir.parent))
    context.addPyFile(archive.as_uri())
