"""Read and write token ids as Arrow stream files, packed into fixed-length sequences for training.

Documents are concatenated in id order, each terminated by an end id, and may span sequences. Every record batch but a
file's last holds the same number of sequences, in fixed-size lists, so a reader that memory-maps the file has zero-copy
random access to any sequence. The columns are:

- ``input_ids``: the token ids, 16-bit if the vocabulary allows it and 32-bit otherwise.
- ``attention_mask``: false on padding, which only occurs in the last sequence of a file.
- ``document_end``: true on each document's last token. The end id alone is ambiguous, since a text may contain it.
- ``doc_ids``: the documents that end in the sequence.

A file is part of the output only if the adjacent Parquet table ``manifest`` lists it. Each task attempt writes uniquely
named files and Spark commits the manifest rows of only one attempt, so retries after an executor loss are safe.
"""

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendaval.llm.prefix_sums import with_prefix_sum
from vendaval.llm.tokenizer import Vocabulary
from vendaval.llm.words import list_column, counts_to_offsets
from vendaval.llm.workers import iter_text_chunks
from vendaval.session import get_shuffle_partitions
from vendaval.sources.files import Folder

_MANIFEST_SCHEMA = (
    "file string, part bigint, number bigint, n_sequences bigint, n_tokens bigint"
)
_DOCUMENT_COLUMNS = ("doc_id", "start", "n_tokens", "ids_crc32")


@dataclass(frozen=True)
class TokenFileLayout:
    """Layout settings for token files. A file rolls over at a document boundary once it holds ``file_tokens`` tokens."""

    end_id: int
    pad_id: int = 0
    sequence_length: int = 2048
    batch_sequences: int = 256
    file_tokens: int = 1 << 28

    def __post_init__(self) -> None:
        if (
            min(self.end_id, self.pad_id) < 0
            or min(self.sequence_length, self.batch_sequences, self.file_tokens) < 1
        ):
            raise ValueError("Ids must not be negative, and sizes must be positive")


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    layout: TokenFileLayout,
    text: str = "text",
    doc_id: str = "doc_id",
) -> None:
    """Tokenize each text in full and write the files under ``path``, a new folder accessible to all executors.

    A null or empty text produces only the end id. Null document ids sort first, and rows with duplicate ids are all
    written, ordered by text. Empty input produces an empty manifest.
    """
    folder = Folder(docs.sparkSession, path).qualified()
    texts = docs.select(
        F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")
    )
    sorted_df = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    sorted_df.mapInArrow(
        partial(_write_partition, folder, vocabulary, layout), _MANIFEST_SCHEMA
    ).write.parquet(f"{folder}/manifest")


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """List each ``file`` in the manifest with its token and sequence counts and global token offset, ``first_token``."""
    folder = Folder(spark, path).qualified()
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    with_offsets = with_prefix_sum(
        manifest,
        "first_token",
        F.col("n_tokens"),
        group=F.lit(0),
        key_range=F.col("part"),
        order=[F.col("number")],
    )
    return with_offsets.select(
        F.concat(F.lit(f"{folder}/"), "file").alias("file"),
        "first_token",
        "n_tokens",
        "n_sequences",
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read all token files and return one row of metadata per document.

    ``start`` is the document's global token offset, and ``n_tokens`` is its length including the end id. ``ids_crc32``
    is the checksum of those token ids as little-endian 32-bit integers.
    """
    files = list_token_files(spark, path).repartition(get_shuffle_partitions(spark))
    return files.mapInArrow(
        _describe_documents, ", ".join(f"{name} bigint" for name in _DOCUMENT_COLUMNS)
    )


class TokenFile:
    """Random access to the sequences of one file. Local files are memory-mapped, and others are read into memory."""

    def __init__(self, file: str) -> None:
        self._batches = list(_read_batches(file))

    def __len__(self) -> int:
        return (len(self._batches) - 1) * len(self._batches[0]) + len(self._batches[-1])

    def __getitem__(self, index: int) -> dict[str, pa.Array]:
        """Return a sequence's columns as zero-copy views of the file."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        batch_index, row = divmod(index, len(self._batches[0]))
        batch = self._batches[batch_index]
        return {name: batch[name][row].values for name in batch.column_names}


class _SequencePacker:
    """Packs a stream of documents into fixed-length sequences and writes them to one file in record batches."""

    def __init__(
        self, sink: pa.NativeFile, layout: TokenFileLayout, id_type: type
    ) -> None:
        self.n_tokens = 0
        self._layout = layout
        self._ids = np.empty(0, id_type)
        self._is_end = np.empty(0, bool)
        self._doc_ids = []
        sequence_type = partial(pa.list_, list_size=layout.sequence_length)
        self._schema = pa.schema(
            {
                "input_ids": sequence_type(pa.from_numpy_dtype(id_type)),
                "attention_mask": sequence_type(pa.bool_()),
                "document_end": sequence_type(pa.bool_()),
                "doc_ids": pa.list_(pa.int64()),
            },
            metadata={"end_id": str(layout.end_id), "pad_id": str(layout.pad_id)},
        )
        self._stream = pa.ipc.new_stream(sink, self._schema)

    def add(
        self, doc_ids: list[int | None], ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        terminated_ids = np.insert(
            ids.astype(self._ids.dtype), offsets[1:], self._layout.end_id
        )
        is_end = np.zeros(len(terminated_ids), bool)
        is_end[offsets[1:] + np.arange(len(doc_ids))] = True
        self._ids, self._is_end = np.concatenate(
            [self._ids, terminated_ids]
        ), np.concatenate([self._is_end, is_end])
        self._doc_ids += doc_ids
        self.n_tokens += len(terminated_ids)
        tokens_per_batch = self._layout.sequence_length * self._layout.batch_sequences
        while len(self._ids) >= tokens_per_batch:
            self._write_batch(tokens_per_batch)

    def close(self) -> None:
        if len(self._ids):
            self._write_batch(len(self._ids))
        self._stream.close()

    def _write_batch(self, n_tokens: int) -> None:
        length = self._layout.sequence_length
        padding = (0, -n_tokens % length)
        ids = np.pad(self._ids[:n_tokens], padding, constant_values=self._layout.pad_id)
        attention_mask = np.pad(np.ones(n_tokens, bool), padding)
        is_end = np.pad(self._is_end[:n_tokens], padding)
        doc_offsets = counts_to_offsets(
            np.count_nonzero(is_end.reshape(-1, length), axis=1)
        )
        sequences = [
            pa.FixedSizeListArray.from_arrays(pa.array(values), length)
            for values in (ids, attention_mask, is_end)
        ]
        doc_ids = list_column(
            pa.array(self._doc_ids[: doc_offsets[-1]], pa.int64()), doc_offsets
        )
        self._stream.write_batch(
            pa.record_batch([*sequences, doc_ids], schema=self._schema)
        )
        self._ids, self._is_end, self._doc_ids = (
            self._ids[n_tokens:],
            self._is_end[n_tokens:],
            self._doc_ids[doc_offsets[-1] :],
        )


def _write_partition(
    folder: str,
    vocabulary: Vocabulary,
    layout: TokenFileLayout,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex[:12]
    id_type = (
        np.uint16
        if max(vocabulary.size - 1, layout.end_id, layout.pad_id) < 1 << 16
        else np.uint32
    )
    chunks = iter_text_chunks(batches)
    for file_index, first_chunk in enumerate(chunks):
        name = f"tokens-{partition_id:06d}-{file_index:04d}-{attempt_id}.arrows"
        filesystem, path = _resolve_filesystem(f"{folder}/{name}")
        with filesystem.open_output_stream(path) as sink:
            packer = _SequencePacker(sink, layout, id_type)
            for chunk in chain([first_chunk], chunks):
                packer.add(
                    chunk["doc_id"].to_pylist(),
                    *vocabulary.encoder().encode(chunk["text"]),
                )
                if packer.n_tokens >= layout.file_tokens:
                    break
            packer.close()
        sizes = {
            "n_sequences": -(-packer.n_tokens // layout.sequence_length),
            "n_tokens": packer.n_tokens,
        }
        yield pa.RecordBatch.from_pylist(
            [{"file": name, "part": partition_id, "number": file_index, **sizes}]
        )


def _describe_documents(listings: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(listing.to_pylist() for listing in listings):
        start = entry["first_token"]
        length = 0
        checksum = 0
        for batch in _read_batches(entry["file"]):
            flat = {name: batch[name].flatten() for name in batch.column_names}
            ids = (
                flat["input_ids"]
                .filter(flat["attention_mask"])
                .to_numpy()
                .astype("<u4")
            )
            *segments, remainder = np.split(
                ids, np.flatnonzero(flat["document_end"].to_numpy(False)) + 1
            )
            rows = []
            for doc_id, segment in zip(
                flat["doc_ids"].to_pylist(), segments, strict=True
            ):
                rows.append(
                    (
                        doc_id,
                        start,
                        length + len(segment),
                        zlib.crc32(segment, checksum),
                    )
                )
                start = start + length + len(segment)
                length = 0
                checksum = 0
            length = length + len(remainder)
            checksum = zlib.crc32(remainder, checksum)
            if rows:
                yield pa.record_batch(
                    [pa.array(column, pa.int64()) for column in zip(*rows)],
                    _DOCUMENT_COLUMNS,
                )
        if start != entry["first_token"] + entry["n_tokens"]:
            raise OSError(
                f"{entry['file']} does not hold the {entry['n_tokens']} ids that the manifest lists"
            )


def _read_batches(file: str) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(file)
    with filesystem.open_input_file(path) as source:
        yield from pa.ipc.open_stream(source)


def _resolve_filesystem(file: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and a path within it."""
    if file.startswith(("file:", "/")):
        return fs.LocalFileSystem(use_mmap=True), file.removeprefix("file:")
    return fs.FileSystem.from_uri(file.replace("s3a://", "s3://", 1))
