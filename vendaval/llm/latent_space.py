"""Latent semantic analysis: truncated SVD of passage-level TF-IDF vectors.

Texts are split into 24-word passages with a stride of 12 words. Words are lowercased, stripped of punctuation and
hashed to terms. The singular vectors come from randomised subspace iteration (Halko, Martinsson and Tropp, "Finding
Structure with Randomness", 2011). A pass over all passages builds the sparse term-term Gram matrix. In each iteration,
tasks multiply their partition of that matrix by a tall-and-skinny basis, and Spark sums the partial products.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.llm.words import (
    Words,
    buffers_to_array,
    counts_to_offsets,
    find_run_offsets,
    concat_ranges,
    texts_to_buffers,
)
from vendaval.llm.workers import iter_text_chunks
from vendaval.operators.frames import union_by_name
from vendaval.session import materialize

STRIDE = 12
TERMS = 1 << 20

# Zero-weight term used to pad the last passage of a text.
_PADDING = TERMS
_PUNCTUATION_AS_BLANK = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_OVERSAMPLING, _POWER_STEPS = 16, 2
_SLAB_ROWS = 512

# The upper triangle of A^T A, where A is the passage-term matrix, is stored in row stripes. Each stripe is keyed by its
# first row index and covers the columns from that index on. Only nonzero cells are stored, as flat indices and sums.
_GRAM = "stripe bigint, places binary, sums binary"
# Rows for the most frequent terms are dense, so stripes are kept small to spread those rows across many tasks.
_STRIPE_CELLS = 1 << 17
# Approximate number of cells a task accumulates per pass. Larger vocabularies need extra passes over the texts.
_PASS_CELLS = 24 << 20
# Each passage has about 100 term pairs, so chunks must be small for their pairs to fit in the CPU cache.
_GRAM_CHUNK_BYTES = 1 << 17


class Terms(NamedTuple):
    """The concatenated hashed terms of multiple texts, with per-text offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Terms":
        """Tokenise and hash strings, or decode the binary output of `encode_terms`. Null texts have no terms."""
        data, offsets = texts_to_buffers(texts)
        if texts.type in (pa.binary(), pa.large_binary()):
            return cls(data.view(np.int32), offsets // 4)
        words = Words.of(
            buffers_to_array(
                np.frombuffer(
                    data.tobytes().translate(_PUNCTUATION_AS_BLANK), np.uint8
                ),
                offsets,
            )
        )
        lowercased = pc.utf8_lower(words.vocabulary)
        has_non_alnum = pc.invert(pc.utf8_is_alnum(lowercased))
        stripped = pc.replace_substring_regex(
            lowercased.filter(has_non_alnum), r"[^\pL\pM\pN]+", ""
        )
        words = words.spelled(pc.replace_with_mask(lowercased, has_non_alnum, stripped))
        return cls((words.hashes % TERMS).astype(np.int32), words.offsets)

    def of_text(self, row: int) -> np.ndarray:
        """Return the terms of the text at index ``row``."""
        return self.values[self.offsets[row] : self.offsets[row + 1]]


class Passages:
    """Sliding windows of terms. Passage i starts at term ``starts[i]`` of text ``owners[i]``.

    Each passage spans two adjacent rows of ``halves``. ``half_offsets`` holds the index of each text's first row.
    """

    def __init__(self, terms: Terms) -> None:
        text_lengths = np.diff(terms.offsets)
        passage_counts = np.maximum(-(-text_lengths // STRIDE) - 1, text_lengths > 0)
        self.half_offsets = row_offsets = counts_to_offsets(
            passage_counts + (passage_counts > 0)
        )
        self.halves = np.full((row_offsets[-1], STRIDE), _PADDING, np.int32)
        self.halves.ravel()[
            concat_ranges(row_offsets[:-1] * STRIDE, text_lengths)
        ] = terms.values
        self.first_half = concat_ranges(row_offsets[:-1], passage_counts)
        self.owners = np.repeat(np.arange(len(text_lengths)), passage_counts)
        self.starts = (self.first_half - row_offsets[self.owners]) * STRIDE

    def __len__(self) -> int:
        return len(self.owners)

    @cached_property
    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The sparse term frequency matrix in COO format: passage indices, terms and counts."""
        sorted_terms = np.sort(
            np.hstack([self.halves[self.first_half], self.halves[self.first_half + 1]]),
            axis=1,
        ).ravel()
        is_run_start = np.ones(len(sorted_terms) + 1, bool)
        is_run_start[1:-1] = sorted_terms[1:] != sorted_terms[:-1]
        is_run_start[:: 2 * STRIDE] = True
        run_offsets = np.flatnonzero(is_run_start)
        return (
            run_offsets[:-1] // (2 * STRIDE),
            sorted_terms.take(run_offsets[:-1]),
            np.diff(run_offsets).astype(np.float32),
        )

    def norms(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector."""
        passage_ids, terms, counts = self.frequencies
        return np.sqrt(
            np.add.reduceat(
                np.square(counts * idf.take(terms)), find_run_offsets(passage_ids)[:-1]
            )
        )


@dataclass(frozen=True)
class LatentSpace:
    """An LSA model whose ``basis`` has one row per ``vocabulary`` term and orthonormal columns."""

    idf: np.ndarray
    vocabulary: np.ndarray
    basis: np.ndarray

    @cached_property
    def row_of_term(self) -> np.ndarray:
        """The basis row index of each term. Out-of-vocabulary terms map to ``len(vocabulary)``."""
        rows = np.full(TERMS + 1, len(self.vocabulary), np.int32)
        rows[self.vocabulary] = np.arange(len(self.vocabulary))
        return rows

    def project(self, passages: Passages) -> Iterator[tuple[int, np.ndarray]]:
        """Project the passages' L2-normalised TF-IDF vectors, yielding (start index, vectors) in cache-sized blocks."""
        rows = self.row_of_term.take(passages.halves)
        norms = passages.norms(self.idf)
        for start in range(0, len(passages), _SLAB_ROWS):
            half_indices = passages.first_half[start : start + _SLAB_ROWS]
            half_vectors = np.zeros(
                (half_indices[-1] + 2 - half_indices[0], self.basis.shape[1]),
                np.float32,
            )
            for column in rows[half_indices[0] : half_indices[-1] + 2].T:
                half_vectors += self._term_vectors.take(column, axis=0)
            passage_vectors = (half_vectors[:-1] + half_vectors[1:])[
                half_indices - half_indices[0]
            ]
            yield start, passage_vectors / norms[start : start + _SLAB_ROWS, None]

    @cached_property
    def _term_vectors(self) -> np.ndarray:
        return np.pad(
            self.basis * self.idf[self.vocabulary, None], [(0, 1), (0, 0)]
        ).astype(np.float32)


class TermCounts(NamedTuple):
    """The number of passages in a corpus and the number containing each term (its document frequency)."""

    passages: int
    holders: np.ndarray

    @property
    def idf(self) -> np.ndarray:
        """Smoothed inverse document frequencies, with 0 for the padding term."""
        return np.append(
            1 + np.log((1 + self.passages) / (1 + self.holders)), 0
        ).astype(np.float32)


def encode_terms(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its binary-encoded `Terms` to avoid tokenising it again on every pass."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            encoded = buffers_to_array(
                *Terms.of(chunk["text"]), pa.large_binary()
            ).cast(pa.binary())
            yield chunk.set_column(
                chunk.schema.get_field_index("text"), "text", encoded
            )

    string_texts, binary_texts = (
        texts.withColumn("text", F.col("text").cast(data_type))
        for data_type in ("string", "binary")
    )
    return string_texts.mapInArrow(encode_partition, binary_texts.schema)


def count_terms(texts: DataFrame) -> TermCounts:
    """Count the passages containing each term. At most `TERMS` term counts are emitted per task or collected."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(TERMS + 1, np.int64)
        num_passages = 0
        for chunk in iter_text_chunks(batches):
            passages = Passages(Terms.of(chunk["text"]))
            doc_freqs += np.bincount(passages.frequencies[1], minlength=TERMS + 1)
            num_passages += len(passages)
        doc_freqs[_PADDING] = num_passages
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    term_counts = (
        texts.select("text")
        .mapInArrow(count_partition, "term bigint, holders bigint")
        .groupBy("term")
        .sum("holders")
    )
    terms, counts = (column.to_numpy() for column in term_counts.toArrow().columns)
    doc_freqs = np.zeros(TERMS + 1, np.int64)
    doc_freqs[terms] = counts
    return TermCounts(int(doc_freqs[_PADDING]), doc_freqs[:TERMS])


def randomized_svd(
    texts: DataFrame, idf: np.ndarray, vocabulary: np.ndarray, rank: int, seed: int = 0
) -> LatentSpace:
    """Return the space spanned by the top ``rank`` right singular vectors of the row-normalised TF-IDF matrix.

    Each passage is weighted by the ``weight`` of its ``text``, and only the columns in ``vocabulary`` are used.
    """
    # Put the most frequent terms first so most products land in the first rows of A^T A, which stay in the CPU cache.
    order = np.argsort(idf[vocabulary], kind="stable")
    vocabulary = vocabulary[order]
    gram = _gram(
        texts, LatentSpace(idf, vocabulary, np.empty((len(vocabulary), 0), np.float32))
    )
    sketch_size = min(rank + _OVERSAMPLING, len(vocabulary))
    sketch = np.random.default_rng(seed).standard_normal(
        (len(vocabulary), sketch_size)
    )[order]
    for _ in range(_POWER_STEPS + 1):
        basis = np.linalg.qr(sketch).Q
        sketch = _gram_times_basis(gram, basis.astype(np.float32))
    rotation = np.linalg.eigh(basis.T @ sketch).eigenvectors[:, ::-1][:, :rank]
    return LatentSpace(idf, vocabulary, (basis @ rotation).astype(np.float32))


def _stripe_height(vocab_size: int) -> int:
    return max(1, min(vocab_size, _STRIPE_CELLS // vocab_size))


def _plan_gram_passes(vocab_size: int) -> list[range]:
    """Group the stripes of A^T A into passes of about `_PASS_CELLS` cells each."""
    stripes = range(0, vocab_size, _stripe_height(vocab_size))
    cumulative_cells = np.cumsum((vocab_size - np.array(stripes)) * stripes.step)
    return [
        stripes[start:end]
        for start, end in pairwise(find_run_offsets(cumulative_cells // _PASS_CELLS))
    ]


def _gram(texts: DataFrame, space: LatentSpace) -> DataFrame:
    """Compute the Gram matrix over all passages, with schema `_GRAM` and one row per stripe."""
    broadcast_space = texts.sparkSession.sparkContext.broadcast(space)
    partial_grams = (
        texts.mapInArrow(partial(_partial_gram, broadcast_space, stripes), _GRAM)
        for stripes in _plan_gram_passes(len(space.vocabulary))
    )
    sorted_stripes = (
        union_by_name(*partial_grams)
        .repartition("stripe")
        .sortWithinPartitions("stripe")
    )
    gram = materialize(sorted_stripes.mapInArrow(_sum_stripes, _GRAM), "gram")
    broadcast_space.destroy()
    return gram


def _partial_gram(
    shared: Broadcast, stripes: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    space = shared.value
    first_rows = np.array(stripes)
    widths = len(space.vocabulary) - first_rows
    stripe_offsets = counts_to_offsets(widths * stripes.step)
    row_offsets = (
        (stripe_offsets[:-1] - first_rows)[:, None]
        + widths[:, None] * np.arange(stripes.step)
    ).ravel()
    cells = np.zeros(stripe_offsets[-1], np.float32)
    for terms, entries in _iter_known_term_entries(batches, space):
        for position, rows in enumerate(terms - stripes.start, 1):
            passage_ids = np.flatnonzero((rows >= 0) & (rows < len(row_offsets)))
            indices = terms[:position].take(passage_ids, axis=1)
            factors = entries[:position].take(passage_ids, axis=1)
            indices += row_offsets.take(rows.take(passage_ids))
            np.add.at(cells, indices.ravel(), (factors * factors[-1]).ravel())
    for first_row, stripe in zip(stripes, np.split(cells, stripe_offsets[1:-1])):
        yield _serialize_stripe(first_row, stripe)


def _iter_known_term_entries(
    batches: Iterator[pa.RecordBatch], space: LatentSpace
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each chunk's vocabulary indices (descending, padded with -1) and entries of A, one column per passage."""
    # Renumber vocabulary terms by basis row, followed by out-of-vocabulary terms, so that one sort handles both.
    order = np.argsort(space.row_of_term, kind="stable")
    term_to_index = np.empty(len(order), np.int32)
    idf = space.idf[order]
    term_to_index[order] = np.arange(len(order))
    for chunk in iter_text_chunks(batches, _GRAM_CHUNK_BYTES):
        values, offsets = Terms.of(chunk["text"])
        passages = Passages(Terms(term_to_index.take(values), offsets))
        in_vocab_indices = np.flatnonzero(
            passages.frequencies[1] < len(space.vocabulary)
        )
        passage_ids, rows, counts = (
            column.take(in_vocab_indices) for column in passages.frequencies
        )
        scale = (
            np.sqrt(chunk["weight"].to_numpy())[passages.owners] / passages.norms(idf)
        ).astype(np.float32)
        passage_offsets = find_run_offsets(passage_ids)
        flat_indices = (
            np.repeat(passage_offsets[1:] - 1, np.diff(passage_offsets))
            - np.arange(len(passage_ids))
        ) * len(passages) + passage_ids
        terms = np.full((2 * STRIDE, len(passages)), -1)
        entries = np.zeros((2 * STRIDE, len(passages)), np.float32)
        terms.ravel()[flat_indices], entries.ravel()[flat_indices] = (
            rows,
            counts * idf.take(rows) * scale.take(passage_ids),
        )
        yield terms, entries


def _serialize_stripe(first_row: int, cells: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(cells != 0).astype(np.int32)
    sums = cells[indices].astype(np.float32)
    return pa.record_batch(
        {"stripe": [first_row], "places": [indices.tobytes()], "sums": [sums.tobytes()]}
    )


def _deserialize_stripes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for first_row, indices, sums in zip(*batch.columns):
            yield first_row.as_py(), np.frombuffer(
                indices.as_py(), np.int32
            ), np.frombuffer(sums.as_py(), np.float32)


def _sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for first_row, partial_stripes in groupby(
        _deserialize_stripes(batches), key=lambda stripe: stripe[0]
    ):
        cells = np.zeros(max(_STRIPE_CELLS, TERMS))
        for _, indices, sums in partial_stripes:
            cells[indices] += sums
        yield _serialize_stripe(first_row, cells)


def _gram_times_basis(gram: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Multiply A^T A by the basis without collecting A or A^T A onto a single node."""
    broadcast_basis = gram.sparkSession.sparkContext.broadcast(basis)
    schema = "slab bigint, cells binary"
    product_blocks = (
        gram.mapInArrow(partial(_partial_product, broadcast_basis), schema)
        .groupBy("slab")
        .applyInArrow(_sum_partial_products, schema)
    )
    product_bytes = b"".join(
        product_blocks.toArrow().sort_by("slab")["cells"].to_pylist()
    )
    broadcast_basis.destroy()
    return (
        np.frombuffer(product_bytes, np.float32).reshape(basis.shape).astype(np.float64)
    )


def _partial_product(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    basis = shared.value
    product = np.zeros(basis.shape, np.float32)
    vocab_size = len(basis)
    for first_row, indices, sums in _deserialize_stripes(batches):
        basis_rows = basis[first_row : first_row + _stripe_height(vocab_size)]
        stripe = np.zeros((len(basis_rows), vocab_size - first_row), np.float32)
        stripe.reshape(-1)[indices] = sums
        product[first_row : first_row + len(basis_rows)] += stripe @ basis[first_row:]
        np.fill_diagonal(stripe, 0)
        product[first_row:] += stripe.T @ basis_rows
    if product.any():
        for block_id, block in enumerate(
            np.split(product, range(_SLAB_ROWS, vocab_size, _SLAB_ROWS))
        ):
            yield pa.record_batch({"slab": [block_id], "cells": [block.tobytes()]})


def _sum_partial_products(parts: pa.Table) -> pa.Table:
    total = sum(
        np.frombuffer(block.as_buffer(), np.float32).astype(np.float64)
        for block in parts["cells"]
    )
    return pa.table(
        {"slab": parts["slab"][:1], "cells": [total.astype(np.float32).tobytes()]}
    )
