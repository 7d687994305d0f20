"""SimHash signatures over text n-grams, and candidate bucketing for near-duplicate detection.

A text's lowest n-gram hashes form a bottom-k sample that similar texts largely share (Broder, "On the Resemblance
and Containment of Documents", 1997). Each signature bit is a majority vote on that bit over the sample (Charikar,
"Similarity Estimation Techniques from Rounding Algorithms", 2002).

Editing a fifth of a text changes about 20 of the 64 bits. That is too many to look signatures up by blocks of equal
bits, so buckets are keyed by consecutive hashes in the sample instead.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.functions.text import as_column
from vendaval.llm.hashes import murmur3_of_ngrams, xxhash64_of_ints
from vendaval.llm.words import (
    buffers_to_array,
    list_column,
    mixed,
    counts_to_offsets,
    find_run_offsets,
    concat_ranges,
    texts_to_buffers,
)
from vendaval.llm.workers import byte_lengths, iter_chunk_slices, distribute_library
from vendaval.session import get_shuffle_partitions

# SWAR: one sum counts eight bit positions at once, in eight lanes of a long. Counts stay below bit 6 of their lanes.
_LANE_BITS, _CARRY_BIT = 8, 6
_LANE_LOW_BITS = 0x0101_0101_0101_0101
_SAMPLE_SIZE = (1 << _CARRY_BIT) - 1
# Approximate number of lowest hashes sorted per text. This nearly always fills the sample; if not, all are sorted.
_HEAD_SIZE = 104
# Consecutive sample hashes per bucket key. Unrelated texts often share two adjacent common n-grams, but rarely three.
_NEIGHBOURS = 3
# Chunk size in bytes, small enough for the chunk's hashes to fit in the CPU cache.
_CACHED_BYTES = 1 << 17
# Target size of each partition of buckets (the `share` column): the entries of about this many signatures.
_SIGNATURES_PER_SHARE = 1 << 14


def sample_ngrams(texts: pa.Array, ngram_sizes: np.ndarray) -> pa.ListArray:
    """Return the lowest distinct hashes of each text's byte n-grams, sorted. Texts are space-padded at both ends."""
    parts = []
    for size in np.unique(ngram_sizes).tolist():
        group, padding = texts.filter(ngram_sizes == size), pa.scalar(
            " " * (size // 2), texts.type
        )
        group = pc.binary_join_element_wise(
            padding, group, padding, pa.scalar("", texts.type)
        )
        parts += [
            _lowest_hashes(group[rows], size)
            for rows in iter_chunk_slices(byte_lengths(group), _CACHED_BYTES)
        ]
    return pa.concat_arrays(parts).take(
        np.argsort(np.argsort(ngram_sizes, kind="stable"))
    )


def with_ngram_sample(df: DataFrame, text: Column, ngram_size: Column) -> DataFrame:
    """Add a ``sample`` column computed by `sample_ngrams`."""
    distribute_library(df.sparkSession)
    sample_udf = F.arrow_udf(
        lambda texts, sizes: sample_ngrams(texts, sizes.to_numpy()), "array<int>"
    )
    return df.withColumn("sample", sample_udf(text, ngram_size))


def compute_simhashes(samples: pa.ListArray) -> np.ndarray:
    """Compute the SimHash signature of each n-gram sample. Samples must be non-empty."""
    sizes = 2 * samples.value_lengths().to_numpy()
    return np.concatenate(
        [
            _compute_majority_bits(samples[rows])
            for rows in iter_chunk_slices(sizes, _CACHED_BYTES)
        ]
    )


def encode_sample_prefixes(samples: pa.ListArray, num_probes: int) -> pa.Array:
    """Encode the prefix of each sample needed for ``num_probes`` bucket keys, storing 15 bits per hash in two bytes."""
    counts = samples.value_lengths().to_numpy()
    prefix_lengths = np.minimum(counts, num_probes + _NEIGHBOURS - 1)
    hashes = (
        samples.flatten().to_numpy()[
            concat_ranges(counts_to_offsets(counts)[:-1], prefix_lengths)
        ]
        & 0x7FFF
    )
    return buffers_to_array(
        hashes.astype(np.uint16), counts_to_offsets(prefix_lengths), pa.large_binary()
    ).cast(pa.binary())


def is_within_hamming_distance(
    left: Column | str, right: Column | str, max_distance: int
) -> Column:
    """Return whether two signatures differ in at most ``max_distance`` bits."""
    return F.bit_count(as_column(left).bitwiseXOR(as_column(right))) <= max_distance


def find_candidate_buckets(signatures: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``simhash`` with every ``bucket`` it shares with another signature within ``max_distance``.

    Two signatures share a bucket if the same three hashes are consecutive in both ``lowest`` values, which are either
    the output of `encode_sample_prefixes` or arrays of the same numbers. Very similar texts collide in many buckets,
    so buckets with identical members are deduplicated.

    An entry is smaller than the per-row shuffle overhead, so each batch packs a partition's entries into one row.
    """
    distribute_library(signatures.sparkSession)
    num_partitions = max(
        get_shuffle_partitions(signatures.sparkSession),
        signatures.count() // _SIGNATURES_PER_SHARE,
    )

    def partition_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for entries in map(_build_bucket_entries, batches):
            partition_ids = ((entries[:, 0] >> 32) * num_partitions >> 32).astype(
                np.min_scalar_type(num_partitions)
            )
            order = np.argsort(partition_ids, kind="stable")
            offsets = find_run_offsets(partition_ids[order])
            packed = buffers_to_array(
                entries.take(order, axis=0).ravel(), 2 * offsets, pa.large_binary()
            ).cast(pa.binary())
            yield pa.record_batch(
                {
                    "share": partition_ids[order[offsets[:-1]]].astype(np.int32),
                    "entries": packed,
                }
            )

    def find_candidates(partition: pa.Table) -> pa.Table:
        entries = (
            texts_to_buffers(partition["entries"].combine_chunks())[0]
            .view(np.uint64)
            .reshape(-1, 2)
        )
        buckets, simhashes = _filter_entries_with_near_match(
            *_drop_singleton_buckets(*entries.T), max_distance
        )
        offsets = find_run_offsets(buckets)
        bucket_ids = np.repeat(
            np.bitwise_xor.reduceat(mixed(mixed(simhashes, 1), 2), offsets[:-1]),
            np.diff(offsets),
        )
        return pa.table(
            {"bucket": bucket_ids.view(np.int64), "simhash": simhashes.view(np.int64)}
        )

    partitioned = signatures.select("simhash", "lowest").mapInArrow(
        partition_entries, "share int, entries binary"
    )
    return (
        partitioned.groupBy("share")
        .applyInArrow(find_candidates, "bucket bigint, simhash bigint")
        .distinct()
    )


def _lowest_hashes(texts: pa.Array, ngram_size: int) -> pa.ListArray:
    data, offsets = texts_to_buffers(texts)
    hashes = murmur3_of_ngrams(data, ngram_size)
    lengths = np.diff(offsets)
    tail_lengths = np.minimum(lengths, ngram_size - 1)
    incomplete_indices = concat_ranges(offsets[1:] - tail_lengths, tail_lengths)
    # Put the row index in the high bits of each sort key, so a single sort covers all texts.
    row_keys = np.arange(len(offsets)) << 32
    max_hash = np.iinfo(np.int32).max
    cutoffs = np.minimum(
        (_HEAD_SIZE << 32) // np.maximum(lengths - tail_lengths, 1) - max_hash, max_hash
    ).astype(np.int32)
    while True:
        is_candidate = hashes <= np.repeat(cutoffs, lengths)
        is_candidate[incomplete_indices] = False
        candidate_indices = np.flatnonzero(is_candidate)
        keys = np.repeat(
            row_keys[:-1], np.diff(np.searchsorted(candidate_indices, offsets))
        )
        keys += hashes.take(candidate_indices)
        keys.sort()
        keys = np.delete(keys, np.flatnonzero(keys[1:] == keys[:-1]))
        starts = np.searchsorted(keys, row_keys - max_hash - 1)
        counts = np.minimum(np.diff(starts), _SAMPLE_SIZE)
        needs_retry = (counts < _SAMPLE_SIZE) & (cutoffs < max_hash)
        if not needs_retry.any():
            return list_column(
                keys.astype(np.int32).take(concat_ranges(starts[:-1], counts)),
                counts_to_offsets(counts),
            )
        cutoffs[needs_retry] = max_hash


def _compute_majority_bits(samples: pa.ListArray) -> np.ndarray:
    counts = samples.value_lengths().to_numpy()
    hashes = xxhash64_of_ints(samples.flatten().to_numpy())
    # Bias each lane so its carry bit is set exactly when its count exceeds half the sample size.
    bias = (_SAMPLE_SIZE - counts // 2).astype(np.uint64) * _LANE_LOW_BITS
    starts = counts_to_offsets(counts)[:-1]
    signatures = np.zeros(len(counts), np.uint64)
    for bit in range(_LANE_BITS):
        signatures |= (
            np.add.reduceat(hashes >> bit & _LANE_LOW_BITS, starts) + bias >> _CARRY_BIT
            & _LANE_LOW_BITS
        ) << bit
    return signatures.view(np.int64)


def _build_bucket_entries(signatures: pa.RecordBatch) -> np.ndarray:
    """Build a (bucket, signature) row for each sliding window of consecutive sample hashes."""
    prefixes = signatures["lowest"]
    if pa.types.is_list(prefixes.type):
        hashes, lengths = (
            prefixes.flatten().to_numpy(),
            prefixes.value_lengths().to_numpy(),
        )
    else:
        hashes, lengths = (
            texts_to_buffers(prefixes)[0].view(np.uint16),
            byte_lengths(prefixes) // 2,
        )
    counts = np.maximum(lengths - _NEIGHBOURS + 1, 0)
    window_starts = concat_ranges(counts_to_offsets(lengths)[:-1], counts)
    buckets = mixed(
        sum(
            hashes[step:].take(window_starts).astype(np.uint64) << 16 * step
            for step in range(_NEIGHBOURS)
        ),
        0,
    )
    return np.column_stack(
        [buckets, np.repeat(signatures["simhash"].to_numpy().view(np.uint64), counts)]
    )


def _drop_singleton_buckets(
    buckets: np.ndarray, simhashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated entries of buckets with at least two distinct signatures."""
    order = np.argsort(buckets)
    buckets = buckets[order]
    simhashes = simhashes[order]
    shared_buckets = np.unique(
        buckets[1:][(buckets[1:] == buckets[:-1]) & (simhashes[1:] != simhashes[:-1])]
    )
    starts = np.searchsorted(buckets, shared_buckets)
    indices = concat_ranges(
        starts, np.searchsorted(buckets, shared_buckets, "right") - starts
    )
    indices = indices[np.lexsort([simhashes[indices], buckets[indices]])]
    duplicates = np.flatnonzero(
        (np.diff(buckets[indices]) == 0) & (np.diff(simhashes[indices]) == 0)
    )
    indices = np.delete(indices, duplicates)
    return buckets[indices], simhashes[indices]


def _filter_entries_with_near_match(
    buckets: np.ndarray, simhashes: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the sorted entries that have a near match in their bucket, scanning it cyclically until the first match."""
    offsets = find_run_offsets(buckets)
    starts, sizes = (
        np.repeat(values, np.diff(offsets))
        for values in (offsets[:-1], np.diff(offsets))
    )
    has_match = np.zeros(len(buckets), bool)
    pending = np.arange(len(buckets))
    step = 1
    while len(pending := pending[~has_match[pending] & (sizes[pending] > step)]):
        candidates = (
            starts[pending] + (pending - starts[pending] + step) % sizes[pending]
        )
        has_match[pending] = (
            np.bitwise_count(simhashes[pending] ^ simhashes[candidates]) <= max_distance
        )
        step += 1
    return buckets[has_match], simhashes[has_match]
