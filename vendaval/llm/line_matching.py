"""Vectorized line matching over Arrow batches of complete buckets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from vendaval.llm.edit_bands import CodePointBatch
from vendaval.llm.words import counts_to_offsets, find_run_offsets, concat_ranges
from vendaval.llm.workers import byte_lengths, iter_chunk_slices

# Approximate limits on the number of line pairs a task generates, and the bytes of text it decodes, at a time.
_PAIRS_AT_ONCE, _BYTES_AT_ONCE = 1 << 17, 6 << 20


def rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows already sorted by ``bucket`` so that no bucket spans two batches."""
    buffered, last_bucket_start = [], 0
    for batch in batches:
        for chunk in iter_chunk_slices(byte_lengths(batch["spelling"]), _BYTES_AT_ONCE):
            if last_bucket_start:
                yield buffered[0][:last_bucket_start]
            buffered = [
                pa.concat_batches(
                    [*(rows[last_bucket_start:] for rows in buffered), batch[chunk]]
                )
            ]
            last_bucket_start = find_run_offsets(buffered[0]["bucket"].to_numpy())[-2]
    yield from buffered


def are_pairwise_similar(
    left: pa.Array, right: pa.Array, min_similarity: float
) -> pa.Array:
    """Check element-wise whether ``left`` and ``right`` have an edit similarity of at least ``min_similarity``."""
    is_similar = np.zeros(len(left), bool)
    for chunk in iter_chunk_slices(
        byte_lengths(left) + byte_lengths(right), _BYTES_AT_ONCE
    ):
        combined = pa.concat_arrays([left[chunk], right[chunk]])
        is_similar[chunk] = _meet_edit_similarity(
            CodePointBatch(combined),
            np.arange(len(combined)).reshape(2, -1),
            min_similarity,
        )
    return pa.array(is_similar)


def find_component_roots(
    batch: pa.RecordBatch, max_distance: int, min_similarity: float
) -> np.ndarray:
    """Return, for each row, the index of the first row in its connected component within its bucket.

    Each line is compared with a growing window of preceding lines. A pair is skipped if it is already in the same
    component, or if the lines' ``origins`` share a value lower than their ``origin``.
    """
    offsets = find_run_offsets(batch["bucket"].to_numpy())
    roots = np.arange(len(batch))
    bucket_starts = np.repeat(offsets[:-1], np.diff(offsets))
    code_points = CodePointBatch(batch["spelling"])
    origin_masks = _build_earlier_origin_masks(batch, bucket_starts)
    num_preceding = roots - bucket_starts
    num_compared = 0
    while len(queries := np.flatnonzero(num_preceding > num_compared)):
        step = _next_comparison_count(len(queries), num_compared)
        counts = np.minimum(num_preceding[queries] - num_compared, step)
        pairs = left, right = np.stack(
            [
                np.repeat(queries, counts),
                concat_ranges(queries - num_compared - counts, counts),
            ]
        )
        needs_comparison = (roots[left] != roots[right]) & (
            origin_masks[left] & origin_masks[right] == 0
        )
        pairs = pairs[
            :,
            needs_comparison & _are_within_hamming_distance(batch, pairs, max_distance),
        ]
        pairs = pairs[:, _meet_edit_similarity(code_points, pairs, min_similarity)]
        while (pairs := pairs[:, roots[pairs[0]] != roots[pairs[1]]]).size:
            np.minimum.at(roots, roots[pairs].max(axis=0), roots[pairs].min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
        num_compared += step
    return roots


def has_matching_candidate(
    batch: pa.RecordBatch, max_distance: int, min_similarity: float
) -> np.ndarray:
    """Check whether each query row (``seeks`` is true) matches a candidate whose ``buckets`` overlap its own.

    Candidates are the non-query rows of the same ``bucket`` and must be sorted before the query rows.
    """
    offsets = find_run_offsets(batch["bucket"].to_numpy())
    is_query = batch["seeks"].to_numpy(zero_copy_only=False)
    bucket_starts = np.repeat(offsets[:-1], np.diff(offsets))
    num_candidates = np.repeat(
        np.diff(counts_to_offsets(~is_query)[offsets]), np.diff(offsets)
    )
    code_points = CodePointBatch(batch["spelling"])
    has_match = np.zeros(len(batch), bool)
    num_compared = 0
    while len(
        queries := np.flatnonzero(
            is_query & ~has_match & (num_candidates > num_compared)
        )
    ):
        step = _next_comparison_count(len(queries), num_compared)
        counts = np.minimum(num_candidates[queries] - num_compared, step)
        pairs = np.stack(
            [
                np.repeat(queries, counts),
                concat_ranges(bucket_starts[queries] + num_compared, counts),
            ]
        )
        pairs = pairs[:, _are_within_hamming_distance(batch, pairs, max_distance)]
        pairs = pairs[:, _lists_overlap(batch["buckets"], pairs)]
        has_match[
            pairs[0, _meet_edit_similarity(code_points, pairs, min_similarity)]
        ] = True
        num_compared += step
    return has_match


def _next_comparison_count(num_queries: int, num_compared: int) -> int:
    """Return the comparisons per query for the next round. Starts small, as one match makes most others unnecessary."""
    return max(1, min(3 + 16 * num_compared, _PAIRS_AT_ONCE // num_queries))


def _are_within_hamming_distance(
    batch: pa.RecordBatch, pairs: np.ndarray, max_distance: int
) -> np.ndarray:
    return (
        np.bitwise_count(
            np.bitwise_xor(*batch["simhash"].to_numpy().view(np.uint64)[pairs])
        )
        <= max_distance
    )


def _meet_edit_similarity(
    code_points: CodePointBatch, pairs: np.ndarray, min_similarity: float
) -> np.ndarray:
    max_lengths = code_points.lengths[pairs].max(axis=0)
    return code_points.are_within(
        *pairs, (max_lengths * (1 - min_similarity) + 1e-9).astype(np.int64)
    )


def _lists_overlap(lists: pa.ListArray, pairs: np.ndarray) -> np.ndarray:
    """Check, for each pair of rows, whether their lists have a value in common."""
    sizes = lists.value_lengths().to_numpy()
    value_ids = np.unique_inverse(lists.flatten().to_numpy()).inverse_indices
    sorted_keys = np.sort(np.repeat(np.arange(len(lists)) << 32, sizes) | value_ids)
    pair_indices = np.repeat(np.arange(pairs.shape[1]), sizes[pairs[0]])
    lookup_keys = (
        pairs[1, pair_indices] << 32
        | value_ids[concat_ranges(counts_to_offsets(sizes)[pairs[0]], sizes[pairs[0]])]
    )
    return (
        np.bincount(
            pair_indices[
                sorted_keys.take(np.searchsorted(sorted_keys, lookup_keys), mode="clip")
                == lookup_keys
            ],
            minlength=len(pairs[0]),
        )
        > 0
    )


def _build_earlier_origin_masks(
    batch: pa.RecordBatch, bucket_starts: np.ndarray
) -> np.ndarray:
    """Build a bitmask of each row's ``origins`` that are lower than its ``origin``.

    Two rows of a bucket with overlapping masks also share an earlier bucket. Only a bucket's 64 most frequent origins
    get a bit, so lines that share only a rarer origin are compared again.
    """
    origins = batch["origins"].flatten().to_numpy()
    row_indices = np.repeat(
        np.arange(len(batch)), batch["origins"].value_lengths().to_numpy()
    )
    is_earlier = origins < batch["origin"].to_numpy()[row_indices]
    row_indices = row_indices[is_earlier]
    origin_ids = np.unique_inverse(origins[is_earlier]).inverse_indices
    keys, key_indices, counts = np.unique(
        bucket_starts[row_indices] << 32 | origin_ids,
        return_inverse=True,
        return_counts=True,
    )
    ranks = np.argsort(np.lexsort([-counts, keys >> 32])) - np.searchsorted(
        keys, keys >> 32 << 32
    )
    masks = np.zeros(len(batch), np.int64)
    np.bitwise_or.at(
        masks, row_indices, np.where(ranks < 64, 1 << ranks % 64, 0)[key_indices]
    )
    return masks
