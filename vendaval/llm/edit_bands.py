"""Exact edit distance threshold checks, vectorized over many text pairs within a task.

An alignment with few edits stays within a diagonal band of the Levenshtein matrix. Each column of the band is stored as
bit vectors of positive and negative deltas (Hyyrö, "A Bit-Vector Algorithm for Computing Levenshtein and Damerau Edit
Distances", 2003). The bands of many pairs are packed into one large integer, so a few bitwise operations advance all
of them to the next column.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from vendaval.llm.words import counts_to_offsets, texts_to_buffers

# Number of columns to process before dropping the pairs whose result is known.
_STRIDE = 63
# Sizes in bits: minimum band width, total packed width, and the limit for batching narrow bands with wider ones.
_NARROWEST = 16
_ALL_BANDS = 1 << 15
_FEW_BITS = 1 << 12
# Initial band radius. Alignments of long, similar texts rarely deviate further, so this band is tried first.
_INITIAL_DRIFT = 32


class CodePointBatch:
    """A batch of texts stored as Unicode code points."""

    def __init__(self, texts: pa.Array) -> None:
        codes = np.frombuffer(
            str(texts_to_buffers(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
        )
        self.lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        padding = 2 * (self.lengths.max(initial=0) + _STRIDE)
        self._codes = np.pad(
            codes.astype(np.min_scalar_type(codes.max(initial=0))), padding
        )
        self._starts = counts_to_offsets(self.lengths)[:-1] + padding

    def are_within(
        self, left_idx: np.ndarray, right_idx: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        """Check whether each pair of texts, given by index, has an edit distance of at most ``max_edits``."""
        longer_first = np.where(
            self.lengths[left_idx] >= self.lengths[right_idx],
            [left_idx, right_idx],
            [right_idx, left_idx],
        )
        starts = self._starts[longer_first]
        lengths = self.lengths[longer_first]
        prefix_lengths = self._common(self._codes, starts, lengths[1])
        starts = starts + prefix_lengths
        lengths = lengths - prefix_lengths
        lengths -= self._common(
            self._codes[::-1], len(self._codes) - starts - lengths, lengths[1]
        )

        length_diff = lengths[0] - lengths[1]
        is_within = lengths[0] <= max_edits
        max_radii = (max_edits - length_diff) // 2
        radius = _INITIAL_DRIFT
        pending = np.flatnonzero(~is_within & (max_radii >= 0))
        pending = pending[np.argsort(lengths[1, pending])]
        while len(pending):
            radii = np.where(
                max_radii[pending] <= 4 * radius, max_radii[pending], radius
            )
            min_widths = np.maximum(length_diff[pending] + 2 * radii + 2, _NARROWEST)
            # Round up to byte-aligned widths, with two sizes per power of two.
            step = 1 << np.log2(min_widths).astype(np.int64) - 1
            widths = -(-min_widths // step) * step
            while width := int(widths.max()):
                selected = widths == width
                if np.count_nonzero(widths[~selected]) * width <= _FEW_BITS:
                    selected = widths > 0
                pairs, widths[selected] = pending[selected], 0
                for batch in np.array_split(
                    pairs, min(len(pairs), 1 + len(pairs) * width // _ALL_BANDS)
                ):
                    is_within[batch] = self._in_band(
                        starts[:, batch], lengths[:, batch], max_edits[batch], width
                    )
            pending = pending[~is_within[pending] & (radii < max_radii[pending])]
            radius = 16 * radius
        return is_within

    @staticmethod
    def _common(
        codes: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the common prefix length for each pair of start offsets, capped at ``max_lengths``."""
        windows = sliding_window_view(codes, _STRIDE)
        counts = np.zeros_like(max_lengths)
        active = np.arange(len(max_lengths))
        while len(active):
            mismatches = np.not_equal(*windows[starts[:, active] + counts[active]])
            has_mismatch = mismatches.any(axis=1)
            counts[active] += np.where(has_mismatch, mismatches.argmax(axis=1), _STRIDE)
            active = active[~has_mismatch & (counts[active] < max_lengths[active])]
        return np.minimum(counts, max_lengths)

    def _in_band(
        self, starts: np.ndarray, lengths: np.ndarray, max_edits: np.ndarray, width: int
    ) -> np.ndarray:
        """Check whether each pair aligns with at most ``max_edits`` edits in a band of ``width`` - 1 diagonals.

        The last bit of each band is a guard bit that stops carries from propagating into the next band.
        """
        distances = lengths[0] - lengths[1]
        upper_diagonals = (width - 2 - distances) // 2
        # The distance is non-decreasing along the diagonal that ends in the last cell of the matrix.
        target_bit = upper_diagonals + distances
        bits = np.arange(width)
        in_band = np.tile(bits < width - 1, (len(max_edits), 1))
        is_negative = bits < upper_diagonals[:, None]
        state = np.packbits(
            [in_band, bits == target_bit[:, None], in_band & ~is_negative, is_negative],
            axis=2,
            bitorder="little",
        )
        pairs = np.arange(len(max_edits))
        column = 0
        counter_bits = np.arange(_STRIDE.bit_length())
        while len(pairs):
            longer = self._stretch(
                starts[0, pairs],
                lengths[0, pairs],
                column - upper_diagonals[pairs],
                width + _STRIDE - 1,
            )
            shorter = self._stretch(
                starts[1, pairs], lengths[1, pairs], column, _STRIDE
            )
            # The band shifts down one row per column.
            window_strides = (longer.strides[1], *longer.strides)
            rows = np.ndarray(
                (_STRIDE, len(pairs), width),
                longer.dtype,
                longer,
                strides=window_strides,
            )
            is_match = np.equal(rows, shorter.T[..., None], order="C")
            band_mask, target_mask, vert_pos, vert_neg = (
                int.from_bytes(part.tobytes(), "little") for part in state
            )
            zero_counts = 0
            for row in np.packbits(is_match, bitorder="little").reshape(_STRIDE, -1):
                matches = int.from_bytes(row.tobytes(), "little")
                diag_zero = (
                    (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
                ) & band_mask
                horiz_pos = vert_neg | (band_mask ^ (diag_zero | vert_pos))
                shifted_zero = (diag_zero >> 1) & band_mask
                vert_pos, vert_neg = (diag_zero & vert_pos) | (
                    band_mask ^ (shifted_zero | horiz_pos)
                ), shifted_zero & horiz_pos
                zero_counts += diag_zero & target_mask
            packed = b"".join(
                part.to_bytes(state[0].size + 1, "little")
                for part in (zero_counts, vert_pos, vert_neg)
            )
            packed = np.frombuffer(packed, np.uint8).reshape(3, -1)
            state[2:] = packed[1:, :-1].reshape(2, len(pairs), -1)
            counter_idx = (np.arange(len(pairs)) * width + target_bit[pairs])[
                :, None
            ] + counter_bits
            distances[pairs] += _STRIDE - np.unpackbits(packed[0], bitorder="little")[
                counter_idx
            ] @ (1 << counter_bits)
            column += _STRIDE
            undecided = (distances[pairs] <= max_edits[pairs]) & (
                distances[pairs] + lengths[1, pairs] - column > max_edits[pairs]
            )
            pairs, state = pairs[undecided], state[:, undecided]
        return distances <= max_edits

    def _stretch(
        self,
        starts: np.ndarray,
        lengths: np.ndarray,
        offset: np.ndarray | int,
        size: int,
    ) -> np.ndarray:
        """Return ``size`` code points from each text, starting at ``offset`` and zero-padded past the end.

        Padding is safe because a common suffix does not change the edit distance.
        """
        codes, remaining = self._codes, lengths - offset
        windows = np.ndarray(
            (len(codes) - size + 1, size), codes.dtype, codes, 0, 2 * codes.strides
        )[starts + offset]
        rows_to_pad = np.flatnonzero(remaining < size)
        windows[rows_to_pad] *= np.arange(size) < remaining[rows_to_pad, None]
        return windows
