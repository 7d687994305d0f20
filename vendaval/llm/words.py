"""Dictionary-encoded words as flat arrays, so that Python code runs once per distinct word, not per occurrence."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# 2**64 divided by the golden ratio, the usual multiplier for mixing bits.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """``codes`` index the ``vocabulary``. The words of text i are ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. A null text has no words."""
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = word_lists.flatten().dictionary_encode()
        unfiltered = cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            word_lists.offsets.to_numpy(),
        )
        return unfiltered.spelled(encoded.dictionary)

    def spelled(self, vocabulary: pa.Array) -> "Words":
        """Return a copy with the vocabulary replaced, dropping words that map to an empty string."""
        is_nonempty = (pc.binary_length(vocabulary).to_numpy() > 0)[self.codes]
        n_dropped_before = np.searchsorted(np.flatnonzero(~is_nonempty), self.offsets)
        return Words(
            vocabulary, self.codes[is_nonempty], self.offsets - n_dropped_before
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, deterministic across tasks."""
        distinct_words = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )[self.codes]


def mixed(state: np.ndarray, value: np.ndarray | int) -> np.ndarray:
    """Mix a value into unsigned 64-bit hashes. The result depends on the order in which values are mixed in."""
    product = (state ^ value) * _GOLDEN_RATIO_64
    return product ^ (product >> 32)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values, in the format of `counts_to_offsets`."""
    is_start = np.ones(len(values) + 1, bool)
    is_start[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def texts_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Null texts are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(
        binary.buffers()[1], np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(binary.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_array(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.large_string()
) -> pa.Array:
    """Build an Arrow array from data and offsets without copying the data. The inverse of `texts_to_buffers`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)
