"""Hashes of whole arrays inside a task, with the values that the SQL functions ``hash`` and ``xxhash64`` give."""

import numpy as np

_SEED = 42


def murmur3_of_ngrams(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` bytes from each position on. Zeros follow the data."""
    padded = np.concatenate([data, np.zeros(size + 3, np.uint8)])
    whole = size - size % 4
    parts = []
    if whole:
        fours = _mix_blocks(
            np.ndarray(len(data) + size, "<u4", padded, strides=(1,)).copy()
        )
        parts += [fours[start : start + len(data)] for start in range(0, whole, 4)]
    if whole < size:
        singles = _mix_blocks(padded.view(np.int8).astype(np.uint32))
        parts += [singles[start : start + len(data)] for start in range(whole, size)]
    state = np.full(len(data), _SEED, np.uint32)
    for part in parts:
        state ^= part
        _rotate_and_multiply(state, 13, 5)
        state += 0xE6546B64
    state ^= size
    return _finalize_hash(state, (16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)).view(
        np.int32
    )


def xxhash64_of_ints(values: np.ndarray) -> np.ndarray:
    """The unsigned hash of each 32-bit integer."""
    second = 0xC2B2AE3D27D4EB4F
    third = 0x165667B19E3779F9
    state = values.view(np.uint32).astype(np.uint64)
    state *= 0x9E3779B185EBCA87
    state ^= _SEED + 0x27D4EB2F165667C5 + values.itemsize
    _rotate_and_multiply(state, 23, second)
    state += third
    return _finalize_hash(state, (33, second), (29, third), (32, 1))


def _mix_blocks(parts: np.ndarray) -> np.ndarray:
    parts *= 0xCC9E2D51
    _rotate_and_multiply(parts, 15, 0x1B873593)
    return parts


def _rotate_and_multiply(state: np.ndarray, bits: int, factor: int) -> None:
    carried = state >> 8 * state.itemsize - bits
    state <<= bits
    state |= carried
    state *= factor


def _finalize_hash(state: np.ndarray, *steps: tuple[int, int]) -> np.ndarray:
    for bits, factor in steps:
        state ^= state >> bits
        state *= factor
    return state
