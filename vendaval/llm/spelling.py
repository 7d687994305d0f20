"""Executor-side line splitting and alphanumeric normalization for batches of texts."""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from vendaval.llm.words import buffers_to_array, concat_ranges, texts_to_buffers

_BLANK, _LINE_FEED = b" \n"
_ASCII_BLANKED = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else _BLANK for byte in range(256)
)


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all lines, with trailing newlines kept, and the line count per text. A null text is one empty line."""
    data, offsets = texts_to_buffers(texts)
    newlines = np.flatnonzero(data == _LINE_FEED)
    return (
        buffers_to_array(data, np.sort(np.concatenate([offsets, newlines + 1]))),
        np.diff(np.searchsorted(newlines, offsets)) + 1,
    )


@dataclass(frozen=True)
class Alphabet:
    """Unicode letters, marks and numbers, stored as an inversion list of alternating range starts and ends."""

    edges: np.ndarray

    @classmethod
    @cache
    def of(cls, spark: SparkSession) -> "Alphabet":
        """Build the alphabet from Spark's regex classes, so all tasks agree regardless of Python's Unicode version."""
        all_chars = (
            np.arange(sys.maxunicode + 1, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "ignore")
        )
        planes = pa.table(
            {
                "plane": [
                    all_chars[start : start + (1 << 16)]
                    for start in range(0, len(all_chars), 1 << 16)
                ]
            }
        )
        alphabet_rows = (
            spark.createDataFrame(planes)
            .select(F.regexp_replace("plane", r"[^\p{L}\p{M}\p{N}]++", ""))
            .collect()
        )
        code_points = np.frombuffer(
            "".join(row[0] for row in alphabet_rows).encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        return cls(np.setxor1d(code_points, code_points + 1))

    def spell(self, lines: pa.Array) -> pa.Array:
        """Replace each run of characters outside this alphabet with a single space, and trim each line."""
        raw_bytes, offsets = texts_to_buffers(lines)
        data = np.frombuffer(bytearray(raw_bytes).translate(_ASCII_BLANKED), np.uint8)
        lead_indices = np.flatnonzero(data >= 0xC0)
        sizes = 2 + (data[lead_indices] >= 0xE0) + (data[lead_indices] >= 0xF0)
        code_points = data[lead_indices] & 0x7F >> sizes
        for step in range(1, sizes.max(initial=0)):
            code_points = np.where(
                step < sizes,
                code_points << 6 | data.take(lead_indices + step, mode="clip") & 0x3F,
                code_points,
            )
        is_separator = np.searchsorted(self.edges, code_points, "right") % 2 == 0
        data[concat_ranges(lead_indices[is_separator], sizes[is_separator])] = _BLANK

        is_space = data == _BLANK
        extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1])
        return pc.ascii_trim(
            buffers_to_array(
                np.delete(data, extra_spaces),
                offsets - np.searchsorted(extra_spaces, offsets),
            ),
            " ",
        )
