"""Wrappers for using a pretrained ``tokenizers`` tokenizer inside Spark tasks."""

import json
import os
import string
from array import array
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from vendaval.llm.words import buffers_to_array, texts_to_buffers
from vendaval.llm.workers import distribute_library

DEFAULT_FILE = "byte_bpe_50k.json"

_PIECE_CACHE_SIZE = 400_000
_MAX_CACHED_PIECE_LENGTH = 64
_PIECES_PER_CALL = 8192
# UTF-8 lead bytes of Unicode whitespace and ASCII control characters.
_WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"


class Encoder:
    """Produces the same ids as the underlying tokenizer, but deduplicates pieces of text and caches their encodings.

    Byte-level BPE pre-tokenizes with a fixed pattern and never merges across the resulting boundaries. Texts are split
    at a subset of those boundaries that hold in any context. Other tokenizer types receive their texts unsplit.
    """

    def __init__(self, definition: str, special_as_text: bool) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = special_as_text
        config = json.loads(definition)
        self._can_cut = _splits_by_fixed_pattern(config)
        added_lead_bytes = b"".join(
            token["content"].encode()[:1] for token in config["added_tokens"]
        )
        self._starts_word = ~_build_byte_mask(_WHITESPACE_LEAD_BYTES + added_lead_bytes)
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets. No special tokens are added, and null texts yield no ids."""
        data, offsets = texts_to_buffers(texts)
        is_boundary = (
            self._safe_cuts(data) if self._can_cut else np.zeros(len(data) + 1, bool)
        )
        # Don't split before a text's last byte, since the lookahead byte belongs to the next text.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = buffers_to_array(data, boundaries).dictionary_encode()
        packed_ids = pa.array(
            self._ids_of(pieces.dictionary.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        ids, piece_offsets = texts_to_buffers(packed_ids.take(pieces.indices))
        return (
            ids.view(np.uint32),
            piece_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def decode(self, sequences: list[np.ndarray]) -> list[str]:
        """Decode each sequence of token ids to text."""
        return self.tokenizer.decode_batch(
            [ids.tolist() for ids in sequences], skip_special_tokens=False
        )

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Flag safe split points: before a word's leading space or newline, and between a letter and a period or comma."""
        is_boundary = np.zeros(len(data) + 1, bool)
        whitespace_indices = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        is_boundary[whitespace_indices] = self._starts_word[
            data[whitespace_indices + 1]
        ]
        before_punctuation = np.flatnonzero(
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        is_boundary[before_punctuation + 1] = _build_byte_mask(
            string.ascii_letters.encode()
        )[data[before_punctuation]]
        return is_boundary

    def _ids_of(self, pieces: np.ndarray) -> list[bytes]:
        piece_ids = list(map(self._known.get, pieces))
        cache_misses = [index for index, ids in enumerate(piece_ids) if ids is None]
        if len(self._known) > _PIECE_CACHE_SIZE:
            self._known = {
                piece: ids for piece, ids in zip(pieces, piece_ids) if ids is not None
            }
        for start in range(0, len(cache_misses), _PIECES_PER_CALL):
            batch_indices = cache_misses[start : start + _PIECES_PER_CALL]
            encodings = self.tokenizer.encode_batch_fast(
                pieces[batch_indices].tolist(), add_special_tokens=False
            )
            for index, encoding in zip(batch_indices, encodings):
                piece_ids[index] = array("I", encoding.ids).tobytes()
                if len(pieces[index]) <= _MAX_CACHED_PIECE_LENGTH:
                    self._known[pieces[index]] = piece_ids[index]
        return piece_ids


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition broadcast to the executors. Ids from ``size`` up are free for custom special tokens."""

    definition: Broadcast
    size: int
    special_as_text: bool

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str | None = None,
        *,
        special_as_text: bool = True,
    ) -> "Vocabulary":
        """Load and broadcast a tokenizer file, by default `DEFAULT_FILE` under ``TOKENIZER_DIR``.

        With ``special_as_text``, a string such as ``<|endoftext|>`` is encoded as plain text, never as a special token.
        """
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        ).read_text(encoding="utf-8")
        size = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        distribute_library(spark)
        return cls(spark.sparkContext.broadcast(definition), size, special_as_text)

    def encoder(self) -> Encoder:
        """Return the per-process encoder, whose cache is reused across tasks."""
        return _get_encoder(self.definition.value, self.special_as_text)


@lru_cache(maxsize=1)
def _get_encoder(definition: str, special_as_text: bool) -> Encoder:
    return Encoder(definition, special_as_text)


def _splits_by_fixed_pattern(config: dict) -> bool:
    splitter = config["pre_tokenizer"] or {}
    crosses_boundary = (
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(" \n.,")
        for token in config["added_tokens"]
    )
    is_supported = (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
    )
    return is_supported and not config["normalizer"] and not any(crosses_boundary)


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(byte_values, np.uint8))
