"""Format conversations as token sequences with a loss mask.

Each turn consists of ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. That string is never
tokenized as a whole. The header and text are encoded separately and the two special tokens are inserted as ids outside
the vocabulary, so input text cannot produce a special token and no token crosses a mask boundary. To keep text from
looking like a special token when rendered, a backslash is inserted between every ``<`` and ``|``, in addition to any
backslashes already there.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.llm.columns import broadcast_if_small, coalesce_empty
from vendaval.llm.prefix_sums import with_prefix_sum
from vendaval.llm.tokenizer import Vocabulary
from vendaval.llm.words import list_column, counts_to_offsets, concat_ranges
from vendaval.llm.workers import byte_lengths, iter_chunk_slices
from vendaval.session import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_KEY_SCHEMA = "conv_id bigint, part bigint, n_parts bigint"
_PARTS_PER_CHUNK = 256


def get_special_token_ids(vocabulary: Vocabulary) -> dict[str, int]:
    """Return the ids of the two special tokens. The model's embedding table must include rows for them."""
    return {TURN_START: vocabulary.size, TURN_END: vocabulary.size + 1}


def format_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    trained_roles: Sequence[str] = ("assistant",),
    max_turns: int = 512,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ``input_ids`` and a ``loss_mask``.

    The mask covers the text and end-of-turn tokens of the ``trained_roles``. Each conversation produces one row. Those
    with more than ``max_turns`` turns are split, without truncation, into ``n_parts`` rows with a zero-based ``part``.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept. Rows with a null ``conv_id`` form a single conversation. Other columns are ignored.
    """
    messages = turns.select(
        F.struct(F.col("conv_id").cast("bigint").alias("conv_id")).alias("key"),
        F.struct(
            F.isnull("turn").alias("unnumbered"),
            "turn",
            coalesce_empty("role").alias("role"),
            coalesce_empty("text").alias("text"),
        ).alias("said"),
    )
    parts = _assign_parts(messages, max_turns).groupBy("key.conv_id", "part", "n_parts")
    sorted_turns = parts.agg(F.sort_array(F.collect_list("said")).alias("turns"))
    encode_batches = partial(_encode_batches, vocabulary, list(trained_roles))
    return sorted_turns.mapInArrow(
        encode_batches, f"{_KEY_SCHEMA}, input_ids array<int>, loss_mask array<boolean>"
    )


def decode_conversations(formatted: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the output of `format_conversations` using only its ids and mask, to inspect the training data.

    Each row has the ``roles`` and unescaped ``texts`` of its turns, all text covered by the loss mask as
    ``loss_text``, and the full sequence, including special tokens and escapes, as ``rendered``.
    """
    schema = f"{_KEY_SCHEMA}, roles array<string>, texts array<string>, loss_text string, rendered string"
    sequences = formatted.select("conv_id", "part", "n_parts", "input_ids", "loss_mask")
    return sequences.mapInArrow(partial(_decode_batches, vocabulary), schema)


def escape(texts: pa.Array) -> pa.Array:
    """Escape texts so they contain no control strings of the form ``<|...|>``."""
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def unescape(texts: pa.Array) -> pa.Array:
    """Reverse `escape`."""
    return pc.replace_substring_regex(texts, r"<\\(\\*)\|", r"<\1|")


def _assign_parts(messages: DataFrame, max_turns: int) -> DataFrame:
    """Add ``part`` and ``n_parts``. Only long conversations need turn positions, from a distributed prefix sum."""
    part_counts = messages.groupBy("key").agg(
        F.ceil(F.count("*") / max_turns).alias("n_parts")
    )
    long_convs = materialize(part_counts.where("n_parts > 1"), "long-conversations")
    long_convs = broadcast_if_small(long_convs, long_convs.count())
    numbered = with_prefix_sum(
        messages.join(long_convs, "key"),
        "position",
        F.lit(1),
        group=F.col("key"),
        key_range=F.struct("said.unnumbered", F.floor(F.col("said.turn") / max_turns)),
        order=[F.col("said")],
    )
    split = numbered.withColumn("part", F.floor(F.col("position") / max_turns)).drop(
        "position"
    )
    return split.unionByName(
        messages.join(long_convs, "key", "left_anti").withColumns(
            {"part": F.lit(0), "n_parts": F.lit(1)}
        )
    )


def _encode_batches(
    vocabulary: Vocabulary, trained: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode = vocabulary.encoder().encode
    for chunk in _iter_conversation_chunks(batches):
        turns = chunk["turns"].flatten()
        roles, single_token_offsets = turns.field("role"), np.arange(len(turns) + 1)
        start_tokens, end_tokens = (
            (np.full(len(turns), token_id), single_token_offsets)
            for token_id in get_special_token_ids(vocabulary).values()
        )
        segments = [
            start_tokens,
            encode(pa.array([f"{quote(role)}\n" for role in roles.to_pylist()])),
            encode(escape(turns.field("text"))),
            end_tokens,
            encode(pa.repeat("\n", len(turns))),
        ]
        lengths = np.column_stack([np.diff(offsets) for _, offsets in segments])
        offsets = counts_to_offsets(lengths.ravel())
        starts = offsets[:-1].reshape(lengths.shape)
        ids = np.empty(offsets[-1], np.int32)
        for segment_idx, (values, _) in enumerate(segments):
            ids[concat_ranges(starts[:, segment_idx], lengths[:, segment_idx])] = values

        # Build the mask as a cumulative sum: +1 where a trained role's text starts, -1 after its end-of-turn token.
        _, _, mask_starts, _, mask_ends = starts[
            pc.is_in(roles, pa.array(trained, roles.type)).to_numpy(False)
        ].T
        mask_deltas = np.zeros(len(ids), np.int8)
        mask_deltas[mask_starts], mask_deltas[mask_ends] = 1, -1
        row_offsets = offsets[:: len(segments)][
            counts_to_offsets(chunk["turns"].value_lengths().to_numpy())
        ]
        encoded = chunk.drop_columns("turns").append_column(
            "input_ids", list_column(ids, row_offsets)
        )
        yield encoded.append_column(
            "loss_mask",
            list_column(np.cumsum(mask_deltas, dtype=np.int8) > 0, row_offsets),
        )


def _iter_conversation_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        byte_offsets = counts_to_offsets(
            byte_lengths(batch["turns"].flatten().field("text"))
        )
        sizes = np.diff(
            byte_offsets[counts_to_offsets(batch["turns"].value_lengths().to_numpy())]
        )
        yield from (batch[row_slice] for row_slice in iter_chunk_slices(sizes))


def _decode_batches(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def decode_spans(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return pa.array(
            vocabulary.encoder().decode(
                [ids[start:end] for start, end in zip(starts, ends)]
            ),
            pa.string(),
        )

    for batch in batches:
        for chunk_start in range(0, len(batch), _PARTS_PER_CHUNK):
            chunk = batch.slice(chunk_start, _PARTS_PER_CHUNK)
            ids = chunk["input_ids"].flatten().to_numpy()
            row_offsets = counts_to_offsets(
                chunk["input_ids"].value_lengths().to_numpy()
            )
            starts, ends = (
                np.flatnonzero(ids == token_id)
                for token_id in get_special_token_ids(vocabulary).values()
            )
            bodies = decode_spans(ids, starts + 1, ends)
            separators = decode_spans(ids, ends + 1, np.append(starts[1:], len(ids)))
            role_text_pairs = pc.split_pattern(bodies, "\n", max_splits=1)
            roles = pa.array(
                map(unquote, pc.list_element(role_text_pairs, 0).to_pylist()),
                pa.string(),
            )
            rendered = pc.binary_join_element_wise(
                TURN_START, bodies, TURN_END, separators, ""
            )
            group_by_row = partial(
                list_column, offsets=np.searchsorted(starts, row_offsets)
            )

            is_trained_text = chunk["loss_mask"].flatten().to_numpy(False) & (
                ids < vocabulary.size
            )
            mask_starts, mask_ends = (
                np.flatnonzero(np.diff(is_trained_text, prepend=False, append=False))
                .reshape(-1, 2)
                .T
            )
            loss_texts = list_column(
                unescape(decode_spans(ids, mask_starts, mask_ends)),
                np.searchsorted(mask_starts, row_offsets),
            )
            yield pa.record_batch(
                {
                    **{name: chunk[name] for name in ("conv_id", "part", "n_parts")},
                    "roles": group_by_row(roles),
                    "texts": group_by_row(
                        unescape(pc.list_element(role_text_pairs, 1))
                    ),
                    "loss_text": pc.binary_join(loss_texts, ""),
                    "rendered": pc.binary_join(group_by_row(rendered), ""),
                }
            )
