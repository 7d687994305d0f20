import os
import shutil
import zlib
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.prose import documents, generate_text, with_clashing_columns
from tests.support import assert_same_rows, configured, read_table
from vendaval.llm import queries
from vendaval.llm.token_files import (
    TokenFileLayout,
    TokenFile,
    list_token_files,
    read_documents,
    write_token_files,
)
from vendaval.llm.tokenizer import DEFAULT_FILE, Encoder, Vocabulary

EDGE_CASE_FRAGMENTS = [
    *"ab'sé9#.,<  　語😀\t\r\x1c",
    " ",
    " ",
    "\n",
    "\n",
    "<|endoftext|>",
    "'ll",
]


def definition(name=DEFAULT_FILE):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def expected_documents(rows):
    tokenizer = Tokenizer.from_str(definition())
    offset = 0
    expected = []
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append(
            (
                doc_id,
                offset,
                len(ids),
                zlib.crc32(b"".join(token.to_bytes(4, "little") for token in ids)),
            )
        )
        offset += len(ids)
    return expected


@pytest.mark.parametrize(
    "name, special_as_text",
    [(DEFAULT_FILE, True), (DEFAULT_FILE, False), ("word_bpe_49k.json", True)],
)
def test_cached_encoding_matches_full_text_tokenization(name, special_as_text):
    encoder = Encoder(definition(name), special_as_text)

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
        )
    )
    def check(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected

    check()


def test_edge_case_rows_round_trip_across_multiple_files(spark, tmp_path):
    rows = [(n * 7 - 50, generate_text(5 + 13 * n, n)) for n in range(40)]
    rows += [
        (None, "no id"),
        (1000, None),
        (1001, ""),
        (1002, "# the end id #"),
        (6, "twice"),
        (6, "twice"),
        (6, "a"),
    ]
    rows += [
        (500, generate_text(2000, 1) * 400),
        (501, "after a text that fills a file"),
    ]
    layout = TokenFileLayout(
        end_id=2, sequence_length=64, batch_sequences=50, file_tokens=10
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(
            with_clashing_columns(documents(spark, rows)),
            str(tmp_path),
            Vocabulary.load(spark),
            layout,
        )
    # Simulate an orphaned file from a failed task attempt.
    shutil.copy(
        next(tmp_path.glob("*.arrows")), tmp_path / "tokens-000000-0000-lost.arrows"
    )
    assert_same_rows(
        read_documents(spark, str(tmp_path)).collect(), expected_documents(rows)
    )


def test_sequences_are_fixed_length_and_read_zero_copy(spark, tmp_path):
    text = generate_text(300, 1)
    output_dir = str(tmp_path / "with blank")
    layout = TokenFileLayout(end_id=2, pad_id=7, sequence_length=32, batch_sequences=4)
    write_token_files(
        documents(spark, [(1, text)]), output_dir, Vocabulary.load(spark), layout
    )
    (file_info,) = list_token_files(spark, output_dir).collect()
    allocated_before = pa.total_allocated_bytes()
    token_file = TokenFile(file_info.file)
    sequences = [token_file[index] for index in range(len(token_file))]
    views = [
        sequence["input_ids"].to_numpy(zero_copy_only=True) for sequence in sequences
    ]
    assert pa.total_allocated_bytes() <= allocated_before

    ids = [*Tokenizer.from_str(definition()).encode(text).ids, 2]
    padding = -len(ids) % 32
    assert len(token_file) == file_info.n_sequences and {
        len(view) for view in views
    } == {32}
    assert [token for view in views for token in view] == ids + [7] * padding
    assert (
        sequences[-1]["attention_mask"].to_pylist()
        == [True] * (32 - padding) + [False] * padding
    )
    assert sequences[-1]["doc_ids"].to_pylist() == [1]


def test_query_matches_tokenizer_on_sample_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    rows = [(row["doc_id"], row["text"]) for row in read_table(data_dir, "documents")]
    assert_same_rows(
        queries.token_file_round_trip(spark, data_dir).collect(),
        expected_documents(rows),
    )


def test_empty_table(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path),
        Vocabulary.load(spark),
        TokenFileLayout(end_id=2),
    )
    assert read_documents(spark, str(tmp_path)).collect() == []
