import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.prose import (
    assert_clashing_columns_preserved,
    assert_no_python_or_cartesian_nodes,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows, table
from vendaval.llm.syncmers import (
    CHARACTER_PATTERN,
    SyncmerConfig,
    likeness,
    find_shared_passages,
    with_fingerprint,
)

SPARK_HASH_SEED = 42


def hash_ngram(symbols):
    state = SPARK_HASH_SEED
    for symbol in symbols:
        symbol_hash = xxhash.xxh64_intdigest(symbol.encode(), SPARK_HASH_SEED)
        state = xxhash.xxh64_intdigest(symbol_hash.to_bytes(8, "little"), state)
    return state - (state >> 63 << 64)


@pytest.mark.parametrize(
    "syncmers, split",
    [(SyncmerConfig(), str.split), (SyncmerConfig(12, 4, CHARACTER_PATTERN), list)],
)
def test_anchors_are_closed_syncmers_with_bounded_gaps(spark, syncmers, split):
    text = f"{generate_text(200, 1)}\n語😀 {'again ' * 20}"
    symbols = split(text)
    k = syncmers.k
    s = syncmers.s
    expected = []
    for start in range(len(symbols) - k + 1):
        smer_hashes = [
            hash_ngram(symbols[i : i + s]) for i in range(start, start + k - s + 1)
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            expected.append((start, k, hash_ngram(symbols[start : start + k])))
    assert (
        collect_sorted_rows(
            documents(spark, [(1, text)]).select(F.inline(syncmers.anchors("text")))
        )
        == expected
    )
    assert (
        max(
            current[0] - previous[0]
            for previous, current in zip(expected, expected[1:])
        )
        <= k - s
    )


def test_fingerprints_and_similarity_on_edge_cases(spark):
    first, second, third = (generate_text(20_000, seed) for seed in (1, 2, 3))
    texts = [
        f"{first} {second}",
        f"{first}\n{second}",
        f"{third} {first}",
        generate_text(500, 4),
    ]
    texts += ["two words", "other", None, " "]
    result = with_fingerprint(
        with_clashing_columns(documents(spark, list(enumerate(texts))))
    )
    rows = sorted(result.collect(), key=lambda row: row.doc_id)
    assert_clashing_columns_preserved(rows)
    assert_no_python_or_cartesian_nodes(result)
    fingerprints = [row.fingerprint for row in rows]
    assert (
        fingerprints[0] == fingerprints[1]
        and fingerprints[-2:] == ["", ""]
        and all(fingerprints[:-2])
    )

    pairs = [(0, 1), (0, 2), (0, 3), (4, 4), (4, 5), (6, 7), (0, 6)]
    pairs_df = table(
        spark,
        "one string, other string",
        *((fingerprints[i], fingerprints[j]) for i, j in pairs),
    )
    similarities = [
        value for (value,) in pairs_df.select(likeness("one", "other")).collect()
    ]
    assert similarities == pytest.approx([1, 1 / 3, 0, 1, 0, 1, 0], abs=0.01)


def test_finds_shared_passage_at_different_offsets(spark):
    passage = generate_text(100, 1)
    rows = [
        *[(1, f"{generate_text(30, 2)} {passage}")] * 2,
        (2, f"{generate_text(70, 3)} {passage} {generate_text(9, 4)}"),
        (3, None),
    ]
    pairs_df = table(
        spark, "doc_id bigint, other_id bigint", (1, 2), (1, 2), (1, 3), (None, 2)
    )
    (match,) = find_shared_passages(documents(spark, rows), pairs_df).collect()
    assert (
        30 <= match.start < 34
        and match.other_start == match.start + 40
        and 94 <= match.length <= 100
    )


def test_empty_table(spark):
    assert with_fingerprint(documents(spark, [])).collect() == []
