import random

import pytest
from pyspark.sql import functions as F

from tests.llm.prose import generate_text, words
from tests.support import edit_distance, table
from vendaval.llm.edit_distance import (
    banded_distance,
    is_within_edit_distance,
    plain_distance,
)


def check_edit_distances(spark, pairs, distance_fn):
    df = table(spark, "one string, other string, edits bigint", *pairs)
    return [
        row[0]
        for row in df.select(
            is_within_edit_distance(df.one, df.other, df.edits, distance_fn)
        ).collect()
    ]


def make_length_limited_distance(max_length):
    def distance(left, right, limit):
        return F.when(F.length(left) > max_length, F.raise_error("measured")).otherwise(
            plain_distance(left, right, limit)
        )

    return distance


@pytest.mark.parametrize("distance", [banded_distance, plain_distance])
def test_edit_distance_threshold_is_exact_and_inclusive(spark, distance):
    # Generate synthetic texts paired with randomly corrupted copies, using one- to four-byte UTF-8 characters.
    rng, pairs = random.Random(1), []
    for letters in (
        "ab ",
        "abcdefghijklm ",
        "aéèêĩ語誤 ",
        "ab\U00020000\U00020001\U00020400 ",
    ):
        for length in (0, 5, 90, 130, 130, 130, 450):
            original = rng.choices(letters, k=length)
            corrupted = list(original)
            for _ in range(rng.randint(1, 2 + length // 8)):
                pos = rng.randint(0, len(corrupted))
                corrupted[pos : pos + rng.randint(0, 3)] = rng.choices(
                    letters, k=rng.randint(0, 3)
                )
            texts = "".join(original), "".join(corrupted)
            true_distance = edit_distance(*texts)
            pairs += [
                (*texts, true_distance - 1),
                (*texts, true_distance),
                (*texts, 4 * true_distance),
            ]
    assert check_edit_distances(spark, pairs, distance) == [False, True, True] * (
        len(pairs) // 3
    )


def test_word_insertions_and_deletions_skip_distance_computation(spark):
    tokens = words(80, 1)
    left = " ".join(tokens)
    right = " ".join(["preface", *tokens[:40], *tokens[42:]])
    assert (
        check_edit_distances(
            spark,
            [(left, right, len(left) // 5), (right, left, len(left) // 5)],
            make_length_limited_distance(0),
        )
        == [True] * 2
    )


def test_texts_sharing_only_a_passage_skip_full_distance_computation(spark):
    passage, left, right = (generate_text(80, seed)[:300] for seed in range(3))
    pairs = [
        (passage + left, passage + right, 120),
        (left + passage, right + passage, 120),
    ]
    assert (
        check_edit_distances(spark, pairs, make_length_limited_distance(200))
        == [False] * 2
    )
