import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.prose import generate_text
from tests.support import edit_distance
from vendaval.llm.edit_bands import CodePointBatch


def check_edit_distances(pairs):
    left_texts, right_texts, max_edits = zip(*pairs)
    indices = np.arange(2 * len(pairs)).reshape(2, -1)
    return (
        CodePointBatch(pa.array(left_texts + right_texts))
        .are_within(*indices, np.array(max_edits))
        .tolist()
    )


@pytest.mark.parametrize(
    "letters",
    ["a\0", "abcdefghijklm ", "aéèêĩ語誤 ", "ab\U00020000\U00020061\U00020400 "],
)
def test_edit_distance_threshold_is_exact_and_inclusive(letters):
    # Generate synthetic texts paired with randomly corrupted copies.
    rng, pairs = random.Random(1), []
    for length in [0, 1, 5, 20, 62, 63, 64, 130] * 12 + [450] * 4:
        original = rng.choices(letters, k=length)
        corrupted = list(original)
        for _ in range(rng.randint(0, 2 + length // 3)):
            pos = rng.randint(0, len(corrupted))
            corrupted[pos : pos + rng.randint(0, 4)] = rng.choices(
                letters, k=rng.randint(0, 4)
            )
        texts = "".join(original), "".join(corrupted)
        true_distance = edit_distance(*texts)
        pairs += [
            (*texts, true_distance - 1),
            (*texts, true_distance),
            (*texts, 4 * true_distance),
        ]
    assert check_edit_distances(pairs) == [False, True, True] * (len(pairs) // 3)


def test_shifted_texts_at_band_boundary():
    text = generate_text(1500, 1)
    shifts = [*range(1, 70), 127, 128, 129, 600, 2100]
    pairs = [
        ("1" * shift + text, text + "2" * shift, 2 * shift - delta)
        for shift in shifts
        for delta in (0, 1)
    ]
    assert check_edit_distances(pairs) == [True, False] * len(shifts)
