"""Weak supervision for text quality: heuristic labellers and a label model that estimates their accuracy.

The labellers are noisy and overlap. Expectation-maximisation estimates each one's accuracy on good and on bad texts
from their agreement alone (Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates Using the EM
Algorithm", 1979), and these accuracies turn a text's votes into the probability that it is good.
"""

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import IntFlag, auto
from functools import cache, cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from vendaval.llm.words import Words, mixed, counts_to_offsets, find_run_offsets

GOOD, ABSTAIN, BAD = 1, 0, -1


class CharClass(IntFlag):
    """Character class flags. ``LETTER`` is any letter that is not uppercase."""

    LETTER = auto()
    CAPITAL = auto()
    DIGIT = auto()
    STOP = auto()
    PAUSE = auto()
    EXCLAMATION = auto()
    SYMBOL = auto()


# Punctuation found in ordinary prose.
_PUNCTUATION = {
    **dict.fromkeys(".?…。？।؟", CharClass.STOP),
    **dict.fromkeys(",;:'\"()-–—‘’“”„«»¿¡、，،", CharClass.PAUSE),
    **dict.fromkeys("!！", CharClass.EXCLAMATION),
}


class TextProfile:
    """Features of a batch of texts, shared by the labellers and the scorer. Each feature is computed once."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = Words.of(texts)
        encoded = self.words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        code_points = np.frombuffer(
            b" ".join([*encoded, b""]).decode(errors="replace").encode("utf-32-le"),
            np.uint32,
        )
        # Character classes of the concatenated vocabulary. Each word is terminated by a space, which has no class.
        self._kinds = _build_char_class_table().take(code_points, mode="clip") * (
            code_points != ord(" ")
        )
        self._spellings = np.append(0, np.flatnonzero(code_points == ord(" ")) + 1)

    @cached_property
    def shapes(self) -> np.ndarray:
        """Packed class flags for each word, from the lowest byte up: all characters, first character, last character."""
        starts = self._spellings[:-1]
        ends = self._spellings[1:]
        masks = (
            np.bitwise_or.reduceat(self._kinds, starts),
            self._kinds[starts],
            self._kinds[ends - 2],
        )
        return sum(
            mask.astype(np.uint32) << 8 * byte_index
            for byte_index, mask in enumerate(masks)
        )[self.words.codes]

    @cached_property
    def is_echo(self) -> np.ndarray:
        """Whether each word repeats the previous word."""
        return self.words.hashes == self.earlier(self.words.hashes, 1)

    @cached_property
    def is_refrain(self) -> np.ndarray:
        """Whether the trigram ending at each word occurs more than once in its text."""
        trigram_hashes = mixed(self.words.owners.astype(np.uint64), self.words.hashes)
        for lag in (1, 2):
            trigram_hashes = mixed(trigram_hashes, self.earlier(self.words.hashes, lag))
        order = np.argsort(trigram_hashes)
        counts = np.diff(find_run_offsets(trigram_hashes[order]))
        is_repeated = np.empty(len(trigram_hashes), bool)
        is_repeated[order] = np.repeat(counts > 1, counts)
        return is_repeated

    def earlier(self, values: np.ndarray, lag: int) -> np.ndarray:
        """Lag per-word values by ``lag`` positions within each text, filling with 0."""
        shifted = np.roll(values, lag)
        for position in range(lag):
            shifted[
                (self.words.offsets[:-1] + position)[self.words.counts > position]
            ] = 0
        return shifted

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.diff(counts_to_offsets(word_values)[self.words.offsets])

    def word_share(self, word_values: np.ndarray) -> np.ndarray:
        """Average per-word values for each text."""
        return self.total(word_values) / np.maximum(self.words.counts, 1)

    def character_share(self, char_classes: CharClass) -> np.ndarray:
        """Return the fraction of each text's non-whitespace characters that belong to ``char_classes``."""
        vocabulary_counts = np.diff(
            counts_to_offsets(self._kinds & int(char_classes) > 0)[self._spellings]
        )
        return self.total(vocabulary_counts[self.words.codes]) / np.maximum(
            self._characters, 1
        )

    def top_word_share(self) -> np.ndarray:
        """Return the relative frequency of each text's most frequent word."""
        run_offsets = find_run_offsets(
            np.sort(self.words.owners * len(self.words.vocabulary) + self.words.codes)
        )
        max_counts = np.zeros(len(self.words.counts), np.int64)
        np.maximum.at(
            max_counts, self.words.owners[run_offsets[:-1]], np.diff(run_offsets)
        )
        return max_counts / np.maximum(self.words.counts, 1)

    def has(self, char_classes: CharClass) -> np.ndarray:
        """Return whether each word contains a character in ``char_classes``."""
        return self.shapes & int(char_classes) > 0

    @cached_property
    def _characters(self) -> np.ndarray:
        return self.total(np.diff(self._spellings)[self.words.codes] - 1)


class Labeller(NamedTuple):
    """A labelling function that thresholds a defect metric. It abstains between the thresholds and on short texts."""

    name: str
    measure: Callable[[TextProfile], np.ndarray]
    good_below: float
    bad_above: float
    min_words: int = 5

    def vote(self, profile: TextProfile) -> np.ndarray:
        """Return `GOOD`, `BAD` or `ABSTAIN` for each text."""
        metric = self.measure(profile)
        votes = np.select(
            [metric < self.good_below, metric > self.bad_above], [GOOD, BAD], ABSTAIN
        )
        return np.where(profile.words.counts >= self.min_words, votes, ABSTAIN).astype(
            np.int8
        )


_NOISE = CharClass.SYMBOL | CharClass.EXCLAMATION
_LETTERS = CharClass.LETTER | CharClass.CAPITAL

LABELLERS = (
    Labeller("symbols", lambda profile: profile.character_share(_NOISE), 0.04, 0.1),
    Labeller(
        "decorated_words",
        lambda profile: profile.word_share(profile.has(_NOISE)),
        0.1,
        0.3,
    ),
    Labeller(
        "few_letters",
        lambda profile: 1 - profile.character_share(_LETTERS),
        0.15,
        0.25,
        min_words=20,
    ),
    Labeller(
        "words_without_letters",
        lambda profile: profile.word_share(~profile.has(_LETTERS)),
        0.1,
        0.3,
        min_words=10,
    ),
    Labeller(
        "capitals",
        lambda profile: profile.character_share(CharClass.CAPITAL),
        0.15,
        0.35,
    ),
    Labeller("echoes", lambda profile: profile.word_share(profile.is_echo), 0.08, 0.25),
    Labeller(
        "refrains",
        lambda profile: profile.word_share(profile.is_refrain),
        0.3,
        0.6,
        min_words=10,
    ),
    Labeller("top_word", TextProfile.top_word_share, 0.15, 0.25, min_words=20),
)


def build_label_matrix(
    profile: TextProfile, labellers: Sequence[Labeller]
) -> np.ndarray:
    """Build a matrix of votes with one row per text and one column per labeller."""
    return np.column_stack([labeller.vote(profile) for labeller in labellers])


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good text, and each labeller's per-class accuracy when it does not abstain."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        tolerance: float = 1e-7,
        max_steps: int = 500,
    ) -> "LabelModel":
        """Fit the model by expectation-maximisation, given the distinct vote patterns and their text counts.

        Initialisation treats each `BAD` vote as strong evidence. Each estimate is smoothed with two pseudo-counts,
        which keep it away from 0 and 1 and make the model favour the good class on a corpus without votes.
        """
        p_good = 0.2 ** np.count_nonzero(votes == BAD, axis=1)
        for _ in range(max_steps):
            good_weights = counts * p_good
            bad_weights = counts * (1 - p_good)
            model = cls(
                (good_weights.sum() + 1.5) / (counts.sum() + 2),
                (good_weights @ (votes == GOOD) + 1.9)
                / (good_weights @ (votes != ABSTAIN) + 2),
                (bad_weights @ (votes == BAD) + 1)
                / (bad_weights @ (votes != ABSTAIN) + 2),
            )
            prev_p_good = p_good
            p_good = model.posterior(votes)
            if np.all(np.abs(p_good - prev_p_good) < tolerance):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each text is good, given its votes."""
        good_vote_log_ratio = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_vote_log_ratio = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_vote_log_ratio
            + (votes == BAD) @ bad_vote_log_ratio
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a character class lookup table for the Basic Multilingual Plane.

    The last entry, a symbol, is also used for all higher code points.
    """

    def classify(character: str) -> CharClass:
        category = unicodedata.category(character)
        if category[0] in "LM":
            return CharClass.CAPITAL if category == "Lu" else CharClass.LETTER
        return (
            CharClass.DIGIT
            if category[0] == "N"
            else _PUNCTUATION.get(character, CharClass.SYMBOL)
        )

    return np.fromiter(
        (classify(chr(code_point)) for code_point in range(1 << 16)), np.uint8
    )
