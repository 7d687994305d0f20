"""A weakly supervised quality classifier that needs no manually labelled data.

A `LabelModel` is fitted on the heuristic labellers' vote counts over the whole corpus. Its posteriors are the soft
labels for a logistic regression on hashed features, which then scores every document, including those on which the
labellers abstain or disagree.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.llm.weak_labels import (
    LABELLERS,
    Labeller,
    LabelModel,
    TextProfile,
    build_label_matrix,
    sigmoid,
)
from vendaval.llm.words import (
    list_column,
    mixed,
    counts_to_offsets,
    find_run_offsets,
    concat_ranges,
)
from vendaval.llm.workers import (
    byte_lengths,
    iter_chunk_slices,
    distribute_library,
    iter_text_chunks,
)

FEATURE_BITS = 12

# Twelve labellers give at most 531,441 vote patterns, which bounds the rows collected to the driver.
_MAX_LABELLERS = 12
_NUM_FEATURES = 1 << FEATURE_BITS
# Word features reflect topic more than form, so they are down-weighted relative to word shape features.
_WORD_SCALE = 0.25
_STEPS = 600
_BATCH = 128
_LEARNING_RATE = 4.0
_PENALTY = 1e-4


class _Features(NamedTuple):
    """A CSR sparse matrix: row i has ``values[offsets[i]:offsets[i + 1]]`` at the corresponding ``indices``."""

    indices: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        sizes = np.diff(self.offsets)
        return np.bincount(
            np.repeat(np.arange(len(sizes)), sizes),
            weights[self.indices] * self.values,
            len(sizes),
        )

    def take(self, rows: np.ndarray) -> "_Features":
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        entries = concat_ranges(self.offsets[rows], sizes)
        return _Features(
            self.indices[entries], self.values[entries], counts_to_offsets(sizes)
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier and the label model that produced its training labels."""

    labels: LabelModel
    weights: np.ndarray
    bias: float

    def score(
        self, docs: DataFrame, text_col: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Add a document-level ``quality_score`` from 0 to 1 and a ``keep`` flag.

        Null or blank texts score 0. The score depends only on the text, so duplicate rows get the same score.
        """
        scored = docs.withColumn("quality_score", self._scorer(docs)(text_col))
        return scored.withColumn("keep", F.col("quality_score") >= threshold)

    def select(
        self, docs: DataFrame, text_col: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Filter to the rows that `score` would keep, without adding columns."""
        return docs.where(self._scorer(docs)(text_col) >= threshold)

    def _scorer(self, docs: DataFrame):
        distribute_library(docs.sparkSession)

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            scores = np.zeros(len(texts))
            for rows in iter_chunk_slices(byte_lengths(texts)):
                profile = TextProfile(texts[rows])
                scores[rows] = sigmoid(
                    _extract_features(profile).times(self.weights) + self.bias
                ) * (profile.words.counts > 0)
            return pa.array(scores)

        return quality_score


def fit_quality_model(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    sample_size: int = 10_000,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> QualityModel:
    """Fit the label model on all documents, and the classifier on at most ``sample_size`` of them.

    Sampling uses a hash of id and text, so it is deterministic. Each sampled row has at most 4,096 features.
    If there is no training text, the model keeps every text that contains words.
    """
    if not 0 < len(labellers) <= _MAX_LABELLERS:
        raise ValueError(f"Give 1 to {_MAX_LABELLERS} labellers")
    distribute_library(docs.sparkSession)
    texts = docs.select(
        F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("luck")
    )
    vote_counts = texts.select("text").mapInArrow(
        partial(_count_votes, labellers), "votes array<tinyint>, texts bigint"
    )
    vote_counts = (
        vote_counts.groupBy("votes").agg(F.sum("texts").alias("texts")).toArrow()
    )
    votes = (
        vote_counts["votes"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(labellers))
    )
    order = np.lexsort(votes.T)
    counts = vote_counts["texts"].to_numpy()
    label_model = LabelModel.fit(votes[order], counts[order])

    hash_cutoff = (
        texts.select("luck")
        .distinct()
        .orderBy("luck")
        .limit(sample_size)
        .agg(F.max("luck"))
        .first()[0]
    )
    sampled = texts.where(F.col("luck") <= hash_cutoff)
    schema = "luck bigint, label double, indices array<smallint>, values array<float>"
    examples = sampled.mapInArrow(
        partial(_build_training_examples, labellers, label_model), schema
    ).dropDuplicates(["luck"])
    return _train(label_model, examples.toArrow().sort_by("luck"))


def _extract_features(profile: TextProfile) -> _Features:
    """Compute square-root relative frequencies of hashed words, word shapes with repetition flags, and shape bigrams."""
    words = profile.words
    shapes = profile.shapes.astype(np.uint64)
    half = _NUM_FEATURES // 2
    repetition_flags = (
        profile.is_echo.astype(np.uint64) << 32
        | profile.is_refrain.astype(np.uint64) << 33
    )
    feature_groups = (
        words.hashes % half + half,
        mixed(shapes, repetition_flags) % half,
        mixed(mixed(shapes, 0), profile.earlier(shapes, 1)) % half,
    )
    row_keys = words.owners << FEATURE_BITS
    keys = np.sort(
        np.concatenate([row_keys + group.view(np.int64) for group in feature_groups])
    )
    run_offsets = find_run_offsets(keys)
    rows, indices = np.divmod(keys[run_offsets[:-1]], _NUM_FEATURES)
    values = np.sqrt(np.diff(run_offsets) / words.counts[rows]) * np.where(
        indices < half, 1, _WORD_SCALE
    )
    offsets = np.searchsorted(rows, np.arange(len(words.counts) + 1))
    return _Features(indices.astype(np.int16), values.astype(np.float32), offsets)


def _count_votes(
    labellers: Sequence[Labeller], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        votes, counts = np.unique(
            build_label_matrix(TextProfile(chunk["text"]), labellers),
            axis=0,
            return_counts=True,
        )
        vote_lists = list_column(
            votes.ravel(), np.arange(len(votes) + 1) * len(labellers)
        )
        yield pa.record_batch({"votes": vote_lists, "texts": counts})


def _build_training_examples(
    labellers: Sequence[Labeller], labels: LabelModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        profile = TextProfile(chunk["text"])
        features = _extract_features(profile)
        columns = {
            "luck": chunk["luck"],
            "label": labels.posterior(build_label_matrix(profile, labellers)),
            "indices": list_column(features.indices, features.offsets),
            "values": list_column(features.values, features.offsets),
        }
        yield pa.record_batch(columns).filter(profile.words.counts > 0)


def _train(labels: LabelModel, examples: pa.Table) -> QualityModel:
    """Minimise the cross-entropy against the soft labels by stochastic gradient descent with momentum."""
    weights = np.zeros(_NUM_FEATURES)
    bias = float(np.log(labels.good_share / (1 - labels.good_share)))
    if not len(examples):
        return QualityModel(labels, weights, bias)
    indices, values = (
        examples[name].combine_chunks() for name in ("indices", "values")
    )
    offsets = counts_to_offsets(indices.value_lengths().to_numpy())
    features = _Features(
        indices.flatten().to_numpy(), values.flatten().to_numpy(), offsets
    )
    targets = examples["label"].to_numpy()
    velocity = np.zeros(_NUM_FEATURES)
    for step, rows in enumerate(
        np.random.default_rng(0).integers(len(targets), size=(_STEPS, _BATCH))
    ):
        batch = features.take(rows)
        errors = sigmoid(batch.times(weights) + bias) - targets[rows]
        gradient = np.bincount(
            batch.indices,
            batch.values * np.repeat(errors, np.diff(batch.offsets)),
            _NUM_FEATURES,
        )
        velocity = 0.8 * velocity + gradient / _BATCH + _PENALTY * weights
        weights -= _LEARNING_RATE * (1 - step / _STEPS) * velocity
    return QualityModel(labels, weights, bias)
