"""Detect documents that contain verbatim or paraphrased benchmark items.

Each document passage is projected into a latent semantic space and compared with the benchmark passages. Where cosine
similarity is high, the surrounding words are aligned with the item by longest common subsequence (LCS) and searched
for the item's answer. Documents are never shuffled; the benchmark is broadcast in blocks of bounded size.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from vendaval.llm.columns import exclude_ids
from vendaval.llm.latent_space import (
    STRIDE,
    TERMS,
    LatentSpace,
    Passages,
    TermCounts,
    Terms,
    encode_terms,
    count_terms,
    randomized_svd,
)
from vendaval.llm.prefix_sums import hash_range, with_prefix_sum
from vendaval.llm.words import find_run_offsets
from vendaval.llm.workers import distribute_library, iter_text_chunks
from vendaval.operators.frames import union_by_name
from vendaval.session import materialize, scratch_scope

_LEAK = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "lcs_share": pa.float64(),
        "answer_found": pa.bool_(),
    }
)
# Number of most frequent corpus terms added to the benchmark vocabulary, so the latent space captures related words.
_CORPUS_TERMS = 4096
# Number of trailing words used as the answer when an item has none.
_CLOSING_WORDS = 4
# The best possible (lcs_share, answer_found) result; no later candidate can improve on it.
_WHOLE_ITEM = (1.0, True)
# A pair of similar passages: document row, item index, estimated word offset of the item, and cosine similarity.
_CANDIDATE = np.dtype(
    [("row", np.int64), ("item", np.int64), ("start", np.int64), ("cosine", np.float32)]
)
# Approximate limit on the number of candidates, and of context window words, held in memory at once.
_BATCH = 1 << 18
# One bit per term, so a single pass over the candidate windows checks up to 64 terms.
_BITS = 1 << np.arange(64, dtype=np.uint64)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak detection thresholds and index size settings.

    A candidate with an estimated cosine similarity of at least ``min_cosine`` is a leak if it contains ``min_share``
    of the item's words in order, ``min_share_with_answer`` of them plus the answer, or ``verbatim_words`` consecutive
    words. A common subsequence shorter than ``min_words`` may be coincidental and only counts if it covers the whole
    item. ``min_cosine`` is well below the overlap thresholds because rare substituted words outweigh unchanged ones.

    The latent space has ``rank`` dimensions and is fitted on ``block_bytes`` of the benchmark at a time, together with
    all corpus passages. The total weight of the corpus is capped at that of the block.
    """

    min_cosine: float = 0.2
    min_share: float = 0.6
    min_share_with_answer: float = 0.4
    verbatim_words: int = 13
    min_words: int = 10
    rank: int = 128
    block_bytes: int = 1 << 19

    def __post_init__(self) -> None:
        if self.min_share_with_answer > self.min_share:
            raise ValueError(
                "Finding the answer must not raise the share that a leak needs"
            )

    def is_leak(
        self,
        item_length: int,
        overlap: ArrayLike,
        answer_found: ArrayLike,
        verbatim: ArrayLike,
    ) -> np.ndarray:
        """Check whether a candidate for an item meets the leak thresholds. Accepts scalars or arrays."""
        paraphrased = overlap / item_length >= np.where(
            answer_found, self.min_share_with_answer, self.min_share
        )
        return (overlap >= min(self.min_words, item_length)) & (paraphrased | verbatim)


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Index of one benchmark block. ``probes`` has one column per item passage, scaled to a self-similarity of 1."""

    space: LatentSpace
    item_ids: list[int | None]
    items: Terms
    answers: Terms
    probes: np.ndarray
    probe_items: np.ndarray
    probe_starts: np.ndarray

    @cached_property
    def codes(self) -> np.ndarray:
        """Compact codes for item and answer terms, so lookup tables fit in the CPU cache. Other terms map to 0."""
        benchmark_terms = np.union1d(self.items.values, self.answers.values)
        codes = np.zeros(TERMS + 1, np.int32)
        codes[benchmark_terms] = np.arange(1, len(benchmark_terms) + 1)
        return codes

    def sought(self, number: int) -> tuple[np.ndarray, np.ndarray, range]:
        """Return an item's terms, its answer terms, and the word offsets to search relative to its start."""
        item = self.items.of_text(number)
        explicit_answer = self.answers.of_text(number)
        answer = explicit_answer if len(explicit_answer) else item[-_CLOSING_WORDS:]
        margin = 2 * STRIDE + len(item) // 4
        return item, answer, range(-margin, len(item) + len(answer) + margin)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
    *,
    text: str = "text",
    doc_id: str = "doc_id",
    answer: str | None = None,
) -> DataFrame:
    """Return one row for each benchmark item (``item_id``, ``text``) found in each document row.

    ``cosine`` is the similarity of the retrieved passage, ``lcs_share`` is the fraction of the item's words found there
    in order, and ``answer_found`` indicates whether the item's answer was also found. ``answer`` names the benchmark's
    answer column. Texts that are null or have no words never match, on either side. Either table may be empty.
    """
    spark = docs.sparkSession
    distribute_library(spark)
    texts = docs.select(
        F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")
    )
    items = materialize(
        _assign_blocks(benchmark, answer, search.block_bytes), "benchmark"
    )
    texts = materialize(encode_terms(texts), "terms")
    counts = count_terms(texts)

    results = [spark.createDataFrame(_LEAK.empty_table())]
    for (block,) in items.select("block").distinct().collect():
        block_items = items.where(F.col("block") == block)
        with scratch_scope(spark):
            index = _build_index(block_items, texts, counts, search.rank)
        if index:
            # Materialize so the broadcast can be destroyed, keeping one index in memory regardless of benchmark size.
            broadcast_index = spark.sparkContext.broadcast(index)
            leaks = texts.mapInArrow(
                partial(_search_batches, search, broadcast_index),
                from_arrow_schema(_LEAK),
            )
            results.append(materialize(leaks, "leaks"))
            broadcast_index.destroy()
    return union_by_name(*results)


def build_contamination_report(
    docs: DataFrame, leaks: DataFrame, doc_id: str = "doc_id"
) -> DataFrame:
    """For each row of ``docs``, report whether its id is ``contaminated``, the leaked item count and the best match."""
    best_match = F.max(
        F.struct("lcs_share", "answer_found", "item_id", "cosine")
    ).alias("closest")
    leaks_by_doc = leaks.groupBy(F.col("doc_id").alias("leaked_id")).agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"), best_match
    )
    ids = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"))
    return ids.join(
        leaks_by_doc, F.col("doc_id").eqNullSafe(F.col("leaked_id")), "left"
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "closest.item_id",
        F.coalesce("closest.lcs_share", F.lit(0.0)).alias("lcs_share"),
        F.coalesce("closest.answer_found", F.lit(False)).alias("answer_found"),
    )


def drop_contaminated(
    docs: DataFrame, leaks: DataFrame, doc_id: str = "doc_id"
) -> DataFrame:
    """Drop rows whose id appears in ``leaks``. Rows with the same id, including null, are kept or dropped together."""
    return exclude_ids(docs, doc_id, leaks.select("doc_id").distinct())


def lcs_length(one: Sequence[int], other: Sequence[int]) -> int:
    """Return the length of the longest common subsequence, storing each row of the DP table as a bit vector.

    The recurrence is from Hyyrö, "Bit-parallel LCS-length Computation Revisited" (2004).
    """
    position_masks: dict[int, int] = defaultdict(int)
    for position, term in enumerate(one):
        position_masks[term] |= 1 << position
    row = full_mask = (1 << len(one)) - 1
    for term in filter(position_masks.__contains__, other):
        matched = row & position_masks[term]
        row = ((row + matched) | (row - matched)) & full_mask
    return len(one) - row.bit_count()


def _assign_blocks(
    benchmark: DataFrame, answer: str | None, block_bytes: int
) -> DataFrame:
    answer_col = (
        (F.col(answer) if answer else F.lit(None)).cast("string").alias("answer")
    )
    items = (
        benchmark.select(F.col("item_id").cast("bigint"), "text", answer_col)
        .where("text IS NOT NULL")
        .distinct()
    )
    item_hash = F.xxhash64("item_id", "text")
    size = F.octet_length(F.concat_ws(" ", "text", "answer")) + 2 * STRIDE
    key_range = hash_range(benchmark.sparkSession, item_hash)
    with_offsets = with_prefix_sum(
        items, "before", size, group=F.lit(0), key_range=key_range, order=[item_hash]
    )
    return with_offsets.withColumn("block", F.floor(F.col("before") / block_bytes))


def _build_index(
    block: DataFrame, texts: DataFrame, counts: TermCounts, rank: int
) -> _BenchmarkIndex | None:
    table = block.toArrow().sort_by([("item_id", "ascending"), ("text", "ascending")])
    items, answers = (
        Terms.of(table[name].combine_chunks()) for name in ("text", "answer")
    )
    passages = Passages(items)
    if not len(passages):
        return None
    top_terms = np.argsort(-counts.holders, kind="stable")[:_CORPUS_TERMS]
    vocabulary = np.union1d(items.values, top_terms[counts.holders[top_terms] > 0])
    training = union_by_name(
        materialize(encode_terms(block.select("text")), "item-terms").withColumn(
            "weight", F.lit(1.0)
        ),
        texts.select(
            "text",
            F.lit(min(1.0, len(passages) / max(counts.passages, 1))).alias("weight"),
        ),
    )
    space = randomized_svd(training, counts.idf, vocabulary, rank)
    vectors = np.vstack([batch for _, batch in space.project(passages)])
    # Projection shrinks a vector. Divide by its squared norm so the dot product estimates the full-space cosine.
    probes = vectors / np.maximum(np.square(vectors).sum(axis=1, keepdims=True), 1e-12)
    return _BenchmarkIndex(
        space,
        table["item_id"].to_pylist(),
        items,
        answers,
        probes.T.copy(),
        passages.owners,
        passages.starts,
    )


def _search_batches(
    search: LeakSearchConfig, shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index = shared.value
    for chunk in iter_text_chunks(batches):
        terms, doc_ids = Terms.of(chunk["text"]), chunk["doc_id"].to_pylist()
        best_matches: dict[tuple[int, int], tuple[float, bool, float]] = {}
        for row, item, start, cosine in _filter_candidates(search, index, terms):
            current_best = best_matches.get((row, item), ())
            document = terms.of_text(row)
            result = (
                _WHOLE_ITEM
                if current_best[:2] == _WHOLE_ITEM
                else _verify_leak(search, document, start, index, item)
            )
            if result:
                best_matches[row, item] = max(current_best, (*result, cosine))
        leaks = (
            dict(
                zip(
                    _LEAK.names,
                    (
                        doc_ids[row],
                        index.item_ids[item],
                        min(cosine, 1.0),
                        lcs_share,
                        answer_found,
                    ),
                )
            )
            for (row, item), (lcs_share, answer_found, cosine) in best_matches.items()
        )
        yield pa.RecordBatch.from_pylist(list(leaks), _LEAK)


def _iter_candidates(
    index: _BenchmarkIndex, passages: Passages, min_cosine: float
) -> Iterator[np.ndarray]:
    """Yield batches of passage pairs with an estimated cosine similarity of at least ``min_cosine``."""
    buffer, num_buffered = [], 0
    for batch_start, vectors in index.space.project(passages):
        cosines = vectors @ index.probes
        hits = np.flatnonzero(cosines.ravel() >= min_cosine)
        passage_idx, probe_idx = np.divmod(hits, cosines.shape[1])
        starts = (
            passages.starts[batch_start + passage_idx] - index.probe_starts[probe_idx]
        )
        columns = (
            passages.owners[batch_start + passage_idx],
            index.probe_items[probe_idx],
            starts,
            cosines.ravel()[hits],
        )
        buffer.append(np.rec.fromarrays(columns, _CANDIDATE))
        num_buffered += len(hits)
        if num_buffered >= _BATCH or batch_start + len(vectors) == len(passages):
            yield np.concatenate(buffer)
            buffer, num_buffered = [], 0


def _filter_candidates(
    search: LeakSearchConfig, index: _BenchmarkIndex, terms: Terms
) -> Iterator[tuple[int, int, int, float]]:
    """Yield candidates that meet the leak thresholds when word order is ignored.

    Few candidates pass, so this vectorized prefilter runs per item and only the remainder are aligned individually.
    """
    passages = Passages(terms)
    code_masks = np.zeros(TERMS + 1, np.uint64)
    halves = index.codes.take(passages.halves).astype(np.intp)
    for candidates in _iter_candidates(index, passages, search.min_cosine):
        candidates = candidates.take(np.argsort(candidates["item"], kind="stable"))
        for group_start, group_end in pairwise(find_run_offsets(candidates["item"])):
            item, answer, search_range = index.sought(candidates["item"][group_start])
            query_codes, batch_size = index.codes.take(
                np.concatenate([item, answer])
            ), max(_BATCH // len(search_range), 1)
            for batch in (
                candidates[i : min(i + batch_size, group_end)]
                for i in range(group_start, group_end, batch_size)
            ):
                occurrences = _build_occurrence_matrix(
                    query_codes,
                    _build_candidate_windows(
                        halves, passages.half_offsets, batch, search_range
                    ),
                    code_masks,
                )
                item_hits = occurrences[: len(item)]
                answer_found = occurrences[len(item) :].all(axis=0)
                verbatim = _has_consecutive_flags(item_hits, search.verbatim_words)
                yield from batch[
                    search.is_leak(
                        len(item), item_hits.sum(axis=0), answer_found, verbatim
                    )
                ].tolist()


def _build_candidate_windows(
    halves: np.ndarray, offsets: np.ndarray, candidates: np.ndarray, search_range: range
) -> np.ndarray:
    """Return one row per candidate, concatenating its document's half-passages that overlap ``search_range``."""
    doc_start, doc_end = (
        offsets.take(candidates["row"] + shift)[:, None] for shift in (0, 1)
    )
    relative_rows = np.arange(
        search_range.start // STRIDE, (search_range.stop - 1) // STRIDE + 1
    )
    rows = (doc_start + candidates["start"][:, None] // STRIDE + relative_rows).clip(
        doc_start, doc_end - 1
    )
    return halves.take(rows, axis=0).reshape(len(candidates), -1)


def _build_occurrence_matrix(
    query_codes: np.ndarray, windows: np.ndarray, code_masks: np.ndarray
) -> np.ndarray:
    """Return a boolean matrix with one row per query code, marking the windows that contain it.

    ``code_masks`` is a scratch buffer that must be all zeros on entry and is reset before returning.
    """
    results = []
    for batch_start in range(0, len(query_codes), len(_BITS)):
        batch = query_codes[batch_start : batch_start + len(_BITS)]
        np.bitwise_or.at(code_masks, batch, _BITS[: len(batch)])
        window_masks = np.bitwise_or.reduce(code_masks.take(windows), axis=1)
        code_masks[batch] = 0
        results.append((window_masks & _BITS[: len(batch), None]) != 0)
    return np.concatenate(results)


def _has_consecutive_flags(flags: np.ndarray, length: int) -> np.ndarray:
    """Check whether each column has at least ``length`` consecutive true values."""
    run_length = 1
    while run_length < length:
        step = min(run_length, length - run_length)
        flags = flags[step:] & flags[:-step]
        run_length = run_length + step
    return flags.any(axis=0)


def _verify_leak(
    search: LeakSearchConfig,
    document: np.ndarray,
    start: int,
    index: _BenchmarkIndex,
    number: int,
) -> tuple[float, bool] | None:
    """Align an item with the words around ``start``. Return ``(lcs_share, answer_found)`` for a leak, else None."""
    *query_terms, search_range = index.sought(number)
    item, answer = (terms.tolist() for terms in query_terms)
    window = document[
        max(start + search_range.start, 0) : start + search_range.stop
    ].tolist()
    overlap = lcs_length(item, window)
    ngram_size = search.verbatim_words
    if overlap < min(search.min_words, len(item)):
        return None
    answer_found = set(answer).issubset(window) and tuple(answer) in _build_ngram_set(
        window, len(answer)
    )
    is_leak = partial(search.is_leak, len(item), overlap, answer_found)
    if is_leak(False) or (
        overlap >= ngram_size
        and is_leak(
            not _build_ngram_set(item, ngram_size).isdisjoint(
                _build_ngram_set(window, ngram_size)
            )
        )
    ):
        return overlap / len(item), answer_found
    return None


def _build_ngram_set(terms: list[int], length: int) -> set[tuple[int, ...]]:
    return set(zip(*(terms[offset:] for offset in range(length))))
