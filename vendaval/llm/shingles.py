"""Word shingling and prefix-filter blocking for Jaccard similarity joins.

Unrelated texts share almost no shingles, so their Jaccard distances are all close to 1 and no pivot separates them.
A metric join therefore needs initial blocks (neighbourhoods) in which distances vary. With shingles ordered by
ascending frequency, two similar sets must share a shingle in their prefixes (Chaudhuri et al., "A Primitive Operator
for Similarity Joins in Data Cleaning", 2006). A shingle's ``leader`` is the lowest id of any document containing it,
and a set's blocking keys are the leaders of its prefix shingles. Near duplicates share the same few leaders, and a set
with enough unique shingles has none.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendaval.llm.words import (
    Words,
    buffers_to_array,
    list_column,
    mixed,
    counts_to_offsets,
    find_run_offsets,
    concat_ranges,
    texts_to_buffers,
)
from vendaval.llm.workers import iter_text_chunks
from vendaval.operators.components import connected_components
from vendaval.operators.keyed import lookup_join
from vendaval.session import materialize

# A shingle found in this many sets of one chunk may be a hot key. The most frequent of these are counted up front
# and broadcast (6 MB); the rest are counted with the rare shingles, so the cap does not affect correctness.
_COMMON_IN_CHUNK = 4
_MAX_COMMON = 1 << 18
_POSTINGS_PER_BUCKET = 4_000_000
# A set is replicated to each of its neighbourhoods. If it has more than this many, they are merged.
_MOST_PLACES = 3


class _ShingleSets(NamedTuple):
    """The sorted, distinct shingle hashes of each text in a batch, concatenated."""

    values: np.ndarray
    offsets: np.ndarray
    digests: list[bytes]


class _ShingleCounts(NamedTuple):
    """Sorted shingles, each with the number of sets containing it (``holders``) and their lowest id (``leaders``)."""

    shingles: np.ndarray
    holders: np.ndarray
    leaders: np.ndarray


class ShingleStats(NamedTuple):
    """``documents`` has each row's ``doc_id``, set ``size`` and 128-bit ``digest`` (null for a null id or empty set)."""

    documents: DataFrame
    common: DataFrame


def shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return each ``doc_id`` with the ``shingles`` of its ``text`` and their ``digest``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            sets = _shingle_texts(chunk["text"], width)
            shingles = list_column(sets.values.view(np.int64), sets.offsets)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "digest": sets.digests,
                    "shingles": shingles,
                }
            )

    return texts.mapInArrow(
        shingle_batches, "doc_id bigint, digest binary, shingles array<bigint>"
    )


def compute_shingle_stats(texts: DataFrame, width: int) -> ShingleStats:
    """Compute set sizes and digests and find frequent shingles, in one pass over ``doc_id`` and ``text``."""
    schema = "doc_id bigint, size bigint, digest binary, shingle bigint"
    stats_df = materialize(
        texts.mapInArrow(partial(_count_sets, width), schema), "census"
    )
    digest = F.when(
        F.col("doc_id").isNotNull() & (F.col("size") > 0), F.col("digest")
    ).alias("digest")
    documents = stats_df.where("shingle IS NULL").select("doc_id", "size", digest)
    common = stats_df.where("shingle IS NOT NULL").groupBy("shingle")
    return ShingleStats(
        documents,
        common.agg(F.sum("size").alias("holders"), F.min("doc_id").alias("leader")),
    )


def neighbourhoods(
    texts: DataFrame,
    stats: ShingleStats,
    sets: DataFrame,
    width: int,
    similarity: Fraction,
) -> DataFrame:
    """Return the rows of ``sets`` (``doc_id``, ``size``, ...) once per blocking key (``leader``).

    Any two similar sets share a key. ``sets`` must identify each distinct set by its lowest document id.
    """
    most_common = (
        stats.common.orderBy(F.desc("holders"), "shingle").limit(_MAX_COMMON).toArrow()
    )
    shingles, frequencies, leaders = (
        column.to_numpy() for column in most_common.columns
    )
    order = np.argsort(shingles.view(np.uint64))
    common = _ShingleCounts(
        shingles.view(np.uint64)[order], frequencies[order], leaders[order]
    )
    common_broadcast = texts.sparkSession.sparkContext.broadcast(common)
    buckets = (
        1 + (stats.documents.agg(F.sum("size")).first()[0] or 0) // _POSTINGS_PER_BUCKET
    )

    postings = texts.mapInArrow(
        partial(_partition_postings, width, buckets, common_broadcast),
        "bucket int, keys binary, ids binary",
    )
    shared_counts = postings.groupBy("bucket").applyInArrow(
        lambda key, table: _count_shared_shingles(
            key[0].as_py() < 0, table, common_broadcast.value
        ),
        "doc_id bigint, holders bigint, leader bigint, shingles bigint",
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("holders"), F.desc("leader")
    )
    grouped = shared_counts.repartition("doc_id").groupBy("doc_id", "holders", "leader")
    shared_counts = grouped.agg(F.sum("shingles").alias("shingles"))
    ranked = shared_counts.withColumn(
        "as_common", F.sum("shingles").over(frequency_window)
    ).join(sets, "doc_id")
    # Prefix filter: the rarest shingle of a qualifying overlap needs size * similarity shingles at least as frequent.
    in_prefix = (
        F.col("as_common") * similarity.denominator
        >= F.col("size") * similarity.numerator
    )
    members = materialize(
        ranked.where(in_prefix).select(*sets.columns, "leader").distinct(), "members"
    )
    # Merge each neighbourhood into its leader's lowest one to reduce replication. Merging never loses candidate pairs.
    min_leaders = members.groupBy(F.col("doc_id").alias("leader")).agg(
        F.min("leader").alias("first")
    )
    merged = lookup_join(members, min_leaders, "leader").select(
        *sets.columns, F.least("leader", "first").alias("leader")
    )
    return _merge_neighbourhoods(materialize(merged.distinct(), "merged-members"))


def _merge_neighbourhoods(members: DataFrame) -> DataFrame:
    """Merge the neighbourhoods of any set that belongs to too many, as happens in large near-duplicate clusters."""
    membership_counts = members.groupBy("doc_id", "digest").agg(
        F.count("*").alias("places"), F.min("leader").alias("first")
    )
    edges = members.join(
        membership_counts.where(F.col("places") > _MOST_PLACES), ["doc_id", "digest"]
    )
    with_roots = lookup_join(
        members,
        connected_components(edges, "leader", "first").toDF("leader", "root"),
        "leader",
    )
    return (
        with_roots.withColumn("leader", F.coalesce("root", "leader"))
        .select(*members.columns)
        .distinct()
    )


def _shingle_texts(texts: pa.Array, width: int) -> _ShingleSets:
    words = Words.of(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    # Zero-pad each text so that one with fewer than `width` words yields a single, shorter shingle.
    starts = words.offsets[:-1] + np.arange(len(counts)) * width
    padded = np.zeros(len(words.codes) + (len(counts) + 1) * width, np.uint64)
    padded[concat_ranges(starts, words.counts)] = words.hashes
    values = np.zeros(len(padded) - width, np.uint64)
    for step in range(width):
        values = mixed(values, padded[step : step + len(values)])
    values, offsets = values[concat_ranges(starts, counts)], counts_to_offsets(counts)

    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_duplicate = np.zeros(len(values) + 1, bool)
    is_duplicate[1:-1] = values[1:] == values[:-1]
    is_duplicate[offsets] = False
    values, offsets = values[~is_duplicate[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_duplicate), offsets
    )
    return _ShingleSets(
        values,
        offsets,
        [xxhash.xxh3_128_digest(values[a:b]) for a, b in pairwise(offsets.tolist())],
    )


def _distinct_postings(
    sets: _ShingleSets, doc_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingles of each distinct set, paired with the lowest document id for that set."""
    first_by_digest: dict[bytes, tuple[int, int]] = {}
    for doc_id, row in sorted(
        (doc_id, row)
        for row, doc_id in enumerate(doc_ids.to_pylist())
        if doc_id is not None
    ):
        first_by_digest.setdefault(sets.digests[row], (doc_id, row))
    ids, rows = np.array(list(first_by_digest.values()), np.int64).reshape(-1, 2).T
    sizes = np.diff(sets.offsets)[rows]
    return sets.values[concat_ranges(sets.offsets[rows], sizes)], np.repeat(ids, sizes)


def _count_shingles(
    shingles: np.ndarray, ids: np.ndarray
) -> tuple[_ShingleCounts, np.ndarray]:
    """Return counts for shingles with at least two postings, and those postings' ids in shingle order."""
    order = np.argsort(shingles)
    equals_next = np.diff(shingles[order]) == 0
    order = order[
        (np.append(equals_next, False) | np.append(False, equals_next))[: len(order)]
    ]
    shingles, ids = shingles[order], ids[order]
    run_offsets = find_run_offsets(shingles)
    return (
        _ShingleCounts(
            shingles[run_offsets[:-1]],
            np.diff(run_offsets),
            np.minimum.reduceat(ids, run_offsets[:-1]),
        ),
        ids,
    )


def _count_sets(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "size", "digest", "shingle"]
    for chunk in iter_text_chunks(batches):
        sets = _shingle_texts(chunk["text"], width)
        null_shingles = pa.nulls(len(chunk), pa.int64())
        yield pa.record_batch(
            [chunk["doc_id"], np.diff(sets.offsets), sets.digests, null_shingles], names
        )
        counts, _ = _count_shingles(*_distinct_postings(sets, chunk["doc_id"]))
        shingles, frequencies, leaders = (
            column[counts.holders >= _COMMON_IN_CHUNK] for column in counts
        )
        yield pa.record_batch(
            [
                leaders,
                frequencies,
                pa.nulls(len(frequencies), pa.binary()),
                shingles.view(np.int64),
            ],
            names,
        )


def _partition_postings(
    width: int, buckets: int, common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition the postings into buckets, packed into one row per chunk and bucket.

    Rare shingles are partitioned by hash and keyed by another 32 bits of it; collisions only overestimate frequency.
    Common shingles are spread over negative buckets by document id and keyed by their index in the common list. Ids
    are ascending within a row and delta-encoded, so they compress very well in the shuffle.
    """
    common_shingles = common.value.shingles
    for chunk in iter_text_chunks(batches):
        shingles, ids = _distinct_postings(
            _shingle_texts(chunk["text"], width), chunk["doc_id"]
        )
        bucket, keys = ((shingles >> 32) * np.uint64(buckets) >> 32).astype(
            np.int32
        ), shingles.astype(np.uint32)
        if len(common_shingles):
            common_indices = np.searchsorted(common_shingles, shingles)
            is_common = common_shingles.take(common_indices, mode="clip") == shingles
            bucket[is_common] = -1 - (
                mixed(ids[is_common].view(np.uint64), 0) % buckets
            ).astype(np.int32)
            keys[is_common] = common_indices[is_common]
        order = np.argsort(bucket.astype(np.min_scalar_type(-buckets)), kind="stable")
        run_offsets = find_run_offsets(bucket[order])
        id_deltas = np.diff(ids[order], prepend=0)
        id_deltas[run_offsets[:-1]] = ids[order[run_offsets[:-1]]]
        packed = (
            buffers_to_array(column, run_offsets, pa.large_binary()).cast(pa.binary())
            for column in (keys[order], id_deltas)
        )
        yield pa.record_batch(
            [bucket[order[run_offsets[:-1]]], *packed], ["bucket", "keys", "ids"]
        )


def _count_shared_shingles(
    is_common: bool, packed: pa.Table, common: _ShingleCounts
) -> pa.Table:
    """Count a bucket's shared shingles, grouped by document, shingle frequency (``holders``) and leader."""
    keys, offsets = texts_to_buffers(packed["keys"].combine_chunks())
    keys, offsets = keys.view(np.uint32), offsets // 4
    ids = np.cumsum(texts_to_buffers(packed["ids"].combine_chunks())[0].view(np.int64))
    ids -= np.repeat(np.append(0, ids[offsets[1:-1] - 1]), np.diff(offsets))
    if is_common:
        frequencies = common.holders[keys]
        leaders = common.leaders[keys]
    else:
        counts, ids = _count_shingles(keys, ids)
        frequencies = np.repeat(counts.holders, counts.holders)
        leaders = np.repeat(counts.leaders, counts.holders)
    postings = pa.table({"doc_id": ids, "holders": frequencies, "leader": leaders})
    shared_counts = postings.group_by(
        postings.column_names, use_threads=False
    ).aggregate([([], "count_all")])
    return shared_counts.rename_columns({"count_all": "shingles"}).sort_by("doc_id")
