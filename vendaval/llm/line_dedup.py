"""Corpus-wide deduplication of exact and near-duplicate lines.

Each line is normalized to its lowercase alphanumeric runs. Two lines are linked if their sampled n-grams put them in
the same bucket, their SimHashes are close, and their edit similarity meets the threshold. The first occurrence in each
connected component is kept. There are no false positives, but pairs can be missed, especially those with many scattered
edits. Only hashes are shuffled, plus the text of candidate lines that have a close signature.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from vendaval.llm.columns import broadcast_if_small, let, positions, temp_column_name
from vendaval.llm.edit_distance import is_within_edit_distance
from vendaval.llm.line_matching import (
    are_pairwise_similar,
    has_matching_candidate,
    find_component_roots,
    rebatch_by_bucket,
)
from vendaval.llm.simhash import (
    sample_ngrams,
    is_within_hamming_distance,
    encode_sample_prefixes,
    find_candidate_buckets,
    compute_simhashes,
)
from vendaval.llm.spelling import Alphabet, split_lines
from vendaval.llm.words import mixed, counts_to_offsets
from vendaval.llm.workers import distribute_library, iter_text_chunks
from vendaval.operators.components import connected_components
from vendaval.operators.frames import union_by_name, with_columns_no_pushdown
from vendaval.operators.keyed import lookup_join
from vendaval.session import (
    materialize,
    materialize_steps,
    setting,
    get_shuffle_partitions,
)

# Composite key of a line. ``version`` is a hash of the full text that distinguishes rows with the same id.
_PLACE = ("doc_id", "version", "line_no")
# N-gram size for lines longer than each threshold. In a short line, a single edit would change most long n-grams.
_GRAM_SIZES = {0: 2, 16: 4, 48: 8}
# Above this many matches per hub, it is cheaper to prefilter unmatched lines by their edit distance to the hub.
_FEW_VARIANTS = 8
# Per-line overhead added to a bucket's load on top of the line's bytes, to account for pairwise comparisons.
_LINE_LOAD = 8192
# An oversized bucket gets another hub only if the previous hub matched at least this fraction of its load.
_WORTHWHILE = 0.125
# Every step is materialized, so its shuffle files can be deleted on completion without waiting for garbage collection.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class LineSimilarityConfig:
    """Thresholds and tuning options for matching normalized lines.

    Two lines match if their 64-bit signatures differ in at most ``max_distance`` bits and their edit similarity
    (1 - edit distance / longer length) is at least ``min_similarity``.

    ``probes`` is the number of buckets searched per line: higher values improve recall but shuffle more data.
    ``bucket_load`` caps the lines compared together (by default 2,048 lines or 16 MB) and does not affect the result.
    """

    max_distance: int = 24
    min_similarity: float = 0.8
    probes: int = 24
    bucket_load: int = 1 << 24

    def __post_init__(self) -> None:
        if (
            not 0 <= self.max_distance <= 64
            or not 0 <= self.min_similarity <= 1
            or self.probes < 1
        ):
            raise ValueError(
                "max_distance must be from 0 to 64, min_similarity from 0 to 1 and probes positive"
            )


def deduplicate_lines(
    docs: DataFrame,
    likeness: LineSimilarityConfig = LineSimilarityConfig(),
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add their zero-based line numbers as ``removed_lines``.

    Text is split on line feeds. The first occurrence, ordered by id (nulls first) and then line number, is kept. Lines
    without letters or digits are always kept. No rows are dropped: null text stays null, and text with all its lines
    removed becomes empty. Rows with the same id and text are treated as one document and get the same result.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    with setting(docs.sparkSession, _SHUFFLE_CLEANUP, "true"):
        duplicates = materialize_steps(
            docs.sparkSession,
            lambda: _find_duplicate_lines(texts, likeness),
            "surplus-lines",
        )
    doc_key_col = temp_column_name("owner")
    removed_col = temp_column_name("numbers")
    removed_by_doc = duplicates.groupBy(
        F.struct("doc_id", "version").alias(doc_key_col)
    )
    removed_by_doc = removed_by_doc.agg(
        F.sort_array(F.collect_set("line_no")).alias(removed_col)
    )
    join_key = F.struct(
        F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("version")
    )
    joined = docs.join(
        broadcast_if_small(removed_by_doc, duplicates.count()),
        join_key == F.col(doc_key_col),
        "left",
    )

    def join_kept_lines(lines: Column) -> Column:
        kept_indices = F.array_except(positions(F.size(lines)), removed_col)
        return F.array_join(
            F.transform(kept_indices, lambda index: F.get(lines, index)), "\n"
        )

    deduplicated = F.when(F.isnull(removed_col), F.col(text)).otherwise(
        let(F.split(text, "\n"), join_kept_lines)
    )
    return joined.withColumns(
        {text: deduplicated, "removed_lines": F.coalesce(removed_col, F.array())}
    ).drop(doc_key_col, removed_col)


def _find_duplicate_lines(
    texts: DataFrame, likeness: LineSimilarityConfig
) -> DataFrame:
    distribute_library(texts.sparkSession)
    signatures = materialize(_compute_line_signatures(texts, likeness), "described")
    buckets = materialize(
        find_candidate_buckets(signatures, likeness.max_distance), "buckets"
    )
    occurrences = materialize(
        _filter_candidate_lines(signatures, buckets), "occurrences"
    ).withColumn("place", F.struct(*_PLACE))
    lines = occurrences.groupBy("digest", "simhash", "length")
    lines = materialize(
        lines.agg(F.min("place").alias("line"), F.count("*").alias("copies")), "lines"
    )

    exact_duplicates = (
        occurrences.join(lines.where("copies > 1"), ["digest", "simhash"])
        .where("place != line")
        .select("place.*")
    )
    links = _build_similarity_links(texts, lines, buckets, likeness)
    return union_by_name(
        exact_duplicates,
        connected_components(links, "line", "other_line").select("node.*"),
    )


def _compute_line_signatures(
    texts: DataFrame, likeness: LineSimilarityConfig
) -> DataFrame:
    """Compute each line's hashes at its own n-gram size and at the size of any longer line it could match."""
    alphabet = Alphabet.of(texts.sparkSession)
    ngram_sizes = np.array([*_GRAM_SIZES.values()], np.uint64)
    lower_bounds, upper_bounds = (
        np.array([*pairwise([*_GRAM_SIZES, np.inf])]) * [likeness.min_similarity, 1]
    ).T

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for docs in iter_text_chunks(batches):
            raw_lines, line_counts = split_lines(docs["text"])
            normalized = alphabet.spell(raw_lines)
            lengths = pc.utf8_length(normalized).to_numpy().astype(np.int32)
            line_indices, size_indices = np.nonzero(
                (lengths[:, None] > lower_bounds) & (lengths[:, None] <= upper_bounds)
            )
            if not len(line_indices):
                continue
            normalized = normalized.cast(pa.large_binary()).take(line_indices)
            doc_indices = np.repeat(np.arange(len(docs)), line_counts)[line_indices]
            samples = sample_ngrams(normalized, ngram_sizes[size_indices])
            digests = np.fromiter(
                map(
                    xxhash.xxh3_64_intdigest, normalized.to_numpy(zero_copy_only=False)
                ),
                np.uint64,
            )
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"].take(doc_indices),
                    "version": docs["version"].take(doc_indices),
                    "line_no": (
                        line_indices - counts_to_offsets(line_counts)[doc_indices]
                    ).astype(np.int32),
                    "length": lengths[line_indices],
                    "digest": mixed(digests, ngram_sizes[size_indices]).view(np.int64),
                    "simhash": compute_simhashes(samples),
                    "lowest": encode_sample_prefixes(samples, likeness.probes),
                }
            )

    lowercased = texts.select(
        "doc_id", F.xxhash64("text").alias("version"), F.lower("text").alias("text")
    )
    signature_schema = StructType.fromDDL(
        "line_no int, length int, digest bigint, simhash bigint, lowest binary"
    )
    return lowercased.mapInArrow(
        compute_signatures,
        StructType([*lowercased.drop("text").schema, *signature_schema]),
    )


def _filter_candidate_lines(signatures: DataFrame, buckets: DataFrame) -> DataFrame:
    """Keep lines whose signature is repeated or shares a bucket. No other line can have a duplicate or a link."""
    hash_counts = (
        union_by_name(signatures.select("simhash"), buckets.select("simhash"))
        .groupBy("simhash")
        .count()
    )
    candidates = materialize(
        hash_counts.where("count > 1").select("simhash"), "notable"
    )
    return signatures.drop("lowest").join(
        broadcast_if_small(candidates, candidates.count()), "simhash", "left_semi"
    )


def _spellings(texts: DataFrame, line_keys: DataFrame) -> DataFrame:
    """Return the normalized text (``spelling``) of each ``line`` in ``line_keys``."""
    alphabet = Alphabet.of(texts.sparkSession)

    def normalize_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield pa.record_batch(
                {
                    "line": chunk["line"],
                    "spelling": alphabet.spell(chunk["text"]).cast(pa.string()),
                }
            )

    exploded = with_columns_no_pushdown(texts, {"version": F.xxhash64("text")}).select(
        "doc_id",
        "version",
        F.posexplode(F.split("text", "\n")).alias("line_no", "written"),
    )
    selected = exploded.select(F.struct(*_PLACE).alias("line"), "written").join(
        line_keys, "line", "left_semi"
    )
    lowercased = selected.distinct().select("line", F.lower("written").alias("text"))
    return lowercased.mapInArrow(
        normalize_lines, lowercased.toDF("line", "spelling").schema
    )


def _build_similarity_links(
    texts: DataFrame,
    lines: DataFrame,
    buckets: DataFrame,
    likeness: LineSimilarityConfig,
) -> DataFrame:
    """Build enough links to connect all matching lines. Each distinct line is keyed by its first occurrence."""
    collision_buckets = (
        lines.groupBy("simhash")
        .count()
        .where("count > 1")
        .select(F.col("simhash").alias("bucket"), "simhash")
    )
    buckets = union_by_name(buckets, collision_buckets)
    members = materialize(
        lines.select("simhash", "line", "copies", "length").join(buckets, "simhash"),
        "members",
    )

    hub_pairs = materialize(_assign_hubs(members, likeness), "meetings")

    line_keys = broadcast_if_small(
        hub_pairs.select("line").distinct(), hub_pairs.count()
    )
    normalized = materialize(_spellings(texts, line_keys), "spellings")
    match_results = materialize(
        _match_to_hubs(hub_pairs, normalized, likeness), "judged-meetings"
    )
    matched = match_results.where("settled")
    unmatched = match_results.where("NOT settled")

    remaining = unmatched.select(
        "simhash", "line", "copies", F.explode("buckets").alias("bucket")
    )
    shared_buckets = (
        remaining.groupBy("bucket").count().where("count > 1").select("bucket")
    )
    remaining = lookup_join(remaining, shared_buckets, "bucket", "left_semi").groupBy(
        "simhash", "line", "copies"
    )
    remaining = remaining.agg(
        F.sort_array(F.collect_set("bucket")).alias("origins")
    ).join(normalized, "line")
    remaining = remaining.withColumn("origin", F.explode("origins")).withColumn(
        "bucket", F.col("origin")
    )
    return union_by_name(
        matched.select("line", "other_line"),
        _link_via_variants(match_results, likeness),
        *_bucket_links(materialize(remaining, "spelled-members"), likeness),
    )


def _assign_hubs(members: DataFrame, likeness: LineSimilarityConfig) -> DataFrame:
    """Return one row per line and ``hub``, with the ``buckets`` in which that hub is the most frequent line.

    A line is the hub in most of its variants' buckets, so one comparison per variant covers all of those buckets.
    Two-line buckets are skipped if the lengths alone rule out a match.
    """
    hub = F.min(F.struct(-F.col("copies"), F.struct("line", "simhash").alias("hub")))[
        "hub"
    ].alias("hub")
    can_match = (F.count("*") > 2) | (
        F.min("length") + 1 >= F.max("length") * likeness.min_similarity
    )
    hubs = (
        members.groupBy("bucket").agg(hub, can_match.alias("hopeful")).where("hopeful")
    )
    with_hubs = lookup_join(members, hubs, "bucket", "inner")
    return with_hubs.groupBy("simhash", "line", "copies", "hub").agg(
        F.collect_list("bucket").alias("buckets")
    )


def _match_to_hubs(
    hub_pairs: DataFrame, normalized: DataFrame, likeness: LineSimilarityConfig
) -> DataFrame:
    """Flag lines that match their hub (``other_line``) as ``settled``, and group each hub's lines in one ``bucket``."""
    non_hubs = hub_pairs.where(F.struct("line", "simhash") != F.col("hub")).withColumn(
        "other_line", F.col("hub.line")
    )
    pairs = lookup_join(
        non_hubs.join(normalized, "line"),
        normalized.toDF("other_line", "other_spelling"),
        "other_line",
    )
    pairs = pairs.withColumn("bucket", F.xxhash64("hub"))
    pairs = pairs.withColumn(
        "hub", F.col("hub").withField("spelling", F.col("other_spelling"))
    )
    return pairs.withColumn("settled", _is_linked_to("hub", likeness)).drop("hub")


def _link_via_variants(
    match_results: DataFrame, likeness: LineSimilarityConfig
) -> DataFrame:
    """Link each unmatched line to its hub if it matches one of the hub's variants (direct matches) in a shared bucket.

    Edit distance obeys the triangle inequality, so lines far from the hub are far from all its variants and are pruned.
    """
    variant_counts = (
        match_results.where("settled")
        .groupBy("bucket")
        .agg(F.count("*").alias("variants"))
    )
    unmatched = lookup_join(
        match_results.where("NOT settled"), variant_counts, "bucket", "inner"
    )
    line_text = F.col("spelling")
    hub_text = F.col("other_spelling")
    two_hop_bound = F.ceil(
        (F.length(line_text) + F.length(hub_text))
        * (1 / max(likeness.min_similarity, 0.5) - 1)
    )
    near_hub = unmatched.where(
        (F.col("variants") <= _FEW_VARIANTS)
        | is_within_edit_distance(line_text, hub_text, two_hop_bound)
    )
    near_hub = materialize(near_hub.drop("other_spelling"), "near-strays")

    load = F.sum(F.octet_length("spelling") + _LINE_LOAD)
    variants = lookup_join(
        match_results.where("settled"),
        near_hub.groupBy("bucket").agg(load.alias("stray_load")),
        "bucket",
        "inner",
    )
    variants = materialize(variants.drop("other_spelling"), "sought-variants")
    loads = variants.groupBy("bucket", "stray_load").agg(load.alias("settled_load"))
    queries, candidates = (
        lookup_join(side, loads, "bucket")
        for side in (near_hub, variants.drop("stray_load"))
    )
    return _link_unmatched_to_matched(queries, candidates, likeness)


def _bucket_links(
    members: DataFrame, likeness: LineSimilarityConfig
) -> Iterator[DataFrame]:
    """Yield the links within each bucket, handling skewed buckets of any size.

    In a bucket too large for one task, every line is compared with the most frequent line, the ``hub``. This resolves
    the hub's variants with one comparison each. The process repeats on the unmatched lines until they fit. If a hub
    matches too little for this to converge quickly, the unmatched lines are self-joined in tiles instead.
    """
    load = F.octet_length("spelling") + _LINE_LOAD
    while True:
        loads = members.groupBy("bucket").agg(F.sum(load).alias("load"))
        oversized = materialize(
            loads.where(F.col("load") > likeness.bucket_load).drop("load"),
            "heavy-buckets",
        )
        if oversized.isEmpty():
            yield _build_spanning_forests(members, likeness)
            return
        yield _build_spanning_forests(
            members.join(oversized, "bucket", "left_anti"), likeness
        )

        hub = F.min(F.struct(-F.col("copies"), "line", "simhash", "spelling")).alias(
            "hub"
        )
        hubs = materialize(
            members.join(oversized, "bucket", "left_semi").groupBy("bucket").agg(hub),
            "hubs",
        )
        matches_hub = _is_linked_to("hub", likeness).alias("settled")
        match_results = members.join(hubs, "bucket").select(
            *members.columns, F.col("hub.line").alias("other_line"), matches_hub
        )
        match_results = materialize(match_results, "judged")
        hub_loads = match_results.groupBy("bucket").agg(
            F.sum(F.when(F.col("settled"), load).otherwise(0)).alias("settled_load"),
            F.sum(F.when(F.col("settled"), 0).otherwise(load)).alias("stray_load"),
        )
        match_results = match_results.join(
            materialize(hub_loads, "hub-loads"), "bucket"
        ).withColumn("buckets", F.array("bucket"))
        matched = match_results.where("settled")
        unmatched = match_results.where("NOT settled")
        yield matched.select("line", "other_line")
        yield _link_unmatched_to_matched(unmatched, matched, likeness)

        made_progress = F.col("settled_load") >= _WORTHWHILE * (
            F.col("settled_load") + F.col("stray_load")
        )
        yield _build_spanning_forests(
            _build_tiles(unmatched.where(~made_progress), likeness), likeness
        )
        members = unmatched.where(made_progress).select(*members.columns)


def _build_spanning_forests(
    members: DataFrame, likeness: LineSimilarityConfig
) -> DataFrame:
    """Link each line to the first line of its connected component, within buckets that fit in one task.

    Lines that quote the same passage share many buckets, listed in ``origins``. A pair is compared in the first bucket
    it shares. A tile inherits the ``origin`` of its parent bucket.
    """

    def link_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        roots = find_component_roots(
            batch, likeness.max_distance, likeness.min_similarity
        )
        non_roots = np.flatnonzero(roots != np.arange(len(batch)))
        return pa.record_batch(
            {
                "line": batch["line"].take(non_roots),
                "other_line": batch["line"].take(roots[non_roots]),
            }
        )

    return _links_by_bucket(
        members.select("bucket", "line", "simhash", "spelling", "origin", "origins"),
        "line",
        link_batch,
    )


def _link_unmatched_to_matched(
    unmatched: DataFrame, matched: DataFrame, likeness: LineSimilarityConfig
) -> DataFrame:
    """Link each unmatched line to its hub if it is similar to a matched line in the same ``bucket``.

    The two lines' ``buckets`` arrays must also overlap. Within each tile, a line's search stops once a match is found.
    """

    def link_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        has_match = has_matching_candidate(
            batch, likeness.max_distance, likeness.min_similarity
        )
        return batch.select(["line", "other_line"]).filter(has_match)

    def assign_tiles(
        replicated: DataFrame, is_query: bool, *block_cols: str
    ) -> DataFrame:
        tile = F.xxhash64("bucket", *block_cols).alias("bucket")
        return replicated.select(
            tile,
            F.lit(is_query).alias("seeks"),
            "line",
            "other_line",
            "buckets",
            "simhash",
            "spelling",
        )

    candidates = assign_tiles(
        _replicate_across_blocks(matched, "settled_load", "stray_load", likeness),
        False,
        "other",
        "own",
    )
    queries = assign_tiles(
        _replicate_across_blocks(unmatched, "stray_load", "settled_load", likeness),
        True,
        "own",
        "other",
    )
    return _links_by_bucket(union_by_name(candidates, queries), "seeks", link_batch)


def _links_by_bucket(
    df: DataFrame, order: str, link_batch: Callable[[pa.RecordBatch], pa.RecordBatch]
) -> DataFrame:
    """Apply ``link_batch`` to batches of complete buckets, each sorted by ``order``, and return the links."""
    # Buckets are small in bytes but expensive to process, so Spark must not coalesce their partitions by size.
    partitioned = df.repartition(
        get_shuffle_partitions(df.sparkSession), "bucket"
    ).sortWithinPartitions("bucket", order)
    link_schema = StructType(
        [
            StructField(name, df.schema["line"].dataType)
            for name in ("line", "other_line")
        ]
    )
    return partitioned.mapInArrow(
        lambda batches: map(link_batch, rebatch_by_bucket(batches)), link_schema
    )


def _build_tiles(unmatched: DataFrame, likeness: LineSimilarityConfig) -> DataFrame:
    """Split each bucket's unmatched lines into blocks and create a new bucket (tile) for every pair of blocks."""
    tile = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    return _replicate_across_blocks(
        unmatched, "stray_load", "stray_load", likeness
    ).withColumn("bucket", tile)


def _replicate_across_blocks(
    lines: DataFrame,
    own_load_col: str,
    other_load_col: str,
    likeness: LineSimilarityConfig,
) -> DataFrame:
    """Hash each line to its ``own`` block, sized at half of ``bucket_load``, and replicate it per ``other`` block."""
    num_own_blocks, num_other_blocks = (
        F.ceil(2 * F.col(load_col) / likeness.bucket_load).cast("int")
        for load_col in (own_load_col, other_load_col)
    )
    return lines.select(
        "*",
        F.pmod(F.hash("line"), num_own_blocks).alias("own"),
        F.explode(positions(num_other_blocks)).alias("other"),
    )


def _is_linked_to(other_col: str, likeness: LineSimilarityConfig) -> Column:
    is_similar_udf = F.arrow_udf(
        lambda left, right: are_pairwise_similar(left, right, likeness.min_similarity),
        "boolean",
    )
    is_candidate = is_within_hamming_distance(
        "simhash", f"{other_col}.simhash", likeness.max_distance
    )
    # Spark does not short-circuit Python UDFs, so pass empty strings for rows that fail the Hamming distance check.
    return is_candidate & is_similar_udf(
        *(
            F.when(is_candidate, F.col(name)).otherwise("")
            for name in ("spelling", f"{other_col}.spelling")
        )
    )
