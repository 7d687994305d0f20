"""Exact similarity join for dense regions that pivots cannot split effectively, such as near-duplicates of one text.

Each set is delta-encoded as its symmetric difference from the region's centre. This preserves the symmetric difference
between any two sets, and shrinks a near-duplicate to the few shingles affected by its edits. The region is then
hash-partitioned into blocks, and each pair of blocks forms a tile. Counting links still compares all pairs, but each
pair costs only one matrix cell.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.llm.columns import positions
from vendaval.llm.words import counts_to_offsets, concat_ranges
from vendaval.operators.keyed import lookup_join
from vendaval.session import materialize, get_shuffle_partitions

LINKS_SCHEMA = (
    "doc_id bigint, digest binary, root_id bigint, root_digest binary, links bigint"
)

# Fixed overhead that each set adds to a tile's load, on top of its differences.
_SET_LOAD = 128
_SLAB_CELLS = 1 << 19
# Approximate per-pair speedup of matrix multiplication over counting pairs individually.
_MATMUL_SPEEDUP = 256


def partition_into_tiles(regions: DataFrame, capacity: int) -> DataFrame:
    """Replicate each set's ``differences`` from its ``centre`` to its tiles, keyed by (``region``, ``low``, ``high``)."""
    differences = F.concat(
        F.array_except("shingles", "centre"), F.array_except("centre", "shingles")
    )
    deltas = regions.withColumns(
        {"size": F.size("shingles").cast("bigint"), "differences": differences}
    )
    deltas = deltas.select(
        "region", "doc_id", "digest", "copies", "marks", "size", "differences"
    )
    deltas = materialize(deltas, "differences")
    n_blocks = (
        F.ceil(2 * F.sum(F.size("differences") + _SET_LOAD) / capacity)
        .cast("int")
        .alias("blocks")
    )
    with_block_counts = lookup_join(
        deltas, deltas.groupBy("region").agg(n_blocks), "region"
    )
    block = F.pmod(F.hash("digest"), "blocks").alias("block")
    other = F.explode(positions(F.col("blocks"))).alias("other")
    tile_key = {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    return (
        with_block_counts.select(*deltas.columns, block, other)
        .withColumns(tile_key)
        .drop("other")
    )


def join_tiles(tiles: DataFrame, similarity: Fraction) -> DataFrame:
    """Run the similarity join within each tile and return the rows from `build_link_rows`."""
    # Tiles are small but compute-heavy, so fix the partition count to stop Spark from coalescing them by size.
    partitioned = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), "region", "low", "high"
    )
    return partitioned.groupBy("region", "low", "high").applyInArrow(
        lambda tile: _join_tile(tile, similarity), LINKS_SCHEMA
    )


def build_link_rows(
    sets: pa.Table, root_indices: np.ndarray, link_counts: np.ndarray
) -> pa.Table:
    """Build a `LINKS_SCHEMA` row for each linked set. ``root_indices`` gives the row of each set's component root."""
    ids, digests = sets["doc_id"], sets["digest"]
    columns = [
        ids,
        digests,
        ids.take(root_indices),
        digests.take(root_indices),
        link_counts,
    ]
    return pa.table(
        columns, ["doc_id", "digest", "root_id", "root_digest", "links"]
    ).filter(link_counts > 0)


def _join_tile(tile: pa.Table, similarity: Fraction) -> pa.Table:
    tile = tile.sort_by([("doc_id", "ascending"), ("digest", "ascending")])
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == tile[side].to_numpy())
        for side in ("low", "high")
    )
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    # Connected components are tracked on the right side. A left set merges the components it links to and takes the
    # component of its anchor, which is its first match on the right.
    components = np.arange(len(tile), dtype=np.int32)
    anchors = np.arange(len(tile))
    is_self_join = np.array_equal(left, right)
    for rows, adjacency in _iter_adjacency_slabs(tile, left, right, similarity):
        if is_self_join:
            adjacency[np.arange(len(rows)), np.searchsorted(right, rows)] = True
        weights = adjacency.astype(np.float64)
        link_counts[rows] += (weights @ copies[right]).astype(np.int64)
        if is_self_join:
            link_counts[rows] -= copies[rows]
        else:
            link_counts[right] += (copies[rows] @ weights).astype(np.int64)
        anchors[rows] = np.where(
            adjacency.any(axis=1), right[adjacency.argmax(axis=1)], rows
        )
        for neighbour_mask in adjacency[
            (adjacency & (components[right] != components[anchors[rows], None])).any(
                axis=1
            )
        ]:
            to_merge = components[right[neighbour_mask]]
            components[np.isin(components, to_merge, kind="table")] = to_merge.min()
    _, root_indices, component_indices = np.unique(
        components[anchors], return_index=True, return_inverse=True
    )
    return build_link_rows(tile, root_indices[component_indices], link_counts)


def _iter_adjacency_slabs(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, similarity: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of left row indices, each with its adjacency matrix against the right rows.

    Two rows are adjacent if they meet the similarity threshold and share no mark. Sets of sizes a and b that differ in
    d shingles have a Jaccard similarity of at least s if d (1 + s) <= (a + b) (1 - s).
    """
    if not len(left) or not len(right):
        return
    diff_coef = similarity.denominator + similarity.numerator
    size_coef = similarity.denominator - similarity.numerator
    differences, marks = (
        tile[name].combine_chunks() for name in ("differences", "marks")
    )
    excess = (
        pc.list_value_length(differences).to_numpy().astype(np.int64) * diff_coef
        - tile["size"].to_numpy() * size_coef
    )
    batch_size = max(1, _SLAB_CELLS // len(right))
    counts = (
        _iter_intersection_sizes(lists.take(left), lists.take(right), batch_size)
        for lists in (differences, marks)
    )
    for start, shared_diffs, shared_marks in zip(
        range(0, len(left), batch_size), *counts
    ):
        rows = left[start : start + batch_size]
        scores = shared_diffs.astype(np.int64)
        scores *= 2 * diff_coef
        scores -= excess[right]
        yield rows, (scores >= excess[rows, None]) & (shared_marks == 0)


def _iter_intersection_sizes(
    left: pa.ListArray, right: pa.ListArray, batch_size: int
) -> Iterator[np.ndarray]:
    """Yield pairwise intersection sizes of the left and right lists, for ``batch_size`` left lists at a time.

    Frequent elements are counted by matrix multiplication, and the rest through an inverted index.
    """
    rows, columns = (pc.list_parent_indices(side).to_numpy() for side in (left, right))
    encoded = pa.concat_arrays([left.flatten(), right.flatten()]).dictionary_encode()
    left_codes, right_codes = np.split(encoded.indices.to_numpy(), [len(rows)])
    left_freq, right_freq = (
        np.bincount(side, minlength=len(encoded.dictionary))
        for side in (left_codes, right_codes)
    )
    frequent = left_freq * right_freq * _MATMUL_SPEEDUP > len(left) * len(right)
    dense_index = np.cumsum(frequent) - 1
    postings = columns[np.argsort(right_codes)]
    offsets = counts_to_offsets(right_freq)
    exact_dtype = np.float32 if len(frequent) < 1 << 24 else np.float64

    def build_incidence_matrix(
        n_rows: int, row_indices: np.ndarray, codes: np.ndarray
    ) -> np.ndarray:
        matrix = np.zeros((n_rows, np.count_nonzero(frequent)), exact_dtype)
        matrix[row_indices[frequent[codes]], dense_index[codes[frequent[codes]]]] = 1
        return matrix

    right_matrix = build_incidence_matrix(len(right), columns, right_codes)
    for start in range(0, len(left), batch_size):
        batch_slice = slice(*np.searchsorted(rows, [start, start + batch_size]))
        row_indices, codes = rows[batch_slice] - start, left_codes[batch_slice]
        intersections = build_incidence_matrix(
            min(batch_size, len(left) - start), row_indices, codes
        ).dot(right_matrix.T)
        n_matches = np.where(frequent[codes], 0, right_freq[codes])
        pair_indices = (
            np.repeat(row_indices * len(right), n_matches)
            + postings[concat_ranges(offsets[codes], n_matches)]
        )
        np.add.at(intersections.reshape(-1), pair_indices, exact_dtype(1))
        yield intersections
