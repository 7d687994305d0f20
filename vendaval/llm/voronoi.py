"""Exact set similarity self-join, using recursive Voronoi partitioning under the Jaccard distance.

Each region samples some of its sets as pivots, and every set is assigned to the cell of its nearest pivot, its ``home``
cell. By the triangle inequality, if two sets are within the join radius, each is at most twice that radius farther from
the other's pivot than from its own. Each set is therefore also replicated to every lower-numbered cell within that
window, and the cells are joined independently and recursively (Jacox and Samet, "Metric Space Similarity Joins", 2008).
The recursion runs in Spark until a region fits in one task, then continues inside that task. Dense regions that pivots
cannot split effectively fall back to `tiles`.

``marks`` deduplicates pairs: two rows that share a mark are skipped because they are also compared in another region.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.llm.columns import let
from vendaval.llm.tiles import (
    LINKS_SCHEMA,
    partition_into_tiles,
    join_tiles,
    build_link_rows,
)
from vendaval.llm.words import find_run_offsets
from vendaval.operators.frames import union_by_name
from vendaval.operators.keyed import lookup_join
from vendaval.session import materialize

# Fixed overhead that each set adds to a region's load on top of its shingles, for its row in the pairwise matrix.
LOAD_PER_SET = 2048

_ROW_COLUMNS = ("doc_id", "digest", "copies", "shingles")
# Tolerance so that floating-point rounding never narrows the replication window.
_EPSILON = 1e-9
# Split a region only if its cells leave at most this fraction of its pairs to compare.
_MAX_SPLIT_RATIO = 0.9
_MAX_DENSE_CELLS = 1 << 22


@dataclass(frozen=True)
class VoronoiJoin:
    """Exact Jaccard self-join with threshold ``similarity``. The other settings only affect performance.

    ``capacity`` limits the load per task, by default to 1,024 sets or two million shingles. Regions of up to
    ``leaf_sets`` sets are compared by brute force.
    """

    similarity: Fraction
    pivots: int = 8
    capacity: int = 1 << 21
    leaf_sets: int = 16

    @property
    def window(self) -> float:
        """The maximum distance beyond a set's nearest pivot at which it is replicated to another pivot's cell."""
        return 2 * float(1 - self.similarity) + _EPSILON

    def links(self, regions: DataFrame) -> DataFrame:
        """Self-join the sets within each ``region``. Every input row must include its region's total ``load``.

        Returns one row per linked set and final region, with the number of documents it ``links`` to in that region and
        the root (``root_id``, ``root_digest``) of its connected component there. Individual pairs are never emitted.
        """
        small_regions, tiles = self._task_sized(regions)
        final_regions = union_by_name(
            *(df.select("region", *_ROW_COLUMNS, "marks") for df in small_regions)
        )
        links = final_regions.groupBy("region").applyInArrow(
            lambda region: self._join_in_task(region), LINKS_SCHEMA
        )
        return (
            union_by_name(links, join_tiles(union_by_name(*tiles), self.similarity))
            if tiles
            else links
        )

    def _task_sized(
        self, regions: DataFrame
    ) -> tuple[list[DataFrame], list[DataFrame]]:
        """Split regions recursively. Return, per depth, those that fit in a task and the tiles of the unsplittable ones."""
        small_regions, tiles = [], []
        for depth in count():
            regions = materialize(regions, "regions")
            small_regions.append(regions.where(F.col("load") <= self.capacity))
            oversized = regions.where(F.col("load") > self.capacity)
            if oversized.isEmpty():
                return small_regions, tiles
            pivots = materialize(self._pivots(oversized), "pivots")
            assigned = materialize(
                self._assign(oversized, pivots.drop("centre")), "cells"
            )
            loads = assigned.select(
                "region", "load", "shingles", F.explode("cells").alias("cell")
            )
            loads = loads.groupBy("region", "load", "cell").agg(
                F.sum(F.size("shingles") + LOAD_PER_SET).alias("cell_load")
            )
            split_stats = loads.groupBy("region").agg(
                F.map_from_entries(F.collect_list(F.struct("cell", "cell_load"))).alias(
                    "cell_loads"
                ),
                (
                    F.sum(F.pow(F.col("cell_load") / F.col("load"), 2))
                    <= _MAX_SPLIT_RATIO
                ).alias("thinned"),
            )
            assigned = assigned.join(materialize(split_stats, "cell-loads"), "region")
            dense_regions = lookup_join(
                assigned.where(~F.col("thinned")), pivots.drop("pivots"), "region"
            )
            tiles.append(partition_into_tiles(dense_regions, self.capacity))
            regions = assigned.where("thinned").withColumn("cell", F.explode("cells"))
            regions = regions.select(
                F.xxhash64("region", "cell").alias("region"),
                F.col("cell_loads")[F.col("cell")].alias("load"),
                *_ROW_COLUMNS,
                _append_mark_if(
                    F.col("cell") != F.col("home"), F.lit("guest"), F.lit(depth)
                ),
            )

    def _pivots(self, regions: DataFrame) -> DataFrame:
        """Sample each region's ``pivots`` and compute its ``centre``, the shingles found in more than half of them."""
        sample_hash = F.xxhash64("region", "digest")
        buckets = regions.groupBy(
            "region", F.pmod(sample_hash, F.lit(self.pivots)).alias("lot")
        )
        pivots = buckets.agg(F.min_by("shingles", sample_hash).alias("pivot")).groupBy(
            "region"
        )
        pivots = pivots.agg(
            F.sort_array(F.collect_list(F.struct("lot", "pivot")))["pivot"].alias(
                "pivots"
            )
        )
        half = F.shiftright(F.size("pivots"), 1)

        def select_majority(sorted_shingles: Column) -> Column:
            return F.array_distinct(
                F.filter(
                    sorted_shingles,
                    lambda shingle, i: shingle == F.get(sorted_shingles, i + half),
                )
            )

        return pivots.withColumn(
            "centre", let(F.sort_array(F.flatten("pivots")), select_majority)
        )

    def _assign(self, regions: DataFrame, pivots: DataFrame) -> DataFrame:
        """Add each set's nearest cell as ``home``, and all its target cells, including replicas, as ``cells``."""

        def jaccard_distance(pivot: Column, intersection: Column) -> Column:
            return 1 - intersection / (
                F.size("shingles") + F.size(pivot) - intersection
            )

        intersections = F.transform(
            "pivots", lambda pivot: F.size(F.array_intersect("shingles", pivot))
        )
        df = lookup_join(regions, pivots, "region").withColumn(
            "distances", F.zip_with("pivots", intersections, jaccard_distance)
        )
        min_distance = F.array_min("distances")
        home_cell = (F.array_position("distances", min_distance) - 1).cast("int")
        cells = F.filter(
            F.sequence(F.lit(0), home_cell),
            lambda cell: F.get("distances", cell) <= min_distance + self.window,
        )
        return df.withColumns({"home": home_cell, "cells": cells}).drop(
            "pivots", "distances"
        )

    def _join_in_task(self, region: pa.Table) -> pa.Table:
        region = region.sort_by([("doc_id", "ascending"), ("digest", "ascending")])
        sets = region["shingles"].to_numpy()
        all_indices = np.arange(len(region))
        adjacency = np.zeros((len(sets), len(sets)), bool)
        for leaf in self._leaves(sets, all_indices):
            intersections, unions = _compute_intersections_and_unions(
                sets[leaf], np.arange(len(leaf))
            )
            adjacency[np.ix_(leaf, leaf)] = (
                intersections * self.similarity.denominator
                >= unions * self.similarity.numerator
            )
        np.fill_diagonal(adjacency, False)
        if adjacency.any():
            adjacency &= (
                _compute_intersections_and_unions(
                    region["marks"].to_numpy(), all_indices
                )[0]
                == 0
            )
        return build_link_rows(
            region,
            _find_component_roots(adjacency),
            adjacency @ region["copies"].to_numpy(),
        )

    def _leaves(self, sets: np.ndarray, indices: np.ndarray) -> Iterator[np.ndarray]:
        """Recursively split ``indices`` into leaf groups, such that every similar pair shares at least one group."""
        if len(indices) > self.leaf_sets:
            pivots = np.random.default_rng(len(indices)).permutation(len(indices))[
                : self.pivots
            ]
            intersections, unions = _compute_intersections_and_unions(
                sets[indices], pivots
            )
            distances = 1 - intersections / unions
            in_window = distances <= distances.min(axis=1, keepdims=True) + self.window
            cells = in_window & (
                np.arange(len(pivots)) <= distances.argmin(axis=1, keepdims=True)
            )
            if np.square(cells.mean(axis=0)).sum() <= _MAX_SPLIT_RATIO:
                for cell in cells.T:
                    yield from self._leaves(sets, indices[cell])
                return
        if len(indices) > 1:
            yield indices


def _append_mark_if(condition: Column, *mark_parts: Column) -> Column:
    return (
        F.when(condition, F.array_append("marks", F.xxhash64(*mark_parts)))
        .otherwise(F.col("marks"))
        .alias("marks")
    )


def _compute_intersections_and_unions(
    sets: Sequence[np.ndarray], target_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the intersection and union sizes of every set with each target set.

    Uses blockwise multiplication of the incidence matrix, restricted to elements that occur in more than one set.
    """
    sizes = np.fromiter(map(len, sets), np.int64)
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    frequencies = np.diff(find_run_offsets(elements[order]))
    rows = np.repeat(np.arange(len(sets)), sizes)[order][
        np.repeat(frequencies > 1, frequencies)
    ]
    frequencies = frequencies[frequencies > 1]
    columns = np.repeat(np.arange(len(frequencies)), frequencies)

    intersections = np.zeros((len(sets), len(target_indices)), np.int64)
    block_width = max(1, _MAX_DENSE_CELLS // len(sets))
    for start in range(0, len(frequencies), block_width):
        block_slice = slice(*np.searchsorted(columns, [start, start + block_width]))
        dense = np.zeros(
            (len(sets), min(block_width, len(frequencies) - start)), np.float32
        )
        dense[rows[block_slice], columns[block_slice] - start] = 1
        intersections += (dense @ dense[target_indices].T).astype(np.int64)
    intersections[target_indices, np.arange(len(target_indices))] = sizes[
        target_indices
    ]
    return intersections, sizes[:, None] + sizes[target_indices] - intersections


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest row index in each row's connected component, using breadth-first search."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        root = unvisited.argmax()
        frontier = np.array([root])
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
