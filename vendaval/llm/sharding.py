"""Shard assignment by weighted rendezvous hashing over a hierarchy of regions, racks and shards.

At each level, every child is scored from a hash of the row's key and the child's name, scaled by its weight, and the
highest score wins (Weil et al., "CRUSH: Controlled, Scalable, Decentralized Placement of Replicated Data", 2006). A
child's score is independent of its siblings, so a row never moves between two sibling subtrees with unchanged weights.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.llm.columns import let, temp_column_name
from vendaval.llm.prefix_sums import hash_range, with_prefix_sum

_LEVELS = ("region", "rack", "shard")


class Shard(NamedTuple):
    """A leaf of the layout tree. The weight of a rack or region is the sum of its shards' weights."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def build_uniform_layout(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build a layout of equally weighted shards, filling racks and regions sequentially.

    Adding a shard in a new region moves rows only to that shard. Adding one to an existing region increases the
    region's weight, so some rows also move to its other shards.
    """
    return [
        Shard(n // (shards_per_rack * racks_per_region), n // shards_per_rack, n)
        for n in range(num_shards)
    ]


def place(key: Column, layout: Sequence[Shard], seed: int = 0) -> Column:
    """Return the ``region``, ``rack`` and ``shard`` for a key. Each shard gets keys in proportion to its weight.

    Keys are hashed as strings, so a column's integer width does not matter. Null is treated as a regular key.
    """
    if len({leaf.shard for leaf in layout}) < len(layout):
        raise ValueError("Shard numbers must be unique")
    if any(leaf.weight < 0 for leaf in layout) or not any(
        leaf.weight > 0 for leaf in layout
    ):
        raise ValueError("No weight may be negative, and one must be positive")
    key_hash = F.xxhash64(F.lit(seed), key.cast("string"))

    def descend(children: Column, parent_path: list[Column]) -> Column:
        level = _LEVELS[len(parent_path)]

        def visit_child(child: Column) -> Column:
            path = [*parent_path, child["name"].alias(level)]
            return (
                F.struct(*path)
                if level == _LEVELS[-1]
                else descend(child["children"], path)
            )

        scores = F.transform(
            children,
            lambda child, index: F.struct(
                _rendezvous_score(key_hash, level, child), index.alias("index")
            ),
        )
        return let(F.get(children, F.array_max(scores)["index"]), visit_child)

    return descend(_build_layout_tree([leaf for leaf in layout if leaf.weight > 0]), [])


def shard_rows(
    df: DataFrame,
    layout: Sequence[Shard],
    key: str = "doc_id",
    identity: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``region``, ``rack``, ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the key and the ``identity`` columns, so each shard is in pseudorandom order. Pass
    ``identity`` columns for skewed keys: rows with the same key stay on one shard, but are numbered across many tasks.
    Rows that match on all of these columns get consecutive slots. Empty input produces empty output.
    """
    key_cols = [key, *identity]
    sort_hash = F.xxhash64(F.lit("slot"), F.lit(seed), *key_cols)
    location_col = temp_column_name("location")
    assigned = df.withColumn(location_col, place(F.col(key), layout, seed))
    numbered = with_prefix_sum(
        assigned,
        "slot",
        F.lit(1),
        group=F.col(location_col)["shard"],
        key_range=hash_range(df.sparkSession, sort_hash),
        order=[sort_hash, *map(F.col, key_cols)],
    )
    return numbered.withColumns(
        {level: F.col(location_col)[level] for level in _LEVELS}
    ).drop(location_col)


def _rendezvous_score(key_hash: Column, level: str, child: Column) -> Column:
    """Return ln(u) / weight for a uniform u. A child scores highest with probability proportional to its weight."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(key_hash, F.lit(level), child["name"]), 11) + 1
    ) / float(2**53)
    return (F.log(uniform) / child["weight"]).alias("draw")


def _build_layout_tree(leaves: Sequence[Shard], depth: int = 0) -> Column:
    leaves_by_node: dict[int, list[Shard]] = defaultdict(list)
    for leaf in sorted(leaves):
        leaves_by_node[leaf[depth]].append(leaf)

    def build_node(name: int, node_leaves: list[Shard]) -> Column:
        fields = [
            F.lit(name).alias("name"),
            F.lit(math.fsum(leaf.weight for leaf in node_leaves)).alias("weight"),
        ]
        if depth + 1 < len(_LEVELS):
            fields.append(_build_layout_tree(node_leaves, depth + 1).alias("children"))
        return F.struct(*fields)

    return F.array(
        *(build_node(name, node_leaves) for name, node_leaves in leaves_by_node.items())
    )
