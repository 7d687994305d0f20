from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.prose import (
    assert_clashing_columns_preserved,
    assert_no_python_or_cartesian_nodes,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import configured, collect_sorted_rows
from vendaval.llm import queries
from vendaval.llm.sharding import Shard, build_uniform_layout, place, shard_rows

NUM_KEYS = 20_000


def collect_shard_assignments(spark, *layouts):
    return (
        spark.range(NUM_KEYS)
        .select(*(place(F.col("id"), layout).alias("at") for layout in layouts))
        .collect()
    )


def test_keys_are_distributed_in_proportion_to_shard_weights(spark):
    layout = [
        Shard(0, 0, 0, 1),
        Shard(0, 0, 1, 3),
        Shard(0, 1, 2, 2),
        Shard(1, 2, 3, 4),
        Shard(1, 2, 4, 0),
    ]
    counts = Counter(
        assignment.shard for (assignment,) in collect_shard_assignments(spark, layout)
    )
    assert [counts[leaf.shard] / NUM_KEYS for leaf in layout] == pytest.approx(
        [0.1, 0.3, 0.2, 0.4, 0], abs=0.012
    )


def test_rows_move_only_to_subtrees_with_increased_weight(spark):
    old_layout = build_uniform_layout(24)
    new_layout = [
        leaf._replace(weight=3.0) if leaf.shard == 5 else leaf for leaf in old_layout
    ]
    moves = [
        (old, new)
        for old, new in collect_shard_assignments(spark, old_layout, new_layout)
        if old != new
    ]
    for old, new in moves:
        level = next(level for level in range(3) if old[level] != new[level])
        assert new[level] == new_layout[5][level]
    assert 0 < len(moves) < 0.2 * NUM_KEYS


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    rows = [(n, "a", "hot" if n % 3 else f"s{n}") for n in range(300)]
    rows += [(None, None), (7, "a", "hot"), (-1, generate_text(50_000, 1))]
    docs_df = with_clashing_columns(documents(spark, rows))
    sharded_df = shard_rows(
        docs_df, build_uniform_layout(4), key="source", identity=["doc_id"]
    )
    actual = sharded_df.collect()
    assert_clashing_columns_preserved(actual)
    assert (
        len(actual) == len(rows)
        and len({row.shard for row in actual if row.source == "hot"}) == 1
    )
    for shard, size in Counter(row.shard for row in actual).items():
        assert sorted(row.slot for row in actual if row.shard == shard) == list(
            range(size)
        )
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        resharded_df = shard_rows(
            docs_df.repartition(5),
            build_uniform_layout(4),
            key="source",
            identity=["doc_id"],
        )
        assert collect_sorted_rows(
            resharded_df, "doc_id", "shard", "slot"
        ) == collect_sorted_rows(sharded_df, "doc_id", "shard", "slot")


def test_adding_a_shard_moves_rows_only_to_the_new_shard(spark, sample_data):
    result = queries.document_shards(spark, str(sample_data / "sf0.01"))
    rows = result.collect()
    assert {row.shard for row in rows} == set(range(16))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {16}
    assert_no_python_or_cartesian_nodes(result)


def test_empty_table_and_invalid_layouts(spark):
    assert shard_rows(documents(spark, []), build_uniform_layout(2)).collect() == []
    for layout in ([], [Shard(0, 0, 0, 0)], [Shard(0, 0, 0), Shard(1, 1, 0)]):
        with pytest.raises(ValueError):
            place(F.lit(1), layout)
