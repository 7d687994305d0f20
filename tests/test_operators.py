import random
from collections import Counter
from itertools import combinations, groupby, product

import pytest
from pyspark.sql import functions as F

from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    configured,
    edit_distance,
    collect_sorted_rows,
    table,
)
from vendaval.errors import MissingColumnsError
from vendaval.operators import expectations, keyed, numbering
from vendaval.operators.components import connected_components
from vendaval.operators.similarity import find_pairs_within_one_edit
from vendaval.operators.timeline import HOT_KEY_ROWS_CONF, Timeline, find_hot_keys


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with configured(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "8"}):
        yield


def test_first_and_last_per_key_return_entire_rows(spark):
    values = [(1, 2, "b"), (1, 1, None), (None, 3, "c"), (None, 4, "d")]
    df = table(spark, "key bigint, seq bigint, value string", *values)
    assert collect_sorted_rows(keyed.first_per_key(df, "key", "seq")) == [
        (None, 3, "c"),
        (1, 1, None),
    ]
    assert collect_sorted_rows(
        keyed.last_per_key(df, "key", "seq", null_keys_apart=True), "seq"
    ) == [(2,), (3,), (4,)]


@pytest.mark.parametrize("primary_key", [True, False])
def test_upsert_overwrites_with_nulls_and_does_not_match_null_keys(spark, primary_key):
    existing_rows = [(1, "a", "Natal"), (2, "b", "Natal"), (3, None, "Natal")]
    target_df = table(spark, "id bigint, key string, city string", *existing_rows)
    batch_df = table(
        spark,
        "key string, city string, seq bigint",
        ("a", None, 7),
        ("c", "Recife", 8),
        (None, "Recife", 9),
    )
    assert collect_sorted_rows(
        keyed.upsert(target_df, batch_df, "key", primary_key=primary_key)
    ) == [
        (None, None, "Recife", 9, "inserted"),
        (None, "c", "Recife", 8, "inserted"),
        (1, "a", None, None, "updated"),
        (2, "b", "Natal", None, "untouched"),
        (3, None, "Natal", None, "untouched"),
    ]


@pytest.mark.parametrize(
    "positions",
    [
        [],
        [*range(-5, 40), *range(2**26 - 10, 2**26 + 10), *range(10**13, 10**13 + 30)],
        [-(2**63), 2**63 - 1, *range(0, 900, 3)],
        [step * 2**30 for step in range(100)],
    ],
    ids=["empty", "runs", "gaps", "far apart"],
)
def test_rows_are_numbered_without_gaps(spark, positions):
    df = table(spark, "seq bigint", *zip(positions)).repartition(5)
    expected = [
        (position, number) for number, position in enumerate(sorted(positions), 1)
    ]
    assert (
        collect_sorted_rows(numbering.number_by_position(df, "seq", "number"))
        == expected
    )
    assert collect_sorted_rows(numbering.number_rows(df, "seq", "number")) == expected


def test_find_hot_keys_returns_only_keys_above_threshold(spark):
    key = F.when(F.col("id") < 100_000, -1).when(F.col("id") >= 150_000, F.col("id"))
    with configured(spark, {HOT_KEY_ROWS_CONF: "20000"}):
        assert find_hot_keys(spark.range(300_000).select(key.alias("key")), "key") == [
            -1
        ]


@pytest.mark.parametrize("hot_keys", [[], [0], [0, 1, 2, 99]])
def test_timeline_result_is_independent_of_hot_keys(spark, hot_keys):
    rng = random.Random(5)
    rows = [
        (rng.choice([0, 0, 0, 1, 2, 3]), seq, rng.choice([None] * 30 + ["a", "b"]))
        for seq in range(400)
    ]
    timeline = (
        Timeline.of(
            table(spark, "key bigint, seq bigint, value string", *rows),
            "key",
            "seq",
            hot_keys,
        )
        .join(table(spark, "key bigint, note string", (0, "zero"), (3, "three")))
        .where(~F.col("seq").between(100, 299))
        .with_previous("previous", F.col("value"))
        .with_next("next", F.col("seq"))
        .with_running_count("filled", F.col("value").isNotNull())
    )
    expected = []
    for key, group in groupby(
        sorted(row for row in rows if not 100 <= row[1] <= 299), lambda row: row[0]
    ):
        _, positions, values = zip(*group, strict=True)
        for index, (seq, value) in enumerate(zip(positions, values, strict=True)):
            non_null_values = [v for v in values[: index + 1] if v]
            neighbours = (None, *values)[index], (*positions, None)[index + 1]
            note = {0: "zero", 3: "three"}.get(key)
            expected.append((key, seq, value, note, *neighbours, len(non_null_values)))
    assert_same_rows(timeline.rows().collect(), expected)


def test_hot_key_is_distributed_across_partitions(spark):
    df = spark.range(40_000).withColumn("key", F.lit(1))
    numbered_df = (
        Timeline.of(df, "key", "id").with_running_count("number", F.lit(True)).rows()
    )
    partition_offsets = numbered_df.select(
        F.spark_partition_id(), F.col("number") - F.col("id")
    ).collect()
    assert {offset for _, offset in partition_offsets} == {1}
    assert (
        max(Counter(partition_id for partition_id, _ in partition_offsets).values())
        < 20_000
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = random.Random(7)
    nodes = rng.sample(range(-500, 500), 700)
    chain, (hub, *spokes) = nodes[:400], nodes[400:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((hub, spoke) for spoke in spokes),
        (900, 900),
        (901, None),
    ]
    expected = [
        (node, min(group))
        for group in (chain, [hub, *spokes])
        for node in group
        if node != min(group)
    ]
    assert_same_rows(
        connected_components(
            table(spark, "a bigint, b bigint", *edges), "a", "b"
        ).collect(),
        expected,
    )


def test_pairs_within_one_edit_match_brute_force(spark):
    texts = [
        "".join(letters)
        for length in range(5)
        for letters in product("aé🌻", repeat=length)
    ]
    texts += ["a" * 500, "a" * 499 + "b", "b" + "a" * 499, *["aé"] * 300, *["aéa"] * 3]
    rows = [
        (row_id, "x" if row_id % 7 else "y", text) for row_id, text in enumerate(texts)
    ]
    expected = [
        (left_id, right_id, edit_distance(left_text, right_text))
        for (left_id, left_group, left_text), (
            right_id,
            right_group,
            right_text,
        ) in combinations(rows, 2)
        if left_group == right_group and edit_distance(left_text, right_text) <= 1
    ]
    pairs_df = find_pairs_within_one_edit(
        table(spark, "id bigint, name string, email string", *rows),
        "id",
        "name",
        "email",
    )
    assert_same_rows(pairs_df.collect(), expected)


def test_suite_skips_nulls_and_round_trips_through_json(spark):
    rules = (
        expectations.not_null("email"),
        expectations.match_regex("email", "@"),
        expectations.between("amount", 0, 10),
        expectations.of_type("amount", "date"),
    )
    suite = expectations.Suite.from_json(expectations.Suite("all", rules).to_json())
    df = table(
        spark, "email string, amount bigint", ("a@b", 10), ("", 11), (None, None)
    )
    assert collect_sorted_rows(
        suite.check(df), "rule_name", "checked_rows", "unexpected_rows"
    ) == [
        ("between", 2, 1),
        ("match_regex", 2, 1),
        ("not_null", 3, 1),
        ("of_type", 3, 3),
    ]
    assert (
        collect_sorted_rows(suite.check(df.limit(0)), "unexpected_share", "success")
        == [(None, True)] * 4
    )
    with pytest.raises(MissingColumnsError, match="amount"):
        suite.check(df.drop("amount"))
