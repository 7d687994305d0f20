from collections import Counter

import pytest

from tests.llm.prose import (
    assert_clashing_columns_preserved,
    assert_no_python_or_cartesian_nodes,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import configured, read_table, collect_sorted_rows, table
from vendaval.llm import queries
from vendaval.llm.columns import word_count
from vendaval.llm.mixing import (
    apply_mix,
    cycled_weights,
    named_weights,
    plan_mix,
    compute_source_targets,
)


def make_sized_documents(spark, rows):
    return documents(spark, rows).withColumn("size", word_count("text"))


def compute_expected_targets(sizes, weights, budget_ratio, max_epochs):
    """Allocate the budget by weight, repeatedly capping sources at the epoch limit and redistributing the rest."""
    capped = {}
    while True:
        remaining, uncapped = (
            budget_ratio * sum(sizes.values()) - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        targets = {
            name: remaining * weights[name] / sum(weights[other] for other in uncapped)
            for name in uncapped
        }
        newly_capped = {
            name: max_epochs * sizes[name]
            for name in uncapped
            if targets[name] > max_epochs * sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_query_samples_each_source_to_its_exact_target(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    sizes = Counter()
    sampled_sizes = Counter()
    for row in read_table(data_dir, "documents"):
        sizes[row["source"]] += len(row["text"].encode().split())
    targets = compute_expected_targets(
        sizes, {name: (5, 2, 1)[n % 3] for n, name in enumerate(sorted(sizes))}, 1.5, 2
    )
    result = queries.source_mix(spark, data_dir)
    for row in result.collect():
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[name] - target) <= 0.5 for name, target in targets.items()
    )
    assert_no_python_or_cartesian_nodes(result)


def test_targets_are_capped_at_max_epochs(spark):
    schema = "source string, source_size bigint, weight bigint"
    sources_df = table(spark, schema, ("a", 10, 1), ("b", 0, 5), ("c", 7, None))
    assert collect_sorted_rows(
        compute_source_targets(sources_df, 9, 3), "source", "target"
    ) == [("a", 30.0), ("b", 0.0), ("c", 0.0)]


def test_mixed_word_counts_match_budget_exactly(spark):
    rows = [(n, generate_text(10 + n, n), "hot" if n % 4 else None) for n in range(40)]
    rows += [
        (50, None, "hot"),
        (51, " \n", "hot"),
        (None, " a\tb ", None),
        rows[1],
        (60, generate_text(30_000, 1), "hot"),
    ]
    docs_df = with_clashing_columns(
        make_sized_documents(spark, [*rows, (70, "left out", "unlisted")])
    )
    planned_df = plan_mix(docs_df, named_weights({"hot": 40, None: 1}), share=0.9)
    mixed_rows = apply_mix(planned_df, cut_text="text").collect()
    assert_clashing_columns_preserved(mixed_rows)
    assert all(len(row.text.split()) == row.taken > 0 for row in mixed_rows)
    total_words = sum(len((text or "").split()) for _, text, _ in rows) + 2
    for source, weight, epochs in (("hot", 40, 1), (None, 1, 3)):
        source_rows = [row for row in mixed_rows if row.source == source]
        assert sum(row.taken for row in source_rows) == round(
            0.9 * total_words * weight / 41
        )
        assert sum(row.taken < row.size for row in source_rows) <= 1 and {
            row.epoch for row in source_rows
        } == set(range(epochs))
    assert {row.source for row in mixed_rows} == {"hot", None}

    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        replanned_df = plan_mix(
            docs_df.repartition(5), named_weights({"hot": 40, None: 1}), share=0.9
        )
        assert collect_sorted_rows(
            replanned_df, "doc_id", "taken"
        ) == collect_sorted_rows(planned_df, "doc_id", "taken")


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources_df = table(spark, "source string", (None,), ("é",), ("a",), ("Z",))
    assert collect_sorted_rows(
        cycled_weights([5, 2, 1])(sources_df), "source", "weight"
    ) == [(None, 5), ("Z", 5), ("a", 2), ("é", 1)]


def test_empty_table(spark):
    assert (
        apply_mix(
            plan_mix(make_sized_documents(spark, []), cycled_weights([1]))
        ).collect()
        == []
    )
