import re
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.prose import (
    assert_clashing_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, configured, read_table, collect_sorted_rows
from vendaval.llm import jaccard_join, queries
from vendaval.llm.jaccard_join import drop_near_duplicates, jaccard_components
from vendaval.llm.voronoi import LOAD_PER_SET, VoronoiJoin
from vendaval.llm.workers import distribute_library

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_components(rows, width, threshold_pct):
    def get_shingles(text):
        tokens = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
        return {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, bool(tokens)))
        }

    shingle_sets = [get_shingles(text) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    degrees = [0] * len(rows)
    for left, right in combinations(
        (n for n, row in enumerate(rows) if shingle_sets[n] and row[0] is not None), 2
    ):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if 100 * overlap >= threshold_pct * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            degrees[left] += 1
            degrees[right] += 1
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    return [
        (
            row[0],
            len(shingle_sets[n]),
            min(rows[m][0] for m in components[n]),
            degrees[n],
        )
        for n, row in enumerate(rows)
    ]


def build_edge_case_corpus():
    base_text = generate_text(200, 1)
    tokens = words(400, 2)
    footer = generate_text(60, 3)
    texts = [
        *(replace_random_words(base_text, 1 + seed % 5, seed) for seed in range(40)),
        *[base_text] * 30,
        *(" ".join(tokens[start : start + 100]) for start in range(0, 300, 5)),
        *(f"{generate_text(1 + seed % 12, seed + 100)} {footer}" for seed in range(30)),
        *(generate_text(80, seed + 200) for seed in range(20)),
        *[
            None,
            None,
            "",
            " \t\n",
            "one",
            "ONE",
            "one two",
            "É",
            "é",
            "a b",
            "a b",
            "x " * 9,
            "x " * 5,
        ],
        generate_text(60_000, 4),
        replace_random_words(generate_text(60_000, 4), 300, 5),
    ]
    return [
        *enumerate(texts, -5),
        (None, base_text),
        (7, texts[12]),
        (8, generate_text(80, 201)),
    ]


@pytest.mark.parametrize(
    "width, percent, tuning, settings",
    [
        (4, 85, {}, {}),
        (
            5,
            80,
            {"capacity": 40 * LOAD_PER_SET, "leaf_sets": 2},
            {"spark.vendaval.broadcastKeys": "0"},
        ),
    ],
    ids=["within tasks", "across tasks"],
)
def test_matches_brute_force(spark, width, percent, tuning, settings):
    rows = build_edge_case_corpus()
    with configured(spark, settings):
        result = jaccard_components(
            documents(spark, rows), width, percent / 100, **tuning
        ).collect()
    assert_same_rows(result, brute_force_components(rows, width, percent))


def test_query_matches_brute_force_on_sample_data(spark, sample_data):
    sf_dir = str(sample_data / "sf0.001")
    rows = [(row["doc_id"], row["text"]) for row in read_table(sf_dir, "documents")]
    assert_same_rows(
        queries.near_duplicate_components(spark, sf_dir).collect(),
        brute_force_components(rows, 4, 85),
    )


def test_pivot_partitioning_separates_clusters_and_counts_each_pair_once(spark):
    starts = [1000 * cluster + shift for cluster in range(6) for shift in range(12)]
    shingle_sets = [list(range(start, start + 50)) for start in starts]
    regions_df = spark.createDataFrame(
        list(enumerate(shingle_sets)), "doc_id bigint, shingles array<bigint>"
    ).withColumns(
        {
            "region": F.lit(0).cast("bigint"),
            "load": F.lit(len(shingle_sets) * (50 + LOAD_PER_SET)),
            "digest": F.col("doc_id").cast("string").cast("binary"),
            "copies": F.lit(1).cast("bigint"),
            "marks": F.array().cast("array<bigint>"),
        }
    )
    distribute_library(spark)
    degrees_df = (
        VoronoiJoin(Fraction(4, 5), capacity=30 * LOAD_PER_SET)
        .links(regions_df)
        .groupBy("doc_id")
        .sum("links")
    )
    expected = [
        (n, sum(0 < abs(n % 12 - shift) <= 5 for shift in range(12)))
        for n in range(len(shingle_sets))
    ]
    assert collect_sorted_rows(degrees_df) == expected


def test_large_near_duplicate_cluster_matches_brute_force_across_tiles(spark):
    base_text = generate_text(300, 1)
    texts = [replace_random_words(base_text, 1 + seed % 7, seed) for seed in range(400)]
    texts += [
        *texts[:40],
        *(replace_random_words(texts[6], 1, seed) for seed in range(30)),
    ]
    rows = list(enumerate(texts))
    result_df = jaccard_components(
        documents(spark, rows), 4, 0.85, capacity=16 * LOAD_PER_SET
    )
    assert_same_rows(result_df.collect(), brute_force_components(rows, 4, 85))


def test_cluster_replication_is_bounded_when_many_texts_quote_it(spark, monkeypatch):
    max_replication = []
    original_first_regions = jaccard_join._first_regions

    def spy_first_regions(texts, members, width):
        max_replication.append(
            members.groupBy("doc_id").count().agg(F.max("count")).first()[0]
        )
        return original_first_regions(texts, members, width)

    monkeypatch.setattr(jaccard_join, "_first_regions", spy_first_regions)
    base_words = words(300, 1)
    quotes = [
        " ".join([*base_words[start : start + 28], *words(30, start + 2)])
        for start in range(0, 300, 25)
    ]
    rows = list(
        enumerate(
            [
                *quotes,
                *(
                    replace_random_words(" ".join(base_words), 2, seed)
                    for seed in range(100)
                ),
            ]
        )
    )
    assert_same_rows(
        jaccard_components(documents(spark, rows), 4, 0.85).collect(),
        brute_force_components(rows, 4, 85),
    )
    assert max_replication[0] <= 3


def test_near_duplicates_are_delta_encoded_in_tiles(spark):
    num_sets, set_size = 6000, 200
    regions_df = spark.range(num_sets).selectExpr(
        "0L AS region",
        f"{num_sets * (set_size + LOAD_PER_SET)}L AS load",
        "id AS doc_id",
        "binary(string(id)) AS digest",
        "1L AS copies",
        f"transform(sequence(1L, {set_size}L), n -> if(n = id % {set_size} + 1, -id, n)) AS shingles",
        "CAST(array() AS array<bigint>) AS marks",
    )
    _, (tiles_df,) = VoronoiJoin(Fraction(85, 100))._task_sized(regions_df)
    num_rows, num_shingles = tiles_df.agg(
        F.count("*"), F.sum(F.size("differences"))
    ).first()
    assert num_rows == num_sets and num_shingles < num_sets * set_size / 20


def test_recursive_partitioning_within_task_colocates_all_similar_pairs():
    shingle_sets = np.fromiter(
        (np.arange(start, start + 100) for start in range(0, 1500, 3)), object
    )
    leaves = list(
        VoronoiJoin(Fraction(85, 100), leaf_sets=4)._leaves(
            shingle_sets, np.arange(len(shingle_sets))
        )
    )
    candidate_pairs = {
        pair for leaf in leaves for pair in combinations(leaf.tolist(), 2)
    }
    assert {
        (n, n + step) for step in (1, 2) for n in range(len(shingle_sets) - step)
    } <= candidate_pairs
    assert len(candidate_pairs) < len(shingle_sets) ** 2 / 20


def test_keeps_one_document_per_cluster_with_inclusive_threshold(spark):
    tokens = [f"w{n}" for n in range(24)]
    rows = [
        (3, " ".join(tokens)),
        (2, " ".join(tokens[:20])),
        (9, " ".join(tokens[5:])),
        (4, None),
        (5, None),
        (None, "a"),
    ]
    deduplicated_rows = drop_near_duplicates(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    assert sorted(map(str, (row.doc_id for row in deduplicated_rows))) == [
        "2",
        "4",
        "5",
        "9",
        "None",
    ]
    assert_clashing_columns_preserved(deduplicated_rows)


def test_empty_table(spark):
    assert jaccard_components(documents(spark, [])).collect() == []
