import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F

from tests.llm.prose import (
    assert_clashing_columns_preserved,
    assert_no_python_or_cartesian_nodes,
    documents,
    replace_random_words,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, configured, read_table, table
from vendaval.llm import line_dedup, queries
from vendaval.llm.line_dedup import LineSimilarityConfig, deduplicate_lines
from vendaval.llm.simhash import find_candidate_buckets, with_ngram_sample


def spelling(line):
    return " ".join(re.findall(r"[^\W_]+", line.lower()))


def is_within_edit_distance(left, right, max_edits):
    """Check that the Levenshtein distance is at most `max_edits`, using the bit-vector algorithm of Myers (1999)."""
    char_masks = defaultdict(int)
    full_mask = (1 << len(left)) - 1
    for i, char in enumerate(left):
        char_masks[char] |= 1 << i
    v_pos, v_neg = full_mask, 0
    for column, char in enumerate(right, 1):
        diag_zero = (
            (((char_masks[char] & v_pos) + v_pos) ^ v_pos) | char_masks[char] | v_neg
        )
        h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        h_neg = (v_pos & diag_zero) << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & full_mask
        v_neg = h_pos & diag_zero & full_mask
        # Exiting early is safe: the distance never decreases along the diagonal ending in the DP matrix's last cell.
        if (row := column + len(left) - len(right)) >= 0:
            prefix_mask = (1 << row) - 1
            if (
                column
                + (v_pos & prefix_mask).bit_count()
                - (v_neg & prefix_mask).bit_count()
                > max_edits
            ):
                return False
    return len(left) - len(right) <= max_edits


def find_similar_pairs(lines):
    """Yield index pairs with edit similarity >= 0.8. Prefilter on 4-grams, as one edit changes at most four of them."""
    counters = (
        Counter(line[start : start + 4] for start in range(len(line))) for line in lines
    )
    ngrams = [
        {hash((ngram, n)) for ngram, count in counter.items() for n in range(count)}
        for counter in counters
    ]
    for (i, left), (j, right) in combinations(enumerate(lines), 2):
        max_length = max(len(left), len(right))
        max_edits = max_length // 5
        if (
            abs(len(left) - len(right)) <= max_edits
            and max_length - len(ngrams[i] & ngrams[j]) <= 4 * max_edits
        ):
            prefix_length = len(commonprefix([left, right]))
            if is_within_edit_distance(
                left[prefix_length:], right[prefix_length:], max_edits
            ):
                yield i, j


def brute_force_deduplicate(rows):
    """Return the rows with duplicate lines removed, and the number of similar pairs among distinct lines."""
    occurrences = {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        for line_number, line in enumerate((text or "").split("\n")):
            occurrences.setdefault(spelling(line), []).append((doc_id, line_number))
    occurrences.pop("", None)
    lines = list(occurrences)
    roots, num_edges = list(range(len(lines))), 0
    for i, j in find_similar_pairs(lines):
        low, high = sorted([roots[i], roots[j]])
        roots, num_edges = [
            low if root == high else root for root in roots
        ], num_edges + 1
    duplicates = {
        position
        for n, line in enumerate(lines)
        for position in occurrences[line][roots[n] == n :]
    }

    def drop_duplicate_lines(doc_id, text):
        return text and "\n".join(
            line
            for n, line in enumerate(text.split("\n"))
            if (doc_id, n) not in duplicates
        )

    return [
        (doc_id, drop_duplicate_lines(doc_id, text)) for doc_id, text in rows
    ], num_edges


@pytest.mark.parametrize(
    "likeness",
    [LineSimilarityConfig(), LineSimilarityConfig(bucket_load=20_000)],
    ids=["in rows", "by joins"],
)
def test_matches_brute_force_on_near_duplicates_and_edge_cases(spark, likeness):
    boilerplate = generate_text(120, 1)
    words = generate_text(30, 2).split()
    rows = [
        (
            n,
            f"{generate_text(20, 10 + n)}\n\n{replace_random_words(boilerplate, n % 3, n)}\n---\nAll rights reserved.",
        )
        for n in range(45)
    ]
    rows += [
        (50, "ALL  rights, reserved!\r\nOwn words.\nown words"),
        (51, " ".join(words)),
        (52, " ".join(reversed(words))),
        (53, " ".join([*reversed(words), words[0]])),
        *[(54, "Said twice.\nOwn words")] * 2,
        (55, generate_text(40_000, 3)),
        (59, f"{generate_text(40_000, 3)} The end."),
        (56, "\n".join(["Again."] * 20_000)),
        (None, "Own words."),
        (57, None),
        (58, ""),
    ]
    expected, num_edges = brute_force_deduplicate(rows)
    assert num_edges > 20
    with configured(spark, {"spark.vendaval.broadcastKeys": "0"}):
        result = deduplicate_lines(
            with_clashing_columns(documents(spark, rows)), likeness
        ).collect()
    assert_same_rows([(row.doc_id, row.text) for row in result], expected)
    assert {
        row.doc_id: row.removed_lines
        for row in result
        if row.doc_id in (50, 52, 53, 57)
    } == {
        50: [0, 1, 2],
        52: [],
        53: [0],
        57: [],
    }
    assert_clashing_columns_preserved(result)


def test_skewed_bucket_with_clusters_transitive_matches_and_dissimilar_lines(spark):
    # All lines share the same vocabulary, so only word order distinguishes them.
    rng = random.Random(2)
    vocabulary = [
        f"{letter}{letter}{letter}{letter}" for letter in "abcdefghijklmnopqrstuvwx"
    ]
    first, second, *others = (
        rng.sample(vocabulary, len(vocabulary)) for _ in range(22)
    )
    clusters = [[*prefix, word] for prefix in (first, second) for word in vocabulary]
    chain = [first + vocabulary[:length] for length in (5, 11, 18)]
    pairs = [prefix + suffix for prefix in others for suffix in ([], vocabulary[:1])]
    rows = list(enumerate(map(" ".join, [*clusters, *chain, *pairs])))
    expected, _ = brute_force_deduplicate(rows)
    assert sum(bool(text) for _, text in expected) == 22
    result = deduplicate_lines(
        documents(spark, rows), LineSimilarityConfig(bucket_load=100_000)
    )
    assert_same_rows(result.select("doc_id", "text").collect(), expected)


def test_near_duplicates_are_resolved_once_not_per_bucket(spark, monkeypatch):
    member_counts = []
    original_bucket_links = line_dedup._bucket_links

    def bucket_links_spy(members_df, config):
        member_counts.append(members_df.count())
        return original_bucket_links(members_df, config)

    monkeypatch.setattr(line_dedup, "_bucket_links", bucket_links_spy)
    boilerplate = generate_text(60, 1)
    extended = f"{boilerplate} {generate_text(11, 2)}"
    # The last line is too dissimilar to match the boilerplate directly; it matches transitively via the previous line.
    texts = [
        boilerplate,
        boilerplate,
        *(replace_random_words(boilerplate, 2, seed) for seed in range(150)),
        extended,
        f"{extended} {generate_text(11, 3)}",
    ]
    assert not list(find_similar_pairs([spelling(boilerplate), spelling(texts[-1])]))
    result = deduplicate_lines(documents(spark, list(enumerate(texts))))
    assert [row.doc_id for row in result.collect() if row.text] == [0]
    assert sum(member_counts) < len(texts)


def test_line_pair_is_compared_in_only_one_shared_bucket(spark):
    members = [
        (
            origin,
            origin,
            list(origins),
            2 * pair + side,
            pair * side,
            f"{spelling(generate_text(30, pair))} {side}",
        )
        for pair in range(20)
        for side in (0, 1)
        for origins in [range(10 * pair + side, 10 * pair + side + 6)]
        for origin in origins
    ]
    schema = "bucket bigint, origin bigint, origins array<bigint>, line bigint, simhash bigint, spelling string"
    edges_df = line_dedup._build_spanning_forests(
        spark.createDataFrame(members, schema), LineSimilarityConfig()
    ).where("line != other_line")
    assert_same_rows(
        edges_df.collect(), [(2 * pair + 1, 2 * pair) for pair in range(20)]
    )


def test_two_line_bucket_with_large_length_difference_is_pruned(spark):
    lengths_by_bucket = {1: [100, 70], 2: [100, 80], 3: [100, 70, 69]}
    rows = [
        (bucket, 1000 * bucket + length, 0, 1, length)
        for bucket, lengths in lengths_by_bucket.items()
        for length in lengths
    ]
    members_df = table(
        spark,
        "bucket bigint, line bigint, simhash bigint, copies bigint, length bigint",
        *rows,
    )
    assignments = line_dedup._assign_hubs(members_df, LineSimilarityConfig()).collect()
    assert sorted(row.line for row in assignments) == [2080, 2100, 3069, 3070, 3100]


def test_ngram_sample_is_full_size_regardless_of_repetition(spark):
    docs_df = documents(
        spark,
        [(repeats, f"{generate_text(40, 1)} " * repeats) for repeats in (2, 3, 500)],
    )
    samples = [
        row.sample
        for row in with_ngram_sample(docs_df, F.col("text"), F.lit(8)).collect()
    ]
    assert samples == [sorted(set(samples[0]))] * 3 and len(samples[0]) == 63


def test_recall_is_at_least_90_percent_per_corruption_type(spark):
    def add_typos(text, interval):
        return "".join(
            "q" if i % interval == interval // 2 else char
            for i, char in enumerate(text)
        )

    # Each case pairs a synthetic line generator with a function that corrupts the line.
    cases = [
        (
            lambda seed: generate_text(10, seed),
            lambda text: replace_random_words(text, 1, len(text)),
        ),
        (
            lambda seed: generate_text(60, seed),
            lambda text: replace_random_words(text, 7, len(text)),
        ),
        (lambda seed: generate_text(30, seed), lambda text: add_typos(text, 25)),
        (lambda seed: generate_text(3, seed), lambda text: add_typos(text, 20)),
        (
            lambda seed: re.sub(r"\W", "", generate_text(20, seed)),
            lambda text: add_typos(text, 40),
        ),
    ]
    rows = []
    for case_index, (generate, corrupt) in enumerate(cases):
        texts = [generate(1000 * case_index + seed) for seed in range(60)]
        rows += enumerate([*texts, *map(corrupt, texts)], 1000 * case_index)
    expected_ids = {
        doc_id for doc_id, text in brute_force_deduplicate(rows)[0] if not text
    }
    removed_ids = {
        row.doc_id
        for row in deduplicate_lines(documents(spark, rows)).collect()
        if not row.text
    }
    assert removed_ids <= expected_ids
    for case_index in range(len(cases)):
        case_ids = {doc_id for doc_id in expected_ids if doc_id // 1000 == case_index}
        assert len(case_ids) >= 40 and len(case_ids & removed_ids) >= 0.9 * len(
            case_ids
        )


def test_merging_identical_buckets_preserves_pairs_within_hamming_distance(spark):
    rng = random.Random(1)
    base_hashes = [rng.getrandbits(48) << 16 for _ in range(60)]
    hashes = {
        base ^ sum(1 << bit for bit in rng.sample(range(64), n))
        for base in base_hashes
        for n in range(5)
    }
    signed_rows = [(value - (value >> 63 << 64),) for value in hashes]
    buckets = {}
    signatures_df = table(spark, "simhash bigint", *signed_rows).selectExpr(
        "simhash", "array(1, 2, 3, 4, 5) AS lowest"
    )
    for row in find_candidate_buckets(signatures_df, max_distance=3).collect():
        buckets.setdefault(row.simhash % 2**64, set()).add(row.bucket)
    close_pairs = [
        (left, right)
        for left, right in combinations(hashes, 2)
        if (left ^ right).bit_count() <= 3
    ]
    assert set(buckets) == {value for pair in close_pairs for value in pair}
    assert all(len(buckets[left] & buckets[right]) == 1 for left, right in close_pairs)


def test_query_matches_brute_force_on_sample_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    result = queries.line_deduplicated_documents(spark, data_dir)
    expected, _ = brute_force_deduplicate(
        [(row["doc_id"], row["text"]) for row in read_table(data_dir, "documents")]
    )
    assert_same_rows(result.select("doc_id", "text").collect(), expected)
    assert_no_python_or_cartesian_nodes(result)


def test_empty_table(spark):
    assert deduplicate_lines(documents(spark, [])).collect() == []
