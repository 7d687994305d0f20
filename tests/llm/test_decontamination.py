import random
import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.prose import (
    assert_clashing_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
    with_clashing_columns,
)
from tests.support import read_table, collect_sorted_rows, table
from vendaval.llm import decontamination, latent_space, queries
from vendaval.llm.decontamination import (
    LeakSearchConfig,
    lcs_length,
    build_contamination_report,
    drop_contaminated,
    find_leaks,
)
from vendaval.llm.latent_space import (
    TERMS,
    LatentSpace,
    Passages,
    Terms,
    count_terms,
    randomized_svd,
)
from vendaval.llm.workers import distribute_library
from vendaval.session import materialize

BENCHMARK_SCHEMA = "item_id bigint, text string, answer string"


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), max_size=80), st.lists(st.integers(0, 4), max_size=80)
)
def test_lcs_length_matches_dynamic_programming_reference(left_seq, right_seq):
    row = [0] * (len(right_seq) + 1)
    for left in left_seq:
        prev_row, row = row, [0]
        for column, right in enumerate(right_seq):
            row.append(
                prev_row[column] + 1
                if left == right
                else max(prev_row[column + 1], row[-1])
            )
    assert lcs_length(left_seq, right_seq) == row[-1]


def test_randomized_svd_approximates_exact_svd(spark):
    texts = [
        replace_random_words(generate_text(60, seed % 4), 6, seed) for seed in range(60)
    ]
    docs = documents(spark, list(enumerate(texts))).select(
        "text", F.lit(1.0).alias("weight")
    )
    distribute_library(spark)
    counts = count_terms(docs)
    space = randomized_svd(docs, counts.idf, np.flatnonzero(counts.holders), rank=12)

    passages = Passages(Terms.of(pa.array(texts)))
    rows, terms, term_freqs = passages.frequencies
    matrix = np.zeros((len(passages), len(space.vocabulary) + 1))
    matrix[rows, space.row_of_term[terms]] = term_freqs * counts.idf[terms]
    matrix = matrix[:, :-1] / np.linalg.norm(matrix, axis=1, keepdims=True)
    projected = np.vstack([block for _, block in space.project(passages)])
    assert counts.passages == len(passages) and projected == pytest.approx(
        matrix @ space.basis, abs=1e-5
    )
    assert np.linalg.norm(projected, axis=0) == pytest.approx(
        np.linalg.svd(matrix).S[:12], rel=0.01
    )


def test_fits_latent_space_on_large_corpus_without_sampling(spark, monkeypatch):
    fit_row_counts = []

    def spy_randomized_svd(texts_df, *args):
        fit_row_counts.append(texts_df.count())
        return randomized_svd(texts_df, *args)

    monkeypatch.setattr(decontamination, "randomized_svd", spy_randomized_svd)
    rows = [(n, generate_text(12, n % 25_000)) for n in range(30_000)]
    leaks = find_leaks(
        documents(spark, rows),
        table(spark, BENCHMARK_SCHEMA, (1, generate_text(12, 7), None)),
    )
    assert fit_row_counts == [len(rows) + 1]
    assert collect_sorted_rows(leaks, "doc_id", "item_id") == [(7, 1), (25_007, 1)]


@pytest.mark.parametrize(
    "stripe_cells, pass_cells", [(50, 9000), (4000, 20_000), (1 << 19, 1 << 24)]
)
def test_partial_products_sum_to_weighted_gram_matrix(
    monkeypatch, stripe_cells, pass_cells
):
    monkeypatch.setattr(latent_space, "_STRIPE_CELLS", stripe_cells)
    monkeypatch.setattr(latent_space, "_PASS_CELLS", pass_cells)
    texts = [None, "", "the", *(generate_text(5 * seed, seed) for seed in range(17))]
    batch = pa.record_batch({"text": texts, "weight": [1.0, 0.25] * 10})
    passages = Passages(Terms.of(batch["text"]))
    idf = np.append(1 + np.arange(TERMS) % 7, 0).astype(np.float32)
    rows, terms, term_freqs = passages.frequencies
    space = LatentSpace(idf, np.unique(terms[terms % 4 > 0]), np.empty(0))
    vocab_size = len(space.vocabulary)
    matrix = np.zeros((len(passages), vocab_size + 1))
    matrix[rows, space.row_of_term[terms]] = (
        term_freqs * idf[terms] / passages.norms(idf)[rows]
    )
    expected = (matrix.T * batch["weight"].to_numpy()[passages.owners] @ matrix)[
        :-1, :-1
    ]

    partial_grams = [
        row
        for stripes in latent_space._plan_gram_passes(vocab_size)
        for partition in (batch[:2], batch[2:11], batch[11:])
        for row in latent_space._partial_gram(
            SimpleNamespace(value=space), stripes, [partition]
        )
    ]
    gram = latent_space._sum_stripes(
        sorted(partial_grams, key=lambda row: row["stripe"][0].as_py())
    )
    blocks = latent_space._partial_product(
        SimpleNamespace(value=np.eye(vocab_size, dtype=np.float32)), gram
    )
    actual = np.frombuffer(
        b"".join(block["cells"][0].as_py() for block in blocks), np.float32
    )
    assert np.allclose(actual.reshape(vocab_size, vocab_size), expected, atol=1e-5)


def test_most_frequent_terms_come_first_in_gram_matrix(spark, monkeypatch):
    spaces, original_gram = [], latent_space._gram
    monkeypatch.setattr(
        latent_space,
        "_gram",
        lambda texts, space: spaces.append(space) or original_gram(texts, space),
    )
    # Synthetic texts in which every other word is one of five common terms.
    texts = [
        " ".join(f"common{pos % 5} rare{n}x{pos}" for pos in range(12))
        for n in range(20)
    ]
    docs = documents(spark, list(enumerate(texts))).select(
        "text", F.lit(1.0).alias("weight")
    )
    distribute_library(spark)
    counts = count_terms(docs)
    randomized_svd(docs, counts.idf, np.flatnonzero(counts.holders), rank=2)
    assert counts.holders[spaces[0].vocabulary[:5]].tolist() == [len(texts)] * 5


def test_occurrence_matrix_handles_items_longer_than_64_terms():
    rng = np.random.default_rng(1)
    item_terms = rng.integers(1, 90, 150)
    windows = rng.integers(0, 120, (40, 160))
    bitmasks = np.zeros(120, np.uint64)
    occurrences = decontamination._build_occurrence_matrix(
        item_terms, windows, bitmasks
    )
    assert (
        occurrences.T.tolist()
        == [np.isin(item_terms, window).tolist() for window in windows]
        and not bitmasks.any()
    )
    for run_length in (1, 13, 151):
        expected = [b"\1" * run_length in column.tobytes() for column in occurrences.T]
        assert (
            decontamination._has_consecutive_flags(occurrences, run_length).tolist()
            == expected
        )


@pytest.mark.parametrize(
    "search",
    [LeakSearchConfig(), LeakSearchConfig(rank=48, block_bytes=20_000)],
    ids=["one block", "two blocks"],
)
def test_finds_copies_and_paraphrases_without_false_positives(spark, search):
    items = [generate_text(15 + 5 * (n % 20), n) for n in range(80)]

    def make_variant(n):
        return (
            items[n],
            items[n].upper().replace(".", " ;\n"),
            replace_random_words(items[n], len(items[n].split()) // 4, n),
        )[n % 3]

    rows = [
        (
            n,
            f"{generate_text(n, 500 + n)} {make_variant(n)} {generate_text(n % 7 * 30, 900 + n)}",
        )
        for n in range(len(items))
    ]
    rows += [(1000 + n, generate_text(300, 2000 + n)) for n in range(200)]
    benchmark_df = table(
        spark, BENCHMARK_SCHEMA, *((n, text, None) for n, text in enumerate(items))
    )
    detected = set(
        collect_sorted_rows(
            find_leaks(documents(spark, rows), benchmark_df, search),
            "doc_id",
            "item_id",
        )
    )
    assert (
        {(n, n) for n in range(len(items)) if n % 3 < 2}
        <= detected
        <= {(n, n) for n in range(len(items))}
    )
    assert np.mean([(n, n) in detected for n in range(2, len(items), 3)]) >= 0.9


@pytest.mark.parametrize("batch", [1, 500, 1 << 18])
def test_candidate_filter_keeps_all_verified_leaks(monkeypatch, batch):
    monkeypatch.setattr(decontamination, "_BATCH", batch)
    questions = [generate_text(length, length) for length in (3, 12, 13, 40, 90)]
    texts = [
        f"{generate_text(prefix_len, 100 + prefix_len)} {replace_random_words(question, len(question.split()) * tenths // 10, tenths)} {suffix}"
        for question in questions
        for tenths in range(0, 8)
        for prefix_len, suffix in ((0, ""), (30, "Seven ducats."))
    ]
    items = Terms.of(pa.array(questions))
    terms = Terms.of(pa.array([None, *texts, ""]))
    answers = Terms.of(pa.array([None, "seven ducats", None, "seven ducats", ""]))
    probes = Passages(items)
    space = LatentSpace(
        np.ones(TERMS + 1, np.float32), items.values[:1], np.ones((1, 1), np.float32)
    )
    index = decontamination._BenchmarkIndex(
        space,
        [],
        items,
        answers,
        np.ones((1, len(probes))),
        probes.owners,
        probes.starts,
    )
    config = LeakSearchConfig(min_cosine=0)

    def get_verified_leaks(candidates):
        verify = decontamination._verify_leak
        return {
            (row, n, pos)
            for row, n, pos, _ in candidates
            if verify(config, terms.of_text(row), pos, index, n)
        }

    all_candidates = np.concatenate(
        list(decontamination._iter_candidates(index, Passages(terms), 0))
    ).tolist()
    filtered_candidates = list(decontamination._filter_candidates(config, index, terms))
    assert (
        len(all_candidates)
        == len(Passages(terms)) * len(probes)
        > 2 * len(filtered_candidates)
    )
    assert (
        get_verified_leaks(filtered_candidates)
        == get_verified_leaks(all_candidates)
        != set()
    )


def test_handles_answers_excerpts_and_edge_case_rows(spark):
    question = generate_text(40, 1)
    long_item = generate_text(300, 2)
    partial_match = " ".join(
        word if pos % 10 < 5 else "else" + str(pos)
        for pos, word in enumerate(question.split())
    )
    rows = [
        (1, f"{partial_match} So it is forty-two ducats."),
        (2, f"{partial_match} So it is unknown."),
        (3, "It is forty-two ducats."),
        (
            4,
            f"{generate_text(60_000, 3)} {' '.join(long_item.split()[100:125])} {generate_text(50, 4)}",
        ),
        *[(5, question)] * 2,
        (None, question),
        (6, None),
        (7, " ... "),
    ]
    items = [
        (1, question, "Forty two ducats"),
        *[(2, long_item, None)] * 2,
        (3, None, None),
        (None, "?!", None),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    leaks = materialize(
        find_leaks(docs, table(spark, BENCHMARK_SCHEMA, *items), answer="answer"),
        "leaks",
    )
    report_df = build_contamination_report(docs, leaks)
    assert report_df.count() == len(rows)
    assert collect_sorted_rows(
        report_df.where("contaminated"), "doc_id", "n_items", "item_id", "answer_found"
    ) == [
        (None, 1, 1, False),
        (1, 1, 1, True),
        (4, 1, 2, False),
        *[(5, 1, 1, False)] * 2,
    ]
    clean_rows = drop_contaminated(docs, leaks).collect()
    assert sorted(row.doc_id for row in clean_rows) == [2, 3, 6, 7]
    assert_clashing_columns_preserved(clean_rows)


def test_finds_heavy_paraphrases_containing_the_answer(spark, sample_data):
    sf_dir = str(sample_data / "sf0.01")
    rng = random.Random(1)
    items = [
        (row["item_id"], row["text"], None) for row in read_table(sf_dir, "benchmark")
    ]
    # Synthetic paraphrases: keep just enough words to count as a leak, including the last four; replace the rest with unseen words.
    paraphrases = {}
    for n in range(1, 201):
        item_id, text, _ = items[n % len(items)]
        tokens = re.findall(r"\w+", text)
        replaced = rng.sample(
            range(len(tokens) - 4),
            min(3 * len(tokens) // 5, len(tokens) - LeakSearchConfig().min_words),
        )
        paraphrases[-n, item_id] = " ".join(
            f"new{n}x{pos}" if pos in replaced else word
            for pos, word in enumerate(tokens)
        )
    rows = [(row["doc_id"], row["text"]) for row in read_table(sf_dir, "documents")]
    rows += [(doc_id, text) for (doc_id, _), text in paraphrases.items()]
    leaks = find_leaks(documents(spark, rows), table(spark, BENCHMARK_SCHEMA, *items))
    detected = paraphrases.keys() & set(collect_sorted_rows(leaks, "doc_id", "item_id"))
    assert len(detected) >= 0.95 * len(paraphrases)


def test_query_matches_substring_search_on_sample_data(spark, sample_data):
    sf_dir = str(sample_data / "sf0.01")

    def normalize_text(row):
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = [normalize_text(row) for row in read_table(sf_dir, "benchmark")]
    texts = {
        row["doc_id"]: normalize_text(row) for row in read_table(sf_dir, "documents")
    }
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged = (
        queries.benchmark_contamination(spark, sf_dir).where("contaminated").collect()
    )
    assert (
        expected_ids
        and expected_ids <= {row.doc_id for row in flagged}
        and len(flagged) <= 1.1 * len(expected_ids)
    )


def test_empty_tables(spark):
    assert (
        find_leaks(
            documents(spark, []),
            table(spark, BENCHMARK_SCHEMA, (1, generate_text(20, 1), None)),
        ).collect()
        == []
    )
    assert (
        find_leaks(
            documents(spark, [(1, "a b")]), table(spark, BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
