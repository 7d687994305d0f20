from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.prose import (
    assert_clashing_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
    with_clashing_columns,
)
from vendaval.llm import decontamination
from vendaval.session import materialize

BENCHMARK_ITEM = generate_text(40, 9000)


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_removes_only_the_documents_it_targets(spark, folder):
    clean = [
        (n, generate_text(100 + n, n), (None, "a", "b", "b")[n % 4]) for n in range(60)
    ]
    clean += [
        (60, generate_text(30_000, 60), "a"),
        (None, generate_text(50, 61), "a"),
        clean[5],
    ]
    # Deliberately corrupted synthetic documents.
    low_quality = [
        (100 + n, "$$$ ".join(generate_text(80, n).split()), "a") for n in range(10)
    ] + [(110, None, "a"), (111, "", None)]
    duplicates = [
        (200, clean[1][1], "b"),
        (201, replace_random_words(clean[50][1], 1, 1), "a"),
    ]
    contaminated = [
        (
            300,
            f"{generate_text(70, 300)} {BENCHMARK_ITEM} {generate_text(70, 301)}",
            "a",
        )
    ]
    docs_df = documents(
        spark, clean + low_quality + duplicates + contaminated
    ).withColumn("n_chars", F.length("text").cast("bigint"))
    docs_df = original_df = with_clashing_columns(docs_df)

    stages = dict(corpus_pipeline.STAGES)
    for name, remaining in (
        ("quality", duplicates + contaminated),
        ("near_duplicates", contaminated),
        ("decontamination", []),
    ):
        docs_df = materialize(stages[name](spark, docs_df, folder), name)
        assert docs_df.dtypes == original_df.dtypes
        assert Counter(row.doc_id for row in docs_df.collect()) == Counter(
            row[0] for row in clean + remaining
        )

    mixed_df = materialize(stages["mixing"](spark, docs_df, folder), "mixing")
    assert mixed_df.dtypes == original_df.dtypes
    rows = stages["sharding"](spark, mixed_df, folder).collect()
    budget = 1.5 * sum(len(row[1].split()) for row in clean)
    assert sum(len(row.text.split()) for row in rows) == pytest.approx(budget, abs=2)
    assert all(row.n_chars == len(row.text) for row in rows)
    assert len({(row.shard, row.slot) for row in rows}) == len(rows) == mixed_df.count()
    assert_clashing_columns_preserved(rows)


def test_decontamination_fits_svd_on_all_documents(spark, folder, monkeypatch):
    row_counts = []
    original_svd = decontamination.randomized_svd

    def svd_spy(df, *args):
        row_counts.append(df.count())
        return original_svd(df, *args)

    monkeypatch.setattr(decontamination, "randomized_svd", svd_spy)
    rows = [*((n, generate_text(12_000, n)) for n in range(40)), (40, BENCHMARK_ITEM)]
    decontaminated_df = corpus_pipeline.decontaminate(
        spark, documents(spark, rows), folder
    )
    assert row_counts == [len(rows) + 1] and decontaminated_df.count() == 40


def test_empty_corpus(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
