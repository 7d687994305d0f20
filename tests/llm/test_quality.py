import numpy as np
import pytest

from tests.llm.prose import (
    assert_clashing_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import read_table
from vendaval.llm import queries
from vendaval.llm.quality import fit_quality_model
from vendaval.llm.weak_labels import ABSTAIN, BAD, GOOD, LabelModel


def junk(seed):
    """Generate synthetic low-quality text."""
    words = generate_text(90, seed).split()
    variants = (
        " | ".join(words),
        "!! ".join(words).upper(),
        "### ".join(words),
        " ".join(words[:3] * 30),
    )
    return variants[seed % len(variants)]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracy_on_good = np.array([0.95, 0.9, 0.8, 0.99, 0.6])
    accuracy_on_bad = np.array([0.9, 0.7, 0.85, 0.5, 0.6])
    is_good = rng.random((50_000, 1)) < 0.75
    is_correct = rng.random((len(is_good), 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(
        rng.random(is_correct.shape) < 0.2,
        ABSTAIN,
        np.where(is_correct == is_good, GOOD, BAD),
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)


def test_query_agrees_with_held_out_labels(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    predictions = {
        row.doc_id: row.keep
        for row in queries.quality_scores(spark, data_dir).collect()
    }
    labels = read_table(data_dir, "labels")
    assert (
        np.mean([predictions[row["doc_id"]] for row in labels if row["quality"]])
        >= 0.98
    )
    assert (
        np.mean(
            [not predictions[row["doc_id"]] for row in labels if not row["quality"]]
        )
        >= 0.9
    )


def test_scores_held_out_texts_and_edge_cases(spark):
    train_rows = [
        (n, junk(n // 5) if n % 5 == 0 else generate_text(3 + n, n)) for n in range(300)
    ]
    train_df = with_clashing_columns(
        documents(spark, [*train_rows, (None, None), (1, ""), train_rows[1]])
    )
    model = fit_quality_model(train_df, sample_size=200)
    assert np.array_equal(
        model.weights,
        fit_quality_model(train_df.repartition(5), sample_size=200).weights,
    )

    good = [
        generate_text(50_000, 1),
        generate_text(80, 1000),
        generate_text(80, 1000),
        generate_text(6, 1001),
    ]
    bad = [*map(junk, range(1000, 1004)), None, "", " \n"]
    held_out_df = with_clashing_columns(documents(spark, list(enumerate(good + bad))))
    scored = sorted(model.score(held_out_df).collect(), key=lambda row: row.doc_id)
    assert [row.keep for row in scored] == [True] * len(good) + [False] * len(bad)
    assert scored[1].quality_score == scored[2].quality_score and {
        row.quality_score for row in scored[-3:]
    } == {0}
    assert_clashing_columns_preserved(scored)
    assert model.select(held_out_df).columns == held_out_df.columns and model.select(
        held_out_df
    ).count() == len(good)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]], ids=["empty", "no words"])
def test_model_without_training_text_keeps_all_non_blank_documents(spark, rows):
    model = fit_quality_model(documents(spark, rows))
    assert [
        row.text
        for row in model.select(documents(spark, [*rows, (3, "!!!")])).collect()
    ] == ["!!!"]
