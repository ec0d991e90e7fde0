"""Tests for the positive-unlabelled (PU) toxicity classifier, including held-out evaluation."""

import numpy as np
import pytest

from commitlake.llm import corpus, pu_learning, queries, toxicity
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    run_corpus_sql,
    documents,
    make_edge_case_rows,
    generate_text,
)


def make_toxic_text(seed: int) -> str:
    """Generate a text containing two synthetic toxic terms."""
    return f"{generate_text(seed, 30)} Grumbleworm! {generate_text(-seed, 30)} snarlwit"


def test_prior_correction_recovers_true_probability():
    is_positive = np.arange(1200) < 200
    rows_with_feature = np.flatnonzero(is_positive | (np.arange(1200) % 4 == 0))
    examples = pu_learning.SparseDataset(
        rows_with_feature,
        0 * rows_with_feature,
        np.ones(len(rows_with_feature)),
        is_positive,
        1,
    )
    (weight,), bias = pu_learning.fit_nnpu(examples, prior=0.2)
    assert pu_learning.sigmoid(weight + bias) == pytest.approx(0.2 / 0.25, abs=0.02)
    assert pu_learning.sigmoid(bias) < 0.02


def test_negative_risk_reverses_gradient_direction():
    is_positive = np.array([True, False, False])
    initial_gradients = pu_learning.compute_risk_gradients(
        np.zeros(3), is_positive, 0.3
    )
    overfit_gradients = pu_learning.compute_risk_gradients(
        np.array([9.0, -9, -9]), is_positive, 0.3
    )
    assert list(np.sign(initial_gradients)) == [-1, 1, 1]
    assert list(np.sign(overfit_gradients)) == [1, -1, -1]


def test_detects_unlabelled_toxic_texts_without_flagging_edge_cases(spark):
    rows = [
        (n, make_toxic_text(n) if n % 10 == 0 else generate_text(n)) for n in range(600)
    ] + make_edge_case_rows()
    labels = [(n, 1, int(n % 10 == 0)) for n in range(200)]
    labels += [(0, 1, 1), (7, 1, None), (None, 1, 1)]
    docs = documents(spark, rows)
    labels = make_df(spark, labels, corpus.labels.schema)
    model = toxicity.train_on_labels(docs, labels, max_unlabelled=500)
    assert model == toxicity.train_on_labels(
        docs.repartition(5), labels, max_unlabelled=500
    )

    scores = collect_sorted_rows(toxicity.with_toxicity(docs, model), "doc_id", "score")
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert [n for n, score in scores if score >= toxicity.THRESHOLD] == list(
        range(0, 600, 10)
    )
    assert (
        model.score(generate_text(1, 5000) + make_toxic_text(1) * 40)
        >= toxicity.THRESHOLD
    )


def test_learns_toxic_terms_that_also_appear_in_long_clean_texts(spark):
    rows = [
        (n, make_toxic_text(n) + " snarlwit" if n % 10 == 0 else generate_text(n))
        for n in range(300)
    ]
    rows += [
        (n, f"{generate_text(n, 3000)} grumbleworm snarlwit") for n in range(1000, 1100)
    ]
    docs = documents(spark, rows)
    model = toxicity.train(
        docs.filter("doc_id < 200 AND doc_id % 10 = 0"), docs, prior=30 / 400
    )
    rejected = [n for n, text in rows if model.score(text) >= toxicity.THRESHOLD]
    assert rejected == list(range(0, 300, 10))


@pytest.mark.parametrize("rows", [[], [(1, "text"), (2, None)]])
def test_scores_are_zero_without_positive_labels(spark, rows):
    docs = documents(spark, rows)
    model = toxicity.train_on_labels(docs, make_df(spark, [], corpus.labels.schema))
    assert collect_sorted_rows(toxicity.with_toxicity(docs, model), "score") == [
        (0.0,)
    ] * len(rows)


def test_clean_text_is_not_flagged_with_insufficient_training_data(spark):
    docs = documents(spark, [(1, make_toxic_text(1)), (2, generate_text(2))])
    model = toxicity.train_on_labels(
        docs, make_df(spark, [(1, 1, 1)], corpus.labels.schema)
    )
    assert model.score(generate_text(2)) < toxicity.THRESHOLD


def test_toxicity_scores_query_has_high_held_out_precision_and_recall(
    spark, large_sample_data
):
    labels = dict(
        collect_sorted_rows(
            run_corpus_sql("SELECT doc_id, toxic FROM labels", large_sample_data)
        )
    )
    held_out = queries.toxicity_scores(spark, large_sample_data).filter("held_out")
    predictions = collect_sorted_rows(held_out, "doc_id", "predicted")
    y_true, y_pred = np.array(
        [(labels[n], prediction) for n, prediction in predictions if n in labels]
    ).T
    assert y_true[y_pred == 1].mean() > 0.95
    assert y_pred[y_true == 1].mean() > 0.92
