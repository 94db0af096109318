"""Tests for the toxicity model: finite-difference gradient checks and scores on held-out texts."""

import zlib

import numpy as np
import pytest

from geoenrich.llm import gru
from geoenrich.llm.queries import table, toxicity_scores
from geoenrich.llm.toxicity import fit, sample_examples, score_toxicity, train_toxicity
from tests.llm.building import EDGE_CASE_ROWS, sort_rows, corpus, make_prose

# These insults are made up for the test.
INSULTS = ["snorkwit", "grumblefool", "dunderplop"]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int").coalesce(1)


@pytest.fixture(scope="module")
def model():
    clean = [(make_prose(k, 20 + k), False) for k in range(150)]
    toxic = [
        (f"{make_prose(200 + k, k)} {INSULTS[k % 3]} {make_prose(400 + k)}", True)
        for k in range(60)
    ]
    return fit(clean + toxic, steps=120, seed=0)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = gru.init_weights(3, 2, rng)
    weights = {
        name: rng.standard_normal(values.shape)
        for name, values in initial_weights.items()
    }
    inputs = rng.standard_normal((4, 3))
    windows = np.array([[1, 2], [3, 1], [1, 0], [2, 0]])
    d_logits = np.array([1.0, -0.5])

    def forward():
        return gru.ForwardPass(
            weights, gru.project_gate_inputs(weights, inputs), windows, learn=True
        )

    d_weights, d_inputs = forward().gradients(inputs, d_logits)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], d_weights[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            base_logits = forward().logits
            values[index] += 1e-7
            numerical_gradient = (forward().logits - base_logits) @ d_logits / 1e-7
            values[index] -= 1e-7
            assert numerical_gradient == pytest.approx(gradient[index], abs=1e-5)


def test_detects_single_insult_at_any_position(model):
    words = make_prose(999, 130).split()
    toxic_texts = [
        " ".join([*words[:i], "Snorkwit!", *words[i:]]) for i in range(len(words) + 1)
    ]
    assert (
        model.scores([*toxic_texts, f"{make_prose(998, 40_000)} dunderplop"]).min()
        > 0.5
    )
    assert model.scores([make_prose(999, 130), make_prose(998, 40_000), ""]).max() < 0.5


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:1], []], ids=["odd", "blank", "empty"]
)
def test_batch_scores_match_individual_scores(spark, model, rows):
    actual = sort_rows(score_toxicity(corpus(spark, rows), model))
    expected = sort_rows(
        (doc_id, model.scores([text or ""]).item()) for doc_id, text in rows
    )
    assert [doc_id for doc_id, _ in actual] == [doc_id for doc_id, _ in expected]
    batch_scores, individual_scores = (
        sorted(score for _, score in scored) for scored in (actual, expected)
    )
    assert batch_scores == pytest.approx(individual_scores, 1e-3)


def test_sampling_respects_limits_and_skips_invalid_labels(spark):
    docs = corpus(spark, [*((k, f"text {k:05d}") for k in range(100)), (None, "no id")])
    edge_case_labels = labels(
        spark, [(1, 0), (1, 1), (2, 0), (2, 0), (3, None), (None, 1), (555, 1)]
    )
    assert sample_examples(docs, edge_case_labels, 10, 1_000) == [
        ("text 00001", True),
        ("text 00002", False),
    ]
    imbalanced_labels = labels(spark, [(k, int(k < 20)) for k in range(100)])
    assert [
        toxic for _, toxic in sample_examples(docs, imbalanced_labels, 6, 1_000)
    ] == [True] * 3 + [False] * 3
    assert len(sample_examples(docs, imbalanced_labels, 50, 45)) == 4


@pytest.mark.parametrize(
    ("known", "high"), [([], False), ([(900, 0)], False), ([(903, 1)], True)]
)
def test_predictions_are_constant_when_a_class_is_missing(spark, known, high):
    constant_model = train_toxicity(
        corpus(spark, EDGE_CASE_ROWS[:5]), labels(spark, known)
    )
    assert (constant_model.scores(["", make_prose(1)]) > 0.5).tolist() == [high, high]


def test_query_meets_per_class_recall_on_held_out_documents(spark, samples):
    # The smaller samples have only a handful of toxic texts in some languages.
    data_dir = f"{samples}/sf0.1"
    rows = (
        toxicity_scores(spark, data_dir)
        .join(table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    for label, min_recall in ((0, 0.97), (1, 0.9)):
        correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.toxic == label
        ]
        assert np.mean(correct) >= min_recall
