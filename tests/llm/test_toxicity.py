"""Test the toxicity classifier on held-out texts. The insults are synthetic nonsense words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm.logistic import fit_logistic, sigmoid
from ordermill.llm.ragged import Ragged
from ordermill.llm.toxicity import (
    load_model,
    save_model,
    score_toxicity,
    train_toxicity,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import ODD_TEXTS, make_documents_df, generate_words, text
from tests.samples import frame

INSULTS = ["grumpwick", "dötterfax", "snorglep"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def example(no):
    rng = random.Random(no)
    words = generate_words(no, 20 + no % 150)
    for _ in range(2 * (no % 5 == 0)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def train_model(spark, **train_kwargs):
    rows = [*((doc_id, example(doc_id)) for doc_id in range(400))]
    rows += [(400, None), (None, "no id"), (1, example(1))]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    labels += [(400, 0), (5, 0), (6, None), (7, 9), (None, 1), (999, 1)]
    return train_toxicity(
        make_documents_df(spark, rows),
        frame(spark, labels, LABELS_SCHEMA),
        **train_kwargs,
    )


def assert_accurate(model):
    held_out_ids = range(1000, 1300)
    scores = model.scores(pa.array(map(example, held_out_ids)))
    assert (scores >= 0.5).tolist() == [doc_id % 5 == 0 for doc_id in held_out_ids]


@pytest.fixture(scope="module")
def model(spark):
    return train_model(spark)


def test_classifies_held_out_texts_correctly(model):
    assert_accurate(model)


def test_small_training_sample_preserves_ratios_and_accuracy(spark, model):
    sampled_model = train_model(spark, sample_values=4000)
    assert (
        np.array_equal(sampled_model.ratios, model.ratios)
        and sampled_model.bias != model.bias
    )
    assert_accurate(sampled_model)


def test_training_without_broadcast_joins_gives_same_ratios(
    spark, model, without_broadcasts
):
    shuffle_join_model = train_model(spark)
    assert np.array_equal(shuffle_join_model.ratios, model.ratios)
    assert_accurate(shuffle_join_model)


def test_detects_unseen_spellings_at_end_of_long_text(model):
    clean_text = text(1, 3000)
    toxic_text = f"{clean_text}{' GRUMPWICKS, snorgleppy!' * 6}"
    assert (model.scores(pa.array([clean_text, toxic_text])) >= 0.5).tolist() == [
        False,
        True,
    ]


def test_reloaded_model_scores_all_edge_case_rows(spark, model, tmp_path):
    save_model(spark, model, str(tmp_path / "model"))
    rows = [*enumerate(ODD_TEXTS), (None, example(0)), (1, example(0)), (1, example(0))]
    scored_df = score_toxicity(
        make_documents_df(spark, rows), load_model(spark, str(tmp_path / "model"))
    )
    scores = model.scores(pa.array([row[1] or "" for row in rows]))
    expected = zip(rows, scores.tolist(), strict=True)
    assert_rows_equal(
        scored_df,
        [
            (doc_id, score, int(doc_text == example(0)))
            for (doc_id, doc_text), score in expected
        ],
    )
    assert scores[0] == sigmoid(model.bias)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 0), (2, 0), (3, 0)], 0.125)]
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, score):
    docs_df = make_documents_df(
        spark, [(doc_id, example(doc_id)) for doc_id, _ in labels]
    )
    model = train_toxicity(docs_df, frame(spark, labels, LABELS_SCHEMA))
    assert model.scores(pa.array(["", example(0)])) == pytest.approx([score, score])
    assert score_toxicity(docs_df, model).count() == len(labels)


def test_logistic_regression_converges_to_near_zero_gradient():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, 6))
    labels = (features @ np.arange(6) + rng.normal(size=300) > 2).astype(int)
    feature_indices = Ragged.from_matrix(np.tile(np.arange(6), (300, 1)))
    weights, bias = fit_logistic(
        feature_indices, features.ravel(), labels, 6, penalty=2
    )
    gradient = features.T @ (sigmoid(features @ weights + bias) - labels) + 2 * weights
    assert np.abs(gradient).max() < 0.05
