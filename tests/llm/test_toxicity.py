"""Tests for the CNN toxicity classifier. The insults in these tests are synthetic."""

from dataclasses import replace
from random import Random

import numpy as np
import pytest

from quayside.llm import queries
from quayside.llm.language import fit_language_model
from quayside.llm.text_cnn import encode_words, train_text_cnn
from quayside.llm.toxicity import calibrate_thresholds, fit_and_score
from tests.llm.corpus import PROSE, VERY_LONG_TEXT
from tests.support import assert_rows


@pytest.fixture(scope="module")
def network():
    """Train a CNN on classes that differ only in the order of two words, which a bag-of-words model cannot learn."""
    rng, targets = Random(0), np.arange(200) % 2
    filler = [" ".join(rng.choices(PROSE.split(), k=3)) for _ in range(201)]
    texts = [
        f"{filler[n]} {('fish stale', 'stale fish')[target]} {filler[n + 1]}"
        for n, target in enumerate(targets)
    ]
    return train_text_cnn(texts, targets)


def test_predicts_held_out_labels(spark, data_dir):
    input_dir = f"{data_dir}/sf0.1"
    labels_df = spark.read.parquet(f"{input_dir}/labels.parquet")
    rows = queries.score_toxicity(spark, input_dir).join(labels_df, "doc_id").collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    clean_preds, toxic_preds = (
        [row.predicted for row in rows if row.held_out and row.toxic == label]
        for label in (0, 1)
    )
    assert np.mean(clean_preds) < 0.01 and np.mean(toxic_preds) > 0.9


def test_filters_learn_word_order_and_do_not_truncate_long_texts(network):
    texts = [
        "the stale fish",
        "the fish stale",
        f"{VERY_LONG_TEXT} STALE fish",
        f"{VERY_LONG_TEXT} fish stale",
    ]
    assert (network.logits(texts) > 0).tolist() == [True, False, True, False]
    assert network.logits(texts).tolist() == [
        network.logits([text])[0] for text in texts
    ]


def test_max_pooling_covers_all_windows_and_ignores_repeats(network):
    first = "the the stale fish the the"
    second = "the the stale crew fish the the"
    gap = " the " * 60_000
    near, far, repeated = network.logits(
        [f"{first} the {second}", first + gap + second, gap.join([first, second] * 2)]
    )
    assert near == far == repeated


@pytest.mark.parametrize("name", ["filters", "filter_bias", "output", "output_bias"])
def test_gradients_match_finite_differences(network, name):
    texts = ["the stale fish", "fish stale crew", "noon"]
    targets = np.array([0, 1, 1])
    gradient = getattr(network.gradients(encode_words(texts), targets)[1], name)

    def compute_loss(step):
        logits = replace(
            network, **{name: getattr(network, name) + step * gradient}
        ).logits(texts)
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    assert (compute_loss(1e-6) - compute_loss(-1e-6)) / 2e-6 == pytest.approx(
        np.sum(gradient**2), rel=0.02
    )


def test_language_with_lower_logits_gets_lower_threshold():
    targets = np.arange(800) % 2
    language_ids = np.arange(800) // 400
    logits = 6 * targets - 4 * language_ids + np.random.default_rng(0).normal(size=800)
    thresholds, _ = calibrate_thresholds(
        logits, np.eye(3)[language_ids], targets, np.ones(800)
    )
    assert thresholds == pytest.approx([3, -1, 1], abs=0.7)


@pytest.mark.parametrize(
    "labelled",
    [
        [
            (5, 1),
            (5, 1),
            (6, 1),
            (1, 0),
            (3, 0),
            (4, 0),
            (2, None),
            (7, 0),
            (99, 1),
            (None, 1),
        ],
        [(5, 0)],
        [],
    ],
)
def test_fit_and_score_handles_edge_case_rows(odd, table, labelled):
    labels_df = table("doc_id long, toxic int", *labelled)
    model, scores_df = fit_and_score(
        odd, labels_df, fit_language_model(odd), max_characters=1000
    )
    scores_by_id = dict(scores_df.collect())
    assert all(0 <= score <= 1 for score in scores_by_id.values())
    assert scores_by_id[1] == scores_by_id[2] < 0.5 and (scores_by_id[6] >= 0.5) == (
        (5, 1) in labelled
    )
    assert_rows(scores_df, odd.select("doc_id", model.score("text")).collect())


def test_empty_input_returns_no_scores(odd, table):
    empty_df = odd.limit(0)
    assert fit_and_score(
        empty_df, table("doc_id long, toxic int", (1, 1)), fit_language_model(empty_df)
    )[1].isEmpty()
