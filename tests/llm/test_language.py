"""Tests for language identification."""

import re
from math import sqrt

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from quayside.llm import queries
from quayside.llm.language import fit_language_model, filter_by_language, kernel_matrix
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import assert_rows


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return queries.train_language_model(spark, small_dir)


def test_kernel_counts_distinct_shared_ngrams():
    def ngrams(text):
        padded = f"    {re.sub('[^a-z]', ' ', text.lower())}   "
        return {
            padded[start : start + n]
            for n in (1, 2, 3, 4)
            for start in range(len(padded) - n + 1)
        }

    strings = ["the cat, the CAT", "that hat", "zzz"]
    expected = [
        [len(a & b) / sqrt(len(a) * len(b)) for b in map(ngrams, strings)]
        for a in map(ngrams, strings)
    ]
    assert kernel_matrix(strings, strings) == pytest.approx(
        np.array(expected), abs=0.01
    )


def test_predicts_language_of_held_out_documents(spark, small_dir, documents):
    rows = (
        queries.identify_languages(spark, small_dir).join(documents, "doc_id").collect()
    )
    held_out = [row for row in rows if row.held_out]
    assert (
        len(rows) == 1000
        and 250 < len(held_out) < 420
        and all(0 <= row.score <= 1 for row in rows)
    )
    assert np.mean([row.lang == row.lang_pred for row in held_out]) > 0.98


def test_batch_scores_match_individual_scores(model, texts):
    batch = list(texts.values())[:40]
    assert model.predict(batch)[1].tolist() == [
        model.predict([text])[1][0] for text in batch
    ]


def test_prediction_uses_full_text(model, documents):
    german, french = (
        " ".join(row.text for row in documents.filter(f"lang = '{lang}'").take(30))
        for lang in ("de", "fr")
    )
    assert model.languages[model.predict([german[:5000] + french])[0][0]] == "fr"


def test_texts_without_letters_are_undetermined_and_dropped(model, odd):
    predictions = odd.select("doc_id", model.identify("text").alias("found")).collect()
    assert {
        doc_id: score for doc_id, (lang, score) in predictions if lang == "und"
    } == dict.fromkeys((1, 2, 3, 4), 0)
    assert_rows(filter_by_language(odd, model, min_score=0), EDGE_CASE_ROWS[4:])
    assert filter_by_language(odd.limit(0), model).collect() == []


def test_predicts_undetermined_without_labelled_training_data(odd):
    for unlabelled in (odd, odd.limit(0)):
        assert_rows(
            odd.select(
                fit_language_model(unlabelled).identify("text")["lang_pred"]
            ).distinct(),
            [("und",)],
        )


def test_training_handles_edge_cases(odd):
    fitted_model = fit_language_model(
        odd.withColumn("lang", when(col("doc_id") < 0, "el").otherwise("en"))
    )
    assert [
        fitted_model.languages[i]
        for i in fitted_model.predict(["οδος", "the evening ferry"])[0]
    ] == ["el", "en"]
