"""Tests for quality ranking learned from pairwise preferences."""

import numpy as np
import pytest

from quayside.llm import queries
from quayside.llm.quality import (
    PASS_SCORE,
    fit_ranker,
    fit_ranker_to_labels,
    filter_by_quality,
    score_quality,
)
from tests.llm.corpus import EDGE_CASE_ROWS, PROSE
from tests.support import assert_rows


@pytest.fixture(scope="module")
def ranker(spark, small_dir):
    return queries.train_quality_ranker(spark, small_dir)


@pytest.fixture
def labels(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/labels.parquet")


def test_predicts_held_out_labels(spark, small_dir, labels):
    rows = (
        queries.rank_quality(spark, small_dir).join(labels, "doc_id", "left").collect()
    )
    assert len(rows) == 1000 and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert (
        np.mean(
            [
                row.predicted == row.quality
                for row in rows
                if row.held_out and row.quality is not None
            ]
        )
        > 0.96
    )


def test_ranker_learns_order_from_pairwise_preferences(corpus, table):
    # The second and third texts are deliberately low quality.
    docs_df = corpus(PROSE, PROSE.upper(), "$$$ ### " * 10)
    pairs_df = table(
        "better_id long, worse_id long", (0, 1), (1, 2), (0, 99), (None, 1)
    )
    ranked_df = score_quality(docs_df, fit_ranker(docs_df, pairs_df)).orderBy("score")
    assert [row.doc_id for row in ranked_df.collect()] == [2, 1, 0]


@pytest.mark.parametrize(
    ("share", "kept"), [(0, 10), (0.2, 8), (0.3, 8), (0.5, 4), (1, 0)]
)
def test_quantile_cutoff_does_not_split_ties(ranker, table, share, kept):
    strengths = [0.0, 1.0, 2.0, 2.0, 2.0, 2.0, 3.0, 4.0, 5.0, 6.0]
    cutoff = ranker.cutoff(table("strength double", *zip(strengths)), share)
    assert sum(strength >= cutoff for strength in strengths) == kept


def test_filter_retains_nearly_all_of_a_clean_corpus(ranker, documents, labels):
    clean_df = documents.join(labels.filter("quality = 1"), "doc_id", "left_semi")
    assert filter_by_quality(clean_df, ranker).count() >= 0.99 * clean_df.count()


def test_edge_case_rows_are_scored_and_filtered_consistently(ranker, odd):
    scores = score_quality(odd, ranker).select("doc_id", "score").collect()
    scores_by_id = dict(scores)
    assert (
        len(scores) == len(EDGE_CASE_ROWS)
        and scores_by_id[1] == scores_by_id[2]
        and scores_by_id[5] == scores_by_id[6] >= PASS_SCORE
    )
    assert_rows(
        filter_by_quality(odd, ranker),
        [row for row in EDGE_CASE_ROWS if scores_by_id[row[0]] >= PASS_SCORE],
    )
    assert (
        score_quality(odd.limit(0), ranker).collect()
        == filter_by_quality(odd.limit(0), ranker).collect()
        == []
    )


def test_filter_keeps_all_documents_when_trained_on_single_class(odd, table):
    single_class_df = table(
        "doc_id long, quality int", (5, 1), (6, None), (99, 0), (None, 0)
    )
    assert_rows(
        filter_by_quality(odd, fit_ranker_to_labels(odd, single_class_df)),
        EDGE_CASE_ROWS,
    )
