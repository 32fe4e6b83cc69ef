"""Document quality scoring with a Bradley-Terry model trained on pairwise preferences.

A document's strength is a linear function of its text features. The probability that one document
is preferred to another is the sigmoid of the difference in their strengths. Strengths are only
relative, so the threshold between low and high quality is set at a quantile of the full corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp

from quayside.llm.batches import (
    to_list_array,
    to_matrix,
    to_string_list,
    apply_in_batches,
)
from quayside.llm.training import (
    balanced_sample,
    binary_labels,
    fit_logistic,
    sigmoid,
    join_document_text,
    uniform_sample,
)
from quayside.llm.words import Block, CharClass, iter_blocks, hashes_to_buckets, windows
from quayside.session import create_literal_df
from quayside.storage.scratch import materialize

PASS_SCORE = 0.3

_WINDOW = 1 << 15
_SIGNAL_COUNT = len(CharClass) + 8
# Each signal is in [0, 1] and is modelled as piecewise linear, with one slope per knot interval.
_KNOTS = np.array([0, 0.01, 0.03, 0.1, 0.2, 0.35, 0.5, 0.7, 1])
# Strengths are clipped and quantized, so their exact histogram has at most 65,537 rows.
_STRENGTH_LIMIT = 64
_STRENGTH_STEP = 1 / 512


@dataclass(frozen=True)
class QualityRanker:
    """Feature ``weights`` and a linear calibration from strength to the log-odds of high quality."""

    weights: np.ndarray
    slope: float
    intercept: float

    def strength(self, text: Column | str) -> Column:
        """Compute the strength of each full text. Nulls are treated as empty; identical texts get equal strengths."""

        def score_batch(values: pa.Array) -> pa.Array:
            raw_strengths = (
                _build_features(text_signals(to_string_list(values))) * self.weights
            ).sum(axis=1)
            return pa.array(
                np.rint(
                    raw_strengths.clip(-_STRENGTH_LIMIT, _STRENGTH_LIMIT)
                    / _STRENGTH_STEP
                )
                * _STRENGTH_STEP
            )

        return apply_in_batches(score_batch, text, "double")

    def cutoff(
        self, strengths_df: DataFrame, drop_fraction: float | None = None
    ) -> float:
        """Return the threshold at the ``drop_fraction`` quantile of the ``strength`` column.

        Documents tied at the quantile are all dropped if most of them fall below it, and all kept otherwise.
        The default is the expected fraction of low-quality documents, so a clean corpus loses very few rows.
        """
        histogram = (
            strengths_df.groupBy("strength").count().toArrow().sort_by("strength")
        )
        values = histogram["strength"].to_numpy()
        counts = histogram["count"].to_numpy()
        drop_probs = (
            sigmoid(-(self.slope * values + self.intercept))
            if drop_fraction is None
            else drop_fraction
        )
        cutoff_index = np.searchsorted(
            np.cumsum(counts) - counts / 2, np.sum(drop_probs * counts)
        )
        padded = np.concatenate([values[:1] - 2, values, values[-1:] + 2])
        return float(padded[cutoff_index : cutoff_index + 2].sum() / 2)


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 40_000,
    positive_prior: float = 0.5,
    ridge: float = 1.0,
) -> QualityRanker:
    """Fit a ranker on at most ``max_pairs`` (``better_id``, ``worse_id``) pairs, sampled by hash.

    ``positive_prior`` is the prior fraction of documents that resemble the preferred ones. Pairs with a
    null or unknown id are ignored. If there are no pairs, all documents have equal strength and pass.
    """
    id_cols = ["better_id", "worse_id"]
    pairs = uniform_sample(
        preferences.select(id_cols).dropna(), id_cols, max_pairs
    ).collect()
    doc_ids_df = create_literal_df(
        docs.sparkSession,
        [(doc_id,) for doc_id in {doc_id for pair in pairs for doc_id in pair}],
        "doc_id long",
    )
    signals = apply_in_batches(
        lambda values: to_list_array(text_signals(to_string_list(values))),
        "text",
        "array<double>",
    )
    doc_signals = (
        join_document_text(docs, doc_ids_df)
        .select("doc_id", signals.alias("signals"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = _build_features(to_matrix(doc_signals["signals"], _SIGNAL_COUNT))
    row_by_id = {
        doc_id: row for row, doc_id in enumerate(doc_signals["doc_id"].to_pylist())
    }
    valid_pairs = [
        (row_by_id[better], row_by_id[worse])
        for better, worse in pairs
        if better in row_by_id and worse in row_by_id
    ]
    if not valid_pairs:
        return QualityRanker(np.zeros(features.shape[1]), 0.0, _STRENGTH_LIMIT)
    winners, losers = np.array(valid_pairs).T
    weights = fit_logistic(
        features[winners] - features[losers], np.ones(len(valid_pairs)), ridge
    )
    return QualityRanker(
        weights, *_fit_calibration(features @ weights, winners, losers, positive_prior)
    )


def fit_ranker_to_labels(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 10_000,
    pairs_per_doc: int = 4,
) -> QualityRanker:
    """Fit a ranker on binary labels, treating documents labelled 1 as preferred to those labelled 0.

    Samples at most ``max_examples`` labelled documents and pairs each with the opposite class at
    least ``pairs_per_doc`` times. Null labels are ignored.
    """
    sample = sorted(
        balanced_sample(
            binary_labels(docs, labels, label_col), "label", max_examples
        ).collect()
    )
    negative_ids, positive_ids = (
        [row.doc_id for row in sample if row.label == value] for value in (0, 1)
    )
    class_counts = {row.label: row.population for row in sample}
    num_pairs = (
        pairs_per_doc * max(len(positive_ids), len(negative_ids))
        if positive_ids and negative_ids
        else 0
    )
    shuffled_negatives = np.random.default_rng(0).permutation(
        np.resize(negative_ids, num_pairs)
    )
    pairs = zip(
        np.resize(positive_ids, num_pairs).tolist(),
        shuffled_negatives.tolist(),
        strict=True,
    )
    preferences = create_literal_df(
        docs.sparkSession, pairs, "better_id long, worse_id long"
    )
    return fit_ranker(
        docs,
        preferences,
        num_pairs,
        (class_counts.get(1, 0) + 1) / (sum(class_counts.values()) + 2),
    )


def score_quality(
    docs: DataFrame, ranker: QualityRanker, drop_fraction: float | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``strength`` and a ``score`` in [0, 1] that increases with strength.

    The score equals ``PASS_SCORE`` at the :meth:`QualityRanker.cutoff` threshold. Texts are scanned once.
    Null texts are scored as empty, duplicate rows are preserved, and empty input produces empty output.
    """
    strengths_df = materialize(
        docs.select("doc_id", ranker.strength("text").alias("strength")), "strengths"
    )
    log_odds = (
        col("strength")
        - ranker.cutoff(strengths_df, drop_fraction)
        + log(PASS_SCORE / (1 - PASS_SCORE))
    )
    return strengths_df.withColumn("score", 1 / (1 + exp(-log_odds)))


def filter_by_quality(
    docs: DataFrame, ranker: QualityRanker, drop_fraction: float | None = None
) -> DataFrame:
    """Return the rows with a passing :func:`score_quality` score, keeping all columns.

    To avoid shuffling the texts, they are scored twice: once for the quantile and once to filter.
    """
    strength = ranker.strength("text")
    return docs.filter(
        strength
        >= ranker.cutoff(docs.select(strength.alias("strength")), drop_fraction)
    )


def text_signals(texts: Sequence[str]) -> np.ndarray:
    """Compute character, word length and repetition signals for each text, averaged over all its windows."""
    totals = np.zeros((len(texts), _SIGNAL_COUNT))
    weights = np.zeros(len(texts))
    for block in iter_blocks(windows(texts, _WINDOW)):
        np.add.at(
            totals, block.owners, _window_signals(block) * (block.lengths + 1)[:, None]
        )
        np.add.at(weights, block.owners, block.lengths + 1)
    return totals / weights[:, None]


def _window_signals(block: Block) -> np.ndarray:
    """Compute signals for each window. Denominators are smoothed to avoid extreme values on very short texts."""

    def per_word_rate(rows: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(rows, values, len(block)) / (block.word_counts + 4)

    starts, ends = block.word_edges
    lengths, rows = ends - starts, block.word_rows
    duplicate_rows, duplicate_counts = _count_duplicate_hashes(*block.ngram_hashes(1))
    max_duplicates = np.zeros(len(block), np.int64)
    np.maximum.at(max_duplicates, duplicate_rows, duplicate_counts)
    word_hashes = block.ngram_hashes(1)[1]
    is_consecutive_duplicate = (word_hashes[1:] == word_hashes[:-1]) & (
        rows[1:] == rows[:-1]
    )
    return np.column_stack(
        [
            block.kind_counts() / (block.lengths + 10)[:, None],
            np.log1p(block.lengths) / log(_WINDOW + 1),
            per_word_rate(rows, np.minimum(lengths, 20) / 20),
            per_word_rate(rows[lengths > 3]),
            per_word_rate(rows[lengths > 14]),
            per_word_rate(duplicate_rows, duplicate_counts),
            max_duplicates / (block.word_counts + 4),
            per_word_rate(rows[1:][is_consecutive_duplicate]),
            per_word_rate(*_count_duplicate_hashes(*block.ngram_hashes(3))),
        ]
    )


def _count_duplicate_hashes(
    rows: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window index and the number of extra occurrences for each hash repeated within a window."""
    keys = np.sort(rows << 40 | hashes_to_buckets(hashes, 40))
    duplicate_keys, counts = np.unique(
        keys[1:][keys[1:] == keys[:-1]], return_counts=True
    )
    return duplicate_keys >> 40, counts


def _build_features(signals: np.ndarray) -> np.ndarray:
    ramps = ((signals[:, :, None] - _KNOTS[:-1]) / np.diff(_KNOTS)).clip(0, 1)
    return ramps.reshape(len(signals), _SIGNAL_COUNT * (len(_KNOTS) - 1))


def _fit_calibration(
    strengths: np.ndarray,
    winners: np.ndarray,
    losers: np.ndarray,
    positive_prior: float,
) -> list[float]:
    """Fit the slope and intercept that map strength to the log-odds of being a preferred document."""
    positives = strengths[np.unique(winners)]
    negatives = strengths[np.unique(losers)]
    class_counts = np.array([len(positives), len(negatives)])
    inputs = np.column_stack(
        [np.concatenate([positives, negatives]), np.ones(class_counts.sum())]
    )
    sample_weights = np.repeat(
        np.array([positive_prior, 1 - positive_prior])
        * class_counts.sum()
        / class_counts,
        class_counts,
    )
    return fit_logistic(
        inputs,
        np.repeat([1.0, 0.0], class_counts),
        np.array([1e-3, 1e-6]),
        sample_weights,
    ).tolist()
