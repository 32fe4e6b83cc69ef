"""Language identification by kernel ridge regression on a string kernel.

The blended-spectrum presence kernel counts the character n-grams of length up to four that two
strings share, normalized so that a string's kernel with itself is one. N-grams are hashed, case is
ignored and non-letters are treated as spaces. Presence features saturate in long texts, so the
kernel of a text is the mean over its windows, weighted by letter count.

The Nystroem method approximates each language's one-vs-rest decision function using kernels with a
few landmark strings. With presence matrices P for a batch and L for the landmarks, the decision
values are (P L^T) alpha. The model stores L^T alpha, so scoring a batch is one matrix product.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, length, lit, pmod, substring, xxhash64

from quayside.llm.batches import (
    to_list_array,
    to_matrix,
    to_struct_array,
    to_string_list,
    apply_in_batches,
)
from quayside.llm.training import balanced_sample, join_document_text
from quayside.llm.words import Block, CharClass, iter_blocks, windows
from quayside.storage.scratch import materialize, scratch_scope

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 15
_WINDOW = 2048
_WINDOWS_PER_MATMUL = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Fitted language classifier with one column of n-gram bucket ``weights`` for each of its ``languages``."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, its fraction of the summed positive decision values.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model
        has no languages. Ties go to the language that sorts first.
        """

        def identify_batch(values: pa.Array) -> pa.Array:
            predictions, scores = self.predict(to_string_list(values))
            return to_struct_array(
                lang_pred=pa.array([*self.languages, UNDETERMINED]).take(predictions),
                score=scores,
            )

        return apply_in_batches(identify_batch, text, "lang_pred string, score double")

    def predict(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted index in ``languages`` (``len(languages)`` if undetermined) and its score."""
        if not self.languages:
            return np.zeros(len(texts), np.int64), np.zeros(len(texts))
        decisions, letter_counts = _project_texts(texts, self.weights)
        positive_decisions = np.maximum(decisions, 0)
        scores = positive_decisions.max(axis=1) / np.maximum(
            positive_decisions.sum(axis=1), 1e-12
        )
        return (
            np.where(letter_counts > 0, decisions.argmax(axis=1), len(self.languages)),
            scores,
        )


def fit_language_model(
    examples: DataFrame,
    label_col: str = "lang",
    max_examples: int = 4000,
    n_landmarks: int = 256,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model on the full text of at most ``max_examples`` documents, balanced across languages.

    Documents with a null id, a null label or no letters are ignored. Executors compute the kernels
    between examples and landmarks, so kernel values are collected instead of full texts.
    """
    labelled = examples.filter(col(label_col).isNotNull() & col("doc_id").isNotNull())
    labels = labelled.select("doc_id", col(label_col).cast("string").alias("label"))
    sampled_labels = balanced_sample(labels, "label", max_examples)
    with scratch_scope(examples.sparkSession):
        sample = materialize(
            join_document_text(labelled, sampled_labels).filter(
                col("text").rlike(r"\p{L}")
            ),
            "language-examples",
        )
        landmarks = _select_landmarks(sample, n_landmarks)
        if not landmarks:
            return LanguageModel((), np.zeros((1 << _BUCKET_BITS, 0), np.float32))
        kernels = apply_in_batches(
            lambda values: to_list_array(
                kernel_matrix(to_string_list(values), landmarks)
            ),
            "text",
            "array<double>",
        )
        training_table = (
            sample.select("turn", "label", kernels.alias("kernels"))
            .toArrow()
            .sort_by("turn")
        )
    languages, classes = np.unique(
        training_table["label"].to_pylist(), return_inverse=True
    )
    features = to_matrix(training_table["kernels"], len(landmarks))
    penalty = ridge * (
        kernel_matrix(landmarks, landmarks) + 1e-3 * np.eye(len(landmarks))
    )
    one_hot_targets = np.eye(len(languages))[classes]
    alpha = np.linalg.solve(
        features.T @ features + penalty, features.T @ one_hot_targets
    )
    return LanguageModel(
        tuple(languages.tolist()),
        _quantize_weights(
            _normalized_presence_matrix(landmarks).T @ alpha.astype(np.float32)
        ),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep documents classified as one of ``languages`` (default: all fitted ones) with at least ``min_score``.

    Undetermined texts are dropped. Rows are evaluated independently and all columns are preserved.
    """
    prediction = model.identify("text")
    allowed_languages = list(model.languages if languages is None else languages)
    return docs.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def kernel_matrix(texts: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
    """Compute the kernel between each text and each landmark. Each landmark must fit in one window."""
    return _project_texts(
        texts, _quantize_weights(_normalized_presence_matrix(landmarks)).T
    )[0]


def _select_landmarks(sample: DataFrame, n_landmarks: int) -> list[str]:
    """Extract one window from each of the first ``n_landmarks`` examples in sampling order."""
    start = pmod(xxhash64("text"), greatest(length("text") - _WINDOW, lit(1))).cast(
        "int"
    )
    excerpts = sample.select(
        "turn", substring("text", start + 1, _WINDOW).alias("excerpt")
    )
    return [
        row.excerpt for row in excerpts.orderBy("turn").limit(n_landmarks).collect()
    ]


def _project_texts(
    texts: Sequence[str], columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's mean normalized presence vector multiplied by ``columns``, and its letter count."""
    totals = np.zeros((len(texts), columns.shape[1]))
    letter_counts = np.zeros(len(texts))
    for block in iter_blocks(windows(texts, _WINDOW), _WINDOWS_PER_MATMUL):
        presence = _ngram_presence_matrix(block)
        weights = np.add.reduceat(
            block.kinds <= CharClass.UPPER.value, block.bounds[:-1], dtype=np.int32
        )
        norms = np.sqrt(np.vecdot(presence, presence), dtype=float)
        np.add.at(
            totals, block.owners, (presence @ columns) * (weights / norms)[:, None]
        )
        np.add.at(letter_counts, block.owners, weights)
    return totals / np.maximum(letter_counts, 1)[:, None], letter_counts


def _normalized_presence_matrix(texts: Sequence[str]) -> np.ndarray:
    presence = _ngram_presence_matrix(Block(list(windows(texts, _WINDOW))))
    presence /= np.sqrt(np.vecdot(presence, presence))[:, None]
    return presence


def _ngram_presence_matrix(block: Block) -> np.ndarray:
    """Build a binary matrix with one row per window, marking the hash buckets of n-grams that end in it."""
    symbols = np.where(
        block.kinds <= CharClass.UPPER.value, block.folded, np.uint32(ord(" "))
    )
    row_starts = block.character_rows << _BUCKET_BITS
    presence = np.zeros(len(block) << _BUCKET_BITS, np.float32)
    hashes = np.zeros(len(symbols) + 1, np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + symbols[offset:]) * _HASH_MULTIPLIER
        presence[row_starts[offset:] + (hashes >> np.uint32(32 - _BUCKET_BITS))] = 1
    return presence.reshape(len(block), -1)


def _quantize_weights(weights: np.ndarray) -> np.ndarray:
    """Quantize in place so that float32 sums are exact and scores do not depend on batching or threading."""
    weights *= 2**15
    np.rint(weights, out=weights)
    weights /= 2**15
    return weights
