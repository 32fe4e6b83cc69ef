"""PII detection and redaction using weak supervision (Ratner et al., 2016).

Pattern, gazetteer and context labelers vote on every candidate span. Expectation-maximisation
estimates each labeler's reliability from their agreement across the corpus, and these estimates
convert the votes into soft labels. A span classifier is trained on the soft labels, with shape and
context features that the labelers do not use. It can add spans but never removes base spans.
"""

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, length, when

from quayside.llm.batches import to_matrix, to_string_list, apply_in_batches
from quayside.llm.personal_patterns import (
    BASE_KINDS,
    LABELERS,
    Candidate,
    Span,
    find_candidates,
)
from quayside.llm.training import Adam, balanced_sample, sigmoid
from quayside.storage.scratch import materialize, scratch_scope

_FEATURE_BUCKETS = 1 << 15
_FEATURES_PER_SPAN = 5
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)
_EVIDENCE_TYPE = pa.list_(
    pa.struct([("votes", pa.list_(pa.int8())), ("features", pa.list_(pa.int32()))])
)


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression model for PII spans, with the labeler ``reliabilities`` used to train it."""

    reliabilities: dict[str, float]
    vote_weights: np.ndarray
    feature_weights: np.ndarray

    def spans(self, text: Column | str) -> Column:
        """Return an array of (``kind``, ``start``, ``end``) spans for each full text, ordered by kind and start.

        Null and empty texts produce an empty array. Base spans of different kinds may overlap.
        """

        def find_batch(values: pa.Array) -> pa.Array:
            return pa.array(map(self.find, to_string_list(values)), _SPANS_TYPE)

        return apply_in_batches(
            find_batch, text, "array<struct<kind: string, start: int, end: int>>"
        )

    def redacted(self, text: Column | str) -> Column:
        """Replace PII spans with placeholders such as ``[EMAIL]``, merging overlaps and preserving nulls."""

        def redact_batch(values: pa.Array) -> pa.Array:
            texts = [
                _mask_spans(text, self.find(text)) for text in to_string_list(values)
            ]
            return pa.array(texts, pa.string(), mask=np.asarray(values.is_null()))

        return apply_in_batches(redact_batch, text, "string")

    def find(self, text: str) -> list[Span]:
        """Return the PII spans in a single text."""
        return [
            candidate.span
            for candidate in find_candidates(text)
            if candidate.span.kind in BASE_KINDS or self._accepts(candidate)
        ]

    def _accepts(self, candidate: Candidate) -> bool:
        return (
            self.vote_weights @ _apply_labelers(candidate)
            + self.feature_weights[_extract_features(candidate)].sum()
            > 0
        )


def fit_span_classifier(docs: DataFrame, max_examples: int = 50_000) -> SpanClassifier:
    """Fit a span classifier on the ``text`` column of unlabelled documents.

    Reliabilities are estimated from all candidates, aggregated by vote pattern. The classifier is
    trained on at most ``max_examples`` distinct candidates, sampled evenly across those patterns.
    If there are no candidates, votes are weighted by the prior reliabilities.
    """

    def extract_evidence_batch(values: pa.Array) -> pa.Array:
        evidence_per_text = (
            [
                (_apply_labelers(candidate), _extract_features(candidate))
                for candidate in find_candidates(text)
            ]
            for text in to_string_list(values)
        )
        return pa.array(evidence_per_text, _EVIDENCE_TYPE)

    evidence = apply_in_batches(
        extract_evidence_batch,
        "text",
        "array<struct<votes: array<tinyint>, features: array<int>>>",
    )
    with scratch_scope(docs.sparkSession):
        counts_df = materialize(
            docs.select(inline(evidence)).groupBy("votes", "features").count(),
            "span-evidence",
        )
        pattern_counts = sorted(counts_df.groupBy("votes").sum("count").collect())
        examples = balanced_sample(
            counts_df.drop("count"), "votes", max_examples
        ).toArrow()
    votes = np.array([pattern for pattern, _ in pattern_counts]).reshape(
        len(pattern_counts), len(LABELERS)
    )
    priors = np.array([labeler.prior for labeler in LABELERS.values()])
    reliabilities = estimate_reliabilities(
        votes, np.array([count for _, count in pattern_counts]), priors
    )
    example_votes = to_matrix(examples["votes"], len(LABELERS)).astype(float)
    weights = _train(
        example_votes,
        to_matrix(examples["features"], _FEATURES_PER_SPAN),
        _log_odds(reliabilities),
    )
    return SpanClassifier(
        dict(zip(LABELERS, reliabilities.tolist(), strict=True)), *weights
    )


def redact(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Redact ``text``, keeping all rows and columns. Recompute ``n_chars``, if present, for changed rows."""
    redacted_text = classifier.redacted("text")
    updates = {"text": redacted_text}
    if "n_chars" in docs.columns:
        redacted_length = length(redacted_text).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(
            redacted_text != col("text"), redacted_length
        ).otherwise(col("n_chars"))
    return docs.withColumns(updates)


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy when it does not abstain, from vote patterns (1, 0, -1) and their counts.

    The prior has a pseudo-count of 10 plus 5% of the labeler's votes. Without it, the estimate for a labeler
    that mostly votes alone would be determined by its few overlaps with others, regardless of its vote count.
    """
    vote_counts = counts @ np.abs(votes)
    pseudo_counts = 10 + vote_counts / 20
    reliabilities = prior
    for _ in range(200):
        pii_probs = sigmoid(votes @ _log_odds(reliabilities))
        expected_correct = (counts * pii_probs) @ (votes > 0) + (
            counts * (1 - pii_probs)
        ) @ (votes < 0)
        reliabilities = (
            (expected_correct + prior * pseudo_counts) / (vote_counts + pseudo_counts)
        ).clip(0.5, 0.99)
    return reliabilities


def _train(
    votes: np.ndarray, features: np.ndarray, label_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit logistic regression on soft labels. Dropout on the votes forces the model to use the features too."""
    soft_labels = sigmoid(votes @ label_weights)
    rng = np.random.default_rng(0)
    vote_weights = label_weights.copy()
    feature_weights = np.zeros(_FEATURE_BUCKETS)
    vote_optimizer = Adam(vote_weights, 0.01)
    feature_optimizer = Adam(feature_weights, 0.02)
    for _ in range(150):
        masked_votes = votes * (rng.random((len(votes), 1)) > 0.1)
        errors = (
            sigmoid(masked_votes @ vote_weights + feature_weights[features].sum(axis=1))
            - soft_labels
        )
        feature_grad = np.bincount(
            features.ravel(), np.repeat(errors, _FEATURES_PER_SPAN), _FEATURE_BUCKETS
        )
        vote_optimizer.step(errors @ masked_votes + 2 * (vote_weights - label_weights))
        feature_optimizer.step(feature_grad + (2 + len(votes) / 100) * feature_weights)
    return vote_weights, feature_weights


def _apply_labelers(candidate: Candidate) -> list[int]:
    return [labeler.vote * labeler.applies(candidate) for labeler in LABELERS.values()]


def _extract_features(candidate: Candidate) -> list[int]:
    shape = re.sub(
        r"[^\W_]+",
        lambda match: f"{match[0].isdigit():d}x{len(match[0]).bit_length()}",
        candidate.value,
    )
    feature_values = (
        shape,
        len(candidate.value),
        candidate.before[-1:],
        candidate.before[-2:-1],
        candidate.after,
    )
    feature_names = (
        f"{candidate.span.kind} {index} {value}"
        for index, value in enumerate(feature_values)
    )
    return [zlib.crc32(name.encode()) % _FEATURE_BUCKETS for name in feature_names]


def _log_odds(probs: np.ndarray) -> np.ndarray:
    return np.log(probs / (1 - probs))


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, offset = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= offset:
            parts += [text[offset : span.start], f"[{span.kind.upper()}]"]
        offset = max(offset, span.end)
    return "".join([*parts, text[offset:]])
