"""Licence detection using a paragraph classifier followed by template matching.

A multinomial logistic regression over sparse word n-grams assigns each paragraph a licence family or
the class ``unknown``. It is trained on known notices, augmented with word dropout and corpus prose,
and calibrated on held-out examples. Only the few paragraphs that it flags are matched against their
family's templates, which confirms the family and identifies the version.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    arrays_zip,
    coalesce,
    get,
    lit,
    pmod,
    size,
    sort_array,
    split,
    xxhash64,
)

from quayside.llm.batches import to_string_list, apply_in_batches
from quayside.llm.licence_templates import (
    NOTICE_TEMPLATES,
    LICENCES,
    HARD_NEGATIVES,
    Licence,
)
from quayside.llm.training import Adam, softmax, join_document_text, uniform_sample
from quayside.llm.words import iter_blocks, hashes_to_buckets, windows

UNKNOWN = "unknown"

_MAX_NGRAM_LENGTH = 2
_SCREEN_BITS = 16
_WINDOW, _OVERLAP = 1 << 16, 1 << 8
_EXAMPLES_PER_FAMILY = 240
_MAX_PROSE_LENGTH = 4000
_MIN_OVERLAP = 0.8
_WORD = re.compile(r"[^\W_]+")
# Split on a newline only after sentence-ending punctuation or before a blank line, so wrapped text is not split.
_PARAGRAPH_END = re.compile(r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[ \t\r]*\n))")
_FINDING = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "family": pa.string(),
        "probability": pa.float64(),
        "licence": pa.string(),
        "template_overlap": pa.float64(),
    }
)


@dataclass(frozen=True)
class LicenceClassifier:
    """Linear model with a weight row per sorted hash in ``ngrams`` and a column per class; class 0 is unknown."""

    licences: tuple[Licence, ...]
    classes: tuple[str, ...]
    ngrams: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def findings(self, text: Column | str) -> Column:
        """Return an array with one struct per paragraph whose probability of stating a licence exceeds 0.5.

        Each struct has the paragraph's ``start`` and ``end`` in code points, the predicted ``family`` and
        its ``probability``. ``template_overlap`` is the fraction of the best template's bigrams found in
        the paragraph, and ``licence`` identifies that template's licence if the overlap is at least 0.8.
        """
        fields = "start: int, end: int, family: string, probability: double, licence: string, template_overlap: double"
        return apply_in_batches(self._scan_batch, text, f"array<struct<{fields}>>")

    def logits(self, paragraphs: Sequence[str]) -> np.ndarray:
        """Compute logits with one row per paragraph and one column per class."""
        logits = np.tile(self.bias, (len(paragraphs), 1))
        rows, features = _ngram_presence_indices(paragraphs, self.ngrams)
        np.add.at(logits, rows, self.weights[features])
        return logits

    def _scan_batch(self, texts: pa.Array) -> pa.Array:
        paragraphs_by_doc = [
            _PARAGRAPH_END.split(text) for text in to_string_list(texts)
        ]
        paragraphs = [paragraph for doc in paragraphs_by_doc for paragraph in doc]
        doc_indices = np.repeat(
            np.arange(len(paragraphs_by_doc)), [len(doc) for doc in paragraphs_by_doc]
        )
        offsets = np.cumsum([0, *(len(paragraph) + 1 for paragraph in paragraphs)])
        starts = offsets[:-1] - offsets[np.searchsorted(doc_indices, doc_indices)]
        probs = softmax(self.logits(paragraphs))
        findings = [[] for _ in paragraphs_by_doc]
        for row in np.flatnonzero(probs[:, 0] < 0.5):
            label = 1 + probs[row, 1:].argmax()
            prediction = (
                starts[row],
                starts[row] + len(paragraphs[row]),
                self.classes[label],
                probs[row, label],
            )
            findings[doc_indices[row]].append(
                (
                    *prediction,
                    *self._best_template(paragraphs[row], self.classes[label]),
                )
            )
        return pa.array(findings, pa.list_(_FINDING))

    def _best_template(self, paragraph: str, family: str) -> tuple[str | None, float]:
        """Find the best-matching template. Ties go to the longest, so a versioned name outranks the bare name."""
        terms = _extract_terms(paragraph)
        overlap, _, identifier = max(
            (len(terms & template) / len(template), len(template), licence.identifier)
            for licence in self.licences
            if licence.family == family
            for template in _notice_term_sets(licence)
        )
        return identifier if overlap >= _MIN_OVERLAP else None, overlap


def fit_licence_classifier(
    docs: DataFrame, licences: Sequence[Licence] = LICENCES, max_paragraphs: int = 1000
) -> LicenceClassifier:
    """Train a classifier for the families in ``licences``, with up to ``max_paragraphs`` corpus lines as negatives."""
    classes = (UNKNOWN, *dict.fromkeys(licence.family for licence in licences))
    texts_by_class = [list(HARD_NEGATIVES), *([] for _ in classes[1:])]
    for licence in licences:
        texts_by_class[classes.index(licence.family)] += _generate_notices(licence)
    seed_texts = [text for class_texts in texts_by_class for text in class_texts]
    ngrams = np.unique(
        np.concatenate([hashes for _, hashes in _ngram_hashes(seed_texts)])
    )
    examples = list(
        _generate_examples(
            texts_by_class, _sample_prose(docs, licences, max_paragraphs)
        )
    )
    paragraphs = np.array([text for text, _ in examples], object)
    labels = np.array([label for _, label in examples])
    is_holdout = np.arange(len(labels)) % 5 == 0
    weights, bias = _train(
        *_ngram_presence_indices(paragraphs[~is_holdout], ngrams),
        labels[~is_holdout],
        len(ngrams),
    )
    classifier = LicenceClassifier(tuple(licences), classes, ngrams, weights, bias)
    return _calibrate(classifier, paragraphs[is_holdout], labels[is_holdout])


def scan_licences(docs: DataFrame, classifier: LicenceClassifier) -> DataFrame:
    """Return ``doc_id``, ``licence_family``, ``probability``, confirmed ``licences`` and all ``findings`` per row.

    The family comes from the most probable confirmed finding, with ties going to the alphabetically
    last family. If no finding is confirmed, as for null or empty text, the family is unknown and the
    probability is null. Duplicate rows are preserved, other columns are dropped, and empty input
    gives empty output.
    """
    confirmed = F.filter("findings", lambda finding: finding["licence"].isNotNull())
    best = array_max(
        arrays_zip(*[confirmed[name].alias(name) for name in ("probability", "family")])
    )
    return docs.select("doc_id", classifier.findings("text").alias("findings")).select(
        "doc_id",
        coalesce(best["family"], lit(UNKNOWN)).alias("licence_family"),
        best["probability"].alias("probability"),
        sort_array(array_distinct(confirmed["licence"])).alias("licences"),
        "findings",
    )


def _fixed_notices(licence: Licence) -> list[str]:
    return [*licence.notices, f"SPDX-License-Identifier: {licence.identifier}"]


def _generate_notices(licence: Licence) -> list[str]:
    return [
        *(
            template.format(name)
            for template, name in product(NOTICE_TEMPLATES, licence.names)
        ),
        *_fixed_notices(licence) * 4,
    ]


@cache
def _notice_term_sets(licence: Licence) -> list[set]:
    """Return the bigram set of each licence name and notice, or its unigram if it is a single word."""
    tokenized_texts = (
        _WORD.findall(text.lower())
        for text in (*licence.names, *_fixed_notices(licence))
    )
    return [set(pairwise(words)) or set(words) for words in tokenized_texts]


def _extract_terms(text: str) -> set:
    words = _WORD.findall(text.lower())
    return {*words, *pairwise(words)}


def _sample_prose(
    docs: DataFrame, licences: Sequence[Licence], sample_size: int
) -> list[str]:
    """Sample one line from each of ``sample_size`` documents, dropping lines that are too long or match a template."""
    lines = split("text", "\n")
    line = get(lines, pmod(xxhash64("text"), size(lines)).cast("int")).alias("line")
    sample = join_document_text(
        docs, uniform_sample(docs.select("doc_id"), ["doc_id"], sample_size)
    ).select("doc_id", line)
    rows = sorted(sample.filter(F.length("line") <= _MAX_PROSE_LENGTH).collect())
    templates = [
        template for licence in licences for template in _notice_term_sets(licence)
    ]
    return [
        row.line
        for row in rows
        if not any(map(_extract_terms(row.line).issuperset, templates))
    ]


def _generate_examples(
    texts_by_class: list[list[str]], prose: list[str]
) -> Iterator[tuple[str, int]]:
    """Yield labelled examples, prepending prose to about half of the seed texts and applying word dropout to long ones."""
    rng, background = Random(0), prose or [""]
    yield from ((paragraph, 0) for paragraph in ["", "", *prose])
    for label, class_texts in enumerate(texts_by_class):
        for _ in range(_EXAMPLES_PER_FAMILY):
            words = rng.choice(class_texts).split()
            text = " ".join(
                word for word in words if len(words) < 14 or rng.random() > 0.05
            )
            yield (
                f"{rng.choice(background)} {text}" if rng.random() < 0.5 else text
            ), label


def _ngram_hashes(paragraphs: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for block in iter_blocks(windows(paragraphs, _WINDOW, _OVERLAP)):
        for length in range(1, _MAX_NGRAM_LENGTH + 1):
            rows, hashes = block.ngram_hashes(length)
            yield block.owners[rows], hashes


def _ngram_presence_indices(
    paragraphs: Sequence[str], ngrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the nonzero entries in the binary paragraph-by-n-gram matrix."""
    prefilter = np.zeros(1 << _SCREEN_BITS, bool)
    flat_indices = []
    prefilter[hashes_to_buckets(ngrams, _SCREEN_BITS)] = True
    for rows, hashes in _ngram_hashes(paragraphs):
        candidates = np.flatnonzero(prefilter[hashes_to_buckets(hashes, _SCREEN_BITS)])
        columns = np.searchsorted(ngrams[:-1], hashes[candidates])
        flat_indices.append(
            (rows[candidates] * len(ngrams) + columns)[
                ngrams[columns] == hashes[candidates]
            ]
        )
    return np.divmod(np.unique(np.concatenate(flat_indices)), len(ngrams))


def _train(
    rows: np.ndarray, features: np.ndarray, labels: np.ndarray, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    inputs = np.zeros((len(labels), num_features), np.float32)
    one_hot = np.eye(labels.max() + 1, dtype=np.float32)[labels]
    inputs[rows, features] = 1
    weights = np.zeros((num_features, one_hot.shape[1]), np.float32)
    bias = np.zeros(one_hot.shape[1], np.float32)
    weight_optimizer = Adam(weights, 0.1)
    bias_optimizer = Adam(bias, 0.2)
    for _ in range(150):
        errors = softmax(inputs @ weights + bias) - one_hot
        weight_optimizer.step(inputs.T @ errors + 0.3 * weights)
        bias_optimizer.step(errors.sum(axis=0))
    return weights.astype(float), bias.astype(float)


def _calibrate(
    classifier: LicenceClassifier, paragraphs: Sequence[str], labels: np.ndarray
) -> LicenceClassifier:
    """Grid-search a logit scale and an unknown-class bias shift to maximize the held-out log-likelihood."""
    logits = classifier.logits(paragraphs)
    unknown_one_hot = np.eye(len(classifier.classes))[0]
    smoothed_labels = (
        np.eye(len(unknown_one_hot))[labels] * len(labels) + 1 / len(unknown_one_hot)
    ) / (len(labels) + 1)

    def log_likelihood(params: tuple[float, float]) -> float:
        return np.sum(
            smoothed_labels
            * np.log(softmax(logits * params[0] + unknown_one_hot * params[1]) + 1e-300)
        )

    scale, shift = max(
        product(np.linspace(0.5, 2, 7), np.linspace(-3, 3, 13)), key=log_likelihood
    )
    return replace(
        classifier,
        weights=classifier.weights * scale,
        bias=classifier.bias * scale + unknown_one_hot * shift,
    )
