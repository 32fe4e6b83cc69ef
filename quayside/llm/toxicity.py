"""Toxicity scoring with a convolutional network and per-language calibrated thresholds.

The training data is imbalanced across languages, so raw logits are not comparable between them.
The language is detected from the text, so a score depends only on the text.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    greatest,
    least,
    lit,
    pmod,
    rint,
    xxhash64,
)

from quayside.llm.batches import to_struct_array, to_string_list, apply_in_batches
from quayside.llm.language import LanguageModel
from quayside.llm.text_cnn import TextCnn, train_text_cnn
from quayside.llm.training import (
    balanced_sample,
    binary_labels,
    fit_logistic,
    sigmoid,
    join_document_text,
)
from quayside.session import create_literal_df
from quayside.storage.scratch import materialize, scratch_scope

TOXICITY_THRESHOLD = 0.5

# Hold out one in every N labels from training, so even a small corpus has calibration data.
_HOLDOUT_EVERY = 5
# Logits are clipped and binned, so their histogram has at most 257 rows per language and label.
_LOGIT_LIMIT, _LOGIT_STEP = 32, 1 / 4


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier with one threshold (the logit scoring 0.5) per language, then one for unknown language."""

    network: TextCnn
    languages: LanguageModel
    thresholds: tuple[float, ...]
    slope: float = 1.0

    def score(self, text: Column | str) -> Column:
        """Return a deterministic toxicity score from 0 to 1 for each full text. Null is treated as empty."""
        return self.calibrated(self.response(text))

    def response(self, text: Column | str) -> Column:
        """Return a struct of the network's raw ``logit`` and the detected ``language`` index."""

        def predict_batch(values: pa.Array) -> pa.Array:
            texts = to_string_list(values)
            return to_struct_array(
                logit=self.network.logits(texts),
                language=self.languages.predict(texts)[0],
            )

        return apply_in_batches(predict_batch, text, "logit double, language long")

    def calibrated(self, response: Column) -> Column:
        """Convert the output of :meth:`response` to a calibrated score."""
        margin = response["logit"] - lit(list(self.thresholds))[response["language"]]
        return 1 / (1 + exp(-self.slope * margin))


def fit_and_score(
    docs: DataFrame,
    labels: DataFrame,
    language_model: LanguageModel,
    label_col: str = "toxic",
    max_examples: int = 6000,
    max_characters: int = 20_000_000,
    false_negative_cost: float = 3.0,
) -> tuple[ToxicityModel, DataFrame]:
    """Fit a model on binary labels and return it with the ``doc_id`` and ``score`` of every row in ``docs``.

    The network is trained on at most ``max_examples`` full texts totalling at most ``max_characters``,
    then scores the corpus in one pass. Thresholds are calibrated on all labelled documents not used
    for training, with a false negative costing ``false_negative_cost`` times as much as a false positive.

    Null labels and labels of unknown documents are ignored; with no labels, nothing is scored as toxic.
    Duplicate rows are preserved, other columns are dropped and empty input gives empty output.
    """
    labels = binary_labels(docs, labels, label_col)
    train_labels = labels.filter(pmod(xxhash64("doc_id"), lit(_HOLDOUT_EVERY)) != 0)
    network, train_ids = _train_network(
        join_document_text(docs, balanced_sample(train_labels, "label", max_examples)),
        max_characters,
    )
    model = ToxicityModel(
        network, language_model, (0.0,) * (len(language_model.languages) + 1)
    )
    responses = materialize(
        docs.select("doc_id", model.response("text").alias("response")),
        "toxicity-logits",
    )
    holdout = responses.distinct().join(
        labels.join(broadcast(train_ids), "doc_id", "left_anti"), "doc_id"
    )
    label_counts = dict(labels.groupBy("label").count().collect())
    model = _calibrate_model(
        model,
        holdout,
        np.array(
            [label_counts.get(0, 0), false_negative_cost * label_counts.get(1, 0)]
        ),
    )
    return model, responses.select(
        "doc_id", model.calibrated(col("response")).alias("score")
    )


def calibrate_thresholds(
    logits: np.ndarray,
    language_one_hot: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
) -> tuple[tuple[float, ...], float]:
    """Fit weighted Platt scaling with a shared slope and one intercept per column of ``language_one_hot``.

    Regularization shrinks languages with few examples towards the shared threshold. A few pseudo-examples
    that agree with the network keep that threshold near the uncalibrated one when all languages have little data.
    """
    prior_logits = np.array([-4.0, -1.0, 1.0, 4.0])
    features = np.column_stack(
        [
            [*logits, *prior_logits],
            np.ones(len(logits) + 4),
            np.pad(language_one_hot, ((0, 4), (0, 0))),
        ]
    )
    penalty = np.concatenate([[1e-3, 1e-3], np.full(language_one_hot.shape[1], 0.5)])
    coefficients = fit_logistic(
        features,
        np.append(targets, sigmoid(prior_logits)),
        penalty,
        np.append(weights, np.full(4, 2)),
    )
    slope = max(float(coefficients[0]), 1e-3)
    return tuple((-(coefficients[1] + coefficients[2:]) / slope).tolist()), slope


def _calibrate_model(
    model: ToxicityModel, holdout: DataFrame, class_weights: np.ndarray
) -> ToxicityModel:
    """Calibrate on a histogram of holdout logits, with each class's total weight proportional to ``class_weights``."""
    clipped_logit = greatest(
        least("response.logit", lit(_LOGIT_LIMIT)), lit(-_LOGIT_LIMIT)
    )
    histogram = holdout.groupBy(
        rint(clipped_logit / _LOGIT_STEP).cast("int"), "response.language", "label"
    ).count()
    bins, language_ids, targets, counts = (
        np.array(sorted(histogram.collect()), int).reshape(-1, 4).T
    )
    weights = (
        counts
        * counts.sum()
        * class_weights[targets]
        / (class_weights.sum() * np.bincount(targets, counts)[targets])
    )
    language_one_hot = np.eye(len(model.thresholds))[language_ids]
    thresholds, slope = calibrate_thresholds(
        bins * _LOGIT_STEP, language_one_hot, targets, weights
    )
    return replace(model, thresholds=thresholds, slope=slope)


def _train_network(sample: DataFrame, max_characters: int) -> tuple[TextCnn, DataFrame]:
    """Train on the distinct texts that fit the character budget, and return the network and their document IDs."""
    selected_ids = []
    with scratch_scope(sample.sparkSession):
        sample = materialize(sample.fillna({"text": ""}), "toxicity-examples")
        for _, doc_id, length in sorted(
            sample.select("turn", "doc_id", F.length("text")).collect()
        ):
            if length <= max_characters:
                selected_ids.append((doc_id,))
                max_characters -= length
        train_ids = create_literal_df(sample.sparkSession, selected_ids, "doc_id long")
        rows = (
            sample.join(broadcast(train_ids), "doc_id", "left_semi")
            .toArrow()
            .sort_by("turn")
        )
    examples = dict.fromkeys(
        zip(to_string_list(rows["text"]), rows["label"].to_pylist(), strict=True)
    )
    return (
        train_text_cnn(
            [text for text, _ in examples],
            np.array([label for _, label in examples], int),
        ),
        train_ids,
    )
