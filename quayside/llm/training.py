"""Bounded, deterministic sampling and lightweight optimizers shared by the classifiers."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, xxhash64


def balanced_sample(df: DataFrame, label_col: str, size: int) -> DataFrame:
    """Sample at most ``size`` rows, balanced across non-null labels as far as class sizes allow.

    Sampling is hash-based, so it is unaffected by partitioning and retries. Adds the columns
    ``population``, the number of input rows with that label, and ``turn``, the sort key that
    defines the sampling order.
    """
    hash_fraction = xxhash64(*df.columns) / 2.0**64 + 0.5
    label_counts = df.groupBy(label_col).agg(count("*").alias("population"))
    # The sample cannot hold more labels than rows, which bounds the broadcast size.
    top_labels = broadcast(
        label_counts.orderBy(desc("population"), label_col).limit(size)
    )
    ranked = df.join(top_labels, label_col).withColumn(
        "turn", hash_fraction * col("population")
    )
    return (
        ranked.filter(col("turn") <= 2 * size + 100)
        .orderBy("turn", *df.columns)
        .limit(size)
    )


def join_document_text(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Join ``text`` onto each distinct row of a bounded sample by ``doc_id``.

    The ID filter is pushed down to the scan to skip files with no matches, and only the sampled
    texts are shuffled. For duplicate IDs, the lexicographically greatest text is used.
    """
    sample_table = sample.toArrow()
    id_literals = ", ".join(
        f"{doc_id:d}L" for doc_id in sample_table["doc_id"].drop_null().to_pylist()
    )
    sampled_docs = docs.select("doc_id", "text").filter(
        f"doc_id IN ({id_literals or 'NULL'})"
    )
    joined = sampled_docs.join(
        broadcast(docs.sparkSession.createDataFrame(sample_table)), "doc_id"
    )
    return joined.groupBy(*sample.columns).agg(F.max("text").alias("text"))


def uniform_sample(df: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Sample at most ``size`` rows by the hash of ``keys``. A prefilter limits the sort to about twice as many."""
    sort_key = (xxhash64(*keys) / 2.0**64 + 0.5) * df.count()
    return df.filter(sort_key <= 2 * size + 100).orderBy(sort_key, *keys).limit(size)


def binary_labels(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return distinct ``doc_id`` and ``label`` pairs where the label is 0 or 1 and the document is in ``docs``."""
    valid_labels = labels.select(
        "doc_id", col(label_col).try_cast("int").alias("label")
    ).filter(col("label").isin(0, 1))
    return valid_labels.distinct().join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    penalty: float | np.ndarray,
    weights: float | np.ndarray = 1.0,
) -> np.ndarray:
    """Fit weighted, L2-regularized logistic regression with damped Newton steps and return the coefficients."""
    penalty = np.broadcast_to(penalty, features.shape[1])

    def compute_loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        return (
            np.sum(weights * (np.logaddexp(0, logits) - targets * logits))
            + penalty @ candidate**2 / 2
        )

    coefficients = np.zeros(features.shape[1])
    for _ in range(50):
        predicted = sigmoid(features @ coefficients)
        gradient = (
            features.T @ (weights * (predicted - targets)) + penalty * coefficients
        )
        hessian = (
            features.T * (weights * predicted * (1 - predicted))
        ) @ features + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(coefficients)
        while compute_loss(coefficients - step) > current_loss:
            step /= 2
        coefficients -= step
        if np.abs(step).max() < 1e-6:
            break
    return coefficients


class Adam:
    """Adam optimizer that updates a single parameter array in place."""

    def __init__(self, parameters: np.ndarray, learning_rate: float):
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray) -> None:
        """Apply one optimization step using ``gradient``."""
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient**2 - self._square)
        gradient_rms = np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-8
        self._parameters -= (
            self._rate * self._mean / (1 - 0.9**self._steps) / gradient_rms
        )
