"""Short-text classification with multinomial naive Bayes.

The model is stored as two tables: labels and word weights. Training is an aggregation and prediction
is a join, so neither the vocabulary nor the label set has to fit on one machine.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    log,
    log1p,
    md5,
    min_by,
    size,
    sort_array,
    struct,
)

from quayside.functions.text import tokenize_words
from quayside.operators.lookup import null_safe_join, lookup
from quayside.sinks.parquet import write_parquet


class TextLabelModel:
    """A naive Bayes text classifier stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def train(
        self, examples: DataFrame, text_col: str, label_col: str, smoothing: float = 0.1
    ) -> None:
        """Train on labelled ``examples`` and overwrite the stored model. Rare words are not pruned."""
        label_words = examples.select(
            col(label_col).alias("label"),
            explode(_distinct_words(text_col)).alias("word"),
        )
        word_weights = (
            label_words.groupBy("label", "word")
            .count()
            .select(
                "word",
                "label",
                _to_fixed_point(log1p(col("count") / smoothing)).alias("weight"),
            )
        )
        words = write_parquet(word_weights, f"{self.path}/words")
        vocab_size = words.select("word").distinct().count()
        label_stats = examples.groupBy(col(label_col).alias("label")).agg(
            count("*").alias("examples"),
            F.sum(size(_distinct_words(text_col))).alias("words"),
        )
        labels = label_stats.select(
            "label",
            _to_fixed_point(log("examples")).alias("prior"),
            _to_fixed_point(-log(col("words") / smoothing + vocab_size)).alias(
                "word_cost"
            ),
        )
        write_parquet(labels, f"{self.path}/labels")

    def predict(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``predicted_label``: the most likely label among those that share a word with the text.

        A text with no in-vocabulary words gets the most common label. Ties are broken by label sort order.
        """
        words, labels = (
            self.spark.read.parquet(f"{self.path}/{name}")
            for name in ("words", "labels")
        )
        most_common = (
            labels.orderBy(desc("prior"), "label").select("label").limit(1).scalar()
        )
        text_id = md5(concat_ws(" ", "_words"))
        keyed = df.withColumn("_words", _distinct_words(text_col)).withColumn(
            "_text_id", text_id
        )
        tokens = (
            keyed.select("_text_id", "_words")
            .distinct()
            .withColumn("word", explode("_words"))
        )
        known_tokens = null_safe_join(
            tokens, words.select("word").distinct(), ["word"], "left_semi"
        )
        known_word_counts = known_tokens.groupBy("_text_id").agg(
            count("*").alias("known_words")
        )
        grouped_weights = null_safe_join(tokens, words, ["word"], "inner").groupBy(
            "_text_id", "label"
        )
        score = col("prior") + col("known_words") * col("word_cost") + col("evidence")
        best_labels = (
            lookup(
                grouped_weights.agg(F.sum("weight").alias("evidence")), labels, "label"
            )
            .join(known_word_counts, "_text_id")
            .groupBy("_text_id")
            .agg(min_by("label", struct(-score, "label")).alias("predicted_label"))
        )
        predictions = lookup(keyed.drop("_words"), best_labels, "_text_id").drop(
            "_text_id"
        )
        return predictions.withColumn(
            "predicted_label", coalesce("predicted_label", most_common)
        )


def _distinct_words(text_col: str) -> Column:
    return sort_array(array_distinct(tokenize_words(coalesce(text_col, lit("")))))


def _to_fixed_point(log_score: Column) -> Column:
    """Convert a score to integer millionths, so sums don't depend on the order of addition."""
    return F.round(log_score * 1_000_000).cast("bigint")
