"""Queries that run each corpus operator on a full table with production settings.

Every query takes a SparkSession and a directory containing the Parquet tables ``documents``,
``labels`` and ``embeddings``. Classifiers exclude a holdout set from training so that their
accuracy can be evaluated from the results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    transform,
)

from quayside.llm.bpe import BytePairCodec
from quayside.llm.bpe_prefixes import ID_BYTES
from quayside.llm.fingerprints import count_neighbours, fingerprint_documents
from quayside.llm.language import LanguageModel, fit_language_model
from quayside.llm.licences import fit_licence_classifier, scan_licences
from quayside.llm.near_duplicates import find_near_duplicate_groups
from quayside.llm.neighbours import build_index
from quayside.llm.packing import pack_documents
from quayside.llm.personal_data import fit_span_classifier
from quayside.llm.personal_patterns import BASE_KINDS
from quayside.llm.quality import (
    PASS_SCORE,
    QualityRanker,
    fit_ranker_to_labels,
    score_quality,
)
from quayside.llm.simhash import to_hex
from quayside.llm.toxicity import TOXICITY_THRESHOLD, fit_and_score
from quayside.operators.sizing import ensure_parallelism
from quayside.storage.scratch import materialize


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its score. A third of the documents are held out."""
    prediction = train_language_model(spark, data_dir).identify("text")
    predictions_df = _read_repartitioned_documents(spark, data_dir).select(
        "doc_id", _is_held_out(3, 1), prediction.alias("found")
    )
    return predictions_df.select("doc_id", "held_out", "found.*")


def fingerprint_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the number of other documents within Hamming distance 3."""
    counts_df = count_neighbours(
        materialize(
            fingerprint_documents(_read_repartitioned_documents(spark, data_dir)),
            "fingerprints",
        )
    )
    return counts_df.select(
        "doc_id", to_hex("fingerprint").alias("fingerprint"), "n_near"
    )


def find_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence family and the paragraphs that state a licence."""
    return scan_licences(
        _read_repartitioned_documents(spark, data_dir),
        fit_licence_classifier(read_documents(spark, data_dir)),
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's base spans, plus all its PII spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    docs = _read_repartitioned_documents(spark, data_dir)
    return docs.select(
        "doc_id", fit_span_classifier(docs).spans("text").alias("spans")
    ).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def rank_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it passes. A fifth of the labels are held out."""
    scored_df = score_quality(
        _read_repartitioned_documents(spark, data_dir),
        train_quality_ranker(spark, data_dir),
    )
    return scored_df.select(
        "doc_id", _is_held_out(5, 0), "score", _predicted_label(PASS_SCORE)
    )


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each document chunk."""
    return pack_documents(
        _read_repartitioned_documents(spark, data_dir), BytePairCodec(), keep_ids=False
    )


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return (
        _read_repartitioned_documents(spark, data_dir)
        .select("doc_id", BytePairCodec().round_trip("text").alias("coded"))
        .select(
            "doc_id",
            (octet_length("coded.ids") / ID_BYTES).cast("long").alias("n_tokens"),
            sha2("coded.ids", 256).alias("ids_sha256"),
            sha2("coded.decoded", 256).alias("decoded_sha256"),
        )
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return build_index(embeddings).search(
        embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label. A fifth of the documents are held out."""
    is_train = ~_is_held_out(5, 0)
    language_model = fit_language_model(
        read_documents(spark, data_dir).filter(is_train)
    )
    _, scored_df = fit_and_score(
        _read_repartitioned_documents(spark, data_dir),
        _read_labels(spark, data_dir).filter(is_train),
        language_model,
    )
    return scored_df.select(
        "doc_id", _is_held_out(5, 0), "score", _predicted_label(TOXICITY_THRESHOLD)
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its connected component.

    Two documents share an edge if their fingerprints are within Hamming distance 4.
    """
    groups = find_near_duplicate_groups(_read_repartitioned_documents(spark, data_dir))
    return groups.select(
        "doc_id", to_hex("fingerprint").alias("fingerprint"), "component_id"
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def train_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train the language identification model on the documents in ``data_dir``, excluding the holdout set."""
    return fit_language_model(
        read_documents(spark, data_dir).filter(~_is_held_out(3, 1))
    )


def train_quality_ranker(spark: SparkSession, data_dir: str) -> QualityRanker:
    """Train the ranker on the quality labels in ``data_dir``, excluding the holdout set."""
    return fit_ranker_to_labels(
        read_documents(spark, data_dir).filter(~_is_held_out(5, 0)),
        _read_labels(spark, data_dir),
    )


def _read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_documents(spark, data_dir))


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def _is_held_out(num_folds: int, fold: int) -> Column:
    return (
        crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold
    ).alias("held_out")


def _predicted_label(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")
