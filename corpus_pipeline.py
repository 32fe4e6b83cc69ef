"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the directory whose ``documents``
and ``labels`` tables train the classifiers. Every stage except the last preserves its input columns.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES OUTPUT
"""

import argparse
from collections.abc import Callable
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quayside.llm.bpe import BytePairCodec
from quayside.llm.language import filter_by_language
from quayside.llm.near_duplicates import drop_near_duplicates
from quayside.llm.packing import pack_documents
from quayside.llm.personal_data import fit_span_classifier, redact
from quayside.llm.quality import filter_by_quality
from quayside.llm.queries import (
    train_language_model,
    train_quality_ranker,
    read_documents,
)
from quayside.operators.sizing import ensure_parallelism
from quayside.plans.ledger import StageLedger
from quayside.session import build_session
from quayside.storage.scratch import scratch_path, scratch_scope

type Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or do not match a single known language."""
    return filter_by_language(
        ensure_parallelism(docs), train_language_model(spark, tables_dir)
    )


def keep_good_quality(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Drop the N lowest-ranked documents, where N is the expected number of low-quality documents."""
    return filter_by_quality(docs, train_quality_ranker(spark, tables_dir))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Cluster documents by SimHash (Hamming distance <= 4) and keep the lowest ID in each cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``. No documents are dropped."""
    return redact(docs, fit_span_classifier(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize documents and return chunks of token IDs, each with its position in a 4,096-token sequence."""
    return pack_documents(docs, BytePairCodec())


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``tables_dir`` and return the final stage's output.

    Each stage is written to a new subdirectory of ``output_dir``, recorded in ``output_dir/progress``
    on completion, and read back. Rerunning with the same ``output_dir`` skips completed stages.
    ``output_dir`` defaults to a new directory under the shared checkpoint directory.
    """
    output_dir = output_dir or scratch_path(spark, "corpus")
    ledger = StageLedger(spark, f"{output_dir}/progress")
    docs = read_documents(spark, tables_dir)

    def write_stage(name: str, stage: Stage, input_df: DataFrame) -> str:
        path = f"{output_dir}/{name}-{uuid4().hex[:8]}"
        with scratch_scope(spark):
            stage(spark, input_df, tables_dir).write.parquet(path)
        return path

    for name, stage in STAGES:
        docs = spark.read.parquet(
            ledger.once(name, partial(write_stage, name, stage, docs))
        )
    return docs


def main() -> None:
    """Run or resume the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="the folder that gets a subfolder for each stage"
    )
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables, args.output)


if __name__ == "__main__":
    main()
