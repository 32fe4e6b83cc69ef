"""Per-stage and end-to-end tests for the corpus pipeline."""

import numpy as np
import pytest

import corpus_pipeline
from quayside.llm.personal_patterns import base_spans
from quayside.llm.queries import read_documents
from tests.llm.brute_force import (
    reference_token_ids,
    shingle_fingerprint,
    near_duplicate_components,
)
from tests.support import get_data_file_mtimes


@pytest.fixture(scope="module")
def output_dir(spark, small_dir, tmp_path_factory):
    """Run the full pipeline once and return the directory containing its stage outputs."""
    stages_dir = str(tmp_path_factory.mktemp("stages"))
    corpus_pipeline.run(spark, small_dir, stages_dir)
    return stages_dir


@pytest.fixture(scope="module")
def outputs(spark, documents, output_dir):
    stage_outputs = {
        name: spark.read.parquet(f"{output_dir}/{name}-*")
        for name, _ in corpus_pipeline.STAGES
    }
    assert all(
        df.dtypes == documents.dtypes for df in list(stage_outputs.values())[:-1]
    )
    return stage_outputs


def collect_texts_by_id(df):
    return dict(df.select("doc_id", "text").collect())


def test_filters_keep_high_quality_and_drop_low_quality_documents(
    spark, small_dir, outputs
):
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").collect()
    retained_ids = collect_texts_by_id(outputs["quality_classifier"]).keys()
    assert retained_ids <= collect_texts_by_id(outputs["language_id"]).keys()
    false_positive_rate, recall = (
        np.mean([row.doc_id in retained_ids for row in labels if row.quality == label])
        for label in (0, 1)
    )
    assert false_positive_rate < 0.1 and recall > 0.97


def test_deduplication_keeps_only_first_document_per_group(outputs):
    input_texts = collect_texts_by_id(outputs["quality_classifier"])
    canonical_ids = near_duplicate_components(
        {doc_id: shingle_fingerprint(text) for doc_id, text in input_texts.items()}, 4
    ).values()
    assert collect_texts_by_id(outputs["simhash_near_dedup"]) == {
        doc_id: input_texts[doc_id] for doc_id in canonical_ids
    }


def test_packing_uses_redacted_texts(outputs):
    original = collect_texts_by_id(outputs["simhash_near_dedup"])
    redacted = collect_texts_by_id(outputs["pii"])
    assert original.keys() == redacted.keys()
    assert any(map(base_spans, original.values())) and not any(
        map(base_spans, redacted.values())
    )
    unpacked = {doc_id: [] for doc_id in redacted}
    for piece in sorted(outputs["packing"].collect()):
        unpacked[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert list(unpacked.values()) == [
        [*token_ids, 2] for token_ids in reference_token_ids(redacted.values())
    ]


def test_rerun_skips_completed_stages(spark, small_dir, output_dir, outputs):
    mtimes_before = get_data_file_mtimes(output_dir)
    assert (
        corpus_pipeline.run(spark, small_dir, output_dir).count()
        == outputs["packing"].count()
    )
    assert get_data_file_mtimes(output_dir) == mtimes_before


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_edge_case_rows(spark, data_dir, odd, name, stage):
    result_df = stage(spark, odd, f"{data_dir}/sf0.001")
    assert 5 in {row.doc_id for row in result_df.collect()}
    assert name == "packing" or result_df.dtypes == odd.dtypes


def test_empty_input_returns_no_sequences(spark, small_dir, tmp_path):
    read_documents(spark, small_dir).limit(0).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.read.parquet(f"{small_dir}/labels.parquet").limit(0).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
