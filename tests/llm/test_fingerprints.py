"""Tests for weighted SimHash and Hamming distance search using permuted block tables."""

import re
from itertools import combinations
from random import Random

import pytest

from quayside.llm.__main__ import main
from quayside.llm.fingerprints import (
    count_neighbours,
    fingerprint_documents,
    find_near_fingerprint_pairs,
    table_masks,
)
from tests.llm.brute_force import simhash, word_ngrams
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import assert_rows, get_physical_plan


def signed(fingerprint):
    return (fingerprint + 2**63) % 2**64 - 2**63


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text):
    terms = word_ngrams(re.findall(r"\S+", (text or "").lower(), re.ASCII), 3)
    return signed(simhash((term, min(len(term.encode()), 48)) for term in terms))


def test_fingerprints_match_weighted_simhash_without_python_udfs(documents, texts):
    result = fingerprint_documents(documents)
    assert_rows(
        result,
        [(doc_id, reference_fingerprint(text)) for doc_id, text in texts.items()],
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))


def test_fingerprinting_handles_edge_cases_and_deduplicates_rows(odd):
    assert_rows(
        fingerprint_documents(odd),
        [
            (doc_id, reference_fingerprint(text))
            for doc_id, text in set(EDGE_CASE_TEXTS)
        ],
    )
    assert count_neighbours(fingerprint_documents(odd.limit(0))).collect() == []


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_finds_each_pair_within_radius_once_despite_bucket_skew(table, radius):
    rng = Random(radius)
    skewed = [signed(2**63 + rng.getrandbits(14)) for _ in range(600)]
    centres = [rng.getrandbits(64) for _ in range(40)]
    perturbed = [
        signed(c ^ sum(1 << bit for bit in rng.sample(range(64), n)))
        for c in centres
        for n in range(8)
    ]
    values = skewed + perturbed + perturbed[:5]
    df = table(
        "fingerprint long, n_near string",
        *[(value, "replaced") for value in (*values, None)]
    )
    pairs = [
        (*pair, distance(*pair))
        for pair in combinations(sorted(set(values)), 2)
        if distance(*pair) <= radius
    ]
    assert_rows(find_near_fingerprint_pairs(df, radius), pairs)
    counts = [
        (value, sum(distance(value, other) <= radius for other in values) - 1)
        for value in values
    ]
    assert_rows(count_neighbours(df, radius), [*counts, (None, None)])


@pytest.mark.parametrize("count", [10, 10**7, 10**11])
def test_at_least_one_table_matches_after_any_three_bit_flips(count):
    masks = table_masks(3, count)
    assert all(
        any(sum(1 << bit for bit in bits) & mask == 0 for mask in masks)
        for bits in combinations(range(64), 3)
    )
    assert min(distance(mask, 0) for mask in masks) >= count.bit_length() - 3


def test_cli_writes_fingerprints_and_near_duplicate_counts(spark, corpus, tmp_path):
    corpus("a b c", "A  b C", "x y z").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(["fingerprint-corpus", str(tmp_path), str(tmp_path / "result")], spark)
    assert_rows(
        spark.read.parquet(str(tmp_path / "result")).drop("fingerprint"),
        [(0, 1), (1, 1), (2, 0)],
    )
