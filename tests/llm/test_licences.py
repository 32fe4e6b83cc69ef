"""Tests for licence detection."""

import pytest

from quayside.llm import queries
from quayside.llm.licences import fit_licence_classifier, scan_licences
from tests.llm.corpus import EDGE_CASE_TEXTS, PROSE, VERY_LONG_TEXT
from tests.support import assert_rows

CORPUS_CASES = {
    "GNU General Public License, version 3": "GPL-3.0",
    "All rights reserved": "all-rights-reserved",
    "CC BY-NC 4.0": "CC-BY-NC-4.0",
    "MIT License": "MIT",
    "Apache License, Version 2.0": "Apache-2.0",
}
# Synthetic examples with phrasings that the classifier was not trained on.
UNSEEN_CASES = {
    "You can reuse these photos thanks to CC BY-SA 3.0, with credit.": (
        "CC-BY-SA",
        ["CC-BY-SA-3.0"],
    ),
    "# The GNU Lesser General Public\n# License v2.1 covers this library": (
        "LGPL",
        ["LGPL-2.1"],
    ),
    "(c) 2020 Example Ltd. ALL RIGHTS RESERVED": (
        "proprietary",
        ["all-rights-reserved"],
    ),
    "// SPDX-License-Identifier: BSD-3-Clause": ("BSD", ["BSD-3-Clause"]),
    f"{VERY_LONG_TEXT} We chose the Mozilla Public License 2.0": ("MPL", ["MPL-2.0"]),
    "Her fishing license expired, so the general public was not admitted.": (
        "unknown",
        [],
    ),
    "The Apache helicopter flew over MIT in version 2.0 of the story.": ("unknown", []),
}


@pytest.fixture(scope="module")
def classifier(documents):
    return fit_licence_classifier(documents)


def test_detected_licences_match_corpus_exactly(spark, small_dir, texts):
    expected = [
        (
            doc_id,
            sorted(name for phrase, name in CORPUS_CASES.items() if phrase in text),
        )
        for doc_id, text in texts.items()
    ]
    assert_rows(
        queries.find_licences(spark, small_dir).select("doc_id", "licences"), expected
    )


def test_classifies_unseen_phrasings_without_false_positives(classifier, corpus):
    result = scan_licences(corpus(*UNSEEN_CASES), classifier).select(
        "doc_id", "licence_family", "licences"
    )
    assert_rows(
        result,
        [(doc_id, *expected) for doc_id, expected in enumerate(UNSEEN_CASES.values())],
    )


def test_findings_include_paragraph_offsets(classifier, corpus):
    paragraphs = [
        f"😀 {PROSE}",
        "Released under the MIT License.",
        PROSE,
        "All rights reserved.",
    ]
    text = "\n".join(paragraphs)
    row = scan_licences(corpus(PROSE, text), classifier).filter("doc_id = 1").first()
    assert [
        text[finding.start : finding.end] for finding in row.findings
    ] == paragraphs[1::2]
    assert row.licences == ["MIT", "all-rights-reserved"] and 0.9 < row.probability <= 1


def test_prediction_without_template_match_is_reported_but_family_stays_unknown(
    classifier, corpus
):
    row = scan_licences(
        corpus("Under a GNU Affero kind of General Public arrangement"), classifier
    ).first()
    assert [(finding.family, finding.licence) for finding in row.findings] == [
        ("AGPL", None)
    ] and row.licence_family == "unknown"


def test_finds_no_licences_in_edge_cases_or_empty_input(odd):
    assert_rows(
        scan_licences(odd, fit_licence_classifier(odd)),
        [(doc_id, "unknown", None, [], []) for doc_id, _ in EDGE_CASE_TEXTS],
    )
    assert (
        scan_licences(odd.limit(0), fit_licence_classifier(odd.limit(0))).collect()
        == []
    )
