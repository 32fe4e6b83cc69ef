"""Synthetic edge-case documents for the tests."""

from random import Random

_COLLIDING_COLUMNS = "score fingerprint text_hash words shingle identity row label turn group strength findings ids".split()

PROSE = (
    "The ferry leaves the harbour at noon, and the crew returns with the evening tide."
)
VERY_LONG_TEXT = " ".join(Random(0).choices(PROSE.split(), k=120_000))

EDGE_CASE_SCHEMA = ", ".join(
    [
        "doc_id long, text string, lang string, n_chars long",
        *map("`{}` int".format, _COLLIDING_COLUMNS),
    ]
)
EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "12 345 !?"),
    (5, PROSE),
    (5, PROSE),
    (6, PROSE),
    (None, "A text without an id."),
    (
        -(2**63),
        "ΟΔΟΣ İstanbul \N{GRINNING FACE} 中文 e\N{COMBINING ACUTE ACCENT}\x00\x1c\N{NO-BREAK SPACE}x",
    ),
    (2**63 - 1, VERY_LONG_TEXT),
    (7, "a" * 70_000),
]
EDGE_CASE_ROWS = [
    (doc_id, text, None, None, *range(len(_COLLIDING_COLUMNS)))
    for doc_id, text in EDGE_CASE_TEXTS
]
