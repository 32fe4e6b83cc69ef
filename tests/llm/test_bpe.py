"""Tests for BPE encoding and decoding, using the ``tokenizers`` library as the reference."""

import os
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm import queries
from quayside.llm.bpe import BytePairCodec
from quayside.llm.bpe_prefixes import symbols_to_bytes
from tests.llm.brute_force import reference_token_ids, library_tokenizer, pack_uint32
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import assert_rows


def decoded(ids):
    return library_tokenizer().decode(ids, skip_special_tokens=False)


def assert_matches_reference_tokenizer(texts):
    encoded = BytePairCodec().vocabulary.encode(pa.array(texts)).to_pylist()
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in encoded
    ] == reference_token_ids(texts)


def test_corpus_encoding_and_decoding_match_reference(spark, small_dir, texts):
    expected = [
        (
            doc_id,
            len(ids),
            sha256(pack_uint32(ids)).hexdigest(),
            sha256(decoded(ids).encode()).hexdigest(),
        )
        for doc_id, ids in zip(texts, reference_token_ids(texts.values()), strict=True)
    ]
    assert_rows(queries.encode_and_decode(spark, small_dir), expected)


def test_encoding_matches_reference_for_random_characters_and_special_tokens():
    rng = Random(0)
    common = [
        *map(chr, range(256)),
        *"aaeett''ss!!..  " * 8,
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "'ll",
        *"Σİ̌ẞ中",
    ]
    unicode_chars = [
        chr(code)
        for code in rng.sample(range(0x20000), 20_000)
        if not 0xD800 <= code < 0xE000
    ]
    texts = ["".join(rng.choices(common, k=rng.randrange(30))) for _ in range(5000)]
    assert_matches_reference_tokenizer(
        texts + [f"A{character}b" for character in unicode_chars]
    )


def test_encoding_matches_reference_for_all_tokens_and_repeated_patterns():
    words = [
        symbols_to_bytes(token.removesuffix("</w>")).decode(errors="ignore")
        for token in library_tokenizer().get_vocab()
    ]
    repeats = [
        unit * count
        for unit in ("a", "o", "ha", "!", ".", "😂")
        for count in (*range(1, 40), 255, 256, 257, 5001)
    ]
    assert_matches_reference_tokenizer(words + repeats)


def test_round_trip_handles_edge_cases(odd):
    codec = BytePairCodec()
    expected_ids = reference_token_ids(text for _, text in EDGE_CASE_TEXTS)
    encoded = odd.select(codec.encode("text").alias("ids"))
    assert_rows(
        encoded.select("ids", codec.decode("ids")),
        [(pack_uint32(ids), decoded(ids)) for ids in expected_ids],
    )
    assert odd.limit(0).select(codec.round_trip("text")).collect() == []
    assert codec.vocabulary.decode(
        codec.vocabulary.encode(pa.array([None, " "]))
    ).to_pylist() == ["", ""]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        BytePairCodec(
            f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
        ).vocabulary.encode(pa.array(["a"]))
