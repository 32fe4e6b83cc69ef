"""BPE encoding and decoding for text columns, producing the same ids as the ``tokenizers`` library.

Token ids are packed into binary values as little-endian unsigned 32-bit integers. Within a batch of
a few megabytes, each distinct word is encoded once by :mod:`quayside.llm.bpe_prefixes`.
"""

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from quayside.llm.batches import (
    to_bytes_list,
    to_struct_array,
    to_string_list,
    apply_in_batches,
)
from quayside.llm.bpe_prefixes import ID_BYTES, PrefixEncoder, symbols_to_bytes

_SUPPORTED_STEPS = ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]
# Latin-1 minus its two non-ASCII whitespace characters: already NFC, and classified the same in all Unicode versions.
_PLAIN_CHUNK = r"^[\x00-\x84\x86-\x9f\xa1-\xff]*$"


class BytePairCodec:
    """Lowercasing byte-level BPE codec with an end-of-word suffix, loaded from a ``tokenizers`` file.

    ``path`` defaults to ``word_bpe_49k.json`` in the ``TOKENIZER_DIR`` directory and is read only on
    the driver. Rows are processed independently, so there is no shuffle, duplicate rows produce
    duplicate results and other columns are unchanged.
    """

    def __init__(self, path: str | None = None):
        self._definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        ).read_bytes()

    @property
    def vocabulary(self) -> "Vocabulary":
        """The vocabulary lookup tables, built once per process."""
        return _load_vocabulary(self._definition)

    def encode(self, text: Column | str) -> Column:
        """Encode each text without truncating or adding special tokens. Null and blank texts yield no ids."""
        return apply_in_batches(
            lambda texts: self.vocabulary.encode(texts), text, "binary"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode ``ids`` to space-separated tokens, including special tokens. Null yields an empty string."""
        return apply_in_batches(
            lambda values: self.vocabulary.decode(values), ids, "string"
        )

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of each text's ``ids`` and their ``decoded`` form, using a single Python UDF."""

        def round_trip_batch(texts: pa.Array) -> pa.Array:
            ids = self.vocabulary.encode(texts)
            return to_struct_array(ids=ids, decoded=self.vocabulary.decode(ids))

        return apply_in_batches(round_trip_batch, text, "ids binary, decoded string")


class Vocabulary:
    """Encodes and decodes Arrow arrays using a tokenizer definition."""

    def __init__(self, definition: bytes):
        config = json.loads(definition)
        model = config["model"]
        normalizers = (config["normalizer"] or {}).get("normalizers", [])
        pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
        if [
            step["type"] for step in normalizers + pre_tokenizers
        ] != _SUPPORTED_STEPS or not model["end_of_word_suffix"]:
            raise ValueError(
                "the tokenizer must be a lower-casing byte-level BPE with word ends"
            )
        self._encoder = PrefixEncoder(
            model["vocab"], model["merges"], model["end_of_word_suffix"]
        )
        self._steps = Tokenizer.from_str(
            json.dumps(config | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self._word_pattern = pre_tokenizers[0]["pattern"]["Regex"]

        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._special_pattern = (
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or " "
        )
        # Special tokens are marked with a leading newline, which no word contains. The empty word has no ids.
        fixed = {"": b""} | {
            f"\n{token}": token_id.to_bytes(ID_BYTES, "little")
            for token, token_id in special_tokens.items()
        }
        self._fixed_words = pa.array(fixed.keys())
        self._fixed_ids = pa.array(fixed.values())
        token_to_id = model["vocab"] | special_tokens
        self._names = pa.array(sorted(token_to_id, key=token_to_id.get))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text to token ids. Whitespace is only a delimiter, so chunks are encoded independently."""
        chunks = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        distinct_chunks = chunks.values.dictionary_encode()
        words = self._words_of(distinct_chunks.dictionary)
        distinct_words = words.values.dictionary_encode()
        fixed_ids = self._fixed_ids.take(
            pc.index_in(distinct_words.dictionary, self._fixed_words)
        )
        encoded = self._encoder.encode(
            distinct_words.dictionary.filter(fixed_ids.is_null())
        )
        word_ids = pc.replace_with_mask(fixed_ids, fixed_ids.is_null(), encoded)
        chunk_ids = _join_by_offsets(
            word_ids.take(distinct_words.indices), words.offsets, b""
        )
        return _join_by_offsets(
            chunk_ids.take(distinct_chunks.indices), chunks.offsets, b""
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each packed sequence of token ids to text."""
        values = to_bytes_list(ids)
        offsets = np.cumsum([0, *map(len, values)]) // ID_BYTES
        return _join_by_offsets(
            self._names.take(np.frombuffer(b"".join(values), "<u4")),
            offsets.astype(np.int32),
            " ",
        )

    def _words_of(self, chunks: pa.Array) -> pa.Array:
        """Split plain chunks into words with Arrow, and the rest with the configured normalizer and pre-tokenizer."""
        has_special = pc.match_substring_regex(chunks, self._special_pattern)
        is_plain = pc.and_not(
            pc.match_substring_regex(chunks, _PLAIN_CHUNK), has_special
        )
        delimited = pc.utf8_lower(pc.if_else(is_plain, chunks, ""))
        is_mixed = pc.invert(pc.utf8_is_alpha(delimited))
        delimited_mixed = pc.replace_substring_regex(
            delimited.filter(is_mixed), self._word_pattern, r"\0 "
        )
        delimited = pc.replace_with_mask(
            delimited, is_mixed, pc.ascii_rtrim(delimited_mixed, " ")
        )
        fallback = [
            " ".join(self._normalized_words(chunk))
            for chunk in to_string_list(chunks.filter(pc.invert(is_plain)))
        ]
        return pc.split_pattern(
            pc.replace_with_mask(
                delimited, pc.invert(is_plain), pa.array(fallback, pa.string())
            ),
            " ",
        )

    def _normalized_words(self, chunk: str) -> Iterator[str]:
        for index, part in enumerate(re.split(f"({self._special_pattern})", chunk)):
            if index % 2:
                yield f"\n{part}"
            else:
                pre_tokens = self._steps.pre_tokenizer.pre_tokenize_str(
                    self._steps.normalizer.normalize_str(part)
                )
                yield from (symbols_to_bytes(word).decode() for word, _ in pre_tokens)


def _join_by_offsets(
    values: pa.Array, offsets: pa.Array | np.ndarray, separator: str | bytes
) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(offsets, values), separator)


_load_vocabulary = lru_cache(maxsize=1)(Vocabulary)
