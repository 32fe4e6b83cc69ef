"""Vectorized character classification and word hashing for batches of texts, using numpy.

Long texts are split into windows that cover the full text, and windows are processed in
blocks. This bounds array sizes regardless of text length.
"""

from collections.abc import Iterable, Iterator, Sequence
from enum import IntEnum
from functools import cache, cached_property
from typing import NamedTuple

import numpy as np

_BLOCK_CHARACTERS = 1 << 17
_PADDING = "    "
_MULTIPLIER = 0x9E3779B97F4A7C15


class CharClass(IntEnum):
    """Character classes. The first three are word characters."""

    LOWER = 0
    UPPER = 1
    DIGIT = 2
    SPACE = 3
    LINE_END = 4
    PUNCTUATION = 5
    SYMBOL = 6


class Window(NamedTuple):
    """A substring of the text at index ``owner``, beginning at code point offset ``start``."""

    owner: int
    start: int
    text: str


def windows(texts: Iterable[str], size: int, overlap: int = 0) -> Iterator[Window]:
    """Split each text into windows of at most ``size`` characters, breaking at spaces where possible.

    An empty text yields one empty window. ``overlap`` must be less than half of ``size``.
    """
    for text_index, text in enumerate(texts):
        start = 0
        while len(text) - start > size:
            end = text.rfind(" ", start + size // 2, start + size) + 1 or start + size
            yield Window(text_index, start, text[start:end])
            start = text.find(" ", end - overlap, end) + 1 or end
        yield Window(text_index, start, text[start:])


def iter_blocks(
    text_windows: Iterable[Window], max_windows: int = 4096
) -> Iterator["Block"]:
    """Batch windows into blocks that fit in the CPU cache."""
    batch, char_count = [], 0
    for window in text_windows:
        batch.append(window)
        char_count += len(window.text)
        if char_count >= _BLOCK_CHARACTERS or len(batch) == max_windows:
            yield Block(batch)
            batch, char_count = [], 0
    if batch:
        yield Block(batch)


class Block:
    """Concatenated windows, padded with four spaces before each and three after the last."""

    def __init__(self, text_windows: Sequence[Window]):
        self.windows = text_windows
        text_indices, _, texts = zip(*text_windows, strict=True)
        self.owners = np.array(text_indices)
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.bounds = np.concatenate([[0], np.cumsum(self.lengths + len(_PADDING))])
        self.codes = np.frombuffer(
            _PADDING.join(["", *texts, ""])[:-1].encode("utf-32-le"), np.uint32
        )

    def __len__(self) -> int:
        return len(self.windows)

    @cached_property
    def kinds(self) -> np.ndarray:
        """The :class:`CharClass` of each character."""
        return _char_class_table().take(self.codes)

    @cached_property
    def folded(self) -> np.ndarray:
        """The lowercased code points."""
        return _lower_case_table().take(self.codes)

    @cached_property
    def character_rows(self) -> np.ndarray:
        """The window index of each character. The three padding spaces after a window are assigned to it."""
        return np.concatenate(
            [[0, 0, 0], np.repeat(np.arange(len(self)), np.diff(self.bounds))]
        )

    def kind_counts(self) -> np.ndarray:
        """Count the characters of each class in each window."""
        flat_indices = (self.character_rows * len(CharClass) + self.kinds)[
            len(_PADDING) - 1 :
        ]
        counts = np.bincount(
            flat_indices, minlength=len(self) * len(CharClass)
        ).reshape(len(self), len(CharClass))
        counts[:, CharClass.SPACE] -= len(_PADDING)
        return counts

    @cached_property
    def word_edges(self) -> tuple[np.ndarray, np.ndarray]:
        """The start and end offsets of each run of letters and digits."""
        is_word_char = self.kinds <= CharClass.DIGIT.value
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        return boundaries[0::2], boundaries[1::2]

    @cached_property
    def word_counts(self) -> np.ndarray:
        """The number of words in each window."""
        return np.diff(np.searchsorted(self.word_edges[0], self.bounds))

    @cached_property
    def word_rows(self) -> np.ndarray:
        """The window index of each word."""
        return np.repeat(np.arange(len(self)), self.word_counts)

    def word_hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each lowercased word, or of its first ``prefix_length`` characters."""
        starts, ends = self.word_edges
        if prefix_length:
            ends = np.minimum(ends, starts + prefix_length)
        inverse_powers = _powers(
            pow(_MULTIPLIER, -1, 1 << 64), len(self.codes).bit_length()
        )
        polynomial_hashes = (
            self._running_hash[ends - 1] - self._running_hash[starts - 1]
        ) * inverse_powers[starts]
        return mix_hashes(polynomial_hashes + np.uint64(prefix_length or 0))

    def ngram_hashes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the window index and hash of every n-gram of ``length`` words within a single window."""
        word_hashes = self._whole_word_hashes
        window_indices = self.word_rows
        hashes = word_hashes
        for offset in range(1, length):
            hashes = mix_hashes(hashes[:-1] * np.uint64(3) + word_hashes[offset:])
        in_same_window = window_indices[: len(hashes)] == window_indices[length - 1 :]
        return window_indices[length - 1 :][in_same_window], hashes[in_same_window]

    @cached_property
    def _whole_word_hashes(self) -> np.ndarray:
        return self.word_hashes()

    @cached_property
    def _running_hash(self) -> np.ndarray:
        """Prefix sums of a polynomial rolling hash. Their differences give the hash of any substring."""
        return np.cumsum(
            self.folded
            * _powers(_MULTIPLIER, len(self.codes).bit_length())[: len(self.codes)]
        )


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values so that their high bits can be used as bucket indices."""
    values = values * np.uint64(_MULTIPLIER)
    return (values ^ (values >> np.uint64(29))) * np.uint64(_MULTIPLIER)


def hashes_to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Return the highest ``bits`` bits of each 64-bit hash as a bucket index."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


@cache
def _powers(base: int, log2_size: int) -> np.ndarray:
    return np.cumprod(np.full(1 << log2_size, base, np.uint64))


@cache
def _char_class_table() -> np.ndarray:
    characters = np.arange(0x110000, dtype=np.uint32).view("U1")
    table = np.full(len(characters), CharClass.SYMBOL, np.uint8)
    is_letter = np.strings.isalpha(characters)
    table[is_letter] = CharClass.LOWER
    table[is_letter & np.strings.isupper(characters)] = CharClass.UPPER
    table[np.strings.isdecimal(characters)] = CharClass.DIGIT
    table[np.strings.isspace(characters)] = CharClass.SPACE
    table[ord("\n")] = CharClass.LINE_END
    table[[ord(char) for char in ".,;:?'\"()-’“”«»。、"]] = CharClass.PUNCTUATION
    return table


@cache
def _lower_case_table() -> np.ndarray:
    table = np.arange(0x110000, dtype=np.uint32)
    uppercase_codes = np.flatnonzero(_char_class_table() == CharClass.UPPER)
    table[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    return table
