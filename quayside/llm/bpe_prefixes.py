"""Exact byte-pair encoding of words by dynamic programming over their prefixes.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that BPE encodes their concatenation as those same two tokens. Every prefix of a word
therefore has a unique last token: among the tokens that are suffixes of it, the one compatible with
the last token of the preceding prefix. An automaton enumerates those suffixes, and the ids are
recovered by backtracking through the last tokens. Running time is linear in the word length.
"""

from collections.abc import Callable, Container, Mapping, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.words import hashes_to_buckets, mix_hashes

ID_BYTES = 4

# This byte never occurs in UTF-8, so it can mark the end of a word.
_WORD_END = b"\xff"
_MAX_VECTORIZED_LENGTH = 256
_CACHE_BITS = 20


class PrefixEncoder:
    """Automaton-based BPE encoder for a byte-level vocabulary with end-of-word marker ``suffix``."""

    def __init__(
        self, ids: Mapping[str, int], merges: Sequence[Sequence[str]], suffix: str
    ):
        self._merge_ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }
        self._origins = [(-1, -1, -1)] * len(ids)
        reachable = {name for name in ids if len(name.removesuffix(suffix)) == 1}
        for rank, (left, right) in enumerate(merges):
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(ids[left], ids[right], rank)
            ):
                reachable.add(left + right)
                self._origins[ids[left + right]] = (rank, ids[left], ids[right])
        tokens = {
            symbols_to_bytes(n.removesuffix(suffix))
            + _WORD_END * n.endswith(suffix): ids[n]
            for n in reachable
        }

        # As in Aho-Corasick, a state is the longest suffix of the input so far that is a prefix of some token.
        self._spellings = sorted(
            {token[:end] for token in tokens for end in range(len(token) + 1)}
        )
        self._states = {prefix: state for state, prefix in enumerate(self._spellings)}
        self._longest_match = np.array(
            [
                tokens.get(_longest_suffix(prefix, tokens), -1)
                for prefix in self._spellings
            ]
        )
        self._shorter_match, self._sizes = np.zeros((2, len(ids)), np.int64)
        for token_bytes, token_id in tokens.items():
            self._shorter_match[token_id] = tokens.get(
                _longest_suffix(token_bytes[1:], tokens), -1
            )
            self._sizes[token_id] = len(token_bytes)
        self._next_states, self._are_compatible = _VectorizedCache(
            self._next_state
        ), _VectorizedCache(self._is_compatible)

    def encode(self, words: pa.Array) -> pa.Array:
        """Encode each word to token ids, packed as little-endian unsigned 32-bit integers."""
        terminated = pc.binary_join_element_wise(
            words.cast(pa.binary()), _WORD_END, b""
        )
        lengths = pc.binary_length(terminated).to_numpy().astype(np.int64)
        symbols = np.frombuffer(terminated.buffers()[2] or b"", np.uint8, lengths.sum())
        starts = np.cumsum(lengths) - lengths
        last_tokens = np.zeros(len(symbols), np.int64)
        is_short = lengths <= _MAX_VECTORIZED_LENGTH
        self._fill_in_step(last_tokens, symbols, starts[is_short], lengths[is_short])
        for start, end in zip(
            starts[~is_short], (starts + lengths)[~is_short], strict=True
        ):
            last_tokens[start:end] = self._last_tokens(symbols[start:end].tobytes())

        is_token_end = np.zeros(len(symbols), bool)
        positions = starts + lengths - 1
        active_starts = starts
        while len(positions):
            is_token_end[positions] = True
            positions = positions - self._sizes[last_tokens[positions]]
            positions, active_starts = (
                positions[positions >= active_starts],
                active_starts[positions >= active_starts],
            )
        offsets = np.append(
            0, np.cumsum(is_token_end)[starts + lengths - 1] * ID_BYTES
        ).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(last_tokens[is_token_end].astype("<u4")),
        ]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)

    def _last_tokens(self, word: bytes) -> list[int]:
        """Return the last token of every prefix of ``word``."""
        next_state, is_compatible = (
            lru_cache(1 << 16)(func) for func in (self._next_state, self._is_compatible)
        )
        state, last_tokens = 0, []
        for depth, symbol in enumerate(word):
            state = next_state(state, symbol)
            token = self._longest_match.item(state)
            while (size := self._sizes.item(token)) <= depth and not is_compatible(
                last_tokens[-size], token
            ):
                token = self._shorter_match.item(token)
            last_tokens.append(token)
        return last_tokens

    def _fill_in_step(
        self,
        last_tokens: np.ndarray,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ):
        """Fill ``last_tokens`` in place for a batch of short words. Vectorized form of :meth:`_last_tokens`."""
        states = np.zeros(len(starts), np.int64)
        for depth in range(lengths.max(initial=0)):
            is_active = lengths > depth
            starts = starts[is_active]
            lengths = lengths[is_active]
            positions = starts + depth
            states = self._next_states(states[is_active], symbols[positions])
            tokens = self._longest_match[states]
            while len(positions):
                last_tokens[positions] = tokens
                has_predecessor = self._sizes[tokens] <= depth
                positions = positions[has_predecessor]
                tokens = tokens[has_predecessor]
                is_incompatible = (
                    self._are_compatible(
                        last_tokens[positions - self._sizes[tokens]], tokens
                    )
                    == 0
                )
                positions = positions[is_incompatible]
                tokens = self._shorter_match[tokens[is_incompatible]]

    def _next_state(self, state: int, symbol: int) -> int:
        return self._states[
            _longest_suffix(self._spellings[state] + bytes([symbol]), self._states)
        ]

    def _is_compatible(self, left: int, right: int) -> bool:
        return self._stay_apart(left, right, len(self._merge_ranks))

    def _stay_apart(self, left: int, right: int, rank: int) -> bool:
        """Return whether BPE forms both adjacent tokens with no merge before ``rank`` crossing their boundary.

        Their merges are undone in reverse order. No pair spanning the boundary may take priority over
        the merge that consumed one of its tokens. Ties in rank go to the leftmost merge.
        """
        while self._merge_ranks.get((left, right), rank) >= rank:
            left_rank, _, left_tail = self._origins[left]
            right_rank, right_head, _ = self._origins[right]
            if left_rank > right_rank:
                rank, left = left_rank, left_tail
            elif right_rank >= 0:
                rank, right = right_rank + 1, right_head
            else:
                return True
        return False


class _VectorizedCache:
    """Applies a function of two non-negative integers element-wise, memoized in a fixed-size cache."""

    def __init__(self, function: Callable[[int, int], int]):
        self._function = function
        self._entries = np.full((1 << _CACHE_BITS, 2), -1)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        slots = hashes_to_buckets(mix_hashes(keys.view(np.uint64)), _CACHE_BITS)
        entries = self._entries.take(slots, axis=0)
        if len(misses := np.flatnonzero(entries[:, 0] != keys)):
            missing_keys, inverse = np.unique(keys[misses], return_inverse=True)
            computed = np.array(
                [
                    (key, self._function(*divmod(key, 1 << 32)))
                    for key in missing_keys.tolist()
                ]
            )
            entries[misses] = self._entries[slots[misses]] = computed[inverse]
        return entries[:, 1]


def symbols_to_bytes(symbols: str) -> bytes:
    """Convert a string of byte-level symbols to the bytes it represents."""
    return symbols.translate(_NON_PRINTABLE_BYTES).encode("latin-1")


def _longest_suffix(text: bytes, candidates: Container[bytes]) -> bytes:
    while text and text not in candidates:
        text = text[1:]
    return text


# Byte-level vocabularies map visible Latin-1 bytes to themselves, and the rest to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = dict(
    enumerate(
        (byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()),
        0x100,
    )
)
