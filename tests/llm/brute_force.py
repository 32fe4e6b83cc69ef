"""Brute-force reference implementations of the corpus operators."""

import os
import re
from collections.abc import Iterable, Mapping
from functools import cache
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import xxhash
from tokenizers import Tokenizer


def simhash(weighted_terms: Iterable[tuple[str, int]]) -> int:
    """Compute the unsigned 64-bit SimHash, setting each bit whose weighted sum is positive."""
    terms = list(weighted_terms)
    hashes = np.array(
        [xxhash.xxh64_intdigest(term.encode(), 42) for term, _ in terms], np.uint64
    )
    signs = (
        2
        * (hashes[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)).astype(int)
        - 1
    )
    bit_sums = np.array([weight for _, weight in terms], int) @ signs
    return sum(1 << bit for bit in range(64) if bit_sums[bit] > 0)


def word_ngrams(words: list[str], n: int) -> list[str]:
    """Return all word n-grams. Non-empty input shorter than ``n`` gives a single n-gram of all its words."""
    return [
        " ".join(words[start : start + n])
        for start in range(max(len(words) - n + 1, bool(words)))
    ]


def shingle_fingerprint(text: str | None) -> int:
    """Compute the SimHash of four-word shingles used for near-duplicate detection."""
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )
    return simhash((shingle, 1) for shingle in word_ngrams(words, 4))


def near_duplicate_components(
    fingerprints: Mapping[int, int], radius: int
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component, linking fingerprints within Hamming ``radius``."""
    ids = sorted(fingerprints)
    values = np.array([fingerprints[doc_id] for doc_id in ids], np.uint64)
    components = np.full(len(ids), -1)
    for root in range(len(ids)):
        stack = [root] if components[root] < 0 else []
        while stack:
            neighbours = np.flatnonzero(
                (np.bitwise_count(values ^ values[stack.pop()]) <= radius)
                & (components < 0)
            )
            components[neighbours] = root
            stack.extend(neighbours)
    return {
        doc_id: ids[component]
        for doc_id, component in zip(ids, components, strict=True)
    }


def find_pii_spans(text: str) -> list[tuple[str, int, int]]:
    """Find the base PII spans using simple backtracking regexes."""

    def digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def is_valid_card(value: str) -> bool:
        doubled = "".join(str(2 * digit) for digit in digits(value)[-2::-2])
        return (
            16 <= len(digits(value)) <= 19
            and (sum(digits(value)[::-2]) + sum(digits(doubled))) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def exact_knn(
    vectors: Mapping[int, list[float]], queries: Iterable[int], k: int
) -> dict[int, list[tuple[int, float]]]:
    """Return each query's top ``k`` (ID, inner product) pairs, excluding itself. Ties go to the smaller ID."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    neighbours = {}
    for query in queries:
        scores = (matrix * np.array(vectors[query], float)).sum(axis=1)
        top_k = [
            row for row in np.lexsort((ids, -scores))[: k + 1] if ids[row] != query
        ][:k]
        neighbours[query] = list(
            zip(ids[top_k].tolist(), scores[top_k].tolist(), strict=True)
        )
    return neighbours


def best_fit_loads(lengths: Iterable[int], capacity: int) -> list[int]:
    """Return the sorted sequence lengths produced by best-fit decreasing bin packing."""
    loads = []
    for length in sorted(lengths, reverse=True):
        if candidates := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    return sorted(loads)


@cache
def library_tokenizer() -> Tokenizer:
    """Load the default vocabulary with the ``tokenizers`` library."""
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def reference_token_ids(texts: Iterable[str | None]) -> list[list[int]]:
    """Encode each text to token IDs with the reference tokenizer."""
    return [
        library_tokenizer().encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


def pack_uint32(ids: list[int]) -> bytes:
    """Serialize IDs as little-endian unsigned 32-bit integers."""
    return np.array(ids, "<u4").tobytes()
