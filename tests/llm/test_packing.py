"""Tests for packing documents into token sequences."""

import zlib
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import queries
from quayside.llm.bpe import BytePairCodec
from quayside.llm.packing import assemble_sequences, best_fit_decreasing, pack_documents
from tests.llm.brute_force import best_fit_loads, reference_token_ids, pack_uint32
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import assert_rows


def expected_pieces(documents, capacity):
    for (doc_id, _), token_ids in zip(
        documents, reference_token_ids(text for _, text in documents), strict=True
    ):
        token_ids = [*token_ids, 2]
        for start in range(0, len(token_ids), capacity):
            piece = token_ids[start : start + capacity]
            yield doc_id, start, len(piece), zlib.crc32(pack_uint32(piece)), len(
                token_ids
            )


def validate_sequence_loads(placements):
    """Assert that (sequence, offset, length) placements are contiguous and return the sorted sequence lengths."""
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    return sorted(loads.values())


def get_sequence_loads(pieces):
    return validate_sequence_loads(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.integers(1, 33).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=60)
        )
    )
)
def test_segment_tree_matches_naive_best_fit(case):
    capacity, lengths = case
    placements = zip(*best_fit_decreasing(lengths, capacity), lengths, strict=True)
    assert validate_sequence_loads(placements) == best_fit_loads(lengths, capacity)


def test_every_token_is_packed_once_with_little_padding(spark, small_dir, texts):
    pieces = queries.pack_corpus(spark, small_dir).collect()
    assert_rows(
        [piece[:5] for piece in pieces], expected_pieces(list(texts.items()), 4096)
    )
    loads = get_sequence_loads(pieces)
    assert max(loads) == 4096 and sum(loads) > 0.99 * 4096 * len(loads)


def test_packing_edge_case_rows_and_oversized_groups_is_independent_of_partitioning(
    odd,
):
    codec = BytePairCodec()
    pieces = pack_documents(odd, codec, capacity=1000, group_size=4).collect()
    assert_rows([piece[:5] for piece in pieces], expected_pieces(EDGE_CASE_TEXTS, 1000))
    assert max(get_sequence_loads(pieces)) == 1000 and all(
        zlib.crc32(piece.ids) == piece.ids_crc32 for piece in pieces
    )
    assert_rows(
        pack_documents(odd.repartition(3), codec, capacity=1000, group_size=4), pieces
    )
    assert pack_documents(odd.limit(0), codec).collect() == []


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(corpus):
    ((a,),) = reference_token_ids(["a"])
    pieces_df = pack_documents(
        corpus("a a a a", "a a a", ""), BytePairCodec(), capacity=7
    )
    assert_rows(
        assemble_sequences(pieces_df, capacity=7, pad_id=9).drop("sequence_id"),
        [
            (pack_uint32([a, a, a, a, 2, 2, 9]), 6, [0, 5]),
            (pack_uint32([a, a, a, 2]), 4, [0]),
        ],
    )
