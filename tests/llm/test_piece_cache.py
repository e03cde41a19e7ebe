"""Test that the pre-token cache returns correct values regardless of slot collisions."""

import pickle

from hypothesis import given
from hypothesis import strategies as st

from shelfkin.llm.piece_cache import MAX_PIECE_BYTES, PieceCache

PIECES = st.builds(
    bytes.ljust,
    st.sampled_from([b"\0", b"\1", b"a", b"a "]),
    st.integers(1, 40),
    st.just(b"\0"),
)


def doubled(pieces):
    return [piece * 2 for piece in pieces]


@given(
    st.lists(st.lists(PIECES, max_size=6), max_size=6), st.sampled_from([1, 3, 1000])
)
def test_returns_correct_values_for_null_bytes_long_pieces_and_collisions(
    batches, n_slots
):
    cache = PieceCache(n_slots)
    for pieces in batches * 2:
        assert cache.values(pieces, doubled) == doubled(pieces)


def test_computes_only_cache_misses():
    cache = PieceCache(8)
    misses = []
    oversized_piece = b"x" * (MAX_PIECE_BYTES + 1)
    for _ in range(2):
        cache.values(
            [b"short", oversized_piece], lambda pieces: misses.extend(pieces) or pieces
        )
    assert misses == [b"short", oversized_piece, oversized_piece]


def test_pickled_cache_is_small_and_usable():
    pickled = pickle.dumps(PieceCache(1_000_000))
    assert len(pickled) < 200
    assert pickle.loads(pickled).values([b"a"], doubled) == [b"aa"]
