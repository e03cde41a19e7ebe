"""Per-worker cache of encoded pre-tokens, backed by a fixed-size array."""

from collections.abc import Callable, Iterable, Sequence

import numpy as np

MAX_PIECE_BYTES = 30
MAX_VALUE_BYTES = 48
# NumPy strips trailing null bytes, so pieces are stored with their length and values end with this terminator.
_TERMINATOR = b"\x01"
_ENTRY_DTYPE = np.dtype(
    [
        ("size", "u1"),
        ("piece", f"S{MAX_PIECE_BYTES}"),
        ("value", f"S{MAX_VALUE_BYTES + len(_TERMINATOR)}"),
    ]
)


class PieceCache:
    """Direct-mapped cache with 80-byte slots. A collision evicts the existing entry. A pickled copy is empty."""

    def __init__(self, n_slots: int):
        self._entries = np.zeros(n_slots, _ENTRY_DTYPE)

    def __reduce__(self) -> tuple:
        return PieceCache, (len(self._entries),)

    def values(
        self, pieces: Sequence[bytes], compute: Callable[[list[bytes]], Iterable[bytes]]
    ) -> list[bytes]:
        """Return the value of each piece, calling `compute` on cache misses. Oversized entries are never cached."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        slots = np.fromiter(map(hash, pieces), np.int64, len(pieces)) % len(
            self._entries
        )
        cached = self._entries.take(slots)
        results = [value[:-1] for value in cached["value"].tolist()]
        is_miss = (cached["size"] != sizes) | (
            cached["piece"] != np.array(pieces, _ENTRY_DTYPE["piece"])
        )
        if miss_indices := is_miss.nonzero()[0].tolist():
            missing_pieces = [pieces[index] for index in miss_indices]
            for index, piece, value in zip(
                miss_indices, missing_pieces, compute(missing_pieces)
            ):
                results[index] = value
                if len(piece) <= MAX_PIECE_BYTES and len(value) <= MAX_VALUE_BYTES:
                    self._entries[slots[index]] = len(piece), piece, value + _TERMINATOR
        return results
