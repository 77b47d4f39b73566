"""Array-backed cache of tokenizer output for short pieces of text, with vectorized batch lookups."""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from claimloom.llm.arrays import BYTE_PREFIX_MASKS, flatten, sliding_uint64_view

# Bytes of token id storage reserved per piece, enough for six ids on average.
_ID_BYTES = 24
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def _compute_cache_keys(pieces: pa.Array) -> np.ndarray:
    """Return keys as two uint64 rows: each piece's inlined bytes and length, or its 128-bit hash if it is too long."""
    data, offsets = flatten(pieces)
    words = sliding_uint64_view(data, "<")
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    keys = np.empty((2, len(pieces)), np.uint64)
    keys[0] = words[starts] & BYTE_PREFIX_MASKS.take(lengths, mode="clip")
    keys[1] = lengths.view(np.uint64) << 56
    multiword = np.flatnonzero(lengths > 8)
    keys[1][multiword] |= words[starts.take(multiword) + 8] & BYTE_PREFIX_MASKS.take(
        lengths.take(multiword) - 8, mode="clip"
    )
    oversized = multiword[lengths.take(multiword) > 15]
    digests = b"".join(
        map(xxh3_128_digest, pieces.take(oversized).to_numpy(zero_copy_only=False))
    )
    keys[:, oversized] = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
    return keys


class PieceCache:
    """Open-addressing hash table that caches the token ids of up to ``capacity`` pieces.

    When the cache is full, the newer half is evicted, since frequent pieces tend to be inserted early.
    """

    def __init__(self, capacity: int):
        # Each slot holds an entry index. Entry 0 is reserved as the sentinel for an empty slot.
        self._slot_bits = (2 * capacity + 1).bit_length()
        self._size = 1
        self._slots = np.zeros(1 << self._slot_bits, np.int32)
        self._keys = np.zeros((2, capacity + 1), np.uint64)
        self._offsets = np.zeros(capacity + 2, np.int64)
        self._ids = np.zeros(capacity * _ID_BYTES, np.uint8)

    def recall(self, pieces: pa.Array) -> pa.Array:
        """Return the cached token ids for each piece, or null on a cache miss."""
        keys = _compute_cache_keys(pieces)
        slots = self._first_slots(keys)
        entries = self._slots.take(slots).astype(np.intp)
        unmatched = np.flatnonzero(self._differ(entries, keys))
        while len(unmatched := unmatched[entries.take(unmatched) > 0]):
            slots[unmatched] += 1
            entries[unmatched] = self._slots.take(slots.take(unmatched), mode="wrap")
            unmatched = unmatched[
                self._differ(entries.take(unmatched), keys[:, unmatched])
            ]
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._ids)]
        return pa.Array.from_buffers(pa.large_binary(), self._size, buffers).take(
            pa.array(entries, mask=entries == 0)
        )

    def add(self, pieces: pa.Array, ids: pa.Array) -> None:
        """Cache the token ids of distinct, uncached pieces, up to the available capacity."""
        (data, offsets), first, used = (
            flatten(ids),
            self._size,
            self._offsets[self._size],
        )
        count = min(
            np.count_nonzero(used + offsets[1:] <= len(self._ids)),
            self._keys.shape[1] - first,
        )
        self._size, entries = first + count, np.arange(first, first + count)
        self._keys[:, entries], self._offsets[entries + 1] = (
            _compute_cache_keys(pieces[:count]),
            used + offsets[1 : count + 1],
        )
        self._ids[used : used + offsets[count]] = data[: offsets[count]]
        if count < len(pieces):
            self._size -= self._size // 2
            self._slots.fill(0)
            entries = np.arange(1, self._size)
        self._place(entries)

    def _place(self, entries: np.ndarray) -> None:
        """Insert entries into the hash table, resolving collisions by linear probing."""
        slots = self._first_slots(self._keys[:, entries])
        while len(entries):
            is_free = self._slots.take(slots) == 0
            self._slots[slots[is_free]] = entries[is_free]
            is_pending = self._slots.take(slots) != entries
            entries = entries[is_pending]
            slots = (slots[is_pending] + 1) % len(self._slots)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        product = keys[0] * _HASH_MULTIPLIER
        return (
            (product ^ product >> 32 ^ keys[1]) * _HASH_MULTIPLIER
            >> 64 - self._slot_bits
        ).view(np.int64)

    def _differ(self, entries: np.ndarray, keys: np.ndarray) -> np.ndarray:
        return (self._keys[0].take(entries) != keys[0]) | (
            self._keys[1].take(entries) != keys[1]
        )
