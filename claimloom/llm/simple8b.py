"""Simple-8b encoding of 32-bit ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top four bits of each 64-bit word are a selector that specifies how many equal-width slots the 60-bit payload has.
A slot stores an id plus one. A zero slot is an escape: its id is stored in a separate array, so that a rare, large
id does not widen the neighbouring slots. Words never span blocks, and the offsets of each block's first word
and first escape are stored, so any range of blocks can be decoded independently.
"""

from typing import NamedTuple

import numpy as np

from claimloom.llm.arrays import lengths_to_offsets

BLOCK_IDS = 1024
# Slots per word and bits per slot, indexed by selector. The first two selectors encode runs of escapes.
SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SLOT_BITS = 60 // SLOTS


class PackedIds(NamedTuple):
    """An encoded sequence of ``size`` ids. Both offset arrays have one entry per block, plus an end offset."""

    size: int
    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the ids in ``[start, stop)``. Words with the same selector are unpacked together."""
        stop = self.size if stop is None else stop
        start_block = start // BLOCK_IDS
        stop_block = -(-stop // BLOCK_IDS)
        words = self.words[
            self.word_offsets[start_block] : self.word_offsets[stop_block]
        ]
        selectors = (words >> 60).astype(np.intp)
        slot_offsets = lengths_to_offsets(SLOTS[selectors])
        slots = np.zeros(slot_offsets[-1], "<u4")
        for word_indices, n_slots, bits in _group_by_selector(selectors):
            payloads = words.take(word_indices)
            starts = slot_offsets.take(word_indices)
            for slot in range(n_slots):
                slots[slot:][starts] = payloads >> slot * bits & (1 << bits) - 1
        escape_indices = np.flatnonzero(slots == 0)
        slots -= 1
        slots[escape_indices] = self.escapes[
            self.escape_offsets[start_block] : self.escape_offsets[stop_block]
        ]
        return slots[start - start_block * BLOCK_IDS : stop - start_block * BLOCK_IDS]


def pack(ids: np.ndarray) -> PackedIds:
    """Encode unsigned 32-bit ids. The last block is zero-padded."""
    padded = np.pad(ids.astype(np.uint32, copy=False), (0, -len(ids) % BLOCK_IDS))
    escape_dtype = np.dtype("<u2" if padded.max(initial=0) < 1 << 16 else "<u4")
    fits_slot = padded < _choose_escape_threshold(padded, 8 * escape_dtype.itemsize)
    slots = (padded + 1) * fits_slot
    escape_indices = np.flatnonzero(~fits_slot)

    best_selectors = _choose_selectors(slots.reshape(-1, BLOCK_IDS)).ravel()
    word_starts = _find_word_starts(best_selectors)
    selectors = best_selectors.take(word_starts)
    words = selectors.astype("<u8") << 60
    for word_indices, n_slots, bits in _group_by_selector(selectors):
        starts = word_starts.take(word_indices)
        payloads = words.take(word_indices)
        for slot in range(n_slots):
            payloads |= slots[slot:].take(starts).astype(np.uint64) << slot * bits
        words[word_indices] = payloads

    block_starts = np.arange(0, len(padded) + 1, BLOCK_IDS)
    offsets = np.searchsorted(word_starts, block_starts), np.searchsorted(
        escape_indices, block_starts
    )
    return PackedIds(
        len(ids), *offsets, words, padded[escape_indices].astype(escape_dtype)
    )


def _group_by_selector(selectors: np.ndarray) -> list[tuple[np.ndarray, int, int]]:
    """Return (word indices, slots per word, bits per slot) for each selector in use that has a payload."""
    in_use = np.flatnonzero(np.bincount(selectors, minlength=len(SLOTS)) * SLOT_BITS)
    return [
        (
            np.flatnonzero(selectors == selector),
            int(SLOTS[selector]),
            int(SLOT_BITS[selector]),
        )
        for selector in in_use.tolist()
    ]


def _choose_escape_threshold(ids: np.ndarray, escape_bits: int) -> int:
    """Return the escape threshold for the maximum slot width that minimizes the estimated size of slots and escapes."""

    def estimate_size(bits: int) -> float:
        return (
            len(ids) * 64 / (60 // bits)
            + np.count_nonzero(ids >= (1 << bits) - 1) * escape_bits
        )

    return (1 << min((8, 10, 12, 15, 20, 30), key=estimate_size)) - 1


def _choose_selectors(blocks: np.ndarray) -> np.ndarray:
    """For each start position, choose the densest selector that fits the values without crossing a block boundary."""
    best_selectors = np.full(blocks.shape, len(SLOTS) - 1, np.uint8)
    for n_slots, bits in zip(
        SLOTS[-2::-1].tolist(), SLOT_BITS[-2::-1].tolist(), strict=True
    ):
        fits, window_size = blocks < 1 << bits, 1
        while window_size < n_slots:
            step = min(window_size, n_slots - window_size)
            fits = fits[:, :-step] & fits[:, step:]
            window_size = window_size + step
        if not fits.any():
            break
        # If a selector fits, so do all with fewer, wider slots, so counting those that fit identifies the best.
        best_selectors[:, : fits.shape[1]] -= fits.view(np.uint8)
    return best_selectors


def _find_word_starts(best_selectors: np.ndarray) -> np.ndarray:
    """Return the start position of each word under greedy packing, vectorized across blocks."""
    is_start = np.zeros(len(best_selectors), bool)
    positions = np.arange(0, len(best_selectors), BLOCK_IDS)
    while len(positions):
        is_start[positions] = True
        positions = positions + SLOTS.take(best_selectors.take(positions))
        positions = positions[positions & BLOCK_IDS - 1 != 0]
    return np.flatnonzero(is_start)
