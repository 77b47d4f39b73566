"""Deep-shallow suffix sorting (Manzini and Ferragina, "Engineering a lightweight suffix array construction", 2004).

Multikey quicksort orders the suffixes by their first few bytes. Groups that are still tied usually share a long
prefix and are sorted with a blind trie, which fully compares each suffix with only one other. Both steps are
vectorized across groups with NumPy.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from claimloom.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    sliding_uint64_view,
)

SHALLOW_DEPTH = 24
_BYTES_PER_COMPARISON = 1 << 20
_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


def sort_suffixes(
    text: np.ndarray,
    starts: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    shallow_depth: int = SHALLOW_DEPTH,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes, within each run of equal ``buckets``.

    Returns the sort order and a mask marking the sorted positions whose suffix differs from the previous one or
    starts a bucket. Every suffix must have at least ``depth`` bytes.
    """
    order = np.arange(len(starts))
    is_run_start = np.ones(len(starts), bool)
    words = sliding_uint64_view(text, ">")
    depth_limit = min(shallow_depth, depth)
    offsets, sizes = _multikey_quicksort(
        words, starts, order, *find_runs(buckets), depth_limit
    )
    if len(offsets):
        positions = concat_ranges(offsets, sizes)
        ranks = _BlindTries(text, starts[order[positions]], sizes, depth).ranks()
        by_rank = np.argsort(ranks, kind="stable")
        order[positions], is_run_start[positions] = order[
            positions[by_rank]
        ], run_start_mask(ranks[by_rank])
    return order, is_run_start


def _multikey_quicksort(
    words: np.ndarray,
    starts: np.ndarray,
    order: np.ndarray,
    offsets: np.ndarray,
    sizes: np.ndarray,
    depth_limit: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each group of ``order`` in place, eight bytes at a time; return the groups still tied at ``depth_limit``."""
    depths = np.zeros(len(offsets), np.int64)
    tied_groups = [np.empty((2, 0), np.int64)]
    rng = np.random.default_rng(0)
    while len(offsets):
        is_deep = (sizes > 1) & (depths + 8 > depth_limit)
        is_active = (sizes > 1) & (depths + 8 <= depth_limit)
        tied_groups.append(np.stack([offsets[is_deep], sizes[is_deep]]))
        offsets = offsets[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]

        positions = concat_ranges(offsets, sizes)
        suffixes = order.take(positions)
        keys = words[starts.take(suffixes) + depths.repeat(sizes)].astype(np.uint64)
        pivots = keys.take(
            lengths_to_offsets(sizes)[:-1] + rng.integers(1 << 62) % sizes
        ).repeat(sizes)
        partition_ids = (
            np.arange(0, 3 * len(offsets), 3).repeat(sizes)
            + (keys >= pivots)
            + (keys > pivots)
        )
        order[positions] = suffixes.take(np.argsort(partition_ids, kind="stable"))

        # Three-way partition around each group's pivot; only the equal partition advances to the next word.
        partition_sizes = np.bincount(
            partition_ids, minlength=3 * len(offsets)
        ).reshape(-1, 3)
        offsets = np.column_stack(
            [
                offsets,
                offsets + partition_sizes[:, 0],
                offsets + sizes - partition_sizes[:, 2],
            ]
        ).ravel()
        sizes = partition_sizes.ravel()
        depths = np.column_stack([depths, depths + 8, depths]).ravel()
    return tuple(np.concatenate(tied_groups, axis=1))


class _BlindTries:
    """One binary Patricia trie per group of suffixes. A node stores only the index of the bit it tests.

    Inserting suffix ``i`` creates node ``i``, with edges ``2 * i`` and ``2 * i + 1``; root edges are stored after all
    node edges. An edge stores a node index, or ``~i`` for the leaf of suffix ``i``.
    """

    def __init__(
        self, text: np.ndarray, starts: np.ndarray, sizes: np.ndarray, depth: int
    ):
        n_suffixes = len(starts)
        group_offsets = lengths_to_offsets(sizes)[:-1]
        self._text = text
        self._starts = starts
        self._prefixes = sliding_window_view(text, depth)
        self._all_bits = 8 * depth
        self._edges = np.concatenate(
            [np.zeros(2 * n_suffixes, np.int64), ~group_offsets]
        )
        self._root_edge = np.arange(2 * n_suffixes, len(self._edges)).repeat(sizes)
        self._tested_bit = np.zeros(n_suffixes, np.int64)
        self._leaf = np.arange(n_suffixes)

        # Match each insert batch to the current trie size, so few suffixes contend for the same edge.
        index_in_group = np.arange(n_suffixes) - group_offsets.repeat(sizes)
        batch_size = 1
        while batch_size < sizes.max():
            pending = np.flatnonzero(
                (index_in_group >= batch_size) & (index_in_group < 2 * batch_size)
            )
            while len(pending):
                pending = self._insert(pending)
            batch_size *= 2

    def ranks(self) -> np.ndarray:
        """Return the left-to-right rank of each suffix's leaf among all leaves. Equal suffixes share a leaf."""
        frontier = self._edges[2 * len(self._starts) :]
        while (is_node := frontier >= 0).any():
            positions = lengths_to_offsets(1 + is_node)[:-1][is_node]
            nodes = frontier[is_node]
            frontier = frontier.repeat(1 + is_node)
            frontier[positions], frontier[positions + 1] = (
                self._edges[2 * nodes],
                self._edges[2 * nodes + 1],
            )
        ranks = np.zeros(len(self._starts), np.int64)
        ranks[~frontier] = np.arange(len(frontier))
        return ranks[self._leaf]

    def _insert(self, suffixes: np.ndarray) -> np.ndarray:
        """Insert one suffix per edge that needs splitting, and return the conflicting suffixes to retry."""
        nearest = ~self._edges[
            self._descend(suffixes, np.full(len(suffixes), self._all_bits))
        ]
        bits = self._first_difference(suffixes, nearest)
        is_equal = bits == self._all_bits
        self._leaf[suffixes[is_equal]] = nearest[is_equal]
        suffixes = suffixes[~is_equal]
        bits = bits[~is_equal]

        edges = self._descend(suffixes, bits)
        subtrees = self._edges[edges]
        self._edges[edges] = suffixes
        is_inserted = self._edges[edges] == suffixes
        nodes = suffixes[is_inserted]
        bits = bits[is_inserted]
        branches = self._bit(nodes, bits)
        self._tested_bit[nodes] = bits
        self._edges[2 * nodes + branches], self._edges[2 * nodes + 1 - branches] = (
            ~nodes,
            subtrees[is_inserted],
        )
        return suffixes[~is_inserted]

    def _descend(self, suffixes: np.ndarray, bit_limits: np.ndarray) -> np.ndarray:
        """Return the first edge on each suffix's path leading to a leaf or a node testing a bit at or past its limit."""
        edges = self._root_edge[suffixes]
        active = np.arange(len(suffixes))
        while len(active):
            nodes = self._edges[edges[active]]
            bits = self._tested_bit[nodes]
            can_descend = (nodes >= 0) & (bits < bit_limits[active])
            active = active[can_descend]
            edges[active] = 2 * nodes[can_descend] + self._bit(
                suffixes[active], bits[can_descend]
            )
        return edges

    def _bit(self, suffixes: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return self._text[self._starts[suffixes] + (bits >> 3)] >> 7 - (bits & 7) & 1

    def _first_difference(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index of the first differing bit of each suffix pair, or the total bit count if they are equal."""
        bits = np.empty(len(left), np.int64)
        chunk_size = 1 + 8 * _BYTES_PER_COMPARISON // self._all_bits
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(left), chunk_size)
        ):
            differences = (
                self._prefixes[self._starts[left[chunk]]]
                ^ self._prefixes[self._starts[right[chunk]]]
            )
            byte_offsets = (differences != 0).argmax(axis=1)
            diff_bytes = differences[np.arange(len(byte_offsets)), byte_offsets]
            bits[chunk] = np.where(
                diff_bytes,
                8 * byte_offsets + _LEADING_ZEROS[diff_bytes],
                self._all_bits,
            )
        return bits
