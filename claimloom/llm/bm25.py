"""BM25 retrieval within one shard of a corpus, using corpus-wide term statistics.

A term is a run of letters and digits, with A-Z lowercased; every non-ASCII character counts as a letter.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from claimloom.llm.arrays import (
    BYTE_PREFIX_MASKS,
    as_binary,
    rebatch_by_size,
    run_start_mask,
    flatten,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    sliding_uint64_view,
)
from claimloom.llm.documents import Batches, map_batches

K1, B = 1.2, 0.75
# Document frequencies are counted per slot (the top bits of a term's hash), which fixes the table size at 8 MiB.
SLOT_BITS = 20
_COUNTERS_PER_ROW = 1 << 10
TERM_BYTES = 8
# A posting packs the document's index within its batch into the low bits and the term hash into the rest.
_DOC_BITS = 22
_DOC_MASK = (1 << _DOC_BITS) - 1
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
# Hashing is vectorized, eight bytes at a time; the few terms longer than this are hashed individually.
_LONG_TERM_BYTES = 64
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# A term in more than 1 / _COMMON_TERM of the documents is faster to add as a dense row than as a posting list.
_COMMON_TERM, _ROW_CELLS = 24, 1 << 23
# Weights are quantized by rounding up to one of _LEVELS levels, so the sum over 64 terms fits in 16 bits.
_LEVELS, _MOST_LEVELS = 1022, (1 << 16) - 1
# Above this many candidates, scoring all documents is faster than looking up each candidate.
_FEW_TEXTS = 16
_TERMS_PER_STEP = 1 << 15
_POSTINGS_PER_STEP = 1 << 18
# Each query has a fixed overhead per index, so indexes are as large as comfortably fits in worker memory.
INDEX_POSTINGS, INDEX_TEXTS = 1 << 22, 1 << 16
# Index arrays are split across this many rows to keep each row small.
INDEX_ROWS = 256
INDEX_COLUMNS = {
    "keys": np.int64,
    "terms": np.uint64,
    "sizes": np.int32,
    "docs": np.uint16,
    "weights": np.float32,
}


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts and return a flat array of 64-bit term hashes with per-text offsets."""
    data, offsets = flatten(
        pc.binary_join_element_wise(b"", texts.cast(pa.binary()), b"", b" ")
    )
    normalized = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    edges = np.flatnonzero(run_start_mask(normalized != 0))[1:]
    starts = edges[::2].copy()
    lengths = edges[1::2] - edges[::2]
    words = sliding_uint64_view(normalized, "<")

    def mix_hash(
        positions: np.ndarray, remaining: np.ndarray, state: np.ndarray | int
    ) -> np.ndarray:
        product = (
            words[positions] & BYTE_PREFIX_MASKS.take(remaining, mode="clip") ^ state
        ) * _HASH_MULTIPLIER
        return (product ^ product >> 32) * _HASH_MULTIPLIER

    hashes = mix_hash(starts, lengths, 0)
    pending = np.flatnonzero(lengths > 8)
    bytes_hashed = 8
    while len(pending) and bytes_hashed < _LONG_TERM_BYTES:
        remaining = lengths.take(pending) - bytes_hashed
        hashes[pending] = mix_hash(
            starts.take(pending) + bytes_hashed, remaining, hashes.take(pending)
        )
        pending = pending[remaining > 8]
        bytes_hashed = bytes_hashed + 8
    for term in pending.tolist():
        hashes[term] = xxh3_64_intdigest(
            normalized[starts[term] : starts[term] + lengths[term]]
        )
    return hashes, np.searchsorted(starts, offsets)


def _build_postings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted, packed (term, document) postings, their term frequencies, and the document lengths."""
    occurrences, offsets = hash_terms(texts)
    lengths = np.diff(offsets)
    occurrences &= ~np.uint64(_DOC_MASK)
    occurrences |= np.arange(len(texts), dtype=np.uint64).repeat(lengths)
    occurrences.sort()
    run_starts, frequencies = find_runs(occurrences)
    return occurrences.take(run_starts), frequencies, lengths


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - SLOT_BITS).view(np.int64)


@dataclass(frozen=True)
class CorpusStatistics:
    """Document, term and byte counts for a corpus, plus document frequencies by term slot."""

    documents: int
    terms: int
    text_bytes: int
    frequencies: np.ndarray

    @cached_property
    def idf(self) -> np.ndarray:
        """The inverse document frequency by slot, which is always positive."""
        return np.log(
            (self.documents + 1) / (self.frequencies.clip(max=self.documents) + 0.5)
        ).astype(np.float32)

    @cached_property
    def _draws(self) -> np.ndarray:
        """Two deterministic exponential samples per slot, biased low for rare terms, with the slot in the low bits.

        A term that occurs in only one document cannot link two documents, so it sorts last.
        """
        samples = (
            np.random.default_rng(0).standard_exponential(
                (2, len(self.idf)), np.float32
            )
            / self.idf**2
        )
        samples[:, self.frequencies < 2] = np.inf
        return samples.view(np.int32).astype(np.int64) << SLOT_BITS | np.arange(
            len(self.idf)
        )

    def key_terms(self, queries: pa.Array, draw_index: int) -> np.ndarray:
        """Return each query's weighted MinHash: a term slot whose collision rate reflects the queries' term overlap."""
        hashes, offsets = _read_queries(queries)
        keys = np.zeros(len(queries), np.int64)
        has_terms = np.diff(offsets) > 0
        keys[has_terms] = np.minimum.reduceat(
            self._draws[draw_index].take(_slots(hashes)), offsets[:-1][has_terms]
        )
        return np.where(has_terms, keys % (1 << SLOT_BITS), -1)

    def weights(
        self, postings: np.ndarray, frequencies: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each posting's contribution to its document's BM25 score for a query containing the term."""
        length_norm = (
            K1 * (1 - B + B * lengths * (self.documents / max(self.terms, 1)))
        ).astype(np.float32)
        docs = (postings & _DOC_MASK).view(np.int64)
        frequencies = frequencies.astype(np.float32)
        return self.idf.take(_slots(postings)) * (
            frequencies * (K1 + 1) / (frequencies + length_norm.take(docs))
        )

    def queries(self, texts: pa.Array, query_terms: int | None) -> pa.Array:
        """Return the hashes of each text's ``query_terms`` highest-weighted terms, or all of them if None.

        Only terms that may also occur in another document are considered.
        """
        postings, frequencies, lengths = _build_postings(texts)
        shared = np.flatnonzero(self.frequencies.take(_slots(postings)) > 1)
        postings = postings.take(shared)
        frequencies = frequencies.take(shared)
        docs = (postings & _DOC_MASK).view(np.int64)
        weights = self.weights(postings, frequencies, lengths)
        counts = np.bincount(docs, minlength=len(texts))
        query_lengths = counts if query_terms is None else counts.clip(max=query_terms)
        # Packing the index into the low bits preserves tie order with a plain sort, far faster than a stable sort.
        by_weight = (
            np.sort(
                weights.view(np.int32).astype(np.int64) << 32 | np.arange(len(docs))
            )
            & (1 << 32) - 1
        )
        by_doc = np.argsort(
            docs.astype(np.min_scalar_type(len(texts))).take(by_weight), kind="stable"
        )
        top_indices = by_weight.take(
            by_doc.take(concat_ranges(counts.cumsum() - query_lengths, query_lengths))
        )
        return as_binary(
            postings.take(top_indices) & ~np.uint64(_DOC_MASK),
            lengths_to_offsets(query_lengths),
        )


def _read_queries(queries: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten(queries)
    return data.view(np.uint64), offsets // TERM_BYTES


def compute_corpus_statistics(texts: DataFrame) -> CorpusStatistics:
    """Compute statistics over the binary ``text`` column. Each task pre-aggregates and emits many counters per row."""
    num_counters = 3 + (1 << SLOT_BITS)

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(num_counters, np.int64)
        for batch in rebatch_by_size(batches):
            postings, _, lengths = _build_postings(batch["text"])
            counts[:3] += len(batch), lengths.sum(), batch["text"].total_values_length
            counts[3:] += np.bincount(_slots(postings), minlength=1 << SLOT_BITS)
        nonzero = np.flatnonzero(counts)
        run_starts, sizes = find_runs(blocks := nonzero // _COUNTERS_PER_ROW)
        pairs = as_binary(
            np.column_stack([nonzero, counts[nonzero]]).ravel(),
            lengths_to_offsets(2 * sizes),
        )
        yield pa.record_batch({"block": blocks.take(run_starts), "pairs": pairs})

    def sum_counts(batches: Batches) -> Batches:
        counts = np.zeros(num_counters, np.int64)
        for batch in batches:
            np.add.at(
                counts, *flatten(batch["pairs"])[0].view(np.int64).reshape(-1, 2).T
            )
        yield pa.record_batch(
            {"counter": (nonzero := np.flatnonzero(counts)), "amount": counts[nonzero]}
        )

    partial = map_batches(
        texts.select("text"), count_partition, "block long, pairs binary"
    ).repartition("block")
    sums = map_batches(partial, sum_counts, "counter long, amount long").toArrow()
    totals = np.zeros(num_counters, int)
    totals[sums["counter"].to_numpy()] = sums["amount"].to_numpy()
    return CorpusStatistics(*totals[:3].tolist(), totals[3:])


class ShardIndex:
    """An inverted index over one shard. Terms unique to one document are dropped, as they cannot match another."""

    def __init__(self, texts: pa.Array, corpus: CorpusStatistics):
        postings, frequencies, lengths = _build_postings(texts)
        _, sizes = find_runs(postings >> _DOC_BITS)
        shared = np.flatnonzero((sizes > 1).repeat(sizes))
        postings = postings.take(shared)
        frequencies = frequencies.take(shared)

        self._size = len(texts)
        self._term_sizes = sizes[sizes > 1]
        self._term_starts = lengths_to_offsets(self._term_sizes)
        self._terms = np.arange(len(self._term_sizes)).repeat(self._term_sizes)
        self._docs = (postings & _DOC_MASK).view(np.int64)
        self._weights = corpus.weights(postings, frequencies, lengths)
        self._by_doc = np.argsort(
            self._docs.astype(np.min_scalar_type(self._size)), kind="stable"
        )
        self._doc_starts = lengths_to_offsets(
            np.bincount(self._docs, minlength=self._size)
        ).tolist()

    def searches(self, seed: int, query_terms: int) -> Iterator[np.ndarray]:
        """Yield all documents' BM25 scores for progressively longer queries built from the document ``seed``.

        The query starts with its ``query_terms`` highest-weighted terms and quadruples until all terms are used.
        """
        postings = self._by_doc[self._doc_starts[seed] : self._doc_starts[seed + 1]]
        while query_terms < len(postings):
            yield self._scores(
                postings.take(
                    self._weights.take(postings).argpartition(-query_terms)[
                        -query_terms:
                    ]
                )
            )
            query_terms *= 4
        yield self._scores(postings)

    def _scores(self, query_postings: np.ndarray) -> np.ndarray:
        terms = self._terms.take(query_postings)
        hits = concat_ranges(
            self._term_starts.take(terms), self._term_sizes.take(terms)
        )
        return np.bincount(self._docs.take(hits), self._weights.take(hits), self._size)


def build_index_batch(
    keys: np.ndarray, texts: pa.Array, corpus: CorpusStatistics
) -> pa.RecordBatch:
    """Build a full inverted index over texts identified by ``keys``, serialized as rows for :class:`SearchIndex`."""
    if len(texts) > INDEX_TEXTS:
        raise ValueError(f"An index holds at most {INDEX_TEXTS} texts.")
    postings, frequencies, lengths = _build_postings(texts)
    starts, sizes = find_runs(terms := postings & ~np.uint64(_DOC_MASK))
    weights = corpus.weights(postings, frequencies, lengths)
    return _arrays_to_batch(
        keys, terms.take(starts), sizes, postings & _DOC_MASK, weights
    )


def merge_indexes(indexes: Batches) -> Batches:
    """Merge consecutive indexes up to the ``INDEX_TEXTS`` and ``INDEX_POSTINGS`` limits."""
    pending, num_docs, num_postings = [], 0, 0
    for index in map(_batch_to_arrays, indexes):
        keys, *_, weights = index
        if pending and (
            num_docs + len(keys) > INDEX_TEXTS
            or num_postings + len(weights) > INDEX_POSTINGS
        ):
            yield from _iter_single_row_batches(_merge_index_group(pending))
            pending, num_docs, num_postings = [], 0, 0
        pending = [*pending, index]
        num_docs = num_docs + len(keys)
        num_postings = num_postings + len(weights)
    if pending:
        yield from _iter_single_row_batches(_merge_index_group(pending))


def _merge_index_group(indexes: list[list[np.ndarray]]) -> pa.RecordBatch:
    keys, terms, sizes, docs, weights = zip(*indexes, strict=True)
    all_terms = np.sort(np.concatenate(terms))
    all_terms = all_terms[run_start_mask(all_terms)]
    term_maps = [np.searchsorted(all_terms, hashes) for hashes in terms]
    all_sizes = np.zeros(len(all_terms), np.int32)
    for term_ids, size in zip(term_maps, sizes, strict=True):
        all_sizes[term_ids] += size
    write_offsets = lengths_to_offsets(all_sizes)
    doc_offset = np.int64(0)
    all_docs = np.empty(write_offsets[-1], np.uint16)
    all_weights = np.empty(write_offsets[-1], np.float32)
    for part, term_ids in enumerate(term_maps):
        positions = concat_ranges(write_offsets.take(term_ids), sizes[part])
        all_docs[positions], all_weights[positions] = (
            docs[part] + doc_offset,
            weights[part],
        )
        write_offsets[term_ids] += sizes[part]
        doc_offset += len(keys[part])
    return _arrays_to_batch(
        np.concatenate(keys), all_terms, all_sizes, all_docs, all_weights
    )


def _arrays_to_batch(*arrays: np.ndarray) -> pa.RecordBatch:
    columns = {
        name: as_binary(
            np.ascontiguousarray(array, dtype),
            np.arange(INDEX_ROWS + 1) * len(array) // INDEX_ROWS,
        )
        for (name, dtype), array in zip(INDEX_COLUMNS.items(), arrays, strict=True)
    }
    return pa.record_batch(columns)


def _batch_to_arrays(rows: pa.RecordBatch) -> list[np.ndarray]:
    return [flatten(rows[name])[0].view(dtype) for name, dtype in INDEX_COLUMNS.items()]


def _iter_single_row_batches(rows: pa.RecordBatch) -> Batches:
    return (rows[row : row + 1] for row in range(len(rows)))


def _iter_chunk_bounds(
    offsets: np.ndarray, chunk_size: int
) -> Iterator[tuple[int, int]]:
    """Group the items delimited by ``offsets`` into (start, stop) ranges of about ``chunk_size`` elements each."""
    return pairwise(
        [*find_runs(offsets[:-1] // chunk_size)[0].tolist(), len(offsets) - 1]
    )


class SearchIndex:
    """An inverted index loaded from serialized rows, searchable with queries from any shard.

    A query first sums 16-bit quantized weights, which give lower and upper bounds on each score. Only the candidates
    these bounds cannot prune are rescored with the original weights, so the result is exact.
    """

    def __init__(self, rows: pa.RecordBatch):
        self.keys, self._terms, self._sizes, docs, self._weights = _batch_to_arrays(
            rows
        )
        self._size, self._starts, self._by_key = (
            len(self.keys),
            lengths_to_offsets(self._sizes),
            self.keys.argsort(),
        )
        # Scaling by a power of two introduces no rounding error.
        self._scale = 2.0 ** math.floor(
            math.log2(_LEVELS / self._weights.max(initial=1))
        )
        pairs = np.empty((len(docs), 2), np.uint16)
        pairs[:, 0], (self._docs, levels) = docs, pairs.T
        for start in range(0, len(levels), _POSTINGS_PER_STEP):
            chunk = slice(start, start + _POSTINGS_PER_STEP)
            levels[chunk] = np.ceil(self._weights[chunk] * self._scale)
        self._highest_levels = np.maximum.reduceat(levels, self._starts[:-1])
        self._pair_lists, self._weight_lists = (
            as_binary(values, self._starts)
            for values in (pairs.ravel().view(np.uint32), self._weights)
        )

        self._longest_list = max(self._size // _COMMON_TERM, _FEW_TEXTS)
        while (
            len(dense_terms := np.flatnonzero(self._sizes > self._longest_list))
            * self._size
            > _ROW_CELLS
        ):
            self._longest_list += self._longest_list // 4
        self._rows = dict(
            zip(
                dense_terms.tolist(),
                np.zeros((len(dense_terms), self._size), np.uint16),
                strict=True,
            )
        )
        for term, row in self._rows.items():
            postings = slice(*self._starts[term : term + 2])
            row[docs[postings]] = levels[postings]

    def terms_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map each hash to its term id in this index, or -1 if absent."""
        if not len(self._terms):
            return np.full(len(hashes), -1)
        positions = np.searchsorted(self._terms, hashes)
        return np.where(
            self._terms.take(positions, mode="clip") == hashes, positions, -1
        )

    def best(
        self,
        terms: np.ndarray,
        offsets: np.ndarray,
        query_keys: np.ndarray,
        thresholds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the key and score of each query's best match. Scores below the query's threshold are reported as 0.

        Self-matches are excluded and ties go to the smallest key. Queries are given as this index's term ids in
        ``terms``, most frequent first, delimited by ``offsets``.
        """
        keys = np.full(len(thresholds), np.iinfo(np.int64).max)
        best_scores = np.zeros(len(thresholds))
        query_ids, doc_ids = [], []
        for query, docs in self._open_texts(terms, offsets, query_keys, thresholds):
            if docs is not None and len(docs) <= _FEW_TEXTS:
                query_ids += [query] * len(docs)
                doc_ids += docs.tolist()
            else:
                scores = self._all_scores(
                    terms[offsets[query] : offsets[query + 1]]
                ) * (self.keys != query_keys[query])
                best_scores[query] = scores.max()
                keys[query] = self.keys[scores == best_scores[query]].min()
        query_ids = np.array(query_ids, int)
        doc_ids = np.array(doc_ids, int)
        counts = np.diff(offsets).take(query_ids)
        weights = self._weights_of(
            terms.take(concat_ranges(offsets.take(query_ids), counts)),
            doc_ids.repeat(counts),
        )
        scores = np.bincount(
            np.arange(len(doc_ids)).repeat(counts), weights, len(doc_ids)
        )
        np.maximum.at(best_scores, query_ids, scores)
        is_best = scores == best_scores.take(query_ids)
        np.minimum.at(keys, query_ids[is_best], self.keys.take(doc_ids[is_best]))
        return keys, np.where(best_scores >= thresholds, best_scores, 0)

    def _open_texts(
        self,
        terms: np.ndarray,
        offsets: np.ndarray,
        query_keys: np.ndarray,
        thresholds: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray | None]]:
        """Yield each query that may reach its threshold with its candidate documents; None means all documents.

        The most frequent terms have the most postings and contribute the least, so they are processed last and skipped
        once they cannot raise any score to the threshold (Turtle and Flood, "Query evaluation", 1995).
        """
        counts = np.diff(offsets).tolist()
        thresholds = (thresholds * self._scale).astype(int).clip(1).tolist()
        bounds = self._highest_levels.take(terms)
        sizes = self._sizes.take(terms)
        max_scores = np.diff(lengths_to_offsets(bounds).take(offsets)).tolist()
        is_dense = sizes > self._longest_list
        dense_offsets = lengths_to_offsets(is_dense).take(offsets)
        sparse_terms = terms[~is_dense]
        sparse_offsets = offsets - dense_offsets
        hit_offsets = lengths_to_offsets(sizes[~is_dense]).take(sparse_offsets)
        dense_terms = terms[is_dense].tolist()
        cumulative_bounds = lengths_to_offsets(bounds[is_dense]).tolist()
        self_match_starts, self_match_stops = (
            np.searchsorted(self.keys, query_keys, side, self._by_key).tolist()
            for side in ("left", "right")
        )
        dense_offsets = dense_offsets.tolist()
        hit_starts = hit_offsets.tolist()
        sums = np.zeros(self._size, np.uint16)

        for start, stop in _iter_chunk_bounds(hit_offsets, _POSTINGS_PER_STEP):
            docs, levels = self._postings_of(
                sparse_terms[sparse_offsets[start] : sparse_offsets[stop]]
            )
            for query in range(start, stop):
                if max_scores[query] < (threshold := thresholds[query]):
                    continue
                if max_scores[query] > _MOST_LEVELS:
                    yield query, None
                    continue
                query_hits = slice(
                    hit_starts[query] - hit_starts[start],
                    hit_starts[query + 1] - hit_starts[start],
                )
                sums.fill(0)
                np.add.at(sums, docs[query_hits], levels[query_hits])
                top_score, dense_start = 0, dense_offsets[query]
                for term in reversed(range(dense_start, dense_offsets[query + 1])):
                    required_score = (
                        threshold
                        - cumulative_bounds[term + 1]
                        + cumulative_bounds[dense_start]
                    )
                    if (
                        top_score < required_score
                        and (top_score := sums.item(sums.argmax())) < required_score
                    ):
                        break
                    sums += self._rows[dense_terms[term]]
                else:
                    if self_match_starts[query] < self_match_stops[query]:
                        sums[
                            self._by_key[
                                self_match_starts[query] : self_match_stops[query]
                            ]
                        ] = 0
                    if (top_score := sums.item(sums.argmax())) >= threshold:
                        # Quantization overestimates by less than one level per term.
                        yield query, (
                            sums >= max(threshold, top_score - counts[query])
                        ).nonzero()[0]

    def _postings_of(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gather the terms' documents and levels. Arrow copies whole lists; NumPy would gather element by element."""
        pairs = np.frombuffer(self._pair_lists.take(terms).buffers()[2], np.uint16)
        return pairs[::2].astype(np.intp), pairs[1::2]

    def _all_scores(self, terms: np.ndarray) -> np.ndarray:
        weights = flatten(self._weight_lists.take(terms))[0].view(np.float32)
        return np.bincount(self._postings_of(terms)[0], weights, self._size)

    def _weights_of(self, terms: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Look up each (term, document) weight by vectorized binary search of the posting lists; 0 if absent."""
        positions = self._starts.take(terms)
        lengths = self._sizes.take(terms)
        docs = docs.astype(np.uint16)
        while (halves := lengths >> 1).any():
            positions += halves * (self._docs[positions + halves] <= docs)
            lengths -= halves
        return self._weights.take(positions) * (self._docs[positions] == docs)


def _encode_query_terms(
    queries: pa.Array, corpus: CorpusStatistics
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode the queries into a vocabulary, term ids (most frequent first per query) and query offsets."""
    hashes, offsets = _read_queries(queries)
    encoded = pa.array(hashes).dictionary_encode()
    order = encoded.dictionary.to_numpy().argsort()
    vocabulary = encoded.dictionary.to_numpy().take(order)
    term_ids = order.argsort().astype(np.int32)[encoded.indices.to_numpy()]
    idf = corpus.idf.take(_slots(vocabulary))
    for start, stop in _iter_chunk_bounds(offsets, _TERMS_PER_STEP):
        ids = term_ids[offsets[start] : offsets[stop]]
        query_ids = np.arange(start, stop)
        ids[:] = ids[
            np.argsort(
                query_ids.repeat(np.diff(offsets[start : stop + 1])) << 32
                | idf[ids].view(np.int32)
            )
        ]
    return vocabulary, term_ids, offsets


def find_best_matches(
    query_keys: np.ndarray,
    queries: pa.Array,
    indexes: Iterable[SearchIndex],
    corpus: CorpusStatistics,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the key and score of each query's best match across all indexes. The score is 0 if nothing matches.

    Self-matches are excluded and ties go to the smallest key.
    """
    vocabulary, term_ids, offsets = _encode_query_terms(queries, corpus)
    best_keys = np.zeros(len(queries), np.int64)
    best_scores = np.zeros(len(queries))
    for index in indexes:
        index_term_ids = index.terms_of(vocabulary).astype(np.int32)
        for start, stop in _iter_chunk_bounds(offsets, _TERMS_PER_STEP):
            chunk = slice(start, stop)
            terms = index_term_ids.take(term_ids[offsets[start] : offsets[stop]])
            found_offsets = lengths_to_offsets(found := terms >= 0).take(
                offsets[start : stop + 1] - offsets[start]
            )
            keys, scores = index.best(
                terms[found].astype(np.intp),
                found_offsets,
                query_keys[chunk],
                best_scores[chunk],
            )
            is_better = (scores > best_scores[chunk]) | (
                (scores == best_scores[chunk]) & (keys < best_keys[chunk])
            )
            best_keys[chunk][is_better], best_scores[chunk][is_better] = (
                keys[is_better],
                scores[is_better],
            )
        # Release this index so it does not stay in memory while the next one loads.
        del index
    return best_keys, best_scores
