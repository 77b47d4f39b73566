"""Remove long repeated substrings using a distributed suffix array.

A substring of ``length`` bytes is repeated if an adjacent suffix in the suffix array starts with the same bytes. The
array is built in buckets. A suffix's bucket is its minimizer: the minimum hash of any shorter seed within its first
``length`` bytes. Matching suffixes therefore land in the same bucket, as do runs of consecutive suffixes, which are
shuffled together as a single slice of text.

Runs are counted before any text is shuffled. Identical runs are deduplicated into one row with a copy count, and a
bucket with a single run needs no sorting. The other buckets are joined to their text and sorted with the deep-shallow
algorithm. Oversized buckets are split recursively using seeds of nearly ``length`` bytes, and finally of ``length``.
"""

from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    first,
    size,
    spark_partition_id,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from claimloom.functions.frames import sort_merge_join, union_all
from claimloom.llm.arrays import (
    as_binary,
    rebatch_by_size,
    run_start_mask,
    flatten,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    rebatch_by_key,
)
from claimloom.llm.bloom import BloomFilter
from claimloom.llm.documents import (
    DOCUMENT_KEY,
    Batches,
    doc_id,
    document_key,
    deduplicate_by_key,
    map_batches,
    text_bytes,
)
from claimloom.llm.suffix_sort import sort_suffixes
from claimloom.operators.skew import SkewAwareJoin, apply_bloom_filter
from claimloom.runtime import IterationCheckpointer, materialize

MAX_BUCKET_RUNS = 512
SUFFIXES_PER_PASSAGE = 1 << 16
_HASHED_BYTES, _SORTED_BYTES = 1 << 17, 1 << 19
_HASH_BASE = 0x9E3779B97F4A7C15
_PASSAGE_KEY = [*DOCUMENT_KEY, "origin"]
_SUFFIX_RANGE_SCHEMA = "id_key long, text_key long, start long, suffixes long"
_RUN_SCHEMA = f"{_SUFFIX_RANGE_SCHEMA}, origin long, size long, copies long, bucket long, digest binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"


def remove_repeated_spans(
    docs: DataFrame, length: int, max_bucket_runs: int = MAX_BUCKET_RUNS
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once in the corpus.

    Returns each row's ``doc_id``, its UTF-8 size ``n_bytes``, the removed ``spans`` as ``[start, stop)`` byte ranges,
    and the ``kept`` bytes, which may begin or end inside a multibyte character.

    All occurrences are removed, including the first. They may overlap or be in the same document, but never cross
    document boundaries. Duplicate rows count as repeats regardless of their ids, including null ids. A null text is
    treated as empty, a text shorter than ``length`` is unchanged, and long texts are searched in full. Other columns
    are ignored, and empty input returns no rows. ``max_bucket_runs`` only affects how the work is partitioned.
    """
    df = docs.select(doc_id(), *document_key(), text_bytes())
    ranges = _find_repeated_suffix_ranges(
        _split_into_passages(df, length), length, -(-length // 3), max_bucket_runs
    )
    distinct_ranges = collect_set(struct("start", "suffixes"))
    duplicate_count = (F.count("*") / size(distinct_ranges)).alias("equal_rows")
    doc_ranges = materialize(
        ranges.groupBy(*DOCUMENT_KEY).agg(
            distinct_ranges.alias("stretches"), duplicate_count
        )
    )

    key_hash = xxhash64(*DOCUMENT_KEY)
    doc_join = SkewAwareJoin(DOCUMENT_KEY, doc_ranges, weight="equal_rows")
    candidates, unmatched = BloomFilter.of(doc_ranges, key_hash).split(df, key_hash)
    joined = doc_join.join(candidates, doc_ranges, spark_partition_id(), "left").select(
        "doc_id", "text", "stretches"
    )
    cleaned = map_batches(joined, partial(_remove_spans, length=length), _RESULT_SCHEMA)
    return cleaned.union(
        unmatched.selectExpr("doc_id", "bigint(length(text))", "array()", "text")
    )


def _split_into_passages(df: DataFrame, length: int) -> DataFrame:
    """Split texts into overlapping, bounded-size passages so that each ``length``-byte window is in exactly one."""
    origin_expr = f"explode(sequence(0L, length(text) - {length}, {SUFFIXES_PER_PASSAGE})) AS origin"
    text_expr = (
        f"substring(text, int(origin) + 1, {SUFFIXES_PER_PASSAGE + length - 1}) AS text"
    )
    eligible_docs = df.filter(F.length("text") >= length)
    return eligible_docs.selectExpr("*", origin_expr).selectExpr(
        *_PASSAGE_KEY, "1L AS copies", text_expr
    )


def _find_repeated_suffix_ranges(
    passages: DataFrame, length: int, seed: int, max_bucket_runs: int
) -> DataFrame:
    """Return ranges of consecutive repeated suffixes, as a ``start`` in the document and a count of ``suffixes``."""
    checkpointer = IterationCheckpointer()
    salt = spark_partition_id()
    runs = checkpointer.materialize(
        map_batches(
            passages, partial(_split_into_runs, length=length, seed=seed), _RUN_SCHEMA
        )
    )
    shared_buckets = materialize(
        runs.groupBy("bucket").agg(F.sum("copies").alias("total")).filter("total > 1")
    )
    bucket_join = SkewAwareJoin(["bucket"], shared_buckets, weight="total")
    runs = checkpointer.materialize(
        bucket_join.join(runs, shared_buckets, salt, "left_semi")
    )

    # Duplicate runs have identical text, so any one of them can be the representative.
    first_exprs = [
        first(name).alias(name) for name in [*_PASSAGE_KEY, "start", "size", "bucket"]
    ]
    distinct_runs = materialize(
        runs.groupBy("digest").agg(F.sum("copies").alias("copies"), *first_exprs)
    )
    dup_digests = distinct_runs.filter("copies > 1").select("digest", "copies")
    dup_runs = SkewAwareJoin(["digest"], dup_digests, weight="copies").join(
        runs, dup_digests, salt, "left_semi"
    )
    range_dfs = [
        checkpointer.materialize(dup_runs.select(*DOCUMENT_KEY, "start", "suffixes"))
    ]

    bucket_stats = distinct_runs.groupBy("bucket").agg(
        F.count("*").alias("runs"), F.min("copies").alias("fewest")
    )
    buckets_to_sort = materialize(
        bucket_stats.filter("runs > 1 AND fewest = 1").drop("fewest")
    )
    texts = _with_text(
        materialize(
            bucket_join.join(distinct_runs.drop("digest"), buckets_to_sort, salt)
        ),
        passages,
    )
    is_oversized = col("runs") > max_bucket_runs
    if seed < length and not buckets_to_sort.filter(is_oversized).isEmpty():
        texts = materialize(texts)
        longer_seed = length - (length - seed) // 128
        range_dfs.append(
            _find_repeated_suffix_ranges(
                texts.filter(is_oversized), length, longer_seed, max_bucket_runs
            )
        )
        texts = texts.filter(~is_oversized)
    buckets = texts.drop("runs").repartition("bucket").sortWithinPartitions("bucket")
    range_dfs.append(
        map_batches(
            buckets, partial(_sort_buckets, length=length), _SUFFIX_RANGE_SCHEMA
        )
    )
    return union_all(range_dfs)


def _with_text(runs: DataFrame, passages: DataFrame) -> DataFrame:
    """Join runs to their text and return them as passages. A Bloom filter limits the shuffle to candidate passages."""
    passage_keys = runs.select(*_PASSAGE_KEY).distinct()
    candidates = apply_bloom_filter(
        passages.select(*_PASSAGE_KEY, "text"), passage_keys, _PASSAGE_KEY
    )
    joined = sort_merge_join(
        runs, deduplicate_by_key(candidates, _PASSAGE_KEY, "origin"), _PASSAGE_KEY
    )
    text_expr = "substring(text, int(start - origin) + 1, int(size)) AS text"
    return joined.selectExpr(
        *DOCUMENT_KEY, "start AS origin", "copies", text_expr, "bucket", "runs"
    )


@lru_cache(maxsize=4)
def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()


def _compute_seed_hashes(data: np.ndarray, seed: int) -> np.ndarray:
    """Return the polynomial rolling hash of each ``seed``-byte window. A collision only merges two buckets."""
    num_powers = max(1 << len(data).bit_length(), 2 * _HASHED_BYTES)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        data * _powers(_HASH_BASE, num_powers)[1 : len(data) + 1], out=prefix_sums[1:]
    )
    inverses = _powers(pow(_HASH_BASE, -1, 1 << 64), num_powers)[: len(data) - seed + 1]
    return ((prefix_sums[seed:] - prefix_sums[:-seed]) * inverses).view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_run_starts(
    hashes: np.ndarray, minimizers: np.ndarray, passage_starts: np.ndarray, length: int
) -> np.ndarray:
    """Return the positions where the minimizer changes or a passage starts.

    In periodic text a seed recurs, so a run can grow unbounded and contain matching suffixes. Such a run is split at
    its first recurrence and then about every ``length`` bytes, which also ensures it is not the only run in its bucket.
    """
    is_start = run_start_mask(minimizers)
    is_start[passage_starts] = True
    starts = np.flatnonzero(is_start)
    recurrences = (
        np.flatnonzero(
            (hashes[: len(minimizers) - 1] == minimizers[1:]) & ~is_start[1:]
        )
        + 1
    )
    run_starts = starts[np.searchsorted(starts, recurrences) - 1]
    split_points = recurrences[
        run_start_mask(run_starts)
        | run_start_mask((recurrences - run_starts) // length)
    ]
    return np.sort(np.concatenate([starts, split_points]))


def _split_into_runs(batches: Batches, length: int, seed: int) -> Batches:
    """Emit one metadata row per run of consecutive suffixes with the same minimizer."""
    for batch in rebatch_by_size(batches, _HASHED_BYTES):
        data, offsets = flatten(batch["text"])
        hashes = _compute_seed_hashes(data, seed)
        ends = offsets[1:] - length + 1
        buckets = _sliding_minimum(hashes, length - seed + 1)
        starts = _find_run_starts(hashes, buckets, offsets[:-1], length)
        row_idx = np.searchsorted(offsets, starts, "right") - 1
        suffix_counts = (
            np.minimum(np.append(starts[1:], len(buckets)), ends[row_idx]) - starts
        )
        starts, row_idx, suffix_counts = (
            values[suffix_counts > 0] for values in (starts, row_idx, suffix_counts)
        )
        sizes = suffix_counts + length - 1
        passages = batch.drop_columns("text").take(row_idx)
        texts = map(
            data.tobytes().__getitem__,
            map(slice, starts.tolist(), (starts + sizes).tolist()),
        )
        columns = {
            **_build_suffix_ranges(passages, starts - offsets[row_idx], suffix_counts),
            "origin": passages["origin"],
            "size": sizes,
            "copies": passages["copies"],
            "bucket": buckets[starts],
            "digest": pa.array(list(map(xxh3_128_digest, texts)), pa.binary()),
        }
        yield pa.record_batch(columns)


def _build_suffix_ranges(
    passages: pa.RecordBatch, positions: np.ndarray, suffix_counts: np.ndarray
) -> dict:
    key_columns = {name: passages[name] for name in DOCUMENT_KEY}
    return {
        **key_columns,
        "start": passages["origin"].to_numpy() + positions,
        "suffixes": suffix_counts,
    }


def _sort_buckets(batches: Batches, length: int) -> Batches:
    """Build the suffix array of each bucket and yield the repeated suffix ranges of runs that have no duplicates."""
    for batch in rebatch_by_key(rebatch_by_size(batches, _SORTED_BYTES), "bucket"):
        data, offsets = flatten(batch["text"])
        counts = np.diff(offsets) - length + 1
        starts = concat_ranges(offsets[:-1], counts)
        order, differs = sort_suffixes(
            data, starts, batch["bucket"].to_numpy().repeat(counts), length
        )
        is_repeated = np.zeros(len(starts), bool)
        is_repeated[order] = ~(differs & np.append(differs[1:], True))

        repeated = np.flatnonzero(
            is_repeated & (batch["copies"].to_numpy() == 1).repeat(counts)
        )
        row_idx = np.arange(len(batch)).repeat(counts)[repeated]
        range_starts, suffix_counts = find_runs(
            repeated + row_idx - np.arange(len(repeated))
        )
        row_idx = row_idx[range_starts]
        positions = starts[repeated[range_starts]]
        yield pa.record_batch(
            _build_suffix_ranges(
                batch.drop_columns("text").take(row_idx),
                positions - offsets[row_idx],
                suffix_counts,
            )
        )


def _remove_spans(batches: Batches, length: int) -> Batches:
    """Merge the bytes covered by each document's suffix ranges into spans and remove them from the text."""
    for batch in rebatch_by_size(batches):
        data, offsets = flatten(batch["text"])
        ranges = batch["stretches"].flatten()
        row_idx = np.arange(len(batch)).repeat(
            batch["stretches"].value_lengths().fill_null(0).to_numpy()
        )
        starts = offsets[row_idx] + ranges.field("start").to_numpy()
        order = np.argsort(starts)
        max_stops = np.maximum.accumulate(
            (starts + ranges.field("suffixes").to_numpy() + length - 1)[order]
        )
        is_start = run_start_mask(row_idx) | (starts[order] > np.roll(max_stops, 1))
        starts = starts[order][is_start]
        stops = max_stops[np.roll(is_start, -1)]
        row_idx = row_idx[is_start]

        boundaries = np.concatenate(
            [[0], np.column_stack([starts, stops]).ravel(), [len(data)]]
        )
        keep_mask = (np.arange(len(boundaries) - 1) % 2 == 0).repeat(
            np.diff(boundaries)
        )
        span_offsets = np.searchsorted(row_idx, np.arange(len(batch) + 1))
        spans = pa.StructArray.from_arrays(
            [starts - offsets[row_idx], stops - offsets[row_idx]], ["start", "stop"]
        )
        columns = {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": pa.ListArray.from_arrays(span_offsets, spans),
            "kept": as_binary(
                data[keep_mask],
                offsets - lengths_to_offsets(stops - starts)[span_offsets],
            ),
        }
        yield pa.record_batch(columns)
