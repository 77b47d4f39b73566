"""Near-duplicate detection using 64-bit SimHash fingerprints and deletion-variant signatures.

Each fingerprint is split into ``max_distance // 2 + 1`` segments, so near-duplicates differ by at most one bit in
some segment (Zhang et al., "HmSearch", 2013). Each segment is indexed once per bit, with that bit as a wildcard.
Fingerprints that share a variant are joined, and their full Hamming distance is verified.

A signature is a ``mask`` plus the fingerprint bits it selects. Oversized signature buckets are never truncated.
Instead, the remaining bits are split into ``max_distance + 1`` parts, of which near-duplicates share at least one,
and the signature is replaced by one longer signature per part. This bounds the work per signature as the corpus grows.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    flatten,
    isnull,
    posexplode,
    spark_partition_id,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from claimloom.functions.frames import (
    sort_merge_join,
    repartition_for_fanout,
    union_all,
)
from claimloom.functions.values import nested_literal
from claimloom.llm.arrays import rebatch_by_key
from claimloom.llm.bloom import BloomFilter
from claimloom.llm.documents import (
    DOCUMENT_KEY,
    Batches,
    doc_id,
    document_key,
    deduplicate_by_key,
    map_batches,
    tie_breaker,
    text_bytes,
    wrap_in_struct,
)
from claimloom.operators.graphs import connected_components
from claimloom.operators.skew import SkewAwareJoin
from claimloom.runtime import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
MAX_BUCKET = 512
_SHINGLES_PER_VOTE = (1 << 16) - 1


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed SimHash of a text: the bits set in over half of its shingle hashes, or 0 if it has no words.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with too few words forms a single shingle.
    """
    words = text.lower().split()
    shifted = [
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted, strict=False)), repeat(HASH_SEED)
    )
    bit_weights = np.zeros(64, np.int64)
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_VOTE), "<u8")):
        bit_counts = (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_weights += 2 * bit_counts.astype(np.int64) - len(hash_batch)
    return int.from_bytes(np.packbits(bit_weights > 0), "little", signed=True)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, and its cluster's lowest id (``component_id``) and ``group_size``.

    A cluster is a connected component of fingerprints linked by a Hamming distance of at most ``max_distance``.
    Texts are never truncated; null texts and those without words have fingerprint 0 and cluster like any other.
    Rows with duplicate ids are clustered by text alone, and ``component_id`` is null only if all ids in the cluster
    are null. Other columns are ignored, and empty input returns no rows. ``max_bucket`` only affects partitioning.
    """
    clustered = _cluster_near_duplicates(docs, shingle_words, max_distance, max_bucket)
    return clustered.select(
        "doc_id",
        "fingerprint",
        col("keeper.doc_id").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Keep the document with the lowest id in each :func:`find_near_duplicates` cluster, with all its columns.

    Ties are broken deterministically, keeping exactly one row. Documents without a duplicate are not shuffled.
    """
    members = materialize(
        _cluster_near_duplicates(docs, shingle_words, max_distance, max_bucket).filter(
            "group_size > 1"
        )
    )
    key_hash = xxhash64(*DOCUMENT_KEY)
    candidates, unique = BloomFilter.of(members, key_hash).split(
        wrap_in_struct(docs, *document_key()), key_hash
    )
    keys_to_drop = (
        members.filter("id_key <> keeper.id_key OR text_key <> keeper.text_key")
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    deduplicated = sort_merge_join(
        deduplicate_by_key(candidates, DOCUMENT_KEY, tie_breaker()),
        keys_to_drop,
        DOCUMENT_KEY,
        "left_anti",
    )
    return unique.select("row.*").union(deduplicated.select("row.*"))


def _cluster_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return each row's key and fingerprint, with its cluster's canonical document (``keeper``) and ``group_size``."""

    def add_fingerprints(batches: Batches) -> Batches:
        for batch in batches:
            fingerprints = pa.array(
                [fingerprint(text.as_py(), shingle_words) for text in batch["text"]],
                pa.int64(),
            )
            yield batch.drop_columns("text").append_column("fingerprint", fingerprints)

    schema = "doc_id long, id_key long, text_key long, fingerprint long"
    rows = materialize(
        map_batches(
            docs.select(doc_id(), *document_key(), text_bytes()),
            add_fingerprints,
            schema,
        )
    )
    canonical_doc = F.min(
        struct(isnull("doc_id").alias("lacks_id"), "doc_id", *DOCUMENT_KEY)
    ).alias("keeper")
    fingerprints = materialize(
        rows.groupBy("fingerprint").agg(canonical_doc, count("*").alias("size"))
    )

    edges = find_near_duplicate_edges(
        fingerprints.select("fingerprint"), max_distance, max_bucket
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_root = sort_merge_join(
        fingerprints, roots, ["fingerprint"], "left"
    ).withColumn("root", coalesce("root", "fingerprint"))
    with_root = materialize(with_root)
    clusters = with_root.groupBy("root").agg(
        F.min("keeper").alias("keeper"), F.sum("size").alias("group_size")
    )
    assignments = SkewAwareJoin(["root"], with_root).join(
        with_root.select("fingerprint", "root"), clusters, "fingerprint"
    )
    return SkewAwareJoin(["fingerprint"], fingerprints, weight="size").join(
        rows, assignments, spark_partition_id()
    )


def variant_masks(max_distance: int) -> list[list[int]]:
    """Return each segment's deletion-variant masks as signed integers: one per bit, with that bit cleared."""
    segments = np.array_split(np.arange(64, dtype=np.uint64), max_distance // 2 + 1)
    return [
        ((1 << bits).sum() - (1 << bits)).view(np.int64).tolist() for bits in segments
    ]


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Return ``src``-``dst`` edges whose connected components are the clusters of the distinct ``fingerprint`` values.

    Each task emits a spanning forest of its verified pairs rather than every pair.
    """
    masks = nested_literal(variant_masks(max_distance), "array<array<long>>")
    entries = _with_signature(
        repartition_for_fanout(fingerprints, "fingerprint").select(
            "fingerprint", explode(flatten(masks)).alias("mask")
        )
    )
    # A bucket above this limit has more than ``max_distance`` free bits, so each part gets at least one.
    bucket_limit = max(max_bucket, 1 << max_distance)
    bounded_entries = []
    skewed = materialize(_find_skewed_variants(fingerprints, masks, bucket_limit))
    while skewed_count := skewed.count():
        signature_join = SkewAwareJoin(
            ["signature"], skewed, skewed_count, weight="count"
        )
        bounded_entries.append(
            signature_join.join(entries, skewed, "fingerprint", "left_anti")
        )
        overflow = signature_join.join(entries, skewed, "fingerprint", "left_semi")
        extended_mask = explode(_extend_masks(max_distance + 1)).alias("mask")
        entries = _with_signature(
            materialize(overflow.select("fingerprint", extended_mask).distinct())
        )
        skewed = materialize(
            entries.groupBy("signature").count().filter(col("count") > bucket_limit)
        )

    buckets = union_all([*bounded_entries, entries]).select("signature", "fingerprint")
    sorted_buckets = buckets.repartition("signature").sortWithinPartitions("signature")
    return map_batches(
        sorted_buckets,
        partial(_join_and_verify, max_distance=max_distance),
        "src long, dst long",
    )


def _with_signature(entries: DataFrame) -> DataFrame:
    return entries.withColumn("signature", expr("xxhash64(mask, fingerprint & mask)"))


def _find_skewed_variants(
    fingerprints: DataFrame, masks: Column, bucket_limit: int
) -> DataFrame:
    """Find variants that may be shared by more than ``bucket_limit`` fingerprints, counting only whole segments.

    A variant matches two segment values, so it can exceed the limit only if one of them exceeds half the limit.
    """
    segments = fingerprints.select(
        "fingerprint", posexplode(masks).alias("segment", "masks")
    )
    value_counts = segments.groupBy(
        "segment", expr("fingerprint & (masks[0] | masks[1]) AS fingerprint")
    ).count()
    frequent = value_counts.filter(col("count") > bucket_limit // 2).withColumn(
        "mask", explode(masks[col("segment")])
    )
    return (
        _with_signature(frequent)
        .groupBy("signature")
        .agg(F.sum("count").alias("count"))
    )


def _extend_masks(n_parts: int) -> Column:
    """Split the unset bits of ``mask`` into ``n_parts`` parts and return one extended mask per part."""
    free_bits = "filter(transform(sequence(0, 63), bit -> shiftleft(1L, bit)), bit -> (mask & bit) = 0)"
    part_bits = f"filter({free_bits}, (bit, place) -> place % {n_parts} = part)"
    return expr(
        f"transform(sequence(0, {n_parts - 1}), part -> aggregate({part_bits}, mask, (bits, bit) -> bits | bit))"
    )


def _join_and_verify(batches: Batches, max_distance: int) -> Batches:
    for batch in rebatch_by_key(batches, "signature"):
        fingerprints = batch["fingerprint"].to_numpy()
        roots = np.arange(len(batch))
        for left, right in _iter_candidate_pairs(batch["signature"].to_numpy()):
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            roots = _union_sets(roots, left[is_match], right[is_match])
        min_fingerprints = fingerprints.copy()
        np.minimum.at(min_fingerprints, roots, fingerprints)
        edges = np.column_stack([fingerprints, min_fingerprints[roots]])
        src, dst = np.unique(edges[edges[:, 0] != edges[:, 1]], axis=0).T
        yield pa.record_batch({"src": src, "dst": dst})


def _iter_candidate_pairs(
    signatures: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Self-join sorted signatures, yielding the index pairs of equal signatures one lag at a time."""
    left, lag = np.arange(len(signatures) - 1), 1
    while len(left := left[signatures[left] == signatures[left + lag]]):
        yield left, left + lag
        lag += 1
        left = left[left + lag < len(signatures)]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair using vectorized union-find, and return every element's root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
