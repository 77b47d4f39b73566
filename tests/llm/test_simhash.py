"""Tests that compare SimHash fingerprints and near-duplicate groups with brute-force reference implementations."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from claimloom.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicates,
    fingerprint,
    variant_masks,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    to_multiset,
    documents,
    prose,
)

ALL_BITS = (1 << 64) - 1


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
        )
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    "text",
    ["", "One", "a b c", "a b c d e", "A\vB\x1cC\xa0D É e f", "w x y " * 25_000 + "z"],
    ids=len,
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) == reference_fingerprint(text)


def test_fingerprints_at_hamming_distance_four_share_a_variant():
    masks = [mask & ALL_BITS for segment in variant_masks(4) for mask in segment]
    assert len(masks) == 64 and {mask.bit_count() for mask in masks} == {20, 21}
    for bits in combinations([0, 1, 10, 20, 21, 22, 23, 30, 42, 43, 44, 62, 63], 4):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


@pytest.mark.parametrize(
    ("distance", "max_bucket"), [(4, 512), (4, 40), (3, 512), (0, 512)]
)
def test_connected_components_match_brute_force(spark, distance, max_bucket):
    rng = random.Random(distance)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    fingerprints = {flip_random_bits(ALL_BITS, rng.randint(2, 5)) for _ in range(250)}
    for _ in range(60):
        current = rng.getrandbits(64)
        fingerprints |= {
            current := flip_random_bits(current, rng.randint(3, 5)) for _ in range(6)
        }
    fingerprints = list(map(signed, fingerprints))
    df = spark.createDataFrame(
        [(simhash,) for simhash in fingerprints], "fingerprint long"
    )
    edges = find_near_duplicate_edges(df, distance, max_bucket).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_handles_edge_case_documents(odd_docs):
    rows = [
        (doc_id, reference_fingerprint(text)) for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    fingerprints = {simhash for _, simhash in rows}
    groups = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 4)
    )
    ids_by_group = {
        group: [doc_id for doc_id, simhash in rows if simhash in group]
        for group in groups.values()
    }
    min_ids = {
        group: min(
            (doc_id for doc_id in ids_by_group[group] if doc_id is not None),
            default=None,
        )
        for group in ids_by_group
    }
    expected = [
        (doc_id, simhash, min_ids[groups[simhash]], len(ids_by_group[groups[simhash]]))
        for doc_id, simhash in rows
    ]
    assert to_multiset(find_near_duplicates(odd_docs), "*") == Counter(expected)

    deduplicated_df = drop_near_duplicates(odd_docs)
    assert to_multiset(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in min_ids.values()
    )
    assert_columns_preserved(deduplicated_df, odd_docs)


def test_drops_near_duplicates_with_minor_edits(spark):
    original = prose(1, 3000)
    edited_rows = [
        (doc_id, f"{original} {prose(doc_id, 6)}", None) for doc_id in range(2, 12)
    ]
    docs = documents(
        spark, [(1, original, None), *edited_rows, (12, prose(12, 3000), None)]
    )
    assert len({fingerprint(text.encode()) for _, text, _ in edited_rows}) > 1
    assert set(to_multiset(drop_near_duplicates(docs), "doc_id")) == {(1,), (12,)}


def test_handles_empty_input(no_docs):
    assert find_near_duplicates(no_docs).collect() == []
