"""Tests that compare suffix sorting with ``sorted`` and span removal with a brute-force sliding-window count."""

import random
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.llm.repeated_spans import SUFFIXES_PER_PASSAGE, remove_repeated_spans
from claimloom.llm.suffix_sort import sort_suffixes
from tests.llm.support import LONG_TEXT, EDGE_CASE_DOCUMENTS, documents, prose


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"\0", b"\xff", b"a" * 30, b"ab" * 20]),
        min_size=1,
        max_size=25,
    ),
    st.integers(1, 60),
    st.sampled_from([0, 8, 24, 64]),
)
def test_suffixes_are_sorted_within_buckets(fragments, depth, shallow_depth):
    text = b"".join(fragments).ljust(depth, b"c")
    starts = np.random.default_rng(0).permutation(len(text) - depth + 1)
    buckets = np.arange(len(starts)) // 150
    order, differs_from_previous = sort_suffixes(
        np.frombuffer(text, np.uint8), starts, buckets, depth, shallow_depth
    )
    keys = [
        (bucket, text[start : start + depth])
        for bucket, start in zip(buckets, starts, strict=True)
    ]
    assert sorted(order) == list(range(len(starts)))
    assert [keys[i] for i in order] == sorted(keys)
    assert differs_from_previous.tolist() == [
        True,
        *(left != right for left, right in pairwise(sorted(keys))),
    ]


def brute_force_repeated_spans(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text, _ in rows]
    window_counts = Counter(
        text[start : start + length]
        for _, text in texts
        for start in range(len(text) - length + 1)
    )
    for doc_id, text in texts:
        removal_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                removal_mask[start : start + length] = True
        runs = [
            list(offsets)
            for is_removed, offsets in groupby(
                range(len(text)), removal_mask.__getitem__
            )
            if is_removed
        ]
        spans = tuple((offsets[0], offsets[-1] + 1) for offsets in runs)
        yield doc_id, len(text), spans, np.frombuffer(text, np.uint8)[
            ~removal_mask
        ].tobytes()


def assert_matches_brute_force(docs, rows, length, **options):
    result = remove_repeated_spans(docs, length, **options).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    )
    assert actual == Counter(brute_force_repeated_spans(rows, length))
    return {doc_id: spans for doc_id, _, spans, _ in actual}


def test_handles_edge_case_documents(odd_docs):
    assert_matches_brute_force(odd_docs, EDGE_CASE_DOCUMENTS, 400)


def test_spans_at_length_document_and_passage_boundaries(spark):
    letters = "".join(random.Random(0).choices("abcdefgh", k=2000))
    at_threshold = letters[:400]
    too_short = letters[400:799]
    split_span = letters[800:1200]
    repeated_span = letters[1200:1650]
    cross_passage_span = LONG_TEXT.encode()[
        SUFFIXES_PER_PASSAGE - 300 : SUFFIXES_PER_PASSAGE + 500
    ].decode(errors="ignore")
    texts = [
        f"1{at_threshold}2",
        f"33{at_threshold}",
        f"1{too_short}2",
        f"3{too_short}4",
        split_span,
        split_span[:200],
        split_span[200:],
    ]
    texts += [
        f"{repeated_span}--{repeated_span}",
        "x" * 400,
        "y" * 401,
        "pq" * 200 + "p",
        "rs" * 201,
        "tuv" * 3000,
        LONG_TEXT,
        cross_passage_span,
    ]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    spans = assert_matches_brute_force(documents(spark, rows, partitions=1), rows, 400)
    assert [spans[doc_id] for doc_id in range(7)] == [
        ((1, 401),),
        ((2, 402),),
        (),
        (),
        (),
        (),
        (),
    ]
    assert [spans[doc_id] for doc_id in range(7, 12)] == [
        ((0, 450), (452, 902)),
        (),
        ((0, 401),),
        (),
        ((0, 402),),
    ]


@pytest.mark.parametrize("length", [1, 7, 20])
def test_matches_brute_force_on_two_letter_alphabet(spark, length):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("aaab", k=rng.randrange(120))), None)
        for doc_id in range(60)
    ]
    assert_matches_brute_force(documents(spark, rows), rows, length)


def test_splitting_oversized_buckets_preserves_all_matches(spark):
    shared_text = prose(0, 30)
    texts = [
        f"{prose(i, 12)} {shared_text[: 60 + 3 * i]} {prose(-i, 9)}"
        for i in range(1, 50)
    ]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts + texts[:5])]
    assert any(
        assert_matches_brute_force(
            documents(spark, rows), rows, 100, max_bucket_runs=3
        ).values()
    )


def test_handles_empty_input(no_docs):
    assert remove_repeated_spans(no_docs, 400).collect() == []
