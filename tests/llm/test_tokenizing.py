"""Tests that splitting texts and caching pieces yield the same token IDs as tokenizing each text whole."""

import json
import tracemalloc
from collections import Counter
from functools import cache
from itertools import pairwise, product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimloom.llm.arrays import ROW_BYTES, rebatch_by_size
from claimloom.llm.piece_memory import PieceCache
from claimloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, get_tokenizer_path
from claimloom.llm.token_counts import count_tokens
from claimloom.llm.tokenizing import BatchEncoder, respects_boundaries
from tests.llm.support import LONG_TEXT, EDGE_CASE_DOCUMENTS, to_multiset

FRAGMENTS = [
    *"aZéÀßΣİ7 \n\t\r\x0b\x1c\x85\xa0 　.!*)'|́日🙂\0×",
    "'s",
    "'ll",
    "<|endoftext|>",
    "  ",
]
both_tokenizers = pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])


@cache
def encoders(name, **options):
    definition = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    return BatchEncoder(definition, **options), Tokenizer.from_str(definition)


def assert_same_ids(encoder, tokenizer, texts):
    expected = [
        encoding.ids + [1]
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    batch = pa.array(["skipped", *texts], pa.binary())[1:]
    ids, offsets = encoder.encode(batch, end_id=1)
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected
    assert encoder.count(batch).tolist() == [len(ids) - 1 for ids in expected]


@both_tokenizers
def test_all_fragment_triples_match_reference(name):
    assert_same_ids(
        *encoders(name),
        ["x" + "".join(triple) for triple in product(FRAGMENTS, repeat=3)]
    )


@both_tokenizers
@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
            "".join
        ),
        max_size=5,
    )
)
def test_small_window_and_cache_sizes_preserve_token_ids(name, texts):
    assert_same_ids(*encoders(name, window_bytes=7, remembered=10), texts)


@both_tokenizers
def test_long_texts_with_and_without_boundaries(name):
    assert_same_ids(
        *encoders(name, window_bytes=1000),
        ["", LONG_TEXT, "", "ab" * 3000, " " * 3000, ""]
    )


def test_cache_memory_per_word_is_bounded(byte_tokenizer):
    definition = Path(byte_tokenizer).read_text(encoding="utf-8")
    words = pa.array(
        [" " + "".join(letters) for letters in product("abcdefgh", repeat=5)],
        pa.binary(),
    )
    # Warm up first so that lazy imports are excluded from the measurement.
    BatchEncoder(definition).count(words[:1])
    tracemalloc.start()
    try:
        encoder = BatchEncoder(definition, remembered=len(words) + 1)
        encoder.count(words)
        allocated_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert allocated_bytes / len(words) < 80


def test_cache_distinguishes_pieces_differing_by_one_byte_or_length():
    pieces = [bytes(size) for size in range(1, 40)]
    pieces += [
        bytes(prefix_len) + bytes([byte]) + bytes(suffix_len)
        for prefix_len, byte, suffix_len in product(range(1, 19), repeat=3)
    ]
    ids = [b"%d" % i for i in range(len(pieces))]
    piece_cache = PieceCache(len(pieces) // 2 + 1)
    piece_cache.add(pa.array(pieces[::2]), pa.array(ids[::2]))
    assert piece_cache.recall(pa.array(pieces)).to_pylist() == [
        None if i % 2 else piece_ids for i, piece_ids in enumerate(ids)
    ]


@pytest.mark.parametrize(("id_bytes", "kept"), [(0, 50), (4, 50), (48, 25)])
def test_full_cache_retains_oldest_half_and_accepts_new_pieces(id_bytes, kept):
    pieces = pa.array([b"word%d" % i for i in range(130)])
    piece_cache = PieceCache(100)
    ids = [bytes([i]) * id_bytes for i in range(130)]
    piece_cache.add(pieces[:120], pa.array(ids[:120]))
    piece_cache.add(pieces[120:], pa.array(ids[120:]))
    assert (
        piece_cache.recall(pieces).to_pylist()
        == ids[:kept] + [None] * (120 - kept) + ids[120:]
    )


def test_texts_are_not_split_when_tokenizer_does_not_respect_boundaries(byte_tokenizer):
    definition = json.loads(Path(byte_tokenizer).read_text(encoding="utf-8"))
    assert respects_boundaries(definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    assert not respects_boundaries(definition)
    modified_json = json.dumps(definition)
    assert_same_ids(
        BatchEncoder(modified_json, window_bytes=4),
        Tokenizer.from_str(modified_json),
        ["One, two.\nThree", ""],
    )


def test_rebatch_by_size_is_independent_of_input_batching():
    rows = pa.record_batch(
        {
            "text": [
                bytes(size - ROW_BYTES) for size in (400, 400, 400, 5000, 300, 900, 300)
            ]
        }
    )
    for input_batches in ([rows], [rows[:1], rows[1:5], rows[5:5], rows[5:]]):
        assert [len(batch) for batch in rebatch_by_size(input_batches, 1000)] == [
            3,
            1,
            2,
            1,
        ]


def test_counts_tokens_in_edge_case_documents(odd_docs, byte_tokenizer):
    _, tokenizer = encoders(BYTE_TOKENIZER)
    texts = [(doc_id, text or "") for doc_id, text, _ in EDGE_CASE_DOCUMENTS]
    expected = [
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in texts
    ]
    assert to_multiset(
        count_tokens(odd_docs, byte_tokenizer, batch_bytes=2000), "*"
    ) == Counter(expected)


def test_handles_empty_input(no_docs, byte_tokenizer):
    assert count_tokens(no_docs, byte_tokenizer).collect() == []
