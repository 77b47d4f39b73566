"""Tests that packing places every token ID exactly once, fills each context window and groups documents by BM25."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from claimloom.llm.bm25 import (
    B,
    INDEX_ROWS,
    K1,
    SLOT_BITS,
    SearchIndex,
    ShardIndex,
    find_best_matches,
    compute_corpus_statistics,
    build_index_batch,
    merge_indexes,
    hash_terms,
)
from claimloom.llm.documents import map_batches, text_bytes
from claimloom.llm.packing import assemble_sequences, pack_by_retrieval
from claimloom.runtime import materialize
from tests.llm.support import EDGE_CASE_DOCUMENTS, to_multiset, create_documents, prose
from tests.support.plans import get_shuffle_partitionings


def decode_token_ids(row):
    return np.frombuffer(row.token_ids, "<u4").tolist()


def test_shard_scores_use_corpus_wide_statistics(spark):
    texts = [prose(i, 10 + 5 * i) for i in range(20)] + [
        "",
        "Unusually_LONGWORDSOFMANYBYTES 42",
    ] * 2
    texts += ["x" * 99 + suffix for suffix in "aAb"]
    terms = [
        re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower()) for text in texts
    ]
    corpus = compute_corpus_statistics(
        create_documents(spark, texts).select(text_bytes())
    )
    assert (corpus.documents, corpus.terms) == (len(texts), sum(map(len, terms)))

    def bm25_weight(term, words):
        idf = math.log(
            (len(texts) + 1) / (sum(term in doc_terms for doc_terms in terms) + 0.5)
        )
        length_norm = K1 * (1 - B + B * len(words) * len(texts) / corpus.terms)
        return idf * words.count(term) * (K1 + 1) / (words.count(term) + length_norm)

    shard = terms[10:]
    index = ShardIndex(pa.array(texts[10:], pa.binary()), corpus)
    for seed, query in enumerate(shard):
        *partial_scores, scores = index.searches(seed, query_terms=2)
        expected = [
            sum(bm25_weight(term, words) for term in set(query)) for words in shard
        ]
        assert np.delete(scores, seed) == pytest.approx(
            np.delete(expected, seed), rel=1e-5
        )
        assert all((partial <= scores + 1e-9).all() for partial in partial_scores)


def test_term_statistics_shuffle_far_fewer_rows_than_terms(spark, monkeypatch):
    row_counts = []

    def spy_map_batches(df, func, schema):
        mapped_df = map_batches(df, func, schema)
        row_counts.append(mapped_df.count())
        return mapped_df

    monkeypatch.setattr("claimloom.llm.bm25.map_batches", spy_map_batches)
    terms = [f"word{i}" for i in range(20_000)]
    corpus = compute_corpus_statistics(
        create_documents(spark, [" ".join(terms)] * 6).select(text_bytes())
    )
    slots = (hash_terms(pa.array(terms))[0] >> 64 - SLOT_BITS).astype(int)
    assert (
        corpus.frequencies == 6 * np.bincount(slots, minlength=1 << SLOT_BITS)
    ).all()
    assert row_counts[0] < len(terms) / 5


@pytest.mark.parametrize(
    "shard_bytes", [1 << 20, 3000], ids=["one shard", "many shards"]
)
def test_packs_every_token_of_edge_case_documents_exactly_once(
    odd_docs, byte_tokenizer, shard_bytes
):
    segments = pack_by_retrieval(
        odd_docs, byte_tokenizer, 0, 128, shard_bytes=shard_bytes
    ).collect()
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    encoded = [
        (doc_id, [*tokenizer.encode(text or "").ids, 0])
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    expected = Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate(ids)
    )
    actual = (
        (row.doc_id, row.doc_tokens, *indexed_token)
        for row in segments
        for indexed_token in enumerate(decode_token_ids(row), row.start)
    )
    assert Counter(actual) == expected

    sequences = defaultdict(list)
    for row in sorted(segments, key=lambda row: row.offset):
        assert row.length == len(decode_token_ids(row)) > 0
        sequences[row.sequence_id].append(row)
    sizes = []
    for rows in sequences.values():
        *offsets, size = accumulate((row.length for row in rows), initial=0)
        assert [row.offset for row in rows] == offsets and size <= 128
        sizes.append(size)
    assert sum(size < 128 for size in sizes) <= (
        1 if shard_bytes > 3000 else len(EDGE_CASE_DOCUMENTS)
    )


def test_same_topic_documents_share_a_sequence(spark, byte_tokenizer):
    topics = ["ship sail sea", "bread oven flour", "star moon orbit", "goal ball team"]
    texts = [
        f"the {topic} {suffix}"
        for suffix in ("one", "two", "three")
        for topic in topics
    ]
    assert {
        len(encoding)
        for encoding in Tokenizer.from_file(byte_tokenizer).encode_batch(texts)
    } == {5}
    sequences = assemble_sequences(
        pack_by_retrieval(create_documents(spark, texts), byte_tokenizer, 0, 18)
    ).collect()
    assert sorted(sorted(row.doc_ids) for row in sequences) == [
        [topic, topic + 4, topic + 8] for topic in range(4)
    ]
    assert all(
        row.length == 18 and decode_token_ids(row)[5::6] == [0, 0, 0]
        for row in sequences
    )


def generate_loosely_related_texts(count):
    # Synthetic data: even the two most similar texts share only a few words.
    rng = random.Random(count)
    samples = (
        rng.sample(range(30), 6) + rng.sample(range(30, 4 * count), 30)
        for _ in range(count)
    )
    return [" ".join(f"word{word_id}" for word_id in word_ids) for word_ids in samples]


def brute_force_best_matches(texts):
    """Return each text's best matches by summed IDF, which equals BM25 for equal lengths and no repeated terms."""
    postings = defaultdict(list)
    scores = np.zeros((len(texts), len(texts)))
    for doc_id, text in enumerate(texts):
        for term in text.split():
            postings[term].append(doc_id)
    # Document frequencies are counted by hash slot.
    slots = (hash_terms(pa.array(list(postings)))[0] >> 64 - SLOT_BITS).astype(int)
    frequencies = np.bincount(slots, list(map(len, postings.values())))[slots]
    for doc_ids, frequency in zip(postings.values(), frequencies, strict=True):
        scores[np.ix_(doc_ids, doc_ids)] += math.log(
            (len(texts) + 1) / (frequency + 0.5)
        )
    np.fill_diagonal(scores, 0)
    return [np.flatnonzero(row > row.max() - 1e-4).tolist() for row in scores]


def get_shards_by_document(docs, tokenizer_path, shard_bytes):
    """Map each document ID to its shard, using a context window large enough that each shard is one sequence."""
    packed_df = pack_by_retrieval(
        docs, tokenizer_path, 0, 1 << 30, shard_bytes=shard_bytes
    )
    return dict(packed_df.select("doc_id", "sequence_id").collect())


@pytest.mark.parametrize("count", [400, 4000])
def test_global_nearest_neighbour_is_in_same_shard(spark, byte_tokenizer, count):
    texts = generate_loosely_related_texts(count)
    shard_by_doc = get_shards_by_document(
        create_documents(spark, texts), byte_tokenizer, 20_000
    )
    assert len(shard_by_doc) == count and len(set(shard_by_doc.values())) >= count // 40
    colocated_count = sum(
        shard_by_doc[doc_id] in {shard_by_doc[match] for match in matches}
        for doc_id, matches in enumerate(brute_force_best_matches(texts))
    )
    assert colocated_count == count


def test_deferring_common_terms_preserves_best_matches(spark):
    texts = generate_loosely_related_texts(1200) + ["", "alone"]
    corpus = compute_corpus_statistics(
        create_documents(spark, texts[:-2]).select(text_bytes())
    )
    keys = np.arange(len(texts))
    text_array = pa.array(texts, pa.binary())
    partitions = np.split(keys, [300, 600, 900, 1200, 1201])
    indexes = [
        SearchIndex(build_index_batch(partition, text_array.take(partition), corpus))
        for partition in reversed(partitions)
    ]
    matches, scores = find_best_matches(
        keys, corpus.queries(text_array, None), indexes, corpus
    )
    assert all(
        match in expected
        for match, expected in zip(
            matches[:-2], brute_force_best_matches(texts[:-2]), strict=True
        )
    )
    assert scores[-2:].tolist() == [0, 0]
    single_index_result = find_best_matches(
        keys,
        corpus.queries(text_array, None),
        [SearchIndex(build_index_batch(keys, text_array, corpus))],
        corpus,
    )
    assert (matches[:-2].tolist(), scores.tolist()) == (
        single_index_result[0][:-2].tolist(),
        single_index_result[1].tolist(),
    )


def exhaustive_bm25_search(text_array, keys, corpus):
    """Return each text's best-matching other key and its score, querying all terms. Ties go to the smallest key."""
    index = ShardIndex(text_array, corpus)
    scores = np.array(
        [
            next(index.searches(seed, 1 << 30)) * (keys != key)
            for seed, key in enumerate(keys)
        ]
    )
    return [keys[row == row.max()].min() for row in scores], scores.max(1).tolist()


@pytest.mark.parametrize(
    "row_cells", [1 << 24, 1000], ids=["rows for all common terms", "room for few rows"]
)
@pytest.mark.parametrize(
    ("limit", "most"), [("INDEX_TEXTS", 200), ("INDEX_POSTINGS", 9000)]
)
def test_merged_indexes_and_quantized_weights_preserve_best_matches(
    spark, monkeypatch, limit, most, row_cells
):
    # Synthetic data: near ties, many exact ties, queries too long for 16 bits, and duplicates across partitions.
    texts = generate_loosely_related_texts(300) + [prose(i, 10 + i) for i in range(100)]
    texts += [f"ship sail sea own{i}" for i in range(100)]
    texts += [
        " ".join(f"long{word_id}" for word_id in range(word_count))
        for word_count in (3000, 3001, 3002)
    ] + texts[::10]
    random.Random(0).shuffle(texts)
    corpus = compute_corpus_statistics(
        create_documents(spark, texts).select(text_bytes())
    )
    text_array = pa.array(texts, pa.binary())
    keys = -text_array.dictionary_encode().indices.to_numpy().astype(int)
    monkeypatch.setattr(f"claimloom.llm.bm25.{limit}", most)
    monkeypatch.setattr("claimloom.llm.bm25._ROW_CELLS", row_cells)
    index_batches = (
        build_index_batch(keys[partition], text_array.take(partition), corpus)
        for partition in np.array_split(np.arange(len(texts)), 20)
    )
    indexes = [
        SearchIndex(pa.concat_batches(rows))
        for rows in batched(merge_indexes(index_batches), INDEX_ROWS)
    ]
    assert 1 < len(indexes) < 8
    matches, scores = find_best_matches(
        keys, corpus.queries(text_array, None), indexes, corpus
    )
    assert (matches.tolist(), scores.tolist()) == exhaustive_bm25_search(
        text_array, keys, corpus
    )


def test_small_input_partitions_share_an_index(spark, byte_tokenizer, monkeypatch):
    index_counts = []
    parallelism = spark.sparkContext.defaultParallelism

    def spy_map_batches(df, func, schema):
        mapped_df = map_batches(df, func, schema)
        if "weights" in mapped_df.columns:
            index_counts.append(mapped_df.count() // INDEX_ROWS)
        return mapped_df

    monkeypatch.setattr("claimloom.llm.routing.map_batches", spy_map_batches)
    docs = create_documents(spark, generate_loosely_related_texts(400)).repartition(
        3 * parallelism
    )
    pack_by_retrieval(docs, byte_tokenizer, 0, 64, shard_bytes=20_000)
    assert len(index_counts) == 1 and 0 < index_counts[0] <= parallelism


def test_search_returns_one_row_per_text_regardless_of_index_count(
    spark, byte_tokenizer, monkeypatch
):
    row_counts = []

    def spy_map_batches(df, func, schema):
        mapped_df = map_batches(df, func, schema)
        if "neighbour" in mapped_df.columns:
            row_counts.append(mapped_df.count())
        return mapped_df

    monkeypatch.setattr("claimloom.llm.routing.map_batches", spy_map_batches)
    pack_by_retrieval(
        create_documents(spark, generate_loosely_related_texts(400)).repartition(6),
        byte_tokenizer,
        0,
        64,
        64,
        20_000,
    )
    assert row_counts == [400]


def test_texts_are_shuffled_once_when_routes_exceed_broadcast_limit(
    spark, byte_tokenizer, monkeypatch
):
    monkeypatch.setattr("claimloom.operators.skew.MAX_BROADCAST_ROWS", 10)
    docs = materialize(create_documents(spark, generate_loosely_related_texts(100) * 2))
    packed_df = pack_by_retrieval(docs, byte_tokenizer, 0, 64, shard_bytes=10_000)
    assert [
        shuffle.partition(",")[0] for shuffle in get_shuffle_partitionings(packed_df)
    ] == ["hashpartitioning(group"]
    assert to_multiset(packed_df.filter("start = 0"), "doc_id") == to_multiset(
        docs, "doc_id"
    )


def test_routing_is_stable_when_input_partitioning_changes_between_reads(
    spark, byte_tokenizer
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 2)
    docs = materialize(
        create_documents(
            session, generate_loosely_related_texts(100) + ["bread oven"] * 100
        ).repartition(6)
    )
    packed_df = pack_by_retrieval(docs, byte_tokenizer, 0, 64, shard_bytes=10_000)
    results = []
    for num_partitions in (2, 6, 1):
        session.conf.set("spark.sql.files.minPartitionNum", num_partitions)
        assert docs.select("doc_id").rdd.getNumPartitions() == num_partitions
        results.append(
            to_multiset(packed_df, "doc_id", "start", "sequence_id", "offset")
        )
    assert results[0] == results[1] == results[2]


def test_cluster_too_large_for_one_task_preserves_all_rows(
    spark, byte_tokenizer, monkeypatch
):
    monkeypatch.setattr("claimloom.llm.routing.TEXTS_PER_FAMILY", 50)
    docs = create_documents(
        spark, [f"ship sail sea own{doc_id}" for doc_id in range(500)]
    )
    packed_df = pack_by_retrieval(docs, byte_tokenizer, 0, 64, shard_bytes=20_000)
    assert to_multiset(packed_df.filter("start = 0"), "doc_id") == to_multiset(
        docs, "doc_id"
    )


def test_search_uses_remaining_terms_when_top_terms_match_only_a_duplicate(
    spark, byte_tokenizer
):
    texts = [
        " ".join(
            [
                f"topic{doc_id // 2}",
                *(f"own{doc_id}x{word_id}" for word_id in range(70)),
            ]
        )
        for doc_id in range(60)
    ]
    shard_by_doc = get_shards_by_document(
        create_documents(spark, texts * 2), byte_tokenizer, 10_000
    )
    assert len(set(shard_by_doc.values())) > 8 and all(
        shard_by_doc[doc_id] == shard_by_doc[doc_id ^ 1] for doc_id in shard_by_doc
    )


def test_only_clusters_larger_than_a_shard_are_split(spark, byte_tokenizer):
    # Synthetic data: three near-duplicate clusters that fit in a shard, one that does not, and many exact duplicates.
    cluster_ids = [
        cluster_id
        for cluster_id, size in enumerate([300, 300, 300, 2000])
        for _ in range(size)
    ]
    texts = [
        f"ship{cluster_id} sail{cluster_id} sea{cluster_id} own{doc_id}"
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]
    shard_by_doc = get_shards_by_document(
        create_documents(spark, texts + ["bread oven"] * 2000), byte_tokenizer, 100_000
    )
    assert [
        len({shard_by_doc[doc_id] for doc_id in range(start, start + 300)})
        for start in (0, 300, 600)
    ] == [1, 1, 1]
    assert (
        len(shard_by_doc) == 4900 and max(Counter(shard_by_doc.values()).values()) < 800
    )


def test_packing_separates_duplicates_and_is_independent_of_partitioning(
    spark, byte_tokenizer
):
    docs = create_documents(
        spark, ["the ship", "the bread", "the star", "the goal"] * 2
    )
    packed_df = pack_by_retrieval(docs, byte_tokenizer, 0, 12)
    assert [
        len({doc_id % 4 for doc_id in row.doc_ids})
        for row in assemble_sequences(packed_df).collect()
    ] == [4, 4]
    columns = ("doc_id", "sequence_id", "offset")
    assert to_multiset(
        pack_by_retrieval(docs.repartition(5), byte_tokenizer, 0, 12), *columns
    ) == to_multiset(packed_df, *columns)


def test_handles_empty_input_and_empty_texts(spark, no_docs, byte_tokenizer):
    assert pack_by_retrieval(no_docs, byte_tokenizer, 0, 8).collect() == []
    packed_df = pack_by_retrieval(
        create_documents(spark, [None, ""]), byte_tokenizer, 0, 8
    )
    assert set(to_multiset(packed_df, "doc_id", "length", "offset")) == {
        (0, 1, 0),
        (1, 1, 1),
    }
