"""Tests for exact deduplication, whose results must not depend on the Bloom filter's false positive rate."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from claimloom.llm.bloom import BloomFilter
from claimloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from claimloom.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    to_multiset,
    documents,
)
from tests.support.results import assert_matches_sql


def max_doc_id(ids):
    return max((doc_id for doc_id in ids if doc_id is not None), default=None)


def test_deduplicates_edge_case_rows(odd_docs):
    ids_by_digest = defaultdict(list)
    for doc_id, text, _ in EDGE_CASE_DOCUMENTS:
        ids_by_digest[hashlib.sha256((text or "").encode()).hexdigest()].append(doc_id)
    expected = [
        (id_, max_doc_id(ids), len(ids), id_ == max_doc_id(ids), digest)
        for digest, ids in ids_by_digest.items()
        for id_ in ids
    ]
    assert to_multiset(find_exact_duplicates(odd_docs), "*") == Counter(expected)

    deduplicated = drop_exact_duplicates(odd_docs)
    assert to_multiset(deduplicated, "doc_id") == Counter(
        (max_doc_id(ids),) for ids in ids_by_digest.values()
    )
    assert_columns_preserved(deduplicated, odd_docs)


def test_is_case_and_whitespace_sensitive_and_breaks_ties_on_other_columns(spark):
    docs = documents(
        spark, [(1, "a", "z"), (1, "a", "y"), (2, "A", "z"), (3, "a ", "z")]
    )
    assert set(to_multiset(drop_exact_duplicates(docs), "*").elements()) == {
        (1, "a", "y"),
        (2, "A", "z"),
        (3, "a ", "z"),
    }


def test_handles_saturated_bloom_filter_and_hot_key(spark):
    docs = spark.range(180_000).selectExpr(
        "id AS doc_id", "string(if(id < 60000, -1, id % 100000)) AS text"
    )
    counts = (
        find_exact_duplicates(docs, max_filter_bytes=1)
        .groupBy("group_size", "kept")
        .count()
    )
    assert set(to_multiset(counts, "*")) == {
        (60_000, True, 1),
        (60_000, False, 59_999),
        (2, True, 20_000),
        (2, False, 20_000),
        (1, True, 80_000),
    }


@pytest.mark.parametrize("at_least", [1, 2])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, at_least):
    members = spark.range(10_000)
    key_hash = xxhash64("id")
    inserted_keys = members.union(spark.range(50_000)) if at_least == 2 else members
    candidates, non_candidates = BloomFilter.of(
        inserted_keys, key_hash, at_least
    ).split(spark.range(50_000), key_hash)
    assert non_candidates.agg(F.min("id")).first()[0] >= 10_000
    assert 10_000 <= candidates.count() == 50_000 - non_candidates.count() < 10_200


def test_plan_has_no_python_udfs_and_shuffles_only_candidates(odd_docs, capsys):
    drop_exact_duplicates(odd_docs).explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Pandas", plan)
    before, after = plan.split("Exchange hashpartitioning")
    assert "LeftAnti" in before and "LeftSemi" in after and "LeftAnti" not in after


def test_handles_empty_input(no_docs):
    assert (
        find_exact_duplicates(no_docs).collect()
        == drop_exact_duplicates(no_docs).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_folder):
    sf_dir = sample_folder("sf0.01")
    assert (
        assert_matches_sql(
            exact_duplicates(spark, sf_dir), sf_dir, EXACT_DUPLICATES_SQL
        )
        > 0
    )
