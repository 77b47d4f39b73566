"""Tests for source mixing: target sizes against exact fractions, and sampled repetition counts."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from claimloom.llm.mixing import MixConfig, count_repetitions, mix_sources
from claimloom.runtime import materialize
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    to_multiset,
    documents,
    with_clashing_columns,
)
from tests.support.results import collect_by_key

PATTERN = MixConfig((5, 2, 1))


def compute_water_filling_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: PATTERN.weights[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        size_per_weight = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * size_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        targets |= {source: 3 * sizes[source] for source in capped_sources}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_sources
        }


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    docs = documents(
        spark, [(1, "w " * 4, "Z"), (2, "w " * 10, "a"), (3, "w " * 86, None)]
    )
    rows = collect_by_key(count_repetitions(docs, PATTERN), "doc_id")
    assert [rows[doc_id][1:] for doc_id in (1, 2, 3)] == [
        (4, 4, 12, 3),
        (10, 10, 30, 3),
        (86, 86, 58, 1),
    ]


def test_named_weights_with_budget_exceeding_caps(spark):
    docs = documents(
        spark, [(1, "a b", "named"), (2, "a\xa0b\vc", None), (3, "a b", "unnamed")]
    )
    repetitions_df = count_repetitions(
        docs, MixConfig({"named": 1, None: 9}, max_epochs=2, budget=10)
    )
    assert set(
        to_multiset(repetitions_df, "doc_id", "size", "target", "repetitions")
    ) == {(1, 2, 4, 2), (2, 2, 4, 2), (3, 2, 0, 0)}
    with pytest.raises(ValueError, match="negative"):
        MixConfig((1, -1))


def test_skewed_sources_are_within_half_a_document_of_target(spark):
    source = "if(id % 2 = 0, 'hot', string(id % 7)) AS source"
    docs = spark.range(12_000).selectExpr(
        "id AS doc_id", "repeat('w ', int(id * 31 % 20)) AS text", source
    )
    repetitions_df = count_repetitions(docs, PATTERN)
    rows_by_source = defaultdict(list)
    for row in repetitions_df.join(docs, "doc_id").collect():
        rows_by_source[row.source].append(row)
    targets = compute_water_filling_targets(
        {
            source: sum(row.size for row in rows)
            for source, rows in rows_by_source.items()
        }
    )
    for source, rows in rows_by_source.items():
        epochs = targets[source] // rows[0].source_size
        assert rows[0].target == pytest.approx(float(targets[source]))
        assert (
            abs(sum(row.size * row.repetitions for row in rows) - targets[source])
            <= 19 / 2
        )
        assert {row.repetitions for row in rows} <= {epochs, min(epochs + 1, 3)}

    baseline = to_multiset(repetitions_df, "doc_id", "repetitions")
    assert (
        to_multiset(
            count_repetitions(docs.repartition(5), PATTERN), "doc_id", "repetitions"
        )
        == baseline
    )
    assert (
        to_multiset(
            count_repetitions(docs, MixConfig((5, 2, 1), seed=1)),
            "doc_id",
            "repetitions",
        )
        != baseline
    )


def test_sampling_cutoff_splits_rows_with_same_id_and_text(spark):
    df = spark.range(140, numPartitions=3).selectExpr(
        "if(id < 70, 1L, NULL) AS doc_id",
        "'two words' AS text",
        "if(id < 70, 'a', NULL) AS source",
        "100 + id AS line",
    )
    docs = materialize(with_clashing_columns(df))
    # Weights 5 and 2 split the 280-word budget into 200 and 80 words, or 100 and 40 rows.
    repetition_counts = to_multiset(
        count_repetitions(docs, PATTERN), "doc_id", "target", "repetitions"
    )
    assert repetition_counts == {
        (1, 200, 2): 30,
        (1, 200, 1): 40,
        (None, 80, 1): 40,
        (None, 80, 0): 30,
    }

    mixed_docs = materialize(mix_sources(docs, PATTERN))
    assert to_multiset(mixed_docs, "line") == Counter(
        (line,) for line in [*range(100, 130), *range(100, 210)]
    )
    assert_columns_preserved(mixed_docs, docs)


def test_handles_edge_case_rows(odd_docs):
    doc_sizes = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in EDGE_CASE_DOCUMENTS
    ]
    source_sizes = Counter()
    for _, size, source in doc_sizes:
        source_sizes[source] += size
    targets = compute_water_filling_targets(source_sizes)
    repetitions_df = count_repetitions(odd_docs, PATTERN)
    expected = [
        (doc_id, size, source_sizes[source], targets[source])
        for doc_id, size, source in doc_sizes
    ]
    assert to_multiset(
        repetitions_df, "doc_id", "size", "source_size", "target"
    ) == Counter(expected)

    mixed_docs = mix_sources(odd_docs, PATTERN)
    assert to_multiset(mixed_docs, "doc_id") == Counter(
        (row.doc_id,)
        for row in repetitions_df.collect()
        for _ in range(row.repetitions)
    )
    assert_columns_preserved(mixed_docs, odd_docs)


def test_handles_empty_input_and_null_text(spark, no_docs):
    assert mix_sources(no_docs, PATTERN).collect() == []
    assert to_multiset(
        count_repetitions(documents(spark, [(1, None, "a")]), PATTERN), "*"
    ) == {(1, 0, 0, 0, 0): 1}
