"""Tests for the gradient-boosted trees and the quality classifier, evaluated on held-out data."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from claimloom.llm.boosted_trees import BoostingParams, fit_forest
from claimloom.llm.quality import (
    STATISTICS,
    compute_document_statistics,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from claimloom.llm.queries import (
    is_held_out,
    build_quality_model,
    quality_scores,
    read_table,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    to_multiset,
    junk,
    create_documents,
    prose,
)


@pytest.fixture(scope="module")
def quadrants():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > 0)).astype(float)
    return (
        features,
        labels,
        fit_forest(features[:2000], labels[:2000], BoostingParams()),
    )


def test_trees_learn_feature_interaction(quadrants):
    features, labels, forest = quadrants
    assert (
        (forest.probabilities(features[2000:]) > 0.5) == labels[2000:]
    ).mean() > 0.97


def test_vectorized_traversal_matches_recursive_traversal(quadrants):
    features, _, forest = quadrants

    def traverse(row, tree, node=0):
        if node >= forest.features.shape[1]:
            return forest.leaves[tree, node - forest.features.shape[1]]
        goes_right = row[forest.features[tree, node]] > forest.thresholds[tree, node]
        return traverse(row, tree, 2 * node + (2 if goes_right else 1))

    margins = np.array(
        [
            forest.bias + sum(traverse(row, tree) for tree in range(len(forest.leaves)))
            for row in features[:50]
        ]
    )
    assert forest.probabilities(features[:50]) == pytest.approx(
        1 / (1 + np.exp(-margins))
    )


def test_document_statistics_match_known_values():
    text_stats, empty_stats = compute_document_statistics(
        pa.array([b"No no no.\nA 1 1\nA 1 1", b""])
    )
    expected = {
        "upper_case_share": 3 / 21,
        "words": 9,
        "top_word_share": 3 / 9,
        "stutter_share": 2 / 9,
    }
    expected |= {
        "distinct_word_share": 5 / 9,
        "distinct_line_share": 2 / 3,
        "finished_line_share": 1 / 3,
    }
    assert {
        name: text_stats[STATISTICS.index(name)] for name in expected
    } == pytest.approx(expected)
    assert not empty_stats.any()


@pytest.fixture(scope="module")
def labelled(spark):
    docs = create_documents(
        spark,
        [(prose if doc_id % 4 else junk)(doc_id, 10 + doc_id) for doc_id in range(200)],
    )
    return docs, docs.selectExpr("doc_id", "int(doc_id % 4 > 0) AS quality")


@pytest.fixture(scope="module")
def model(labelled):
    return train_quality_model(*labelled, max_rows=150)


def test_keeps_unseen_prose_and_drops_nearly_all_unseen_junk(spark, model):
    docs = create_documents(
        spark,
        [(prose if doc_id < 200 else junk)(1000 + doc_id, 80) for doc_id in range(400)],
    )
    retained_ids = {
        doc_id for (doc_id,) in to_multiset(drop_low_quality(docs, model), "doc_id")
    }
    assert retained_ids >= set(range(200)) and len(retained_ids) <= 210


def test_training_sample_is_bounded_and_deterministic(labelled, model):
    docs, labels = labelled
    assert abs(train_quality_model(docs, labels, max_rows=1).bias) == pytest.approx(
        np.log(2)
    )
    assert (
        train_quality_model(docs.repartition(7), labels, max_rows=150).leaves
        == model.leaves
    ).all()


def test_handles_edge_case_documents(spark, odd_docs, model):
    scores = to_multiset(score_quality(odd_docs, model), "doc_id", "score")
    expected = model.probabilities(
        compute_document_statistics(
            pa.array([row[1] or "" for row in EDGE_CASE_DOCUMENTS], pa.binary())
        )
    )
    assert set(scores) == {
        (row[0], score)
        for row, score in zip(EDGE_CASE_DOCUMENTS, expected, strict=True)
    }
    assert scores.total() == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert_columns_preserved(drop_low_quality(odd_docs, model), odd_docs)

    labels = [(5, 1), (6, 1), (6, 0), (10, 0), (11, None), (None, 0), (999, 0), (15, 1)]
    trained_model = train_quality_model(
        odd_docs, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    assert trained_model.bias == pytest.approx(np.log((2.5 + 1) / (1.5 + 1)))


def test_handles_empty_input(labelled, no_docs):
    docs, labels = labelled
    untrained_model = train_quality_model(no_docs, labels)
    assert set(to_multiset(score_quality(docs, untrained_model), "score")) == {(0.5,)}
    assert score_quality(no_docs, untrained_model).collect() == []


def test_held_out_labels_do_not_leak_into_training(labelled, tmp_path):
    docs, labels = labelled
    flipped_labels = labels.withColumn(
        "quality", when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    )
    for name, df in {"true": labels, "flipped": flipped_labels}.items():
        df.write.parquet(str(tmp_path / name / "labels.parquet"))
    baseline_model, flipped_model = (
        build_quality_model(docs, str(tmp_path / name)) for name in ("true", "flipped")
    )
    assert (baseline_model.leaves == flipped_model.leaves).all()


def test_held_out_accuracy_on_sample_tables(spark, sample_folder):
    folder = sample_folder("sf0.01")
    held_out_df = (
        quality_scores(spark, folder)
        .filter("held_out")
        .join(read_table(spark, folder, "labels"), "doc_id")
    )
    row_count, accuracy = held_out_df.selectExpr(
        "count(*)", "avg(int(predicted = quality))"
    ).first()
    assert row_count > 50 and accuracy >= 0.97
