"""End-to-end tests of the corpus pipeline stages on synthetic cases, edge cases and empty input."""

import zlib

import pytest

import corpus_pipeline
from claimloom.llm import queries
from claimloom.runtime import materialize
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    to_multiset,
    documents,
    junk,
    prose,
    with_clashing_columns,
)
from tests.support.results import collect_by_key

CLEAN = set(range(100, 190))
JUNK = set(range(200, 230))
ORIGINAL, EXACT_COPY, NEAR_COPY = 300, 301, 302


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    duplicate_text = prose(300, 2000)
    rows = [
        (doc_id, prose(doc_id, 5 * doc_id - 480), f"src{doc_id % 4}")
        for doc_id in CLEAN
    ]
    rows += [(doc_id, junk(doc_id, 10 * doc_id - 1980), "src0") for doc_id in JUNK]
    rows += [
        (ORIGINAL, duplicate_text, "src1"),
        (EXACT_COPY, duplicate_text, "src1"),
        (NEAR_COPY, f"{duplicate_text} Fin.", "src1"),
    ]
    with_clashing_columns(documents(spark, rows + EDGE_CASE_DOCUMENTS)).write.parquet(
        str(folder / "documents.parquet")
    )
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id in CLEAN)) for doc_id in CLEAN | JUNK],
        "doc_id long, quality int",
    )
    labels.write.parquet(str(folder / "labels.parquet"))
    return str(folder)


def test_each_stage_outputs_expected_documents(spark, folder):
    docs = source_df = queries.read_table(spark, folder, "documents")
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
        assert_columns_preserved(docs, source_df)
        ids_by_stage.append(
            {
                doc_id
                for (doc_id,) in to_multiset(docs.filter("doc_id >= 100"), "doc_id")
            }
        )
    assert ids_by_stage[0] == CLEAN | {ORIGINAL, EXACT_COPY, NEAR_COPY}
    assert ids_by_stage[1:3] == [CLEAN | {EXACT_COPY, NEAR_COPY}, CLEAN | {EXACT_COPY}]
    mixed_counts = to_multiset(docs, "doc_id")
    assert (
        ids_by_stage[3] <= ids_by_stage[2]
        and 1
        < mixed_counts[EXACT_COPY,]
        <= max(mixed_counts[doc_id,] for doc_id in ids_by_stage[3])
        == 3
    )
    assert (
        to_multiset(corpus_pipeline.run(spark, folder).filter("start = 0"), "doc_id")
        == mixed_counts
    )


@pytest.mark.parametrize(
    "stage", [pytest.param(stage, id=name) for name, stage in corpus_pipeline.STAGES]
)
def test_stage_handles_empty_input(spark, folder, no_docs, stage):
    assert stage(spark, no_docs, folder).collect() == []


def test_queries_handle_null_text(spark, tmp_path):
    documents(spark, [(7, None, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    empty_sha256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    expected = {
        queries.stored_token_ids: (7, 0, 1, zlib.crc32(b"\1\0\0\0")),
        queries.source_mix: (7, 0, 0, 0, 0),
        queries.near_copies: (7, "0" * 16, 7, 1),
        queries.token_counts: (7, 0, 0, False),
        queries.repeated_passages: (7, 0, 0, 0, empty_sha256),
        queries.packed_sequences: (7, 0, 1, zlib.crc32(bytes(4)), 1, 0, 0),
    }
    assert {
        query: tuple(collect_by_key(query(spark, str(tmp_path)), "doc_id")[7])
        for query in expected
    } == expected
