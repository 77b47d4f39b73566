"""Round-trip tests for Simple-8b encoding and token files."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimloom.llm.simple8b import BLOCK_IDS, SLOTS, pack
from claimloom.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.support import EDGE_CASE_DOCUMENTS


def test_packed_word_has_expected_bit_layout():
    packed = pack(np.array([4000, 0, 1500, 2000, 4094] * 205))
    assert (
        packed.words[0]
        == 11 << 60 | 4095 << 48 | 2001 << 36 | 1501 << 24 | 1 << 12 | 4001
    )


def test_round_trip_covers_every_selector():
    runs = [np.full(BLOCK_IDS, (1 << 60 // slots) - 2) for slots in SLOTS[2:-1]]
    samples = [*runs, np.full(BLOCK_IDS, 2**32 - 1), np.r_[np.full(130, 2**32 - 1), 5]]
    used_selectors = set()
    for ids in samples:
        packed = pack(ids)
        assert packed.decode().tolist() == ids.tolist()
        used_selectors |= set((packed.words >> 60).tolist())
    assert used_selectors == set(range(16))


def test_outlier_id_is_escaped_without_increasing_bit_width():
    ids = np.full(BLOCK_IDS, 6)
    baseline = pack(ids)
    ids[500] = 3_000_000_000
    packed = pack(ids)
    assert packed.escapes.tolist() == [3_000_000_000]
    assert len(packed.words) == len(baseline.words) < BLOCK_IDS / 19


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(0, 700)), max_size=8), st.data()
)
def test_any_range_decodes_independently(run_specs, data):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [
            np.empty(0, int),
            *(rng.integers(1 << bits, size=size) for bits, size in run_specs),
        ]
    )
    packed = pack(ids)
    assert packed.decode().tolist() == ids.tolist()
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert packed.decode(start, stop).tolist() == ids[start:stop].tolist()


@pytest.fixture(scope="module")
def folder(spark, odd_docs, word_tokenizer, tmp_path_factory):
    session = spark.newSession()
    folder = tmp_path_factory.mktemp("token files")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = session.read.parquet(*odd_docs.inputFiles())
    write_token_files(
        docs, str(folder), word_tokenizer, end_id=1, text_bytes_per_file=1500
    )
    return folder


def test_edge_case_documents_round_trip_in_doc_id_order(spark, folder, word_tokenizer):
    tokenizer = Tokenizer.from_file(word_tokenizer)
    rows = read_token_files(spark, str(folder)).orderBy("start").collect()
    expected = [
        (doc_id, *tokenizer.encode(text or "").ids, 1)
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert Counter(
        (row.doc_id, *np.frombuffer(row.token_ids, "<u4").tolist()) for row in rows
    ) == Counter(expected)
    assert [row.doc_id for row in rows] == [None] * 3 + sorted(
        row[0] for row in expected if row[0] is not None
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(row.token_ids) // 4 for row in rows[:-1]),
    ]
    assert all(4 * row.n_tokens == len(row.token_ids) for row in rows)


def test_files_are_readable_without_spark_and_smaller_than_raw_ids(folder):
    contents = [path.read_bytes() for path in sorted(folder.glob("*.s8b"))]
    files = list(map(TokenFile.from_bytes, contents))
    doc_ids = [
        doc_id for file in files for doc_id in file.doc_ids.drop_null().to_pylist()
    ]
    assert len(files) > 8 and doc_ids == sorted(doc_ids)
    assert sum(map(len, contents)) < 2.5 * sum(file.ids.size for file in files)
    for corrupted in (contents[0][:-1], b"PAR1" + contents[0][4:], b""):
        with pytest.raises(ValueError):
            TokenFile.from_bytes(corrupted)


def test_write_rejects_existing_output(odd_docs, folder, word_tokenizer):
    with pytest.raises(FileExistsError):
        write_token_files(odd_docs, str(folder), word_tokenizer, end_id=1)


def test_handles_empty_input(spark, no_docs, word_tokenizer, tmp_path):
    write_token_files(no_docs, str(tmp_path), word_tokenizer, end_id=1)
    assert read_token_files(spark, str(tmp_path)).collect() == []
