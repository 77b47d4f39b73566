"""Shared corpus and tokenizer fixtures."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from claimloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, get_tokenizer_path
from claimloom.runtime import materialize
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    """Edge cases: nulls in every column, empty and long texts, duplicate rows and ids, and column name collisions."""
    return materialize(with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS)))


@pytest.fixture(scope="session")
def no_docs(odd_docs: DataFrame) -> DataFrame:
    """An empty, materialized documents DataFrame."""
    return materialize(odd_docs.limit(0))


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    """Path to a byte-level tokenizer."""
    return get_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    """Path to a tokenizer that lowercases text and drops whitespace."""
    return get_tokenizer_path(WORD_TOKENIZER)
