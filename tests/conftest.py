"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from claimloom.plans.index import all_queries
from claimloom.runtime import build_session
from tests.support.claim_set import ClaimSet
from tests.support.messy import generate_messy_claims
from tests.support.plans import get_shuffle_partitionings
from tests.support.results import collect_normalized_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local Spark session with a temporary checkpoint directory."""
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder() -> Callable[[str], str]:
    """A function that returns the sample data directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return lambda scale_factor: str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def store(tmp_path_factory: pytest.TempPathFactory) -> Callable[[ClaimSet], str]:
    """A function that writes a claim set as source tables to a new directory and returns its path."""
    return lambda claims: claims.write(tmp_path_factory.mktemp("tables"))


@pytest.fixture(scope="session")
def answers(
    spark: SparkSession, store: Callable[[ClaimSet], str]
) -> Callable[[ClaimSet], Callable[..., list]]:
    """A factory that writes a claim set and returns a function to run a named query on it and collect the rows."""

    def make_query_runner(claims: ClaimSet) -> Callable[..., list]:
        data_dir = store(claims)
        return lambda name, *columns: collect_normalized_rows(
            all_queries()[name](spark, data_dir), *columns
        )

    return make_query_runner


@pytest.fixture(scope="session")
def messy() -> ClaimSet:
    """Random claims with many nulls, ties, resubmissions and orphan records."""
    return generate_messy_claims(seed=7)


@pytest.fixture(scope="session")
def messy_folder(store: Callable[[ClaimSet], str], messy: ClaimSet) -> str:
    """A directory containing the messy claims as source tables."""
    return store(messy)


@pytest.fixture
def written_shuffles(monkeypatch: pytest.MonkeyPatch) -> dict[str, list[str]]:
    """Shuffle partitionings of the last write to each warehouse table during a test, keyed by table name."""
    shuffles_by_table = {}
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, path: str, **options: str) -> None:
        shuffles_by_table[Path(path).parent.name] = get_shuffle_partitionings(
            writer._df
        )
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return shuffles_by_table
