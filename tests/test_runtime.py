"""Tests for scratch storage and other Spark session utilities."""

from types import SimpleNamespace

import pytest

from claimloom.filesystem import HadoopFileSystem
from claimloom.runtime import (
    IterationCheckpointer,
    collect_metadata,
    materialize,
    run_concurrently,
    scratch_scope,
    get_checkpoint_dir,
)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    outer_scope_df = materialize(session.range(3))
    with scratch_scope(session):
        run_concurrently(
            session,
            lambda: materialize(session.range(1)),
            lambda: materialize(session.range(2)),
        )
        assert len(list(tmp_path.iterdir())) == 3
    assert len(list(tmp_path.iterdir())) == 1
    assert outer_scope_df.count() == 3


def test_each_iteration_deletes_previous_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    fs = HadoopFileSystem(spark)
    with scratch_scope(spark):
        first_df = checkpointer.materialize(spark.range(3))
        second_df = checkpointer.materialize(first_df.filter("id > 0"))
        assert second_df.count() == 2 and not any(map(fs.exists, first_df.inputFiles()))
    assert not any(map(fs.exists, second_df.inputFiles()))


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_discard_scratch_rejects_non_scratch_directory(spark, tmp_path):
    with pytest.raises(ValueError, match="not a scratch folder"):
        HadoopFileSystem(spark).discard_scratch(str(tmp_path))
    assert tmp_path.exists()


def test_collect_metadata_enforces_row_limit(spark):
    assert len(collect_metadata(spark.range(5), "numbers", limit=5)) == 5
    with pytest.raises(ValueError, match="at most 4 numbers"):
        collect_metadata(spark.range(5), "numbers", limit=4)
