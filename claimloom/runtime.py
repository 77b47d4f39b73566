"""Spark session setup, shared scratch storage and other runtime utilities for jobs."""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import Context, ContextVar, copy_context
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from claimloom.filesystem import HadoopFileSystem

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs share most of their generated code, which exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_METADATA_ROWS = 100_000

_scoped_folders: ContextVar[set[str]] = ContextVar("scoped_folders")
_shipped_app_ids: set[str] = set()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. Callers may also use their own session."""
    builder = SparkSession.builder.appName("claimloom").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimloom-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared scratch directory that is deleted when its :func:`scratch_scope` or the application ends."""
    path = HadoopFileSystem(spark).make_scratch(
        f"{get_checkpoint_dir(spark).rstrip('/')}/claimloom-{label}-{uuid.uuid4().hex}"
    )
    _scoped_folders.get(set()).add(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created in this block on exit, so they do not accumulate in long runs."""
    scratch_dirs: set[str] = set()
    token = _scoped_folders.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in scratch_dirs:
            HadoopFileSystem(spark).discard_scratch(path)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet in a scratch directory and read the result back.

    The copy survives executor loss, truncates the lineage and gives the planner accurate size statistics. Pass
    ``spark`` to read it through another session, which detaches a micro-batch from its restricted streaming session.
    """
    spark = spark or rows.sparkSession
    return _write_and_read_back(rows, spark, scratch_folder(spark, "rows"))


def materialize_unscoped(rows: DataFrame) -> DataFrame:
    """Materialize a small DataFrame so that it outlives the current :func:`scratch_scope`."""
    return Context().run(materialize, rows)


def _write_and_read_back(rows: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class IterationCheckpointer:
    """Checkpoints an iterative computation, retaining only the latest checkpoint."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, then delete the previous checkpoint."""
        spark = rows.sparkSession
        previous_dir, self._folder = self._folder, scratch_folder(spark, "pass")
        checkpoint_df = _write_and_read_back(rows, spark, self._folder)
        if previous_dir:
            HadoopFileSystem(spark).discard_scratch(previous_dir)
            _scoped_folders.get(set()).discard(previous_dir)
        return checkpoint_df


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors, once per application, so tasks can import it without installing it."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_path = f"{Context().run(scratch_folder, spark, 'code')}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    HadoopFileSystem(spark).create_file(zip_path, zip_buffer.getvalue())
    sc.addPyFile(zip_path)
    _shipped_app_ids.add(sc.applicationId)


def collect_metadata(
    rows: DataFrame, description: str, limit: int = MAX_METADATA_ROWS
) -> list[Row]:
    """Collect ``rows`` to the driver, raising an error if there are more than ``limit``.

    Intended for metadata that does not grow with claim volume, such as release numbers.
    """
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"Expected at most {limit} {description}.")
    return collected


def distinct_values(rows: DataFrame, column: str) -> list:
    """Return the sorted, distinct, non-null values of a low-cardinality column."""
    distinct_df = rows.select(column).dropna().distinct()
    return sorted(
        row[0] for row in collect_metadata(distinct_df, f"values of {column}")
    )


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
