"""Extract password-protected zip archives on the executors.

A zip member is a single encrypted, compressed stream and is not splittable, so one task extracts it. Members
are streamed from the shared file system in blocks, regardless of size. Downstream steps read the extracted
files, which are splittable.
"""

import shutil
import sys
import uuid
import zipfile
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from claimloom.filesystem import HadoopFileSystem
from claimloom.functions.frames import create_literal_df
from claimloom.schema.layouts import EXPECTED_FEEDS

DEFAULT_MEMBERS = {f"{feed}.out": feed for feed in EXPECTED_FEEDS}
_BLOCK_BYTES = 1024 * 1024

# Pickle this module's task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ArchiveError(RuntimeError):
    """Raised when a release directory contains more than one archive."""


def find_archive(spark: SparkSession, release_dir: str, suffix: str) -> str | None:
    """Return the URI of the single file in ``release_dir`` ending in ``suffix``, or None if there is no match."""
    matches = [
        entry
        for entry in HadoopFileSystem(spark).entries(release_dir)
        if entry.name.endswith(suffix) and not entry.is_folder
    ]
    if len(matches) > 1:
        raise ArchiveError(
            f"{release_dir} holds more than one archive: {', '.join(entry.name for entry in matches)}."
        )
    return matches[0].uri if matches else None


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path for use in a task."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, path = rest.removeprefix("//").partition("/")
    arrow_fs, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return arrow_fs, f"{root.rstrip('/')}/{path}"


def _extract_member(
    archive_uri: str, member: str, target_uri: str, password: bytes
) -> bool:
    """Extract one member unless the target already exists. Return False if the member is not in the archive."""
    target_fs, target_path = resolve_arrow_path(target_uri)
    if target_fs.get_file_info(target_path).is_file:
        return True
    archive_fs, archive_path = resolve_arrow_path(archive_uri)
    with archive_fs.open_input_file(archive_path) as archive_file, zipfile.ZipFile(
        archive_file
    ) as archive:
        if member not in archive.namelist():
            return False
        target_dir = target_path.rpartition("/")[0]
        temp_path = f"{target_dir}/.{uuid.uuid4().hex}.draft"
        target_fs.create_dir(target_dir)
        try:
            with archive.open(
                member, pwd=password
            ) as source, target_fs.open_output_stream(temp_path) as sink:
                shutil.copyfileobj(source, sink, _BLOCK_BYTES)
            target_fs.move(temp_path, target_path)
        finally:
            if target_fs.get_file_info(temp_path).is_file:
                target_fs.delete_file(temp_path)
    return True


def extract_members(
    spark: SparkSession,
    archives: Mapping[str, str],
    password: str,
    members: Mapping[str, str] = DEFAULT_MEMBERS,
) -> None:
    """Extract the listed members of each archive into its target directory, naming each file after its feed.

    Files become visible only when fully written, so failed tasks and interrupted runs are safe to retry. The
    password is captured in the task closure and never appears in query plans, configuration or logs.
    """
    password_bytes = password.encode()
    tasks = [
        {
            "archive_uri": archive_uri,
            "member": member,
            "target_uri": f"{target_dir}/{feed}",
        }
        for member, feed in members.items()
        for archive_uri, target_dir in archives.items()
    ]

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "found": [
                        _extract_member(**task, password=password_bytes)
                        for task in batch.to_pylist()
                    ]
                }
            )

    if tasks:
        tasks_df = create_literal_df(
            spark, tasks, "archive_uri string, member string, target_uri string"
        )
        num_partitions = min(len(tasks), 2 * spark.sparkContext.defaultParallelism)
        tasks_df.repartition(num_partitions).mapInArrow(
            extract_partition, "found boolean"
        ).write.format("noop").mode("append").save()
