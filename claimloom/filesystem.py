"""Directory listing and small control file I/O on any file system configured for the cluster."""

import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or directory in a listing; ``uri`` includes the scheme."""

    name: str
    uri: str
    is_folder: bool


class HadoopFileSystem:
    """Thin wrapper for the Hadoop FileSystem operations that the DataFrame API does not expose."""

    def __init__(self, spark: SparkSession):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()
        self._own_folders: set[str] = set()

    def _locate(self, location: str):
        path = self._path_class(location)
        return path.getFileSystem(self._configuration), path

    def qualify(self, location: str) -> str:
        """Return a path as a fully qualified URI, including the scheme."""
        fs, path = self._locate(location)
        return fs.makeQualified(path).toString()

    def as_url(self, uri: str) -> str:
        """Percent-encode a listed URI to match the ``_metadata.file_path`` value reported by a scan."""
        return self._path_class(uri).toUri().toString()

    def exists(self, location: str) -> bool:
        """Return whether a file or directory exists."""
        fs, path = self._locate(location)
        return fs.exists(path)

    def size(self, location: str) -> int:
        """Return the size of a file, or the recursive size of a directory, in bytes."""
        fs, path = self._locate(location)
        return fs.getContentSummary(path).getLength()

    def entries(self, directory: str) -> list[FileEntry]:
        """List a directory's immediate children sorted by name, or return an empty list if it does not exist."""
        fs, path = self._locate(directory)
        if not fs.exists(path):
            return []
        children = [
            (status.getPath().toString(), status.isDirectory())
            for status in fs.listStatus(path)
        ]
        return sorted(
            FileEntry(uri.rpartition("/")[2], uri, is_dir) for uri, is_dir in children
        )

    def read_text(self, location: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, path = self._locate(location)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, location: str, text: str) -> None:
        """Create a small UTF-8 file with the same guarantees as :meth:`create_file`."""
        self.create_file(location, text.encode())

    def create_file(self, location: str, content: bytes) -> None:
        """Create a small file atomically. An existing file is never overwritten."""
        fs, path = self._locate(location)
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(location)

    def starts_with(self, location: str, prefix: bytes) -> bool:
        """Return whether a file's content starts with ``prefix``."""
        fs, path = self._locate(location)
        stream = fs.open(path)
        try:
            return bytes(stream.readNBytes(len(prefix))) == prefix
        finally:
            stream.close()

    def new_folder_name(self, prefix: str) -> str:
        """Generate a unique directory name and register it as owned by this instance."""
        self._own_folders.add(name := f"{prefix}{uuid.uuid4().hex}")
        return name

    def remove_if_own(self, directory: str) -> bool:
        """Delete a directory only if it or an ancestor was named by this instance's :meth:`new_folder_name`."""
        if self._own_folders.isdisjoint(directory.split("/")):
            return False
        fs, path = self._locate(directory)
        return fs.delete(path, True)

    def make_scratch(self, directory: str) -> str:
        """Create a scratch directory, deleted on application exit, and return its URI. Fails if it already exists."""
        fs, path = self._locate(self.qualify(directory))
        if fs.exists(path):
            raise FileExistsError(directory)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return path.toString()

    def discard_scratch(self, directory: str) -> None:
        """Delete a scratch directory early. Fails unless :meth:`make_scratch` created it in this application."""
        fs, path = self._locate(directory)
        if not fs.cancelDeleteOnExit(path):
            raise ValueError(
                f"{directory} is not a scratch folder of this application."
            )
        fs.delete(path, True)
