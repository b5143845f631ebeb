"""Utilities for small files on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def file_name(load_id: str) -> str:
    """Validate that a load ID is safe to use as a file name, and return it."""
    if not re.fullmatch(r"[A-Za-z0-9._+-]+", load_id):
        raise ValueError(
            f"A load id takes letters, digits and . _ + - only: {load_id!r}"
        )
    return load_id


class FileSystemClient:
    """Hadoop FileSystem wrapper for operations that DataFrame readers and writers do not provide."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, pattern: str) -> bool:
        """Return whether any path matches a glob pattern."""
        return bool(self._system.globStatus(self._path(pattern)))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        matches = self._system.globStatus(self._path(pattern)) or ()
        return sorted(match.getPath().toString() for match in matches)

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def touch(self, path: str) -> bool:
        """Create an empty file if it does not exist, and return whether it was created."""
        return self._system.createNewFile(self._path(path))

    def read_text(self, path: str) -> str:
        """Read the full contents of a small file as text."""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str = "") -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(bytearray(text.encode()))
        if not self._system.rename(temp_path, self._path(path)):
            raise OSError(f"Could not create {path}.")

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique staging folder path. The folder is deleted on success and kept for recovery on failure."""
        folder = f"{parent}/{uuid.uuid4().hex}"
        yield folder
        self._system.delete(self._path(folder), True)

    @contextmanager
    def marker(self, path: str) -> Iterator[None]:
        """Create an empty marker file and delete it on success. A leftover marker means the block did not finish."""
        self._system.create(self._path(path), True).close()
        yield
        self._system.delete(self._path(path), False)
