"""Small-file and directory operations on any Hadoop-compatible file system that Spark is configured for."""

import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """Metadata for a file or directory."""

    name: str
    path: str
    size: int
    modified: int
    is_folder: bool


class Storage:
    """Wrapper around the Hadoop file system for ``root``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str):
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(root).getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._files.exists(self._path(path))

    def entries(self, path: str) -> list[FileEntry]:
        """List the direct children of ``path``, or the file itself, excluding names that Spark treats as hidden."""
        if not self.exists(path):
            raise FileNotFoundError(f"Nothing is at {path}")
        all_entries = [
            self._entry(status) for status in self._files.listStatus(self._path(path))
        ]
        return [entry for entry in all_entries if not entry.name.startswith(("_", "."))]

    def files_under(self, path: str) -> Iterator[FileEntry]:
        """Recursively yield the non-hidden files under ``path``."""
        for entry in self.entries(path):
            yield from self.files_under(entry.path) if entry.is_folder else [entry]

    def read_text(self, path: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, content: str | bytes) -> None:
        """Atomically create a small file. Raises ``FileExistsError`` rather than overwriting an existing one."""
        target_path = self._path(path)
        temp_path = self._path(target_path.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(
                bytearray(content.encode() if isinstance(content, str) else content)
            )
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(path)

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file or directory. Raises ``OSError`` rather than overwriting an existing path."""
        self._files.mkdirs(self._path(new_path).getParent())
        if self.exists(new_path) or not self._files.rename(
            self._path(path), self._path(new_path)
        ):
            raise OSError(f"Cannot rename {path} to {new_path}")

    @staticmethod
    def _entry(status) -> FileEntry:
        path = status.getPath()
        modified = status.getModificationTime()
        return FileEntry(
            path.getName(),
            path.toString(),
            status.getLen(),
            modified,
            status.isDirectory(),
        )


class TemporaryDirectory(Storage):
    """A temporary directory under ``parent``, owned by this application and deleted when it exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self._root = f"{parent.rstrip('/')}/rankshelf-{uuid.uuid4().hex}"
        self._handed_out: set[str] = set()
        self._files.mkdirs(self._path(self._root))
        self._files.deleteOnExit(self._path(self._root))

    def new_folder(self, label: str) -> str:
        """Allocate a unique subdirectory path without creating the directory."""
        folder = f"{self._root}/{label}-{uuid.uuid4().hex[:12]}"
        self._handed_out.add(folder)
        return folder

    def release(self, folder: str) -> None:
        """Delete a directory allocated by ``new_folder``. Any other path raises ``KeyError``."""
        self._handed_out.remove(folder)
        self._files.delete(self._path(folder), True)
