"""Atomic publishing of versioned outputs.

A job writes to a new version directory and adds a publish marker once all output is complete and validated.
Readers use the latest published version, so they never see partial output, and a failed or interrupted job leaves the
previous version intact. Nothing is renamed or overwritten, which makes this safe on object stores. Concurrent writers
to the same directory are not supported.
"""

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

PUBLISHED_MARKER = "_PUBLISHED"
VERSION_NAME_PATTERN = re.compile(r"v(\d+)(?:-(.+))?")


class Folder:
    """A directory on any Hadoop-compatible file system, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path)
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified_path(self) -> str:
        """Return the fully qualified path, including the scheme."""
        return self._files.makeQualified(self._root).toString()

    def exists(self, relative_path: str = ".") -> bool:
        """Return whether the directory, or the given path within it, exists."""
        return self._files.exists(self._hadoop_path(self._root, relative_path))

    def children(self) -> list[str]:
        """List the entry names in the directory, or return an empty list if it does not exist."""
        return (
            [entry.getPath().getName() for entry in self._files.listStatus(self._root)]
            if self.exists()
            else []
        )

    def size(self) -> int:
        """Return the total size in bytes of all files in the directory and its subdirectories."""
        return self._files.getContentSummary(self._root).getLength()

    def read(self, relative_path: str) -> bytes:
        """Read a small file into memory."""
        with closing(
            self._files.open(self._hadoop_path(self._root, relative_path))
        ) as stream:
            return bytes(stream.readAllBytes())

    def write(self, relative_path: str, content: bytes) -> str:
        """Write a small file and return its path. Fails if the file already exists."""
        with closing(
            self._files.create(self._hadoop_path(self._root, relative_path), False)
        ) as stream:
            stream.write(content)
        return f"{self.path}/{relative_path}"

    def touch(self, relative_path: str) -> None:
        """Create an empty file. Fails if the file already exists."""
        self.write(relative_path, b"")

    def make_temporary(self, relative_path: str) -> str:
        """Create a new subdirectory that is deleted when the Spark application exits, and return its path."""
        path = self._hadoop_path(self._root, relative_path)
        if self._files.exists(path) or not self._files.mkdirs(path):
            raise FileExistsError(
                f"Cannot create a new folder {relative_path} in {self.path}"
            )
        self._files.deleteOnExit(path)
        return f"{self.path}/{relative_path}"


@dataclass(frozen=True, order=True)
class Version:
    """A numbered version directory. The label identifies the run or batch that wrote it."""

    number: int
    label: str
    path: str


class VersionedOutput:
    """Manages the versions of an output, or of a group of outputs that are published together."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def history(self) -> Iterator[Version]:
        """Iterate over the published versions, newest first."""
        return (
            version
            for version, name in self._versions()
            if self._folder.exists(f"{name}/{PUBLISHED_MARKER}")
        )

    def latest(self) -> Version | None:
        """Return the latest published version, or None if nothing has been published."""
        return next(self.history(), None)

    def superseded(self) -> list[Version]:
        """Return all versions before the latest, including abandoned drafts, for cleanup once no reader uses them."""
        latest = self.latest()
        return [
            version
            for version, _ in self._versions()
            if latest and version.number < latest.number
        ]

    def current_path(self) -> str:
        """Return the path of the latest published version."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(
                f"Nothing has been published in {self._folder.path}"
            )
        return version.path

    @contextmanager
    def draft(self, label: str = "") -> Iterator[str]:
        """Yield an unused version path and publish it if the block exits without an exception."""
        number = max((version.number for version, _ in self._versions()), default=0) + 1
        name = f"v{number:06d}-{label}" if label else f"v{number:06d}"
        yield f"{self._folder.path}/{name}"
        self._folder.touch(f"{name}/{PUBLISHED_MARKER}")

    def _versions(self) -> list[tuple[Version, str]]:
        matches = filter(
            None, map(VERSION_NAME_PATTERN.fullmatch, self._folder.children())
        )
        versions = [
            (Version(int(m[1]), m[2] or "", f"{self._folder.path}/{m[0]}"), m[0])
            for m in matches
        ]
        return sorted(versions, reverse=True)
