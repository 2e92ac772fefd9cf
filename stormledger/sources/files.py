"""Utilities for listing and moving files on any Hadoop-compatible file system."""

from __future__ import annotations

import ctypes
import os
import re
import sys
import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

# Object stores implement a move as a copy, so large batches of moves run in a thread pool.
MOVES_PER_THREAD = 16
MAX_THREADS = 32

# Matches the entries that a completed or interrupted Spark write leaves in its output directory.
SPARK_OUTPUT_PATTERN = (
    r"part-.*|\w+=.*|_SUCCESS|_temporary|__magic.*|\.spark-staging.*|\..*\.crc"
)

# Linux renameat2 constants: resolve paths against the working directory, and swap them atomically.
AT_FDCWD = -100
RENAME_EXCHANGE = 2


class FileSystemClient:
    """A wrapper around the Hadoop FileSystem for a given path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def is_local(self) -> bool:
        return self._system.getUri().getScheme() == "file"

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def find(self, directory: str, pattern: str) -> list[str]:
        """List the paths in `directory` that match a glob pattern, in natural sort order."""
        statuses = self._system.globStatus(
            self._path(f"{literal_path(directory)}/{pattern}")
        )
        if not statuses:
            return []
        # Fetch as a single string to avoid a Py4J round trip per Java array element.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(joined_paths.split("\0"), key=natural_order)

    def starting_with(self, path: str) -> list[str]:
        """List the entries in the parent directory that start with the path's base name, in natural sort order."""
        return self.find(parent_folder(path), f"{literal_path(file_name(path))}*")

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file. Fails if it already exists."""
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(bytearray(text.encode()))

    def touch(self, path: str) -> None:
        """Create an empty file. Fails if it already exists."""
        self._system.create(self._path(path), False).close()

    def move(self, targets: Mapping[str, str]) -> None:
        """Move each source file to its target path, which must not already exist."""
        with ThreadPoolExecutor(
            min(MAX_THREADS, 1 + len(targets) // MOVES_PER_THREAD)
        ) as pool:
            list(pool.map(self._move, targets, targets.values()))

    def exchange(self, first: str, second: str) -> bool:
        """Atomically swap two local directories if the OS supports it. Returns True on success."""
        renameat2 = (
            getattr(ctypes.CDLL(None), "renameat2", None)
            if sys.platform == "linux"
            else None
        )
        first_path, second_path = (
            os.fsencode(self._path(path).toUri().getPath()) for path in (first, second)
        )
        return (
            renameat2 is not None
            and renameat2(AT_FDCWD, first_path, AT_FDCWD, second_path, RENAME_EXCHANGE)
            == 0
        )

    def make_folder(self, path: str) -> None:
        """Create a directory. Fails if it already exists."""
        if self.exists(path) or not self._system.mkdirs(self._path(path)):
            raise OSError(f"could not create {path}")

    @contextmanager
    def new_folder(self, prefix: str) -> Iterator[str]:
        """Create a temporary directory that is deleted on exit unless it has been moved."""
        temp_dir = f"{prefix}{uuid.uuid4().hex[:12]}"
        self.make_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self._system.delete(self._path(temp_dir), True)

    def remove_empty_folder(self, path: str) -> None:
        """Delete a directory. Fails if it is not empty."""
        self._system.delete(self._path(path), False)

    def _move(self, source: str, target: str) -> None:
        destination = self._path(target)
        if not self._system.exists(destination.getParent()):
            self._system.mkdirs(destination.getParent())
        if self._system.exists(destination) or not self._system.rename(
            self._path(source), destination
        ):
            raise OSError(f"could not move {source} to {target}")


def require_replaceable(
    spark: SparkSession, path: str, extra_pattern: str | None = None
) -> bool:
    """Raise unless `path` is missing, empty or contains only previous output, to prevent accidental data loss.

    `extra_pattern` is a regex for files that the caller renames after writing. Returns True if `path` has contents.
    """
    fs_client = FileSystemClient(spark, path)
    if fs_client.is_file(path):
        raise FileExistsError(f"{path} is a file, and will not be replaced by a table")
    allowed_pattern = (
        f"{SPARK_OUTPUT_PATTERN}|{extra_pattern}"
        if extra_pattern
        else SPARK_OUTPUT_PATTERN
    )
    entries = fs_client.find(path, "*")
    for name in map(file_name, entries):
        if not re.fullmatch(allowed_pattern, name):
            raise FileExistsError(
                f"{path} will not be replaced, because it holds {name}"
            )
    return bool(entries)


def literal_path(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def file_name(path: str) -> str:
    return path.rpartition("/")[2]


def parent_folder(path: str) -> str:
    return path.rpartition("/")[0] if "/" in path else "."


def natural_order(path: str) -> list[str | int]:
    """Return a natural sort key, so that file 9 sorts before file 10."""
    return [
        int(token) if index % 2 else token
        for index, token in enumerate(re.split("([0-9]+)", path))
    ]
