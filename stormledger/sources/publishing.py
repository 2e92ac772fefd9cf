"""All-or-nothing replacement of an output folder.

A new version is written to a hidden sibling staging folder and published only once it is complete. On a local
Linux file system the two folders are swapped atomically. Elsewhere the old version is first moved to a backup
("parked") path; `current` resolves to it, and the next publish restores it if the new version was never committed.
This requires atomic folder renames, as provided by HDFS and object stores with a hierarchical namespace.

Only one job may publish to a folder at a time. Published data is never deleted: `VersionedFolder.retired` lists the
archived versions, which can be removed once their readers have finished.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import SparkSession

from stormledger.sources.files import (
    FileSystemClient,
    file_name,
    parent_folder,
    require_replaceable,
)


class VersionedFolder:
    """A folder and its versions, whose hidden paths start with `version_prefix` (default: `<parent>/.<name>`)."""

    def __init__(
        self, spark: SparkSession, path: str, version_prefix: str | None = None
    ) -> None:
        self._files = FileSystemClient(spark, path)
        self._path = self._files.qualified(path)
        self._beside = self._files.qualified(
            version_prefix or f"{parent_folder(self._path)}/.{file_name(self._path)}"
        )
        self._parked = f"{self._beside}.parked"

    def current(self) -> str:
        """Return the published version's path, which is the backup path if a job is between renames or failed there."""
        use_backup = self._files.exists(self._parked) and not self._files.exists(
            self._path
        )
        return self._parked if use_backup else self._path

    def retired(self) -> list[str]:
        """Return the paths of the complete, archived versions, oldest first."""
        return self._files.starting_with(f"{self._beside}.issue-")

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a new staging folder that is published if the block succeeds and removed if it fails."""
        self._settle()
        with self._files.new_folder(f"{self._beside}.draft-") as staging_path:
            yield staging_path
            try:
                self._publish(staging_path)
            finally:
                self._settle()

    def _publish(self, staging_path: str) -> None:
        if self._files.exists(self._path):
            if self._files.is_local:
                # The swap must not leave the old version at the staging path, which gets deleted.
                self._files.move({staging_path: self._parked})
                if self._files.exchange(self._parked, self._path):
                    return
                self._files.move({self._parked: staging_path})
            self._files.move({self._path: self._parked})
        self._files.move({staging_path: self._path})

    def _settle(self) -> None:
        """Restore the backup if the target path is missing; otherwise archive it."""
        if self._files.exists(self._parked):
            next_version = (
                max(
                    (int(path.rpartition("-")[2]) for path in self.retired()), default=0
                )
                + 1
            )
            destination = (
                f"{self._beside}.issue-{next_version}"
                if self._files.exists(self._path)
                else self._path
            )
            self._files.move({self._parked: destination})


def staged_overwrite(
    spark: SparkSession,
    path: str,
    allowed_pattern: str | None = None,
    version_prefix: str | None = None,
) -> AbstractContextManager[str]:
    """Return a context manager that yields a staging folder if a table already exists at `path`, else `path` itself.

    A folder that contains unrelated files is rejected; see `require_replaceable`.
    """
    table_exists = require_replaceable(spark, path, allowed_pattern)
    return (
        VersionedFolder(spark, path, version_prefix).draft()
        if table_exists
        else nullcontext(path)
    )
