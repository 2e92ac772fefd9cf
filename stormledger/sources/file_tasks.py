"""File-level operations distributed across executors, such as reading footers, renaming and copying."""

from __future__ import annotations

import re
import sys
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from stormledger.sources.files import FileSystemClient

FILES_PER_TASK = 256

# Pickle this module by value so that executors need PyArrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FileSystemResolver:
    """Resolves Hadoop-style paths to PyArrow file systems, caching one connection per scheme and authority."""

    def __init__(self) -> None:
        self._connected: dict[str, tuple[fs.FileSystem, str]] = {}

    def locate(self, path: str) -> tuple[fs.FileSystem, str]:
        base_uri, fs_path = re.fullmatch(r"(\w+:(?://[^/]*)?)?(.*)", path, re.S).groups(
            ""
        )
        if base_uri not in self._connected:
            self._connected[base_uri] = fs.FileSystem.from_uri(
                re.sub("^s3[an]:", "s3:", base_uri) + "/"
            )
        filesystem, root = self._connected[base_uri]
        return filesystem, root.rstrip("/") + fs_path


def create_file_list_df(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a DataFrame with one row per file, scaling the partition count with the number of files."""
    table = pa.table(columns)
    files_df = spark.createDataFrame(table)
    num_partitions = 1 + len(table) // FILES_PER_TASK
    return (
        files_df.repartition(num_partitions)
        if num_partitions > 1
        else files_df.coalesce(1)
    )


def rename_files(spark: SparkSession, targets: Mapping[str, str]) -> None:
    """Rename each source file to its full target path. Target directories must already exist."""

    def rename(filesystem: fs.FileSystem, source: str, target: str) -> None:
        if not filesystem.get_file_info(target).is_file:
            filesystem.move(source, target)
        elif filesystem.get_file_info(source).is_file:
            raise FileExistsError(target)

    if remaining := _distribute_transfers(spark, targets, rename):
        FileSystemClient(spark, next(iter(remaining))).move(remaining)


def copy_files(spark: SparkSession, targets: Mapping[str, str]) -> list[str]:
    """Copy each source file to its full target path, and return the sources that could not be copied."""

    def copy(filesystem: fs.FileSystem, source: str, target: str) -> None:
        if filesystem.get_file_info(target).is_file:
            return
        target_dir = target.rpartition("/")[0]
        filesystem.create_dir(target_dir)
        # Copy to a hidden temporary file first so that two task attempts never write to the same file.
        temp_path = f"{target_dir}/.copy-{uuid.uuid4().hex}"
        filesystem.copy_file(source, temp_path)
        filesystem.move(temp_path, target)

    return list(_distribute_transfers(spark, targets, copy, at_most_from_here=0))


def _distribute_transfers(
    spark: SparkSession,
    targets: Mapping[str, str],
    transfer: Callable[[fs.FileSystem, str, str], None],
    at_most_from_here: int = FILES_PER_TASK,
) -> Mapping[str, str]:
    """Run an idempotent `transfer` for each file on the executors.

    Returns the remaining transfers: all of them if there are too few to justify a Spark job, otherwise those that
    failed in PyArrow.
    """

    def transfer_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        resolver = FileSystemResolver()

        def transfer_fails(source: str, target: str) -> bool:
            try:
                transfer(*resolver.locate(source), resolver.locate(target)[1])
            except (OSError, ValueError):
                return True
            return False

        for batch in batches:
            yield batch.filter(
                pa.array(
                    [transfer_fails(**row) for row in batch.to_pylist()], pa.bool_()
                )
            )

    if len(targets) <= at_most_from_here:
        return targets
    files_df = create_file_list_df(
        spark, source=list(targets), target=list(targets.values())
    )
    return dict(files_df.mapInArrow(transfer_partition, files_df.schema).collect())
