"""Incrementally updated Parquet tables with atomic commits.

Each commit writes its own folder followed by a marker file; readers only see folders with the marker.
A commit normally contains only changed rows, so its cost scales with the change rather than the table size.
Compaction is tiered: folders that span the same number of commits are merged once enough accumulate.
Read and write amplification therefore both grow logarithmically with the number of commits.

A store supports only one writer at a time. This module never deletes data: `TableStore.superseded` lists
obsolete folders, which can be removed once their active readers have finished.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.literals import create_literal_df
from stormledger.layouts import Layout
from stormledger.operators.joins import broadcast_if_small, join_on_keys
from stormledger.operators.tables import conform_to_schema, union_all
from stormledger.sources.files import FileSystemClient, file_name
from stormledger.sources.parquet import read_with_schema, write_parquet

COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True, eq=False)
class Table:
    """Definition of a table in a `TableStore`.

    `fold` merges rows from multiple commits, ordered by `step_no`, into the current state. Rows within
    a single commit must already be merged. Without `fold`, the table is append-only, unless `replaced`
    is set, in which case each commit overwrites it.
    """

    name: str
    layout: Layout
    fold: Callable[[DataFrame], DataFrame] | None = None
    replaced: bool = False


def define_upsert_table(name: str, layout: Layout, keys: Sequence[str]) -> Table:
    """Define a table where each commit upserts rows by key."""

    def get_latest_records(df: DataFrame) -> DataFrame:
        value_columns = [column for column in layout if column not in keys]
        return df.groupBy(*keys).agg(
            *(F.max_by(column, "step_no").alias(column) for column in value_columns)
        )

    return Table(name, layout, get_latest_records)


def define_additive_table(
    name: str,
    layout: Layout,
    keys: Sequence[str],
    **agg_overrides: Callable[[str], Column],
) -> Table:
    """Define a table that sums values by key across commits. `agg_overrides` aggregates non-additive columns."""

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        measures = [column for column in layout if column not in keys]
        return df.groupBy(*keys).agg(
            *(
                agg_overrides.get(column, F.sum)(column).alias(column)
                for column in measures
            )
        )

    return Table(name, layout, aggregate_by_key)


class Commit(NamedTuple):
    """A folder containing the changes from commits `first` through `number`."""

    number: int
    first: int
    folder: str

    @classmethod
    def new(cls, store_path: str, number: int, first: int) -> Commit:
        extent = {number: "changes", 0: "whole"}.get(first, f"since{first}")
        return cls(
            number, first, f"{store_path}/{number:08d}-{extent}-{uuid.uuid4().hex}"
        )

    @classmethod
    def stored_in(cls, folder: str) -> Commit:
        number, extent, _ = file_name(folder).split("-")
        return cls(
            int(number),
            int(
                {"changes": number, "whole": 0}.get(
                    extent, extent.removeprefix("since")
                )
            ),
            folder,
        )


class TableStore:
    """Tables under one path that are committed together. Compaction merges `fan_in` folders of the same tier."""

    def __init__(self, spark: SparkSession, path: str, fan_in: int = 8) -> None:
        if fan_in < 2:
            raise ValueError(
                f"at least two folders must be merged at a time, not {fan_in}"
            )
        self._spark = spark
        self._path = path
        self._fan_in = fan_in
        self._files = FileSystemClient(spark, path)

    def next_step(self) -> int:
        """Return the next commit number, or 0 for a new store."""
        commits = self._live_steps()
        return commits[-1].number + 1 if commits else 0

    def read(
        self,
        table: Table,
        pending: DataFrame | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Return a snapshot of the table with any `pending` changes applied. Later commits do not affect it.

        `keys` is an optional DataFrame with a subset of the key columns, used to filter stored rows before merging.
        """
        stored_dfs = self._parts(table, self._live_steps())
        if stored_dfs and keys is not None:
            keys_df = broadcast_if_small(keys.distinct())
            stored_dfs = [
                join_on_keys(df, keys_df, keys.columns, "semi") for df in stored_dfs
            ]
        return self._fold(table, stored_dfs, pending)

    def commit(self, changes: Mapping[Table, DataFrame]) -> None:
        """Atomically commit `changes`, which must include every table in the store."""
        commits = self._live_steps()
        number = commits[-1].number + 1 if commits else 0
        span = 1
        while (number + 1) % (span * self._fan_in) == 0:
            span *= self._fan_in
        to_compact = [commit for commit in commits if commit.number > number - span]
        new_commit = Commit.new(
            self._path, number, to_compact[0].first if to_compact else number
        )
        for table, changes_df in changes.items():
            merged_df = self._fold(table, self._parts(table, to_compact), changes_df)
            write_parquet(merged_df, f"{new_commit.folder}/{table.name}", marker=False)
        self._files.touch(f"{new_commit.folder}/{COMMIT_MARKER}")

    def superseded(self) -> list[str]:
        """List obsolete folders that no future read will need."""
        commits = self._live_steps()
        return [
            old.folder
            for old in self._attempts()
            if commits and old.number <= commits[-1].number and old not in commits
        ]

    def _attempts(self) -> list[Commit]:
        return [
            Commit.stored_in(folder)
            for folder in self._files.find(self._path, "[0-9]*-*-*")
        ]

    def _live_steps(self) -> list[Commit]:
        """Return the commits that cover the full history without overlap. Superseded commits skip the marker check."""
        commits: list[Commit] = []
        for number, attempts in groupby(
            reversed(self._attempts()), lambda attempt: attempt.number
        ):
            if not commits or number == commits[0].first - 1:
                completed = [
                    commit
                    for commit in attempts
                    if self._files.is_file(f"{commit.folder}/{COMMIT_MARKER}")
                ]
                if len(completed) > 1:
                    raise RuntimeError(
                        f"two jobs have written step {number} of {self._path}"
                    )
                commits = completed + commits
        if commits and commits[0].first > 0:
            raise RuntimeError(
                f"steps that are still needed have been removed from {self._path}"
            )
        return commits

    def _parts(self, table: Table, commits: Sequence[Commit]) -> list[DataFrame]:
        to_read = commits[-1:] if table.replaced else commits
        return [
            read_with_schema(self._spark, f"{commit.folder}/{table.name}", table.layout)
            for commit in to_read
        ]

    def _fold(
        self, table: Table, stored_dfs: Sequence[DataFrame], pending: DataFrame | None
    ) -> DataFrame:
        dfs = (
            stored_dfs
            if pending is None
            else [*stored_dfs, conform_to_schema(pending, table.layout)]
        )
        if not dfs:
            return create_literal_df(self._spark, [], table.layout)
        if table.replaced or len(dfs) == 1:
            return dfs[-1]
        combined_df = union_all(
            df.withColumn("step_no", F.lit(index)) for index, df in enumerate(dfs)
        )
        return (table.fold(combined_df) if table.fold else combined_df).select(
            *table.layout
        )
