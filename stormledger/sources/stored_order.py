"""Assign row numbers in file order without sorting or shuffling the rows.

Rows are counted per split, and each row's index within its split is offset by the row count of all earlier
splits. Files are taken in natural sort order. Optional grouping columns must be constant within a file;
as in `number_rows`, `row_no` runs from 1 to `row_total` in each group.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.layouts import quoted
from stormledger.operators.joins import BROADCAST_BYTES
from stormledger.operators.tables import union_merging_schemas
from stormledger.sources.files import natural_order
from stormledger.sources.parquet import ParquetSource, list_schema_groups
from stormledger.workspace import materialize_with_metric

# Temporary column holding a text row's file path and split offset until row numbers are assigned.
SPLIT_COLUMN = "file_split"
BYTES_PER_PIECE = 32

GROUP_NO_COLUMN = "file_group_no"
NUMBERING_COLUMNS = ("row_no", "row_total", GROUP_NO_COLUMN)


class FileGroup(NamedTuple):
    """Column names, file count and an example path for files that share a schema."""

    columns: list[str]
    file_count: int
    example: str

    def holds(self, column: str) -> bool:
        return column.lower() in (beside_numbers(name).lower() for name in self.columns)


class NumberedTable(NamedTuple):
    """Numbered rows with the merged schema of their source files, plus the schema groups of those files.

    `GROUP_NO_COLUMN` is the index in `groups` for a row's source file. Columns missing from that file are null.
    """

    rows: DataFrame
    groups: list[FileGroup]

    @property
    def columns(self) -> list[str]:
        return [name for name in self.rows.columns if name not in NUMBERING_COLUMNS]

    @property
    def numbered(self) -> DataFrame:
        return self.rows.drop(GROUP_NO_COLUMN)

    @property
    def gaps(self) -> dict[str, str]:
        """Map each column that is missing from some files to an example file that lacks it."""
        return {
            name: group.example
            for name in self.columns
            for group in self.groups[::-1]
            if not group.holds(name)
        }


def with_split(df: DataFrame) -> DataFrame:
    """Add `SPLIT_COLUMN` to a DataFrame read directly from text files."""
    return df.withColumn(
        SPLIT_COLUMN,
        F.concat_ws(" ", "_metadata.file_path", "_metadata.file_block_start"),
    )


def materialize_with_row_numbers(df: DataFrame) -> DataFrame:
    """Assign row numbers to the output of `with_split`, which must not have been shuffled.

    The rows are materialized first because another scan might split the files differently.
    """
    indexed_df = df.withColumns(
        {"_piece": F.xxhash64(SPLIT_COLUMN), "_index": F.monotonically_increasing_id()}
    )
    materialized_df, splits = materialize_with_metric(
        indexed_df,
        F.collect_set(F.struct("_piece", SPLIT_COLUMN)),
        without=[SPLIT_COLUMN],
    )
    split_names = dict(splits)
    return assign_row_numbers(
        materialized_df, order=lambda split_id: natural_order(split_names[split_id])
    )


def assign_row_numbers(
    df: DataFrame,
    group_columns: Sequence[str] = (),
    order: Callable[[int], object] = int,
) -> DataFrame:
    """Assign row numbers to a materialized DataFrame whose `_index` is consecutive within each `_piece`."""
    split_stats = (
        df.groupBy("_piece", *group_columns)
        .agg(F.min("_index"), F.count("*"))
        .collect()
    )
    return _with_offsets(df, sorted(split_stats, key=lambda row: order(row[0])))


def read_numbered_parquet(spark: SparkSession, source: ParquetSource) -> NumberedTable:
    """Read a source with row numbers in file order. Parquet exposes a row index, so no materialization is needed.

    The rows are used for comparisons, so timestamps that exceed Spark's precision fail the job.
    """
    schema_groups = list_schema_groups(spark, source)

    def read_group(group_no: int) -> DataFrame:
        group_df = schema_groups[group_no].read(spark, cut_nanos=False)
        data_exprs = (
            f"{quoted(name)} AS {quoted(beside_numbers(name))}"
            for name in group_df.columns
        )
        metadata_exprs = (
            "_metadata.file_path AS _file",
            "_metadata.row_index AS _index",
            f"{group_no} AS {GROUP_NO_COLUMN}",
        )
        return group_df.selectExpr(*data_exprs, *metadata_exprs)

    df = union_merging_schemas(
        list(map(read_group, range(len(schema_groups))))
    ).withColumn("_piece", F.xxhash64("_file"))
    file_stats = df.groupBy("_file", "_piece").agg(F.lit(0), F.count("*")).collect()
    sorted_stats = sorted(file_stats, key=lambda row: natural_order(row[0]))
    file_groups = [
        FileGroup(group.schema.names, len(group.files), group.files[0])
        for group in schema_groups
    ]
    return NumberedTable(
        _with_offsets(df.drop("_file"), [row[1:] for row in sorted_stats]), file_groups
    )


def beside_numbers(name: str) -> str:
    """Return a source column's name, prefixed if it collides with one of `NUMBERING_COLUMNS`."""
    return f"stored_{name}" if name.lower() in NUMBERING_COLUMNS else name


def _with_offsets(df: DataFrame, splits: Sequence[Sequence]) -> DataFrame:
    """Add row numbers and totals. `splits` lists (`_piece`, *group keys, first `_index`, row count) in file order."""
    totals: Counter[tuple] = Counter()
    offsets = []
    for _, *group_key, first_index, count in splits:
        offsets.append(totals[tuple(group_key)] - first_index + 1)
        totals[tuple(group_key)] += count
    columns = {
        "_piece": [split[0] for split in splits],
        "row_no": offsets,
        "row_total": [totals[tuple(split[1:-2])] for split in splits],
    }
    offsets_df = df.sparkSession.createDataFrame(
        pa.table(columns, pa.schema(dict.fromkeys(columns, pa.int64())))
    )
    lookup_df = (
        F.broadcast(offsets_df)
        if len(splits) * BYTES_PER_PIECE <= BROADCAST_BYTES
        else offsets_df
    )
    return (
        df.join(lookup_df, "_piece")
        .withColumn("row_no", F.col("row_no") + F.col("_index"))
        .drop("_piece", "_index")
    )
