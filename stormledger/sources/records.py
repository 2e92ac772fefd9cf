"""Parsing delimited text into records, including multiline quoted fields that span input splits.

A task that starts in the middle of a file cannot know whether it starts inside quotes. The first pass therefore
summarizes each split under both assumptions and captures each file's header. A prefix scan over the summaries
resolves each split's initial state. The second pass then joins lines into records within each task; only fragments
that continue a record from an earlier split are shuffled. Lines end in LF or CRLF.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stormledger.functions.text import validate_separator, split_fields
from stormledger.layouts import quoted
from stormledger.operators.joins import BROADCAST_BYTES, lookup
from stormledger.operators.tables import SchemaError
from stormledger.session import override_min_scan_partitions
from stormledger.sources.encodings import UTF_8, read_lines
from stormledger.sources.files import natural_order
from stormledger.sources.quoting import (
    SPLIT_SUMMARY_SCHEMA,
    join_lines,
    summarize_splits,
)
from stormledger.sources.stored_order import FileGroup, assign_row_numbers
from stormledger.workspace import materialize

# A longer record would not fit in a task's memory. Only an unmatched quote produces one, so the file is rejected.
LONGEST_RECORD_BYTES = 2**28

# Matches Spark and Hadoop part file names, capturing the task number and the optional write id.
PART_NAME = r"/part-(?:[mr]-)?([0-9]{5,})(-[0-9a-f-]{36})?[^/]*\z"


class _SplitState(NamedTuple):
    """A split's state after the prefix scan. `owner` is the earlier split whose last record this one continues."""

    key: int
    piece: int
    first: int
    lines: int
    lines_before: int
    header_index: int | None
    header_no: int | None
    owner: int | None
    open_lines: int


class Records(NamedTuple):
    """The records from a set of files, excluding headers and empty lines.

    Each row has the record text (`_text`), its starting line number (`_line_no`), its file's index into `headers`
    (`_header_no`), and the partition columns from key=value subfolders (`folder_columns`). Lines are numbered from 1
    across all files in natural sort order. If requested, `_row_no` and `_row_total` count records in the same way.
    """

    rows: DataFrame
    headers: list[FileGroup]
    folder_columns: list[str]


def scan_records(
    spark: SparkSession,
    path: str,
    separator: str,
    header: bool = True,
    multiline: bool = True,
    numbered_by: Sequence[str] | None = None,
    encoding: str = UTF_8,
    header_mark: str | None = None,
) -> Records:
    """Read and materialize the records of a file or folder. A file's header is its first non-empty line.

    If `multiline` is false, every line is a record regardless of quoting. Otherwise a file that ends inside quotes
    is rejected. Records are numbered within the partition columns `numbered_by`, or globally if it is empty.

    `header_mark` is a column name that distinguishes a header from a data row. If set, the part files of a single
    write are read as one file using the first header, unless every part starts with its own header.
    """
    validate_separator(separator)
    text_df = read_lines(spark, path, encoding, keep_returns=True)
    partition_columns = text_df.columns[1:]
    metadata_exprs = (
        "_metadata.file_path AS _file",
        "_metadata.file_block_start AS _start",
    )
    lines = text_df.selectExpr(
        "*",
        "value AS _text",
        *metadata_exprs,
        "monotonically_increasing_id() AS _index",
    )
    with override_min_scan_partitions(spark):
        raw_summaries = _summarize_splits(
            lines, separator if multiline else None, header
        )
        summaries = materialize(
            _propagate_headers(raw_summaries, separator, header_mark)
            if header_mark
            else raw_summaries
        )
        headers = _group_files_by_header(summaries, separator) if header else {}
        splits = _prefix_scan(summaries.drop("header_text").collect(), list(headers))
        fragments = materialize(
            _build_record_fragments(lines, splits, separator, partition_columns)
        )

    df = fragments.where(F.isnull("_owner")).withColumn(
        "_awaits", F.expr("IF(_is_open, _piece, NULL)")
    )
    if numbered_by is not None:
        df = assign_row_numbers(df, numbered_by).withColumnsRenamed(
            {"row_no": "_row_no", "row_total": "_row_total"}
        )
    if any(split.owner is not None for split in splits):
        df = _merge_cross_split_records(df, fragments.where(F.isnotnull("_owner")))
    text_without_cr = F.expr(
        r"IF(endswith(_text, '\r'), left(_text, length(_text) - 1), _text)"
    )
    df = df.withColumn("_text", text_without_cr).drop(
        "_piece", "_index", "_owner", "_is_open", "_awaits"
    )
    return Records(df, list(headers.values()), partition_columns)


def _summarize_splits(
    lines: DataFrame, separator: str | None, header: bool
) -> DataFrame:
    """Return one summary row per split, with the header text and digest on the split that contains the header."""
    summarize = partial(summarize_splits, separator=separator)
    splits = lines.select("_file", "_start", "_index", "_text").mapInArrow(
        summarize, from_arrow_schema(SPLIT_SUMMARY_SCHEMA)
    )
    first_nonempty_start = F.min(F.when(F.isnotnull("top_index"), F.col("start"))).over(
        Window.partitionBy("file")
    )
    return splits.withColumn(
        "heads_file", (F.col("start") == first_nonempty_start) & F.lit(header)
    ).selectExpr(
        *("file", "start", "first", "lines", "open_lines", "ends_open", "top_is_open"),
        "xxhash64(file, start) AS key",
        "IF(heads_file, top_index, NULL) AS header_index",
        r"IF(heads_file, regexp_replace(string(top_text), '\r\\z', ''), NULL) AS header_text",
        "sha2(header_text, 256) AS header",
    )


def _propagate_headers(
    summaries: DataFrame, separator: str, header_mark: str
) -> DataFrame:
    """If any part file of a write lacks a header, reuse the first header and treat later parts' first lines as data."""
    # A file that does not match the part file pattern is treated as a separate write.
    write_window = Window.partitionBy(F.regexp_replace("file", PART_NAME, "/$2/"))
    task_no = F.regexp_extract("file", PART_NAME, 1).try_cast("bigint")
    running_window = write_window.orderBy(task_no, F.length("file"), "file", "start")
    has_mark = F.array_contains(
        split_fields(F.lower("header_text"), separator), header_mark.lower()
    )
    flagged_df = summaries.withColumn(
        "is_header",
        F.every(has_mark).over(write_window)
        | (F.count("header").over(running_window) == 1),
    )
    header_columns = {
        name: F.when(F.col("is_header"), F.col(name))
        for name in ("header_index", "header_text", "header")
    }
    last_header = F.last("header", ignorenulls=True).over(running_window)
    return (
        flagged_df.withColumns(header_columns)
        .withColumn("header", last_header)
        .drop("is_header")
    )


def _group_files_by_header(
    summaries: DataFrame, separator: str
) -> dict[str, FileGroup]:
    """Group files by header line. The result is keyed by header digest, in natural file order."""
    text = F.col("header_text")
    headers_df = (
        summaries.where(text.isNotNull())
        .groupBy("header", text)
        .agg(
            split_fields(text, separator).alias("names"),
            (text.contains("\r") | F.bool_or("top_is_open")).alias("is_broken"),
            F.count("*").alias("file_count"),
            F.min("file").alias("file"),
        )
    )
    headers = {}
    for group in sorted(headers_df.collect(), key=lambda row: natural_order(row.file)):
        if group.is_broken:
            raise SchemaError(f"the header of {unquote(group.file)} holds a line break")
        names = [name or f"_c{i}" for i, name in enumerate(group.names)]
        headers[group.header] = FileGroup(names, group.file_count, unquote(group.file))
    return headers


def _prefix_scan(summaries: Sequence[Row], digests: Sequence[str]) -> list[_SplitState]:
    """Compute each split's initial state from the summaries of the preceding splits."""
    header_numbers = {digest: number for number, digest in enumerate(digests)}
    splits = []
    lines_before = 0
    sorted_rows = sorted(
        summaries, key=lambda row: (natural_order(row.file), row.file, row.start)
    )
    for file, file_rows in groupby(sorted_rows, lambda row: row.file):
        owner = header_no = None
        for row in file_rows:
            split_no = len(splits)
            in_quotes = owner is not None
            header_no = header_numbers.get(row.header, header_no)
            if (
                in_quotes
                and row.start - sorted_rows[owner + 1].start > LONGEST_RECORD_BYTES
            ):
                raise ValueError(
                    f"{unquote(file)} has a runaway quote before byte {sorted_rows[owner + 1].start}"
                )
            position = row.key, split_no, row.first, row.lines, lines_before
            splits.append(
                _SplitState(
                    *position,
                    row.header_index,
                    header_no,
                    owner,
                    row.open_lines[in_quotes],
                )
            )
            lines_before += row.lines
            if not (in_quotes and row.open_lines[in_quotes] == row.lines):
                owner = split_no if row.ends_open[in_quotes] else None
        if owner is not None:
            raise ValueError(f"{unquote(file)} ends inside a quoted field")
    return splits


def _build_record_fragments(
    lines: DataFrame,
    splits: list[_SplitState],
    separator: str,
    partition_columns: Sequence[str],
) -> DataFrame:
    """Build each split's fragments in order. An `_is_open` record continues in rows whose `_owner` is its `_piece`."""
    table = pa.table(
        {
            f"_s_{name}": [getattr(split, name) for split in splits]
            for name in _SplitState._fields
        }
    )
    states_df = lines.sparkSession.createDataFrame(
        table.cast(pa.schema(dict.fromkeys(table.column_names, pa.int64())))
    )
    keyed_df = lines.withColumn("_s_key", F.xxhash64("_file", "_start"))
    if 8 * table.num_columns * len(table) <= BROADCAST_BYTES:
        joined_df = keyed_df.join(F.broadcast(states_df), "_s_key", "left")
    else:
        joined_df = (
            keyed_df.repartition("_s_key")
            .join(states_df, "_s_key", "left")
            .sortWithinPartitions("_s_key", "_index")
        )

    offset = "_index - _s_first"
    changed_error = "raise_error(concat(_file, ' has changed while it was read'))"
    fragments = joined_df.where("NOT _index <=> _s_header_index").selectExpr(
        *map(quoted, partition_columns),
        *("_s_piece AS _piece", "_s_header_no AS _header_no", "false AS _is_open"),
        f"_s_lines_before + 1 + IF({offset} BETWEEN 0 AND _s_lines - 1, {offset}, {changed_error}) AS _line_no",
        "IF(_index = _s_first, _s_owner, NULL) AS _owner",
        "_text",
    )
    if any(split.open_lines for split in splits):
        fragments = fragments.mapInArrow(
            partial(join_lines, separator=separator), fragments.schema
        )
    filtered_df = fragments.where(r"_text NOT IN ('', '\r') OR _owner IS NOT NULL")
    return filtered_df.withColumn("_index", F.monotonically_increasing_id())


def _merge_cross_split_records(
    records: DataFrame, continuations: DataFrame
) -> DataFrame:
    """Append continuation fragments to records that span splits. At most one such record starts in each split."""
    sorted_texts = F.sort_array(F.collect_list(F.struct("_line_no", "_text")))["_text"]
    suffixes = continuations.groupBy(F.col("_owner").alias("_awaits")).agg(
        F.array_join(sorted_texts, "\n").alias("_ending")
    )
    joined_df = lookup(records, suffixes, "_awaits", "left")
    return joined_df.withColumn("_text", F.concat_ws("\n", "_text", "_ending")).drop(
        "_ending"
    )
