"""Parsers for delimited input that may contain malformed lines: database extracts and location files.

The parsers accept a DataFrame with `line_text` and `line_no` columns, or the result of `scan_lines`.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.text import parse_value, split_commas, split_fields
from stormledger.layouts import LOCATION_FILE, LOSS_EXTRACT, Layout
from stormledger.operators.tables import SchemaError, require_columns
from stormledger.sources.csv_tables import extract_fields_by_header
from stormledger.sources.encodings import UTF_8, read_lines
from stormledger.sources.parquet import NO_CHECKSUM_OPTIONS, write_parquet
from stormledger.sources.publishing import staged_overwrite
from stormledger.sources.records import scan_records
from stormledger.sources.stored_order import (
    SPLIT_COLUMN,
    materialize_with_row_numbers,
    with_split,
)
from stormledger.workspace import materialize

log = logging.getLogger(__name__)

TAB = "\t"

# The first field of a location file's header lines.
HEADER_MARKER = "LOCNUM"


class ParsedLines(NamedTuple):
    """Typed records from the valid lines, plus the line number and raw text of each malformed line."""

    records: DataFrame
    malformed: DataFrame

    def quarantine(self, path: str) -> DataFrame:
        """Write the malformed lines to `path` and return the valid records."""
        write_parquet(self.malformed, path)
        return self.records


def scan_lines(spark: SparkSession, path: str, encoding: str = UTF_8) -> DataFrame:
    """Read the lines of a text file or directory. Parsers number them from 1 when materializing them."""
    return with_split(read_lines(spark, path, encoding)).withColumnRenamed(
        "value", "line_text"
    )


def write_extract(df: DataFrame, path: str, layout: Layout = LOSS_EXTRACT) -> None:
    """Write rows in the database dump format read by `parse_extract`. Missing columns are written as null."""
    fields = [
        name if name in df.columns else F.lit(None).cast("string").alias(name)
        for name in layout
    ]
    writer = (
        df.select(fields)
        .write.mode("append")
        .options(**NO_CHECKSUM_OPTIONS, timeZone="UTC")
    )
    with staged_overwrite(df.sparkSession, path) as staging_dir:
        writer.csv(
            staging_dir, nullValue="NULL", timestampFormat="yyyy-MM-dd HH:mm:ss.SSS"
        )


def parse_extract(lines_df: DataFrame, layout: Layout = LOSS_EXTRACT) -> ParsedLines:
    """Parse a comma-separated database dump, which has no header or quoting and represents null as NULL."""
    return _parse_fields(
        lines_df.withColumn("fields", split_commas(F.col("line_text"))),
        layout,
        null_texts=["", "NULL"],
    )


def parse_location_file(lines_df: DataFrame) -> ParsedLines:
    """Parse the ten tab-separated fields of a standard location file by position.

    Empty lines and header lines (first field LOCNUM) are skipped anywhere in the file. The first header
    must list the ten columns in order, but may include extra columns. A file without a header is
    accepted only if it starts with a valid record.
    """
    fields = split_fields(F.col("line_text"), TAB)
    records_df, unparsed_df = _parse_fields(
        lines_df.withColumn("fields", fields), LOCATION_FILE, [""]
    )
    unparsed_df = unparsed_df.filter(F.col("line_text") != "").withColumn(
        "fields", fields
    )
    is_header = F.col("fields")[0] == HEADER_MARKER
    first_unparsed, header, first_valid_line_no = (
        unparsed_df.unionByName(records_df.select("line_no"), allowMissingColumns=True)
        .agg(
            F.min(F.when(F.col("fields").isNotNull(), F.struct("line_no", "fields"))),
            F.min(F.when(is_header, F.struct("line_no", "fields"))),
            F.min(F.when(F.col("fields").isNull(), F.col("line_no"))),
        )
        .first()
    )
    if first_unparsed and (
        first_valid_line_no is None or first_unparsed.line_no < first_valid_line_no
    ):
        # Treat a first line containing most of the column names as the header, regardless of its first field.
        matched_cols = LOCATION_FILE.keys() & {
            name.lower() for name in first_unparsed.fields
        }
        header = (
            first_unparsed
            if header is None or 2 * len(matched_cols) > len(LOCATION_FILE)
            else header
        )
    if header:
        names = _validate_header(header.fields, LOCATION_FILE)
        if [name for name in names if name in LOCATION_FILE] != list(LOCATION_FILE):
            raise SchemaError(
                "the header of the location file names its columns in another order"
            )
        if first_valid_line_no is None and len(names) != len(LOCATION_FILE):
            _raise_if_malformed(unparsed_df.filter(~is_header))
    elif first_valid_line_no is not None:
        log.warning("the location file has no header")
    return ParsedLines(records_df, unparsed_df.filter(~is_header).drop("fields"))


def read_location_file_by_header(
    spark: SparkSession,
    path: str,
    required: Layout = LOCATION_FILE,
    separator: str = TAB,
    multiline: bool = True,
    encoding: str = UTF_8,
) -> ParsedLines:
    """Read a location file or directory. Each file's first non-empty line is its header, with columns in any order.

    Quoted fields may contain line breaks if `multiline` is enabled; see `scan_records`. Every header must contain the
    `required` columns. Extra columns are kept if present in all files, as strings unless their type is known.
    `line_no` is the record's starting line, unless the files have a column of that name. Empty lines and repeated
    headers are skipped. For Spark or Hadoop part files, only the first part needs a header.
    """
    raw_records = scan_records(
        spark,
        path,
        separator,
        multiline=multiline,
        encoding=encoding,
        header_mark=HEADER_MARKER,
    )
    headers = [
        _validate_header(group.columns, required, group.example)
        for group in raw_records.headers
    ]
    first_header, *other_headers = headers or [_validate_header([], required, path)]
    known_types = {"line_no": "bigint", **LOCATION_FILE, **required}
    layout = {
        name: known_types.get(name, "string")
        for name in first_header
        if all(name in header for header in other_headers)
    }

    raw_df = extract_fields_by_header(raw_records, list(layout), separator)
    fields = f"IF(_is_complete, array({', '.join(f'_field_{i}' for i in range(len(layout)))}), NULL) AS fields"
    is_header = f"upper(_field_{list(layout).index('locnum')}) <=> '{HEADER_MARKER}'"
    # Repeated headers fail to parse. Blank their text to distinguish them from malformed records.
    lines_df = raw_df.selectExpr(
        "_line_no AS line_no", f"IF({is_header}, '', _text) AS line_text", fields
    )
    records_df, unparsed_df = _parse_fields(lines_df, layout, [""])
    malformed_df = unparsed_df.filter(F.col("line_text") != "")
    if records_df.isEmpty():
        _raise_if_malformed(malformed_df)
    return ParsedLines(records_df, malformed_df)


def _validate_header(
    header: list[str], required: Layout, file_label: str = "the location file"
) -> list[str]:
    names = [name.lower() for name in header]
    if "locnum" not in names:
        raise SchemaError(f"{file_label} has no header that names {HEADER_MARKER}")
    require_columns(names, required, f"the header of {file_label}")
    if len(set(names)) < len(names):
        raise SchemaError(f"the header of {file_label} names a column twice")
    return names


def _raise_if_malformed(malformed_df: DataFrame) -> None:
    if not malformed_df.isEmpty():
        raise SchemaError(
            "no line of the location file has the fields that are expected under its header"
        )


def _parse_fields(
    lines_df: DataFrame, layout: Layout, null_texts: list[str]
) -> ParsedLines:
    """Cast each line's `fields` to `layout`. A line is valid if the field count matches and all non-nulls parse."""
    null_literals = ", ".join(f"'{text}'" for text in null_texts)
    indices = range(len(layout))
    text_exprs = [
        f"if(get(fields, {i}) IN ({null_literals}), NULL, get(fields, {i})) AS text_{i}"
        for i in indices
    ]
    value_cols = {
        f"value_{i}": parse_value(F.expr(f"text_{i}"), dtype)
        for i, dtype in enumerate(layout.values())
    }
    is_valid = " AND ".join(
        f"(text_{i} IS NULL OR value_{i} IS NOT NULL)" for i in indices
    )
    malformed_text_expr = (
        f"if(size(fields) = {len(layout)} AND {is_valid}, NULL, line_text) AS line_text"
    )

    typed_df = lines_df.selectExpr("*", *text_exprs).withColumns(value_cols)
    if SPLIT_COLUMN in lines_df.columns:
        numbered_df = materialize_with_row_numbers(
            typed_df.selectExpr(SPLIT_COLUMN, *value_cols, malformed_text_expr)
        )
        parsed_df = numbered_df.select(
            F.col("row_no").alias("line_no"), *value_cols, "line_text"
        )
    else:
        parsed_df = materialize(
            typed_df.selectExpr("line_no", *value_cols, malformed_text_expr)
        )
    line_no_cols = [] if "line_no" in layout else ["line_no"]
    return ParsedLines(
        parsed_df.filter(F.col("line_text").isNull())
        .select(*line_no_cols, *value_cols)
        .toDF(*line_no_cols, *layout),
        parsed_df.filter(F.col("line_text").isNotNull()).select("line_no", "line_text"),
    )
