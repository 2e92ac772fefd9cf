"""Readers and writers for well-formed CSV and TSV tables.

Quoted fields may contain separators and line breaks, and embedded quotes are escaped by doubling. Whitespace is
preserved, empty fields are null, and timestamps without a time zone are treated as UTC. Columns are matched against
each file's header, ignoring order and case. See `read_lines` for the supported encodings.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stormledger.functions.casts import DATE_PATTERN, cast_or_null
from stormledger.functions.literals import typed_literal
from stormledger.functions.text import (
    QUOTED_FIELD_PATTERN,
    INTEGER_PATTERN,
    split_keeping_quotes,
)
from stormledger.layouts import REPORT_ID_TYPE, Layout, quoted
from stormledger.operators.tables import SchemaError, require_columns
from stormledger.sources.encodings import UTF_8
from stormledger.sources.parquet import NO_CHECKSUM_OPTIONS
from stormledger.sources.publishing import staged_overwrite
from stormledger.sources.records import Records, scan_records
from stormledger.sources.stored_order import (
    NUMBERING_COLUMNS,
    FileGroup,
    NumberedTable,
    beside_numbers,
)

CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# The types that can be inferred. Each family is ordered from narrowest to widest.
TYPE_FAMILIES = (
    ("bigint", REPORT_ID_TYPE, "double"),
    ("date", "timestamp"),
    ("boolean",),
)


def write_csv(
    rows: DataFrame, path: str, partition_by: str | None = None, separator: str = ","
) -> None:
    """Write a DataFrame as CSV files with a header, overwriting `path`. File names follow the row order."""
    if invalid_names := [name for name in rows.columns if re.search("[\r\n]", name)]:
        raise SchemaError(f"a header cannot hold the line breaks of {invalid_names}")
    partition_cols = [partition_by] if partition_by else []
    # With a single data column, a null would be written as an empty line, which is not read back as a record.
    null_options = (
        {"nullValue": '""'} if len(rows.columns) == len(partition_cols) + 1 else {}
    )
    writer = (
        rows.write.mode("append")
        .options(**CSV_DIALECT, **NO_CHECKSUM_OPTIONS, **null_options)
        .partitionBy(*partition_cols)
    )
    with staged_overwrite(rows.sparkSession, path) as staging_dir:
        writer.csv(staging_dir, header=True, sep=separator)


def read_csv(
    spark: SparkSession,
    path: str,
    layout: Layout | None = None,
    header: bool = True,
    separator: str = ",",
    encoding: str = UTF_8,
) -> DataFrame:
    """Read a CSV file or directory, failing on any record with the wrong field count or an invalid value.

    `layout` gives the names and types of the columns to read, which every file must contain. Without a header, they
    are matched by position. Without a layout, types are inferred from all values and all files must have the same
    columns.
    """
    records = scan_records(spark, path, separator, header, encoding=encoding)
    for group in records.headers:
        require_columns(
            [*group.columns, *records.folder_columns],
            layout or _merge_header_names(records.headers),
            group.example,
        )
    return _cast_records(records, separator, layout)


def read_numbered_csv(
    spark: SparkSession,
    path: str,
    layout: Layout | None = None,
    scope: Sequence[str] = (),
    separator: str = ",",
    encoding: str = UTF_8,
) -> NumberedTable:
    """Like `read_csv`, but number rows in stored order. Files may omit columns that `layout` does not require."""
    records = scan_records(spark, path, separator, numbered_by=scope, encoding=encoding)
    groups = [
        header._replace(columns=[*header.columns, *records.folder_columns])
        for header in records.headers
    ]
    for group in groups:
        require_columns(group.columns, layout or (), group.example)
    df = _cast_records(
        records, separator, layout, ["_row_no", "_row_total", "_header_no"]
    )
    return NumberedTable(
        df.toDF(
            *map(beside_numbers, df.columns[: -len(NUMBERING_COLUMNS)]),
            *NUMBERING_COLUMNS,
        ),
        groups,
    )


def extract_fields_by_header(
    records: Records, names: Sequence[str], separator: str
) -> DataFrame:
    """Extract each named field into a `_field_<index>` string column, which is null if the field is empty or missing.

    Also adds `_is_complete`, which is true if the record has the expected field count. Records without a header
    are matched to `names` by position.
    """
    names = [name.lower() for name in names]
    headers = [
        [name.lower() for name in group.columns] for group in records.headers
    ] or [names]
    for cols, group in zip(headers, records.headers):
        if len(set(cols)) < len(cols):
            raise SchemaError(f"the header of {group.example} names a column twice")
    # For each header: the index of every requested name (-1 if missing), followed by the header's column count.
    indices = [
        [*(cols.index(name) if name in cols else -1 for name in names), len(cols)]
        for cols in headers
    ]
    indices_col = F.get(
        typed_literal(indices, "array<array<int>>"),
        F.coalesce("_header_no", F.lit(0)).cast("int"),
    )
    # Use explode because the optimiser inlines projected expressions into every filter on them, but not generators.
    fields = F.explode(F.array(split_keeping_quotes(F.col("_text"), separator)))
    split_df = records.rows.withColumns({"_fields": fields, "_places": indices_col})

    def build_field_expr(index: int) -> str:
        field = f"get(_fields, _places[{index}])"
        is_quoted = rf"""startswith({field}, '"') AND {field} RLIKE r'\A{QUOTED_FIELD_PATTERN}\z'"""
        unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
        return f"IF({is_quoted}, {unquoted}, nullif({field}, '')) AS _field_{index}"

    field_exprs = map(build_field_expr, range(len(names)))
    return split_df.selectExpr(
        "*", *field_exprs, f"size(_fields) = _places[{len(names)}] AS _is_complete"
    )


def _merge_header_names(headers: Sequence[FileGroup]) -> list[str]:
    """Return the case-insensitive union of all header columns, keeping first-seen casing and order."""
    canonical_names: dict[str, str] = {}
    for name in (name for group in headers for name in group.columns):
        canonical_names.setdefault(name.lower(), name)
    return list(canonical_names.values())


def _cast_records(
    records: Records,
    separator: str,
    layout: Layout | None,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    partition_cols = {name.lower() for name in records.folder_columns}
    names = [
        name
        for name in layout or _merge_header_names(records.headers)
        if name.lower() not in partition_cols
    ]
    if not layout and not records.headers:
        num_fields = records.rows.agg(
            F.max(F.size(split_keeping_quotes(F.col("_text"), separator)))
        ).first()[0]
        names = [f"_c{i}" for i in range(num_fields or 0)]
    raw_df = extract_fields_by_header(records, names, separator)
    types = (
        [layout[name] for name in names] if layout else _infer_types(raw_df, len(names))
    )

    # Validate the whole record once, regardless of which columns are selected downstream.
    fields = [f"_field_{i}" for i in range(len(names))]
    parsed_df = raw_df.selectExpr(
        "*",
        *(
            f"{_build_parse_expr(field, dtype)} AS {field}_value"
            for field, dtype in zip(fields, types)
        ),
    )
    error_cases = ["WHEN NOT _is_complete THEN 'too few or too many fields'"] + [
        f"WHEN {field}_value IS NULL AND {field} <> '' THEN 'a value that does not fit {dtype}'"
        for field, dtype in zip(fields, types)
    ]
    raise_expr = "raise_error(concat('line ', _line_no, ' has ', _fault, ': ', left(_text, 200)))"
    validated_df = parsed_df.selectExpr(
        "*", f"CASE {' '.join(error_cases)} END AS _fault"
    )
    validated_df = validated_df.selectExpr(
        "*", f"IF(_fault IS NULL, true, {raise_expr}) AS _is_sound"
    )

    value_exprs = {
        name: f"IF(_is_sound, {field}_value, NULL) AS {quoted(name)}"
        for field, name in zip(fields, names)
    }
    if layout:
        columns = [
            value_exprs.get(name) or f"CAST({quoted(name)} AS {dtype})"
            for name, dtype in layout.items()
        ]
        return validated_df.selectExpr(*columns, *extra_cols)
    return validated_df.selectExpr(
        *value_exprs.values(), *map(quoted, records.folder_columns), *extra_cols
    )


def _build_parse_expr(field: str, data_type: str) -> str:
    """Build a SQL expression that parses `field` as `data_type`, yielding null for invalid values."""
    if data_type in ("boolean", "float", "timestamp_ntz"):
        return f"TRY_CAST({field} AS {data_type})"
    if data_type == "date":
        return (
            rf"IF({field} RLIKE r'\A{DATE_PATTERN}\z', TRY_CAST({field} AS date), NULL)"
        )
    strict_cast = cast_or_null(field, StringType(), data_type)
    if data_type == "double":
        return rf"coalesce({strict_cast}, IF({field} RLIKE r'(?i)\A(nan|[+-]?inf(inity)?)\z', double({field}), NULL))"
    return strict_cast


def _infer_types(raw_df: DataFrame, num_fields: int) -> list[str]:
    """Infer the narrowest type that fits all values of each field. Incompatible or all-null values give string."""
    is_integer = f"NOT contains(field, '.') AND field RLIKE r'{INTEGER_PATTERN}'"
    type_checks = {
        **{
            dtype: f"{is_integer} AND TRY_CAST(field AS {dtype}) IS NOT NULL"
            for dtype in ("bigint", REPORT_ID_TYPE)
        },
        **{
            dtype: f"{_build_parse_expr('field', dtype)} IS NOT NULL"
            for dtype in ("double", "date", "timestamp")
        },
        "boolean": "lower(field) IN ('true', 'false')",
        "string": "field <> ''",
    }
    cases = " ".join(
        f"WHEN {check} THEN {1 << bit}"
        for bit, check in enumerate(type_checks.values())
    )
    # Explode to one row per value so that the plan does not grow with the number of columns.
    fields = F.array(*(f"_field_{i}" for i in range(num_fields))).cast("array<string>")
    values_df = raw_df.select(F.posexplode(fields).alias("place", "field"))
    masks = dict(
        values_df.groupBy("place")
        .agg(F.expr(f"bit_or(CASE {cases} ELSE 0 END)"))
        .collect()
    )
    return [
        _get_widest_type(
            {
                dtype
                for bit, dtype in enumerate(type_checks)
                if masks.get(i, 0) >> bit & 1
            }
        )
        for i in range(num_fields)
    ]


def _get_widest_type(types: Collection[str]) -> str:
    families = (
        family for family in TYPE_FAMILIES if types and set(types) <= set(family)
    )
    return next((max(types, key=family.index) for family in families), "string")
