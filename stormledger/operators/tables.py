"""Schema validation, type casting and union helpers for DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NullType, NumericType

from stormledger.functions.casts import cast_or_fail, get_type_kind
from stormledger.layouts import REPORT_ID_TYPE, Layout, quoted


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], table_name: str
) -> None:
    """Raise `SchemaError` listing any missing required columns. Matching is case-insensitive."""
    existing_names = {name.lower() for name in columns}
    missing = [name for name in required if name.lower() not in existing_names]
    if missing:
        raise SchemaError(
            f"required columns are missing from {table_name}: {', '.join(missing)}"
        )


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def conform_to_schema(df: DataFrame, schema: Layout) -> DataFrame:
    """Select and cast columns to match the schema's order, casing and types.

    The job fails on lossy ID casts and on strings that do not parse as finite amounts or valid timestamps.
    """
    require_columns(df.columns, schema, "the table")
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    casts = {
        name: cast_or_fail(quoted(name), source_types[name.lower()], target_type)
        for name, target_type in schema.items()
    }
    return df.selectExpr([f"{cast} AS {quoted(name)}" for name, cast in casts.items()])


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array column with the names of the conditions that each row satisfies."""
    empty_array = F.array().cast("array<string>")
    return F.concat(
        *(
            F.when(condition, F.array(F.lit(name))).otherwise(empty_array)
            for name, condition in conditions.items()
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_common_columns(dfs: Sequence[DataFrame]) -> DataFrame:
    """Apply `union_merging_schemas` to only the columns present in every DataFrame."""
    common_columns = set.intersection(
        *({name.lower() for name in df.columns} for df in dfs)
    )
    return union_merging_schemas(
        [
            df.drop(
                *(name for name in df.columns if name.lower() not in common_columns)
            )
            for df in dfs
        ]
    )


def union_merging_schemas(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by name, filling missing columns with null. Columns keep their first-seen casing and order.

    Columns that mix timestamps with strings or dates are cast to UTC timestamps, and those that mix numbers
    with strings are cast to a numeric type. Strings that cannot be parsed fail the job.
    """
    types_by_column: dict[str, set[DataType]] = {}
    for field in (
        field for df in dfs for field in df.schema if field.dataType != NullType()
    ):
        types_by_column.setdefault(field.name.lower(), set()).add(field.dataType)
    common_types = {
        name: target_type
        for name, types in types_by_column.items()
        if len(types) > 1 and (target_type := _common_type(types))
    }

    def cast_to_common_types(df: DataFrame) -> DataFrame:
        fields = [field for field in df.schema if field.name.lower() in common_types]
        casts = {
            f.name: F.expr(
                cast_or_fail(quoted(f.name), f.dataType, common_types[f.name.lower()])
            )
            for f in fields
        }
        return df.withColumns(casts) if casts else df

    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        map(cast_to_common_types, dfs),
    )


def _common_type(types: set[DataType]) -> str | None:
    """Return the type to cast to, or None if Spark's implicit coercion does not depend on session settings."""
    non_string_types = [
        data_type for data_type in types if get_type_kind(data_type) != "text"
    ]
    if all(
        isinstance(data_type, DateType) or get_type_kind(data_type) == "timestamp"
        for data_type in non_string_types
    ):
        return "timestamp"
    if len(non_string_types) < len(types) and all(
        isinstance(data_type, NumericType) for data_type in non_string_types
    ):
        all_integral = all(
            get_type_kind(data_type) == "integer"
            or getattr(data_type, "scale", None) == 0
            for data_type in non_string_types
        )
        return REPORT_ID_TYPE if all_integral else "double"
    return None


def union_tagged(dfs_by_tag: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Union DataFrames, prepending a `tag_column` that holds each row's source key in the mapping."""
    return union_all(
        df.select(F.lit(tag).alias(tag_column), "*") for tag, df in dfs_by_tag.items()
    )
