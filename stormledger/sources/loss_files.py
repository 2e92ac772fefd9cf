"""Readers for the Parquet files produced by a catastrophe model."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NullType

from stormledger.functions.casts import get_type_kind
from stormledger.layouts import LOSS_ROW, Layout
from stormledger.operators.tables import (
    SchemaError,
    conform_to_schema,
    union_common_columns,
)
from stormledger.session import map_concurrently
from stormledger.settings import Lobs
from stormledger.sources.files import FileSystemClient, file_name, parent_folder
from stormledger.sources.parquet import (
    ParquetSource,
    read_by_schema_group,
    read_with_schema,
)

log = logging.getLogger(__name__)

# Source type families that can be cast to each column type in the loss schema.
COMPATIBLE_SOURCE_TYPES = {
    "bigint": ("integer", "decimal", "float", "text"),
    "decimal(38,0)": ("integer", "decimal", "float", "text"),
    "double": ("float", "decimal", "integer", "text"),
    "timestamp": ("timestamp", "date", "text"),
    "string": ("text", "integer"),
}


def require_readable(name: str, source_type: DataType, target_type: str) -> None:
    """Raise SchemaError if a column's source type is incompatible with the target type. Values are not checked."""
    kind = "date" if source_type == DateType() else get_type_kind(source_type)
    if kind not in COMPATIBLE_SOURCE_TYPES[target_type] and source_type != NullType():
        raise SchemaError(
            f"{name} is stored as {source_type.simpleString()}, but must be {target_type}"
        )


def read_losses(
    spark: SparkSession,
    source: ParquetSource,
    required: Collection[str] = (),
    skip_vanished: bool = False,
    optional: Collection[str] = (),
    layout: Layout = LOSS_ROW,
) -> DataFrame:
    """Read loss rows and conform them to `layout`, regardless of each file's column types and order.

    `required` columns must be in every file. `optional` columns are null for files that lack them. Any other
    column is dropped unless all files have it, so that an aggregate cannot silently omit a file.

    Dates may be timestamps of any unit, ISO 8601 strings or calendar dates, and are UTC unless they specify a zone.
    A value that cannot be cast fails the job that uses it. An incompatible column type raises immediately if the
    column was requested; otherwise the error is deferred until a job uses the column.
    """
    dfs = read_by_schema_group(spark, source, required, skip_vanished)
    all_columns = {name.lower() for df in dfs for name in df.columns}
    requested_columns = {name.lower() for name in (*(required or layout), *optional)}

    def conform_group(df: DataFrame) -> DataFrame:
        dtypes = {field.name.lower(): field.dataType for field in df.schema}
        for name in layout.keys() & dtypes.keys():
            try:
                require_readable(name, dtypes[name], layout[name])
            except SchemaError as error:
                if name in requested_columns:
                    raise
                df = df.withColumn(
                    name, F.raise_error(F.lit(str(error))).cast(layout[name])
                )
        missing = {
            name: F.lit(None).cast(layout[name])
            for name in all_columns.intersection(optional) - dtypes.keys()
        }
        filled_df = df.withColumns(missing) if missing else df
        return conform_to_schema(
            filled_df,
            {
                name: dtype
                for name, dtype in layout.items()
                if name in dtypes or name in missing
            },
        )

    return union_common_columns(list(map(conform_group, dfs)))


def read_perspectives(
    spark: SparkSession,
    sources: Mapping[str, ParquetSource],
    columns: Sequence[str],
    skip_vanished: bool = False,
) -> dict[str, DataFrame]:
    """Read the same required columns from the source of each perspective."""

    def read(source: ParquetSource) -> DataFrame:
        return read_losses(spark, source, columns, skip_vanished).selectExpr(*columns)

    return dict(zip(sources, map_concurrently(spark, read, sources.values())))


def with_file_id(df: DataFrame) -> DataFrame:
    """Fill a missing or null `file_id` with the numeric suffix of the source file name."""
    existing_id = ["file_id"] if "file_id" in df.columns else []
    id_from_name = F.regexp_extract(
        F.input_file_name(), r"([0-9]+)\.parquet$", 1
    ).try_cast("bigint")
    error = F.raise_error(
        F.concat(
            F.input_file_name(), F.lit(" has no file_id and no number in its name")
        )
    )
    return df.withColumn("file_id", F.coalesce(*existing_id, id_from_name, error))


def filter_existing_files(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Return the paths that still exist, logging a warning for each missing file."""
    folders = {parent_folder(path) for path in paths}
    names = {
        folder: set(map(file_name, FileSystemClient(spark, folder).find(folder, "*")))
        for folder in folders
    }
    existing_paths = [
        path for path in paths if file_name(path) in names[parent_folder(path)]
    ]
    for path in sorted(set(paths) - set(existing_paths)):
        log.warning("a listed loss file has vanished: %s", path)
    return existing_paths


def read_lobs(spark: SparkSession, path: str) -> Lobs:
    """Read the lines of business as a mapping from `lobname` to `lobid`, ordered by id."""
    df = read_with_schema(spark, path, {"lobid": "bigint", "lobname": "string"})
    return {name: lobid for lobid, name in sorted(df.collect())}
