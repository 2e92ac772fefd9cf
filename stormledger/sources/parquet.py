"""Reading and writing Parquet tables."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence
from contextlib import nullcontext
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    NullType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from stormledger.functions.dates import timestamp_from_nanos
from stormledger.layouts import Layout, to_ddl, quoted
from stormledger.operators.tables import require_columns, union_common_columns
from stormledger.session import SharedSetting, map_concurrently
from stormledger.sources.files import (
    FileSystemClient,
    file_name,
    literal_path,
    parent_folder,
)
from stormledger.sources.footers import (
    NANOSECONDS,
    read_footer_schema,
    group_files_by_schema,
)
from stormledger.sources.foreign_types import FOREIGN, get_type_conversion
from stormledger.sources.publishing import staged_overwrite

# A folder of Parquet files, a single file, or a list of files.
ParquetSource = str | Sequence[str]

MICROSECONDS = "TIMESTAMP_MICROS"
MILLISECONDS = "TIMESTAMP_MILLIS"

# Spark has no per-write option for the timestamp unit.
_timestamp_type_setting = SharedSetting("spark.sql.parquet.outputTimestampType")

# Write options that suppress hidden checksum files on the local file system.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class SchemaGroup(NamedTuple):
    """Files that share a schema. `folder` is set only if it contains no other Parquet files."""

    schema: StructType
    files: list[str]
    folder: str | None = None

    @property
    def stored_types(self) -> dict[str, str]:
        """The stored type of each column, including any timestamp unit, keyed by lowercase column name."""
        return {field.name.lower(): _format_stored_type(field) for field in self.schema}

    def read(
        self,
        spark: SparkSession,
        ignore_missing_files: bool = False,
        in_utc: bool = True,
        cut_nanos: bool = True,
    ) -> DataFrame:
        """Read the files using the schema and conversions from `build_read_plan`."""
        schema, conversions = build_read_plan(self.schema, in_utc, cut_nanos)

        def scan(paths: Sequence[str], **options: str) -> DataFrame:
            reader = spark.read.options(
                ignoreMissingFiles=ignore_missing_files, **options
            ).schema(schema)
            return reader.parquet(*map(literal_path, paths))

        df = scan([self.folder], pathGlobFilter="*.parquet") if self.folder else None
        if df is None or len(df.inputFiles()) != len(
            self.files
        ):  # A file may have been added since the schema check.
            df = scan(self.files)
        return df.withColumns(conversions) if conversions else df


def build_read_plan(
    footer_schema: StructType, in_utc: bool = True, cut_nanos: bool = True
) -> tuple[StructType, dict[str, Column]]:
    """Return the read schema and post-read column conversions for a schema from `read_footer_schema`.

    Spark has no nanosecond timestamp type, so those columns are read as longs and truncated to microseconds. If
    `cut_nanos` is false, sub-microsecond values fail the job instead. Untyped columns, which pandas writes for
    all-null data, are read as null. See `foreign_types` for the other types that Spark does not support.
    """
    schema, conversions = StructType(), {}
    for field in footer_schema:
        data_type = (
            TimestampType()
            if in_utc and field.dataType == TimestampNTZType()
            else field.dataType
        )
        if field.metadata.get("unit") == NANOSECONDS:
            nanos = (
                F.col(quoted(field.name))
                if cut_nanos
                else _require_microsecond_precision(field.name)
            )
            conversions[field.name] = timestamp_from_nanos(
                nanos, with_zone=data_type == TimestampType()
            )
            data_type = LongType()
        elif conversion := get_type_conversion(field.metadata.get(FOREIGN, "")):
            conversions[field.name], data_type = (
                conversion.convert(F.col(quoted(field.name))),
                conversion.raw_type,
            )
        elif data_type == NullType():
            conversions[field.name], data_type = F.lit(None), IntegerType()
        schema.add(field.name, data_type)
    return schema, conversions


def list_parquet_files(spark: SparkSession, source: ParquetSource) -> list[str]:
    """Return the fully qualified paths of a source's files. Folders are searched non-recursively for *.parquet."""
    if not isinstance(source, str):
        folders = {
            folder: FileSystemClient(spark, folder).qualified(folder)
            for folder in set(map(parent_folder, source))
        }
        paths = [f"{folders[parent_folder(path)]}/{file_name(path)}" for path in source]
    elif (fs := FileSystemClient(spark, source)).is_file(source):
        paths = [fs.qualified(source)]
    else:
        subfolders = set(map(parent_folder, fs.find(source, "*.parquet/*")))
        paths = [
            path for path in fs.find(source, "[^._]*.parquet") if path not in subfolders
        ]
    if not paths:
        raise FileNotFoundError(f"there are no Parquet files in {source}")
    return paths


def get_source_size_bytes(spark: SparkSession, source: ParquetSource) -> int:
    """Return the size of a source in bytes. A folder's size includes any non-Parquet content."""
    paths = [source] if isinstance(source, str) else source
    clients = {
        folder: FileSystemClient(spark, path)
        for folder, path in {parent_folder(path): path for path in paths}.items()
    }
    return sum(clients[parent_folder(path)].size(path) for path in paths)


def read_parquet(
    spark: SparkSession,
    source: ParquetSource,
    required: Collection[str] = (),
    in_utc: bool = True,
) -> DataFrame:
    """Read the columns common to all files of a source, without null-filling. See `read_by_schema_group`."""
    return union_common_columns(
        read_by_schema_group(spark, source, required, in_utc=in_utc)
    )


def list_schema_groups(
    spark: SparkSession,
    source: ParquetSource,
    required: Collection[str] = (),
    ignore_missing_files: bool = False,
) -> list[SchemaGroup]:
    """Group the files of a source by schema, without reading any rows.

    `required` columns are matched case-insensitively and must be in every file.
    """
    groups = group_files_by_schema(spark, list_parquet_files(spark, source))

    def read_group_schema(files: list[str]) -> StructType | None:
        for path in files:
            if not ignore_missing_files or FileSystemClient(spark, path).is_file(path):
                schema = read_footer_schema(spark, path)
                require_columns(schema.names, required, path)
                return schema
        return None

    files_by_schema: dict[StructType, list[str]] = {}
    for files, schema in zip(
        groups, map_concurrently(spark, read_group_schema, groups)
    ):
        if schema is not None:
            files_by_schema.setdefault(schema, []).extend(files)
    if not files_by_schema:
        raise FileNotFoundError(f"there are no Parquet files left in {source}")

    # Spark lists a folder much faster than it looks up individual files, but treats key=value subfolders as partitions.
    is_uniform_folder = (
        isinstance(source, str) and len(groups) == 1 and len(groups[0]) > 1
    )
    folder = (
        source
        if is_uniform_folder
        and not FileSystemClient(spark, source).find(source, "{*=*,*/*=*}")
        else None
    )
    return [
        SchemaGroup(schema, files, folder) for schema, files in files_by_schema.items()
    ]


def read_by_schema_group(
    spark: SparkSession,
    source: ParquetSource,
    required: Collection[str] = (),
    ignore_missing_files: bool = False,
    in_utc: bool = True,
) -> list[DataFrame]:
    """Return one DataFrame per group from `list_schema_groups`. With `in_utc`, naive timestamps are read as UTC."""
    groups = list_schema_groups(spark, source, required, ignore_missing_files)
    return [group.read(spark, ignore_missing_files, in_utc) for group in groups]


def read_with_schema(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read a table with an explicit schema. No footers are read during planning, and the folder may be empty."""
    return spark.read.schema(to_ddl(layout)).parquet(literal_path(path))


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    unit: str = MICROSECONDS,
    marker: bool = True,
) -> None:
    """Overwrite the table at `path`, writing timestamps in `unit`. `marker` adds a _SUCCESS file.

    The previous version stays intact until the new one is complete, and is then archived; see `staged_overwrite`.
    """
    writer = (
        rows.write.mode("append")
        .options(**NO_CHECKSUM_OPTIONS)
        .partitionBy(*partition_by)
    )
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", marker)
    has_timestamps = "timestamp" in dict(rows.dtypes).values()
    unit_override = (
        _timestamp_type_setting.held_at(rows.sparkSession, unit)
        if has_timestamps
        else nullcontext()
    )
    with staged_overwrite(rows.sparkSession, path) as folder, unit_override:
        writer.parquet(folder)


def save_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    unit: str = MICROSECONDS,
) -> DataFrame:
    """Write a table with `write_parquet` and read it back."""
    write_parquet(rows, path, partition_by, unit)
    return read_with_schema(rows.sparkSession, path, dict(rows.dtypes))


def save_bucketed_table(
    rows: DataFrame, path: str, key: str, buckets: int
) -> DataFrame:
    """Write a new table bucketed by `key` and read it back. Groupings that include the key then avoid a shuffle.

    Spark only gets bucketing metadata from the catalog, so the table stays registered until it has been loaded.
    """
    spark = rows.sparkSession
    table_name = f"stormledger_{uuid.uuid4().hex}"
    try:
        with _timestamp_type_setting.held_at(spark, MICROSECONDS):
            rows.write.bucketBy(buckets, key).saveAsTable(
                table_name,
                "parquet",
                path=FileSystemClient(spark, path).qualified(path),
            )
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def read_merged_schema(spark: SparkSession, source: ParquetSource) -> StructType:
    """Merge all file schemas. Each field's `stored` metadata lists its types, including "absent" if a file lacks it."""
    groups = list_schema_groups(spark, source)
    fields_by_name = {}
    for field in (field for group in groups for field in group.schema):
        fields_by_name.setdefault(field.name.lower(), field)
    schema = StructType()
    for name, field in fields_by_name.items():
        stored_types = sorted(
            {group.stored_types.get(name, "absent") for group in groups}
        )
        schema.add(field.name, field.dataType, metadata={"stored": stored_types})
    return schema


def _format_stored_type(field: StructField) -> str:
    if FOREIGN in field.metadata:
        return field.metadata[FOREIGN].lower()
    unit = field.metadata.get("unit")
    return field.dataType.simpleString() + (f"[{unit.lower()}]" if unit else "")


def _require_microsecond_precision(name: str) -> Column:
    nanos = F.col(quoted(name))
    error = F.raise_error(
        F.lit(f"{name} holds a time that is finer than a microsecond")
    )
    return F.when(nanos % 1000 != 0, error).otherwise(nanos)
