"""Inspect Parquet footers in parallel on the executors, without reading any row data."""

from __future__ import annotations

import re
import sys
from collections.abc import Collection, Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from stormledger.session import SharedSetting
from stormledger.sources.file_tasks import FileSystemResolver, create_file_list_df
from stormledger.sources.files import literal_path
from stormledger.sources.foreign_types import FOREIGN, get_type_conversion

NANOSECONDS = "NANOS"

# Matches a non-nested column definition in Parquet's schema syntax, with an optional trailing field ID.
_FLAT_COLUMN_PATTERN = re.compile(
    r"(?:optional|required) (?P<physical>\w+)\S* (?P<name>.*?)(?: \((?P<logical>\w+)(?:\((?P<details>\S*)\))?\))?"
    r"(?: = -?[0-9]+)?",
    re.S,
)

# Maps common Parquet (physical type, logical type) pairs to Spark types.
_PARQUET_TO_SPARK_TYPES = {
    ("boolean", None): BooleanType(),
    ("int32", None): IntegerType(),
    ("int32", "DATE"): DateType(),
    ("int32", "UNKNOWN"): NullType(),
    ("int64", None): LongType(),
    ("float", None): FloatType(),
    ("double", None): DoubleType(),
    ("binary", "STRING"): StringType(),
}

# Spark types for signed integers by bit width. Unsigned integers use the type for twice their width.
_INTEGER_TYPES = {
    8: ByteType(),
    16: ShortType(),
    32: IntegerType(),
    64: LongType(),
    128: DecimalType(20, 0),
}

# Without this setting, Spark's schema inference fails on files with a nanosecond timestamp column.
_nanos_as_long_setting = SharedSetting("spark.sql.legacy.parquet.nanosAsLong")

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def group_files_by_schema(spark: SparkSession, files: Sequence[str]) -> list[list[str]]:
    """Group files with identical column names and types, preserving input order within each group.

    A file that PyArrow cannot open gets its own group, so that Spark reads its footer instead.
    """
    if len(files) == 1:
        return [list(files)]

    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        resolver = FileSystemResolver()

        def fingerprint_schema(path: str) -> str:
            try:
                columns = _read_schema(resolver, path)
            except (OSError, ValueError):
                return path
            # Compare Parquet types, since Arrow types do not distinguish nanosecond from legacy INT96 timestamps.
            signature = [
                (c.path, c.physical_type, str(c.logical_type), c.max_repetition_level)
                for c in columns
            ]
            return sha256(str(signature).encode()).hexdigest()

        for batch in batches:
            yield pa.record_batch(
                {
                    "place": batch["place"],
                    "layout": list(map(fingerprint_schema, batch["path"].to_pylist())),
                }
            )

    files_df = create_file_list_df(spark, place=range(len(files)), path=files)
    groups: dict[str, list[str]] = {}
    for index, fingerprint in sorted(
        files_df.mapInArrow(
            fingerprint_partition, "place bigint, layout string"
        ).collect()
    ):
        groups.setdefault(fingerprint, []).append(files[index])
    return list(groups.values())


def read_footer_schema(spark: SparkSession, path: str) -> StructType:
    """Read a file's schema. Timestamp fields carry their stored `unit` in metadata, since Spark's types omit it.

    Falls back to Spark's schema inference, which triggers a job, only if the file has uncommon column types.
    """
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    metadata = reader.readFooter(
        spark._jsparkSession.sessionState().newHadoopConf(), hadoop_path
    ).getFileMetaData()
    # Fetch as a single string to avoid a Py4J round trip per Java list element.
    jvm_fields = getattr(spark._jvm, "scala.Predef").genericWrapArray(
        metadata.getSchema().getFields().toArray()
    )
    fields = list(map(_parse_simple_field, jvm_fields.mkString("\0").split("\0")))
    column_paths = getattr(spark._jvm, "java.util.Arrays").deepToString(
        metadata.getSchema().getPaths().toArray()
    )
    is_simple_schema = (
        all(fields)
        and column_paths == "[[" + "], [".join(field.name for field in fields) + "]]"
    )
    # Spark stores intervals as plain integers and records their type only in its key-value metadata.
    if (
        is_simple_schema
        and '"interval ' not in metadata.getKeyValueMetaData().toString()
    ):
        return StructType(fields)
    with _nanos_as_long_setting.held_at(spark, "true"):
        inferred = spark.read.parquet(literal_path(path)).schema
    overrides = {
        field.name: field
        for field in fields
        if field and (field.metadata or field.dataType == NullType())
    }
    return StructType(
        [
            overrides.get(field.name, StructField(field.name, field.dataType))
            for field in inferred
        ]
    )


def enforce_required_columns(
    df: DataFrame,
    files_df: DataFrame,
    required: Collection[str],
    nanos_cols: Collection[str] = (),
) -> DataFrame:
    """Return `df` with a lazy check that fails if any file in the `path` column of `files_df` lacks a required column.

    The check also fails if a column in `nanos_cols` is not stored in nanoseconds, which Spark's reader would miss.
    """

    def validate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        resolver = FileSystemResolver()
        for batch in batches:
            for path in batch["path"].to_pylist():
                col_types = {
                    column.path.lower(): str(column.logical_type)
                    for column in _read_schema(resolver, path)
                }
                if missing := [
                    name for name in required if name.lower() not in col_types
                ]:
                    raise ValueError(
                        f"{path} lacks the required column {', '.join(missing)}"
                    )
                if mismatched := [
                    name
                    for name in nanos_cols
                    if "nanoseconds" not in col_types.get(name.lower(), "")
                ]:
                    raise ValueError(
                        f"{path} does not store {', '.join(mismatched)} in nanoseconds"
                    )
        yield from ()

    return df.union(files_df.select("path").mapInArrow(validate_partition, df.schema))


def _read_schema(resolver: FileSystemResolver, path: str) -> pq.ParquetSchema:
    filesystem, fs_path = resolver.locate(path)
    with filesystem.open_input_file(fs_path) as file:
        return pq.read_metadata(file).schema


def _parse_simple_field(described: str) -> StructField | None:
    column = _FLAT_COLUMN_PATTERN.fullmatch(described)
    if not column:
        return None
    logical_type = (column["logical"] or "") + (
        f"({column['details']})" if column["details"] else ""
    )
    if conversion := get_type_conversion(logical_type):
        return StructField(
            column["name"], conversion.data_type, metadata={FOREIGN: logical_type}
        )
    if column["logical"] == "INTEGER":
        bits, is_signed = column["details"].split(",")
        return StructField(
            column["name"],
            _INTEGER_TYPES[int(bits) * (1 if is_signed == "true" else 2)],
        )
    if column["logical"] == "TIMESTAMP":
        unit, is_utc = column["details"].split(",")
        data_type = TimestampType() if is_utc == "true" else TimestampNTZType()
        return StructField(column["name"], data_type, metadata={"unit": unit})
    if column["logical"] == "DECIMAL":
        return StructField(
            column["name"], DecimalType(*map(int, column["details"].split(",")))
        )
    data_type = _PARQUET_TO_SPARK_TYPES.get((column["physical"], column["logical"]))
    return data_type and StructField(column["name"], data_type)
