"""Streaming file sources for losses and location changes."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader

from stormledger.layouts import Layout, to_ddl, get_loss_layout
from stormledger.operators.location_changes import CHANGE_SCHEMA
from stormledger.operators.tables import conform_to_schema
from stormledger.sources.files import literal_path
from stormledger.sources.footers import enforce_required_columns, read_footer_schema
from stormledger.sources.loss_files import with_file_id
from stormledger.sources.parquet import build_read_plan

FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def arriving_losses(
    spark: SparkSession,
    folder: str,
    columns: Collection[str],
    files_per_batch: int | None = None,
    stored_like: str | None = None,
) -> DataFrame:
    """Stream `columns` and `file_id` from the loss files in a folder. A file missing a column fails the stream.

    A stream has a fixed schema: either the standard one or that of the sample file `stored_like`, whose dates,
    IDs and amounts may use any type that `read_losses` accepts.
    """
    layout = get_loss_layout(*columns, "file_id")
    return with_file_id(
        _read_parquet_stream(
            spark, folder, layout, columns, files_per_batch, stored_like
        )
    )


def arriving_changes(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    stored_like: str | None = None,
) -> DataFrame:
    """Stream changes to insured values from a folder. A file missing a column fails the stream."""
    return _read_parquet_stream(
        spark, folder, CHANGE_SCHEMA, CHANGE_SCHEMA, files_per_batch, stored_like
    )


def _read_parquet_stream(
    spark: SparkSession,
    folder: str,
    layout: Layout,
    required_columns: Collection[str],
    files_per_batch: int | None,
    stored_like: str | None,
) -> DataFrame:
    """Stream Parquet files from a folder, oldest first, with an explicit schema.

    A second stream lists the same files to validate their footers. It polls the folder after the data stream
    and has no rate limit, so each file is validated no later than the batch that reads it.
    """

    def create_reader() -> DataStreamReader:
        # By default Spark ignores files that are a week older than the newest it has seen.
        return spark.readStream.options(pathGlobFilter="*.parquet", maxFileAge="36500d")

    rate_limit_options = (
        {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    )
    sample_fields = (
        {field.name.lower(): field for field in read_footer_schema(spark, stored_like)}
        if stored_like
        else {}
    )
    declared_schema = StructType(
        [
            sample_fields.get(field.name, field)
            for field in StructType.fromDDL(to_ddl(layout))
        ]
    )
    read_schema, conversions = build_read_plan(declared_schema)
    df = (
        create_reader()
        .options(**rate_limit_options)
        .schema(read_schema)
        .parquet(literal_path(folder))
    )
    listing_df = (
        create_reader()
        .format("binaryFile")
        .schema(FILE_LISTING_SCHEMA)
        .load(literal_path(folder))
    )
    return enforce_required_columns(
        conform_to_schema(df.withColumns(conversions), layout),
        listing_df,
        required_columns,
        list(conversions),
    )
