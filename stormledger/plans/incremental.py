"""Jobs that incrementally update stored tables. Each is safe to interrupt at any point and rerun."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.amounts import total
from stormledger.layouts import INSURED_VALUES, get_loss_layout
from stormledger.operators.joins import lookup
from stormledger.operators.location_changes import (
    VERSION_SCHEMA,
    changes_to_versions,
    latest_versions,
    build_initial_versions,
    find_invalid_changes,
)
from stormledger.operators.losses import OCCURRENCE
from stormledger.operators.tables import union_tagged
from stormledger.sources.files import file_name, parent_folder
from stormledger.sources.loss_files import read_losses, with_file_id
from stormledger.sources.parquet import ParquetSource, list_parquet_files, write_parquet
from stormledger.sources.store import (
    TableStore,
    Table,
    define_upsert_table,
    define_additive_table,
)
from stormledger.workspace import materialize

EVENT_KEYS = (*OCCURRENCE, "lobname")

EVENT_LOSSES = define_additive_table(
    "event_losses",
    {
        **get_loss_layout(*EVENT_KEYS, "loss"),
        "row_count": "bigint",
        "file_count": "bigint",
        "last_file_id": "bigint",
    },
    EVENT_KEYS,
    last_file_id=F.max,
)
MERGED_FILES = Table("merged_files", {"file_name": "string", "folder": "string"})

# Loss contributions by file, delivery, LOB and period, and the current delivery of each resent file.
# Original files have a null delivery number.
CONTRIBUTIONS = Table(
    "contributions",
    {
        **get_loss_layout("file_id", "lobname", "periodid", "loss"),
        "delivery": "int",
        "row_count": "bigint",
    },
)
RESENT_FILES = define_upsert_table(
    "resent_files", {"file_id": "bigint", "current_delivery": "int"}, ["file_id"]
)

LOCATION_VERSIONS = Table("location_versions", VERSION_SCHEMA, latest_versions)


def merge_new_files(
    spark: SparkSession, source: ParquetSource, store_path: str
) -> DataFrame:
    """Merge unprocessed files into the stored event losses, and return the updated table.

    A file is identified by name and has one `file_id`; a file with the same name in another directory is
    rejected. The list of merged files is committed atomically with the losses, so each file is counted
    exactly once. Previously merged files are not opened.
    """
    store = TableStore(spark, store_path)
    paths = sorted(set(list_parquet_files(spark, source)))
    listing = pa.table(
        {
            "file_name": list(map(file_name, paths)),
            "folder": list(map(parent_folder, paths)),
        }
    )
    files_df = union_tagged(
        {"offered": spark.createDataFrame(listing), "merged": store.read(MERGED_FILES)},
        "state",
    )
    file_status_df = files_df.groupBy("file_name").agg(
        F.min("folder").alias("folder"),
        F.max("folder").alias("other"),
        F.expr("every(state = 'offered') AS is_new"),
    )
    new_files_df = materialize(file_status_df.filter("is_new OR folder <> other"))
    new_paths = []
    for name, folder, other_folder, _ in new_files_df.collect():
        if folder != other_folder:
            raise ValueError(
                f"two files are named {name}, in {folder} and in {other_folder}"
            )
        new_paths.append(f"{folder}/{name}")
    if new_paths:
        losses_df = with_file_id(
            read_losses(spark, new_paths, [*EVENT_KEYS, "loss"], optional=["file_id"])
        )
        event_losses_df = losses_df.groupBy(*EVENT_KEYS).agg(
            F.sum("loss").alias("loss"),
            F.count("*").alias("row_count"),
            F.count_distinct("file_id").alias("file_count"),
            F.max("file_id").alias("last_file_id"),
        )
        store.commit({EVENT_LOSSES: event_losses_df, MERGED_FILES: new_files_df})
    return store.read(EVENT_LOSSES)


def _aggregate_contributions(deliveries_df: DataFrame) -> DataFrame:
    return deliveries_df.groupBy("file_id", "delivery", "lobname", "periodid").agg(
        total("loss").alias("loss"), F.count("*").alias("row_count")
    )


def store_original_files(losses_df: DataFrame, store_path: str) -> None:
    """Store each file's contribution to the period losses, unless the store is already initialized."""
    store = TableStore(losses_df.sparkSession, store_path)
    if store.next_step() == 0:
        originals_df = _aggregate_contributions(
            losses_df.withColumn("delivery", F.lit(None))
        )
        store.commit(
            {CONTRIBUTIONS: originals_df, RESENT_FILES: store.read(RESENT_FILES)}
        )


def apply_resends(resends_df: DataFrame, store_path: str) -> None:
    """Fully replace each file with its highest `delivery`, unless the same or a later one is already stored."""
    store = TableStore(resends_df.sparkSession, store_path)
    latest_df = resends_df.groupBy("file_id").agg(F.max("delivery").alias("offered"))
    is_newer = F.isnull("current_delivery") | (
        F.col("offered") > F.col("current_delivery")
    )
    newer_df = latest_df.join(store.read(RESENT_FILES), "file_id", "left").filter(
        is_newer
    )
    accepted_df = materialize(
        newer_df.select("file_id", F.col("offered").alias("current_delivery"))
    )
    if not accepted_df.isEmpty():
        incoming_df = lookup(
            _aggregate_contributions(resends_df), accepted_df, "file_id"
        )
        current_df = incoming_df.filter(F.col("delivery") == F.col("current_delivery"))
        store.commit({CONTRIBUTIONS: current_df, RESENT_FILES: accepted_df})


def read_restated_period_losses(spark: SparkSession, store_path: str) -> DataFrame:
    """Return period losses per LOB after all applied resends, with the change from the original files."""
    store = TableStore(spark, store_path)
    is_current = F.col("delivery").eqNullSafe(F.col("current_delivery"))
    current_loss = total(F.when(is_current, F.col("loss")))
    original_loss = total(F.when(F.isnull("delivery"), F.col("loss")))
    resent_df = store.read(RESENT_FILES)
    return (
        lookup(store.read(CONTRIBUTIONS), resent_df, "file_id", "left")
        .groupBy("lobname", "periodid")
        .agg(
            total(F.when(is_current, F.col("row_count"))).alias("row_count"),
            current_loss.alias("sum_loss"),
            (current_loss - original_loss).alias("loss_change"),
        )
        .filter(F.col("row_count") > 0)
    )


def store_insured_values(locations_df: DataFrame, store_path: str) -> None:
    """Store each location's insured values, unless the store is already initialized."""
    store = TableStore(locations_df.sparkSession, store_path)
    if store.next_step() == 0:
        store.commit({LOCATION_VERSIONS: build_initial_versions(locations_df)})


def merge_location_changes(
    changes_df: DataFrame, store_path: str, rejects_path: str
) -> DataFrame:
    """Apply a change log to the stored insured values and return them. Write invalid changes to `rejects_path`."""
    store = TableStore(changes_df.sparkSession, store_path)
    write_parquet(find_invalid_changes(changes_df), rejects_path)
    store.commit({LOCATION_VERSIONS: latest_versions(changes_to_versions(changes_df))})
    return (
        store.read(LOCATION_VERSIONS)
        .filter(~F.col("is_deleted"))
        .select("locnum", *INSURED_VALUES, "change_id")
    )
