"""Queries that validate, partition and restate incoming loss files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormledger.operators import validation
from stormledger.plans import incremental, intake
from stormledger.plans.report_tables import EP_COLUMNS, LOB_EP_COLUMNS
from stormledger.queries.data_folder import DataFolder
from stormledger.settings import GROUND_UP
from stormledger.workspace import new_work_path


def validate_loss_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid loss rows and return the affected row count and total loss per validation check."""
    reader = DataFolder(spark, data_dir)
    return intake.validate_losses(
        spark, reader.loss_paths, new_work_path(spark, "validated"), lobs=reader.lobs()
    )


def split_by_lob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ground-up losses to one table per known LOB and return summary statistics for each table."""
    reader = DataFolder(spark, data_dir)
    return intake.split_by_lob(
        spark,
        reader.loss_paths[GROUND_UP],
        new_work_path(spark, "lines"),
        reader.lobs(),
    )


def merge_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored period losses per LOB after replacing original files with their resent versions."""
    reader = DataFolder(spark, data_dir)
    store_path = new_work_path(spark, "period-losses")
    columns = ("file_id", "lobname", "periodid", "loss")
    incremental.store_original_files(reader.ground_up(*columns), store_path)
    incremental.apply_resends(
        reader.read("loss_resends", *columns, "delivery"), store_path
    )
    return incremental.read_restated_period_losses(spark, store_path)


def gross_to_ground_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of gross to ground-up loss per LOB and occurrence size band."""
    reader = DataFolder(spark, data_dir)
    return validation.compute_gross_ratios(*reader.ground_up_and_gross(*LOB_EP_COLUMNS))


def gross_above_ground_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gross location losses that exceed the ground-up loss or have no matching ground-up record."""
    reader = DataFolder(spark, data_dir)
    return validation.find_gross_above_ground_up(
        *reader.ground_up_and_gross(*EP_COLUMNS, "locationid")
    )
