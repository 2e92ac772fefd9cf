"""Reissue a published loss report after some of its input files have been resent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.amounts import zero_if_null
from stormledger.layouts import LEAF_LABELS, get_loss_layout
from stormledger.operators.joins import Dimension, join_on_keys
from stormledger.plans.report import write_report_tables
from stormledger.plans.report_check import read_report
from stormledger.plans.report_tables import (
    LOB_PLT_COLUMNS,
    ReportSums,
    compute_report_bucket_count,
    store_report_sums,
)
from stormledger.session import override_min_scan_partitions, map_concurrently
from stormledger.settings import (
    GROSS,
    GROUND_UP,
    STANDARD_EP,
    STANDARD_LOBS,
    STANDARD_RUN,
    EpMethod,
    Lobs,
    Simulation,
)
from stormledger.sources.files import FileSystemClient
from stormledger.sources.loss_files import read_losses, with_file_id
from stormledger.sources.parquet import ParquetSource
from stormledger.sources.report_files import ReportFolder
from stormledger.workspace import materialize, scratch_folder

RESENT_ROW_SCHEMA = {
    **get_loss_layout(*LOB_PLT_COLUMNS, "file_id"),
    "delivery": "bigint",
}
METRIC_KEYS = (*LEAF_LABELS, "lobname", "eptype", "target")


def reissue_report(
    spark: SparkSession,
    report_path: str,
    ground_up: ParquetSource,
    gross: ParquetSource | None,
    resent_ground_up: ParquetSource | None,
    resent_gross: ParquetSource | None = None,
    simulation: Simulation = STANDARD_RUN,
    method: EpMethod = STANDARD_EP,
    lobs: Lobs = STANDARD_LOBS,
) -> DataFrame:
    """Rebuild the report at `report_path` with the resent files applied, and return before-and-after metrics.

    The result has `old_rows`, `new_rows`, `old_amount` and `new_amount` for each leaf, line of business, EP type and
    target in either version, all read from the published files. The report keeps its name and column spelling.
    The job is atomic and idempotent: an interruption leaves either the complete old or the complete new version,
    and a rerun produces the same report.
    """
    method.rate_scale(simulation)  # Validate the settings before writing anything.
    published = ReportFolder.published_at(spark, report_path)
    losses = {GROUND_UP: _read_restated_losses(spark, ground_up, resent_ground_up)}
    if gross is not None:
        losses[GROSS] = _read_restated_losses(spark, gross, resent_gross)
    buckets = compute_report_bucket_count(
        spark,
        filter(None, (ground_up, resent_ground_up, gross, gross and resent_gross)),
    )

    with (
        scratch_folder(spark, "report-sums") as scratch_dir,
        published.new_issue(spark) as staging_folder,
        override_min_scan_partitions(spark, buckets),
    ):
        if gross is None and (
            resent_gross
            or FileSystemClient(spark, report_path).find(published.path, f"*/*/{GROSS}")
        ):
            raise ValueError(
                "the gross tables cannot be reissued without the gross input"
            )

        def store_sums(perspective: str) -> ReportSums:
            return store_report_sums(
                losses[perspective],
                perspective,
                f"{scratch_dir}/{perspective}",
                buckets,
            )

        sums = dict(zip(losses, map_concurrently(spark, store_sums, losses)))
        write_report_tables(spark, sums, staging_folder, simulation, method, lobs)
        old_df = _snapshot_metrics(read_report(spark, published, method), "old")
    new_df = _snapshot_metrics(read_report(spark, published, method), "new")
    counts = [zero_if_null(name).alias(name) for name in ("old_rows", "new_rows")]
    return join_on_keys(old_df, new_df, METRIC_KEYS, "full").select(
        *METRIC_KEYS, *counts, "old_amount", "new_amount"
    )


def replace_resent_files(losses: DataFrame, resent_df: DataFrame) -> DataFrame:
    """Replace the loss rows of each resent `file_id` with the rows from its latest (highest) `delivery`."""
    latest_deliveries = Dimension.of(
        resent_df.groupBy("file_id").agg(F.max("delivery").alias("highest"))
    )
    latest_df = latest_deliveries.join(resent_df, "file_id").filter(
        F.col("delivery").eqNullSafe(F.col("highest"))
    )
    return latest_deliveries.join(losses, "file_id", "left_anti").unionByName(
        latest_df.select(losses.columns)
    )


def _read_restated_losses(
    spark: SparkSession, source: ParquetSource, resent: ParquetSource | None
) -> DataFrame:
    def read(files: ParquetSource) -> DataFrame:
        return read_losses(
            spark,
            files,
            LOB_PLT_COLUMNS,
            optional=["file_id", "delivery"],
            layout=RESENT_ROW_SCHEMA,
        )

    if resent is None:
        return read(source)
    resent_df = with_file_id(read(resent))
    versioned_df = (
        resent_df
        if "delivery" in resent_df.columns
        else resent_df.withColumn("delivery", F.lit(1))
    )
    return replace_resent_files(
        with_file_id(read(source)).drop("delivery"), versioned_df
    )


def _snapshot_metrics(report_df: DataFrame, version: str) -> DataFrame:
    """Materialize row counts and total amounts, since a new report version may replace the underlying files."""
    metrics = F.count("*").alias(f"{version}_rows"), F.sum("amount").alias(
        f"{version}_amount"
    )
    return materialize(report_df.groupBy(*METRIC_KEYS).agg(*metrics))
