"""Queries that produce the loss report and its individual tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stormledger.operators.tables import union_tagged
from stormledger.plans import reissue
from stormledger.plans import report_tables as tables
from stormledger.plans.exports import export_aal_by_lob, export_undated_lob_ep
from stormledger.plans.report import (
    write_country_summaries,
    write_ground_up_report,
    write_loss_report,
)
from stormledger.queries.data_folder import DataFolder
from stormledger.settings import (
    DECIMAL_EP,
    EXACT_EP,
    GROSS,
    GROUND_UP,
    LOB_LEVEL,
    PORTFOLIO_LEVEL,
)
from stormledger.sources.files import FileSystemClient
from stormledger.sources.loss_files import read_perspectives
from stormledger.sources.report_files import ReportFolder
from stormledger.workspace import new_work_path


def loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all twelve report tables and return each table's folder, row count and amount."""
    reader = DataFolder(spark, data_dir)
    paths = reader.loss_paths
    return write_loss_report(
        spark,
        paths[GROUND_UP],
        paths[GROSS],
        new_work_path(spark, "report"),
        lobs=reader.lobs(),
    )


def loss_report_ground_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six tables of the ground-up-only report and return each table's row count and amount."""
    reader = DataFolder(spark, data_dir)
    summary = write_ground_up_report(
        spark,
        reader.loss_paths[GROUND_UP],
        new_work_path(spark, "report"),
        lobs=reader.lobs(),
    )
    return summary.drop("perspective", "folder")


def reissue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report, reissue it with the redelivered ground-up files, and return the old and new figures."""
    reader = DataFolder(spark, data_dir)
    output_dir = new_work_path(spark, "report")
    input_paths = reader.loss_paths.values()
    lobs = reader.lobs()
    write_loss_report(spark, *input_paths, output_dir, lobs=lobs)
    (report_path,) = FileSystemClient(spark, output_dir).find(output_dir, "[^.]*")
    return reissue.reissue_report(
        spark, report_path, *input_paths, reader.path("loss_resends"), lobs=lobs
    )


def ep_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portfolio's OEP and AEP losses and tail conditional expectations at the standard return periods."""
    return tables.write_portfolio_ep(
        _read_both_perspectives(DataFolder(spark, data_dir), tables.EP_COLUMNS),
        _create_report_folder(spark),
    )


def ep_lob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ground-up and gross exceedance probability (EP) tables for each known line of business (LOB)."""
    reader = DataFolder(spark, data_dir)
    return tables.write_lob_ep(
        _read_both_perspectives(reader, tables.LOB_EP_COLUMNS),
        _create_report_folder(spark),
        lobs=reader.lobs(),
    )


def ep_portfolio_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portfolio's ground-up EP table for exact return period matches only, ignoring event dates."""
    losses = _read_ground_up(DataFolder(spark, data_dir), tables.EP_COLUMNS)
    return tables.write_portfolio_ep(
        losses, _create_report_folder(spark), method=EXACT_EP
    ).drop("perspective", "target")


def ep_lob_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each LOB's ground-up EP table for exact return period matches only, ignoring event dates."""
    reader = DataFolder(spark, data_dir)
    losses = _read_ground_up(reader, tables.LOB_EP_COLUMNS)
    ep_table = tables.write_lob_ep(
        losses, _create_report_folder(spark), method=EXACT_EP, lobs=reader.lobs()
    )
    return ep_table.drop("perspective", "target")


def ep_lob_unrounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each LOB's ground-up EP table at the nearest return periods, without event dates or rate rounding."""
    reader = DataFolder(spark, data_dir)
    ep_table = export_undated_lob_ep(
        spark,
        reader.loss_paths[GROUND_UP],
        new_work_path(spark, "report"),
        lobs=reader.lobs(),
    )
    return ep_table.drop("perspective")


def ep_lob_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each LOB's ground-up EP table, using decimal arithmetic to avoid floating-point drift."""
    reader = DataFolder(spark, data_dir)
    losses = _read_ground_up(reader, tables.LOB_EP_COLUMNS)
    return tables.write_lob_ep(
        losses, _create_report_folder(spark), method=DECIMAL_EP, lobs=reader.lobs()
    ).drop("perspective")


def stats_lob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ground-up and gross average annual loss for every LOB name, in descending order."""
    reader = DataFolder(spark, data_dir)
    return tables.write_lob_stats_from_files(
        spark, reader.loss_paths, _create_report_folder(spark), lobs=reader.lobs()
    )


def stats_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portfolio's ground-up and gross average annual loss."""
    return tables.write_portfolio_stats(
        _read_both_perspectives(DataFolder(spark, data_dir), tables.STATS_COLUMNS),
        _create_report_folder(spark),
    )


def plt_lob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ground-up and gross period loss tables by LOB and read them back."""
    return _write_and_read_plt(
        DataFolder(spark, data_dir), tables.LOB_PLT_COLUMNS, LOB_LEVEL
    )


def plt_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the portfolio's ground-up and gross period loss tables and read them back."""
    return _write_and_read_plt(
        DataFolder(spark, data_dir), tables.PLT_COLUMNS, PORTFOLIO_LEVEL
    )


def aal_by_lob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ground-up average annual loss for each non-null LOB name, sorted by name."""
    return export_aal_by_lob(
        spark,
        DataFolder(spark, data_dir).loss_paths[GROUND_UP],
        new_work_path(spark, "aal"),
    )


def losses_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's ground-up return period losses and average annual loss, with its report name."""
    input_path = DataFolder(spark, data_dir).loss_paths[GROUND_UP]
    return write_country_summaries(spark, input_path, new_work_path(spark, "countries"))


def _read_both_perspectives(
    reader: DataFolder, columns: Sequence[str]
) -> tables.Perspectives:
    return read_perspectives(reader.spark, reader.loss_paths, columns)


def _read_ground_up(reader: DataFolder, columns: Sequence[str]) -> tables.Perspectives:
    return read_perspectives(
        reader.spark, {GROUND_UP: reader.loss_paths[GROUND_UP]}, columns
    )


def _create_report_folder(spark: SparkSession) -> ReportFolder:
    return ReportFolder(new_work_path(spark, "report"))


def _write_and_read_plt(
    reader: DataFolder, columns: Sequence[str], level: str
) -> DataFrame:
    plt_by_perspective = tables.write_plt(
        _read_both_perspectives(reader, columns),
        _create_report_folder(reader.spark),
        level,
        report_names=False,
    )
    return union_tagged(plt_by_perspective, "perspective")
