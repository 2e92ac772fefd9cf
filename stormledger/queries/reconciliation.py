"""Queries that reconcile the current run against a database extract and the previously accepted run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.layouts import EXPORT_ROW
from stormledger.operators import comparison
from stormledger.operators.lobs import filter_by_lob
from stormledger.operators.losses import loss_desc_order, aggregate_occurrence_losses
from stormledger.operators.ordering import sort_by_sums
from stormledger.plans import reconciliation
from stormledger.plans.report import write_loss_report
from stormledger.plans.report_check import check_against_export, compare_reports
from stormledger.plans.report_tables import EP_COLUMNS, LOB_EP_COLUMNS, LOB_PLT_COLUMNS
from stormledger.queries.data_folder import DataFolder
from stormledger.session import map_concurrently
from stormledger.settings import RETURN_PERIODS
from stormledger.sources.delimited import parse_extract
from stormledger.sources.parquet import read_merged_schema, write_parquet
from stormledger.sources.report_files import ReportFolder
from stormledger.workspace import new_work_path

EXTRACTED_LOB = "AUTO"


def read_loss_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the headerless database extract into typed loss rows, quarantining malformed lines."""
    return parse_extract(DataFolder(spark, data_dir).read("extract_lines")).quarantine(
        new_work_path(spark, "malformed")
    )


def reconcile_event_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions where AUTO's sorted occurrence losses differ from the extract's by more than 1."""
    return reconciliation.reconcile_event_losses(
        *_read_lob_and_extract(spark, data_dir)
    ).differences


def reconcile_period_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranks where AUTO's occurrence exceedance (OEP) curve differs from the extract's by more than 1."""
    return reconciliation.reconcile_period_maxima(
        *_read_lob_and_extract(spark, data_dir)
    ).differences


def reconcile_events_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the AUTO occurrences that differ from the extract by more than 1 or are missing from either side."""
    return reconciliation.reconcile_occurrences(*_read_lob_and_extract(spark, data_dir))


def reconcile_stored_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows where AUTO's exported event losses and period maxima differ from the extract's by more than 1."""
    return reconciliation.reconcile_sorted_exports(
        *_read_lob_and_extract(spark, data_dir), new_work_path(spark, "exports")
    )


def reconcile_ep_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current and accepted EP tables side by side for each line of business, with loss differences."""
    reader = DataFolder(spark, data_dir)
    return reconciliation.reconcile_lob_ep(
        *reader.current_and_accepted(*LOB_EP_COLUMNS), lobs=reader.lobs()
    ).rows


def reconcile_plt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys where the current and accepted period loss tables differ by more than 1."""
    reader = DataFolder(spark, data_dir)
    return reconciliation.reconcile_plt(*reader.current_and_accepted(*LOB_PLT_COLUMNS))


def reconcile_aal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each LOB's change in average annual loss into added, dropped and revalued occurrences."""
    reader = DataFolder(spark, data_dir)
    return comparison.explain_aal_change(
        *reader.current_and_accepted(*LOB_EP_COLUMNS), ["lobname"]
    )


def compare_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the Parquet schema of the ground-up files with the accepted run's, column by column."""
    reader = DataFolder(spark, data_dir)
    current, accepted = (
        read_merged_schema(spark, reader.path(table))
        for table in ("losses_gu", "losses_prior")
    )
    return comparison.compare_schemas(spark, current, accepted)


def compare_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each LOB's loss rows exactly match the accepted run, and count the mismatches."""
    reader = DataFolder(spark, data_dir)
    return comparison.compare_rows(
        *reader.current_and_accepted(*LOB_PLT_COLUMNS), LOB_PLT_COLUMNS, ["lobname"]
    )


def compare_and_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both runs' period loss CSV exports for each LOB whose two exports are identical."""
    reader = DataFolder(spark, data_dir)
    output_dir = new_work_path(spark, "exports")
    runs = reader.current_and_accepted("periodid", "lobname", "loss")
    return reconciliation.compare_period_exports(*runs, output_dir, reader.lobs()).rows


def compare_event_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both runs' event loss tables by descending loss and pair rows by position, with loss differences."""
    reader = DataFolder(spark, data_dir)
    output_dir = new_work_path(spark, "exports")
    losses_by_path = dict(
        zip(
            (f"{output_dir}/current", f"{output_dir}/accepted"),
            reader.current_and_accepted(*EP_COLUMNS),
        )
    )
    for path, losses in losses_by_path.items():
        write_parquet(
            sort_by_sums(aggregate_occurrence_losses(losses), loss_desc_order()), path
        )
    return reconciliation.compare_files(spark, *losses_by_path).rows


def stack_identical_ep_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both runs' EP Parquet files for each LOB whose two files are identical."""
    reader = DataFolder(spark, data_dir)
    runs = reader.current_and_accepted(*LOB_EP_COLUMNS)
    output_dir = new_work_path(spark, "ep-files")
    # The files have no target column, but each EP type's rows are ordered by descending target return period.
    target_index = ((F.col("row_no") - 1) % len(RETURN_PERIODS)).cast("int")
    columns = {
        "lobname": F.col("LobName"),
        "lobid": F.col("LobID"),
        "source_tag": F.col("Source"),
        "eptype": F.col("EPType"),
        "target": F.get(F.lit(sorted(RETURN_PERIODS, reverse=True)), target_index),
        "loss": F.col("Loss"),
        "returnperiod": F.col("ReturnPeriod"),
        "loss_difference": F.col("Loss_Difference"),
    }
    ep_comparison = reconciliation.compare_ep_files(
        *runs, output_dir, lobs=reader.lobs()
    )
    return ep_comparison.rows.select(*columns.values()).toDF(*columns)


def reconcile_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ground-up reports for the current and accepted runs and compare them table by table."""
    reader = DataFolder(spark, data_dir)
    output_dir = new_work_path(spark, "reports")
    lobs = reader.lobs()

    def write_report(table: str) -> str:
        report = ReportFolder(f"{output_dir}/{table}")
        write_loss_report(
            spark,
            reader.path(table),
            None,
            report.output,
            lobs=lobs,
            country=report.country,
        )
        return report.path

    return compare_reports(
        spark, *map_concurrently(spark, write_report, ("losses_gu", "losses_prior"))
    )


def sign_off_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full report and reconcile each table against another system's export."""
    reader = DataFolder(spark, data_dir)
    report = ReportFolder(new_work_path(spark, "report"))
    export = reader.read("expected_report", *EXPORT_ROW)
    write_loss_report(
        spark,
        *reader.loss_paths.values(),
        report.output,
        lobs=reader.lobs(),
        country=report.country,
    )
    return check_against_export(report, export)


def _read_lob_and_extract(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    losses = DataFolder(spark, data_dir).ground_up(*LOB_EP_COLUMNS)
    return filter_by_lob(losses, EXTRACTED_LOB), read_loss_extract(spark, data_dir)
