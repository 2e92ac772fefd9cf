"""Validate a written report against another, such as one from a baseline run or an external system."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormledger.functions.literals import create_literal_df, infer_numeric_type
from stormledger.functions.rates import MATCH_DIGITS
from stormledger.layouts import EXPORT_ROW, LEAF_LABELS, REPORT_TABLES
from stormledger.operators.comparison import TOLERANCE, compare_by_key
from stormledger.operators.tables import conform_to_schema, union_all, union_tagged
from stormledger.session import (
    override_min_scan_partitions,
    map_concurrently,
    compute_task_count,
)
from stormledger.settings import RETURN_PERIODS, STANDARD_EP, EpMethod
from stormledger.sources.files import FileSystemClient
from stormledger.sources.parquet import read_parquet, read_merged_schema
from stormledger.sources.publishing import VersionedFolder
from stormledger.sources.report_files import ReportFolder
from stormledger.workspace import materialize

# Identifies a leaf directory as (kind, level, perspective).
LeafName = tuple[str, ...]

# Each matching task holds all of its keys in memory, at roughly a hundred bytes or more per key.
MATCHED_ROWS_PER_TASK = 500_000


def compare_reports(
    spark: SparkSession, left: str, right: str, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compare two report folders, returning one row with an `agrees` flag per leaf that has files in either.

    `same_schema` compares the stored column names, order and types. Rows are matched on all columns
    except the amounts, so row order and file boundaries do not matter. `differing` counts the matched
    rows whose loss or AAL differs by more than the tolerance, or is null on only one side.
    """
    roots = [VersionedFolder(spark, path).current() for path in (left, right)]
    reports = [(root, _list_leaves(spark, root)) for root in roots]

    def compare_leaf(leaf: LeafName) -> DataFrame:
        paths = [
            "/".join([root, *leaf]) if leaf in leaves else None
            for root, leaves in reports
        ]
        schemas = [path and read_merged_schema(spark, path) for path in paths]
        sides = [_read_leaf_amounts(spark, path, leaf) for path in paths]
        comparison_df = compare_by_key(*sides, sides[0].drop("loss").columns, tolerance)
        return comparison_df.agg(
            *(F.lit(label).alias(name) for name, label in zip(LEAF_LABELS, leaf)),
            F.lit(schemas[0] == schemas[1]).alias("same_schema"),
            F.count("*").alias("compared_rows"),
            F.expr("count_if(verdict = 'left_only') AS only_left"),
            F.expr("count_if(verdict = 'right_only') AS only_right"),
            F.expr(
                "count_if(verdict IN ('over', 'under', 'null_mismatch')) AS differing"
            ),
            F.max(F.abs("loss_difference")).alias("largest_difference"),
        )

    summary_df = union_all(
        map_concurrently(spark, compare_leaf, sorted(reports[0][1] | reports[1][1]))
    )
    return summary_df.withColumn(
        "agrees", F.expr("same_schema AND only_left + only_right + differing = 0")
    )


def check_against_export(
    folder: ReportFolder,
    export: DataFrame,
    targets: Sequence[int] = RETURN_PERIODS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Validate a written report against another system's `export`, which holds all leaves in one `EXPORT_ROW` table.

    Return one row with an `agrees` flag per leaf that has rows on either side. A duplicate key in the export
    counts as `repeated`, and also as `differing` if any of its amounts differs by more than the tolerance
    or is null on only one side. The report must have a row for each of the `targets`.
    """
    spark = export.sparkSession
    keys = [name for name in EXPORT_ROW if name != "amount"]
    report_df = read_report(spark, folder, EpMethod(tuple(targets)))
    combined_df = union_tagged(
        {"report": report_df, "export": conform_to_schema(export, EXPORT_ROW)}, "side"
    )
    is_report_row = F.col("side") == "report"
    amount = F.col("amount")
    report_amount = F.max(F.when(is_report_row, amount))
    export_amount = F.when(~is_report_row, amount)
    export_count = F.count_if(~is_report_row)
    # Nearly every key has one row per side, so map-side aggregation would buffer whole splits for no benefit.
    num_tasks = compute_task_count(spark, combined_df.count(), MATCHED_ROWS_PER_TASK)
    by_key = (
        combined_df.repartition(num_tasks, *keys)
        .groupBy(*keys)
        .agg(
            F.bool_or(is_report_row).alias("in_report"),
            export_count.alias("copies"),
            F.greatest(
                F.abs(report_amount - F.min(export_amount)),
                F.abs(report_amount - F.max(export_amount)),
            ).alias("difference"),
            (
                F.count(export_amount)
                != F.when(report_amount.isNull(), 0).otherwise(export_count)
            ).alias("null_mismatch"),
        )
    )
    is_mismatch = (F.col("difference") > tolerance) | F.col("null_mismatch")
    counts = by_key.groupBy(*LEAF_LABELS).agg(
        F.count("*").alias("compared_keys"),
        F.count_if(F.col("copies") == 0).alias("only_in_report"),
        F.count_if(~F.col("in_report")).alias("only_in_export"),
        F.count_if(F.col("copies") > 1).alias("repeated"),
        F.count_if(F.col("in_report") & is_mismatch).alias("differing"),
        F.max("difference").alias("largest_difference"),
    )
    with override_min_scan_partitions(spark, num_tasks):
        summary_df = materialize(counts)
    return summary_df.withColumn(
        "agrees", F.expr("only_in_report + only_in_export + repeated + differing = 0")
    )


def read_report(
    spark: SparkSession, folder: ReportFolder, method: EpMethod = STANDARD_EP
) -> DataFrame:
    """Read all leaves of a published report into one `EXPORT_ROW` table, given the `method` used to compute it."""
    folder = replace(folder, place=VersionedFolder(spark, folder.path).current())
    leaves = sorted(_list_leaves(spark, folder.path))
    return union_all(
        map_concurrently(
            spark,
            lambda leaf: _read_leaf_as_export(spark, folder, leaf, method),
            leaves,
        )
    )


def _read_leaf_as_export(
    spark: SparkSession, folder: ReportFolder, leaf: LeafName, method: EpMethod
) -> DataFrame:
    leaf_df = folder.leaf(*leaf).read(spark, REPORT_TABLES[leaf[:2]])
    labels = dict(zip(LEAF_LABELS, leaf))
    df = leaf_df.withColumnRenamed("aal" if leaf[0] == "STATS" else "loss", "amount")
    df = df.withColumns(
        {name: F.lit(labels.get(name)) for name in EXPORT_ROW if name not in df.columns}
    )
    if leaf[0] == "EP" and method.exact_match:
        df = df.withColumn("target", F.bround("returnperiod", MATCH_DIGITS))
    elif leaf[0] == "EP":
        # The files do not store targets. Rows with the same return period are identical, so no tiebreaker is needed.
        row_number = F.row_number().over(
            Window.partitionBy("lobname", "eptype").orderBy(F.desc("returnperiod"))
        )
        df = df.withColumn(
            "target", F.get(F.lit(sorted(method.targets, reverse=True)), row_number - 1)
        )
    return conform_to_schema(
        df, {**EXPORT_ROW, "target": infer_numeric_type(method.targets)}
    )


def _list_leaves(spark: SparkSession, root: str) -> set[LeafName]:
    candidates = {
        tuple(path.split("/")[-4:-1])
        for path in FileSystemClient(spark, root).find(root, "*/*/*/*.parquet")
    }
    leaves = {leaf for leaf in candidates if leaf[:2] in REPORT_TABLES}
    if not leaves:
        raise FileNotFoundError(f"there is no report in {root}")
    return leaves


def _read_leaf_amounts(
    spark: SparkSession, path: str | None, leaf: LeafName
) -> DataFrame:
    """Read a leaf's key columns and its amount column, renamed to `loss`."""
    kind, layout = leaf[0], REPORT_TABLES[leaf[:2]]
    df = (
        conform_to_schema(read_parquet(spark, path, layout), layout)
        if path
        else create_literal_df(spark, [], layout)
    )
    df = df.drop("Std", "CV").withColumnRenamed(
        "AAL" if kind == "STATS" else "Loss", "loss"
    )
    # Deduplicate EP rows, since several targets can map to the same rank.
    return df.distinct() if kind == "EP" else df
