"""Jobs that reconcile results against a database extract, a baseline run or a previous export."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.amounts import zero_if_null, round_to_cents
from stormledger.functions.literals import create_literal_df
from stormledger.layouts import LOSS_EXTRACT, PERIOD_EXTRACT, Layout, get_loss_layout
from stormledger.operators.comparison import (
    TOLERANCE,
    cast_decimals_to_double,
    find_differences_by_key,
    find_differences_by_position,
    first_failed_check,
    join_side_by_side,
    sides_differ,
    stack_pairs,
    with_loss_difference,
)
from stormledger.operators.exceedance import ep_table
from stormledger.operators.joins import sum_losses_by_side
from stormledger.operators.lobs import filter_known_lobs
from stormledger.operators.losses import (
    LOB_PLT_KEYS,
    OCCURRENCE,
    filter_rows_with_period,
    loss_desc_order,
    fill_null_losses,
    aggregate_occurrence_losses,
    compute_period_maxima,
    with_millisecond_dates,
)
from stormledger.operators.ordering import (
    renumber_without_gaps,
    rank_by_sums,
    with_delta,
)
from stormledger.operators.tables import (
    SchemaError,
    require_columns,
    union_all,
    union_tagged,
)
from stormledger.plans.report_tables import LOB_EP_COLUMNS, write_lob_ep_files
from stormledger.session import map_concurrently
from stormledger.settings import (
    GROUND_UP,
    LOB_LEVEL,
    RETURN_PERIODS,
    STANDARD_EP,
    STANDARD_LOBS,
    STANDARD_RUN,
    EpMethod,
    Lobs,
    Simulation,
)
from stormledger.sources.csv_tables import read_numbered_csv, write_csv
from stormledger.sources.delimited import parse_extract, scan_lines, write_extract
from stormledger.sources.encodings import UTF_8
from stormledger.sources.files import FileSystemClient
from stormledger.sources.parquet import save_table, write_parquet
from stormledger.sources.report_files import ReportFolder
from stormledger.sources.stored_order import NumberedTable, read_numbered_parquet
from stormledger.workspace import materialize, materialize_with_metric

log = logging.getLogger(__name__)

TEXT_SEPARATORS = {".csv": ",", ".tsv": "\t"}
STACK_LABEL_SCHEMA: Layout = {
    "row_no": "bigint",
    "Source": "string",
    "Loss_Difference": "double",
}

# Encodings of the left and right tables. Only used for text files.
Encodings = Sequence[str]
DEFAULT_ENCODINGS: Encodings = (UTF_8, UTF_8)


class PositionalCheck(NamedTuple):
    """Result of a positional comparison: the mismatched rows and each table's row count."""

    differences: DataFrame
    left_rows: int
    right_rows: int


class TableCheck(NamedTuple):
    """The combined rows of two compared tables, and the first failed check (shape, columns or values), if any."""

    rows: DataFrame
    failed_check: str | None = None

    @property
    def identical(self) -> bool:
        return self.failed_check is None


class StackedExports(NamedTuple):
    """The stacked exports of matching lines of business (LOBs), and the failed check for each mismatched LOB."""

    rows: DataFrame
    failed_checks: dict[str, str]


def check_positions(
    left: DataFrame,
    right: DataFrame,
    tolerance: float = TOLERANCE,
    same_length: bool = False,
) -> PositionalCheck:
    """Compare `loss` by row number. A row count mismatch is logged, or raises ValueError if `same_length` is set."""
    left_count, right_count = (
        (df.select("row_total").first() or [0])[0] for df in (left, right)
    )
    if left_count != right_count:
        message = f"the row counts differ: {left_count} on the left and {right_count} on the right"
        if same_length:
            raise ValueError(message)
        log.warning(message)
    return PositionalCheck(
        find_differences_by_position(left, right, tolerance), left_count, right_count
    )


def _check_sorted(
    sides: Sequence[DataFrame], keys: Sequence[str], tolerance: float
) -> PositionalCheck:
    left, right = map_concurrently(
        sides[0].sparkSession, lambda df: rank_by_sums(df, loss_desc_order(keys)), sides
    )
    return check_positions(left.drop(*keys), right.drop(*keys), tolerance)


def reconcile_event_losses(
    losses: DataFrame, extract: DataFrame, tolerance: float = TOLERANCE
) -> PositionalCheck:
    """Compare occurrence losses by rank, in descending order. Event IDs do not need to match."""
    return _check_sorted(
        [aggregate_occurrence_losses(losses), aggregate_occurrence_losses(extract)],
        OCCURRENCE,
        tolerance,
    )


def reconcile_period_maxima(
    losses: DataFrame, extract: DataFrame, tolerance: float = TOLERANCE
) -> PositionalCheck:
    """Compare the occurrence curves (maximum loss per period) by rank."""
    return _check_sorted(
        [compute_period_maxima(losses), compute_period_maxima(extract)],
        ["periodid"],
        tolerance,
    )


def reconcile_occurrences(
    losses: DataFrame, extract: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return mismatched and unmatched occurrences, comparing dates at the extract's millisecond precision."""
    left, right = (
        fill_null_losses(with_millisecond_dates(df)) for df in (losses, extract)
    )
    return find_differences_by_key(left, right, OCCURRENCE, tolerance)


def reconcile_plt(
    current: DataFrame, baseline: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return the keys where two runs' period loss tables differ. Each input may be loss rows or a written table."""
    left, right = map(with_millisecond_dates, (current, baseline))
    return find_differences_by_key(left, right, LOB_PLT_KEYS, tolerance)


def compare_ep_tables(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> TableCheck:
    """Join two exceedance tables with the same columns on `keys` and compute their loss differences."""
    if left.columns != right.columns:
        raise SchemaError(
            f"the tables have different columns: {left.columns} and {right.columns}"
        )
    left, right = (df.withColumn("present", F.lit(True)) for df in (left, right))
    joined_df = materialize(with_loss_difference(join_side_by_side(left, right, keys)))
    identical = joined_df.filter(
        sides_differ([name for name in left.columns if name not in keys])
    ).isEmpty()
    log.log(
        logging.INFO if identical else logging.WARNING,
        "the tables %s",
        "are identical" if identical else "differ",
    )
    result_df = joined_df.select(*keys, "loss_file1", "loss_file2", "loss_difference")
    return TableCheck(result_df, None if identical else "values")


def reconcile_lob_ep(
    current: DataFrame,
    baseline: DataFrame,
    simulation: Simulation = STANDARD_RUN,
    method: EpMethod = STANDARD_EP,
    lobs: Lobs = STANDARD_LOBS,
) -> TableCheck:
    """Compare two runs' exceedance tables for known LOBs, computing both from loss rows in one query plan."""
    runs = {
        "current": current.select(*LOB_EP_COLUMNS),
        "accepted": baseline.select(*LOB_EP_COLUMNS),
    }
    ep_df = materialize(
        ep_table(
            filter_known_lobs(union_tagged(runs, "run"), lobs),
            ["run", "lobname"],
            simulation,
            method,
        )
    )
    left, right = (ep_df.filter(F.col("run") == run).drop("run") for run in runs)
    return compare_ep_tables(left, right, ["lobname", "eptype", "target"])


def read_as_stored(
    spark: SparkSession, path: str, layout: Layout | None = None, encoding: str = UTF_8
) -> NumberedTable:
    """Read a table in its stored row order: as delimited text for .csv or .tsv paths, otherwise as Parquet."""
    if separator := TEXT_SEPARATORS.get(path.rstrip("/")[-4:].lower()):
        return read_numbered_csv(
            spark, path, layout, separator=separator, encoding=encoding
        )
    return read_numbered_parquet(spark, path)


def read_table_pair(
    spark: SparkSession, left_path: str, right_path: str, encodings: Encodings
) -> list[NumberedTable]:
    """Read the left and right tables concurrently with `read_as_stored`."""
    sides = list(zip((left_path, right_path), encodings, strict=True))
    return map_concurrently(
        spark, lambda side: read_as_stored(spark, side[0], encoding=side[1]), sides
    )


def compare_files(
    spark: SparkSession,
    left_path: str,
    right_path: str,
    stack: bool = False,
    encodings: Encodings = DEFAULT_ENCODINGS,
) -> TableCheck:
    """Compare two text or Parquet tables row by row in their stored order, using a single join.

    Return them side by side, with the loss difference if both have a loss column. With `stack`,
    identical tables are stacked vertically instead. The comparison always fails if any file in a table
    is missing a column that another of its files has.
    """
    tables = read_table_pair(spark, left_path, right_path, encodings)
    left, right = (table.numbered for table in tables)
    missing_columns = [entry for table in tables for entry in table.gaps.items()]
    for column, file in missing_columns:
        log.warning("%s lacks the column %s", file, column)
    check_expr = first_failed_check(left, right, has_gaps=bool(missing_columns))
    joined_df, failed_check = materialize_with_metric(
        join_side_by_side(left, right), check_expr
    )
    both_have_losses = {"loss_file1", "loss_file2"} <= {
        name.lower() for name in joined_df.columns
    }
    if both_have_losses:
        joined_df = with_loss_difference(joined_df)
    outcome = f"differ in their {failed_check}" if failed_check else "are identical"
    log.log(
        logging.WARNING if failed_check else logging.INFO,
        "%s and %s %s",
        left_path,
        right_path,
        outcome,
    )
    if stack and not failed_check:
        stacked_df = stack_pairs(
            joined_df, tables[0].columns, ["loss_difference"] * both_have_losses
        )
        return TableCheck(stacked_df.drop("row_total"))
    return TableCheck(
        joined_df.drop("row_total_file1", "row_total_file2"), failed_check
    )


def stack_identical_files(
    spark: SparkSession,
    left_path: str,
    right_path: str,
    encodings: Encodings = DEFAULT_ENCODINGS,
) -> TableCheck:
    """Stack two stored loss tables, left first, if their columns and values are identical.

    Each row gets its `row_no`, its `Source` (File1 or File2) and the `Loss_Difference` at its position, which is 0
    or null. If the tables differ, return the failed check and an empty DataFrame.
    """
    stacked_df, failed_check = compare_files(
        spark, left_path, right_path, stack=True, encodings=encodings
    )
    if failed_check:
        return TableCheck(
            create_literal_df(spark, [], STACK_LABEL_SCHEMA), failed_check
        )
    require_columns(stacked_df.columns, ["Loss"], left_path)
    return TableCheck(
        stacked_df.withColumnsRenamed(
            {"source_tag": "Source", "loss_difference": "Loss_Difference"}
        )
    )


def stack_identical_exports(
    spark: SparkSession,
    left_path: str,
    right_path: str,
    encodings: Encodings = DEFAULT_ENCODINGS,
) -> TableCheck:
    """Run `stack_identical_files` on exports that also have `Sum_Loss`, and compute two difference columns.

    `Loss_Sum_Loss_Difference` is `Loss` minus `Sum_Loss`. `Loss_Difference` is the change in loss from the
    previous row, including across the boundary between the tables, and is 0 if either loss is missing.
    """
    result = stack_identical_files(spark, left_path, right_path, encodings)
    if not result.identical:
        return result
    require_columns(result.rows.columns, ["Sum_Loss"], left_path)
    amounts_df = cast_decimals_to_double(
        result.rows.drop("Loss_Difference")
    ).withColumns(
        {
            "Loss_Sum_Loss_Difference": F.col("Loss") - F.col("Sum_Loss"),
            "row_total": F.lit(result.rows.count()),
        }
    )
    return TableCheck(
        with_delta(amounts_df, "Loss", "Loss_Difference").drop("row_total")
    )


def reconcile_export(
    spark: SparkSession,
    export_path: str,
    loss_column: str,
    extract_path: str,
    output_dir: str,
    extract_layout: Layout = LOSS_EXTRACT,
    tolerance: float = TOLERANCE,
    export_layout: Layout | None = None,
    encodings: Encodings = DEFAULT_ENCODINGS,
) -> PositionalCheck:
    """Compare a stored export row by row with a headerless extract that has the same row count and sort order.

    Row pairs whose amounts differ by more than the tolerance are written to `outliers` under `output_dir`,
    with all columns from both files. Malformed extract lines are quarantined in `malformed` in the same
    directory. The schema of a CSV export is inferred unless `export_layout` is given.
    """
    export_encoding, extract_encoding = encodings
    export_table = read_as_stored(spark, export_path, export_layout, export_encoding)
    for group in export_table.groups:
        require_columns(group.columns, [loss_column], group.example)
    export = export_table.numbered
    if loss_column.lower() != "loss":
        export = export.withColumnRenamed("loss", "other_loss").withColumnRenamed(
            loss_column, "loss"
        )
    lines = scan_lines(spark, extract_path, extract_encoding)
    extract = parse_extract(lines, extract_layout).quarantine(f"{output_dir}/malformed")
    result = check_positions(
        export, renumber_without_gaps(extract, "line_no"), tolerance, same_length=True
    )
    return result._replace(
        differences=save_table(result.differences, f"{output_dir}/outliers")
    )


def reconcile_sorted_exports(
    losses: DataFrame, extract: DataFrame, output_dir: str, tolerance: float = TOLERANCE
) -> DataFrame:
    """Export event losses and period maxima (CSV for `losses`, headerless for `extract`) and reconcile the files.

    Unmatched occurrences are written separately to `one_sided`, so that the files have equal row counts. Return
    the outliers from `reconcile_export`, tagged by `export_name` (events or maxima), with the keys of both sides.
    """
    spark = losses.sparkSession
    sides = (fill_null_losses(with_millisecond_dates(df)) for df in (losses, extract))
    paired_df = materialize(sum_losses_by_side(*sides, OCCURRENCE))
    write_parquet(paired_df.filter("in_left <> in_right"), f"{output_dir}/one_sided")
    loss_layout = get_loss_layout(*OCCURRENCE, "loss")
    output_layout = {
        f"{side}_{name}": dtype
        for side in ("left", "right")
        for name, dtype in loss_layout.items()
    }
    layouts = {"events": LOSS_EXTRACT, "maxima": PERIOD_EXTRACT}

    def build_sorted_export(side: str, export_name: str) -> DataFrame:
        df = paired_df.filter("in_left AND in_right").select(
            *OCCURRENCE, F.col(f"{side}_loss").alias("loss")
        )
        if export_name == "maxima":
            df = (
                filter_rows_with_period(df)
                .groupBy("periodid")
                .agg(F.max("loss").alias("loss"))
            )
        return df.orderBy(loss_desc_order(df.columns[:-1]))

    def export_and_reconcile(export_name: str) -> DataFrame:
        left = build_sorted_export("left", export_name)
        path = f"{output_dir}/{export_name}"
        layout = layouts[export_name]
        write_csv(left, f"{path}.csv")
        write_extract(build_sorted_export("right", export_name), f"{path}.txt", layout)
        diff_df = reconcile_export(
            spark,
            f"{path}.csv",
            "loss",
            f"{path}.txt",
            path,
            layout,
            tolerance,
            dict(left.dtypes),
        ).differences
        null_columns = {
            name: F.lit(None).cast(dtype)
            for name, dtype in output_layout.items()
            if name not in diff_df.columns
        }
        outliers = diff_df.withColumns(
            {"export_name": F.lit(export_name), **null_columns}
        )
        return outliers.select(
            "export_name", "row_no", *output_layout, "loss_difference", "verdict"
        )

    return union_all(map_concurrently(spark, export_and_reconcile, layouts))


def _stack_identical_lines(
    left: DataFrame, right: DataFrame, lob_column: str = "lobname"
) -> StackedExports:
    """Compare two tables whose rows are numbered within each LOB, and stack the LOBs that are identical."""
    keys = [lob_column, "row_no"]
    joined_df = materialize(with_loss_difference(join_side_by_side(left, right, keys)))
    checks = dict(
        sorted(
            joined_df.groupBy(lob_column)
            .agg(first_failed_check(left, right, keys))
            .collect()
        )
    )
    for name, check in checks.items():
        outcome = f"differ in their {check}" if check else "are identical"
        log.log(
            logging.WARNING if check else logging.INFO,
            "the exports of %s %s",
            name,
            outcome,
        )
    failed_checks = {name: check for name, check in checks.items() if check}
    columns = [
        name for name in left.drop(*keys, "row_total").columns if name in right.columns
    ]
    identical_df = joined_df.filter(~F.col(lob_column).isin(list(failed_checks)))
    return StackedExports(
        stack_pairs(identical_df, columns, [lob_column, "loss_difference"]),
        failed_checks,
    )


def compare_ep_files(
    current: DataFrame,
    baseline: DataFrame,
    output_dir: str,
    simulation: Simulation = STANDARD_RUN,
    lobs: Lobs = STANDARD_LOBS,
    targets: tuple[float, ...] = RETURN_PERIODS,
) -> StackedExports:
    """Write an exceedance file per LOB for both runs, and compare each pair with `stack_identical_files`.

    Losses are rounded to cents and summed as decimals, so that identical inputs produce identical files.
    """
    spark = current.sparkSession
    runs = {"File1": current, "File2": baseline}
    losses = filter_known_lobs(union_tagged(runs, "run"), lobs).withColumn(
        "loss", round_to_cents("loss")
    )
    decimal_ep_df = ep_table(
        losses,
        ["run", "lobname"],
        simulation,
        EpMethod(targets, rate_digits=None, decimal=True),
    )
    # Decimal mode reports the largest loss as its own tail expectation, whereas the standard files leave it null.
    has_amount = ~F.col("eptype").startswith("TCE") | (
        F.col("returnperiod") < simulation.periods
    )
    ep_df = materialize(
        decimal_ep_df.withColumn("loss", F.when(has_amount, F.col("loss")))
    )
    folders = {
        run: ReportFolder(f"{output_dir}/{run}", ep_lob_id="LobID") for run in runs
    }

    def write_run_files(run: str) -> dict[str, str]:
        write_lob_ep_files(
            ep_df.filter(F.col("run") == run),
            folders[run],
            GROUND_UP,
            EpMethod(targets),
            lobs,
        )
        written_files = folders[run].leaf("EP", LOB_LEVEL, GROUND_UP).files(spark)
        return {
            name: written_files[lobid - 1]
            for name, lobid in lobs.items()
            if lobid - 1 in written_files
        }

    left, right = map_concurrently(spark, write_run_files, runs)
    common_lobs = sorted(left.keys() & right.keys())
    checks = map_concurrently(
        spark,
        lambda name: stack_identical_files(spark, left[name], right[name]),
        common_lobs,
    )
    failed_checks = {
        name: check.failed_check
        for name, check in zip(common_lobs, checks)
        if not check.identical
    }
    empty_df = create_literal_df(
        spark, [], {**STACK_LABEL_SCHEMA, **folders["File1"].ep_lob_layout}
    )
    stacked_df = union_all(
        [*(check.rows for check in checks if check.identical), empty_df]
    )
    return StackedExports(
        stacked_df,
        dict.fromkeys(sorted(left.keys() ^ right.keys()), "shape") | failed_checks,
    )


def compare_period_exports(
    current: DataFrame, baseline: DataFrame, output_dir: str, lobs: Lobs = STANDARD_LOBS
) -> StackedExports:
    """Export both runs' period losses per LOB as CSV, compare the files, and stack the matching pairs.

    All LOBs share one query plan, so the number of Spark jobs does not depend on the number of LOBs.
    """
    runs = {"File1": current, "File2": baseline}
    left, right = map_concurrently(
        current.sparkSession,
        lambda run: _round_trip_csv(
            _build_period_export(runs[run], lobs), f"{output_dir}/{run}"
        ),
        runs,
    )
    stacked_df, failed_checks = _stack_identical_lines(left, right)
    amounts_df = stacked_df.withColumns(
        {name: F.col(name).cast("double") for name in ("loss", "sum_loss")}
    )
    result_df = with_delta(amounts_df, "loss", "loss_difference", ["lobname"]).select(
        "lobname",
        "row_no",
        "source_tag",
        F.col("periodid").cast("bigint"),
        "loss",
        "sum_loss",
        (F.col("loss") - F.col("sum_loss")).alias("loss_sum_loss_difference"),
        "loss_difference",
    )
    return StackedExports(result_df, failed_checks)


def _build_period_export(losses: DataFrame, lobs: Lobs) -> DataFrame:
    """Compute the maximum and total loss per LOB and period, rounding to cents for deterministic text output."""
    rounded_loss = round_to_cents(zero_if_null("loss"))
    grouped = filter_rows_with_period(filter_known_lobs(losses, lobs)).groupBy(
        "lobname", "periodid"
    )
    return grouped.agg(
        F.max(rounded_loss).alias("loss"), F.sum(rounded_loss).alias("sum_loss")
    ).orderBy("lobname", "periodid")


def _round_trip_csv(export: DataFrame, path: str) -> DataFrame:
    """Write a CSV export partitioned by LOB and read it back with schema inference, as a consumer would."""
    spark = export.sparkSession
    write_csv(export, path, partition_by="lobname")
    if not FileSystemClient(spark, path).find(path, "*/*.csv"):
        return create_literal_df(
            spark,
            [],
            {**dict(export.dtypes), "row_no": "bigint", "row_total": "bigint"},
        )
    return read_numbered_csv(spark, path, scope=["lobname"]).numbered
