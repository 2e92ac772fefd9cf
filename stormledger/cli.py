"""Command-line interface. Run `python -m stormledger <command>`, or pass the same arguments to spark-submit."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stormledger import layouts, queries, settings
from stormledger.operators.comparison import TOLERANCE
from stormledger.operators.coverages import LOCATIONS_PER_SHARD
from stormledger.operators.insurance_terms import Terms, apply_terms
from stormledger.operators.location_changes import CHANGE_SCHEMA
from stormledger.operators.target_columns import (
    EXPOSURE_CURRENCY,
    build_coverage_rules,
    build_earthquake_detail_rules,
)
from stormledger.plans import (
    exports,
    exposure,
    incremental,
    intake,
    reconciliation,
    report,
    report_check,
)
from stormledger.plans.cell_differences import find_cell_differences
from stormledger.plans.exposure_update import update_exposure
from stormledger.plans.reissue import reissue_report
from stormledger.plans.report_tables import (
    EP_COLUMNS,
    LOB_PLT_COLUMNS,
    LOB_STATS_COLUMNS,
)
from stormledger.queries.data_folder import DataFolder
from stormledger.session import build_session
from stormledger.sources.delimited import TAB
from stormledger.sources.encodings import UTF_8
from stormledger.sources.loss_files import read_lobs, read_losses
from stormledger.sources.parquet import read_parquet, save_table, write_parquet
from stormledger.sources.report_files import (
    LOB_ID_SPELLINGS,
    REPORT_CURRENCY,
    REPORT_PREFIX,
)
from stormledger.sources.targets import FolderTargets, JdbcTargets
from stormledger.streaming import alerts, locations, losses
from stormledger.streaming.feeds import arriving_changes, arriving_losses

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

EP_METHODS = {
    "standard": settings.STANDARD_EP,
    "unrounded": settings.UNROUNDED_EP,
    "exact": settings.EXACT_EP,
    "decimal": settings.DECIMAL_EP,
}
EXTRACT_LAYOUTS = {"losses": layouts.LOSS_EXTRACT, "periods": layouts.PERIOD_EXTRACT}

# Streaming tables, each mapped to (number of input directories, required loss file columns).
WATCHED = {
    "plt": (1, LOB_PLT_COLUMNS),
    "ep": (1, EP_COLUMNS),
    "alerts": (1, EP_COLUMNS),
    "aal": (2, LOB_STATS_COLUMNS),
    "match": (2, EP_COLUMNS),
    "locations": (1, None),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then write its result as Parquet or show the first rows."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        result = options.run(build_session(options.master), options)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        raise SystemExit(f"stormledger: {error}") from error
    if options.result:
        write_parquet(result, options.result)
    else:
        result.show(options.show, truncate=False)


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in `stormledger.queries` with signature (spark, data_dir), keyed by name."""
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
        and not name.startswith("_")
    }


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the loss report for a model run."""
    return report.write_loss_report(
        spark,
        options.ground_up,
        options.gross,
        options.output,
        _build_simulation(options),
        method=_build_ep_method(options),
        lobs=_load_lobs(spark, options),
        country=options.country,
        prefix=options.prefix,
        currency=options.currency,
        ep_lob_id=options.ep_lob_id,
    )


def _reissue(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild and replace a published report using resent input files, and show its metrics before and after."""
    inputs = (
        options.ground_up,
        options.gross,
        options.resent_ground_up,
        options.resent_gross,
    )
    return reissue_report(
        spark,
        options.report,
        *inputs,
        _build_simulation(options),
        _build_ep_method(options),
        _load_lobs(spark, options),
    )


def _check_values(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List every ID, amount and date that would fail report validation, with its source file and row."""
    return intake.find_invalid_values(spark, options.losses)


def _apply_terms(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Apply a deductible and limits, and write the payout per location and occurrence."""
    terms = Terms(options.deductible, options.location_limit, options.account_limit)
    ground_up = read_losses(spark, options.losses, [*EP_COLUMNS, "locationid"])
    accounts = read_parquet(spark, options.locations, ["line_no", "locnum", "accntnum"])
    return save_table(apply_terms(ground_up, accounts, terms), options.output)


def _validate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Split loss data into valid and invalid rows."""
    input_dirs = {settings.GROUND_UP: options.ground_up, settings.GROSS: options.gross}
    sources = {
        perspective: folder for perspective, folder in input_dirs.items() if folder
    }
    return intake.validate_losses(
        spark,
        sources,
        options.output,
        _build_simulation(options),
        _load_lobs(spark, options),
    )


def _aal(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the average annual loss for each line of business."""
    return exports.export_aal_by_lob(
        spark, options.losses, options.output, _build_simulation(options)
    )


def _export_line(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Export a line of business's exceedance table and intermediate results, or its full curves, as CSV."""
    export = exports.export_lob_curves if options.full_curves else exports.export_lob_ep
    return export(
        spark, options.losses, options.output, options.lob, _build_simulation(options)
    )


def _merge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Incrementally merge new files into the event loss table."""
    return incremental.merge_new_files(spark, options.losses, options.output)


def _watch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a streaming query that updates a table as files arrive."""
    folder_count, columns = WATCHED[options.table]
    if len(options.folders) != folder_count:
        raise ValueError(f"the {options.table} table watches {folder_count} folder(s)")
    read_stream = (
        partial(arriving_losses, columns=columns) if columns else arriving_changes
    )
    read_stream = partial(
        read_stream,
        files_per_batch=options.files_per_batch,
        stored_like=options.stored_like,
    )
    streams = [read_stream(spark, folder) for folder in options.folders]
    sink_options = {"output": options.output, "interval": options.interval}
    match options.table:
        case "plt":
            table = losses.maintain_plt(*streams, **sink_options)
        case "ep":
            table = losses.publish_portfolio_ep(
                *streams, simulation=_build_simulation(options), **sink_options
            )
        case "alerts":
            table = alerts.raise_large_loss_alerts(
                *streams, threshold=options.threshold, **sink_options
            )
        case "locations":
            table = locations.stream_location_changes(*streams, **sink_options)
        case "aal":
            by_perspective = dict(zip((settings.GROUND_UP, settings.GROSS), streams))
            table = losses.publish_aal(
                by_perspective,
                simulation=_build_simulation(options),
                lobs=_load_lobs(spark, options),
                **sink_options,
            )
        case _:
            table = losses.match_perspectives(*streams, **sink_options)
    return table.finish()


def _compare_reports(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compare the corresponding tables in two report directories."""
    return report_check.compare_reports(
        spark, options.left, options.right, options.tolerance
    )


def _compare_files(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compare two CSV, TSV or Parquet tables row by row."""
    if options.cells:
        return find_cell_differences(
            spark, options.left, options.right, options.encodings
        )
    return reconciliation.compare_files(
        spark, options.left, options.right, options.stack, options.encodings
    ).rows


def _stack_files(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Union two loss tables, adding Source and Loss_Difference columns. Fail if the tables differ."""
    union_files = (
        reconciliation.stack_identical_exports
        if options.steps
        else reconciliation.stack_identical_files
    )
    result, failed_check = union_files(
        spark, options.left, options.right, options.encodings
    )
    if failed_check:
        raise ValueError(f"the tables differ in their {failed_check}")
    return result


def _check_extract(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Reconcile an export (left) with a headerless database extract (right) row by row, and write the outliers."""
    inputs = (options.left, options.loss_column, options.right)
    layout = EXTRACT_LAYOUTS[options.layout]
    return reconciliation.reconcile_export(
        spark,
        *inputs,
        options.output,
        layout,
        options.tolerance,
        encodings=options.encodings,
    ).differences


def _load_exposure(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load a location file into sharded databases or directories."""
    if options.databases:
        lines = (
            Path(options.properties).read_text().splitlines()
            if options.properties
            else []
        )
        targets = JdbcTargets(
            options.databases, dict(line.split("=", 1) for line in lines if line)
        )
        catalog = targets.catalog(
            spark, [build_coverage_rules().table, build_earthquake_detail_rules().table]
        )
    else:
        root, catalog_folder = options.folders
        targets = FolderTargets(root)
        catalog = DataFolder(spark, catalog_folder).catalog()
    load_config = exposure.Load(
        targets,
        catalog,
        options.rejects,
        options.peril,
        options.currency,
        options.shard_size,
        options.in_file_order,
    )
    dialect = options.separator, not options.one_line_records, options.encoding
    return exposure.load_location_file(spark, options.locations, load_config, *dialect)


def _update_exposure(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Apply a change log to existing Parquet shards, preserving location IDs."""
    root, catalog_folder = options.folders
    changes = read_parquet(spark, options.changes, CHANGE_SCHEMA)
    catalog = DataFolder(spark, catalog_folder).catalog()
    return update_exposure(
        changes, FolderTargets(root, options.most_shards), catalog, options.rejects
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a built-in query on a directory of standard tables."""
    return get_builtin_queries()[options.name](spark, options.tables)


def _build_simulation(options: argparse.Namespace) -> settings.Simulation:
    return settings.Simulation(options.years, options.samples)


def _build_ep_method(options: argparse.Namespace) -> settings.EpMethod:
    return replace(EP_METHODS[options.method], targets=tuple(options.return_periods))


def _load_lobs(spark: SparkSession, options: argparse.Namespace) -> settings.Lobs:
    return read_lobs(spark, options.lobs) if options.lobs else settings.STANDARD_LOBS


def _build_parser() -> argparse.ArgumentParser:
    (
        common_args,
        sim_args,
        ep_args,
        lob_args,
        perspective_args,
        loss_args,
        output_args,
        compare_args,
        encoding_args,
    ) = (argparse.ArgumentParser(add_help=False) for _ in range(9))
    common_args.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    common_args.add_argument("--result", help="store the whole result as Parquet here")
    common_args.add_argument(
        "--show", type=int, default=100, help="how many rows to show otherwise"
    )
    sim_args.add_argument(
        "--years",
        type=int,
        default=settings.STANDARD_RUN.years,
        help="simulated years per sample",
    )
    sim_args.add_argument("--samples", type=int, default=settings.STANDARD_RUN.samples)
    ep_args.add_argument("--method", choices=EP_METHODS, default="standard")
    ep_args.add_argument(
        "--return-periods", type=float, nargs="+", default=settings.RETURN_PERIODS
    )
    lob_args.add_argument(
        "--lobs",
        help="a Parquet table of lobid and lobname, in place of the standard lines",
    )
    perspective_args.add_argument(
        "ground_up", help="the folder of ground-up loss files"
    )
    perspective_args.add_argument(
        "gross", nargs="?", help="the folder of gross loss files"
    )
    loss_args.add_argument("losses", help="a folder of loss files")
    output_args.add_argument("--output", required=True, help="the folder to write to")
    compare_args.add_argument("left")
    compare_args.add_argument("right")
    encoding_args.add_argument(
        "--encodings",
        nargs=2,
        metavar=("LEFT", "RIGHT"),
        default=reconciliation.DEFAULT_ENCODINGS,
    )

    parser = argparse.ArgumentParser(
        prog="stormledger", description="Catastrophe loss analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name,
            parents=[*parents, common_args],
            help=handler.__doc__,
            description=handler.__doc__,
        )
        command_parser.set_defaults(run=handler)
        return command_parser

    subparser = add_command(
        "report", _report, perspective_args, output_args, sim_args, ep_args, lob_args
    )
    subparser.add_argument(
        "--country", help="by default the commonest one in the location names"
    )
    subparser.add_argument("--prefix", default=REPORT_PREFIX)
    subparser.add_argument("--currency", default=REPORT_CURRENCY)
    subparser.add_argument(
        "--ep-lob-id",
        choices=LOB_ID_SPELLINGS,
        default=LOB_ID_SPELLINGS[0],
        help="its spelling",
    )

    subparser = add_command(
        "reissue", _reissue, perspective_args, sim_args, ep_args, lob_args
    )
    subparser.add_argument(
        "--report", required=True, help="the folder of the published report"
    )
    subparser.add_argument(
        "--resent-ground-up", help="the loss files that were sent again"
    )
    subparser.add_argument("--resent-gross")

    subparser = add_command("apply-terms", _apply_terms, loss_args, output_args)
    subparser.add_argument(
        "locations", help="a Parquet table of line_no, locnum and accntnum"
    )
    subparser.add_argument("--deductible", type=float, default=Terms.deductible)
    subparser.add_argument("--location-limit", type=float, default=Terms.location_limit)
    subparser.add_argument("--account-limit", type=float, default=Terms.account_limit)

    add_command("check-values", _check_values, loss_args)
    add_command(
        "validate", _validate, perspective_args, output_args, sim_args, lob_args
    )
    add_command("aal", _aal, loss_args, output_args, sim_args)
    add_command("merge", _merge, loss_args, output_args)

    subparser = add_command(
        "export-line", _export_line, loss_args, output_args, sim_args
    )
    subparser.add_argument("--lob", required=True, help="the name of the line")
    subparser.add_argument(
        "--full-curves", action="store_true", help="both whole curves of undated events"
    )

    subparser = add_command("watch", _watch, output_args, sim_args, lob_args)
    subparser.add_argument("table", choices=WATCHED)
    subparser.add_argument(
        "folders",
        nargs="+",
        help="where files arrive; ground-up and gross for aal and match",
    )
    subparser.add_argument(
        "--interval",
        help='such as "1 minute"; without it, stop when the files are used up',
    )
    subparser.add_argument("--files-per-batch", type=int)
    subparser.add_argument(
        "--stored-like",
        metavar="FILE",
        help="an example, if the files have unusual types",
    )
    subparser.add_argument(
        "--threshold",
        type=float,
        default=alerts.ALERT_THRESHOLD,
        help="the loss to alert at",
    )

    subparser = add_command("compare-reports", _compare_reports, compare_args)
    subparser.add_argument("--tolerance", type=float, default=TOLERANCE)

    subparser = add_command(
        "compare-files", _compare_files, compare_args, encoding_args
    )
    view_group = subparser.add_mutually_exclusive_group()
    view_group.add_argument(
        "--stack", action="store_true", help="show identical tables one below the other"
    )
    view_group.add_argument(
        "--cells",
        action="store_true",
        help="list only the cells that differ or are lacking",
    )

    subparser = add_command("stack-files", _stack_files, compare_args, encoding_args)
    subparser.add_argument(
        "--steps",
        action="store_true",
        help="differences to the row above, and to Sum_Loss",
    )

    subparser = add_command(
        "check-extract", _check_extract, compare_args, encoding_args, output_args
    )
    subparser.add_argument(
        "--loss-column", default="loss", help="the export's column to compare"
    )
    subparser.add_argument(
        "--layout",
        choices=EXTRACT_LAYOUTS,
        default="losses",
        help="the fields of the extract",
    )
    subparser.add_argument("--tolerance", type=float, default=TOLERANCE)

    subparser = add_command("load-exposure", _load_exposure)
    subparser.add_argument(
        "locations", help="a location file or a folder of them, or a .parquet table"
    )
    subparser.add_argument(
        "--separator", default=TAB, help="of the fields; a tab by default"
    )
    subparser.add_argument(
        "--encoding", default=UTF_8, help="such as utf-16 or windows-1252"
    )
    subparser.add_argument(
        "--one-line-records",
        action="store_true",
        help="no quoted field holds a line break",
    )
    target_group = subparser.add_mutually_exclusive_group(required=True)
    target_group.add_argument(
        "--databases", nargs="+", metavar="JDBC_URL", help="one database per shard"
    )
    target_group.add_argument(
        "--folders",
        nargs=2,
        metavar=("ROOT", "CATALOG"),
        help="Parquet shards, and their catalog",
    )
    subparser.add_argument(
        "--properties", help="a file of key=value lines for the database connections"
    )
    subparser.add_argument(
        "--rejects", required=True, help="the folder for lines that cannot be loaded"
    )
    subparser.add_argument(
        "--peril", type=int, default=1, help="1 for earthquake or 2 for wind"
    )
    subparser.add_argument("--currency", default=EXPOSURE_CURRENCY)
    subparser.add_argument(
        "--shard-size",
        type=int,
        default=LOCATIONS_PER_SHARD,
        help="locations per shard",
    )
    subparser.add_argument(
        "--in-file-order", action="store_true", help="load every line, under a counter"
    )

    subparser = add_command("update-exposure", _update_exposure)
    subparser.add_argument("changes", help="a Parquet log of upserts and deletes")
    subparser.add_argument(
        "--folders",
        nargs=2,
        metavar=("ROOT", "CATALOG"),
        required=True,
        help="as they were loaded",
    )
    subparser.add_argument(
        "--rejects", required=True, help="the folder for changes that cannot be applied"
    )
    subparser.add_argument(
        "--most-shards", type=int, help="refuse changes that need more"
    )

    subparser = add_command("query", _query)
    subparser.add_argument(
        "name", choices=sorted(get_builtin_queries()), metavar="name"
    )
    subparser.add_argument("tables", help="the folder of standard tables")
    return parser
