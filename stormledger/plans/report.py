"""The full loss report: exceedance, period loss and statistics tables at line of business and portfolio level."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial
from itertools import product
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.amounts import zero_if_null
from stormledger.functions.literals import create_literal_df
from stormledger.functions.text import sanitize_filename
from stormledger.layouts import EP_PORTFOLIO, LEAF_LABELS
from stormledger.operators.breakdowns import (
    get_most_common_country,
    compute_ep_by_country,
)
from stormledger.operators.losses import with_millisecond_dates
from stormledger.operators.tables import union_all
from stormledger.plans import report_tables as tables
from stormledger.session import override_min_scan_partitions, map_concurrently
from stormledger.settings import (
    EXACT_EP,
    GROSS,
    GROUND_UP,
    LOB_LEVEL,
    PORTFOLIO_LEVEL,
    STANDARD_EP,
    STANDARD_LOBS,
    STANDARD_RUN,
    EpMethod,
    Lobs,
    Simulation,
)
from stormledger.sources.loss_files import read_losses, read_perspectives
from stormledger.sources.parquet import ParquetSource, read_with_schema, save_table
from stormledger.sources.report_files import (
    LOB_ID_SPELLINGS,
    REPORT_CURRENCY,
    REPORT_PREFIX,
    ReportFolder,
    report_name,
)
from stormledger.workspace import scratch_folder

# Maps each table type to its additive output column, if it has one.
AMOUNT_COLUMNS = {"EP": None, "PLT": "Loss", "STATS": "AAL"}
LEVELS = (LOB_LEVEL, PORTFOLIO_LEVEL)


def write_loss_report(
    spark: SparkSession,
    ground_up: ParquetSource,
    gross: ParquetSource | None,
    output_dir: str,
    simulation: Simulation = STANDARD_RUN,
    *,
    method: EpMethod = STANDARD_EP,
    lobs: Lobs = STANDARD_LOBS,
    country: str | None = None,
    prefix: str = REPORT_PREFIX,
    currency: str = REPORT_CURRENCY,
    ep_lob_id: str = LOB_ID_SPELLINGS[0],
) -> DataFrame:
    """Write the report for one model run under `output_dir`, and return a summary of each leaf directory.

    Unless `country` is given, the report is named after the most common country among the ground-up
    locations. Once written, all leaves are published atomically, replacing any previous version, so a failed
    run leaves that version intact; see `VersionedFolder`.
    """
    method.rate_scale(simulation)  # Validate the settings before writing anything.
    sources = (
        {GROUND_UP: ground_up}
        if gross is None
        else {GROUND_UP: ground_up, GROSS: gross}
    )
    losses = read_perspectives(spark, sources, tables.LOB_PLT_COLUMNS)
    locations_df = (
        read_losses(spark, ground_up, ["locationname"]) if country is None else None
    )
    buckets = tables.compute_report_bucket_count(spark, sources.values())
    store_sums = partial(tables.store_report_sums, buckets=buckets)

    # Aggregate the losses once, concurrently with country detection, and derive all tables from those sums.
    with scratch_folder(
        spark, "report-sums"
    ) as scratch_dir, override_min_scan_partitions(spark, buckets):
        jobs = [
            partial(store_sums, df, name, f"{scratch_dir}/{name}")
            for name, df in losses.items()
        ]
        jobs.append(
            lambda: (
                country
                if locations_df is None
                else get_most_common_country(locations_df)
            )
        )
        *sums, country = map_concurrently(spark, call, jobs)
        folder = ReportFolder(output_dir, country, prefix, currency, ep_lob_id)
        with folder.new_issue(spark) as staging_folder:
            write_report_tables(
                spark, dict(zip(losses, sums)), staging_folder, simulation, method, lobs
            )
    return summarize_report(spark, folder, sources)


def write_report_tables(
    spark: SparkSession,
    sums: Mapping[str, tables.ReportSums],
    folder: ReportFolder,
    simulation: Simulation,
    method: EpMethod,
    lobs: Lobs,
) -> None:
    """Write each perspective's six tables concurrently from its pre-aggregated losses."""
    aggregated = {name: table.rows for name, table in sums.items()}

    def write_plt(level: str, perspective: str) -> None:
        if level == LOB_LEVEL and sums[perspective].is_plt:
            tables.write_stored_plt(aggregated[perspective], folder, level, perspective)
        else:
            tables.write_plt(
                {perspective: with_millisecond_dates(aggregated[perspective])},
                folder,
                level,
            )

    jobs = [
        partial(tables.write_lob_ep, aggregated, folder, simulation, method, lobs),
        partial(tables.write_portfolio_ep, aggregated, folder, simulation, method),
        *(
            partial(write_plt, level, perspective)
            for level, perspective in product(LEVELS, sums)
        ),
        partial(tables.write_lob_stats, aggregated, folder, simulation, lobs),
        partial(tables.write_portfolio_stats, aggregated, folder, simulation),
    ]
    map_concurrently(spark, call, jobs)


def write_ground_up_report(
    spark: SparkSession,
    ground_up: ParquetSource,
    output_dir: str,
    simulation: Simulation = STANDARD_RUN,
    lobs: Lobs = STANDARD_LOBS,
) -> DataFrame:
    """Write the report for a run without gross losses. Events are undated, and return periods must match exactly."""
    return write_loss_report(
        spark, ground_up, None, output_dir, simulation, method=EXACT_EP, lobs=lobs
    )


def summarize_report(
    spark: SparkSession, folder: ReportFolder, perspectives: Collection[str]
) -> DataFrame:
    """Read a written report and return each leaf's folder, row count and, where additive, total amount."""
    leaves = list(product(AMOUNT_COLUMNS, LEVELS, perspectives))

    def read_amounts(leaf_no: int) -> DataFrame:
        amount_column = AMOUNT_COLUMNS[leaves[leaf_no][0]]
        df = read_with_schema(
            spark,
            folder.leaf(*leaves[leaf_no]).path,
            {amount_column: "double"} if amount_column else EP_PORTFOLIO,
        )
        return df.selectExpr(
            f"{leaf_no} AS leaf_no",
            f"CAST({amount_column or 'NULL'} AS DOUBLE) AS amount",
        )

    amounts_df = union_all(map_concurrently(spark, read_amounts, range(len(leaves))))
    metrics_df = amounts_df.groupBy("leaf_no").agg(
        F.count("*").alias("row_count"), F.sum("amount").alias("amount")
    )
    return (
        create_literal_df(
            spark,
            [(n, *leaf) for n, leaf in enumerate(leaves)],
            {"leaf_no": "int", **LEAF_LABELS},
        )
        .join(metrics_df, "leaf_no", "left")
        .select(
            *LEAF_LABELS,
            F.concat_ws("/", F.lit(folder.name), *LEAF_LABELS).alias("folder"),
            zero_if_null("row_count").alias("row_count"),
            F.when(F.col("kind") != "EP", zero_if_null("amount")).alias("amount"),
        )
    )


def write_country_summaries(
    spark: SparkSession,
    source: ParquetSource,
    output_dir: str,
    simulation: Simulation = STANDARD_RUN,
) -> DataFrame:
    """Write the return-period losses and AAL of a multi-country run, with one partition folder per country."""
    summaries = compute_ep_by_country(
        read_losses(spark, source, [*tables.EP_COLUMNS, "locationname"]), simulation
    )
    country = F.col("country")
    output_df = summaries.select(
        country,
        report_name(country).alias("report_name"),
        *summaries.columns[1:],
        F.coalesce(report_name(sanitize_filename(country)), F.lit("no_country")).alias(
            "report"
        ),
    )
    return save_table(output_df.repartition("report"), output_dir, ["report"]).drop(
        "report"
    )
