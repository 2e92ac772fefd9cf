"""Jobs for the six loss report tables. Each writes one leaf directory per perspective and can run independently."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stormledger import layouts
from stormledger.functions.amounts import total
from stormledger.operators.exceedance import ep_table, ep_table_order
from stormledger.operators.lobs import filter_known_lobs, lob_id
from stormledger.operators.losses import (
    DATES,
    LOB_PLT_KEYS,
    OCCURRENCE,
    loss_desc_order,
    build_period_loss_table,
)
from stormledger.operators.statistics import (
    compute_lob_stats,
    lob_stats_order,
    compute_portfolio_stats,
)
from stormledger.operators.tables import union_tagged
from stormledger.session import map_concurrently, compute_task_count
from stormledger.settings import (
    LOB_LEVEL,
    PORTFOLIO_LEVEL,
    STANDARD_EP,
    STANDARD_LOBS,
    STANDARD_RUN,
    EpMethod,
    Lobs,
    Simulation,
)
from stormledger.sources.loss_files import read_perspectives, filter_existing_files
from stormledger.sources.parquet import (
    ParquetSource,
    list_parquet_files,
    save_bucketed_table,
    get_source_size_bytes,
)
from stormledger.sources.report_files import ReportFolder
from stormledger.workspace import materialize

log = logging.getLogger(__name__)

Result = TypeVar("Result")

# Maps each perspective to its loss rows.
Perspectives = Mapping[str, DataFrame]

# Required input columns for each table.
EP_COLUMNS = (*OCCURRENCE, "loss")
LOB_EP_COLUMNS = (*EP_COLUMNS, "lobname")
STATS_COLUMNS = ("loss",)
LOB_STATS_COLUMNS = ("lobname", "loss")
PLT_COLUMNS = tuple(layouts.lowercase_layout(layouts.PLT_PORTFOLIO))
LOB_PLT_COLUMNS = (*LOB_PLT_KEYS, "loss")

# One task aggregates all periods in a bucket. This much Parquet input is about half a million loss rows.
BYTES_PER_BUCKET = 8 * 2**20


class ReportSums(NamedTuple):
    """Losses aggregated by the keys of the line of business (LOB) period loss table.

    Event dates keep their full precision, which the exceedance curves need. `is_plt` is true if no event date
    has sub-millisecond precision, in which case `rows` is already the period loss table.
    """

    rows: DataFrame
    is_plt: bool


def _for_each_perspective(
    losses: Perspectives, write: Callable[[str], Result]
) -> dict[str, Result]:
    spark = next(iter(losses.values())).sparkSession
    return dict(zip(losses, map_concurrently(spark, write, losses)))


def _tag_with_perspective(losses: Perspectives) -> list[DataFrame]:
    return [
        df.select(F.lit(name).alias("perspective"), "*") for name, df in losses.items()
    ]


def _part(table: DataFrame, perspective: str) -> DataFrame:
    return table.filter(F.col("perspective") == perspective)


def _ep_layout(layout: layouts.Layout, method: EpMethod) -> layouts.Layout:
    return {**layout, **layouts.EP_DECIMAL_AMOUNTS} if method.decimal else layout


def write_portfolio_ep(
    losses: Perspectives,
    folder: ReportFolder,
    simulation: Simulation = STANDARD_RUN,
    method: EpMethod = STANDARD_EP,
) -> DataFrame:
    """Write the portfolio exceedance table, and return it with each row's target return period."""
    table = materialize(
        ep_table(_tag_with_perspective(losses), ["perspective"], simulation, method)
    )

    def write(perspective: str) -> None:
        # A single partition is safe: there are only four rows per target, regardless of input size.
        sorted_df = (
            _part(table, perspective)
            .coalesce(1)
            .sortWithinPartitions(ep_table_order(method))
        )
        folder.leaf("EP", PORTFOLIO_LEVEL, perspective).write(
            sorted_df, _ep_layout(layouts.EP_PORTFOLIO, method)
        )

    _for_each_perspective(losses, write)
    return table


def write_lob_ep(
    losses: Perspectives,
    folder: ReportFolder,
    simulation: Simulation = STANDARD_RUN,
    method: EpMethod = STANDARD_EP,
    lobs: Lobs = STANDARD_LOBS,
) -> DataFrame:
    """Write one exceedance file per known LOB that has rows. The file number is the LOB ID minus 1."""
    group_keys = ["perspective", "lobname"]
    ep_df = ep_table(
        [filter_known_lobs(df, lobs) for df in _tag_with_perspective(losses)],
        group_keys,
        simulation,
        method,
    )
    lobid = lob_id(lobs).cast(layouts.REPORT_ID_TYPE).alias("lobid")
    table = materialize(
        ep_df.select(*group_keys, lobid, "eptype", "target", "loss", "returnperiod")
    )
    _for_each_perspective(
        losses,
        lambda name: write_lob_ep_files(_part(table, name), folder, name, method, lobs),
    )
    return table


def write_lob_ep_files(
    table: DataFrame,
    folder: ReportFolder,
    perspective: str,
    method: EpMethod,
    lobs: Lobs,
) -> None:
    """Write a precomputed exceedance table to one leaf directory, with one file per `lobname`."""
    df = table.withColumn("lobid", lob_id(lobs))
    layout = _ep_layout(folder.ep_lob_layout, method)
    folder.leaf("EP", LOB_LEVEL, perspective).write_split(
        df, layout, lob_id(lobs) - 1, ep_table_order(method)
    )


def write_portfolio_stats(
    losses: Perspectives, folder: ReportFolder, simulation: Simulation = STANDARD_RUN
) -> DataFrame:
    """Write the portfolio statistics, one row per perspective."""
    stats = {
        perspective: compute_portfolio_stats(df, simulation)
        for perspective, df in losses.items()
    }
    table = materialize(union_tagged(stats, "perspective"))

    def write(perspective: str) -> None:
        leaf = folder.leaf("STATS", PORTFOLIO_LEVEL, perspective)
        leaf.write(_part(table, perspective).coalesce(1), layouts.STATS_PORTFOLIO)

    _for_each_perspective(losses, write)
    return table


def write_lob_stats(
    losses: Perspectives,
    folder: ReportFolder,
    simulation: Simulation = STANDARD_RUN,
    lobs: Lobs = STANDARD_LOBS,
) -> DataFrame:
    """Write the statistics for every LOB name, sorted by average annual loss descending."""
    table = compute_lob_stats(
        union_tagged(losses, "perspective"), ["perspective"], simulation, lobs
    )

    def write(perspective: str) -> None:
        sorted_df = _part(table, perspective).orderBy(lob_stats_order())
        folder.leaf("STATS", LOB_LEVEL, perspective).write(sorted_df, layouts.STATS_LOB)

    _for_each_perspective(losses, write)
    return table


def write_lob_stats_from_files(
    spark: SparkSession,
    sources: Mapping[str, ParquetSource],
    folder: ReportFolder,
    simulation: Simulation = STANDARD_RUN,
    lobs: Lobs = STANDARD_LOBS,
) -> DataFrame:
    """Run `write_lob_stats` on files that may be deleted concurrently. Missing files are skipped and logged."""
    input_files = {
        name: filter_existing_files(spark, list_parquet_files(spark, source))
        for name, source in sources.items()
    }
    folders = {
        name: source for name, source in sources.items() if isinstance(source, str)
    }
    losses = read_perspectives(
        spark, input_files | folders, LOB_STATS_COLUMNS, skip_vanished=True
    )
    table = write_lob_stats(losses, folder, simulation, lobs)
    for files in input_files.values():
        filter_existing_files(spark, files)
    return table


def write_plt(
    losses: Perspectives, folder: ReportFolder, level: str, report_names: bool = True
) -> dict[str, DataFrame]:
    """Write the period loss table for a level, globally sorted by loss descending, and read it back.

    `report_names` can be disabled for tables that are not delivered as part of a report; see `Leaf.write`.
    """

    def write(perspective: str) -> DataFrame:
        keys = _plt_keys(level)
        truncated_dates = Observation()
        table = _observe_truncated_dates(
            build_period_loss_table(losses[perspective], keys), truncated_dates
        )
        materialized_df = materialize(
            table
        )  # See `sort_by_sums` for why this is needed before sorting.
        _log_truncated_dates(perspective, truncated_dates.get)
        return write_stored_plt(
            materialized_df, folder, level, perspective, report_names
        )

    return _for_each_perspective(losses, write)


def write_stored_plt(
    table: DataFrame,
    folder: ReportFolder,
    level: str,
    perspective: str,
    report_names: bool = True,
) -> DataFrame:
    """Like `write_plt`, but for a single table that is already aggregated and materialized."""
    leaf = folder.leaf("PLT", level, perspective)
    layout = layouts.REPORT_TABLES["PLT", level]
    leaf.write(table.orderBy(loss_desc_order(_plt_keys(level))), layout, report_names)
    return leaf.read(table.sparkSession, layout)


def compute_report_bucket_count(
    spark: SparkSession, sources: Iterable[ParquetSource]
) -> int:
    """Return the number of buckets needed to aggregate the largest input, capped at Spark's limit."""
    required_buckets = compute_task_count(
        spark,
        max(get_source_size_bytes(spark, source) for source in sources),
        BYTES_PER_BUCKET,
    )
    return min(
        required_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def store_report_sums(
    losses: DataFrame, perspective: str, path: str, buckets: int
) -> ReportSums:
    """Pre-aggregate losses to the coarsest grain all six tables allow, and save them as Parquet bucketed by period.

    Occurrence, period and portfolio aggregations can then run within each bucket, without another shuffle.
    """
    sums = build_period_loss_table(losses, uncut=["eventdate"], buckets=buckets)
    truncated_dates = Observation()
    table = save_bucketed_table(
        _observe_truncated_dates(sums, truncated_dates), path, "periodid", buckets
    )
    _log_truncated_dates(perspective, truncated_dates.get)
    return ReportSums(table, is_plt=not truncated_dates.get["eventdate"])


def _plt_keys(level: str) -> list[str]:
    return [
        name
        for name in layouts.lowercase_layout(layouts.REPORT_TABLES["PLT", level])
        if name != "loss"
    ]


def _observe_truncated_dates(table: DataFrame, observation: Observation) -> DataFrame:
    observed_df = table.observe(
        observation, *(total(f"cut_{name}").alias(name) for name in DATES)
    )
    return observed_df.drop(*(f"cut_{name}" for name in DATES))


def _log_truncated_dates(perspective: str, truncated_counts: Mapping[str, int]) -> None:
    if any(truncated_counts.values()):
        log.warning(
            "%s dates that were finer than a millisecond and have been cut: %s",
            perspective,
            truncated_counts,
        )
