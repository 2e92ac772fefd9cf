"""Aggregate loss rows into occurrences, periods and period loss tables.

An occurrence is one event on one date in one period. Duplicate rows are summed, null is a valid grouping
key, and losses are never multiplied by the row's weight. `scope` lists additional grouping columns, such
as the perspective or the line of business (LOB).

Every step partially aggregates before shuffling, which limits skew from very large events.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.functions.amounts import zero_if_null, total
from stormledger.functions.dates import has_sub_millis_precision, truncate_to_millis
from stormledger.layouts import to_ddl
from stormledger.settings import LOB_LEVEL, PORTFOLIO_LEVEL

UNDATED_OCCURRENCE = ("periodid", "eventid")
OCCURRENCE = (*UNDATED_OCCURRENCE, "eventdate")
DATES = ("eventdate", "lossdate")
PORTFOLIO_PLT_KEYS = (*OCCURRENCE, "lossdate", "region", "peril", "weight")
LOB_PLT_KEYS = (*PORTFOLIO_PLT_KEYS, "lobid", "lobname")


def loss_desc_order(keys: Sequence[str] = OCCURRENCE) -> list[Column]:
    """Return sort expressions for `loss` descending, then the keys ascending, all with nulls last."""
    return [F.desc_nulls_last("loss"), *map(F.asc_nulls_last, keys)]


def fill_null_losses(losses: DataFrame) -> DataFrame:
    """Replace null losses with 0."""
    return losses.withColumn("loss", zero_if_null("loss"))


def filter_rows_with_period(losses: DataFrame) -> DataFrame:
    """Keep rows with a non-null `periodid`, which exceedance curves require."""
    return losses.filter(F.col("periodid").isNotNull())


def sum_losses(losses: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum `loss` by key. The sum is null if all losses in the group are null."""
    return losses.groupBy(*keys).agg(F.sum("loss").alias("loss"))


def sum_losses_at_both_levels(losses: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum losses at LOB and portfolio level in one pass. `report_level` distinguishes totals from null LOB names."""
    report_level = F.when(F.grouping("lobname") == 1, PORTFOLIO_LEVEL).otherwise(
        LOB_LEVEL
    )
    grouped = losses.groupingSets([[*keys, "lobname"], list(keys)], *keys, "lobname")
    return grouped.agg(report_level.alias("report_level"), F.sum("loss").alias("loss"))


def aggregate_occurrence_losses(
    losses: DataFrame, scope: Sequence[str] = (), dated: bool = True
) -> DataFrame:
    """Sum losses per occurrence. If `dated` is false, merge repeats of an event within a period."""
    return sum_losses(losses, [*scope, *(OCCURRENCE if dated else UNDATED_OCCURRENCE)])


def get_damaging_occurrences(losses: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return occurrences with a non-null period and a positive loss."""
    return aggregate_occurrence_losses(filter_rows_with_period(losses), scope).filter(
        F.col("loss") > 0
    )


def period_losses(occurrences: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute each period's occurrence count, largest occurrence loss (`max_loss`) and total (`sum_loss`).

    A period with only null losses has a null `max_loss` and a `sum_loss` of 0.
    """
    return (
        filter_rows_with_period(occurrences)
        .groupBy(*scope, "periodid")
        .agg(
            F.count("*").alias("occurrence_count"),
            F.max("loss").alias("max_loss"),
            total("loss").alias("sum_loss"),
        )
    )


def compute_period_maxima(losses: DataFrame) -> DataFrame:
    """Return each period's largest occurrence loss as `loss`."""
    return period_losses(aggregate_occurrence_losses(losses)).select(
        "periodid", F.col("max_loss").alias("loss")
    )


def compute_period_totals(losses: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Sum `loss` directly by period, avoiding the shuffle needed to aggregate occurrences."""
    return (
        filter_rows_with_period(losses)
        .groupBy(*scope, "periodid")
        .agg(total("loss").alias("loss"))
    )


def build_year_loss_table(losses: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute `period_losses` at LOB and portfolio level. Portfolio occurrences span all LOBs."""
    occurrences = sum_losses_at_both_levels(
        filter_rows_with_period(losses), [*scope, *OCCURRENCE]
    )
    return period_losses(occurrences, [*scope, "report_level", "lobname"])


def with_millisecond_dates(losses: DataFrame, uncut: Sequence[str] = ()) -> DataFrame:
    """Truncate date columns not listed in `uncut` to milliseconds, the precision used in reports."""
    return losses.withColumns(
        {
            name: truncate_to_millis(name)
            for name in DATES
            if name in losses.columns and name not in uncut
        }
    )


def build_period_loss_table(
    losses: DataFrame,
    keys: Sequence[str] = LOB_PLT_KEYS,
    uncut: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Sum losses by occurrence, loss date, region, peril, weight and, by default, LOB.

    Date columns not listed in `uncut` are first truncated to milliseconds. `cut_eventdate` and
    `cut_lossdate` count the input values with sub-millisecond precision. If `buckets` is set, the
    result is hash-partitioned by `periodid` into that many partitions.
    """
    sub_millis_flags = {
        f"cut_{name}": zero_if_null(has_sub_millis_precision(name).cast("bigint"))
        for name in DATES
    }
    df = with_millisecond_dates(losses.withColumns(sub_millis_flags), uncut)
    if buckets:
        df = _preaggregate_batches(df, keys, ["loss", *sub_millis_flags]).repartition(
            buckets, "periodid"
        )
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("loss", *sub_millis_flags))
    )


def _preaggregate_batches(
    df: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Compute map-side partial sums, which Spark does not do before repartitioning by a subset of the keys."""
    columns = [*keys, *value_columns]
    aggregations = [(name, "sum") for name in value_columns]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = (
                pa.table(batch)
                .group_by(list(keys), use_threads=False)
                .aggregate(aggregations)
            )
            yield from table.select(
                [*keys, *(f"{name}_sum" for name in value_columns)]
            ).rename_columns(columns).to_batches()

    projected = df.select(columns)
    return projected.mapInArrow(aggregate_batches, to_ddl(dict(projected.dtypes)))
