"""Update loss tables incrementally while the model is still delivering files.

Each batch reads only the data it affects. Additive tables need no separate state: each batch writes partial sums,
which are merged on read. Where a batch needs an occurrence's running total, it is kept in Spark's state store.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.functions.amounts import zero_if_null
from stormledger.functions.literals import infer_numeric_type
from stormledger.layouts import PLT_LOB, get_loss_layout, lowercase_layout
from stormledger.operators.comparison import TOLERANCE
from stormledger.operators.exceedance import (
    build_ep_table_from_curves,
    build_ranked_curves,
)
from stormledger.operators.lobs import lob_id
from stormledger.operators.losses import (
    LOB_PLT_KEYS,
    OCCURRENCE,
    filter_rows_with_period,
    fill_null_losses,
    sum_losses,
    with_millisecond_dates,
)
from stormledger.operators.period_leaders import (
    PERIOD_TOP_OCCURRENCES_SCHEMA,
    update_top_occurrences,
    is_max_uncertain,
    compute_top_occurrences,
)
from stormledger.operators.tables import union_tagged
from stormledger.settings import (
    RETURN_PERIODS,
    STANDARD_LOBS,
    STANDARD_RUN,
    EpMethod,
    Lobs,
    Simulation,
)
from stormledger.sources.store import (
    TableStore,
    Table,
    define_upsert_table,
    define_additive_table,
)
from stormledger.streaming.runner import StreamingTable, start_streaming_table
from stormledger.workspace import materialize, materialize_with_metric

PLT = define_additive_table("plt", lowercase_layout(PLT_LOB), LOB_PLT_KEYS)
OCCURRENCES = define_upsert_table(
    "occurrences", get_loss_layout(*OCCURRENCE, "loss"), OCCURRENCE
)
PERIODS = define_upsert_table(
    "periods", {**PERIOD_TOP_OCCURRENCES_SCHEMA, "sum_loss": "double"}, ["periodid"]
)
AAL = Table(
    "aal",
    {
        "perspective": "string",
        "lobname": "string",
        "lobid": "bigint",
        "row_count": "bigint",
        "aal": "double",
        "last_file_id": "bigint",
    },
    replaced=True,
)
EP = Table(
    "ep",
    {"eptype": "string", "target": "int", "loss": "double", "returnperiod": "double"},
    replaced=True,
)

# The state holds only one aggregate per perspective and line of business, regardless of cluster size.
AAL_STATE_PARTITIONS = 2


def maintain_plt(
    losses: DataFrame, output: str, interval: str | None = None
) -> StreamingTable:
    """Maintain the period loss table by line of business. Each batch adds to existing keys and inserts new ones."""

    def compute_changes(batch_df: DataFrame, _: TableStore) -> dict[Table, DataFrame]:
        return {PLT: sum_losses(with_millisecond_dates(batch_df), LOB_PLT_KEYS)}

    return start_streaming_table(
        losses.select(*LOB_PLT_KEYS, "loss"),
        PLT,
        output,
        "append",
        interval,
        compute_changes,
    )


def publish_aal(
    losses: Mapping[str, DataFrame],
    output: str,
    simulation: Simulation = STANDARD_RUN,
    lobs: Lobs = STANDARD_LOBS,
    interval: str | None = None,
) -> StreamingTable:
    """Publish the running average annual loss by perspective and line of business after every batch."""
    aal_df = (
        union_tagged(losses, "perspective")
        .groupBy("perspective", "lobname")
        .agg(
            lob_id(lobs).alias("lobid"),
            F.count("*").alias("row_count"),
            (F.sum("loss") / simulation.periods).alias("aal"),
            F.max("file_id").alias("last_file_id"),
        )
    )
    return start_streaming_table(
        aal_df, AAL, output, "complete", interval, state_partitions=AAL_STATE_PARTITIONS
    )


def publish_portfolio_ep(
    losses: DataFrame,
    output: str,
    simulation: Simulation = STANDARD_RUN,
    targets: tuple[int, ...] = RETURN_PERIODS,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingTable:
    """Publish the portfolio's exceedance probability table after every batch.

    The state provides totals for the occurrences and periods that a batch changed. Each period's maximum is derived
    from those totals and its top occurrences; the occurrences table is read only if the maximum remains uncertain.
    """
    if infer_numeric_type(targets) != EP.layout["target"]:
        raise ValueError(
            f"published return periods must be whole numbers, not {targets!r}"
        )
    method = EpMethod(targets)

    def compute_changes(
        batch_df: DataFrame, store: TableStore
    ) -> dict[Table, DataFrame]:
        totals_df = materialize(batch_df)
        occurrences_df = totals_df.filter(~F.col("is_period"))
        period_totals_df = totals_df.filter("is_period")
        sums_df = period_totals_df.select(
            "periodid", zero_if_null("loss").alias("sum_loss")
        )
        top_occurrences_df = update_top_occurrences(
            store.read(PERIODS, keys=period_totals_df.select("periodid")),
            occurrences_df,
        )
        periods_df, uncertain_count = materialize_with_metric(
            top_occurrences_df.join(sums_df, "periodid"), F.count_if(is_max_uncertain())
        )
        if uncertain_count:
            uncertain_df = periods_df.filter(is_max_uncertain()).select(
                *sums_df.columns
            )
            recomputed_df = compute_top_occurrences(
                store.read(
                    OCCURRENCES,
                    pending=occurrences_df,
                    keys=uncertain_df.select("periodid"),
                )
            )
            periods_df = materialize(
                periods_df.filter(~is_max_uncertain()).unionByName(
                    recomputed_df.join(uncertain_df, "periodid")
                )
            )
        curves = build_ranked_curves(store.read(PERIODS, pending=periods_df))
        return {
            OCCURRENCES: occurrences_df,
            PERIODS: periods_df,
            EP: build_ep_table_from_curves(curves, (), simulation, method),
        }

    grouped_losses = filter_rows_with_period(losses).groupingSets(
        [OCCURRENCE, ["periodid"]], *OCCURRENCE
    )
    running_totals_df = grouped_losses.agg(
        (F.grouping("eventid") == 1).alias("is_period"), F.sum("loss").alias("loss")
    )
    return start_streaming_table(
        running_totals_df,
        EP,
        output,
        "update",
        interval,
        compute_changes,
        state_partitions,
    )


def define_match_table(tolerance: float = TOLERANCE) -> Table:
    """Define a table of ground-up loss, gross loss and `match_state` per occurrence. A side with no rows is null."""
    layout = {
        **get_loss_layout(*OCCURRENCE),
        "gu_loss": "double",
        "gr_loss": "double",
        "match_state": "string",
    }

    def reconcile(df: DataFrame) -> DataFrame:
        ground_up = F.sum("gu_loss")
        gross = F.sum("gr_loss")
        match_state = (
            F.when(gross.isNull(), "gu_only")
            .when(ground_up.isNull(), "gr_only")
            .when(gross - ground_up > tolerance, "gross_higher")
            .otherwise("matched")
        )
        return df.groupBy(*OCCURRENCE).agg(ground_up, gross, match_state).toDF(*layout)

    return Table("matches", layout, reconcile)


def match_perspectives(
    ground_up: DataFrame,
    gross: DataFrame,
    output: str,
    tolerance: float = TOLERANCE,
    interval: str | None = None,
) -> StreamingTable:
    """Reconcile the ground-up and gross feeds, flagging unmatched occurrences and inconsistent amounts.

    The feeds are unioned and aggregated rather than joined, so no row has to wait for the other stream.
    """
    match_table = define_match_table(tolerance)
    ground_up_df, gross_df = (
        fill_null_losses(df).select(*OCCURRENCE, F.col("loss").alias(name))
        for name, df in (("gu_loss", ground_up), ("gr_loss", gross))
    )
    combined_df = ground_up_df.unionByName(gross_df, allowMissingColumns=True)
    return start_streaming_table(
        combined_df,
        match_table,
        output,
        "append",
        interval,
        lambda batch_df, _: {match_table: match_table.fold(batch_df)},
    )
