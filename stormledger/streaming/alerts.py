"""Streaming alerts for occurrences whose cumulative loss reaches a threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormledger.functions.amounts import total
from stormledger.layouts import get_loss_layout
from stormledger.operators.joins import join_on_keys
from stormledger.operators.losses import OCCURRENCE
from stormledger.sources.store import TableStore, Table
from stormledger.streaming.runner import StreamingTable, start_streaming_table
from stormledger.workspace import materialize

ALERT_THRESHOLD = 100_000.0

ALERTS = Table(
    "alerts",
    {
        **get_loss_layout(*OCCURRENCE),
        "alert_file_id": "bigint",
        "loss_at_alert": "double",
    },
)


def raise_large_loss_alerts(
    losses: DataFrame,
    output: str,
    threshold: float = ALERT_THRESHOLD,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingTable:
    """Log one alert per occurrence, at the first file where its cumulative loss reaches the threshold.

    Files must arrive complete and in ascending `file_id` order. Later rows never duplicate or retract an alert.
    Totals are kept in Spark's state store, so a batch looks up only its own occurrences and reads only the alert log.
    """

    def compute_changes(
        batch_df: DataFrame, store: TableStore
    ) -> dict[Table, DataFrame]:
        crossings_df = _find_first_threshold_crossings(materialize(batch_df), threshold)
        return {
            ALERTS: join_on_keys(crossings_df, store.read(ALERTS), OCCURRENCE, "anti")
        }

    grouped_losses = losses.groupingSets(
        [[*OCCURRENCE, "file_id"], OCCURRENCE], *OCCURRENCE, "file_id"
    )
    totals_df = grouped_losses.agg(total("loss").alias("loss"))
    return start_streaming_table(
        totals_df, ALERTS, output, "update", interval, compute_changes, state_partitions
    )


def _find_first_threshold_crossings(
    totals_df: DataFrame, threshold: float
) -> DataFrame:
    """Find the first file in a batch where each occurrence's cumulative loss is at or above the threshold.

    Each occurrence has one subtotal per file in the batch, plus an overall total with a null `file_id`.
    Its cumulative loss at a file is the overall total minus the subtotals of later files.
    """
    window = Window.partitionBy(*OCCURRENCE).orderBy(F.desc_nulls_first("file_id"))
    signed_loss = F.when(F.isnull("file_id"), F.col("loss")).otherwise(-F.col("loss"))
    cumulative_df = totals_df.withColumn(
        "running",
        F.sum(signed_loss).over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    return (
        cumulative_df.filter(F.col("running") >= threshold)
        .groupBy(*OCCURRENCE)
        .agg(
            F.min("file_id").alias("alert_file_id"),
            F.min_by("running", "file_id").alias("loss_at_alert"),
        )
    )
