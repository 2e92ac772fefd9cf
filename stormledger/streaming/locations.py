"""Maintain current insured values from a change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.operators.location_changes import (
    VERSION_SCHEMA,
    changes_to_versions,
    latest_versions,
)
from stormledger.sources.store import TableStore, Table
from stormledger.streaming.runner import StreamingTable, start_streaming_table


def _get_latest_values(versions: DataFrame) -> DataFrame:
    return latest_versions(versions, F.sum("change_count").alias("change_count"))


LATEST_VALUES = Table(
    "latest_values", {**VERSION_SCHEMA, "change_count": "bigint"}, _get_latest_values
)


def stream_location_changes(
    feed_df: DataFrame,
    output: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingTable:
    """Maintain each location's latest values and change count, handling late and duplicate changes.

    The state tracks the first and last batch time of each change, and a change is counted only in its first batch.
    Unlike `dropDuplicates`, this aggregation combines duplicates before the shuffle.
    """
    versions_df = changes_to_versions(feed_df).withColumn(
        "batch_time", F.current_timestamp()
    )
    deduplicated_df = versions_df.groupBy(*VERSION_SCHEMA).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )

    def compute_changes(batch_df: DataFrame, _: TableStore) -> dict[Table, DataFrame]:
        return {
            LATEST_VALUES: _get_latest_values(
                batch_df.filter("is_new").withColumn("change_count", F.lit(1))
            )
        }

    return start_streaming_table(
        deduplicated_df,
        LATEST_VALUES,
        output,
        "update",
        interval,
        compute_changes,
        state_partitions,
    )
