"""Write a file stream to a `TableStore`.

Spark's checkpoint tracks the files read by each batch and replays interrupted batches. The store
idempotently writes batch n as commit n. Together they guarantee exactly-once processing of every file.

No watermarks are used: simulated dates are unrelated to arrival time, so no row is dropped as late.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stormledger.session import session_settings, get_shuffle_partitions
from stormledger.sources.store import TableStore, Table

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"

# State grows with the results, so keep it on disk in RocksDB and use changelog checkpointing.
STATE_SETTINGS = {
    STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = threading.Lock()

BatchChangesFn = Callable[[DataFrame, TableStore], Mapping[Table, DataFrame]]


@dataclass(frozen=True)
class StreamingTable:
    """A stored table and the streaming query that updates it."""

    query: StreamingQuery
    store: TableStore
    table: Table

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.store.read(self.table)

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the table."""
        self.query.awaitTermination()
        return self.read()


def open_store(spark: SparkSession, output: str) -> TableStore:
    """Open the table store in a stream's output folder. Any application can read from it."""
    return TableStore(spark, f"{output}/tables")


def start_streaming_table(
    stream_df: DataFrame,
    table: Table,
    output: str,
    output_mode: str,
    interval: str | None,
    compute_changes: BatchChangesFn | None = None,
    state_partitions: int | None = None,
) -> StreamingTable:
    """Start a query that writes one commit per batch under `output`, resuming from any existing checkpoint.

    Each batch is committed as is unless `compute_changes` is given. With a trigger `interval`, such as
    "1 minute", the query runs until stopped; otherwise it processes the available files and terminates.
    `state_partitions` defaults to the session's shuffle partition count and is fixed on the first run.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = open_store(batch_df.sparkSession, output)
        expected_id = store.next_step()
        if batch_id == expected_id:
            store.commit(
                compute_changes(batch_df, store)
                if compute_changes
                else {table: batch_df}
            )
        elif batch_id == expected_id - 1:
            # This batch was committed just before a restart. It must still run so that Spark updates its state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"the checkpoint is at batch {batch_id} but the tables in {output} expect {expected_id}"
            )

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{output}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    # A query copies the session configuration when it starts.
    with _query_start_lock, session_settings(
        spark, _build_state_settings(spark, state_partitions)
    ):
        return StreamingTable(
            writer.foreachBatch(process_batch).start(), open_store(spark, output), table
        )


def _build_state_settings(
    spark: SparkSession, num_partitions: int | None
) -> dict[str, str]:
    provider_settings = {} if spark.conf.get(STATE_PROVIDER, None) else STATE_SETTINGS
    return {
        **provider_settings,
        "spark.sql.shuffle.partitions": str(
            num_partitions or get_shuffle_partitions(spark)
        ),
    }
