"""Row numbers, lag/lead values and running sums for groups that are too large for one task.

A window with no partition key, or a low-cardinality one, sorts each large group in a single task.
These operators split a group into contiguous partitions and process them independently. Only one
summary row per partition is combined to compute the partition offsets. The partition count depends
on the number of shuffle partitions, not on the data.

`scope` lists the grouping columns. If it is empty, the whole table is one group.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormledger.functions.amounts import zero_if_null, total
from stormledger.functions.literals import typed_literal
from stormledger.operators.joins import broadcast_if_small, join_on_keys
from stormledger.session import get_shuffle_partitions
from stormledger.workspace import materialize, materialize_with_metric

Order = Sequence[Column | str]

# Groups known to have at most this many rows are not worth splitting across tasks.
ROWS_IN_ONE_TASK = 1_000_000
SMALLEST_BLOCK = 256

# `monotonically_increasing_id` starts each partition's IDs at a multiple of this value.
IDS_PER_PARTITION = 2**33


def sort_by_sums(df: DataFrame, order: Order) -> DataFrame:
    """Materialize a DataFrame, then sort it by columns that hold floating-point sums.

    A task retried after executor loss can add values in a different order. That can change the last digit
    of a sum and move its row to another range partition, duplicating or dropping it. Materializing first
    prevents this and also avoids recomputing the sums when the sort samples its input.
    """
    return materialize(df).orderBy(*order)


def rank_by_sums(df: DataFrame, order: Order, scope: Sequence[str] = ()) -> DataFrame:
    """Apply `number_rows` ordered by floating-point sums, materializing them first as in `sort_by_sums`."""
    materialized, row_count = materialize_with_metric(df, F.count("*"))
    return number_rows(materialized, order, scope, largest_group=row_count)


def fits_one_task(largest_group: int | None) -> bool:
    """Return whether all groups are known to be small enough for a standard window function."""
    return largest_group is not None and largest_group <= ROWS_IN_ONE_TASK


def number_rows(
    df: DataFrame,
    order: Order,
    scope: Sequence[str] = (),
    largest_group: int | None = None,
) -> DataFrame:
    """Add `row_no`, a consecutive 1-based row number within each group, and `row_total`, the group size.

    End `order` with a unique tie-breaker to make numbering deterministic and spread long runs of equal
    values across tasks. If `scope` is empty, the result preserves the sort order. `largest_group` is
    an optional measured upper bound on group size.
    """
    if scope and fits_one_task(largest_group):
        group_window = Window.partitionBy(*scope).orderBy(*order)
        group_size = F.count("*").over(
            group_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        return df.withColumns(
            {
                "row_no": F.row_number().over(group_window).cast("bigint"),
                "row_total": group_size,
            }
        )

    position_columns = {
        "_part": F.spark_partition_id(),
        "_index": F.monotonically_increasing_id() % IDS_PER_PARTITION,
    }
    partitioned = materialize(df.orderBy(*scope, *order).withColumns(position_columns))
    partition_stats = partitioned.groupBy(*scope, "_part").agg(
        F.count("*").alias("_amount"), F.min("_index").alias("_first")
    )
    row_no = F.col("_before") + F.col("_index") - (F.col("_first") if scope else 0) + 1
    numbered = _with_prefix_sums(partitioned, partition_stats, scope).withColumns(
        {"row_no": row_no, "row_total": F.col("_overall")}
    )
    return numbered.drop("_part", "_index", "_first", "_amount", "_before", "_overall")


def with_adjacent_value(
    numbered: DataFrame, column: str, offset: int, name: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Add a column's lag (offset -1) or lead (offset 1) to `number_rows` output, or null if there is no such row."""
    if offset not in (-1, 1):
        raise ValueError(f"a neighbour's offset is -1 or 1, not {offset}")
    block_size = _block_size(numbered)
    source_block = block_index(F.col("row_no"), block_size)
    target_block = block_index(F.col("row_no") - offset, block_size)
    # Replicate each boundary row into the adjacent block that needs its value.
    block_ids = F.when(source_block == target_block, F.array(source_block)).otherwise(
        F.array(source_block, target_block)
    )
    block_window = Window.partitionBy(*scope, "_part").orderBy("row_no")
    replicated = numbered.withColumn("_part", F.explode(block_ids)).withColumn(
        name, F.lead(column, offset).over(block_window)
    )
    return replicated.filter(F.col("_part") == source_block).drop("_part")


def with_delta(
    numbered: DataFrame, column: str, name: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Add a column's difference from the previous row to `number_rows` output, or 0 if either value is missing."""
    lagged = with_adjacent_value(numbered, column, -1, "_previous", scope)
    return lagged.withColumn(
        name, zero_if_null(F.col(column) - F.col("_previous"))
    ).drop("_previous")


def with_running_sum(
    numbered: DataFrame, column: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Add a column's running sum (excluding the current row) and group total to `number_rows` output.

    The new columns are `<column>_before` and `<column>_overall`. Nulls count as 0.
    """
    blocks = numbered.withColumn(
        "_part", block_index(F.col("row_no"), _block_size(numbered)).cast("int")
    )
    block_sums = blocks.groupBy(*scope, "_part").agg(total(column).alias("_amount"))
    preceding_window = (
        Window.partitionBy(*scope, "_part")
        .orderBy("row_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_sums = _with_prefix_sums(blocks, block_sums, scope).withColumns(
        {
            f"{column}_before": F.col("_before")
            + zero_if_null(F.sum(column).over(preceding_window)),
            f"{column}_overall": F.col("_overall"),
        }
    )
    return running_sums.drop("_part", "_amount", "_before", "_overall")


def renumber_without_gaps(df: DataFrame, position: str) -> DataFrame:
    """Number rows like `number_rows` without a global sort. `position` must be unique and positive, with few gaps."""
    max_position = df.agg(zero_if_null(F.max(position))).first()[0]
    numbered_with_gaps = df.withColumns(
        {"row_no": F.col(position), "row_total": F.lit(max_position), "_one": F.lit(1)}
    )
    running_counts = with_running_sum(numbered_with_gaps, "_one")
    renumbered = running_counts.withColumns(
        {"row_no": F.col("_one_before") + 1, "row_total": F.col("_one_overall")}
    )
    return renumbered.drop("_one", "_one_before", "_one_overall")


def block_index(position: Column, size: Column | int) -> Column:
    """Return the 0-based block index of a 1-based position, with `size` positions per block."""
    return F.call_function("div", position - 1, F.lit(size))


def _block_size(numbered: DataFrame) -> Column:
    max_blocks = 4 * get_shuffle_partitions(numbered.sparkSession)
    return F.expr(f"greatest(ceil(row_total / {max_blocks}), {SMALLEST_BLOCK})")


def _with_prefix_sums(
    df: DataFrame, summary: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Add the summary's `_amount` summed over the group's preceding partitions (`_before`) and all of them (`_overall`)."""
    if scope:
        group_window = Window.partitionBy(*scope)
        preceding_window = group_window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1
        )
        offsets = summary.withColumns(
            {
                "_before": zero_if_null(F.sum("_amount").over(preceding_window)),
                "_overall": F.sum("_amount").over(group_window),
            }
        )
        return join_on_keys(df, broadcast_if_small(offsets), [*scope, "_part"], "left")

    partition_totals = dict(summary.select("_part", "_amount").collect())
    ordered_totals = (
        partition_totals.get(partition_id, 0)
        for partition_id in range(max(partition_totals, default=0) + 1)
    )
    prefix_sums = typed_literal(
        list(accumulate(ordered_totals, initial=0)),
        f"array<{dict(summary.dtypes)['_amount']}>",
    )
    return df.withColumns(
        {
            "_before": F.get(prefix_sums, "_part"),
            "_overall": F.element_at(prefix_sums, -1),
        }
    )
