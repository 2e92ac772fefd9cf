"""Weighted source interleaving with proportionally fair (Pfair) scheduling, using only built-in Spark functions.

Each source is shuffled and split into blocks, and `pfair` assigns each slot to the released block with the
earliest deadline. The schedule's period is the sum of the integer weights, so at most one period is
computed; each document's position then follows from arithmetic and a single lookup join.

Sources stay in DataFrames regardless of their number. Only the distinct weights are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, NumericType, StringType

from stormledger.functions.literals import typed_literal, create_literal_df
from stormledger.layouts import quoted
from stormledger.llm.expressions import int_div
from stormledger.llm.pfair import Stream, earliest_deadline_first
from stormledger.llm.reshuffling import permute_index
from stormledger.operators.joins import lookup
from stormledger.operators.ordering import number_rows
from stormledger.operators.tables import make_unique_column_name
from stormledger.session import get_shuffle_partitions
from stormledger.workspace import materialize, materialize_with_metric

# Maximum denominator used to represent shares, close to the limit of a bigint.
WEIGHT_PARTS = 10**18
# A source repeated for more epochs than this is split across several tasks.
EPOCHS_PER_TASK = 64
# Skew threshold: a hash range this many rows above its expected size indicates a hot id.
CROWD_ROWS = 100_000


@dataclass(frozen=True)
class Mixture:
    """Relative weights by source (None is the null source). Unlisted sources are pooled with total weight `others`."""

    weights: Mapping[str | None, float]
    others: float = 0

    def __post_init__(self) -> None:
        _validate_weights([*self.weights.values(), self.others])


def tempered_mixture(
    docs: DataFrame, exponent: float = 0.7, digits: int = 2
) -> DataFrame:
    """Return a `weight` per `source`: its row count raised to `exponent` (1 is proportional, 0 is uniform).

    Weights are rounded to `digits` significant digits. Two digits give at most 90 distinct weights per order
    of magnitude, regardless of the number of sources.
    """
    weight = _round_significant(F.pow(F.count("*"), exponent), digits)
    return docs.groupBy(F.col("source").cast("string").alias("source")).agg(
        weight.alias("weight")
    )


def mixture_by_tokens(
    docs: DataFrame, shares: Mixture | DataFrame, token_count: Column, digits: int = 3
) -> DataFrame:
    """Return the `weight` per `source` that achieves the target `shares` by token count rather than row count.

    Each weight is the share divided by the mean document length, rounded to `digits` significant digits. Shares
    hold over full epochs of a source, and on average within an epoch. Null and negative lengths count as 0, and
    sources with no tokens or no share are omitted. Sources pooled under `others` split that share by token count.
    """
    source_key, weights = _resolve_source_weights(docs, shares)
    doc_length = F.greatest(token_count.cast("double"), F.lit(0.0))
    source_sizes = (
        docs.select(
            source_key,
            F.col("source").cast("string").alias("name"),
            doc_length.alias("tokens"),
        )
        .groupBy("source", "name")
        .agg(F.count("*").alias("rows"), F.sum("tokens").alias("tokens"))
    )
    totals = (
        source_sizes.groupBy("source")
        .agg(F.sum("tokens").alias("total"))
        .filter("total > 0")
        .join(weights, "source")
    )
    weight = _round_significant(
        F.col("weight") * F.col("rows") / F.col("total"), digits
    )
    weighted_sources = source_sizes.join(totals.filter(F.col("weight") != 0), "source")
    return weighted_sources.select(
        F.col("name").alias("source"), weight.alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    mixture: Mixture | DataFrame,
    block_rows: int = 8,
    slots: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Interleave sources into a stream of `slots` blocks, one row per document occurrence. Sort by `position` to read.

    Adds `position` (zero-based, contiguous), `slot`, the source's `block` with its `release` and `deadline`,
    `epoch` (the number of earlier occurrences of the document) and the source's `target_weight`. An exhausted
    source is reshuffled and repeated. By default the stream runs until the last document's deadline, so none
    is omitted. Input columns that collide with these names are renamed to `input_<name>`.
    Deadline ties are broken by higher source weight, then by source name.

    `mixture` may be a DataFrame of `source` and `weight`; duplicate sources use their maximum weight.
    Sources with a zero, null or missing weight are excluded, and the weight of an empty source is redistributed.
    Document text is not required. Duplicate rows are treated as separate documents; rows with equal or null ids
    are ordered by their other columns. Large sources and hot ids are split across tasks to avoid skew.
    """
    if block_rows < 1:
        raise ValueError(f"block_rows must be positive, not {block_rows}")
    names = ("cell", "place", "first_epoch", "rank", "repeat", "turn", "slot_in_period")
    temp_cols = cell, cell_info, first_epoch, rank, epoch, turn, slot_in_period = [
        make_unique_column_name(docs, n) for n in names
    ]
    lane, member, source_size, cell_offset = (
        F.col(cell_info)[field] for field in ("lane", "member", "size", "before")
    )

    source, weights = _resolve_source_weights(docs, mixture)
    order = [
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1),
        *_sortable_columns(docs),
    ]
    docs_with_cell, cells = _partition_into_cells(docs, source, order, cell)
    stream, cell_lookup = _assign_sources_to_lanes(cells, weights, block_rows, slots)

    num_blocks = stream.released_before(F.lit(stream.slots), lane)
    last_epoch = int_div(num_blocks * block_rows - 1, source_size)
    task_epochs = F.sequence(
        first_epoch, F.least(F.col(first_epoch) + EPOCHS_PER_TASK - 1, last_epoch)
    )
    initial_rank = cell_offset + F.col(rank)
    epoch_key = F.xxhash64(F.lit(seed), lane, member, epoch)
    rank_in_epoch = F.when(F.col(epoch) == 0, initial_rank).otherwise(
        permute_index(initial_rank, source_size, epoch_key)
    )
    occurrences = (
        lookup(docs_with_cell, cell_lookup.toDF(cell, cell_info), cell)
        .filter(num_blocks > 0)
        .withColumn(
            first_epoch,
            F.explode(F.sequence(F.lit(0), last_epoch, F.lit(EPOCHS_PER_TASK))),
        )
        .withColumn(
            rank,
            F.row_number().over(Window.partitionBy(cell, first_epoch).orderBy(*order))
            - 1,
        )
        .withColumn(epoch, F.explode(task_epochs))
        # Use explode because Catalyst inlines projected expressions into filters, but never generator output.
        .withColumn(rank, F.explode(F.array(rank_in_epoch)))
    )

    source_offset = F.col(epoch) * source_size + F.col(rank)
    block = int_div(source_offset, block_rows)
    quota = stream.quota_of(lane)
    with_turn = occurrences.withColumn(
        turn, stream.turn(block % quota * stream.members_of(lane) + member, lane)
    )
    scheduled = lookup(
        with_turn,
        earliest_deadline_first(docs.sparkSession, stream).toDF(turn, slot_in_period),
        turn,
    )
    slot = int_div(block, quota) * stream.period + F.col(slot_in_period)
    output_cols = {
        "position": slot * block_rows + source_offset % block_rows,
        "slot": slot,
        "block": block,
        "release": stream.release(block, lane),
        "deadline": stream.deadline(block, lane),
        "epoch": F.col(epoch),
        "target_weight": quota / stream.period,
    }
    renames = {
        name: make_unique_column_name(docs, f"input_{name}")
        for name in docs.columns
        if name.lower() in output_cols
    }
    return (
        scheduled.filter(slot < stream.slots)
        .withColumnsRenamed(renames)
        .withColumns(output_cols)
        .drop(*temp_cols)
    )


def to_integer_weights(
    weights: Sequence[float], member_counts: Sequence[int] | None = None
) -> list[int]:
    """Scale `weights` to the smallest integers in the same ratio. `member_counts` is the number of sources per weight."""
    rationals = [Fraction(str(weight)) for weight in weights]
    if not any(rationals):
        return [0] * len(rationals)
    total = sum(
        weight * count
        for weight, count in zip(
            rationals, member_counts or [1] * len(rationals), strict=True
        )
    )
    shares = [weight / total for weight in rationals]
    scale = min(math.lcm(*(share.denominator for share in shares)), WEIGHT_PARTS)
    quotas = [max(round(share * scale), 1) if share else 0 for share in shares]
    common_divisor = math.gcd(*quotas)
    return [quota // common_divisor for quota in quotas]


def _round_significant(weight: Column, digits: int) -> Column:
    if digits < 1:
        raise ValueError(f"digits must be positive, not {digits}")
    return F.format_string(f"%.{digits - 1}e", weight).cast("double")


def _validate_weights(weights: Iterable[float]) -> None:
    if not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("weights must be finite and not negative")


def _resolve_source_weights(
    docs: DataFrame, mixture: Mixture | DataFrame
) -> tuple[Column, DataFrame]:
    """Return a non-null join key for each row's source, and a DataFrame with the `weight` of each `source` key."""
    source_name = F.col("source").cast("string")

    def build_source_key(is_other: Column) -> Column:
        return F.struct(
            is_other.alias("is_other"), F.when(~is_other, source_name).alias("name")
        ).alias("source")

    if isinstance(mixture, DataFrame):
        max_weight = F.max(F.col("weight").cast("double")).alias("weight")
        return build_source_key(F.lit(False)), mixture.groupBy(
            build_source_key(F.lit(False))
        ).agg(max_weight)
    rows = [
        *((source, weight, False) for source, weight in mixture.weights.items()),
        (None, mixture.others, True),
    ]
    weights = create_literal_df(
        docs.sparkSession,
        rows,
        {"source": "string", "weight": "double", "is_other": "boolean"},
    )
    listed_sources = [source for source in mixture.weights if source is not None]
    is_listed = F.when(source_name.isNull(), None in mixture.weights).otherwise(
        source_name.isin(listed_sources)
    )
    return build_source_key(~is_listed), weights.select(
        build_source_key(F.col("is_other")), "weight"
    )


def _partition_into_cells(
    docs: DataFrame, source: Column, order: list[Column], name: str
) -> tuple[DataFrame, DataFrame]:
    """Partition each source into cells: consecutive ranges of `order`, whose first sort key is a 63-bit hash.

    Returns the rows with their cell in column `name`, and a DataFrame of each `cell`, its row offset (`before`)
    and its source's `size`. Uses fixed hash ranges to avoid a sort, falling back to range partitioning on skew.
    """
    range_bits = (4 * get_shuffle_partitions(docs.sparkSession)).bit_length()

    def compute_cell_stats(df: DataFrame) -> DataFrame:
        source_window = Window.partitionBy("cell.source")
        cells = df.groupBy(F.col(name).alias("cell")).count()
        cell_offset = F.sum("count").over(source_window.orderBy("cell.part")) - F.col(
            "count"
        )
        return cells.withColumns(
            {"before": cell_offset, "size": F.sum("count").over(source_window)}
        )

    hashed = docs.withColumn(
        name, F.struct(source, F.shiftright(order[0], 63 - range_bits).alias("part"))
    )
    is_skewed = F.col("count") > F.shiftright("size", range_bits) + CROWD_ROWS
    cells, skewed_count = materialize_with_metric(
        compute_cell_stats(hashed), F.count_if(is_skewed)
    )
    if not skewed_count:
        return hashed, cells
    # The input partition id breaks ties between identical rows and is stable across task retries.
    repartitioned = docs.withColumn(name, F.spark_partition_id()).repartitionByRange(
        2**range_bits, source, *order, name
    )
    materialized = materialize(
        repartitioned.withColumn(
            name, F.struct(source, F.spark_partition_id().alias("part"))
        )
    )
    return materialized, materialize(compute_cell_stats(materialized))


def _assign_sources_to_lanes(
    cells: DataFrame, weights: DataFrame, block_rows: int, slots: int | None
) -> tuple[Stream, DataFrame]:
    """Return the stream and, per scheduled cell, its source's `lane`, `member` and `size` and its offset `before`."""
    cells = cells.withColumn("source", F.col("cell.source"))
    weighted_sources = cells.filter(F.col("before") == 0).join(
        weights.filter(F.col("weight") != 0), "source"
    )
    sources, source_count = materialize_with_metric(
        weighted_sources.select("source", "size", "weight"), F.count("*")
    )
    lane_stats = sources.groupBy("weight").agg(
        F.count("*").alias("members"), F.max("size").alias("largest")
    )
    lanes = sorted(lane_stats.collect(), reverse=True)
    lane_weights = [lane.weight for lane in lanes]
    member_counts = [lane.members for lane in lanes]
    _validate_weights(lane_weights)

    stream = Stream(
        to_integer_weights(lane_weights, member_counts), member_counts, slots or 0
    )
    if slots is None:
        block_counts = [_ceil_div(lane.largest, block_rows) for lane in lanes]
        last_deadlines = [
            _ceil_div(count * stream.period, quota)
            for count, quota in zip(block_counts, stream.quotas)
        ]
        stream = replace(stream, slots=max(last_deadlines, default=0))

    lane = (
        F.array_position(
            typed_literal(lane_weights, "array<double>"), F.col("weight")
        ).cast("int")
        - 1
    )
    numbered_sources = number_rows(
        sources, ["source"], ["weight"], largest_group=source_count
    )
    lane_assignments = numbered_sources.select(
        "source", lane.alias("lane"), (F.col("row_no") - 1).alias("member")
    )
    return stream, cells.join(lane_assignments, "source").select(
        "cell", F.struct("lane", "member", "size", "before")
    )


def _sortable_columns(docs: DataFrame) -> list[Column]:
    names = [name.lower() for name in docs.columns]
    sortable_types = (BinaryType, BooleanType, NumericType, StringType)
    fields = [
        field for field in docs.schema if isinstance(field.dataType, sortable_types)
    ]
    return [
        F.col(quoted(field.name))
        for field in fields
        if names.count(field.name.lower()) == 1
    ]


def _ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)
