"""Proportionate-fair (Pfair) scheduling of blocks from weighted sources, using only built-in Spark functions.

For a source with weight w, block k (zero-based) is released at slot floor(k / w) and is due before slot
ceil((k + 1) / w). Each slot is assigned to the released block with the earliest deadline. Every block is
then scheduled within its window, so after any number of slots each source is less than one block from
its target share (Baruah, Cohen, Plaxton and Varvel, 1996).

Although the algorithm looks sequential, the slots can be split into independently scheduled frames:
the weights determine the backlog size at every slot, and those sizes determine which blocks are pending.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormledger.functions.literals import typed_literal
from stormledger.llm.expressions import array_sum, indices, let, int_div
from stormledger.session import get_shuffle_partitions

FRAME_SLOTS = 1024


@dataclass(frozen=True)
class Stream:
    """The number of slots to schedule and the weighted sources that share them.

    Sources of equal weight form a lane and are served round-robin within it. Lane i has `members[i]` sources,
    each with positive integer weight `quotas[i]`. Ties are broken by lowest lane index, then lowest member index.
    """

    quotas: Sequence[int]
    members: Sequence[int]
    slots: int

    @property
    def period(self) -> int:
        """The number of slots after which the schedule repeats."""
        return sum(
            quota * members
            for quota, members in zip(self.quotas, self.members, strict=True)
        )

    def quota_of(self, lane: Column) -> Column:
        return F.get(typed_literal(list(self.quotas), "array<bigint>"), lane)

    def members_of(self, lane: Column) -> Column:
        return F.get(typed_literal(list(self.members), "array<bigint>"), lane)

    def release(self, block: Column, lane: Column) -> Column:
        return int_div(self._widened(block) * self.period, self.quota_of(lane))

    def deadline(self, block: Column, lane: Column) -> Column:
        return (
            int_div(self._widened(block + 1) * self.period - 1, self.quota_of(lane)) + 1
        )

    def due_by(self, slot: Column, lane: Column) -> Column:
        """Return the number of blocks per source that must be served before `slot`."""
        return int_div(self._widened(slot) * self.quota_of(lane), self.period)

    def released_before(self, slot: Column, lane: Column) -> Column:
        """Return the number of blocks per source that are eligible to be served before `slot`."""
        return int_div(
            self._widened(slot) * self.quota_of(lane) + (self.period - 1), self.period
        )

    def turn(self, num_served: Column, lane: Column) -> Column:
        """Encode a lane and its served count within the period as one integer identifying its next block."""
        return num_served * len(self.quotas) + lane

    def _widened(self, count: Column) -> Column:
        return count.cast(
            "bigint" if (self.slots + 2) * self.period < 2**63 else "decimal(19,0)"
        )


def earliest_deadline_first(
    spark: SparkSession, stream: Stream, frame_slots: int = FRAME_SLOTS
) -> DataFrame:
    """Return the `turn` assigned to each `slot`, for one period or until the stream ends.

    The schedule does not depend on `frame_slots`.
    """
    end_slot = min(stream.slots, stream.period)

    def build_head(num_served: Column, lane: Column) -> Column:
        block = int_div(num_served, stream.members_of(lane))
        window = stream.release(block, lane).alias("release"), stream.deadline(
            block, lane
        ).alias("deadline")
        return F.struct(num_served.alias("served"), *window)

    def schedule_slot(state: Column, slot: Column) -> Column:
        heads = state["heads"]

        def serve_lane(selected: Column) -> Column:
            next_heads = F.transform(
                heads,
                lambda h, lane: F.when(
                    lane == selected, build_head(h["served"] + 1, lane)
                ).otherwise(h),
            )
            # Appending to a string is a single bulk copy, whereas an array is copied element by element.
            turns = F.concat_ws(
                ",",
                state["turns"],
                stream.turn(F.get(heads, selected)["served"], selected),
            )
            return F.struct(next_heads.alias("heads"), turns.alias("turns"))

        deadlines = F.transform(
            heads, lambda h: F.when(h["release"] <= slot, h["deadline"])
        )
        return let(
            let(
                deadlines,
                lambda arr: F.array_position(arr, F.array_min(arr)).cast("int") - 1,
            ),
            serve_lane,
        )

    initial_state = F.struct(
        F.transform("served", build_head).alias("heads"),
        F.lit(None).cast("string").alias("turns"),
    )
    final_state = F.aggregate(
        F.sequence("start", F.least(F.col("start") + frame_slots, F.lit(end_slot)) - 1),
        initial_state,
        schedule_slot,
    )
    frames_df = _count_served_before_frames(spark, stream, end_slot, frame_slots)
    turns_df = frames_df.select(
        "start",
        F.posexplode(F.split(final_state["turns"], ",")).alias("offset", "turn"),
    )
    return turns_df.select(
        F.col("turn").cast("bigint"), (F.col("start") + F.col("offset")).alias("slot")
    )


def _count_served_before_frames(
    spark: SparkSession, stream: Stream, end_slot: int, frame_slots: int
) -> DataFrame:
    """Return each frame's `start` slot and the number of blocks `served` per lane before it.

    Each slot serves the earliest deadline, so the pending blocks are those with the latest deadlines, subject
    to a capacity constraint: a pending block and all those released no later must fit within its `room`.
    """
    capacities = F.col("rooms")

    def deduct_pending(state: Column, lane: Column) -> Column:
        def shares_capacity(other: Column) -> Column:
            return F.get(capacities, other) >= F.get(capacities, lane)

        def reserve_capacity(count: Column) -> Column:
            remaining = F.transform(
                state["free"],
                lambda n, other: n - count * shares_capacity(other).cast("int"),
            )
            served = F.transform(
                state["served"],
                lambda n, other: n - count * (other == lane).cast("int"),
            )
            return F.struct(remaining.alias("free"), served.alias("served"))

        available = F.array_min(
            F.transform(
                state["free"], lambda n, other: F.when(shares_capacity(other), n)
            )
        )
        return let(F.least(stream.members_of(lane), available), reserve_capacity)

    released = F.transform(
        capacities,
        lambda _, lane: _count_released_in_lane(stream, F.col("start"), lane),
    )
    initial_state = F.struct(capacities.alias("free"), released.alias("served"))
    num_partitions = min(get_shuffle_partitions(spark), end_slot // frame_slots + 1)
    blocks_df = _open_blocks(
        spark.range(0, end_slot, frame_slots, num_partitions).toDF("start"),
        stream,
        frame_slots,
    )
    by_frame = blocks_df.repartition(num_partitions, "start").groupBy("start")
    frames_df = by_frame.agg(
        F.sort_array(F.collect_list(F.struct("lane", "room")))["room"].alias("rooms"),
        F.sort_array(F.collect_list(F.struct("deadline", "lane")), asc=False)[
            "lane"
        ].alias("latest_first"),
    )
    return frames_df.select(
        "start",
        F.aggregate("latest_first", initial_state, deduct_pending)["served"].alias(
            "served"
        ),
    )


def _open_blocks(frames_df: DataFrame, stream: Stream, frame_slots: int) -> DataFrame:
    """Return the next block due in each lane at each frame start, with its backlog capacity (`room`).

    The capacity is the minimum backlog since the block's release, or 0 if it has not been released yet.
    """
    start = F.col("start")
    lanes = indices(F.lit(len(stream.quotas)))

    def count_backlog(slot: Column) -> Column:
        return (
            array_sum(
                F.transform(
                    lanes, lambda lane: _count_released_in_lane(stream, slot, lane)
                )
            )
            - slot
        )

    def build_block(backlogs: Column, lane: Column) -> Column:
        block = stream.due_by(start, lane)
        age = F.least(start - stream.release(block, lane), F.lit(frame_slots)).cast(
            "int"
        )
        deadline = stream.deadline(block, lane)
        min_backlog = F.array_min(F.slice(backlogs, 1, age))
        return F.struct(
            lane.alias("lane"),
            block.alias("block"),
            deadline.alias("deadline"),
            min_backlog.alias("least"),
        )

    recent_backlogs = F.transform(
        F.sequence(start, F.greatest(start - frame_slots + 1, F.lit(0))), count_backlog
    )
    blocks = let(
        recent_backlogs,
        lambda backlogs: F.transform(lanes, lambda lane: build_block(backlogs, lane)),
    )
    min_since_release = F.min("least").over(
        Window.partitionBy("lane", "block").orderBy("start")
    )
    return frames_df.select("start", F.inline(blocks)).withColumn(
        "room", F.coalesce(min_since_release, F.lit(0))
    )


def _count_released_in_lane(stream: Stream, slot: Column, lane: Column) -> Column:
    return stream.members_of(lane) * stream.released_before(slot, lane)
