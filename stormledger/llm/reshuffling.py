"""A random order that every row works out for itself, by swap-or-not (Hoang, Morris and Rogaway, 2012).

Each step pairs the places whose sum is a random pivot, and tosses one coin per pair for whether the two swap.
Any such step is a permutation, whatever the number of places, so rows are reordered without being sorted or moved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stormledger.llm.expressions import let

# A place sits out all swaps about once in 2 ** SWAPS times.
SHUFFLE_ROUNDS = 24


def permute_index(place: Column, size: Column, key: Column) -> Column:
    """Where a `place` from 0 to `size` - 1 goes in the order that `key` stands for. No two go to the same."""

    def swap_or_not(at: Column, step: Column) -> Column:
        partner = F.pmod(F.shiftrightunsigned(F.xxhash64(step), 1) - at, size)
        return F.when(F.xxhash64(step, F.greatest(at, partner)) < 0, partner).otherwise(
            at
        )

    # The steps are numbered on from a hash of the key, which is thus worked out only once.
    steps = let(
        F.shiftright(F.xxhash64(key), 1),
        lambda first: F.sequence(first, first + SHUFFLE_ROUNDS - 1),
    )
    return F.aggregate(steps, place.cast("bigint"), swap_or_not)
