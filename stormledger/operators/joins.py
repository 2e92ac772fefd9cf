"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.functions.casts import get_type_kind
from stormledger.layouts import quoted
from stormledger.operators.tables import make_unique_column_name
from stormledger.session import get_shuffle_partitions
from stormledger.workspace import materialize_with_metric

# Dimensions up to this size are broadcast.
BROADCAST_BYTES = 64 * 2**20

# Approximate row count at which a key is hot. No key outside the top 1,000 can hold 0.1% of the rows.
HOT_KEY_ROWS = 200_000
MOST_HOT_KEYS = 1000
SIGHTINGS_OF_HOT_KEY = 50


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns using null-safe equality. Each key column appears once in the result."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


@dataclass(frozen=True)
class Dimension:
    """The smaller side of a join, materialized and sized once for reuse across joins."""

    rows: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame) -> Dimension:
        variable_width_cols = [
            field.name
            for field in df.schema
            if get_type_kind(field.dataType) in ("text", "other")
        ]
        length_exprs = [
            f"coalesce(octet_length(CAST({quoted(name)} AS STRING)), 0)"
            for name in variable_width_cols
        ]
        row_bytes = " + ".join(
            [str(8 * (1 + len(df.columns) + len(variable_width_cols))), *length_exprs]
        )
        materialized, size_bytes = materialize_with_metric(
            df, F.expr(f"coalesce(sum({row_bytes}), 0)")
        )
        return cls(materialized, size_bytes <= BROADCAST_BYTES)

    def renamed(self, *names: str) -> Dimension:
        return Dimension(self.rows.toDF(*names), self.is_small)

    def join(self, facts: DataFrame, key: str, how: str = "inner") -> DataFrame:
        if self.is_small:
            return facts.join(F.broadcast(self.rows), key, how)
        return _salted_join(facts, self.rows, key, how)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if its estimated size is within `BROADCAST_BYTES`."""
    dimension = Dimension.of(df)
    return F.broadcast(dimension.rows) if dimension.is_small else dimension.rows


def lookup(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join facts to a dimension that has one row per key; `how` is inner, left, left_semi or left_anti.

    The dimension's size determines the strategy. A small one is broadcast to avoid shuffling the facts.
    A large one uses a shuffle join, with the hot keys of the facts salted across all tasks.
    """
    return Dimension.of(dimension).join(facts, key, how)


def _salted_join(
    facts: DataFrame, dimension: DataFrame, key: str, how: str
) -> DataFrame:
    key_hash = F.xxhash64(F.col(key).try_cast(facts.schema[key].dataType))
    sampled_keys = facts.select(key_hash.alias("key")).sample(
        min(1.0, SIGHTINGS_OF_HOT_KEY / HOT_KEY_ROWS), seed=0
    )
    frequent_keys = (
        sampled_keys.groupBy("key")
        .count()
        .filter(F.col("count") >= SIGHTINGS_OF_HOT_KEY)
    )
    hot_key_hashes = [
        row.key for row in frequent_keys.orderBy(F.desc("count")).take(MOST_HOT_KEYS)
    ]
    if not hot_key_hashes:
        return facts.join(dimension, key, how)

    # Salting by input partition also distributes identical rows and is deterministic across task retries.
    num_salts = 4 * get_shuffle_partitions(facts.sparkSession)
    is_hot = key_hash.isin(hot_key_hashes)
    salt_col = make_unique_column_name(facts, "_salt")
    salted_facts = facts.withColumn(
        salt_col, F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )
    salt_values = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    return salted_facts.join(
        dimension.withColumn(salt_col, salt_values), [key, salt_col], how
    ).drop(salt_col)


def sum_losses_by_side(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    sides: tuple[str, str] = ("left", "right"),
) -> DataFrame:
    """Return each side's total loss (`<side>_loss`) and presence flag (`in_<side>`) for every key in either input.

    Equivalent to a full outer join of two aggregates, but computed as one aggregation over their union.
    This needs a single shuffle, pre-aggregates hot keys on the map side, and matches null keys.
    """
    combined = left.select(*keys, "loss", F.lit(True).alias("_is_left")).unionByName(
        right.select(*keys, "loss", F.lit(False).alias("_is_left"))
    )
    side_conditions = dict(zip(sides, (F.col("_is_left"), ~F.col("_is_left"))))
    return combined.groupBy(*keys).agg(
        *(
            F.sum(F.when(condition, F.col("loss"))).alias(f"{side}_loss")
            for side, condition in side_conditions.items()
        ),
        *(
            F.bool_or(condition).alias(f"in_{side}")
            for side, condition in side_conditions.items()
        ),
    )
