"""Tests for joins that select a strategy based on measured input size."""

from __future__ import annotations

import pytest

from stormledger.operators import joins
from stormledger.operators.joins import (
    broadcast_if_small,
    join_on_keys,
    lookup,
    sum_losses_by_side,
)
from stormledger.session import session_settings
from tests.support import (
    assert_same_rows,
    get_max_partition_fraction,
    get_executed_plan,
    table,
    collect_tuples,
)


@pytest.fixture(autouse=True)
def no_broadcast_unasked(spark, many_tasks):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: one third hot key, one third null keys, and some unmatched keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 1100 END AS key"
    return spark.range(30_000, numPartitions=32).selectExpr("id", key_expr)


@pytest.fixture
def dimension(spark):
    return spark.range(1000).selectExpr(
        "CAST(id AS INT) AS key", "concat('name ', id) AS name"
    )


def test_small_dimension_is_broadcast(facts, dimension):
    assert "BroadcastHashJoin" in get_executed_plan(lookup(facts, dimension, "key"))


def test_broadcast_size_accounts_for_string_length(facts, dimension, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100_000)
    long_strings_df = dimension.selectExpr("key", "repeat(name, 100) AS name")
    assert "Broadcast" in get_executed_plan(
        facts.join(broadcast_if_small(dimension), "key")
    )
    assert "Broadcast" not in get_executed_plan(
        facts.join(broadcast_if_small(long_strings_df), "key")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_dimension_join_salts_hot_keys(facts, dimension, how, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 2000)
    joined_df = lookup(facts, dimension, "key", how)
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert_same_rows(joined_df, collect_tuples(facts.join(dimension, "key", how)))
    assert (
        get_max_partition_fraction(joined_df)
        < 0.25
        < get_max_partition_fraction(facts.join(dimension, "key", how))
    )


def test_large_dimension_join_skips_salting_without_hot_keys(
    facts, dimension, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    joined_df = lookup(facts, dimension, "key")
    assert "_salt" not in get_executed_plan(joined_df)
    assert joined_df.count() == facts.filter("key < 1000").count()


def test_join_on_keys_is_null_safe(spark):
    left_df = table(spark, [(None, 1.0), (1, 2.0)], {"key": "int", "left": "double"})
    right_df = table(spark, [(None, 3.0), (2, 4.0)], {"key": "int", "right": "double"})
    assert_same_rows(
        join_on_keys(left_df, right_df, ["key"], "full"),
        [(None, 1.0, 3.0), (1, 2.0, None), (2, None, 4.0)],
    )


def test_sum_losses_by_side_distinguishes_null_sums_from_missing_keys_in_one_shuffle(
    spark,
):
    schema = {"key": "int", "loss": "double"}
    left_df = table(spark, [(None, 1.0), (None, 1.0), (1, None)], schema)
    right_df = table(spark, [(None, 5.0)], schema)
    sums_df = sum_losses_by_side(left_df, right_df, ["key"])
    assert get_executed_plan(sums_df).count("Exchange") == 1
    assert_same_rows(
        sums_df, [(None, 2.0, 5.0, True, True), (1, None, None, True, False)]
    )
