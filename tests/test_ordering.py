"""Tests for distributed row numbering, lag/lead values and running sums."""

from __future__ import annotations

from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from stormledger.operators import ordering
from stormledger.operators.ordering import (
    number_rows,
    rank_by_sums,
    with_adjacent_value,
    with_running_sum,
    with_delta,
)
from tests.support import (
    assert_same_rows,
    assert_scalable_plan,
    get_max_partition_fraction,
    get_executed_plan,
    table,
    collect_tuples,
)

pytestmark = pytest.mark.usefixtures("many_tasks")

ROW_SCHEMA = {"key": "bigint", "team": "string", "amount": "double"}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(1)
    teams = ["large"] * 8 + ["small", None]
    amounts = [None, 0.0, 0.0, 0.0, *(n / 4 for n in range(-3, 9))]
    return [(key, rng.choice(teams), rng.choice(amounts)) for key in range(3000)] + [
        (-1, "single", 2.0)
    ]


def order_by_amount_desc() -> list:
    return [F.desc_nulls_last("amount"), "key"]


def compute_expected_by_brute_force(
    rows: list[tuple], partition_by_team: bool
) -> list[tuple]:
    def get_partition_key(row: tuple) -> str:
        return str(row[1]) if partition_by_team else ""

    expected = []
    for _, group_rows in groupby(
        sorted(rows, key=get_partition_key), get_partition_key
    ):
        sorted_rows = sorted(
            group_rows, key=lambda row: (row[2] is None, -(row[2] or 0), row[0])
        )
        amounts = [None, *(row[2] for row in sorted_rows), None]
        running_sum = 0.0
        group_total = sum(filter(None, amounts))
        for row_no, (key, _, amount) in enumerate(sorted_rows, 1):
            expected.append(
                (
                    key,
                    row_no,
                    len(sorted_rows),
                    amounts[row_no - 1],
                    amounts[row_no + 1],
                    running_sum,
                    group_total,
                )
            )
            running_sum += amount or 0
    return expected


@pytest.mark.parametrize(
    ("scope", "rows_in_one_task"), [((), 10**6), (["team"], 10), (["team"], 10**6)]
)
def test_row_numbers_lag_lead_and_running_sums_match_brute_force(
    spark, rows, scope, rows_in_one_task, monkeypatch
):
    monkeypatch.setattr(ordering, "ROWS_IN_ONE_TASK", rows_in_one_task)
    result_df = rank_by_sums(
        table(spark, rows, ROW_SCHEMA), order_by_amount_desc(), scope
    )
    result_df = with_adjacent_value(result_df, "amount", -1, "previous", scope)
    result_df = with_running_sum(
        with_adjacent_value(result_df, "amount", 1, "next", scope), "amount", scope
    )

    assert_scalable_plan(get_executed_plan(result_df))
    added_columns = [
        "row_no",
        "row_total",
        "previous",
        "next",
        "amount_before",
        "amount_overall",
    ]
    assert result_df.columns == [*ROW_SCHEMA, *added_columns]
    assert_same_rows(
        result_df.select("key", *added_columns),
        compute_expected_by_brute_force(rows, bool(scope)),
    )


def test_large_group_of_ties_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_IN_ONE_TASK", 1000)
    tied_df = spark.range(20_000).selectExpr(
        "id AS key", "'only' AS team", "1.0D AS amount"
    )
    ranked_df = rank_by_sums(tied_df, order_by_amount_desc(), ["team"])
    assert "row_number" not in get_executed_plan(ranked_df)
    assert get_max_partition_fraction(ranked_df) < 0.25
    assert (
        get_max_partition_fraction(with_running_sum(ranked_df, "amount", ["team"]))
        < 0.35
    )


def test_numbered_rows_stay_in_order(spark, rows):
    numbered_df = number_rows(table(spark, rows, ROW_SCHEMA), order_by_amount_desc())
    assert collect_tuples(numbered_df, "row_no") == list(zip(range(1, len(rows) + 1)))


def test_nondeterministic_values_are_materialized_before_sorting(spark):
    nondeterministic_df = spark.range(2000).selectExpr(
        "id AS key", "CAST(reflect('java.lang.Math', 'random') AS DOUBLE) amount"
    )
    sorted_df = ordering.sort_by_sums(nondeterministic_df, order_by_amount_desc())
    assert collect_tuples(sorted_df, "key", "amount") == collect_tuples(
        sorted_df, "key", "amount"
    )


def test_results_are_unchanged_after_all_shuffle_output_is_lost(spark, rows):
    result_df = with_running_sum(
        rank_by_sums(table(spark, rows, ROW_SCHEMA), order_by_amount_desc()), "amount"
    )
    expected = sorted(result_df.collect())
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(result_df.collect()) == expected


def test_delta_is_zero_when_current_or_previous_value_is_null(spark):
    numbered_df = number_rows(
        table(
            spark, [(1, "", 9.0), (2, "", 5.0), (3, "", None), (4, "", 1.0)], ROW_SCHEMA
        ),
        ["key"],
    )
    assert_same_rows(
        with_delta(numbered_df, "amount", "step").select("key", "step"),
        enumerate([0.0, -4.0, 0.0, 0.0], 1),
    )


@pytest.mark.parametrize("scope", [(), ["team"]])
def test_empty_input_returns_no_rows(spark, scope):
    assert with_running_sum(
        number_rows(table(spark, [], ROW_SCHEMA), ["key"], scope), "amount", scope
    ).isEmpty()


def test_rejects_non_adjacent_offset(spark):
    with pytest.raises(ValueError, match="offset"):
        with_adjacent_value(spark.range(1), "id", 2, "far")
