"""Tests for exceedance curves and EP tables, using a worked example and a reference trapezoidal integration."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stormledger.functions.rates import RateScale
from stormledger.operators import ordering
from stormledger.operators.exceedance import (
    build_aep_curve,
    ep_table,
    locate_periods,
    oep_curve,
    build_ranked_curves,
)
from stormledger.operators.losses import PORTFOLIO_PLT_KEYS, build_period_loss_table
from stormledger.operators.statistics import compute_lob_stats, compute_portfolio_stats
from stormledger.settings import DECIMAL_EP, EXACT_EP, EpMethod, Simulation
from tests.support import (
    assert_same_rows,
    make_loss_row,
    make_loss_df,
    get_executed_plan,
    scalable_plans,
    table,
    collect_tuples,
)

TEN_PERIOD_SIMULATION = Simulation(years=5, samples=2)


@pytest.fixture(scope="module")
def example(spark):
    """Return sample losses where event 101 affects two lines of business and event 201 occurs twice in one period."""
    rows = [
        (1, 101, 1, "AUTO", 60),
        (1, 101, 1, "COM", 40),
        (1, 102, 3, "AUTO", 20),
        (2, 201, 2, "AUTO", 50),
        (2, 201, 2, "AUTO", 30),
        (2, 201, 11, "AUTO", 70),
        (3, 301, 6, "COM", 40),
        (4, 401, 9, "COM", 40),
        (5, 501, 12, "AGR", 10),
    ]
    return make_loss_df(
        spark,
        [
            make_loss_row(
                periodid=period,
                eventid=event,
                eventdate=datetime(2024, month, 1),
                lobname=lob,
                loss=loss,
            )
            for period, event, month, lob, loss in rows
        ],
    )


def test_oep_curve_matches_worked_example(example):
    assert_same_rows(
        oep_curve(example, TEN_PERIOD_SIMULATION).select(
            "rank_no", "periodid", "cumrate", "rps", "max_loss", "tce_oep_final"
        ),
        [
            (1, 1, 0.1, 10.0, 100.0, None),
            (2, 2, 0.2, 5.0, 80.0, 95.0),
            (3, 3, 0.3, 10 / 3, 40.0, 250 / 3),
            (4, 4, 0.4, 2.5, 40.0, 72.5),
            (5, 5, 0.5, 2.0, 10.0, 63.0),
        ],
    )


def test_aep_curve_matches_worked_example(example):
    assert_same_rows(
        build_aep_curve(example, TEN_PERIOD_SIMULATION).select(
            "rank_no", "s_sum_loss", "tce_aep_1", "tce_aep_final"
        ),
        [
            (1, 150.0, 4.5, None),
            (2, 120.0, 20.0, 142.5),
            (3, 40.0, 0.0, 365 / 3),
            (4, 40.0, 13.5, 101.25),
            (5, 10.0, None, 86.0),
        ],
    )


def test_full_curve_evaluates_lead_window_once(spark, example):
    with scalable_plans(spark) as plans:
        oep_curve(example, TEN_PERIOD_SIMULATION).collect()
    assert sum("lead(" in plan for plan in plans) == 1


@pytest.mark.parametrize("rows_in_one_task", [10**6, 1])
def test_filters_out_short_curves_without_extra_shuffle(
    spark, rows_in_one_task, monkeypatch
):
    monkeypatch.setattr(ordering, "ROWS_IN_ONE_TASK", rows_in_one_task)
    schema = {
        "account": "string",
        "periodid": "bigint",
        "max_loss": "double",
        "sum_loss": "double",
    }
    periods_df = table(
        spark,
        [("short", 1, 9.0, 9.0), (None, 1, 3.0, 4.0), (None, 2, 2.0, 5.0)],
        schema,
    )
    curves_df = build_ranked_curves(
        periods_df, ["account"], longest_curve=2, fewest_periods=2
    )
    assert get_executed_plan(curves_df).count("Exchange hashpartitioning") <= 1
    expected = [
        (None, "OEP", 1, 3.0),
        (None, "OEP", 2, 2.0),
        (None, "AEP", 1, 5.0),
        (None, "AEP", 2, 4.0),
    ]
    assert_same_rows(curves_df.select("account", "curve", "row_no", "loss"), expected)


def test_statistics_and_period_loss_tables_match_worked_example(example):
    lob_stats_df = compute_lob_stats(example, simulation=TEN_PERIOD_SIMULATION).select(
        "row_no", "lobname", "lobid", "aal"
    )
    assert_same_rows(
        lob_stats_df, [(1, "AUTO", 2, 23.0), (2, "COM", 3, 12.0), (3, "AGR", 1, 1.0)]
    )
    assert collect_tuples(compute_portfolio_stats(example, TEN_PERIOD_SIMULATION)) == [
        (36.0, None, None)
    ]
    for plt_df, row_count in (
        (build_period_loss_table(example), 8),
        (build_period_loss_table(example, PORTFOLIO_PLT_KEYS), 7),
    ):
        assert collect_tuples(plt_df.selectExpr("count(*)", "sum(loss)")) == [
            (row_count, 360.0)
        ]


def test_selects_nearest_return_period_and_prefers_longer_on_ties(example):
    ep_df = ep_table(
        example, simulation=TEN_PERIOD_SIMULATION, method=EpMethod((100, 7.5, 7, 1))
    ).filter("eptype = 'OEP'")
    expected = [
        (100.0, 100.0, 10.0),
        (7.5, 100.0, 10.0),
        (7.0, 80.0, 5.0),
        (1.0, 10.0, 2.0),
    ]
    assert_same_rows(ep_df.drop("eptype"), expected)


def test_targets_with_same_rank_are_not_deduplicated(example):
    losses = [
        loss
        for (loss,) in collect_tuples(
            ep_table(example, simulation=TEN_PERIOD_SIMULATION), "loss"
        )
    ]
    assert (len(losses), losses.count(None)) == (48, 20)


def test_exact_ep_merges_repeated_events_and_drops_unmatched_targets(example):
    ep_df = ep_table(example, simulation=TEN_PERIOD_SIMULATION, method=EXACT_EP).filter(
        "eptype = 'OEP'"
    )
    assert_same_rows(
        ep_df.select("target", "loss"), [(10, 150.0), (5, 100.0), (2, 10.0)]
    )


def test_locates_requested_periods_on_each_curve(example):
    assert_same_rows(
        locate_periods(example, [2, 2, 99], simulation=TEN_PERIOD_SIMULATION),
        [("OEP", 2, 80.0, 2, 5.0), ("AEP", 2, 150.0, 1, 10.0)],
    )


def test_null_loss_period_sorts_last_in_oep_and_counts_as_zero_in_aep(spark):
    rows = [
        make_loss_row(periodid=1, loss=None),
        make_loss_row(periodid=2, loss=-4.0),
        make_loss_row(periodid=None, loss=9.0),
    ]
    ep_df = ep_table(
        make_loss_df(spark, rows),
        simulation=TEN_PERIOD_SIMULATION,
        method=EpMethod((5,)),
    )
    assert dict(collect_tuples(ep_df, "eptype", "loss")) == {
        "OEP": None,
        "TCE-OEP": None,
        "AEP": -4.0,
        "TCE-AEP": -1.0,
    }


def test_decimal_ep_is_exact_and_has_tce_at_first_rank(spark):
    rows = [
        make_loss_row(periodid=period, loss=loss)
        for period, loss in [(1, 0.1), (1, 0.2), (2, 0.2), (3, 0.0000014)]
    ]
    ep_df = ep_table(
        make_loss_df(spark, rows), simulation=TEN_PERIOD_SIMULATION, method=DECIMAL_EP
    )
    actual = {
        (eptype, target): amounts for eptype, target, *amounts in collect_tuples(ep_df)
    }
    assert actual["AEP", 10] == actual["TCE-AEP", 10] == [Decimal("0.3"), Decimal(10)]
    assert actual["TCE-AEP", 2] == [
        Decimal("0.216666833333333333"),
        Decimal("3.333333333333333333"),
    ]


def compute_exceedance_rates(
    count: int, periods: int, digits: int | None
) -> list[Fraction]:
    exact_rates = [Fraction(rank, periods) for rank in range(1, count + 1)]
    return (
        exact_rates if digits is None else [round(rate, digits) for rate in exact_rates]
    )


def find_nearest_index(rates: list[Fraction], target: float) -> int:
    return min(
        range(len(rates)),
        key=lambda index: abs(1 / rates[index] - Fraction(str(target))),
    )


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    ("periods", "digits", "rows_in_one_task"),
    [
        (3, 6, 10**6),
        (700, 3, 10),
        (400_000, 6, 10**6),
        (1_500_000, 6, 10**6),
        (3_000_000, None, 10),
    ],
)
def test_ep_table_matches_trapezoidal_integration(
    spark, periods, digits, rows_in_one_task, monkeypatch
):
    monkeypatch.setattr(ordering, "ROWS_IN_ONE_TASK", rows_in_one_task)
    rng = Random(periods)
    losses = [rng.choice([0.0, 5.0, -2.5, rng.paretovariate(1)]) for _ in range(400)]
    targets = (1e7, 700_000, 190_000, 54_321, 4000, 250, 72, 7.5, 1.2, 0.001)

    sorted_losses = sorted(losses, reverse=True)
    rates = compute_exceedance_rates(len(losses), periods, digits)
    expected = []
    for target in targets:
        index = find_nearest_index(rates, target)
        area = sum(
            (sorted_losses[i] - sorted_losses[i + 1]) * (rates[i] + rates[i + 1]) / 2
            for i in range(index)
        )
        for eptype, loss in (
            ("AEP", sorted_losses[index]),
            ("TCE-AEP", sorted_losses[index] + area / rates[index] if index else None),
        ):
            expected.append((eptype, float(target), loss, float(1 / rates[index])))

    losses_df = make_loss_df(
        spark,
        [
            make_loss_row(periodid=period, loss=loss)
            for period, loss in enumerate(losses)
        ],
    )
    ep_df = ep_table(
        losses_df,
        simulation=Simulation(periods, 1),
        method=EpMethod(targets, rate_digits=digits),
    )
    assert_same_rows(ep_df.filter("eptype LIKE '%AEP'"), expected)


@settings(database=None, deadline=None, derandomize=True)
@given(st.integers(1, 199), st.sampled_from([None, 2, 3]), st.integers(4, 1200))
def test_nearest_rank_matches_brute_force_search(periods, digits, quarters):
    rates = compute_exceedance_rates(2 * periods + 2, periods, digits)
    assert (
        RateScale(periods, digits).nearest_rank(quarters / 4)
        == find_nearest_index(rates, quarters / 4) + 1
    )


@pytest.mark.parametrize(
    "make",
    [
        lambda: Simulation(years=0),
        lambda: Simulation(samples=-1),
        lambda: Simulation(years=2.5),
        lambda: EpMethod(targets=()),
        lambda: EpMethod(targets=(10, 0)),
        lambda: EpMethod(targets=(10, 10)),
        lambda: EpMethod(targets=(float("nan"),)),
        lambda: EpMethod(rate_digits=0),
    ],
)
def test_rejects_invalid_settings(make):
    with pytest.raises(ValueError):
        make()


def test_raises_when_first_rate_rounds_to_zero(example):
    with pytest.raises(ValueError, match="rounds to zero"):
        ep_table(example, simulation=Simulation(400_000, 5))
