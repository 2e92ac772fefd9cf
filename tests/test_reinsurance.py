"""Tests for reinsurance layers and retentions, using a dataset small enough to verify by hand."""

from __future__ import annotations

import pytest

from stormledger.operators.reinsurance import (
    Layer,
    compute_aep_net_of_layers,
    price_layers,
    solve_attachments,
)
from stormledger.settings import Simulation
from tests.support import assert_same_rows, make_loss_row, make_loss_df

SIMULATION = Simulation(years=10, samples=1)
LAYERS = [Layer(attachment=10, limit=20), Layer(attachment=30, limit=100)]


@pytest.fixture(scope="module")
def losses(spark):
    period_losses = [(1, 30.0), (1, 35.0), (1, 25.0), (2, 80.0), (3, 10.0)]
    return make_loss_df(
        spark,
        [
            make_loss_row(periodid=period_id, eventid=event_id, loss=loss)
            for event_id, (period_id, loss) in enumerate(period_losses)
        ],
    )


@pytest.mark.parametrize(
    ("reinstatements", "expected", "exhausted"),
    [(0, 4.0, 0.2), (1, 6.0, 0.1), (2, 7.5, 0.0)],
)
def test_each_reinstatement_adds_one_limit_to_layer_capacity(
    losses, reinstatements, expected, exhausted
):
    prices_df = price_layers(losses, SIMULATION, LAYERS, reinstatements)
    assert_same_rows(
        prices_df, [(10, 20, expected, 0.2, exhausted), (30, 100, 5.5, 0.2, 0.0)]
    )


def test_gross_ceded_and_net_losses_are_ranked_separately(losses):
    aep_df = compute_aep_net_of_layers(losses, SIMULATION, LAYERS, targets=(10, 5, 2))
    assert_same_rows(
        aep_df, [(10, 90.0, 70.0, 45.0), (5, 80.0, 45.0, 10.0), (2, 0.0, 0.0, 0.0)]
    )


def test_solves_retentions_between_losses_and_below_minimum_loss(losses):
    retentions_df = solve_attachments(
        losses, simulation=SIMULATION, ceded_percents=(10, 50, 90)
    )
    assert_same_rows(retentions_df, [(10, 62.0, 1.8), (50, 20.0, 9.0), (90, 3.6, 16.2)])


def test_rejects_invalid_terms(losses):
    with pytest.raises(ValueError, match="positive limits"):
        price_layers(losses, layers=[Layer(10, 0)])
    with pytest.raises(ValueError, match="overlap"):
        compute_aep_net_of_layers(losses, layers=[Layer(10, 20), Layer(29, 5)])
    with pytest.raises(ValueError, match="between 0 and 100"):
        solve_attachments(losses, ceded_percents=[100])
