"""Tests for applying deductibles and limits to ground-up losses."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stormledger.operators.insurance_terms import Terms, apply_terms
from tests.support import (
    assert_same_rows,
    get_max_partition_fraction,
    make_location_df,
    make_loss_row,
    make_loss_df,
)


def test_account_limit_is_allocated_pro_rata_when_exceeded(spark):
    location_accounts = [(1, 7), (2, 7), (2, 8), (3, 7), (4, None), (5, None)]
    locations_df = make_location_df(
        spark,
        [
            {"locnum": locnum, "accntnum": account}
            for locnum, account in location_accounts
        ],
    )
    location_losses = [
        (1, 60.0),
        (1, 60.0),
        (2, 40.0),
        (3, None),
        (4, 500.0),
        (5, 500.0),
        (6, -5.0),
        (None, 50.0),
    ]
    event_rows = [
        make_loss_row(eventdate=None, locationid=location_id, loss=loss)
        for location_id, loss in location_losses
    ]
    insured_df = apply_terms(
        make_loss_df(spark, [*event_rows, make_loss_row(loss=30.0)]),
        locations_df,
        Terms(10, 90, 80),
    )
    assert_same_rows(
        insured_df.select(
            "locationid", "accntnum", "gu_loss", "location_loss", "insured_loss"
        ),
        [
            (1, 7, 120.0, 90.0, 60.0),
            (2, 7, 40.0, 30.0, 20.0),
            (3, 7, 0.0, 0.0, 0.0),
            (4, None, 500.0, 90.0, 90.0),
            (5, None, 500.0, 90.0, 90.0),
            (6, None, -5.0, 0.0, 0.0),
            (1, 7, 30.0, 20.0, 20.0),
        ],
    )


@pytest.mark.usefixtures("many_tasks")
def test_single_account_and_event_do_not_cause_partition_skew(spark):
    ids_df = spark.range(4000)
    losses_df = ids_df.selectExpr(
        "1 AS periodid",
        "1 AS eventid",
        "now() AS eventdate",
        "id AS locationid",
        "2D AS loss",
    )
    insured_df = apply_terms(
        losses_df,
        ids_df.selectExpr("id AS line_no", "id AS locnum", "1 AS accntnum"),
        Terms(account_limit=5),
    )
    assert insured_df.agg(F.sum("insured_loss")).first()[0] == pytest.approx(5)
    assert get_max_partition_fraction(insured_df) < 0.3


def test_rejects_negative_terms():
    with pytest.raises(ValueError, match="negative"):
        Terms(deductible=-1)
