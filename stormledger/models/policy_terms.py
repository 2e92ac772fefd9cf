"""Estimation of the policy terms that convert a location's ground-up loss to gross loss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.functions.amounts import clamp, total
from stormledger.models.locations import is_held_out
from stormledger.operators.joins import lookup
from stormledger.operators.losses import OCCURRENCE
from stormledger.operators.tables import union_tagged
from stormledger.settings import GROSS, GROUND_UP
from stormledger.workspace import materialize

KEYS = (*OCCURRENCE, "locationid")

# A policy limit is inferred if a location's maximum payout is below this fraction of the fit for its largest loss.
LIMIT_DETECTION_THRESHOLD = 0.95


def predict_gross_loss(ground_up: DataFrame, gross: DataFrame) -> DataFrame:
    """Return the gross loss and a `predicted_loss` for each occurrence and location with positive ground-up loss.

    A policy pays a share of each loss above a deductible, up to a limit, so the payout is a clamped linear
    function. A linear regression is fitted per location on its training losses. Locations with too little
    data fall back to the gross-to-ground-up ratio of all training losses in the same size band.
    """
    losses = materialize(_aggregate_location_losses(ground_up, gross))
    # Policy terms apply per loss row, so a key with multiple rows is treated as that many average-sized claims.
    claim_count = F.col("claims")
    losses = losses.withColumns(
        {
            "claimed": F.col("gu_loss") / claim_count,
            "paid": F.col("gr_loss") / claim_count,
        }
    )
    losses = losses.withColumns(
        {"is_test": is_held_out("periodid"), "size_band": F.floor(F.log2("claimed"))}
    )
    train_df = losses.filter(~F.col("is_test"))
    ratios = train_df.groupBy("size_band").agg(
        (F.sum("paid") / F.sum("claimed")).alias("ratio")
    )

    fitted = lookup(
        lookup(losses, _fit_terms(train_df), "locationid", "left"),
        ratios,
        "size_band",
        "left",
    )
    linear_payout = F.col("share") * F.col("claimed") + F.col("offset")
    capped_payout = F.when(
        linear_payout.isNotNull(), F.least(linear_payout, "limit") * claim_count
    )
    predicted = F.round(
        F.coalesce(capped_payout, F.col("gu_loss") * F.col("ratio"), "gu_loss"), 4
    )
    return fitted.select(
        *KEYS,
        "gu_loss",
        "gr_loss",
        "is_test",
        clamp(predicted, 0.0, F.col("gu_loss")).alias("predicted_loss"),
    )


def _aggregate_location_losses(ground_up: DataFrame, gross: DataFrame) -> DataFrame:
    perspectives = {
        GROUND_UP: ground_up.select(*KEYS, "loss"),
        GROSS: gross.select(*KEYS, "loss"),
    }
    amounts = {
        name: F.when(F.col("perspective") == name, F.col("loss"))
        for name in perspectives
    }
    return (
        union_tagged(perspectives, "perspective")
        .dropna(subset=["periodid", "locationid"])
        .groupBy(*KEYS)
        .agg(
            total(amounts[GROUND_UP]).alias("gu_loss"),
            total(amounts[GROSS]).alias("gr_loss"),
            F.count_if(amounts[GROUND_UP] > 0).alias("claims"),
        )
        .filter(F.col("gu_loss") > 0)
    )


def _fit_terms(train_df: DataFrame) -> DataFrame:
    """Fit each location's slope (`share`) and intercept (`offset`) on uncapped payouts, and infer any `limit`."""
    paid_claims = train_df.filter(
        (F.col("paid") > 0) & (F.col("paid") <= F.col("claimed"))
    )
    max_payouts = paid_claims.groupBy("locationid").agg(F.max("paid").alias("peak"))
    uncapped_payout = F.when(F.col("paid") < F.col("peak"), F.col("paid"))
    fits = (
        lookup(
            paid_claims.select("locationid", "claimed", "paid"),
            max_payouts,
            "locationid",
        )
        .groupBy("locationid", "peak")
        .agg(
            F.regr_slope(uncapped_payout, "claimed").alias("share"),
            F.regr_intercept(uncapped_payout, "claimed").alias("offset"),
            F.max("claimed").alias("largest"),
        )
    )
    is_capped = F.col("peak") < LIMIT_DETECTION_THRESHOLD * (
        F.col("share") * F.col("largest") + F.col("offset")
    )
    limit = F.when(is_capped, F.col("peak")).alias("limit")
    return fits.filter(F.col("share") > 0).select(
        "locationid", "share", "offset", limit
    )
