"""Apply policy terms to ground-up losses to compute insured losses without rerunning the model."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.functions.amounts import clamp, total
from stormledger.operators.joins import lookup
from stormledger.operators.locations import with_location_columns
from stormledger.operators.losses import OCCURRENCE
from stormledger.workspace import materialize


@dataclass(frozen=True)
class Terms:
    """Policy terms applied to each occurrence.

    Attributes:
        deductible: Amount of each location's loss retained by the policyholder.
        location_limit: Maximum payout per location, after the deductible.
        account_limit: Maximum total payout across all locations in an account.
    """

    deductible: float = 0.0
    location_limit: float = math.inf
    account_limit: float = math.inf

    def __post_init__(self) -> None:
        if not all(
            amount >= 0
            for amount in (self.deductible, self.location_limit, self.account_limit)
        ):
            raise ValueError(f"deductibles and limits cannot be negative: {self}")


def apply_terms(losses: DataFrame, locations: DataFrame, terms: Terms) -> DataFrame:
    """Compute `gu_loss`, `location_loss` and `insured_loss` per occurrence and location.

    The location loss is the loss after the deductible and location limit. An account that exceeds its limit pays
    the limit, allocated pro rata by location loss. Locations without a known account are not subject to the
    account limit. Rows without a location are dropped, and null losses count as 0.

    Account totals use a grouped sum, and only those over the limit are joined back. This avoids the skew of a
    window function, which would send all of a large account's locations for an occurrence to a single task.
    """
    located_losses = losses.filter(F.col("locationid").isNotNull())
    ground_up_losses = located_losses.groupBy(*OCCURRENCE, "locationid").agg(
        total("loss").alias("gu_loss")
    )
    location_loss = clamp(
        F.col("gu_loss") - terms.deductible, 0.0, float(terms.location_limit)
    ).alias("location_loss")
    with_accounts = with_location_columns(
        ground_up_losses, locations, ["accntnum"], "left"
    )
    # Materialize so that the account totals and pro rata allocations use exactly the same amounts.
    claims = materialize(
        with_accounts.select(
            *OCCURRENCE, "locationid", "accntnum", "gu_loss", location_loss
        )
    )

    keyed_claims = claims.withColumn("claim", F.struct(*OCCURRENCE, "accntnum"))
    payable_claims = keyed_claims.filter(
        F.col("accntnum").isNotNull() & (F.col("location_loss") > 0)
    )
    account_totals = payable_claims.groupBy("claim").agg(
        F.sum("location_loss").alias("claimed")
    )
    joined = lookup(
        keyed_claims,
        account_totals.filter(F.col("claimed") > terms.account_limit),
        "claim",
        "left",
    )
    payout_ratio = F.coalesce(terms.account_limit / F.col("claimed"), F.lit(1.0))
    return joined.select(
        *claims.columns, (F.col("location_loss") * payout_ratio).alias("insured_loss")
    )
