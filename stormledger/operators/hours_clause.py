"""Group events into claims under the hours clause of a reinsurance contract.

Within each period and peril, the earliest date starts a claim that includes everything dated less than
the clause's duration later. The earliest remaining date starts the next claim. Unlike a session window,
a claim is never extended by later events, so its start depends on all preceding claims.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.functions.amounts import total
from stormledger.functions.dates import MICROS_PER_HOUR
from stormledger.operators.joins import lookup
from stormledger.operators.losses import aggregate_occurrence_losses
from stormledger.operators.ordering import number_rows, with_running_sum
from stormledger.workspace import materialize

# Maximum length of a timeline (the distinct dates of one period and peril) to process in a single task.
LONGEST_SHORT_TIMELINE = 10_000


def compute_hours_clause_claims(losses: DataFrame, hours: int = 72) -> DataFrame:
    """Return one row per claim, with its number within the period and peril, date range, occurrence count and loss."""
    if hours <= 0:
        raise ValueError(f"hours must be positive, not {hours!r}")
    window_micros = hours * MICROS_PER_HOUR
    dates = materialize(
        aggregate_occurrence_losses(
            losses.dropna(subset=["periodid", "eventdate"]), ["peril"]
        )
        .groupBy("periodid", "peril", F.unix_micros("eventdate").alias("time"))
        .agg(F.count("*").alias("occurrence_count"), total("loss").alias("loss"))
        .select(
            F.struct("periodid", "peril").alias("timeline"),
            "time",
            "occurrence_count",
            "loss",
        )
    )

    long_timelines = (
        dates.groupBy("timeline")
        .count()
        .filter(F.col("count") > LONGEST_SHORT_TIMELINE)
    )
    if long_timelines.isEmpty():
        return _aggregate_claims(_assign_claims_by_array_scan(dates, window_micros))
    dates = lookup(dates, long_timelines, "timeline", "left")
    short_assignments = _assign_claims_by_array_scan(
        dates.filter(F.col("count").isNull()), window_micros
    )
    long_assignments = _assign_claims_by_pointer_jumping(
        dates.filter(F.col("count").isNotNull()).drop("count"), window_micros
    )
    return _aggregate_claims(short_assignments).unionByName(
        _aggregate_claims(long_assignments)
    )


def _aggregate_claims(dates: DataFrame) -> DataFrame:
    claims = dates.groupBy("timeline", "claim_no").agg(
        F.timestamp_micros(F.min("time")).alias("first_date"),
        F.timestamp_micros(F.max("time")).alias("last_date"),
        F.sum("occurrence_count").alias("occurrence_count"),
        F.sum("loss").alias("loss"),
    )
    return claims.select("timeline.*", *claims.columns[1:])


def _assign_claims_by_array_scan(dates: DataFrame, window_micros: int) -> DataFrame:
    """Assign `claim_no` to each date by scanning its timeline as a sorted array."""

    def append_if_new_claim(acc: Column, time: Column) -> Column:
        return F.when(
            time < F.try_element_at(acc, F.lit(-1)) + window_micros, acc
        ).otherwise(F.array_append(acc, time))

    timelines = dates.groupBy("timeline").agg(
        F.sort_array(
            F.collect_list(F.struct("time", "occurrence_count", "loss"))
        ).alias("dates")
    )
    claim_starts = F.aggregate(
        "dates.time", F.array().cast("array<bigint>"), append_if_new_claim
    )
    return (
        timelines.withColumn("starts", claim_starts)
        .select("timeline", "starts", F.inline("dates"))
        .withColumn(
            "claim_no", F.size(F.filter("starts", lambda start: start <= F.col("time")))
        )
    )


def _assign_claims_by_pointer_jumping(
    dates: DataFrame, window_micros: int
) -> DataFrame:
    """Assign `claim_no` to each date without collecting a timeline into one task.

    Each date points to the first date after its own claim window. Following the pointers from the first
    date gives the claim starts. Pointer jumping doubles the distance covered in each iteration, so a
    chain of n claims takes O(log n) iterations.
    """
    dates = materialize(_with_pointers(dates, window_micros))
    pointers = dates.select("place", "next_place")
    claim_starts = dates.filter(F.col("place.date_no") == 1).select("place")
    while not (
        new_starts := materialize(
            claim_starts.join(pointers, "place").select("next_place").dropna()
        )
    ).isEmpty():
        claim_starts = claim_starts.union(new_starts)
        next_hops = pointers.dropna().toDF("next_place", "further")
        pointers = materialize(
            lookup(pointers, next_hops, "next_place").select(
                "place", F.col("further").alias("next_place")
            )
        )

    flagged = dates.join(
        claim_starts.withColumn("opens", F.lit(1)), "place", "left"
    ).fillna({"opens": 0})
    running_counts = with_running_sum(
        number_rows(flagged, ["time"], ["timeline"]), "opens", ["timeline"]
    )
    return running_counts.withColumn(
        "claim_no", (F.col("opens_before") + F.col("opens")).cast("int")
    )


def _with_pointers(dates: DataFrame, window_micros: int) -> DataFrame:
    """Add each date's timeline position (`place`) and that of the first date at or after its window end (`next_place`).

    Dates and window ends are sorted together, so one running count of dates gives both positions.
    """
    boundaries = dates.withColumn("is_date", F.explode(F.lit([0, 1])))
    boundary_time = (
        F.col("time") + (1 - F.col("is_date")).cast("bigint") * window_micros
    )
    running_counts = with_running_sum(
        number_rows(boundaries, [boundary_time, "is_date"], ["timeline"]),
        "is_date",
        ["timeline"],
    )
    date_no = F.when(
        F.col("is_date_before") < F.col("is_date_overall"), F.col("is_date_before") + 1
    )

    def get_position(is_date: int) -> Column:
        matched_date_no = F.max(F.when(F.col("is_date") == is_date, date_no))
        return F.when(
            matched_date_no.isNotNull(),
            F.struct("timeline", matched_date_no.alias("date_no")),
        )

    return running_counts.groupBy(*dates.columns).agg(
        get_position(1).alias("place"), get_position(0).alias("next_place")
    )
