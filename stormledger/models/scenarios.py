"""Clustering of catalogue events into stress scenarios by their loss share per line of business."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.functions.amounts import sum_amounts, zero_if_null
from stormledger.operators.joins import lookup
from stormledger.operators.lobs import filter_known_lobs, lob_sums
from stormledger.settings import STANDARD_LOBS, Lobs
from stormledger.workspace import materialize_with_metric

EVENTS_PER_TASK = 50_000
MIN_TASKS = 8


def cluster_events(
    losses: DataFrame, lobs: Lobs = STANDARD_LOBS, num_scenarios: int = 8, seed: int = 1
) -> DataFrame:
    """Assign each event a `scenario` using k-means on its loss share per known line of business.

    `distance` is the Euclidean distance to the cluster centroid, so the nearest event represents the scenario.
    """
    shares = {
        f"share_{index}": zero_if_null(amount) / F.sum("loss")
        for index, amount in enumerate(lob_sums(lobs))
    }
    valid_losses = filter_known_lobs(losses, lobs).filter(
        F.col("eventid").isNotNull() & (F.col("loss") > 0)
    )
    agg_exprs = [
        F.sum("loss").alias("total_loss"),
        *(share.alias(name) for name, share in shares.items()),
    ]
    profiles, event_count = materialize_with_metric(
        valid_losses.groupBy("eventid").agg(*agg_exprs), F.count("*")
    )
    if event_count == 0:
        return profiles.select(
            "eventid",
            "total_loss",
            F.lit(0).alias("scenario"),
            F.lit(0.0).alias("distance"),
        )

    vectors = profiles.withColumn("features", array_to_vector(F.array(*shares)))
    # K-means initialization depends on partitioning and row order even with a seed, so make both deterministic.
    num_partitions = max(MIN_TASKS, math.ceil(event_count / EVENTS_PER_TASK))
    repartitioned = vectors.repartition(num_partitions, "eventid").sortWithinPartitions(
        "eventid"
    )
    clustered = (
        KMeans(k=num_scenarios, seed=seed, predictionCol="scenario")
        .fit(repartitioned)
        .transform(vectors)
    )
    centroids = clustered.groupBy("scenario").agg(
        F.count("*"), *(F.avg(name).alias(f"mean_{name}") for name in shares)
    )
    distance = F.sqrt(
        sum_amounts((F.col(name) - F.col(f"mean_{name}")) ** 2 for name in shares)
    )
    return lookup(clustered, centroids, "scenario").select(
        "eventid", "total_loss", "scenario", distance.alias("distance")
    )
