"""Incrementally maintain each period's largest occurrence loss without rescanning unchanged occurrences.

Late-arriving rows can decrease an occurrence's loss as well as increase it, so a running maximum is not enough.
Each period stores its top occurrences (`leaders`) and an upper bound on all other occurrence losses (`ceiling`).
The maximum is uncertain only when all top occurrences have fallen below that bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormledger.layouts import Layout, to_ddl, get_loss_layout
from stormledger.operators.losses import OCCURRENCE, loss_desc_order

TOP_OCCURRENCE_COUNT = 4
TOP_OCCURRENCE_SCHEMA = get_loss_layout("loss", "eventid", "eventdate")
PERIOD_TOP_OCCURRENCES_SCHEMA: Layout = {
    "periodid": "bigint",
    "max_loss": "double",
    "leaders": f"array<struct<{to_ddl(TOP_OCCURRENCE_SCHEMA)}>>",
    "ceiling": "double",
}


def compute_top_occurrences(occurrences: DataFrame) -> DataFrame:
    """Build one `PERIOD_TOP_OCCURRENCES_SCHEMA` row per period from all of its occurrences."""
    rank = F.row_number().over(
        Window.partitionBy("periodid").orderBy(loss_desc_order(OCCURRENCE[1:]))
    )
    candidates = occurrences.withColumn("place", rank).filter(
        f"place <= {TOP_OCCURRENCE_COUNT + 1}"
    )
    is_top = F.col("place") <= TOP_OCCURRENCE_COUNT
    return candidates.groupBy("periodid").agg(
        F.max("loss").alias("max_loss"),
        F.collect_list(F.when(is_top, F.struct(*TOP_OCCURRENCE_SCHEMA))).alias(
            "leaders"
        ),
        F.max(F.when(~is_top, F.col("loss"))).alias("ceiling"),
    )


def update_top_occurrences(previous_state: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert occurrences into the `PERIOD_TOP_OCCURRENCES_SCHEMA` state. Each update must hold its cumulative `loss`."""
    previous_top = previous_state.select(
        "periodid", F.inline("leaders"), F.lit(False).alias("is_news")
    )
    candidates = previous_top.unionByName(
        updates.select("periodid", *TOP_OCCURRENCE_SCHEMA, F.lit(True).alias("is_news"))
    )
    updated_state = compute_top_occurrences(
        candidates.groupBy(*OCCURRENCE).agg(F.max_by("loss", "is_news").alias("loss"))
    )
    joined = updated_state.join(
        previous_state.select("periodid", F.col("ceiling").alias("earlier")),
        "periodid",
        "left",
    )
    return joined.withColumn("ceiling", F.greatest("ceiling", "earlier")).drop(
        "earlier"
    )


def is_max_uncertain() -> Column:
    """Return a condition that is true when a period's largest occurrence may be missing from `leaders`."""
    return F.coalesce(F.col("ceiling") > F.col("max_loss"), F.lit(False))
