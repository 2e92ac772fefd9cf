"""Apply a change log of upserts and deletes to insured values.

The change with the latest `changed_at` wins, with ties broken by highest `change_id`. A deleted location
keeps a tombstone row (`is_deleted`) so that an older, late-arriving upsert cannot restore it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.layouts import INSURED_VALUES, Layout
from stormledger.operators.locations import deduplicate_locations

CHANGE_SCHEMA: Layout = {
    "change_id": "bigint",
    "changed_at": "timestamp",
    "change_type": "string",
    "locnum": "bigint",
    **INSURED_VALUES,
}
VERSION_SCHEMA: Layout = {
    "locnum": "bigint",
    "change_id": "bigint",
    "changed_at": "timestamp",
    "is_deleted": "boolean",
    **INSURED_VALUES,
}


def _rejection_reason() -> Column:
    is_known_type = F.coalesce(
        F.col("change_type").isin("upsert", "delete"), F.lit(False)
    )
    return F.when(F.col("locnum").isNull(), "missing_locnum").when(
        ~is_known_type, "unknown_change_type"
    )


def find_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that cannot be applied, each with a rejection `reason`."""
    return changes.withColumn("reason", _rejection_reason()).filter(
        F.col("reason").isNotNull()
    )


def changes_to_versions(changes: DataFrame) -> DataFrame:
    """Convert each valid change to a location version (`VERSION_SCHEMA`)."""
    is_deleted = F.col("change_type") == "delete"
    value_columns = (
        F.when(~is_deleted, F.col(name)).alias(name) for name in INSURED_VALUES
    )
    valid_changes = changes.filter(_rejection_reason().isNull())
    return valid_changes.select(
        "locnum",
        "change_id",
        "changed_at",
        is_deleted.alias("is_deleted"),
        *value_columns,
    )


def build_initial_versions(locations: DataFrame) -> DataFrame:
    """Build each location's initial version (`VERSION_SCHEMA`). Its timestamp is null, so any change supersedes it."""
    null_metadata = {
        name: F.lit(None).cast(VERSION_SCHEMA[name])
        for name in ("change_id", "changed_at")
    }
    return deduplicate_locations(locations, list(INSURED_VALUES)).withColumns(
        {**null_metadata, "is_deleted": F.lit(False)}
    )


def latest_versions(versions: DataFrame, *further: Column) -> DataFrame:
    """Return the latest version of each location, plus any `further` aggregates computed over all its versions."""
    latest = F.max(F.struct("changed_at", "change_id", "is_deleted", *INSURED_VALUES))
    return (
        versions.groupBy("locnum")
        .agg(latest.alias("latest"), *further)
        .select("*", "latest.*")
        .drop("latest")
    )
