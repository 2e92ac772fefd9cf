"""Apply a change log to previously loaded exposure shards without renumbering any location."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.functions.amounts import zero_if_null
from stormledger.layouts import Layout
from stormledger.operators.coverages import COVERAGES, shard_locations
from stormledger.operators.joins import Dimension
from stormledger.operators.location_changes import (
    CHANGE_SCHEMA,
    changes_to_versions,
    latest_versions,
    find_invalid_changes,
)
from stormledger.operators.locations import get_peril_by_number
from stormledger.operators.ordering import block_index
from stormledger.operators.tables import (
    SchemaError,
    conform_to_schema,
    require_columns,
    union_all,
)
from stormledger.operators.target_columns import conform_to_target, fetch_column_plan
from stormledger.plans.exposure import TargetTable, get_target_tables
from stormledger.sources.parquet import write_parquet
from stormledger.sources.targets import Catalog, FolderTargets
from stormledger.workspace import materialize

# Stored alongside the shards to track the last change applied to each location.
APPLIED_CHANGES_TABLE = "applied_changes"
APPLIED_CHANGE_SCHEMA: Layout = {
    name: CHANGE_SCHEMA[name] for name in ("locnum", "changed_at", "change_id")
}


def update_exposure(
    changes_df: DataFrame, targets: FolderTargets, catalog: Catalog, rejects_path: str
) -> DataFrame:
    """Apply upserts and deletes to the targets, and return `union_loaded_rows` of the result.

    The latest change per location wins, including across earlier updates, so replayed and late-arriving logs are safe.
    Existing locations keep their IDs and shard. New locations are numbered in `locnum` order from the position
    high-water mark, so deleted positions are never reused. Invalid changes are written to `rejects_path`.

    Nothing is written unless the catalog is compatible and there are enough targets. All tables and shards are then
    updated atomically. Only affected shards are rewritten, without a shuffle as long as the change set is small.
    """
    spark = changes_df.sparkSession
    metadata = targets.record(spark)
    stored_dfs = targets.tables(spark)
    if metadata.in_file_order:
        raise ValueError(
            "the locations were loaded under a counter, so changes by locnum cannot be matched to them"
        )
    tables = [
        table
        for table in get_target_tables(metadata.peril, metadata.currency)
        if table.name in stored_dfs
    ]
    plans = fetch_column_plan(*catalog, [table.rules for table in tables])
    applied_df = conform_to_schema(
        (
            stored_dfs[APPLIED_CHANGES_TABLE]
            if APPLIED_CHANGES_TABLE in stored_dfs
            else changes_df.limit(0)
        ),
        APPLIED_CHANGE_SCHEMA,
    )
    pending = Dimension.of(
        _get_pending_versions(conform_to_schema(changes_df, CHANGE_SCHEMA), applied_df)
    )

    positions_df = _get_location_positions(stored_dfs[tables[0].name], tables[0])
    matched_df = materialize(
        pending.join(positions_df, "locnum", "left_semi").distinct()
    )
    high_water_mark = (
        metadata.last_position
        or positions_df.agg(zero_if_null(F.max("position"))).first()[0]
    )
    new_locations_df = pending.rows.filter(~F.col("is_deleted")).join(
        matched_df, "locnum", "left_anti"
    )
    inserts_df = shard_locations(
        new_locations_df, metadata.shard_size, after=high_water_mark
    )
    affected_shards, last_position = (
        matched_df.unionByName(inserts_df.select(matched_df.columns))
        .agg(
            F.collect_set("shard"),
            F.greatest(F.max("position"), F.lit(high_water_mark)),
        )
        .first()
    )
    num_shards = math.ceil(last_position / metadata.shard_size)
    if targets.count is not None and num_shards > targets.count:
        raise ValueError(
            f"the locations fill {num_shards} shards, but there are only {targets.count} targets"
        )

    unchanged_df = pending.join(applied_df, "locnum", "left_anti")
    updated_dfs = {
        APPLIED_CHANGES_TABLE: unchanged_df.unionByName(
            pending.rows.select(*APPLIED_CHANGE_SCHEMA)
        )
    }
    for table in tables:
        new_rows_df = conform_to_target(
            table.prepare(inserts_df), table.rules, plans[table.name]
        )
        if dict(new_rows_df.dtypes) != dict(stored_dfs[table.name].dtypes):
            raise SchemaError(
                f"the catalog no longer describes the loaded table {table.name}"
            )
        stored_df = stored_dfs[table.name].filter(
            f"shard IN ({', '.join(map(str, affected_shards)) or 'NULL'})"
        )
        updated_dfs[table.name] = new_rows_df.unionByName(
            _apply_changes(stored_df, pending, metadata.peril)
        )

    write_parquet(find_invalid_changes(changes_df), rejects_path)
    if not pending.rows.isEmpty():
        targets.replace(
            updated_dfs,
            replace(metadata, last_position=last_position),
            set(affected_shards),
        )
    return union_loaded_rows(targets.tables(spark), tables)


def union_loaded_rows(
    stored_dfs: dict[str, DataFrame], tables: list[TargetTable]
) -> DataFrame:
    """Union all stored rows as `table_name`, `row_id`, `shard`, `locid` and, for coverages, `losstype` and `valueamt`."""

    def project_table(table: TargetTable) -> DataFrame:
        df = stored_dfs[table.name]

        def col_or_null(name: str, data_type: str) -> Column:
            return (
                (F.col(name) if name in df.columns else F.lit(None))
                .cast(data_type)
                .alias(name.lower())
            )

        row_id = col_or_null(table.id_column, "bigint").alias("row_id")
        values = (
            col_or_null("LOCID", "bigint"),
            col_or_null("LOSSTYPE", "int"),
            col_or_null("VALUEAMT", "double"),
        )
        return df.select(
            F.lit(table.name).alias("table_name"), row_id, "shard", *values
        )

    return union_all(map(project_table, tables))


def _get_pending_versions(changes_df: DataFrame, applied_df: DataFrame) -> DataFrame:
    """Return each location's latest version, unless the same or a newer one has already been applied."""
    version_key = F.struct("changed_at", "change_id")
    stored_df = applied_df.select("locnum", version_key.alias("stored"))
    incoming_df = latest_versions(changes_to_versions(changes_df)).join(
        stored_df, "locnum", "left"
    )
    return incoming_df.filter(
        F.isnull("stored") | (version_key > F.col("stored"))
    ).drop("stored")


def _get_location_positions(df: DataFrame, table: TargetTable) -> DataFrame:
    """Return the location's `locnum`, `position` and `shard` for each loaded row, without deduplicating."""
    require_columns(
        df.columns, [table.id_column, "LOCID"], f"the loaded table {table.name}"
    )
    position = (
        block_index(F.col(table.id_column).cast("bigint"), table.rows_per_location) + 1
    )
    return df.select(
        F.col("LOCID").cast("bigint").alias("locnum"),
        position.alias("position"),
        "shard",
    )


def _apply_changes(stored_df: DataFrame, pending: Dimension, peril: int) -> DataFrame:
    """Drop the stored rows of deleted locations and update the values of upserted ones."""
    df = pending.join(
        stored_df.withColumn("locnum", F.col("LOCID").cast("bigint")), "locnum", "left"
    )
    df = df.filter(~F.col("is_deleted").eqNullSafe(True))
    if "VALUEAMT" in stored_df.columns:
        values = F.array(*get_peril_by_number(peril).value_columns)
        coverage_idx = F.pmod(
            F.col("LOCCVGID").cast("bigint") - 1, F.lit(len(COVERAGES))
        ).cast("int")
        is_upserted = F.col("is_deleted").isNotNull()
        df = df.withColumn(
            "VALUEAMT",
            F.when(is_upserted, F.get(values, coverage_idx)).otherwise(
                F.col("VALUEAMT")
            ),
        )
    return conform_to_schema(df, dict(stored_df.dtypes))
