"""Load a location file into sharded exposure databases."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.layouts import LOCATION_FILE
from stormledger.operators.coverages import (
    COVERAGES,
    LOCATIONS_PER_SHARD,
    coverage_rows,
    earthquake_detail_rows,
    validate_locations,
    shard_locations,
)
from stormledger.operators.locations import EARTHQUAKE, get_peril_by_number
from stormledger.operators.tables import require_columns, union_all
from stormledger.operators.target_columns import (
    EXPOSURE_CURRENCY,
    FillRules,
    conform_to_target,
    build_coverage_rules,
    build_earthquake_detail_rules,
    fetch_column_plan,
    with_constants,
)
from stormledger.sources.delimited import TAB, read_location_file_by_header
from stormledger.sources.encodings import UTF_8
from stormledger.sources.parquet import read_parquet, save_table, write_parquet
from stormledger.sources.targets import Catalog, LoadMetadata, Targets


@dataclass(frozen=True)
class Load:
    """Targets and options for an exposure load.

    Attributes:
        targets: Target databases. Shard i overwrites the rows of target i.
        catalog: Table definitions shared by all targets.
        rejects: Output directory for rejected records.
        peril: 1 for earthquake or 2 for wind. Only earthquake has a detail table.
        currency: Currency of all values.
        shard_size: Locations per target.
        in_file_order: Load every record with a sequential ID, instead of deduplicated records keyed by `locnum`.
    """

    targets: Targets
    catalog: Catalog
    rejects: str
    peril: int = EARTHQUAKE.number
    currency: str = EXPOSURE_CURRENCY
    shard_size: int = LOCATIONS_PER_SHARD
    in_file_order: bool = False

    def __post_init__(self) -> None:
        get_peril_by_number(self.peril)

    @property
    def required_columns(self) -> list[str]:
        return ["locnum", *get_peril_by_number(self.peril).value_columns]

    @property
    def tables(self) -> list[TargetTable]:
        return get_target_tables(self.peril, self.currency)


class TargetTable(NamedTuple):
    """A target table's fill rules and the transformation that builds its rows from sharded locations."""

    rules: FillRules
    prepare: Callable[[DataFrame], DataFrame]
    rows_per_location: int

    @property
    def name(self) -> str:
        return self.rules.table

    @property
    def id_column(self) -> str:
        return self.rules.generated[0]


def get_target_tables(peril: int, currency: str) -> list[TargetTable]:
    """Return the coverage table, plus the detail table if the peril is earthquake."""
    coverages = TargetTable(
        build_coverage_rules(peril, currency),
        partial(coverage_rows, peril=peril),
        len(COVERAGES),
    )
    details = TargetTable(
        build_earthquake_detail_rules(currency), earthquake_detail_rows, 1
    )
    return [coverages, details] if peril == EARTHQUAKE.number else [coverages]


class _LoadedTable(NamedTuple):
    rules: FillRules
    prepared: DataFrame
    written: DataFrame


def load_location_file(
    spark: SparkSession,
    path: str,
    config: Load,
    separator: str = TAB,
    multiline: bool = True,
    encoding: str = UTF_8,
) -> DataFrame:
    """Run `load_exposure` on a .parquet table or a delimited file parsed by `read_location_file_by_header`."""
    if path.rstrip("/").endswith(".parquet"):
        return load_exposure(read_parquet(spark, path, config.required_columns), config)
    required_schema = {name: LOCATION_FILE[name] for name in config.required_columns}
    parsed = read_location_file_by_header(
        spark, path, required_schema, separator, multiline, encoding
    )
    stats_df = load_exposure(parsed.records, config)
    parsed.quarantine(f"{config.rejects}/malformed")
    return stats_df


def load_exposure(locations_df: DataFrame, config: Load) -> DataFrame:
    """Overwrite the targets' coverage and detail rows, and return post-load statistics per table and shard.

    Nothing is written unless the catalog is compatible and there are enough targets. The load is idempotent
    and safe to rerun after a failure.
    """
    tables = _replace(locations_df, config, config.tables)
    return union_all(
        _read_shard_stats(config.targets, table.rules, table.written)
        for table in tables
    )


def load_coverages(locations_df: DataFrame, config: Load) -> DataFrame:
    """Overwrite only the coverage rows, and return them with their constant columns."""
    (table,) = _replace(locations_df, config, config.tables[:1])
    return with_constants(table.prepared, table.rules)


def load_earthquake_details(locations_df: DataFrame, config: Load) -> DataFrame:
    """Overwrite only the earthquake-detail rows, and return them with their constant columns."""
    if config.peril != EARTHQUAKE.number:
        raise ValueError(
            f"earthquake details need peril {EARTHQUAKE.number}, not {config.peril}"
        )
    (table,) = _replace(locations_df, config, config.tables[1:])
    return with_constants(table.prepared, table.rules)


def write_shards_in_file_order(
    locations_df: DataFrame, output: str, shard_size: int = LOCATIONS_PER_SHARD
) -> DataFrame:
    """Write locations to consecutive `shard=<i>` partitions, assigning a sequential `locid` in file order."""
    return save_table(
        shard_locations(locations_df, shard_size, in_file_order=True).drop("position"),
        output,
        ["shard"],
    )


def _replace(
    locations_df: DataFrame, config: Load, target_tables: Sequence[TargetTable]
) -> list[_LoadedTable]:
    plans = fetch_column_plan(*config.catalog, [table.rules for table in target_tables])
    sharded_df = _validate_and_shard(locations_df, config)

    tables = []
    for rules, prepare, _ in target_tables:
        prepared_df = prepare(sharded_df)
        tables.append(
            _LoadedTable(
                rules,
                prepared_df,
                conform_to_target(prepared_df, rules, plans[rules.table]),
            )
        )
    metadata = LoadMetadata(
        config.peril, config.currency, config.shard_size, config.in_file_order
    )
    config.targets.replace(
        {table.rules.table: table.written for table in tables}, metadata
    )
    return tables


def _validate_and_shard(locations_df: DataFrame, config: Load) -> DataFrame:
    """Number and shard the valid records, check target capacity, and write out any rejected records."""
    columns = (
        ["line_no", *config.required_columns]
        if config.in_file_order
        else config.required_columns
    )
    require_columns(locations_df.columns, columns, "the location file")
    valid_df, rejected_df = (
        (locations_df, None)
        if config.in_file_order
        else validate_locations(locations_df)
    )
    sharded_df = shard_locations(
        valid_df.select(*columns), config.shard_size, config.in_file_order
    )
    if config.targets.count is not None:
        num_shards = math.ceil(sharded_df.count() / config.shard_size)
        if num_shards > config.targets.count:
            raise ValueError(
                f"the locations fill {num_shards} shards, but there are only {config.targets.count} targets"
            )
    if rejected_df is not None:
        write_parquet(rejected_df, f"{config.rejects}/rejected")
    return sharded_df


def _read_shard_stats(
    targets: Targets, rules: FillRules, written_df: DataFrame
) -> DataFrame:
    """Read one table back from the targets and return one row of statistics per shard."""
    (id_column,) = rules.generated
    dtypes = dict(written_df.dtypes)
    schema = {
        name: dtypes[name]
        for name in (id_column, "LOCID", "VALUEAMT", "shard")
        if name in dtypes
    }
    value = F.col("VALUEAMT") if "VALUEAMT" in schema else F.lit(None)

    def compute_stats(df: DataFrame) -> DataFrame:
        return df.groupBy("shard").agg(
            F.lit(rules.table).alias("table_name"),
            F.count("*").alias("row_count"),
            F.min(id_column).cast("bigint").alias("first_id"),
            F.max(id_column).cast("bigint").alias("last_id"),
            F.min("LOCID").cast("bigint").alias("min_locid"),
            F.max("LOCID").cast("bigint").alias("max_locid"),
            F.sum(value.cast("double")).alias("value_total"),
        )

    return targets.summarize(
        written_df.sparkSession, rules.table, schema, compute_stats
    )
