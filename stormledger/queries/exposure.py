"""Queries that read, validate, aggregate and load insured locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormledger.operators import clusters, locations
from stormledger.operators.coverages import unpivot_coverages
from stormledger.operators.target_columns import (
    build_column_plan,
    build_coverage_rules,
    build_earthquake_detail_rules,
)
from stormledger.plans import exposure, incremental
from stormledger.plans.exposure_update import update_exposure
from stormledger.queries.data_folder import DataFolder
from stormledger.sources.delimited import parse_location_file
from stormledger.sources.targets import FolderTargets
from stormledger.workspace import new_work_path


def exposure_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the locations' earthquake coverage into shards and return a summary per shard and table."""
    reader = DataFolder(spark, data_dir)
    return exposure.load_location_file(
        spark, reader.path("locations"), _create_folder_load(reader)
    )


def update_loaded_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the locations into shards, apply the change log and return all resulting rows."""
    reader = DataFolder(spark, data_dir)
    config = _create_folder_load(reader)
    exposure.load_location_file(spark, reader.path("locations"), config)
    return update_exposure(
        reader.read("location_changes"),
        config.targets,
        config.catalog,
        f"{config.rejects}/unusable",
    )


def location_coverages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return three earthquake coverage rows per location, with sequential IDs."""
    reader = DataFolder(spark, data_dir)
    return exposure.load_coverages(reader.locations(), _create_folder_load(reader))


def earthquake_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return one earthquake detail row per location, with sequential IDs."""
    reader = DataFolder(spark, data_dir)
    details = exposure.load_earthquake_details(
        reader.locations(), _create_folder_load(reader)
    )
    id_columns = ["eqdetid", "locid", "shard"]
    return details.select(*id_columns, *details.drop(*id_columns).columns)


def shard_locations_in_file_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard the location file in its original order and return each row's sequential ID and shard."""
    shards = exposure.write_shards_in_file_order(
        DataFolder(spark, data_dir).locations(), new_work_path(spark, "shards")
    )
    return shards.select("line_no", "locnum", "locid", "shard")


def unpivot_wind_coverages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each location row's wind values into three rows with coverage codes, keeping all other columns."""
    return unpivot_coverages(
        DataFolder(spark, data_dir).locations(), locations.WIND.number
    )


def read_location_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw location file into typed rows and quarantine malformed lines."""
    parsed = parse_location_file(DataFolder(spark, data_dir).read("location_lines"))
    return parsed.quarantine(new_work_path(spark, "malformed"))


def target_column_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fill rule for each column of the earthquake load's two target tables."""
    catalog = DataFolder(spark, data_dir).catalog()
    return build_column_plan(
        *catalog, [build_coverage_rules(), build_earthquake_detail_rules()]
    ).drop("data_type")


def validate_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find location records that would fail or distort a load, returning one row per failed check."""
    return locations.find_location_problems(DataFolder(spark, data_dir).locations())


def merge_location_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change log's upserts and deletes to the stored insured values and return the result."""
    reader = DataFolder(spark, data_dir)
    work_dir = new_work_path(spark, "insured-values")
    incremental.store_insured_values(reader.locations(), f"{work_dir}/store")
    return incremental.merge_location_changes(
        reader.read("location_changes"), f"{work_dir}/store", f"{work_dir}/unusable"
    )


def exposure_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum insured values per peril at zone, country and portfolio level."""
    return locations.exposure_totals(DataFolder(spark, data_dir).locations())


def exposure_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster insured locations into contiguous dense areas and sum the insured wind value per cluster."""
    return clusters.exposure_clusters(DataFolder(spark, data_dir).locations())


def _create_folder_load(reader: DataFolder) -> exposure.Load:
    work_dir = new_work_path(reader.spark, "exposure")
    return exposure.Load(
        FolderTargets(f"{work_dir}/targets"), reader.catalog(), f"{work_dir}/rejects"
    )
