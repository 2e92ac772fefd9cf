"""Reader for a dataset directory that stores each standard table as `<name>.parquet`."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stormledger.operators.tables import union_tagged
from stormledger.settings import GROSS, GROUND_UP, Lobs
from stormledger.sources.loss_files import read_lobs, read_losses, read_perspectives
from stormledger.sources.parquet import read_parquet, read_with_schema
from stormledger.sources.targets import CATALOG_COLUMNS, CATALOG_KEYS, Catalog

LOSS_TABLES = {GROUND_UP: "losses_gu", GROSS: "losses_gr"}


@dataclass(frozen=True)
class DataFolder:
    """Reads the tables of a single model run and its underlying exposure data."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def read(self, table: str, *required_columns: str) -> DataFrame:
        return read_parquet(self.spark, self.path(table), required_columns)

    def losses(self, table: str, *columns: str) -> DataFrame:
        """Read the given columns from a loss table. Fails if any file is missing one of them."""
        return read_losses(self.spark, self.path(table), columns).selectExpr(*columns)

    @property
    def loss_paths(self) -> dict[str, str]:
        return {
            perspective: self.path(table) for perspective, table in LOSS_TABLES.items()
        }

    def ground_up(self, *columns: str) -> DataFrame:
        return self.losses(LOSS_TABLES[GROUND_UP], *columns)

    def gross(self, *columns: str) -> DataFrame:
        return self.losses(LOSS_TABLES[GROSS], *columns)

    def both(self, *columns: str) -> DataFrame:
        """Union the given columns of the ground-up and gross losses, adding a `perspective` column."""
        return union_tagged(
            read_perspectives(self.spark, self.loss_paths, columns), "perspective"
        )

    def accepted_run(self, *columns: str) -> DataFrame:
        """Read the ground-up losses of the prior run used as the validation baseline."""
        return self.losses("losses_prior", *columns)

    def current_and_accepted(self, *columns: str) -> tuple[DataFrame, DataFrame]:
        return self.ground_up(*columns), self.accepted_run(*columns)

    def ground_up_and_gross(self, *columns: str) -> tuple[DataFrame, DataFrame]:
        return self.ground_up(*columns), self.gross(*columns)

    def locations(self) -> DataFrame:
        return self.read("locations")

    def lobs(self) -> Lobs:
        return read_lobs(self.spark, self.path("lobs"))

    def catalog(self) -> Catalog:
        return Catalog(
            read_with_schema(self.spark, self.path("target_columns"), CATALOG_COLUMNS),
            read_with_schema(self.spark, self.path("target_keys"), CATALOG_KEYS),
        )
