"""Parquet and JDBC targets for sharded exposure loads."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence, Set
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import NamedTuple, Protocol

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.literals import create_literal_df
from stormledger.layouts import Layout, to_ddl
from stormledger.operators.tables import conform_to_schema
from stormledger.session import map_concurrently
from stormledger.sources.file_tasks import copy_files
from stormledger.sources.files import (
    FileSystemClient,
    literal_path,
    parent_folder,
    require_replaceable,
)
from stormledger.sources.parquet import (
    NO_CHECKSUM_OPTIONS,
    read_with_schema,
    save_table,
    write_parquet,
)
from stormledger.sources.publishing import VersionedFolder
from stormledger.workspace import new_work_path

CATALOG_COLUMNS: Layout = {
    "table_name": "string",
    "column_name": "string",
    "ordinal_position": "int",
    "data_type": "string",
}
CATALOG_KEYS: Layout = {
    "table_name": "string",
    "column_name": "string",
    "referenced_table": "string",
}

RECORD_FILE = "_load.json"


class Catalog(NamedTuple):
    """A target's table metadata, as `CATALOG_COLUMNS` and `CATALOG_KEYS`. Only foreign keys set `referenced_table`."""

    columns: DataFrame
    keys: DataFrame


@dataclass(frozen=True)
class LoadMetadata:
    """Load settings that incremental updates must reuse.

    `last_position` is the high-water mark of assigned location positions. Updates record it because it may
    no longer be derivable from the remaining rows.
    """

    peril: int
    currency: str
    shard_size: int
    in_file_order: bool
    last_position: int | None = None


class Targets(Protocol):
    """A sequence of databases storing one sharded portfolio, with shard i in target i."""

    @property
    def count(self) -> int | None:
        """The number of targets, or None if they are created on demand."""

    def replace(self, tables: Mapping[str, DataFrame], metadata: LoadMetadata) -> None:
        """Overwrite each target with the rows for its `shard`. Targets without a shard are left empty."""

    def summarize(
        self,
        spark: SparkSession,
        table: str,
        layout: Layout,
        summary: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Aggregate the loaded rows with `summary`, which must return one row per `shard`."""


@dataclass(frozen=True)
class FolderTargets:
    """Parquet targets, partitioned as `<root>/<table>/shard=<i>`.

    The root is published atomically, so an interrupted load leaves all tables and shards on either the old or the
    new version. `RECORD_FILE` stores the load metadata and table schemas alongside the data.
    """

    root: str
    count: int | None = None

    def replace(
        self,
        tables: Mapping[str, DataFrame],
        metadata: LoadMetadata,
        shards: Set[int] | None = None,
    ) -> None:
        """Overwrite the given tables in all shards, or only in `shards`. Other shards and sharded tables are kept.

        Unsharded tables are specific to the load that wrote them, and are dropped unless passed again.
        """
        spark = next(iter(tables.values())).sparkSession
        root, manifest = self._published(spark)
        existing_layouts = manifest.get("tables", {})
        require_replaceable(
            spark,
            self.root,
            "|".join(map(re.escape, [RECORD_FILE, *existing_layouts, *tables])),
        )
        layouts = {
            name: layout
            for name, layout in existing_layouts.items()
            if "shard" in layout
        }
        replaced_shards_by_table = {
            name: shards if name in tables else set() for name in layouts
        }
        layouts |= {name: dict(df.dtypes) for name, df in tables.items()}

        with VersionedFolder(spark, self.root).draft() as draft:

            def write_table(name: str) -> None:
                if name in tables:
                    write_parquet(
                        tables[name],
                        f"{draft}/{name}",
                        ["shard"] if "shard" in layouts[name] else [],
                    )
                else:
                    FileSystemClient(spark, draft).make_folder(f"{draft}/{name}")
                if (replaced := replaced_shards_by_table.get(name)) is not None:
                    _copy_unchanged_shards(
                        spark,
                        f"{root}/{name}",
                        f"{draft}/{name}",
                        layouts[name],
                        replaced,
                    )

            map_concurrently(spark, write_table, layouts)
            manifest = json.dumps({**asdict(metadata), "tables": layouts}, indent=2)
            FileSystemClient(spark, draft).write_text(
                f"{draft}/{RECORD_FILE}", manifest
            )

    def record(self, spark: SparkSession) -> LoadMetadata:
        """Return the load metadata, or raise `FileNotFoundError` if nothing has been loaded."""
        _, manifest = self._published(spark)
        if not manifest.pop("tables", None):
            raise FileNotFoundError(f"nothing has been loaded into {self.root}")
        return LoadMetadata(**manifest)

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Return all published tables, keyed by name."""
        root, manifest = self._published(spark)
        layouts = manifest.get("tables", {})
        return {
            name: read_with_schema(spark, f"{root}/{name}", layout)
            for name, layout in layouts.items()
        }

    def summarize(
        self,
        spark: SparkSession,
        table: str,
        layout: Layout,
        summary: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        return summary(read_with_schema(spark, f"{self.root}/{table}", layout))

    def _published(self, spark: SparkSession) -> tuple[str, dict]:
        root = VersionedFolder(spark, self.root).current()
        fs = FileSystemClient(spark, self.root)
        path = f"{root}/{RECORD_FILE}"
        return root, json.loads(fs.read_text(path)) if fs.is_file(path) else {}


@dataclass(frozen=True)
class JdbcTargets:
    """SQL database targets whose tables already exist with identical schemas.

    Executors insert a shard into staging tables. A single transaction then deletes the old rows and inserts
    the deduplicated staged rows, so task retries are idempotent and an interrupted load leaves each database
    with either its old or its new data. DELETE is used because TRUNCATE fails on tables referenced by
    foreign keys.
    """

    urls: Sequence[str] = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def count(self) -> int:
        return len(self.urls)

    def catalog(self, spark: SparkSession, tables: Sequence[str]) -> Catalog:
        """Read column and foreign key metadata for `tables` from the first database."""
        columns, keys = [], []
        with self._connection(spark, self.urls[0]) as connection:
            db_metadata = connection.getMetaData()
            for table in tables:
                stored_name = (
                    table.upper() if db_metadata.storesUpperCaseIdentifiers() else table
                )
                table_ref = (
                    connection.getCatalog(),
                    connection.getSchema(),
                    stored_name,
                )
                column_rows = _fetch_rows(
                    db_metadata.getColumns(*table_ref, "%"),
                    "COLUMN_NAME",
                    "ORDINAL_POSITION",
                    "TYPE_NAME",
                )
                columns += [
                    (table, name.upper(), int(position), dtype.lower())
                    for name, position, dtype in column_rows
                ]
                foreign_keys = _fetch_rows(
                    db_metadata.getImportedKeys(*table_ref),
                    "FKCOLUMN_NAME",
                    "PKTABLE_NAME",
                )
                keys += [
                    (table, name.upper(), referenced_table)
                    for name, referenced_table in foreign_keys
                ]
        return Catalog(
            create_literal_df(spark, columns, CATALOG_COLUMNS),
            create_literal_df(spark, keys, CATALOG_KEYS),
        )

    def replace(self, tables: Mapping[str, DataFrame], metadata: LoadMetadata) -> None:
        """Overwrite the tables in each database with the rows for its shard.

        `metadata` is not persisted: separate databases cannot commit atomically, so updates are not supported.
        """
        for name, df in tables.items():
            _validate_sql_identifiers(name, *df.columns)
        spark = next(iter(tables.values())).sparkSession
        # Partition by shard once so that each database's job reads only its own files.
        partitioned_tables = {
            name: save_table(df, new_work_path(spark, name), ["shard"])
            for name, df in tables.items()
        }
        map_concurrently(
            spark,
            lambda shard: self._replace_shard(spark, shard, partitioned_tables),
            range(self.count),
        )

    def summarize(
        self,
        spark: SparkSession,
        table: str,
        layout: Layout,
        summary: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        def summarize_shard(shard: int) -> Row | None:
            shard_df = spark.read.jdbc(
                self.urls[shard], table, properties=dict(self.properties)
            )
            return summary(
                conform_to_schema(shard_df.withColumn("shard", F.lit(shard)), layout)
            ).first()

        rows = filter(None, map_concurrently(spark, summarize_shard, range(self.count)))
        return create_literal_df(
            spark, rows, dict(summary(create_literal_df(spark, [], layout)).dtypes)
        )

    def _replace_shard(
        self, spark: SparkSession, shard: int, tables: Mapping[str, DataFrame]
    ) -> None:
        url = self.urls[shard]
        staging_tables, swap_statements = [], []
        with self._connection(spark, url) as connection:
            try:
                for name, df in tables.items():
                    shard_df = df.filter(F.col("shard") == shard).drop("shard")
                    staging_table, columns = (
                        f"{name}_stage_{uuid.uuid4().hex[:12]}",
                        ", ".join(shard_df.columns),
                    )
                    _execute_transaction(
                        connection,
                        [_build_empty_table_ddl(url, name, staging_table, columns)],
                    )
                    staging_tables.append(staging_table)
                    shard_df.write.jdbc(
                        url,
                        staging_table,
                        mode="append",
                        properties=dict(self.properties),
                    )
                    swap_statements += [
                        f"DELETE FROM {name}",
                        f"INSERT INTO {name} ({columns}) SELECT DISTINCT {columns} FROM {staging_table}",
                    ]
                _execute_transaction(connection, swap_statements)
            finally:
                _execute_transaction(
                    connection,
                    [f"DROP TABLE {staging_table}" for staging_table in staging_tables],
                )

    @contextmanager
    def _connection(self, spark: SparkSession, url: str) -> Iterator[JavaObject]:
        jvm = spark._jvm
        if "driver" in self.properties:
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                self.properties["driver"]
            )
        properties = jvm.java.util.Properties()
        properties.putAll(dict(self.properties))
        connection = jvm.java.sql.DriverManager.getConnection(url, properties)
        try:
            yield connection
        finally:
            connection.close()


def _copy_unchanged_shards(
    spark: SparkSession, table: str, draft: str, layout: Layout, replaced: Set[int]
) -> None:
    """Copy the files of shards not in `replaced`. Files that only Spark can access are read and rewritten instead."""
    part_files = FileSystemClient(spark, table).find(table, "shard=*/part-*")
    unchanged_files = [
        path
        for path in part_files
        if int(parent_folder(path).rpartition("=")[2]) not in replaced
    ]
    if uncopied_files := copy_files(
        spark,
        {path: "/".join([draft, *path.split("/")[-2:]]) for path in unchanged_files},
    ):
        df = (
            spark.read.schema(to_ddl(layout))
            .option("basePath", table)
            .parquet(*map(literal_path, uncopied_files))
        )
        df.write.mode("append").options(**NO_CHECKSUM_OPTIONS).partitionBy(
            "shard"
        ).parquet(draft)


def _build_empty_table_ddl(url: str, table: str, new_table: str, columns: str) -> str:
    """Build the DDL to create an empty table with the given columns of `table`."""
    if url.startswith("jdbc:sqlserver:"):
        return f"SELECT {columns} INTO {new_table} FROM {table} WHERE 1 = 0"
    return f"CREATE TABLE {new_table} AS SELECT {columns} FROM {table} WITH NO DATA"


def _execute_transaction(connection: JavaObject, statements: Sequence[str]) -> None:
    connection.setAutoCommit(False)
    try:
        jdbc_statement = connection.createStatement()
        for sql in statements:
            jdbc_statement.executeUpdate(sql)
        connection.commit()
    finally:
        connection.rollback()


def _fetch_rows(result_set: JavaObject, *columns: str) -> list[tuple[str, ...]]:
    rows = []
    while result_set.next():
        rows.append(tuple(result_set.getString(column) for column in columns))
    return rows


def _validate_sql_identifiers(*names: str) -> None:
    for name in names:
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
            raise ValueError(f"{name!r} is not a plain SQL name")
