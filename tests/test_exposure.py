"""Tests for loading locations into sharded folders and databases."""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from stormledger.operators.coverages import unpivot_coverages
from stormledger.operators.location_changes import CHANGE_SCHEMA
from stormledger.operators.locations import find_location_problems
from stormledger.operators.tables import SchemaError
from stormledger.operators.target_columns import FillRules, build_column_plan
from stormledger.plans.exposure import (
    Load,
    load_coverages,
    load_earthquake_details,
    load_exposure,
    load_location_file,
)
from stormledger.plans.exposure_update import update_exposure
from stormledger.session import session_settings
from stormledger.sources import targets as target_module
from stormledger.sources.targets import (
    CATALOG_COLUMNS,
    CATALOG_KEYS,
    Catalog,
    FolderTargets,
    JdbcTargets,
)
from tests.support import (
    assert_same_rows,
    read_folder_contents,
    make_location_df,
    table,
    collect_tuples,
)

TARGET_TABLES = {
    "loccvg": {
        "LOCCVGID": "bigint",
        "LOCID": "bigint",
        "TERMSETID": "bigint",
        "LOSSTYPE": "int",
        "LABELID": "int",
        "COVGMODE": "int",
        "PERIL": "int",
        "VALUEAMT": "float",
        "LIMITAMT": "float",
        "VALUECUR": "varchar",
    },
    "eqdet": {
        "EQDETID": "bigint",
        "LOCID": "bigint",
        "DI": "int",
        "USEROCC": "varchar",
        "STARTDATE": "timestamp",
        "SURVEYED": "timestamp",
    },
}
DETAIL_DEFAULTS = (-1, " ", datetime(9999, 12, 31), datetime(1900, 1, 1))

# Expected target table summaries with two locations per shard.
EXPECTED_TABLE_SUMMARIES = [
    (0, "loccvg", 6, 1, 6, 10, 20, 28.0),
    (0, "eqdet", 2, 1, 2, 10, 20, None),
    (1, "loccvg", 3, 7, 9, 30, 30, 29.0),
    (1, "eqdet", 1, 3, 3, 30, 30, None),
]


def make_numbered_locations(spark, *locnums: int | None):
    return make_location_df(
        spark,
        [{"locnum": n, "eqcv1val": n, "eqcv3val": -1, "wscv2val": 5} for n in locnums],
    )


@pytest.fixture
def locations(spark):
    return make_numbered_locations(spark, 30, 15, None, 10, 15, 20)


@pytest.fixture
def load(spark, tmp_path) -> Load:
    columns = [
        (table_name, column, position, data_type)
        for table_name, schema in TARGET_TABLES.items()
        for position, (column, data_type) in enumerate(schema.items(), 1)
    ]
    foreign_keys = [
        ("loccvg", "TERMSETID", "termset"),
        ("loccvg", "LOCID", "site"),
        ("site", "VALUECUR", "currency"),
    ]
    catalog = Catalog(
        table(spark, columns[::-1], CATALOG_COLUMNS),
        table(spark, foreign_keys, CATALOG_KEYS),
    )
    return Load(
        FolderTargets(f"{tmp_path}/targets"),
        catalog,
        f"{tmp_path}/rejects",
        currency="CHF",
        shard_size=2,
    )


def test_writes_shards_with_sequential_ids_and_catalog_schema(
    locations, load, tmp_path
):
    assert_same_rows(load_exposure(locations, load), EXPECTED_TABLE_SUMMARIES)

    coverages = pq.read_table(tmp_path / "targets/loccvg/shard=1")
    assert coverages.column_names == [
        name for name in TARGET_TABLES["loccvg"] if name != "TERMSETID"
    ]
    assert coverages.schema.types == [pa.int64()] * 2 + [pa.int32()] * 4 + [
        pa.float64()
    ] * 2 + [pa.string()]
    assert sorted(collect_tuples(coverages)) == [
        (7, 30, 1, 7, 0, 1, 30.0, 0.0, "CHF"),
        (8, 30, 2, 8, 3, 1, None, 0.0, "CHF"),
        (9, 30, 3, 9, 0, 1, -1.0, 0.0, "CHF"),
    ]
    assert collect_tuples(pq.read_table(tmp_path / "targets/eqdet/shard=1")) == [
        (3, 30, *DETAIL_DEFAULTS)
    ]
    rejected = collect_tuples(
        pq.read_table(tmp_path / "rejects/rejected"), "line_no", "reason"
    )
    assert sorted(rejected) == [
        (2, "repeated_locnum"),
        (3, "missing_locnum"),
        (5, "repeated_locnum"),
    ]


def test_smaller_load_fully_overwrites_previous_load(spark, locations, load):
    load_exposure(locations, load)
    summary_df = load_exposure(make_numbered_locations(spark, 77), load)
    assert_same_rows(
        summary_df,
        [(0, "loccvg", 3, 1, 3, 77, 77, 76.0), (0, "eqdet", 1, 1, 1, 77, 77, None)],
    )


def test_file_order_mode_loads_all_rows_with_surrogate_keys(locations, load):
    details_df = load_earthquake_details(
        locations, replace(load, in_file_order=True, shard_size=4)
    )
    assert_same_rows(
        details_df.select("eqdetid", "locid", "shard"),
        [(n, n, n // 5) for n in range(1, 7)],
    )


def test_wind_load_from_text_file_skips_earthquake_details(spark, load, tmp_path):
    lines = [
        "ACCNTNUM\tLOCNUM\tWSCV1VAL\tWSCV2VAL\tWSCV3VAL",
        "1\t8\t1\t2\t",
        "1\tcut",
        "1\t4\t10\t20\t30",
    ]
    (tmp_path / "locations.txt").write_text("\n".join(lines))
    summary_df = load_location_file(
        spark, f"{tmp_path}/locations.txt", replace(load, peril=2)
    )
    assert collect_tuples(summary_df) == [(0, "loccvg", 6, 1, 6, 4, 8, 63.0)]
    assert set(
        collect_tuples(pq.read_table(tmp_path / "targets/loccvg"), "PERIL", "LABELID")
    ) == {(2, 7), (2, 8), (2, 9)}
    assert collect_tuples(pq.read_table(tmp_path / "rejects/malformed")) == [
        (3, "1\tcut")
    ]


def test_invalid_load_fails_before_writing(locations, load, tmp_path):
    with pytest.raises(ValueError, match="fill 2 shards"):
        load_exposure(locations, replace(load, targets=replace(load.targets, count=1)))
    with pytest.raises(ValueError, match="peril"):
        replace(load, peril=3)
    with pytest.raises(ValueError, match="need peril 1"):
        load_earthquake_details(locations, replace(load, peril=2))
    with pytest.raises(SchemaError, match="eqcv2val"):
        load_exposure(locations.drop("eqcv2val"), load)
    catalog_without_eqdet = load.catalog._replace(
        columns=load.catalog.columns.filter("table_name <> 'eqdet'")
    )
    with pytest.raises(SchemaError, match="no table eqdet"):
        load_exposure(locations, replace(load, catalog=catalog_without_eqdet))
    assert not list(tmp_path.iterdir())


def make_changes_df(spark, *changes: tuple):
    """Build a change log from (id, day, locnum, value for all coverages) tuples. Omit the value for a delete."""
    rows = [
        (
            change_id,
            datetime(2026, 1, day),
            "upsert" if values else "delete",
            locnum,
            *values * 6,
        )
        for change_id, day, locnum, *values in changes
    ]
    return table(spark, rows, CHANGE_SCHEMA)


def update(spark, load: Load, *changes: tuple) -> list[tuple]:
    """Apply changes, assert both tables are consistent, and return (position, shard, locid, building value) per location."""
    rows = collect_tuples(
        update_exposure(
            make_changes_df(spark, *changes),
            load.targets,
            load.catalog,
            f"{load.rejects}/unusable",
        )
    )
    buildings = sorted(
        (row_id // 3 + 1, shard, locid, value)
        for _, row_id, shard, locid, loss_type, value in rows
        if loss_type == 1
    )
    assert sorted(row[1:4] for row in rows if row[0] == "eqdet") == [
        row[:3] for row in buildings if load.peril == 1
    ]
    assert len(rows) == (5 - load.peril) * len(buildings)
    return buildings


@pytest.mark.parametrize("failing", ["loccvg", "eqdet"])
def test_write_failure_leaves_both_tables_unchanged(
    spark, locations, load, tmp_path, monkeypatch, failing
):
    load_exposure(locations, load)
    snapshot = read_folder_contents(tmp_path / "targets")
    original_write = target_module.write_parquet

    def fail_on_one_table(df, path: str, *options) -> None:
        original_write(
            df.filter(f"assert_true({not path.endswith(failing)}, 'stopped') IS NULL"),
            path,
            *options,
        )

    with monkeypatch.context() as patch:
        patch.setattr(target_module, "write_parquet", fail_on_one_table)
        with pytest.raises(Exception, match="stopped"):
            load_exposure(make_numbered_locations(spark, 77), load)
        with pytest.raises(Exception, match="stopped"):
            update(spark, load, (1, 1, 20), (2, 1, 77, 7.0))
    assert read_folder_contents(tmp_path / "targets") == snapshot and not list(
        tmp_path.glob(".targets*")
    )
    assert update(spark, load, (1, 1, 20), (2, 1, 77, 7.0)) == [
        (1, 0, 10, 10.0),
        (3, 1, 30, 30.0),
        (4, 1, 77, 7.0),
    ]


def test_single_table_load_preserves_other_table(spark, locations, load, tmp_path):
    load_exposure(locations, load)
    details = collect_tuples(pq.read_table(tmp_path / "targets/eqdet"))
    load_coverages(make_numbered_locations(spark, 77), load)
    assert sorted(collect_tuples(pq.read_table(tmp_path / "targets/eqdet"))) == sorted(
        details
    )
    assert set(collect_tuples(pq.read_table(tmp_path / "targets/loccvg"), "LOCID")) == {
        (77,)
    }


def test_updates_preserve_ids_and_never_reuse_positions(
    spark, locations, load, tmp_path
):
    load_exposure(locations, load)
    changes = [
        (1, 5, 10, None),
        (2, 4, 10, 1.0),
        (3, 5, 99, 9.0),
        (4, 5, 15, 1.5),
        (5, 5, 20),
        (6, 5, 8),
        (7, 5, None),
    ]
    expected = [(1, 0, 10, None), (3, 1, 30, 30.0), (4, 1, 15, 1.5), (5, 2, 99, 9.0)]
    assert update(spark, load, *changes) == expected
    assert collect_tuples(pq.read_table(tmp_path / "targets/eqdet/shard=2")) == [
        (5, 99, *DETAIL_DEFAULTS)
    ]
    assert set(
        collect_tuples(pq.read_table(tmp_path / "targets/loccvg"), "VALUECUR")
    ) == {("CHF",)}
    assert collect_tuples(
        pq.read_table(tmp_path / "rejects/unusable"), "change_id", "reason"
    ) == [(7, "missing_locnum")]

    # Replayed changes and changes older than those already applied are no-ops.
    snapshot = read_folder_contents(tmp_path / "targets")
    assert (
        update(spark, load, *changes[2:4], (8, 1, 10, 2.0), (9, 1, 20, 2.0)) == expected
    )
    assert read_folder_contents(tmp_path / "targets") == snapshot

    assert update(spark, load, (10, 6, 99)) == expected[:-1]
    assert update(spark, load, (11, 7, 20, 2.0)) == [*expected[:-1], (6, 2, 20, 2.0)]

    # A full reload resets the incremental update state.
    load_exposure(locations, load)
    assert update(spark, load, *changes) == expected


@pytest.mark.parametrize("only_spark_can_open", [False, True])
def test_update_rewrites_only_affected_shards(
    spark, locations, load, tmp_path, only_spark_can_open
):
    if only_spark_can_open:
        load = replace(load, targets=FolderTargets("viewfs://shards/in/targets"))
    with session_settings(
        spark, {"fs.viewfs.mounttable.shards.link./in": tmp_path.as_uri()}
    ):
        load_exposure(locations, load)
        snapshot = read_folder_contents(tmp_path / "targets/loccvg/shard=0")
        assert update(spark, load, (1, 1, 30, 3.0)) == [
            (1, 0, 10, 10.0),
            (2, 0, 20, 20.0),
            (3, 1, 30, 3.0),
        ]
    assert (
        only_spark_can_open
        or read_folder_contents(tmp_path / "targets/loccvg/shard=0") == snapshot
    )


def test_update_applies_wind_values_to_wind_load(spark, locations, load):
    wind_config = replace(load, peril=2)
    load_exposure(locations, wind_config)
    assert update(spark, wind_config, (1, 1, 30), (2, 1, 10, 4.0), (3, 1, 5, 6.0))[
        ::2
    ] == [(1, 0, 10, 4.0), (4, 1, 5, 6.0)]


def test_invalid_update_fails_before_writing(spark, locations, load, tmp_path):
    changes = [(1, 1, 1, 1.0), (2, 1, 2, 1.0)]
    with pytest.raises(FileNotFoundError, match="nothing has been loaded"):
        update(spark, load, *changes)
    load_exposure(locations, replace(load, in_file_order=True))
    with pytest.raises(ValueError, match="under a counter"):
        update(spark, load, *changes)
    load_exposure(locations, load)
    snapshot = read_folder_contents(tmp_path)
    with pytest.raises(ValueError, match="fill 3 shards"):
        update(spark, replace(load, targets=replace(load.targets, count=2)), *changes)
    catalog_missing_column = load.catalog._replace(
        columns=load.catalog.columns.filter("column_name <> 'DI'")
    )
    with pytest.raises(SchemaError, match="no longer describes"):
        update(spark, replace(load, catalog=catalog_missing_column), *changes)
    assert read_folder_contents(tmp_path) == snapshot


def test_rejects_invalid_peril_and_missing_columns(locations):
    with pytest.raises(ValueError, match="peril"):
        unpivot_coverages(locations, 0)
    with pytest.raises(SchemaError, match="wscv3val"):
        find_location_problems(locations.drop("wscv3val"))


def test_first_matching_fill_rule_takes_precedence(spark):
    names = "ABCDEFGH"
    rules = FillRules(
        "t",
        "A",
        dict.fromkeys("AB", "b"),
        "ABCD",
        "ABCDE",
        "ABCDEF",
        dict.fromkeys("ABCDEFG", 9),
    )
    columns_df = table(
        spark, [("t", name, 1, "varchar") for name in names], CATALOG_COLUMNS
    )
    foreign_keys_df = table(
        spark,
        [("t", name, parent) for name in "ABC" for parent in ("u", "v", None)],
        CATALOG_KEYS,
    )
    expected_rules = [
        "generated",
        "mapped",
        "omitted",
        "null",
        "blank",
        "zero",
        "specific",
        "default",
    ]
    assert_same_rows(
        build_column_plan(columns_df, foreign_keys_df, [rules]).select(
            "column_name", "fill_rule", "fill_value"
        ),
        zip(names, expected_rules, [None, None, None, None, " ", "0", "9", "0"]),
    )


@pytest.fixture
def database_load(spark, load) -> Load:
    """Return a load config targeting three embedded, in-memory Derby databases, which open no network ports."""
    ddl_overrides = {
        "TERMSETID": "bigint REFERENCES termset",
        "LOCCVGID": "bigint PRIMARY KEY",
        "EQDETID": "bigint PRIMARY KEY",
        "VALUECUR": "varchar(3)",
        "USEROCC": "varchar(3)",
    }
    statements = ["CREATE TABLE termset (id bigint PRIMARY KEY)"]
    for table_name, schema in TARGET_TABLES.items():
        columns = ", ".join(
            f"{column} {ddl_overrides.get(column, data_type)}"
            for column, data_type in schema.items()
        )
        statements.append(f"CREATE TABLE {table_name} ({columns})")
    statements += [
        "CREATE TABLE note (cover bigint REFERENCES loccvg)",
        "ALTER TABLE eqdet ADD CHECK (LOCID <> 13)",
    ]

    targets = JdbcTargets([f"jdbc:derby:memory:{uuid.uuid4().hex}" for _ in range(3)])
    for url in targets.urls:
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            f"{url};create=true"
        )
        for statement in statements:
            connection.createStatement().executeUpdate(statement)
        connection.close()
    return replace(
        load, targets=targets, catalog=targets.catalog(spark, list(TARGET_TABLES))
    )


def test_jdbc_load_overwrites_each_shard_with_typed_values(
    spark, locations, database_load
):
    load_exposure(make_numbered_locations(spark, 1, 2, 3, 4, 5), database_load)
    assert_same_rows(load_exposure(locations, database_load), EXPECTED_TABLE_SUMMARIES)
    shard_url = database_load.targets.urls[1]
    coverages_df = spark.read.jdbc(shard_url, "loccvg").select(
        "LOCCVGID", "TERMSETID", "VALUEAMT", "VALUECUR"
    )
    assert_same_rows(
        coverages_df,
        [(7, None, 30.0, "CHF"), (8, None, None, "CHF"), (9, None, -1.0, "CHF")],
    )
    assert collect_tuples(
        spark.read.option("preferTimestampNTZ", True).jdbc(shard_url, "eqdet")
    ) == [(3, 30, *DETAIL_DEFAULTS)]


def test_retried_jdbc_inserts_do_not_create_duplicates(
    locations, database_load, monkeypatch
):
    original_jdbc = DataFrameWriter.jdbc
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda *args, **kwargs: [original_jdbc(*args, **kwargs) for _ in range(2)],
    )
    assert_same_rows(load_exposure(locations, database_load), EXPECTED_TABLE_SUMMARIES)


def test_jdbc_shard_rolls_back_on_constraint_violation(spark, locations, database_load):
    load_exposure(locations, database_load)
    with pytest.raises(Exception, match="check constraint"):
        load_exposure(make_numbered_locations(spark, 13), database_load)
    shard_url = database_load.targets.urls[0]
    assert set(collect_tuples(spark.read.jdbc(shard_url, "loccvg"), "LOCID")) == {
        (10,),
        (20,),
    }
    assert (
        spark.read.jdbc(shard_url, "sys.systables")
        .filter("tablename LIKE '%STAGE%'")
        .isEmpty()
    )
