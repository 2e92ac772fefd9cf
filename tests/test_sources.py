"""Tests for reading and writing Parquet files and delimited text."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stormledger.layouts import LOCATION_FILE, LOSS_ROW, PERIOD_EXTRACT
from stormledger.operators.lobs import filter_by_lob
from stormledger.operators.losses import with_millisecond_dates
from stormledger.operators.tables import SchemaError
from stormledger.plans.intake import read_with_report_schema
from stormledger.session import map_concurrently, session_settings
from stormledger.sources.csv_tables import read_csv, write_csv
from stormledger.sources.delimited import (
    parse_extract,
    parse_location_file,
    read_location_file_by_header,
    scan_lines,
)
from stormledger.sources.loss_files import read_losses
from stormledger.sources.parquet import (
    MICROSECONDS,
    MILLISECONDS,
    list_parquet_files,
    write_parquet,
)
from stormledger.sources.stored_order import read_numbered_parquet
from tests.support import (
    LINE_SCHEMA,
    assert_same_rows,
    make_loss_row,
    make_loss_df,
    get_executed_plan,
    scalable_plans,
    table,
    collect_tuples,
    write_parquet_file,
)

HEADER = "\t".join(name.upper() for name in LOCATION_FILE)
LOCATION_LINE = "1\t2\tTown\tXA\t1\t2\t3\t4\t5\t6"


def make_lines_df(spark, *lines: str):
    return table(spark, enumerate(lines, 1), LINE_SCHEMA)


@pytest.mark.parametrize(
    "stray",
    [
        "backup/c.parquet",
        "old.parquet/c.parquet",
        "day=1/c.parquet",
        "x/day=1/c.parquet",
    ],
)
def test_reads_only_top_level_parquet_files(spark, tmp_path, stray):
    folder = tmp_path / "run {1} [a]"
    for name, loss in (
        ("a.parquet", 1.0),
        ("b*.parquet", 2.0),
        (stray, 4.0),
        ("d.parquet.bak", 8.0),
    ):
        write_parquet_file(folder / name, [make_loss_row(loss=loss)])
    (folder / "notes.txt").write_text("not a table")
    assert_same_rows(
        read_losses(spark, str(folder), ["loss"]).select("loss"), [(1.0,), (2.0,)]
    )


def test_files_are_listed_in_natural_order(spark, tmp_path):
    names = [f"PLT_{n}.parquet" for n in (2, 9, 10, 100)]
    for name in names:
        (tmp_path / name).touch()
    assert [
        path.rpartition("/")[2] for path in list_parquet_files(spark, str(tmp_path))
    ] == names


@pytest.mark.parametrize("name", ["", "absent"])
def test_rejects_folder_without_parquet_files(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError, match="no Parquet files"):
        read_losses(spark, str(tmp_path / name))


@pytest.mark.parametrize("column", ["eventid", "eventdate", "loss", "lobname"])
@pytest.mark.parametrize("file", ["a", "c"])
def test_required_column_must_exist_in_every_file(spark, tmp_path, file, column):
    for name in "abc":
        schema = {
            field: dtype
            for field, dtype in LOSS_ROW.items()
            if (name, field) != (file, column)
        }
        write_parquet_file(tmp_path / f"{name}.parquet", [make_loss_row()], schema)
    with pytest.raises(Exception, match=f"required column.* {column}"):
        filter_by_lob(read_losses(spark, str(tmp_path), LOSS_ROW), "AUTO").count()


@pytest.mark.parametrize(
    "stored",
    [pa.array([Decimal("1.25")], pa.decimal128(10, 2)), pa.array([2], pa.int16())],
)
def test_detects_missing_column_with_narrow_type(spark, tmp_path, stored):
    pq.write_table(pa.table({"eventid": [1], "loss": stored}), tmp_path / "a.parquet")
    pq.write_table(pa.table({"eventid": [2]}), tmp_path / "b.parquet")
    with pytest.raises(SchemaError, match="b.parquet: loss"):
        read_losses(spark, str(tmp_path), ["loss"])
    assert read_losses(spark, str(tmp_path)).columns == ["eventid"]
    assert_same_rows(
        read_losses(spark, str(tmp_path), optional=["loss"]),
        [(1, float(stored[0].as_py())), (2, None)],
    )


def test_nulls_and_extreme_values_are_not_treated_as_missing_columns(spark, tmp_path):
    event_ids = [-128, -2147480017]
    write_parquet_file(
        tmp_path / "a.parquet",
        [make_loss_row(eventid=n, eventdate=datetime(2999, 1, 1)) for n in event_ids],
    )
    write_parquet_file(tmp_path / "b.parquet", [{}])
    assert_same_rows(
        read_losses(spark, str(tmp_path), LOSS_ROW).select("eventid"),
        zip([*event_ids, None]),
    )


def test_reads_files_with_different_column_types_case_and_order(spark, tmp_path):
    write_parquet_file(
        tmp_path / "a.parquet", [(1, 1.5)], {"eventid": "int", "loss": "double"}
    )
    write_parquet_file(
        tmp_path / "b.parquet",
        [("2.5E0", 2**40)],
        {"Loss": "string", "EventId": "bigint"},
    )
    write_parquet_file(
        tmp_path / "c.parquet", [(3, None)], {"eventid": "int", "loss": "double"}
    )
    assert_same_rows(
        read_losses(spark, str(tmp_path), ["eventid", "loss"]),
        [(1, 1.5), (2**40, 2.5), (3, None)],
    )


def test_validates_schemas_on_hadoop_only_filesystem(spark, tmp_path):
    write_parquet_file(
        tmp_path / "a.parquet", [(1, 1.5)], {"eventid": "int", "loss": "double"}
    )
    write_parquet_file(tmp_path / "b.parquet", [(2**40,)], {"eventid": "bigint"})
    with session_settings(
        spark, {"fs.viewfs.mounttable.mounted.link./in": tmp_path.as_uri()}
    ):
        assert_same_rows(read_losses(spark, "viewfs://mounted/in"), [(1,), (2**40,)])
        with pytest.raises(SchemaError, match="b.parquet: loss"):
            read_losses(spark, "viewfs://mounted/in", ["loss"])


def test_report_schema_supports_ids_beyond_64_bits(spark, tmp_path):
    schema = {**LOSS_ROW, "eventid": "string"}
    valid_path = write_parquet_file(
        tmp_path / "a.parquet", [make_loss_row(eventid="9" * 38)], schema
    )
    assert collect_tuples(read_with_report_schema(spark, valid_path), "eventid") == [
        (Decimal("9" * 38),)
    ]
    with pytest.raises(Exception, match="does not fit decimal"):
        read_with_report_schema(
            spark,
            write_parquet_file(
                tmp_path / "b.parquet", [make_loss_row(eventid="9" * 39)], schema
            ),
        ).collect()


def test_normalizes_column_names_and_types_to_loss_schema(spark, tmp_path):
    source_columns = {
        "PeriodId": pa.array([Decimal(7)], pa.decimal128(38, 0)),
        "EventId": pa.array([8.0]),
        "EventDate": pa.array([datetime(2026, 3, 8, 2, 30)], pa.timestamp("ms")),
        "LOSS": pa.array([Decimal("1.25")], pa.decimal128(18, 2)),
        "LobId": pa.array(["2"]),
        "Remark": pa.array(["left out"]),
    }
    pq.write_table(pa.table(source_columns), tmp_path / "a.parquet")
    losses_df = read_losses(spark, str(tmp_path), ["periodid", "loss"])
    assert dict(losses_df.dtypes).items() <= LOSS_ROW.items()
    assert collect_tuples(losses_df) == [(7, 8, datetime(2026, 3, 8, 2, 30), 1.25, 2)]


def test_rejects_unsupported_column_type(spark, tmp_path):
    with pytest.raises(SchemaError, match="loss is stored as boolean"):
        read_losses(
            spark,
            write_parquet_file(tmp_path / "a.parquet", [(True,)], {"loss": "boolean"}),
        )


@pytest.mark.parametrize("text", ["much", "1e999", "NaN"])
def test_rejects_invalid_amount_string(spark, tmp_path, text):
    with pytest.raises(Exception, match=f"does not fit double: {text}"):
        read_losses(
            spark,
            write_parquet_file(tmp_path / "a.parquet", [(text,)], {"loss": "string"}),
        ).collect()


def test_rejects_fractional_id_instead_of_rounding(spark, tmp_path):
    with pytest.raises(Exception, match="does not fit bigint: 1.5"):
        read_losses(
            spark,
            write_parquet_file(tmp_path / "a.parquet", [(1.5,)], {"eventid": "double"}),
        ).collect()


@pytest.mark.parametrize(
    "id_types", [["bigint"], ["bigint", "bigint"], ["bigint", "int", "bigint"]]
)
def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tmp_path, id_types):
    for index, id_type in enumerate(id_types):
        write_parquet_file(
            tmp_path / f"{index}.parquet",
            [make_loss_row()],
            {**LOSS_ROW, "eventid": id_type},
        )
    plan = get_executed_plan(
        filter_by_lob(read_losses(spark, str(tmp_path), LOSS_ROW), "AUTO").select(
            "loss"
        )
    )
    assert plan.count("EqualTo(lobname,AUTO)") == len(set(id_types))
    assert (
        plan.count("ReadSchema: struct<loss:double,lobname:string>")
        == plan.count("FileScan")
        == len(set(id_types))
    )


def test_pre_epoch_timestamps_are_floored_to_milliseconds(spark):
    losses_df = make_loss_df(
        spark, [make_loss_row(eventdate=datetime(1969, 12, 31, 23, 59, 59, 999_999))]
    )
    assert collect_tuples(with_millisecond_dates(losses_df), "eventdate") == [
        (datetime(1969, 12, 31, 23, 59, 59, 999_000),)
    ]


def test_concurrent_writes_use_own_timestamp_unit_and_preserve_session_config(
    spark, tmp_path
):
    losses_df = make_loss_df(spark, [make_loss_row()])
    units = [(MILLISECONDS, "ms"), (MICROSECONDS, "us")] * 4
    original_conf = spark.conf.getAll
    map_concurrently(
        spark,
        lambda n: write_parquet(losses_df, f"{tmp_path}/{n}", unit=units[n][0]),
        range(len(units)),
    )
    assert [
        pq.read_table(tmp_path / str(n))["eventdate"].type.unit for n in range(8)
    ] == [unit for _, unit in units]
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("write", [write_parquet, write_csv])
@pytest.mark.parametrize("path", ["", "inputs", "inputs/a.parquet"])
def test_overwrites_only_previous_table_output(spark, tmp_path, write, path):
    existing_path = write_parquet_file(tmp_path / "inputs/a.parquet", [make_loss_row()])
    with pytest.raises(FileExistsError, match="will not be replaced"):
        write(spark.range(1), str(tmp_path / path))
    assert pq.read_table(existing_path).num_rows == 1


def test_csv_round_trip_preserves_values(spark, tmp_path):
    schema = {"text": "string", "amount": "double", "moment": "timestamp"}
    rows = [
        (' a, "b" ', 0.1 + 0.2, datetime(2026, 3, 8, 2, 30, 0, 1)),
        (None, 1e-300, None),
        ("ë\\", None, None),
    ]
    write_csv(table(spark, rows, schema), str(tmp_path))
    assert sorted(
        collect_tuples(read_csv(spark, str(tmp_path), schema)), key=str
    ) == sorted(rows, key=str)


@pytest.mark.usefixtures("many_tasks")
def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = [f"line {n}" if n % 7 else "" for n in range(1, 2001)]
    (tmp_path / "a.txt").write_text(
        "\r\n".join(lines), encoding="utf-8-sig", newline=""
    )
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "2000"}
    ), scalable_plans(spark) as plans:
        parsed = parse_extract(scan_lines(spark, f"{tmp_path}/a.txt"), PERIOD_EXTRACT)
        assert sorted(collect_tuples(parsed.malformed)) == list(enumerate(lines, 1))
    assert not any("rangepartitioning" in plan for plan in plans)


def test_parquet_rows_are_numbered_across_files_without_global_sort(spark, tmp_path):
    for name, values in (
        ("2", range(3)),
        ("9", []),
        ("10", range(3, 900)),
        ("11", range(900, 905)),
    ):
        write_parquet_file(
            tmp_path / f"part_{name}.parquet",
            zip(values),
            {"value": "int" if name == "10" else "bigint"},
        )
    with scalable_plans(spark) as plans:
        assert_same_rows(
            read_numbered_parquet(spark, str(tmp_path)).numbered,
            [(n, n + 1, 905) for n in range(905)],
        )
    assert not any("rangepartitioning" in plan for plan in plans)


def test_extract_lines_are_parsed_or_quarantined(spark, tmp_path):
    valid_lines = [
        "auto,+2,-3,NULL,4E-6,2024-02-29 18:00:00.125,, é ,null,-.5",
        ",,,,,,,,,",
    ]
    # Synthetic test data: each line has a single defect.
    malformed_lines = [
        "",
        "(2 rows affected)",
        "A,1,1,1,1,NULL,NULL,N,WS,1,250.00",
        "A,1,1,1,1,2026-02-29 00:00:00.000,NULL,N,WS,1",
        "A,1,1,1,1,2026-01-01 24:00:00.000,NULL,N,WS,1",
        "A,1,1,1,1,2026-01-01,NULL,N,WS,1",
        "A,9223372036854775808,1,1,1,NULL,NULL,N,WS,1",
        "A, 1,1,1,1,NULL,NULL,N,WS,1",
        *(
            f"A,1,1,1,1,NULL,NULL,N,WS,{loss}"
            for loss in ("NaN", "1d", "1e999", "0x10", "null", "1\n")
        ),
    ]
    records_df = parse_extract(
        make_lines_df(spark, *valid_lines, *malformed_lines)
    ).quarantine(str(tmp_path))
    expected_first_row = (
        1,
        "auto",
        2,
        -3,
        None,
        4e-6,
        datetime(2024, 2, 29, 18, 0, 0, 125_000),
        None,
        " é ",
        "null",
        -0.5,
    )
    assert_same_rows(records_df, [expected_first_row, (2, *[None] * 10)])
    assert sorted(collect_tuples(pq.read_table(tmp_path))) == list(
        enumerate(malformed_lines, 3)
    )


def test_parse_extract_accepts_custom_schema(spark):
    assert collect_tuples(
        parse_extract(make_lines_df(spark, "7,1.5", "7"), PERIOD_EXTRACT).records
    ) == [(1, 7, 1.5)]


def test_parses_quoted_padded_and_long_location_names(spark):
    expected_names = {
        '"a\tb"': "a\tb",
        '"say ""x"""': 'say "x"',
        '""': None,
        ' 5" ': ' 5" ',
        f'"{"x" * 50_000}"': "x" * 50_000,
    }
    lines = [f"1\t\t{name}\tXA\t1\t2\t3\t4\t5\t6" for name in expected_names]
    parsed = parse_location_file(
        make_lines_df(spark, HEADER, *lines, "", HEADER, "1\t2")
    )
    assert sorted(collect_tuples(parsed.records, "line_no", "locname")) == list(
        enumerate(expected_names.values(), 2)
    )
    assert collect_tuples(parsed.malformed) == [(9, "1\t2")]


def test_reads_column_order_from_header(spark, tmp_path):
    header = "Notes.1\tWSCV1VAL\tLocNum"
    (tmp_path / "a.txt").write_text("\n".join(["", header, "hello\t2.5\t7", header]))
    parsed = read_location_file_by_header(
        spark, f"{tmp_path}/a.txt", {"locnum": "bigint"}
    )
    assert parsed.records.columns == ["line_no", "notes.1", "wscv1val", "locnum"]
    assert collect_tuples(parsed.records) == [(3, "hello", 2.5, 7)]
    assert parsed.malformed.isEmpty()


@pytest.mark.parametrize(
    ("lines", "message"),
    [
        (["LOCNUM\tEQCV1VAL"], "accntnum"),
        ([f"{HEADER}\tlocnum"], "twice"),
        (["1\t2"], "no header"),
        ([HEADER.replace("LOCNUM", "ID"), LOCATION_LINE, HEADER], "no header"),
        ([f"{HEADER}\tNOTES", "1\t2"], "no line"),
    ],
)
def test_header_must_list_required_columns_once_and_match_data_lines(
    spark, tmp_path, lines, message
):
    with pytest.raises(SchemaError, match=message):
        parse_location_file(make_lines_df(spark, *lines))
    (tmp_path / "a.txt").write_text("\n".join(lines))
    with pytest.raises(SchemaError, match=message):
        read_location_file_by_header(spark, f"{tmp_path}/a.txt")


def test_positional_parsing_rejects_reordered_header(spark):
    with pytest.raises(SchemaError, match="another order"):
        parse_location_file(
            make_lines_df(
                spark,
                HEADER.replace("LOCNAME\tCNTRYCODE", "CNTRYCODE\tLOCNAME"),
                LOCATION_LINE,
            )
        )


@pytest.mark.parametrize(
    ("lines", "good"),
    [
        ([LOCATION_LINE.replace("Town", "Locnum"), HEADER, LOCATION_LINE], [1, 3]),
        ([f"{HEADER}\tNOTES", LOCATION_LINE], [2]),
        ([LOCATION_LINE], [1]),
    ],
)
def test_accepts_line_with_ten_valid_fields_regardless_of_header_position(
    spark, lines, good
):
    parsed = parse_location_file(make_lines_df(spark, *lines))
    assert_same_rows(parsed.records.select("line_no"), zip(good))
    assert parsed.malformed.isEmpty()
