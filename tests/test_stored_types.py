"""Tests for reading and casting dates, IDs and amounts from every supported source type."""

from __future__ import annotations

import re
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import TimestampNTZType

from stormledger.functions.casts import cast_or_null
from stormledger.layouts import LOSS_ROW, REPORT_ID_TYPE
from stormledger.plans.intake import read_with_report_schema, find_invalid_values
from stormledger.plans.report import write_loss_report
from stormledger.plans.report_check import compare_reports
from stormledger.session import session_settings
from stormledger.sources.loss_files import read_losses
from stormledger.sources.parquet import read_parquet, read_merged_schema
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_loss_row,
    get_executed_plan,
    collect_tuples,
)

SAMPLE_TIMESTAMP = datetime(2026, 3, 8, 2, 30)
MIDNIGHT = datetime(2026, 3, 8)
DATE_TYPES = [
    *(
        pa.timestamp(unit, zone)
        for unit in ("ns", "us", "ms")
        for zone in (None, "Asia/Tokyo")
    ),
    pa.date32(),
    pa.string(),
]


def write_losses_with_column(path, column: str, values: pa.Array, **options) -> str:
    """Write default loss rows to Parquet with ``column`` set to ``values``, and return the path."""
    table = make_arrow_table([make_loss_row()] * len(values), LOSS_ROW)
    pq.write_table(
        table.set_column(table.column_names.index(column), column, values),
        path,
        **options,
    )
    return str(path)


def cast_values(spark, values: pa.Array, target_type: str) -> list:
    """Cast ``values`` to ``target_type``, asserting the same result with ANSI mode on and off."""
    df = spark.createDataFrame(pa.table({"value": values}))
    results = []
    for ansi_enabled in ("true", "false"):
        with session_settings(spark, {"spark.sql.ansi.enabled": ansi_enabled}):
            results.append(
                collect_tuples(
                    df.selectExpr(
                        cast_or_null("value", df.schema[0].dataType, target_type)
                    )
                )
            )
    assert results[0] == results[1]
    return [value for (value,) in results[0]]


def test_mixed_date_types_produce_identical_report(spark, tmp_path):
    for folder in ("plain", "mixed"):
        (tmp_path / folder).mkdir()
    for index, date_type in enumerate(DATE_TYPES):
        table = make_arrow_table(
            [make_loss_row(loss=index), make_loss_row(periodid=index, eventdate=None)],
            LOSS_ROW,
        )
        target_fields = [
            field.with_type(date_type) if field.name.endswith("date") else field
            for field in table.schema
        ]
        pq.write_table(table, tmp_path / f"plain/{index}.parquet")
        pq.write_table(
            table.cast(pa.schema(target_fields)), tmp_path / f"mixed/{index}.parquet"
        )
    for folder in ("plain", "mixed"):
        write_loss_report(
            spark, f"{tmp_path}/{folder}", None, f"{tmp_path}/from_{folder}"
        )
    report_dirs = [
        f"{tmp_path}/from_{folder}/REPORT_XA_EUR_Losses"
        for folder in ("plain", "mixed")
    ]
    assert (
        collect_tuples(compare_reports(spark, *report_dirs, tolerance=0), "agrees")
        == [(True,)] * 6
    )


def test_nanoseconds_are_floored_to_microseconds_across_full_range(spark, tmp_path):
    original_conf = spark.conf.getAll
    nanos = pa.array(
        [-(2**63) + 1, -1000, -1, 1999, 2**63 - 1, None], pa.timestamp("ns")
    )
    path = write_losses_with_column(tmp_path / "a.parquet", "eventdate", nanos)
    expected_micros = [
        None if value is None else value // 1000
        for value in nanos.cast(pa.int64()).to_pylist()
    ]
    assert collect_tuples(
        read_losses(spark, path).selectExpr("unix_micros(eventdate)")
    ) == list(zip(expected_micros))
    ntz_df = read_parquet(spark, path, in_utc=False).select("eventdate")
    assert ntz_df.schema[0].dataType == TimestampNTZType()
    assert ntz_df.toArrow()[0].cast(pa.int64()).to_pylist() == expected_micros
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("only_spark_can_open", [False, True])
def test_distinguishes_nanosecond_from_int96_timestamps(
    spark, tmp_path, only_spark_can_open
):
    for name, use_int96 in (("a", True), ("b", False), ("c", True)):
        timestamps = pa.array([SAMPLE_TIMESTAMP], pa.timestamp("ns"))
        write_losses_with_column(
            tmp_path / f"{name}.parquet",
            "eventdate",
            timestamps,
            use_deprecated_int96_timestamps=use_int96,
        )
    with session_settings(
        spark, {"fs.viewfs.mounttable.dates.link./in": tmp_path.as_uri()}
    ):
        losses_df = read_losses(
            spark, "viewfs://dates/in" if only_spark_can_open else str(tmp_path)
        )
        assert collect_tuples(losses_df, "eventdate") == [(SAMPLE_TIMESTAMP,)] * 3


@pytest.mark.parametrize(
    "others",
    [
        {
            "flag": [True],
            "small": pa.array([1], pa.int32()),
            "share": pa.array([0.5], pa.float32()),
            "Loss EUR": [1.5],
        },
        {"year (DATE)": pa.array([1], pa.int32()), "count = 1": [2]},
        {
            "unsigned": pa.array([2**32 - 1], pa.uint32()),
            "list": [[1]],
            "struct": [{"a": 1}],
            "bytes": [b"x"],
        },
    ],
)
def test_reads_arbitrary_columns_alongside_nanosecond_timestamps(
    spark, tmp_path, others
):
    source_table = pa.table(
        {
            **others,
            "Date (UTC)": pa.array([SAMPLE_TIMESTAMP], pa.timestamp("ns", "UTC")),
        }
    )
    pq.write_table(source_table, tmp_path / "a.parquet")
    df = read_parquet(spark, str(tmp_path))
    assert (df.columns, collect_tuples(df)) == (
        source_table.column_names,
        collect_tuples(source_table),
    )


def test_reads_null_typed_columns(spark, tmp_path):
    write_losses_with_column(tmp_path / "a.parquet", "eventdate", pa.nulls(1))
    write_losses_with_column(tmp_path / "b.parquet", "loss", pa.nulls(1))
    for read in (read_losses, read_parquet):
        actual_df = read(spark, str(tmp_path), LOSS_ROW).select("eventdate", "loss")
        assert_same_rows(actual_df, [(None, 1.0), (make_loss_row()["eventdate"], None)])


def test_unused_date_columns_are_pruned(spark, tmp_path):
    write_losses_with_column(
        tmp_path / "a.parquet",
        "eventdate",
        pa.array([SAMPLE_TIMESTAMP], pa.timestamp("ns")),
    )
    write_losses_with_column(
        tmp_path / "b.parquet", "eventdate", pa.array(["some day"])
    )
    amounts_df = read_losses(spark, str(tmp_path), ["loss"]).select("loss")
    assert get_executed_plan(amounts_df).count("ReadSchema: struct<loss:double>") == 2
    assert collect_tuples(amounts_df) == [(1.0,), (1.0,)]
    with pytest.raises(Exception, match="a date does not fit timestamp: some day"):
        write_loss_report(spark, str(tmp_path), None, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_schema_merge_coerces_mixed_temporal_numeric_and_string_types(spark, tmp_path):
    columns_per_file = [
        (pa.array([MIDNIGHT], pa.timestamp("ns")), [7]),
        ([MIDNIGHT.date()], ["7"]),
        (["2026-03-08"], [7]),
    ]
    for index, (timestamps, ids) in enumerate(columns_per_file):
        pq.write_table(
            pa.table({"seen at": timestamps, "id": ids}), tmp_path / f"{index}.parquet"
        )
    assert collect_tuples(read_parquet(spark, str(tmp_path))) == [(MIDNIGHT, 7)] * 3
    assert read_merged_schema(spark, str(tmp_path))[0].metadata == {
        "stored": ["date", "string", "timestamp_ntz[nanos]"]
    }


def test_timestamp_cast_accepts_only_valid_timestamp_strings(spark):
    valid_cases = {
        "2026-03-08T02:30:00.000123Z": SAMPLE_TIMESTAMP.replace(microsecond=123),
        "2026-03-08 02:30:00.000123999": SAMPLE_TIMESTAMP.replace(microsecond=123),
        **dict.fromkeys(
            ["2026-03-08T02:30", "2026-03-08 02:30Z", "2026-03-08T04:00:00+01:30"],
            SAMPLE_TIMESTAMP,
        ),
        **dict.fromkeys(
            ["2026-03-08", "2026-03-07T19:00-0500", "2026-03-08T09:00:00+09"], MIDNIGHT
        ),
        "0001-01-01T00:00:00Z": datetime.min,
    }
    # Synthetic test data: each string has a single defect.
    invalid_cases = [
        "",
        "2026",
        "2026-02-29",
        "2026-03-08T24:00Z",
        "2026-03-08T02:30:60",
        "today",
        " 2026-03-08",
        "8.3.26",
    ]
    assert cast_values(
        spark, pa.array([*valid_cases, *invalid_cases]), "timestamp"
    ) == [*valid_cases.values(), *[None] * len(invalid_cases)]


def test_date_casts_to_midnight_utc(spark):
    days = [date.min, date(1582, 10, 10), MIDNIGHT.date(), date.max]
    assert cast_values(spark, pa.array(days), "timestamp") == [
        datetime(day.year, day.month, day.day) for day in days
    ]


@pytest.mark.parametrize("target", ["int", "bigint", REPORT_ID_TYPE])
def test_id_cast_never_rounds(spark, target):
    strings = ["+7", "7.00", "1.5", "1e2", "7d", " 7", "", "9" * 39]
    assert cast_values(spark, pa.array(strings), target) == [7, 7, *[None] * 6]
    for scale in (2, 18):
        decimals = pa.array(
            [Decimal(7), Decimal("1.5"), 1 + Decimal(10) ** -scale],
            pa.decimal128(38, scale),
        )
        assert cast_values(spark, decimals, target) == [7, None, None]
    assert cast_values(
        spark, pa.array([-7.0, 1.5, 2.0**63, float("nan"), float("inf")]), target
    ) == [-7, *[None] * 4]
    assert cast_values(spark, pa.array([2**31]), target) == [
        None if target == "int" else 2**31
    ]


def test_amount_cast_agrees_with_numeric_literal_regex(spark):
    strings = [
        "".join(chars)
        for length in range(5)
        for chars in product("01.+-eExXpdf \n/é", repeat=length)
    ]
    strings += ["0x1p3", "0X.1P-3", "+1.5E+3", "-inf", "1\0"]
    number_pattern = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
    expected = [
        float(text) if number_pattern.fullmatch(text) else None for text in strings
    ]
    assert cast_values(spark, pa.array(strings), "double") == expected


def test_amount_cast_requires_plain_finite_number(spark):
    strings = pa.array(
        ["-.5", "1.0E3", "12d", "12f", "0x1p3", " 1", "1,000", "Infinity"]
    )
    assert cast_values(spark, strings, "double") == [-0.5, 1000.0, *[None] * 6]
    assert cast_values(spark, pa.array([1.25, 1e20]), "decimal(18,2)") == [
        Decimal("1.25"),
        None,
    ]


@pytest.mark.parametrize(
    ("column", "value"),
    [
        ("eventid", "1.5"),
        ("eventid", Decimal("1.50")),
        ("eventid", 1.5),
        ("loss", "12d"),
    ],
)
def test_cast_error_includes_invalid_value(spark, tmp_path, column, value):
    with pytest.raises(Exception, match=f"does not fit .*: {value}"):
        read_with_report_schema(
            spark,
            write_losses_with_column(tmp_path / "a.parquet", column, pa.array([value])),
        ).collect()


def test_lists_all_invalid_values_with_file_row_and_column(spark, tmp_path):
    write_losses_with_column(
        tmp_path / "a.parquet",
        "eventid",
        pa.array([Decimal("1.00"), Decimal("1.50"), None]),
    )
    write_losses_with_column(
        tmp_path / "b.parquet",
        "lossdate",
        pa.array(["2026-02-30", "2026-02-28", "soon"]),
    )
    write_losses_with_column(
        tmp_path / "c.parquet",
        "eventdate",
        pa.array([SAMPLE_TIMESTAMP], pa.timestamp("ns")),
    )
    assert_same_rows(
        find_invalid_values(spark, str(tmp_path)),
        [
            ("a.parquet", 1, "eventid", "decimal(3,2)", "1.50"),
            ("b.parquet", 0, "lossdate", "string", "2026-02-30"),
            ("b.parquet", 2, "lossdate", "string", "soon"),
        ],
    )
