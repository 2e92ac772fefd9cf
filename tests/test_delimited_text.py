"""Test multiline records across input splits, and column resolution from per-file headers."""

from __future__ import annotations

import csv
import io
import re
from datetime import date, datetime
from decimal import Decimal
from random import Random
from uuid import UUID

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stormledger.operators.tables import SchemaError
from stormledger.session import session_settings
from stormledger.sources import records
from stormledger.sources.csv_tables import read_csv, read_numbered_csv, write_csv
from stormledger.sources.delimited import read_location_file_by_header
from tests.support import (
    assert_same_rows,
    get_max_partition_fraction,
    scalable_plans,
    table,
    collect_tuples,
)

STRING_SCHEMA = {"a": "string", "b": "string", "c": "string"}


def use_small_splits(spark, split_bytes: int, batch_size: int = 10_000):
    file_conf = {"maxPartitionBytes": split_bytes, "openCostInBytes": 0}
    arrow_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_size)}
    return session_settings(
        spark,
        {
            **{f"spark.sql.files.{key}": str(n) for key, n in file_conf.items()},
            **arrow_conf,
        },
    )


def write_text(folder, **files: str) -> str:
    for name, text in files.items():
        (folder / f"{name}.csv").write_text(text, newline="")
    return str(folder)


def make_part_file_name(task_id: int, write: int = 1, file: int = 0) -> str:
    return f"part-{task_id:05}-{UUID(int=write)}-c{file:03}"


def generate_ambiguous_delimited_text(
    rng: Random, separator: str, line_end: str, count: int
) -> str:
    """Generate synthetic text with quoted fields that look like records and unquoted fields with stray quotes."""

    def generate_field() -> str:
        if rng.random() < 0.4:
            return rng.choice(["", "x", " é ", '5" pipe', 'a""', ' "b'])
        length = rng.choice([0, 1, 2, 5, 90])
        tokens = rng.choices(
            ['""', "\n", "\n", "\r\n", "\r", separator, "x", "😀"], k=length
        )
        return f'"{"".join(tokens)}"'

    lines = [
        separator.join(generate_field() for _ in STRING_SCHEMA)
        + line_end * rng.choice([1, 1, 2])
        for _ in range(count)
    ]
    return (
        line_end
        + separator.join(STRING_SCHEMA)
        + line_end
        + "".join(lines).rstrip("\r\n")
    )


@pytest.mark.parametrize(
    ("separator", "split_bytes", "batch"),
    [(",", 61, 10_000), ("\t", 700, 3), ("|", 10**6, 1)],
)
def test_records_match_sequential_reader_for_any_split_size(
    spark, tmp_path, separator, split_bytes, batch
):
    rng = Random(split_bytes)
    texts = {
        f"f{n}": generate_ambiguous_delimited_text(rng, separator, line_end, 45)
        for n, line_end in ((2, "\n"), (9, "\r\n"), (10, "\n"))
    }
    readers = [
        csv.reader(io.StringIO(text, newline=""), delimiter=separator)
        for text in texts.values()
    ]
    expected = [row for reader in readers for row in list(filter(None, reader))[1:]]
    with use_small_splits(spark, split_bytes, batch):
        result = read_numbered_csv(
            spark, write_text(tmp_path, **texts), STRING_SCHEMA, separator=separator
        )
    actual = [
        ([value or "" for value in row[:3]], *row[3:])
        for row in collect_tuples(result.numbered.orderBy("row_no"))
    ]
    assert actual == [(row, row_no, 135) for row_no, row in enumerate(expected, 1)]


@pytest.mark.parametrize("broadcast_bytes", [records.BROADCAST_BYTES, 0])
@pytest.mark.usefixtures("many_tasks")
def test_reads_single_large_file_in_parallel(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(records, "BROADCAST_BYTES", broadcast_bytes)
    path = write_text(
        tmp_path,
        large="id,address\n" + "".join(f'{n},"Road {n}\nTown"\n' for n in range(3000)),
    )
    with use_small_splits(spark, 701), scalable_plans(spark) as plans:
        df = read_csv(spark, path)
        assert_same_rows(df, [(n, f"Road {n}\nTown") for n in range(3000)])
    assert get_max_partition_fraction(df) < 0.3
    (reassembly_plan,) = [
        plan for plan in plans if re.search("MapInArrow.*_owner", plan)
    ]
    assert ("hashpartitioning" in reassembly_plan) == (broadcast_bytes == 0)


def test_skips_record_reassembly_without_multiline_fields(spark, tmp_path):
    with scalable_plans(spark) as plans:
        assert collect_tuples(
            read_csv(spark, write_text(tmp_path, a='﻿id,name\n1,"a,""b"""\n'))
        ) == [(1, 'a,"b"')]
    assert not any(re.search("MapInArrow.*_owner", plan) for plan in plans)


def test_resolves_columns_from_per_file_headers(spark, tmp_path):
    path = write_text(
        tmp_path,
        a="periodid,loss\n1,100\n",
        b="Loss,PeriodId\r\n200.5,2\r\n",
        c="loss,periodid\n",
        d="",
    )
    inferred_df = read_csv(spark, path)
    assert inferred_df.dtypes == [("periodid", "bigint"), ("loss", "double")]
    assert_same_rows(inferred_df, [(1, 100.0), (2, 200.5)])
    assert_same_rows(read_csv(spark, path, {"LOSS": "string"}), [("100",), ("200.5",)])


@pytest.mark.parametrize(
    ("text", "failure", "message"),
    [
        ("periodid\n2\n", SchemaError, "b.csv: loss"),
        ("periodid,loss,note\n2,3,x\n", SchemaError, "a.csv: note"),
        ("periodid,loss,LOSS\n2,3,4\n", SchemaError, "twice"),
        ('periodid,"lo\nss"\n2,3\n', SchemaError, "holds a line break"),
        ("periodid,loss\r2,3\r", SchemaError, "holds a line break"),
        ('periodid,loss\n2,"3\n4,5\n', ValueError, "b.csv ends inside a quoted field"),
        ("periodid,loss\n2\n", Exception, "line 4 has too few or too many fields: 2"),
    ],
)
def test_rejects_schema_mismatches_and_malformed_files(
    spark, tmp_path, text, failure, message
):
    with pytest.raises(failure, match=message):
        read_csv(
            spark, write_text(tmp_path, a="periodid,loss\n1,100\n", b=text)
        ).collect()


def test_rejects_unclosed_quote_exceeding_max_record_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(records, "LONGEST_RECORD_BYTES", 300)
    path = write_text(
        tmp_path, a='id,name\n1,"stray\n' + "2,plain\n" * 100 + '3,"quoted"\n'
    )
    with use_small_splits(spark, 100), pytest.raises(
        ValueError, match="runaway quote before byte 100"
    ):
        read_csv(spark, path)


def test_rejects_invalid_value_for_declared_type(spark, tmp_path):
    with pytest.raises(
        Exception, match="line 3 has a value that does not fit bigint: 1.5"
    ):
        read_csv(
            spark, write_text(tmp_path, a="id\n1\n1.5\n"), {"id": "bigint"}
        ).collect()


def test_infers_types_from_all_values(spark, tmp_path):
    columns = {
        "bigint": ["-1", "", "+2"],
        "decimal(38,0)": ["1", "9" * 30, '""'],
        "double": ["1", "2.0", "-Infinity"],
        "date": ["2026-03-08", "", ""],
        "timestamp": ["2026-03-08", "2026-03-08 02:30:00", "2026-03-08T02:30:00.5Z"],
        "boolean": ["true", "False", ""],
        "string": ["1", "2026-03-08", "12d"],
    }
    lines = [";".join(row) for row in (columns, *zip(*columns.values()))]
    df = read_csv(spark, write_text(tmp_path, a="\n".join(lines)), separator=";")
    assert df.dtypes == list(zip(columns, columns))
    assert (
        None,
        Decimal("9" * 30),
        2.0,
        None,
        datetime(2026, 3, 8, 2, 30),
        False,
        "2026-03-08",
    ) in collect_tuples(df)


def test_accepts_quoted_numbers_but_rejects_suffixes_and_overflow(spark, tmp_path):
    schema = {"id": "int", "note": "string", "loss": "double"}
    path = write_text(tmp_path, a='id,note,loss\n"1","",""\n,NULL,-inf\n')
    assert_same_rows(
        read_csv(spark, path, schema), [(1, "", None), (None, "NULL", float("-inf"))]
    )
    with pytest.raises(Exception, match="does not fit double: 1,x,12d"):
        read_csv(
            spark, write_text(tmp_path, a="id,note,loss\n1,x,12d\n"), schema
        ).collect()
    with pytest.raises(Exception, match="does not fit int"):
        read_csv(
            spark, write_text(tmp_path, a=f"id,note,loss\n{2**31},x,1\n"), schema
        ).collect()


def test_resolves_columns_by_position_without_header(spark, tmp_path):
    path = write_text(tmp_path, a='1,"x\ny"\n2,\n')
    assert_same_rows(
        read_csv(spark, path, {"id": "int", "note": "string"}, header=False),
        [(1, "x\ny"), (2, None)],
    )
    assert read_csv(spark, path, header=False).dtypes == [
        ("_c0", "bigint"),
        ("_c1", "string"),
    ]


@pytest.mark.parametrize("separator", [",", "\t"])
def test_round_trip_preserves_edge_case_values(spark, tmp_path, separator):
    texts = [
        "",
        None,
        " ",
        "\n",
        "\r",
        "a\r\nb",
        "end\r",
        '"',
        '""',
        "#",
        "\\",
        '\\"',
        "\t,",
        "\0",
        "NULL",
        "é" * 9000,
    ]
    texts += ["\uffff", "a\uffffb", "\ufeff", "\u2028"]
    columns = {
        'first, "odd" name': texts,
        "id": [-(2**63), 2**63 - 1, None, 0],
        "amount": [0.1 + 0.2, 5e-324, float("-inf"), None],
        "cents": pa.array(
            [Decimal("-0.01"), Decimal(10**15), None, 0], pa.decimal128(18, 2)
        ),
        "moment": pa.array(
            [datetime.min, datetime.max, datetime(2026, 3, 8, 2, 30), None],
            pa.timestamp("us", "UTC"),
        ),
        "clock": [datetime.min, datetime(2026, 3, 8, 2, 30, 0, 1), None, None],
        "day": [date.min, date.max, None, None],
        "flag": [True, False, None, None],
        "last": texts,
    }
    source = pa.table(
        {
            name: pa.chunked_array([pa.array(values)] * (20 // len(values)))
            for name, values in columns.items()
        }
    )
    pq.write_table(source, tmp_path / "source.parquet")
    df = spark.read.parquet(f"{tmp_path}/source.parquet")
    write_csv(df, f"{tmp_path}/out", separator=separator)
    assert_same_rows(
        read_csv(spark, f"{tmp_path}/out", dict(df.dtypes), separator=separator),
        collect_tuples(source),
        0,
    )


@pytest.mark.parametrize("rows", [[(1.5,), (None,), (None,)], []])
def test_round_trip_preserves_single_column_nulls_and_empty_tables(
    spark, tmp_path, rows
):
    write_csv(table(spark, rows, {"loss": "double"}), f"{tmp_path}/out")
    assert_same_rows(read_csv(spark, f"{tmp_path}/out", {"loss": "double"}), rows)
    assert read_csv(spark, f"{tmp_path}/out").columns == ["loss"]


def test_multiline_location_record_uses_first_line_number(spark, tmp_path):
    first_file_text = (
        'LOCNUM\tLOCNAME\n7\t"Mill\n8\tRoad"\nLOCNUM\tLOCNAME\nx\t"bad\nnumber"\n'
    )
    path = write_text(
        tmp_path,
        a=first_file_text,
        b='NOTE\tlocname\tlocnum\nleft out\t"two\r\nlines"\t9\r\n',
    )
    parsed = read_location_file_by_header(spark, path, {"locnum": "bigint"})
    assert_same_rows(parsed.records, [(2, 7, "Mill\n8\tRoad"), (8, 9, "two\r\nlines")])
    assert collect_tuples(parsed.malformed) == [(5, 'x\t"bad\nnumber"')]
    with pytest.raises(SchemaError, match="a.csv: note"):
        read_location_file_by_header(spark, path, {"note": "string"})


def test_single_line_mode_marks_unclosed_quote_as_malformed(spark, tmp_path):
    path = write_text(tmp_path, a='LOCNUM\tLOCNAME\tEQCV1VAL\n7\t"cut\n8\tWhole\t1\n')
    parsed = read_location_file_by_header(
        spark, path, {"locnum": "bigint"}, multiline=False
    )
    assert (collect_tuples(parsed.records), collect_tuples(parsed.malformed)) == (
        [(3, 8, "Whole", 1.0)],
        [(2, '7\t"cut')],
    )


@pytest.mark.parametrize("multiline", [False, True])
def test_location_part_files_from_one_spark_write_share_header(
    spark, tmp_path, multiline
):
    lines_df = spark.range(30, numPartitions=3).selectExpr(
        "IF(id = 0, 'LOCNAME\tLOCNUM', concat('Mill\t', id))"
    )
    lines_df.write.option("maxRecordsPerFile", 4).text(
        path := f"{tmp_path}/locations.txt"
    )
    parsed = read_location_file_by_header(
        spark, path, {"locnum": "bigint"}, multiline=multiline
    )
    assert_same_rows(parsed.records, [(n + 1, "Mill", n) for n in range(1, 30)])
    assert collect_tuples(parsed.malformed) == []


@pytest.mark.parametrize("lines_per_part", [1, 2, 9])
def test_location_parsing_is_independent_of_part_file_boundaries(
    spark, tmp_path, lines_per_part
):
    # Synthetic input with repeated, truncated and extra-column headers between the records.
    header = "LOCNUM\tLOCNAME"
    lines = [
        "",
        header,
        '1\t"Old\nBarn"',
        header,
        "LOCNUM",
        "2\tlocnum",
        f"{header}\tNOTE",
        "3\tMill",
        "cut",
    ]
    parts = {
        make_part_file_name(offset): "\n".join(lines[offset : offset + lines_per_part])
        + "\n"
        for offset in range(0, 9, lines_per_part)
    }
    parsed = read_location_file_by_header(
        spark, write_text(tmp_path, **parts), {"locnum": "bigint"}
    )
    assert_same_rows(
        parsed.records, [(3, 1, "Old\nBarn"), (7, 2, "locnum"), (9, 3, "Mill")]
    )
    assert collect_tuples(parsed.malformed) == [(10, "cut")]


@pytest.mark.parametrize("split_bytes", [7, 10**6])
def test_resolves_headers_per_write_job(spark, tmp_path, split_bytes):
    parts = {
        make_part_file_name(99_999, file=999): "LOCNUM\tLOCNAME\n1\tMill\n",
        make_part_file_name(99_999, file=1000): "\n2\tFarm\n",
        make_part_file_name(100_000): "3\tDock",
        make_part_file_name(0, write=2): "locname\tlocnum\n",
        make_part_file_name(100_000, write=2): "Yard\t4\n",
        make_part_file_name(0, write=3): "LOCNUM\tLOCNAME\n5\tBarn\n",
        make_part_file_name(1, write=3): 'locname\t"locnum"\r\nShop\t6\r\n',
        "part-r-00000": "LOCNAME\tLOCNUM\n",
        "part-r-00001": "Pier\t7\n",
    }
    with use_small_splits(spark, split_bytes):
        parsed = read_location_file_by_header(
            spark, write_text(tmp_path, **parts), {"locnum": "bigint"}
        )
    names = ["Mill", "Farm", "Dock", "Yard", "Barn", "Shop", "Pier"]
    assert_same_rows(
        parsed.records.select("locnum", "locname"), list(enumerate(names, 1))
    )
    assert collect_tuples(parsed.malformed) == []


@pytest.mark.parametrize(
    ("name", "text", "message"),
    [
        ("second", "2\t20\n", " has no header"),
        (make_part_file_name(0), "2\t20\n", " has no header"),
        (make_part_file_name(2, write=2), "2\t20\n", " has no header"),
        (make_part_file_name(2), "LOCNUM\tEQCV1VAL\n2\t20\n", ": wscv1val"),
    ],
)
def test_rejects_file_without_valid_own_or_inherited_header(
    spark, tmp_path, name, text, message
):
    path = write_text(
        tmp_path, **{make_part_file_name(1): "LOCNUM\tWSCV1VAL\n1\t10\n", name: text}
    )
    with pytest.raises(SchemaError, match=f"{name}.csv{message}"):
        read_location_file_by_header(
            spark, path, {"locnum": "bigint", "wscv1val": "double"}
        )
