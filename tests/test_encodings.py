"""Test reading text files in UTF-16 and single-byte code pages, and detecting encoding mismatches."""

from __future__ import annotations

import csv
import io
from random import Random

import pytest

from stormledger.plans.cell_differences import find_cell_differences
from stormledger.plans.reconciliation import reconcile_export, stack_identical_files
from stormledger.sources.csv_tables import read_csv, read_numbered_csv
from stormledger.sources.delimited import (
    parse_extract,
    read_location_file_by_header,
    scan_lines,
)
from stormledger.sources.encodings import read_lines
from tests.support import assert_same_rows, get_max_partition_fraction, collect_tuples
from tests.test_delimited_text import (
    STRING_SCHEMA,
    generate_ambiguous_delimited_text,
    use_small_splits,
)


def stored(folder, content: bytes) -> str:
    (folder / "delivery.csv").write_bytes(content)
    return str(folder)


@pytest.mark.parametrize(
    ("encoding", "split_bytes"),
    [("utf-16", 301), ("utf-16-le", 400), ("utf-16-be", 555)],
)
def test_utf_16_records_match_sequential_reader_for_odd_and_even_split_sizes(
    spark, tmp_path, encoding, split_bytes
):
    text = generate_ambiguous_delimited_text(Random(split_bytes), "\t", "\r\n", 45)
    expected = list(
        filter(None, csv.reader(io.StringIO(text, newline=""), delimiter="\t"))
    )[1:]
    with use_small_splits(spark, split_bytes):
        result = read_numbered_csv(
            spark,
            stored(tmp_path, text.encode(encoding)),
            STRING_SCHEMA,
            (),
            "\t",
            encoding,
        )
    assert [
        [value or "" for value in row[:3]]
        for row in collect_tuples(result.numbered.orderBy("row_no"))
    ] == expected
    assert get_max_partition_fraction(result.numbered) < 0.5


@pytest.mark.parametrize(
    "encoding", ["windows-1252", "cp1250", "latin-1", "iso-8859-15", "cp850"]
)
def test_decodes_all_code_page_characters(spark, tmp_path, encoding):
    characters = bytes(range(32, 256)).decode(encoding, "ignore")
    path = stored(tmp_path, f"plain\r\n{characters}\n".encode(encoding))
    assert collect_tuples(read_lines(spark, path, encoding)) == [
        ("plain",),
        (characters,),
    ]


@pytest.mark.parametrize("encoding", ["utf-8-sig", "utf-16", "cp1252"])
def test_preserves_non_ascii_text_in_location_files_and_extracts(
    spark, tmp_path, encoding
):
    path = stored(
        tmp_path, 'LOCNUM\tLOCNAME\r\n7\t"Café\n“€”"\r\né\t\r\n'.encode(encoding)
    )
    parsed = read_location_file_by_header(
        spark, path, {"locnum": "bigint"}, encoding=encoding
    )
    assert (collect_tuples(parsed.records), collect_tuples(parsed.malformed)) == (
        [(2, 7, "Café\n“€”")],
        [(4, "é\t")],
    )

    lines = scan_lines(
        spark, stored(tmp_path, "FORÊT,1.5\r\nNULL,2\r\n".encode(encoding)), encoding
    )
    extract = parse_extract(lines, {"lobname": "string", "loss": "double"})
    assert_same_rows(extract.records, [(1, "FORÊT", 1.5), (2, None, 2.0)])


@pytest.mark.parametrize(
    ("written", "named"),
    [
        ("cp1252", "utf-8"),
        ("utf-16", "utf-8"),
        ("utf-16", "utf-16-be"),
        ("cp850", "cp1252"),
    ],
)
def test_encoding_mismatch_error_includes_file_name(spark, tmp_path, written, named):
    path = stored(tmp_path, "id,name\n1,Zürich\n".encode(written))
    with pytest.raises(Exception, match=f"delivery.csv is not {named} text"):
        read_csv(spark, path, encoding=named).collect()


@pytest.mark.parametrize("encoding", ["shift_jis", "utf-32", "cp037", "no such thing"])
def test_rejects_unsplittable_or_unknown_encoding(spark, tmp_path, encoding):
    with pytest.raises(ValueError, match="cannot be read|no known encoding"):
        read_lines(spark, stored(tmp_path, b"id\n"), encoding)


def test_compares_files_in_different_encodings_by_decoded_text(spark, tmp_path):
    encodings = ("cp1252", "utf-16")
    left, right, extract = (
        tmp_path / name for name in ("left.csv", "right.csv", "extract.txt")
    )
    for file, encoding in zip((left, right), encodings):
        file.write_text("LobName,Loss\nFORÊT,1.5\n", encoding)
    assert (
        stack_identical_files(spark, str(left), str(right), encodings).rows.count() == 2
    )
    assert find_cell_differences(spark, str(left), str(right), encodings).isEmpty()

    extract.write_text("FORÊT,9\r\n", "utf-16")
    schema = {"lobname": "string", "loss": "double"}
    result = reconcile_export(
        spark,
        str(left),
        "Loss",
        str(extract),
        f"{tmp_path}/out",
        schema,
        encodings=encodings,
    )
    assert collect_tuples(
        result.differences.select("right_lobname", "loss_difference")
    ) == [("FORÊT", -7.5)]
