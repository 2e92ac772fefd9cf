"""Tests for reconciling schemas, rows and files, including comparisons by key and by position."""

from __future__ import annotations

from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stormledger.layouts import PERIOD_EXTRACT
from stormledger.operators import comparison
from stormledger.operators.tables import SchemaError
from stormledger.plans import reconciliation
from stormledger.plans.cell_differences import find_cell_differences
from stormledger.queries.reconciliation import compare_schemas
from stormledger.sources.parquet import read_merged_schema
from tests.support import (
    assert_same_rows,
    make_loss_row,
    make_loss_df,
    run_query_on_folders,
    scalable_plans,
    table,
    collect_tuples,
    write_parquet_file,
)


def write_text_file(folder, name: str, *lines: str) -> str:
    (folder / name).write_text("\n".join(lines) + "\n")
    return str(folder / name)


def test_schema_comparison_uses_exact_storage_types(spark, tmp_path):
    columns_by_side = {
        "left": {
            "a": "int64",
            "b": "string",
            "c": "int32",
            "d": "timestamp[ms]",
            "e": "bool",
        },
        "right": {
            "a": "int64",
            "E": pa.decimal128(9, 2),
            "c": "int64",
            "d": "timestamp[us]",
            "b": "string",
        },
    }
    for side, columns in columns_by_side.items():
        pq.write_table(pa.schema(columns).empty_table(), tmp_path / f"{side}.parquet")
    schemas = [
        read_merged_schema(spark, f"{tmp_path}/{side}.parquet")
        for side in columns_by_side
    ]
    assert_same_rows(
        comparison.compare_schemas(spark, *schemas),
        [
            ("a", 1, 1, "integer", "integer", "same", False),
            ("b", 2, 5, "text", "text", "position_differs", False),
            ("c", 3, 3, "integer", "integer", "type_differs", False),
            ("d", 4, 4, "timestamp", "timestamp", "type_differs", False),
            ("e", 5, None, "other", None, "left_only", False),
            ("E", None, 2, None, "decimal", "right_only", False),
        ],
    )
    assert set(
        collect_tuples(
            comparison.compare_schemas(spark, schemas[0], schemas[0]),
            "schemas_identical",
        )
    ) == {(True,)}


def test_baseline_run_has_decimal_losses_and_no_location_columns(spark, all_tables):
    missing_columns = dict.fromkeys(
        ["locationname", "locationid", "file_id"], "left_only"
    )
    for _, result in run_query_on_folders(spark, compare_schemas, all_tables):
        mismatches = {
            name: verdict
            for name, verdict in collect_tuples(result, "column_name", "verdict")
            if verdict != "same"
        }
        assert mismatches == {"loss": "type_differs", **missing_columns}


def test_difference_equal_to_tolerance_passes(spark):
    left_df = table(
        spark,
        enumerate([11.0, 9.0, 11.25, 8.75, None, None, 1.0]),
        {"key": "int", "loss": "double"},
    )
    decimal_rows = [*enumerate([Decimal(10)] * 5 + [None]), (None, None)]
    right_df = table(spark, decimal_rows, {"key": "int", "loss": "decimal(18,2)"})
    verdicts = dict(
        collect_tuples(
            comparison.find_differences_by_key(left_df, right_df, ["key"]),
            "key",
            "verdict",
        )
    )
    assert verdicts == {
        2: "over",
        3: "under",
        4: "null_mismatch",
        6: "left_only",
        None: "right_only",
    }


def test_row_comparison_counts_duplicates(spark):
    schema = {"a": "int", "b": "string"}
    left_df = table(spark, [(1, None)] * 3 + [(2, "x")], schema)
    right_df = table(spark, [(2, "X"), (1, None)], schema)
    assert collect_tuples(comparison.compare_rows(left_df, right_df, ["a", "b"])) == [
        (4, 2, 3, 1, False, False)
    ]
    with pytest.raises(SchemaError, match="right table: b"):
        comparison.compare_rows(left_df, right_df.drop("b"), ["a", "b"])


def test_row_count_mismatch_is_logged_and_comparison_continues(spark, caplog):
    losses_df = make_loss_df(
        spark,
        [
            make_loss_row(eventid=n, loss=loss)
            for n, loss in enumerate([5.0, 20.0, 10.0])
        ],
    )
    extract_df = make_loss_df(
        spark,
        [make_loss_row(eventid=7, loss=19.0), make_loss_row(eventid=8, loss=12.0)],
    )
    result = reconciliation.reconcile_event_losses(losses_df, extract_df)
    assert (result.left_rows, result.right_rows) == (3, 2)
    assert "row counts differ" in caplog.text
    assert_same_rows(
        result.differences,
        [(2, 10.0, 12.0, -2.0, "under"), (3, 5.0, None, None, "unpaired")],
    )


def test_exceedance_tables_are_identical_only_with_the_same_rows_and_columns(spark):
    schema = {"target": "int", "loss": "double"}
    full_df = table(spark, [(10, 1.0), (5, None)], schema)
    truncated_df = table(spark, [(10, 1.0)], schema)
    assert reconciliation.compare_ep_tables(full_df, full_df, ["target"]).identical
    assert not reconciliation.compare_ep_tables(
        full_df, truncated_df, ["target"]
    ).identical
    with pytest.raises(SchemaError, match="different columns"):
        reconciliation.compare_ep_tables(full_df, full_df.drop("loss"), ["target"])


@pytest.mark.parametrize(
    ("other", "failed_check"),
    [
        (["Id,Loss", "1,5.0"], "shape"),
        (["Key,Loss", "1,5.0", "2,"], "columns"),
        (["Id,Loss", "2,", "1,5.0"], "values"),
        (["Id,Loss", "one,5.0", "2,"], "values"),
    ],
)
def test_file_comparison_reports_first_failed_check(
    spark, tmp_path, caplog, other, failed_check
):
    left_path = write_text_file(tmp_path, "a.csv", "Id,Loss", "1,5.0", "2,")
    right_path = write_text_file(tmp_path, "b.csv", *other)
    result = reconciliation.compare_files(spark, left_path, right_path, stack=True)
    assert not result.identical
    assert f"differ in their {failed_check}" in caplog.text
    assert result.rows.columns[-1] == "loss_difference"


def test_identical_files_are_unioned_regardless_of_format(spark, tmp_path):
    left_path = write_text_file(tmp_path, "a.csv", "Id,Loss", "2,5.25", "1,")
    schema = {"Id": "int", "Loss": "decimal(18,2)"}
    right_path = write_parquet_file(
        tmp_path / "b.parquet", [(2, Decimal("5.25")), (1, None)], schema
    )
    with scalable_plans(spark) as plans:
        result = reconciliation.compare_files(spark, left_path, right_path, stack=True)
        assert_same_rows(
            result.rows.select("row_no", "loss_difference"),
            enumerate([0.0, None] * 2, 1),
        )
    assert sum("FullOuter" in plan for plan in plans) == 1
    assert result.identical
    assert_same_rows(
        result.rows.select("row_no", "source_tag", "Id", "Loss"),
        [
            (1, "File1", 2, 5.25),
            (2, "File1", 1, None),
            (3, "File2", 2, 5.25),
            (4, "File2", 1, None),
        ],
    )


@pytest.mark.parametrize("other_loss", [1.0, 999.0])
def test_column_missing_from_one_file_fails_comparison(
    spark, tmp_path, caplog, other_loss
):
    for side, loss in (("left", 1.0), ("right", other_loss)):
        write_parquet_file(
            tmp_path / side / "1.parquet", [(1, loss)], {"Id": "int", "Loss": "double"}
        )
        write_parquet_file(tmp_path / side / "2.parquet", [(2,)], {"Id": "int"})
    result = reconciliation.compare_files(
        spark, f"{tmp_path}/left", f"{tmp_path}/right"
    )
    assert (
        result.failed_check == "columns"
        and "left/2.parquet lacks the column Loss" in caplog.text
    )
    assert_same_rows(
        result.rows.select("row_no", "loss_difference"),
        [(1, 1 - other_loss), (2, None)],
    )
    with pytest.raises(SchemaError, match="2.parquet: Loss"):
        reconciliation.reconcile_export(
            spark, f"{tmp_path}/left", "Loss", "unused", f"{tmp_path}/out"
        )


def test_each_differing_cell_is_listed_with_its_reason(spark, tmp_path):
    (tmp_path / "left.tsv").mkdir()
    write_text_file(
        tmp_path / "left.tsv",
        "1",
        "row_no\tloss\tat",
        "1\t5.25\t2026-01-10 00:00:01",
        "2\t\t",
    )
    write_text_file(tmp_path / "left.tsv", "2", "at\trow_no", "\t3", "\t4")
    schema = {"At": "timestamp", "Loss": "decimal(18,2)", "row_no": "int"}
    write_parquet_file(
        tmp_path / "right/1.parquet",
        [(make_loss_row()["eventdate"], Decimal("5.25"), 1)],
        schema,
    )
    write_parquet_file(
        tmp_path / "right/2.parquet",
        [(None, 2), (None, 9)],
        {"At": "timestamp", "row_no": "int"},
    )
    assert_same_rows(
        find_cell_differences(spark, f"{tmp_path}/left.tsv", f"{tmp_path}/right"),
        [
            (1, "at", "2026-01-10 00:00:01", "2026-01-10 00:00:00", "differs"),
            (2, "loss", None, None, "right_lacks"),
            (3, "loss", None, None, "both_lack"),
            (3, "stored_row_no", "3", "9", "differs"),
            (4, None, None, None, "left_only"),
        ],
    )


def test_file_comparison_rejects_sub_microsecond_timestamps(spark, tmp_path):
    for nanos in (1000, 1001):
        pq.write_table(
            pa.table({"at": pa.array([nanos], pa.timestamp("ns"))}),
            tmp_path / f"{nanos}.parquet",
        )
    assert reconciliation.compare_files(
        spark, *[f"{tmp_path}/1000.parquet"] * 2
    ).identical
    with pytest.raises(Exception, match="finer than a microsecond"):
        reconciliation.compare_files(
            spark, f"{tmp_path}/1000.parquet", f"{tmp_path}/1001.parquet"
        )


def test_files_are_unioned_with_source_column_only_if_identical(spark, tmp_path):
    rows = [("OEP", 2.0), ("AEP", None)]
    schema = {"EPType": "string", "Loss": "double"}
    original_path, reversed_path = (
        write_parquet_file(tmp_path / f"{step}.parquet", rows[::step], schema)
        for step in (1, -1)
    )
    union_df = reconciliation.stack_identical_files(
        spark, original_path, original_path
    ).rows
    assert union_df.columns == ["row_no", "Source", "EPType", "Loss", "Loss_Difference"]
    assert_same_rows(
        union_df,
        [
            (n + 1, f"File{n // 2 + 1}", *rows[n % 2], None if n % 2 else 0.0)
            for n in range(4)
        ],
    )
    empty_df, failed_check = reconciliation.stack_identical_files(
        spark, original_path, reversed_path
    )
    assert empty_df.isEmpty() and failed_check == "values"


def test_identical_exports_are_unioned_with_loss_deltas(spark, tmp_path):
    export_path = write_text_file(tmp_path, "a.csv", "Loss,Sum_Loss", "5,6", "3,3.5")
    union_df = reconciliation.stack_identical_exports(
        spark, export_path, export_path
    ).rows
    assert union_df.columns == [
        "row_no",
        "Source",
        "Loss",
        "Sum_Loss",
        "Loss_Sum_Loss_Difference",
        "Loss_Difference",
    ]
    expected_differences = [(1, -1.0, 0), (2, -0.5, -2), (3, -1.0, 2), (4, -0.5, -2)]
    assert_same_rows(union_df.drop("Source", "Loss", "Sum_Loss"), expected_differences)
    assert not reconciliation.stack_identical_exports(
        spark, export_path, write_text_file(tmp_path, "b.csv", "Loss")
    ).identical


def test_export_is_reconciled_against_extract_by_position(spark, tmp_path):
    export_path = write_text_file(
        tmp_path, "curve.csv", "PeriodId,Max_Loss", "4,100", "9,50", "2,7"
    )

    def reconcile(*lines: str):
        extract_path = write_text_file(tmp_path, "extract.txt", *lines)
        return reconciliation.reconcile_export(
            spark,
            export_path,
            "Max_Loss",
            extract_path,
            f"{tmp_path}/out",
            PERIOD_EXTRACT,
        )

    outliers_df = reconcile("4,101", "", "8,47.5", "2,7", "(3 rows)").differences
    assert outliers_df.columns[1:6] == [
        "left_PeriodId",
        "left_loss",
        "right_line_no",
        "right_periodid",
        "right_loss",
    ]
    assert collect_tuples(outliers_df) == [(2, 9, 50.0, 3, 8, 47.5, 2.5, "over")]
    assert collect_tuples(pq.read_table(tmp_path / "out/outliers")) == collect_tuples(
        outliers_df
    )
    assert sorted(collect_tuples(pq.read_table(tmp_path / "out/malformed"))) == [
        (2, ""),
        (5, "(3 rows)"),
    ]
    with pytest.raises(ValueError, match="3 on the left and 1 on the right"):
        reconcile("4,100")


def test_identical_exports_are_unioned_and_mismatches_report_failed_check(
    spark, tmp_path
):
    shared_rows = [
        make_loss_row(periodid=2, loss=0.125),
        make_loss_row(periodid=1, loss=3.0),
        make_loss_row(lobname="AGR"),
    ]
    current_rows = [
        *shared_rows,
        make_loss_row(periodid=1, loss=1.004),
        make_loss_row(lobname="COM", loss=2.0),
    ]
    baseline_rows = [
        *shared_rows,
        make_loss_row(periodid=1, loss=1.0),
        make_loss_row(lobname="COM"),
        make_loss_row(lobname="AGR", periodid=5),
    ]
    run_dfs = make_loss_df(spark, current_rows), make_loss_df(spark, baseline_rows)
    result = reconciliation.compare_period_exports(*run_dfs, str(tmp_path))
    assert result.failed_checks == {"AGR": "shape", "COM": "values"}
    assert_same_rows(
        result.rows,
        [
            ("AUTO", 1, "File1", 1, 3.0, 4.0, -1.0, 0.0),
            ("AUTO", 2, "File1", 2, 0.12, 0.12, 0.0, -2.88),
            ("AUTO", 3, "File2", 1, 3.0, 4.0, -1.0, 2.88),
            ("AUTO", 4, "File2", 2, 0.12, 0.12, 0.0, -2.88),
        ],
    )


def test_only_identical_exceedance_files_are_unioned(spark, tmp_path):
    shared_rows = [make_loss_row(periodid=n % 3, loss=n / 10) for n in range(30)]
    current_rows = [
        *shared_rows,
        make_loss_row(loss=0.004),
        make_loss_row(lobname="COM", loss=1.01),
        make_loss_row(lobname="AGR"),
    ]
    run_dfs = make_loss_df(spark, current_rows), make_loss_df(
        spark, [make_loss_row(lobname="COM"), *reversed(shared_rows)]
    )
    result = reconciliation.compare_ep_files(*run_dfs, str(tmp_path))
    assert result.failed_checks == {"AGR": "shape", "COM": "values"}
    expected = [(n + 1, f"File{n // 48 + 1}", "AUTO") for n in range(96)]
    assert_same_rows(result.rows.select("row_no", "Source", "LobName"), expected)
    written_column_names = {
        tuple(pq.read_schema(file).names) for file in tmp_path.rglob("*.parquet")
    }
    assert written_column_names == {
        ("EPType", "Loss", "ReturnPeriod", "LobID", "LobName")
    }
